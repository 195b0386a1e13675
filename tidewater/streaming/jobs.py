"""Streaming and incremental versions of the ingest jobs.

Raw lines arrive as Parquet files in a folder, in any order and any batches.
Each job is a Structured Streaming query with a checkpoint, so a stopped job
resumes from its saved progress. A batch is reduced to exact partial results
(sums, counts, extremes), which are written to a folder named after the batch:
replaying it after a failure rewrites the same files instead of adding them twice.

Partial results add up. After the stream has caught up, the newest snapshot and the
batches after it are merged into the next snapshot, which counts once it is written
whole. So a run reads one snapshot and the new batches, however long the stream is,
and no running total has to be kept in memory.

The registered jobs stream the ``sensor_lines`` table of ``tables_dir`` with
an ``availableNow`` trigger (process everything there, then stop) and return
the resulting table. State and outputs live below ``out_dir`` or a folder
under ``spark.checkpoint.dir`` named after the source path, so running a job
again resumes instead of starting over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import decimal_sum_parts, mean_from_parts, merged_parts
from tidewater.functions.text import control_trim, unicode_trim
from tidewater.functions.time import month_start, parse_sensor_time
from tidewater.operators import pairing
from tidewater.operators.cleaning import classify_lines, rejected_rows, scan_station_files
from tidewater.operators.header_scan import NA_TOKENS, csv_cells, file_headers
from tidewater.operators.resample import months_and_rejections, rejected_lines
from tidewater.session import ensure_checkpoint_dir, path_exists, shared_dir
from tidewater.sources.file_names import folder_of
from tidewater.sources.sinks import write_parquet
from tidewater.sources.tables import SCHEMAS, spread_partitions, table_path

PART_COLUMNS = ("sum_dec", "n", "n_dec", "sum_double")
# Layout version of the streaming state and tables; a change of the state
# schema must bump it so old checkpoints are never resumed with new code.
STATE_VERSION = 3


# --- source and bookkeeping -------------------------------------------------------

def sensor_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines read as a stream with the declared ``sensor_lines`` schema.

    ``source`` is a folder of Parquet files, or a single Parquet file (then its
    folder is watched for that name only).
    """
    reader = spark.readStream.schema(SCHEMAS["sensor_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single file arrives as one partition per batch; deal its rows over
        # the cores so parsing runs in parallel.
        stream = reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
        return stream.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(source)


def stream_home(spark: SparkSession, job: str, source: str, out_dir: str | None) -> str:
    """Folder holding a streaming job's checkpoints and tables."""
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tidewater/streams/v{STATE_VERSION}/{job}/{key}"


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``batch_id=`` folders below ``path`` that were written whole, ascending."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.split("=")[1]) for name in names
                  if name.startswith("batch_id=") and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def merge_batches(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """What all finished batches below ``path`` add up to, or None before the first.

    ``merge`` combines partial results and gives rows of the same columns. The result is
    stored as a snapshot named after the last batch in it. A snapshot whose writing was
    interrupted is not finished; the next run ignores it and writes it anew.
    """
    snapshots, batches = f"{path}/snapshots", f"{path}/batches"
    last = max(finished_batches(spark, snapshots), default=-1)
    newer = [n for n in finished_batches(spark, batches) if n > last]
    if newer:
        rows = spark.read.parquet(*[f"{batches}/batch_id={n}" for n in newer])
        if last >= 0:
            rows = rows.unionByName(spark.read.parquet(f"{snapshots}/batch_id={last}"))
        last = newer[-1]
        write_parquet(merge(rows), f"{snapshots}/batch_id={last}")
    return spark.read.parquet(f"{snapshots}/batch_id={last}") if last >= 0 else None


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def _parts(value: Column) -> list[Column]:
    return [c.alias(name) for c, name in zip(decimal_sum_parts(value), PART_COLUMNS)]


def _mean() -> Column:
    return mean_from_parts(*[F.col(c) for c in PART_COLUMNS])


# --- quarantine -----------------------------------------------------------------

def stream_rejected_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Append rejected raw lines, with their reason, to a quarantine table as
    lines stream in (Spark's file sink commits each batch exactly once)."""
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "stream_rejected_quarantine", source, out_dir)
    lines = scan_station_files(sensor_line_stream(spark, source, max_files_per_trigger))
    query = rejected_rows(lines).writeStream.format("parquet").outputMode("append").option(
        "path", f"{home}/quarantine").option("checkpointLocation", f"{home}/checkpoints/quarantine").trigger(
        availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(", ".join([
        "file_path string", "line_no int", "file_name string", "line string", "reason string"])).parquet(
        f"{home}/quarantine")


# --- monthly means --------------------------------------------------------------

MONTHLY_KEYS = ["station", "kind", "period"]


def add_months(months: DataFrame) -> DataFrame:
    """Partial sums of the same station, kind and month added up."""
    return months.groupBy(*MONTHLY_KEYS).agg(*merged_parts())


def ingest_months(spark: SparkSession, source: str, home: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw lines into monthly partial sums and a quarantine table; returns the monthly means.

    Each batch is parsed once: one aggregation gives its months and its rejected lines.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = f"{home}/outcome/batch_id={batch_id}"
        write_parquet(months_and_rejections(batch, _parts(F.col("temp_c"))), outcome, ["rejected"])
        stored = batch.sparkSession.read.parquet(outcome)
        write_parquet(rejected_lines(stored), f"{home}/quarantine/batch_id={batch_id}")
        write_parquet(stored.filter(~F.col("rejected").cast("boolean")).select(*MONTHLY_KEYS, *PART_COLUMNS),
                      f"{home}/months/batches/batch_id={batch_id}")

    _run(scan_station_files(sensor_line_stream(spark, source, max_files_per_trigger)), write,
         f"{home}/checkpoints/months")
    months = merge_batches(spark, f"{home}/months", add_months)
    if months is None:
        return spark.createDataFrame([], "station string, kind string, period date, mean_temp double, n bigint")
    return months.select(*MONTHLY_KEYS, _mean().alias("mean_temp"), "n")


def stream_monthly_means(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly means per station, kind and month up to date as raw lines stream in.

    Rejected lines go to a quarantine table in the same pass.
    """
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "stream_monthly_means", source, out_dir)
    write_parquet(ingest_months(spark, source, home, max_files_per_trigger), f"{home}/monthly")
    return spark.read.parquet(f"{home}/monthly")


def stream_paired_months(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep paired air and water monthly means up to date as raw lines stream in.

    A month appears in the paired table once both kinds have readings and changes as
    more arrive.
    """
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "stream_paired_months", source, out_dir)
    monthly = ingest_months(spark, source, home, max_files_per_trigger)
    write_parquet(pairing.pair_monthly(monthly), f"{home}/paired")
    return spark.read.parquet(f"{home}/paired")


def close_months(batch_months: DataFrame, before: DataFrame | None, lateness_days: int) -> DataFrame:
    """The months that a batch adds to or closes, and the clock of every sensor.

    ``batch_months`` has monthly partial sums and ``latest``, the last reading of the
    month; ``before`` is what this function returned for the batch before. A sensor is a
    station and kind. Its month closes once its own readings have gone ``lateness_days``
    beyond the month's end; what arrives for a month that was closed before the batch is
    late. Returns partial sums with ``state`` (``open``, ``closed`` or ``late``), and one
    row per sensor with ``state`` ``clock``, no month and its ``latest`` reading.
    """
    sensor = ["station", "kind"]
    ends = F.date_add(F.add_months("period", 1), lateness_days)
    if before is None:
        before = batch_months.limit(0).withColumn("state", F.lit(None).cast("string"))
    clocks = before.filter("state = 'clock'").select(*sensor, F.col("latest").alias("clock"))
    new = batch_months.join(clocks, sensor, "left").withColumn("late", F.coalesce(ends <= F.col("clock"), F.lit(False)))
    late = new.filter("late").select(*MONTHLY_KEYS, *PART_COLUMNS, "latest", F.lit("late").alias("state"))
    now = new.select(*sensor, "latest").unionByName(clocks.withColumnRenamed("clock", "latest")).groupBy(*sensor).agg(
        F.max("latest").alias("latest"))
    months = add_months(new.filter(~F.col("late")).select(*MONTHLY_KEYS, *PART_COLUMNS).unionByName(
        before.filter("state = 'open'").select(*MONTHLY_KEYS, *PART_COLUMNS))).join(now, sensor)
    state = F.when(ends <= F.col("latest"), "closed").otherwise("open")
    return months.withColumn("state", state).unionByName(late).unionByName(
        now.withColumn("state", F.lit("clock")), allowMissingColumns=True)


def stream_monthly_means_watermarked(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                     lateness_days: int = 31,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly means that are final: each sensor closes its own months, and later readings are left out.

    A sensor (station and kind) closes a month once its readings have gone
    ``lateness_days`` beyond the month's end. Files come by station and year, so one clock
    for all would drop a station's old year that is delivered after another station's
    new one. Readings of a batch are judged by what the batches before it held. Months
    still open when the input runs out wait for the next run; what came too late is kept
    apart with ``state`` ``late``.
    """
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "stream_monthly_means_watermarked", source, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = [n for n in finished_batches(batch.sparkSession, f"{home}/states") if n < batch_id]
        before = batch.sparkSession.read.parquet(f"{home}/states/batch_id={earlier[-1]}") if earlier else None
        readings = classify_lines(batch, "compat", ["station", "kind", "ts", "temp_c", "reason"]).filter("reason IS NULL")
        months = readings.groupBy("station", "kind", month_start(F.col("ts")).alias("period")).agg(
            *_parts(F.col("temp_c")), F.max("ts").alias("latest"))
        write_parquet(close_months(months, before, lateness_days), f"{home}/states/batch_id={batch_id}")

    _run(scan_station_files(sensor_line_stream(spark, source, max_files_per_trigger)), write,
         f"{home}/checkpoints/closed")
    batches = finished_batches(spark, f"{home}/states")
    if not batches:
        return spark.createDataFrame([], "station string, kind string, period date, mean_temp double, n bigint")
    states = spark.read.parquet(*[f"{home}/states/batch_id={n}" for n in batches])
    return states.filter("state = 'closed'").select(*MONTHLY_KEYS, _mean().alias("mean_temp"), "n")


# --- completeness audit ----------------------------------------------------------

def stream_station_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the completeness audit per station while raw files stream in.

    A data line cannot be read before its file's header says which column is
    the time and which the temperature, and the header may arrive later.
    So every cell of every data line is summarised by position: per file and
    column position, the least and greatest parsed time and the number of
    missing cells, plus the file's row count. Those running aggregates stay
    small (files times columns) and need no header. Header lines stream into
    their own table. The audit joins each file's header positions to its
    summaries when it is read, so the order of arrival does not matter.
    """
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "stream_station_audit", source, out_dir)
    csv = scan_station_files(sensor_line_stream(spark, source, max_files_per_trigger))

    headers = file_headers(csv).drop("flag_pos")
    q_headers = (headers.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{home}/headers").option("checkpointLocation", f"{home}/checkpoints/headers")
                 .trigger(availableNow=True).start())

    q_headers.awaitTermination()

    def write(batch: DataFrame, batch_id: int) -> None:
        data = batch.filter((F.col("line_no") > 1) & (unicode_trim(F.col("line")) != ""))
        cells = data.select("file_path", F.posexplode(csv_cells(F.col("line"))).alias("pos", "cell"))
        cells = cells.withColumn("_t", control_trim(F.col("cell")))
        cells = cells.select("file_path", "pos", parse_sensor_time(F.col("_t")).alias("ts"),
                             (F.col("cell").isNull() | F.col("cell").isin(*NA_TOKENS)).alias("missing"))
        write_parquet(cells.groupBy("file_path", "pos").agg(
            F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
            F.count(F.lit(1)).alias("cells"), F.count_if("missing").alias("missing")),
            f"{home}/cells/batches/batch_id={batch_id}")

    _run(csv, write, f"{home}/checkpoints/cells")
    write_parquet(audit_from_summaries(spark, home), f"{home}/audit")
    return spark.read.parquet(f"{home}/audit")


def audit_from_summaries(spark: SparkSession, home: str) -> DataFrame:
    """The audit per station from streamed headers and per-position summaries."""
    empty = "station string, earliest_ts timestamp_ntz, latest_ts timestamp_ntz, " \
            "pct_missing_water double, pct_missing_air double"
    if not path_exists(spark, f"{home}/headers"):
        return spark.createDataFrame([], empty)
    heads = (spark.read.parquet(f"{home}/headers").filter(F.col("ts_pos").isNotNull())
             .dropDuplicates(["file_path"]))
    summaries = merge_batches(spark, f"{home}/cells", lambda rows: rows.groupBy("file_path", "pos").agg(
        F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"),
        F.sum("cells").alias("cells"), F.sum("missing").alias("missing")))
    if summaries is None:
        summaries = spark.createDataFrame(
            [], "file_path string, pos int, min_ts timestamp_ntz, max_ts timestamp_ntz, cells bigint, missing bigint")
    per_file = summaries.groupBy("file_path").agg(
        F.max(F.when(F.col("pos") == 0, F.col("cells"))).alias("rows"),
        F.collect_list(F.struct("pos", "min_ts", "max_ts", "cells", "missing")).alias("by_pos"))
    files = heads.join(per_file, "file_path", "left")

    def at(pos_col: str, field: str) -> Column:
        hit = F.filter(F.col("by_pos"), lambda s: s["pos"] == F.col(pos_col))
        return F.get(hit, 0)[field]

    rows = F.coalesce(F.col("rows"), F.lit(0))
    # A line too short to reach the temperature column has no cell there;
    # like an empty cell, it counts as missing.
    temp_cells = F.coalesce(at("temp_pos", "cells"), F.lit(0))
    temp_missing = F.when(F.col("temp_pos").isNull(), rows).otherwise(
        F.coalesce(at("temp_pos", "missing"), F.lit(0)) + (rows - temp_cells))
    per_file_audit = files.select(
        "station", "kind", at("ts_pos", "min_ts").alias("min_ts"), at("ts_pos", "max_ts").alias("max_ts"),
        rows.alias("rows"), temp_missing.alias("missing"))
    wq, met = F.col("kind") == "wq", F.col("kind") == "met"
    agg = per_file_audit.groupBy("station").agg(
        F.min("min_ts").alias("earliest_ts"), F.max("max_ts").alias("latest_ts"),
        F.sum(F.when(wq, F.col("rows"))).alias("wq_rows"), F.sum(F.when(wq, F.col("missing"))).alias("wq_missing"),
        F.sum(F.when(met, F.col("rows"))).alias("met_rows"), F.sum(F.when(met, F.col("missing"))).alias("met_missing"))

    def pct(missing: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.lit(100.0) * F.col(missing) / F.col(total))

    return agg.select("station", "earliest_ts", "latest_ts",
                      pct("wq_missing", "wq_rows").alias("pct_missing_water"),
                      pct("met_missing", "met_rows").alias("pct_missing_air"))


# --- incremental merge of delivery folders ------------------------------------------

# Delivery folders up to this number are looked up in memory while lines are read.
MAX_BROADCAST_FOLDERS = 100_000
_CONTRIBUTIONS = ("station string, kind string, period date, sum_dec decimal(34,12), n bigint, n_dec bigint, "
                  "sum_double double, fingerprint string, folder string")


def unmerged_folders(spark: SparkSession, csv_lines: DataFrame, store: str) -> DataFrame:
    """Delivery folders that ``store`` does not hold as they are now: ``folder, fingerprint``.

    A fingerprint is the number of a folder's lines and the sum of their hashes. The
    store keeps it beside the folder's months, so the two are replaced together.
    """
    line = F.xxhash64("file_path", "line_no", "line").cast("decimal(20,0)")
    now = csv_lines.groupBy(folder_of(F.col("file_path")).alias("folder")).agg(
        F.concat_ws(":", F.count("*"), F.sum(line)).alias("fingerprint"))
    if not path_exists(spark, store):
        return now
    merged = spark.read.schema(_CONTRIBUTIONS).parquet(store).filter(F.col("fingerprint").isNotNull())
    return now.join(merged.select("folder", "fingerprint"), ["folder", "fingerprint"], "left_anti")


def merge_deliveries(spark: SparkSession, lines: DataFrame, store: str) -> int:
    """Upsert the monthly contributions of the delivery folders in ``lines``; returns how many were new or changed.

    The store keeps exact partial sums per folder, station, kind and month,
    partitioned by folder. Only folders that it does not hold yet, or holds with other
    lines, are parsed. Writing uses dynamic partition overwrite, so a merge replaces
    exactly these folders, and folders merge in any order.
    """
    ensure_checkpoint_dir(spark)
    csv = scan_station_files(lines)
    folders = unmerged_folders(spark, csv, store).checkpoint()
    number = folders.count()
    if not number:
        return 0
    due = F.broadcast(folders) if number <= MAX_BROADCAST_FOLDERS else folders
    new = csv.withColumn("folder", folder_of(F.col("file_path"))).join(due.select("folder"), "folder", "left_semi")
    readings = classify_lines(new, "compat", ["folder", "station", "kind", "ts", "temp_c", "reason"]).filter(
        F.col("reason").isNull())
    contributions = readings.groupBy("folder", "station", "kind", month_start(F.col("ts")).alias("period")).agg(
        *_parts(F.col("temp_c")))
    # A folder's row of its own also replaces the old months of one left without readings.
    contributions.unionByName(folders, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(store)
    return number


def merged_monthly_means(spark: SparkSession, store: str) -> DataFrame:
    """Monthly means over every merged folder: partial sums added, divided once."""
    parts = spark.read.schema(_CONTRIBUTIONS).parquet(store).filter(F.col("fingerprint").isNull())
    return add_months(parts).select(*MONTHLY_KEYS, _mean().alias("mean_temp"), "n")


def monthly_means_incremental_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivery folders of the raw lines into a stored monthly table.

    Folders merged by an earlier run are recognised and not parsed again; then the
    monthly table is rewritten from the store.
    """
    source = table_path(tables_dir, "sensor_lines")
    home = stream_home(spark, "monthly_means_incremental_merge", source, out_dir)
    lines = spread_partitions(spark.read.schema(SCHEMAS["sensor_lines"]).parquet(source))
    if merge_deliveries(spark, lines, f"{home}/contributions") or not path_exists(spark, f"{home}/monthly"):
        write_parquet(merged_monthly_means(spark, f"{home}/contributions"), f"{home}/monthly")
    return spark.read.parquet(f"{home}/monthly")
