"""Packing documents into full training sequences, mixed to target proportions throughout.

Every source is a queue of tokens, and deficit round-robin serves the queues: in each
window (some sequences' worth of tokens) a source earns its share of the window, hands
over whole units of tokens as far as its deficit reaches, and carries the rest to the
next window. The windows follow each other without a gap and are cut into sequences.

What a source has earned by the end of a window follows from its share alone, so no
task waits for another: each works out its documents' places from where they stand in
their queue. That place is the sum of what lies before them in their own partition and
in all partitions before it.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import tokenizer_source
from tidewater.llm.bulk_tokens import BulkEncoder
from tidewater.llm.common import OUTPUT_ROWS, broadcast_if_small, table
from tidewater.session import job_output_dir

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
# What a source hands over at a time: it is never further than half of this from its share.
UNIT_TOKENS = 512
END_OF_DOCUMENT = 1
# Sources with a queue of their own; the smallest beyond them share one more.
MAX_QUEUES = 1000


class Schedule:
    """What each queue has handed over after any number of windows.

    ``sizes`` are the queues' tokens, ``weights`` their target proportions. A queue that
    runs empty leaves its share to the others, by weight.
    """

    def __init__(self, sizes: list[int], weights: list[float], window: int = WINDOW_TOKENS, unit: int = UNIT_TOKENS):
        self.sizes, self.weights = np.array(sizes, np.int64), np.array(weights, np.float64)
        self.window, self.unit, self.total = window, unit, int(self.sizes.sum())
        # Tokens handed out by all, for the levels (tokens per weight) at which a queue runs empty.
        self.levels = np.unique(np.append(self.sizes / self.weights, 0.0))
        self.reached = np.minimum(self.sizes, self.weights * self.levels[:, None]).sum(axis=1)

    @lru_cache(maxsize=256)
    def served(self, windows: int) -> np.ndarray:
        """Tokens of each queue in the first ``windows`` windows."""
        tokens = windows * self.window
        if tokens >= self.total:
            return self.sizes
        i = int(np.searchsorted(self.reached, tokens, "right")) - 1
        step = (self.levels[i + 1] - self.levels[i]) / (self.reached[i + 1] - self.reached[i])
        level = min(self.levels[i + 1], self.levels[i] + (tokens - self.reached[i]) * step)
        units = np.floor(self.weights * level / self.unit + 0.5).astype(np.int64)
        return np.minimum(self.sizes, units * self.unit)

    def _window_of(self, queue: int, at: int) -> int:
        """The window that holds token ``at`` of a queue."""
        low, high = 0, -(-self.total // self.window)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.served(middle)[queue] <= at else (low, middle)
        return low

    def places(self, queue: int, at: int, length: int, hint: int = 0) -> Iterator[tuple[int, int, int]]:
        """Where tokens ``at`` to ``at + length`` of a queue go: window, place in the stream, and how many."""
        now = hint if self.served(hint)[queue] <= at < self.served(hint + 1)[queue] else self._window_of(queue, at)
        while length:
            before, after = self.served(now), self.served(now + 1)
            taken = min(length, int(after[queue]) - at)
            if taken > 0:
                start = before.sum() + (after - before)[:queue].sum() + at - before[queue]
                yield now, int(start), taken
                at, length = at + taken, length - taken
            now += 1


class Cutter:
    """Cuts a stream of ``total`` tokens into sequences.

    All are full; what is left at the end makes sequences whose lengths are powers of
    two, so nothing is padded.
    """

    def __init__(self, total: int, size: int = SEQUENCE_TOKENS):
        self.size, self.full = size, total // size
        rest = total - self.full * size
        lengths = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        self.ends = self.full * size + np.cumsum([0, *lengths])

    def cut(self, at: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Sequence, offset in it and length of every piece of ``length`` tokens from ``at`` on."""
        while length:
            if at < self.ends[0]:
                number, offset = divmod(at, self.size)
                room = self.size - offset
            else:
                i = int(np.searchsorted(self.ends, at, "right")) - 1
                number, offset, room = self.full + i, at - int(self.ends[i]), int(self.ends[i + 1]) - at
            taken = min(length, room)
            yield number, offset, taken
            at, length = at + taken, length - taken


@lru_cache(maxsize=1)
def _encoder(source: str) -> BulkEncoder:
    return BulkEncoder(source)


def _encode(docs: DataFrame, path: str, tokenizer: str | None, end_id: int) -> tuple[DataFrame, str]:
    """Write every document's ids, and how many tokens of its source stand before it in its partition."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))
    kind = _encoder(source.value).kind

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(source.value), np.array([end_id], kind).tobytes()
        before = defaultdict(int)
        for batch in batches:
            encoded = encoder.encode_all(batch.column("text"))
            sources = batch.column("source").to_pylist()
            for at in range(0, batch.num_rows, OUTPUT_ROWS):
                part = batch.slice(at, OUTPUT_ROWS)
                ids = [next(encoded) + end for _ in range(part.num_rows)]
                starts = []
                for name, packed in zip(sources[at:at + OUTPUT_ROWS], ids):
                    starts.append(before[name])
                    before[name] += len(packed) // len(end)
                yield pa.RecordBatch.from_arrays(
                    [part.column("part"), part.column("source"), part.column("key"), pa.array(starts, pa.int64()),
                     pa.array([len(i) // len(end) for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "source", "key", "before", "doc_tokens", "ids"])

    types = dict(docs.dtypes)
    ddl = f"part int, source {types['source']}, key {types['key']}, before long, doc_tokens long, ids binary"
    docs.withColumn("part", F.spark_partition_id()).mapInArrow(run, ddl).write.option(
        "compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(ddl).parquet(path), kind


def pack_documents(docs: DataFrame, path: str | None = None, tokenizer: str | None = None,
                   weights: dict[str | None, float] | None = None, end_id: int = END_OF_DOCUMENT,
                   sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pieces of documents and their places in training sequences.

    Every document's ids, with ``end_id`` behind them, lie in exactly one piece each.
    Returns per piece the id column, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens``, ``window``, ``sequence_id``, ``offset`` in the sequence
    and ``token_ids`` (packed little-endian 32-bit).

    ``weights`` are the sources' target proportions, 1 for a source not named. By default
    each source's weight is its size, so the proportions hold to the end. A null text
    counts as empty and holds the end id alone; rows without a source form one source;
    repeated rows and ids are packed as often as they occur; an empty table gives no
    rows. The encoded documents are stored below ``path``.
    """
    spark = docs.sparkSession
    path = job_output_dir(spark, "packing", path and f"{path}/{uuid.uuid4().hex}")
    encoded, kind = _encode(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"),
                                        F.col(source_col).alias("source")), f"{path}/encoded", tokenizer, end_id)
    parts = encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    largest = sources.orderBy(F.desc("tokens"), "source").limit(MAX_QUEUES).collect()
    queues = [(r["source"], n) for n, r in enumerate(largest)]
    sizes = [r["tokens"] for r in largest]
    shares = [float(size) if weights is None else weights.get(name, 1.0) for (name, _), size in zip(queues, sizes)]
    shared = (sources.agg(F.sum("tokens")).first()[0] or 0) - sum(sizes)
    if shared:
        sizes.append(shared)
        shares.append(float(shared) if weights is None else 1.0)

    names = F.broadcast(spark.createDataFrame(queues, f"name {dict(docs.dtypes)[source_col]}, queue int"))
    before = Window.partitionBy("queue").orderBy("in_part", "name").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.join(names, F.col("source").eqNullSafe(F.col("name")), "left").select(
        F.col("source").alias("name"), F.col("part").alias("in_part"), "tokens",
        F.coalesce("queue", F.lit(len(queues))).alias("queue")).select(
        "name", "in_part", "queue", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("queue_start"))
    placed = encoded.join(broadcast_if_small(starts), (F.col("part") == F.col("in_part"))
                          & F.col("source").eqNullSafe(F.col("name"))).select(
        "key", "queue", (F.col("queue_start") + F.col("before")).alias("at"), "doc_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule, cutter = Schedule(sizes, shares, window_tokens), Cutter(sum(sizes), sequence_tokens)
        latest = defaultdict(int)
        for batch in batches:
            for first in range(0, batch.num_rows, OUTPUT_ROWS):
                some, rows = batch.slice(first, OUTPUT_ROWS), []
                for row, (queue, at, length, ids) in enumerate(zip(*(c.to_pylist() for c in some.columns[1:]))):
                    ids, start = np.frombuffer(ids, kind).astype("<u4").tobytes(), 0
                    for window, place, taken in schedule.places(queue, at, length, latest[queue]):
                        latest[queue] = window
                        for number, offset, n in cutter.cut(place, taken):
                            rows.append((row, start, n, length, window, number, offset, ids[4 * start:4 * (start + n)]))
                            start += n
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(columns[0])), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                     pa.array(columns[7], pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "window", "sequence_id", "offset", "token_ids"])

    return placed.mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, start long, length long, doc_tokens long, "
                                  "window long, sequence_id long, offset long, token_ids binary")


def build_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``n_tokens`` and ``token_ids``, from :func:`pack_documents`' pieces."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("token_ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ordered.alias("pieces")).select(
        "sequence_id", "n_tokens", F.unhex(F.array_join("pieces.ids", "")).alias("token_ids"))


def packing_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, each source in proportion to its size, and report every piece."""
    pieces = pack_documents(table(spark, tables_dir, "documents", "doc_id", "source", "text"), out_dir, tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window")
