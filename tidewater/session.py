"""Spark session settings and the shared output location of jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces the small post-aggregation
# partitions and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, else its warehouse.

    Jobs write their outputs, streaming progress and lineage-cutting tables
    below it, so any executor can read them after another one is lost.
    """
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # Tables live where all executors can read them, so jobs can write there too.
        value = spark.conf.get("spark.sql.warehouse.dir")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def job_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job writes into: ``out_dir`` if given, else one under the shared folder.

    Each call without ``out_dir`` gets a fresh run folder, so concurrent runs
    never overwrite each other's files.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

