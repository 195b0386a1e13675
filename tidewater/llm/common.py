"""Helpers shared by the text operators: table access, per-row Python work, size checks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows written per output batch: bounds what a task holds besides its input batch.
OUTPUT_ROWS = 500


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """One table of the folder, with only the named columns read."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return df.select(*columns) if columns else df


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def free_unused_memory() -> None:
    """Hand back what Arrow keeps for later batches: a Python worker outlives its task and would hold it."""
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, ddl: str, start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a Python function to every row, in Arrow batches.

    ``start`` runs once per task and returns the function; that function takes
    the row's values in column order and returns the values of ``ddl``'s fields.
    """
    schema = StructType.fromDDL(ddl)
    names, types = schema.names, [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, OUTPUT_ROWS):
                columns = [c.to_pylist() for c in batch.slice(at, OUTPUT_ROWS).columns]
                made = list(zip(*map(work, *columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(made, types)], names)
            free_unused_memory()

    return df.mapInArrow(run, ddl)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a shuffle.

    For narrow rows only. ``df`` should be cheap to count, such as a checkpointed table.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
