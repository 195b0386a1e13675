"""Token ids of a corpus in Huffman-coded blocks.

A store is a folder of Parquet tables:

- ``blocks``: the ids of whole documents, in ascending document order, about
  ``BLOCK_TOKENS`` to a block. ``bits`` is the canonical Huffman code stream (most
  significant bit first); ``marks`` holds the bit offset of every
  ``MARK_TOKENS``-th id, so a reader can start there and decode all stretches of a
  block side by side.
- ``codebook``: the code length of every id, from its count in the whole corpus.
  Codes follow from the lengths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.bpe import tokenizer_source
from tidewater.llm.bulk_tokens import BulkEncoder
from tidewater.llm.common import table
from tidewater.session import job_output_dir

BLOCK_TOKENS = 1 << 19
MARK_TOKENS = 256
MAX_BITS = 18
END_OF_DOCUMENT = 2


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code lengths of at most ``max_bits`` with the least total size (package-merge).

    ``counts`` must be positive. A single symbol gets one bit.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError("more symbols than codes of that length")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    items, is_leaf = leaves, []
    for _ in range(max_bits - 1):
        is_leaf.append(None)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        place = np.argsort(both, kind="stable")
        items = both[place]
        is_leaf[-1] = place < n
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        own = int(flags[:taken].sum())
        lengths[:own] += 1
        taken = 2 * (taken - own)
    lengths[:taken] += 1
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes of ids, and the table that decodes them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.depth = int(lengths.max(initial=1))
        width = np.int64(1) << (self.depth - lengths)
        size = int(ids.max(initial=0)) + 1
        self.codes, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[ids] = (np.cumsum(width) - width) >> (self.depth - lengths)
        self.lengths[ids] = lengths
        self.symbol = np.zeros(1 << self.depth, np.uint32)
        self.step = np.ones(1 << self.depth, np.int64)
        self.symbol[: width.sum()] = np.repeat(ids, width)
        self.step[: width.sum()] = np.repeat(lengths, width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, list[int]]:
        """Code stream of some ids, and the bit offset of every MARK_TOKENS-th of them."""
        if not len(ids):
            return b"", []
        lengths, codes = self.lengths[ids], self.codes[ids]
        at = np.cumsum(lengths) - lengths
        word, room = at >> 6, 64 - (at & 63) - lengths
        out = np.zeros(int(at[-1] + lengths[-1]) // 64 + 1, np.uint64)
        fits = room >= 0
        head = np.where(fits, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.add.reduceat(head, first)
        over = np.flatnonzero(~fits)
        out[word[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
        return out.astype(">u8").tobytes(), at[::MARK_TOKENS].tolist()

    def unpack(self, bits: bytes, marks: list[int], n: int) -> np.ndarray:
        """The ``n`` ids of a code stream; all marked stretches advance together."""
        words = np.append(np.frombuffer(bits, ">u8").astype(np.uint64), np.zeros(2, np.uint64))
        at = np.array(marks, np.int64)
        out = np.empty((MARK_TOKENS, len(at)), np.uint32)
        end, down = 64 * (len(words) - 2), np.uint64(64 - self.depth)
        for i in range(min(MARK_TOKENS, n)):
            word, skip = at >> 6, (at & 63).astype(np.uint64)
            # Shifting by 1 and then by 63 - skip keeps every shift below 64.
            window = (words[word] << skip) | ((words[word + 1] >> np.uint64(1)) >> (np.uint64(63) - skip))
            code = window >> down
            out[i] = self.symbol[code]
            at = np.minimum(at + self.step[code], end)
        return out.T.reshape(-1)[:n]


@lru_cache(maxsize=1)
def _encoder(source: str) -> BulkEncoder:
    """One encoder for all tasks of a worker process."""
    return BulkEncoder(source)


def _tokenize(source, kind: str, end_id: int):
    """Task function: documents in order to blocks of raw ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(source.value), np.array([end_id], kind).tobytes()
        keys, parts, lengths, size, before, shard = [], [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": pa.array([before], pa.int64()),
                "n_tokens": pa.array([size], pa.int64()), "keys": pa.array([keys], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "ids": pa.array([b"".join(parts)], pa.binary())})

        for batch in batches:
            encoded = encoder.encode_all(batch.column("text"))
            for key, ids, part in zip(batch.column("key").to_pylist(), encoded, batch.column("shard").to_pylist()):
                ids += end
                shard = part
                keys.append(key)
                parts.append(ids)
                lengths.append(len(ids) // len(end))
                size += lengths[-1]
                if size >= BLOCK_TOKENS:
                    yield block()
                    before += size
                    keys, parts, lengths, size = [], [], [], 0
        if keys:
            yield block()
    return run


def _count(kind: str):
    """Task function: how often each id occurs in all blocks of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                new = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                new[: len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])
    return run


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_OF_DOCUMENT,
                      id_col: str = "doc_id", text_col: str = "text") -> str:
    """Tokenize ``docs`` and write the store to the new folder ``path``; returns ``path``.

    Documents are written in ascending order of their integer id, null first; a null
    text counts as empty and holds the end id alone. Repeated rows are written as
    often as they occur. The raw ids are kept below ``path`` until they are coded.
    """
    spark = docs.sparkSession
    text = tokenizer_source(tokenizer)
    source, kind = spark.sparkContext.broadcast(text), _encoder(text).kind
    ordered = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")).repartitionByRange(
        "key").sortWithinPartitions("key").withColumn("shard", F.spark_partition_id())
    ordered.mapInArrow(
        _tokenize(source, kind, end_id),
        "shard int, first long, n_tokens long, keys array<long>, lengths array<long>, ids binary",
    ).write.option("compression", "zstd").parquet(f"{path}/raw")

    raw = spark.read.parquet(f"{path}/raw")
    # One row per id of the vocabulary at most.
    counts = raw.select("ids").mapInArrow(_count(kind), "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas().sort_values("id")
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, bits long").coalesce(1).write.parquet(
        f"{path}/codebook")
    book = spark.sparkContext.broadcast((ids, lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                bits, marks = codes.pack(np.frombuffer(row.column("ids")[0].as_buffer(), kind))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:5], pa.array([bits], pa.binary()), pa.array([marks], pa.list_(pa.int64()))],
                    [*row.schema.names[:5], "bits", "marks"])

    raw.mapInArrow(encode, "shard int, first long, n_tokens long, keys array<long>, lengths array<long>, "
                   "bits binary, marks array<long>").write.option("compression", "zstd").parquet(f"{path}/blocks")
    _remove(spark, f"{path}/raw")
    return path


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, through Hadoop so any store works."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a store: id, ``start`` (ids of all documents before), ``n_tokens`` and ``token_ids``.

    ``token_ids`` are packed little-endian unsigned 32-bit integers. An empty store gives no rows.
    """
    codebook = spark.read.parquet(f"{path}/codebook").toPandas()
    book = spark.sparkContext.broadcast((codebook["id"].to_numpy(np.int64), codebook["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard: what all shards before it hold.
    before = Window.partitionBy().orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(*book.value)
        for batch in batches:
            for start, n, keys, lengths, bits, marks in zip(*(c.to_pylist() for c in batch.columns)):
                ids = codes.unpack(bits, marks, n).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(start + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([ids[e - k:e].tobytes() for e, k in zip(ends.tolist(), lengths)], pa.binary()),
                ], [id_col, "start", "n_tokens", "token_ids"])

    return blocks.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("first")).alias("start"), "n_tokens", "keys", "lengths", "bits", "marks").mapInArrow(
        decode, f"`{id_col}` long, start long, n_tokens long, token_ids binary")


def stored_token_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        tokenizer: str | None = None) -> DataFrame:
    """Write all documents to a token store, read it back, and report each document's ids."""
    path = job_output_dir(spark, "token_store", out_dir and f"{out_dir}/{uuid.uuid4().hex}")
    write_token_store(table(spark, tables_dir, "documents", "doc_id", "text"), path, tokenizer)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
