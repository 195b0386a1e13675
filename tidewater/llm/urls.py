"""URL filter: rules on hosts and paths, looked up through a blocked Bloom filter.

A URL is looked up under every canonical form that a rule could have been listed
as: the host and each parent domain, with the start of the path in each length
that occurs in the list. The Bloom filter holds the hashes of all listed forms and
drops nearly all lookups that cannot match; an exact hash join with the list
settles the rest, so a false positive never reaches the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import fence
from tidewater.llm.common import lower_ascii, table

BITS_PER_ENTRY = 16
MAX_BLOCKS = 1 << 22    # 64-bit blocks: at most 32 MB sent to each executor
PROBES = 4

# Verdicts by domain and start of path; the longest rule that fits decides.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

# Hosts known for spam, for URLs that no rule covers.
LISTED_HOSTS = ["spam-farm.example.org/", "cheap-pills.example.org/", "cheap-pills.example.net/",
                "spam-farm.example.net/"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class BlockedBloomFilter:
    """Bloom filter whose probes for one entry all fall into one 64-bit block."""

    def __init__(self, n_entries: int):
        self.blocks = np.zeros(min(MAX_BLOCKS, max(1, n_entries * BITS_PER_ENTRY // 64 + 1)), np.uint64)

    def place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bit mask of each 64-bit hash."""
        h = hashes.astype(np.uint64)
        mask = np.zeros(len(h), np.uint64)
        for i in range(PROBES):
            mask |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
        return ((h >> np.uint64(32)) % np.uint64(len(self.blocks))).astype(np.int64), mask

    def add(self, hashes: np.ndarray) -> None:
        block, mask = self.place(hashes)
        np.bitwise_or.at(self.blocks, block, mask)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        block, mask = self.place(hashes)
        return (self.blocks[block] & mask) == mask


def build_filter(keys: DataFrame) -> BlockedBloomFilter:
    """Filter over a column ``hash``. Tasks fill partial filters; only their blocks reach the driver."""
    empty = BlockedBloomFilter(keys.count())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = BlockedBloomFilter(0)
        part.blocks = np.zeros(len(empty.blocks), np.uint64)
        for batch in batches:
            part.add(batch.column(0).to_numpy(zero_copy_only=False))
        used = np.flatnonzero(part.blocks)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(part.blocks[used].view(np.int64))], ["block", "bits"])

    merged = keys.select("hash").mapInArrow(fill, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")).toPandas()
    empty.blocks[merged["block"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64).view(np.uint64)
    return empty


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits.

    ``rules`` has ``rule`` (domain and start of the path, such as ``example.com/en/``),
    ``verdict`` and ``rank``; a lower rank wins over a longer rule. A rule fits its
    host and all hosts below it if the URL's path starts with the rule's. Of rules
    listed twice, the smallest verdict holds.

    All columns of ``pages`` come back, so select the narrow ones first; ``host``,
    ``path``, ``rule``, ``rank`` and ``verdict`` are added and replace columns of
    those names. A URL that is null or has no ``://`` has an empty host and path and
    gets the default verdict, as does one that no rule fits. Repeated rows stay. Rows
    are told apart by their position, so ``pages`` must read the same when read again,
    as a stored table does.
    """
    spark = pages.sparkSession
    slash = F.instr("rule", "/")
    domain, start = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    listed = rules.where(slash > 0).withColumn("key", F.concat(lower_ascii(domain), start)).groupBy("key").agg(
        F.min(F.struct("rank", "verdict", "rule")).alias("found")).select(
        "key", "found.*", F.xxhash64("key").alias("hash"), (F.length("key") - F.instr("key", "/")).alias("beyond"))
    # The list's distinct path lengths, so that a path is cut only where a rule could end.
    lengths = sorted(r.beyond for r in listed.select("beyond").distinct().collect())
    bloom = spark.sparkContext.broadcast(build_filter(listed))

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "rank", "verdict")]
    parsed = fence(pages.select(F.struct(*kept).alias("row"), host_of(F.col(url_col)).alias("host"),
                                path_of(F.col(url_col)).alias("path"),
                                F.monotonically_increasing_id().alias("at")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") > n, F.substring("path", 1, n + 1)) for n in lengths])
                      if lengths else F.array().cast("array<string>"), lambda p: p.isNotNull())
    forms = F.when(F.col("host") != "", F.flatten(F.transform(domains, lambda d: F.transform(
        starts, lambda p: F.concat(d, p))))).otherwise(F.array().cast("array<string>"))
    keyed = fence(parsed.withColumn("forms", forms)).withColumn(
        "hashes", F.transform("forms", lambda k: F.xxhash64(k)))

    @F.pandas_udf("array<boolean>")
    def possible(hashes):
        sizes = hashes.map(len).to_numpy()
        flat = np.concatenate([np.zeros(0, np.int64), *hashes])
        hits = bloom.value.may_hold(flat)
        return hashes.__class__([part.tolist() for part in np.split(hits, np.cumsum(sizes)[:-1])], dtype=object)

    hits = F.zip_with("forms", possible("hashes"), lambda k, hit: F.when(hit, k))
    lookups = keyed.select("row", "host", "path", "at", F.explode_outer(F.array_compact(hits)).alias("key"))
    matched = lookups.join(listed.select("key", "rule", "verdict", "rank"), "key", "left")
    best = F.struct(-F.col("rank"), F.length("key"), "rule", "verdict", "rank")
    return matched.groupBy("at").agg(
        F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(F.when(F.col("rule").isNotNull(), best)).alias("best")).select(
        "row.*", "host", "path", "best.rule", "best.rank", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame([(r, v, 0) for r, v in RULES] + [(h, "block", 1) for h in LISTED_HOSTS],
                                  "rule string, verdict string, rank int")
    judged = judge_urls(table(spark, tables_dir, "pages", "page_id", "url"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 0, F.col("rule")).alias("rule"),
                         "verdict", F.when(F.col("rank") == 1, F.col("rule")).alias("listed"))
