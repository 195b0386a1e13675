"""Near-duplicate documents by HyperMinHash signatures.

A document is the set of its word shingles. For each of 160 hash functions the
signature keeps the smallest value over the set in 16 bits: the number of leading
zeros and ten mantissa bits. Documents whose signatures agree in a whole band of
five registers become candidates. Two sets with similarity 0.8 miss each other in
all 32 bands with a chance of 3 in a million.

Copies (equal sets) are joined into one class first, so a group of copies costs as
much as one document. In each bucket the classes are compared with one of them
instead of with each other, and those that are still apart with another one. Buckets
that hold several components after that are searched in blocks, where a pair is
skipped as soon as other links have joined its ends. Every candidate pair that would
join two components is decided on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, map_rows, table
from tidewater.llm.graph import connected_components
from tidewater.session import ensure_checkpoint_dir

BANDS, BAND_REGISTERS, MANTISSA = 32, 5, 10
REGISTERS = BANDS * BAND_REGISTERS
SIMILARITY = 80  # per cent
ROUNDS = 2
BLOCK = 2500     # members of a bucket that one task compares with as many others, about

_random = np.random.default_rng(20_11_1973)
_BYTE = _random.integers(0, 1 << 64, 256, np.uint64)
_FLIP, _TURN = _random.integers(0, 1 << 64, (2, REGISTERS), np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a multiply-and-shift finalizer)."""
    for shift in (32, 29):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word, A-Z lower-cased; words end at space, tab and line breaks."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    solid = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    sizes = edges[1::2] - edges[::2]
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    power = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
    return _mix(np.add.reduceat(_BYTE[data[solid]] * power[place], first) + sizes.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = hashes[: len(hashes) - size + 1]
    for i in range(1, size):
        runs = _mix(runs * _BASE + hashes[i: len(hashes) - size + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a non-empty set."""
    smallest = np.full(REGISTERS, ~np.uint64(0))
    for at in range(0, len(shingles), 512):
        values = (shingles[at:at + 512, None] ^ _FLIP) * _TURN
        np.minimum(smallest, values.min(axis=0), out=smallest)
    # As floating-point numbers they hold the leading zeros in the exponent.
    bits = np.maximum(smallest, np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 64) - (bits >> np.uint64(52))
    mantissa = (bits >> np.uint64(52 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    return ((zeros << np.uint64(MANTISSA)) | mantissa).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of sets from their registers (one row per pair), less chance agreements.

    Two unrelated minima fall into the same 16-bit value with a chance that follows
    from the mean width of a mantissa step, 0.72 of its exponent.
    """
    chance = 0.72 * n_a * n_b / (n_a + n_b) ** 2 / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def start():
        def sketch(key, text):
            found = shingle_set(text, words)
            if key is None or not len(found):
                return key, len(found), None, None
            return (key, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                    signature(found).tobytes())
        return sketch

    return map_rows(docs, "id long, n long, same binary, registers binary", start)


def _linked(a: bytes, b: bytes, similarity: int) -> bool:
    """Whether two full shingle sets are similar."""
    both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= similarity * (len(both) - shared)


def _likely(a: np.ndarray, b: np.ndarray, n_a, n_b, similarity: int) -> np.ndarray:
    """Whether signatures allow the similarity: fails one in three million similar pairs."""
    bound = similarity / 100 - 5 * (0.16 / REGISTERS) ** 0.5
    return (100 * np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b)) & (estimate(a, b, n_a, n_b) >= bound)


def _similar(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar: first by signature, then exactly."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                signs = (_signatures(batch.column(c)) for c in ("registers_a", "registers_b"))
                yield batch.select(["a", "b"]).filter(pa.array(_likely(*signs, *sizes, similarity)))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_linked(a.as_buffer(), b.as_buffer(), similarity)
                      for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def with_both(pairs: DataFrame, known: DataFrame, *columns: str) -> DataFrame:
        for end in ("b", "a"):
            pairs = pairs.join(known.select(F.col("id").alias(end), *[
                F.col(c).alias(f"{c}_{end}") for c in columns]), end)
        return pairs

    near = with_both(pairs, classes, "n", "registers").mapInArrow(likely, "a long, b long")
    return with_both(near, sets, "shingles").mapInArrow(confirm, "a long, b long")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _one_against_all(named: DataFrame, turn: int) -> DataFrame:
    """Each bucket's members paired with one of them, where they are in different components.

    The first turn takes the smallest id, which is mostly the same in all buckets of
    a group; later turns take one by chance.
    """
    order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    chosen = named.groupBy("bucket").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("one")).select(
        "bucket", F.col("one.id").alias("x"), F.col("one.component").alias("c"))
    return named.join(chosen, "bucket").where(F.col("c") != F.col("component")).select(
        F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()


def _compare_components(named: DataFrame, classes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between members of a bucket that are in different components.

    A full bucket is dealt into blocks, and each pair of blocks is one group, so no
    task holds a whole bucket. A pair is looked at in the first band it shares only. The
    signatures are compared first; only members with a likely partner in their group
    fetch their full sets, which are many times larger.
    """
    mixed = named.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed"), F.count("*").alias("n")).where(
        F.col("mixed") & (F.col("n") > 2)).select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")).checkpoint()
    own, parts = F.pmod(F.xxhash64("id"), F.col("blocks")), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    inside = named.join(broadcast_if_small(mixed), "bucket").join(classes.select("id", "n", "registers"), "id").select(
        "bucket", "id", "component", "band", "n", "registers", own.alias("own"), F.explode(parts).alias("other")).select(
        "*", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def partners(group: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Each member and the later ones that it may be similar to."""
        ids, component, own, band = (group[c].to_numpy() for c in ("id", "component", "own", "band"))
        sizes, signs = group["n"].to_numpy().astype(float), _signatures(group["registers"])
        one_block = own.min() == own.max()
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            rest = rest[(component[rest] != component[i]) & (one_block | (own[rest] != own[i]))]
            if len(rest):
                bands = (signs[rest] == signs[i]).reshape(len(rest), BANDS, BAND_REGISTERS).all(axis=2)
                rest = rest[(bands.argmax(axis=1) == band[i]) & _likely(
                    signs[rest], signs[i], sizes[rest], sizes[i], similarity)]
                if len(rest):
                    yield i, rest

    def hopeful(group: pa.Table) -> pa.Table:
        found = np.zeros(group.num_rows, bool)
        for i, rest in partners(group):
            found[i] = found[rest] = True
        return group.filter(pa.array(found))

    def compare(group: pa.Table) -> pa.Table:
        ids, component, shingles, root, links = group["id"], group["component"].to_numpy(), group["shingles"], {}, []

        def find(part: int) -> int:
            while root.get(part, part) != part:
                part = root[part]
            return part

        for i, rest in partners(group):
            for j in rest.tolist():
                a, b = find(component[i]), find(component[j])
                if a != b and _linked(shingles[i].as_buffer(), shingles[j].as_buffer(), similarity):
                    root[a] = b
                    links.append((ids[i].as_py(), ids[j].as_py()))
        return pa.table([pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["a", "b"])

    likely = inside.groupBy("bucket", "i", "j").applyInArrow(hopeful, inside.schema)
    return likely.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if the shingles they share are at least ``similarity``
    per cent of those either has. Returns the id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to. A document without words is linked with
    nothing. A null id comes back with a null component. Rows that repeat an id count
    as one document and come back as often as they occur.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = _sketches(docs, words).checkpoint()
    classes = sketches.where(F.col("same").isNotNull()).groupBy("same").agg(
        F.min(F.struct("id", "n", "registers")).alias("first")).select("same", "first.*").checkpoint()

    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))
    keyed = classes.select("id", F.posexplode(bands).alias("band", "bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        F.col("first") != F.col("last")).select("bucket").checkpoint()
    members = keyed.join(broadcast_if_small(shared), "bucket").checkpoint()
    needed = members.select("id").distinct().checkpoint()
    sets = map_rows(docs.join(broadcast_if_small(needed), "id", "left_semi"), "id long, shingles binary",
                    lambda: lambda key, text: (key, shingle_set(text, words).tobytes())).dropDuplicates(["id"]).checkpoint()

    parts = spark.createDataFrame([], "id long, component long")
    for turn in range(ROUNDS + 1):
        named = members.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
        links = _similar(_one_against_all(named, turn), classes, sets, similarity) if turn < ROUNDS \
            else _compare_components(named, classes, sets, similarity)
        parts = connected_components(links.union(parts.toDF("a", "b"))).checkpoint()

    found = classes.select("same", "id").join(parts, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component")).checkpoint()
    return sketches.select("id", "n", "same").join(found, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         similarity: int = SIMILARITY) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Documents without words stay. Rows that have no id, or share one, are told apart by
    their texts; of those equal in both, one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    shared = docs.groupBy(F.col(id_col).alias("__id")).count().where(
        F.col("__id").isNull() | (F.col("count") > 1)).select("__id").checkpoint()
    # Large keys, so that a row with an id of its own is kept rather than these.
    own = F.xxhash64(id_col, F.coalesce(text_col, F.lit(""))).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    repeats = not shared.isEmpty()
    keyed = docs.withColumn("__key", F.col(id_col).cast("long")) if not repeats else docs.join(
        broadcast_if_small(shared), F.col(id_col).eqNullSafe(F.col("__id")), "left").withColumn(
        "__key", F.when(F.col(id_col).isNull() | F.col("__id").isNotNull(), own).otherwise(F.col(id_col).cast("long")))
    found = find_near_duplicates(keyed, "__key", text_col, words, similarity)
    dropped = found.where(F.col("__key") != F.col("component_id")).select("__key").distinct().checkpoint()
    kept = keyed.join(broadcast_if_small(dropped), "__key", "left_anti")
    if repeats:
        single = F.col("__key") < (1 << 62)
        kept = kept.where(single).unionAll(kept.where(~single).dropDuplicates(["__key"]))
    return kept.select(*columns)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shingles of two words, and whether it is the one to keep."""
    found = find_near_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
