"""Approximate nearest neighbours by multiprobe p-stable hashing.

The largest inner product becomes the smallest distance once every vector gets one
more coordinate that brings all of them to the same length. A table cuts space into
cells by a few Gaussian projections, each divided into stretches of equal width. For
a query, the chance that a near vector lies in a cell follows from where the query's
projections stand between the cuts. Cells are visited from the likeliest on, until
the chances add up to ``coverage``; the candidates of all tables are then ranked by
their exact inner products. How near the neighbours are is judged from a sample first. A
query whose neighbours turn out to be farther visits the cells that this adds.

Cells are matched as blocks: a full cell is split into chunks of bounded size, and a
task multiplies one chunk of vectors with one chunk of queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, table
from tidewater.session import ensure_checkpoint_dir

TABLES = 2
WIDTH = 2.5             # of a stretch, in standard deviations of a projection
COVERAGE = 0.8          # per table: together the tables miss one neighbour in 25
SAMPLE = 4096           # vectors from which the distance of near neighbours is judged
FUNCTIONS = (3, 12)     # projections of a table: the fewest and the most
CELL_VECTORS = 8192     # vectors that a cell holds on average, if the projections suffice
LEAST_CHANCE = 1e-6     # of a cell that is visited: so there are fewer than a million
SENT = 65536            # rows of a batch sent to the cells, about
CHUNK = 16384           # vectors of a cell that one task takes at a time, about; likewise queries

_STEPS = np.linspace(-6, 6, 2401)
_NORMAL = np.array([NormalDist().cdf(x) for x in _STEPS])


class CellHash:
    """The projections of all tables, and the cells that vectors and queries belong to."""

    def __init__(self, dimensions: int, functions: int, longest: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.axes = rng.normal(size=(TABLES, dimensions + 1, functions))
        self.longest = longest
        self.radix = 16 ** np.arange(functions, dtype=np.int64)

    def _code(self, number: int, cells: np.ndarray) -> np.ndarray:
        return (np.clip(cells, -8, 7).astype(np.int64) + 8) @ self.radix * TABLES + number

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Cell of each vector in each table."""
        x = vectors / self.longest
        x = np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])
        return np.column_stack([self._code(t, np.floor(x @ a / WIDTH)) for t, a in enumerate(self.axes)])

    def probes(self, query: np.ndarray, near: float, coverage: float) -> np.ndarray:
        """Cells to visit in all tables for neighbours whose cosine to the query is ``near``."""
        unit = np.append(query / np.linalg.norm(query), 0.0)
        near = min(max(near, 0.0), 0.999)
        spread = (1 - near * near) ** 0.5
        found = []
        for number, axes in enumerate(self.axes):
            chance, cells = np.ones(1), np.zeros((1, 0), np.int64)
            for middle in unit @ axes * near:
                stretch = np.arange(-3, 4)
                share = np.diff(np.interp((stretch * WIDTH - middle) / spread, _STEPS, _NORMAL))
                chance = np.outer(chance, share).ravel()
                cells = np.column_stack([np.repeat(cells, len(share), axis=0), np.tile(stretch[:-1], len(cells))])
                chance, cells = chance[chance > LEAST_CHANCE], cells[chance > LEAST_CHANCE]
            order = np.argsort(-chance, kind="stable")
            order = order[: np.searchsorted(np.cumsum(chance[order]), coverage) + 1]
            found.append(self._code(number, cells[order]))
        return np.concatenate(found)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and vector in double precision, without vectors that cannot be compared.

    Left out are null ids and vectors, vectors with null, NaN or infinite components,
    zero vectors, and those whose length is not the most frequent one.
    """
    v = F.col("v")
    fine = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & fine & F.exists(v, lambda x: x != 0))
    size = rows.agg(F.mode(F.size("v"), True)).first()[0]
    return rows.where(F.size("v") == F.lit(size))


def nearest_neighbors(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                      vector_col: str = "embedding", coverage: float = COVERAGE) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    ``is_query`` is a condition on ``id_col``; every other vector is a candidate, and so
    are the other queries. Returns ``query_id``, ``rank`` (from 1), the id and ``score``
    (exact, in double precision); equal scores go by the smaller id. Vectors that
    :func:`usable_vectors` leaves out take no part. Rows that repeat an id count as one
    vector; if they differ, the nearest counts. A query with fewer than ``k`` other
    vectors gets all of them. Other columns are not read.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = usable_vectors(vectors, id_col, vector_col).withColumn("norm", norm)
    kind = dict(rows.dtypes)["id"]
    about = rows.agg(F.count("*").alias("n"), F.max("norm").alias("longest"), F.max(F.size("v")).alias("size")).first()
    schema = f"query_id {kind}, rank int, `{id_col}` {kind}, score double"
    if not about.n:
        return spark.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "v").toPandas()
    hashing = CellHash(about.size, min(FUNCTIONS[1], max(FUNCTIONS[0], round(log2(about.n / CELL_VECTORS)))), about.longest)
    shared = spark.sparkContext.broadcast((hashing, sample["id"].to_numpy(), np.stack(sample["v"]), about.n))

    def pack(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)

    def spread(ids, cells: list[np.ndarray], matrix: np.ndarray) -> pa.RecordBatch:
        at = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([np.zeros(0, np.int64), *cells]), pa.int64()), ids.take(pa.array(at)),
            pa.array([r.tobytes() for r in matrix], pa.binary()).take(pa.array(at))], ["cell", "id", "vector"])

    def send(ids, cells: Iterable[np.ndarray], matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        held, first = [], 0
        for upto, some in enumerate(cells, 1):
            held.append(some)
            if upto == len(matrix) or sum(map(len, held)) >= SENT:
                yield spread(ids.slice(first, upto - first), held, matrix[first:upto])
                held, first = [], upto

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = pack(batch)
                yield spread(batch.column("id"), list(shared.value[0].cells(matrix)), matrix)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Parts of the queries, their vectors, and how near the sample lets their last neighbour be."""
        cells, sample_ids, sample, n = shared.value
        rank = max(1, ceil(k * len(sample) / n))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                matrix = pack(part)
                lengths = np.linalg.norm(matrix, axis=1) * cells.longest
                near = matrix @ sample.T / lengths[:, None]
                near[np.array(part.column("id").to_pylist())[:, None] == sample_ids] = -1
                yield part, matrix, lengths, -np.sort(-near, axis=1)[:, min(rank, len(sample)) - 1]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix, _, near in judged(batches):
            yield from send(part.column("id"), (
                shared.value[0].probes(q, s, coverage) for q, s in zip(matrix, near)), matrix)

    def probe_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Further cells: all, where too few neighbours were found, else those for the distance found."""
        probes = shared.value[0].probes
        for part, matrix, lengths, near in judged(batches):
            reached = part.column("worst").to_numpy(zero_copy_only=False) / lengths
            short = part.column("found").to_numpy() < k
            yield from send(part.column("id"), (
                np.setdiff1d(probes(q, 0.0, 1.0) if few else probes(q, min(r, s), coverage), probes(q, s, coverage))
                for q, s, r, few in zip(matrix, near, reached, short)), matrix)

    ddl = f"cell long, id {kind}, vector binary"
    points = rows.select("id", "v").mapInArrow(place, ddl).checkpoint()
    queries = rows.withColumnRenamed("id", id_col).where(is_query).select(F.col(id_col).alias("id"), "v")

    def chunks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))

    full = chunks(points, "point_chunks").checkpoint()

    def deal(side: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one chunk of its own side and meets every chunk of the other."""
        return side.join(broadcast_if_small(sizes), "cell").select(
            "cell", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)).alias(other), "id", "vector")

    def best(points: pa.Table, queries: pa.Table) -> pa.Table:
        points = points.group_by(["id", "vector"]).aggregate([])
        ids, names = np.array(points["id"].to_pylist()), np.array(queries["id"].to_pylist())
        found = [[], [], []]
        if len(ids) and len(names):
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], _matrix(points["vector"])[order]
            asking = _matrix(queries["vector"])
            wanted = k * int(np.unique(ids, return_counts=True)[1].max())
            for at in range(0, len(names), 256):
                own, block = names[at:at + 256], asking[at:at + 256]
                # Rounded, so that equal vectors tie whatever order a product is summed in.
                score = np.round(block @ matrix.T, 12)
                score[own[:, None] == ids] = -np.inf
                take = min(wanted, len(ids))
                top = np.argpartition(-score, take - 1, axis=1)[:, :take]
                bound = np.take_along_axis(score, top, 1).min(axis=1)
                for i in np.flatnonzero((score >= bound[:, None]).sum(axis=1) > take):
                    top[i] = np.argsort(-score[i], kind="stable")[:take]
                exact = (block[:, None, :] * matrix[top]).sum(axis=2)
                real = own[:, None] != ids[top]
                found[0].append(np.broadcast_to(own[:, None], top.shape)[real])
                found[1].append(ids[top][real])
                found[2].append(exact[real])
        flat = [np.concatenate(part).tolist() if part else [] for part in found]
        types = [points["id"].type, points["id"].type, pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(flat, types)], ["query_id", id_col, "score"])

    def search(asked: DataFrame) -> DataFrame:
        """The best of every chunk for the queries sent to its cell."""
        keys = ["cell", "point_chunks", "query_chunks"]
        sizes = full.join(chunks(asked, "query_chunks"), "cell").checkpoint()
        return deal(points, sizes, "point_chunks", "query_chunks").groupBy(*keys).cogroup(
            deal(asked, sizes, "query_chunks", "point_chunks").groupBy(*keys)).applyInArrow(
            best, f"query_id {kind}, `{id_col}` {kind}, score double")

    def ranked(pairs: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
        return pairs.groupBy("query_id", id_col).agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")

    first = ranked(search(queries.mapInArrow(probe, ddl).checkpoint())).checkpoint()
    reached = first.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("found"), F.min("score").alias("worst"))
    again = queries.join(reached, "id", "left").select(
        "id", "v", F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("worst", F.lit(0.0)).alias("worst"))
    return ranked(first.drop("rank").unionAll(search(again.mapInArrow(probe_again, ddl).checkpoint())))


def neighbor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth vector."""
    return nearest_neighbors(table(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
