"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


# Links that one task handles; a graph that has shrunk needs fewer tasks, files and shuffle blocks.
LINKS_PER_TASK = 20_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: columns ``id`` and ``component``.

    ``links`` has two id columns, ``a`` and ``b``; direction, repeats and links of a node
    to itself do not matter. Nodes without a link do not appear. Every step hangs the
    larger neighbours of a node, then the smaller ones, on the smallest of them, until
    each component is one star (alternating large-star and small-star steps).
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before, tasks = state, max(2, -(-state[0] // LINKS_PER_TASK))
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct().coalesce(tasks)
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where(F.col("v") != F.col("m")).select("v", "m")
        edges = small.union(smallest.select("u", "m")).toDF("u", "v").coalesce(tasks).distinct().coalesce(
            tasks).checkpoint()
