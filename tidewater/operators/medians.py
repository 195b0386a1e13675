"""Exact medians per group without holding a whole group in one task.

Spark's exact ``median`` keeps every value of a group in one aggregation
buffer. Here the values are narrowed first:

1. One aggregation per group gives the count ``n`` and, from a mergeable
   quantile sketch, two values ``lo`` and ``hi`` whose ranks lie a few
   sketch errors below and above the middle. Groups of at most
   ``small_group`` values use their minimum and maximum instead, so the
   bracket is exact for them whatever the sketch does.
2. The values are joined to their group's bracket. Values below ``lo`` are
   only counted; values inside the bracket are counted per distinct value.
3. The two middle ranks are found by walking the sorted distinct values of
   the bracket from the count below it.

Only the distinct values inside a bracket (about ``6 n / accuracy`` for a
large group) meet in one task, so a group of any size is handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
SMALL_GROUP = 100_000

# Value at 1-based rank ``k`` in sorted (v, cnt) pairs, starting from ``below``
# values that lie under the first pair.
_AT_RANK = """aggregate(cands, named_struct('cum', CAST(below AS BIGINT), 'val', CAST(NULL AS DOUBLE)),
    (acc, x) -> named_struct('cum', acc.cum + x.cnt,
                             'val', IF(acc.val IS NULL AND acc.cum + x.cnt >= {k}, x.v, acc.val)),
    acc -> acc.val)"""


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median",
                 accuracy: int = ACCURACY, small_group: int = SMALL_GROUP) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values
    for an even count); NULL values are ignored, empty groups give no row."""
    eps = 1.0 / accuracy
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    bounds = (v.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
                   F.percentile_approx("_v", [max(0.0, 0.5 - 3 * eps), min(1.0, 0.5 + 3 * eps)],
                                       accuracy).alias("_b")))
    small = F.col("n") <= small_group
    bounds = bounds.select(*keys, "n",
                           F.when(small, F.col("_min")).otherwise(F.col("_b")[0]).alias("lo"),
                           F.when(small, F.col("_max")).otherwise(F.col("_b")[1]).alias("hi"))
    joined = v.join(bounds, keys, "inner")
    below = joined.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("lo")).alias("below"))
    inside = (joined.filter(F.col("_v").between(F.col("lo"), F.col("hi")))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("cnt"))
              .groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(F.col("_v").alias("v"), F.col("cnt")))).alias("cands")))
    ranked = bounds.join(below, keys).join(inside, keys)
    k_low = "CAST((n + 1) DIV 2 AS BIGINT)"
    k_high = "CAST(n DIV 2 + 1 AS BIGINT)"
    low = F.expr(_AT_RANK.format(k=k_low))
    high = F.expr(_AT_RANK.format(k=k_high))
    return ranked.select(*keys, ((low + high) / 2).alias(alias))
