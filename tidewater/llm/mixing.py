"""Mix sources to target weights by hash thresholds.

Each source gets a budget of words. Whole copies of the source are taken as far as
they fit; the rest is filled with the documents whose hash lies below a threshold.
The threshold is found without sorting documents: words are summed by source and
hash bucket, the bucket in which the budget ends is split into finer buckets, and
so on. Thresholds are nested: a larger budget keeps every document of a smaller one.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import broadcast_if_small, table
from tidewater.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BITS, LEVELS = 12, 4


def size_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", into: str = "sized") -> DataFrame:
    """Add a struct column: ``source``, ``size`` in words (null text: 0) and ``draw``.

    ``draw`` is a hash of id, source and size, the same in every run.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), "[ \\t-\\r]+"), "")
    keep = [F.col(f"`{c}`") for c in docs.columns if c != into]
    sized = docs.select(*keep, F.struct(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                                        F.size(words).cast("long").alias("size")).alias(into))
    draw = F.shiftrightunsigned(F.xxhash64(f"{into}.id", f"{into}.source", f"{into}.size"), 64 - BITS * LEVELS)
    return sized.withColumn(into, F.struct(f"{into}.source", f"{into}.size", draw.alias("draw")))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the
    total by them. A target ends at ``max_copies`` times its source; what is above
    goes to the others by weight, until none is above.
    """
    everything = Window.partitionBy()
    numbered = sources.withColumn(
        "n", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    limit = F.col("source_size") * float(max_copies)
    weighed = numbered.withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.col("n") - 1) % len(weights))
    ).withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    # In the order in which sources fill up: the level that the rest would reach.
    order = everything.orderBy("full_at", "n")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    reached = weighed.withColumn("level", level)
    level = F.coalesce(F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything), F.lit(0.0))
    return reached.withColumn("target", F.least("limit", level * F.col("weight"))).select(
        "source", "source_size", "target", F.col("n").alias("number"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``copies`` and the hash bound ``below``.

    ``sized`` has ``source``, ``size`` and ``draw``. A source is taken ``copies`` times
    whole, and its documents with ``draw < below`` once more. The documents between
    the budget and the threshold are at most those of one finest bucket. A source without
    words has the target 0; without rows there is no plan.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(totals, weights, max_copies).withColumn("copies", copies.cast("int")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn(
        "prefix", F.lit(0).cast("long")).checkpoint()
    numbers = plan.select(F.col("source").alias("__source"), "number")
    rows = sized.join(broadcast_if_small(numbers), F.col("source").eqNullSafe(F.col("__source"))).select(
        "number", "size", "draw")
    # Words already below the prefix are taken off "rest" level by level.
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = rows.join(broadcast_if_small(plan.select("number", "prefix")), "number").where(
            F.shiftrightunsigned("draw", shift + BITS) == F.col("prefix"))
        sums = inside.groupBy("number", F.shiftrightunsigned("draw", shift).alias("bucket")).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
        ends = sums.withColumn("upto", upto).join(broadcast_if_small(plan.select("number", "rest")), "number").where(
            F.col("upto") >= F.col("rest")).groupBy("number").agg(
            F.min(F.struct("bucket", "upto", "words")).alias("end"))
        plan = plan.join(ends, "number", "left").select(
            *[c for c in plan.columns if c not in ("rest", "prefix", "words")],
            (F.col("rest") - F.coalesce(F.col("end.upto") - F.col("end.words"), F.lit(0))).alias("rest"),
            F.coalesce("end.bucket", F.lit(0)).alias("prefix"),
            F.coalesce("end.words", F.lit(0)).alias("words")).checkpoint()
    # The last bucket counts if that brings the words taken nearer to the target.
    return plan.select("source", "source_size", "target", "copies",
                       (F.col("prefix") + (2 * F.col("rest") > F.col("words")).cast("long")).alias("below"))


def apply_mix(docs: DataFrame, plan: DataFrame, sized: str = "sized", into: str = "mix") -> DataFrame:
    """Add a struct column: ``source_size``, ``target`` and how often the mix ``takes`` the document."""
    plan = plan.select(F.struct(*plan.columns).alias("__plan"))
    takes = F.col("__plan.copies") + (F.col(f"{sized}.draw") < F.col("__plan.below")).cast("int")
    keep = [F.col(f"`{c}`") for c in docs.columns if c != into]
    return docs.join(broadcast_if_small(plan), F.col(f"{sized}.source").eqNullSafe(F.col("__plan.source"))).select(
        *keep, F.struct("__plan.source_size", "__plan.target", takes.alias("takes")).alias(into))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns as they were.

    The texts are read twice: for the sizes, which every level of the plan uses, and for
    the documents taken. A null source is a source like any other; null and empty texts
    have no words and are taken by their hash too. Rows equal in id, source and size are
    taken or left together, so a source made of repeats may miss its target by as much as
    they weigh. Without documents the mix is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = size_documents(docs, id_col, text_col, source_col, "__sized")
    mixed = apply_mix(sized, plan_mix(sized.select("__sized.*").checkpoint()), "__sized", "__mix")
    return mixed.where("__mix.takes > 0").withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.takes")))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, tables_dir, "documents", "doc_id", "source", "text")
    sized = size_documents(docs).select("doc_id", "sized").checkpoint()
    mixed = apply_mix(sized, plan_mix(sized.select("sized.*")))
    return mixed.select("doc_id", "sized.size", "mix.source_size", "mix.target",
                        (F.col("sized.size") * F.col("mix.takes")).alias("taken"))
