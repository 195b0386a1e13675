"""Quality rules judged by document and by the source a document comes from.

Hard rules reject a document by itself. The limits of the soft rules depend on its
source: wide where documents seldom fail rules, so that only gross cases go, and
narrower the more of them do. The share of failing documents of each source is shrunk
towards the overall share with a beta prior fitted to all sources, so a source
with few documents is not judged by chance. A document that fails no rule is
always kept.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import fence
from tidewater.llm.common import broadcast_if_small, table
from tidewater.session import ensure_checkpoint_dir

SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED = 0.5      # share of words inside a three-word window that occurs again

# Soft limits: in a source without failing documents, and from POOR_SOURCE_RATE on.
MAX_DUP_LINES = (1.0, 0.3)      # duplicated lines per line with a word
MAX_SYMBOLS = (0.3, 0.1)        # symbols per word
MIN_WORD_LENGTH = (1.5, 2.5)
MAX_WORD_LENGTH = (30.0, 12.0)
POOR_SOURCE_RATE = 0.5          # shrunk share of failing documents

# Strength of the prior, in documents, when the sources do not differ measurably.
MAX_PRIOR = 10_000.0


def measure_documents(docs: DataFrame, text_col: str = "text", into: str = "measures") -> DataFrame:
    """Add one struct column with the counts the rules use.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line), ``n_lines``
    (lines with a word) and ``n_repeat_words`` (words inside a three-word window
    found twice or more). A null text counts as empty. A column named ``into`` is
    replaced; other columns are carried along.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c != into]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    split = fence(docs.select(F.struct(*keep).alias("row"), text.alias("text"), words.alias("words")))
    n = F.size("words")
    windows = F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = fence(split.select(
        "row", n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"), windows.alias("windows")))
    # Windows sorted by content: equal neighbours repeat, and give back where they stand.
    ordered = fence(counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))))))
    repeated = F.sort_array(F.transform(
        F.filter("windows", lambda w, i: (F.get("windows", i - 1)["window"] == w["window"])
                 | (F.get("windows", i + 1)["window"] == w["window"])), lambda w: w["at"]))
    placed = fence(ordered.withColumn("windows", repeated))
    # Each repeated window covers three words, or fewer where the next one overlaps it.
    covered = F.aggregate("windows", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                          lambda seen, at: F.struct(
                              at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
                          lambda seen: seen["n"])
    return placed.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).alias(into))


def hard_failure(measures: str = "measures"):
    """Whether a document fails by itself: too few words, or mostly repeated ones."""
    m = F.col(measures)
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > round(100 * MAX_REPEATED) * m["n_words"])


def soft_failure(measures: str = "measures", source_rate=None):
    """Whether a document looks doubtful: repeated lines, many symbols, odd word lengths.

    ``source_rate`` is a column with the share of failing documents of its source; the
    limits move with it. Without it the narrowest limits hold.
    """
    ease = F.lit(0.0) if source_rate is None else F.greatest(F.lit(0.0), 1 - source_rate / POOR_SOURCE_RATE)

    def limit(bounds):
        wide, narrow = bounds
        return narrow + (wide - narrow) * ease

    m = F.col(measures)
    n = F.greatest(m["n_words"], F.lit(1))
    length = m["word_chars"] / n
    return ((m["n_dup_lines"] > limit(MAX_DUP_LINES) * m["n_lines"]) | (m["n_symbols"] > limit(MAX_SYMBOLS) * n)
            | (length < limit(MIN_WORD_LENGTH)) | (length > limit(MAX_WORD_LENGTH)))


def source_rates(measured: DataFrame, source_col: str = "source", measures: str = "measures") -> DataFrame:
    """Share of failing documents of every source, shrunk by an empirical beta prior.

    Returns ``source``, ``n_docs``, ``n_failed`` and ``rate``; null is a source like
    any other. The prior's mean is the overall share, its strength follows from how
    much the sources' shares vary.
    """
    failed = hard_failure(measures) | soft_failure(measures)
    sources = measured.groupBy(F.col(source_col).alias("source")).agg(
        F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed")).checkpoint()
    share = F.col("n_failed") / F.col("n_docs")
    total = sources.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("failed"),
                        F.sum(F.col("n_docs") * share * share).alias("squares")).first()
    mean = (total.failed or 0) / (total.n or 1)
    spread = (total.squares or 0.0) / (total.n or 1) - mean * mean
    prior = min(MAX_PRIOR, max(1.0, mean * (1 - mean) / spread - 1)) if spread > 1e-12 else MAX_PRIOR
    return sources.withColumn("rate", (F.col("n_failed") + prior * mean) / (F.col("n_docs") + prior))


def judge_documents(measured: DataFrame, source_col: str = "source", measures: str = "measures",
                    into: str = "verdict") -> DataFrame:
    """Add a struct column with ``base_failed``, ``source_rate`` and ``kept``.

    ``measured`` comes from :func:`measure_documents` and is read twice: once for the
    rates of the sources, once for the verdicts. A null source is a source like any other,
    repeated rows count and come back as often as they occur, no rows give no rows.
    """
    ensure_checkpoint_dir(measured.sparkSession)
    rates = source_rates(measured, source_col, measures).select(
        F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    base = hard_failure(measures)
    doubtful = soft_failure(measures, F.col("__rate"))
    keep = [F.col(f"`{c}`") for c in measured.columns if c != into]
    return measured.join(
        broadcast_if_small(rates), F.col(source_col).eqNullSafe(F.col("__source")), "left").select(
        *keep, F.struct(base.alias("base_failed"), F.col("__rate").alias("source_rate"),
                        (~base & ~doubtful).alias("kept")).alias(into))


def keep_good_documents(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that pass, with their columns as they were.

    Measuring costs far more than storing, so the measured documents are stored once and
    then read for the rates and for the verdicts. Null and empty texts have too few words
    and go; repeated rows stay or go together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = measure_documents(docs, text_col, "__measures").checkpoint()
    return judge_documents(measured, source_col, "__measures", "__verdict").where(
        "__verdict.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    ensure_checkpoint_dir(spark)
    docs = table(spark, tables_dir, "documents", "doc_id", "source", "text")
    measured = measure_documents(docs).drop("text").checkpoint()
    judged = judge_documents(measured)
    return judged.select(
        "doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "verdict.base_failed", "verdict.kept", "verdict.source_rate")
