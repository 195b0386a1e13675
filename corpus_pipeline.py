"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as a table and read back as the next stage's ``docs``. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.bpe import encode_texts
from tidewater.llm.common import table
from tidewater.llm.mixing import mix_documents
from tidewater.llm.near_duplicates import drop_near_duplicates
from tidewater.llm.personal_data import redact_documents
from tidewater.llm.quality import keep_good_documents
from tidewater.session import job_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts; ``n_chars`` keeps the length of the original."""
    return redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", redact),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the last one's table."""
    out = job_output_dir(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
