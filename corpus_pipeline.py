"""From raw documents to token ids: select, de-duplicate, decontaminate, encode.

Each stage takes what the one before it kept; all but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librovan.llm.bpe import encode_documents
from librovan.llm.common import stored
from librovan.llm.decontaminate import without_benchmark_text
from librovan.llm.near_duplicates import without_near_duplicates
from librovan.llm.quality import grade_documents
from librovan.llm.queries import GOOD, quality_model
from librovan.llm.substrings import drop_repeated_passages


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents, as learnt from the labelled ones."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return grade_documents(docs, model, GOOD).where("selected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which no word is left go."""
    cut = drop_repeated_passages(docs).where("removed_words = 0 or text rlike '[^ \\t-\\r]'")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with digests of the ids and the decoded text."""
    return encode_documents(docs, keep_texts=True).drop("decoded")


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, sf_dir), f"stage-{number + 1}")
    return docs
