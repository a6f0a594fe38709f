"""The text operators applied to whole tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librovan.llm.bpe import encode_documents
from librovan.llm.decontaminate import benchmark_matches
from librovan.llm.html_text import visible_text
from librovan.llm.language import predict_languages, train_languages
from librovan.llm.near_duplicates import near_duplicates
from librovan.llm.nearest import nearest_vectors
from librovan.llm.quality import GradeModel, grade_documents, train_grades
from librovan.llm.sharding import deal_into_shards
from librovan.llm.substrings import drop_repeated_passages
from librovan.llm.token_alignment import align_tokens

#: Grade of text that is fit for training; 0 is junk, 1 is toxic but well formed.
GOOD = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(docs: DataFrame, labels: DataFrame) -> GradeModel | None:
    """Learn grades from labels (quality and toxic, each 0 or 1)."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, GOOD)
    return train_grades(docs, labels.select("doc_id", grade.alias("grade")))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, the probability that it is good, and whether to keep it."""
    docs = _table(spark, data_dir, "documents")
    graded = grade_documents(docs.select("doc_id", "text"), quality_model(docs, _table(spark, data_dir, "labels")), GOOD)
    return graded.select("doc_id", "expected_grade", "tail_probability", F.col("selected").alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return drop_repeated_passages(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return encode_documents(_table(spark, data_dir, "documents"))


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item."""
    return benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents, by id, is never learnt from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    counts = train_languages(docs.where(~F.coalesce(held_out, F.lit(False))).select("text", "lang"))
    return predict_languages(docs, counts).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every embedding whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(_table(spark, data_dir, "pages"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, aligned, with how common the linked pairs are."""
    return align_tokens(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of equal length with the same mixture of sources."""
    text = F.coalesce("row.text", F.lit(""))
    return deal_into_shards(_table(spark, data_dir, "documents"), 24).select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
