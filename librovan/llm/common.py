"""Helpers shared by the text operators: Arrow batches in pieces, and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librovan.sources.tables import work_root

PIECE_ROWS = 256


def documents(docs: DataFrame) -> DataFrame:
    """The id and text of every document, whatever other columns there are."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` under the key of its document: key, row (all its columns).

    The key is the doc_id, which several rows may share.  Each row without one
    is a document of its own: these rows are stored with keys that count down
    from the largest long, so they come after all others.
    """
    doc_id = F.col("doc_id").cast("long")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    unnamed = docs.where(doc_id.isNull()).select((F.lit(2**63 - 1) - F.monotonically_increasing_id()).alias("key"), row)
    return docs.where(doc_id.isNotNull()).select(doc_id.alias("key"), row).unionAll(stored(docs.sparkSession, unnamed, "unnamed"))


def pieces(batches: Iterable[pa.RecordBatch], rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are Python strings at any time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_pieces(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, rows: int = PIECE_ROWS) -> DataFrame:
    """Apply a function of one small Arrow batch to all rows."""

    def run(batches):
        for piece in pieces(batches, rows):
            yield function(piece)

    return df.mapInArrow(run, schema)


def stored(spark: SparkSession, df: DataFrame, label: str, options: dict[str, int] | None = None) -> DataFrame:
    """Write a table to the shared work folder and read it back; the new plan starts at the files."""
    path = f"{work_root(spark)}/librovan/{label}-{uuid.uuid4().hex[:12]}"
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
