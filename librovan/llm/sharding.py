"""Deal rows out into shards of equal length that each hold the whole collection's mixture.

The rows of every source are shuffled by a seeded hash and ranked; a row's
fractional rank is its place among its source's rows as a share of their
number.  Sorted by that share, every stretch of the collection holds each
source in proportion, so shards are consecutive stretches.

Neither a source nor the whole collection is ever sorted in one place.  Rows
fall into slices by hash for the first order and by fractional rank for the
second; a row's rank is its rank within the slice plus the rows counted in the
slices before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

#: Rows that are ranked together, on average.
SLICE_ROWS = 5_000


def _share(hashed: Column) -> Column:
    """A long hash as a number from 0 to 1."""
    return hashed / F.lit(2.0**64) + F.lit(0.5)


def _slice(share: Column, slices: int) -> Column:
    return F.least(F.floor(share * slices), F.lit(slices - 1)).cast("long")


def _ranked(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add the rank of every row within its group (from 0) and the group's size, given its ``slice``.

    Slices must follow each other in the same order as the rows.
    """
    counts = rows.groupBy(*group, "slice").agg(F.count("*").alias("rows"))
    every = Window.partitionBy(*group)
    before = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *group, "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(every).alias(f"{name}_rows")
    )
    within = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order)) - 1
    return rows.join(counts, [*group, "slice"]).withColumn(name, F.col("before") + within).drop("before", "slice")


def deal_into_shards(docs: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Deal all rows of ``docs`` out into shards whose lengths differ by one at most.

    Returns shard (from 0), slot (the row's place in its shard, from 0, without
    gaps) and row (a struct of all columns of ``docs``).  The rows a source has in
    a shard differ from an equal share by two at most, and by at most twice the
    number of sources times the source's share of all rows, as shards are cut
    by length.  Rows without a source count as one source.  The same rows and seed give the same
    shards, however the rows are stored; rows equal in every column are
    interchangeable.  With fewer rows than shards some shards are empty.
    """
    slices = 1 + docs.count() // SLICE_ROWS
    hashable = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, (MapType, VariantType))]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.xxhash64(F.lit(seed), F.col(f"`{source}`")).alias("stratum"),
        F.xxhash64(F.lit(seed), *hashable).alias("shuffled"),
    )
    rows = _ranked(rows.withColumn("slice", _slice(_share(F.col("shuffled")), slices)), ["stratum"], ["shuffled"], "rank")
    # Sources start at different places, so that many small ones do not share one fractional rank.
    share = (F.col("rank") + _share(F.col("stratum"))) / F.col("rank_rows")
    rows = rows.select("row", "stratum", "shuffled", share.alias("share")).withColumn("slice", _slice(F.col("share"), slices))
    rows = _ranked(rows.withColumn("all", F.lit(0)), ["all"], ["share", "stratum", "shuffled"], "place")
    shard = F.expr(f"place * {shards} div place_rows")
    first = F.expr(f"(shard * place_rows + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select(F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"), "row")
