"""Reactions to changed rows, applied to whole change tables.

* read counts: each inserted loan adds one read to its book;
* post screening: posts by library (institutional) users or unknown users are refused;
* withdrawal stamps: a copy entering condition D is stamped with the change time.

The withdrawal stamp needs each change's predecessor.  Instead of a window
over every copy's history (one task per copy, which a very active copy would
overload) it is found with three grouped aggregations, each combined map-side:
the last change into D, the last non-D change before it, and the first D
change after that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.schema import CONDITIONS

SCREEN_CODES = {"library_user": -20001, "unknown_user": -20002}


def signature_books(copies: DataFrame, editions: DataFrame) -> DataFrame:
    """The single book (title, author) each signature leads to; signatures leading to
    several editions are left out."""
    return (
        copies.select("signature", "isbn")
        .join(editions.select("isbn", "title", "author"), "isbn")
        .groupBy("signature")
        .agg(
            F.count_distinct("isbn").alias("_n"),
            F.min(F.struct("title", "author")).alias("_b"),
        )
        .where(F.col("_n") == 1)
        .select("signature", "_b.title", "_b.author")
    )


def update_read_counts(
    books: DataFrame, new_loans: DataFrame, copies: DataFrame, editions: DataFrame
) -> DataFrame:
    """Books with ``lecturas`` raised by one per new loan row of one of their copies.

    A missing or NULL counter counts as 0; loans of unknown copies are skipped.
    """
    reads = (
        new_loans.select("signature")
        .join(signature_books(copies, editions), "signature")
        .groupBy("title", "author")
        .agg(F.count(F.lit(1)).alias("_reads"))
    )
    if "lecturas" not in books.columns:
        books = books.withColumn("lecturas", F.lit(0).cast("long"))
    return (
        books.join(reads, ["title", "author"], "left")
        .withColumn(
            "lecturas",
            (F.coalesce(F.col("lecturas"), F.lit(0)) + F.coalesce(F.col("_reads"), F.lit(0))).cast("long"),
        )
        .drop("_reads")
    )


def screen_posts(posts: DataFrame, users: DataFrame, id_col: str = "submission_id") -> DataFrame:
    """Refuse posts by library users (-20001) and by unknown users (-20002)."""
    u = users.select("user_id", F.col("type").alias("_type")).withColumn("_known", F.lit(True))
    df = posts.join(u, "user_id", "left")
    status = F.when(F.col("_known").isNull() | (F.col("_type") == "L"), "rejected").otherwise("accepted")
    code = (
        F.when(F.col("_known").isNull(), F.lit(SCREEN_CODES["unknown_user"]))
        .when(F.col("_type") == "L", F.lit(SCREEN_CODES["library_user"]))
        .cast("int")
    )
    return df.withColumn("status", status).withColumn("code", code).drop("_type", "_known")


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by change_id; return (valid changes, rejected changes with a reason)."""
    once = changes.dropDuplicates(["change_id"])
    bad = F.col("condition").isNotNull() & ~F.col("condition").isin(CONDITIONS)
    return once.where(~bad), once.where(bad).withColumn("reason", F.lit("invalid_condition"))


def stamp_deregistration(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid condition changes in (change_ts, change_id) order to every copies row.

    NULL condition or comments mean unchanged.  Moving from any condition but
    D to D stamps ``deregistered`` with the change time; staying in D keeps the
    stamp, leaving D keeps it, re-entering D overwrites it.
    """
    valid, _ = split_changes(changes)
    ch = valid.join(copies.select("signature").distinct(), "signature", "left_semi").withColumn(
        "_o", F.struct("change_ts", "change_id")
    )
    is_d = F.col("condition") == "D"
    not_d = F.col("condition").isNotNull() & (F.col("condition") != "D")
    # Pass 1: final values and the last change into D.
    last = ch.groupBy("signature").agg(
        F.max(F.when(F.col("condition").isNotNull(), F.struct("_o", "condition"))).alias("_lc"),
        F.max(F.when(F.col("comments").isNotNull(), F.struct("_o", "comments"))).alias("_lm"),
        F.max(F.when(is_d, F.col("_o"))).alias("_q"),
        F.min(F.when(is_d, F.col("_o"))).alias("_first_d"),
    )
    # Pass 2: the last non-D change before the last D change.
    p2 = (
        ch.join(last.select("signature", "_q").where(F.col("_q").isNotNull()), "signature")
        .groupBy("signature")
        .agg(F.max(F.when(not_d & (F.col("_o") < F.col("_q")), F.col("_o"))).alias("_p"))
    )
    # Pass 3: the first D change after it, i.e. the last entry into D.
    entry = (
        ch.join(p2.where(F.col("_p").isNotNull()), "signature")
        .groupBy("signature")
        .agg(F.min(F.when(is_d & (F.col("_o") > F.col("_p")), F.col("_o"))).alias("_entry"))
    )
    summary = last.join(p2, "signature", "left").join(entry, "signature", "left")
    df = copies.join(summary, "signature", "left")
    stamp = (
        F.when(F.col("_q").isNull(), F.col("deregistered"))
        .when(F.col("_p").isNotNull(), F.col("_entry.change_ts"))
        .when(F.coalesce(F.col("condition"), F.lit("")) != "D", F.col("_first_d.change_ts"))
        .otherwise(F.col("deregistered"))
    )
    return df.select(
        "signature",
        "isbn",
        F.coalesce(F.col("_lc.condition"), F.col("condition")).alias("condition"),
        F.coalesce(F.col("_lm.comments"), F.col("comments")).alias("comments"),
        stamp.cast("timestamp_ntz").alias("deregistered"),
    )
