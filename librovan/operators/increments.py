"""Merging a later batch of extract rows into stored tables without a full reload.

Every load that keeps "the minimum" or "the earliest" per key is a mergeable
aggregate, so a batch merges by aggregating it alone and combining the
result with the stored aggregate for the keys it touches; untouched keys are
carried over as stored.  Two values are not recoverable from the typed tables
alone and are stored beside them: the language actually found for each
edition (before the 'Spanish' default), and each user's ordering struct
(earliest day first).  Loans and posts are rebuilt only for the users whose
home changed and for the batch's own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.functions.defaults import apply_defaults, default_of
from librovan.functions.text import clean
from librovan.operators import normalize as N


def _merge_min(stored: DataFrame, batch: DataFrame, keys: list[str], maxes: tuple[str, ...] = ()) -> DataFrame:
    """Per key, the minimum (or maximum, for ``maxes``) of each other column over both inputs.

    Each input has one row per key, so one join brings the two values together.
    """
    new = batch.select(*keys, *[F.col(c).alias(f"new_{c}") for c in stored.columns if c not in keys])
    return stored.join(new, keys, "full").select(
        [c if c in keys else (F.greatest if c in maxes else F.least)(c, f"new_{c}").alias(c) for c in stored.columns]
    )


# ---------------------------------------------------------------- catalogue


def edition_parts(acervus: DataFrame) -> DataFrame:
    """Per ISBN, the minimum of every attribute, with the language as found (no default)."""
    keyed = acervus.select(
        clean("isbn").alias("isbn"),
        clean("main_language").alias("language"),
        *[clean(src).alias(dst) for dst, src in N.EDITION_ATTRIBUTES],
    ).where(F.col("isbn").isNotNull())
    return keyed.groupBy("isbn").agg(
        F.min("language").alias("language"), *[F.min(dst).alias(dst) for dst, _ in N.EDITION_ATTRIBUTES]
    )


def finish_editions(parts: DataFrame) -> DataFrame:
    return N.conform(parts.withColumn("language", F.coalesce("language", default_of("editions", "language"))), "editions")


def merge_catalogue(
    books: DataFrame, edition_state: DataFrame, copies: DataFrame, batch: DataFrame
) -> dict[str, DataFrame]:
    """Books, edition state (language as found) and copies after merging ``batch``.

    ``finish_editions`` makes the editions from their state, best once that is written.
    """
    new_copies = copies.unionByName(N.load_copies(batch).join(copies, ["signature", "isbn"], "left_anti")).distinct()
    return {
        "books": _merge_min(books, N.load_books(batch), ["title", "author"]),
        "edition_state": _merge_min(edition_state, edition_parts(batch), ["isbn"]),
        "copies": new_copies,
    }


# ---------------------------------------------------------------- loans


def user_state(raw_loans: DataFrame, busstops: DataFrame) -> DataFrame:
    """Per user, the struct that orders candidate home rows (earliest day first)."""
    matched = N.borrower_rows(raw_loans).where(F.col("user_id").isNotNull()).join(
        N.stop_days(busstops), ["town", "day"], "inner"
    )
    order = ["day", "town", "province", "type", *N.USER_DETAIL]
    return matched.groupBy("user_id").agg(F.min(F.struct(*order)).alias("m"))


def finish_users(state: DataFrame) -> DataFrame:
    return N.conform(apply_defaults(state.select("user_id", "m.*"), "users"), "users")


def loan_candidates(raw_loans: DataFrame) -> DataFrame:
    """Typed loan fields of the extract rows, before homes and references are checked."""
    return N.loan_rows(raw_loans).distinct()


def post_candidates(raw_loans: DataFrame) -> DataFrame:
    return N.post_rows(raw_loans).where(F.col("text").isNotNull()).distinct()


def _null_safe_anti(df: DataFrame, other: DataFrame) -> DataFrame:
    cond = None
    for c in df.columns:
        part = df[c].eqNullSafe(other[c])
        cond = part if cond is None else cond & part
    return df.join(other, cond, "left_anti")


def build_loans(cands: DataFrame, users: DataFrame, services: DataFrame, copies: DataFrame) -> DataFrame:
    homes = users.select("user_id", "town", "province")
    served = services.select(F.col("taskdate").alias("stopdate"), "town", "province").distinct()
    rows = (
        cands.join(homes, "user_id")
        .withColumn("type", F.lit("L"))
        .join(served, ["stopdate", "town", "province"], "left_semi")
        .join(copies.select("signature").distinct(), "signature", "left_semi")
    )
    return N.conform(rows, "loans")


def merge_loans(
    stored: dict[str, DataFrame], batch: DataFrame, busstops: DataFrame, services: DataFrame, copies: DataFrame
) -> dict[str, DataFrame]:
    """Users, loans and posts after merging a batch of loan-extract rows.

    ``stored`` holds user_state, users, loans, loan_candidates, post_candidates and posts.
    """
    state = _merge_min_struct(stored["user_state"], user_state(batch, busstops))
    users = finish_users(state)
    old_home = stored["users"].select("user_id", F.col("town").alias("_t"), F.col("province").alias("_p"))
    moved = (
        users.join(old_home, "user_id", "left")
        .where(F.col("_t").isNull() | ~F.col("_t").eqNullSafe(F.col("town")) | ~F.col("_p").eqNullSafe(F.col("province")))
        .select("user_id")
    )
    cands = stored["loan_candidates"].unionByName(loan_candidates(batch)).distinct()
    kept = N.conform(stored["loans"].join(moved, "user_id", "left_anti"), "loans")
    rebuilt = build_loans(cands.join(moved, "user_id", "left_semi"), users, services, copies)
    from_batch = build_loans(loan_candidates(batch).join(moved, "user_id", "left_anti"), users, services, copies)
    added = _null_safe_anti(rebuilt.unionByName(from_batch).distinct(), kept)
    loans = kept.unionByName(added)
    post_cands = stored["post_candidates"].unionByName(post_candidates(batch)).distinct()
    keys = loans.select("signature", "user_id", "stopdate").distinct()
    posts = N.conform(post_cands.join(keys, ["signature", "user_id", "stopdate"], "left_semi"), "posts")
    return {
        "user_state": state,
        "users": users,
        "loan_candidates": cands,
        "loans": loans,
        "post_candidates": post_cands,
        "posts": posts,
    }


def _merge_min_struct(stored: DataFrame, batch: DataFrame) -> DataFrame:
    touched = batch.select("user_id").distinct()
    merged = (
        stored.join(touched, "user_id", "left_semi").unionByName(batch)
        .groupBy("user_id").agg(F.min("m").alias("m"))
    )
    return stored.join(touched, "user_id", "left_anti").unionByName(merged).select(stored.columns)
