"""Catalogue reports, lookups and profiles of the staging extracts.

The flagship report finds books printed in at least three languages whose
copies were never lent.  Language codes are cut from the language columns
with fixed 3-character chunks and unpivoted with one ``explode`` (one read of
the editions, not one per chunk); "never lent" is an anti-join at book level
against the books reached from loaned signatures, which touches each loan
once and never fans out copies x loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librovan.functions.text import (
    DAY_DASH,
    DAY_DOT,
    DAY_SLASH,
    TS_DOT,
    TS_SLASH,
    WHOLE_NUMBER,
    clean,
    concat_text,
    parse_day,
    parse_timestamp,
    rounded_number,
    valid_hour_minute,
)
from librovan.operators.normalize import BOOK_ATTRIBUTES
from librovan.schema import LOAN_DAYS


def edition_languages(editions: DataFrame) -> DataFrame:
    """Language codes per edition: the main language's first 3 characters plus up to
    three complete 3-character chunks of the alternates, cut blindly."""
    alt, n = F.col("alt_languages"), F.length("alt_languages")
    codes = F.array(
        F.substring("language", 1, 3),
        F.when(n >= 3, F.substring(alt, 1, 3)),
        F.when(n >= 6, F.substring(alt, 4, 3)),
        F.when(n >= 9, F.substring(alt, 7, 3)),
    )
    return (
        editions.select("title", "author", "isbn", F.explode(F.array_compact(codes)).alias("language"))
        .distinct()
    )


def multilingual_books(editions: DataFrame, min_languages: int = 3) -> DataFrame:
    """(title, author) groups of editions with at least ``min_languages`` distinct codes."""
    return (
        edition_languages(editions)
        .groupBy("title", "author")
        .agg(F.count_distinct("language").alias("language_count"))
        .where(F.col("language_count") >= min_languages)
    )


def loaned_books(editions: DataFrame, copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct (title, author) of editions with a copy that appears in loans."""
    loaned_sigs = loans.select("signature").distinct()
    loaned_isbns = copies.join(loaned_sigs, "signature", "left_semi").select("isbn").distinct()
    return editions.join(loaned_isbns, "isbn", "left_semi").select("title", "author").distinct()


def never_loaned_books(editions: DataFrame, copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Edition (title, author) pairs none of whose copies was ever lent or reserved."""
    books = editions.select("title", "author").distinct()
    lent = loaned_books(editions, copies, loans)
    cond = books["title"].eqNullSafe(lent["title"]) & books["author"].eqNullSafe(lent["author"])
    return books.join(lent, cond, "left_anti")


def unread_multilingual_books(
    editions: DataFrame, copies: DataFrame, loans: DataFrame, min_languages: int = 3
) -> DataFrame:
    """Multilingual books never borrowed, sorted by title and author."""
    return (
        multilingual_books(editions, min_languages)
        .join(never_loaned_books(editions, copies, loans), ["title", "author"], "inner")
        .select("title", "author", "language_count")
        .orderBy("title", "author")
    )


AWARD_WIDTH = 100


def award_lookup(books: DataFrame, queries: DataFrame) -> DataFrame:
    """For each award asked for: the text if exactly one book holds it, else 'error' and why."""
    holders = books.where(F.col("awards").isNotNull()).groupBy("awards").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0))
    status = (
        F.when(n == 0, "no_data")
        .when(n >= 2, "too_many_rows")
        .when(F.length("award") > AWARD_WIDTH, "too_long")
        .otherwise("ok")
    )
    return (
        queries.join(holders, queries["award"] == holders["awards"], "left")
        .withColumn("status", status)
        .select(
            "query_id",
            "award",
            F.when(F.col("status") == "ok", F.col("award")).otherwise(F.lit("error")).alias("result"),
            "status",
        )
    )


def route_count(routes: DataFrame, prompt: str | None = "Routes: ") -> DataFrame:
    """The number of routes, and the prompt followed by that number."""
    n = routes.where(F.col("route_id").isNotNull()).agg(F.count(F.lit(1)).alias("route_count"))
    return n.select(
        concat_text(F.lit(prompt).cast("string"), F.col("route_count").cast("string")).alias("message"),
        "route_count",
    )


def loan_provenance(loans: DataFrame, copies: DataFrame, editions: DataFrame, books: DataFrame) -> DataFrame:
    """Every loan traced through its copy and edition to its book."""
    return (
        loans.select("user_id", "signature", "stopdate", "type")
        .join(copies.select("signature", "isbn"), "signature")
        .join(editions.select("isbn", "title", "author"), "isbn")
        .join(books.select("title", "author"), ["title", "author"], "left_semi")
        .select("user_id", "signature", "stopdate", "type", "isbn", "title", "author")
    )


# A sketch of 2**14 registers counts small groups exactly and large ones within 5%.
BORROWER_SKETCH_BITS = 14


def _borrowers() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", BORROWER_SKETCH_BITS)).cast("double").alias("borrowers")


def approx_borrowers_per_book(loans: DataFrame, copies: DataFrame, editions: DataFrame) -> DataFrame:
    """Approximate distinct borrowers per edition (title, author), from a mergeable sketch."""
    owners = copies.select("signature", "isbn").join(editions.select("isbn", "title", "author"), "isbn")
    return (
        loans.select("signature", "user_id")
        .join(owners, "signature")
        .groupBy("title", "author")
        .agg(_borrowers())
    )


def approx_borrowers_per_town(loans: DataFrame) -> DataFrame:
    return loans.groupBy("town", "province").agg(
        _borrowers()
    )


# ---------------------------------------------------------------- extract audits


def conflicting_book_attributes(acervus: DataFrame) -> DataFrame:
    """Books whose catalogue rows disagree on an attribute, with the value the load keeps."""
    attrs = [(dst, clean(src), F.lit(None).cast("int")) for dst, src in BOOK_ATTRIBUTES]
    num = rounded_number(clean("pub_date"))
    attrs.append(("pub_date", num.cast("string"), num))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("attribute"), v.alias("value"), k.alias("number")) for n, v, k in attrs])
    )
    rows = (
        acervus.select(clean("title").alias("title"), clean("main_author").alias("author"), stacked.alias("a"))
        .where(F.col("title").isNotNull() & F.col("author").isNotNull() & F.col("a.value").isNotNull())
        .select("title", "author", "a.*")
    )
    return (
        rows.groupBy("title", "author", "attribute")
        .agg(
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_text"),
            F.min("number").alias("min_number"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            "title",
            "author",
            "attribute",
            "n_values",
            F.when(F.col("attribute") == "pub_date", F.col("min_number").cast("string"))
            .otherwise(F.col("min_text"))
            .alias("chosen"),
        )
    )


def conflicting_national_ids(acervus: DataFrame) -> DataFrame:
    """ISBNs carrying two or more national library ids; kept marks the one the load keeps."""
    pairs = (
        acervus.select(clean("isbn").alias("isbn"), clean("national_lib_id").alias("national_lib_id"))
        .where(F.col("isbn").isNotNull() & F.col("national_lib_id").isNotNull())
        .distinct()
    )
    conflicted = (
        pairs.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), F.min("national_lib_id").alias("kept_id"))
        .where(F.col("n") >= 2)
    )
    return pairs.join(conflicted, "isbn").select(
        "isbn", "national_lib_id", (F.col("national_lib_id") == F.col("kept_id")).alias("kept")
    )


def users_in_several_towns(raw_loans: DataFrame) -> DataFrame:
    """Borrowers seen in two or more towns, with the sorted list of towns."""
    return (
        raw_loans.select(clean("user_id").alias("user_id"), clean("town").alias("town"))
        .where(F.col("user_id").isNotNull() & F.col("town").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_towns"), F.array_sort(F.collect_list("town")).alias("towns"))
        .where(F.col("n_towns") >= 2)
    )


def staging_duplicate_rows(extracts: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats of each staging extract."""
    out = None
    for name, df in extracts.items():
        # One shuffle: count each distinct row, then sum the counts.
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        part = grouped.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _valid_day(c, rx):
    return parse_day(c, rx).isNotNull()


def _valid_ts(c, rx):
    return parse_timestamp(c, rx).isNotNull()


# Expected form of each typed staging column.
COLUMN_FORMS = {
    "pub_date": lambda c: c.rlike(WHOLE_NUMBER),
    "population": lambda c: c.rlike(WHOLE_NUMBER),
    "lib_phone": lambda c: c.rlike(WHOLE_NUMBER),
    "phone": lambda c: c.rlike(WHOLE_NUMBER),
    "likes": lambda c: c.rlike(WHOLE_NUMBER),
    "dislikes": lambda c: c.rlike(WHOLE_NUMBER),
    "lib_birthdate": lambda c: _valid_day(c, DAY_DASH),
    "stopdate": lambda c: _valid_day(c, DAY_DASH),
    "cont_start": lambda c: _valid_day(c, DAY_DOT),
    "cont_end": lambda c: _valid_day(c, DAY_DOT),
    "next_itv": lambda c: _valid_day(c, DAY_DOT),
    "last_itv": lambda c: _valid_ts(c, TS_DOT),
    "birthdate": lambda c: _valid_day(c, DAY_SLASH),
    "date_time": lambda c: _valid_ts(c, TS_SLASH),
    "return": lambda c: _valid_ts(c, TS_SLASH),
    "post_date": lambda c: _valid_ts(c, TS_SLASH),
    "stoptime": valid_hour_minute,
}


def profile_staging_columns(extracts: dict[str, DataFrame]) -> DataFrame:
    """Nulls, blanks, padding, width and unparsable values of every staging column.

    Each extract is read once: all columns' counters are one aggregation,
    then unpivoted into one row per column.
    """
    out = None
    for name, df in extracts.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in df.columns:
            v = F.col(c)
            t = F.trim(v)
            blank = v.isNotNull() & (t == "")
            aggs += [
                F.count_if(v.isNull()).alias(f"{c}__nulls"),
                F.count_if(blank).alias(f"{c}__blanks"),
                F.count_if(v.isNotNull() & (t != "") & (t != v)).alias(f"{c}__padded"),
                F.max(F.length(t)).alias(f"{c}__max_length"),
            ]
            form = COLUMN_FORMS.get(c)
            if form is None:
                aggs.append(F.lit(None).cast("long").alias(f"{c}__unparsable"))
            else:
                aggs.append(F.count_if((t != "") & ~form(t)).alias(f"{c}__unparsable"))
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        F.col(f"{c}__blanks").alias("blanks"),
                        F.col(f"{c}__padded").alias("padded"),
                        F.col(f"{c}__max_length").cast("int").alias("max_length"),
                        F.col(f"{c}__unparsable").alias("unparsable"),
                    )
                    for c in df.columns
                ]
            )
        )
        part = wide.select(F.lit(name).alias("table_name"), "rows", rows.alias("p")).select(
            "table_name",
            "p.column_name",
            "rows",
            "p.nulls",
            "p.blanks",
            "p.padded",
            "p.max_length",
            "p.unparsable",
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- service planning


def overdue_notices(loans: DataFrame, users: DataFrame, as_of: str, loan_days: int = LOAN_DAYS) -> DataFrame:
    """One reminder per reader with copies due before ``as_of``: contact details, copies and the earliest due day.

    ``stopdate`` is the day the copy was picked up.
    """
    due = F.date_add("stopdate", loan_days)
    overdue = loans.where(F.col("return").isNull() & (due < F.lit(as_of).cast("date")))
    notices = overdue.groupBy("user_id").agg(F.array_sort(F.collect_set("signature")).alias("signatures"), F.min(due).alias("oldest_due"))
    return notices.join(users.select("user_id", "email", "phone"), "user_id", "left").select("user_id", "email", "phone", "signatures", "oldest_due")


def route_usage(services: DataFrame, assign_bus: DataFrame, loans: DataFrame) -> DataFrame:
    """Per route and month: services run, services that lent nothing, loans and distinct borrowers.

    A service counts for each route its buses had that day.
    """
    place = ["town", "province", "taskdate"]
    routes = assign_bus.where("route_id is not null").select(F.col("plate").alias("bus"), "taskdate", "route_id")
    run = services.join(routes, ["bus", "taskdate"]).dropna(subset=place).select("route_id", *place).distinct()
    run = run.withColumn("month", F.trunc("taskdate", "month"))
    lent = loans.groupBy("town", "province", F.col("stopdate").alias("taskdate"), "user_id").agg(F.count("*").alias("n"))
    per_route = run.join(lent.select(place).distinct().withColumn("lent", F.lit(1)), place, "left").groupBy("route_id", "month").agg(
        F.count("*").alias("services"), F.count(F.when(F.col("lent").isNull(), 1)).alias("idle_services")
    )
    readers = run.join(lent, place).groupBy("route_id", "month", "user_id").agg(F.sum("n").alias("n"))
    readers = readers.groupBy("route_id", "month").agg(F.sum("n").alias("loans"), F.count("user_id").alias("borrowers"))
    return per_route.join(readers, ["route_id", "month"], "left").fillna(0, ["loans", "borrowers"])


def bus_packing_list(
    reserved: DataFrame, users: DataFrame, editions: DataFrame, services: DataFrame, stops: DataFrame
) -> DataFrame:
    """The copies to put on each bus and day for the readers who reserved them.

    ``reserved`` has the accepted requests: request_id, user_id, isbn, date and the signature set aside.
    """
    buses = services.groupBy("town", "province", "taskdate").agg(F.min("bus").alias("bus"))
    times = stops.groupBy("town", "province").agg(F.min("stoptime").alias("stoptime"))
    return (
        reserved.withColumnRenamed("date", "taskdate")
        .join(users.select("user_id", "town", "province"), "user_id", "left")
        .join(editions.select("isbn", "title"), "isbn", "left")
        .join(buses, ["town", "province", "taskdate"], "left")
        .join(times, ["town", "province"], "left")
        .select("request_id", "bus", "taskdate", "town", "province", "stoptime", "signature", "title", "user_id")
    )
