"""Cleaning the three staging extracts into the fifteen typed tables.

Every job is a pure function from staging DataFrames to a typed DataFrame.
The catalogue loads are one grouped aggregation each (partial aggregation
on the map side, so a hot author or ISBN does not pile up in one task); the
bus-network loads are distinct projections; users keep their earliest
matching day through a struct ``min`` per user instead of a window, so a
borrower with a huge history is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.functions.defaults import apply_defaults, default_of
from librovan.functions.text import (
    DAY_DOT,
    DAY_DASH,
    DAY_SLASH,
    TS_DOT,
    TS_SLASH,
    clean,
    parse_day,
    parse_timestamp,
    rounded_number,
    two_digits,
    whole_number,
)
from librovan.schema import TABLES

# Book attributes: typed column <- catalogue column.
BOOK_ATTRIBUTES = [
    ("country", "pub_country"),
    ("language", "original_language"),
    ("alt_title", "alt_title"),
    ("topic", "topic"),
    ("content", "content_notes"),
    ("awards", "awards"),
]

# Edition attributes other than isbn and language: typed column <- catalogue column.
EDITION_ATTRIBUTES = [
    ("title", "title"),
    ("author", "main_author"),
    ("alt_languages", "other_languages"),
    ("edition", "edition"),
    ("publisher", "publisher"),
    ("extension", "extension"),
    ("series", "series"),
    ("copyright", "copyright"),
    ("pub_place", "pub_place"),
    ("dimensions", "dimensions"),
    ("phy_features", "physical_features"),
    ("materials", "attached_materials"),
    ("notes", "notes"),
    ("national_lib_id", "national_lib_id"),
    ("url", "url"),
]

# The one impossible driver birthdate in the bus-stop extract, and its repair.
BIRTHDATE_REPAIRS = {"29-02-1970": "1970-03-01"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a typed table's columns in declared order with declared types."""
    return df.select([F.col(c.name).cast(c.dtype).alias(c.name) for c in TABLES[table].columns])


# ---------------------------------------------------------------- catalogue


def load_books(acervus: DataFrame) -> DataFrame:
    """One row per (title, main author); each attribute its own minimum, pub_date numerically."""
    keyed = acervus.select(
        clean("title").alias("title"),
        clean("main_author").alias("author"),
        *[clean(src).alias(dst) for dst, src in BOOK_ATTRIBUTES],
        rounded_number(clean("pub_date")).alias("pub_date"),
    ).where(F.col("title").isNotNull() & F.col("author").isNotNull())
    out = keyed.groupBy("title", "author").agg(
        *[F.min(dst).alias(dst) for dst, _ in BOOK_ATTRIBUTES], F.min("pub_date").alias("pub_date")
    )
    return conform(out, "books")


def load_more_authors(acervus: DataFrame) -> DataFrame:
    """Secondary author credits, unsplit, with the greatest mention text."""
    keyed = acervus.select(
        clean("title").alias("title"),
        clean("main_author").alias("main_author"),
        clean("other_authors").alias("alt_authors"),
        clean("mention_authors").alias("mentions"),
    ).where(
        F.col("alt_authors").isNotNull() & F.col("title").isNotNull() & F.col("main_author").isNotNull()
    )
    out = keyed.groupBy("title", "main_author", "alt_authors").agg(F.max("mentions").alias("mentions"))
    return conform(out, "more_authors")


def load_editions(acervus: DataFrame) -> DataFrame:
    """One row per ISBN; each attribute its own minimum; language falls back to its default."""
    keyed = acervus.select(
        clean("isbn").alias("isbn"),
        clean("main_language").alias("language"),
        *[clean(src).alias(dst) for dst, src in EDITION_ATTRIBUTES],
    ).where(F.col("isbn").isNotNull())
    out = keyed.groupBy("isbn").agg(
        F.coalesce(F.min("language"), default_of("editions", "language")).alias("language"),
        *[F.min(dst).alias(dst) for dst, _ in EDITION_ATTRIBUTES],
    )
    return conform(out, "editions")


def load_copies(acervus: DataFrame) -> DataFrame:
    """Distinct (signature, isbn) pairs; the other columns take their defaults."""
    out = (
        acervus.select(clean("signature").alias("signature"), clean("isbn").alias("isbn"))
        .where(F.col("signature").isNotNull())
        .distinct()
    )
    return conform(apply_defaults(out, "copies"), "copies")


# ---------------------------------------------------------------- bus network


def load_municipalities(busstops: DataFrame) -> DataFrame:
    out = busstops.select(
        clean("town").alias("town"),
        clean("province").alias("province"),
        whole_number(clean("population")).alias("population"),
    ).distinct()
    return conform(out, "municipalities")


def load_routes(busstops: DataFrame) -> DataFrame:
    return conform(busstops.select(clean("route_id").alias("route_id")).distinct(), "routes")


def driver_birthdate(raw: DataFrame | None = None, repairs: dict[str, str] | None = None):
    """The driver's birthdate with known impossible values repaired."""
    repairs = BIRTHDATE_REPAIRS if repairs is None else repairs
    text = clean("lib_birthdate")
    expr = parse_day(text, DAY_DASH)
    for bad, good in repairs.items():
        expr = F.when(text == F.lit(bad), F.lit(good).cast("date")).otherwise(expr)
    return expr


def drivers_typed(busstops: DataFrame) -> DataFrame:
    """Every bus-stop row as a typed driver row, before rows without a birthdate are left out."""
    return busstops.select(
        clean("lib_passport").alias("passport"),
        clean("lib_email").alias("email"),
        clean("lib_fullname").alias("fullname"),
        driver_birthdate().alias("birthdate"),
        whole_number(clean("lib_phone")).alias("phone"),
        clean("lib_address").alias("address"),
        parse_day(clean("cont_start"), DAY_DOT).alias("cont_start"),
        parse_day(clean("cont_end"), DAY_DOT).alias("cont_end"),
    )


def load_drivers(busstops: DataFrame) -> DataFrame:
    out = drivers_typed(busstops).where(F.col("birthdate").isNotNull()).distinct()
    return conform(out, "drivers")


def load_bibuses(busstops: DataFrame) -> DataFrame:
    """Per bus, the latest last inspection and the earliest next one."""
    out = (
        busstops.select(
            clean("plate").alias("plate"),
            parse_timestamp(clean("last_itv"), TS_DOT).alias("last_itv"),
            parse_day(clean("next_itv"), DAY_DOT).alias("next_itv"),
        )
        .where(F.col("plate").isNotNull())
        .groupBy("plate")
        .agg(F.max("last_itv").alias("last_itv"), F.min("next_itv").alias("next_itv"))
    )
    return conform(out, "bibuses")


def _taskdate():
    return parse_day(clean("stopdate"), DAY_DASH).alias("taskdate")


def load_assign_drv(busstops: DataFrame) -> DataFrame:
    out = busstops.select(
        clean("lib_passport").alias("passport"), _taskdate(), clean("route_id").alias("route_id")
    ).distinct()
    return conform(out, "assign_drv")


def load_assign_bus(busstops: DataFrame) -> DataFrame:
    out = busstops.select(
        clean("plate").alias("plate"), _taskdate(), clean("route_id").alias("route_id")
    ).distinct()
    return conform(out, "assign_bus")


def stop_minute():
    """Minute of day from the raw stop time: hour at characters 1-2, minute at 4-5."""
    h, m = F.substring("stoptime", 1, 2), F.substring("stoptime", 4, 2)
    return F.when(two_digits(h) & two_digits(m), h.try_cast("int") * 60 + m.try_cast("int"))


def load_stops(busstops: DataFrame) -> DataFrame:
    out = (
        busstops.select(
            clean("town").alias("town"),
            clean("province").alias("province"),
            clean("address").alias("address"),
            clean("route_id").alias("route_id"),
            stop_minute().alias("stoptime"),
        )
        .where(F.col("stoptime").isNotNull())
        .distinct()
    )
    return conform(out, "stops")


def load_services(busstops: DataFrame) -> DataFrame:
    out = busstops.select(
        clean("town").alias("town"),
        clean("province").alias("province"),
        clean("plate").alias("bus"),
        _taskdate(),
        clean("lib_passport").alias("passport"),
    ).distinct()
    return conform(out, "services")


# ---------------------------------------------------------------- circulation

USER_DETAIL = ["id_card", "name", "surname1", "surname2", "birthdate", "address", "email", "phone"]


def loan_day():
    """Characters 1-10 of the loan's date_time as a DD/MM/YYYY day."""
    return parse_day(F.substring(clean("date_time"), 1, 10), DAY_SLASH)


def loan_minute():
    """Minute of day from characters 13-14 (hour) and 16-17 (minute) of date_time."""
    dt = clean("date_time")
    return F.substring(dt, 13, 2).try_cast("int") * 60 + F.substring(dt, 16, 2).try_cast("int")


def borrower_rows(raw_loans: DataFrame) -> DataFrame:
    """The borrower's typed columns and the loan day of each extract row."""
    return raw_loans.select(
        clean("user_id").alias("user_id"),
        clean("passport").alias("id_card"),
        clean("name").alias("name"),
        clean("surname1").alias("surname1"),
        clean("surname2").alias("surname2"),
        parse_day(clean("birthdate"), DAY_SLASH).alias("birthdate"),
        clean("town").alias("town"),
        loan_day().alias("day"),
        clean("address").alias("address"),
        clean("email").alias("email"),
        whole_number(clean("phone")).alias("phone"),
    )


def stop_days(busstops: DataFrame) -> DataFrame:
    """Distinct (town, province, day, user type) of the bus stops served."""
    has_library = clean("has_library")
    return busstops.select(
        clean("town").alias("town"),
        clean("province").alias("province"),
        parse_day(clean("stopdate"), DAY_DASH).alias("day"),
        F.when(has_library == "Y", F.lit("L")).when(has_library == "N", F.lit("P")).alias("type"),
    ).distinct()


def load_users(raw_loans: DataFrame, busstops: DataFrame) -> DataFrame:
    """One row per borrower: the earliest loan day served by a bus stop in that town.

    Ties are broken by town, province, type and then the other columns, all
    ascending with NULL first, which is exactly the ordering of a struct.
    """
    matched = borrower_rows(raw_loans).where(F.col("user_id").isNotNull()).join(
        stop_days(busstops), ["town", "day"], "inner"
    )
    order = ["day", "town", "province", "type", *USER_DETAIL]
    first = matched.groupBy("user_id").agg(F.min(F.struct(*order)).alias("m"))
    return conform(apply_defaults(first.select("user_id", "m.*"), "users"), "users")


def loan_rows(raw_loans: DataFrame) -> DataFrame:
    """Typed loan fields of each extract row, before the user's home is attached."""
    return raw_loans.select(
        clean("signature").alias("signature"),
        clean("user_id").alias("user_id"),
        loan_day().alias("stopdate"),
        loan_minute().alias("time"),
        parse_timestamp(clean("return"), TS_SLASH).alias("return"),
    )


def load_loans(raw_loans: DataFrame, users: DataFrame, services: DataFrame, copies: DataFrame) -> DataFrame:
    """Loans of known users, at a served stop of the user's home town, of a known copy."""
    homes = users.select("user_id", "town", "province")
    rows = (
        loan_rows(raw_loans)
        .join(homes, "user_id", "inner")
        .withColumn("type", F.lit("L"))
    )
    served = services.select(F.col("taskdate").alias("stopdate"), "town", "province").distinct()
    known = copies.select("signature").distinct()
    out = (
        rows.join(served, ["stopdate", "town", "province"], "left_semi")
        .join(known, "signature", "left_semi")
        .distinct()
    )
    return conform(out, "loans")


def post_rows(raw_loans: DataFrame) -> DataFrame:
    return raw_loans.select(
        clean("signature").alias("signature"),
        clean("user_id").alias("user_id"),
        loan_day().alias("stopdate"),
        parse_timestamp(clean("post_date"), TS_SLASH).alias("post_date"),
        clean("post").alias("text"),
        whole_number(clean("likes")).alias("likes"),
        whole_number(clean("dislikes")).alias("dislikes"),
    )


def load_posts(raw_loans: DataFrame, loans: DataFrame) -> DataFrame:
    """Posts with text whose loan was loaded."""
    keys = loans.select("signature", "user_id", "stopdate").distinct()
    out = (
        post_rows(raw_loans)
        .where(F.col("text").isNotNull())
        .join(keys, ["signature", "user_id", "stopdate"], "left_semi")
        .distinct()
    )
    return conform(out, "posts")


def load_tables(acervus: DataFrame, busstops: DataFrame, raw_loans: DataFrame) -> dict[str, DataFrame]:
    """Lazy plans of the thirteen tables that depend only on the extracts; loans and posts follow."""
    return {
        "books": load_books(acervus),
        "more_authors": load_more_authors(acervus),
        "editions": load_editions(acervus),
        "copies": load_copies(acervus),
        "municipalities": load_municipalities(busstops),
        "routes": load_routes(busstops),
        "drivers": load_drivers(busstops),
        "bibuses": load_bibuses(busstops),
        "assign_drv": load_assign_drv(busstops),
        "assign_bus": load_assign_bus(busstops),
        "stops": load_stops(busstops),
        "services": load_services(busstops),
        "users": load_users(raw_loans, busstops),
    }
