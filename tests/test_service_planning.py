"""Packing lists and key repairs on small invented tables, and their effect on stored tables."""

import datetime as dt

from librovan.operators import normalize as N
from librovan.operators.repairs import repair_catalogue, repaired_keys
from librovan.operators.reports import bus_packing_list
from librovan.schema import STAGING_SCHEMAS
from librovan.sources.tables import TableStore

DAY = dt.date(2025, 5, 6)


def test_packing_list(spark):
    reserved = spark.createDataFrame(
        [(1, "U1", "I1", DAY, "C1"), (2, "U2", "I2", DAY, "C2"), (3, "U3", "I1", DAY, "C3")],
        "request_id long, user_id string, isbn string, date date, signature string",
    )
    users = spark.createDataFrame([("U1", "Ford", "N"), ("U2", "Glen", "N"), ("U3", "Holm", "N")], "user_id string, town string, province string")
    editions = spark.createDataFrame([("I1", "Sails"), ("I2", "Oars")], "isbn string, title string")
    services = spark.createDataFrame(
        [("Ford", "N", DAY, "0012"), ("Ford", "N", DAY, "0007"), ("Glen", "N", DAY, None)], "town string, province string, taskdate date, bus string"
    )
    stops = spark.createDataFrame([("Ford", "N", 600), ("Ford", "N", 540), ("Glen", "N", 700)], "town string, province string, stoptime int")
    packed = bus_packing_list(reserved, users, editions, services, stops)
    written = TableStore.fresh(spark, "packing").write("packing", packed, ["bus", "taskdate"]).select(packed.columns)
    assert {tuple(r) for r in written.collect()} == {
        (1, "0007", DAY, "Ford", "N", 540, "C1", "Sails", "U1"),  # of two buses the first, loaded once
        (2, None, DAY, "Glen", "N", 700, "C2", "Oars", "U2"),
        (3, None, DAY, "Holm", "N", None, "C3", "Sails", "U3"),  # no bus or stop in town
    }
    one = written.where("bus = '0007' and taskdate = date'2025-05-06'")
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bus" in plan


def test_repaired_records_are_reunited(spark):
    def copy(signature, title="Sails", isbn="I1", topic=None):
        row = dict(title=title, main_author="Ada", isbn=isbn, signature=signature, topic=topic)
        return tuple(row.get(f.name) for f in STAGING_SCHEMAS["acervus"])

    acervus = spark.createDataFrame(
        [copy("C1", topic="b"), copy("C2\t", title="Sails\n", topic="a"), copy("C3", isbn="\r\n"), copy("C4", title=" Inner\ttab ")], STAGING_SCHEMAS["acervus"]
    )
    repaired = repair_catalogue(acervus)
    loaded = {"books": N.load_books(acervus), "editions": N.load_editions(acervus), "copies": N.load_copies(acervus)}
    assert {tuple(r) for r in repaired_keys(loaded).collect()} == {
        ("books", "Sails\n|Ada", "Sails|Ada", True), ("copies", "C2\t", "C2", False), ("editions", "\r\n", None, False),
    }
    assert {(r.title, r.topic) for r in repaired["books"].collect()} == {("Sails", "a"), ("Inner\ttab", None)}
    assert {(r.signature, r.isbn) for r in repaired["copies"].collect()} == {("C1", "I1"), ("C2", "I1"), ("C3", None), ("C4", "I1")}
    assert repaired_keys(repaired).isEmpty()
