"""Table versions, declared defaults, guarded inserts and load counts, on small invented tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from librovan.functions.defaults import apply_defaults
from librovan.operators.circulation import decide_reservations
from librovan.plans.loading import insert_accepted, load_all
from librovan.schema import TABLE_ORDER, TABLES
from librovan.sources.tables import TableStore


def test_append_writes_only_new_rows(spark):
    store = TableStore.fresh(spark, "append")
    store.write("numbers", spark.range(100).selectExpr("id", "cast(id as string) name"))
    added = store.append("numbers", spark.sql("select 'x' name, 500L id, true extra"))
    assert added.columns == ["id", "name"] and added.count() == 101
    assert store.table("numbers", -2).count() == 100
    before, after = store.versions["numbers"]
    assert after[:-1] == before and spark.read.parquet(after[-1]).count() == 1


def test_omitted_columns_take_their_defaults(spark):
    row = apply_defaults(spark.sql("select '1' isbn, cast(null as string) condition"), "copies").first()
    assert row.condition is None and row.signature is None
    assert apply_defaults(spark.sql("select '1' isbn"), "copies").first().condition == "G"
    assert apply_defaults(spark.range(1), "loans").schema["time"].dataType == TABLES["loans"].column("time").dtype


def test_strict_insert_takes_all_rows_or_none(spark):
    judged = spark.range(10).withColumn("reason", F.when(F.col("id") == 3, "check"))
    for strict, rows in [(False, 9), (True, 0)]:
        store = TableStore.fresh(spark, "insert")
        store.write("numbers", spark.range(0))
        assert insert_accepted(store, "numbers", judged, F.col("reason").isNull(), strict).count() == 10
        assert store.table("numbers").count() == rows and store.table("quarantine").count() == 1
    insert_accepted(store, "numbers", judged.where("id > 3"), F.col("reason").isNull(), strict=True)
    assert store.table("numbers").count() == 6


def test_load_counts_equal_the_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        store = TableStore.fresh(spark, "counts")
        counts = {r.table_name: (r.rows, r.rejected) for r in load_all(spark, os.path.join(data_root, folder), store).collect()}
        rejects = {r.table_name: r["count"] for r in store.table("load_rejects").groupBy("table_name").count().collect()}
        assert counts == {name: (store.table(name).count(), rejects.get(name, 0)) for name in TABLE_ORDER}


def test_load_of_empty_extracts_counts_zero(spark, data_root, tmp_path):
    for name in ("acervus", "busstops", "raw_loans"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet")).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = load_all(spark, str(tmp_path), TableStore.fresh(spark, "counts")).collect()
    assert [tuple(r) for r in sorted(counts)] == [(name, 0, 0) for name in sorted(TABLE_ORDER)]


def test_enforced_reservation_rules(spark):
    day, now = dt.date(2025, 3, 10), dt.datetime(2025, 3, 3, 9)

    def table(name, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].names) for r in rows], TABLES[name].schema)

    users = table("users", dict(user_id="free"), dict(user_id="banned", ban_up2=now.date()), dict(user_id="full"))
    copies = table("copies", dict(signature="B", isbn="1"), dict(signature="A", isbn="1"), dict(signature="C", isbn="2", deregistered=now))
    loans = table("loans", *[dict(signature=s, user_id="full", stopdate=day, type="L") for s in ("A", "X")])
    asked = [("free", "1"), ("banned", "1"), ("full", "1"), ("free", "2"), ("full", "2"), ("nobody", "1")]
    requests = spark.createDataFrame([(i, u, b, day, now) for i, (u, b) in enumerate(asked)],
                                     "request_id long, user_id string, isbn string, date date, request_ts timestamp_ntz")

    def decisions(**options):
        rows = sorted(decide_reservations(requests, users, copies, loans, **options).collect())
        return [(r.status, r.signature) for r in rows]

    assert decisions() == [*[("accepted", "B")] * 3, *[("no_copy", None)] * 2, ("unknown_user", None)]
    assert decisions(enforce=True) == [
        ("accepted", "B"), ("banned", None), ("quota", None), ("no_copy", None), ("quota", None), ("unknown_user", None)
    ]
