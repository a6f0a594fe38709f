"""Hand-built cases for the reports, integrity rules, request rules and change rules."""

import datetime as dt

from pyspark.sql import functions as F

from librovan.operators import changes as T
from librovan.operators import circulation as R
from librovan.operators import integrity as C
from librovan.operators import normalize as N
from librovan.operators import reports as Q
from librovan.operators.increments import edition_parts, merge_catalogue
from librovan.schema import ACERVUS_COLUMNS, TABLES

DAY = dt.date(2024, 11, 23)


def rows(spark, table, data):
    names = TABLES[table].names
    full = [{n: r.get(n) for n in names} for r in data]
    return spark.createDataFrame(full, TABLES[table].schema)


def edition(isbn, title, author, language, alt=None):
    return dict(isbn=isbn, title=title, author=author, language=language, alt_languages=alt, national_lib_id=f"N{isbn}")


def test_unread_multilingual_books_cases(spark):
    editions = rows(spark, "editions", [
        edition("E1", "Harbour Lights", "Ines Quill", "spa", "engfreger"),
        edition("E2", "Nine Lanterns", "Tomas Reed", "Spanish", "English,French"),
        edition("E3", "Salt Road", "Tomas Reed", "spa", "eng"),
    ])
    copies = rows(spark, "copies", [
        dict(signature="HL101", isbn="E1", condition="G"),
        dict(signature="NL202", isbn="E2", condition="G"),
        dict(signature="SR303", isbn="E3", condition="G"),
    ])
    loans = rows(spark, "loans", [dict(signature="NL202", user_id="U1", stopdate=DAY, town="T", province="P", type="L", time=0)])
    out = [tuple(r) for r in Q.unread_multilingual_books(editions, copies, loans).collect()]
    assert out == [("Harbour Lights", "Ines Quill", 4)]
    counts = {r.title: r.language_count for r in Q.multilingual_books(editions).collect()}
    assert counts["Nine Lanterns"] == 4  # Spa, Eng, lis, h,F


def test_alternate_language_chunks(spark):
    editions = rows(spark, "editions", [
        edition("A", "t", "a", "spa", "en"),
        edition("B", "t", "b", "spa", "engfr"),
        edition("C", "t", "c", "spa", "engfregerita"),
    ])
    n = {r.isbn: r.n for r in Q.edition_languages(editions).groupBy("isbn").agg(F.count("*").alias("n")).collect()}
    assert n == {"A": 1, "B": 2, "C": 4}


def test_never_loaned_books_cases(spark):
    editions = rows(spark, "editions", [
        edition("E1", "NoCopies", "a", "spa"),
        edition("E2", "HalfLent", "a", "spa"),
        edition("E3", "Reserved", "a", "spa"),
    ])
    copies = rows(spark, "copies", [
        dict(signature="C1", isbn="E2", condition="G"), dict(signature="C2", isbn="E2", condition="G"),
        dict(signature="C3", isbn="E3", condition="G"),
    ])
    loans = rows(spark, "loans", [
        dict(signature="C1", user_id="U", stopdate=DAY, town="T", province="P", type="L", time=0),
        dict(signature="C3", user_id="U", stopdate=DAY, town="T", province="P", type="R", time=0),
    ])
    assert [r.title for r in Q.never_loaned_books(editions, copies, loans).collect()] == ["NoCopies"]


def test_award_lookup_statuses(spark):
    long_award = "Lantern " + "x" * 120
    books = rows(spark, "books", [
        dict(title="A", author="a", awards="Silver Lantern for first novels"),
        dict(title="B", author="b", awards="Shared"), dict(title="C", author="c", awards="Shared"),
        dict(title="D", author="d", awards=long_award),
    ])
    queries = spark.createDataFrame(
        [(1, "Silver Lantern for first novels"), (2, "Nobody"), (3, "Shared"), (4, long_award), (5, None)],
        "query_id long, award string",
    )
    got = {r.query_id: (r.result, r.status) for r in Q.award_lookup(books, queries).collect()}
    assert got == {
        1: ("Silver Lantern for first novels", "ok"), 2: ("error", "no_data"), 3: ("error", "too_many_rows"),
        4: ("error", "too_long"), 5: ("error", "no_data"),
    }


def test_route_count_message(spark):
    routes = spark.createDataFrame([("R1",), ("R2",), (None,)], "route_id string")
    assert tuple(Q.route_count(routes, "Routes: ").first()) == ("Routes: 2", 2)
    assert tuple(Q.route_count(routes, None).first()) == ("2", 2)


def test_cleaning_keeps_tabs_and_repairs_birthdate(spark):
    # Made-up staging rows for the test.
    base = {c: None for c in ACERVUS_COLUMNS}
    acervus = spark.createDataFrame(
        [dict(base, title=" T ", main_author="A", pub_date="1987.5", signature="S1\t", isbn=" I "),
         dict(base, title="T", main_author="A ", pub_date="c1987", signature="  ", isbn="I")],
        "struct<" + ",".join(f"{c}:string" for c in ACERVUS_COLUMNS) + ">",
    )
    books = N.load_books(acervus).collect()
    assert [(b.title, b.author, b.pub_date) for b in books] == [("T", "A", 1988)]
    assert [(c.signature, c.isbn) for c in N.load_copies(acervus).collect()] == [("S1\t", "I")]


def test_driver_birthdate_repair_and_bad_dates(spark):
    from librovan.schema import BUSSTOPS_COLUMNS

    base = {c: None for c in BUSSTOPS_COLUMNS}
    schema = "struct<" + ",".join(f"{c}:string" for c in BUSSTOPS_COLUMNS) + ">"
    bus = spark.createDataFrame(
        [dict(base, lib_passport="P1", lib_birthdate="29-02-1970", lib_phone="600000000", cont_start="01.06.2020"),
         dict(base, lib_passport="P2", lib_birthdate="31-04-1970"),
         dict(base, lib_passport="P3", lib_birthdate=None),
         dict(base, lib_passport="P4", lib_birthdate="5-05-1970")],
        schema,
    )
    got = [(r.passport, r.birthdate, r.cont_start) for r in N.load_drivers(bus).collect()]
    assert got == [("P1", dt.date(1970, 3, 1), dt.date(2020, 6, 1))]


def test_user_standing_ban_is_inclusive(spark):
    users = rows(spark, "users", [
        dict(user_id="U1", town="T", province="P", ban_up2=DAY - dt.timedelta(days=1)),
        dict(user_id="U2", town="T", province="P", ban_up2=DAY),
    ])
    reqs = spark.createDataFrame(
        [(1, "U1", "C1", dt.datetime(2024, 11, 23, 10)), (2, "U2", "C1", dt.datetime(2024, 11, 23, 10)),
         (3, "U9", "C1", dt.datetime(2024, 11, 23, 10))],
        "request_id long, user_id string, signature string, request_ts timestamp_ntz",
    )
    got = {r.request_id: (r.user_exists, r.banned) for r in R.user_standing(reqs, users).collect()}
    assert got == {1: (True, False), 2: (True, True), 3: (False, False)}


def test_copy_conflicts_window(spark):
    loans = rows(spark, "loans", [
        dict(signature=f"C{i}", user_id="U", stopdate=DAY + dt.timedelta(days=d), town="T", province="P", type="L", time=0)
        for i, d in enumerate([-1, 0, 14, 15])
    ])
    reqs = spark.createDataFrame(
        [(i, "U2", f"C{i}", dt.datetime(2024, 11, 23, 9)) for i in range(4)],
        "request_id long, user_id string, signature string, request_ts timestamp_ntz",
    )
    got = {r.request_id: r.blocked for r in R.copy_conflicts(reqs, loans).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False}


def test_decide_returns_statuses(spark):
    users = rows(spark, "users", [dict(user_id="U1"), dict(user_id="U2")])
    loans = rows(spark, "loans", [
        dict(signature="C1", user_id="U1", stopdate=DAY, type="L", time=0),
        dict(signature="C1", user_id="U2", stopdate=DAY, type="L", time=0),
        dict(signature="C2", user_id="U1", stopdate=DAY, type="L", time=0),
        dict(signature="C3", user_id="U1", stopdate=DAY, type="L", time=0),
    ])
    reqs = spark.createDataFrame(
        [(1, "C0", dt.datetime(2024, 12, 1)), (2, "C1", dt.datetime(2024, 12, 1)),
         (3, "C2", dt.datetime(2024, 11, 23, 0, 0)), (4, "C3", dt.datetime(2024, 12, 1))],
        "request_id long, signature string, request_ts timestamp_ntz",
    )
    got = {r.request_id: r.status for r in R.decide_returns(reqs, users, loans).collect()}
    assert got == {1: "no_open", 2: "too_many_rows", 3: "check_violation", 4: "accepted"}


def test_read_counts_skip_unknown_copies(spark):
    books = rows(spark, "books", [dict(title="B", author="A")]).withColumn("lecturas", F.lit(None).cast("long"))
    editions = rows(spark, "editions", [edition("E1", "B", "A", "spa")])
    copies = rows(spark, "copies", [dict(signature="QT404", isbn="E1", condition="G")])
    new_loans = spark.createDataFrame([("QT404",), ("zz505",)], "signature string")
    out = T.update_read_counts(books, new_loans, copies, editions).collect()
    assert [(r.title, r.lecturas) for r in out] == [("B", 1)]


def test_screen_posts_codes(spark):
    users = rows(spark, "users", [dict(user_id="U0001", type="P"), dict(user_id="U0002", type="L")])
    posts = spark.createDataFrame([(1, "U0001"), (2, "U0002"), (3, "U9999")], "submission_id long, user_id string")
    got = {r.submission_id: (r.status, r.code) for r in T.screen_posts(posts, users).collect()}
    assert got == {1: ("accepted", None), 2: ("rejected", -20001), 3: ("rejected", -20002)}


def test_deregistration_sequence(spark):
    copies = rows(spark, "copies", [dict(signature="C0001", isbn="I", condition="G"), dict(signature="C0002", isbn="I", condition="G")])
    t = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    changes = spark.createDataFrame(
        [
            (1, "C0001", "D", None, t[0]),  # G -> D stamps
            (2, "C0001", "D", None, t[1]),  # D -> D keeps
            (3, "C0002", "W", None, t[2]),  # G -> W no stamp
            (4, "C0002", None, "comment", t[3]),  # other column only
            (5, "C0002", "d", None, t[4]),  # invalid code: whole change rejected
            (4, "C0002", None, "comment", t[3]),  # delivered twice
        ],
        "change_id long, signature string, condition string, comments string, change_ts timestamp_ntz",
    )
    got = {r.signature: (r.condition, r.comments, r.deregistered) for r in T.stamp_deregistration(copies, changes).collect()}
    assert got == {"C0001": ("D", None, t[0]), "C0002": ("W", "comment", None)}


def test_deregistration_reentry_and_late_change(spark):
    copies = rows(spark, "copies", [dict(signature="C1", isbn="I", condition="G")])
    t = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    # Ids arrive in one order, times say another: G->D (t1), D->G (t2), G->D (t4), and a late W at t3.
    changes = spark.createDataFrame(
        [(1, "C1", "D", None, t[1]), (2, "C1", "G", None, t[2]), (3, "C1", "D", None, t[4]), (4, "C1", "W", None, t[3])],
        "change_id long, signature string, condition string, comments string, change_ts timestamp_ntz",
    )
    r = T.stamp_deregistration(copies, changes).first()
    assert (r.condition, r.deregistered) == ("D", t[4])


def test_foreign_key_null_part_passes(spark):
    tables = {
        "drivers": rows(spark, "drivers", [dict(passport="P1")]),
        "routes": rows(spark, "routes", [dict(route_id="R1")]),
        "assign_drv": rows(spark, "assign_drv", [
            dict(passport="P1", taskdate=DAY, route_id=None), dict(passport="P1", taskdate=DAY + dt.timedelta(1), route_id="R9"),
        ]),
    }
    got = [tuple(r) for r in C.check_foreign_key(tables).collect()]
    assert got == [("assign_drv", "fk:routes:route_id", "P1|2024-11-24")]


def test_cascade_and_restrict_towns(spark):
    tables = {
        "municipalities": rows(spark, "municipalities", [
            dict(town="Free", province="P", population=50), dict(town="Held", province="P", population=60),
            dict(town="Big", province="P", population=5000),
        ]),
        "stops": rows(spark, "stops", [dict(town=t, province="P", address="a", route_id="R", stoptime=600) for t in ("Free", "Held", "Big")]),
        "services": rows(spark, "services", [dict(town=t, province="P", bus="B", taskdate=DAY, passport="X") for t in ("Free", "Held", "Big")]),
        "users": rows(spark, "users", [dict(user_id="U1", town="Big", province="P")]),
        "loans": rows(spark, "loans", [dict(signature="C", user_id="U1", stopdate=DAY, town="Held", province="P", type="L", time=0)]),
    }
    removed, remaining = C.cascade_delete_towns(tables)
    assert sorted(tuple(r) for r in removed.collect()) == [
        ("municipalities", "Free|P"), ("services", "Free|P|2024-11-23"), ("stops", "Free|P"),
    ]
    assert sorted(r.town for r in remaining["stops"].collect()) == ["Big", "Held"]
    blocks = [tuple(r) for r in C.town_blocks(tables["municipalities"].where("population < 200"), tables).collect()]
    assert blocks == [("Held", "P", "loans", 1)]


def test_increment_merges_equal_full_loads(spark, data_root):
    import os

    from librovan.plans import jobs

    data_dir = os.path.join(data_root, "odd")
    for merged, full in [
        (jobs.merge_catalogue_increment(spark, data_dir), jobs.load_books(spark, data_dir)),
        (jobs.merge_loans_increment(spark, data_dir), jobs.load_loans(spark, data_dir)),
    ]:
        assert merged.columns == full.columns
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_catalogue_merge_reads_stored_books_once(spark, tmp_path):
    """Stored rows go through one join: a batch lowers values, fills missing ones and adds keys."""
    stored = [("Kept", "a", "Chile", 1990), ("Lowered", "a", "Peru", 1990), ("Filled", "a", None, None)]
    new = [("Lowered", "a", "Cuba", 1995), ("Filled", "a", "Chile", None), ("Added", "b", None, 2001)]
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in ACERVUS_COLUMNS))
    batch = empty.unionByName(spark.createDataFrame(new, "title string, main_author string, awards string, pub_date string"), allowMissingColumns=True)
    books = rows(spark, "books", [dict(zip(("title", "author", "awards", "pub_date"), r)) for r in stored])
    books.write.parquet(f"{tmp_path}/books")
    merged = merge_catalogue(spark.read.parquet(f"{tmp_path}/books"), edition_parts(empty), N.load_copies(empty), batch)["books"]
    assert merged._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("|").count("parquet") == 1
    found = sorted((r.title, r.author, r.awards, r.pub_date) for r in merged.collect())
    assert found == [("Added", "b", None, 2001), ("Filled", "a", "Chile", None), ("Kept", "a", "Chile", 1990), ("Lowered", "a", "Cuba", 1990)]


def test_post_insert_checks_in_order(spark):
    from librovan.plans.jobs import _judge_posts

    users = rows(spark, "users", [dict(user_id="U1", type="P"), dict(user_id="U2", type="L"), dict(user_id="U1234567890", type="P")])
    loans = rows(spark, "loans", [
        dict(signature="S1", user_id="U1", stopdate=DAY, town="T", province="P", type="L", time=0),
        dict(signature="S2", user_id="U1234567890", stopdate=DAY, town="T", province="P", type="L", time=0),
    ])
    posts = rows(spark, "posts", [dict(signature="S9", user_id="U1", stopdate=DAY, post_date=dt.datetime(2024, 12, 1), text="x", likes=0, dislikes=0)])
    later = dt.datetime(2024, 12, 1)
    subs = spark.createDataFrame(
        [
            (1, "S1", "U2", DAY, later, "hi", 0, 0),  # library user
            (2, "S1", "U1", DAY, later, None, 0, 0),  # no text
            (3, "S1", "U1", DAY, later, "y" * 2001, 0, 0),  # too long
            (4, "S1", "U1", DAY, dt.datetime(2024, 11, 23), "hi", 0, 0),  # not after the stop day
            (5, "S7", "U1", DAY, later, "hi", 0, 0),  # no such loan
            (6, "S1", "U1", DAY, later, "a", 0, 0),  # two submissions share a key
            (7, "S1", "U1", DAY, later, "b", 0, 0),
            (8, "S2", "U1234567890", DAY, later, "ok", 0, 0),  # over-wide user id is not a post rule
        ],
        "submission_id long, signature string, user_id string, stopdate date, post_date timestamp_ntz, "
        "text string, likes int, dislikes int",
    )
    judged = _judge_posts(T.screen_posts(subs, users), {"users": users, "loans": loans, "posts": posts})
    got = {r.submission_id: (r.status, r.code) for r in judged.collect()}
    assert got == {
        1: ("screened", -20001), 2: ("not_null", None), 3: ("width", None), 4: ("check", None),
        5: ("foreign_key", None), 6: ("primary_key", None), 7: ("primary_key", None), 8: ("accepted", None),
    }


def test_second_60_is_not_a_time(spark):
    from librovan.functions.text import parse_timestamp

    rows = spark.createDataFrame([("31/12/2024  23:59:60",), ("31/12/2024  23:59:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]


def test_withdrawn_copy_without_isbn_leaves_the_table(spark):
    from librovan.operators.integrity import withdraw_copies

    schema = "signature string, isbn string, condition string, comments string, deregistered timestamp_ntz"
    copies = spark.createDataFrame([("AA001", None, "D", None, None), ("AA002", "1", "G", None, None)], schema)
    loans = spark.createDataFrame([], "signature string, user_id string")
    decided, remaining = withdraw_copies(copies, loans)
    assert decided.where("removed").count() == 1 and [r.signature for r in remaining.collect()] == ["AA002"]


def test_profile_counts_malformed_dates_and_times(spark):
    """Text in no expected form is counted as unparsable, and never ends the job."""
    forms = {"stoptime": ("9h", "10:05"), "birthdate": ("1987", "29/12/1987"), "return": ("soon", "10/12/2024  09:57:00")}
    extract = spark.createDataFrame([*zip(*forms.values()), ("", "", "")], ", ".join(f"`{c}` string" for c in forms))
    found = {r.column_name: (r.blanks, r.unparsable) for r in Q.profile_staging_columns({"extract": extract.repartition(2)}).collect()}
    assert found == {c: (1, 1) for c in forms}
