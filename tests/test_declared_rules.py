"""Loading with every declared rule in force, and deletes along references, on small invented tables."""

import datetime as dt
import random

import pytest

from librovan.operators.deletes import TARGET_SCHEMA, delete_effects, delete_keys
from librovan.operators.integrity import integrity_audit
from librovan.plans.loading import load_consistent
from librovan.schema import FOREIGN_KEYS, TABLE_ORDER, TABLES
from librovan.sources.tables import TableStore

DAY, NOON = dt.date(2025, 3, 3), dt.datetime(2025, 3, 4, 12)

#: One consistent row of every table; tests add rows that differ in a few columns.
ROW = {
    "books": dict(title="Sails", author="Ada"),
    "more_authors": dict(title="Sails", main_author="Ada", alt_authors="Bea"),
    "editions": dict(isbn="I1", title="Sails", author="Ada", language="Spanish", national_lib_id="N1"),
    "copies": dict(signature="C1", isbn="I1", condition="G"),
    "municipalities": dict(town="Ford", province="North", population=90),
    "routes": dict(route_id="R1"),
    "drivers": dict(passport="P1", email="e", fullname="f", birthdate=DAY, phone=600000000, address="a", cont_start=DAY),
    "bibuses": dict(plate="B1", last_itv=dt.datetime(2025, 1, 1), next_itv=DAY),
    "assign_drv": dict(passport="P1", taskdate=DAY, route_id="R1"),
    "assign_bus": dict(plate="B1", taskdate=DAY, route_id="R1"),
    "stops": dict(town="Ford", province="North", address="a", route_id="R1", stoptime=600),
    "services": dict(town="Ford", province="North", bus="B1", taskdate=DAY, passport="P1"),
    "users": dict(user_id="U1", id_card="X", name="n", surname1="s", birthdate=DAY, town="Ford", province="North", address="a", phone=600000000, type="P"),
    "loans": dict(signature="C1", user_id="U1", stopdate=DAY, town="Ford", province="North", type="L", time=0),
    "posts": dict(signature="C1", user_id="U1", stopdate=DAY, post_date=NOON, text="good", likes=0, dislikes=0),
}


def frames(spark, rows):
    return {n: spark.createDataFrame([tuple(r.get(c) for c in TABLES[n].names) for r in rows.get(n, [])], TABLES[n].schema) for n in TABLE_ORDER}


def planted():
    """The consistent rows plus rows that each break one rule or depend on one that does."""
    rows = {name: [row] for name, row in ROW.items()}

    def add(name, **changes):
        rows[name].append(ROW[name] | changes)

    add("books", title="Wide", author="x" * 101)  # its edition, copy, loan and post go with it
    add("editions", isbn="I2", title="Wide", author="x" * 101, national_lib_id="N2")
    add("copies", signature="C2", isbn="I2")
    add("loans", signature="C2")
    add("posts", signature="C2")
    add("editions", isbn="I3", national_lib_id="N3")  # two editions with one national id
    add("editions", isbn="I4", national_lib_id="N3")
    add("copies", signature="C3", isbn=None)
    add("copies", signature="C4", condition="Q")
    add("copies", signature="C5")  # a repeated key: both rows go
    add("copies", signature="C5", comments="again")
    add("copies", signature="C6")  # shares its key only with a row that goes for another reason
    add("copies", signature="C6", condition="Q")
    add("loans", stopdate=DAY + dt.timedelta(1))  # no service that day
    add("posts", stopdate=DAY + dt.timedelta(1))
    return rows


REJECTED = {
    ("books", "Wide|" + "x" * 101, "width", 1), ("editions", "I2", "width", 1), ("copies", "C2", "foreign_key", 1),
    ("loans", "C2|U1|2025-03-03", "foreign_key", 1), ("posts", "C2|U1|2025-03-03", "foreign_key", 1),
    ("editions", "I3", "key", 1), ("editions", "I4", "key", 1), ("copies", "C3", "not_null", 1), ("copies", "C4", "check", 1),
    ("copies", "C5", "key", 2), ("copies", "C6", "check", 1), ("loans", "C1|U1|2025-03-04", "foreign_key", 1),
    ("posts", "C1|U1|2025-03-04", "foreign_key", 1),
}


@pytest.mark.parametrize("strict", [False, True])
def test_only_consistent_rows_are_loaded(spark, strict):
    store, tables = TableStore.fresh(spark, "rules"), frames(spark, planted())
    for name in TABLE_ORDER:
        store.write(name, tables[name].limit(0))
    result = load_consistent(tables, store, strict)
    assert {tuple(r) for r in result.collect()} == REJECTED
    assert store.table("quarantine").count() == 14
    loaded = store.tables(TABLE_ORDER)
    if strict:
        assert all(t.isEmpty() for t in loaded.values())
    else:
        assert integrity_audit(loaded).isEmpty()
        assert sorted(r.signature for r in loaded["copies"].collect()) == ["C1", "C6"]
        assert all(loaded[n].count() == 1 for n in TABLE_ORDER if n != "copies")


def test_strict_load_without_rejections(spark):
    store = TableStore.fresh(spark, "rules")
    assert load_consistent(frames(spark, {n: [r] for n, r in ROW.items()}), store, strict=True).isEmpty()
    assert store.table("posts").count() == 1


def random_rows(seed):
    """Rows over a few values per column, with repeated keys, nulls and references to nothing."""
    pick = random.Random(seed)
    values = dict(
        title="ST", author="AB", main_author="AB", alt_authors="C", isbn="12", signature="xyz", town="FG", province="N", route_id="rs", passport="PQ",
        plate="BD", bus="BD", taskdate=[DAY, NOON.date()], stopdate=[DAY, NOON.date()], user_id="uvw",
    )
    change = lambda row: {c: (None if pick.random() < 0.05 else pick.choice(values[c])) if c in values else v for c, v in row.items()}
    return {name: [change(row) for _ in range(pick.randint(2, 5))] for name, row in ROW.items()}


def delete_one(rows, name, key):
    """(rows that go, tables that forbid it) of one delete, row by row."""
    gone = {(name, i) for i, row in enumerate(rows[name]) if [row.get(c) for c in TABLES[name].primary_key] == key}

    def references(fk):
        for i, row in enumerate(rows[fk.child]):
            own = [row.get(c) for c in fk.columns]
            if None not in own and any(own == [rows[fk.parent][j].get(c) for c in fk.parent_columns] for t, j in gone if t == fk.parent):
                yield fk.child, i

    while more := {r for fk in FOREIGN_KEYS if fk.cascade for r in references(fk)} - gone:
        gone |= more
    return gone, sorted({r[0] for fk in FOREIGN_KEYS if not fk.cascade for r in references(fk) if r not in gone})


@pytest.mark.parametrize("seed", [1, 2])
def test_deletes_equal_a_row_by_row_model(spark, seed):
    rows = random_rows(seed)
    tables = {n: f.cache() for n, f in frames(spark, rows).items()}
    effects = delete_effects(tables).cache()
    text = lambda key: tuple(None if part is None else str(part) for part in key)
    expected, free = set(), []
    for name in TABLE_ORDER:
        for key in {tuple(row.get(c) for c in TABLES[name].primary_key) for row in rows[name]}:
            gone, blocked = delete_one(rows, name, list(key))
            expected.add((name, text(key), 0 if blocked else len(gone), tuple(blocked)))
            if not blocked:
                free.append(((name, list(text(key))), gone))
    assert {(r.table_name, tuple(r.row_key), r.removed_rows, tuple(r.blocked_by)) for r in effects.collect()} == expected
    chosen = free[::3]
    blocked = [(t, list(k)) for t, k, _, b in expected if b][:2]
    targets = spark.createDataFrame([t for t, _ in chosen] + blocked + [("books", ["no", "such"])], TARGET_SCHEMA)
    changed = delete_keys(tables, targets, effects)
    gone = set().union(*[g for _, g in chosen])
    for name in TABLE_ORDER:
        left = sorted(repr(tuple(r.get(c) for c in TABLES[name].names)) for i, r in enumerate(rows[name]) if (name, i) not in gone)
        assert sorted(repr(tuple(r)) for r in changed.get(name, tables[name]).collect()) == left
