"""Ordered application of loan, reservation and return requests equals a plain
one-request-at-a-time model of the lending rules, on small contended batches."""

import datetime as dt
import random

import pytest

from librovan.operators import circulation as R
from librovan.operators import desk
from librovan.schema import TABLES

D0 = dt.date(2025, 1, 1)
TOWNS = {"A": ("Alpha", "North"), "B": ("Beta", "South")}


def day(n):
    return D0 + dt.timedelta(days=n)


def make_world(seed):
    rnd = random.Random(seed)
    users = []
    for i in range(6):
        town, prov = TOWNS["A" if i % 2 else "B"]
        ban = day(rnd.randint(0, 20)) if i == 5 else None
        users.append(
            dict(user_id=f"U{i}", id_card=f"X{i}", name="n", surname1="s", surname2=None, birthdate=dt.date(1990, 1, 1),
                 town=town, province=prov, address="a", email=None, phone=600000000, type="P", ban_up2=ban)
        )
    copies = []
    for i in range(7):
        isbn = f"I{i % 3}"
        dereg = dt.datetime(2024, 1, 1) if i == 6 else None
        copies.append(dict(signature=f"C{i}", isbn=isbn, condition="G", comments=None, deregistered=dereg))
    services = []
    for d in range(0, 60):
        for key, (town, prov) in TOWNS.items():
            if rnd.random() < 0.8:
                services.append(dict(town=town, province=prov, bus="B1", taskdate=day(d), passport="P1"))
    loans = []
    for _ in range(8):
        u = users[rnd.randrange(5)]
        kind = rnd.choice("LLR")
        loans.append(
            dict(signature=f"C{rnd.randrange(7)}", user_id=u["user_id"], stopdate=day(rnd.randint(0, 30)),
                 town=u["town"], province=u["province"], type=kind, time=0,
                 **{"return": None if rnd.random() < 0.7 else dt.datetime(2025, 3, 1)})
        )
    # Deduplicate keys so the snapshot respects its primary key.
    seen, uniq = set(), []
    for row in loans:
        k = (row["signature"], row["user_id"], row["stopdate"])
        if k not in seen:
            seen.add(k)
            uniq.append(row)
    return rnd, users, copies, services, uniq


def loan_requests(rnd, loans, n=40):
    reqs = []
    for i in range(n):
        if loans and rnd.random() < 0.25:
            row = rnd.choice(loans)
            uid, sig, d = row["user_id"], row["signature"], row["stopdate"]
        else:
            uid = rnd.choice([f"U{k}" for k in range(6)] + ["U9"])
            sig = rnd.choice([f"C{k}" for k in range(8)] + [None])
            d = day(rnd.randint(0, 30))
        ts = dt.datetime.combine(d, dt.time(rnd.randint(8, 18), rnd.randint(0, 59)))
        reqs.append(dict(request_id=1000 + i, user_id=uid, signature=sig, request_ts=ts))
    return reqs


def model_loans(users, copies, services, loans, reqs):
    users = {u["user_id"]: u for u in users}
    served = {(s["taskdate"], s["town"], s["province"]) for s in services}
    state = [dict(r) for r in loans]
    out = {}
    for q in sorted(reqs, key=lambda r: (r["request_ts"], r["request_id"])):
        today = q["request_ts"].date()
        due = today + dt.timedelta(days=14)
        u = users.get(q["user_id"])
        sig, uid = q["signature"], q["user_id"]
        if u is None:
            out[q["request_id"]] = "unknown_user"
            continue
        res = [r for r in state if r["signature"] == sig and r["user_id"] == uid and r["type"] == "R"
               and r["stopdate"] == today and r["return"] is None]
        if res:
            status = "converted"
        elif any(r["signature"] == sig and r["type"] == "L" and r["return"] is None and today <= r["stopdate"] <= due
                 for r in state):
            status = "copy_unavailable"
        elif sum(1 for r in state if r["user_id"] == uid and r["return"] is None and r["type"] in "LR") >= 2:
            status = "quota"
        elif u["ban_up2"] is not None and u["ban_up2"] >= today:
            status = "banned"
        elif not any(c["signature"] == sig and c["deregistered"] is None for c in copies):
            status = "not_in_service"
        else:
            status = "accepted"
        if status in ("converted", "accepted"):
            if (due, u["town"], u["province"]) not in served:
                status = "no_service"
            elif any((r["signature"], r["user_id"], r["stopdate"]) == (sig, uid, due) for r in state):
                status = "duplicate_key"
        if status == "converted":
            for r in res:
                r.update(type="L", stopdate=due, town=u["town"], province=u["province"])
        elif status == "accepted":
            state.append(dict(signature=sig, user_id=uid, stopdate=due, town=u["town"], province=u["province"],
                              type="L", time=0, **{"return": None}))
        out[q["request_id"]] = status
    return out, state


def model_reservations(users, copies, services, loans, reqs):
    users = {u["user_id"]: u for u in users}
    served = {(s["taskdate"], s["town"], s["province"]) for s in services}
    state = [dict(r) for r in loans]
    out = {}
    for q in sorted(reqs, key=lambda r: (r["request_ts"], r["request_id"])):
        u = users.get(q["user_id"])
        if u is None:
            out[q["request_id"]] = ("unknown_user", None)
            continue
        d = q["date"]
        free = sorted(
            c["signature"] for c in copies
            if c["isbn"] == q["isbn"] and c["deregistered"] is None and not any(
                r["signature"] == c["signature"] and r["return"] is None and r["type"] in "LR"
                and d <= r["stopdate"] <= d + dt.timedelta(days=14) for r in state)
        )
        if not free:
            out[q["request_id"]] = ("no_copy", None)
            continue
        sig = free[0]
        if (d, u["town"], u["province"]) not in served:
            out[q["request_id"]] = ("no_service", None)
        elif any((r["signature"], r["user_id"], r["stopdate"]) == (sig, q["user_id"], d) for r in state):
            out[q["request_id"]] = ("duplicate_key", None)
        else:
            out[q["request_id"]] = ("accepted", sig)
            state.append(dict(signature=sig, user_id=q["user_id"], stopdate=d, town=u["town"], province=u["province"],
                              type="R", time=0, **{"return": None}))
    return out, state


def model_returns(users, loans, reqs):
    known = {u["user_id"] for u in users}
    state = [dict(r) for r in loans]
    out = {}
    for q in sorted(reqs, key=lambda r: (r["request_ts"], r["request_id"])):
        rows = [r for r in state if r["signature"] == q["signature"] and r["return"] is None]
        if not rows:
            out[q["request_id"]] = ("no_open", None)
        elif len(rows) >= 2:
            out[q["request_id"]] = ("too_many_rows", None)
        elif rows[0]["user_id"] not in known:
            out[q["request_id"]] = ("unknown_user", None)
        elif q["request_ts"] <= dt.datetime.combine(rows[0]["stopdate"], dt.time()):
            out[q["request_id"]] = ("check_violation", None)
        else:
            rows[0]["return"] = q["request_ts"]
            out[q["request_id"]] = ("accepted", rows[0]["user_id"])
    return out, state


def frames(spark, users, copies, services, loans):
    return (
        spark.createDataFrame(users, TABLES["users"].schema),
        spark.createDataFrame(copies, TABLES["copies"].schema),
        spark.createDataFrame(services, TABLES["services"].schema),
        spark.createDataFrame(loans, TABLES["loans"].schema),
    )


def loan_set(rows):
    return sorted(tuple(r[c] for c in TABLES["loans"].names) for r in rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_apply_loans_matches_sequential_model(spark, seed):
    rnd, users, copies, services, loans = make_world(seed)
    reqs = loan_requests(rnd, loans)
    expected, expected_loans = model_loans(users, copies, services, loans, reqs)
    u, c, s, lo = frames(spark, users, copies, services, loans)
    rq = spark.createDataFrame(reqs, "request_id long, user_id string, signature string, request_ts timestamp_ntz")
    decisions, new_loans = R.apply_loans(rq, u, c, lo, s)
    got = {r.request_id: r.status for r in decisions.collect()}
    assert got == expected
    assert loan_set(r.asDict() for r in new_loans.collect()) == loan_set(expected_loans)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_apply_reservations_matches_sequential_model(spark, seed):
    rnd, users, copies, services, loans = make_world(seed)
    reqs = []
    for i in range(40):
        ts = dt.datetime.combine(day(rnd.randint(0, 25)), dt.time(rnd.randint(8, 18), rnd.randint(0, 59)))
        reqs.append(dict(request_id=2000 + i, user_id=rnd.choice(["U0", "U1", "U2", "U3", "U9"]),
                         isbn=rnd.choice(["I0", "I1", "I2", "I7"]), date=ts.date() + dt.timedelta(days=rnd.randint(0, 20)),
                         request_ts=ts))
    expected, expected_loans = model_reservations(users, copies, services, loans, reqs)
    u, c, s, lo = frames(spark, users, copies, services, loans)
    rq = spark.createDataFrame(reqs, "request_id long, user_id string, isbn string, date date, request_ts timestamp_ntz")
    decisions, new_loans = desk.apply_reservations(rq, u, c, lo, s)
    got = {r.request_id: (r.status, r.signature) for r in decisions.collect()}
    assert got == expected
    assert loan_set(r.asDict() for r in new_loans.collect()) == loan_set(expected_loans)


@pytest.mark.parametrize("seed", [7, 8])
def test_apply_returns_matches_sequential_model(spark, seed):
    rnd, users, copies, services, loans = make_world(seed)
    # An open row held by an unknown user, and a copy with two open rows.
    loans.append(dict(signature="C5", user_id="U8", stopdate=day(3), town="Alpha", province="North", type="L", time=0,
                      **{"return": None}))
    reqs = []
    for i in range(30):
        ts = dt.datetime.combine(day(rnd.randint(0, 40)), dt.time(rnd.randint(8, 18), rnd.randint(0, 59)))
        reqs.append(dict(request_id=3000 + i, signature=rnd.choice([f"C{k}" for k in range(8)]), request_ts=ts))
    expected, expected_loans = model_returns(users, loans, reqs)
    u, _, _, lo = frames(spark, users, copies, services, loans)
    rq = spark.createDataFrame(reqs, "request_id long, signature string, request_ts timestamp_ntz")
    decisions, new_loans = R.apply_returns(rq, u, lo)
    got = {r.request_id: (r.status, r.closed_user_id) for r in decisions.collect()}
    assert got == expected
    assert loan_set(r.asDict() for r in new_loans.collect()) == loan_set(expected_loans)


def counted(monkeypatch, name):
    """Record each call of a function that every round calls once."""
    calls, original = [], getattr(R, name)
    monkeypatch.setattr(R, name, lambda *args: calls.append(1) or original(*args))
    return calls


def crowd(users, count):
    """The given users and as many others, who live where the first one does."""
    return users + [{**users[0], "user_id": f"N{i}", "ban_up2": None} for i in range(count)]


def test_many_loan_requests_for_one_copy_take_few_rounds(spark, monkeypatch):
    _, users, copies, services, _ = make_world(1)
    users, copy = crowd(users, 200), next(c for c in copies if c["deregistered"] is None)
    home = {**services[0], "town": users[0]["town"], "province": users[0]["province"], "taskdate": day(5) + dt.timedelta(days=14)}
    morning = dt.datetime.combine(day(5), dt.time(8))
    reqs = [dict(request_id=i, user_id=f"N{i}", signature=copy["signature"], request_ts=morning + dt.timedelta(minutes=i)) for i in range(200)]
    expected, _ = model_loans(users, copies, [home], [], reqs)
    u, c, s, lo = frames(spark, users, copies, [home], [])
    rounds = counted(monkeypatch, "_lending_ready")
    rq = spark.createDataFrame(reqs, "request_id long, user_id string, signature string, request_ts timestamp_ntz")
    decisions, _ = R.apply_loans(rq, u, c, lo, s)
    assert {r.request_id: r.status for r in decisions.collect()} == expected
    assert list(expected.values()).count("accepted") == 1 and len(rounds) == 1
