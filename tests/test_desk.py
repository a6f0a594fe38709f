"""A day's returns, loans and reservations together equal taking the requests one at a time."""

import datetime as dt
import random

import pytest
from test_ordered_requests import crowd, day, frames, loan_requests, loan_set, make_world, model_loans, model_reservations, model_returns

from librovan.operators import desk

LOAN = "request_id long, user_id string, signature string, request_ts timestamp_ntz"
RESERVATION = "request_id long, user_id string, isbn string, date date, request_ts timestamp_ntz"
RETURN = "request_id long, signature string, request_ts timestamp_ntz"


def one_at_a_time(users, copies, services, loans, lending, reserving, returning):
    """Every request applied to the loans that the one before it left, by the model of its kind."""
    waiting = [("loan", q) for q in lending] + [("reservation", q) for q in reserving] + [("return", q) for q in returning]
    decisions = {}
    for kind, q in sorted(waiting, key=lambda w: (w[1]["request_ts"], w[1]["request_id"], w[0])):
        if kind == "return":
            out, loans = model_returns(users, loans, [q])
        else:
            out, loans = (model_loans if kind == "loan" else model_reservations)(users, copies, services, loans, [q])
        decisions[kind, q["request_id"]] = out[q["request_id"]]
    return decisions, loans


def contended(seed):
    """Requests of all kinds for few copies and readers, over long enough that new loans are returned too."""
    rnd, users, copies, services, loans = make_world(seed)
    moment = lambda last: dt.datetime.combine(day(rnd.randint(0, last)), dt.time(rnd.randint(8, 18)))
    lending = loan_requests(rnd, loans, 45)
    reserving = []
    for i in range(35):
        ts = moment(25)
        reserving.append(dict(request_id=1000 + i, user_id=rnd.choice(["U0", "U1", "U2", "U3", "U9"]), isbn=rnd.choice(["I0", "I1", "I2", "I7"]),
                              date=ts.date() + dt.timedelta(days=rnd.randint(0, 9)), request_ts=ts))
    lending += [dict(request_id=4000 + i, user_id=q["user_id"], signature=rnd.choice([f"C{k}" for k in range(6)]),
                     request_ts=dt.datetime.combine(q["date"], dt.time(17))) for i, q in enumerate(reserving)]
    returning = [dict(request_id=1000 + i, signature=f"C{rnd.randrange(8)}", request_ts=moment(50)) for i in range(45)]
    return rnd, users, copies, services, loans, lending, reserving, returning


@pytest.mark.parametrize("seed", [1, 2])
def test_requests_of_all_kinds_equal_one_at_a_time(spark, seed):
    _, users, copies, services, loans, lending, reserving, returning = contended(seed)
    expected, expected_loans = one_at_a_time(users, copies, services, loans, lending, reserving, returning)
    logs = spark.createDataFrame(lending, LOAN), spark.createDataFrame(reserving, RESERVATION), spark.createDataFrame(returning, RETURN)
    u, c, s, lo = frames(spark, users, copies, services, loans)
    decisions, new_loans = desk.process_requests(u, c, lo, s, *logs)
    got = {(r.kind, r.request_id): r for r in decisions.collect()}
    assert {k: r.status for k, r in got.items()} == {k: v if k[0] == "loan" else v[0] for k, v in expected.items()}
    assert {k: r.signature for k, r in got.items() if k[0] == "reservation"} == {k: v[1] for k, v in expected.items() if k[0] == "reservation"}
    assert {k: r.user_id for k, r in got.items() if k[0] == "return" and r.status == "accepted"} == {k: v[1] for k, v in expected.items() if v[0] == "accepted" and k[0] == "return"}
    assert loan_set(r.asDict() for r in new_loans.collect()) == loan_set(expected_loans)
    assert {"accepted", "converted", "copy_unavailable", "quota"} <= {v for k, v in expected.items() if k[0] == "loan"}


def test_many_reservations_of_one_edition_take_few_rounds(spark, monkeypatch):
    _, users, copies, services, _ = make_world(1)
    users = crowd(users, 100)
    copies = [{**copies[0], "signature": f"S{i:02}", "isbn": "I1", "deregistered": None} for i in range(50)]
    home = {**services[0], "town": users[0]["town"], "province": users[0]["province"], "taskdate": day(9)}
    morning = dt.datetime.combine(day(5), dt.time(8))
    reqs = [dict(request_id=i, user_id=f"N{i}", isbn="I1", date=day(9), request_ts=morning + dt.timedelta(minutes=i)) for i in range(100)]
    expected, _ = model_reservations(users, copies, [home], [], reqs)
    rounds, decide = [], desk._decide
    monkeypatch.setattr(desk, "_decide", lambda *args: rounds.append(1) or decide(*args))
    u, c, s, lo = frames(spark, users, copies, [home], [])
    decisions, _ = desk.process_requests(u, c, lo, s, reservation_requests=spark.createDataFrame(reqs, RESERVATION))
    assert {r.request_id: (r.status, r.signature) for r in decisions.collect()} == expected
    assert sum(status == "accepted" for status, _ in expected.values()) == 50 and len(rounds) <= 3


def test_later_rounds_decide_only_requests_after_a_change(spark, monkeypatch):
    _, users, copies, services, _ = make_world(1)
    users = crowd(users, 21)
    copies = [{**copies[0], "signature": f"S{i:02}", "isbn": f"I{i}", "deregistered": None} for i in range(20)]
    home = {**services[0], "town": users[0]["town"], "province": users[0]["province"], "taskdate": day(19)}
    morning = dt.datetime.combine(day(5), dt.time(8))
    reqs = [dict(request_id=i, user_id=f"N{i}", signature=f"S{i % 20:02}", request_ts=morning + dt.timedelta(minutes=i)) for i in range(21)]
    asked, decide = [], desk._decide
    monkeypatch.setattr(desk, "_decide", lambda requests, *args: asked.append(requests.count()) or decide(requests, *args))
    u, c, s, lo = frames(spark, users, copies, [home], [])
    decisions, _ = desk.process_requests(u, c, lo, s, loan_requests=spark.createDataFrame(reqs, LOAN))
    assert {r.request_id: r.status for r in decisions.collect()} == {i: "accepted" if i < 20 else "copy_unavailable" for i in range(21)}
    assert asked == [21, 1, 0]
