"""Lending, reserving and returning copies, decided for whole request tables.

``decide_*`` judge each request alone against one snapshot of the tables.
``apply_*`` honour request order (``request_ts``, then ``request_id``) as if
each request had been committed before the next, and return the decisions
and the next ``loans`` table.

Ordered application runs in rounds.  Requests that cannot change any state
(unknown users, copies out of service, users already at their limit, ...)
are set aside and settled at the end in one pass of joins.  The remaining
requests are decided in rounds: a request is ready when no undecided earlier
request can still change what it sees (same user, or same copy within the
loan window).  Every state change is kept as an event tagged with the order
of the request that made it, so a request only ever sees changes made by
requests before it.  Rounds are checkpointed, and their number grows with the
longest chain of conflicting requests, not with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librovan.functions.defaults import default_of
from librovan.schema import LOAN_DAYS, MAX_OPEN_ITEMS

CODES = {
    "unknown_user": -20010,
    "copy_unavailable": -20004,
    "quota": -20005,
    "banned": -20002,
    "not_in_service": -20009,
}
RETURN_UNKNOWN_HOLDER = -20033


def today(ts: str = "request_ts") -> Column:
    return F.to_date(F.col(ts))


def _open(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("return").isNull())


def _flag(requests: DataFrame, hits: DataFrame, name: str, key: str = "request_id") -> DataFrame:
    """Add a boolean column: whether the request's key occurs in ``hits``."""
    ids = hits.select(key).distinct().withColumn(name, F.lit(True))
    return requests.join(ids, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _before(a_ts: Column, a_id: Column, b_ts: Column, b_id: Column) -> Column:
    """Request a comes before request b in (request_ts, request_id) order."""
    return (a_ts < b_ts) | ((a_ts == b_ts) & (a_id < b_id))


# ---------------------------------------------------------------- single-snapshot rules


def user_standing(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Whether each request's user exists, their home, and whether they are banned that day."""
    u = users.select("user_id", "town", "province", "ban_up2").withColumn("_known", F.lit(True))
    return requests.join(u, "user_id", "left").select(
        "request_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("user_exists"),
        "town",
        "province",
        F.coalesce(F.col("ban_up2") >= today(), F.lit(False)).alias("banned"),
    )


def open_item_quota(loans: DataFrame, max_open: int = MAX_OPEN_ITEMS) -> DataFrame:
    """Per user, open loans plus open reservations, and whether the limit is reached."""
    return (
        _open(loans)
        .where(F.col("type").isin("L", "R"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("open_items"))
        .withColumn("full", F.col("open_items") >= max_open)
    )


def match_reservation(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Whether the user holds an open reservation of the copy dated the request's day."""
    res = (
        _open(loans)
        .where(F.col("type") == "R")
        .select("signature", "user_id", F.col("stopdate").alias("_day"))
        .distinct()
        .withColumn("has_reservation", F.lit(True))
    )
    return (
        requests.withColumn("_day", today())
        .join(res, ["signature", "user_id", "_day"], "left")
        .select("request_id", F.coalesce("has_reservation", F.lit(False)).alias("has_reservation"))
    )


def _conflict_hits(requests: DataFrame, loans: DataFrame, loan_days: int) -> DataFrame:
    """Requests whose copy has an open loan falling due in [today, today + loan_days]."""
    due = _open(loans).where(F.col("type") == "L").select(
        F.col("signature").alias("_sig"), F.col("stopdate").alias("_due")
    ).distinct()
    r = requests.select("request_id", "signature", today().alias("_today"))
    cond = (r["signature"] == due["_sig"]) & due["_due"].between(r["_today"], F.date_add(r["_today"], loan_days))
    return r.join(due, cond, "left_semi")


def copy_conflicts(requests: DataFrame, loans: DataFrame, loan_days: int = LOAN_DAYS) -> DataFrame:
    """Whether the copy is on an open loan due within the next ``loan_days`` days."""
    return _flag(requests.select("request_id"), _conflict_hits(requests, loans, loan_days), "blocked")


def copy_in_service(requests: DataFrame, copies: DataFrame) -> DataFrame:
    """Whether the copy exists and has not been withdrawn (condition is ignored)."""
    live = copies.where(F.col("deregistered").isNull()).select("signature").distinct()
    hits = requests.join(live, "signature", "left_semi")
    return _flag(requests.select("request_id"), hits, "in_service")


def loan_facts(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame, loan_days: int = LOAN_DAYS,
    max_open: int = MAX_OPEN_ITEMS,
) -> DataFrame:
    """Every lending rule's input for each request, against one snapshot."""
    base = requests.select("request_id", "user_id", "signature", "request_ts")
    facts = (
        base.join(user_standing(base, users), "request_id")
        .join(match_reservation(base, loans), "request_id")
        .join(copy_conflicts(base, loans, loan_days), "request_id")
        .join(copy_in_service(base, copies), "request_id")
    )
    quota = open_item_quota(loans, max_open).select("user_id", "open_items")
    return facts.join(quota, "user_id", "left").withColumn(
        "open_items", F.coalesce(F.col("open_items"), F.lit(0)).cast("long")
    )


def loan_status(unknown, has_res, blocked, full, banned, in_service) -> Column:
    return (
        F.when(unknown, "unknown_user")
        .when(has_res, "converted")
        .when(blocked, "copy_unavailable")
        .when(full, "quota")
        .when(banned, "banned")
        .when(~in_service, "not_in_service")
        .otherwise("accepted")
    )


def status_code(status: Column) -> Column:
    out = F.lit(None).cast("int")
    for name, code in CODES.items():
        out = F.when(status == name, F.lit(code)).otherwise(out)
    return out


def decide_loans(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame,
    max_open: int = MAX_OPEN_ITEMS, loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """Each loan request judged alone; the first failing rule wins."""
    f = loan_facts(requests, users, copies, loans, loan_days, max_open)
    status = loan_status(
        ~F.col("user_exists"), F.col("has_reservation"), F.col("blocked"),
        F.col("open_items") >= max_open, F.col("banned"), F.col("in_service"),
    )
    return f.select("request_id", status.alias("status")).withColumn("code", status_code(F.col("status")))


def convert_reservations(
    decisions: DataFrame, requests: DataFrame, users: DataFrame, loans: DataFrame, loan_days: int = LOAN_DAYS
) -> DataFrame:
    """The reservation rows that 'converted' requests turn into loans due in ``loan_days`` days."""
    conv = (
        decisions.where(F.col("status") == "converted")
        .select("request_id")
        .join(requests.select("request_id", "user_id", "signature", today().alias("_day")), "request_id")
    )
    rows = _open(loans).where(F.col("type") == "R").withColumnRenamed("stopdate", "_day")
    homes = users.select("user_id", F.col("town").alias("_town"), F.col("province").alias("_province"))
    return (
        conv.join(rows.drop("town", "province"), ["signature", "user_id", "_day"])
        .join(homes, "user_id", "left")
        .select(
            "request_id",
            "signature",
            "user_id",
            F.date_add("_day", loan_days).alias("stopdate"),
            F.col("_town").alias("town"),
            F.col("_province").alias("province"),
            F.lit("L").alias("type"),
            "time",
            "return",
        )
    )


def available_copies(
    requests: DataFrame, copies: DataFrame, loans: DataFrame, loan_days: int = LOAN_DAYS
) -> DataFrame:
    """Copies of the wanted edition in service and free for the loan window from the wanted day."""
    live = copies.where(F.col("deregistered").isNull()).select("signature", "isbn").distinct()
    pairs = requests.select("request_id", "isbn", "date").join(live, "isbn").select("request_id", "signature", "date")
    held = _open(loans).where(F.col("type").isin("L", "R")).select(
        F.col("signature").alias("_sig"), F.col("stopdate").alias("_day")
    ).distinct()
    cond = (pairs["signature"] == held["_sig"]) & held["_day"].between(
        pairs["date"], F.date_add(pairs["date"], loan_days)
    )
    free = pairs.join(held, cond, "left_anti").select("request_id", "signature").distinct()
    counts = free.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_available"))
    return free.join(counts, "request_id")


def decide_reservations(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame,
    max_open: int = MAX_OPEN_ITEMS, loan_days: int = LOAN_DAYS, enforce: bool = False,
) -> DataFrame:
    """Each reservation request judged alone.

    A ban and a full quota are warnings only; with ``enforce`` they refuse the
    request, as 'banned' and 'quota', before copies are looked at.  What is
    free depends on the edition and day alone, so copies are looked up once
    for all requests that want the same.
    """
    wishes = requests.select("isbn", "date").distinct().withColumn("request_id", F.struct("isbn", "date"))
    lowest = (
        available_copies(wishes, copies, loans, loan_days)
        .groupBy(F.col("request_id").alias("_wish"))
        .agg(F.min("signature").alias("_pick"))
    )
    pick = (
        requests.select("request_id", F.struct("isbn", "date").alias("_wish"))
        .join(lowest, "_wish")
        .groupBy("request_id")
        .agg(F.min("_pick").alias("_pick"))
    )
    u = users.select("user_id", "ban_up2").withColumn("_known", F.lit(True))
    quota = open_item_quota(loans, max_open).select("user_id", "full")
    df = requests.join(u, "user_id", "left").join(quota, "user_id", "left").join(pick, "request_id", "left")
    known = F.col("_known").isNotNull()
    banned = F.coalesce(F.col("ban_up2") >= today(), F.lit(False))
    full = F.coalesce(F.col("full"), F.lit(False))
    status = F.when(~known, "unknown_user")
    if enforce:
        status = status.when(banned, "banned").when(full, "quota")
    status = status.when(F.col("_pick").isNull(), "no_copy").otherwise("accepted")
    return df.select(
        "request_id",
        status.alias("status"),
        F.when(status == "accepted", F.col("_pick")).alias("signature"),
        F.when(known, banned).alias("banned"),
        F.when(known, full).alias("at_quota"),
    )


def _open_holders(loans: DataFrame) -> DataFrame:
    """Per signature: number of open rows and, when exactly one, its holder and day."""
    return (
        _open(loans)
        .groupBy("signature")
        .agg(
            F.count(F.lit(1)).alias("n_open"),
            F.min("user_id").alias("_holder"),
            F.min("stopdate").alias("_due"),
        )
    )


def _return_facts(requests: DataFrame, users: DataFrame, loans: DataFrame) -> DataFrame:
    known = users.select(F.col("user_id").alias("_holder")).distinct().withColumn("_known", F.lit(True))
    return (
        requests.select("request_id", "signature", "request_ts")
        .join(_open_holders(loans), "signature", "left")
        .join(known, "_holder", "left")
        .withColumn("n_open", F.coalesce(F.col("n_open"), F.lit(0)).cast("long"))
    )


def _return_status(allow_early: bool = False) -> Column:
    early = F.col("request_ts") <= F.col("_due").cast("timestamp_ntz")
    s = (
        F.when(F.col("n_open") == 0, "no_open")
        .when(F.col("n_open") >= 2, "too_many_rows")
        .when(F.col("_known").isNull(), "unknown_user")
    )
    if not allow_early:
        s = s.when(early, "check_violation")
    return s.otherwise("accepted")


def decide_returns(
    requests: DataFrame, users: DataFrame, loans: DataFrame, allow_early: bool = False
) -> DataFrame:
    """Each return judged alone: the copy's single open row, of any type or user, may be closed."""
    f = _return_facts(requests, users, loans)
    status = _return_status(allow_early)
    return f.select(
        "request_id",
        status.alias("status"),
        F.when(F.col("n_open") == 1, F.col("_holder")).alias("user_id"),
        F.when(status == "unknown_user", F.lit(RETURN_UNKNOWN_HOLDER)).alias("code"),
    )


def apply_returns(
    requests: DataFrame, users: DataFrame, loans: DataFrame, allow_early: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Returns in request order: the first acceptable request per copy closes its open row.

    A copy's state only changes when its single open row is closed, so the
    ordered result is closed-form: per copy, the earliest request that would
    be accepted closes the row; earlier ones keep their snapshot status and
    later ones find nothing open.  The earliest acceptable request per copy is
    a grouped ``min`` (combined map-side), not a window over the copy.
    """
    f = _return_facts(requests, users, loans).withColumn("_status0", _return_status(allow_early))
    first = (
        f.where(F.col("_status0") == "accepted")
        .groupBy("signature")
        .agg(F.min(F.struct("request_ts", "request_id")).alias("_first"))
    )
    g = f.join(first, "signature", "left")
    first_ts, first_id = F.col("_first.request_ts"), F.col("_first.request_id")
    is_first = F.col("_first").isNotNull() & (F.col("request_id") == first_id)
    after = F.col("_first").isNotNull() & _before(first_ts, first_id, F.col("request_ts"), F.col("request_id"))
    status = F.when(is_first, "accepted").when(after, "no_open").otherwise(F.col("_status0"))
    decisions = g.select(
        "request_id",
        status.alias("status"),
        F.when(is_first, F.col("_holder")).alias("closed_user_id"),
    )
    closing = g.where(is_first).select(
        "signature", F.col("_holder").alias("user_id"), F.col("request_ts").alias("_closed_at")
    )
    new_loans = (
        loans.join(closing, ["signature", "user_id"], "left")
        .withColumn(
            "return",
            F.when(F.col("return").isNull() & F.col("_closed_at").isNotNull(), F.col("_closed_at")).otherwise(
                F.col("return")
            ),
        )
        .select(loans.columns)
    )
    return decisions, new_loans


# ---------------------------------------------------------------- ordered lending


def _checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of round state into the cluster's checkpoint folder."""
    return df.checkpoint(eager=True)


def _lending_static(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame, services: DataFrame,
    max_open: int, loan_days: int,
) -> DataFrame:
    """Per request, everything that no other request of the batch can change."""
    f = loan_facts(requests, users, copies, loans, loan_days, max_open).withColumnsRenamed(
        {"has_reservation": "res0", "blocked": "blocked0", "open_items": "q0"}
    )
    f = f.withColumns({"_today": today(), "_due": F.date_add(today(), loan_days)})
    served = services.select(
        F.col("taskdate").alias("_due"), F.col("town"), F.col("province")
    ).distinct().withColumn("service_ok", F.lit(True))
    keys = loans.select(
        "signature", "user_id", F.col("stopdate").alias("_due")
    ).distinct().withColumn("taken0", F.lit(True))
    return (
        f.join(served, ["_due", "town", "province"], "left")
        .join(keys, ["signature", "user_id", "_due"], "left")
        .withColumns(
            {
                "service_ok": F.coalesce("service_ok", F.lit(False)),
                "taken0": F.coalesce("taken0", F.lit(False)),
            }
        )
    )


EVENT_COLUMNS = ["e_ts", "e_id", "e_user", "e_sig", "e_kind", "e_old", "e_new"]


def _empty_events(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "e_ts timestamp_ntz, e_id long, e_user string, e_sig string, e_kind string, e_old date, e_new date"
    )


def _lending_evaluate(x: DataFrame, events: DataFrame, max_open: int, loan_days: int) -> DataFrame:
    """Decide requests ``x`` against the snapshot plus the events of requests before each one."""
    r = x.select("request_id", "request_ts", "user_id", "signature", "_today", "_due")
    ev = events
    before = _before(ev["e_ts"], ev["e_id"], r["request_ts"], r["request_id"])

    conv_used = r.join(
        ev.where(ev["e_kind"] == "convert"),
        (r["signature"] == ev["e_sig"]) & (r["user_id"] == ev["e_user"]) & (ev["e_old"] == r["_today"]) & before,
        "left_semi",
    )
    dyn_block = r.join(
        ev,
        (r["signature"] == ev["e_sig"]) & ev["e_new"].between(r["_today"], F.date_add(r["_today"], loan_days)) & before,
        "left_semi",
    )
    key_added = r.join(
        ev,
        (r["signature"] == ev["e_sig"]) & (r["user_id"] == ev["e_user"]) & (ev["e_new"] == r["_due"]) & before,
        "left_semi",
    )
    key_moved = r.join(
        ev.where(ev["e_kind"] == "convert"),
        (r["signature"] == ev["e_sig"]) & (r["user_id"] == ev["e_user"]) & (ev["e_old"] == r["_due"]) & before,
        "left_semi",
    )
    inserts = (
        r.join(ev.where(ev["e_kind"] == "insert"), (r["user_id"] == ev["e_user"]) & before)
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("_added"))
    )
    d = x
    for name, hits in [("_conv_used", conv_used), ("_dyn_block", dyn_block), ("_key_added", key_added), ("_key_moved", key_moved)]:
        d = _flag(d, hits, name)
    d = d.join(inserts, "request_id", "left")
    has_res = F.col("res0") & ~F.col("_conv_used")
    blocked = F.col("blocked0") | F.col("_dyn_block")
    full = (F.col("q0") + F.coalesce(F.col("_added"), F.lit(0))) >= max_open
    taken = (F.col("taken0") & ~F.col("_key_moved")) | F.col("_key_added")
    base = loan_status(~F.col("user_exists"), has_res, blocked, full, F.col("banned"), F.col("in_service"))
    changes = base.isin("converted", "accepted")
    status = (
        F.when(changes & ~F.col("service_ok"), "no_service")
        .when(changes & taken, "duplicate_key")
        .otherwise(base)
    )
    return d.withColumn("status", status)


def _events_of(decided: DataFrame) -> DataFrame:
    made = decided.where(F.col("status").isin("converted", "accepted"))
    return made.select(
        F.col("request_ts").alias("e_ts"),
        F.col("request_id").alias("e_id"),
        F.col("user_id").alias("e_user"),
        F.col("signature").alias("e_sig"),
        F.when(F.col("status") == "converted", "convert").otherwise("insert").alias("e_kind"),
        F.when(F.col("status") == "converted", F.col("_today")).alias("e_old"),
        F.col("_due").alias("e_new"),
    )


def _lending_ready(pending: DataFrame, loan_days: int) -> DataFrame:
    """Pending requests first for their user and with no earlier pending request on the copy
    within ``loan_days`` days (whose new loan could fall due inside this one's window)."""
    first_user = pending.groupBy("user_id").agg(F.min(F.struct("request_ts", "request_id")).alias("_uf"))
    per_day = (
        pending.where(F.col("signature").isNotNull())
        .groupBy(F.col("signature").alias("_sig"), F.col("_today").alias("_day"))
        .agg(F.min(F.struct("request_ts", "request_id")).alias("_m"))
    )
    p = pending
    waits = p.join(
        per_day,
        (p["signature"] == per_day["_sig"])
        & per_day["_day"].between(F.date_sub(p["_today"], loan_days), p["_today"])
        & _before(per_day["_m.request_ts"], per_day["_m.request_id"], p["request_ts"], p["request_id"]),
        "left_semi",
    )
    firsts = pending.join(first_user, "user_id").where(F.col("request_id") == F.col("_uf.request_id")).drop("_uf")
    return firsts.join(waits.select("request_id"), "request_id", "left_anti")


def apply_loans(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame, services: DataFrame,
    max_open: int = MAX_OPEN_ITEMS, loan_days: int = LOAN_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Loan requests applied one by one in time order; returns (decisions, new loans)."""
    spark = requests.sparkSession
    static = _checkpoint(_lending_static(requests, users, copies, loans, services, max_open, loan_days))
    passive_now = (~F.col("user_exists")) | (~F.col("service_ok")) | (
        ~F.col("res0")
        & (F.col("blocked0") | (F.col("q0") >= max_open) | F.col("banned") | ~F.col("in_service"))
    )
    pending = _checkpoint(static.where(~passive_now))
    passive = static.where(passive_now)
    events = _checkpoint(_empty_events(spark))
    decided_parts: list[DataFrame] = []
    while not pending.isEmpty():
        ready = _checkpoint(_lending_ready(pending, loan_days))
        decided = _checkpoint(_lending_evaluate(ready, events, max_open, loan_days))
        decided_parts.append(decided.select("request_id", "status"))
        events = _checkpoint(events.unionByName(_events_of(decided)))
        pending = pending.join(ready.select("request_id"), "request_id", "left_anti")
        # Without a reservation to convert, a user at the limit or a copy lent by an earlier
        # request leaves nothing to change; such requests settle at the end.
        added = events.where(F.col("e_kind") == "insert").groupBy(F.col("e_user").alias("user_id")).agg(
            F.count(F.lit(1)).alias("_added")
        )
        lent = pending.join(
            events,
            (F.col("signature") == F.col("e_sig"))
            & F.col("e_new").between(F.col("_today"), F.col("_due"))
            & _before(F.col("e_ts"), F.col("e_id"), F.col("request_ts"), F.col("request_id")),
            "left_semi",
        )
        at_limit = (F.col("q0") + F.coalesce("_added", F.lit(0))) >= max_open
        pending = _checkpoint(
            _flag(pending.join(added, "user_id", "left"), lent, "_lent")
            .withColumn("_settled", ~F.col("res0") & (at_limit | F.col("_lent")))
            .drop("_added", "_lent")
        )
        passive = passive.unionByName(pending.where("_settled").drop("_settled"))
        pending = pending.where("not _settled").drop("_settled")
    settled = _lending_evaluate(passive, events, max_open, loan_days).select("request_id", "status")
    decisions = settled
    for part in decided_parts:
        decisions = decisions.unionByName(part)
    decisions = decisions.withColumn(
        "code", status_code(F.col("status"))
    )
    return decisions, _apply_lending_events(loans, users, events)


def _apply_lending_events(loans: DataFrame, users: DataFrame, events: DataFrame) -> DataFrame:
    homes = users.select(F.col("user_id").alias("e_user"), F.col("town").alias("_town"), F.col("province").alias("_prov"))
    conv = events.where(F.col("e_kind") == "convert").select(
        F.col("e_sig").alias("signature"), F.col("e_user").alias("user_id"), F.col("e_old").alias("stopdate"),
        F.col("e_new").alias("_new"), F.lit(True).alias("_conv"),
    ).join(homes.withColumnRenamed("e_user", "user_id"), "user_id", "left")
    hit = (F.col("_conv").isNotNull()) & (F.col("type") == "R") & F.col("return").isNull()
    updated = (
        loans.join(conv, ["signature", "user_id", "stopdate"], "left")
        .select(
            "signature",
            "user_id",
            F.when(hit, F.col("_new")).otherwise(F.col("stopdate")).alias("stopdate"),
            F.when(hit, F.col("_town")).otherwise(F.col("town")).alias("town"),
            F.when(hit, F.col("_prov")).otherwise(F.col("province")).alias("province"),
            F.when(hit, F.lit("L")).otherwise(F.col("type")).alias("type"),
            "time",
            "return",
        )
    )
    inserted = events.where(F.col("e_kind") == "insert").join(homes, "e_user", "left").select(
        F.col("e_sig").alias("signature"),
        F.col("e_user").alias("user_id"),
        F.col("e_new").alias("stopdate"),
        F.col("_town").alias("town"),
        F.col("_prov").alias("province"),
        F.lit("L").alias("type"),
        default_of("loans", "time").alias("time"),
        F.lit(None).cast("timestamp_ntz").alias("return"),
    )
    return updated.unionByName(inserted).select(loans.columns)
