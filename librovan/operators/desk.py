"""All requests of a service desk in one time order: returns, loans and reservations interleaved.

Each request is judged against the loans as every earlier request left them: a
return frees a copy and a place in its reader's quota for the requests after it.

Loans are kept as versions: a row counts for the requests between the one that
made it and the one that closed or converted it.  All requests are decided at
once; then those that come after a changed decision about their copy, reader or
edition are decided again, given the versions that the decisions so far imply,
until no change is left.  A decision depends on earlier requests only, so every
round settles at least the first unsettled one, and decisions that no longer
change are those of taking the requests one by one.  The number of rounds
follows the longest chain of decisions that change each other, and a round's
work the requests that may still change, not the number of requests.  A first
guess deals the free copies of an edition out by rank among the requests for one
day, which settles most of them at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from librovan.functions.defaults import default_of
from librovan.operators.circulation import RETURN_UNKNOWN_HOLDER, loan_status, status_code
from librovan.schema import LOAN_DAYS, MAX_OPEN_ITEMS
from librovan.sources.tables import TableStore

KEY = ["signature", "user_id", "day"]
#: A request's place in time; requests of different kinds may share an id.
AT = "struct<request_ts:timestamp_ntz,request_id:bigint,kind:string>"
#: Outcomes that change the loans.
CHANGES = "status in ('accepted', 'converted')"


def _one_log(kind: str, requests: DataFrame | None, day: Column, new_day: Column, *columns: str) -> list[DataFrame]:
    """A request log in the common form: kind, at, user_id, signature, isbn, day, new_day."""
    if requests is None:
        return []
    own = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in ("user_id", "signature", "isbn")]
    at = F.struct("request_ts", "request_id", F.lit(kind).alias("kind")).alias("at")
    return [requests.select(F.lit(kind).alias("kind"), at, *own, day.alias("day"), new_day.alias("new_day"))]


def _facts(requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame, services: DataFrame) -> DataFrame:
    """Add to every request what no other request can change."""
    known = users.select("user_id", "town", "province", "ban_up2", F.lit(True).alias("known"))
    served = services.select(F.col("taskdate").alias("new_day"), "town", "province", F.lit(True).alias("served")).distinct()
    live = copies.where("deregistered is null").select("signature", F.lit(True).alias("in_service")).distinct()
    facts = requests.join(known, "user_id", "left").join(served, ["new_day", "town", "province"], "left").join(live, "signature", "left")
    return facts.withColumn("banned", F.col("ban_up2") >= F.to_date("at.request_ts")).drop("ban_up2").fillna(False, ["known", "served", "in_service", "banned"])


def _open_rows(loans: DataFrame, users: DataFrame) -> DataFrame:
    """The versions that are there from the start."""
    holders = users.select("user_id", F.lit(True).alias("holder_known")).distinct()
    rows = loans.where("return is null").select("signature", "user_id", F.col("stopdate").alias("day"), "type", "town", "province", "time")
    return rows.join(holders, "user_id", "left").withColumn("since", F.lit(None).cast(AT))


def _versions(first: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every loans row that was or becomes open: its columns, since (NULL from the start) and end (at, moved)."""
    made = outcomes.where(f"{CHANGES} and kind <> 'return'").select(
        "signature", "user_id", F.col("new_day").alias("day"), F.when(F.col("kind") == "loan", "L").otherwise("R").alias("type"),
        "town", "province", default_of("loans", "time").alias("time"), F.col("at").alias("since"), F.lit(True).alias("holder_known"),
    )
    ends = outcomes.where("old_day is not null").groupBy("signature", "user_id", F.col("old_day").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("at", (F.col("kind") == "loan").alias("moved")))).alias("ends")
    )
    later = F.filter("ends", lambda e: F.col("since").isNull() | (e["at"] > F.col("since")))
    return first.unionByName(made).join(ends, KEY, "left").withColumn("end", F.get(later, F.lit(0))).drop("ends")


def _named(kind: str, column: str) -> Column:
    return F.concat(F.lit(f"{kind} "), column)


def _touched(changed: DataFrame, shelf: DataFrame) -> DataFrame:
    """Copies, readers and editions that changed outcomes are about, and the earliest of these: name, since."""
    own = changed.select("at", F.explode(F.array(_named("copy", "signature"), _named("reader", "user_id"))).alias("name"))
    editions = changed.join(shelf, "signature").select("at", _named("edition", "isbn").alias("name"))
    return own.unionByName(editions).groupBy("name").agg(F.min("at").alias("since"))


def _later(requests: DataFrame, touched: DataFrame, kind: str | None) -> DataFrame:
    """Requests that come after a change to what they are about, and all of the given kind."""
    thing, reader = (touched.select(F.col("name").alias(n), F.col("since").alias(f"{n}_since")) for n in ("thing", "reader"))
    after = [F.coalesce(F.col("at") > F.col(since), F.lit(False)) for since in ("thing_since", "reader_since")]
    both = requests.join(thing, "thing", "left").join(reader, "reader", "left")
    return both.where(after[0] | after[1] | F.coalesce(F.col("kind") == F.lit(kind), F.lit(False))).select(requests.columns)


def _near(requests: DataFrame, shelf: DataFrame) -> DataFrame:
    """Whose loans the requests' outcomes depend on: signature or user_id, the other one null."""
    copies = requests.select("signature").unionByName(requests.join(shelf.withColumnRenamed("signature", "copy"), "isbn").select(F.col("copy").alias("signature")))
    readers = requests.where("kind = 'loan'").select(F.lit(None).cast("string").alias("signature"), "user_id")
    return copies.where("signature is not null").unionByName(readers, allowMissingColumns=True).distinct()


def _only(rows: DataFrame, near: DataFrame) -> DataFrame:
    """The rows of these copies and readers."""
    copies = near.where("signature is not null").select("signature", F.lit(True).alias("at_copy"))
    readers = near.where("user_id is not null").select("user_id", F.lit(True).alias("of_reader"))
    return rows.join(copies, "signature", "left").join(readers, "user_id", "left").where("at_copy or of_reader").select(rows.columns)


def _exists() -> Column:
    """Whether a version was made before the request at hand."""
    return F.col("since").isNull() | (F.col("since") < F.col("at"))


def _open() -> Column:
    """Whether a version is open when the request at hand comes."""
    return _exists() & (F.col("end").isNull() | (F.col("end.at") >= F.col("at")))


def _keeps_key() -> Column:
    """Whether a version's key is in use when the request at hand comes; returned rows keep theirs."""
    return _exists() & (F.col("end").isNull() | (F.col("end.at") >= F.col("at")) | ~F.col("end.moved"))


def _any(condition: Column) -> Column:
    return F.coalesce(F.max(condition), F.lit(False))


def _decide_at_copy(requests: DataFrame, versions: DataFrame, max_open: int, loan_days: int) -> DataFrame:
    """Loan and return requests, which name a copy: what they meet there, and the lending rules' verdict."""
    v = versions.select("signature", F.col("user_id").alias("holder"), "holder_known", F.col("day").alias("due"), "type", "since", "end")
    met = requests.select("at", "signature", "user_id", "day", "new_day").join(v, "signature").groupBy("at").agg(
        F.count(F.when(_open(), 1)).alias("n_open"),
        F.min(F.when(_open(), F.struct("holder", "due", "holder_known"))).alias("held"),
        _any(_open() & (F.col("type") == "R") & (F.col("holder") == F.col("user_id")) & (F.col("due") == F.col("day"))).alias("reserved"),
        _any(_open() & (F.col("type") == "L") & F.col("due").between(F.col("day"), F.date_add("day", loan_days))).alias("blocked"),
        _any(_keeps_key() & (F.col("holder") == F.col("user_id")) & (F.col("due") == F.col("new_day"))).alias("taken"),
    )
    # Running sums per reader: a request counts the rows opened before it, less those closed.
    items = versions.where("type in ('L', 'R')")
    steps = items.select("user_id", F.col("since").alias("at"), F.lit(1).alias("change"), F.lit(True).alias("event")).unionByName(
        items.where("end is not null").select("user_id", F.col("end.at").alias("at"), F.lit(-1).alias("change"), F.lit(True).alias("event"))
    ).unionByName(requests.where("kind = 'loan'").select("user_id", "at", F.lit(0).alias("change"), F.lit(False).alias("event")))
    so_far = Window.partitionBy("user_id").orderBy("at", "event").rowsBetween(Window.unboundedPreceding, 0)
    quota = steps.withColumn("items", F.sum("change").over(so_far)).where("not event").select("at", "items")
    d = requests.join(met, "at", "left").join(quota, "at", "left").fillna(False, ["reserved", "blocked", "taken"])
    status = loan_status(~F.col("known"), F.col("reserved"), F.col("blocked"), F.col("items") >= max_open, F.col("banned"), F.col("in_service"))
    changes = status.isin("accepted", "converted")
    lending = F.when(changes & ~F.col("served"), "no_service").when(changes & (F.col("taken") | F.col("taken_before")), "duplicate_key").otherwise(status)
    return d.withColumn("lending", lending)


def _pick_copies(requests: DataFrame, versions: DataFrame, shelf: DataFrame, loan_days: int, by_rank: bool) -> DataFrame:
    """The first copy of the wanted edition that is free for the loan window: at, pick.

    Copies are numbered within their edition, so only those in use are joined, and the
    first number missing among them is free.  With ``by_rank``, the n-th request for an
    edition and day takes the n-th free copy.
    """
    used = versions.where("type in ('L', 'R')").select("signature", F.col("day").alias("due"), "since", "end").join(shelf, "signature").drop("signature")
    window = F.col("due").between(F.col("day"), F.date_add("day", loan_days))
    busy = requests.select("at", "isbn", "day").join(used, "isbn").where(window & _open()).groupBy("at").agg(F.array_sort(F.collect_set("number")).alias("busy"))
    rank = F.row_number().over(Window.partitionBy("isbn", "day", "known", "served").orderBy("at")) if by_rank else F.lit(1)
    number = F.aggregate(F.coalesce("busy", F.array().cast("array<int>")), F.col("rank"), lambda n, b: F.when(b <= n, n + 1).otherwise(n))
    wanted = requests.withColumn("rank", rank).join(busy, "at", "left").select("at", "isbn", number.alias("number"))
    return wanted.join(shelf.withColumnRenamed("signature", "pick"), ["isbn", "number"]).select("at", "pick")


def _reserve(requests: DataFrame, versions: DataFrame, returned: DataFrame, shelf: DataFrame, loan_days: int, by_rank: bool) -> DataFrame:
    """The outcome of every reservation request."""
    picks = _pick_copies(requests, versions, shelf, loan_days, by_rank)
    picked = requests.drop("signature").join(picks, "at", "left").withColumnRenamed("pick", "signature")
    keys = versions.select(*KEY, "since", "end").unionByName(returned, allowMissingColumns=True)
    taken = picked.select("at", *KEY).join(keys, KEY).where(_keeps_key()).select("at", F.lit(True).alias("taken")).distinct()
    status = F.when(~F.col("known"), "unknown_user").when(F.col("signature").isNull(), "no_copy").when(~F.col("served"), "no_service").when(
        F.col("taken"), "duplicate_key"
    ).otherwise("accepted")
    return picked.join(taken, "at", "left").withColumn("status", status).select(
        "kind", "at", "status", F.when(F.col("status") == "accepted", F.col("signature")).alias("signature"), "user_id",
        F.lit(None).cast("date").alias("old_day"), "new_day", "town", "province",
    )


def _decide(
    requests: DataFrame, versions: DataFrame, returned: DataFrame, shelf: DataFrame, max_open: int, loan_days: int, by_rank: bool, kinds: set[str]
) -> DataFrame:
    """The outcome of every request, given the versions that earlier requests left."""
    loan = F.col("kind") == "loan"
    if kinds == {"reservation"}:
        return _reserve(requests, versions, returned, shelf, loan_days, by_rank)
    at_copy = _decide_at_copy(requests.where("kind <> 'reservation'"), versions, max_open, loan_days)
    at_copy = at_copy.withColumn("holder", F.when(~loan & (F.col("n_open") == 1), F.col("held.holder")))
    status = F.when(loan, F.col("lending")).when(F.coalesce("n_open", F.lit(0)) == 0, "no_open").when(F.col("n_open") > 1, "too_many_rows").when(
        F.col("held.holder_known").isNull(), "unknown_user"
    ).when(F.col("at.request_ts") <= F.col("held.due").cast("timestamp_ntz"), "check_violation").otherwise("accepted")
    at_copy = at_copy.withColumn("status", status).select(
        "kind", "at", "status", "signature", F.when(loan, F.col("user_id")).otherwise(F.col("holder")).alias("user_id"),
        F.when(F.col("status") == "converted", F.col("day")).when(~loan & (F.col("status") == "accepted"), F.col("held.due")).alias("old_day"),
        "new_day", "town", "province",
    )
    if "reservation" not in kinds:
        return at_copy
    wanted = requests.where("kind = 'reservation'")
    return at_copy.unionByName(_reserve(wanted, versions, returned, shelf, loan_days, by_rank))


def process_requests(
    users: DataFrame, copies: DataFrame, loans: DataFrame, services: DataFrame, loan_requests: DataFrame | None = None,
    reservation_requests: DataFrame | None = None, return_requests: DataFrame | None = None,
    max_open: int = MAX_OPEN_ITEMS, loan_days: int = LOAN_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Apply requests of all kinds in order of request_ts, request_id and kind; returns (decisions, new loans).

    Decisions: kind (loan, reservation or return), request_id, request_ts,
    status, code, signature (the copy lent, returned or, if accepted, reserved)
    and user_id (the reader; of a return, who held the copy).
    """
    none = F.lit(None).cast("date")
    today = F.to_date("request_ts")
    logs = [
        *_one_log("loan", loan_requests, today, F.date_add(today, loan_days), "user_id", "signature"),
        *_one_log("reservation", reservation_requests, F.col("date"), F.col("date"), "user_id", "isbn"),
        *_one_log("return", return_requests, none, none, "signature"),
    ]
    requests = logs[0]
    for log in logs[1:]:
        requests = requests.unionByName(log)
    kinds = {k for k, log in (("loan", loan_requests), ("reservation", reservation_requests), ("return", return_requests)) if log is not None}
    # Stored tables tell their size, so that the small ones of later rounds are joined without moving the large ones.
    store = TableStore.fresh(requests.sparkSession, "requests")
    returned = loans.where("return is not null").select("signature", "user_id", F.col("stopdate").alias("day")).distinct()
    before = returned.withColumnRenamed("day", "new_day").withColumn("taken_before", F.lit(True))
    requests = _facts(requests, users, copies, loans, services).join(before, ["signature", "user_id", "new_day"], "left").fillna(False, ["taken_before"])
    # What a request is about; of a loan, the reader's other items count too.
    thing = F.when(F.col("kind") == "reservation", _named("edition", "isbn")).otherwise(_named("copy", "signature"))
    requests = store.write("requests", requests.withColumns({"thing": thing, "reader": F.when(F.col("kind") == "loan", _named("reader", "user_id")).otherwise(thing)}))
    wanted = requests.where("kind = 'reservation'")
    returned = store.write("returned", returned.join(wanted.select("user_id", "day").distinct(), ["user_id", "day"], "left_semi"))
    number = F.row_number().over(Window.partitionBy("isbn").orderBy("signature"))
    live = copies.where("deregistered is null").select("isbn", "signature").join(wanted.select("isbn").distinct(), "isbn", "left_semi")
    shelf = store.write("shelf", live.distinct().withColumn("number", number))
    first = store.write("open", _open_rows(loans, users))

    def decide(asked: DataFrame, outcomes: DataFrame, by_rank: bool) -> DataFrame:
        near = store.write("near", _near(asked, shelf))
        versions = _versions(_only(first, near), _only(outcomes.where(CHANGES), near))
        return store.write("decided", _decide(asked, versions, returned, shelf, max_open, loan_days, by_rank, kinds))

    nothing = requests.limit(0).select("kind", "at", F.lit("").alias("status"), "signature", "user_id", F.col("day").alias("old_day"), "new_day", "town", "province")
    outcomes = decide(requests, nothing, "reservation" in kinds)
    # The first guess may be wrong without any change before it, so all reservations are decided again.
    changed, guessed = outcomes.where(CHANGES), "reservation"
    while not changed.isEmpty():
        asked = store.write("asked", _later(requests, store.write("touched", _touched(changed, shelf)), guessed))
        decided, guessed = decide(asked, outcomes, False), None
        old, new = outcomes.join(asked.select("at"), "at", "left_semi").select(decided.columns).where(CHANGES), decided.where(CHANGES)
        changed = store.write("changed", old.subtract(new).unionByName(new.subtract(old)))
        outcomes = store.write("outcomes", outcomes.join(asked.select("at"), "at", "left_anti").unionByName(decided))
    decisions = outcomes.select(
        "kind", "at.request_id", "at.request_ts", "status",
        F.when(F.col("kind") == "loan", status_code(F.col("status"))).when((F.col("kind") == "return") & (F.col("status") == "unknown_user"), RETURN_UNKNOWN_HOLDER).alias("code"),
        "signature", "user_id",
    )
    kept = _versions(first, outcomes).where("end is null or not end.moved").withColumns({"stopdate": F.col("day"), "return": F.col("end.at.request_ts")})
    return decisions, loans.where("return is not null").unionByName(kept.select(loans.columns))


def apply_reservations(
    requests: DataFrame, users: DataFrame, copies: DataFrame, loans: DataFrame, services: DataFrame, loan_days: int = LOAN_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Reservation requests alone, applied one by one in time order; returns (decisions, new loans)."""
    decisions, new_loans = process_requests(users, copies, loans, services, reservation_requests=requests, loan_days=loan_days)
    return decisions.select("request_id", "status", "signature"), new_loans
