"""Runnable jobs: each takes a SparkSession and the folder holding the extracts
and request logs, runs one piece of work end to end, and returns its result.

Jobs that change tables write new versions into a fresh folder under the
cluster's checkpoint folder and never touch their inputs.  Jobs that start
from the loaded tables share one ``load_all`` snapshot per input version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from librovan.operators import changes as T
from librovan.operators import circulation as R
from librovan.operators import deletes as D
from librovan.operators import increments as I
from librovan.operators import integrity as C
from librovan.operators import normalize as N
from librovan.operators import reports as Q
from librovan.operators.repairs import repair_catalogue, repaired_keys
from librovan.operators.desk import apply_reservations as apply_desk_reservations, process_requests
from librovan.functions.defaults import apply_defaults, default_of
from librovan.functions.text import clean
from librovan.plans.loading import base_tables, insert_accepted, load_all as _load_all, load_consistent
from librovan.schema import TABLE_ORDER
from librovan.sources.tables import TableStore, fingerprint, read_log, read_staging

# ---------------------------------------------------------------- helpers


def _staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_staging(spark, data_dir, name)


def _typed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return base_tables(spark, data_dir).tables(TABLE_ORDER)


def _store_with(spark: SparkSession, data_dir: str, label: str, name: str) -> TableStore:
    """A fresh store that starts from the loaded version of one table."""
    store = TableStore.fresh(spark, label)
    store.adopt(name, *base_tables(spark, data_dir).versions[name][-1])
    return store


def _write_one(spark: SparkSession, label: str, name: str, df: DataFrame) -> DataFrame:
    return TableStore.fresh(spark, label).write(name, df)


#: Paths of results already computed, by the inputs they came from.
_RESERVED: dict[tuple[str, str], tuple[tuple[str, ...], tuple[str, ...]]] = {}


def reserved_snapshot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(decisions, loans) after the reservation log is applied to the loaded tables."""
    base = base_tables(spark, data_dir)
    key = (base.root, fingerprint(spark, [f"{data_dir}/reservation_requests.parquet"]))
    if key not in _RESERVED:
        t = base.tables(TABLE_ORDER)
        decisions, loans = apply_desk_reservations(
            read_log(spark, data_dir, "reservation_requests"), t["users"], t["copies"], t["loans"], t["services"]
        )
        store = TableStore.fresh(spark, "apply_reservations")
        store.write("loans", loans)
        store.write("reservation_decisions", decisions)
        _RESERVED[key] = (store.versions["reservation_decisions"][-1], store.versions["loans"][-1])
    decisions_path, loans_path = _RESERVED[key]
    return spark.read.parquet(*decisions_path), spark.read.parquet(*loans_path)


def _circulation(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Loaded users and copies with loans after the reservation log."""
    t = dict(_typed(spark, data_dir))
    t["loans"] = reserved_snapshot(spark, data_dir)[1]
    return t


# ---------------------------------------------------------------- loads


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_one(spark, "load_books", "books", N.load_books(_staging(spark, data_dir, "acervus")))


def load_more_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_one(spark, "load_more_authors", "more_authors", N.load_more_authors(_staging(spark, data_dir, "acervus")))


def load_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_one(spark, "load_editions", "editions", N.load_editions(_staging(spark, data_dir, "acervus")))


def load_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_one(spark, "load_copies", "copies", N.load_copies(_staging(spark, data_dir, "acervus")))


def _busstops_job(name: str, fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _write_one(spark, f"load_{name}", name, fn(_staging(spark, data_dir, "busstops")))

    job.__name__ = f"load_{name}"
    job.__doc__ = fn.__doc__
    return job


load_municipalities = _busstops_job("municipalities", N.load_municipalities)
load_routes = _busstops_job("routes", N.load_routes)
load_drivers = _busstops_job("drivers", N.load_drivers)
load_bibuses = _busstops_job("bibuses", N.load_bibuses)
load_assign_drv = _busstops_job("assign_drv", N.load_assign_drv)
load_assign_bus = _busstops_job("assign_bus", N.load_assign_bus)
load_stops = _busstops_job("stops", N.load_stops)
load_services = _busstops_job("services", N.load_services)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = N.load_users(_staging(spark, data_dir, "raw_loans"), _staging(spark, data_dir, "busstops"))
    return _write_one(spark, "load_users", "users", users)


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    loans = N.load_loans(_staging(spark, data_dir, "raw_loans"), t["users"], t["services"], t["copies"])
    return _write_one(spark, "load_loans", "loans", loans)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return _write_one(spark, "load_posts", "posts", N.load_posts(_staging(spark, data_dir, "raw_loans"), t["loans"]))


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all fifteen tables into a fresh folder; one row per table with counts."""
    return _load_all(spark, data_dir, TableStore.fresh(spark, "load_all"))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_tables(spark, data_dir).table("load_rejects")


def load_consistent_tables(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Load only rows that keep every declared rule; returns the rejected keys with their reason."""
    base = base_tables(spark, data_dir)
    store = TableStore.fresh(spark, "load_consistent_tables")
    for name in TABLE_ORDER:
        store.adopt(name, *base.versions[name][-1])
    return load_consistent(base.tables(TABLE_ORDER), store, strict)


# ---------------------------------------------------------------- extract audits


def _extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: _staging(spark, data_dir, n) for n in ("acervus", "busstops", "raw_loans")}


def staging_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.staging_duplicate_rows(_extracts(spark, data_dir))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_staging_columns(_extracts(spark, data_dir))


def conflicting_book_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_book_attributes(_staging(spark, data_dir, "acervus"))


def conflicting_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conflicting_national_ids(_staging(spark, data_dir, "acervus"))


def users_in_several_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.users_in_several_towns(_staging(spark, data_dir, "raw_loans"))


# ---------------------------------------------------------------- reports


def edition_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.edition_languages(N.load_editions(_staging(spark, data_dir, "acervus")))


def multilingual_books(spark: SparkSession, data_dir: str, min_languages: int = 3) -> DataFrame:
    return Q.multilingual_books(N.load_editions(_staging(spark, data_dir, "acervus")), min_languages)


def never_loaned_books(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.never_loaned_books(t["editions"], t["copies"], t["loans"])


def unread_multilingual_books(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.unread_multilingual_books(t["editions"], t["copies"], t["loans"])


def award_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.award_lookup(t["books"], read_log(spark, data_dir, "award_queries"))


def route_count(spark: SparkSession, data_dir: str, prompt: str | None = "Routes: ") -> DataFrame:
    return Q.route_count(N.load_routes(_staging(spark, data_dir, "busstops")), prompt)


def loan_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.loan_provenance(t["loans"], t["copies"], t["editions"], t["books"])


def approx_borrowers_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.approx_borrowers_per_book(t["loans"], t["copies"], t["editions"])


def approx_borrowers_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_borrowers_per_town(_typed(spark, data_dir)["loans"])


def overdue_notices(spark: SparkSession, data_dir: str, as_of: str = "2025-07-01") -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.overdue_notices(t["loans"], t["users"], as_of)


def route_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return Q.route_usage(t["services"], t["assign_bus"], t["loans"])


def bus_packing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copies reserved for each bus and day, stored so that one bus and day can be read alone."""
    t = _typed(spark, data_dir)
    accepted = reserved_snapshot(spark, data_dir)[0].where("status = 'accepted'").select("request_id", "signature")
    reserved = read_log(spark, data_dir, "reservation_requests").join(accepted, "request_id")
    packed = Q.bus_packing_list(reserved, t["users"], t["editions"], t["services"], t["stops"])
    store = TableStore.fresh(spark, "bus_packing_list")
    return store.write("packing", packed.repartition("bus", "taskdate"), ["bus", "taskdate"]).select(packed.columns)


def repair_catalogue_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue keys that only white space sets apart; writes the tables with such records reunited."""
    store = TableStore.fresh(spark, "repair_catalogue_keys")
    for name, rows in repair_catalogue(_staging(spark, data_dir, "acervus")).items():
        store.write(name, rows)
    return repaired_keys(_typed(spark, data_dir))


# ---------------------------------------------------------------- integrity


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_not_null(_typed(spark, data_dir))


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_domain(_typed(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_primary_key(_typed(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_unique(_typed(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_foreign_key(_typed(spark, data_dir))


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_row_rules(_typed(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared rule over the loaded tables; the violation list is written."""
    return _write_one(spark, "integrity_audit", "violations", C.integrity_audit(_typed(spark, data_dir)))


def cascade_delete_towns(spark: SparkSession, data_dir: str, max_population: int = 200) -> DataFrame:
    removed, remaining = C.cascade_delete_towns(_typed(spark, data_dir), max_population)
    store = TableStore.fresh(spark, "cascade_delete_towns")
    for name, df in remaining.items():
        store.write(name, df)
    return store.write("removed", removed)


def restrict_delete_towns(spark: SparkSession, data_dir: str, max_population: int = 200) -> DataFrame:
    t = _typed(spark, data_dir)
    doomed = t["municipalities"].where(F.col("population") < max_population)
    return C.town_blocks(doomed, t)


def delete_by_references(
    spark: SparkSession, data_dir: str, targets: list[tuple[str, list[str | None]]] | None = None
) -> DataFrame:
    """What deleting each key of each table takes along or what forbids it; deletes the ``targets``,
    given as (table name, key parts as text)."""
    tables = _typed(spark, data_dir)
    store = TableStore.fresh(spark, "delete_by_references")
    effects = store.write("effects", D.delete_effects(tables))
    if targets:
        for name, rows in D.delete_keys(tables, spark.createDataFrame(targets, D.TARGET_SCHEMA), effects).items():
            store.write(name, rows)
    return effects


def purge_returned_loans(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    removed, remaining = C.purge_returned_loans(_typed(spark, data_dir), cutoff)
    store = TableStore.fresh(spark, "purge_returned_loans")
    for name, df in remaining.items():
        store.write(name, df)
    return store.write("removed", removed)


def validated_insert_loans(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Candidate loans from the lending log judged by every declared rule; with ``strict``, all go in or none."""
    t = _typed(spark, data_dir)
    reqs = read_log(spark, data_dir, "loan_requests")
    homes = t["users"].select("user_id", "town", "province")
    cands = reqs.join(homes, "user_id", "left").select(
        "request_id",
        "signature",
        "user_id",
        F.date_add(F.to_date("request_ts"), 14).alias("stopdate"),
        "town",
        "province",
        F.lit("L").alias("type"),
    )
    judged = C.validated_insert("loans", apply_defaults(cands, "loans"), t, "request_id")
    store = _store_with(spark, data_dir, "validated_insert_loans", "loans")
    judged = insert_accepted(store, "loans", judged, F.col("reason").isNull(), strict)
    return judged.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def insert_screened_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    subs = read_log(spark, data_dir, "post_submissions").withColumns(
        {c: F.coalesce(c, default_of("posts", c)) for c in ("likes", "dislikes")}
    )
    judged = _judge_posts(T.screen_posts(subs, t["users"]), t)
    store = _store_with(spark, data_dir, "insert_screened_posts", "posts")
    judged = insert_accepted(store, "posts", judged, F.col("status") == "accepted")
    return judged.select("submission_id", "status", "code")


def _judge_posts(screened: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    judged = C.validated_insert(
        "posts",
        screened.select("submission_id", *t["posts"].columns, F.col("code").alias("screen_code")),
        t,
        "submission_id",
        extra_rules=[("screened", F.col("screen_code").isNotNull())],
        width_columns=["text"],
    )
    codes = screened.select("submission_id", F.col("code").alias("screen_code"))
    return judged.join(codes, "submission_id").select(
        "submission_id",
        *t["posts"].columns,
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("status"),
        F.when(F.col("reason") == "screened", F.col("screen_code")).cast("int").alias("code"),
    )


# ---------------------------------------------------------------- circulation


def user_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    users = N.load_users(_staging(spark, data_dir, "raw_loans"), _staging(spark, data_dir, "busstops"))
    return R.user_standing(read_log(spark, data_dir, "loan_requests"), users)


def open_item_quota(spark: SparkSession, data_dir: str, max_open: int = 2) -> DataFrame:
    return R.open_item_quota(reserved_snapshot(spark, data_dir)[1], max_open)


def match_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.match_reservation(read_log(spark, data_dir, "loan_requests"), reserved_snapshot(spark, data_dir)[1])


def copy_conflicts(spark: SparkSession, data_dir: str, loan_days: int = 14) -> DataFrame:
    return R.copy_conflicts(read_log(spark, data_dir, "loan_requests"), reserved_snapshot(spark, data_dir)[1], loan_days)


def copy_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = N.load_copies(_staging(spark, data_dir, "acervus"))
    return R.copy_in_service(read_log(spark, data_dir, "loan_requests"), copies)


def decide_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _circulation(spark, data_dir)
    return R.decide_loans(read_log(spark, data_dir, "loan_requests"), t["users"], t["copies"], t["loans"])


def convert_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _circulation(spark, data_dir)
    reqs = read_log(spark, data_dir, "loan_requests")
    decisions = R.decide_loans(reqs, t["users"], t["copies"], t["loans"])
    return R.convert_reservations(decisions, reqs, t["users"], t["loans"])


_APPLIED: dict[tuple[str, str], tuple[str, str]] = {}


def _applied_loans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    logs = [f"{data_dir}/{name}.parquet" for name in ("reservation_requests", "loan_requests")]
    key = (base_tables(spark, data_dir).root, fingerprint(spark, logs))
    if key not in _APPLIED:
        t = _circulation(spark, data_dir)
        decisions, loans = R.apply_loans(
            read_log(spark, data_dir, "loan_requests"), t["users"], t["copies"], t["loans"], t["services"]
        )
        store = TableStore.fresh(spark, "apply_loans")
        store.write("loans", loans)
        store.write("loan_decisions", decisions)
        _APPLIED[key] = (store.versions["loan_decisions"][-1], store.versions["loans"][-1])
    decisions_path, loans_path = _APPLIED[key]
    return spark.read.parquet(*decisions_path), spark.read.parquet(*loans_path)


def apply_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _applied_loans(spark, data_dir)[0].select("request_id", "status", "code")


def available_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return R.available_copies(read_log(spark, data_dir, "reservation_requests"), t["copies"], t["loans"])


def decide_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    return R.decide_reservations(read_log(spark, data_dir, "reservation_requests"), t["users"], t["copies"], t["loans"])


def apply_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reserved_snapshot(spark, data_dir)[0].select("request_id", "status", "signature")


def decide_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _circulation(spark, data_dir)
    return R.decide_returns(read_log(spark, data_dir, "return_requests"), t["users"], t["loans"])


def apply_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _circulation(spark, data_dir)
    decisions, loans = R.apply_returns(read_log(spark, data_dir, "return_requests"), t["users"], t["loans"])
    store = TableStore.fresh(spark, "apply_returns")
    store.write("loans", loans)
    return store.write("return_decisions", decisions)


def run_request_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three request logs applied together in time order to the loaded tables, as at one service desk."""
    t = _typed(spark, data_dir)
    logs = {name: read_log(spark, data_dir, name) for name in ("loan_requests", "reservation_requests", "return_requests")}
    decisions, loans = process_requests(t["users"], t["copies"], t["loans"], t["services"], **logs)
    store = TableStore.fresh(spark, "run_request_day")
    store.write("loans", loans)
    return store.write("decisions", decisions)


# ---------------------------------------------------------------- change rules


def backfill_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    books = T.update_read_counts(t["books"].withColumn("lecturas", F.lit(0).cast("long")), t["loans"], t["copies"], t["editions"])
    written = _write_one(spark, "backfill_read_counts", "books", books)
    return written.select("title", "author", "lecturas")


def update_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _typed(spark, data_dir)
    decisions, _ = _applied_loans(spark, data_dir)
    reqs = read_log(spark, data_dir, "loan_requests")
    new_loans = decisions.where(F.col("status") == "accepted").join(reqs, "request_id").select("signature")
    books = T.update_read_counts(t["books"], new_loans, t["copies"], t["editions"])
    written = _write_one(spark, "update_read_counts", "books", books)
    return written.select("title", "author", "lecturas")


def screen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the submitted posts, and add the accepted ones to a new version of the posts table."""
    users = N.load_users(_staging(spark, data_dir, "raw_loans"), _staging(spark, data_dir, "busstops"))
    screened = T.screen_posts(read_log(spark, data_dir, "post_submissions"), users)
    store = _store_with(spark, data_dir, "screen_posts", "posts")
    screened = insert_accepted(store, "posts", screened, F.col("status") == "accepted")
    return screened.select("submission_id", "status", "code")


def stamp_deregistration(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = N.load_copies(_staging(spark, data_dir, "acervus"))
    changes = read_log(spark, data_dir, "copy_changes")
    store = TableStore.fresh(spark, "stamp_deregistration")
    store.write("rejected_changes", T.split_changes(changes)[1])
    return store.write("copies", T.stamp_deregistration(copies, changes))


def withdraw_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    stamped = stamp_deregistration(spark, data_dir)
    decided, remaining = C.withdraw_copies(stamped, _typed(spark, data_dir)["loans"])
    store = TableStore.fresh(spark, "withdraw_copies")
    store.write("copies", remaining)
    return store.write("withdrawals", decided)


# ---------------------------------------------------------------- increments


def merge_catalogue_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue rows of signatures ending in 5-9 (and those without one), then merge
    the rows ending in 0-4 as a later batch; returns the merged books table."""
    acervus = _staging(spark, data_dir, "acervus")
    in_batch = F.coalesce(clean("signature").rlike("[0-4]$"), F.lit(False))
    stored, batch = acervus.where(~in_batch), acervus.where(in_batch)
    store = TableStore.fresh(spark, "merge_catalogue_increment")
    books = store.write("books", N.load_books(stored))
    state = store.write("edition_state", I.edition_parts(stored))
    store.write("editions", I.finish_editions(state))
    copies = store.write("copies", N.load_copies(stored))
    merged = I.merge_catalogue(books, state, copies, batch)
    store.write("editions", I.finish_editions(store.write("edition_state", merged["edition_state"])))
    store.write("copies", merged["copies"])
    return store.write("books", merged["books"])


def merge_loans_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan extract of September to November, then merge the other months as a
    later batch; returns the merged loans table."""
    raw = _staging(spark, data_dir, "raw_loans")
    busstops = _staging(spark, data_dir, "busstops")
    t = _typed(spark, data_dir)
    month = F.substring(clean("date_time"), 4, 2)
    in_stored = F.coalesce(month.isin("09", "10", "11"), F.lit(False))
    stored_raw, batch = raw.where(in_stored), raw.where(~in_stored)
    store = TableStore.fresh(spark, "merge_loans_increment")
    state = store.write("user_state", I.user_state(stored_raw, busstops))
    users = store.write("users", I.finish_users(state))
    cands = store.write("loan_candidates", I.loan_candidates(stored_raw))
    loans = store.write("loans", I.build_loans(cands, users, t["services"], t["copies"]))
    post_cands = store.write("post_candidates", I.post_candidates(stored_raw))
    posts = store.write(
        "posts", N.conform(post_cands.join(loans.select("signature", "user_id", "stopdate").distinct(),
                                           ["signature", "user_id", "stopdate"], "left_semi"), "posts")
    )
    stored = {"user_state": state, "users": users, "loans": loans, "loan_candidates": cands,
              "post_candidates": post_cands, "posts": posts}
    merged = I.merge_loans(stored, batch, busstops, t["services"], t["copies"])
    for name in ("user_state", "users", "loan_candidates", "post_candidates", "posts", "loans"):
        store.write(name, merged[name])
    return store.table("loans")
