"""Rebuilding all fifteen typed tables from the staging extracts.

``load_all`` writes parents before children, each table as a new snapshot,
and records left-out rows and the row counts observed during the writes.  Loans and posts are built from the
*written* users, services, copies and loans, so each later step reads compact
Parquet instead of re-deriving its parents.  ``base_tables`` keeps one such
snapshot per input fingerprint so several reports over the same extracts load
them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from librovan.functions.text import clean, row_key
from librovan.operators import normalize as N
from librovan.operators.integrity import judge_keys, judge_rows
from librovan.schema import STAGING_SCHEMAS, TABLE_ORDER, TABLES
from librovan.sources.tables import TableStore, fingerprint, path_exists, read_staging, work_root

LOAD_VERSION = "1"


def _as_json(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns)).alias("row"))


def _rejects(target: str, source: str, reason: str, rows: DataFrame) -> DataFrame:
    return _as_json(rows).select(
        F.lit(target).alias("table_name"), F.lit(source).alias("source"), F.lit(reason).alias("reason"), "row"
    )


def load_rejects(
    acervus: DataFrame, busstops: DataFrame, raw_loans: DataFrame, users: DataFrame, services: DataFrame,
    copies: DataFrame, loans: DataFrame,
) -> DataFrame:
    """Every staging row a load leaves out, with the table and the rule that excluded it.

    Repeated rows are merged, not rejected, so they do not appear here.
    """
    out = []
    a_title, a_author = clean("title"), clean("main_author")
    out.append(_rejects("books", "acervus", "null_title_or_author", acervus.where(a_title.isNull() | a_author.isNull())))
    out.append(
        _rejects(
            "more_authors", "acervus", "null_title_or_author",
            acervus.where(clean("other_authors").isNotNull() & (a_title.isNull() | a_author.isNull())),
        )
    )
    out.append(_rejects("editions", "acervus", "null_isbn", acervus.where(clean("isbn").isNull())))
    out.append(_rejects("copies", "acervus", "null_signature", acervus.where(clean("signature").isNull())))
    out.append(
        _rejects("drivers", "busstops", "bad_birthdate", busstops.where(N.driver_birthdate().isNull()))
    )
    out.append(_rejects("bibuses", "busstops", "null_plate", busstops.where(clean("plate").isNull())))
    out.append(_rejects("stops", "busstops", "bad_stoptime", busstops.where(N.stop_minute().isNull())))

    uid = clean("user_id")
    out.append(_rejects("users", "raw_loans", "null_user_id", raw_loans.where(uid.isNull())))
    days = N.stop_days(busstops).select("town", "day").distinct()
    keyed = raw_loans.withColumns({"_town": clean("town"), "_day": N.loan_day()})
    no_stop = keyed.where(uid.isNotNull()).join(
        days.withColumnsRenamed({"town": "_town", "day": "_day"}), ["_town", "_day"], "left_anti"
    ).drop("_town", "_day")
    out.append(_rejects("users", "raw_loans", "no_stop_on_day", no_stop))

    ids = users.select("user_id")
    lk = raw_loans.withColumns(
        {"_user_id": uid, "_signature": clean("signature"), "_stopdate": N.loan_day()}
    )
    cols = raw_loans.columns
    unknown_user = lk.join(ids.withColumnRenamed("user_id", "_user_id"), "_user_id", "left_anti")
    out.append(_rejects("loans", "raw_loans", "unknown_user", unknown_user.select(cols)))
    with_home = lk.join(
        users.select(F.col("user_id").alias("_user_id"), F.col("town").alias("_home"), F.col("province").alias("_prov")),
        "_user_id",
    )
    served = services.select(
        F.col("taskdate").alias("_stopdate"), F.col("town").alias("_home"), F.col("province").alias("_prov")
    ).distinct()
    no_service = with_home.join(served, ["_stopdate", "_home", "_prov"], "left_anti")
    out.append(_rejects("loans", "raw_loans", "no_service", no_service.select(cols)))
    has_service = with_home.join(served, ["_stopdate", "_home", "_prov"], "left_semi")
    no_copy = has_service.join(
        copies.select(F.col("signature").alias("_signature")).distinct(), "_signature", "left_anti"
    )
    out.append(_rejects("loans", "raw_loans", "unknown_copy", no_copy.select(cols)))

    keys = loans.select(
        F.col("signature").alias("_signature"), F.col("user_id").alias("_user_id"), F.col("stopdate").alias("_stopdate")
    ).distinct()
    no_loan = lk.where(clean("post").isNotNull()).join(keys, ["_signature", "_user_id", "_stopdate"], "left_anti")
    out.append(_rejects("posts", "raw_loans", "no_loan", no_loan.select(cols)))

    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def load_all(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Write all fifteen typed tables into ``store``; return (table_name, rows, rejected).

    Left-out rows go to the ``load_rejects`` table with their reason.
    """
    acervus = read_staging(spark, data_dir, "acervus")
    busstops = read_staging(spark, data_dir, "busstops")
    raw_loans = read_staging(spark, data_dir, "raw_loans")
    # The bus-stop extract feeds nine loads; read and clean it once.
    busstops = busstops.persist()
    counts: dict[str, Observation] = {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        counts[name] = Observation()
        return store.write(name, rows.observe(counts[name], F.count(F.lit(1)).alias("rows")))

    try:
        plans = N.load_tables(acervus, busstops, raw_loans)
        for name in TABLE_ORDER:
            if name in plans:
                write(name, plans[name])
        loans = write(
            "loans", N.load_loans(raw_loans, store.table("users"), store.table("services"), store.table("copies"))
        )
        write("posts", N.load_posts(raw_loans, loans))
        rejects, rejected = load_rejects(
            acervus, busstops, raw_loans, store.table("users"), store.table("services"), store.table("copies"), loans
        ), Observation()
        by_table = [F.count_if(F.col("table_name") == name).alias(name) for name in TABLE_ORDER]
        store.write("load_rejects", rejects.observe(rejected, *by_table))
    finally:
        busstops.unpersist()
    summary = [(name, counts[name].get["rows"], rejected.get[name]) for name in TABLE_ORDER]
    return store.write("load_counts", spark.createDataFrame(summary, "table_name string, rows long, rejected long").coalesce(1))


def insert_accepted(store: TableStore, name: str, judged: DataFrame, accepted: Column, strict: bool = False) -> DataFrame:
    """Append the accepted rows to a new version of table ``name``; returns all judged rows as written.

    The others go to the table ``quarantine``.  With ``strict``, a single one of
    them leaves the table at its present version.
    """
    judged = store.write("judged", judged)
    quarantine = store.write("quarantine", judged.where(~accepted))
    if not (strict and not quarantine.isEmpty()):
        store.append(name, judged.where(accepted))
    return judged


def load_consistent(candidates: dict[str, DataFrame], store: TableStore, strict: bool = False) -> DataFrame:
    """Write the candidate rows that keep every declared rule as new versions of all tables in ``store``.

    Parents go first, and a row whose parent was rejected is an orphan, so a
    rejection carries down to everything that depends on it.  Returns one row
    per rejected (table_name, row_key, reason) with n_rows; the rejected rows
    themselves go to the table ``quarantine``.  With ``strict``, any rejection
    leaves all tables of ``store`` at their present version.
    """
    spark = store.spark
    judged, accepted = TableStore(spark, f"{store.root}/judged"), {}
    rejected = None
    for name in TABLE_ORDER:
        rows = judge_keys(name, judge_rows(name, candidates[name].select(TABLES[name].names), accepted))
        rows = judged.write(name, rows)
        accepted[name] = rows.where("reason is null").drop("reason")
        failed = rows.where("reason is not null").select(
            F.lit(name).alias("table_name"), row_key(*TABLES[name].primary_key).alias("row_key"), "reason",
            F.to_json(F.struct(*TABLES[name].names)).alias("row"),
        )
        rejected = failed if rejected is None else rejected.unionByName(failed)
    quarantine = store.write("quarantine", rejected)
    if not (strict and not quarantine.isEmpty()):
        for name in TABLE_ORDER:
            store.write(name, accepted[name])
    return quarantine.groupBy("table_name", "row_key", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


_BASE_CACHE: dict[tuple[str, str], TableStore] = {}
BASE_TABLES = [*TABLE_ORDER, "load_rejects", "load_counts"]


def base_tables(spark: SparkSession, data_dir: str) -> TableStore:
    """The typed tables of ``load_all`` for these extracts, loaded once per input version."""
    paths = [f"{data_dir}/{n}.parquet" for n in STAGING_SCHEMAS]
    key = fingerprint(spark, paths, salt=LOAD_VERSION)
    root = f"{work_root(spark)}/librovan/base-{key}"
    cached = _BASE_CACHE.get((root, key))
    if cached is not None:
        # The session that loaded the tables may have ended; only their paths are kept.
        current = TableStore(spark, cached.root)
        current.versions = cached.versions
        return current
    store = TableStore(spark, root)
    if path_exists(spark, f"{root}/load_counts/v0000/_SUCCESS"):
        for name in BASE_TABLES:
            store.adopt(name, f"{root}/{name}/v0000")
    else:
        if path_exists(spark, root):
            # A partial earlier attempt: never write into it, start a new folder.
            store = TableStore(spark, f"{root}-{_attempt_suffix()}")
        load_all(spark, data_dir, store)
    _BASE_CACHE[(root, key)] = store
    return store


def _attempt_suffix() -> str:
    import uuid

    return uuid.uuid4().hex[:8]
