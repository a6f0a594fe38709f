"""Declared keys, references and row checks evaluated table-wide.

Each check returns violations as ``(table_name, rule, row_key)`` rows, where
``row_key`` is the row's primary key as text joined by '|'.  Required and
width rules run as one pass per table (all rule names of a row built in one
array, then exploded).  Key checks are grouped counts with map-side partial
aggregation, references are ``left_anti`` joins against the parent's distinct
keys, and deletes are semi/anti joins applied in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from librovan.functions.text import midnight, row_key
from librovan.schema import CONDITIONS, FOREIGN_KEYS, TABLES, ForeignKey

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _pk_text(name: str) -> F.Column:
    return row_key(*TABLES[name].primary_key)


def _violations(name: str, df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """One row per (row, failing rule), where each rule is a condition that marks failure."""
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return (
        df.select(_pk_text(name).alias("row_key"), F.explode(failing).alias("rule"))
        .select(F.lit(name).alias("table_name"), "rule", "row_key")
        .distinct()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Required (primary-key and NOT NULL) columns holding NULL."""
    parts = []
    for name, spec in TABLES.items():
        if name in tables:
            rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
            parts.append(_violations(name, tables[name], rules))
    return _union(parts)


def _too_wide(col) -> F.Column | None:
    if col.width is None:
        return None
    c = F.col(col.name)
    if isinstance(col.dtype, T.StringType):
        return F.length(c) > col.width
    return F.abs(c.cast("long")) >= 10**col.width


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width; integers with more digits than declared."""
    parts = []
    for name, spec in TABLES.items():
        if name in tables:
            rules = [(f"width:{c.name}", _too_wide(c)) for c in spec.columns if c.width is not None]
            parts.append(_violations(name, tables[name], rules))
    return _union(parts)


def _repeated(name: str, df: DataFrame, cols: tuple[str, ...], rule: str) -> DataFrame:
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return (
        df.where(complete)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), row_key(*cols).alias("row_key"), "n_rows")
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by two or more rows (keys with a NULL part are skipped)."""
    return _union(
        [_repeated(n, tables[n], s.primary_key, "primary_key") for n, s in TABLES.items() if n in tables]
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of the alternate keys held by two or more rows."""
    parts = []
    for name, spec in TABLES.items():
        if name in tables:
            for cols in spec.unique:
                parts.append(_repeated(name, tables[name], cols, "unique:" + ",".join(cols)))
    return _union(parts)


def orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose complete key names no parent row."""
    keys = parent.select([F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()
    complete = F.lit(True)
    for c in fk.columns:
        complete = complete & F.col(c).isNotNull()
    return child.where(complete).join(keys, list(fk.columns), "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the seventeen references whose key names no parent row."""
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.child in tables and fk.parent in tables:
            bad = orphans(tables[fk.child], tables[fk.parent], fk)
            parts.append(
                bad.select(
                    F.lit(fk.child).alias("table_name"), F.lit(fk.rule).alias("rule"), _pk_text(fk.child).alias("row_key")
                ).distinct()
            )
    return _union(parts)


def row_rules() -> dict[str, list[tuple[str, F.Column]]]:
    """The seven declared row checks as conditions that are TRUE when the row fails.

    A check fails only when it is FALSE; an unknown result passes, hence ``~coalesce(check, True)``.
    """

    def fails(check: F.Column) -> F.Column:
        return ~F.coalesce(check, F.lit(True))

    return {
        "copies": [("check:condition", fails(F.col("condition").isin(CONDITIONS)))],
        "drivers": [
            ("check:driver_phone", fails(F.col("phone") > 99999999)),
            ("check:contract", fails(F.col("cont_end").isNull() | (F.col("cont_start") < F.col("cont_end")))),
        ],
        "bibuses": [("check:itv", fails(F.col("last_itv") < midnight("next_itv")))],
        "users": [("check:user_phone", fails(F.col("phone") > 99999999))],
        "loans": [("check:return", fails(F.col("return").isNull() | (F.col("return") > midnight("stopdate"))))],
        "posts": [("check:post_date", fails(midnight("stopdate") < F.col("post_date")))],
    }


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [_violations(n, tables[n], rules) for n, rules in row_rules().items() if n in tables]
    return _union(parts)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule over all tables, as one distinct violation list."""
    return _union(
        [
            check_not_null(tables),
            check_domain(tables),
            check_primary_key(tables).select(VIOLATION_COLUMNS),
            check_unique(tables).select(VIOLATION_COLUMNS),
            check_foreign_key(tables),
            check_row_rules(tables),
        ]
    ).distinct()


# ---------------------------------------------------------------- deletes


def town_blocks(towns: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Why each (town, province) to delete is blocked: users living there, or loans on its services.

    Returns (town, province, blocking_table, blocking_rows) for blocked towns only.
    """
    keys = towns.select("town", "province").distinct()
    users = (
        tables["users"].join(keys, ["town", "province"], "left_semi")
        .groupBy("town", "province").agg(F.count(F.lit(1)).alias("blocking_rows"))
        .withColumn("blocking_table", F.lit("users"))
    )
    stops = tables["stops"].join(keys, ["town", "province"], "left_semi").select("town", "province").distinct()
    services = tables["services"].join(stops, ["town", "province"], "left_semi").select(
        "town", "province", F.col("taskdate").alias("stopdate")
    ).distinct()
    loans = (
        tables["loans"].join(services, ["town", "province", "stopdate"], "left_semi")
        .groupBy("town", "province").agg(F.count(F.lit(1)).alias("blocking_rows"))
        .withColumn("blocking_table", F.lit("loans"))
    )
    cols = ["town", "province", "blocking_table", "blocking_rows"]
    return users.select(cols).unionByName(loans.select(cols))


def cascade_delete_towns(
    tables: dict[str, DataFrame], max_population: int = 200
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete municipalities below ``max_population`` with their stops and services.

    A town blocked by a restricting reference (a user's home, or a loan on one of
    its services) removes nothing.  Returns the removed rows as (table_name,
    row_key) and the new municipalities, stops and services tables.
    """
    muni = tables["municipalities"]
    doomed = muni.where(F.col("population") < max_population)
    blocked = town_blocks(doomed, tables).select("town", "province").distinct()
    towns = doomed.select("town", "province").distinct().join(blocked, ["town", "province"], "left_anti")
    gone_muni = doomed.join(towns, ["town", "province"], "left_semi")
    gone_stops = tables["stops"].join(towns, ["town", "province"], "left_semi")
    stopped = gone_stops.select("town", "province").distinct()
    gone_services = tables["services"].join(stopped, ["town", "province"], "left_semi")
    removed = _union(
        [
            gone_muni.select(F.lit("municipalities").alias("table_name"), _pk_text("municipalities").alias("row_key")),
            gone_stops.select(F.lit("stops").alias("table_name"), _pk_text("stops").alias("row_key")),
            gone_services.select(F.lit("services").alias("table_name"), _pk_text("services").alias("row_key")),
        ]
    ).distinct()
    remaining = {
        "municipalities": muni.join(
            towns.withColumn("_gone", F.lit(True)), ["town", "province"], "left"
        ).where(~(F.col("_gone").isNotNull() & F.coalesce(F.col("population") < max_population, F.lit(False))))
        .select(muni.columns),
        "stops": tables["stops"].join(towns, ["town", "province"], "left_anti"),
        "services": tables["services"].join(stopped, ["town", "province"], "left_anti"),
    }
    return removed, remaining


def purge_returned_loans(
    tables: dict[str, DataFrame], cutoff: str = "2025-01-01 00:00:00"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete loans returned before ``cutoff`` and, by cascade, their posts."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    loans, posts = tables["loans"], tables["posts"]
    is_gone = F.col("return").isNotNull() & (F.col("return") < limit)
    gone = loans.where(is_gone)
    keys = gone.select("signature", "user_id", "stopdate").distinct()
    gone_posts = posts.join(keys, ["signature", "user_id", "stopdate"], "left_semi")
    removed = (
        gone.select(F.lit("loans").alias("table_name"), _pk_text("loans").alias("row_key"))
        .unionByName(gone_posts.select(F.lit("posts").alias("table_name"), _pk_text("posts").alias("row_key")))
        .distinct()
    )
    remaining = {
        "loans": loans.where(~F.coalesce(is_gone, F.lit(False))),
        "posts": posts.join(keys, ["signature", "user_id", "stopdate"], "left_anti"),
    }
    return removed, remaining


def withdraw_copies(copies: DataFrame, loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete copies in condition D unless a loan (open or returned) still names them."""
    doomed = copies.where(F.col("condition") == "D")
    # Count loans only for the candidate signatures, not for the whole loans table.
    held = (
        loans.join(doomed.select("signature").distinct(), "signature", "left_semi")
        .groupBy("signature").agg(F.count(F.lit(1)).alias("n_loans"))
    )
    candidates = doomed.join(held, "signature", "left")
    n = F.coalesce(F.col("n_loans"), F.lit(0)).cast("long")
    decided = candidates.select("signature", "isbn", (n == 0).alias("removed"), n.alias("blocking_loans"))
    removed = decided.where("removed").select("signature", "isbn")
    remaining = copies.join(removed.select("signature"), "signature", "left_anti").select(copies.columns)
    return decided, remaining


# ---------------------------------------------------------------- guarded inserts


def judge_rows(
    name: str,
    candidates: DataFrame,
    parents: dict[str, DataFrame],
    extra_rules: list[tuple[str, F.Column]] | None = None,
    width_columns: list[str] | None = None,
) -> DataFrame:
    """Add ``reason``, the first declared rule of table ``name`` that each row fails by itself, or NULL.

    Order: any ``extra_rules`` (conditions TRUE on failure), 'not_null', 'width' (all declared
    widths, or only ``width_columns``), 'check', and 'foreign_key', a complete key that
    names no row of ``parents``.
    """
    spec = TABLES[name]
    df = candidates
    steps: list[tuple[str, F.Column]] = list(extra_rules or [])
    not_null = F.lit(False)
    for c in spec.required:
        not_null = not_null | F.col(c).isNull()
    steps.append(("not_null", not_null))
    wide = F.lit(False)
    for c in spec.columns:
        if width_columns is not None and c.name not in width_columns:
            continue
        cond = _too_wide(c)
        if cond is not None:
            wide = wide | F.coalesce(cond, F.lit(False))
    steps.append(("width", wide))
    checks = row_rules().get(name, [])
    if checks:
        bad = F.lit(False)
        for _, cond in checks:
            bad = bad | cond
        steps.append(("check", bad))

    # Reference checks as flags from semi-joins against each parent's keys.
    flags, orphan = [], F.lit(False)
    for i, fk in enumerate(f for f in FOREIGN_KEYS if f.child == name):
        flags.append(f"_fk{i}")
        keys = parents[fk.parent].select(
            [F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]
        ).distinct().withColumn(flags[-1], F.lit(True))
        df = df.join(keys, list(fk.columns), "left")
        complete = F.lit(True)
        for c in fk.columns:
            complete = complete & F.col(c).isNotNull()
        orphan = orphan | (complete & F.col(flags[-1]).isNull())
    steps.append(("foreign_key", orphan))

    reason = F.lit(None).cast("string")
    for rule, cond in reversed(steps):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)).otherwise(reason)
    return df.withColumn("reason", reason).select(*candidates.columns, "reason")


def validated_insert(
    name: str,
    candidates: DataFrame,
    tables: dict[str, DataFrame],
    id_col: str,
    extra_rules: list[tuple[str, F.Column]] | None = None,
    width_columns: list[str] | None = None,
) -> DataFrame:
    """Judge candidate rows of table ``name`` by its declared rules, first failing wins.

    The rules of ``judge_rows`` come first, then 'primary_key': a key already
    stored, or submitted by two or more candidates, fails for all of them.
    Returns the candidates with ``reason`` (NULL when accepted).
    """
    spec = TABLES[name]
    df = judge_rows(name, candidates, tables, extra_rules, width_columns)
    pk = list(spec.primary_key)
    stored = tables[name].select(*pk).distinct().withColumn("_stored", F.lit(True))
    submitted = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n"))
    df = df.join(stored, pk, "left").join(submitted, pk, "left")
    dup = F.col("reason").isNull() & (F.col("_stored").isNotNull() | (F.col("_n") >= 2))
    df = df.withColumn("reason", F.when(dup, F.lit("primary_key")).otherwise(F.col("reason")))
    return df.select(id_col, *spec.names, "reason")


def judge_keys(name: str, judged: DataFrame) -> DataFrame:
    """Set ``reason`` to 'key' on rows without one whose primary or alternate key another such row has too."""
    spec = TABLES[name]
    standing = judged.where(F.col("reason").isNull())
    shared = F.lit(False)
    for i, key in enumerate((spec.primary_key, *spec.unique)):
        repeated = standing.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        judged = judged.join(repeated.select(*key, F.lit(True).alias(f"_shared{i}")), list(key), "left")
        shared = shared | F.col(f"_shared{i}").isNotNull()
    reason = F.when(F.col("reason").isNull() & shared, F.lit("key")).otherwise(F.col("reason"))
    return judged.withColumn("reason", reason).select(*spec.names, "reason")
