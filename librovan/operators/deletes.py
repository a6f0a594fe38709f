"""Deletes that follow the declared references between the typed tables.

Deleting a key removes all its rows and, along cascading references, every row
that refers to a removed one.  A row that would stay but refers to a removed
row by any other reference blocks the whole delete.  Both are worked out for
very many keys at once: every removed row carries the key it goes with, and
each reference is one join, so the work grows with the rows referred to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librovan.schema import FOREIGN_KEYS, TABLES, ForeignKey

#: The typed tables' keys to delete: table_name string, row_key array<string>.
TARGET_SCHEMA = "table_name string, row_key array<string>"


def key_parts(name: str) -> Column:
    """A row's primary key as an array of text, with NULL parts kept."""
    return F.array(*[F.col(c).cast("string") for c in TABLES[name].primary_key])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _referred(rows: DataFrame, fk: ForeignKey) -> DataFrame:
    """The keys of removed parent rows, under the child's column names, with the key they go with."""
    return rows.select("start", *[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fk.columns)]).distinct()


def removed_with(name: str, starts: DataFrame, tables: dict[str, DataFrame], references: list[ForeignKey]) -> dict[str, DataFrame]:
    """Per table, the rows that go with rows of table ``name``: their columns and ``start``, the key deleted.

    No table may be reached by two cascading paths from ``name``, so that every row is found once.
    """
    removed, waiting = {name: starts}, [name]
    while waiting:
        parent = waiting.pop()
        for fk in references:
            if fk.parent == parent and fk.cascade:
                if fk.child in removed:
                    raise ValueError(f"{fk.child} depends on {name} by several cascading references")
                removed[fk.child] = tables[fk.child].join(_referred(removed[parent], fk), list(fk.columns))
                waiting.append(fk.child)
    return removed


def _blocking(removed: dict[str, DataFrame], tables: dict[str, DataFrame], references: list[ForeignKey]) -> DataFrame | None:
    """(start, table_name) of the tables with rows that would stay and refer to a removed row."""
    found = []
    for fk in references:
        if fk.parent in removed and not fk.cascade:
            wanted, columns = _referred(removed[fk.parent], fk), list(fk.columns)
            if fk.child in removed:  # rows that go as well do not block
                total = tables[fk.child].groupBy(*columns).agg(F.count("*").alias("_rows"))
                gone = removed[fk.child].groupBy("start", *columns).agg(F.count("*").alias("_gone"))
                hits = wanted.join(total, columns).join(gone, ["start", *columns], "left").where("_rows > coalesce(_gone, 0)")
            else:
                hits = wanted.join(tables[fk.child].select(columns).distinct(), columns, "left_semi")
            found.append(hits.select("start", F.lit(fk.child).alias("blocked_by")))
    return _union(found) if found else None


def delete_effects(tables: dict[str, DataFrame], references: list[ForeignKey] = FOREIGN_KEYS) -> DataFrame:
    """For every primary key of every table, judged alone: table_name, row_key, removed_rows, blocked_by.

    ``removed_rows`` counts the key's own rows and all that go with them, and
    is 0 if any table in ``blocked_by`` forbids the delete.
    """
    parts = []
    for name in TABLES:
        removed = removed_with(name, tables[name].withColumn("start", key_parts(name)), tables, references)
        counts = _union([rows.groupBy("start").agg(F.count("*").alias("rows")) for rows in removed.values()])
        facts = counts.withColumn("blocked_by", F.lit(None).cast("string"))
        blocking = _blocking(removed, tables, references)
        if blocking is not None:
            facts = facts.unionByName(blocking.withColumn("rows", F.lit(0)))
        effects = facts.groupBy("start").agg(F.sum("rows").alias("rows"), F.array_sort(F.collect_set("blocked_by")).alias("blocked_by"))
        parts.append(effects.select(
            F.lit(name).alias("table_name"),
            F.col("start").alias("row_key"),
            F.when(F.size("blocked_by") == 0, F.col("rows")).otherwise(0).cast("long").alias("removed_rows"),
            "blocked_by",
        ))
    return _union(parts)


def delete_keys(
    tables: dict[str, DataFrame], targets: DataFrame, effects: DataFrame, references: list[ForeignKey] = FOREIGN_KEYS
) -> dict[str, DataFrame]:
    """Delete the targets (table_name, row_key) that ``effects`` does not call blocked, with all they take along.

    Returns the tables that may have changed; targets that name no row do nothing.
    """
    free = targets.distinct().join(effects.where(F.size("blocked_by") == 0), ["table_name", "row_key"], "left_semi")
    remaining = dict(tables)
    for (name,) in free.select("table_name").distinct().collect():
        chosen = free.where(F.col("table_name") == name).select(F.col("row_key").alias("start"))
        starts = tables[name].withColumn("start", key_parts(name)).join(chosen, "start", "left_semi")
        removed = removed_with(name, starts, tables, references)
        remaining[name] = remaining[name].withColumn("start", key_parts(name)).join(chosen, "start", "left_anti").drop("start")
        for fk in references:
            if fk.cascade and fk.parent in removed:
                keys = _referred(removed[fk.parent], fk).drop("start").distinct()
                remaining[fk.child] = remaining[fk.child].join(keys, list(fk.columns), "left_anti")
    return {name: rows.select(TABLES[name].names) for name, rows in remaining.items() if rows is not tables[name]}
