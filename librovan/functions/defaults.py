"""Declared column defaults as expressions, so that no job repeats one as a literal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librovan.schema import TABLES


def default_of(table: str, column: str) -> Column:
    """The declared default of a column, NULL if it has none."""
    spec = TABLES[table].column(column)
    return F.lit(spec.default).cast(spec.dtype)


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """Rows with every column of ``table``: one they lack takes its default, an explicit NULL stays."""
    missing = [c for c in TABLES[table].names if c not in rows.columns]
    return rows.withColumns({c: default_of(table, c) for c in missing})
