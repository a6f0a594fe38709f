"""Catalogue keys that still hold a tab or line break at either end after the load.

The loads strip spaces only, so one book, edition or copy can be stored under
two keys.  Stripping all white space from the extract's keys and loading again
reunites such records by the loads' own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.functions.text import row_key
from librovan.operators import normalize as N

#: Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = "\t\n\x0b\f\r "
#: Key columns of the catalogue extract, and of the tables loaded from it.
EXTRACT_KEYS = ["title", "main_author", "isbn", "signature"]
TABLE_KEYS = {"books": ["title", "author"], "editions": ["isbn"], "copies": ["signature"]}


def strip(column: str) -> F.Column:
    return F.btrim(F.col(column), F.lit(WHITE_SPACE))


def repair_catalogue(acervus: DataFrame) -> dict[str, DataFrame]:
    """The books, editions and copies of the extract with its keys stripped; repairing again changes nothing."""
    stripped = acervus.withColumns({c: strip(c) for c in EXTRACT_KEYS})
    return {"books": N.load_books(stripped), "editions": N.load_editions(stripped), "copies": N.load_copies(stripped)}


def repaired_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every loaded key that stripping changes: table_name, row_key, clean_key and merged.

    ``clean_key`` is NULL if a part becomes empty; ``merged`` tells whether another key becomes the same.
    """
    parts = []
    for name, key in TABLE_KEYS.items():
        clean = [f"clean_{c}" for c in key]
        keys = tables[name].select(*key).distinct().withColumns({f"clean_{c}": strip(c) for c in key})
        changed, empty = F.lit(False), F.lit(False)
        for c in key:
            changed, empty = changed | (F.col(c) != F.col(f"clean_{c}")), empty | (F.col(f"clean_{c}") == "")
        sharing = keys.groupBy(*clean).agg(F.count("*").alias("keys"))
        parts.append(keys.where(changed).join(sharing, clean).select(
            F.lit(name).alias("table_name"), row_key(*key).alias("row_key"), F.when(~empty, row_key(*clean)).alias("clean_key"),
            (~empty & (F.col("keys") > 1)).alias("merged"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
