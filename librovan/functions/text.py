"""Column expressions that clean and type the text of the staging extracts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Dates and times are validated with a strict pattern and
assembled with ``try_make_timestamp_ntz``: an impossible calendar day such as
29 February 1970 becomes NULL instead of failing the job, and no time zone is
involved at any point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces (tabs stay); an empty result is NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def whole_number(c: ColumnOrName) -> Column:
    """Plain digits with an optional sign as an int; anything else (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("int"))


def rounded_number(c: ColumnOrName) -> Column:
    """A decimal number rounded half away from zero to an int; other text is NULL."""
    c = _col(c)
    as_dec = c.try_cast("decimal(38,18)")
    return F.when(c.rlike(DECIMAL_NUMBER), F.round(as_dec, 0).try_cast("int"))


# Day and time layouts found in the extracts, as a regular expression and the
# order of its (day, month, year[, hour, minute, second]) groups.
DAY_DASH = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"  # DD-MM-YYYY
DAY_DOT = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$"  # DD.MM.YYYY
DAY_SLASH = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"  # DD/MM/YYYY
TS_DOT = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) // ([0-9]{2}):([0-9]{2}):([0-9]{2})$"  # DD.MM.YYYY // HH:MI:SS
TS_SLASH = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})  ([0-9]{2}):([0-9]{2}):([0-9]{2})$"  # DD/MM/YYYY  HH:MI:SS
HOUR_MINUTE = r"^([0-9]{2}):([0-9]{2})$"  # HH:MI


def _group(c: Column, rx: str, i: int) -> Column:
    return F.regexp_extract(c, rx, i).try_cast("int")


def parse_timestamp(c: ColumnOrName, rx: str = TS_SLASH) -> Column:
    """Day-first timestamp text to TIMESTAMP_NTZ; wrong layout or impossible value gives NULL."""
    c = _col(c)
    g = [_group(c, rx, i) for i in range(1, 7)]
    return F.when(
        c.rlike(rx) & (g[5] < 60),  # second 60 would count as the next minute
        F.try_make_timestamp_ntz(g[2], g[1], g[0], g[3], g[4], g[5]),
    )


def parse_day(c: ColumnOrName, rx: str = DAY_DASH) -> Column:
    """Day-first date text to DATE; wrong layout or impossible day gives NULL."""
    c = _col(c)
    g = [_group(c, rx, i) for i in range(1, 4)]
    zero = F.lit(0)
    return F.when(
        c.rlike(rx),
        F.try_make_timestamp_ntz(g[2], g[1], g[0], zero, zero, zero).cast("date"),
    )


def valid_hour_minute(c: ColumnOrName) -> Column:
    c = _col(c)
    h, m = _group(c, HOUR_MINUTE, 1), _group(c, HOUR_MINUTE, 2)
    return c.rlike(HOUR_MINUTE) & h.between(0, 23) & m.between(0, 59)


def two_digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]{2}$")


def key_text(c: ColumnOrName) -> Column:
    """A key part as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss, NULL as empty."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def row_key(*cols: ColumnOrName) -> Column:
    """Key parts as text joined by '|', in the given order."""
    return F.concat_ws("|", *[key_text(c) for c in cols])


def concat_text(*cols: ColumnOrName) -> Column:
    """Text concatenation where NULL counts as empty."""
    return F.concat_ws("", *[_col(c) for c in cols])


def midnight(c: ColumnOrName) -> Column:
    """A date as the TIMESTAMP_NTZ of its midnight."""
    return _col(c).cast("timestamp_ntz")
