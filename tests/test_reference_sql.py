"""Jobs compared row for row with their DuckDB statements on the sf0.01 tables."""

import os

import duckdb
import pytest

from librovan.plans import jobs
from librovan.plans.reference_sql import BY_QUERY

TABLES = [
    "acervus", "busstops", "raw_loans", "loan_requests", "reservation_requests", "return_requests",
    "copy_changes", "post_submissions", "award_queries",
]
ORDERED = {"unread_multilingual_books"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(data_root, request):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_equals_reference_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    cur = duck.execute(BY_QUERY[name])
    cols = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in df.select(cols).collect()]
    if name not in ORDERED:
        expected, got = sorted(expected, key=repr), sorted(got, key=repr)
    assert len(got) == len(expected)
    assert got == expected
