"""Streams fed in several files, stopped and restarted, equal their batch twins."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from librovan.operators import changes as T
from librovan.operators import circulation as R
from librovan.operators import normalize as N
from librovan.plans.jobs import reserved_snapshot
from librovan.plans.loading import base_tables
from librovan.schema import TABLE_ORDER
from librovan.sources.tables import read_log, read_staging
from librovan.streaming import jobs as S
from librovan.streaming.batches import BatchLog


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def split_into_files(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest file first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return [f"{folder}/part-{p:03d}" for p in range(1, parts + 1)]


def staged_source(df, order_col, parts):
    """A stream source folder whose files arrive in two waves (for a stop and restart)."""
    scratch = tempfile.mkdtemp(prefix="stream-src-")
    staging = f"{scratch}/staging"
    split_into_files(df, order_col, parts, staging)
    source = f"{scratch}/source"
    os.makedirs(source)
    return staging, source


def move_parts(staging, source, names):
    import glob

    for name in names:
        for f in sorted(glob.glob(f"{staging}/{name}/*.parquet")):
            os.link(f, f"{source}/{name}-{os.path.basename(f)}")


def run_twice(spark, df, order_col, run):
    """Feed half the files, run the stream to the end, add the rest, run again on the same checkpoint."""
    staging, source = staged_source(df, order_col, 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    move_parts(staging, source, ["part-001", "part-002"])
    run(source, f"{out}/out", f"{out}/ck")
    move_parts(staging, source, ["part-003", "part-004"])
    return run(source, f"{out}/out", f"{out}/ck")


def same_rows(a, b):
    cols = a.columns
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(cols).collect()), key=repr)


def test_raw_loans_ingest_with_restart(spark, data_dir):
    t = base_tables(spark, data_dir).tables(TABLE_ORDER)
    raw = read_staging(spark, data_dir, "raw_loans")
    # Repeat some rows in a later file so deduplication across batches is exercised.
    raw2 = raw.unionAll(raw.limit(50))
    got = run_twice(
        spark, raw2, "date_time",
        lambda src, out, ck: S.ingest_raw_loans(spark, src, out, ck, t["users"], t["services"], t["copies"], 1),
    )
    assert same_rows(got, N.load_loans(raw, t["users"], t["services"], t["copies"]))


def test_read_counts_stream(spark, data_dir):
    t = base_tables(spark, data_dir).tables(TABLE_ORDER)
    raw = read_staging(spark, data_dir, "raw_loans")
    got = run_twice(spark, raw, "user_id", lambda src, out, ck: S.stream_read_counts_from(spark, src, out, ck, t, 1))
    batch = T.update_read_counts(t["books"], t["loans"], t["copies"], t["editions"]).where("lecturas > 0")
    assert same_rows(got, batch.select("title", "author", "lecturas"))


def test_screen_posts_stream(spark, data_dir):
    t = base_tables(spark, data_dir).tables(TABLE_ORDER)
    subs = read_log(spark, data_dir, "post_submissions")
    got = run_twice(spark, subs, "submission_id", lambda src, out, ck: S.screen_posts_stream(spark, src, out, ck, t["users"], 1))
    assert same_rows(got, T.screen_posts(subs, t["users"]).select("submission_id", "status", "code"))


def test_deregistration_stream_with_late_changes(spark, data_dir):
    copies = N.load_copies(read_staging(spark, data_dir, "acervus"))
    changes = read_log(spark, data_dir, "copy_changes")
    got = run_twice(spark, changes, "change_id", lambda src, out, ck: S.deregistration_stream(spark, src, out, ck, copies, 1))
    assert same_rows(got, T.stamp_deregistration(copies, changes))


def test_loan_requests_stream(spark, data_dir):
    t = dict(base_tables(spark, data_dir).tables(TABLE_ORDER))
    t["loans"] = reserved_snapshot(spark, data_dir)[1]
    reqs = read_log(spark, data_dir, "loan_requests")
    results = {}

    def run(src, out, ck):
        results["last"] = S.loan_requests_stream(spark, src, out, ck, t, 1)
        return results["last"][0]

    got = run_twice(spark, reqs, "request_ts", run)
    decisions, loans = R.apply_loans(reqs, t["users"], t["copies"], t["loans"], t["services"])
    assert same_rows(got, decisions.select("request_id", "status", "code"))
    assert same_rows(results["last"][1], loans)


def test_return_requests_stream(spark, data_dir):
    t = dict(base_tables(spark, data_dir).tables(TABLE_ORDER))
    t["loans"] = reserved_snapshot(spark, data_dir)[1]
    reqs = read_log(spark, data_dir, "return_requests")
    results = {}

    def run(src, out, ck):
        results["last"] = S.return_requests_stream(spark, src, out, ck, t, 1)
        return results["last"][0]

    got = run_twice(spark, reqs, "request_ts", run)
    decisions, loans = R.apply_returns(reqs, t["users"], t["loans"])
    assert same_rows(got, decisions.select("request_id", "status", "closed_user_id"))
    assert same_rows(results["last"][1], loans)



def test_a_crash_while_committing_loses_no_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "numbers")
    log.write(0, spark.range(3))
    # What an attempt leaves that ends after it created its commit file and before it wrote the content.
    (tmp_path / "numbers" / "_commits" / "draft-batch-0000000001-dead").touch()
    assert log.batch_ids() == [0] and not log.committed(1)
    log.write(1, spark.range(3, 5))
    log.write(1, spark.range(100))
    assert sorted(r.id for r in log.read_all().collect()) == [0, 1, 2, 3, 4]


def test_a_batch_reads_only_its_part_of_the_history(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "loans", partition_by="month")
    for batch in range(4):
        log.write(batch, spark.range(10).select("id", F.lit(202501 + batch).alias("month")))
    log.write(4, spark.range(0).select("id", F.lit(202501).alias("month")))
    recent = log.read_all("id long, month int").where(F.col("month").isin([202503]))
    assert recent.count() == 10
    assert {os.path.basename(os.path.dirname(f)) for f in recent.inputFiles()} >= {"month=202503"}
    assert "PartitionFilters: [isnotnull(month" in recent._jdf.queryExecution().executedPlan().toString()
