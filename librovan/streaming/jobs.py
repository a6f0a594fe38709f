"""Structured Streaming versions of the ingest, change and request jobs.

Each stream reads its log with a fixed schema from a folder of Parquet files
(new files are new micro-batches) and handles every micro-batch with the
same DataFrame operators as the batch job, inside ``foreachBatch``.  Outputs
go through :class:`BatchLog`, so a batch replayed after a failure is written
at most once, and the stream's checkpoint lets a stopped job resume where it
stopped.  After the stream is drained each job equals its batch twin.

State between micro-batches lives in tables, not in executor memory:
deduplication is an anti-join against what earlier batches wrote for the same
months, read counts are per-batch deltas summed on read, copy states are
recomputed for the copies a batch touches, from the parts of the change history
that hold them, and loan decisions start from the loans version the previous
batch wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from librovan.operators import changes as T
from librovan.operators import circulation as R
from librovan.operators import normalize as N
from librovan.plans.loading import base_tables
from librovan.schema import REQUEST_SCHEMAS, STAGING_SCHEMAS, TABLE_ORDER, TABLES
from librovan.sources.tables import TableStore, _hadoop_path
from librovan.streaming.batches import BatchLog


#: Parts of the change history; a batch about few copies reads few of them.
HISTORY_PARTS = 64


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is, a single file as a one-file glob."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run the stream until every available file is processed, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _anti_all(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``df`` not present in ``seen``, comparing every column with NULL equal to NULL."""
    cond = None
    for c in df.columns:
        part = df[c].eqNullSafe(seen[c])
        cond = part if cond is None else cond & part
    return df.join(seen, cond, "left_anti")


# ---------------------------------------------------------------- loan extract ingest


def _month(day: Column) -> Column:
    """The month of a day as a number, such as 202503."""
    return F.year(day) * 100 + F.month(day)


def ingest_raw_loans(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, users: DataFrame, services: DataFrame,
    copies: DataFrame, max_files_per_trigger: int | None = None,
    on_new_loans: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Stream the loan extract into typed loans, each distinct loan once; returns all loans written.

    Repeats of a loan have its day, so the loans are kept by month, and a batch
    reads only the months it has loans for, however long the history is.
    """
    log = BatchLog(spark, out_root, "loans", partition_by="month")
    names = TABLES["loans"].names
    schema = StructType([*TABLES["loans"].schema.fields, StructField("month", IntegerType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            new = N.load_loans(batch, users, services, copies)
            earlier = log.read_all(schema, below=batch_id)
            if earlier is not None:
                months = [r.month for r in batch.select(_month(N.loan_day()).alias("month")).distinct().collect()]
                new = _anti_all(new, earlier.where(F.col("month").isin(months)).select(names))
            log.write(batch_id, new.withColumn("month", _month(F.col("stopdate"))))
        if on_new_loans is not None:
            on_new_loans(spark.read.schema(schema).parquet(log.latest(below=batch_id + 1)), batch_id)

    drain(read_stream(spark, source, STAGING_SCHEMAS["raw_loans"], max_files_per_trigger), handle, checkpoint)
    loans = log.read_all(schema)
    return loans.select(names) if loans is not None else spark.createDataFrame([], TABLES["loans"].schema)


def stream_read_counts_from(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, tables: dict[str, DataFrame],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Book read counts kept current from the streamed loan extract; returns (title, author, lecturas)."""
    deltas = BatchLog(spark, out_root, "read_deltas")
    sig_books = T.signature_books(tables["copies"], tables["editions"]).join(
        tables["books"].select("title", "author"), ["title", "author"], "left_semi"
    )

    def on_new(new_loans: DataFrame, batch_id: int) -> None:
        delta = (
            new_loans.select("signature").join(sig_books, "signature")
            .groupBy("title", "author").agg(F.count(F.lit(1)).alias("reads"))
        )
        deltas.write(batch_id, delta)

    ingest_raw_loans(
        spark, source, out_root, checkpoint, tables["users"], tables["services"], tables["copies"],
        max_files_per_trigger, on_new,
    )
    all_deltas = deltas.read_all()
    if all_deltas is None:
        return spark.createDataFrame([], "title string, author string, lecturas bigint")
    return all_deltas.groupBy("title", "author").agg(F.sum("reads").cast("long").alias("lecturas"))


# ---------------------------------------------------------------- post screening


def screen_posts_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, users: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Screen streamed submissions into accepted and rejected outputs; returns both, unioned."""
    accepted = BatchLog(spark, out_root, "accepted_posts")
    rejected = BatchLog(spark, out_root, "rejected_posts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        screened = T.screen_posts(batch, users).persist()
        try:
            accepted.write(batch_id, screened.where(F.col("status") == "accepted"))
            rejected.write(batch_id, screened.where(F.col("status") == "rejected"))
        finally:
            screened.unpersist()

    drain(read_stream(spark, source, REQUEST_SCHEMAS["post_submissions"], max_files_per_trigger), handle, checkpoint)
    parts = [d for d in (accepted.read_all(), rejected.read_all()) if d is not None]
    if not parts:
        return spark.createDataFrame([], "submission_id bigint, status string, code int")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("submission_id", "status", "code")


# ---------------------------------------------------------------- copy condition changes


def deregistration_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, copies: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply streamed condition changes; returns the current copies table.

    Every batch's changes are logged; the copies a batch touches are recomputed
    from their whole logged history, so a late change lands in its time order.
    The history is split by a hash of the signature, and a batch reads only the
    parts that hold its copies.
    """
    changes_log = BatchLog(spark, out_root, "changes", partition_by="part")
    rejected_log = BatchLog(spark, out_root, "rejected_changes")
    states = BatchLog(spark, out_root, "copies")
    schema = REQUEST_SCHEMAS["copy_changes"]
    logged = StructType([*schema.fields, StructField("part", IntegerType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if states.committed(batch_id):
            return
        part = F.pmod(F.hash("signature"), F.lit(HISTORY_PARTS)).alias("part")
        changes_log.write(batch_id, batch.select("*", part))
        rejected_log.write(batch_id, T.split_changes(batch)[1])
        parts = [r.part for r in batch.select(part).distinct().collect()]
        history = changes_log.read_all(logged, below=batch_id + 1).where(F.col("part").isin(parts)).drop("part")
        touched = batch.select("signature").distinct()
        mine = copies.join(touched, "signature", "left_semi")
        fresh = T.stamp_deregistration(mine, history.join(touched, "signature", "left_semi"))
        states.write(batch_id, fresh.withColumn("_batch", F.lit(batch_id)))

    drain(read_stream(spark, source, schema, max_files_per_trigger), handle, checkpoint)
    return current_copies(copies, states.read_all())


def current_copies(copies: DataFrame, states: DataFrame | None) -> DataFrame:
    """The stored copies with each row replaced by its latest streamed state."""
    cols = TABLES["copies"].names
    if states is None:
        return copies.select(cols)
    latest = states.groupBy("signature", "isbn").agg(
        F.max(F.struct("_batch", *[c for c in cols if c not in ("signature", "isbn")])).alias("s")
    )
    keyed = copies.join(latest, copies["signature"].eqNullSafe(latest["signature"]) & copies["isbn"].eqNullSafe(latest["isbn"]), "left")
    return keyed.select(
        copies["signature"],
        copies["isbn"],
        *[F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(copies[c]).alias(c) for c in cols[2:]],
    )


# ---------------------------------------------------------------- request streams


def loan_requests_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, tables: dict[str, DataFrame],
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide streamed loan requests batch by batch; returns (decisions, current loans)."""
    decisions = BatchLog(spark, out_root, "loan_decisions")
    versions = BatchLog(spark, out_root, "loans")
    base = tables["loans"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if versions.committed(batch_id):
            return
        prev = versions.latest(below=batch_id)
        loans = spark.read.parquet(prev) if prev else base
        decided, new_loans = R.apply_loans(batch, tables["users"], tables["copies"], loans, tables["services"])
        decisions.write(batch_id, decided)
        versions.write(batch_id, new_loans)

    drain(read_stream(spark, source, REQUEST_SCHEMAS["loan_requests"], max_files_per_trigger), handle, checkpoint)
    last = versions.latest()
    out = decisions.read_all()
    if out is None:
        out = spark.createDataFrame([], "request_id bigint, status string, code int")
    return out.select("request_id", "status", "code"), (spark.read.parquet(last) if last else base)


def return_requests_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, tables: dict[str, DataFrame],
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Close loans from streamed return requests batch by batch; returns (decisions, current loans)."""
    decisions = BatchLog(spark, out_root, "return_decisions")
    versions = BatchLog(spark, out_root, "loans")
    base = tables["loans"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if versions.committed(batch_id):
            return
        prev = versions.latest(below=batch_id)
        loans = spark.read.parquet(prev) if prev else base
        decided, new_loans = R.apply_returns(batch, tables["users"], loans)
        decisions.write(batch_id, decided)
        versions.write(batch_id, new_loans)

    drain(read_stream(spark, source, REQUEST_SCHEMAS["return_requests"], max_files_per_trigger), handle, checkpoint)
    last = versions.latest()
    out = decisions.read_all()
    if out is None:
        out = spark.createDataFrame([], "request_id bigint, status string, closed_user_id string")
    return out.select("request_id", "status", "closed_user_id"), (spark.read.parquet(last) if last else base)


# ---------------------------------------------------------------- jobs over a data folder


def _run_folder(spark: SparkSession, label: str) -> tuple[str, str]:
    root = TableStore.fresh(spark, label).root
    return f"{root}/out", f"{root}/checkpoint"


def _typed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return base_tables(spark, data_dir).tables(TABLE_ORDER)


def stream_raw_loans_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan extract ingested as a stream into typed loans, each loan once."""
    t = _typed(spark, data_dir)
    out, ck = _run_folder(spark, "stream_raw_loans_ingest")
    return ingest_raw_loans(spark, f"{data_dir}/raw_loans.parquet", out, ck, t["users"], t["services"], t["copies"])


def stream_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book read counts kept current from the loan extract read as a stream."""
    out, ck = _run_folder(spark, "stream_read_counts")
    return stream_read_counts_from(spark, f"{data_dir}/raw_loans.parquet", out, ck, _typed(spark, data_dir))


def stream_screen_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader posts screened as they arrive into accepted and rejected outputs."""
    users = _typed(spark, data_dir)["users"]
    out, ck = _run_folder(spark, "stream_screen_posts")
    return screen_posts_stream(spark, f"{data_dir}/post_submissions.parquet", out, ck, users)


def stream_deregistration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy condition changes applied as they arrive, stamping withdrawals."""
    copies = N.load_copies(spark.read.schema(STAGING_SCHEMAS["acervus"]).parquet(f"{data_dir}/acervus.parquet"))
    out, ck = _run_folder(spark, "stream_deregistration")
    return deregistration_stream(spark, f"{data_dir}/copy_changes.parquet", out, ck, copies)


def _with_reservations(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from librovan.plans.jobs import reserved_snapshot

    t = dict(_typed(spark, data_dir))
    t["loans"] = reserved_snapshot(spark, data_dir)[1]
    return t


def stream_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan requests decided as they arrive, keeping the loans table current."""
    out, ck = _run_folder(spark, "stream_loan_requests")
    decisions, _ = loan_requests_stream(
        spark, f"{data_dir}/loan_requests.parquet", out, ck, _with_reservations(spark, data_dir)
    )
    return decisions


def stream_return_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests applied as they arrive, closing loans."""
    out, ck = _run_folder(spark, "stream_return_requests")
    decisions, _ = return_requests_stream(
        spark, f"{data_dir}/return_requests.parquet", out, ck, _with_reservations(spark, data_dir)
    )
    return decisions
