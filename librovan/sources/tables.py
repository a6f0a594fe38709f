"""Reading the extracts and keeping versions of the typed tables.

Extracts and request logs are read with a fixed schema, so a file whose
columns drift fails loudly instead of silently changing types.  Typed tables
are immutable Parquet snapshots: a job never overwrites its own input, it
writes a new version folder and reads it back (which also cuts the lineage of
long plans).  All folders live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from librovan.schema import REQUEST_SCHEMAS, STAGING_SCHEMAS


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one Parquet table, with a fixed schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the three all-text staging extracts: acervus, busstops or raw_loans."""
    return scan_table(spark, f"{data_dir}/{name}.parquet", STAGING_SCHEMAS[name])


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A request or change log with its fixed schema."""
    return scan_table(spark, f"{data_dir}/{name}.parquet", REQUEST_SCHEMAS[name])


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for table snapshots")
        # A local-mode session runs on one machine, so a scratch folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="librovan-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A digest of the paths, their byte sizes and modification times."""
    h = hashlib.sha1(salt.encode())
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            h.update(f"{path}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}".encode())
        else:
            h.update(f"{path}:missing".encode())
    return h.hexdigest()[:16]


class TableStore:
    """Versioned Parquet snapshots of named tables under one folder.

    A version is a tuple of folders.  ``write`` stores a whole new version and
    returns it read back from storage; ``append`` writes only the new rows and
    shares all other folders with the version before.  ``table`` returns the
    latest version written through this store or given to ``adopt``.  Versions
    already written are never modified.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions: dict[str, list[tuple[str, ...]]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        return cls(spark, f"{work_root(spark)}/librovan/{label}-{uuid.uuid4().hex[:12]}")

    def path_for(self, name: str) -> str:
        n = len(self.versions.get(name, []))
        return f"{self.root}/{name}/v{n:04d}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path_for(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.adopt(name, path)
        # Folder names are text; with the schema, partition columns keep their types.
        return self.spark.read.schema(df.schema).parquet(path) if partition_by else self.table(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table, matched by column name; columns that the table lacks are left out."""
        earlier, path = self.versions[name][-1], self.path_for(name)
        rows.to(self.table(name).schema).write.mode("errorifexists").parquet(path)
        self.adopt(name, *earlier, path)
        return self.table(name)

    def adopt(self, name: str, *folders: str) -> None:
        """Make these folders the latest version of a table."""
        self.versions.setdefault(name, []).append(folders)

    def has(self, name: str) -> bool:
        return bool(self.versions.get(name))

    def table(self, name: str, version: int = -1) -> DataFrame:
        return self.spark.read.parquet(*self.versions[name][version])

    def tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or list(self.versions))}


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
