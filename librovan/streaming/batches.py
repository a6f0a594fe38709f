"""Exactly-once outputs of ``foreachBatch`` sinks.

A micro-batch may run again after a failure, with the same batch id.  Each
attempt writes its output to a folder of its own, and the first attempt to
finish claims the batch with ``_commits/<batch id>``, a file that is written
under another name and then renamed, so it is there whole or not at all.  Readers only follow commit files, so a replayed batch is
neither lost nor counted twice, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from librovan.sources.tables import _hadoop_path


class BatchLog:
    """Per-batch outputs of one named table under ``root``.

    With ``partition_by``, a column of every output, each batch is split by its
    values, and a reader that filters on it opens only the files it needs.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, partition_by: str | None = None):
        self.spark, self.partition_by = spark, partition_by
        self.dir = f"{root.rstrip('/')}/{name}"

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.dir}/_commits/{batch_id:010d}"

    def committed(self, batch_id: int) -> bool:
        p, fs = _hadoop_path(self.spark, self._commit_path(batch_id))
        return bool(fs.exists(p))

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write this attempt's output and claim the batch if no attempt has yet."""
        if self.committed(batch_id):
            return
        # As a partition's folder, so that one reader can open many batches that have partitions of their own.
        folder = f"attempt=batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by)
        writer.parquet(f"{self.dir}/{folder}")
        p, fs = _hadoop_path(self.spark, self._commit_path(batch_id))
        draft, _ = _hadoop_path(self.spark, f"{self.dir}/_commits/draft-{folder}")
        out = fs.create(draft, False)
        out.writeBytes(folder)
        out.close()
        if not fs.rename(draft, p) and not fs.exists(p):
            raise OSError(f"cannot commit batch {batch_id} of {self.dir}")

    def _entries(self) -> list[tuple[int, str]]:
        p, fs = _hadoop_path(self.spark, f"{self.dir}/_commits")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not name.isdigit():
                continue
            stream = fs.open(st.getPath())
            folder = stream.readLine()
            stream.close()
            out.append((int(name), f"{self.dir}/{folder}"))
        return sorted(out)

    def batch_ids(self) -> list[int]:
        return [b for b, _ in self._entries()]

    def paths(self, below: int | None = None) -> list[str]:
        return [path for b, path in self._entries() if below is None or b < below]

    def latest(self, below: int | None = None) -> str | None:
        paths = self.paths(below)
        return paths[-1] if paths else None

    def read_all(self, schema=None, below: int | None = None) -> DataFrame | None:
        paths = self.paths(below)
        if not paths:
            return None
        reader = self.spark.read.option("basePath", self.dir)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop("attempt")
