"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector has an approximation: for each component, the number of a cell
that the component lies in.  A search first scans the cells for an upper and a
lower bound of every score, then reads exact vectors in the order of their
upper bounds until the k-th best score is certain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of candidates, and of queries; cells per component.
BLOCK, QUERIES, CELLS = 8_192, 512, 64
SCALE = 1024


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Components x as floor(1024 * x): vec_id, vector, size. Leaves out vectors that are null or not finite throughout."""
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
    return found.where(finite & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"), F.size("embedding").alias("size"))


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors of one size packed in blocks of about so many: size, the block's number, ids and values."""
    counts = vectors.groupBy("size").agg(F.ceil(F.count("*") / rows).alias("blocks"))
    dealt = vectors.join(F.broadcast(counts), "size").withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")).cast("int"))
    packed = dealt.groupBy("size", name).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return packed.select("size", name, F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_values"))


class ApproximationFile:
    """A block of vectors with the cell of each component and the cells' borders."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low, high = vectors.min(axis=0, initial=0), vectors.max(axis=0, initial=0)
        width = np.maximum(-(-(high - low + 1) // CELLS), 1)
        self.cells = ((self.vectors - low) // width).astype(np.uint8)
        self.low, self.width = low.astype(float), width.astype(float)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of each query's score with each vector."""
        bottom = self.low + self.cells * self.width
        queries = queries.astype(float)
        rise = np.maximum(queries, 0) @ (self.width - 1), np.minimum(queries, 0) @ (self.width - 1)
        base = queries @ bottom.T
        slack = 1e-9 * (np.abs(queries) @ (np.abs(bottom).max(axis=0, initial=0) + self.width)) + 1
        return base + (rise[1] - slack)[:, None], base + (rise[0] + slack)[:, None]

    def best(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties to the smaller id."""
        others = np.flatnonzero(self.ids != query_id)
        if len(others) > k:
            others = others[high[others] >= np.partition(low[others], -k)[-k]]
        others = others[np.argsort(-high[others], kind="stable")]
        scores, at = np.zeros(0, np.int64), 0
        while at < len(others):
            if len(scores) >= k and np.partition(scores, -k)[-k] > high[others[at]]:
                break  # no vector that is left can reach the k-th score
            step = others[at : at + max(4 * k, 64)]
            scores, at = np.concatenate((scores, self.vectors[step] @ query)), at + len(step)
        read = self.ids[others[: len(scores)]]
        top = np.lexsort((read, -scores))[:k]
        return read[top], scores[top]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; components count as floor(1024 * x).
    A query never finds its own vec_id.  Ties go to the smaller vec_id; vectors
    of another length, without id, null or with null or non-finite components
    take no part.  Repeated rows count each.  Every block of queries meets every
    block of vectors; only k rows per query and block go on.
    """
    candidates = blocks(whole_vectors(vectors), BLOCK, "candidate")
    asked = blocks(whole_vectors(queries), QUERIES, "query")
    numbers = asked.select("size", "query")
    dealt = candidates.join(F.broadcast(numbers), "size").repartition("size", "candidate", "query")
    met = dealt.join(asked, ["size", "query"])

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i].values.to_numpy()
                size = batch.column("size")[i].as_py()
                ids, query_ids = value("candidate_ids"), value("query_ids")
                file = ApproximationFile(ids, value("candidate_values").reshape(len(ids), size))
                wanted = value("query_values").reshape(len(query_ids), size)
                found = [(q, file.best(q, *rest, k)) for q, *rest in zip(query_ids, wanted, *file.bounds(wanted))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "query_id": np.repeat(query_ids, [len(ids) for _, (ids, _) in found]),
                        "vec_id": np.concatenate([ids for _, (ids, _) in found]),
                        "score": np.concatenate([scores for _, (_, scores) in found]),
                    }
                )

    columns = ["size", "candidate_ids", "candidate_values", "query_ids", "query_values"]
    some = met.select(columns).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return some.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
