"""Grade documents with an ordinal regression on hashed text features.

One weight per feature is shared by all grades; ordered thresholds split the
score's scale into grades, so the model gives each document an expected grade
and the probability of reaching a wanted grade.  Features say whether a word,
a word's beginning or a kind of writing (letters, digits and signs as they
mix) occurs, not how often, so a text's length has little effect.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from librovan.llm.common import documents, map_pieces, pieces

CAPITALS, SMALLS, DIGITS = (re.compile(p) for p in (r"[^\W\d_a-zß-öø-ÿ]+", r"[^\W\d_A]+", r"\d+"))
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
MEMO_RUNS = 500_000


def run_features(run: str) -> list[int]:
    """Hashes of what one run of text without whitespace shows."""
    shape = DIGITS.sub("0", SMALLS.sub("a", CAPITALS.sub("A", run)))
    word = EDGES.sub("", run).lower()
    named = [f"shape {shape[:12]}", f"word {word}", *(f"start {word[:n]}" for n in (4, 5) if len(word) > n)]
    return [xxhash.xxh3_64_intdigest(name) >> 1 for name in named]


def repetition_feature(runs: int, distinct: int) -> int:
    """Hash of how often a text repeats its words, in powers of two."""
    return xxhash.xxh3_64_intdigest(f"repeats {int(np.log2(runs / distinct)) if distinct else 0}") >> 1


@dataclass
class GradeModel:
    """Sorted feature hashes with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probability of reaching grade 1, 2 and so on."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -500, 500)))


def fit_weights(column: np.ndarray, row: np.ndarray, grades: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal AdaGrad with an L1 penalty; column and row name the features present."""
    count, width, top = len(grades), int(column.max(initial=-1)) + 1, int(grades.max())
    weights, sums = np.zeros(width), np.full(width, 1e-8)
    share = np.clip([np.mean(grades >= g) for g in range(1, top + 1)], 1e-3, 1 - 1e-3)
    thresholds, threshold_sums = -np.log(share / (1 - share)), np.full(top, 1e-8)
    for _ in range(steps):
        scores = np.bincount(row, weights[column], count)
        reach = 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds, -30, 30)))
        reach = np.hstack([np.ones((count, 1)), reach, np.zeros((count, 1))])
        at, above = reach[np.arange(count), grades], reach[np.arange(count), grades + 1]
        gradient = np.bincount(column, (at + above - 1)[row], width) / count
        sums += gradient**2
        rate = 1 / np.sqrt(sums)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        slope, likelihood = reach * (1 - reach), np.maximum(at - above, 1e-9)
        for g in range(1, top + 1):
            side = (grades == g).astype(float) - (grades == g - 1)
            change = np.mean(side * slope[:, g] / likelihood)
            threshold_sums[g - 1] += change**2
            thresholds[g - 1] -= change / np.sqrt(threshold_sums[g - 1])
        thresholds = np.maximum.accumulate(thresholds + np.arange(top) * 1e-6)
    return weights, thresholds


def fit_model(rows: list[np.ndarray], grades: np.ndarray, min_documents: int, penalty: float, steps: int) -> GradeModel:
    """Fit twice: once to choose the features that matter, then with only those.

    Thousands of slight weights would add up in very long texts; the second fit has
    none of them and hardly shrinks the others.
    """
    hashes, column, counts = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    used = counts >= min_documents
    for strongest, strictness, rounds in ((0.3, penalty, steps), (0.0, penalty / 50, 5 * steps)):
        keep = used[column]
        column, row, hashes = (np.cumsum(used) - 1)[column[keep]], row[keep], hashes[used]
        weights, thresholds = fit_weights(column, row, grades, strictness, rounds)
        weights = np.resize(weights, len(hashes))
        used = np.abs(weights) > strongest
    return GradeModel(hashes[used], weights[used], thresholds)


def train_grades(
    docs: DataFrame, grades: DataFrame, max_rows: int = 8_000, min_documents: int = 5, penalty: float = 1e-3, steps: int = 200
) -> GradeModel | None:
    """Fit a model on documents with known grades (doc_id, grade from 0 up).

    About ``max_rows`` graded documents at most are used, chosen by a hash of
    their id.  Rows with a null grade or id, and documents without text, are
    left out.  Returns None when no two grades are left.
    """
    known = grades.where("doc_id is not null and grade is not null").select(F.col("doc_id").cast("long"), F.col("grade").cast("int"))
    share = max_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batches):
        for batch in pieces(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                runs = text.split()
                distinct = set(runs)
                found = {f for run in distinct for f in run_features(run)}
                rows.append([*found, repetition_feature(len(runs), len(distinct))])
            features = pa.array(rows, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), features], ["grade", "features"])

    texts = documents(docs).where("text is not null").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    sample = texts.mapInArrow(extract, "grade int, features array<long>").toArrow()
    labels = sample["grade"].to_numpy().astype(np.int64)
    if len(np.unique(labels)) < 2:
        return None
    rows = [r.values.to_numpy() for r in sample["features"]]
    return fit_model(rows, labels, min_documents, penalty, steps)


class Grader:
    """Scores texts with a fitted model."""

    def __init__(self, model: GradeModel):
        self.model = model
        self.weights = dict(zip(model.features.tolist(), model.weights.tolist()))
        self.memo: dict[str, tuple[int, ...]] = {}  # run of text -> its features that have a weight

    def score(self, text: str) -> float:
        runs = text.split()
        distinct = set(runs)
        if len(self.memo) > MEMO_RUNS:
            self.memo.clear()
        for run in distinct.difference(self.memo):
            self.memo[run] = tuple([f for f in run_features(run) if f in self.weights])
        found = {f for run in distinct for f in self.memo[run]}
        found.add(repetition_feature(len(runs), len(distinct)))
        return sum(self.weights.get(f, 0.0) for f in sorted(found))


def grade_documents(docs: DataFrame, model: GradeModel | None, wanted: int, least: float = 0.8) -> DataFrame:
    """All rows and columns of ``docs`` with expected_grade, tail_probability and selected.

    tail_probability is that of grade ``wanted`` or better; documents with at
    least ``least`` are selected.  A document without a word has grade 0 and is
    not selected.  Without a model both figures are null and all are selected.
    Columns of ``docs`` with one of the three names are replaced.
    """
    added = ("expected_grade", "tail_probability", "selected")
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in added])
    if model is None:
        figures = {c: F.lit(None).cast("double") for c in added[:2]}
        return kept.withColumns(figures | {"selected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast((model.features, model.weights, model.thresholds))
    graders: list[Grader] = []

    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not graders:
            graders.append(Grader(GradeModel(*shared.value)))
        texts = [t or "" for t in batch.column("text").to_pylist()]
        empty = np.array([not t or t.isspace() for t in texts], bool)
        tails = graders[0].model.tails(np.array([graders[0].score(t) for t in texts]))
        tails[empty] = 0
        reached = tails[:, wanted - 1]
        new = [pa.array(tails.sum(axis=1)), pa.array(reached), pa.array((reached >= least) & ~empty)]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    schema = StructType([*kept.schema.fields, *(StructField(n, t) for n, t in zip(added, (DoubleType(), DoubleType(), BooleanType())))])
    return map_pieces(kept, grade, schema)
