"""Tell the language of texts by their words, and by character n-grams where words are unknown.

The model holds log frequencies per language of common words and of n-grams of
one to five characters.  A known word scores with its own frequencies; an
unseen one with its longest n-grams that are known, backing off to shorter
ones.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from librovan.llm.common import documents, map_pieces

LONGEST, UNSEEN = 5, 0.1
NO_LANGUAGE = "und"
MEMO_WORDS = 400_000


def letters(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    text = text.lower()
    for sign in set(text):
        if not sign.isalpha() and not sign.isspace():
            text = text.replace(sign, " ")
    return text.split()


def word_counts(texts: DataFrame, max_words: int) -> DataFrame:
    """The most frequent words of each language with their counts: lang, word, count."""
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return words.groupBy("lang", "word").count().withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_words).drop("place")


def grams(word: str, n: int) -> list[str]:
    """A word's parts of n characters, its edges marked with spaces; for 0, the word itself."""
    marked = f" {word} "
    return [marked[i : i + n] for i in range(len(marked) - n + 1)] if n else [word]


class LanguageModel:
    """Log frequencies of words and n-grams for each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        width = len(self.languages)
        column = np.array([self.languages.index(lang) for lang, _, _ in counts], np.int64)
        weight = np.array([count for _, _, count in counts], float)
        self.rows: list[dict[str, int]] = []  # for words (0) and n-grams of 1 to 5: the row of scores each has
        scores, first = [np.zeros((1, width))], 1
        for n in range(LONGEST + 1):
            known: dict[str, int] = {}
            found = [[known.setdefault(g, first + len(known)) for g in grams(word, n)] for _, word, _ in counts]
            source = np.repeat(np.arange(len(counts)), [len(f) for f in found])
            cells = (np.fromiter(chain.from_iterable(found), np.int64) - first) * width + column[source]
            table = np.bincount(cells, weight[source], len(known) * width).reshape(len(known), width) + UNSEEN
            scores.append(np.log(table / table.sum(axis=0)))
            self.rows.append(known)
            first += len(known)
        self.scores = np.concatenate(scores)

    def rows_of(self, word: str) -> list[int]:
        """The rows whose mean scores a word: its own, or those of its longest known n-grams."""
        if word in self.rows[0]:
            return [self.rows[0][word]]
        for n in range(min(LONGEST, len(word) + 2), 0, -1):
            if found := [row for row in map(self.rows[n].get, grams(word, n)) if row]:
                return found
        return [0]

    def words(self, words: list[str]) -> np.ndarray:
        """The scores of words, one column per language."""
        found = [self.rows_of(w) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        return np.add.reduceat(self.scores[flat], np.cumsum(sizes) - sizes) / sizes[:, None]


class LanguageScorer:
    """Scores whole texts, remembering the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.memo, self.table = model, {}, np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Each text's best language and that language's probability."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
            self.table = self.table[:0]
        split = [letters(t) for t in texts]
        if new := list(set(chain.from_iterable(split)).difference(self.memo)):
            self.memo.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate((self.table, self.model.words(new)))
        out = []
        for words in split:
            if not words or not self.model.languages:
                out.append((NO_LANGUAGE, 0.0))
                continue
            scores = self.table[np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(scores.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(np.clip(scores - scores[best], -700, 0)).sum())))
        return out


def train_languages(texts: DataFrame, max_texts: int = 10_000, max_words: int = 20_000) -> list[tuple[str, str, int]]:
    """Word counts per language from texts (text, lang), the input of ``LanguageModel``.

    Of each language, about ``max_texts`` texts at most are read, chosen by a
    hash of the text, and the ``max_words`` most frequent words kept (ties: in
    code-point order).  Rows with a null
    text or language are left out.
    """
    known = texts.where("text is not null and lang is not null")
    counts = known.groupBy("lang").count().select("lang", (max_texts / F.col("count") * 1_000_000).alias("share"))
    sample = known.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share"))
    return [tuple(r) for r in word_counts(sample, max_words).select("lang", "word", "count").collect()]


def predict_languages(docs: DataFrame, counts: list[tuple[str, str, int]]) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score (its probability).

    Null texts and texts without a letter get "und" and 0, as do all texts if
    nothing was learnt.  Ties go to the first language in alphabetical order.
    There is one row per row of ``docs``.
    """
    # A worker reads a broadcast value once, so its tasks share the model built there and the words seen.
    shared = docs.sparkSession.sparkContext.broadcast({"counts": counts})

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        held = shared.value
        if "scorer" not in held:
            held["scorer"] = LanguageScorer(LanguageModel(held["counts"]))
        found = held["scorer"].predict([t or "" for t in batch.column("text").to_pylist()])
        columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return map_pieces(documents(docs), predict, "doc_id long, lang_pred string, score double")
