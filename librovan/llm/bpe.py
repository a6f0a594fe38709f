"""Encode documents with a byte-pair vocabulary that marks word ends, and decode them again.

The corpus' most frequent words are compiled with their ids into a minimal
acyclic transducer, which tasks memory-map; every other word goes through the
vocabulary's merges, so ids are exact for all words.  Whitespace separates
words and is never encoded; decoding joins token texts with one space, as the
vocabulary file defines no other decoder.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from librovan.llm.common import documents, map_pieces
from librovan.llm.lexicon import Lexicon, compile_lexicon
from librovan.sources.tables import work_root

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Python's str.split() also splits at these four control characters; the vocabulary's splitter does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
MEMO_RUNS = 400_000
#: Stands between the ids and the token texts of a run, which a memo keeps as one string to take less memory.
BETWEEN = "\0"
#: Sketches of frequent words that one task merges.
MERGED = 100


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class WordBpe:
    """Ids of single words from a vocabulary file's content, by its merges."""

    def __init__(self, content: str):
        model = json.loads(content)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.texts = {i: t for t, i in model["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.symbols = byte_symbols()
        self.tokenizer = Tokenizer.from_str(content)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def words(self, run: str) -> list[str]:
        """The words of a run without whitespace, in the vocabulary's byte symbols."""
        if run.isascii() and run.isprintable():
            return SPLIT.findall(run.lower())
        if max(run) < "̀":  # stable under composition, with lower case the same in all Unicode versions
            return ["".join([self.symbols[b] for b in w.encode()]) for w in SPLIT.findall(run.lower())]
        normal = self.tokenizer.normalizer.normalize_str(run)
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, word: str) -> list[int]:
        """The ids of one word by the vocabulary's merges, lowest rank first."""
        return [token.id for token in self.tokenizer.model.tokenize(word)]


class DocumentEncoder:
    """Encodes whole texts, looking new words up in the lexicon first."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.memo: dict[str, str] = {}  # run of text -> its ids, BETWEEN, its token texts; empty without ids

    def runs(self, text: str) -> list[str]:
        """The text's parts between whitespace; special tokens stand alone."""
        parts = [text]
        if self.bpe.at_special and "<" in text:
            parts = self.bpe.at_special.split(text)
        found: list[str] = []
        for part in parts:
            if part in self.bpe.special:
                found.append(part)
            elif SEPARATORS.search(part):
                found += filter(None, regex.split(r"\s+", part))
            else:
                found += part.split()
        return found

    def learn(self, runs: set[str]) -> None:
        """Add the given runs to the memo."""
        split = {run: self.bpe.words(run) for run in runs if run not in self.bpe.special}
        words = list({w for ws in split.values() for w in ws})
        ids = {}
        for word, position in zip(words, self.lexicon.find([w.encode() for w in words]).tolist()):
            ids[word] = self.lexicon.output(position) if position >= 0 else self.bpe.merge(word)
        for run in runs:
            own = [self.bpe.special[run]] if run in self.bpe.special else [i for w in split[run] for i in ids[w]]
            self.memo[run] = " ".join(map(str, own)) + BETWEEN + " ".join([self.bpe.texts[i] for i in own]) if own else ""

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: the number of ids, the ids and the decoded text, each joined by one space."""
        split = [self.runs(t) for t in texts]
        if len(self.memo) > MEMO_RUNS:
            self.memo.clear()
        self.learn({run for runs in split for run in runs}.difference(self.memo))
        out = []
        for runs in split:
            halves = BETWEEN.join(filter(None, map(self.memo.__getitem__, runs))).split(BETWEEN)
            ids = " ".join(halves[::2])
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join(halves[1::2])))
        return out


def frequent_words(docs: DataFrame, count: int) -> list[str]:
    """About the most frequent runs of letters, lower-cased, from sketches over all texts.

    Sketches are merged in a tree, MERGED at a time, so that no task gets those of all partitions.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("word"), F.spark_partition_id().alias("part"))
    group, merged = F.expr(f"part div {MERGED}").alias("part"), F.expr(f"approx_top_k_combine(sketch, {8 * count})").alias("sketch")
    sketches = words.where("word <> '' and length(word) <= 64").groupBy(group).agg(
        F.expr(f"approx_top_k_accumulate(word, {8 * count})").alias("sketch")
    )
    sketches = sketches.groupBy(group).agg(merged).groupBy(F.lit("all")).agg(merged)
    top = sketches.select(F.expr(f"approx_top_k_estimate(sketch, {count})").alias("top")).first()
    return [row["item"] for row in top["top"]] if top else []


def shared_lexicon(docs: DataFrame, content: str, count: int) -> str:
    """Compile the frequent words, put the file in the shared work folder, and give its name on every executor."""
    spark, bpe = docs.sparkSession, WordBpe(content)
    ids = {w.encode(): bpe.merge(w) for run in frequent_words(docs, count) for w in bpe.words(run)}
    compiled = compile_lexicon(words := sorted(ids), [ids[w] for w in words])
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work_root(spark)}/librovan/{name}")
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(compiled)
    stream.close()
    spark.sparkContext.addFile(target.toString())
    return name


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, lexicon_words: int = 20_000, keep_texts: bool = False
) -> DataFrame:
    """Encode and decode every whole text; one row per row of ``docs``.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256; with ``keep_texts`` also ids (array) and decoded.
    A null or empty text has no ids.  Repeated rows are encoded each; a null
    doc_id stays null.  ``vocabulary_path`` names the vocabulary file, by
    default word_bpe_49k.json in the folder TOKENIZER_DIR names.
    ``lexicon_words`` bounds the compiled lexicon; it has no effect on results.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    docs = documents(docs)
    name = shared_lexicon(docs, content, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    encoders: list[DocumentEncoder] = []

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(DocumentEncoder(WordBpe(shared.value), Lexicon.mapped(SparkFiles.get(name))))
        rows = encoders[0].encode([t or "" for t in batch.column("text").to_pylist()])
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([n for n, _, _ in rows], pa.int64()),
            "ids_sha256": pa.array([digest(ids) for _, ids, _ in rows], pa.string()),
            "decoded_sha256": pa.array([digest(text) for _, _, text in rows], pa.string()),
        }
        if keep_texts:
            columns["ids"] = pa.array([[int(i) for i in ids.split()] for _, ids, _ in rows], pa.list_(pa.int32()))
            columns["decoded"] = pa.array([text for _, _, text in rows], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_pieces(docs, encode, schema + ", ids array<int>, decoded string" * keep_texts)
