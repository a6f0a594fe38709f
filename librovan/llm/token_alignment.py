"""Align the tokens of two vocabularies over the same texts, and count which tokens meet.

Both vocabularies cut a text's bytes into tokens.  Where both have a cut, the
tokens fall into groups; within a group, a token of one vocabulary is linked to
those of the other whose bytes it shares.  Both follow from one search: every
cut of the shorter list is looked up in the longer one by an exponential, then
a binary search.  Common cuts bound the groups, and the ranks of a token's two
ends are the range of tokens it overlaps.

How many documents link a pair of ids is a statistic of the whole collection.
Documents are aligned once, in blocks that list each of their pairs once; the
blocks' counts are added up and handed back to the blocks, so that a pair found
in most documents costs one row a block, not one a document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from librovan.llm.common import documents, pieces, stored
from librovan.llm.token_counts import load_encoding

#: A block ends after so many documents, or about so many bytes of text.
BLOCK_DOCUMENTS, BLOCK_BYTES = 1_000, 4_000_000
#: A block is a row of several MB, so files hold few of them together: readers and writers keep a row group in memory.
FEW_ROWS = {"parquet.block.row.count.limit": 4}
#: An id pair is one long: the first vocabulary's id in the upper half, the second's in the lower.
HALF = 32
#: What a block holds for each of its documents, one array a column.
PER_DOCUMENT = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string(), "groups": pa.string()}
#: The block's distinct pairs and how many of its documents hold each; and document after document,
#: the places of its pairs among them, how often each is linked, and how many there are.
PER_PAIR = {"pairs": pa.int64(), "holders": pa.int64(), "places": pa.int32(), "times": pa.int64(), "sizes": pa.int32()}
BLOCK = pa.schema({"block": pa.int64(), **{name: pa.list_(kind) for name, kind in (PER_DOCUMENT | PER_PAIR).items()}})
SQL_TYPES = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}


def ranks_in(longer: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each of the ascending values, how many elements of the longer ascending array are smaller.

    All values gallop at once: each starts where it would stand if both arrays
    were equally dense, doubles its step until it has passed its place, and
    halves the bracket from there.
    """
    size = len(longer)
    low = np.arange(len(values)) * size // max(len(values), 1)
    high, step = low + 1, 1
    moving = np.flatnonzero(longer[low] >= values)
    while len(moving):  # down to a smaller element, or past the first one
        high[moving] = low[moving]
        low[moving] = down = np.maximum(low[moving] - step, -1)
        moving = moving[(down >= 0) & (longer[down] >= values[moving])]
        step *= 2
    step = 1
    moving = np.flatnonzero((high < size) & (longer[np.minimum(high, size - 1)] < values))
    while len(moving):  # up to one that is not smaller, or past the last one
        low[moving] = high[moving]
        high[moving] = up = np.minimum(high[moving] + step, size)
        moving = moving[(up < size) & (longer[np.minimum(up, size - 1)] < values[moving])]
        step *= 2
    while len(wide := np.flatnonzero(high - low > 1)):
        middle = (low[wide] + high[wide]) // 2
        smaller = longer[middle] < values[wide]
        low[wide[smaller]], high[wide[~smaller]] = middle[smaller], middle[~smaller]
    return high


def overlaps(shorter: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of the shorter list of ends: the first and last token of the longer one that it
    overlaps, and whether both end together."""
    last = ranks_in(longer, shorter)
    common = longer[last] == shorter
    first = np.concatenate(([0], last[:-1] + common[:-1]))
    return first, last, common


class Parts(NamedTuple):
    """The parts of an aligned text: counts per part, their groups as text, and all linked id pairs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]  # per part, ids as a1,a2|b1;a3|b2,b3
    pairs: np.ndarray


NOTHING = Parts(*[np.zeros(1, np.int64)] * 4, [""], np.zeros(0, np.int64))


class TokenAligner:
    """Encodes texts with a byte-level vocabulary (a) and a piece vocabulary (b), and aligns them."""

    def __init__(self, ranks: bytes, piece_model: bytes):
        self.a = load_encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_lengths = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.a_lengths[self.a.encode_single_token(token)] = len(token)
        self.b_lengths = np.array([len(b) for b in self.b_bytes])
        ids = [str(i) for i in range(max(self.a.n_vocab, len(names)))]
        #: Every id followed by each mark: within a list, after its first half, after a group, after a part.
        self.written = np.array([i + mark for mark in ",|; " for i in ids], object)
        self.id_count = len(ids)

    def piece_ids(self, parts: list[str]) -> list[int] | None:
        """Ids of all parts in the piece vocabulary, if they stand for exactly the parts with a space before each."""
        ids = list(chain.from_iterable(self.b.encode(parts, num_threads=1)))
        return ids if b"".join(map(self.b_bytes.__getitem__, ids)) == "".join([f" {p}" for p in parts]).encode() else None

    def align(self, parts: list[str]) -> Parts | None:
        """Align a text that consists of the given parts with a space before each.

        Both vocabularies must cut between the parts.  None if there is no
        text or the piece vocabulary does not restore it.
        """
        if not any(parts) or (b := self.piece_ids(parts)) is None:
            return None
        a, b = np.array(self.a.encode_ordinary("".join([f" {p}" for p in parts]))), np.array(b)
        ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        turned = len(a) > len(b)
        first, last, common = overlaps(*(ends[::-1] if turned else ends))
        group_ends = np.flatnonzero(common), last[common]
        group_ends = group_ends[::-1] if turned else group_ends
        width = last - first + 1
        links = np.cumsum(width)
        short = np.repeat(np.arange(len(width)), width)
        long = np.arange(len(short)) + np.repeat(first - links + width, width)
        at_a, at_b = (long, short) if turned else (short, long)
        part_ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        upto = [np.searchsorted(e, part_ends, "right") for e in (*ends, ends[0][group_ends[0]])]
        counts = [*upto, links[upto[turned] - 1]]
        return Parts(
            *[np.diff(c, prepend=0) for c in counts], self.groups_text(a, b, *group_ends, upto[2] - 1).split(" "), a[at_a] << HALF | b[at_b]
        )

    def groups_text(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, part_ends: np.ndarray) -> str:
        """The ids of all groups, given the place of each group's last token in both lists, and each part's last group."""
        in_a, in_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(ends_b + 1 - in_b, in_a)] = a
        written[np.arange(len(b)) + np.repeat(ends_a + 1, in_b)] = b
        written[ends_a + ends_b + 1 - in_b] += self.id_count
        written[ends_a + ends_b + 1] += 2 * self.id_count
        written[(ends_a + ends_b + 1)[part_ends]] += self.id_count
        return "".join(self.written[written].tolist())[:-1]

    def align_documents(self, texts: pa.Array) -> tuple[Parts, np.ndarray, np.ndarray]:
        """Align whole texts: parts, and which of them make up which document (part, document).

        Both vocabularies cut before a single space, so the texts' distinct words are
        aligned once, as one text.  A text with a wider gap, a word that starts with other
        whitespace or one that the piece vocabulary does not restore is a part of its own.
        """
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        document = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        words = coded.dictionary.to_pylist()
        usual = [i for i, word in enumerate(words) if word and not word[0].isspace()]
        if not (found := self.align([words[i] for i in usual])):
            usual = [i for i in usual if self.piece_ids([words[i]]) is not None]
            found = self.align([words[i] for i in usual])
        part_of = np.full(len(words), -1)
        part_of[usual] = np.arange(len(usual))
        part = part_of[coded.indices.to_numpy()]
        all_parts = [found] if found else []
        if len(others := np.unique(document[part < 0])):
            kept = ~np.isin(document, others)
            document, part = np.concatenate((document[kept], others)), np.concatenate((part[kept], len(usual) + np.arange(len(others))))
            order = np.argsort(document, kind="stable")
            document, part = document[order], part[order]
            for text in texts.take(pa.array(others)).to_pylist():
                all_parts.append(self.align([text]) or NOTHING)
        numbers = [np.concatenate(column) for column in zip(*[(*p[:4], p.pairs) for p in all_parts])]
        return Parts(*numbers[:4], [g for p in all_parts for g in p.groups], numbers[4]), part, document


def block_batch(number: int, doc_ids: pa.Array, texts: pa.Array, aligner: TokenAligner, keep_groups: bool) -> pa.RecordBatch:
    """One block of documents as a batch of one row."""
    parts, part, document = aligner.align_documents(texts)
    starts = np.searchsorted(document, np.arange(len(texts)))
    written = np.array(parts.groups, object)[part]
    groups = [";".join(g.tolist()) for g in np.split(written, starts[1:])]
    pairs, place = np.unique(parts.pairs, return_inverse=True)
    # The links of every document, part after part.
    links = parts.n_links[part]
    link = np.arange(links.sum()) + np.repeat((np.cumsum(parts.n_links) - parts.n_links)[part] - np.cumsum(links) + links, links)
    held, times = np.unique(np.repeat(document, links) * max(len(pairs), 1) + place[link], return_counts=True)
    holder, places = np.divmod(held, max(len(pairs), 1))
    columns = {
        "doc_id": doc_ids,
        **{name: np.add.reduceat(getattr(parts, name)[part], starts) for name in ("n_a", "n_b", "n_groups", "n_links")},
        "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
        "groups": groups if keep_groups else [],
        "pairs": pairs, "holders": np.bincount(places, minlength=len(pairs)),
        "places": places.astype(np.int32), "times": times, "sizes": np.bincount(holder, minlength=len(texts)).astype(np.int32),
    }
    lists = [pa.ListArray.from_arrays(pa.array([0, len(columns[f.name])], pa.int32()), pa.array(columns[f.name], f.type.value_type)) for f in list(BLOCK)[1:]]
    return pa.RecordBatch.from_arrays([pa.array([number]), *lists], schema=BLOCK)


def blocks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most BLOCK_DOCUMENTS rows and about BLOCK_BYTES of text."""
    for batch in pieces(batches, BLOCK_DOCUMENTS):
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // BLOCK_BYTES
        bounds = [0, *np.flatnonzero(np.diff(upto)) + 1, batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def aligned_blocks(docs: DataFrame, vocabularies: list[bytes], keep_groups: bool) -> DataFrame:
    """All documents aligned, in blocks with the columns of ``BLOCK``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(*shared.value)
        first = TaskContext.get().partitionId() << HALF
        for i, block in enumerate(blocks_of(batches)):
            yield block_batch(first + i, block.column("doc_id"), pc.fill_null(block.column("text"), ""), aligner, keep_groups)

    schema = ", ".join(["block long", *[f"{f.name} array<{SQL_TYPES[f.type.value_type]}>" for f in list(BLOCK)[1:]]])
    return docs.mapInArrow(run, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each of a block's pairs, by its place: how many documents of all blocks hold it (count), and
    whether no other pair of its first id has more (best)."""
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
    held = held.select("block", "place", F.col("held.pairs").alias("pair"), "held.holders")
    totals = held.groupBy("pair").agg(F.sum("holders").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", HALF)))
    answers = held.join(totals.withColumn("best", F.col("count") == most), "pair")
    return answers.select(F.col("block").alias("of_block"), "place", "count", "best")


def align_tokens(
    docs: DataFrame, ranks_path: str | None = None, piece_model_path: str | None = None, keep_groups: bool = False
) -> DataFrame:
    """Align every text's tokens in two vocabularies; one row per row of ``docs``.

    Each text is encoded with a space before it.  Columns: doc_id, n_a and n_b
    (tokens), n_groups, n_links (linked token pairs), n_best (links whose id
    pair is the most common one of its first id, ties included, by the number
    of documents that link it), count_sum (that number, added up over the
    links), groups_sha256 (of the groups written as a1,a2|b1;a3|b2,b3), and
    with ``keep_groups`` the groups themselves.  Texts that are null, empty or
    not restored exactly by the second vocabulary's tokens have zeros and an
    empty string.  Repeated rows are documents each; a null doc_id stays null.
    The paths name a .tiktoken rank file and a piece model, by default
    byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder TOKENIZER_DIR names.
    """
    vocabularies = []
    for path, default in ((ranks_path, "byte_bpe_50k.tiktoken"), (piece_model_path, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as file:
            vocabularies.append(file.read())
    blocks = stored(docs.sparkSession, aligned_blocks(documents(docs), vocabularies, keep_groups), "alignment", FEW_ROWS)
    names = [name for name in PER_DOCUMENT if keep_groups or name != "groups"]

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        """The rows of one block's documents, given the counts of its pairs."""
        values = {name: pc.list_flatten(block.column(name)).to_numpy() for name in ("places", "times", "sizes")}
        order = np.argsort(answers.column("place").to_numpy())
        counts, best = (answers.column(name).to_numpy()[order][values["places"]] for name in ("count", "best"))
        ends = np.cumsum(values["sizes"])
        sums = []
        for amounts in (values["times"] * best, values["times"] * counts):
            total = np.concatenate(([0], np.cumsum(amounts)))
            sums.append(pa.array(total[ends] - total[ends - values["sizes"]], pa.int64()))
        return pa.table([*[pc.list_flatten(block.column(name)) for name in names], *sums], [*names, "n_best", "count_sum"])

    schema = ", ".join([*[f"{name} {SQL_TYPES[PER_DOCUMENT[name]]}" for name in names], "n_best long, count_sum long"])
    listed = blocks.select("block", "places", "times", "sizes", *names)
    return listed.groupBy("block").cogroup(pair_counts(blocks).groupBy("of_block")).applyInArrow(finish, schema)
