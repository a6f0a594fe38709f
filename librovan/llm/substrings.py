"""Remove passages that an earlier document already has.

Each text is cut where a rolling gear hash of the last few bytes takes certain
values, so the cuts inside a repeated passage are the same wherever it stands.
Sequences of a few neighbouring chunks are compared by digest over all documents;
runs of repeated ones that are long enough leave every document but the first.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.llm.common import keyed, map_pieces, pieces

#: Bytes the rolling hash looks back on, and one cut per so many word starts on average.
WINDOW, WORDS_PER_CHUNK = 8, 4
#: Neighbouring chunks that are compared as one, so that phrases of several documents do not add up to a passage.
SEQUENCE = 3
#: A random value for each byte, from a fixed seed.
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)
MIX = np.random.default_rng(8).integers(0, 2**63, 256, np.int64).astype(np.uint64) << np.uint64(1) | np.uint64(1)
PRIME = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunk_text(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of a text: where each starts, its digest, and its number of words.

    A chunk starts at a word's first byte and runs up to the next chunk.
    """
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Cuts and digests are those of the text with each run of whitespace as one space, so line breaks do not matter.
    space = SPACE[raw]
    places = np.flatnonzero(~(space & np.concatenate(([False], space[:-1]))))
    space = space[places]
    plain = np.where(space, np.uint8(32), raw[places])
    rolling = GEAR[plain]
    width = 1
    while width < WINDOW:  # doubling: the hash of 2n bytes from two hashes of n bytes
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
        width *= 2
    word_starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    cut = (rolling[np.maximum(word_starts - 1, 0)] >> np.uint32(4)) % np.uint32(WORDS_PER_CHUNK) == 0
    numbers = np.concatenate(([0], np.flatnonzero(cut)))
    starts = np.concatenate(([0], word_starts[cut]))
    first = np.concatenate((starts[1:] != starts[:-1], [True]))
    starts, numbers = starts[first], numbers[first]
    words = np.diff(np.append(numbers, len(word_starts)))
    values = MIX[plain]
    ends = np.append(starts[1:], len(plain))
    values[ends[space[ends - 1]] - 1] = 0  # a chunk's trailing space does not count
    place = np.arange(len(plain)) - np.repeat(starts, ends - starts)
    digest = np.add.reduceat(values * powers(int(place.max()) + 1)[place], starts)
    digest ^= digest >> np.uint64(29)
    digest *= PRIME
    return places[starts], (digest ^ digest >> np.uint64(32)).view(np.int64), words


_powers = np.ones(1, np.uint64)


def powers(count: int) -> np.ndarray:
    """PRIME to the powers 0, 1, 2 ... modulo 2**64."""
    global _powers
    if len(_powers) < count:
        grown = np.full(2 * count, PRIME)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def sequences(digests: np.ndarray, words: np.ndarray, min_words: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 ... SEQUENCE neighbouring chunks: where each sequence starts, and its digest.

    Shorter sequences are listed only if they have ``min_words`` words by themselves.
    """
    found, joined, total = [], digests.view(np.uint64), words
    for size in range(1, SEQUENCE + 1):
        if size > 1:
            joined = (joined[:-1] ^ joined[:-1] >> np.uint64(32)) * PRIME + digests.view(np.uint64)[size - 1 :]
            total = total[:-1] + words[size - 1 :]
        at = np.flatnonzero(total >= min_words) if size < SEQUENCE else np.arange(len(joined))
        found.append((at, joined[at].view(np.int64)))
    return found


def cut_repeats(text: str, repeated: np.ndarray, min_words: int) -> tuple[str, int]:
    """The text without runs of repeated sequences of at least so many words, and the number of words that went."""
    data = text.encode("utf-8", "surrogatepass")
    starts, digests, words = chunk_text(data)
    ends, total = np.append(starts, len(data)), np.concatenate(([0], np.cumsum(words)))
    gone = np.zeros(len(starts), bool)
    for more, (at, joined) in enumerate(sequences(digests, words, min_words)):
        flags = np.zeros(len(starts), bool)
        flags[at] = np.isin(joined, repeated)
        for begin, end in runs(flags):
            if total[end + more] - total[begin] >= min_words:
                gone[begin : end + more] = True
    kept, position, removed = [], 0, 0
    for begin, end in runs(gone):
        kept.append(data[position : ends[begin]])
        position = ends[end]
        removed += int(total[end] - total[begin])
    kept.append(data[position:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), removed


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0])))).tolist()
    return list(zip(edges[::2], edges[1::2]))


def repeated_chunks(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document, the digests of its chunk sequences that a document with a smaller id has too: owner, chunks."""

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, digests = [], []
        for doc, text in zip(batch.column("owner").to_pylist(), batch.column("text").to_pylist()):
            _, single, words = chunk_text((text or "").encode("utf-8", "surrogatepass"))
            found = np.unique(np.concatenate([joined for _, joined in sequences(single, words, min_words)]))
            ids.append(np.full(len(found), doc, np.int64))
            digests.append(found)
        none = [np.zeros(0, np.int64)]
        return pa.RecordBatch.from_pydict({"owner": np.concatenate(ids or none), "chunk": np.concatenate(digests or none)})

    chunks = map_pieces(docs, chunk, "owner long, chunk long")
    first = chunks.groupBy("chunk").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
    shared = first.where("first < last").select("chunk", "first")
    return chunks.join(shared, "chunk").where("owner > first").groupBy("owner").agg(F.collect_set("chunk").alias("chunks"))


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Each document with the passages removed that a document with a smaller id has too.

    Keeps every row and column of ``docs``, with the new ``text``, and adds
    removed_words.  A passage goes when at least ``min_words`` words of it fall
    in chunks that follow each other, three by three, in an earlier document too; the few words around its first and
    last cut stay.  Repeats within one document stay.  Null and empty texts
    stay as they are.  Rows that share a doc_id count as one document; each
    row without one is a document of its own, after those with an id.
    """
    packed = keyed(docs).withColumnRenamed("key", "owner")
    repeated = repeated_chunks(packed.select("owner", F.col("row.text").cast("string").alias("text")), min_words)
    joined = packed.join(repeated, "owner", "left")
    texts = joined.select("row", F.col("row.text").cast("string").alias("text"), "chunks")

    def cut(batches):
        for batch in pieces(batches):
            out, removed = [], []
            for text, chunks in zip(batch.column("text").to_pylist(), batch.column("chunks")):
                gone = 0
                if text and chunks.is_valid:
                    text, gone = cut_repeats(text, chunks.values.to_numpy(), min_words)
                out.append(text)
                removed.append(gone)
            columns = [batch.column("row"), pa.array(out, pa.string()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "text", "removed_words"])

    row_type = joined.schema["row"].dataType
    schema = texts.select("row", "text").schema.add("removed_words", "long")
    done = texts.mapInArrow(cut, schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in row_type.names if c != "removed_words"]
    return done.select(*columns, "removed_words")
