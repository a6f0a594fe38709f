"""Keep token counts of documents current while their texts are edited.

Each document has a segment tree over leaves of text.  Leaves end where a word
is followed by whitespace, where the vocabulary's splitter always cuts, so the
counts of leaves add up to the count of the whole text.  An edit re-encodes the
leaves it touches, with the text up to the next such cut on either side, and
updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from librovan.llm.common import map_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
#: A leaf may end after a character that is not whitespace, if whitespace follows.
CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\r\n])")


def load_encoding(content: bytes) -> tiktoken.Encoding:
    """The vocabulary in a .tiktoken rank file's content."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_parts(parts: list[str], encoding: tiktoken.Encoding) -> list[int]:
    """The number of tokens of each part."""
    return [len(encoding.encode_ordinary(part)) for part in parts]


def leaves(text: str) -> list[str]:
    """The text in parts of about LEAF_CHARS characters, each ending at a cut."""
    parts, start = [], 0
    while len(text) - start > LEAF_CHARS and (cut := CUT.search(text, start + LEAF_CHARS)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class TokenTree:
    """A document's leaves with a binary tree of sums of their characters and tokens."""

    def __init__(self, parts: list[str], tokens: list[int]):
        self.parts, self.tokens = parts, tokens
        self.build()

    def build(self) -> None:
        self.width = 1 << max(len(self.parts) - 1, 0).bit_length()
        self.chars, self.sums = [0] * (2 * self.width), [0] * (2 * self.width)
        self.chars[self.width : self.width + len(self.parts)] = map(len, self.parts)
        self.sums[self.width : self.width + len(self.parts)] = self.tokens
        for i in range(self.width - 1, 0, -1):
            self.add_up(i)

    def add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position within it."""
        i = 1
        while i < self.width:
            i *= 2
            if position >= self.chars[i] and self.chars[i + 1]:
                position -= self.chars[i]
                i += 1
        return i - self.width, position

    def edit(self, start: int, removed: int, inserted: str, encoding: tiktoken.Encoding) -> int:
        """Replace characters; returns how many characters were encoded anew."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        removed = min(max(removed, 0), total - start)
        first, offset = self.leaf_at(start)
        last, end = self.leaf_at(start + removed)
        text = self.parts[first][:offset] + inserted + self.parts[last][end:]
        # A new text's edge is a cut only if whitespace follows a word there.
        while first and not CUT.match(self.parts[first - 1][-1:] + text[:1], 1):
            first -= 1
            text = self.parts[first] + text
        while last + 1 < len(self.parts) and not CUT.match(text[-1:] + self.parts[last + 1][:1], 1):
            last += 1
            text += self.parts[last]
        new = leaves(text)
        counts = count_parts(new, encoding)
        same = len(new) == last - first + 1
        self.parts[first : last + 1], self.tokens[first : last + 1] = new, counts
        if not same:
            self.build()
            return len(text)
        changed = {self.width + first + i for i in range(len(new))}
        for i, part, count in zip(range(first, last + 1), new, counts):
            self.chars[self.width + i], self.sums[self.width + i] = len(part), count
        while changed := {i // 2 for i in changed if i > 1}:
            for i in changed:
                self.add_up(i)
        return len(text)


TREE = "token_leaves"


def _vocabulary(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with token_leaves: characters and tokens of each leaf of the text.

    A null text has one empty leaf.  ``vocabulary_path`` names a .tiktoken rank
    file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c != TREE])
    encodings: list[tiktoken.Encoding] = []

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encodings:
            encodings.append(load_encoding(shared.value))
        rows = []
        for text in batch.column("text").to_pylist():
            parts = leaves(text or "")
            rows.append([x for p, t in zip(parts, count_parts(parts, encodings[0])) for x in (len(p), t)])
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.int64()))], [*batch.schema.names, TREE])

    return map_pieces(kept, count, StructType([*kept.schema.fields, StructField(TREE, ArrayType(LongType()))]))


def recount_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Apply edits to counted documents: doc_id, text, tokens_before, n_tokens, encoded_chars, token_leaves.

    ``docs`` has doc_id, text, token_leaves as ``count_tokens`` gives them, and
    edits, an array of (start, removed, inserted) in the order they were made;
    each start refers to the text as the edits before it left it.  Positions
    outside the text are moved to its nearest end.  Null edits change nothing.
    encoded_chars says how much text was encoded anew.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary_path))
    encodings: list[tiktoken.Encoding] = []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", TREE, "edits")

    def recount(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encodings:
            encodings.append(load_encoding(shared.value))
        out = []
        for text, flat, edits in zip(*(batch.column(c).to_pylist() for c in ("text", TREE, "edits"))):
            parts, start = [], 0
            for size in flat[::2]:
                parts.append((text or "")[start : start + size])
                start += size
            tree, encoded = TokenTree(parts, flat[1::2]), 0
            before = tree.sums[1]
            for edit in edits or []:
                if edit is not None:
                    encoded += tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "", encodings[0])
            pairs = [x for p, t in zip(tree.parts, tree.tokens) for x in (len(p), t)]
            out.append((None if text is None and not encoded else "".join(tree.parts), before, tree.sums[1], encoded, pairs))
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)]
        names = ["doc_id", "text", "tokens_before", "n_tokens", "encoded_chars", TREE]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    schema = f"doc_id long, text string, tokens_before long, n_tokens long, encoded_chars long, {TREE} array<long>"
    return map_pieces(rows, recount, schema)
