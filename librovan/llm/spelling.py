"""Find spelling variants: words one edit apart, and the more common form of each.

Words are arranged in a trie by how many letters they have of each of sixteen
letter groups, one group a level.  An edit changes these counts by at most one
surplus and one deficit, so all words near to those below a node are found by
a search that spends that budget on the way down; only words at the leaves it
reaches are compared letter by letter.  The search descends the trie for all
words at once, as pairs of nodes.  Of two near words, one has the first surplus,
and the pair is found from the other's side only.

The trie's upper levels deal the work out: every node at a chosen depth is one
group, with the words below it and those that the budget lets in from other nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.llm.common import documents, map_pieces, stored

RUN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A letter's group is its code's last four bits; groups with common letters come first.
GROUPS = [5, 1, 4, 14, 9, 3, 2, 15, 8, 12, 13, 7, 6, 0, 11, 10]
DEPTH = len(GROUPS)
#: The most words that may lie below one node that is searched as a group, if levels are left to split it.
GROUP_WORDS = 20_000
#: Pairs of nodes that are expanded, or of words that are compared, in one go.
CHUNK = 200_000
#: Words up to this length are compared as rows of a matrix.
WIDTH = 32


def count_words(docs: DataFrame, least_letters: int, least_times: int) -> DataFrame:
    """How often each word occurs in all texts, with A to Z in lower case: word, n."""
    words = documents(docs).select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), 0)).alias("word"))
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_times)


def letter_counts(words: pa.Array) -> np.ndarray:
    """Every word's letters per group, up to 15, as the digits of one number with sixteen hexadecimal digits."""
    raw = [w.encode("latin-1") for w in words.to_pylist()]
    letters = np.frombuffer(b"".join(raw), np.uint8) & 15
    row = np.repeat(np.arange(len(raw)), [len(w) for w in raw])
    counts = np.minimum(np.bincount(row * DEPTH + letters, minlength=len(raw) * DEPTH), 15).reshape(-1, DEPTH)
    return (counts[:, GROUPS].astype(np.uint64) << np.arange(60, -1, -4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def deal(words: DataFrame, depth: int) -> DataFrame:
    """Every word at its own node of a depth, and at the nodes whose words look for it there: node,
    spent (0 nothing, 1 the surplus, 2 both), word, n."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = letter_counts(batch.column("word")) >> np.uint64(4 * (DEPTH - depth))
        shifts = [np.uint64(4 * (depth - 1 - level)) for level in range(depth)]
        digits, one = [own >> s & np.uint64(15) for s in shifts], np.uint64(1)
        visits = [(own, own >= 0, 0)]
        for i in range(depth):
            fewer = own - (one << shifts[i])
            visits.append((fewer, digits[i] > 0, 1))
            visits += [(fewer + (one << shifts[j]), (digits[i] > 0) & (digits[j] < 15), 2) for j in range(i + 1, depth)]
        rows = [np.flatnonzero(possible) for _, possible, _ in visits]
        node = np.concatenate([node[row] for (node, _, _), row in zip(visits, rows)]).view(np.int64)
        spent = np.repeat(np.array([v[2] for v in visits], np.int32), [len(row) for row in rows])
        words = batch.select(["word", "n"]).take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(spent), *words.columns], ["node", "spent", "word", "n"])

    return map_pieces(words, run, "node long, spent int, word string, n long", 10_000)


def spread(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that start at ``first``, and the range each is from."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(row)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes), row


class Trie:
    """Words below a depth: per level, each node's parent and digit as one ascending number."""

    def __init__(self, counts: np.ndarray, members: np.ndarray, depth: int):
        counts = counts[members] & np.uint64(16 ** (DEPTH - depth) - 1)
        order = np.argsort(counts, kind="stable")
        self.members, counts = members[order], counts[order].astype(np.uint64)
        node, self.levels, starts = np.zeros(len(members), np.int64), [], np.zeros(1, np.int64)
        for level in range(depth, DEPTH):
            code = node * 16 + (counts >> np.uint64(4 * (DEPTH - 1 - level)) & np.uint64(15)).astype(np.int64)
            new = np.diff(code, prepend=-1) != 0
            starts, node = np.flatnonzero(new), np.cumsum(new) - 1
            self.levels.append(code[starts])
        self.leaves, self.leaf_sizes = starts, np.diff(starts, append=len(members))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All children of the given nodes, and the place of each one's parent in ``nodes``."""
        codes = self.levels[level]
        first = np.searchsorted(codes, nodes * 16)
        return spread(first, np.searchsorted(codes, nodes * 16 + 16) - first)


#: What a child may differ by from its counterpart: budget spent before, difference, budget spent after.
STEPS = [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, -1, 2), (2, 0, 2)]


def reachable(own: Trie, other: Trie, spent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words, one of each trie, whose letter counts differ by what is left of the budget."""
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, spent))]
    while stack:
        level, a, b, state = stack.pop()
        if len(a) > CHUNK:
            stack += [(level, a[i : i + CHUNK], b[i : i + CHUNK], state[i : i + CHUNK]) for i in range(0, len(a), CHUNK)]
        elif level < len(own.levels):
            child, parent = own.children(level, a)
            digit, codes = own.levels[level][child] & 15, other.levels[level]
            found = []
            for before, difference, after in STEPS:
                row = np.flatnonzero((state[parent] == before) & (digit + difference >= 0) & (digit + difference < 16))
                wanted = b[parent[row]] * 16 + digit[row] + difference
                place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                hit = codes[place] == wanted
                found.append((child[row[hit]], place[hit], np.full(hit.sum(), after)))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))
        elif len(a):
            left, row = spread(own.leaves[a], own.leaf_sizes[a])
            first, sizes = other.leaves[b][row], other.leaf_sizes[b][row]
            upto = np.cumsum(sizes) // CHUNK
            for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(upto)) + 1):
                right, row = spread(first[part], sizes[part])
                yield own.members[left[part][row]], other.members[right]


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix of two different words, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


class Comparer:
    """Tells which pairs of different words are one edit apart: a common prefix and suffix leave one letter."""

    def __init__(self, words: list[bytes]):
        self.words, self.lengths = words, np.array([len(w) for w in words])
        padded = lambda pad: np.frombuffer(b"".join([pad(w[:WIDTH], WIDTH, b"\0") for w in words]), np.uint8).reshape(-1, WIDTH)
        self.left, self.right = padded(bytes.ljust), padded(bytes.rjust)[:, ::-1]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer = np.maximum(self.lengths[a], self.lengths[b])
        shared = sum((side[a] != side[b]).argmax(axis=1) for side in (self.left, self.right))
        for i in np.flatnonzero(longer > WIDTH):
            x, y = self.words[a[i]], self.words[b[i]]
            shared[i] = common_prefix(x, y) + common_prefix(x[::-1], y[::-1])
        return (shared >= longer - 1) & (abs(self.lengths[a] - self.lengths[b]) <= 1)


def search(group: pa.Table, depth: int) -> pa.Table:
    """The near pairs of one node's words, as each word's number of near words and the best of them."""
    group = group.sort_by([("n", "descending"), ("word", "ascending")])  # a smaller row number is a better form
    spent, counts = group.column("spent").to_numpy(), letter_counts(group.column("word").combine_chunks())
    comparer = Comparer([w.encode("latin-1") for w in group.column("word").to_pylist()])
    near, best = np.zeros(len(group), np.int64), np.full(len(group), len(group))
    own = Trie(counts, np.flatnonzero(spent == 0), depth)
    for state in np.unique(spent) if len(own.members) else []:
        other = Trie(counts, np.flatnonzero(spent == state), depth) if state else own
        for a, b in reachable(own, other, state):
            row = np.flatnonzero((counts[a] != counts[b]) | (a < b))  # words with equal counts meet twice
            row = row[comparer.near(a[row], b[row])]
            for x, y in ((a[row], b[row]), (b[row], a[row])):
                near += np.bincount(x, minlength=len(near))
                np.minimum.at(best, x, y)
    found = np.flatnonzero(near)
    words, better = group.take(pa.array(found)), group.take(pa.array(best[found]))
    return pa.table({"word": words.column("word"), "n_near": near[found], "best_n": better.column("n"), "best": better.column("word")})


def search_depth(words: DataFrame) -> int:
    """The least depth at which no node has more than GROUP_WORDS words, or the last level."""
    numbered = map_pieces(words, lambda b: pa.RecordBatch.from_arrays([pa.array(letter_counts(b.column("word")).view(np.int64))], ["counts"]), "counts long", 10_000)
    for depth in range(2, DEPTH):
        nodes = numbered.groupBy(F.shiftrightunsigned("counts", 4 * (DEPTH - depth))).count()
        if (nodes.agg(F.max("count")).first()[0] or 0) <= GROUP_WORDS:
            return depth
    return DEPTH


def follow(links: DataFrame) -> DataFrame:
    """The last word that each word's links (word, root) lead to; every round doubles the steps taken."""
    spark = links.sparkSession
    while True:
        links = stored(spark, links, "forms")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of all texts by spelling: word, form, root, n, n_near, form_n.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, with A to
    Z in lower case, that have ``least_letters`` and occur ``least_times`` (n).
    Words are near if one letter inserted, deleted or replaced makes them equal;
    n_near counts a word's near words.  Its form is the most common of them
    (ties: first in code-point order), with form_n occurrences, if that is at
    least ``ratio`` (2 or more) times its own; otherwise null.  Its root is the last word
    that forms lead to, or itself.  Null and empty texts have no words, and
    repeated rows count each; tables without words give no rows.
    """
    spark = docs.sparkSession
    words = stored(spark, count_words(docs, least_letters, least_times), "words")
    depth = search_depth(words)
    found = deal(words, depth).groupBy("node").applyInArrow(lambda group: search(group, depth), "word string, n_near long, best_n long, best string")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("best_n"), "best")).alias("best"))
    count = -F.col("best.col1")
    is_form = count >= ratio * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.best")).alias("form"), F.when(is_form, count).alias("form_n")
    )
    variants = stored(spark, variants, "variants")
    roots = follow(variants.where("form is not null").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
