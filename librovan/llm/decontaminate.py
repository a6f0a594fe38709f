"""Find benchmark items quoted in documents, also with small edits, and drop those documents.

An item that occurs with at most k edits leaves one of any k + 1 pieces of it
untouched.  One pass of an Aho-Corasick automaton finds the pieces of all items
in a text; each hit is then checked with Myers' bit-parallel edit distance.
Texts are compared in lower case with runs of whitespace as one space.
"""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.llm.common import documents, map_pieces, pieces

#: Benchmark characters compiled into one automaton; larger benchmarks are searched block by block.
BLOCK_CHARS = 20_000_000


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between the item and any part of the text, and where that part ends.

    Myers' algorithm: each text character updates a whole column of the
    distance table, held as bits of two integers.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        plus, minus = down | ~(horizontal | up) & every, up & horizontal
        distance += bool(plus & last) - bool(minus & last)
        plus, minus = plus << 1 & every, minus << 1 & every
        up, down = minus | ~(vertical | plus) & every, plus & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items if t]
        holders: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * n // (budget + 1) for n in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                holders.setdefault(text[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in holders.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None, first_only: bool = False) -> list[tuple[int, int, int]]:
        """For each item found: its id, its least distance, and where that match ends in the plain text."""
        text, best, tried = plain(text), {}, {}
        if not self.items or not text:
            return []
        for at, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                item_id, item, budget = self.items[number]
                start = at + 1 - length - offset
                if best.get(number, (budget + 1,))[0] == 0 or start == tried.get(number):
                    continue
                tried[number] = start
                if text.startswith(item, max(start, 0)) and start >= 0:
                    best[number] = (0, start + len(item))
                elif budget:
                    low = max(0, start - budget)
                    distance, end = closest(item, text[low : start + len(item) + budget])
                    if distance < best.get(number, (budget + 1,))[0]:
                        best[number] = (distance, low + end)
                if first_only and number in best:
                    return [(item_id, *best[number])]
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def item_blocks(benchmark: DataFrame):
    """The benchmark as lists of (item_id, plain text), each of a bounded size, one at a time."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield [(r["item_id"], plain(r["text"])) for r in rows]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """One row per document and benchmark item it quotes: doc_id, item_id, distance, end.

    An item matches within ``error_rate`` edits per character of it.  distance
    is the least number of edits of any match, end its end in the plain text.
    Null and empty texts and items match nothing.  Repeated rows and repeated
    items are matched each; a null id stays null.
    """
    docs, found = documents(docs), None
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches, shared=shared):
            finder = ItemFinder(shared.value, error_rate)
            for batch in pieces(batches):
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                rows = [(i, *match) for i, t in zip(ids, texts) for match in finder.find(t)]
                columns = zip(*rows) if rows else [[]] * 4
                names = ("doc_id", "item_id", "distance", "end")
                yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

        part = docs.mapInArrow(search, "doc_id long, item_id long, distance long, end long")
        found = part if found is None else found.unionAll(part)
    return found


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that quote no benchmark item, with all their columns.

    Matches are those of ``benchmark_matches``; documents without text stay.
    """
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches, shared=shared):
            finder = ItemFinder(shared.value, error_rate)
            for batch in pieces(batches):
                clean = [not finder.find(t, first_only=True) for t in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
