"""Group documents whose sets of five-word shingles are at least three quarters alike.

Every distinct set gets a MinHash signature.  The first coordinates, its
prefix, are an inverted index: a set is posted under each of their values, and
two sets that are alike share a posting but for a chance of 0.25 ** 12.  Sets
posted together are then compared on the rest of the signature, and only those
that agree on enough of it are confirmed on their full sets.  A short set's
signature lists all its shingles, which settles the comparison at once.

Three passes keep large groups cheap.  The first links each posted set to one
like it, which joins a group of n copies by about n links.  The second compares
sets that are not yet in one group within blocks of a posting, which joins most
of the others.  The third compares all that are left, and so finds every link.
Before it, very large postings are split by a second shared value, so that sets
with one common phrase do not all meet, and sets that share only a common
passage with each other are ruled out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from librovan.llm.common import keyed, map_pieces, pieces, stored
from librovan.llm.components import components

SHINGLE_WORDS, LEAST_SHARE = 5, 75
#: Coordinates that sets are posted under, and those that posted sets are compared on.
POSTED, COMPARED = 12, 512
#: Sets of at most so many shingles are listed whole in their signature.
LISTED = 256
#: Members of one posting that are compared in one go.
BLOCK = 500
#: Shingles that are counted in one go.
PART = 2_000_000

_random = np.random.default_rng(11)
MULTIPLIERS, MASKS = (_random.integers(0, 2**63, POSTED, np.int64).astype(np.uint64) << np.uint64(1) | np.uint64(1) for _ in range(2))
BYTES = _random.integers(0, 2**63, 256, np.int64).astype(np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * STEP
    values = (values ^ values >> np.uint64(29)) * MULTIPLIERS[0]
    return values ^ values >> np.uint64(32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    inside = np.concatenate(([False], ~SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = BYTES[raw[inside[1:-1]]]
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    powers = np.full(int(lengths.max()), STEP)
    powers[0] = 1
    words = mixed(np.add.reduceat(letters * np.multiply.accumulate(powers)[place], offsets))
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mixed(shingles * STEP + words[i : len(words) - size + 1 + i])
    return np.unique(shingles)


def posted_values(shingles: np.ndarray) -> np.ndarray:
    """The least value that each of several hash functions takes on a set."""
    least = np.full(POSTED, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 8192):
        part = shingles[None, start : start + 8192]
        least = np.minimum(least, ((part ^ MASKS[:, None]) * MULTIPLIERS[:, None]).min(axis=1))
    return mixed(least + np.arange(POSTED, dtype=np.uint64) * STEP)


def signature(shingles: np.ndarray) -> bytes:
    """The upper halves of a short set's hashes; of a longer one, its compared values."""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    return halves.tobytes() if len(halves) <= LISTED else compared_values(halves, np.zeros(len(halves), np.int64), 1).tobytes()


def compared_values(halves: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Per row, a byte of the least hash in each of 512 equal ranges; 0 where a range is empty."""
    cells = row * COMPARED + (halves >> np.uint32(23))
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.zeros(rows * COMPARED, np.uint8)
    values[cells[first]] = halves[first] % np.uint32(255) + np.uint32(1)
    return values.reshape(rows, COMPARED)


def read_signatures(rows: np.ndarray, signatures: list[bytes]) -> None:
    """Fill in the compared values of all rows, and the list of the short sets."""
    short = rows["size"] <= LISTED
    halves = np.frombuffer(b"".join(s for s, whole in zip(signatures, short) if whole), np.uint32)
    sizes = rows["size"][short]
    row = np.repeat(np.flatnonzero(short), sizes)
    rows["compared"] = compared_values(halves, row, len(rows))
    rows["listed"][row, np.arange(len(halves)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = halves
    values = b"".join(s for s, whole in zip(signatures, short) if not whole)
    rows["compared"][~short] = np.frombuffer(values, np.uint8).reshape(-1, COMPARED)
    rows["filled"] = np.count_nonzero(rows["compared"], axis=1)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return int(mixed(np.add.reduce(mixed(shingles ^ MASKS[1]), keepdims=True))[0].view(np.int64))


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row: key, doc_id, n_shingles, and the set's name (node) and MinHash values (posted, signature), null for empty sets."""

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_pydict(
            {
                "key": batch.column("key"),
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
                "posted": pa.array([posted_values(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "signature": pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            }
        )

    return map_pieces(docs, describe, "key long, doc_id long, n_shingles long, node long, posted array<long>, signature binary")


def maybe_alike(first: np.void, rows: np.ndarray) -> np.ndarray:
    """Whether each row's set may be like the first one.

    The share of compared values on which two sets agree estimates their
    likeness; a pair goes on if that is within 4.5 standard deviations of the
    wanted share, and the sizes allow it.  Two listed sets are then counted out.
    """
    share = LEAST_SHARE / 100
    small, large = np.minimum(rows["size"], first["size"]), np.maximum(rows["size"], first["size"])
    cells = np.flatnonzero(first["compared"])
    values = rows["compared"][:, cells]
    used = rows["filled"] + len(cells) - np.count_nonzero(values, axis=1)
    agreed = np.count_nonzero(values == first["compared"][cells], axis=1)
    unseen = np.clip(1 - used * (1 + share) / (small + large), 0, 1)
    least = used * share - 4.5 * np.sqrt(used * share * (1 - share) * unseen) - 1
    alike = (agreed >= least) & (100 * small >= LEAST_SHARE * large)
    listed = np.flatnonzero(alike & (large <= LISTED))
    if len(listed):
        own = first["listed"][: first["size"]]
        others = rows["listed"][listed, : large[listed].max()]
        shared = (own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others).sum(axis=1)
        alike[listed] = 100 * shared >= LEAST_SHARE * (small[listed] + large[listed] - shared)
    return alike


def compare(rows: np.ndarray, every_pair: bool) -> list[np.ndarray]:
    """Pairs of one posting's members that may be alike and are in different components.

    Unless every pair is wanted, each member is paired with the first one like
    it only.  Otherwise, components that two listed sets join count as one from then on.
    """
    found, left = [], rows
    while len(left) > 1:
        first, rest = left[0], left[1:]
        if every_pair:
            others = rest[rest["component"] != first["component"]]
            new = others[maybe_alike(first, others)]
            sure = np.maximum(new["size"], first["size"]) <= LISTED
            joined, place = np.unique(new["component"][sure], return_index=True)
            new = np.concatenate((new[~sure], new[sure][place]))
            rest["component"][np.isin(rest["component"], joined)] = first["component"]
            left = rest
        else:
            alike = maybe_alike(first, rest)
            new = rest[alike & (rest["component"] != first["component"])]
            left = rest[~alike]
        if len(new):
            found.append(np.stack([np.full(len(new), first["node"]), new["node"]], axis=1))
    return found


MEMBER = ("group", "node", "component", "size")
ROW = np.dtype([*((name, np.int64) for name in MEMBER), ("filled", np.int64), ("compared", np.uint8, COMPARED), ("listed", np.uint32, LISTED)])


def candidate_pairs(sets: DataFrame, every_pair: bool, blocks_meet: bool = False, excluded: DataFrame | None = None) -> DataFrame:
    """Pairs of sets that share a posting and may be alike, not yet in one component: a, b.

    ``sets`` has node, component, size, posted and signature.  A posting with very many
    members is dealt out in blocks; with ``blocks_meet``, all members meet nevertheless.
    ``excluded`` (node, posting) are left out.
    """
    postings = sets.select("node", "component", F.explode("posted").alias("posting"))
    if excluded is not None:
        postings = postings.join(excluded, ["node", "posting"], "left_anti")
    parts = postings.groupBy("posting", "component").agg(F.count("*").alias("rows"))
    several = parts.groupBy("posting").agg(F.count("*").alias("components"), F.sum("rows").alias("members"), F.max(F.struct("rows", "component")).alias("main"))
    several = several.where("components > 1").select(
        "posting", "main", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("members") - F.col("main.rows")) / BLOCK).cast("int").alias("chunks")
    )
    dealt = postings.join(several, "posting").withColumns({name: F.pmod(F.xxhash64("node"), F.col(name)).cast("int") for name in ("blocks", "chunks")} | {
        "every_block": F.sequence(F.lit(0), F.col("blocks") - 1), "every_chunk": F.sequence(F.lit(0), F.col("chunks") - 1)
    })
    met = F.array(F.struct(F.col("blocks").alias("block"), F.lit(0).alias("chunk")))
    if blocks_meet:
        # Members of the posting's main component are not compared with each other, so only the others go round.
        met = F.transform("every_chunk", lambda chunk: F.struct(F.col("blocks").alias("block"), chunk.alias("chunk")))
        round_trip = F.transform("every_block", lambda block: F.struct(block.alias("block"), F.col("chunks").alias("chunk")))
        met = F.when(F.col("component") == F.col("main.component"), met).otherwise(F.array_distinct(F.concat(met, round_trip)))
    dealt = dealt.select("node", "posting", F.explode(met).alias("met"))
    group = F.xxhash64("posting", "met").alias("group")
    members = dealt.select("node", group).join(sets.select("node", "component", "size", "signature"), "node")
    ordered = members.select(*MEMBER, "signature").repartition("group").sortWithinPartitions("group", "node")

    def run(batches):
        left = np.zeros(0, ROW)
        for batch in pieces(batches, 2_000):
            rows = np.zeros(batch.num_rows, ROW)
            for name in MEMBER:
                rows[name] = batch.column(name).to_numpy()
            read_signatures(rows, batch.column("signature").to_pylist())
            rows = np.concatenate((left, rows))
            ends = np.flatnonzero(np.diff(rows["group"])) + 1
            yield from pairs(np.split(rows[: ends[-1]], ends[:-1]) if len(ends) else [])
            left = rows[ends[-1] :] if len(ends) else rows
        yield from pairs([left])

    def pairs(groups):
        found = [p for g in groups for p in compare(g, every_pair)]
        if found:
            both = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_pydict({"a": both[:, 0].copy(), "b": both[:, 1].copy()})

    return ordered.mapInArrow(run, "a long, b long").distinct()


def full_sets(nodes: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """The shingles of the given sets: node, shingles; ``holders`` has the key of one document of each set."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        named = pa.array([len(s) > 0 and set_name(s) == n for s, n in zip(sets, batch.column("node").to_pylist())], pa.bool_())
        columns = [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["node", "shingles"]).filter(named)

    texts = docs.join(nodes.distinct().join(holders, "node"), "key").select("node", "text")
    return map_pieces(texts, read, "node long, shingles binary")


def confirmed(pairs: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """The pairs that are alike on their full sets."""
    sets = full_sets(pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")), docs, holders)
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = []
        for one, other in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            alike.append(100 * shared >= LEAST_SHARE * (len(one) + len(other) - shared))
        return batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return map_pieces(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right"), check, "a long, b long")


def open_postings(sets: DataFrame) -> DataFrame:
    """All postings (node, component, size, posting) whose members are in different components, with their number."""
    postings = sets.select("node", "component", "size", F.explode("posted").alias("posting"))
    several = postings.groupBy("posting").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    return postings.join(several.where("low < high").select("posting", "members"), "posting")


def paired_postings(sets: DataFrame) -> DataFrame:
    """Sets of very large postings, posted there under each pair of that value and another one of theirs: node, crowded, paired.

    One common phrase puts sets in one posting, but in few of its pairs.  Sets that
    are alike share a second value but for a chance of 0.25 ** 11.
    """
    crowded = open_postings(sets).where(F.col("members") > BLOCK).groupBy("node").agg(F.collect_set("posting").alias("crowded"))

    def pairs(value):
        others = F.array_remove("posted", value)
        return F.transform(others, lambda other: F.xxhash64(F.least(value, other), F.greatest(value, other)))

    paired = F.array_distinct(F.flatten(F.transform("crowded", pairs)))
    return sets.select("node", "posted").join(crowded, "node").select("node", "crowded", paired.alias("paired"))


def own_shingles(sets: DataFrame, parts: int) -> DataFrame:
    """How many shingles of each set (node, shingles) no other one has, if any: node, own.

    Shingles travel packed by parts of their range.  Two of a kind show that it is
    shared, so no more of it leave a batch.
    """

    def deal(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
        shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(shingles, kind="stable")
        shingles, nodes = shingles[order], np.repeat(batch.column("node").to_numpy(), [len(s) for s in sets])[order]
        kept = np.concatenate((np.ones(min(2, len(shingles)), bool), shingles[2:] != shingles[:-2]))
        shingles, nodes = shingles[kept], nodes[kept]
        part = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        found, starts = np.unique(part[order], return_index=True)
        packed = [[p.tobytes() for p in np.split(values[order], starts[1:])][: len(found)] for values in (nodes, shingles)]
        return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(p, pa.binary()) for p in packed)], ["part", "nodes", "shingles"])

    def count(part: pa.Table) -> pa.Table:
        nodes, shingles = (np.frombuffer(b"".join(part.column(name).to_pylist()), np.int64) for name in ("nodes", "shingles"))
        _, first, times = np.unique(shingles, return_index=True, return_counts=True)
        node, own = np.unique(nodes[first[times == 1]], return_counts=True)
        return pa.table({"node": node, "own": own})

    dealt = map_pieces(sets, deal, "part long, nodes binary, shingles binary", rows=2_000)
    return dealt.groupBy("part").applyInArrow(count, "node long, own long").groupBy("node").agg(F.sum("own").alias("own"))


def without_partners(sets: DataFrame, docs: DataFrame, holders: DataFrame) -> DataFrame:
    """Members of very large postings that are like no other member: node, posting.

    Sets that share little more than one common passage would all be compared
    with each other.  A set's shingles that no other such set has can't be
    shared, so the rest bounds the size of a set it may be like.  Of two sets
    that are alike, the smaller one's bound reaches its own size at least; a set
    whose bound does not, and lies below all those smaller ones, has no partner.
    """
    crowded = open_postings(sets).where(F.col("members") > BLOCK)

    shingles = crowded.select("node", "size").distinct().agg(F.sum("size")).first()[0] or 0
    own = own_shingles(full_sets(crowded.select("node"), docs, holders), 1 + shingles // PART)
    # Alike sets share 75 of every 175 shingles that both have together, at least.
    bound = (F.col("size") - F.coalesce("own", F.lit(0))) * (100 + LEAST_SHARE) / LEAST_SHARE - F.col("size")
    bounded = crowded.join(own, "node", "left").withColumn("bound", bound)
    least = bounded.where("bound >= size").groupBy("posting").agg(F.min("size").alias("least"))
    return bounded.join(least, "posting", "left").where("bound < size and (least is null or least > bound)").select("node", "posting")


SIGNATURE = {"n_shingles": "size", "posted": "posted", "signature": "signature"}


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 * shared shingles >= 75 * all their
    shingles; component_id is the smallest doc_id a document reaches by links,
    and kept says whether it is the document's own.  Words are runs without
    ASCII whitespace, with A to Z in lower case.  Documents without words are
    linked with nothing and kept.  There is one row per row of ``docs``; rows
    that share a doc_id are all kept or all dropped with it.  Each row without
    a doc_id is a document of its own that comes after those with one; of a
    component without ids, whose component_id is null, one row is kept.
    """
    return grouped(keyed(docs)).drop("key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns."""
    rows = keyed(docs)
    dropped = grouped(rows).where("not kept").select("key").distinct()
    return rows.join(dropped, "key", "left_anti").select("row.*")


def grouped(rows: DataFrame) -> DataFrame:
    """The groups of keyed documents, as ``near_duplicates`` describes them, with the key of every row."""
    spark = rows.sparkSession
    docs = rows.select("key", F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").cast("string").alias("text"))
    described = stored(spark, describe_sets(docs), "sets")
    classes = described.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.min("doc_id").alias("doc_id"), *[F.first(c).alias(n) for c, n in SIGNATURE.items()]
    )
    classes = stored(spark, classes, "classes")
    holders = classes.select("node", "key")

    def links(groups, **how):
        sets = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if how.get("blocks_meet"):
            paired = stored(spark, paired_postings(sets), "paired")
            split = sets.drop("posted").join(paired.select("node", F.col("paired").alias("posted")), "node")
            how["excluded"] = stored(spark, without_partners(split, docs, holders), "excluded")
            posted = F.when(F.col("paired").isNull(), F.col("posted")).otherwise(F.concat(F.array_except("posted", "crowded"), "paired"))
            sets = sets.join(paired, "node", "left").withColumn("posted", posted).drop("crowded", "paired")
        return stored(spark, confirmed(stored(spark, candidate_pairs(sets, **how), "pairs"), docs, holders), "links")

    found = links(spark.createDataFrame([], "node long, component long"), every_pair=False)
    found = found.unionAll(links(components(found), every_pair=True))
    found = found.unionAll(links(components(found), every_pair=True, blocks_meet=True))
    groups = components(found)
    members = classes.join(groups, "node", "left").select("node", "key", "doc_id", F.coalesce("component", "node").alias("component"))
    least = members.groupBy("component").agg(F.min("key").alias("first"), F.min("doc_id").alias("component_id"))
    labels = members.join(least, "component").select("node", "first", "component_id")
    alone = F.col("first").isNull()
    return described.join(labels, "node", "left").select(
        "key",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("key") == F.col("first"))).alias("kept"),
    )
