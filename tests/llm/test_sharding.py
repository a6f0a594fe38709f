"""Shards: equal lengths, the same mixture in each, and the same result however rows are stored."""

from collections import Counter

from librovan.llm import sharding
from librovan.llm.sharding import deal_into_shards

SCHEMA = "doc_id long, source string, shard int, slot long, row string"


def rows_of_sources(sizes):
    named = [s for s, n in sizes.items() for _ in range(n)]
    return [(i, s, 5, None, "x") for i, s in enumerate(named)]


def dealt(frame, shards, **options):
    return {(r.row.doc_id, r.row.source, r.shard, r.slot) for r in deal_into_shards(frame, shards, **options).collect()}


def check(result, shards):
    places = Counter(shard for _, _, shard, _ in result)
    lengths = [places[s] for s in range(shards)]
    assert max(lengths) - min(lengths) <= 1
    for shard in places:
        assert sorted(slot for _, _, s, slot in result if s == shard) == list(range(places[shard]))


def test_every_shard_has_the_mixture(spark, monkeypatch):
    sizes = {"hot": 700, "mid": 300, "small": 50, None: 40, **{f"single {i}": 1 for i in range(110)}}
    frame = spark.createDataFrame(rows_of_sources(sizes), SCHEMA)
    result = dealt(frame, 7)
    assert len(result) == sum(sizes.values())
    check(result, 7)
    held = Counter((source, shard) for _, source, shard, _ in result)
    total = sum(sizes.values())
    assert all(abs(held[source, shard] - n / 7) <= 2 + 2 * len(sizes) * n / total for source, n in sizes.items() for shard in range(7))
    assert all(abs(held["hot", shard] - 100) <= 10 for shard in range(7))
    singles = Counter(shard for _, source, shard, _ in result if str(source).startswith("single"))
    assert max(singles.values()) < 40  # many small sources do not end up together
    monkeypatch.setattr(sharding, "SLICE_ROWS", 40)
    assert dealt(frame.repartition(5), 7) == result  # slices and storage have no influence
    assert dealt(frame, 7, seed=1) != result


def test_few_sources(spark):
    sizes = {"a": 1000, "b": 100, "c": 33}
    held = Counter((source, shard) for _, source, shard, _ in dealt(spark.createDataFrame(rows_of_sources(sizes), SCHEMA), 10))
    assert all(abs(held[source, shard] - n / 10) <= 4 for source, n in sizes.items() for shard in range(10))


def test_odd_rows(spark):
    equal = spark.createDataFrame([(None, None, None, None, None)] * 9 + [(1, "a", 1, 1, "b")] * 3, SCHEMA)
    rows = deal_into_shards(equal, 5).select("shard", "slot").collect()
    assert Counter(r.shard for r in rows) == {0: 3, 1: 2, 2: 3, 3: 2, 4: 2} and len(set(rows)) == 12
    few = spark.createDataFrame(rows_of_sources({"a": 2}), SCHEMA)
    check(dealt(few, 5), 5)
    assert deal_into_shards(few.where("false"), 5).count() == 0
