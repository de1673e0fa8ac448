from collections import Counter, defaultdict

from pyspark.sql import functions as F

from jobmarket.llm import sharding


def test_a_new_shard_only_takes_records_in(spark):
    keys = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), [1.0] * 9).alias("old"),
                                      sharding.shard_of(F.col("id"), [1.0] * 10).alias("new")).collect()
    moved = [r for r in keys if r.old != r.new]
    assert {r.new for r in moved} == {9}
    assert 0.08 < len(moved) / len(keys) < 0.12
    assert max(Counter(r.old for r in keys).values()) < 1.15 * len(keys) / 9


def test_shares_follow_the_weights(spark):
    found = Counter(r.shard for r in spark.range(20_000).select(sharding.shard_of(F.col("id"), [1.0, 0.0, 3.0]).alias("shard")).collect())
    assert set(found) == {0, 2} and 2.8 < found[2] / found[0] < 3.2


def test_places_are_gapless(clashing, rows, nothing, monkeypatch):
    monkeypatch.setattr(sharding.running_total, "__defaults__", (10,))
    found = sharding.assign_shards(clashing, "doc_id", [1.0] * 4, ["text"])
    assert sorted(found.columns) == sorted({*clashing.columns, "shard", "slot"})
    places = defaultdict(list)
    for row in found.collect():
        places[row.shard].append(row.slot)
    assert sum(map(len, places.values())) == len(rows)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert sharding.assign_shards(nothing, "doc_id", [1.0]).count() == 0
