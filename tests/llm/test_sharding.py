"""Shard placement: fair shares, few moves when a shard leaves, one shard for each key."""

from collections import Counter

import pytest

from verdant.llm.sharding import assign_shards, fill_slots


def test_shards_own_equal_shares_and_few_slots_move():
    shards = tuple(f"s{i}" for i in range(50))
    before = fill_slots(shards, 10007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 50
    after = fill_slots(shards[:-1], 10007)
    kept = [(a, b) for a, b in zip(before, after) if a != 49]
    assert sum(a != b for a, b in kept) / len(kept) < 0.1


def test_turns_worked_out_by_hand():
    assert fill_slots(("only",), 5) == [0] * 5
    assert sorted(fill_slots(("a", "b"), 2)) == [0, 1]
    for bad in ((), ("a", "a"), tuple("abcdef")):
        with pytest.raises(ValueError):
            fill_slots(bad, 5)
    with pytest.raises(ValueError):
        fill_slots(("a",), 9)


def test_rows_are_placed_by_key(spark):
    shards = tuple("abcdefgh")
    rows = [(i % 500, str(i), 7) for i in range(2000)] + [(None, str(i), 7) for i in range(800)] + [(None, None, 7)]
    df = spark.createDataFrame(rows, "id long, text string, slot int")
    got = assign_shards(df, shards, "id", spread="text", size=1009)
    assert got.columns == ["id", "text", "slot", "shard"]
    placed = got.collect()
    assert Counter((r.id, r.text) for r in placed) == Counter((i, t) for i, t, _ in rows)
    table = fill_slots(shards, 1009)
    assert all(shards[table[r.slot]] == r.shard for r in placed)
    by_key = {}
    for r in placed:
        if r.id is not None:
            by_key.setdefault(r.id, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_key.values())
    assert len({r.shard for r in placed if r.id is None}) == 8
    assert assign_shards(df.limit(0), shards, "id", size=1009).count() == 0
