"""Slots are shared evenly, lookups are stable and little moves when shards change."""

from collections import Counter

import pytest

from wahlstrom.llm.shard_table import fill_slots, place_rows

SHARDS = [f"s{i}" for i in range(7)]


def test_every_shard_has_its_share():
    assert set(Counter(fill_slots(SHARDS, 1009)).values()) == {144, 145}
    names = [SHARDS[i] for i in fill_slots(SHARDS, 1009)]
    turned = SHARDS[::-1]
    assert names == [turned[i] for i in fill_slots(turned, 1009)]


def test_removing_a_shard_moves_little_else():
    before = [SHARDS[i] for i in fill_slots(SHARDS, 10_007)]
    after = [SHARDS[i] for i in fill_slots(SHARDS[:-1], 10_007)]
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != SHARDS[-1])
    assert moved < 0.15 * 10_007


@pytest.mark.parametrize(("shards", "slots"), [([], 7), (["a", "a"], 7), (["a"], 9), (["a", "b", "c"], 2)])
def test_impossible_tables(shards, slots):
    with pytest.raises(ValueError, match="shards|prime"):
        fill_slots(shards, slots)


def test_rows(spark):
    rows = [(i, "x", 1) for i in range(2000)] + [(5, "y", 2), (None, None, 3)]
    placed = place_rows(spark.createDataFrame(rows, "doc_id long, slot string, __n int"), ["doc_id"], SHARDS, 1009)
    found = placed.collect()
    assert len(found) == len(rows)
    owner = fill_slots(SHARDS, 1009)
    assert all(SHARDS[owner[r.slot]] == r.shard for r in found)
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    assert min(Counter(r.shard for r in found).values()) > 200
    assert place_rows(spark.createDataFrame([], "doc_id long"), ["doc_id"]).count() == 0
