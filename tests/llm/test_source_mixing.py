"""Targets, rates and copies of the source mix."""

import re

import pytest

from wahlstrom.llm.source_mixing import mix_sources, repeat_by_mix

SCHEMA = "doc_id long, text string, source string, size string, target string"


def _rows():
    rows = [(i, "word " * (i % 40 + 1), "abcd"[i % 7 % 4], "s", "t") for i in range(700)]
    return [*rows, (700, None, "a", "s", "t"), (701, " \n", "b", "s", "t"), (702, "w " * 9000, None, "s", "t"), (1, "word " * 2, "b", "s", "t"), (703, "", "empty source", "s", "t")]


def _targets(sizes):
    """Share by weight, cut at three times the size, share the excess, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    found, left, open_ = {}, float(sum(sizes.values())), set(names)
    while True:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 3 * sizes[s]}
        if not above:
            return found | {s: left * weight[s] / total for s in open_}
        found |= {s: 3.0 * sizes[s] for s in above}
        left -= sum(3 * sizes[s] for s in above)
        open_ -= above


def test_mix_meets_targets(spark):
    rows = _rows()
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = _targets(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for row in mixed:
        assert row.size == "s" and 0 <= row.mix.copies <= 3
        assert row.mix.source_size == sizes[row.source]
        assert row.mix.target == pytest.approx(targets[row.source])
        taken[row.source] += row.mix.size * row.mix.copies
    for source, words in taken.items():
        longest = 9000 if source is None else 2
        assert abs(words - targets[source]) <= longest
    again = {(r.doc_id, r.text, r.mix.copies) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.doc_id, r.text, r.mix.copies) for r in mixed}


def test_rows_repeat_as_often_as_taken(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    repeated = repeat_by_mix(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r.mix.copies for r in mix_sources(docs).collect())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
