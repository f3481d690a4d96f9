"""The join against all pairs, on texts that build crowds, shared passages and borderline pairs."""

import random
import re

import pytest

from wahlstrom.llm import jaccard_join
from wahlstrom.llm.components import connected_components
from wahlstrom.llm.jaccard_join import keep_one_of_similar, similar_groups

SCHEMA = "doc_id long, text string, n_shingles string, id string"


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def _brute(rows):
    sets = [_shingles(text) for _, text, *_ in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, row in enumerate(rows):
        least[find(i)] = min(least.get(find(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), least[find(i)]) for i, row in enumerate(rows))


def _rows():
    source = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    passage = source.choices(words, k=60)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "É a b c d e", "é a b c d e"]
    for size, edits in ((40, 1), (40, 4), (120, 6), (30, 2)):  # families of near copies
        first = source.choices(words, k=size)
        for _ in range(45):
            copy = list(first)
            for _ in range(source.randint(0, edits)):
                copy[source.randrange(size)] = source.choice(words)
            texts.append(" ".join(copy))
    for _ in range(60):  # unrelated texts around a shared passage, some of them short
        own = source.choices(words, k=source.choice([3, 15, 25, 200]))
        texts.append(" ".join(own[:3] + passage + own[3:]))
    texts += [" ".join(source.choices(words, k=50)) for _ in range(40)] + [texts[20]] * 5
    source.shuffle(texts)
    return [(i * 3 + 1, text, "x", "y") for i, text in enumerate(texts)]


@pytest.mark.parametrize(("paired", "region"), [(16, 4096), (3, 4096), (3, 12)])
def test_components_match_all_pairs(spark, monkeypatch, paired, region):
    monkeypatch.setattr(jaccard_join, "PAIRED", paired)
    rows = _rows()
    found = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), largest_region=region).collect()
    assert sorted(tuple(r) for r in found) == _brute(rows)


def test_local_regions_find_every_connection():
    import numpy as np

    source = np.random.default_rng(1)
    for _ in range(60):
        base = [np.unique(source.integers(0, 10**6, 60).astype(np.uint64)) for _ in range(3)]
        sets = [np.unique(np.concatenate([source.choice(base[source.integers(3)], 45, replace=False), source.integers(0, 10**6, source.integers(0, 12)).astype(np.uint64)])) for _ in range(40)]

        def groups(links):
            label = list(range(40))
            for a, b in links:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
            return {frozenset(i for i in range(40) if label[i] == x) for x in label}

        every = [(i, j) for i in range(40) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))]
        assert groups(jaccard_join.region_links(np.arange(40), sets, np.ones(40, bool))) == groups(every)


def test_each_member_of_a_region_is_counted_once(monkeypatch):
    import numpy as np

    source = np.random.default_rng(2)
    # Each member is linked with one other. The rest lie around twice the link distance, where parts of the region overlap.
    pairs = [np.sort(source.choice(400, 265, replace=False)).astype(np.uint64) for _ in range(150)]
    sets = [shingles[skipped:] for skipped in (0, 5) for shingles in pairs]
    prepare, counted = jaccard_join._common_counts, []

    def recorded(sets):
        count = prepare(sets)
        return lambda members: counted.append(members.tolist()) or count(members)

    monkeypatch.setattr(jaccard_join, "_common_counts", recorded)
    jaccard_join.region_links(np.arange(300), sets, np.ones(300, bool))
    assert len(counted) <= 8
    assert len(sum(counted, [])) == len(set(sum(counted, [])))


def test_odd_rows(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "", ""), (5, text, "", ""), (None, text, "", ""), (7, "z " * 200_000, "", ""), (8, None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(similar_groups(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in found] == [(5, 5), (5, 5), (7, 7), (8, 8), (None, 5)]
    assert similar_groups(docs.limit(0)).count() == 0
    kept = keep_one_of_similar(spark.createDataFrame([(1, text, "", ""), (2, text + " i", "", ""), (3, "other", "", "")], SCHEMA))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 150)] + [(300, 300), (None, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(61), 0) | dict.fromkeys([*range(100, 150), 200], 100)


def test_pages_of_one_template_take_no_more_rounds_as_they_grow_in_number(spark, monkeypatch):
    source = random.Random(3)
    words = [f"w{i}" for i in range(100_000)]
    template = source.choices(words, k=84)
    finish, rounds = jaccard_join._regions_finished, []

    def counted(*args):
        found = finish(*args)
        rounds.append(len(found))
        return found

    monkeypatch.setattr(jaccard_join, "_regions_finished", counted)
    for pages in (40, 80):
        # The template makes up about four fifths of a page, or nearly all of it.
        rows = [(i, " ".join(template + source.choices(words, k=20 if i % 4 else 2)), "", "") for i in range(pages)]
        rows += [(1000 + i, " ".join(template[:60] + source.choices(words, k=21)), "", "") for i in range(pages)]
        assert sorted(map(tuple, similar_groups(spark.createDataFrame(rows, SCHEMA), largest_region=20).collect())) == _brute(rows)
    assert rounds[1] <= rounds[0] + 1


def test_a_large_crowd_of_near_copies_takes_a_fixed_number_of_steps(spark, monkeypatch):
    source = random.Random(5)
    words = [f"w{i}" for i in range(100_000)]
    first = source.choices(words, k=150)
    rows = []
    for i in range(120):  # some copies are linked with the first text, some with each other, some with none
        copy = list(first)
        for place in source.sample(range(150), source.randint(1, 9)):
            copy[place] = source.choice(words)
        rows.append((i, " ".join(copy), "", ""))
    finish, steps = jaccard_join._regions_finished, []

    def counted(*args):
        found = finish(*args)
        steps.append(len(found))
        return found

    monkeypatch.setattr(jaccard_join, "_regions_finished", counted)
    assert sorted(map(tuple, similar_groups(spark.createDataFrame(rows, SCHEMA), largest_region=16).collect())) == _brute(rows)
    assert steps[0] <= 3
