"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wahlstrom.llm.spelling import long_words, near_in_range, spelling_variants


def one_edit(one: str, other: str) -> bool:
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    same = 0
    while same < min(len(one), len(other)) and one[same] == other[same]:
        same += 1
    return one[same + (len(one) >= len(other)) :] == other[same + (len(other) >= len(one)) :]


def expected(occurrences: list[str], min_chars: int, min_count: int) -> dict[str, tuple]:
    counts = {word: n for word, n in Counter(occurrences).items() if n >= min_count and len(word) >= min_chars}
    near = {word: [x for x in counts if one_edit(word, x)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best is not None and counts[best] >= 10 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root] is not None:
            root = forms[root]
        form = forms[word]
        found[word] = (form, root, counts[word], len(near[word]), None if form is None else counts[form])
    return found


@given(st.sets(st.text("abö", max_size=6), max_size=40))
def test_scan_of_a_sorted_list_finds_all_pairs(words):
    ordered = sorted(words)
    pairs = [(ordered[a], ordered[b]) for a, b in near_in_range(ordered, 0)]
    assert sorted(pairs) == sorted((a, b) for a in ordered for b in ordered if a < b and one_edit(a, b))


def test_variants_equal_those_of_all_pairs(spark):
    # Made up for the test: misspelt words, some of them several edits from the common one.
    rng = random.Random(5)
    occurrences: list[str] = []
    for word in ("gemeinde", "gemeinden", "straßenbahn", "wahlkreis", "aaaaaaaa", "aaaaaaaaa", "élection", "kurz"):
        occurrences += [word] * rng.choice([3, 40, 500])
        for _ in range(30):
            letters = list(word)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(letters))
                letters[at : at + rng.choice([0, 1])] = rng.choice(["", "a", "e", "ß"])
            occurrences += ["".join(letters)] * rng.choice([1, 2, 4])
    occurrences += ["abstimmung"] * 500 + ["abstimung"] * 40 + ["abstmung"] * 3
    words = spark.createDataFrame([(x, i) for i, x in enumerate([*occurrences, None])], "word string, n long")
    found = {row["word"]: tuple(row)[1:] for row in spelling_variants(words, 7, 2).collect()}
    assert found == expected(occurrences, 7, 2)
    assert any(form and root != form for form, root, *_ in found.values())


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ÜBER Straße x"), (2, None), (3, ""), (None, "a1straße"), (5, "ab" * 50_000)], "doc_id long, text string")
    words = [tuple(row) for row in long_words(docs, 6).collect()]
    assert sorted(words, key=str) == sorted([(1, "straße"), (None, "straße"), (5, "ab" * 50_000)], key=str)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), times_as_common=1)
