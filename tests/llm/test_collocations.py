"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from wahlstrom.llm.collocations import collocations


def expected(docs: list[tuple], least: int, most: int) -> list[tuple]:
    counts: Counter = Counter()
    totals: Counter = Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[at : at + size])] += 1
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        around = [
            n for (other, longer), n in counts.items()
            if other == lang and len(longer) > len(phrase) and n >= least
            and any(longer[i : i + len(phrase)] == phrase for i in range(len(longer)))
        ]
        if any(100 * n >= 80 * a for n in around):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((lang, score, a, " ".join(phrase), left, right))
    found.sort(key=lambda x: (x[0], -x[1], -x[2], x[3].encode()))
    rows, ranks = [], Counter()
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase, a, left, right, totals[lang], score))
    return rows


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(7)
    fixed = ["New York City", "guten  Morgen", "in\tthe end", "a b c", "\x1cx y", "der der der der", "Ää öÖ"]
    docs = []
    for _ in range(400):
        words = [rng.choice([*fixed, *"abcdefgh", "the", "of"]) for _ in range(rng.randrange(12))]
        docs.append((rng.choice(["de", "en", None]), rng.choice([" ", "  "]).join(words) + rng.choice([".", "\n", "!a b", "", "\x0bq r"])))
    docs += [("en", None), ("en", ""), (None, " \t\n"), ("fr", "a b " * 20_000), ("fr", "...,\r\n")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, a int").repartition(3)
    for least, most in ((5, 40), (30, 5)):
        found = collocations(table, least, most)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == sorted(expected(docs, least, most))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
