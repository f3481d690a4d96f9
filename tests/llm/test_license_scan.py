"""License phrases against a plain search, and notices with their key phrases."""

import re
from random import Random

from wahlstrom.llm.license_scan import PHRASES, Template, find_licenses, license_report

SCHEMA = "doc_id long, text string, licenses int, word string"
TEXTS = [
    None,
    "",
    "Released under the MIT License.",
    "mit license MIT-License, licensed; the Apache\nLicense, Version 2.0",
    "GNU GNU General Public License, version 3. CC BY-NC 4.0",
    "gnu general public licence",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "Permission is hereby granted to nobody",
    "é mit license cc by",
    "mit " * 60_000 + "license",
]


def test_phrases_match_plain_search(spark):
    rows = [(i, text, 1, "w") for i, text in enumerate([*TEXTS, TEXTS[2]])]
    found = {r.doc_id: r for r in license_report(find_licenses(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, t.label) for t in PHRASES for i in range(len(words)) if words[i : i + len(t.words)] == t.words]
        row, starts = found[doc_id], [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1
    assert found[3].labels == "apache,apache-2.0,mit"
    assert found[4].labels == "cc-by,cc-by-nc,gpl,gpl-3.0"
    assert (found[6].base_labels, found[6].labels, found[7].labels) == ("", "mit", "")


def test_words_outside_the_key_phrases_count_for_the_score_alone(spark):
    texts = ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0", "Creative Commons Attribution 4.0", "Mozilla Public License v 1.1"]
    for others in ([], ["mozilla public license 2 0"] * 9):
        rows = [(i, text, 1, "w") for i, text in enumerate([*texts, *others])]
        found = {r.doc_id: r for r in license_report(find_licenses(spark.createDataFrame(rows, SCHEMA))).collect()}
        assert [found[i].labels for i in range(4)] == ["mpl-2.0", "mpl-2.0", "cc-by", ""]
        assert [round(found[i].score, 3) for i in range(4)] == [0.833, 1.0, 0.5, 0.0]


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_hundreds_of_templates_match_plain_search(spark):
    random = Random(3)
    alphabet = ["the", "license", "of", "é", "2", "0", *[f"w{i}" for i in range(12)]]
    notices = tuple({Template(f"n{i}", " ".join(random.choices(alphabet, k=random.randint(1, 5)))) for i in range(300)})
    texts = [" ".join(random.choices(alphabet, k=random.randint(0, 80))) for _ in range(60)]
    rows = [(i, text, 1, "w") for i, text in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, SCHEMA), PHRASES, notices).collect()
    for row in found:
        words = texts[row.doc_id].split()
        expected = sorted((t.label, i) for t in PHRASES + notices for i in range(len(words)) if words[i : i + len(t.words)] == t.words)
        assert sorted((place.label, place.first_word) for place in row.licenses) == expected
        assert all(place.score == 1 for place in row.licenses)


def test_index_is_a_constant_of_the_plan(spark):
    found = find_licenses(spark.range(3).selectExpr("id", "concat('mit license ', id) AS text"))
    assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
