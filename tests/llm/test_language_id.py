"""Held-out accuracy, switches inside texts and odd rows. The languages are made up for the test."""

import random

import pytest

from wahlstrom.llm.language_id import UNKNOWN, fit_language_tagger, identify_languages, keep_identified

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ver", "keit"], "cc": ["eau", "oi", "é", "tion"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def _text(lang, words, source):
    return " ".join("".join(source.choices(SYLLABLES[lang], k=source.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    source = random.Random(2)
    rows = [(i, _text(lang := "abc"[i % 3] * 2, source.randint(5, 80), source), lang, "own") for i in range(240)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tagger(docs):
    return fit_language_tagger(docs.where("doc_id % 5 != 0"), docs_per_language=50)


def test_held_out_texts(docs, tagger):
    found = identify_languages(docs.where("doc_id % 5 = 0"), tagger).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 < r.score <= 1 for r in found)


def test_switch_inside_a_text(spark, tagger):
    source = random.Random(3)
    text = _text("aa", 70, source) + " " + _text("bb", 40, source)
    row = identify_languages(spark.createDataFrame([(text,)], "text string"), tagger).first()
    assert row.lang_pred == "aa"
    assert sum(s.n_words for s in row.spans) == 110
    assert sum(s.n_words for s in row.spans if s.lang == "bb" and s.first_word >= 65) >= 35


def test_odd_rows(spark, docs, tagger):
    rows = [(1, None, None, "own"), (2, "", "aa", "own"), (3, "12 | 3", "aa", "own"), (4, "kato miru " * 30_000, None, "own"), (4, "kato miru " * 30_000, None, "own")]
    odd = spark.createDataFrame(rows, SCHEMA)
    assert [r.lang_pred for r in identify_languages(odd, tagger).orderBy("doc_id").collect()] == [UNKNOWN] * 3 + ["aa"] * 2
    kept = keep_identified(docs.union(odd))
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} == {"own"}
    assert kept.where("doc_id < 3 AND (text IS NULL OR text = '')").isEmpty()
    assert identify_languages(odd.limit(0), tagger).count() == 0


def test_without_labels_every_text_is_unknown(docs):
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 0)).replace("", None, "lang")
    found = identify_languages(docs, fit_language_tagger(unlabelled))
    assert {r.lang_pred for r in found.select("lang_pred").distinct().collect()} == {UNKNOWN}
