"""Measures against plain Python, and verdicts on hosts."""

import random
import re

from wahlstrom.llm.host_quality import judge_hosts, measure_texts

SCHEMA = "doc_id long, text string, source string, host string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_python(spark):
    source = random.Random(1)
    texts = [None, "", "\n \n", "a\na\n a\nb\x0b|", "é# 日$ 😀", "one two " * 40_000, "a b c d e f g h", "a b c d e f g h a b c d e f g h"]
    texts += [" ".join(source.choices("abc", k=source.randint(5, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "s", "h", "k") for i, t in enumerate(texts)], SCHEMA)
    for row in measure_texts(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words)
        assert found == _measures(texts[row.doc_id]), texts[row.doc_id]


def test_bad_hosts_go_and_small_hosts_are_shrunk(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good, f"host{i % 6}", "h", "k") for i in range(120)]
    rows += [(200 + i, "junk" if i < 95 else good, "bad", "h", "k") for i in range(100)]
    rows += [(400, "junk", "small", "h", "k"), (401, good, "small", "h", "k"), (402, good, None, "h", "k"), (402, good, None, "h", "k")]
    judged = judge_hosts(spark.createDataFrame(rows, SCHEMA))
    kept = sorted(r.doc_id for r in judged.where("kept").collect())
    assert kept == [*range(120), 401, 402, 402]
    assert judged.count() == len(rows)
    assert {r.host for r in judged.collect()} == {"h"}


def test_hosts_clearly_above_the_others_go(spark):
    good = " ".join(f"word{i}" for i in range(40))
    # Two of ten large hosts fail 40 % instead of 10 %; single pages, failed or not, decide nothing about theirs.
    rows = [(1000 * h + i, "junk" if i % 10 < (4 if h < 2 else 1) else good, f"host{h}", "h", "k") for h in range(10) for i in range(100)]
    rows += [(20_000 + i, "junk" if i % 10 == 0 else good, f"single{i}", "h", "k") for i in range(30)]
    kept = {r.source for r in judge_hosts(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {f"host{h}" for h in range(2, 10)} | {f"single{i}" for i in range(30) if i % 10}


def test_hosts_that_differ_by_chance_stay(spark):
    source = random.Random(3)
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "junk" if source.random() < 0.13 else good, f"host{i % 40}", "h", "k") for i in range(4000)]
    judged = judge_hosts(spark.createDataFrame(rows, SCHEMA))
    assert judged.where("kept = base_failed").count() == 0


def test_symbols_and_duplicate_lines_count_for_the_document(spark):
    good = " ".join(f"word{i}" for i in range(40))
    texts = [good, good + " " + "#" * 200, "\n".join([good, *["x"] * 5])]
    judged = judge_hosts(spark.createDataFrame([(i, t, None, "h", "k") for i, t in enumerate(texts)], SCHEMA))
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged.collect()} == {0: (False, True), 1: (False, False), 2: (False, False)}


def test_empty_table(spark):
    assert judge_hosts(spark.createDataFrame([], SCHEMA)).count() == 0
