"""Groups of equal texts against a plain grouping, with odd rows."""

import hashlib
from collections import defaultdict

import pytest

from wahlstrom.llm import exact_dedup
from wahlstrom.llm.exact_dedup import drop_exact_copies, exact_groups

SCHEMA = "doc_id long, text string, keep_id string, slot int"
ROWS = [
    (1, "same", "a", 1),
    (2, "same", "b", 2),
    (3, "Same", "c", 3),
    (4, "", "d", 4),
    (5, None, "e", 5),
    (6, "x" * 300_000, "f", 6),
    (7, "x" * 300_000, "g", 7),
    (8, "x" * 299_999 + "y", "h", 8),
    (9, "twice", "i", 9),
    (9, "twice", "i", 9),
    (None, "no id", "j", 10),
    (10, "no id", "k", 11),
]


@pytest.mark.parametrize("largest", [1, 1000])
def test_groups_match_plain_grouping(spark, monkeypatch, largest):
    monkeypatch.setattr(exact_dedup, "LARGEST_GROUPS", largest)
    ids = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids[text or ""].append(doc_id)
    expected = sorted(
        (str(doc_id), str(keep := max(x for x in ids[text or ""] if x is not None)), len(ids[text or ""]), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *_ in ROWS
    )
    found = exact_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in found) == expected


def test_one_row_of_each_text_stays(spark):
    kept = drop_exact_copies(spark.createDataFrame(ROWS, SCHEMA))
    assert kept.columns == ["doc_id", "text", "keep_id", "slot"]
    assert sorted((r.doc_id, r.keep_id) for r in kept.collect()) == [(2, "b"), (3, "c"), (5, "e"), (7, "g"), (8, "h"), (9, "i"), (10, "k")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == 0
    assert drop_exact_copies(empty).count() == 0


def test_whole_rows_are_not_gathered_by_text(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, f"text {i % 3}", "x") for i in range(9)], "doc_id long, text string, sha256 string")
        kept = drop_exact_copies(docs)
        plan = spark._jvm.PythonSQLUtils.explainString(kept._jdf.queryExecution(), "formatted")
        parts = [part for part in plan.split("\n\n") if "Exchange" in part and "row#" in part.split("Arguments")[0]]
        assert parts and all("id#" in part.split("Arguments")[1] for part in parts)
        assert sorted(map(tuple, kept.collect())) == [(6, "text 0", "x"), (7, "text 1", "x"), (8, "text 2", "x")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
