"""Silver profiles against counts made in plain Python from the same datasets."""

from __future__ import annotations

from collections import Counter

from wahlstrom.plans import federal, profiles
from wahlstrom.sources.files import read_table


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_hashable(x) for x in v)
    return v


def test_profiles_match_python_counts(spark, sf001):
    datasets = profiles.silver_datasets(spark, sf001)
    datasets["federal_results"] = federal.federal_results(read_table(spark, sf001, "federal_returns"))
    collected = {name: df.collect() for name, df in datasets.items()}
    nulls = {(r["dataset"], r["column_name"]): (r["null_count"], r["row_count"]) for r in profiles.silver_null_profile(
        {k: v for k, v in datasets.items() if k != "federal_results"}).collect()}
    for name, rows in collected.items():
        if name == "federal_results":
            continue
        for col in datasets[name].columns:
            assert nulls[(name, col)] == (sum(1 for r in rows if r[col] is None), len(rows))
    stats = {r["dataset"]: (r["rows"], r["distinct_rows"], r["duplicate_rows"]) for r in profiles.silver_duplicate_stats(datasets).collect()}
    for name, rows in collected.items():
        distinct = len(Counter(tuple(_hashable(v) for v in r) for r in rows))
        assert stats[name] == (len(rows), distinct, len(rows) - distinct)
