"""Generic operators on small hand-made tables, including NULLs and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wahlstrom.operators import quality, relational, reshape, windows


def test_exclude_rows_drops_unknown_by_default(spark):
    df = spark.createDataFrame(
        [("NRW", "0"), ("NRW", None), ("NRW", "1"), ("Hamburg", None)], "state string, id string"
    )
    kept = relational.exclude_rows(df, [{"state": "NRW", "id": "0"}])
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([("NRW", "1"), ("Hamburg", None)], key=str)
    kept_unknown = relational.exclude_rows(df, [{"state": "NRW", "id": "0"}], keep_unknown=True)
    assert kept_unknown.count() == 3


def test_explode_child_table_null_empty_and_two(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", []), ("c", [("n1", "t1"), ("n2", "t2")])],
        "id string, kids array<struct<name:string,typ:string>>",
    )
    out = reshape.explode_child_table(df, F.col("id"), "kids", {"kid_name": "name"})
    assert sorted(r["kid_name"] for r in out.collect()) == ["n1", "n2"]


def test_unpivot_mapped_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("k1", "1", "2", "x", "4", "5", "6"), ("k2", "7", None, "9", "10", "11", "12")],
        "id string, D1 string, D2 string, D3 string, F1 string, F2 string, F3 string",
    )
    out = reshape.unpivot_mapped(df, ["id"], {"D": "Erststimme", "F": "Zweitstimme"}, [1, 2, 3])
    rows = out.collect()
    assert len(rows) == 12
    assert sum(1 for r in rows if r["value"] is None) == 1


def test_unpivot_groups_rejects_uneven_families(spark):
    df = spark.createDataFrame([("a", "p1", "1", "p2")], "id string, Partei1 string, Anzahl1 string, Partei2 string")
    try:
        reshape.unpivot_groups(df, ["id"], {"Partei": "partei", "Anzahl": "stimmen"})
    except ValueError:
        return
    raise AssertionError("uneven families must raise")


def test_rank_with_gaps_and_moving_average(spark):
    df = spark.createDataFrame([("a", 30.0), ("b", 30.0), ("c", 20.0)], "p string, s double")
    ranks = windows.rank_by_group(df, [], [F.col("s").desc()]).orderBy("p").collect()
    assert [r["rank"] for r in ranks] == [1, 1, 3]
    series = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 60.0), (4, 10.0)], "m int, v double")
    avg = windows.moving_average(series, [F.col("m")], ["v"], n=3).orderBy("m").collect()
    assert [r["v_avg"] for r in avg] == [10.0, 15.0, 30.0, 30.0]


def test_dedup_by_key_is_idempotent_and_partition_independent(spark):
    rows = [(i % 5, i, f"v{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    order = [F.col("t").desc()]
    once = relational.dedup_by_key(df, ["k"], order)
    twice = relational.dedup_by_key(once, ["k"], order)
    spread = relational.dedup_by_key(df.repartition(7), ["k"], order)
    expect = sorted((k, max(t for kk, t, _ in rows if kk == k)) for k in range(5))
    for out in (once, twice, spread):
        assert sorted((r["k"], r["t"]) for r in out.collect()) == expect


def test_null_profile_counts_empty_array_as_value(spark):
    df = spark.createDataFrame([(None, []), ("a", None), ("b", ["x"])], "s string, a array<string>")
    prof = {r["column_name"]: (r["null_count"], r["row_count"]) for r in quality.null_profile(df, "t").collect()}
    assert prof == {"s": (1, 3), "a": (1, 3)}


def test_duplicate_row_stats_null_equal_and_arrays(spark):
    df = spark.createDataFrame(
        [(None, ["a"]), (None, ["a"]), ("x", ["a", "b"]), ("x", ["b", "a"])], "s string, a array<string>"
    )
    r = quality.duplicate_row_stats(df).first()
    assert (r["rows"], r["distinct_rows"], r["duplicate_rows"]) == (4, 3, 1)


def test_version_conflicts_reload_is_one_version(spark):
    df = spark.createDataFrame(
        [("1", "t", 2020, 5), ("1", "t", 2020, 6), ("2", "a", 2020, 5), ("2", "b", 2020, 7), ("3", "z", 2020, 1)],
        "id string, titel string, year int, month int",
    )
    out = {r["id"]: (r["rows"], r["different_versions"], r["months"]) for r in quality.version_conflicts(df, "id", ["month"], "month").collect()}
    assert out == {"1": (2, 1, [5, 6]), "2": (2, 2, [5, 7])}


def test_balance_check_histogram(spark):
    df = spark.createDataFrame([("s", 10, 9, 1), ("s", 10, 8, 1), ("s", None, 1, 1), ("s", 10, 9, 1)], "st string, w long, g long, u long")
    out = {(r["d"], r["n_rows"]) for r in quality.balance_check(df, ["st"], "w", {"d": ["g", "u"]}).collect()}
    assert out == {(0, 2), (1, 1), (None, 1)}


def test_top_n_per_group_and_top_k(spark):
    df = spark.createDataFrame([("a", i) for i in range(10)] + [("b", 1)], "g string, v int")
    top = relational.top_n_per_group(df, ["g"], [F.col("v").desc()], 3)
    assert sorted((r["g"], r["v"]) for r in top.collect()) == [("a", 7), ("a", 8), ("a", 9), ("b", 1)]
    k = relational.top_k(df, [F.col("v").desc(), F.col("g")], 2, pos="pos").orderBy("pos").collect()
    assert [(r["pos"], r["v"]) for r in k] == [(1, 9), (2, 8)]


def test_conform_schema_fills_typed_nulls(spark):
    from wahlstrom.plans.schemas import columns

    target = columns("a string, b bigint, c string")
    df = spark.createDataFrame([("007", "12")], "x string, b string")
    out = relational.conform_schema(df, target, mapping={"a": "x"}, constants={"c": "k"}).first()
    assert (out["a"], out["b"], out["c"]) == ("007", 12, "k")


def test_inherit_parent_columns_orphans_get_null(spark):
    child = spark.createDataFrame([("p1", "x", 2019, 5), ("p9", "y", 2019, 5), (None, "z", 2020, 1)], "pid string, v string, year int, month int")
    parent = spark.createDataFrame([("p1", 2021, 3)], "pid string, year int, month int")
    out = {r["v"]: (r["year"], r["month"]) for r in relational.inherit_parent_columns(child, parent, "pid", ["year", "month"]).collect()}
    assert out == {"x": (2021, 3), "y": (None, None), "z": (None, None)}


def test_lookback_and_bootstrap(spark):
    import datetime as dt

    from wahlstrom.operators.incremental import bootstrap_or_increment, lookback_filter

    t0 = dt.datetime(2024, 1, 1, 12, 0)
    df = spark.createDataFrame([(f"v{i}", t0 - dt.timedelta(minutes=10 * i)) for i in range(6)], "id string, ts timestamp")
    window = lookback_filter(df, "ts", t0, minutes=35)
    assert sorted(r["id"] for r in window.collect()) == ["v0", "v1", "v2", "v3"]
    landed = spark.createDataFrame([(t0 + dt.timedelta(hours=1),)], "landed_at timestamp")
    first = bootstrap_or_increment(df, landed, "landed_at", "ts", t0, n=2, tie_break=["id"])
    assert [r["id"] for r in first.collect()] == ["v0", "v1"]
    landed_before = spark.createDataFrame([(t0 - dt.timedelta(hours=1),)], "landed_at timestamp")
    later = bootstrap_or_increment(df, landed_before, "landed_at", "ts", t0, n=2, minutes=15)
    assert sorted(r["id"] for r in later.collect()) == ["v0", "v1"]


def test_repair_column_shift(spark):
    df = spark.createDataFrame([(10, 9, 1, 5, 5), (10, 3, 3, 9, 1)], "w long, a long, b long, sa long, sb long")
    bad = (F.col("w") != F.col("a") + F.col("b")) & (F.col("w") == F.col("sa") + F.col("sb"))
    out = reshape.repair_column_shift(df, {"a": "sa", "b": "sb"}, bad).collect()
    assert [tuple(r) for r in out] == [(10, 9, 1, False), (10, 9, 1, True)]
