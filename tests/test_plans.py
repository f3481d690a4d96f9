"""Plan shapes: one scan per unpivot, partition pruning, Python only where archives are decoded."""

from __future__ import annotations

from pyspark.sql import functions as F

from wahlstrom.operators import quality
from wahlstrom.plans import elections, parliament, series, video
from wahlstrom.sinks import writers
from wahlstrom.sources import files
from wahlstrom.sources.files import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_unpivot_scans_each_sheet_once(spark, sf001):
    long = elections.constituency_votes_long(
        elections.latest_sheets(read_table(spark, sf001, "constituency_sheets")), read_table(spark, sf001, "party_codes")
    )
    plan = plan_of(long)
    assert plan.count("Generate inline") == 1
    assert "Union" not in plan


def test_partition_scan_prunes(spark, scratch):
    df = spark.createDataFrame([(2020, 1, "a"), (2021, 2, "b")], "year int, month int, v string")
    writers.parquet_partitioned_write(df, scratch + "/t", ["year", "month"])
    pruned = files.parquet_partition_scan(spark, scratch + "/t", year=2021)
    text = formatted(pruned)
    assert "PartitionFilters: [isnotnull(year" in text
    assert [tuple(r) for r in pruned.collect()] == [("b", 2021, 2)]


def test_column_pruning_reaches_the_scan(spark, sf001):
    df = read_table(spark, sf001, "precinct_archives").select("file_path", "city")
    assert "ReadSchema: struct<file_path:string,city:string>" in formatted(df)


def test_no_python_outside_archive_decoding(spark, sf001):
    plans = [
        video.channel_metrics(video.video_metrics(video.current_videos(video.ingested_silver(read_table(spark, sf001, "video_polls"))))),
        parliament.activities_gold(parliament.activities_silver(read_table(spark, sf001, "activity_files"))),
        elections.constituency_swing(elections.vote_share_table(elections.constituency_votes_long(
            elections.latest_sheets(read_table(spark, sf001, "constituency_sheets")), read_table(spark, sf001, "party_codes")))),
    ]
    for df in plans:
        plan = plan_of(df)
        assert "Python" not in plan and "MapInPandas" not in plan


def test_shares_add_up_to_100(spark, sf001):
    shares = elections.vote_share_table(elections.constituency_votes_long(
        elections.latest_sheets(read_table(spark, sf001, "constituency_sheets")), read_table(spark, sf001, "party_codes")))
    sums = shares.where("vote_share IS NOT NULL").groupBy("bundesland", "wahljahr", "wahlkreis_id").sum("vote_share").collect()
    assert sums and all(abs(r[3] - 100.0) < 1e-9 for r in sums)


def test_positional_scan_drops_title_lines(spark, scratch):
    import os

    os.makedirs(scratch + "/big")
    with open(scratch + "/big/a.csv", "w") as f:
        f.write("Landtagswahl;;\nStand;;\n\nWahl;Nr;Name\nLTW;1;Nord\nLTW;2;Süd\n")
    from wahlstrom.plans.schemas import columns

    rows = files.csv_positional_scan(spark, scratch + "/big", columns("wahl string, nr string, name string"), "nr", r"^[0-9]+$")
    assert [tuple(r) for r in rows.collect()] == [("LTW", "1", "Nord"), ("LTW", "2", "Süd")]


def test_key_dedup_limits_each_partition_before_the_shuffle(spark, sf001):
    current = video.current_videos(video.ingested_silver(read_table(spark, sf001, "video_polls")))
    lines = plan_of(current).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(video_id" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_latest_file_choice_does_not_shuffle_contents(spark, sf001):
    from wahlstrom.plans import precincts

    latest = precincts.latest_archives(read_table(spark, sf001, "precinct_archives"))
    schemas = [line for line in formatted(latest).splitlines() if line.startswith("ReadSchema:")]
    assert len(schemas) == 2
    assert sum("content" in line for line in schemas) == 1  # only the semi join's row side reads contents
    assert "LeftSemi" in plan_of(latest)


def test_peak_topics_read_only_their_months(spark, scratch):
    rows = [("a", 2020, 1, "x"), ("b", 2020, 1, "x"), ("c", 2021, 2, "y"), ("a", 2020, 1, None)]
    gold = spark.createDataFrame(rows, "activity_id string, year int, month int, descriptor_name string")
    gold = writers.write_and_read(gold, scratch + "/gold", ["year", "month"])
    months = writers.write_and_read(spark.sql("SELECT DATE'2020-01-01' AS month_start, 1 AS pos"), scratch + "/months")
    topics = series.video_peak_topics(months, gold, gold)
    assert formatted(topics).count("dynamicpruningexpression(year") == 2
    assert [tuple(row)[1:] for row in topics.collect()] == [(1, "x", 2, 200 / 3, 1)]


def test_single_rows_are_not_shuffled_whole(spark, scratch):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "id int, title string").write.parquet(scratch + "/t")
    table = spark.read.parquet(scratch + "/t")
    for report in (quality.duplicate_row_stats(table), quality.version_conflicts(table.withColumn("month", F.lit(1)), "id", ["month"], "month")):
        first = formatted(report).split("LeftSemi")[0]
        assert "title" not in "".join(line for line in first.splitlines() if line.startswith("Arguments: hashpartitioning"))
        assert "Join type: LeftSemi" in formatted(report)
