"""Exactly-once ingestion and stream deduplication over landing folders written by the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wahlstrom.plans import parliament, video
from wahlstrom.streaming import ingest

from tests.test_parliament_video import files as doc_files
from tests.test_parliament_video import polls


def land(df, landing):
    """Land each row as its own Parquet file, as files arrive in a landing folder."""
    for row in df.select("file_path").collect():
        df.where(F.col("file_path") == row["file_path"]).coalesce(1).write.mode("append").parquet(landing)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_video_ingest_waves_replays_and_rejections(spark, scratch):
    p = polls(spark)
    landing = scratch + "/landing"
    target = ingest.VideoIngest.under(scratch + "/lake")
    target.files_per_trigger = 2
    land(p.where("poll_id <= 3"), landing)
    ingest.run_video_ingest_stream(spark, landing, target)
    first = rows_of(ingest.read_video_silver(spark, target))
    assert first == rows_of(video.ingested_silver(p.where("poll_id <= 3"), with_lineage=False))
    ingest.run_video_ingest_stream(spark, landing, target)
    assert rows_of(ingest.read_video_silver(spark, target)) == first
    land(p.where("poll_id > 3"), landing)
    land(p.where("poll_id = 1"), landing)  # the same file landed again
    ingest.run_video_ingest_stream(spark, landing, target)
    final = rows_of(ingest.read_video_silver(spark, target))
    assert final == rows_of(video.ingested_silver(p, with_lineage=False))
    ledger = {r["file_path"]: r["status"] for r in ingest.read_ledger(spark, target.ledger).collect()}
    assert ledger == {"p1": "passed", "p2": "passed", "p3": "empty", "p4": "rejected", "p5": "rejected", "p6": "empty"}


def test_activity_ingest_matches_batch_and_ignores_replays(spark, scratch):
    f = doc_files(spark)
    landing = scratch + "/landing"
    land(f.where("file_path in ('f1', 'f2')"), landing)
    target = ingest.ActivityIngest.under(scratch + "/lake")
    ingest.run_activity_ingest_stream(spark, landing, target)
    land(f.where("file_path not in ('f1', 'f2')"), landing)
    land(f.where("file_path = 'f1'"), landing)
    ingest.run_activity_ingest_stream(spark, landing, target)
    silver, descriptors, procedures = ingest.read_activity_silver(spark, target)
    assert rows_of(silver) == rows_of(parliament.activities_silver(f))
    assert rows_of(descriptors) == rows_of(parliament.activity_descriptors(f))
    assert rows_of(procedures) == rows_of(parliament.activity_procedures(f))


def test_file_landed_twice_in_one_batch_counts_once(spark, scratch):
    p = polls(spark).where("poll_id <= 2")
    landing = scratch + "/landing"
    land(p, landing)
    land(p.where("poll_id = 2"), landing)
    target = ingest.VideoIngest.under(scratch + "/lake")
    ingest.run_video_ingest_stream(spark, landing, target)
    assert rows_of(ingest.read_video_silver(spark, target)) == rows_of(video.ingested_silver(p, with_lineage=False))


def test_ingest_and_refresh_share_one_lake(spark, scratch):
    f = doc_files(spark)
    landing, lake = scratch + "/landing", scratch + "/lake"
    land(f.where("file_path in ('f1', 'f2')"), landing)
    target = ingest.ActivityIngest.under(lake)
    ingest.run_activity_ingest_stream(spark, landing, target)
    summary = rows_of(ingest.refresh_parliament(spark, f.where("file_path <> 'f3'"), lake))
    assert summary == rows_of(ingest.refresh_parliament(spark, f.where("file_path <> 'f3'"), lake))
    land(f.where("file_path not in ('f1', 'f2')"), landing)
    ingest.run_activity_ingest_stream(spark, landing, target)
    expected = [parliament.activities_silver(f), parliament.activity_descriptors(f), parliament.activity_procedures(f)]
    assert list(map(rows_of, ingest.read_activity_silver(spark, target))) == list(map(rows_of, expected))


def test_compaction_between_ingests_keeps_every_row(spark, scratch, monkeypatch):
    f = doc_files(spark).withColumn("load_month", F.lit(4))
    landing = scratch + "/landing"
    target = ingest.ActivityIngest.under(scratch + "/lake")
    target.files_per_trigger = 1
    land(f.where("file_path in ('f1', 'f2')"), landing)
    ingest.run_activity_ingest_stream(spark, landing, target)
    before = list(map(rows_of, ingest.read_activity_silver(spark, target)))
    assert {r["n_files"] for r in ingest.activity_files_report(spark, target).where("table_name = 'activities'").collect()} == {2}

    def stops(df, path, by):
        if path == target.compactions:
            raise RuntimeError("stopped")
        write(df, path, by)

    write = ingest._write_batch
    monkeypatch.setattr(ingest, "_write_batch", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.compact_activity_silver(spark, target)
    monkeypatch.undo()
    assert list(map(rows_of, ingest.read_activity_silver(spark, target))) == before
    first = rows_of(ingest.compact_activity_silver(spark, target))
    assert {r[-1] for r in first} == {1}
    assert rows_of(ingest.compact_activity_silver(spark, target)) == first
    assert list(map(rows_of, ingest.read_activity_silver(spark, target))) == before
    land(f.where("file_path not in ('f1', 'f2')"), landing)
    ingest.run_activity_ingest_stream(spark, landing, target)
    assert rows_of(ingest.read_activity_silver(spark, target)[0]) == rows_of(parliament.activities_silver(f))


def test_video_compaction_between_ingests_keeps_every_row(spark, scratch, monkeypatch):
    p = polls(spark)
    landing = scratch + "/landing"
    target = ingest.VideoIngest.under(scratch + "/lake")
    target.files_per_trigger = 1
    assert ingest.compact_video_silver(spark, target).count() == 0
    land(p.where("poll_id <= 3"), landing)
    ingest.run_video_ingest_stream(spark, landing, target)

    def silver():
        return rows_of(ingest.read_video_silver(spark, target, with_lineage=True))

    def n_files():
        return ingest._video_rows(spark, target).select("data_file").distinct().count()

    before = silver()
    assert n_files() == 2

    def stops(df, path, by):
        if path == target.compactions:
            raise RuntimeError("stopped")
        write(df, path, by)

    write = ingest._write_batch
    monkeypatch.setattr(ingest, "_write_batch", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.compact_video_silver(spark, target)
    monkeypatch.undo()
    assert silver() == before
    report = rows_of(ingest.compact_video_silver(spark, target))
    assert sum(r[1] for r in report) == len(before)
    assert n_files() == 1
    assert rows_of(ingest.compact_video_silver(spark, target)) == report
    assert silver() == before
    later = p.where("poll_id = 1").withColumn("file_path", F.lit("p7"))
    land(later, landing)
    ingest.run_video_ingest_stream(spark, landing, target)
    expected = rows_of(video.ingested_silver(p.where("poll_id <= 3").union(later), with_lineage=False))
    assert rows_of(ingest.read_video_silver(spark, target)) == expected
    assert n_files() == 2
    ingest.compact_video_silver(spark, target)
    assert rows_of(ingest.read_video_silver(spark, target)) == expected


def test_replaced_video_files_are_not_read(spark, scratch):
    landing = scratch + "/landing"
    target = ingest.VideoIngest.under(scratch + "/lake")
    land(polls(spark), landing)
    ingest.run_video_ingest_stream(spark, landing, target)
    ingest.compact_video_silver(spark, target)
    plan = ingest.read_video_silver(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert f"dynamicpruningexpression({ingest.BATCH_COLUMN}" in plan


def test_json_documents_give_the_same_videos(spark, scratch):
    p = polls(spark)
    target = ingest.VideoIngest.under(scratch + "/lake")
    for wave in ("poll_id <= 3", "poll_id >= 1"):  # the second wave lands the first polls again
        video.land_snapshots(video.snapshot_envelopes(p.where(wave)), scratch + "/documents")
        ingest.ingest_video_documents(spark, scratch + "/documents", target)
    names = ["video_id", "title", "published_at", "view_count", "like_count", "poll_id", "polled_at", "item_pos"]
    expected = video.ingested_silver(p.join(video.snapshot_envelopes(p).select("poll_id"), "poll_id", "left_semi"))
    assert rows_of(ingest.read_video_silver(spark, target, with_lineage=True).select(names)) == rows_of(expected.select(names).distinct())


def test_small_documents_are_ingested_in_one_batch(spark, scratch):
    one = polls(spark).where("poll_id = 1").select("search_query", "polled_at", "items")
    video.land_snapshots(one.crossJoin(spark.range(1001).withColumnRenamed("id", "poll_id")), scratch + "/documents")
    target = ingest.VideoIngest.under(scratch + "/lake")
    ingest.ingest_video_documents(spark, scratch + "/documents", target)
    ledger = ingest.read_ledger(spark, target.ledger)
    assert ledger.count() == 1001 and ledger.select("ingest_batch").distinct().count() == 1
