"""Parliamentary documents and video polls on made-up landed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wahlstrom.plans import parliament, video

DOC_SCHEMA = (
    "file_path string, load_year int, load_month int, landed_at timestamp, documents array<struct<"
    "id:string, person_id:string, wahlperiode:bigint, datum:string, aktualisiert:string, aktivitaetsart:string,"
    " dokumentart:string, titel:string, fundstelle:struct<id:string, dokumentnummer:string, drucksachetyp:string,"
    " herausgeber:string, datum:string, verteildatum:string, pdf_url:string, frage_nummer:string, urheber:array<string>>,"
    " deskriptor:array<struct<name:string, typ:string>>, vorgangsbezug:array<struct<id:string, titel:string,"
    " vorgangsposition:string, vorgangstyp:string>>>>"
)


def doc(i, datum, akt, titel="T", desk=None, procs=None, fs=True):
    fundstelle = (f"F{i}", "19/1", "Antrag", "BT", datum, None, None, None, ["X"]) if fs else None
    return (i, "p1", 19, datum, akt, "Rede", "Drucksache", titel, fundstelle, desk, procs)


def files(spark):
    """Made-up document files: a reload, an edit, a bad load month, an orphan child."""
    t = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [
            ("f1", 2019, 4, t, [doc("1", "2019-03-02", "2019-03-05T10:00:00+01:00", desk=[("a", "x"), ("a", "x")], procs=[("v1", "t", "p", "k")])]),
            ("f2", 2019, 5, t, [doc("1", "2019-03-02", "2019-03-05T10:00:00+01:00", desk=[("a", "x"), ("a", "x")]), doc("2", None, "2019-05-01T00:00:00Z")]),
            ("f3", 2019, 6, t, [doc("1", "2019-03-02", "2019-06-01T00:00:00Z", titel="T2", desk=[("b", "y")]), doc(None, "02.03.2019", None, desk=[("c", "z")], fs=False)]),
            ("f4", 2019, 7, t, None),
            ("f5", 2019, 7, t, []),
        ],
        DOC_SCHEMA,
    )


def test_silver_gold_and_children(spark):
    f = files(spark)
    silver = parliament.activities_silver(f)
    assert silver.count() == 5
    undated = silver.where(F.col("id").isNull()).first()
    assert undated["datum"] is None and undated["fundstelle_id"] is None
    gold = {r["activity_id"]: r for r in parliament.activities_gold(silver).collect()}
    assert set(gold) == {"1", "2"}
    assert gold["1"]["titel"] == "T2" and (gold["1"]["year"], gold["1"]["month"]) == (2019, 3)
    assert gold["2"]["year"] is None
    desc = parliament.activity_children_gold(parliament.activity_descriptors(f), parliament.activities_gold(silver)).collect()
    assert sorted(((r["activity_id"], r["descriptor_name"], r["year"]) for r in desc), key=str) == sorted(
        [("1", "a", 2019), ("1", "b", 2019), (None, "c", None)], key=str
    )
    orphans = {r["child"]: (r["n_rows"], r["n_orphans"]) for r in parliament.activity_orphan_children(
        spark.createDataFrame(desc), parliament.activity_children_gold(parliament.activity_procedures(f), parliament.activities_gold(silver))
    ).collect()}
    assert orphans == {"descriptors": (3, 1), "procedures": (1, 0)}


def test_version_conflicts_and_summary(spark):
    silver = parliament.activities_silver(files(spark))
    conflicts = {r["id"]: (r["rows"], r["different_versions"], r["months"]) for r in parliament.activity_version_conflicts(silver).collect()}
    assert conflicts == {"1": (3, 2, [4, 5, 6])}
    summary = parliament.activity_summary(parliament.activities_gold(silver)).collect()
    assert sorted((r["year"], r["month"], r["anzahl_aktivitaeten"]) for r in summary if r["year"]) == [(2019, 3, 1)]


POLL_SCHEMA = (
    "file_path string, poll_id bigint, search_query string, polled_at timestamp, landed_at timestamp, items array<struct<"
    "kind:string, id:string, snippet:struct<publishedAt:string, channelId:string, title:string, description:string,"
    " channelTitle:string>, statistics:struct<viewCount:string, likeCount:string, commentCount:string>>>"
)


def item(vid, views, likes=None, comments="0", published="2024-08-18T05:00:00Z", channel="c1"):
    return ("video", vid, (published, channel, f"title {vid}", "", "Kanal"), (views, likes, comments))


def polls(spark):
    """Made-up poll files: a repeat with more views, an empty file, a NULL id, a negative count."""
    return spark.createDataFrame(
        [
            ("p1", 1, "q", dt.datetime(2024, 8, 18, 6, 0), dt.datetime(2024, 8, 18, 6, 1), [item("v1", "100")]),
            ("p2", 2, "q", dt.datetime(2024, 8, 18, 6, 30), dt.datetime(2024, 8, 18, 6, 31), [item("v1", "150"), item("v2", None, "3", None)]),
            ("p3", 3, "q", dt.datetime(2024, 8, 18, 7, 0), dt.datetime(2024, 8, 18, 7, 1), []),
            ("p4", 4, "q", dt.datetime(2024, 8, 18, 7, 30), dt.datetime(2024, 8, 18, 7, 31), [item(None, "5")]),
            ("p5", 5, "q", dt.datetime(2024, 8, 18, 8, 0), dt.datetime(2024, 8, 18, 8, 1), [item("v3", "-1")]),
            ("p6", 6, "q", dt.datetime(2024, 8, 18, 8, 30), dt.datetime(2024, 8, 18, 8, 31), None),
        ],
        POLL_SCHEMA,
    )


def test_quality_gate(spark):
    gate = {r["file_path"]: (r["n_rows"], r["null_ids"], r["negative_views"], r["passed"]) for r in video.video_quality_gate(polls(spark)).collect()}
    assert gate == {
        "p1": (1, 0, 0, True),
        "p2": (2, 0, 0, True),
        "p3": (0, 0, 0, False),
        "p4": (1, 1, 0, False),
        "p5": (1, 0, 1, False),
        "p6": (0, 0, 0, False),
    }


def test_raw_metrics_versus_current_summary(spark):
    p = polls(spark)
    raw = video.videos_silver(video.passing_files(p)).where("video_id = 'v1'")
    raw_metrics = video.channel_metrics(video.video_metrics(raw.withColumn("video_id", F.lit("v1")))).first()
    assert raw_metrics["total_views"] == 250
    current = video.current_videos(video.ingested_silver(p))
    summary = {r["channel_id"]: r for r in video.channel_summary(current).collect()}["c1"]
    assert (summary["video_count"], summary["total_views"], summary["total_likes"]) == (2, 150, 3)
    metrics = {r["video_id"]: r for r in video.video_metrics(current).collect()}
    assert metrics["v1"]["engagement_rate"] == 0.0 and metrics["v2"]["engagement_rate"] is None


def test_lookback_and_bootstrap(spark):
    p = polls(spark)
    silver = video.videos_silver(p, with_lineage=True)
    early = video.lookback_videos(p, silver, dt.datetime(2024, 8, 18, 6, 0), n=1).collect()
    assert [(r["video_id"]) for r in early] == ["v1"]
    later = video.lookback_videos(p, silver, dt.datetime(2024, 8, 18, 5, 30), minutes=35).collect()
    assert {r["video_id"] for r in later} == {"v1", "v2", "v3"}


def test_snapshot_landing_round_trip(spark, scratch):
    p = polls(spark).unionByName(polls(spark).where("poll_id = 1").withColumn("file_path", F.lit("p1-copy")))
    video.land_snapshots(video.snapshot_envelopes(p), scratch + "/landing")
    back = {r["poll_id"]: r for r in video.read_snapshots(spark, scratch + "/landing").collect()}
    assert len(back) == 6 and back[1]["snapshot"] == "20240818_060000" and back[2]["n_items"] == 2 and back[6]["n_items"] == 0


def test_search_ids_and_details(spark):
    pages = spark.createDataFrame(
        [(1, 2, [("youtube#searchResult", ("video", "v1", None, None)), ("r", ("video", "v1", None, None)), ("r", ("channel", None, "c", None)), ("r", ("video", "", None, None))])],
        "page_id bigint, poll_id bigint, items array<struct<kind:string, id:struct<kind:string, videoId:string, channelId:string, playlistId:string>>>",
    )
    found = video.search_result_ids(pages).collect()
    assert [(r["poll_id"], r["video_id"]) for r in found] == [(2, "v1")]
    details = video.details_for_ids(video.videos_silver(polls(spark)), video.search_result_ids(pages)).collect()
    assert [(r["poll_id"], r["video_id"]) for r in details] == [(2, "v1")]


def test_many_small_snapshots_are_read_in_few_tasks(spark, scratch):
    p = polls(spark).where("poll_id = 1").drop("poll_id").crossJoin(spark.range(40).withColumnRenamed("id", "poll_id"))
    for _ in range(2):  # landing again replaces each file
        video.land_snapshots(p.select("search_query", "polled_at", "items", "poll_id"), scratch + "/landing")
    option = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)
    spark.conf.set(option, "4m")
    try:
        back = video.read_snapshots(spark, scratch + "/landing")
        assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert sorted(r["poll_id"] for r in back.collect()) == list(range(40))
    finally:
        spark.conf.set(option, before)
