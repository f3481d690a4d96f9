"""Video polls: landed API responses to typed silver, current video state and metrics.

``video_polls`` holds one row per landed response file with its ``items``
array. The quality gate is evaluated per file with array functions on that
row, so gating needs no shuffle. Silver explodes items and keeps each item's
position, which orders repeats within a file. Current state keeps the newest
snapshot of each video (one shuffle by video id); metrics aggregate the
current rows per channel or day with partial aggregation, so a channel that
holds a tenth of all videos is combined map-side before its shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.functions.columns import guarded_ratio
from wahlstrom.operators.incremental import bootstrap_or_increment, lookback_filter
from wahlstrom.operators.quality import quality_gate
from wahlstrom.operators.relational import dedup_by_key
from wahlstrom.plans import schemas
from wahlstrom.sinks import writers
from wahlstrom.sources.files import in_fewer_tasks, read_table

LOOKBACK_MINUTES = 35
BOOTSTRAP_VIDEOS = 50
SNAPSHOT_FORMAT = "yyyyMMdd_HHmmss"

ENVELOPE_SCHEMA_DDL = (
    "search_query STRING, polled_at TIMESTAMP, items ARRAY<STRUCT<kind: STRING, id: STRING,"
    " snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, description: STRING,"
    " channelTitle: STRING>, statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>>>,"
    " snapshot STRING, poll_id BIGINT"
)


# --- gate ---------------------------------------------------------------------


def video_quality_gate(polls: DataFrame) -> DataFrame:
    """One row per landed file: item count, NULL ids, negative view counts and whether it passes."""
    gated = quality_gate(polls, "items", "id", "statistics.viewCount")
    return gated.select("file_path", "n_rows", "null_ids", "negative_views", "passed")


def gate_files(polls: DataFrame) -> DataFrame:
    """Landed files with their gate counts and pass flag (computed on each file's own row)."""
    return quality_gate(polls, "items", "id", "statistics.viewCount")


def passing_files(polls: DataFrame) -> DataFrame:
    """Landed files that pass the gate (a per-row filter)."""
    return gate_files(polls).where("passed").drop("n_rows", "null_ids", "negative_views", "passed")


# --- silver -------------------------------------------------------------------


def videos_silver(polls: DataFrame, with_lineage: bool = False) -> DataFrame:
    """One typed row per returned item per landed file; repeats and re-landed files stay.

    With ``with_lineage`` the rows also carry ``landed_at`` and the item's
    0-based ``item_pos``, which order arrivals and break ties, and the poll's
    ``search_query``.
    """
    exploded = sql.project(
        polls, ["file_path", "poll_id", "search_query", "polled_at", "landed_at", "posexplode(items) AS (item_pos, it)"]
    )
    cols = [
        "it.id AS video_id",
        "it.snippet.title AS title",
        "it.snippet.channelId AS channel_id",
        "it.snippet.channelTitle AS channel_title",
        "try_to_timestamp(it.snippet.publishedAt) AS published_at",
        "try_cast(it.statistics.viewCount AS BIGINT) AS view_count",
        "try_cast(it.statistics.likeCount AS BIGINT) AS like_count",
        "try_cast(it.statistics.commentCount AS BIGINT) AS comment_count",
        "file_path",
        "CAST(poll_id AS BIGINT) AS poll_id",
        "polled_at",
    ]
    if with_lineage:
        cols += ["landed_at", "CAST(item_pos AS INT) AS item_pos", "search_query"]
    return sql.project(exploded, cols)


def ingested_silver(polls: DataFrame, with_lineage: bool = True) -> DataFrame:
    """Silver rows of the files that pass the gate: what the incremental ingest appends."""
    return videos_silver(passing_files(polls), with_lineage=with_lineage)


# --- search -------------------------------------------------------------------


def search_result_ids(pages: DataFrame) -> DataFrame:
    """Distinct (poll, video id) pairs listed by a poll's search pages; empty ids dropped."""
    ids = pages.select("poll_id", F.explode("items").alias("it")).select(
        F.col("poll_id").cast("bigint").alias("poll_id"),
        F.col("it").getField("id").getField("videoId").alias("video_id"),
    )
    return ids.where(F.col("video_id").isNotNull() & (F.col("video_id") != "")).distinct()


def missing_video_details(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Videos that searches found but of which no response ever held details, with the searches that found them."""
    listed = pages.select("poll_id", "search_query", "polled_at", F.explode("items.id.videoId").alias("video_id")).where("video_id != ''")
    found = listed.groupBy("video_id").agg(
        F.count_distinct("poll_id").alias("n_polls"),
        F.min("polled_at").alias("first_found_at"),
        F.max("polled_at").alias("last_found_at"),
        F.sort_array(F.collect_set("search_query")).alias("search_queries"),
    )
    detailed = polls.select(F.explode("items.id").alias("video_id")).distinct()
    return found.join(detailed, "video_id", "left_anti")


def details_for_ids(silver: DataFrame, found: DataFrame) -> DataFrame:
    """Detail rows whose (poll, video id) the poll's search listed."""
    return silver.join(found, ["poll_id", "video_id"], "left_semi").select(*schemas.names(schemas.VIDEOS_SILVER))


# --- look-back ----------------------------------------------------------------


def lookback_videos(
    polls: DataFrame,
    silver: DataFrame,
    as_of: dt.datetime,
    minutes: int = LOOKBACK_MINUTES,
    n: int = BOOTSTRAP_VIDEOS,
) -> DataFrame:
    """Videos a poll at ``as_of`` should request.

    Candidates are videos with a publication time at or before ``as_of``,
    each with the publication time of its latest snapshot. When any file has
    landed before ``as_of`` the look-back window applies; otherwise (the first
    poll) the ``n`` newest candidates are returned.
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    rows = silver.where(
        F.col("video_id").isNotNull() & F.col("published_at").isNotNull() & (F.col("published_at") <= as_of_lit)
    )
    # A video outside the window in every snapshot is outside it in its latest one. Only the first poll needs all.
    if not polls.where(F.col("landed_at") < as_of_lit).isEmpty():
        recent = lookback_filter(rows, "published_at", as_of, minutes).select("video_id").distinct()
        rows = rows.join(recent, "video_id", "left_semi")
    latest = dedup_by_key(
        rows,
        ["video_id"],
        [F.col("polled_at").desc(), F.col("file_path").asc(), F.col("item_pos").asc()],
    ).select("video_id", "published_at")
    return bootstrap_or_increment(latest, polls, "landed_at", "published_at", as_of, n=n, minutes=minutes, tie_break=["video_id"])


# --- landing ------------------------------------------------------------------


def snapshot_envelopes(polls: DataFrame) -> DataFrame:
    """One envelope per poll id (re-landed copies land once), stamped with its UTC poll time.

    The file of each poll is chosen by its landing time and path alone; items are not shuffled for it.
    """
    chosen = polls.groupBy("poll_id").agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
    first = polls.join(chosen.select(F.col("first.file_path").alias("file_path")), "file_path", "left_semi")
    return first.select("search_query", "polled_at", "items", F.col("poll_id").cast("bigint").alias("poll_id"))


def land_snapshots(envelopes: DataFrame, root: str) -> None:
    """Write each envelope as JSON under ``snapshot=<UTC stamp>/poll_id=<id>``; landing again replaces it."""
    writers.json_snapshot_write(envelopes, root, "polled_at", ["poll_id"], SNAPSHOT_FORMAT)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Landed envelopes read back: one row per poll with its item count."""
    env = in_fewer_tasks(spark.read.schema(ENVELOPE_SCHEMA_DDL).json(root))
    return env.select(
        "snapshot",
        "search_query",
        "poll_id",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("bigint").alias("n_items"),
    )


# --- current state and metrics --------------------------------------------------


def current_videos(silver: DataFrame) -> DataFrame:
    """Newest snapshot of each video id; ties by smallest file path, then item position."""
    order = [F.col("polled_at").desc(), F.col("file_path").asc()]
    if "item_pos" in silver.columns:
        order.append(F.col("item_pos").asc())
    return dedup_by_key(silver.where(F.col("video_id").isNotNull()), ["video_id"], order).select(
        *schemas.names(schemas.VIDEOS_SILVER)
    )


def video_metrics(current: DataFrame) -> DataFrame:
    """Current rows plus engagement rate and the UTC publication date."""
    return current.select(
        *schemas.names(schemas.VIDEOS_SILVER),
        guarded_ratio(["like_count", "comment_count"], "view_count").alias("engagement_rate"),
        F.to_date("published_at").alias("published_date"),
    )


def channel_metrics(metrics: DataFrame) -> DataFrame:
    """Per channel id and exact title: videos, totals (NULL when all NULL), means.

    ``metrics`` holds one row per video, so counting ids equals the distinct count.
    """
    return metrics.groupBy("channel_id", "channel_title").agg(
        F.count("video_id").cast("bigint").alias("video_count"),
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.sum("like_count").cast("bigint").alias("total_likes"),
        F.sum("comment_count").cast("bigint").alias("total_comments"),
        F.avg("view_count").alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )


def daily_metrics(metrics: DataFrame) -> DataFrame:
    """Per publication day: videos, totals (NULL when all NULL) and mean engagement rate."""
    return metrics.groupBy("published_date").agg(
        F.count("video_id").cast("bigint").alias("video_count"),
        F.sum("view_count").cast("bigint").alias("total_views"),
        F.sum("like_count").cast("bigint").alias("total_likes"),
        F.sum("comment_count").cast("bigint").alias("total_comments"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )


def channel_summary(current: DataFrame) -> DataFrame:
    """Serving summary per channel: videos and totals with NULL counted as 0."""
    return current.groupBy("channel_id", "channel_title").agg(
        F.count("video_id").cast("bigint").alias("video_count"),
        F.coalesce(F.sum(F.coalesce("view_count", F.lit(0))), F.lit(0)).cast("bigint").alias("total_views"),
        F.coalesce(F.sum(F.coalesce("like_count", F.lit(0))), F.lit(0)).cast("bigint").alias("total_likes"),
        F.coalesce(F.sum(F.coalesce("comment_count", F.lit(0))), F.lit(0)).cast("bigint").alias("total_comments"),
    )


def rejected_video_items(polls: DataFrame) -> DataFrame:
    """Items of every file that fails the gate, each with its own fault, if it has one.

    ``in_silver`` tells whether a file that passed holds the same video.
    """
    gated = gate_files(polls)
    held_back = videos_silver(gated.where(~F.col("passed")), with_lineage=True)
    known = videos_silver(gated.where("passed")).select("video_id", F.lit(True).alias("known")).where("video_id IS NOT NULL").distinct()
    reason = F.when(F.col("video_id").isNull(), "missing id").when(F.col("view_count") < 0, "negative views")
    return held_back.join(known, "video_id", "left").select(
        "file_path",
        (F.col("item_pos") + 1).alias("item_no"),
        "poll_id",
        "video_id",
        "title",
        "view_count",
        reason.alias("reason"),
        F.coalesce("known", F.lit(False)).alias("in_silver"),
    )


def video_view_growth(silver: DataFrame) -> DataFrame:
    """Views each video gained between the first and the last poll that saw it."""
    seen = silver.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull())
    snapshots = seen.groupBy("video_id", "polled_at").agg(F.max("view_count").alias("views"))
    spans = snapshots.groupBy("video_id").agg(
        F.count("*").alias("n_snapshots"), F.min(F.struct("polled_at", "views")).alias("first"), F.max(F.struct("polled_at", "views")).alias("last")
    )
    gained = F.col("last.views") - F.col("first.views")
    hours = (F.unix_micros("last.polled_at") - F.unix_micros("first.polled_at")) / 3.6e9
    return spans.select(
        "video_id",
        "n_snapshots",
        F.col("first.polled_at").alias("first_polled_at"),
        F.col("last.polled_at").alias("last_polled_at"),
        F.col("first.views").alias("first_views"),
        F.col("last.views").alias("last_views"),
        gained.alias("views_gained"),
        F.when(F.col("n_snapshots") > 1, gained / hours).alias("views_per_hour"),
    )


# --- runs over a folder of landed tables -------------------------------------


class VideoLake:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/bronze/video_snapshots"
        self.silver = f"{self.root}/silver/videos"
        self.quarantine = f"{self.root}/quarantine/video_items"
        self.ledger = f"{self.root}/silver/video_file_ledger"
        self.checkpoint = f"{self.root}/_checkpoints/video_ingest"
        self.current = f"{self.root}/gold/current_videos"
        self.metrics = f"{self.root}/gold/video_metrics"
        self.channels = f"{self.root}/gold/channel_metrics"
        self.daily = f"{self.root}/gold/daily_metrics"
        self.summary = f"{self.root}/gold/channel_summary"
        self.serving = f"{self.root}/serving"


def _polls(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, tables_root, "video_polls")


def _metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    return video_metrics(current_videos(ingested_silver(_polls(spark, tables_root))))


def run_videos_silver(spark: SparkSession, tables_root: str) -> DataFrame:
    return videos_silver(_polls(spark, tables_root))


def run_video_quality_gate(spark: SparkSession, tables_root: str) -> DataFrame:
    return video_quality_gate(_polls(spark, tables_root))


def run_search_result_ids(spark: SparkSession, tables_root: str) -> DataFrame:
    session.prepare(spark)
    return search_result_ids(read_table(spark, tables_root, "search_pages"))


def run_missing_video_details(spark: SparkSession, tables_root: str) -> DataFrame:
    return missing_video_details(read_table(spark, tables_root, "search_pages"), _polls(spark, tables_root))


def run_details_for_ids(spark: SparkSession, tables_root: str) -> DataFrame:
    found = search_result_ids(read_table(spark, tables_root, "search_pages"))
    return details_for_ids(videos_silver(_polls(spark, tables_root)), found)


def run_lookback_videos(spark: SparkSession, tables_root: str) -> DataFrame:
    """Look-back as of the latest poll time in the landed polls."""
    polls = _polls(spark, tables_root)
    as_of = polls.agg(F.max("polled_at")).first()[0]
    return lookback_videos(polls, videos_silver(polls, with_lineage=True), as_of)


def run_snapshot_landing(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = VideoLake(session.run_lake(spark, tables_root, "snapshot_landing"))
    land_snapshots(snapshot_envelopes(_polls(spark, tables_root)), lake.landing)
    return read_snapshots(spark, lake.landing)


def run_rejected_video_items(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the items held back to a quarantine table of their own and return them."""
    lake = VideoLake(session.run_lake(spark, tables_root, "rejected_video_items"))
    return writers.write_and_read(rejected_video_items(_polls(spark, tables_root)), lake.quarantine)


def run_video_view_growth(spark: SparkSession, tables_root: str) -> DataFrame:
    return video_view_growth(ingested_silver(_polls(spark, tables_root)))


def run_current_videos(spark: SparkSession, tables_root: str) -> DataFrame:
    return current_videos(ingested_silver(_polls(spark, tables_root)))


def run_video_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = VideoLake(session.run_lake(spark, tables_root, "video_metrics"))
    return writers.write_and_read(_metrics(spark, tables_root), lake.metrics)


def run_channel_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = VideoLake(session.run_lake(spark, tables_root, "channel_metrics"))
    return writers.write_and_read(channel_metrics(_metrics(spark, tables_root)), lake.channels)


def run_daily_metrics(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = VideoLake(session.run_lake(spark, tables_root, "daily_metrics"))
    return writers.write_and_read(daily_metrics(_metrics(spark, tables_root)), lake.daily)


def run_channel_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    from wahlstrom.sinks.serving import ServingTarget

    lake = VideoLake(session.run_lake(spark, tables_root, "channel_summary"))
    summary = writers.write_and_read(
        channel_summary(current_videos(ingested_silver(_polls(spark, tables_root)))), lake.summary
    )
    target = ServingTarget.from_session(spark, lake.serving, database=serving_database(lake.root))
    target.replace(summary, "channel_summary")
    return target.read(spark, "channel_summary")


def serving_database(lake_root: str) -> str:
    """A catalog database name unique to one lake, for the catalog-table serving target."""
    import hashlib

    return "serving_" + hashlib.sha1(lake_root.encode("utf-8")).hexdigest()[:10]


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

# Integer text as DuckDB would read it, restricted to what Spark's cast accepts.
_INT = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS BIGINT) END"

POLL_ITEMS_SQL = r"""
gated AS (
    SELECT *,
           coalesce(len(items), 0) AS n_rows,
           coalesce(len(list_filter(items, lambda x: x.id IS NULL)), 0) AS null_ids,
           coalesce(len(list_filter(items, lambda x: coalesce(""" + _INT.format("x.statistics.viewCount") + r""" < 0, false))), 0) AS negative_views
    FROM video_polls
),
items AS (
    SELECT file_path, poll_id, polled_at, landed_at, n_rows, null_ids, negative_views,
           unnest(items) AS it, unnest(generate_series(0, len(items) - 1)) AS item_pos
    FROM gated
),
silver_all AS (
    SELECT it.id AS video_id, it.snippet.title AS title, it.snippet.channelId AS channel_id,
           it.snippet.channelTitle AS channel_title,
           TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) AS published_at,
           """ + _INT.format("it.statistics.viewCount") + r""" AS view_count,
           """ + _INT.format("it.statistics.likeCount") + r""" AS like_count,
           """ + _INT.format("it.statistics.commentCount") + r""" AS comment_count,
           file_path, poll_id, polled_at, landed_at, item_pos,
           n_rows > 0 AND null_ids = 0 AND negative_views = 0 AS passed
    FROM items
),
current AS (
    SELECT * FROM silver_all WHERE passed AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, file_path ASC, item_pos ASC) = 1
),
metrics AS (
    SELECT *, CASE WHEN view_count > 0 THEN (coalesce(like_count, 0) + coalesce(comment_count, 0)) / CAST(view_count AS DOUBLE) END AS engagement_rate,
           CAST(timezone('UTC', published_at) AS DATE) AS published_date
    FROM current
)
"""

_SILVER_COLS = (
    "video_id, title, channel_id, channel_title, published_at, view_count, like_count, comment_count, file_path, poll_id, polled_at"
)

VIDEOS_SILVER_SQL = "WITH " + POLL_ITEMS_SQL + f"SELECT {_SILVER_COLS} FROM silver_all"

VIDEO_QUALITY_GATE_SQL = (
    "WITH " + POLL_ITEMS_SQL
    + "SELECT file_path, n_rows, null_ids, negative_views, n_rows > 0 AND null_ids = 0 AND negative_views = 0 AS passed FROM gated"
)

CURRENT_VIDEOS_SQL = "WITH " + POLL_ITEMS_SQL + f"SELECT {_SILVER_COLS} FROM current"

VIDEO_METRICS_SQL = "WITH " + POLL_ITEMS_SQL + f"SELECT {_SILVER_COLS}, engagement_rate, published_date FROM metrics"

CHANNEL_METRICS_SQL = "WITH " + POLL_ITEMS_SQL + """
SELECT channel_id, channel_title, count(DISTINCT video_id) AS video_count, sum(view_count) AS total_views,
       sum(like_count) AS total_likes, sum(comment_count) AS total_comments, avg(view_count) AS avg_views,
       avg(engagement_rate) AS avg_engagement_rate
FROM metrics GROUP BY channel_id, channel_title
"""

DAILY_METRICS_SQL = "WITH " + POLL_ITEMS_SQL + """
SELECT published_date, count(DISTINCT video_id) AS video_count, sum(view_count) AS total_views,
       sum(like_count) AS total_likes, sum(comment_count) AS total_comments, avg(engagement_rate) AS avg_engagement_rate
FROM metrics GROUP BY published_date
"""

CHANNEL_SUMMARY_SQL = "WITH " + POLL_ITEMS_SQL + """
SELECT channel_id, channel_title, count(DISTINCT video_id) AS video_count, coalesce(sum(coalesce(view_count, 0)), 0) AS total_views,
       coalesce(sum(coalesce(like_count, 0)), 0) AS total_likes, coalesce(sum(coalesce(comment_count, 0)), 0) AS total_comments
FROM current GROUP BY channel_id, channel_title
"""

SEARCH_RESULT_IDS_SQL = """
SELECT DISTINCT CAST(poll_id AS BIGINT) AS poll_id, it.id.videoId AS video_id
FROM (SELECT poll_id, unnest(items) AS it FROM search_pages)
WHERE it.id.videoId IS NOT NULL AND it.id.videoId <> ''
"""

DETAILS_FOR_IDS_SQL = "WITH " + POLL_ITEMS_SQL + f""",
found AS ({SEARCH_RESULT_IDS_SQL})
SELECT {_SILVER_COLS} FROM silver_all s
WHERE EXISTS (SELECT 1 FROM found f WHERE f.poll_id = s.poll_id AND f.video_id = s.video_id)
"""

SNAPSHOT_LANDING_SQL = """
SELECT strftime(timezone('UTC', polled_at), '%Y%m%d_%H%M%S') AS snapshot, search_query, CAST(poll_id AS BIGINT) AS poll_id,
       CAST(coalesce(len(items), 0) AS BIGINT) AS n_items
FROM video_polls
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, file_path) = 1
"""

# Look-back as of the latest poll time: some file always landed before it unless all landed later.
LOOKBACK_VIDEOS_SQL = "WITH " + POLL_ITEMS_SQL + """,
poll_time AS (SELECT max(polled_at) AS t FROM video_polls),
latest AS (
    SELECT video_id, published_at FROM silver_all, poll_time
    WHERE video_id IS NOT NULL AND published_at IS NOT NULL AND published_at <= poll_time.t
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, file_path ASC, item_pos ASC) = 1
),
mode AS (SELECT EXISTS (SELECT 1 FROM video_polls, poll_time WHERE landed_at < poll_time.t) AS lookback)
SELECT video_id, published_at FROM latest, poll_time, mode
WHERE mode.lookback AND published_at >= poll_time.t - INTERVAL 35 MINUTE
UNION ALL
SELECT video_id, published_at FROM (
    SELECT video_id, published_at FROM latest ORDER BY published_at DESC, video_id ASC LIMIT 50
), mode WHERE NOT mode.lookback
"""

REJECTED_VIDEO_ITEMS_SQL = (
    "WITH " + POLL_ITEMS_SQL + r"""
SELECT file_path, item_pos + 1 AS item_no, poll_id, video_id, title, view_count,
       CASE WHEN video_id IS NULL THEN 'missing id' WHEN view_count < 0 THEN 'negative views' END AS reason,
       coalesce(video_id IN (SELECT video_id FROM silver_all WHERE passed AND video_id IS NOT NULL), false) AS in_silver
FROM silver_all WHERE NOT passed"""
)

VIDEO_VIEW_GROWTH_SQL = (
    "WITH " + POLL_ITEMS_SQL + r""",
snapshots AS (
    SELECT video_id, polled_at, max(view_count) AS views FROM silver_all
    WHERE passed AND video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL
),
spans AS (
    SELECT video_id, count(*) AS n_snapshots, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
           arg_min(views, polled_at) AS first_views, arg_max(views, polled_at) AS last_views
    FROM snapshots GROUP BY video_id
)
SELECT *, last_views - first_views AS views_gained,
       CASE WHEN n_snapshots > 1 THEN (last_views - first_views) / ((epoch_us(last_polled_at) - epoch_us(first_polled_at)) / 3.6e9) END AS views_per_hour
FROM spans"""
)

MISSING_VIDEO_DETAILS_SQL = """
WITH listed AS (SELECT poll_id, search_query, polled_at, unnest(items).id.videoId AS video_id FROM search_pages)
SELECT video_id, count(DISTINCT poll_id) AS n_polls, min(polled_at) AS first_found_at, max(polled_at) AS last_found_at,
       list_sort(list(DISTINCT search_query)) AS search_queries
FROM listed WHERE video_id <> '' AND NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(items).id AS id FROM video_polls) d WHERE d.id = listed.video_id
) GROUP BY video_id
"""
