"""Monthly activity series: parliamentary and video activity side by side.

Both sides are aggregated to one row per month first (partial aggregation,
one shuffle each), then joined on the month with a full outer join. Only the
resulting monthly series, a few hundred rows at most, is ever ordered by a
window without partition columns: relative indices, lags and moving averages
run over that small table, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.functions.columns import round_half_away
from wahlstrom.operators import windows
from wahlstrom.operators.quality import describe_table
from wahlstrom.plans import elections, parliament, schemas, video
from wahlstrom.sinks import writers
from wahlstrom.sinks.serving import ServingTarget
from wahlstrom.sources.files import read_table

SERIES_TABLE = "political_activity_timeseries"
VOTE_SHARE_TABLE = "constituency_vote_shares"
VOTE_SHARE_EXPORT = schemas.columns(
    "bundesland string, wahljahr int, partei string, wahlkreis_id int, wahlkreis_name string, vote_share double"
)


def monthly_activities(gold: DataFrame) -> DataFrame:
    """Activity counts per calendar month of ``datum`` (undated activities are left out)."""
    return (
        gold.where(F.col("datum").isNotNull())
        .groupBy(F.trunc("datum", "month").alias("month_start"))
        .agg(
            F.count_distinct("activity_id").alias("activity_count"),
            F.count_distinct("person_id").alias("active_person_count"),
            F.count_distinct("aktivitaetsart").alias("activity_type_count"),
        )
    )


def monthly_videos(metrics: DataFrame) -> DataFrame:
    """Video counts and zero-filled totals per calendar month of publication."""
    return (
        metrics.where(F.col("published_date").isNotNull())
        .groupBy(F.trunc("published_date", "month").alias("month_start"))
        .agg(
            F.count_distinct("video_id").alias("video_count"),
            F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views"),
            F.sum(F.coalesce("like_count", F.lit(0))).alias("total_likes"),
            F.sum(F.coalesce("comment_count", F.lit(0))).alias("total_comments"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
        )
    )


def activity_timeseries(gold: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per month with activity on either side; indices relative to the busiest month."""
    joined = monthly_activities(gold).join(monthly_videos(metrics), "month_start", "full_outer")
    whole = Window.partitionBy()
    zero = F.lit(0)
    filled = joined.select(
        "month_start",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("activity_count", "active_person_count", "activity_type_count")],
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("video_count", "total_views", "total_likes", "total_comments")],
        "avg_engagement_rate",
    )
    top_a = F.max("activity_count").over(whole)
    top_v = F.max("video_count").over(whole)
    return filled.select(
        *[c for c in filled.columns],
        F.when(top_a > 0, F.col("activity_count") * 100.0 / top_a).otherwise(F.lit(0.0)).alias("bundestag_activity_index"),
        F.when(top_v > 0, F.col("video_count") * 100.0 / top_v).otherwise(F.lit(0.0)).alias("youtube_activity_index"),
        F.log1p(F.col("video_count").cast("double")).alias("log_video_count"),
    )


def activity_month_over_month(series: DataFrame) -> DataFrame:
    """Index and its change against the previous month present in the series."""
    indices = ["bundestag_activity_index", "youtube_activity_index"]
    lagged = windows.lag_series(series, [F.col("month_start")], indices, suffix="_prev")
    return lagged.select(
        "month_start",
        round_half_away("bundestag_activity_index").alias("bundestag_index"),
        round_half_away(F.col("bundestag_activity_index") - F.col("bundestag_activity_index_prev")).alias("bundestag_change"),
        round_half_away("youtube_activity_index").alias("youtube_index"),
        round_half_away(F.col("youtube_activity_index") - F.col("youtube_activity_index_prev")).alias("youtube_change"),
    )


def activity_moving_average(series: DataFrame, n: int = 3) -> DataFrame:
    """Trailing mean of both indices over this month and the ``n - 1`` months before it in the series."""
    indices = ["bundestag_activity_index", "youtube_activity_index"]
    averaged = windows.moving_average(series, [F.col("month_start")], indices, n=n, suffix="_avg")
    return averaged.select(
        "month_start",
        round_half_away("bundestag_activity_index").alias("bundestag_index"),
        round_half_away("bundestag_activity_index_avg").alias(f"bundestag_{n}m_avg"),
        round_half_away("youtube_activity_index").alias("youtube_index"),
        round_half_away("youtube_activity_index_avg").alias(f"youtube_{n}m_avg"),
    )


def _top_months(series: DataFrame, index: str, cols: list[str], k: int) -> DataFrame:
    rounded = series.select("month_start", round_half_away(index).alias(index), *cols)
    order = [F.col(index).desc(), F.col("month_start").asc()]
    top = rounded.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "month_start", index, *cols)


def top_parliament_months(series: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` months with the highest rounded parliamentary index."""
    return _top_months(series, "bundestag_activity_index", ["activity_count", "active_person_count"], k)


def top_video_months(series: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` months with the highest rounded video index."""
    return _top_months(
        series, "youtube_activity_index", ["video_count", "total_views", "total_likes", "total_comments"], k
    )


def video_peak_topics(months: DataFrame, gold: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Subjects of parliamentary activity in the given months (``month_start``, ``pos``).

    Both gold tables are partitioned by year and month, and Spark reads only the partitions of those months.
    """
    # The comparison tells the planner that there are few months, which is when it prunes.
    months = months.where(F.col("pos") > 0).select("month_start", F.col("pos").alias("video_pos"), F.year("month_start").alias("year"), F.month("month_start").alias("month"))
    totals = gold.join(F.broadcast(months), ["year", "month"]).groupBy("month_start").agg(F.count("*").alias("total"))
    named = descriptors.where(F.col("descriptor_name").isNotNull()).join(F.broadcast(months), ["year", "month"])
    subjects = named.groupBy("month_start", "video_pos", "descriptor_name").agg(F.count_distinct("activity_id").alias("n_activities"))
    rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.col("n_activities").desc()))
    return subjects.join(totals, "month_start", "left").select(
        "month_start", "video_pos", "descriptor_name", "n_activities", (100.0 * F.col("n_activities") / F.col("total")).alias("share_pct"), rank.alias("rang")
    )


def describe_series(spark: SparkSession, series: DataFrame) -> DataFrame:
    """Column names and types of the series table."""
    return describe_table(spark, series)


def typed_series_export(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV export of the series read back as text and typed."""
    text = spark.read.options(header=True, inferSchema=False).csv(path)
    return sql.project(
        text, [f"CAST({sql.ident(f.name)} AS {f.dataType.simpleString()}) AS {sql.ident(f.name)}" for f in schemas.ACTIVITY_TIMESERIES.fields]
    )


def typed_vote_share_export(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.options(header=True, inferSchema=False).csv(path)
    return sql.project(text, sql.cast_to(VOTE_SHARE_EXPORT))


def publish_serving_tables(
    spark: SparkSession, series: DataFrame, shares: DataFrame, exports: str, target: ServingTarget
) -> tuple[DataFrame, DataFrame]:
    """Export both tables as header CSV, load the typed exports into serving, read both back."""
    writers.csv_export(series, f"{exports}/{SERIES_TABLE}")
    writers.csv_export(shares, f"{exports}/{VOTE_SHARE_TABLE}")
    target.replace(typed_series_export(spark, f"{exports}/{SERIES_TABLE}"), SERIES_TABLE)
    target.replace(typed_vote_share_export(spark, f"{exports}/{VOTE_SHARE_TABLE}"), VOTE_SHARE_TABLE)
    return target.read(spark, SERIES_TABLE), target.read(spark, VOTE_SHARE_TABLE)


# --- runs over a folder of landed tables -------------------------------------


def series_from_tables(spark: SparkSession, tables_root: str) -> DataFrame:
    """The monthly series computed from landed activity files and video polls."""
    session.prepare(spark)
    gold = parliament.activities_gold(parliament.activities_silver(read_table(spark, tables_root, "activity_files")))
    polls = read_table(spark, tables_root, "video_polls")
    metrics = video.video_metrics(video.current_videos(video.ingested_silver(polls)))
    return activity_timeseries(gold, metrics)


def run_activity_timeseries(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = session.run_lake(spark, tables_root, "activity_timeseries")
    return writers.write_and_read(series_from_tables(spark, tables_root), f"{lake}/gold/activity_timeseries")


def run_activity_month_over_month(spark: SparkSession, tables_root: str) -> DataFrame:
    return activity_month_over_month(series_from_tables(spark, tables_root))


def run_activity_moving_average(spark: SparkSession, tables_root: str) -> DataFrame:
    return activity_moving_average(series_from_tables(spark, tables_root))


def run_top_parliament_months(spark: SparkSession, tables_root: str) -> DataFrame:
    return top_parliament_months(series_from_tables(spark, tables_root))


def run_top_video_months(spark: SparkSession, tables_root: str) -> DataFrame:
    return top_video_months(series_from_tables(spark, tables_root))


def run_video_peak_topics(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write parliamentary gold by month, then read the months of the most active video months back from it."""
    lake = parliament.ParliamentLake(session.run_lake(spark, tables_root, "video_peak_topics"))
    files = read_table(session.prepare(spark), tables_root, "activity_files")
    by_month = ["year", "month"]
    gold = writers.write_and_read(parliament.activities_gold(parliament.activities_silver(files)), lake.gold, by=by_month)
    children = parliament.activity_children_gold(parliament.activity_descriptors(files), gold)
    descriptors = writers.write_and_read(children, lake.descriptors_gold, by=by_month)
    metrics = video.video_metrics(video.current_videos(video.ingested_silver(read_table(spark, tables_root, "video_polls"))))
    months = writers.write_and_read(top_video_months(activity_timeseries(gold, metrics)), f"{lake.root}/reports/top_video_months")
    return video_peak_topics(months, gold, descriptors)


def run_describe_series(spark: SparkSession, tables_root: str) -> DataFrame:
    return describe_series(spark, series_from_tables(spark, tables_root))


def run_publish_serving_tables(spark: SparkSession, tables_root: str) -> DataFrame:
    lake = session.run_lake(spark, tables_root, "publish_serving_tables")
    series = writers.write_and_read(series_from_tables(spark, tables_root), f"{lake}/gold/activity_timeseries")
    sheets = read_table(spark, tables_root, "constituency_sheets")
    codes = read_table(spark, tables_root, "party_codes")
    shares = elections.vote_share_table(elections.constituency_votes_long(elections.latest_sheets(sheets), codes))
    target = ServingTarget.from_session(spark, f"{lake}/serving", database=video.serving_database(lake))
    served, _ = publish_serving_tables(spark, series, shares, f"{lake}/exports", target)
    return served


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

SERIES_CTE_SQL = (
    parliament.ACTIVITY_DOCS_SQL
    + ","
    + video.POLL_ITEMS_SQL
    + """,
act AS (
    SELECT CAST(date_trunc('month', datum) AS DATE) AS month_start, count(DISTINCT activity_id) AS activity_count,
           count(DISTINCT person_id) AS active_person_count, count(DISTINCT aktivitaetsart) AS activity_type_count
    FROM gold WHERE datum IS NOT NULL GROUP BY 1
),
vid AS (
    SELECT CAST(date_trunc('month', published_date) AS DATE) AS month_start, count(DISTINCT video_id) AS video_count,
           sum(coalesce(view_count, 0)) AS total_views, sum(coalesce(like_count, 0)) AS total_likes,
           sum(coalesce(comment_count, 0)) AS total_comments, avg(engagement_rate) AS avg_engagement_rate
    FROM metrics WHERE published_date IS NOT NULL GROUP BY 1
),
joined AS (
    SELECT coalesce(a.month_start, v.month_start) AS month_start,
           CAST(coalesce(activity_count, 0) AS BIGINT) AS activity_count,
           CAST(coalesce(active_person_count, 0) AS BIGINT) AS active_person_count,
           CAST(coalesce(activity_type_count, 0) AS BIGINT) AS activity_type_count,
           CAST(coalesce(video_count, 0) AS BIGINT) AS video_count,
           CAST(coalesce(total_views, 0) AS BIGINT) AS total_views,
           CAST(coalesce(total_likes, 0) AS BIGINT) AS total_likes,
           CAST(coalesce(total_comments, 0) AS BIGINT) AS total_comments,
           avg_engagement_rate
    FROM act a FULL OUTER JOIN vid v ON a.month_start = v.month_start
),
series AS (
    SELECT *,
           CASE WHEN max(activity_count) OVER () > 0 THEN activity_count * CAST(100.0 AS DOUBLE) / max(activity_count) OVER () ELSE 0.0 END AS bundestag_activity_index,
           CASE WHEN max(video_count) OVER () > 0 THEN video_count * CAST(100.0 AS DOUBLE) / max(video_count) OVER () ELSE 0.0 END AS youtube_activity_index,
           ln(1 + CAST(video_count AS DOUBLE)) AS log_video_count
    FROM joined
)
"""
)

ACTIVITY_TIMESERIES_SQL = "WITH " + SERIES_CTE_SQL + "SELECT * FROM series"

ACTIVITY_MONTH_OVER_MONTH_SQL = "WITH " + SERIES_CTE_SQL + """
SELECT month_start,
       round(bundestag_activity_index, 2) AS bundestag_index,
       round(bundestag_activity_index - lag(bundestag_activity_index) OVER (ORDER BY month_start), 2) AS bundestag_change,
       round(youtube_activity_index, 2) AS youtube_index,
       round(youtube_activity_index - lag(youtube_activity_index) OVER (ORDER BY month_start), 2) AS youtube_change
FROM series
"""

ACTIVITY_MOVING_AVERAGE_SQL = "WITH " + SERIES_CTE_SQL + """
SELECT month_start,
       round(bundestag_activity_index, 2) AS bundestag_index,
       round(avg(bundestag_activity_index) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS bundestag_3m_avg,
       round(youtube_activity_index, 2) AS youtube_index,
       round(avg(youtube_activity_index) OVER (ORDER BY month_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2) AS youtube_3m_avg
FROM series
"""

TOP_PARLIAMENT_MONTHS_SQL = "WITH " + SERIES_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY round(bundestag_activity_index, 2) DESC, month_start) AS INTEGER) AS pos,
       month_start, round(bundestag_activity_index, 2) AS bundestag_activity_index, activity_count, active_person_count
FROM series ORDER BY pos LIMIT 5
"""

TOP_VIDEO_MONTHS_SQL = "WITH " + SERIES_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY round(youtube_activity_index, 2) DESC, month_start) AS INTEGER) AS pos,
       month_start, round(youtube_activity_index, 2) AS youtube_activity_index, video_count, total_views, total_likes,
       total_comments
FROM series ORDER BY pos LIMIT 5
"""

DESCRIBE_SERIES_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS pos, column_name AS col_name, lower(column_type) AS data_type"
    " FROM (DESCRIBE (WITH " + SERIES_CTE_SQL + " SELECT * FROM series))"
)

VIDEO_PEAK_TOPICS_SQL = "WITH months AS (" + TOP_VIDEO_MONTHS_SQL + "), gold AS (" + parliament.ACTIVITIES_GOLD_SQL + "), descriptors AS (" + (
    parliament.ACTIVITY_DESCRIPTORS_GOLD_SQL + """),
counts AS (
    SELECT month_start, pos, descriptor_name, count(DISTINCT activity_id) AS n
    FROM months JOIN descriptors d ON d.year = year(month_start) AND d.month = month(month_start)
    WHERE descriptor_name IS NOT NULL GROUP BY ALL
),
totals AS (SELECT month_start, count(*) AS total FROM months JOIN gold g ON g.year = year(month_start) AND g.month = month(month_start) GROUP BY ALL)
SELECT month_start, pos AS video_pos, descriptor_name, n AS n_activities, 100.0 * n / total AS share_pct,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY n DESC) AS INTEGER) AS rang
FROM counts JOIN totals USING (month_start)
""")
