"""Incremental, restartable ingestion of landed files with Structured Streaming.

Landed files (rows of a landing table: one row per file, with its
``file_path``) are read as a file stream and processed in micro-batches with
``foreachBatch``. Exactly-once per file comes from three pieces:

* the stream checkpoint, so a restart resumes after the last committed batch;
* a *file ledger* table recording every processed ``file_path`` with its
  status and gate counts, so a file that shows up again (replayed or copied
  into the landing area twice) is skipped;
* batch-keyed silver partitions written with dynamic overwrite, so replaying
  the same batch id after a failure rewrites exactly the same partition
  instead of appending twice.

Partition keys combine a per-stream token (kept next to the checkpoint) with
the batch id, so a stream started from a fresh checkpoint never collides with
partitions written by an earlier stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.operators.relational import dedup_by_key
from wahlstrom.plans import parliament, schemas, video
from wahlstrom.sinks import writers
from wahlstrom.sources.files import in_fewer_tasks, read_table

BATCH_COLUMN = "ingest_batch"
DEFAULT_FILES_PER_TRIGGER = 1000
DOCUMENT_BYTES_PER_TRIGGER = 1 << 30


# --- file system helpers --------------------------------------------------------


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


path_exists = session.path_exists


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: directories as they are, a single file as an exact glob."""
    hpath, fs = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stripped = path.rstrip("/")
        return stripped[:-1] + "[" + stripped[-1] + "]"
    return path


def stream_token(spark: SparkSession, checkpoint: str) -> str:
    """The token of the stream behind ``checkpoint``: reused on restart, new for a new checkpoint."""
    token_path = checkpoint.rstrip("/") + "_token"
    if path_exists(spark, checkpoint.rstrip("/") + "/offsets") and path_exists(spark, token_path):
        return spark.read.text(token_path).first()[0]
    token = uuid.uuid4().hex[:12]
    spark.createDataFrame([(token,)], "value STRING").coalesce(1).write.mode("overwrite").text(token_path)
    return token


# --- ledger ---------------------------------------------------------------------

LEDGER_SCHEMA = schemas.columns(
    "file_path string, status string, n_rows bigint, null_ids bigint, negative_views bigint, ingest_batch string"
)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return writers.read_back(spark, path, LEDGER_SCHEMA)


def unseen_files(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files of a micro-batch not yet in the ledger; a file twice in one batch counts once.

    Only file paths are shuffled: the new paths are found with a key-only
    anti join against the ledger, then the batch is filtered by a semi join
    on them, which Spark broadcasts or shuffles by their size in bytes.
    The full-row deduplication runs only when a path really repeats within
    the batch, which happens only for files landed twice.
    """
    paths = batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("copies"))
    new = paths.join(ledger.select("file_path").distinct(), "file_path", "left_anti")
    fresh = batch.join(new.select("file_path"), "file_path", "left_semi")
    if new.where(F.col("copies") > 1).isEmpty():
        return fresh
    return dedup_by_key(fresh, ["file_path"], [F.col("landed_at").asc()])


def _write_batch(df: DataFrame, path: str, by: Sequence[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


# --- the incremental ingest ------------------------------------------------------


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    files_per_trigger: int | None = None,
    available_now: bool = True,
    stream: DataFrame | None = None,
):
    """Run ``process_batch`` once for every micro-batch of newly landed files.

    The stream watches ``landing`` (a folder of landed Parquet tables, or one
    such file) with the landing table's own schema and hands each batch with
    a key unique to this stream and batch (``<token>-<batch id>``), which
    batch writes use as their partition so a replayed batch rewrites the same
    partition. With ``available_now`` the stream processes what has landed
    and stops; otherwise the running query is returned. ``stream`` replaces
    the reader for files that are not Parquet.
    """
    session.prepare(spark)
    token = stream_token(spark, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, f"{token}-{batch_id:012d}")

    if stream is None:
        reader = spark.readStream.schema(spark.read.parquet(landing).schema).option("maxFilesPerTrigger", files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
        stream = reader.parquet(stream_source_path(spark, landing))
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- video ingest -----------------------------------------------------------------


@dataclass
class VideoIngest:
    """Locations of the video ingest: silver, file ledger and stream checkpoint.

    Compacted rows stand in a folder of their own, because streams watch silver for new files.
    """

    silver: str
    ledger: str
    checkpoint: str
    files_per_trigger: int | None = None

    @classmethod
    def under(cls, lake: str) -> "VideoIngest":
        lake = lake.rstrip("/")
        return cls(f"{lake}/silver/videos", f"{lake}/silver/video_file_ledger", f"{lake}/_checkpoints/video_ingest")

    @property
    def document_limit(self) -> dict[str, int]:
        """What a batch of documents may take. They are small, so by default their bytes count and not their number."""
        if self.files_per_trigger:
            return {"maxFilesPerTrigger": self.files_per_trigger}
        return {"maxBytesPerTrigger": DOCUMENT_BYTES_PER_TRIGGER}

    @property
    def compacted(self) -> str:
        return f"{self.silver}_compacted"

    @property
    def compactions(self) -> str:
        return f"{self.silver}_compactions"


SILVER_WITH_LINEAGE = StructType(
    list(schemas.VIDEOS_SILVER.fields)
    + list(schemas.columns(f"landed_at timestamp, item_pos int, search_query string, {BATCH_COLUMN} string").fields)
)


def process_video_batch(batch: DataFrame, batch_key: str, target: VideoIngest) -> bool:
    """Gate, append and record one micro-batch of landed poll files.

    Returns whether the batch has passing files, and so whether silver changed. The ledger answers
    that, so a batch replayed after a failure says the same although its files are known already.
    """
    spark = batch.sparkSession
    fresh = unseen_files(batch, read_ledger(spark, target.ledger))
    gated = video.gate_files(fresh).withColumn(
        "status",
        F.when(F.col("n_rows") == 0, F.lit("empty")).when(F.col("passed"), F.lit("passed")).otherwise(F.lit("rejected")),
    ).persist()
    try:
        passing = gated.where(F.col("status") == "passed").drop("n_rows", "null_ids", "negative_views", "passed", "status")
        if not passing.select("file_path").isEmpty():
            rows = video.videos_silver(passing, with_lineage=True).withColumn(BATCH_COLUMN, F.lit(batch_key))
            _write_batch(rows, target.silver, [BATCH_COLUMN])
        records = gated.select(
            "file_path", "status", "n_rows", "null_ids", "negative_views", F.lit(batch_key).alias(BATCH_COLUMN)
        )
        _write_batch(records, target.ledger, [BATCH_COLUMN])
        own = read_ledger(spark, target.ledger).where((F.col(BATCH_COLUMN) == batch_key) & (F.col("status") == "passed"))
        return not own.isEmpty()
    finally:
        gated.unpersist()


VIDEO_COMPACTIONS = schemas.columns("replaced string, compaction string")


def _batches_to_compact(spark: SparkSession, target: VideoIngest) -> DataFrame:
    """Finished batches of silver that no compaction has replaced."""
    finished = read_ledger(spark, target.ledger).where("status = 'passed'").select(BATCH_COLUMN).distinct()
    if not path_exists(spark, target.compactions):
        return finished
    replaced = writers.read_back(spark, target.compactions, VIDEO_COMPACTIONS).select(F.col("replaced").alias(BATCH_COLUMN))
    return finished.join(replaced, BATCH_COLUMN, "left_anti")


def _video_rows(spark: SparkSession, target: VideoIngest) -> DataFrame:
    """Silver with ``data_file``, the file that holds a row. Files of replaced batches are not read."""
    names = SILVER_WITH_LINEAGE.names
    data_file = F.col("_metadata.file_path").alias("data_file")
    rows = spark.read.schema(SILVER_WITH_LINEAGE).parquet(target.silver).select(*names, data_file)
    if not path_exists(spark, target.compactions):
        return rows
    recent = rows.join(_batches_to_compact(spark, target), BATCH_COLUMN, "left_semi")
    with_key = StructType([*SILVER_WITH_LINEAGE.fields, VIDEO_COMPACTIONS["compaction"]])
    compacted = spark.read.schema(with_key).parquet(target.compacted).select(*names, "compaction", data_file)
    listed = writers.read_back(spark, target.compactions, VIDEO_COMPACTIONS).select("compaction").distinct()
    return recent.unionByName(compacted.join(listed, "compaction", "left_semi").drop("compaction"))


def read_video_silver(spark: SparkSession, target: VideoIngest, with_lineage: bool = False) -> DataFrame:
    schema = SILVER_WITH_LINEAGE if with_lineage else schemas.VIDEOS_SILVER
    if not path_exists(spark, target.silver):
        return spark.createDataFrame([], schema)
    return sql.project(_video_rows(spark, target), sql.columns_of(schema))


def compact_video_silver(spark: SparkSession, target: VideoIngest) -> DataFrame:
    """Merge the files of all batches since the last compaction into few large ones, and report them.

    Every row is written anew once, however often this runs. One last write lists the batches that
    the new files replace, so a stop before leaves the old files in force and one after the new ones.
    Replaced files stay until the lake's retention removes them.
    """
    batches = _batches_to_compact(spark, target)
    if path_exists(spark, target.silver) and not batches.isEmpty():
        key = F.lit(f"compact-{uuid.uuid4().hex[:12]}").alias("compaction")
        rows = spark.read.schema(SILVER_WITH_LINEAGE).parquet(target.silver).join(batches, BATCH_COLUMN, "left_semi")
        _write_batch(rows.select("*", key).hint("rebalance"), target.compacted, ["compaction"])
        _write_batch(batches.select(F.col(BATCH_COLUMN).alias("replaced"), key).coalesce(1), target.compactions, ["compaction"])
    return video_files_report(spark, target)


def video_files_report(spark: SparkSession, target: VideoIngest) -> DataFrame:
    """Rows and data files of every day of polls in video silver."""
    if path_exists(spark, target.silver):
        rows = _video_rows(spark, target)
    else:
        rows = spark.createDataFrame([], SILVER_WITH_LINEAGE).withColumn("data_file", F.lit(""))
    return rows.groupBy(F.to_date("polled_at").alias("polled_on")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("data_file").alias("n_files")
    )


def run_video_ingest_stream(
    spark: SparkSession,
    landing: str,
    target: VideoIngest,
    on_commit: Callable[[SparkSession], None] | None = None,
    available_now: bool = True,
):
    """Start (or resume) the video ingest over the landing area.

    ``on_commit`` runs after every batch in which at least one file passed.
    """

    def process(batch: DataFrame, key: str) -> None:
        if process_video_batch(batch, key, target) and on_commit is not None:
            on_commit(batch.sparkSession)

    return incremental_ingest(spark, landing, target.checkpoint, process, target.files_per_trigger, available_now)


def ingest_video_documents(spark: SparkSession, landing: str, target: VideoIngest) -> None:
    """Ingest poll responses that landed as JSON documents (see ``video.land_snapshots``).

    A document is known by its folder, which names its snapshot and poll, so one that lands again is
    not ingested twice. Fields that a document lacks are NULL.
    """
    documents = (
        spark.readStream.schema(video.ENVELOPE_SCHEMA_DDL)
        .options(**target.document_limit)
        .json(landing)
        .withColumn("file_path", F.regexp_extract("_metadata.file_path", r"([^/]*/[^/]*)/[^/]*$", 1))
        .withColumn("landed_at", F.col("_metadata.file_modification_time"))
    )

    def process(batch: DataFrame, key: str) -> None:
        process_video_batch(in_fewer_tasks(batch), key, target)

    incremental_ingest(spark, landing, target.checkpoint, process, stream=documents)


# --- gold refresh -------------------------------------------------------------------


@dataclass
class ChannelGold:
    """Channel summary gold table and its serving target."""

    gold: str
    target: object
    table: str = "channel_summary"


def refresh_channel_gold(spark: SparkSession, ingest: VideoIngest, gold: ChannelGold) -> None:
    """Recompute the channel summary over all silver, write gold, then replace the serving table.

    If the serving table can't be replaced, gold gets its previous rows back and the failure goes
    on, so the batch runs again and publishes both.
    """
    summary = video.channel_summary(video.current_videos(read_video_silver(spark, ingest, with_lineage=True)))
    before = None
    if path_exists(spark, gold.gold):
        before = writers.write_and_read(writers.read_back(spark, gold.gold, schemas.CHANNEL_SUMMARY), gold.gold + "_before")
    writers.parquet_overwrite(summary, gold.gold)
    try:
        gold.target.replace(writers.read_back(spark, gold.gold, schemas.CHANNEL_SUMMARY), gold.table)
    except Exception:
        writers.parquet_overwrite(before if before is not None else summary.limit(0), gold.gold)
        raise


# --- parliamentary ingest -------------------------------------------------------------


@dataclass
class ActivityIngest:
    """Locations of the parliamentary ingest: three silver tables, ledger, compactions, checkpoint.

    Silver is written in batches. A batch counts once the ledger (or, for a compaction, its list)
    has it, so readers see a file's rows in all three tables or in none.
    """

    silver: str
    descriptors: str
    procedures: str
    ledger: str
    compactions: str
    checkpoint: str
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER

    @classmethod
    def under(cls, lake: str) -> "ActivityIngest":
        lake = lake.rstrip("/")
        return cls(
            f"{lake}/silver/activities",
            f"{lake}/silver/activity_descriptors",
            f"{lake}/silver/activity_procedures",
            f"{lake}/silver/activity_file_ledger",
            f"{lake}/silver/activity_compactions",
            f"{lake}/_checkpoints/activity_ingest",
        )

    @property
    def tables(self) -> dict[str, tuple[str, StructType]]:
        return {
            "activities": (self.silver, schemas.ACTIVITIES_SILVER),
            "activity_descriptors": (self.descriptors, schemas.ACTIVITY_DESCRIPTORS),
            "activity_procedures": (self.procedures, schemas.ACTIVITY_PROCEDURES),
        }


COMPACTION_SCHEMA = schemas.columns("year int, month int, replaced string, ingest_batch string")
MONTH_BATCH = ["year", "month", BATCH_COLUMN]


def process_activity_batch(batch: DataFrame, batch_key: str, target: ActivityIngest) -> None:
    """Flatten one batch of new document files into the three silver tables."""
    spark = batch.sparkSession
    fresh = unseen_files(batch, read_ledger(spark, target.ledger)).persist()
    try:
        key = F.lit(batch_key).alias(BATCH_COLUMN)
        flattened = (parliament.activities_silver, parliament.activity_descriptors, parliament.activity_procedures)
        for flatten, (path, _) in zip(flattened, target.tables.values(), strict=True):
            _write_batch(flatten(fresh).select("*", key).hint("rebalance", "year", "month"), path, MONTH_BATCH)
        n_docs = F.when(F.col("documents").isNull(), F.lit(0)).otherwise(F.size("documents")).cast("bigint")
        records = fresh.select(
            "file_path",
            F.when(n_docs == 0, F.lit("empty")).otherwise(F.lit("passed")).alias("status"),
            n_docs.alias("n_rows"),
            F.lit(None).cast("bigint").alias("null_ids"),
            F.lit(None).cast("bigint").alias("negative_views"),
            key,
        )
        _write_batch(records, target.ledger, [BATCH_COLUMN])
    finally:
        fresh.unpersist()


def _live_rows(spark: SparkSession, target: ActivityIngest, name: str) -> DataFrame:
    """Rows of one silver table in finished batches that no compaction has replaced.

    They keep their batch and have ``data_file``, the file that holds them. Only partition columns are
    compared with the lists of batches, which are short.
    """
    path, schema = target.tables[name]
    with_batch = StructType([*schema.fields, *schemas.columns(f"{BATCH_COLUMN} string").fields])
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_batch).withColumn("data_file", F.lit(""))
    rows = spark.read.schema(with_batch).parquet(path).select(*with_batch.names, F.col("_metadata.file_path").alias("data_file"))
    finished = read_ledger(spark, target.ledger).select(BATCH_COLUMN)
    if not path_exists(spark, target.compactions):
        return rows.join(finished.distinct(), BATCH_COLUMN, "left_semi")
    compactions = writers.read_back(spark, target.compactions, COMPACTION_SCHEMA)
    replaced = compactions.select("year", "month", F.col("replaced").alias(BATCH_COLUMN)).distinct()
    finished = finished.union(compactions.select(BATCH_COLUMN)).distinct()
    return rows.join(finished, BATCH_COLUMN, "left_semi").join(replaced, MONTH_BATCH, "left_anti")


def read_activity_silver(spark: SparkSession, target: ActivityIngest) -> tuple[DataFrame, DataFrame, DataFrame]:
    activities, descriptors, procedures = (
        _live_rows(spark, target, name).select(*schema.names) for name, (_, schema) in target.tables.items()
    )
    return activities, descriptors, procedures


def compact_activity_silver(spark: SparkSession, target: ActivityIngest) -> DataFrame:
    """Write every load month of the three silver tables anew as one file each, and report them.

    The new files form a batch of their own. One last write lists it with the batches it replaces,
    so a stop before leaves the old files in force and one after leaves the new ones. Replaced files
    stay until the lake's retention removes them.
    """
    key = f"compact-{uuid.uuid4().hex[:12]}"
    replaced = []
    for name, (path, schema) in target.tables.items():
        rows = _live_rows(spark, target, name)
        replaced.append(rows.select(*MONTH_BATCH))
        whole_months = rows.select(*schema.names, F.lit(key).alias(BATCH_COLUMN)).repartition("year", "month")
        _write_batch(whole_months, path, MONTH_BATCH)
    old = replaced[0].union(replaced[1]).union(replaced[2]).distinct().withColumnRenamed(BATCH_COLUMN, "replaced")
    _write_batch(old.select("*", F.lit(key).alias(BATCH_COLUMN)).coalesce(1), target.compactions, [BATCH_COLUMN])
    return activity_files_report(spark, target)


def activity_files_report(spark: SparkSession, target: ActivityIngest) -> DataFrame:
    """Rows and data files of every load month in the three silver tables."""
    reports = [
        _live_rows(spark, target, name)
        .groupBy(F.lit(name).alias("table_name"), "year", "month")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("data_file").alias("n_files"))
        for name in target.tables
    ]
    return reports[0].union(reports[1]).union(reports[2])


def refresh_parliament(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """End-to-end job over landed files: silver, gold, cleaned children, summary and reports.

    Silver takes in the files that neither an earlier refresh nor the ingest stream has recorded.
    """
    session.prepare(spark)
    target = ActivityIngest.under(lake)
    process_activity_batch(files, f"refresh-{uuid.uuid4().hex[:12]}", target)
    return parliament.refresh_gold(*read_activity_silver(spark, target), parliament.ParliamentLake(lake))


def run_activity_ingest_stream(spark: SparkSession, landing: str, target: ActivityIngest, available_now: bool = True):
    """Start (or resume) the parliamentary ingest over the landing area."""

    def process(batch: DataFrame, key: str) -> None:
        process_activity_batch(batch, key, target)

    return incremental_ingest(spark, landing, target.checkpoint, process, target.files_per_trigger, available_now)


# --- runs over a folder of landed tables -------------------------------------------------


def run_video_ingest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ingest the landed poll files of ``tables_root`` into a new lake and return silver."""
    target = VideoIngest.under(session.run_lake(spark, tables_root, "video_ingest"))
    run_video_ingest_stream(spark, session.table_path(tables_root, "video_polls"), target)
    return read_video_silver(spark, target)


def run_gold_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ingest with a channel-summary refresh after every batch; return the published gold."""
    from wahlstrom.sinks.serving import ServingTarget

    lake = session.run_lake(spark, tables_root, "gold_refresh")
    ingest = VideoIngest.under(lake)
    serving = ServingTarget.from_session(spark, f"{lake}/serving", database=video.serving_database(lake))
    gold = ChannelGold(f"{lake}/gold/channel_summary", serving)
    run_video_ingest_stream(
        spark, session.table_path(tables_root, "video_polls"), ingest, on_commit=lambda s: refresh_channel_gold(s, ingest, gold)
    )
    if not path_exists(spark, gold.gold):
        return spark.createDataFrame([], schemas.CHANNEL_SUMMARY)
    return writers.read_back(spark, gold.gold, schemas.CHANNEL_SUMMARY)


def run_activity_ingest(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ingest the landed document files of ``tables_root`` into a new lake and return activity silver."""
    target = ActivityIngest.under(session.run_lake(spark, tables_root, "activity_ingest"))
    run_activity_ingest_stream(spark, session.table_path(tables_root, "activity_files"), target)
    return read_activity_silver(spark, target)[0]


def run_parliament_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    """Bring the parliamentary tables up to date with all landed files; return the monthly summary."""
    files = read_table(session.prepare(spark), tables_root, "activity_files")
    return refresh_parliament(spark, files, session.run_lake(spark, tables_root, "parliament_refresh"))


def run_activity_compaction(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ingest the landed document files, then merge each load month into one file per table."""
    target = ActivityIngest.under(session.run_lake(spark, tables_root, "activity_compaction"))
    run_activity_ingest_stream(spark, session.table_path(tables_root, "activity_files"), target)
    return compact_activity_silver(spark, target)


def run_video_compaction(spark: SparkSession, tables_root: str) -> DataFrame:
    """Ingest the landed poll files, then merge the small files of all batches."""
    target = VideoIngest.under(session.run_lake(spark, tables_root, "video_compaction"))
    run_video_ingest_stream(spark, session.table_path(tables_root, "video_polls"), target)
    return compact_video_silver(spark, target)


def run_video_refresh(spark: SparkSession, tables_root: str) -> DataFrame:
    """Land every poll as a JSON document, ingest the documents and publish the channel summary."""
    from wahlstrom.sinks.serving import ServingTarget

    polls = read_table(session.prepare(spark), tables_root, "video_polls")
    lake = session.run_lake(spark, tables_root, "video_refresh")
    landing = video.VideoLake(lake).landing
    video.land_snapshots(video.snapshot_envelopes(polls), landing)
    target = VideoIngest.under(lake)
    if path_exists(spark, landing):
        ingest_video_documents(spark, landing, target)
    serving = ServingTarget.from_session(spark, f"{lake}/serving", database=video.serving_database(lake))
    refresh_channel_gold(spark, target, ChannelGold(f"{lake}/gold/channel_summary", serving))
    silver = read_video_silver(spark, target, with_lineage=True)
    names = [c for c in schemas.VIDEOS_SILVER.names if c not in ("file_path", "poll_id", "polled_at")]
    return silver.select(*names, "poll_id", "search_query", F.date_format("polled_at", video.SNAPSHOT_FORMAT).alias("snapshot"))


# --- reference SQL (DuckDB, over the landed tables as views) ------------------------

# Final silver of the video ingest: the silver rows of every file that passes the gate.
VIDEO_INGEST_SQL = (
    "WITH " + video.POLL_ITEMS_SQL
    + "SELECT video_id, title, channel_id, channel_title, published_at, view_count, like_count, comment_count,"
    " file_path, poll_id, polled_at FROM silver_all WHERE passed"
)

# Final activity silver of the parliamentary ingest: every landed file flattened once.
ACTIVITY_INGEST_SQL = parliament.ACTIVITIES_SILVER_SQL

# Published gold after the last batch: the channel summary over all ingested silver.
GOLD_REFRESH_SQL = video.CHANNEL_SUMMARY_SQL

