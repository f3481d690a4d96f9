"""Exact deduplication by progressive refinement.

Rows are grouped by text length, then by the hash of a short prefix, then by the full hash. Each
level looks only at rows whose group of the level before has several members. Texts are hashed where
they are scanned and never shuffled: every level groups rows of a few dozen bytes with map-side
combining, so a text that a third of all rows repeat costs one partial row per task. Surviving groups
are marked in a small table that the next level's scan reads, so no level joins rows by length or prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom.llm.lookup import marked, marks_of
from wahlstrom.sources.files import read_table

PREFIX_CHARS = 256
#: Groups that are broadcast, the largest first. Any other holds at most this fraction of all rows.
LARGEST_GROUPS = 1000


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _length(text_col: str) -> Column:
    return F.octet_length(_text(text_col))


def _prefix(text_col: str) -> Column:
    return F.xxhash64(F.substring(_text(text_col), 1, PREFIX_CHARS))


def _several(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).count().where("count > 1")


def _surviving(docs: DataFrame, text_col: str) -> DataFrame:
    """Marks of the length and prefix hash pairs that several rows share."""
    n_bytes, prefix = _length(text_col).alias("n_bytes"), _prefix(text_col).alias("prefix")
    lengths = marks_of(_several(docs.select(n_bytes)), F.col("n_bytes"))
    same_length = marked(docs.select(text_col), lengths, _length(text_col))
    return marks_of(_several(same_length.select(n_bytes, prefix)), F.col("n_bytes"), F.col("prefix"))


def _read_in_full(docs: DataFrame, surviving: DataFrame, text_col: str, how: str = "left_semi") -> DataFrame:
    return marked(docs, surviving, _length(text_col), _prefix(text_col), how=how)


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that several rows hold: ``text_sha256``, ``keep_id``, ``group_size``.

    ``keep_id`` is the largest id of the group. NULL texts count as empty. A text is read in full
    if its length and prefix are marked; one marked by chance turns out to be single.
    """
    read = _read_in_full(docs, _surviving(docs, text_col), text_col)
    return (
        read.groupBy(full_hash(text_col).alias("text_sha256"))
        .agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def full_hash(text_col: str) -> Column:
    """SHA-256 of a text in UTF-8 as lowercase hex; NULL counts as empty."""
    return F.sha2(_text(text_col).cast("binary"), 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays. Rows that repeat that id as well share its
    verdict. A NULL id counts as the smallest, and a group with no other id keeps NULL. NULL texts
    count as empty texts.
    """
    hashed = docs.select(F.col(id_col), full_hash(text_col).alias("text_sha256"))
    groups = repeated_texts(docs, id_col, text_col)
    largest = groups.orderBy(F.desc("group_size")).limit(LARGEST_GROUPS).select("text_sha256", F.struct("keep_id", "group_size").alias("large"))
    rows = hashed.join(F.broadcast(largest), "text_sha256", "left")
    # Rows of the largest groups are done. They are spread by id, as a shorter hash that meets no group.
    meets = F.when(F.col("large").isNull(), F.col("text_sha256")).otherwise(F.hex(F.xxhash64(id_col)))
    others = groups.select(F.col("text_sha256").alias("group_sha256"), F.struct("keep_id", "group_size").alias("other"))
    own = F.coalesce("large", "other")
    found = rows.join(others, meets == F.col("group_sha256"), "left").withColumn("group", own)
    keep = F.when(F.col("group").isNull(), F.col(id_col)).otherwise(F.col("group.keep_id"))
    return found.select(
        id_col,
        keep.alias("keep_id"),
        F.coalesce("group.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_col).eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text: the one with the largest id, or one of the rows that repeat it.

    Texts outside the surviving groups are single and pass through without a shuffle. Which rows of the
    others stay is settled by ids and hashes alone. Whole rows are then spread by both, so copies of one
    text never meet in a task.
    """
    surviving = _surviving(docs, text_col)
    found = _read_in_full(docs, surviving, text_col)
    # Ids are compared inside a struct, where NULL equals NULL.
    rows = found.select(F.struct(F.col(id_col).alias("id")).alias("id"), full_hash(text_col).alias("sha256"), F.struct(*docs.columns).alias("row"))
    stay = rows.groupBy(F.col("sha256").alias("keep_sha256")).agg(F.struct(F.max("id.id").alias("id")).alias("keep_id"))
    kept = rows.join(stay, (F.col("id") == F.col("keep_id")) & (F.col("sha256") == F.col("keep_sha256")), "left_semi")
    return _read_in_full(docs, surviving, text_col, "left_anti").unionByName(kept.dropDuplicates(["id", "sha256"]).select("row.*"))


def run_exact_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_groups(read_table(spark, tables_root, "documents"))
