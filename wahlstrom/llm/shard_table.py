"""Placing rows on shards with a permutation-filled lookup table.

Each shard ranks all slots of a table of prime size by its own permutation. The shards take turns, and
in its turn a shard claims the free slot that it prefers most, until the table is full. So every shard
has its share of slots to within one, and adding or removing a shard moves little else. A row's
shard is one lookup by the hash of its key.

The table has a fixed number of slots, whatever the number of rows, so it can always be broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom.sources.files import read_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the position of its shard in ``shards``.

    ``slots`` must be prime, so that every offset and step visits all slots. Shards take turns in the
    order of their names, whatever order they are given in.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    turns = sorted(range(len(shards)), key=shards.__getitem__)
    place = {i: zlib.crc32(shards[i].encode()) % slots for i in turns}
    step = {i: zlib.crc32(b"step " + shards[i].encode()) % (slots - 1) + 1 for i in turns}
    owner = [-1] * slots
    free = slots
    while free:
        for i in turns[:free]:
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            owner[place[i]] = i
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``slot`` and ``shard``, one row per slot."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    owned = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return owned.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place_rows(rows: DataFrame, keys: Sequence[str], shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, looked up by the hash of the key columns.

    Rows with equal keys share a shard. NULL keys hash like any other value. Rows are not shuffled.
    Choose keys that spread: a key with a third of all rows puts a third of them on one shard.
    Columns already called ``slot`` or ``shard`` are replaced, unless they are keys.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    table = slot_table(rows.sparkSession, shards, slots).toDF("__slot", "__shard")
    placed = rows.withColumn("__own", slot).join(F.broadcast(table), F.col("__own") == F.col("__slot"))
    others = [c for c in rows.columns if c not in ("slot", "shard")]
    return placed.select(*others, F.col("__slot").alias("slot"), F.col("__shard").alias("shard"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard. Spark divides large shards over several tasks and files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def run_document_shards(spark: SparkSession, tables_root: str) -> DataFrame:
    """Slot and shard of every document."""
    return place_rows(read_table(spark, tables_root, "documents").select("doc_id", "source"), ["doc_id"])
