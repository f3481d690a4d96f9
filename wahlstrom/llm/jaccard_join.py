"""Exact Jaccard similarity join of documents on word shingles.

Jaccard distance is a metric, so a document's distance to a pivot limits how near other documents can
be to it. The join finds all that is needed to tell which documents are connected by links:

1. Documents with equal shingle sets form a class; one of each goes on.
2. Two linked documents share a shingle among the first quarter of theirs in any common order. The
   order puts frequent shingles last, so passages that many documents share bring few together.
3. Documents that share a rare shingle are compared in pairs, unless the number of shingles they
   share among the first ones already rules a link out.
4. A shingle that stays frequent marks a crowd of documents, which may be similar or just share a
   template. Members whose frequent shingles are too few to link them with any other are left out, as
   a link of theirs takes a rare shingle as well. The others form a region, in which one task picks
   pivots. Members within the link distance of a pivot are connected through it. The others are
   compared with new pivots, which by the triangle inequality concerns only members at a similar
   distance from the first.
5. A region too large for one task gets a pivot first. Its members are cut into blocks by their
   distance from it, and each two blocks near enough for a link are finished as a region of their own.
   That takes the same few jobs at any size.

Shingles travel as packed arrays of a few bytes each. Sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.llm.components import connected_components
from wahlstrom.llm.lookup import with_ids, without_ids
from wahlstrom.llm.packed import PACKED, bucket_bits, gather_marks, in_buckets, is_marked, pack_marks, short, sorted_distinct
from wahlstrom.llm.shingles import shingle_sets
from wahlstrom.sources.files import read_table

PERCENT = 75
FREQUENT = 8  # a shingle in more documents moves to the end of the order
PAIRED = 16  # documents that share a shingle are paired up to this number
REGION = 4096  # members of a region that one task finishes
REGION_SHINGLES = 1 << 22  # and their shingles, which take 8 bytes each
PIVOTS_AT_ONCE = 256
COLUMNS = 1024  # shingles of a region that are counted at once
_POSTING = np.dtype([("shingle", "<u4"), ("set", "<i8")])


def _linked(common: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return 100 * common >= PERCENT * (one + other - common)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def shingle_classes(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and ``set_id`` of every document; equal ids mean equal sets."""

    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), _set_id(x)) for x in shingle_sets(batch.column(1))]
            sizes, ids = (list(zip(*found, strict=True)) if found else ([], []))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], names=["id", "n_shingles", "set_id"])

    return docs.select("id", "text").mapInArrow(classes, "id long, n_shingles long, set_id long")


def frequent_shingles(docs: DataFrame, bits: int) -> np.ndarray:
    """Bit marks of shingles that more than ``FREQUENT`` documents hold.

    Of long documents only shingles in the lower part of the hash range are counted, which is where
    their first quarter lies. The marks only set an order; a shingle marked by chance does no harm.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [x[: np.searchsorted(x, np.uint64(min(1, max(0.34, 150 / max(1, len(x)))) * (2**64 - 2048)))] for x in shingle_sets(batch.column(0))]
            hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *low]))
            # Copies beyond the threshold add nothing.
            hashes = hashes[np.append(np.ones(min(len(hashes), FREQUENT + 1), bool), hashes[FREQUENT + 1 :] != hashes[: -FREQUENT - 1])]
            yield in_buckets(bits, hashes, short(bits, hashes))

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.frombuffer(b"".join(group["packed"]), np.uint32), return_counts=True)
        return pd.DataFrame({"bucket": [group["bucket"].iloc[0]], "packed": [pack_marks(bits, values[counts > FREQUENT])]})

    return gather_marks(bits, docs.select("text").mapInArrow(count, PACKED).groupBy("bucket").applyInPandas(mark, PACKED))


def _meetings(docs: DataFrame, sent: Broadcast, bits: int) -> DataFrame:
    """Where sets meet: ``kind``, ``a``, ``b`` and ``shared``.

    ``pair``: two sets share that many first shingles that few others hold. ``region``: ``b`` shares
    ``shared`` frequent first shingles of which ``a`` is the smallest holder. ``crowd``: the same for
    shingles that many hold although they have no mark.
    """

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            for shingles in shingle_sets(batch.column(0)):
                if len(shingles) and (own := _set_id(shingles)) not in known:
                    frequent = is_marked(sent.value, shingles)
                    known[own] = np.concatenate([shingles[~frequent], shingles[frequent]])[: _first(len(shingles))]
            hashes = np.concatenate([np.empty(0, np.uint64), *known.values()])
            postings = np.empty(len(hashes), _POSTING)
            postings["shingle"] = short(bits, hashes)
            postings["set"] = np.repeat(np.array(list(known), np.int64), [len(x) for x in known.values()])
            yield in_buckets(bits, hashes, postings)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        postings = sorted_distinct(np.frombuffer(b"".join(group["packed"]), _POSTING))
        shingle, sets = postings["shingle"], postings["set"]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        sizes = np.diff(np.append(starts, len(postings)))
        found = []
        for size in range(2, PAIRED + 1):
            members = sets[starts[sizes == size][:, None] + np.arange(size)]
            one, other = np.triu_indices(size, 1)
            found.append(pd.DataFrame({"kind": "pair", "a": members[:, one].ravel(), "b": members[:, other].ravel()}))
        crowded = np.repeat(sizes > PAIRED, sizes)
        hashes = (np.uint64(group["bucket"].iloc[0]) << np.uint64(64 - bits)) | (shingle[crowded].astype(np.uint64) << np.uint64(32 - bits))
        kinds = np.where(is_marked(sent.value, hashes), "region", "crowd")
        found.append(pd.DataFrame({"kind": kinds, "a": np.repeat(sets[starts], sizes)[crowded], "b": sets[crowded]}))
        return pd.concat(found).groupby(["kind", "a", "b"], as_index=False).size().rename(columns={"size": "shared"})

    posted = docs.select("text").mapInArrow(post, PACKED)
    met = posted.groupBy("bucket").applyInPandas(meet, "kind string, a long, b long, shared long")
    return met.groupBy("kind", "a", "b").agg(F.sum("shared").alias("shared"))


def _first(size: int) -> int:
    """How many first shingles a set of this size needs to meet every set it may be linked with."""
    return size + (-PERCENT * size // 100) + 1


def _possible_pairs(meetings: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that their sizes and shared first shingles allow to be linked.

    Of the shingles two sets share, all but those after the first ones of either set are counted. In
    frequent ones they may share as many as the set with fewer of them holds.
    """
    frequent = meetings.where("kind != 'pair'").groupBy(F.col("b").alias("set_id")).agg(F.sum("shared").alias("frequent"))
    known = sizes.join(frequent, "set_id", "left").select("set_id", "n_shingles", F.coalesce("frequent", F.lit(0)).alias("frequent"))
    pairs = meetings.where("kind = 'pair'")
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("frequent").alias(f"frequent_{side}")), side)
    after = F.ceil(PERCENT * F.greatest("n_a", "n_b") / 100) - 1
    # One more, as two first shingles may have the same packed hash.
    most = F.col("shared") + F.least("frequent_a", "frequent_b") + after + 1
    needed = (F.col("n_a") + F.col("n_b")) * PERCENT / (100 + PERCENT)
    fits = 100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")
    return pairs.where(fits & (most >= needed - 1e-6)).select("a", "b")


def _needed_sets(docs: DataFrame, classes: DataFrame, wanted: DataFrame, sent: Broadcast) -> DataFrame:
    """``set_id``, packed ``shingles`` and the number of ``frequent`` ones of the wanted sets, from one document each."""
    ids = classes.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("id").alias("id")).select("id").checkpoint()
    chosen = with_ids(docs, ids, "id")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            frequent = pa.array([int(is_marked(sent.value, x).sum()) for x in sets], pa.int64())
            columns = [pa.array(map(_set_id, sets), pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()), frequent]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "shingles", "frequent"])

    packed = chosen.select("text").mapInArrow(pack, "set_id long, shingles binary, frequent long")
    return packed.dropDuplicates(["set_id"]).checkpoint()


def _regions(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """Members ``b`` of regions ``a``, with their number of shingles ``n``, that may be linked with another one there.

    Sets that share no rare shingle share at most the frequent ones of either. That limits how large a
    partner can be, and a member stays if the limits and sizes of its region leave room for one.
    """
    sizes = sets.select(F.col("set_id").alias("b"), (F.octet_length("shingles") / 8).cast("long").alias("n"), "frequent")
    largest = F.col("frequent") * (100 + PERCENT) / PERCENT - F.col("n") + 1e-6
    members = meetings.where("kind != 'pair'").join(sizes, "b")
    members = members.withColumn("partner", F.when(F.col("kind") == "region", largest).otherwise(F.lit(float("inf"))))
    rooms = members.groupBy("a").agg(F.min("n").alias("least"), F.max("partner").alias("most"))
    possible = (F.col("partner") == float("inf")) | (F.col("least") <= F.col("partner")) & (F.col("n") <= F.col("most"))
    return members.join(rooms, "a").where(possible).select("a", "b", "n").distinct()


def _similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with ``common``, ``n_a`` and ``n_b``: the shared and own numbers of shingles."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                rows.append((len(np.intersect1d(one, other, assume_unique=True)), len(one), len(other)))
            counts = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts], names=["a", "b", "common", "n_a", "n_b"])

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long, common long, n_a long, n_b long")


def _is_link() -> Column:
    return 100 * F.col("common") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("common"))


def _common_counts(sets: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that counts the shingles that each of some members shares with every member."""
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = held[column] > 1
    column, owner = (np.cumsum(held > 1) - 1)[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    starts = np.searchsorted(column, np.arange(0, (held > 1).sum() + COLUMNS, COLUMNS))

    def count(members: np.ndarray) -> np.ndarray:
        common = np.zeros((len(members), len(sets)), np.int64)
        for begin, end in pairwise(starts):
            holds = np.zeros((len(sets), COLUMNS), np.float32)
            holds[owner[begin:end], column[begin:end] % COLUMNS] = 1
            common += (holds[members] @ holds.T).astype(np.int64)
        return common

    return count


def region_links(ids: np.ndarray, sets: list[np.ndarray], loose: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within a region.

    ``loose`` marks members still to be compared; the others, settled, are known to be connected. A
    part without settled members gets a pivot, and those linked with it are settled. The rest of the
    part can only be linked with them up to twice the link distance from the pivot, so it is divided
    there, and members near the border take part on both sides. In a part with settled members,
    loose ones are compared until they are linked with the settled ones or have met everyone. Links
    between members that others connect already are left out, so there are fewer links than members.
    """
    sizes = np.array([len(x) for x in sets])
    reach = 1 - PERCENT / 100 + 1e-9
    found: list[tuple[int, int]] = []
    group = np.arange(len(sets))
    group[~loose] = np.argmin(loose)
    count = _common_counts(sets)
    counted: dict[int, np.ndarray] = {}

    def compare(pivot: int, others: np.ndarray, next_ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if pivot not in counted:  # likely pivots are counted together, more each time; parts overlap, so counts are kept
            new = [i for i in dict.fromkeys([pivot, *next_ones.tolist(), *range(len(sets))]) if i not in counted]
            ahead = new[: 1 + min(2 * len(counted), PIVOTS_AT_ONCE)]
            counted.update(zip(ahead, count(np.array(ahead)).astype(np.int32), strict=True))
        common = counted[pivot][others].astype(np.int64)
        linked = _linked(common, sizes[others], sizes[pivot])
        met, first = np.unique(group[others[linked]], return_index=True)
        found.extend((int(ids[pivot]), int(ids[i])) for i in others[linked][first[met != group[pivot]]])
        group[np.isin(group, met)] = group[pivot]
        return linked, 1 - common / (sizes[others] + sizes[pivot] - common)

    everyone = np.arange(len(sets))
    parts = [(everyone[~loose], everyone[loose], np.zeros(len(sets)))]
    while parts:
        settled, open_, distance = parts.pop()
        if not len(open_) or len(settled) + len(open_) < 2:
            continue
        pivot, open_ = open_[0], open_[1:]
        if not len(settled):
            linked, apart = compare(pivot, open_, open_)
            distance = distance.copy()
            distance[open_] = apart
            settled, open_ = open_[linked], open_[~linked]
            if (distance[open_] > 2 * reach).any():
                parts.append((settled[:0], open_, distance))
                open_ = open_[distance[open_] <= 2 * reach] if len(settled) else open_[:0]
            parts.append((settled, open_, distance))
            continue
        others = np.concatenate([settled, open_])
        others = others[np.abs(distance[others] - distance[pivot]) <= reach]
        if len(others):
            compare(pivot, others, open_)
            joined = group[open_] == group[settled[0]]
            settled, open_ = np.concatenate([settled, open_[joined]]), open_[~joined]
        parts.append((settled, open_, distance))
    return found


def _blocks_in_pairs(members: DataFrame, measured: DataFrame, largest: int) -> DataFrame:
    """Large regions as smaller ones: each two blocks of members that a link may join.

    Blocks follow the distance from the region's pivot. Members linked with it are settled, so two
    blocks without others need no look. Neighbouring blocks always meet, which covers links inside one.
    """
    reach = 1 - PERCENT / 100 + 1e-9
    members = members.join(measured, ["a", "b"])
    before = Window.partitionBy("a").orderBy("distance", "b")
    block = F.floor((F.row_number().over(before) - 1) * 2 / largest) + F.floor((F.sum("n").over(before) - F.col("n")) * 2 / REGION_SHINGLES)
    members = members.select("a", "b", "n", (~F.col("linked")).alias("loose"), "distance", block.alias("block"))
    blocks = members.groupBy("a", "block").agg(F.min("distance").alias("nearest"), F.max("distance").alias("farthest"), F.max("loose").alias("open"))
    turn = F.row_number().over(Window.partitionBy("a").orderBy("block")).alias("turn")
    one, other = (blocks.select("a", turn, *[F.col(c).alias(f"{c}_{i}") for c in ("block", "nearest", "farthest", "open")]) for i in (1, 2))
    pairs = one.join(other.withColumnRenamed("turn", "turn_2"), "a").where(
        (F.col("turn") < F.col("turn_2")) & (F.col("open_1") | F.col("open_2"))
        & ((F.col("turn_2") == F.col("turn") + 1) | (F.col("nearest_2") - F.col("farthest_1") <= reach))
    )
    pairs = pairs.select("a", F.xxhash64("a", "block_1", "block_2").alias("part"), F.explode(F.array("block_1", "block_2")).alias("block"))
    return members.join(pairs, ["a", "block"]).select(F.col("part").alias("a"), "b", "n", "loose")


def _regions_finished(regions: DataFrame, sets: DataFrame, largest: int) -> list[DataFrame]:
    """Links that connect what is connected inside regions (``a``: the region, ``b``: a member)."""

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n", "b"])  # small sets hold little but what all share, so they link most
        shingles = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        return pd.DataFrame(region_links(group["b"].to_numpy(), shingles, group["loose"].to_numpy()), columns=["a", "b"], dtype="int64")

    def finished(members: DataFrame) -> DataFrame:
        return members.join(sets.select(F.col("set_id").alias("b"), "shingles"), "b").groupBy("a").applyInPandas(finish, "a long, b long").checkpoint()

    members = regions.select("a", "b", "n", F.lit(True).alias("loose")).checkpoint()
    sizes = members.groupBy("a").agg(F.min(F.struct("n", "b"))["b"].alias("pivot"), ((F.count("*") > largest) | (F.sum("n") > REGION_SHINGLES)).alias("large"))
    large = sizes.where("large").select("a", "pivot").checkpoint()
    if large.isEmpty():
        return [finished(members)]
    small = finished(members.join(large, "a", "left_anti"))
    members = members.join(large, "a").drop("loose")
    compared = _similarities(members.select(F.col("pivot").alias("a"), "b").distinct(), sets)
    distance = 1 - F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    compared = compared.select(F.col("a").alias("pivot"), "b", _is_link().alias("linked"), distance.alias("distance")).checkpoint()
    measured = members.select("a", "b", "pivot").join(compared, ["pivot", "b"]).drop("pivot")
    return [small, compared.where("linked").select(F.col("pivot").alias("a"), "b"), finished(_blocks_in_pairs(members, measured, largest))]


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest_region: int = REGION) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
    least 0.75; ``component_id`` is the smallest id that links reach, its own included. Ids are
    integers. A text without words, or NULL, has no shingles and no links. Repeated rows have equal
    results; a row with a NULL id belongs to the component of its text.
    """
    spark = session.prepare(docs.sparkSession)
    session.checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bits = bucket_bits(spark)
    classes = shingle_classes(docs).checkpoint()
    first = classes.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles")).checkpoint()
    sent = spark.sparkContext.broadcast(frequent_shingles(docs, bits))
    meetings = _meetings(docs, sent, bits).checkpoint()
    pairs = _possible_pairs(meetings, first).checkpoint()
    crowded = meetings.where("kind != 'pair'").select("b")
    wanted = pairs.select("a").union(pairs.select("b")).union(crowded).distinct().toDF("set_id")
    sets = _needed_sets(docs, classes, wanted, sent)
    sent.destroy()
    links = _similarities(pairs, sets).where(_is_link()).select("a", "b")
    for found in _regions_finished(_regions(meetings, sets), sets, largest_region):
        links = links.union(found)
    for side in ("a", "b"):
        links = links.join(first.select(F.col("set_id").alias(side), F.col("first_id").alias(f"id_{side}")), side)
    components = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    groups = first.join(components, F.col("first_id") == F.col("node"), "left").select("set_id", F.coalesce("component", "first_id").alias("component"))
    return classes.join(groups, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that have a similar document of a smaller id in their component."""
    groups = similar_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")).distinct().checkpoint()
    return without_ids(docs, dropped, id_col)


def run_similar_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Components of similar texts over all documents."""
    return similar_groups(read_table(spark, tables_root, "documents"))
