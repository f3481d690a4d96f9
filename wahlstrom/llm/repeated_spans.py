"""Removal of byte strings that occur earlier in the corpus, with an enhanced suffix array.

Every string of ``LENGTH`` bytes is found through its anchor: of its ``GRAM``-byte grams the one with
the smallest hash. Equal strings have equal anchors at equal places, so only the suffixes at anchors
are sorted, about one in 35, and suffixes that start with different grams never need to meet.

1. Anchors with the same gram and the same surroundings are one passage: all but the first occurrence
   are removed with their surroundings, and nothing else about them matters.
2. Where one gram has different surroundings, their suffixes are sorted and a stack scan of the common
   prefixes yields the tree of prefix intervals. All occurrences in an interval continue alike to
   the right. If their left extensions differ, they are sorted as well, and each occurrence is
   matched with the earlier one that agrees longest to the left, wherever in the interval it is.
3. A gram with very many different surroundings, as at the edges of a passage that many documents
   share, is too much for one task. The strings with this anchor are dealt out by their own hashes
   instead. Of equal strings each task sends only the earliest to meet those of other tasks.

A match of ``LENGTH`` bytes or more is removed from the later text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.llm.packed import PACKED, bucket_bits, gather_marks, in_buckets, is_marked, pack_marks, short, sorted_distinct
from wahlstrom.sources.files import read_table

LENGTH = 100
GRAM = 32
LEFT = LENGTH - GRAM  # bytes before an anchor that a string may take in
AROUND = LEFT + LENGTH
BYTES_AT_ONCE = 1 << 19
ROWS_AT_ONCE = 1000
CONTEXTS_AT_ONCE = 100_000
#: Grams with different surroundings at more places than this are not sorted in one task.
MOST_CONTEXTS = 10_000

_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 12, dtype=np.uint64) | np.uint64(1)
_PLACE = np.dtype([("gram", "<u4"), ("around", "<u8"), ("doc", "<i8"), ("at", "<u4")])
_CONTEXT = np.dtype([("gram", "<u8"), ("doc", "<i8"), ("at", "<u4"), ("left", "u1"), ("right", "u1"), ("text", f"S{AROUND}")])
#: A string, or a stretch of strings already known to occur earlier.
_STRING = np.dtype([("known", "u1"), ("hash", "<u8"), ("doc", "<i8"), ("begin", "<u4"), ("end", "<u4")])

Anchors = tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]


def _doubled(hashes: np.ndarray, length: int, step: int) -> np.ndarray:
    """Hashes of strings twice as long, from those of ``length`` bytes."""
    joined = hashes[:-length] * _FACTORS[step] + hashes[length:]
    return joined ^ (joined >> np.uint64(31))


def anchors(texts: list[bytes]) -> Iterator[Anchors]:
    """The anchors of texts of at least ``LENGTH`` bytes, for each stretch of a text that is hashed at once.

    Given are the text's place in the list, the text itself, and its anchors as starts, hashes of their
    grams and hashes of their surroundings, which are the bytes that any string with this anchor can
    take in. The number of strings with each anchor follows, in the order of the text, then the hashes
    of all 64 bytes in a row and the start of the first string. Hashing takes some 90 bytes of memory
    for each byte, so long texts are taken in stretches; an anchor may be found in two of them.
    """
    waiting: list[tuple[int, bytes, int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        strings = len(text) - LENGTH + 1
        for begin in range(0, strings, BYTES_AT_ONCE):
            end = min(begin + BYTES_AT_ONCE, strings)
            if waiting and size + end - begin > BYTES_AT_ONCE:
                yield from _anchors(waiting)
                waiting, size = [], 0
            waiting.append((i, text, begin, end))
            size += end - begin + LENGTH
    if waiting:
        yield from _anchors(waiting)


def _anchors(stretches: list[tuple[int, bytes, int, int]]) -> Iterator[Anchors]:
    """Anchors of the strings that start from ``begin`` to before ``end`` in each text."""
    # With each stretch go the bytes that surroundings of its anchors can reach.
    regions = [(max(0, begin - LEFT), min(len(text), end + AROUND)) for _, text, begin, end in stretches]
    joined = b"".join(text[low:high] for (_, text, *_), (low, high) in zip(stretches, regions, strict=True))
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    hashes, by_length, length = (data + np.uint64(1)) * _FACTORS[0], {}, 1
    while length < 128 and len(hashes) > length:
        hashes = _doubled(hashes, length, length.bit_length())
        length *= 2
        by_length[length] = hashes
    grams = by_length[GRAM] * _FACTORS[10]
    grams ^= grams >> np.uint64(29)
    grams *= _FACTORS[11]
    # The smallest hash in each window, and its first place, by windows of doubling width.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= LEFT + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LEFT + 1 - width
    least = (np.minimum(least[:-rest], least[rest:]) if rest else least) & np.uint64(0xFFFFFFFF)
    start = 0
    for (i, text, begin, end), (low, high) in zip(stretches, regions, strict=True):
        stop, shift = start + high - low, start - low
        own = least[begin + shift : end + shift].astype(np.int64)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        at = own[first]
        around = np.zeros(len(at), np.uint64)
        inner = (at - LEFT >= start) & (at + LENGTH <= stop)
        if inner.any():
            around[inner] = by_length[128][at[inner] - LEFT] * _FACTORS[9] + by_length[64][at[inner] + LENGTH - 64]
        for k in np.flatnonzero(~inner):
            left, right = max(start, at[k] - LEFT), min(stop, at[k] + LENGTH)
            digest = hashlib.blake2b(joined[left:right], digest_size=8, salt=int(at[k] - left).to_bytes(2, "little"))
            around[k] = int.from_bytes(digest.digest(), "little")
        # Anchors have small hashes; mixed once more, they fill all buckets and marks alike.
        mixed = (grams[at] ^ (grams[at] >> np.uint64(32))) * _FACTORS[8]
        mixed ^= mixed >> np.uint64(32)
        counts = np.diff(first, append=len(own))
        yield i, text, at - shift, mixed, around, counts, by_length[64][begin + shift : end + shift + LENGTH - 64], begin
        start = stop


def strings_at(doc: int, chosen: np.ndarray, counts: np.ndarray, hashes: np.ndarray, start: int) -> np.ndarray:
    """All strings of a stretch whose anchors are chosen, from what ``anchors`` gives."""
    begin = np.flatnonzero(np.repeat(chosen, counts))
    strings = np.zeros(len(begin), _STRING)
    strings["hash"] = hashes[begin] * _FACTORS[9] + hashes[begin + LENGTH - 64]
    strings["doc"], strings["begin"], strings["end"] = doc, begin + start, begin + start + LENGTH
    return strings


def joined_stretches(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Stretches known to occur earlier, joined where they touch; a later begin has no earlier end.

    Each has a hash of its place, so that those of a frequent string are spread.
    """
    order = np.lexsort([end, begin, doc])
    doc, begin, end = doc[order], begin[order], end[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1]))[: len(doc)]
    joined = np.zeros(np.count_nonzero(new), _STRING)
    joined["doc"], joined["begin"], joined["end"] = doc[new], begin[new], end[np.append(new[1:], True)[: len(doc)]]
    place = (joined["doc"].astype(np.uint64) * _FACTORS[0] + joined["begin"]) * _FACTORS[1]
    joined["known"], joined["hash"] = 1, (place ^ (place >> np.uint64(31))) * _FACTORS[2]
    return joined


def part_known(strings: np.ndarray) -> np.ndarray:
    """The earliest of equal strings, and the others joined to stretches that are known to occur earlier."""
    strings = sorted_distinct(strings)
    again = np.append(False, (strings["hash"][1:] == strings["hash"][:-1]) & (strings["known"][1:] == 0))[: len(strings)]
    again &= strings["known"] == 0
    later = strings[again]
    return np.concatenate([strings[~again], joined_stretches(later["doc"], later["begin"], later["end"])])


def part_places(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The earliest place of each surroundings, with the hash of its gram, and the stretches around all later ones."""
    order = np.lexsort([places["at"], places["doc"], places["around"], grams])
    grams, places = grams[order], places[order]
    same = np.append(False, (grams[1:] == grams[:-1]) & (places["around"][1:] == places["around"][:-1]))[: len(places)]
    twice = same & np.append(False, (places["doc"][1:] == places["doc"][:-1]) & (places["at"][1:] == places["at"][:-1]))[: len(places)]
    return grams[~same], places[~same], _surroundings(places[same & ~twice])


def _surroundings(places: np.ndarray) -> np.ndarray:
    at = places["at"].astype(np.int64)
    return joined_stretches(places["doc"], np.maximum(at - LEFT, 0), at + LENGTH)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _extents(values: list[bytes]) -> list[int]:
    """Common prefix length of each string with the one before it (the first: 0)."""
    found = [0]
    for one, other in zip(values, values[1:], strict=False):
        most = min(len(one), len(other))
        differ = int.from_bytes(one[:most], "big") ^ int.from_bytes(other[:most], "big")
        found.append(most - (differ.bit_length() + 7) // 8)
    return found


def prefix_intervals(common: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, after last, length) of a suffix array that share a prefix of at least ``shortest``.

    ``common`` holds the common prefix length of each suffix with the one before it. A stack holds the
    intervals still open; each is given once, after those inside it, and with its full length.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][1] > length:
            first, own = stack.pop()
            if own >= shortest:
                yield first, i, own
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def _longest_earlier(order: list[int], common: list[int]) -> dict[int, int]:
    """For each occurrence, the longest extension it shares with an earlier one (a smaller number).

    ``order`` is sorted by extension. On either side the nearest earlier one agrees longest, so one
    stack scan in each direction finds it.
    """
    best: dict[int, int] = {}
    for sequence, shared in ((order, common), (order[::-1], [0, *common[:0:-1]])):
        stack: list[tuple[int, int]] = []
        for one, length in zip(sequence, shared, strict=True):
            while stack and stack[-1][0] > one:
                length = min(length, stack.pop()[1])
            if stack:
                best[one] = max(best.get(one, 0), length)
            stack.append((one, length))
    return best


def matched_extents(lefts: list[bytes], rights: list[bytes]) -> dict[int, tuple[int, int]]:
    """How far occurrences of one gram match an earlier one: bytes to the left and to the right of its start.

    The strings are in the order of the corpus; ``lefts`` are read backwards from the gram. Only
    occurrences with a match of at least ``LENGTH`` bytes are given.
    """
    array = sorted(range(len(rights)), key=rights.__getitem__)
    found: dict[int, tuple[int, int]] = {}
    for first, last, right in prefix_intervals(_extents([rights[i] for i in array]), GRAM):
        inside = sorted(array[first:last], key=lefts.__getitem__)
        for i, left in _longest_earlier(inside, _extents([lefts[i] for i in inside])).items():
            if left + right >= LENGTH:
                before = found.get(i, (0, 0))
                found[i] = (max(left, before[0]), max(right, before[1]))
    return found


def repeated_bytes(docs: DataFrame, most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """Stretches ``begin`` to ``end`` of each text (``id``, ``text``) that occur earlier; they may overlap."""
    spark = docs.sparkSession
    bits = bucket_bits(spark)
    beyond = 1 << bits  # buckets from here on are for crowded grams

    def read(batch: pa.RecordBatch) -> Iterator[Anchors]:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for i, *rest in anchors([(text or "").encode() for text in batch.column(1).to_pylist()]):
            yield ids[i], *rest

    def beside(strings: np.ndarray) -> pa.RecordBatch:
        """Strings and stretches in buckets of their own."""
        buckets, packed = in_buckets(bits, strings["hash"], strings).columns
        return pa.RecordBatch.from_arrays([pc.add(buckets, pa.scalar(beyond, pa.int32())), packed], names=["bucket", "packed"])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, parts = [np.empty(0, np.uint64)], [np.empty(0, _PLACE)]
            for doc, _, at, grams, around, *_ in read(batch):
                part = np.empty(len(at), _PLACE)
                part["gram"], part["around"], part["doc"], part["at"] = short(bits, grams), around, doc, at
                parts.append(part)
                hashes.append(grams)
            # Only the earliest places meet those of other tasks, however often a passage occurs here.
            grams, places, later = part_places(np.concatenate(hashes), np.concatenate(parts))
            yield in_buckets(bits, grams, places)
            yield beside(later)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        """Later occurrences of the same surroundings, and marks of grams that have several or too many."""
        marks = []
        if group["bucket"].iloc[0] >= beyond:
            later = np.frombuffer(b"".join(group["packed"]), _STRING)
        else:
            places = sorted_distinct(np.frombuffer(b"".join(group["packed"]), _PLACE))
            gram = places["gram"]
            again = np.append(False, (gram[1:] == gram[:-1]) & (places["around"][1:] == places["around"][:-1]))[: len(places)]
            found, counts = np.unique(gram, return_counts=True)
            several = np.unique(gram[~again], return_counts=True)[1] > 1
            # As many contexts as places would meet in one task, equal ones from different tasks included.
            kinds = {0: found[several], beyond: found[several & (counts > most_contexts)]}
            marks = [(group["bucket"].iloc[0] + kind, pack_marks(bits, own)) for kind, own in kinds.items() if len(own)]
            later = _surroundings(places[again])
        known = pd.DataFrame({"id": later["doc"], "begin": later["begin"], "end": later["end"]})
        return pd.concat([pd.DataFrame(marks, columns=["bucket", "packed"]), known]).astype({"bucket": "Int32", "id": "Int64", "begin": "Int64", "end": "Int64"})

    spans = "id long, begin long, end long"
    met = docs.mapInArrow(place, PACKED).groupBy("bucket").applyInPandas(meet, f"{PACKED}, {spans}").checkpoint()
    marks = spark.sparkContext.broadcast(gather_marks(bits, met.where(F.col("bucket") < beyond).select("bucket", "packed")))
    too_many = gather_marks(bits, met.where(F.col("bucket") >= beyond).select((F.col("bucket") - beyond).alias("bucket"), "packed"))
    crowded = spark.sparkContext.broadcast(too_many if too_many.any() else None)

    def choose(batch: pa.RecordBatch, strings: list[np.ndarray]) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors whose contexts are wanted; ``strings`` takes those of crowded grams."""
        for doc, text, at, grams, around, counts, hashes, start in read(batch):
            wanted = is_marked(marks.value, grams)
            if crowded.value is not None and (many := is_marked(crowded.value, grams)).any():
                strings.append(part_known(strings_at(doc, many, counts, hashes, start)))
                wanted &= ~many
            yield doc, text, at[wanted], grams[wanted], around[wanted]

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            strings: list[np.ndarray] = []
            chosen = sorted(choose(batch, strings), key=lambda found: found[0])
            if chosen:
                # The first occurrence of the same surroundings stands for all.
                every = np.rec.fromarrays([np.concatenate([found[k] for found in chosen]) for k in (3, 4)])
                wanted = np.zeros(len(every), bool)
                wanted[np.unique(every, return_index=True)[1]] = True
                ends = np.cumsum([len(found[2]) for found in chosen])
                hashes, parts = [np.empty(0, np.uint64)], [np.empty(0, _CONTEXT)]
                for (doc, text, at, grams, _), own in zip(chosen, np.split(wanted, ends[:-1]), strict=True):
                    at, grams = at[own], grams[own]
                    part = np.empty(len(at), _CONTEXT)
                    part["gram"], part["doc"], part["at"] = grams, doc, at
                    part["left"], part["right"] = np.minimum(at, LEFT), np.minimum(len(text) - at, LENGTH)
                    part["text"] = [text[max(0, i - LEFT) : i + LENGTH] for i in at.tolist()]
                    parts.append(part)
                    hashes.append(grams)
                    if sum(map(len, parts)) > CONTEXTS_AT_ONCE:
                        yield in_buckets(bits, np.concatenate(hashes), np.concatenate(parts))
                        hashes, parts = hashes[:1], parts[:1]
                yield in_buckets(bits, np.concatenate(hashes), np.concatenate(parts))
            if strings:
                yield beside(part_known(np.concatenate(strings)))

    def match(group: pd.DataFrame) -> pd.DataFrame:
        if group["bucket"].iloc[0] >= beyond:
            strings = part_known(np.frombuffer(b"".join(group["packed"]), _STRING))
            strings = strings[strings["known"] == 1]
            return pd.DataFrame({"id": strings["doc"], "begin": strings["begin"], "end": strings["end"]}, dtype="int64")
        contexts = np.frombuffer(b"".join(group["packed"]), _CONTEXT)
        contexts = contexts[np.lexsort([contexts["at"], contexts["doc"], contexts["gram"]])]
        starts = np.flatnonzero(np.append(True, contexts["gram"][1:] != contexts["gram"][:-1])) if len(contexts) else []
        found = []
        for start, end in zip(starts, [*starts[1:], len(contexts)], strict=True):
            if end - start < 2:
                continue
            # Of equal surroundings the first occurrence stands for all; the others are gone already.
            known: dict[tuple[bytes, bytes], tuple[int, int]] = {}
            for _, doc, at, left, right, text in contexts[start:end].tolist():
                text = text.ljust(left + right, b"\x00")
                known.setdefault((text[:left][::-1], text[left:]), (doc, at))
            if len(known) > 1:
                lefts, rights = zip(*known, strict=True)
                where = list(known.values())
                for i, (left, right) in matched_extents(lefts, rights).items():
                    found.append((where[i][0], where[i][1] - left, where[i][1] + right))
        return pd.DataFrame(found, columns=["id", "begin", "end"], dtype="int64")

    matched = docs.mapInArrow(extend, PACKED).groupBy("bucket").applyInPandas(match, spans)
    return met.where("id IS NOT NULL").select("id", "begin", "end").union(matched)


def joined_runs(begin: np.ndarray, end: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs of a text of ``size`` bytes that stretches cover, which are sorted by ``begin``."""
    reach = np.maximum.accumulate(np.minimum(end, size))
    new = np.append(True, begin[1:] > reach[:-1])
    return list(zip(begin[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``id_col``, ``n_bytes``, ``removed`` (array of ``begin``, ``end``) and ``kept`` (binary) of every row.

    A byte of a text in UTF-8 is removed if a string of 100 bytes around it also starts earlier, in a
    document of a smaller id or before in the same one. Strings are compared as they are in the
    input and never reach over two documents. What is kept may start or end inside a character. Ids
    are integers and identify texts: rows that repeat both count as one document, and a NULL id
    comes before all others. NULL texts are empty. ``most_contexts`` bounds what one task sorts for
    a gram, and changes no result.
    """
    session.checkpoint_dir(docs.sparkSession)
    least = F.lit(-(2**63))
    docs = docs.select(F.col(id_col).cast("long").alias("own_id"), F.coalesce(F.col(id_col).cast("long"), least).alias("id"), F.col(text_col).alias("text"))
    repeats = repeated_bytes(docs.select("id", "text"), most_contexts)
    by_text = repeats.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("stretches"))
    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sizes, removed, kept = [], [], []
            for text, stretches in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data = (text or "").encode()
                runs = joined_runs(*(part.to_numpy() for part in stretches.values.flatten()), len(data)) if stretches.is_valid else []
                bounds = [0, *[x for run in runs for x in run], len(data)]
                sizes.append(len(data))
                removed.append([{"begin": begin, "end": end} for begin, end in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"])

    schema = "id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary"
    return docs.join(by_text, "id", "left").select("own_id", "text", "stretches").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def run_removed_repeats(spark: SparkSession, tables_root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    cut = remove_repeats(read_table(spark, tables_root, "documents"))
    lengths = F.transform("removed", lambda run: run["end"] - run["begin"])
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
