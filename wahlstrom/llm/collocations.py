"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Counting takes three passes. The first marks words and word pairs that may be frequent enough, in a table
of fixed size, the second marks longer phrases made of such pairs. The last one counts the marked phrases,
as no phrase is more frequent than the pairs in it. A mark set by chance costs an extra count and changes
no result.

The counts then run as sorted streams, each joined in step with another by merging: phrases cut after
some of their words, in the order of the first part, meet the counts of that part; in the order of the
rest they meet the counts of the rest. A phrase one word shorter, at either end, meets the count of its
most frequent extension in the same way. No side is held in a hash table, so memory does not grow with
the number of phrases, and adaptive execution splits a part that very many phrases share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.llm.packed import PACKED, bucket_bits, gather_marks, in_buckets, is_marked, pack_marks, short
from wahlstrom.sources.files import read_table

LONGEST = 4
BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans(bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + b"\n" * len(BREAKS))
BYTES_AT_ONCE = 1 << 23
_COUNT = np.dtype([("short", "<u4"), ("n", "<u4")])
_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, LONGEST, dtype=np.uint64) | np.uint64(1)


class _Words:
    """Words of many texts of one language, as codes into a list of different words; a break is -1."""

    def __init__(self, lang: str, texts: list[bytes]):
        data = b"\n".join(texts).translate(_FOLDED).replace(b"\n", b" \n ")
        every = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten().dictionary_encode()
        self.distinct = every.dictionary
        hashes = pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)
        self.hashes = hashes ^ pd.util.hash_array(np.array([lang], object))[0]
        codes = every.indices.to_numpy()
        empty, line = (self.distinct.index(pa.scalar(x, self.distinct.type)).as_py() for x in (b"", b"\n"))
        codes = np.where(codes == line, -1, codes[:]) if line >= 0 else codes
        self.codes = codes[codes != empty] if empty >= 0 else codes

    def __len__(self) -> int:
        return int((self.codes >= 0).sum())

    def starts(self, size: int) -> np.ndarray:
        """Where ``size`` words follow each other within a piece."""
        inside = self.codes >= 0
        whole = inside[: max(0, len(inside) - size + 1)].copy()
        for i in range(1, size):
            whole &= inside[i : len(whole) + i]
        return np.flatnonzero(whole)

    def hashed(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the phrases of ``size`` words at ``starts``."""
        values = sum(self.hashes[self.codes[starts + i]] * _FACTORS[i] for i in range(size)) + np.uint64(size)
        values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return values ^ (values >> np.uint64(29))

    def marked_starts(self, marks: np.ndarray, size: int, of: int) -> np.ndarray:
        """Starts of phrases of ``size`` words in which every phrase of ``of`` words is marked."""
        starts = self.starts(of)
        marked = np.zeros(len(self.codes) + size, bool)
        marked[starts[is_marked(marks, self.hashed(starts, of))]] = True
        starts = np.flatnonzero(marked)
        for i in range(1, size - of + 1):
            starts = starts[marked[starts + i]]
        return starts

    def phrases(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The different phrases of ``size`` words at ``starts``: their hashes, themselves, and how often each is there."""
        words = np.stack([self.codes[starts + i] for i in range(size)], axis=1)
        order = np.lexsort(words.T)
        words = words[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1))[: len(words)])
        parts = [self.distinct.take(pa.array(words[new, i])) for i in range(size)]
        joined = pc.binary_join_element_wise(*parts, pa.scalar(b" ", self.distinct.type))
        return self.hashed(starts[order[new]], size), joined.cast(pa.binary()).cast(pa.string()), np.diff(np.append(new, len(words)))


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    """Words of every language in each batch, a bounded amount of text at a time but for single long texts."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            waiting, size = [], 0
            for text in batch.column(1).filter(pc.equal(langs.indices, code)):
                waiting.append(text.as_buffer().to_pybytes())
                size += len(waiting[-1])
                if size > BYTES_AT_ONCE:
                    yield lang, _Words(lang, waiting)
                    waiting, size = [], 0
            if waiting:
                yield lang, _Words(lang, waiting)


def _frequent_marks(texts: DataFrame, bits: int, least: int, starts_of: Callable[[_Words, int], np.ndarray], sizes: tuple[int, ...]) -> np.ndarray:
    """Bit marks of phrases of the given sizes that occur at least ``least`` times at the starts of their language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            hashes, counts = np.unique(np.concatenate([words.hashed(starts_of(words, size), size) for size in sizes]), return_counts=True)
            packed = np.empty(len(hashes), _COUNT)
            packed["short"], packed["n"] = short(bits, hashes), counts
            yield in_buckets(bits, hashes, packed)

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        packed = np.frombuffer(b"".join(group["packed"]), _COUNT)
        shorts, at = np.unique(packed["short"], return_inverse=True)
        frequent = shorts[np.bincount(at, packed["n"], len(shorts)) >= least]
        return pd.DataFrame({"bucket": [group["bucket"].iloc[0]], "packed": [pack_marks(bits, frequent)]})

    return gather_marks(bits, texts.mapInArrow(count, PACKED).groupBy("bucket").applyInPandas(mark, PACKED))


def _row(bucket: int, lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """One row with all phrases of a bucket, so that only frequent ones ever become rows of their own."""
    columns = [pa.array([bucket], pa.int32()), pa.array([lang])]
    columns += [pa.ListArray.from_arrays([0, len(counts)], values) for values in (phrases, pa.array(counts, pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "lang", "phrases", "counts"])


def phrase_counts(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words with at least ``least`` occurrences (``lang``, ``phrase``, ``size``, ``a``),
    and the number of words of each language (``lang``, ``n``).
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    bits = bucket_bits(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    pairs = context.broadcast(_frequent_marks(texts, bits, least, _Words.starts, (1, 2)))
    longer = _frequent_marks(texts, bits, least, lambda words, size: words.marked_starts(pairs.value, size, 2), (3, LONGEST))
    sent = context.broadcast(pairs.value | longer)
    pairs.destroy()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _words(batches):
            yield _row(0, lang, pa.array([""]), np.array([len(words)]))
            found = [words.phrases(words.marked_starts(sent.value, size, size), size) for size in range(1, LONGEST + 1)]
            hashes, phrases, counts = zip(*found, strict=True)
            phrases, counts = pa.concat_arrays(phrases), np.concatenate(counts)
            buckets = (np.concatenate(hashes) >> np.uint64(66 - bits)).astype(np.int32)  # about one for each partition
            order = np.argsort(buckets, kind="stable")
            filled, starts = np.unique(buckets[order], return_index=True)
            for bucket, part in zip(filled.tolist(), np.split(order, starts[1:]), strict=False):
                yield _row(bucket, lang, phrases.take(pa.array(part)), counts[part])

    def add_up(group: pa.Table) -> pa.Table:
        rows = pa.array(np.repeat(np.arange(len(group)), pc.list_value_length(group["phrases"]).to_numpy()))
        flat = {"lang": group["lang"].take(rows), "phrase": pc.list_flatten(group["phrases"]), "n": pc.list_flatten(group["counts"])}
        summed = pa.table(flat).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "a"])
        return summed.filter((pc.field("a") >= least) | (pc.field("phrase") == ""))

    packed = texts.mapInArrow(count, "bucket int, lang string, phrases array<string>, counts array<long>")
    counted = packed.groupBy("bucket").applyInArrow(add_up, "lang string, phrase string, a long")
    counted = counted.withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))).checkpoint()
    sent.destroy()
    return counted.where("size > 0"), counted.where("size = 0").select("lang", F.col("a").alias("n"))


def score_cuts(counts: DataFrame) -> DataFrame:
    """Phrases of several words with the counts ``l`` and ``r`` of their parts and their ``score``.

    Of all cuts in two, the one with the lowest score counts (of equals, the first).
    """
    phrases = counts.where("size > 1").select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    phrases = phrases.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    phrases = phrases.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    for part, name in (("first", "l"), ("rest", "r")):
        stream = counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)).hint("merge")
        phrases = phrases.join(stream, ["lang", part])
    score = F.expr("2000000BD * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return phrases.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def most_frequent_extensions(counts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longer``, the count of the most frequent phrase with one more word at either end.

    Phrases with more words around are no more frequent than one of these.
    """
    longer = counts.where("size > 2")
    without_last = longer.select("lang", F.expr("substring_index(phrase, ' ', size - 1)").alias("phrase"), "a")
    without_first = longer.select("lang", F.expr("substring(phrase, locate(' ', phrase) + 1)").alias("phrase"), "a")
    return without_last.union(without_first).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed_percent: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words stand between blanks and tabs, with A-Z in lower case; phrases do not cross punctuation or line
    ends. ``a`` is how often a phrase occurs, at least ``least``; ``l`` and ``r`` are the counts of the two
    parts of its weakest cut, ``score`` is 2,000,000 a / (l + r), rounded down, and ``n`` the number of words
    of the language. A phrase is left out if a longer one around it occurs ``absorbed_percent`` % as often.
    Equal scores are ordered by ``a``, then by phrase. Texts without a language form one called ``und``;
    NULL and empty texts have no words. Repeated rows count each time.
    """
    session.checkpoint_dir(docs.sparkSession)
    counts, totals = phrase_counts(docs, least, lang_col, text_col)
    absorbed = F.expr(f"100BD * CAST(longer AS DECIMAL(19, 0)) >= {absorbed_percent}BD * CAST(a AS DECIMAL(19, 0))")
    scored = score_cuts(counts).join(most_frequent_extensions(counts).hint("merge"), ["lang", "phrase"], "left")
    scored = scored.where(~F.coalesce(absorbed, F.lit(False)))
    ranked = scored.selectExpr("*", "CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS LONG) AS rank")
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(read_table(spark, tables_root, "documents"))
