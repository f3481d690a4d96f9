"""Spelling variants: words that differ by one edit, and the common form each probably stands for.

The vocabulary is scanned as sorted lists. Neighbours in a list share a prefix, and with it the rows of
the edit matrix against the word in hand, so each row is computed once for all words that share it. A
row without a value of one edit or less rules out the whole range of words with that prefix.

One edit leaves the first or the second half of two words alike. So the vocabulary is listed twice,
from front to back and from back to front, and each list falls into ranges of words that share a half.
Ranges spread over the cluster. Their size depends on the number of different words, not on how often
they occur.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wahlstrom import session

#: Letters of a word: A-Z, a-z and the accented letters (with the two signs among them) up to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
_AFTER_ALL = "\U0010ffff"
_FAR = 2  # more than one edit; larger values tell nothing more


def long_words(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``word`` of every run of at least ``min_chars`` letters in the texts, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_chars},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def near_in_range(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Positions of all pairs in a sorted list of different words that one edit turns into each other.

    All words have their first ``shared`` characters in common.
    """
    for at, word in enumerate(words):
        size = len(word)
        # rows[d] holds the edits between the first shared + d characters of the list's current word
        # and as many of this word, one fewer and one more.
        rows = [(1, 0, 1)]
        place, before = at + 1, word
        while place < len(words):
            other = words[place]
            depth = shared
            limit = min(len(before), len(other), shared + len(rows) - 1)
            while depth < limit and before[depth] == other[depth]:
                depth += 1
            del rows[depth - shared + 1 :]
            fewer, same, more = rows[-1]
            while depth < len(other):
                char = other[depth]
                fewer = min(fewer + (word[depth - 1 : depth] != char), same + 1)
                same = min(same + (word[depth : depth + 1] != char), more + 1, fewer + 1) if depth < size else _FAR
                more = min(more + (word[depth + 1 : depth + 2] != char), same + 1) if depth + 1 < size else _FAR
                depth += 1
                if fewer > 1 and same > 1 and more > 1:
                    break
                rows.append((fewer, same, more))
            else:
                edits = {size + 1: fewer, size: same, size - 1: more}.get(len(other), _FAR)
                if edits == 1:
                    yield at, place
                before, place = other, place + 1
                continue
            before, place = other, bisect_left(words, other[:depth] + _AFTER_ALL, place + 1)


def _near_pairs(vocabulary: DataFrame, min_chars: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all ordered pairs of words with one edit between them."""
    sized = vocabulary.withColumn("size", F.char_length("word"))
    # ``least`` is the size of the shorter word of a pair, which sets where both are halved.
    sized = sized.select("word", "n", F.explode(F.array("size", F.col("size") - 1)).alias("least")).where(F.col("least") >= min_chars)
    half = F.floor(F.col("least") / 2).cast("int")
    front = sized.select("word", "n", "least", F.lit(False).alias("backwards"), F.col("word").alias("spelt"), half.alias("shared"))
    back = sized.select("word", "n", "least", F.lit(True).alias("backwards"), F.reverse("word").alias("spelt"), (F.col("least") - half).alias("shared"))
    listed = front.union(back).withColumn("stem", F.expr("left(spelt, shared)"))
    keys = ["backwards", "least", "stem"]
    ranges = listed.select(*keys, "spelt", "n").repartition(*keys).sortWithinPartitions(*keys, "spelt")

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found: list[tuple[str, str, int]] = []
        for (backwards, least, stem), members in groupby(rows, key=lambda row: row[:3]):
            spelt, counts = zip(*(row[3:] for row in members), strict=True)
            words = [word[::-1] for word in spelt] if backwards else spelt
            for one, other in near_in_range(list(spelt), len(stem)):
                if least not in (len(spelt[one]), len(spelt[other])):
                    continue  # two longer words meet where both are halved at their own size
                if backwards and words[one][: least // 2] == words[other][: least // 2]:
                    continue  # met in the other list
                found += [(words[one], words[other], counts[other]), (words[other], words[one], counts[one])]
            if len(found) > 10_000:
                yield _as_batch(found)
                found = []
        yield _as_batch(found)

    return ranges.mapInArrow(pairs, "word string, near string, near_n long")


def _as_batch(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    types = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types.values())], names=list(types))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_chars: int = 7, min_count: int = 2, times_as_common: int = 10) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence in its column ``word``; others are ignored. Words of fewer than
    ``min_chars`` characters or ``min_count`` occurrences, and NULL, are left out. ``n`` counts the
    occurrences, ``n_near`` the words that one inserted, deleted or replaced character turns into this
    one. The most frequent of them (of equals, the first in code-point order) is the word's ``form`` if
    it occurs ``times_as_common`` as often; otherwise ``form`` and ``form_n`` are NULL. ``root`` is
    where following forms ends, the word itself if it has none.
    """
    if times_as_common < 2:
        raise ValueError("a form must be more frequent than its variants, or forms could lead in a circle")
    session.checkpoint_dir(words.sparkSession)
    counted = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = counted.where(F.col("n") >= min_count).checkpoint()
    near = _near_pairs(vocabulary, min_chars).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("first")
    )
    known = vocabulary.join(near, "word", "left")
    is_form = -F.col("first.rarity") >= times_as_common * F.col("n")
    known = known.select(
        "word",
        F.when(is_form, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("first.rarity")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
