"""License notices in texts, found through a positional index of rare words.

A template is a phrase or notice with its label. Of the words in each template's key phrases, the
index holds the two that the fewest documents contain: for every word, the templates that have it and
its position there. A text is looked up by its own words. One at place ``p`` proposes a start
``p - position`` for each of its postings, and only starts that both rare words of a template propose
are checked against the key phrases. So a text costs as much as it has rare words, however many
templates there are. A template's other words count for the score alone, so what else the corpus holds
never decides whether a notice is found. Everything is an expression on the row: no text is shuffled
and a frequent notice is no hot key.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom.sources.files import read_table

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """``keys`` are mandatory phrases of ``text``; a phrase without keys must stand in full."""

    label: str
    text: str
    keys: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def verified(self) -> list[tuple[int, str]]:
        """Position and word of everything that must match."""
        if not self.keys:
            return list(enumerate(self.words))
        places = []
        for key in self.keys:
            own = key.split()
            start = next(i for i in range(len(self.words)) if self.words[i : i + len(own)] == own)
            places += [(start + i, word) for i, word in enumerate(own)]
        return places


#: Names of license families.
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Versions and opening sentences of common license notices.
NOTICES = (
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution", ("creative commons attribution",)),
    Template("mpl-2.0", "mozilla public license v 2 0", ("mozilla public license", "2 0")),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", ("permission is hereby granted", "obtaining a copy")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use", "source and binary forms")),
)


def text_words(text_col: str) -> Column:
    """Words of a text with A-Z in lower case: digits, letters and everything beyond ASCII."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(text, BREAKS), "")


def rare_positions(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> list[list[int]]:
    """Positions of the words that must match, by the number of documents that contain them, rarest first.

    Frequencies are counted over all documents. Only one row per template word reaches the driver.
    """
    vocabulary = sorted({word for template in templates for _, word in template.verified()})
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(text_words(text_col), known)).alias("word"))
    frequency = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    idf = {word: -math.log1p(frequency.get(word, 0)) for word in vocabulary}
    return [sorted(dict(t.verified()), key=lambda i: (-idf[t.words[i]], i)) for t in templates]


def _postings(templates: tuple[Template, ...], positions: list[int]) -> dict[str, list[dict[str, int]]]:
    """For each word, the templates (by number) that have it at their given position."""
    found = defaultdict(list)
    for number, (template, position) in enumerate(zip(templates, positions, strict=True)):
        found[template.words[position]].append({"template": number, "position": position})
    return dict(found)


def _constant(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def find_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: every place of a template, in no set order.

    A place has ``label``, ``is_phrase``, ``first_word`` (from 0) and ``score``, the share of the
    template's words that stand where it has them. NULL and empty texts have no words or places;
    repeated rows have equal results. Columns already called ``n_words`` or ``licenses`` are replaced.
    """
    templates = phrases + notices
    ranked = rare_positions(docs, templates, text_col)
    rarest = _postings(templates, [order[0] for order in ranked])
    next_rarest = _postings(templates, [order[min(1, len(order) - 1)] for order in ranked])
    known = _constant(
        [
            {
                "label": template.label,
                "is_phrase": number < len(phrases),
                "words": template.words,
                "keys": [{"position": position, "word": word} for position, word in template.verified()],
            }
            for number, template in enumerate(templates)
        ],
        "array<struct<label: string, is_phrase: boolean, words: array<string>, keys: array<struct<position: int, word: string>>>>",
    )
    words = F.col("__words")
    # A text may begin with a key phrase, so a start can lie before its first word.
    before = max(len(template.words) for template in templates)

    def proposed(postings: dict[str, list[dict[str, int]]]) -> Column:
        """Template and start, as one number, of every posting of the text's words."""
        index = _constant(postings, "map<string, array<struct<template: int, position: int>>>")
        at = F.transform(words, lambda word, i: F.struct(word.alias("word"), i.cast("long").alias("at")))
        hits = F.filter(at, lambda hit: hit["word"].isin(*postings))
        return F.flatten(
            F.transform(
                hits,
                lambda hit: F.transform(
                    F.element_at(index, hit["word"]),
                    lambda posting: F.shiftleft(posting["template"].cast("long"), 32) + hit["at"] - posting["position"] + before,
                ),
            )
        )

    def place(code: Column) -> Column:
        start = (code.bitwiseAND(F.lit((1 << 32) - 1)) - before).cast("int")
        return F.struct(F.get(known, F.shiftright(code, 32).cast("int")).alias("template"), start.alias("start"))

    def has_keys(found: Column) -> Column:
        agree = F.forall(found["template"]["keys"], lambda key: F.get(words, found["start"] + key["position"]) == key["word"])
        return F.coalesce(agree, F.lit(False))

    def described(found: Column) -> Column:
        own = found["template"]["words"]
        agree = F.filter(own, lambda word, i: F.get(words, found["start"] + i) == word)
        return F.struct(
            found["template"]["label"].alias("label"),
            found["template"]["is_phrase"].alias("is_phrase"),
            F.greatest(found["start"], F.lit(0)).cast("long").alias("first_word"),
            (F.size(agree) / F.size(own)).alias("score"),
        )

    kept = [c for c in docs.columns if c not in ("n_words", "licenses")]
    worded = docs.select(*kept, text_words(text_col).alias("__words"))
    # Most texts lack a rare word and end here.
    in_doubt = F.arrays_overlap(words, F.array(*map(F.lit, rarest))) & F.arrays_overlap(words, F.array(*map(F.lit, next_rarest)))
    starts = F.array_intersect(proposed(rarest), proposed(next_rarest))
    found = F.transform(F.filter(F.transform(starts, place), has_keys), described)
    empty = F.array().cast("array<struct<label: string, is_phrase: boolean, first_word: bigint, score: double>>")
    return worded.select(*kept, F.size(words).cast("long").alias("n_words"), F.coalesce(F.when(in_doubt, found), empty).alias("licenses"))


def license_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: number, first and last start of the phrases, their labels, all labels and the best score."""
    phrases = F.filter("licenses", lambda place: place["is_phrase"])
    starts = F.transform(phrases, lambda place: place["first_word"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")

    return found.select(
        id_col,
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda place: place["score"])), F.lit(0.0)).alias("score"),
    )


def run_license_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """License notices of every document."""
    return license_report(find_licenses(read_table(spark, tables_root, "documents").select("doc_id", "text")))
