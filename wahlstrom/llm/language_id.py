"""Language identification of words in code-switched text with a linear-chain CRF.

Features of a word are its character n-grams, among them its affixes (n-grams that touch a word end),
and its place in a lexicon of frequent training words. Feature weights and transitions between
languages are learned together. Forward-backward then gives every word a probability for each
language; a document's language is the one with the most probability over all its words.

The model is fitted on a bounded sample (``docs_per_language`` documents of each language) and applied
to whole texts. A text is read in runs of ``RUN`` words, so long texts need no more memory than short
ones and all runs of a batch step through the chain together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wahlstrom.sources.files import read_table

UNKNOWN = "und"
RUN = 32
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 16
LEXICON_WORDS = 20_000
LEXICON_COUNT = 3
ROWS_AT_ONCE = 500
#: Documents whose words are less clearly of one language than this are rejected by the filter.
LEAST_SCORE = 0.4

_RANDOM = np.random.default_rng(7)
_GRAM_FACTORS = _RANDOM.integers(1, 1 << 62, max(NGRAMS), dtype=np.uint64) | np.uint64(1)
_WORD_FACTORS = _RANDOM.integers(1, 1 << 62, (64, 256), dtype=np.uint64)


@dataclass
class Words:
    """Distinct words as n-gram buckets (bucket 0: none) and a hash of the whole word."""

    grams: list[np.ndarray]
    starts: np.ndarray
    scale: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Words:
        marked = pc.binary_join_element_wise("\x02", pc.utf8_lower(words), "\x03", "").cast(pa.large_string())
        ends = np.frombuffer(marked.buffers()[1], np.int64)[marked.offset : marked.offset + len(marked) + 1]
        data = np.frombuffer(marked.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        starts, lengths = ends[:-1], np.diff(ends)
        left = np.repeat(ends[1:], lengths) - np.arange(len(data))
        codes = data.astype(np.uint64)
        grams = []
        for n in NGRAMS:
            mixed = np.zeros(len(data), np.uint64)
            for i in range(n):
                mixed[: len(data) - i] += codes[i:] * _GRAM_FACTORS[i]
            bucket = (mixed >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1)
            grams.append(np.where(left >= n, bucket, 0).astype(np.int32))
        place = np.minimum(np.repeat(lengths, lengths) - left, 63)
        hashes = np.add.reduceat(_WORD_FACTORS[place, data], starts)
        return cls(grams, starts, (1 / np.sqrt(lengths)).astype(np.float32), hashes)


def _chain(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over runs (run, place, language): word and summed neighbour probabilities."""
    factors = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(factors), np.ones_like(factors)
    now = factors[:, 0]
    forward[:, 0] = now / now.sum(axis=1, keepdims=True)
    for t in range(1, factors.shape[1]):
        now = (forward[:, t - 1] @ step) * factors[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(factors.shape[1] - 2, -1, -1):
        ahead = factors[:, t + 1] * backward[:, t + 1]
        inside = (t + 1 < lengths)[:, None]
        now = ahead @ step.T
        joint = (forward[:, t] * now).sum(axis=1, keepdims=True)
        pairs += step * ((forward[:, t] * inside / joint).T @ ahead)
        backward[:, t] = np.where(inside, now / now.sum(axis=1, keepdims=True), 1)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), pairs


class LanguageTagger:
    """A fitted model; ``languages`` are its labels."""

    def __init__(self, languages: list[str], lexicon: np.ndarray):
        self.languages, self.lexicon = languages, lexicon
        self.grams = np.zeros((BUCKETS, len(languages)), np.float32)
        self.entries = np.zeros((len(lexicon) + 1, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def _entry(self, words: Words) -> np.ndarray:
        """Place of each word in the lexicon, from 1; 0: not in it."""
        if not len(self.lexicon):
            return np.zeros(len(words.hashes), np.int64)
        at = np.minimum(np.searchsorted(self.lexicon, words.hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == words.hashes, at + 1, 0)

    def word_scores(self, words: Words) -> np.ndarray:
        total = sum(np.add.reduceat(self.grams[g], words.starts) for g in words.grams)
        return total * words.scale[:, None] + self.entries[self._entry(words)]

    def fit(self, texts: list[str], labels: list[str], epochs: int = 3, rate: float = 0.3) -> LanguageTagger:
        """Learn from whole texts. Half of the runs are joined from two texts, so that switches occur."""
        random = np.random.default_rng(11)
        tokens = [text.split() for text in texts]
        words = np.array([w for own in tokens for w in own], dtype=object)
        truth = np.repeat([self.languages.index(x) for x in labels], [len(own) for own in tokens])
        # Pieces of half a run, dealt in random order: neighbours in a run are of any two texts.
        halves = np.arange(len(words)) // (RUN // 2)
        whole = len(words) // RUN * RUN
        slots = {name: np.zeros_like(x) for name, x in (("grams", self.grams), ("entries", self.entries), ("transitions", self.transitions))}

        def descend(name: str, gradient: np.ndarray) -> None:
            slots[name] += gradient**2
            getattr(self, name)[...] -= rate * gradient / np.sqrt(slots[name] + 1e-6)

        for epoch in range(epochs):
            order = np.arange(len(words))
            if epoch % 2 == 0 and whole:
                dealt = random.permutation(whole // (RUN // 2))
                order = (dealt[:, None] * (RUN // 2) + np.arange(RUN // 2)).ravel()
            runs = order[: len(order) // RUN * RUN].reshape(-1, RUN) if len(order) >= RUN else order[None, :]
            runs = random.permutation(runs)
            for batch in np.array_split(runs, max(1, len(runs) // 150)):
                at = batch.ravel()
                seen = Words.of(pa.array(words[at], pa.string()))
                scores = self.word_scores(seen).reshape(*batch.shape, -1)
                found, pairs = _chain(scores, np.full(len(batch), batch.shape[1]), self.transitions)
                wanted = np.eye(len(self.languages), dtype=np.float32)[truth[at]]
                error = (found.reshape(len(at), -1) - wanted) / len(at)
                lengths = np.diff(np.append(seen.starts, len(seen.grams[0])))
                spread = np.repeat(error * seen.scale[:, None], lengths, axis=0)
                gradient = np.zeros_like(self.grams)
                for grams in seen.grams:
                    for k in range(len(self.languages)):
                        gradient[:, k] += np.bincount(grams, spread[:, k], BUCKETS)
                gradient[0] = 0
                descend("grams", gradient)
                entry = self._entry(seen)
                known = np.stack([np.bincount(entry, error[:, k], len(self.entries)) for k in range(len(self.languages))], axis=1)
                known[0] = 0
                descend("entries", known.astype(np.float32))
                steps = np.zeros_like(self.transitions)
                np.add.at(steps, (truth[batch[:, :-1]].ravel(), truth[batch[:, 1:]].ravel()), 1)
                descend("transitions", (pairs - steps) / len(at))
        return self

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and the language probabilities of all words in order."""
        lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(texts, "")))
        flat = lists.flatten()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(flat):
            return counts, np.zeros((0, len(self.languages)), np.float32)
        coded = flat.dictionary_encode()
        scores = self.word_scores(Words.of(coded.dictionary))[coded.indices.to_numpy()]
        place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
        run = np.cumsum(place % RUN == 0) - 1
        padded = np.zeros((run[-1] + 1, RUN, len(self.languages)), np.float32)
        padded[run, place % RUN] = scores
        found, _ = _chain(padded, np.bincount(run), self.transitions)
        return counts, found[run, place % RUN]


def fit_language_tagger(
    docs: DataFrame, docs_per_language: int = 250, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageTagger:
    """Fit on at most ``docs_per_language`` labelled documents of each language, drawn by a hash of the id.

    Rows without text or language are left out. Without any labelled row the model has no languages
    and finds every document unknown.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = labelled.select("id", "lang").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= docs_per_language)
    sample = sorted(map(tuple, labelled.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"], "left_semi").select("lang", "text").collect()))
    texts, labels = [text for _, text in sample], [lang for lang, _ in sample]
    counts = Counter(word for text in texts for word in text.split())
    frequent = [word for word, n in counts.most_common(LEXICON_WORDS) if n >= LEXICON_COUNT]
    lexicon = np.unique(Words.of(pa.array(frequent, pa.string())).hashes) if frequent else np.empty(0, np.uint64)
    tagger = LanguageTagger(sorted(set(labels)), lexicon)
    return tagger.fit(texts, labels) if counts else tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans`` of every row, from its whole text alone.

    ``score`` is the mean probability of the language over the words. ``spans`` lists the stretches
    of words by their likeliest language (language, first word, number of words) where a text
    switches between languages, and is empty where it does not. Texts that are NULL, empty or
    without a letter are ``und`` with score 0. Repeated rows have equal results. Columns already
    called like the results are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)
    languages = np.array([*tagger.languages, UNKNOWN], dtype=object)
    kept = docs.drop("lang_pred", "score", "spans")
    at_text = kept.columns.index(text_col)
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    span_type = T.ArrayType(T.StructType().add("lang", "string").add("first_word", "long").add("n_words", "long"))
    results = T.StructType().add("lang_pred", "string").add("score", "double").add("spans", span_type)
    schema = T.StructType([*kept.schema.fields, *results.fields])

    def one_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(at_text)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not sent.value.languages:
            lettered[:] = False
        found, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        if lettered.any():
            counts, words = sent.value.word_languages(texts.filter(pa.array(lettered)))
            starts = np.cumsum(counts) - counts
            shares = np.add.reduceat(words, starts) / counts[:, None]
            rows = np.flatnonzero(lettered)
            found[rows], score[rows] = shares.argmax(axis=1), np.minimum(shares.max(axis=1), 1)
            likeliest = words.argmax(axis=1)
            changes = np.append(True, likeliest[1:] != likeliest[:-1])
            changes[starts] = True
            first = np.flatnonzero(changes)
            owner = np.searchsorted(starts, first, side="right") - 1
            sizes = np.diff(np.append(first, len(words)))
            several = np.bincount(owner, minlength=len(rows)) > 1
            for at, own, size in zip(first[several[owner]], owner[several[owner]], sizes[several[owner]], strict=True):
                spans[rows[own]].append({"lang": languages[likeliest[at]], "first_word": at - starts[own], "n_words": size})
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(languages[found], pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))],
            names=schema.names,
        )

    def all_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield one_batch(batch.slice(start, ROWS_AT_ONCE))

    return kept.mapInArrow(all_batches, schema)


def keep_identified(docs: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` whose text is clearly of one of the languages it is labelled with.

    Texts without a letter go, and those whose words no language explains (see ``LEAST_SCORE``).
    """
    tagger = fit_language_tagger(docs, text_col=text_col, **columns)
    # The other columns travel as one, so that none is taken for a result.
    packed = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("__"), *[c for c in docs.columns if c != text_col]).alias("row"))
    found = identify_languages(packed, tagger).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return found.select(*[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_language_prediction(spark: SparkSession, tables_root: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text", "lang")
    tagger = fit_language_tagger(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), tagger).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
