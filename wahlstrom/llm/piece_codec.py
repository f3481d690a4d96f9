"""SentencePiece BPE encoding and decoding with a prefix table.

A BPE encoding is determined by its neighbouring pairs: a token sequence is the encoding of its
text exactly when every two neighbours, joined and encoded alone, come back as the same two tokens.
So each prefix of a word has one possible last token. The encoder walks the vocabulary matches of
an Aho-Corasick automaton from left to right, stores for each prefix the one match that is
compatible with the last token before it, and reads the ids backwards from the full word.

Pieces hold the word mark only at their start and never a line break, so words are encoded
independently. The distinct words of a few thousand texts are encoded together: the automaton is a
table of transitions, in which all words move on by one character at a time. Long words go alone.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wahlstrom.sources.files import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
LONGEST_CACHED = 64  # characters, also of words that are encoded together
BYTES_AT_ONCE = 3 << 20
WORDS_AT_ONCE = 1 << 16
PAIR_BITS = 21  # tested pairs that are kept for encoding words together, 8 bytes each
_SEGMENTS = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n")
_SPACED = re.compile(" ( *[^ ]*)")


def _words(text: str) -> list[str]:
    """Words of a text without the space before them. A line break starts a word; further spaces stay in front."""
    spaced = text.replace(MARK, " ").replace("\n", " \n")
    words = spaced.split(" ")
    return _SPACED.findall(" " + spaced) if "" in words else words


class _Followers(dict):
    """For each token, which tokens may follow it: those that a joint encoding leaves as they are."""

    def __init__(self, merge: Callable[[str], list[str]], most: int = 1_000_000):
        super().__init__()
        self._merge, self._most, self._tested = merge, most, 0

    def __missing__(self, left: str) -> dict[str, bool]:
        self[left] = found = _FollowersOf(self, left)
        return found

    def test(self, left: str, right: str) -> bool:
        self._tested += 1
        if self._tested > self._most:  # bounds the memory; a text under way keeps what it holds
            self.clear()
            self._tested = 0
        return not left or self._merge(left + right) == [left, right]


class _FollowersOf(dict):
    def __init__(self, table: _Followers, left: str):
        super().__init__()
        self._table, self._left = table, left

    def __missing__(self, right: str) -> bool:
        self[right] = fits = self._table.test(self._left, right)
        return fits


class _PackedIds(dict):
    """Ids of each piece as packed integers; a character without a piece has those of its bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: dict[int, int]):
        super().__init__({piece: array("i", [i]).tobytes() for piece, i in ids.items()})
        self._byte_ids = byte_ids

    def __missing__(self, char: str) -> bytes:
        return array("i", [self._byte_ids[b] for b in char.encode()]).tobytes()


class _Together:
    """Encodes many short words at once, from the same prefix table as a single one.

    Takes the ids of the pieces, those of bytes, and the test whether a token may follow another.
    """

    def __init__(self, ids: dict[str, int], byte_ids: dict[int, int], followers: _Followers):
        self._followers = followers
        pieces = {piece.replace(MARK, " "): i for piece, i in ids.items()}
        own = {chr(byte): i for byte, i in byte_ids.items() if byte < 128} | {x: i for x, i in pieces.items() if len(x) == 1}
        joined = {x: i for x, i in pieces.items() if len(x) > 1}
        self._names = {i: x.replace(" ", MARK) for x, i in (own | joined).items()} | {-1: ""}
        self._own = np.full(0x110000, -1, np.int32)  # the id of a character alone, if it has one
        self._own[[ord(x) for x in own]] = list(own.values())
        chars = sorted(set("".join(joined)) & own.keys())
        self._columns = np.zeros(0x110000, np.int32)  # 0: no piece joins this character with others
        self._columns[[ord(x) for x in chars]] = np.arange(1, len(chars) + 1)
        self._sizes = np.ones(max(self._names) + 1, np.int64)
        self._sizes[list(joined.values())] = [len(x) for x in joined]
        self._build({x: i for x, i in joined.items() if own.keys() >= set(x)} | {x: own[x] for x in chars}, len(chars) + 1)
        self._pairs = np.full(1 << PAIR_BITS, -1, np.int64)

    def _build(self, pieces: dict[str, int], width: int) -> None:
        """Transitions between beginnings of pieces, and the longest piece that ends in each."""
        starts = sorted({piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}, key=len)
        number = {"": 0} | {start: i for i, start in enumerate(starts, 1)}
        parents = np.array([0, *(number[start[:-1]] for start in starts)])
        columns = np.array([0, *(self._columns[ord(start[-1])] for start in starts)])
        tokens = np.array([-1, *(pieces.get(start, -1) for start in starts)])
        levels = np.searchsorted([len(start) for start in starts], np.arange(1, len(starts[-1]) + 2)) + 1
        moves = np.zeros((len(number), width), np.min_scalar_type(len(number)))
        longest = tokens.astype(np.int32)
        self._shorter = np.full(len(self._sizes), -1, np.int32)  # the next piece that ends in the same place
        for begin, end in pairwise(levels):
            nodes, before, column = (x[begin:end] for x in (np.arange(len(number)), parents, columns))
            shorter = moves[before, column]  # still that of the longest proper ending
            moves[before, column] = nodes
            moves[nodes] = moves[shorter]
            whole = tokens[nodes] >= 0
            self._shorter[tokens[nodes[whole]]] = longest[shorter[whole]]
            longest[nodes[~whole]] = longest[shorter[~whole]]
        self._moves, self._width, self._longest = moves.ravel(), width, longest

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which tokens may follow those on their left (-1: the start)."""
        pairs = (left.astype(np.int64) + 1) * len(self._sizes) + right
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)
        known = self._pairs[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            tested, first, place = np.unique(pairs[new], return_index=True, return_inverse=True)
            names = self._names
            fits = [self._followers[names[a]][names[b]] for a, b in zip(left[new[first]].tolist(), right[new[first]].tolist(), strict=True)]
            found = tested * 2 + np.array(fits, np.int64)
            self._pairs[slots[new[first]]] = found
            known[new] = found[place]
        return known & 1 == 1

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without spaces in front, and how many each has: 0 if one of its characters takes several."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        text = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)
        bounds = np.flatnonzero(text == 32)
        starts, ends = bounds[:-1] + (text[bounds[:-1] + 1] == 10), bounds[1:]  # no mark before a line break
        own, columns = self._own[text], self._columns[text]
        several = np.add.reduceat(own < 0, starts) > 0
        tokens = np.empty(len(text), np.int32)  # the last token of each prefix, where the prefix ends
        order = np.argsort(starts - ends, kind="stable")
        order = order[~several[order]]
        begin, sizes = starts[order], (ends - starts)[order]
        state = np.zeros(len(order), np.int64)
        for step in range(sizes.max(initial=0)):
            active = np.searchsorted(-sizes, -step)  # longer words come first
            at, first = begin[:active] + step, begin[:active]
            state = self._moves[state[:active] * self._width + columns[at]].astype(np.int64)
            token = np.where(state == 0, own[at], self._longest[state])
            while len(at):
                before = at - self._sizes[token]
                fits = self._fit(np.where(before < first, -1, tokens[before]), token)
                tokens[at[fits]] = token[fits]
                at, first, token = at[~fits], first[~fits], self._shorter[token[~fits]]
        kept = np.zeros(len(text), bool)
        at, first = begin + sizes - 1, begin
        while len(at):
            kept[at] = True
            at = at - self._sizes[tokens[at]]
            at, first = at[at >= first], first[at >= first]
        return tokens[kept], np.add.reduceat(kept, starts, dtype=np.int64)


class PieceCodec:
    """Encoder and decoder of one BPE model, given as the content of its model file.

    ``cached_words`` bounds the cache for parts of words that are encoded alone (about 300 bytes each).
    """

    def __init__(self, model_content: bytes, cached_words: int = 300_000):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_content)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any("\n" in pieces[i] or MARK in pieces[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces that span words or lines are not supported")
        self._ids = {pieces[i]: i for i in plain}
        self._scores = {pieces[i]: model.get_score(i) for i in plain}
        byte_ids = {int(pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self._bytes = {i: b for b, i in byte_ids.items()}
        self._texts = [pieces[i].replace(MARK, " ") for i in range(size)]
        for i in range(size):
            if model.is_control(i):
                self._texts[i] = ""
            elif model.is_unknown(i):
                self._texts[i] = " ⁇ "
        for i, byte in self._bytes.items():
            self._texts[i] = chr(byte) if byte < 128 else ""
        self._text_of = pa.array(self._texts, pa.string())
        self._high_bytes = np.zeros(size, dtype=bool)
        self._high_bytes[[i for i, b in self._bytes.items() if b >= 128]] = True
        self._alphabet = set("".join(self._ids))
        self._longest = max(map(len, self._ids))
        self._inside = {piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        self._automaton = ahocorasick.Automaton()
        for piece in self._alphabet | {p for p in self._ids if self._merge(p) == [p]}:
            self._automaton.add_word(piece, (piece, -len(piece)))
        self._automaton.make_automaton()
        self._packed = _PackedIds(self._ids, byte_ids)
        self._followers = _Followers(self._merge)
        self._together = _Together({p: i for p, i in self._ids.items() if p in self._automaton}, byte_ids, self._followers)
        self._runs: dict[str, bytes] = {}
        self._cached_words = cached_words

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging: best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _marks(self, count: int) -> list[str]:
        """The pieces of a run of word marks, from its length. Equal neighbours merge in pairs, all at once."""
        parts = [(1, count)]  # lengths in marks, and how many pieces of each length follow each other
        while True:
            best, at, inside = None, 0, True
            for i, (size, times) in enumerate(parts):
                merges = [(2 * size, True)] if times > 1 else []
                merges += [(size + parts[i + 1][0], False)] if i + 1 < len(parts) else []
                for merged, within in merges:
                    score = self._scores.get(MARK * merged) if merged <= self._longest else None
                    if score is not None and (best is None or score > best):
                        best, at, inside = score, i, within
            if best is None:
                return [MARK * size for size, times in parts for _ in range(times)]
            size, times = parts[at]
            if inside:
                parts[at : at + 1] = [(2 * size, times // 2), (size, times % 2)]
            else:
                after, more = parts[at + 1]
                parts[at : at + 2] = [(size, times - 1), (size + after, 1), (after, more - 1)]
            parts = [(size, times) for size, times in parts if times]

    def _split(self, run: str) -> list[str]:
        """The pieces of a run, from the table of each prefix's last token."""
        followers = self._followers
        last: list[str] = [""] * (len(run) + 1)
        after: list[dict[str, bool] | None] = [None] * (len(run) + 1)
        after[0] = followers[""]
        for end, (piece, before) in self._automaton.iter(run):
            end += 1
            if after[end] is None:
                fits = after[end + before]
                if fits is not None and fits[piece]:
                    last[end] = piece
                    after[end] = followers[piece]
        pieces, end = [], len(run)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _encode_run(self, run: str) -> bytes:
        """Ids of characters that occur in the vocabulary, or of a single other one."""
        if run not in self._alphabet and len(run) == 1:
            pieces = [run]
        elif run.startswith(MARK * 2):
            # Marks merge among themselves by position, which no pair test can express. Only the
            # last one can join the word, and it does so first.
            marks = len(run) - len(run.lstrip(MARK))
            first, *rest = self._split(run[marks - 1 :])
            pieces = self._marks(marks) + rest if first == MARK else [*self._marks(marks - 1), first, *rest]
        else:
            pieces = self._split(run)
        return b"".join(map(self._packed.__getitem__, pieces))

    def _encode_segment(self, segment: str) -> bytes:
        """No merge crosses two characters that no piece holds side by side: encode run by run."""
        if segment[1:].isalpha() and self._alphabet.issuperset(segment):
            return self._encode_run(segment)
        found, start = [], 0
        for end in range(1, len(segment) + 1):
            if segment[end - 1 : end + 1] not in self._inside:
                found.append(self._cached(segment[start:end], self._encode_run))
                start = end
        return b"".join(found)

    def _cached(self, run: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self._runs.get(run)
        if ids is None:
            ids = encode(run)
            if len(run) <= LONGEST_CACHED:
                if len(self._runs) >= self._cached_words:
                    self._runs.clear()
                self._runs[run] = ids
        return ids

    def forget_words(self) -> None:
        """Free the cache. Workers live on after a task and share memory with those of later stages."""
        self._runs.clear()

    def _encode_alone(self, word: str) -> np.ndarray:
        text = f" {word}".replace(" \n", "\n").replace(" ", MARK)
        return np.frombuffer(b"".join(map(self._encode_segment, _SEGMENTS.findall(text))), np.int32)

    def _encode_words(self, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Ids of distinct words, in another order, and the place of each word there."""
        together = pc.and_(pc.less_equal(pc.utf8_length(words), LONGEST_CACHED), pc.invert(pc.starts_with(words, " ")))
        together = np.flatnonzero(together.to_numpy(zero_copy_only=False))
        ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for start in range(0, len(together), WORDS_AT_ONCE):
            found = self._together.encode(words.take(pa.array(together[start : start + WORDS_AT_ONCE])))
            ids.append(found[0])
            counts.append(found[1])
        done = together[np.concatenate(counts) > 0]
        alone = np.setdiff1d(np.arange(len(words)), done, assume_unique=True)
        rest = [self._encode_alone(word) for word in words.take(pa.array(alone)).to_pylist()]
        sizes = np.concatenate([*counts, np.array([len(x) for x in rest], np.int64)])
        places = np.empty(len(words), np.int64)
        places[np.concatenate([done, alone])] = np.arange(len(words))
        ends = np.cumsum(np.append(0, sizes[sizes > 0]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, *rest]))), places

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Token ids (int32) of whole texts, without begin or end ids."""
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += _words(text) if text else []
            ends.append(len(words))
        distinct = pa.array(words, pa.string()).dictionary_encode()
        ids, places = self._encode_words(distinct.dictionary)
        found = ids.take(pa.array(places[distinct.indices.to_numpy()]))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends)), found.values)

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a whole text, without begin or end ids."""
        return self.encode_all([text]).values.to_numpy()

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of lists of token ids."""
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self._text_of.take(ids.values)), "")
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        in_bytes = np.zeros(len(ids), bool)
        in_bytes[np.searchsorted(ends, np.flatnonzero(self._high_bytes[values]), side="right") - 1] = True
        decoded = [self.decode(values[ends[i] : ends[i + 1]]) for i in np.flatnonzero(in_bytes)]
        return pc.replace_with_mask(texts, pa.array(in_bytes), pa.array(decoded, pa.string()))

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; broken byte sequences become replacement characters."""
        if self._high_bytes[ids].any():
            parts = [
                bytes([self._bytes[i]]) if i in self._bytes else self._texts[i].encode() for i in ids.tolist()
            ]
            text = b"".join(parts).decode("utf-8", errors="replace")
        else:
            text = "".join(map(self._texts.__getitem__, ids.tolist()))
        return text.removeprefix(" ")


@cache
def _codec(model_content: bytes) -> PieceCodec:
    """One codec per Python worker, so that its tables are built once."""
    return PieceCodec(model_content)


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (string) of each whole text to ``docs``.

    The model file is read here and sent along with the tasks, so only the caller needs to see it.
    NULL counts as empty: no ids and an empty decoded text. Every other column passes through;
    columns already called ``token_ids`` or ``decoded`` are replaced. Repeated rows stay.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    kept = docs.drop("token_ids", "decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.StringType())])
    at = kept.columns.index(text_col)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for whole in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(whole.column(at)), 0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1
            for start, end in pairwise([0, *cuts.tolist(), whole.num_rows]):
                batch = whole.slice(start, end - start)
                ids = codec.encode_all([text or "" for text in batch.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, codec.decode_all(ids)], names=schema.names)
        codec.forget_words()

    return kept.mapInArrow(encode, schema)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per encoded document: number of ids, and SHA-256 of the comma-joined ids and the decoded text."""
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_token_digests(spark: SparkSession, tables_root: str) -> DataFrame:
    """Token counts and digests of every document, with the model in the folder TOKENIZER_DIR names."""
    docs = read_table(spark, tables_root, "documents").select("doc_id", "text")
    return token_digests(encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
