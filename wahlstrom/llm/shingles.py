"""Sets of hashed word shingles, computed for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
BYTES_AT_ONCE = 1 << 20

_RANDOM = np.random.default_rng(3)
_PLACES = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_ORDER = _RANDOM.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread over all 64 bits, so that the order of hashes is arbitrary."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    spaces = _SPACE[data]
    starts = np.flatnonzero(spaces[:-1] & ~spaces[1:]) + 1
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    inside = np.flatnonzero(~spaces)
    word = np.cumsum(spaces[inside - 1]) - 1
    first = np.searchsorted(word, np.arange(len(starts)))
    words = np.add.reduceat(_PLACES[(inside - starts[word]) & 4095] * _BYTES[data[inside]], first)
    shingles = sum(words[i : len(words) - WORDS + 1 + i] * _ORDER[i] for i in range(WORDS)) if len(words) >= WORDS else words[:0]
    shingles = _mixed(shingles)
    ends = np.cumsum([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, [0, *ends])
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= WORDS:
            found.append(np.unique(shingles[begin : end - WORDS + 1]))
        else:
            short = (words[begin:end] * _ORDER[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            found.append(_mixed(np.array([short] if end > begin else [], np.uint64)))
    return found


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of five words, with A-Z in lower case.

    Words stand between ASCII white space. A text with fewer words has one shingle, all its words;
    one without words, and NULL, has none.
    """
    waiting, size = [], 0
    for text in texts:
        value = text.as_buffer()
        waiting.append(b"" if value is None else value.to_pybytes())
        size += len(waiting[-1])
        if size > BYTES_AT_ONCE:
            yield from _sets(waiting)
            waiting, size = [], 0
    yield from _sets(waiting)
