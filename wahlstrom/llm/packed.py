"""Shuffling very many small values as packed arrays, one row per bucket and batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED = "bucket int, packed binary"
MARK_BITS = 27  # marks take 16 MB at any corpus size


def bucket_bits(spark: SparkSession) -> int:
    """Buckets of hashes: a few for each shuffle partition, so they grow as the session is sized."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(np.clip(np.ceil(np.log2(4 * partitions)), 6, 16))


def in_buckets(bits: int, hashes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, the first ``bits`` of a hash, with the values of its hashes packed together."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    parts = [part.tobytes() for part in np.split(values[order], starts[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], names=["bucket", "packed"])


def short(bits: int, hashes: np.ndarray) -> np.ndarray:
    """The 32 bits of each hash that follow those of its bucket."""
    return (hashes >> np.uint64(32 - bits)).astype(np.uint32)


def pack_marks(bits: int, shorts: np.ndarray) -> bytes:
    """The marks of one bucket, with those of the given hashes set."""
    own_bits = MARK_BITS - bits
    marks = np.zeros(1 << own_bits, bool)
    marks[shorts >> np.uint32(32 - own_bits)] = True
    return np.packbits(marks).tobytes()


def gather_marks(bits: int, rows: DataFrame) -> np.ndarray:
    """All buckets' marks (``bucket``, ``packed``) as one array of fixed size.

    There is one row for each bucket at most, so they are collected in one job: 16 MB at any corpus size.
    """
    marks = np.zeros((1 << bits, (1 << MARK_BITS - bits) // 8), np.uint8)
    for row in rows.collect():
        marks[row["bucket"]] = np.frombuffer(row["packed"], np.uint8)
    return marks.ravel()


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct rows of a structured array, ordered by its fields."""
    values = values[np.lexsort([values[name] for name in reversed(values.dtype.names)])]
    new = np.ones(len(values), bool)
    new[1:] = np.logical_or.reduce([values[name][1:] != values[name][:-1] for name in values.dtype.names])
    return values[new]
