"""Nearest neighbours by inner product, found through randomly rotated one-bit codes.

Every vector gets a code: one bit for the sign of each of its coordinates after a random rotation into
more dimensions. The code, the vector's length and how well the code fits it give an estimate of any
inner product with it, and a bound on the estimate's error. Queries are held against all codes; the
vectors themselves are only read where the bound allows them to be among the nearest.

Queries and vectors are dealt into blocks, and every block of queries meets every block of vectors in a
task of its own. What a task needs and returns does not depend on the size of the tables or on how many
vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom.sources.files import read_table

BITS_PER_DIMENSION = 4
DEVIATIONS = 3  # the bound on an estimate's error, in standard deviations
BLOCK = 1 << 16  # vectors in a block, on average
_QUERIES_AT_ONCE, _VECTORS_AT_ONCE, _PRODUCTS_AT_ONCE = 512, 8192, 1 << 17


@cache
def _rotation(dims: int) -> np.ndarray:
    """Unit columns at right angles, which turn a vector of ``dims`` numbers into one of as many as its code has bits."""
    bits = -(-dims * BITS_PER_DIMENSION // 8) * 8
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((bits, dims)))[0]


def _record(dims: int) -> np.dtype:
    """A vector with its code: ``length`` of the vector, ``fit`` of the code (the cosine between them)."""
    return np.dtype([("id", "<i8"), ("vector", "<f8", dims), ("length", "<f8"), ("fit", "<f8"), ("code", "u1", len(_rotation(dims)) // 8)])


def encode(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Records of vectors other than zero."""
    found = np.empty(len(ids), _record(vectors.shape[1]))
    found["id"], found["vector"] = ids, vectors
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    found["length"] = largest[:, 0] * np.linalg.norm(vectors / largest, axis=1)
    turned = (vectors / found["length"][:, None]) @ _rotation(vectors.shape[1]).T
    found["fit"] = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    found["code"] = np.packbits(turned > 0, axis=1)
    return found


def nearest_in_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products of the ``k`` nearest vectors of each query, its own id left out."""
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    turned = (queries["vector"] @ _rotation(queries["vector"].shape[1]).T).astype(np.float32)
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), _VECTORS_AT_ONCE):
        part = vectors[start : start + _VECTORS_AT_ONCE]
        signs = np.unpackbits(part["code"], axis=1).astype(np.float32) * 2 - 1
        bits = signs.shape[1]
        scale = (part["length"] / part["fit"] / np.sqrt(bits)).astype(np.float32)
        spread = (DEVIATIONS * part["length"] * np.sqrt(np.maximum(1 / part["fit"] ** 2 - 1, 0) / (bits - 1))).astype(np.float32)
        estimates = turned @ signs.T * scale
        own = queries["id"][:, None] == part["id"]
        estimates[own] = -np.inf
        if len(part) > k:
            likely = np.argpartition(estimates, -k, axis=1)[:, -k:]
        else:
            likely = np.broadcast_to(np.arange(len(part)), (len(queries), len(part)))
        rows = np.repeat(np.arange(len(queries)), likely.shape[1])
        if len(part) > k:  # their products show how near a vector must be at least
            products = _products(queries, part, rows, likely.ravel()).reshape(likely.shape)
            least = np.maximum(least, np.where(np.take_along_axis(own, likely, axis=1), -np.inf, products).min(axis=1))
        possible = ~(estimates + queries["length"][:, None].astype(np.float32) * spread < least[:, None])
        possible[rows, likely.ravel()] = True
        possible &= ~own
        rows, columns = np.nonzero(possible)
        new = [rows, part["id"][columns], _products(queries, part, rows, columns)]
        best = _first(*(np.concatenate(pair) for pair in zip(best, new, strict=True)), k)
        full = np.bincount(best[0], minlength=len(queries)) >= k
        lowest = np.full(len(queries), np.inf)
        np.minimum.at(lowest, best[0], best[2])
        least = np.where(full, lowest, -np.inf)
    return queries["id"][best[0]], best[1], best[2]


def _products(queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors have equal ones."""
    parts = [slice(i, i + _PRODUCTS_AT_ONCE) for i in range(0, len(rows), _PRODUCTS_AT_ONCE)]
    return np.concatenate([np.empty(0), *((queries["vector"][rows[x]] * vectors["vector"][columns[x]]).sum(axis=1) for x in parts)])


def _first(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The ``k`` best of each row: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return [rows[rank < k], ids[order][rank < k], scores[order][rank < k]]


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    """Encoded vectors by number of dimensions and block: ``dims``, ``block``, ``packed``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy()
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(sizes) - sizes
            found = []
            for dims in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == dims)
                encoded = encode(ids[at], values[starts[at][:, None] + np.arange(dims)])
                block = ((encoded["id"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(count)
                found += [(dims, int(i), encoded[block == i].tobytes()) for i in np.unique(block)]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["dims", "block", "packed"])

    return vectors.mapInArrow(pack, "dims int, block int, packed binary")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query.

    The nearest have the largest inner product, computed in double precision; of equals, those with the
    smallest ids. A query does not find rows with its own id, and finds fewer rows if there are fewer.
    Only vectors of the same number of dimensions are compared. Rows whose id or vector is NULL, or whose
    vector is empty, zero or holds a NULL or a number that is not finite, take no part. A vector that
    belongs to the nearest is missed if its estimate is off by more than ``DEVIATIONS`` standard deviations.
    """
    spark = queries.sparkSession
    usable = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    queries, vectors = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable) for df in (queries, vectors)
    )
    n_blocks, n_queries = max(1, -(-vectors.count() // BLOCK)), queries.count()
    # Where that makes few tasks, smaller blocks of queries keep the cluster busy. Results stay as many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_query_blocks = max(1, -(-n_queries // BLOCK), min(-(-tasks // n_blocks), -(-n_queries // _QUERIES_AT_ONCE)))
    keys = ["dims", "query_block", "block"]
    asked = _blocks(queries, n_query_blocks).withColumnRenamed("block", "query_block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    held = _blocks(vectors, n_blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))

    def meet(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(one) and len(other):
            records = _record(int(one["dims"].iloc[0]))
            asking, near = (np.frombuffer(b"".join(side["packed"]), records) for side in (one, other))
            found = [nearest_in_block(asking[i : i + _QUERIES_AT_ONCE], near, k) for i in range(0, len(asking), _QUERIES_AT_ONCE)]
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    met = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    ranked = met.selectExpr("*", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank")
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20, among all other rows."""
    vectors = read_table(spark, tables_root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
