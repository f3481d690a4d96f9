"""Nearest neighbours against inner products of all pairs."""

from __future__ import annotations

import math

import numpy as np

from wahlstrom.llm.bit_codes import encode, nearest_in_block, nearest_neighbours


def test_recall_on_vectors_without_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((20_000, 48))
    records = encode(np.arange(len(vectors)), vectors)
    queries, found, scores = nearest_in_block(records[:200], records, 20)
    products = vectors[:200] @ vectors.T
    products[np.arange(200), np.arange(200)] = -np.inf
    exact = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(set(exact[i]) & set(found[queries == i])) for i in range(200))
    assert hits >= 0.99 * exact.size
    assert np.allclose(scores, products[queries, found])


def test_copies_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    usable = {i: rng.standard_normal(8).tolist() for i in range(300)}
    usable |= {i: usable[7] for i in range(300, 400)}  # more copies than neighbours are asked for
    usable |= {1000: [1.0, 2.0], 1001: [3.0, 1.0], 1002: [2.0]}
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [1.0, None]), (2004, [math.nan] * 8), (2005, [math.inf] + [1.0] * 7), (None, [1.0] * 8)]
    rows = [(i, vector, "x") for i, vector in [*usable.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(3)
    asked = table.where("vec_id % 20 = 0 OR vec_id IN (7, 1001, 1002)")
    found: dict[int, list] = {}
    for row in nearest_neighbours(asked, table, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"]))
        assert math.isclose(row["score"], math.sumprod(usable[row["query_id"]], usable[row["vec_id"]]), rel_tol=1e-12)
    for query in [i for i in usable if i % 20 == 0 or i in (7, 1001, 1002)]:
        others = [i for i, vector in usable.items() if i != query and len(vector) == len(usable[query])]
        products = {i: float((np.array(usable[query]) * np.array(usable[i])).sum()) for i in others}
        nearest = sorted(others, key=lambda i: (-products[i], i))[:5]
        assert found.pop(query, []) == list(enumerate(nearest, 1))
    assert not found


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(empty, empty).collect() == []
