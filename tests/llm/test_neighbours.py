"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from quoteflow.llm import queries
from quoteflow.llm.neighbours import nearest_neighbours
from tests.conftest import tables_dir


def expected(ids: np.ndarray, vectors: np.ndarray, asked: np.ndarray, k: int) -> dict[int, list[int]]:
    result = {}
    for i in asked:
        scores = vectors @ vectors[ids == i][0]
        order = [int(ids[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i]
        result[int(i)] = order[:k]
    return result


def recall(rows, want: dict[int, list[int]]) -> float:
    got: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r)
    assert got.keys() == want.keys()
    for query, found in got.items():
        assert [r["rank"] for r in found] == list(range(1, len(want[query]) + 1))
        assert len({r.vec_id for r in found}) == len(found) and query not in {r.vec_id for r in found}
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
    return float(np.mean([len({r.vec_id for r in got[q]} & set(w)) / len(w) for q, w in want.items()]))


def test_recall_on_given_vectors(spark):
    rows = spark.read.parquet(tables_dir("sf0.1") + "/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    found = queries.find_neighbours(spark, tables_dir("sf0.1")).collect()
    assert recall(found, expected(ids, vectors, ids[ids % 20 == 0], 20)) >= 0.9


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_with_clusters_and_copies(spark, lengths):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 5000)] + draw.normal(size=(5000, 16)) * 0.3
    vectors /= 1 if lengths else np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:1700] = vectors[0]  # a third are copies
    ids = draw.permutation(5000)
    table = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)], "vec_id bigint, embedding array<double>, list int").repartition(4)
    found = nearest_neighbours(table, table.filter("vec_id % 25 = 0"), 10).collect()
    assert recall(found, expected(ids, vectors, ids[ids % 25 == 0], 10)) >= 0.9


def test_full_results_on_vectors_of_low_rank(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(15_000, 8)) @ draw.normal(size=(8, 64)) + draw.normal(size=(15_000, 64)) * 0.3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>").repartition(4)
    ids = np.arange(15_000)
    want = expected(ids, vectors, ids[ids % 75 == 0], 20)
    for list_vectors in (1000, 100):  # 16 lists, and 123
        assert recall(nearest_neighbours(table, table.filter("vec_id % 75 = 0"), 20, list_vectors).collect(), want) >= 0.9


def test_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = [tuple(r) for r in nearest_neighbours(table, table, 20).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 0.0), (2, 1, 1, 1.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0 and nearest_neighbours(table, table.limit(0)).count() == 0
