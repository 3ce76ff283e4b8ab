"""Exact search against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quoteflow.llm import metric_tree, queries
from quoteflow.llm.metric_tree import Sphere, Tree, build_pages, exact_top_k, whole_vectors
from tests.conftest import tables_dir


def expected(ids, vectors, asked, k) -> set[tuple]:
    result = set()
    for i in asked:
        scores = vectors @ vectors[np.flatnonzero(ids == i)[0]]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
        result |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)}
    return result


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_vectors(spark, folder):
    table = pd.read_parquet(tables_dir(folder) + "/embeddings.parquet").dropna(subset=["vec_id", "embedding"])
    table = table[[np.isfinite(np.array(e, dtype=float)).all() for e in table["embedding"]]]
    ids, vectors = table["vec_id"].to_numpy(), np.floor(1024 * np.stack(table["embedding"]).astype(float)).astype(np.int64)
    assert found(queries.find_largest_products(spark, tables_dir(folder))) == expected(ids, vectors, ids[ids % 100 == 0], 10)


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_many_trees_copies_and_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(metric_tree, "TREE_VECTORS", 700)
    monkeypatch.setattr(metric_tree, "QUERY_BLOCK", 16)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(9, 12)) * 20)[draw.integers(0, 9, 6000)] + draw.normal(size=(6000, 12)) * 20 * spread
    vectors = vectors.astype(np.int64)
    vectors[:2000] = vectors[0]  # a third are copies
    vectors[2000:2010] = 0
    ids = draw.permutation(6000)
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors, strict=True)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id bigint, vector array<bigint>, tree int").repartition(4)
    assert found(exact_top_k(table, table.filter("vec_id % 40 = 0"), 5)) == expected(ids, vectors, ids[ids % 40 == 0], 5)


def test_the_tree_skips_vectors_and_misses_none():
    draw = np.random.default_rng(8)
    vectors = np.unique((draw.normal(size=(40, 16))[draw.integers(0, 40, 8000)] * 500 + draw.normal(size=(8000, 16)) * 25).astype(np.int64), axis=0)
    sphere = Sphere(int((vectors**2).sum(axis=1).max()))
    pages = build_pages(np.arange(len(vectors)), vectors, sphere)
    assert sorted(pages.loc[pages["below"] < 0, "key"]) == list(range(len(vectors)))
    assert pages.groupby("page").size().max() <= metric_tree.PAGE
    tree, compared = Tree(pages, sphere), 0

    class Counted(np.ndarray):
        def __matmul__(self, other):
            nonlocal compared
            compared += len(self)
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    for query in vectors[::400]:
        best = sorted(tree.search(query, 10, np.inf), key=lambda x: (-x[0], x[1]))
        scores = vectors @ query
        assert best == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(len(scores)), -scores))[:10]]
    assert compared < 0.3 * len(vectors) * len(vectors[::400])


def test_odd_vectors_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, -2.0001]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [-inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    want = expected(np.array([1, 2, 3, 5]), np.array([[1024, 0], [1024, 0], [0, -2049], [0, 0]]), [1, 2, 3, 5], 10)
    assert found(exact_top_k(table, table)) == want
    assert exact_top_k(table.limit(0), table).count() == 0 and exact_top_k(table, table.limit(0)).count() == 0
