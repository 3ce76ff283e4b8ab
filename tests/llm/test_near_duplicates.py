"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quoteflow.llm.near_duplicates import components, drop_near_duplicates, estimated_similarity, near_duplicates, _registers
from quoteflow.llm.words import mixed
from tests.llm.rows import corpus, documents, odd_texts, prose


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    sets = {}
    for d, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t or ""))
        sets[d] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * (n := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - n):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def chain_of_edits(n: int) -> list[str]:
    """Each made-up text is similar to the next, the first and the last are not."""
    draw = random.Random(9)
    words, texts = prose(draw, 200), []
    for i in range(n):
        words = list(words)
        words[i * 17 % 200] = f"new{i}"
        texts.append(" ".join(words))
    return texts


def test_equals_comparison_of_all_pairs(spark):
    for texts in (odd_texts() + chain_of_edits(40), list(corpus(spark)["text"])):
        table = documents(spark, texts)
        rows = near_duplicates(table, shingle_words=4).collect()
        assert {r.doc_id: tuple(r[1:]) for r in rows} == expected(dict(table.select("doc_id", "text").collect()), 4)


def test_no_rows_nameless_and_repeated_rows(spark):
    table = documents(spark, ["a b c d e f", "a b c d e f", None])
    assert near_duplicates(table.limit(0)).count() == 0
    odd = table.union(table).union(table.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert sorted(r.component_id for r in near_duplicates(odd).collect() if r.doc_id is not None) == [0, 0, 0, 0, 14, 14]
    kept = drop_near_duplicates(table.withColumn("a", F.lit(1)).withColumn("band", F.lit(2)))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 14] and kept.columns[-2:] == ["a", "band"]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(60)] + [(100 + i, 200) for i in range(5)] + [(7, 3)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 105), 200]}


def test_estimates_are_close():
    for common in (0, 500, 900):
        left = np.arange(1000, dtype=np.uint64)
        both = np.concatenate([mixed(left + np.uint64(5)), mixed(np.arange(1000 - common, 2000 - common, dtype=np.uint64) + np.uint64(5))])
        a, b = (pa.array([r], pa.list_(pa.int32())) for r in _registers(both, np.array([1000, 1000])))
        size = pa.array([1000])
        assert abs(estimated_similarity.func(a, b, size, size)[0].as_py() - common / (2000 - common)) < 0.2
