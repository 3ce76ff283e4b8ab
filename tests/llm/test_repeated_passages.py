"""Passage removal against a search through all windows."""

from __future__ import annotations

import re

import pyarrow as pa

from quoteflow.llm.repeated_passages import remove_repeated_passages
from quoteflow.llm.words import find_words, word_hashes
from tests.llm.rows import corpus, documents, odd_texts


def expected(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in texts.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    result = {}
    for d, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < d for j in range(i, i + size)}
        result[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return result


def test_equals_search_through_all_windows(spark):
    for texts, size in ((odd_texts(), 50), (odd_texts(), 7), (["a b a b a b a b", "b a b a", "a b"] * 3, 2), (list(corpus(spark)["text"]), 50)):
        table = documents(spark, texts)
        rows = remove_repeated_passages(table, size).collect()
        assert {r.doc_id: tuple(r[1:]) for r in rows} == expected(dict(table.select("doc_id", "text").collect()), size)


def test_no_rows_and_repeated_rows(spark):
    table = documents(spark, [" ".join(map(str, range(80)))])
    assert remove_repeated_passages(table.limit(0)).count() == 0
    nameless = table.selectExpr("cast(null as bigint) doc_id", "text", "1 start")
    rows = remove_repeated_passages(table.union(table).select("doc_id", "text").union(nameless.select("doc_id", "text"))).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]


def test_regular_texts_and_words_are_no_copies_of_each_other(spark):
    """Sequences in Thue-Morse order have equal polynomials modulo 2**64."""
    order = [bin(i).count("1") % 2 for i in range(1024)]
    texts = [" ".join(("ab", "ba")[i ^ flip] for i in order) for flip in (0, 1)]
    long_words = ["".join("ab"[i ^ flip] for i in order) for flip in (0, 1)]
    assert len(set(word_hashes(find_words(pa.array(long_words))).tolist())) == 2
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = remove_repeated_passages(table, 600).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == expected(dict(enumerate(texts)), 600)
