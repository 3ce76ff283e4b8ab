"""Divergence of sources against the same figures taken word by word."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from quoteflow.llm import queries, source_divergence
from quoteflow.llm.source_divergence import count_words
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """``rows`` of (lang, source, text)."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = [w.translate(LOWER) for w in WORD.findall(text or "")]
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    result = set()
    for lang in documents:
        terms = [t for t, n in documents[lang].items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        whole = shares(sum(groups.values(), Counter()))
        of = {source: shares(count) for source, count in groups.items()}

        def apart(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        for source, p in of.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in terms), other.encode()) for other, q in of.items() if other != source]
            words = [(-apart(p[t], whole[t]), t.encode()) for t in terms if groups[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", words, top)):
                result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(sorted(items)[:most], 1)}
    return result


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_documents(spark, folder):
    documents = pd.read_parquet(tables_dir(folder) + "/documents.parquet")
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in documents[["lang", "source", "text"]].itertuples(index=False)]
    assert found(queries.audit_sources(spark, tables_dir(folder))) == expected(rows, 10, 10)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 7)
    rows = [("en", "a", "Red fish, BLUE fish; één Één"), ("en", "a", None), ("en", "b", "blue"), ("en", "b", "red red\x00red"), ("en", None, ""), ("en", "c", "x1y"), (None, None, "alone"), ("de", "a", "  "), ("de", "b", None)]
    rows += [("en", "b", "blue")] * 3 + [("en", "a", "long " * 5000)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, count int").repartition(3)
    for least in (1, 2):
        assert found(source_divergence.source_divergence(table, least, 2)) == expected(rows, least, 2)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "one two,three  four" * 50
    whole = count_words(text.encode())
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 3)
    assert count_words(text.encode()) == whole == Counter(w.encode() for w in WORD.findall(text))
