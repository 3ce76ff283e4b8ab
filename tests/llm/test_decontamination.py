"""Benchmark passages against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.decontamination import decontaminate, with_benchmark_hits
from tests.conftest import tables_dir
from tests.llm.rows import documents, prose


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts: dict, items: list[tuple], window: int = 13) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    sizes, result = {len(w) for w in windows}, {}
    for d, text in texts.items():
        w, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (t := tuple(w[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[t]
        result[d] = (len(w), len(hit), sorted(found))
    return result


def test_random_texts_equal_search_for_every_window(spark):
    draw = random.Random(2)
    some = prose(draw, 6)
    items = [(i, " ".join(draw.choice(some) for _ in range(draw.choice([0, 2, 5, 13, 14, 40])))) for i in range(30)] + [(99, None), (3, items_text := "Repeated item, with punctuation: " * 4), (98, items_text)]
    for least in (0, 5):
        chosen = [x for x in items if len(words_of(x[1])) >= least]
        texts = [None, "", *(", ".join(draw.choice(some + [draw.choice(items)[1] or ""]) for _ in range(draw.randint(1, 60))).upper() for _ in range(60))]
        table = documents(spark, texts)
        want = expected(dict(table.select("doc_id", "text").collect()), chosen)
        cleaned = []
        for part_characters in (1_000_000, 1500):  # one automaton, and several
            found = with_benchmark_hits(table, spark.createDataFrame(chosen, "item_id bigint, text string"), part_characters=part_characters)
            rows = found.select("row.doc_id", "hits.*").collect()
            assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want
            cleaned.append({r.doc_id: r.cleaned for r in rows})
        assert cleaned[0] == cleaned[1]


def test_given_tables(spark):
    folder = tables_dir("sf0.001")
    texts, items = (dict(spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()) for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = expected(texts, list(items.items()))
    for r in queries.find_contamination(spark, folder).collect():
        n_words, n_hit, found = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(found), n_hit > 0 and 20 * n_hit >= n_words)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_passages_are_cut_out_and_contaminated_documents_dropped(spark):
    passage, rest = " ".join(f"é{i}" for i in range(13)), " ".join(f"w{i}" for i in range(400))
    table = documents(spark, [f"Ä {rest} {passage}! {rest}", f"{rest[:300]} {passage}", None, rest]).withColumn("hits", F.lit(1)).withColumn("_hits", F.lit(1)).withColumn("row", F.lit(1))
    benchmark = spark.createDataFrame([(1, passage.upper().replace("É", "é"))], "item_id bigint, text string")
    kept = {r.doc_id: r for r in decontaminate(table, benchmark).collect()}
    assert {d: r.text for d, r in kept.items()} == {0: f"Ä {rest} ! {rest}", 14: None, 21: rest}
    assert kept[0].n_chars == len(kept[0].text) and decontaminate(table, benchmark).columns == table.columns
    assert decontaminate(table, benchmark.limit(0)).count() == 4 and decontaminate(table.limit(0), benchmark).count() == 0
