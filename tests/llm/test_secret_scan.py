"""Secret scans against Python's own regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.secret_scan import BASE_RULES, RULES, Scanner, secret_spans
from tests.conftest import tables_dir
from tests.llm.rows import corpus, documents, odd_texts

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_random_texts_equal_the_rules_one_by_one():
    # Made-up credentials in made-up text.
    parts = ["token", "toKEN", "api_key", "APIKEY", "passwd", "password", ":", "=", " ", "  ", '"', "'", "é", "secret", "AKIA", "AKIA7", "0123456789abcdef", "deadbeef", "ABCDEFGH1234", "a", "Z9", "\n", "+/_.-", "-----BEGIN RSA PRIVATE KEY-----", "ghp_"]
    draw, scanner = random.Random(3), Scanner(RULES)
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert [s for s in scanner.spans(text) if s[0] in {r.kind for r in BASE_RULES}] == expected(text), text


def test_further_kinds_and_code_points():
    key = "ghp_" + "a1B2" * 9  # made up
    assert Scanner().spans(f"né {key}, -----BEGIN EC PRIVATE KEY-----") == [("github", 3, 43), ("private_key", 45, 75)]


def test_whole_tables(spark):
    texts = [*odd_texts(), "é" * 50_000 + " token=abcdefgh12 " + "f" * 40]
    rows = documents(spark, texts).select("text", secret_spans(F.col("text")).alias("s")).collect()
    assert len(rows) == len(texts)
    for text, spans in rows:
        assert [tuple(s) for s in spans] == expected(text)
    texts = dict(zip(*(corpus(spark)[c] for c in ("doc_id", "text")), strict=True))
    for r in queries.scan_secrets(spark, tables_dir("sf0.001")).collect():
        spans = expected(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
        assert set(",".join(f"{k}:{a}:{b}" for k, a, b in spans).split(",")) - {""} <= set(r.spans.split(","))
