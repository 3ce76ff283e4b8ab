"""Properties over generated inputs (all generated rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from xml.sax.saxutils import quoteattr

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow import codes, schemas
from quoteflow.operators import file_log
from quoteflow.operators.ordering import number_rows
from quoteflow.sources.xml import parse_quote_documents, parse_quote_documents_any_tag
from tests.helpers import NOW, frame, log_row, pull_row

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

code_text = st.text(alphabet="ABNSXYEQ0", min_size=1, max_size=6)


@SETTINGS
@given(keys=st.lists(st.integers(-50, 50), max_size=60), parts=st.integers(1, 9))
def test_number_rows_is_a_dense_ordering(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    rows = number_rows(df, ["k"]).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(keys) + 1))
    assert [r.k for r in sorted(rows, key=lambda r: r.position)] == sorted(keys)


unit_ids = st.sampled_from([f"202403{d:02d}-00:00:00{e}" for d in (11, 12, 13) for e in ("NYSE", "NASDAQ", "NYSEX")])


@SETTINGS
@given(
    existing=st.lists(st.tuples(unit_ids, st.sampled_from(["Y", "N", None]), st.sampled_from(["DP001", "DP002"])), max_size=8, unique_by=lambda t: (t[0], t[2])),
    today=st.lists(st.sampled_from(["NYSE", "NASDAQ", "NYSEX"]), max_size=3, unique=True),
)
def test_upsert_keeps_keys_unique_and_completion_is_idempotent(spark, existing, today):
    rows = [log_row(uid, dt.date(2024, 3, int(uid[6:8])), flag, package=pkg, seq=i) for i, (uid, flag, pkg) in enumerate(existing)]
    log = frame(spark, rows, schemas.FILE_LOG) if rows else spark.createDataFrame([], schemas.FILE_LOG)
    grid = spark.createDataFrame([(e, dt.date(2024, 3, 13)) for e in today], "se string, extraction_date date")
    upserted = file_log.upsert_file_log(log, file_log.file_log_entries(grid, NOW, codes.TODAY_SOURCE), NOW)
    keys = [(r.data_package_id, r.file_extraction_id) for r in upserted.collect()]
    assert len(keys) == len(set(keys))
    ids = upserted.select("file_extraction_id")
    once = file_log.complete_file_log(upserted, ids, NOW)
    twice = file_log.complete_file_log(once, ids, NOW)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


attr_text = st.one_of(st.none(), st.text(alphabet=" 0123456789.eE+-AZaz&<>\"'Ł東", max_size=8))


@SETTINGS
@given(docs=st.lists(st.lists(st.tuples(attr_text, attr_text, attr_text), max_size=4), min_size=1, max_size=4))
def test_builtin_parse_equals_standard_library_parse(spark, docs):
    payloads = []
    for quotes in docs:
        elements = "".join(
            "<QUOTE" + "".join(f" {name}={quoteattr(v)}" for name, v in zip(("Symbol", "Open", "Volume"), q) if v is not None) + "/>"
            for q in quotes
        )
        payloads.append(f'<RESPONSE xmlns="urn:q" Message="ok">\n  <QUOTES>{elements}</QUOTES>\n</RESPONSE>')
    rows = [pull_row(i, "NYSE", "20240314", p, dt.datetime(2024, 3, 14, 20)) for i, p in enumerate(payloads)]
    df = frame(spark, rows, schemas.QUOTE_PULLS)
    a = sorted(tuple(r) for r in parse_quote_documents(df).select("pull_id", "status", "quote_count", "quotes").collect())
    b = sorted(tuple(r) for r in parse_quote_documents_any_tag(df).select("pull_id", "status", "quote_count", "quotes").collect())
    assert a == b
