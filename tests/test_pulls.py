"""Pull classification, current documents and typed quotes against plain-Python statements."""

from __future__ import annotations

import collections

import pytest

from quoteflow import jobs
from tests import brute
from tests.compare import assert_same, normalise, spark_rows
from tests.conftest import tables_dir

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = tables_dir(request.param)
    return folder, brute.outcomes(folder)


def test_classify_pulls(spark, scale):
    folder, outs = scale
    expected = [
        (o["pull_id"], o["se"], o["quote_date"], o["pulled_at"], o["status"], len(o["quotes"]) if o["status"] == "quotes" else 0, o["message"])
        for o in outs.values()
    ]
    assert_same(spark_rows(jobs.classify_pulls(spark, folder)), normalise(expected))


def test_dedupe_keeps_one_row_per_pull(spark, scale):
    folder, outs = scale
    assert jobs.dedupe_pulls(spark, folder).count() == len(outs)


def test_current_unit_pull(spark, scale):
    folder, outs = scale
    current = brute.current_by_unit(outs)
    counts = collections.Counter((o["se"], o["quote_date"]) for o in outs.values())
    usable = collections.Counter((o["se"], o["quote_date"]) for o in outs.values() if brute.usable(o))
    expected = [(k[0], k[1], o["pull_id"], o["pulled_at"], usable[k], counts[k]) for k, o in current.items()]
    assert_same(spark_rows(jobs.current_unit_pull(spark, folder)), normalise(expected))


def test_current_unit_quotes(spark, scale):
    folder, outs = scale
    expected = [brute.typed(o["se"], o["quote_date"], q) for o in brute.current_by_unit(outs).values() for q in o["quotes"]]
    assert_same(spark_rows(jobs.current_unit_quotes(spark, folder)), normalise(expected))


def test_flatten_quote_xml_keeps_raw_text(spark, scale):
    folder, outs = scale
    expected = [(o["pull_id"], *[q[a] for a in brute.ATTRS]) for o in outs.values() if brute.usable(o) for q in o["quotes"]]
    assert_same(spark_rows(jobs.flatten_quote_xml(spark, folder)), normalise(expected))


def test_project_quotes(spark, scale):
    folder, outs = scale
    expected = [(o["pull_id"], *brute.typed(o["se"], o["quote_date"], q)) for o in outs.values() if brute.usable(o) for q in o["quotes"]]
    assert_same(spark_rows(jobs.project_quotes(spark, folder)), normalise(expected))


def test_pull_attempts_per_unit(spark, scale):
    folder, outs = scale
    units = collections.defaultdict(list)
    for o in outs.values():
        units[(o["se"], o["quote_date"])].append(o)
    expected = [
        (se, qd, len(os_), sum(brute.usable(o) for o in os_), sum(o["payload"] is None for o in os_),
         min(o["pulled_at"] for o in os_), max(o["pulled_at"] for o in os_), max(o["landed_at"] for o in os_))
        for (se, qd), os_ in units.items()
    ]
    assert_same(spark_rows(jobs.pull_attempts_per_unit(spark, folder)), normalise(expected))


def test_repeated_symbols(spark, scale):
    folder, outs = scale
    expected = []
    for (se, qd), o in brute.current_by_unit(outs).items():
        for symbol, n in collections.Counter(q["Symbol"] for q in o["quotes"]).items():
            if n > 1:
                expected.append((se, qd, symbol, n))
    assert_same(spark_rows(jobs.repeated_symbols(spark, folder)), normalise(expected))


def test_quote_conversion_failures(spark, scale):
    folder, outs = scale
    expected = []
    for o in outs.values():
        if not brute.usable(o):
            continue
        for q in o["quotes"]:
            for a in ("Open", "High", "Low", "Close", "Volume"):
                text = q[a]
                value = brute.whole(text) if a == "Volume" else brute.price(text)
                if text is not None and text != "" and value is None:
                    expected.append((o["pull_id"], q["Symbol"], a, text))
    assert_same(spark_rows(jobs.quote_conversion_failures(spark, folder)), normalise(expected))


def test_restated_units(spark, scale):
    folder, outs = scale
    units = collections.defaultdict(list)
    for o in outs.values():
        if brute.usable(o):
            rows = collections.Counter(brute.typed(None, None, q)[1:2] + brute.typed(None, None, q)[3:] for q in o["quotes"])
            units[(o["se"], o["quote_date"])].append((o, frozenset(rows.items())))
    expected = []
    for (se, qd), items in units.items():
        versions = {v for _, v in items}
        if len(versions) >= 2:
            times = [o["pulled_at"] for o, _ in items]
            expected.append((se, qd, len(items), len(versions), min(times), max(times)))
    assert_same(spark_rows(jobs.restated_units(spark, folder)), normalise(expected))


def test_empty_days(spark, scale):
    folder, outs = scale
    closures = {h["se_bank_holiday"].date() for h in brute.table(folder, "bank_holidays") if h["se_bank_holiday"] is not None}
    expected = []
    for (se, qd), o in brute.current_by_unit(outs).items():
        if o["status"] == "empty":
            d = brute.day(qd)
            expected.append((se, qd, o["pull_id"], d is not None and d.isoweekday() < 6 and d not in closures))
    assert_same(spark_rows(jobs.empty_days(spark, folder)), normalise(expected))


def test_login_tokens(spark, scale):
    folder, _ = scale
    expected = [(r["login_id"], r["token"], r["message"], r["ok"]) for r in brute.login_replies(folder)]
    assert_same(spark_rows(jobs.login_tokens(spark, folder)), normalise(expected))


def test_login_failures(spark, scale):
    folder, outs = scale
    used = collections.Counter(o["login_id"] for o in outs.values() if o["login_id"] is not None)
    expected = [
        (r["login_id"], r["requested_at"], r["http_status"], r["message"], used[r["login_id"]])
        for r in brute.login_replies(folder)
        if not r["ok"]
    ]
    assert_same(spark_rows(jobs.login_failures(spark, folder)), normalise(expected))
