"""Unusual price moves against each symbol's sorted earlier moves."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quoteflow import jobs
from quoteflow.operators import moves
from tests.conftest import tables_dir

SCHEMA = "se string, symbol string, eod_date date, ratio double"


def check(changes, found) -> None:
    """Every move with an earlier one is judged, by quantiles within half a point of rank."""
    history: dict[tuple, list] = {}
    got = {(r.se, r.symbol, r.eod_date): r for r in found}
    assert len(got) == len(found)
    for se, symbol, day, ratio in sorted(r for r in changes if r[3] is not None):
        earlier = history.setdefault((se, symbol), [])
        if earlier:
            r, n = got.pop((se, symbol, day)), len(earlier)
            assert (r.ratio, r.earlier_moves, r.unusual) == (ratio, n, ratio < r.low or ratio > r.high)
            for value, share in ((r.low, 0.01), (r.high, 0.99)):
                assert sum(x <= value for x in earlier) / n >= share - 0.005 and sum(x < value for x in earlier) / n <= share + 0.005
        earlier.append(ratio)
    assert not got


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_given_quotes(spark, tables):
    changes = [(r.se, r.symbol, r.eod_date, r.ratio) for r in jobs.price_changes(spark, tables_dir(tables)).collect()]
    check(changes, jobs.unusual_moves(spark, tables_dir(tables)).collect())


def test_new_days_extend_the_ranges(spark, tmp_path):
    draw = random.Random(5)
    days = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(400)]
    changes = [("X", s, d, draw.choice([None, 1.0, draw.gauss(1, 0.02)])) for s in ("A", "B", "é") for d in days if draw.random() < 0.9]
    store, found = moves.range_store(spark, str(tmp_path / "ranges")), []
    for first, last in ((0, 150), (150, 151), (100, 300), (300, 400)):  # some days come twice
        part = [c for c in changes if days[first] <= c[2] <= days[last - 1]]
        found += moves.watch_moves(spark.createDataFrame(part, SCHEMA), store).collect()
    check(changes, found)
    assert moves.watch_moves(spark.createDataFrame([], SCHEMA), store).count() == 0


def test_long_series_stay_within_the_error(spark, tmp_path):
    draw = random.Random(6)
    values = [draw.gauss(1, 0.02) for _ in range(30_000)]
    store, start = moves.range_store(spark, str(tmp_path / "ranges")), dt.date(1900, 1, 1)
    for part in range(3):
        rows = [("X", "A", start + dt.timedelta(i), values[i]) for i in range(part * 10_000, part * 10_000 + 10_000)]
        store_rows = spark.createDataFrame(rows, SCHEMA)
        moves.watch_moves(store_rows, store)
    (last,) = moves.watch_moves(spark.createDataFrame([("X", "A", start + dt.timedelta(30_000), 1.2)], SCHEMA), store).collect()
    assert last.earlier_moves == 30_000 and last.unusual
    assert abs(sum(v < last.low for v in values) / 30_000 - 0.01) <= 0.005 and abs(sum(v < last.high for v in values) / 30_000 - 0.99) <= 0.005
