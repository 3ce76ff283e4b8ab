"""The default stage bodies on made-up quotes (all rows here are invented for the test)."""

from __future__ import annotations

import datetime as dt
import decimal

from quoteflow import schemas
from quoteflow.plans import warehouse
from tests.helpers import NOW, db_row, frame

D = decimal.Decimal
DAY = dt.date(2024, 3, 14)


def _quote(se, symbol, o, h, lo, c, v, day=DAY):
    return dict(se=se, symbol=symbol, eod_date=day, open=o, high=h, low=lo, close=c, volume=v)


def test_vault_load_stage_keys_and_hash_diffs(spark):
    staged = frame(
        spark,
        [
            _quote("NYSE", "AAA", D("1"), D("2"), D("1"), D("1.5"), 10),
            _quote("NYSE", "AAA", D("1"), D("2"), D("1"), D("1.5"), 10),
            _quote("NYSE", " aaa ", D("1"), D("2"), D("1"), D("1.6"), 10),
            _quote("NASDAQ", "AAA", D("1"), D("2"), D("1"), D("1.5"), 10),
        ],
        schemas.EOD,
    )
    sat = warehouse.vault_load_stage(staged, NOW).collect()
    assert len(sat) == 3
    keys = {(r.se, r.symbol): r.stock_hk for r in sat}
    assert keys[("NYSE", "AAA")] == keys[("NYSE", " aaa ")] != keys[("NASDAQ", "AAA")]
    assert len({r.hash_diff for r in sat if r.se == "NYSE"}) == 2
    assert all(r.load_date == NOW for r in sat)
    assert warehouse.vault_hub(warehouse.vault_load_stage(staged, NOW)).count() == 2


def test_alert_stage_flags_each_rule_for_open_dates(spark):
    quotes = frame(
        spark,
        [
            _quote("NYSE", "OK", D("1"), D("2"), D("1"), D("1.5"), 10),
            _quote("NYSE", "INV", D("1"), D("1"), D("2"), D("1.5"), 10),
            _quote("NYSE", "OUT", D("3"), D("2"), D("1"), D("0.5"), 0),
            _quote("NYSE", "MISS", None, D("2"), D("1"), D("1.5"), None),
            _quote("NYSE", "OTHERDAY", D("1"), D("1"), D("2"), D("1.5"), 10, day=dt.date(2024, 3, 13)),
        ],
        schemas.EOD,
    )
    stage_rows = frame(spark, [db_row("20240314STOCKALERT", "N")], schemas.DB_LOG)
    alerts = {(r.symbol, r.alert) for r in warehouse.alert_stage(stage_rows, quotes).collect()}
    assert alerts == {
        ("INV", "high_below_low"),
        ("INV", "open_outside_range"),
        ("INV", "close_outside_range"),
        ("OUT", "open_outside_range"),
        ("OUT", "close_outside_range"),
        ("OUT", "no_volume"),
        ("MISS", "missing_price"),
        ("MISS", "no_volume"),
    }
    sanity = {r.eod_date: r for r in warehouse.quote_sanity(quotes).collect()}
    assert sanity[DAY].quotes == 4 and sanity[DAY].high_below_low == 1 and sanity[DAY].no_volume == 2
