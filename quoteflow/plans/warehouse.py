"""Default bodies of the two downstream stages.

The load stage takes a staged batch into a Data Vault style warehouse: a hub key
per listed stock (exchange + symbol), and one satellite row per stock and day whose
descriptive values are fingerprinted by a hash diff, so reloading an unchanged day
adds nothing new and a restated day shows up as a new hash diff.

The alert stage runs once per loaded trading date and flags quotes that cannot be
right as delivered: high below low, open or close outside the day's range, prices
missing, or no volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import ntz_literal, parse_day_text

# Separator between the parts of a hashed business key or hash diff.
KEY_SEPARATOR = "||"


def _norm(c: Column) -> Column:
    return F.coalesce(F.upper(F.trim(c.cast("string"))), F.lit(""))


def stock_key(se: Column, symbol: Column) -> Column:
    """Hub hash key of a listed stock: SHA-256 of trimmed, upper-cased exchange and symbol."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, _norm(se), _norm(symbol)), 256)


def hash_diff(*cols: Column) -> Column:
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *[_norm(c) for c in cols]), 256)


def vault_load_stage(staged: DataFrame, load_date: dt.datetime, record_source: str = "eod_staging") -> DataFrame:
    """Satellite rows of the staged batch: one per stock, day and distinct set of values."""
    values = [F.col(c) for c in ("open", "high", "low", "close", "volume")]
    rows = staged.select(
        stock_key(F.col("se"), F.col("symbol")).alias("stock_hk"),
        "se",
        "symbol",
        "eod_date",
        *values,
        hash_diff(*values).alias("hash_diff"),
    )
    return rows.dropDuplicates(["stock_hk", "eod_date", "hash_diff"]).select(
        "*", ntz_literal(load_date).alias("load_date"), F.lit(record_source).alias("record_source")
    )


def vault_hub(satellite: DataFrame) -> DataFrame:
    """Hub rows: each listed stock once."""
    return satellite.select("stock_hk", "se", "symbol").dropDuplicates(["stock_hk"])


# Alert rules: name and the condition that raises it.
def _rules() -> list[tuple[str, Column]]:
    o, h, lo, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    return [
        ("high_below_low", h < lo),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("missing_price", o.isNull() | h.isNull() | lo.isNull() | c.isNull()),
        ("no_volume", v.isNull() | (v <= 0)),
    ]


def alert_stage(stage_rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Alerts for the quotes of each stage date: ``(db_extraction_id, se, symbol, eod_date, alert)``.

    ``stage_rows`` are alert-stage log rows; the date is the first 8 characters of
    their ID. Each quote is checked once against every rule.
    """
    days = stage_rows.select(
        "db_extraction_id", parse_day_text(F.substring("db_extraction_id", 1, 8)).alias("eod_date")
    ).dropDuplicates(["db_extraction_id"])
    rules = _rules()
    flagged = quotes.select(
        "se",
        "symbol",
        "eod_date",
        F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
            lambda x: x.isNotNull(),
        ).alias("_alerts"),
    ).where(F.size("_alerts") > 0)
    return flagged.join(days, "eod_date").select("db_extraction_id", "se", "symbol", "eod_date", F.explode("_alerts").alias("alert"))


def quote_sanity(quotes: DataFrame) -> DataFrame:
    """Per unit ``(se, eod_date)``: quotes in total and how many break each alert rule."""
    rules = _rules()
    return quotes.groupBy("se", "eod_date").agg(
        F.count("*").alias("quotes"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules],
    )
