"""Trading calendar: the backfill window, weekdays, closures and today's candidates.

One closure list applies to every exchange. Closures use three-valued ``NOT IN``
semantics: a single NULL closure date means no day can be proven to trade, so no day
trades at all. Spark plans ``NOT IN`` over one column as a null-aware anti join
against the broadcast closure list; the list is a calendar, a few rows per year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import date_part, is_weekday


def date_spine(spark: SparkSession, as_of: dt.date, days_back: int, served: DataFrame | None = None) -> DataFrame:
    """Calendar days ``as_of - 1`` back to ``as_of - max(days_back, 1)``; never today.

    Columns ``lvl`` (1 for yesterday) and ``extraction_date``. The window is shared by
    all exchanges; when ``served`` is given and holds no exchange there are no rows.
    """
    span = max(int(days_back), 1)
    spine = spark.range(1, span + 1, numPartitions=1).select(F.col("id").cast("int").alias("lvl"))
    spine = spine.select("lvl", F.date_sub(F.lit(as_of), F.col("lvl")).alias("extraction_date"))
    if served is not None:
        spine = spine.where(served.exists())
    return spine


def weekdays_only(df: DataFrame, date_col: str = "extraction_date") -> DataFrame:
    """Keep rows whose date falls Monday to Friday; a NULL date is dropped."""
    return df.where(is_weekday(date_col))


def exclude_holidays(df: DataFrame, holidays: DataFrame, date_col: str = "extraction_date") -> DataFrame:
    """Drop rows whose date is a closure date, with ``NOT IN`` semantics.

    ``holidays`` has one ``holiday`` date column (see ``sources.tables.holiday_dates``).
    The time of day of ``date_col`` is ignored. Any NULL holiday drops every row; an
    empty list keeps every row; a repeated holiday acts once.
    """
    return df.where(~date_part(date_col).isin(holidays.select("holiday")))


def trading_days(spine: DataFrame, holidays: DataFrame, date_col: str = "extraction_date") -> DataFrame:
    """Weekdays of ``spine`` that are not closures."""
    return exclude_holidays(weekdays_only(spine, date_col), holidays, date_col)


def trades_on(holidays: DataFrame, day: dt.date):
    """Whether ``day`` trades, as a scalar subquery: a weekday ``NOT IN`` the closure list.

    Three-valued like ``NOT IN``: a NULL closure means the day cannot be shown to trade.
    """
    if day.isoweekday() > 5:
        return F.lit(False)
    blocking = F.count_if(F.col("holiday").isNull() | (F.col("holiday") == F.lit(day)))
    return holidays.select(blocking == 0).scalar()


def today_candidates(served: DataFrame, holidays: DataFrame, as_of: dt.date) -> DataFrame:
    """One ``(se, extraction_date = as_of)`` row per served exchange when ``as_of`` trades."""
    return served.where(trades_on(holidays, as_of)).select("se", F.lit(as_of).alias("extraction_date"))


def exchange_days(served: DataFrame, days: DataFrame, date_col: str = "extraction_date") -> DataFrame:
    """Every served exchange paired with every day of ``days``: the planning grid.

    The days of a window are few (at most ``days_back``), so they are gathered into one
    array by a scalar subquery and each exchange row explodes it locally; the exchange
    side is never shuffled or paired by a join.
    """
    day_list = days.agg(F.collect_list(date_col)).scalar()
    return served.select("se", F.explode(day_list).alias(date_col))
