"""Date expressions: formats, weekday tests and the backfill window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyyMMdd: the date text a unit carries between steps and in requests.
DAY_FORMAT = "yyyyMMdd"
# yyyyMMdd-HH:mm:ss: the date-time prefix of a unit ID, 24-hour clock.
ID_FORMAT = "yyyyMMdd-HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_text(c: Column | str) -> Column:
    """The date as ``yyyyMMdd``; NULL stays NULL."""
    return F.date_format(_col(c), DAY_FORMAT)


def id_text(c: Column | str) -> Column:
    """The date-time as ``yyyyMMdd-HH:mm:ss``, the prefix of a unit ID."""
    return F.date_format(_col(c), ID_FORMAT)


def day_of_week(c: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(c))


def is_weekday(c: Column | str) -> Column:
    """Monday to Friday; NULL for a NULL date."""
    return ~F.dayofweek(_col(c)).isin(1, 7)


def date_part(c: Column | str) -> Column:
    """The date of a timestamp, dropping the time of day."""
    return F.to_date(_col(c))


def midnight(c: Column | str) -> Column:
    """A date as a zone-free timestamp at 00:00:00."""
    return _col(c).cast("timestamp_ntz")


def ntz_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal with exactly the wall-clock value of ``ts``.

    ``lit`` of a Python datetime goes through the session time zone; text cast to
    ``timestamp_ntz`` does not.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_day_text(c: Column | str) -> Column:
    """``yyyyMMdd`` text as a date; NULL when it is not exactly eight digits of a real date."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, DAY_FORMAT))


def window_bounds(as_of: dt.date, days_back: int) -> tuple[dt.date, dt.date]:
    """First and last day of the backfill window: ``as_of`` minus ``days_back`` to minus 1.

    A window shorter than one day still holds yesterday.
    """
    span = max(int(days_back), 1)
    return as_of - dt.timedelta(days=span), as_of - dt.timedelta(days=1)


def in_window(c: Column | str, as_of: dt.date, days_back: int) -> Column:
    """Whether a date lies inside the backfill window, both ends included."""
    first, last = window_bounds(as_of, days_back)
    return _col(c).between(F.lit(first), F.lit(last))
