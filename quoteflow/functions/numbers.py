"""Conversion of quote attribute text to numbers.

The service sends every value as attribute text. Prices become ``decimal(18,4)``,
rounded half up; exponent notation is accepted; empty or non-numeric text becomes
NULL. Volumes become the whole number the text denotes (``'123.0'`` is 123), else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
# Wide enough for every bigint with room for a fractional part to test.
_WIDE_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(text: Column | str) -> Column:
    """Attribute text as ``decimal(18,4)``; NULL if absent, empty, not a number or too large."""
    return _col(text).try_cast(PRICE_TYPE)


def to_whole(text: Column | str) -> Column:
    """Attribute text as a bigint when it denotes a whole number that fits, else NULL."""
    wide = _col(text).try_cast(_WIDE_TYPE)
    return F.when(wide == F.floor(wide), wide.try_cast("bigint"))
