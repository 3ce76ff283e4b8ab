"""Unit and stage IDs.

A unit ID is the unit date as ``yyyyMMdd-00:00:00`` followed by the exchange code with
no separator, e.g. ``20240117-00:00:00NYSE``; the code starts at character 18.
An alert-stage ID is ``yyyyMMdd`` followed by ``STOCKALERT`` and names no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow import codes
from quoteflow.functions.dates import day_text, id_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_id(day: Column | str, exchange: Column | str) -> Column:
    """ID of the unit of ``exchange`` on ``day``; NULL if either part is NULL."""
    return F.concat(day_text(day), F.lit(codes.UNIT_TIME_SUFFIX), _col(exchange))


def id_exchange(extraction_id: Column | str) -> Column:
    """The exchange part of a unit ID: everything from character 18 on, '' if shorter."""
    return F.substring(_col(extraction_id), codes.ID_EXCHANGE_START, 1 << 30)


def canonical_id(extraction_date: Column | str, extraction_id: Column | str) -> Column:
    """The ID a row should carry given its date: date-time prefix plus its own exchange part."""
    return F.concat(id_text(extraction_date), id_exchange(extraction_id))


def alert_stage_id(day: Column | str) -> Column:
    """ID of the alert-stage run for ``day``: ``yyyyMMdd`` + ``STOCKALERT``."""
    return F.concat(day_text(day), F.lit(codes.ALERT_ID_SUFFIX))
