"""Operators over the alert-stage log (``db_load_log``): one row per stage date and package.

A stage ID is ``yyyyMMdd`` + ``STOCKALERT`` and names no exchange, so all exchanges
loaded on one date share one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import codes, schemas
from quoteflow.functions import ntz_literal, parse_day_text

_KEY = ["data_package_id", "db_extraction_id"]


def stage_ids(day_texts: DataFrame, day_col: str = "quote_date") -> DataFrame:
    """Distinct stage IDs ``db_extraction_id`` for a column of ``yyyyMMdd`` dates."""
    return (
        day_texts.select(F.concat(F.col(day_col), F.lit(codes.ALERT_ID_SUFFIX)).alias("db_extraction_id"))
        .where(F.col("db_extraction_id").isNotNull())
        .dropDuplicates()
    )


def db_log_entries(ids: DataFrame, now: dt.datetime, record_source: str = codes.TODAY_SOURCE) -> DataFrame:
    """Open alert-stage rows, 12 columns, one per ID of ``ids``; dates are the run time."""
    ts = ntz_literal(now)
    values = {
        "seq_no": F.lit(None).cast("bigint"),
        "load_date": ts,
        "record_source": F.lit(record_source),
        "system_id": F.lit(codes.ALERT_SYSTEM),
        "version_id": F.lit(codes.ALERT_VERSION),
        "data_package_id": F.lit(codes.ALERT_PACKAGE),
        "db_extraction_id": F.col("db_extraction_id"),
        "db_extraction_date": ts,
        "db_read_flag": F.lit(codes.DONE),
        "db_read_date": ts,
        "db_processed_flag": F.lit(codes.PENDING),
        "db_processed_date": F.lit(None).cast("timestamp_ntz"),
    }
    return ids.select("db_extraction_id").dropDuplicates().select(*[values[c].alias(c) for c in schemas.DB_LOG_COLUMNS])


def upsert_db_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Insert ``entries``; where their ID already has rows of the same package, reopen those.

    Reopening sets processed ``N``, read ``Y`` and clears the processed date.
    """
    keys = entries.select(*_KEY).dropDuplicates(_KEY).withColumn("_reopen", F.lit(True))
    tagged = log.join(keys, _KEY, "left")
    hit = F.coalesce(F.col("_reopen"), F.lit(False))
    changes = {
        "db_processed_flag": F.lit(codes.PENDING),
        "db_read_flag": F.lit(codes.DONE),
        "db_processed_date": F.lit(None).cast("timestamp_ntz"),
    }
    updated = tagged.select(
        *[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in schemas.DB_LOG_COLUMNS]
    )
    inserts = entries.dropDuplicates(_KEY).join(log.select(*_KEY), _KEY, "left_anti")
    return updated.unionByName(inserts.select(*schemas.DB_LOG_COLUMNS))


def complete_db_log(log: DataFrame, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """Close every row whose ID is in ``ids``, whatever its package or flag; others unchanged.

    Rows already closed are stamped again with ``now``.
    """
    done = ids.select("db_extraction_id").dropDuplicates().withColumn("_done", F.lit(True))
    tagged = log.join(done, "db_extraction_id", "left")
    hit = F.coalesce(F.col("_done"), F.lit(False))
    changes = {"db_processed_flag": F.lit(codes.DONE), "db_processed_date": ntz_literal(now)}
    return tagged.select(
        *[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in schemas.DB_LOG_COLUMNS]
    )


def open_alert_stages(log: DataFrame) -> DataFrame:
    """Alert-stage rows that were opened and never closed (flag not ``Y``, NULL included)."""
    rows = log.where((F.col("data_package_id") == codes.ALERT_PACKAGE) & ~F.coalesce(F.col("db_processed_flag") == codes.DONE, F.lit(False)))
    return rows.select(
        "seq_no",
        "db_extraction_id",
        parse_day_text(F.substring("db_extraction_id", 1, 8)).alias("stage_date"),
        "load_date",
    )
