"""Builders of small made-up inputs for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from quoteflow import schemas

NOW = dt.datetime(2024, 3, 15, 17, 0, 0)


def log_row(uid: str, day: dt.date | None, flag: str | None, package: str = "DP001", processed: dt.datetime | None = None, seq: int = 0, modified: str = "N") -> dict:
    """One extraction-log row; unspecified columns are NULL."""
    ts = dt.datetime.combine(day, dt.time()) if day else None
    row = {c: None for c in schemas.FILE_LOG_COLUMNS}
    row.update(
        seq_no=seq, load_date=dt.datetime(2024, 1, 1), record_source="backfill_job", system_id="EOD",
        data_package_id=package, file_modified_flag=modified, file_creation_date=ts, file_modification_date=ts,
        file_extraction_id=uid, file_extraction_date=ts, file_read_date=dt.datetime(2024, 1, 1),
        file_processed_flag=flag, file_processed_date=processed,
    )
    return row


def db_row(stage_id: str, flag: str, package: str = "DP003", seq: int = 0, processed: dt.datetime | None = None) -> dict:
    return dict(
        seq_no=seq, load_date=dt.datetime(2024, 1, 1), record_source="today_job", system_id="STOCKALERT", version_id="100",
        data_package_id=package, db_extraction_id=stage_id, db_extraction_date=dt.datetime(2024, 1, 1), db_read_flag="Y",
        db_read_date=dt.datetime(2024, 1, 1), db_processed_flag=flag, db_processed_date=processed,
    )


def pull_row(pull_id: int, se: str, quote_date: str, payload: str | None, pulled_at: dt.datetime, landed_at: dt.datetime | None = None) -> dict:
    return dict(
        pull_id=pull_id, se=se, quote_date=quote_date, file_extraction_id=f"{quote_date}-00:00:00{se}", login_id=None,
        landing_name=f"{se}/{quote_date}/{pulled_at:%Y%m%dT%H%M%S}_{pull_id}.xml", pulled_at=pulled_at,
        landed_at=landed_at or pulled_at, http_status=200 if payload is not None else None, payload=payload,
        fetch_error=None if payload is not None else "read timeout",
    )


def frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def holidays(spark: SparkSession, days: list[dt.date | None]) -> DataFrame:
    """A closure list already cut to dates."""
    return spark.createDataFrame([(d,) for d in days], "holiday date")


def markets(spark: SparkSession, codes: list[str]) -> DataFrame:
    return frame(spark, [dict(se=c, market_name=c, active_flag="Y", added_at=dt.datetime(2020, 1, 1)) for c in codes], schemas.MARKETS)


def write_tables(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write each named table of rows as ``folder/NAME.parquet`` with its fixed schema."""
    for name, rows in tables.items():
        frame(spark, rows, schemas.TABLE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def quote_doc(*quotes: str, containers: int = 1) -> str:
    """A made-up quote document holding the given QUOTE elements."""
    body = "".join(quotes)
    return '<RESPONSE xmlns="http://quotes.example.invalid/ws" Message="Success">' + f"<QUOTES>{body}</QUOTES>" * containers + "</RESPONSE>"
