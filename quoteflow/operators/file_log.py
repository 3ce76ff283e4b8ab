"""Operators over the extraction log (``file_load_log``), the work queue of quote units.

A log row goes absent -> pending (``N``) -> done (``Y``), and back to ``N`` when
reopened. Its key is ``(data_package_id, file_extraction_id)``. Parquet tables
cannot be updated in place, so every change is expressed as a new log DataFrame that
callers save as a new snapshot (see ``sources.store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import codes, schemas
from quoteflow.functions import day_text, id_exchange, mentions, midnight, ntz_literal, unit_id
from quoteflow.operators.codes import code_mentions
from quoteflow.operators.ordering import number_rows

_KEY = ["data_package_id", "file_extraction_id"]


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(schemas.FILE_LOG[name].dataType).alias(name)


def file_log_entries(
    grid: DataFrame, now: dt.datetime, record_source: str, date_col: str = "extraction_date"
) -> DataFrame:
    """Pending quote-unit rows, 25 columns, for each ``(se, date_col)`` of ``grid``.

    Creation, modification and extraction dates are the unit date at midnight; load
    and read dates are ``now``; both flags are ``N``; descriptors stay NULL.
    """
    day = midnight(F.col(date_col))
    values = {
        "seq_no": _typed_null("seq_no"),
        "load_date": ntz_literal(now),
        "record_source": F.lit(record_source),
        "system_id": F.lit(codes.QUOTE_SYSTEM),
        "data_package_id": F.lit(codes.QUOTE_PACKAGE),
        "file_modified_flag": F.lit(codes.PENDING),
        "file_creation_date": day,
        "file_modification_date": day,
        "file_extraction_id": unit_id(F.col(date_col), F.col("se")),
        "file_extraction_date": day,
        "file_read_date": ntz_literal(now),
        "file_processed_flag": F.lit(codes.PENDING),
    }
    return grid.select(
        *[values[c].alias(c) if c in values else _typed_null(c) for c in schemas.FILE_LOG_COLUMNS]
    )


def log_by_status(log: DataFrame, package: str = codes.QUOTE_PACKAGE, flag: str = codes.PENDING) -> DataFrame:
    """Rows of one package with one processed flag, compared exactly; NULL flags match neither."""
    return log.where((F.col("data_package_id") == package) & (F.col("file_processed_flag") == flag))


def log_for_exchange(log: DataFrame, exchange: str, match: str = "contains") -> DataFrame:
    """Rows whose ID names ``exchange``.

    ``contains``: the code lies anywhere in the ID, ignoring case, taken literally, so
    ``NYSE`` also selects ``NYSEX`` IDs. ``exact``: the ID's exchange part equals it.
    """
    if match == "exact":
        return log.where(id_exchange("file_extraction_id") == exchange)
    if match != "contains":
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    return log.where(mentions("file_extraction_id", exchange))


def candidate_units(grid: DataFrame, date_col: str = "extraction_date") -> DataFrame:
    """``(se, extraction_date, file_extraction_id)`` for each exchange and day of ``grid``."""
    return grid.select("se", F.col(date_col).alias("extraction_date"), unit_id(F.col(date_col), F.col("se")).alias("file_extraction_id"))


def exclude_logged(candidates: DataFrame, log: DataFrame, package: str = codes.QUOTE_PACKAGE) -> DataFrame:
    """Drop candidates that already have a row of ``package`` with the same ID and date.

    The row's flag does not matter; its date must equal the candidate day at midnight.
    """
    logged = log.where(F.col("data_package_id") == package).select(
        F.col("file_extraction_id").alias("_id"), F.col("file_extraction_date").alias("_ts")
    )
    cond = (candidates["file_extraction_id"] == logged["_id"]) & (
        midnight(candidates["extraction_date"]) == logged["_ts"]
    )
    return candidates.join(logged, cond, "left_anti")


def processed_mentions(
    log: DataFrame, served: DataFrame, package: str = codes.QUOTE_PACKAGE, match: str = "contains"
) -> DataFrame:
    """``(se, file_extraction_date)`` of each done row of ``package``, per exchange its ID names."""
    done = log_by_status(log, package, codes.DONE).select("file_extraction_id", "file_extraction_date")
    if match == "exact":
        return done.join(served, id_exchange(done["file_extraction_id"]) == served["se"]).select(
            "se", "file_extraction_date"
        )
    return code_mentions(done, "file_extraction_id", served).select("se", "file_extraction_date")


def exclude_processed(
    candidates: DataFrame,
    log: DataFrame,
    served: DataFrame,
    package: str = codes.QUOTE_PACKAGE,
    match: str = "contains",
) -> DataFrame:
    """Drop candidate days already done under any ID that names the exchange.

    Per exchange this is ``day NOT IN (dates of its done rows)``, three-valued: a done
    row naming the exchange with a NULL date drops all of that exchange's days.
    """
    done = processed_mentions(log, served, package, match)
    dated = done.where(F.col("file_extraction_date").isNotNull()).select(
        F.col("se").alias("_se"), F.col("file_extraction_date").alias("_ts")
    )
    blocked = done.where(F.col("file_extraction_date").isNull()).select(F.col("se").alias("_se"))
    kept = candidates.join(
        dated,
        (candidates["se"] == dated["_se"]) & (midnight(candidates["extraction_date"]) == dated["_ts"]),
        "left_anti",
    )
    return kept.join(blocked, kept["se"] == blocked["_se"], "left_anti")


def order_plan(entries: DataFrame) -> DataFrame:
    """Planned rows numbered oldest first: ``position``, ID, date and exchange part."""
    numbered = number_rows(entries, ["file_extraction_date", "file_extraction_id"])
    return numbered.select(
        "position", "file_extraction_id", "file_extraction_date", id_exchange("file_extraction_id").alias("se")
    )


def pending_units(log: DataFrame, exchange: str, match: str = "contains") -> DataFrame:
    """One exchange's pending quote rows as ``(position, yyyyMMdd, ID)``, in ID order."""
    rows = log_for_exchange(log_by_status(log), exchange, match).select(
        day_text("file_extraction_date").alias("file_extraction_date"), "file_extraction_id"
    )
    return number_rows(rows, ["file_extraction_id"], F.substring("file_extraction_id", 1, 8)).select("position", "file_extraction_date", "file_extraction_id")


def oldest_pending(log: DataFrame, exchange: str | None = None, match: str = "contains") -> DataFrame:
    """Smallest pending ``yyyyMMdd`` and smallest pending ID, each taken on its own.

    Always exactly one row, all NULL when nothing is pending. Without ``exchange`` all
    exchanges compete, so the two values may come from different rows.
    """
    rows = log_by_status(log)
    if exchange is not None:
        rows = log_for_exchange(rows, exchange, match)
    return rows.agg(
        F.min(day_text("file_extraction_date")).alias("file_extraction_date"),
        F.min("file_extraction_id").alias("file_extraction_id"),
    )


def next_unit(oldest: DataFrame) -> DataFrame:
    """The oldest pending unit as a row, or no row when nothing is pending."""
    return oldest.where(F.col("file_extraction_date").isNotNull())


def pending_quote_units(log: DataFrame) -> DataFrame:
    """Distinct pending quote units ``(file_extraction_id, se, quote_date)``.

    The exchange is the ID's part from character 18 on, the date the ``yyyyMMdd`` of
    the row's extraction date; rows with equal ID and date are one unit.
    """
    return (
        log_by_status(log)
        .select(
            "file_extraction_id",
            id_exchange("file_extraction_id").alias("se"),
            day_text("file_extraction_date").alias("quote_date"),
        )
        .dropDuplicates(["file_extraction_id", "quote_date"])
    )


def oldest_pending_per_exchange(log: DataFrame, served: DataFrame) -> DataFrame:
    """Each served exchange's smallest pending ID, with the smallest date among that ID's rows."""
    rows = log_by_status(log).select(
        id_exchange("file_extraction_id").alias("se"),
        "file_extraction_id",
        day_text("file_extraction_date").alias("_day"),
    )
    rows = rows.join(served.select("se"), "se", "left_semi")
    best = rows.groupBy("se").agg(
        F.min(F.struct("file_extraction_id", F.col("_day").isNull().alias("_missing"), "_day")).alias("_best")
    )
    return best.select("se", F.col("_best.file_extraction_id").alias("file_extraction_id"), F.col("_best._day").alias("quote_date"))


def append_log(log: DataFrame, entries: DataFrame) -> DataFrame:
    """The log with ``entries`` added, columns matched by name."""
    return log.select(*schemas.FILE_LOG_COLUMNS).unionByName(entries.select(*schemas.FILE_LOG_COLUMNS))


def upsert_file_log(log: DataFrame, entries: DataFrame, now: dt.datetime) -> DataFrame:
    """Insert ``entries``; where their ID already has quote-package rows, reopen those.

    Reopening sets load, read and modification dates to ``now``, modified ``Y`` and
    processed ``N``, and keeps the old processed date. Every other row is unchanged.
    """
    keys = entries.select(*_KEY).dropDuplicates(_KEY).withColumn("_reopen", F.lit(True))
    tagged = log.join(keys, _KEY, "left")
    hit = F.coalesce(F.col("_reopen"), F.lit(False)) & (F.col("data_package_id") == codes.QUOTE_PACKAGE)
    ts = ntz_literal(now)
    changes = {
        "load_date": ts,
        "file_read_date": ts,
        "file_modification_date": ts,
        "file_modified_flag": F.lit(codes.DONE),
        "file_processed_flag": F.lit(codes.PENDING),
    }
    updated = tagged.select(
        *[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in schemas.FILE_LOG_COLUMNS]
    )
    existing = log.where(F.col("data_package_id") == codes.QUOTE_PACKAGE).select(*_KEY)
    inserts = entries.join(existing, _KEY, "left_anti")
    return updated.unionByName(inserts.select(*schemas.FILE_LOG_COLUMNS))


def complete_file_log(log: DataFrame, ids: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark pending quote rows with an ID in ``ids`` done at ``now``.

    Only rows of the quote package flagged ``N`` change, so applying it twice gives
    the same log and rows already done keep their timestamp.
    """
    done = ids.select("file_extraction_id").dropDuplicates().withColumn("_done", F.lit(True))
    tagged = log.join(done, "file_extraction_id", "left")
    hit = (
        F.coalesce(F.col("_done"), F.lit(False))
        & (F.col("data_package_id") == codes.QUOTE_PACKAGE)
        & (F.col("file_processed_flag") == codes.PENDING)
    )
    hit = F.coalesce(hit, F.lit(False))
    changes = {"file_processed_flag": F.lit(codes.DONE), "file_processed_date": ntz_literal(now)}
    return tagged.select(
        *[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in schemas.FILE_LOG_COLUMNS]
    )
