"""Operational reports: what is stuck, what landed late, what disagrees.

All are set-based DataFrame plans over the logs and the compact pull outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import codes
from quoteflow.functions import date_part, day_text, id_exchange, is_weekday, midnight, parse_day_text, to_price, to_whole, unit_id
from quoteflow.operators.codes import code_mentions
from quoteflow.operators.file_log import log_by_status, pending_quote_units
from quoteflow.operators.pulls import (
    COPY_KEY,
    is_usable,
    with_copy_key,
    with_documents,
    pull_outcomes,
    quote_elements,
    unit_pulls,
    current_pulls,
)
from quoteflow.sources.xml import parse_login_replies


def pull_attempts_per_unit(outcomes: DataFrame) -> DataFrame:
    """Per unit: distinct pulls, usable ones, ones without response, and their times."""
    return unit_pulls(outcomes).select(
        "se",
        "quote_date",
        F.col("all_pulls").alias("attempts"),
        F.col("usable_pulls").alias("usable"),
        "no_response",
        "first_pulled_at",
        "last_pulled_at",
        "last_landed_at",
    )


def login_tokens(logins: DataFrame) -> DataFrame:
    """Session token and message of each login reply; ``ok`` for a non-empty token."""
    return parse_login_replies(logins).select("login_id", "token", "message", "ok")


def login_failures(logins: DataFrame, pulls: DataFrame) -> DataFrame:
    """Logins that gave no usable token, with how many distinct pulls used each."""
    failed = parse_login_replies(logins).where(~F.col("ok"))
    used = (
        pulls.select("login_id", "pull_id")
        .where(F.col("login_id").isNotNull())
        .groupBy("login_id")
        .agg(F.count_distinct("pull_id").alias("pulls"))
    )
    return failed.join(used, "login_id", "left").select(
        "login_id", "requested_at", "http_status", "message", F.coalesce(F.col("pulls"), F.lit(0)).alias("pulls")
    )


def empty_days(outcomes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Units whose current document holds no quote, marked by whether the date trades.

    Here a NULL closure is ignored: the flag says whether this one date is a weekday
    that no known closure covers.
    """
    empty = current_pulls(outcomes).where(F.col("current_status") == codes.EMPTY)
    closures = holidays.where(F.col("holiday").isNotNull()).select(F.col("holiday").alias("_day")).dropDuplicates()
    dated = empty.withColumn("_day", parse_day_text("quote_date"))
    marked = dated.join(closures.withColumn("_closed", F.lit(True)), "_day", "left")
    trading = F.coalesce(is_weekday("_day") & F.col("_closed").isNull(), F.lit(False))
    return marked.select("se", "quote_date", "pull_id", trading.alias("trading"))


def stuck_units(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending quote units without a usable document, with their latest attempt and its status."""
    units = pending_quote_units(log)
    last = outcomes.groupBy("se", "quote_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_usable()).alias("_usable"),
        F.max(F.struct("pulled_at", "pull_id", "status")).alias("_last"),
    )
    joined = units.join(last, ["se", "quote_date"], "left").where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
    return joined.select(
        "file_extraction_id",
        "se",
        "quote_date",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.col("_last.pulled_at").alias("last_pulled_at"),
        F.col("_last.status").alias("last_status"),
    )


def late_restatements(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Done quote rows whose unit received usable pulls after it was completed."""
    done = log_by_status(log, codes.QUOTE_PACKAGE, codes.DONE).where(F.col("file_processed_date").isNotNull())
    done = done.select(
        "seq_no",
        "file_extraction_id",
        "file_processed_date",
        id_exchange("file_extraction_id").alias("se"),
        day_text("file_extraction_date").alias("quote_date"),
    )
    usable = outcomes.where(is_usable()).select("se", "quote_date", "pulled_at")
    later = done.join(usable, ["se", "quote_date"]).where(F.col("pulled_at") > F.col("file_processed_date"))
    return later.groupBy("seq_no", "file_extraction_id", "file_processed_date").agg(
        F.count("*").alias("later_pulls"), F.max("pulled_at").alias("last_pulled_at")
    )


def _typed_struct(q):
    return F.struct(
        q["symbol"].alias("symbol"),
        to_price(q["open_text"]).alias("open"),
        to_price(q["high_text"]).alias("high"),
        to_price(q["low_text"]).alias("low"),
        to_price(q["close_text"]).alias("close"),
        to_whole(q["volume_text"]).alias("volume"),
    )


def pull_versions(pulls: DataFrame) -> DataFrame:
    """Each distinct usable pull with a fingerprint of its multiset of typed quote rows.

    The rows are sorted before hashing, so element order does not matter and two
    pulls share a fingerprint exactly when they hold the same quotes.
    """
    parsed = with_documents(with_copy_key(pulls), "pull_id", "se", "quote_date", "pulled_at")
    usable = parsed.where(is_usable())
    fingerprint = F.sha2(F.to_json(F.array_sort(F.transform("quotes", _typed_struct))), 256)
    versions = usable.select("pull_id", "se", "quote_date", "pulled_at", fingerprint.alias("version"))
    return versions.dropDuplicates(["pull_id"])


def restated_units(pulls: DataFrame) -> DataFrame:
    """Units whose usable pulls hold at least two different versions of the day."""
    versions = pull_versions(pulls)
    per_unit = versions.groupBy("se", "quote_date").agg(
        F.count("*").alias("usable_pulls"),
        F.count_distinct("version").alias("versions"),
        F.min("pulled_at").alias("first_pulled_at"),
        F.max("pulled_at").alias("last_pulled_at"),
    )
    return per_unit.where(F.col("versions") >= 2)


def repeated_symbols(pulls: DataFrame) -> DataFrame:
    """Symbols occurring more than once in a unit's current document (text as written)."""
    current = current_pulls(pull_outcomes(pulls)).select(*COPY_KEY, "se", "quote_date")
    rows = quote_elements(pulls, current)
    counts = rows.groupBy("se", "quote_date", "symbol").agg(F.count("*").alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


# Numeric quote attributes, as named in the documents, with their raw-text columns.
_NUMERIC_ATTRIBUTES = (("Open", "open_text"), ("High", "high_text"), ("Low", "low_text"), ("Close", "close_text"), ("Volume", "volume_text"))


def quote_conversion_failures(pulls: DataFrame) -> DataFrame:
    """Attribute values present and non-empty that do not convert to numbers."""
    parsed = with_documents(with_copy_key(pulls), "pull_id").where(is_usable())
    rows = parsed.select("pull_id", F.posexplode("quotes").alias("_pos", "_q")).select("pull_id", "_pos", "_q.*")
    cells = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(col).alias("value_text")) for name, col in _NUMERIC_ATTRIBUTES])
    long = rows.select("pull_id", "_pos", "symbol", F.inline(cells))
    converted = F.when(F.col("attribute") == "Volume", to_whole("value_text").cast("string")).otherwise(
        to_price("value_text").cast("string")
    )
    failed = long.where(F.col("value_text").isNotNull() & (F.col("value_text") != "") & converted.isNull())
    # The same element of two copies of one pull fails twice.
    return failed.dropDuplicates(["pull_id", "_pos", "attribute"]).select("pull_id", "symbol", "attribute", "value_text")


def partial_documents(pulls: DataFrame) -> DataFrame:
    """Current documents that lack symbols which the exchange's documents before and after have.

    Days without a quote are skipped over. At either end only the one neighbour counts, and
    symbols are compared without surrounding spaces. Each document hands its symbols to its
    neighbours, so that no exchange's symbols ever meet in one task.
    """
    current = current_pulls(pull_outcomes(pulls)).where(F.col("current_status") == codes.QUOTES)
    days = Window.partitionBy("se").orderBy("quote_date")
    around = F.array(*[F.struct(f(F.struct("quote_date")).over(days).alias("day")) for f in (F.lag, F.lead)])
    current = current.select("se", "quote_date", "pull_id", "pulled_at", *COPY_KEY, F.transform(around, lambda n: n["day"]["quote_date"]).alias("_around"))
    current = current.withColumn("_around", F.filter("_around", lambda day: day.isNotNull()))
    symbols = quote_elements(pulls, current).select(*COPY_KEY, F.trim("symbol").alias("symbol")).where(F.col("symbol") != "").distinct()
    has = symbols.join(current.select("se", "quote_date", "_around", *COPY_KEY), COPY_KEY)
    told = has.select("se", "symbol", F.explode("_around").alias("quote_date"), F.lit(1).alias("_near"), F.lit(0).alias("_own")).unionByName(
        has.select("se", "symbol", "quote_date", F.lit(0).alias("_near"), F.lit(1).alias("_own"))
    )
    known = told.groupBy("se", "quote_date", "symbol").agg(F.sum("_near").alias("_near"), F.sum("_own").alias("_own"))
    lacks = (F.col("_own") == 0) & (F.col("_near") == F.size("_around"))
    counted = current.join(known, ["se", "quote_date"]).groupBy("se", "quote_date", "pull_id", "pulled_at").agg(
        F.sum("_own").cast("bigint").alias("symbols"), F.count_if(lacks).alias("missing")
    )
    return counted.where(F.col("missing") > 0)


def backfill_gaps(missing: DataFrame, trading: DataFrame) -> DataFrame:
    """Planned days (``se``, ``extraction_date``) joined into gaps of consecutive trading days.

    ``trading`` lists the trading days of the window, at most one row per day; its numbering
    tells which days follow each other across weekends and closures. ``ongoing`` gaps reach
    the latest trading day.
    """
    numbered = trading.select("extraction_date", F.row_number().over(Window.orderBy("extraction_date")).alias("_day"), F.max("extraction_date").over(Window.partitionBy()).alias("_latest"))
    # Consecutive days have the same difference between their place among all days and among the missing ones.
    place = F.row_number().over(Window.partitionBy("se").orderBy("extraction_date"))
    runs = missing.join(F.broadcast(numbered), "extraction_date").withColumn("_gap", F.col("_day") - place)
    return runs.groupBy("se", "_gap").agg(
        F.min("extraction_date").alias("first_date"),
        F.max("extraction_date").alias("last_date"),
        F.count("*").alias("missing_days"),
        (F.max("extraction_date") == F.max("_latest")).alias("ongoing"),
    ).drop("_gap")


def unit_coverage(log: DataFrame, grid: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Status of every (exchange, trading day) of the planning grid: done, pending or missing."""
    cells = grid.select("se", "extraction_date", unit_id("extraction_date", "se").alias("file_extraction_id"))
    flags = (
        log.where(F.col("data_package_id") == codes.QUOTE_PACKAGE)
        .select("file_extraction_id", "file_processed_flag")
        .join(cells.select("file_extraction_id"), "file_extraction_id", "left_semi")
        .groupBy("file_extraction_id")
        .agg(
            F.count_if(F.col("file_processed_flag") == codes.DONE).alias("_done"),
            F.count_if(F.col("file_processed_flag") == codes.PENDING).alias("_pending"),
        )
    )
    loaded = current_pulls(outcomes).select("se", F.col("quote_date").alias("_day"), F.lit(True).alias("_pull"))
    status = (
        F.when(F.col("_done") > 0, F.lit("done")).when(F.col("_pending") > 0, F.lit("pending")).otherwise(F.lit("missing"))
    )
    out = cells.join(flags, "file_extraction_id", "left").withColumn("_day", day_text("extraction_date"))
    out = out.join(loaded, ["se", "_day"], "left")
    return out.select(
        "se", "extraction_date", "file_extraction_id", status.alias("status"), F.coalesce(F.col("_pull"), F.lit(False)).alias("has_pull")
    )


def ambiguous_unit_ids(log: DataFrame, served: DataFrame) -> DataFrame:
    """Quote-package IDs that the substring match credits to two or more served exchanges."""
    ids = log.where(F.col("data_package_id") == codes.QUOTE_PACKAGE).select("file_extraction_id").dropDuplicates()
    credited = code_mentions(ids, "file_extraction_id", served)
    per_id = credited.groupBy("file_extraction_id").agg(F.array_sort(F.collect_set("se")).alias("codes"))
    return per_id.where(F.size("codes") >= 2)


def plan_blockers(log: DataFrame, holidays: DataFrame, served: DataFrame) -> DataFrame:
    """Served exchanges whose whole backfill plan a NULL date empties.

    A done quote row naming the exchange with a NULL extraction date blocks it; a
    NULL closure blocks every exchange.
    """
    blocking = log_by_status(log, codes.QUOTE_PACKAGE, codes.DONE).where(F.col("file_extraction_date").isNull())
    per_code = (
        code_mentions(blocking.select("seq_no", "file_extraction_id"), "file_extraction_id", served)
        .groupBy("se")
        .agg(F.count("*").alias("_rows"))
    )
    holiday_null = holidays.select(F.count_if(F.col("holiday").isNull()) > 0).scalar()
    out = served.select("se").join(per_code, "se", "left").select(
        "se", F.coalesce(F.col("_rows"), F.lit(0)).alias("blocking_rows"), holiday_null.alias("holiday_null")
    )
    return out.where((F.col("blocking_rows") > 0) | F.col("holiday_null"))


def log_landing_reconciliation(log: DataFrame, served: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per served exchange: done units without a usable pull, pending units that could
    load, and landed usable days the log does not know."""
    rows = (
        log.where(F.col("data_package_id") == codes.QUOTE_PACKAGE)
        .select(
            "file_extraction_id",
            id_exchange("file_extraction_id").alias("se"),
            day_text("file_extraction_date").alias("quote_date"),
            "file_processed_flag",
        )
        .join(served.select("se"), "se", "left_semi")
    )
    units = rows.groupBy("se", "file_extraction_id", "quote_date").agg(
        F.count_if(F.col("file_processed_flag") == codes.DONE).alias("_done"),
        F.count_if(F.col("file_processed_flag") == codes.PENDING).alias("_pending"),
    )
    landed = outcomes.where(is_usable()).select("se", "quote_date").dropDuplicates()
    flagged = units.join(landed.withColumn("_landed", F.lit(True)), ["se", "quote_date"], "left")
    has_pull = F.col("_landed").isNotNull()
    log_side = flagged.groupBy("se").agg(
        F.count_if((F.col("_done") > 0) & ~has_pull).alias("done_without_pull"),
        F.count_if((F.col("_pending") > 0) & has_pull).alias("pending_loadable"),
    )
    unlogged = (
        landed.join(served.select("se"), "se", "left_semi")
        .join(units.select("se", "quote_date"), ["se", "quote_date"], "left_anti")
        .groupBy("se")
        .agg(F.count("*").alias("landed_unlogged"))
    )
    out = served.select("se").join(log_side, "se", "left").join(unlogged, "se", "left")
    return out.select(
        "se",
        F.coalesce("done_without_pull", F.lit(0)).alias("done_without_pull"),
        F.coalesce("pending_loadable", F.lit(0)).alias("pending_loadable"),
        F.coalesce("landed_unlogged", F.lit(0)).alias("landed_unlogged"),
    )


def pending_backlog_by_exchange(log: DataFrame, served: DataFrame, as_of: dt.date, days_back: int = codes.DEFAULT_DAYS_BACK) -> DataFrame:
    """Per served exchange: distinct pending IDs, the oldest pending date, and stale IDs
    dated before the backfill window."""
    cutoff = midnight(F.lit(as_of - dt.timedelta(days=days_back)))
    rows = log_by_status(log).select(
        id_exchange("file_extraction_id").alias("se"), "file_extraction_id", "file_extraction_date"
    )
    per = rows.groupBy("se").agg(
        F.count_distinct("file_extraction_id").alias("pending_units"),
        F.min(date_part("file_extraction_date")).alias("oldest_date"),
        F.count_distinct(F.when(F.col("file_extraction_date") < cutoff, F.col("file_extraction_id"))).alias("stale_units"),
    )
    out = served.select("se").join(per, "se", "left")
    return out.select(
        "se",
        F.coalesce("pending_units", F.lit(0)).alias("pending_units"),
        "oldest_date",
        F.coalesce("stale_units", F.lit(0)).alias("stale_units"),
    )
