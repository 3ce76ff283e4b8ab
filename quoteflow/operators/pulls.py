"""Landed pulls: de-duplication, classification and each unit's current document.

A unit ``(se, quote_date)`` can be pulled many times: failed retries, intraday
pulls, restatements weeks later, and late arrivals. Its *current* pull is the usable
one with the latest ``pulled_at`` (ties to the larger ``pull_id``); arrival order
does not matter. Rows landed twice are identical copies and count once.

Payloads are large, so the plans here move only compact columns through shuffles:
copies are told apart by their physical position, unit choices are aggregations
with map-side partial aggregation (a unit holding a large share of all pulls, such
as a retry storm, is pre-aggregated on every executor before it meets in one task),
and only the chosen documents are parsed a second time, found by the file and row
of their first copy with a semi join that keeps the payload side streamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import codes
from quoteflow.functions import parse_day_text, to_price, to_whole
from quoteflow.sources.tables import SOURCE_FILE, SOURCE_ROW
from quoteflow.sources.xml import PARSED_COLUMNS, QUOTE_TEXT_FIELDS, parse_quote_documents, parse_quote_documents_any_tag

PULL_COLUMNS = [
    "pull_id",
    "se",
    "quote_date",
    "file_extraction_id",
    "login_id",
    "landing_name",
    "pulled_at",
    "landed_at",
    "http_status",
    "payload",
    "fetch_error",
]
OUTCOME_COLUMNS = [
    "pull_id",
    "se",
    "quote_date",
    "file_extraction_id",
    "login_id",
    "pulled_at",
    "landed_at",
    "http_status",
    "fetch_error",
    "status",
    "message",
    "quote_count",
]


def distinct_pulls(pulls: DataFrame) -> DataFrame:
    """One row per landed pull; identical copies count once.

    With the physical-position columns of ``read_pulls`` only the compact keys are
    grouped: pulls landed more than once are found, every copy but the first is
    listed, and those few rows are anti-joined away without shuffling payloads.
    Other inputs fall back to ``dropDuplicates`` on ``pull_id``.
    """
    if SOURCE_FILE not in pulls.columns or SOURCE_ROW not in pulls.columns:
        return pulls.dropDuplicates(["pull_id"])
    copy = F.struct(SOURCE_FILE, SOURCE_ROW)
    keys = pulls.select("pull_id", SOURCE_FILE, SOURCE_ROW)
    repeated = (
        keys.groupBy("pull_id")
        .agg(F.count("*").alias("_copies"), F.min(copy).alias("_first"))
        .where(F.col("_copies") > 1)
        .select("pull_id", "_first")
    )
    extra = keys.join(repeated, "pull_id").where(copy != F.col("_first")).select(SOURCE_FILE, SOURCE_ROW)
    return pulls.join(extra, [SOURCE_FILE, SOURCE_ROW], "left_anti")


def dedupe_pulls(pulls: DataFrame) -> DataFrame:
    """Distinct landed pulls with their 11 columns unchanged."""
    return distinct_pulls(pulls).select(*PULL_COLUMNS)


COPY_KEY = [SOURCE_FILE, SOURCE_ROW]


def with_copy_key(pulls: DataFrame) -> DataFrame:
    """Pulls carrying the key of their physical copy.

    Scans from ``read_pulls`` already carry file and row position. Other inputs have
    their copies dropped by ``pull_id`` first and use ``pull_id`` as the key.
    """
    if all(c in pulls.columns for c in COPY_KEY):
        return pulls
    return pulls.dropDuplicates(["pull_id"]).withColumn(SOURCE_FILE, F.lit("")).withColumn(SOURCE_ROW, F.col("pull_id"))


def with_documents(pulls: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the pulls with what their documents hold (``PARSED_COLUMNS``).

    Documents are parsed here unless ``pulls`` comes from
    :func:`quoteflow.plans.loading.save_documents`, which has done so already. All functions
    on pulls take either.
    """
    if all(c in pulls.columns for c in PARSED_COLUMNS):
        return pulls.select(*columns, *PARSED_COLUMNS)
    return parse_quote_documents(pulls.select(*columns, "payload")).drop("payload")


def pulls_of_units(pulls: DataFrame, units: DataFrame) -> DataFrame:
    """The landed pulls of the given units (``se``, ``quote_date``), still unparsed.

    Units are matched on keys alone; payloads then join on the key of their copy, which is
    unique, so a unit pulled very often doesn't gather in one task.
    """
    keyed = with_copy_key(pulls)
    asked = units.select(F.col("se").alias("_se"), F.col("quote_date").alias("_day"))
    same = F.col("se").eqNullSafe(F.col("_se")) & F.col("quote_date").eqNullSafe(F.col("_day"))  # replies to undated units have no date
    wanted = keyed.select("se", "quote_date", *COPY_KEY).join(asked, same, "left_semi")
    return keyed.join(wanted.select(*COPY_KEY), COPY_KEY, "left_semi")


def pull_outcomes(pulls: DataFrame) -> DataFrame:
    """One row per distinct pull: its ``status``, root ``message``, ``quote_count``, and the
    copy key of its first landed copy.

    Every physical row is parsed where it was read; copies are then collapsed on these
    compact rows, so no payload moves to find them.
    """
    keyed = with_copy_key(pulls)
    rest = [c for c in OUTCOME_COLUMNS if c != "pull_id"]
    parsed = with_documents(keyed, *[c for c in PULL_COLUMNS if c in OUTCOME_COLUMNS], *COPY_KEY)
    # Copies are identical, so any copy's value serves; one aggregate per column lets
    # Catalyst drop the columns a caller never reads.
    first = parsed.groupBy("pull_id").agg(
        F.min(F.struct(*COPY_KEY)).alias("_copy"), *[F.min(c).alias(c) for c in rest]
    )
    return first.select("pull_id", *rest, *[F.col(f"_copy.{c}").alias(c) for c in COPY_KEY])


def classify_pulls(pulls: DataFrame) -> DataFrame:
    """Each distinct pull as ``quotes``, ``empty``, ``error_reply``, ``not_xml`` or ``no_response``."""
    return pull_outcomes(pulls).select("pull_id", "se", "quote_date", "pulled_at", "status", "quote_count", "message")


def is_usable(status_col: str = "status"):
    return F.col(status_col).isin(*codes.USABLE_STATUSES)


def unit_pulls(outcomes: DataFrame) -> DataFrame:
    """Per unit ``(se, quote_date)``: its current pull and how many pulls it had.

    ``pull_id``/``pulled_at``/``current_status`` describe the current pull (NULL when
    no pull is usable); ``usable_pulls`` and ``all_pulls`` count distinct pulls.
    """
    usable = is_usable()
    current = F.max(F.when(usable, F.struct("pulled_at", "pull_id", "status", *COPY_KEY)))
    return (
        outcomes.groupBy("se", "quote_date")
        .agg(
            current.alias("_cur"),
            F.count_if(usable).alias("usable_pulls"),
            F.count("*").alias("all_pulls"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.max("pulled_at").alias("last_pulled_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_if(F.col("status") == codes.NO_RESPONSE).alias("no_response"),
        )
        .select(
            "se",
            "quote_date",
            F.col("_cur.pull_id").alias("pull_id"),
            F.col("_cur.pulled_at").alias("pulled_at"),
            F.col("_cur.status").alias("current_status"),
            F.col(f"_cur.{SOURCE_FILE}").alias(SOURCE_FILE),
            F.col(f"_cur.{SOURCE_ROW}").alias(SOURCE_ROW),
            "usable_pulls",
            "all_pulls",
            "first_pulled_at",
            "last_pulled_at",
            "last_landed_at",
            "no_response",
        )
    )


def current_pulls(outcomes: DataFrame) -> DataFrame:
    """Units with at least one usable pull, with their current pull."""
    return unit_pulls(outcomes).where(F.col("usable_pulls") > 0)


def current_unit_pull(outcomes: DataFrame) -> DataFrame:
    return current_pulls(outcomes).select("se", "quote_date", "pull_id", "pulled_at", "usable_pulls", "all_pulls")


def quote_elements(pulls: DataFrame, chosen: DataFrame) -> DataFrame:
    """Raw quote rows of the pulls whose copy key is in ``chosen``, with the pull's
    ``se``, ``quote_date`` and copy key.

    Documents are matched with a left semi join, so the payload side is always the
    streamed side: Spark can only build the right side of a semi join, and no
    runtime estimate can make it broadcast documents. Only the chosen documents are
    parsed here.
    """
    picked = with_copy_key(pulls).join(chosen.select(*COPY_KEY), COPY_KEY, "left_semi")
    columns = [*COPY_KEY, "se", "quote_date"]
    return with_documents(picked, *columns).select(*columns, F.inline("quotes"))


def typed_quotes(rows: DataFrame, se_col: str = "se", day_col: str = "quote_date", keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight staging columns from raw quote rows; exchange and date come from the request.

    Columns named in ``keep`` come first, unchanged.
    """
    return rows.select(
        *keep,
        F.col(se_col).alias("se"),
        F.col("symbol"),
        parse_day_text(F.col(day_col)).alias("eod_date"),
        to_price("open_text").alias("open"),
        to_price("high_text").alias("high"),
        to_price("low_text").alias("low"),
        to_price("close_text").alias("close"),
        to_whole("volume_text").alias("volume"),
    )


def current_unit_quotes(pulls: DataFrame) -> DataFrame:
    """Typed quotes of every landed unit's current pull."""
    current = current_pulls(pull_outcomes(pulls)).select(*COPY_KEY, "se", "quote_date")
    return typed_quotes(quote_elements(pulls, current))


def flatten_quote_xml(pulls: DataFrame, container_tag: str = "QUOTES", row_tag: str | None = "QUOTE") -> DataFrame:
    """One row per quote element of every distinct usable pull, with raw attribute text.

    With ``row_tag=None`` every child element of a container counts, whatever its tag.
    """
    docs = distinct_pulls(pulls).select("pull_id", "se", "quote_date", "payload")
    if row_tag is None:
        parsed = parse_quote_documents_any_tag(docs, container_tag=container_tag)
    else:
        parsed = parse_quote_documents(docs, container_tag=container_tag, row_tag=row_tag)
    usable = parsed.where(is_usable())
    return usable.select("pull_id", "se", "quote_date", F.inline("quotes"))


def project_quotes(flat: DataFrame) -> DataFrame:
    """Type flattened quote rows, keeping ``pull_id``; exchange and date from the pull."""
    return typed_quotes(flat, keep=("pull_id",))


def flat_text_columns() -> list[str]:
    return ["pull_id", *QUOTE_TEXT_FIELDS]
