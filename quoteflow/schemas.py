"""Fixed schemas of the tables the jobs read and write.

Nothing is inferred from data: every reader passes one of these schemas, so a
column that is missing or retyped in a source fails loudly instead of shifting.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()
PRICE = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Extraction log and work queue: one row per logged unit and data package.
FILE_LOG = _schema(
    ("seq_no", LONG),
    ("load_date", TS),
    ("record_source", STR),
    ("system_id", STR),
    ("data_package_id", STR),
    ("file_id", STR),
    ("file_name", STR),
    ("file_path", STR),
    ("file_size", LONG),
    ("file_hk", STR),
    ("file_hk_prev", STR),
    ("file_modified_flag", STR),
    ("file_creation_date", TS),
    ("file_modification_date", TS),
    ("file_extraction_id", STR),
    ("file_extraction_date", TS),
    ("file_copied_flag", STR),
    ("file_copy_date", TS),
    ("file_read_flag", STR),
    ("file_read_date", TS),
    ("file_processed_flag", STR),
    ("file_processed_date", TS),
    ("bv_processed_flag", STR),
    ("bv_refresh_start_date", TS),
    ("bv_refresh_end_date", TS),
)

# Downstream alert-stage log: one row per stage date and data package.
DB_LOG = _schema(
    ("seq_no", LONG),
    ("load_date", TS),
    ("record_source", STR),
    ("system_id", STR),
    ("version_id", STR),
    ("data_package_id", STR),
    ("db_extraction_id", STR),
    ("db_extraction_date", TS),
    ("db_read_flag", STR),
    ("db_read_date", TS),
    ("db_processed_flag", STR),
    ("db_processed_date", TS),
)

# Staged end-of-day quotes: one row per quote element of a loaded document.
EOD = _schema(
    ("se", STR),
    ("symbol", STR),
    ("eod_date", DATE),
    ("open", PRICE),
    ("high", PRICE),
    ("low", PRICE),
    ("close", PRICE),
    ("volume", LONG),
)

# One landed reply of the quote service.
QUOTE_PULLS = _schema(
    ("pull_id", LONG),
    ("se", STR),
    ("quote_date", STR),
    ("file_extraction_id", STR),
    ("login_id", LONG),
    ("landing_name", STR),
    ("pulled_at", TS),
    ("landed_at", TS),
    ("http_status", INT),
    ("payload", STR),
    ("fetch_error", STR),
)

LOGIN_REPLIES = _schema(
    ("login_id", LONG),
    ("requested_at", TS),
    ("http_status", INT),
    ("body", STR),
)

# Replies to quote requests that were not landed as pulls.
UNLANDED_REPLIES = _schema(
    ("reply_id", LONG),
    ("requested_at", TS),
    ("login_id", LONG),
    ("se", STR),
    ("quote_date", STR),
    ("http_status", INT),
    ("body", STR),
)

# One run of the quote load stage on a unit.
STAGE_RUNS = _schema(
    ("stage_run_id", LONG),
    ("started_at", TS),
    ("record_source", STR),
    ("file_extraction_id", STR),
    ("pull_id", LONG),
    ("stage_status", STR),
)

BANK_HOLIDAYS = _schema(
    ("se_bank_holiday", TS),
    ("holiday_name", STR),
)

MARKETS = _schema(
    ("se", STR),
    ("market_name", STR),
    ("active_flag", STR),
    ("added_at", TS),
)

# A work unit: one (exchange, trading date) to fetch, with the log ID that asked.
UNITS = _schema(
    ("se", STR),
    ("quote_date", STR),
    ("file_extraction_id", STR),
)

TABLE_SCHEMAS = {
    "quote_pulls": QUOTE_PULLS,
    "login_replies": LOGIN_REPLIES,
    "unlanded_replies": UNLANDED_REPLIES,
    "stage_runs": STAGE_RUNS,
    "file_load_log": FILE_LOG,
    "db_load_log": DB_LOG,
    "bank_holidays": BANK_HOLIDAYS,
    "markets": MARKETS,
}

FILE_LOG_COLUMNS = FILE_LOG.fieldNames()
DB_LOG_COLUMNS = DB_LOG.fieldNames()
EOD_COLUMNS = EOD.fieldNames()
