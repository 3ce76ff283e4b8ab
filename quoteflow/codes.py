"""Codes and literal values the load logs use.

These values must equal the ones the downstream warehouse expects.
"""

# Data packages: quotes, another feed that shares the log, and the alert stage.
QUOTE_PACKAGE = "DP001"
ALERT_PACKAGE = "DP003"

# Log flags: pending, done.
PENDING = "N"
DONE = "Y"

# system_id of quote rows in the extraction log, and of alert-stage rows.
QUOTE_SYSTEM = "EOD"
ALERT_SYSTEM = "STOCKALERT"
# version_id written on alert-stage rows.
ALERT_VERSION = "100"

# record_source of the rows each job writes.
BACKFILL_SOURCE = "backfill_job"
TODAY_SOURCE = "today_job"
REFRESH_SOURCE = "refresh_job"

# Time part of every unit ID: the unit date at midnight, as yyyyMMdd-HH:mm:ss.
UNIT_TIME_SUFFIX = "-00:00:00"
# A unit ID's exchange code starts at this (1-based) character.
ID_EXCHANGE_START = 18
# Suffix of an alert-stage ID after its yyyyMMdd date.
ALERT_ID_SUFFIX = "STOCKALERT"

# Status of a landed pull.
NO_RESPONSE = "no_response"
NOT_XML = "not_xml"
ERROR_REPLY = "error_reply"
EMPTY = "empty"
QUOTES = "quotes"
USABLE_STATUSES = (QUOTES, EMPTY)

# Window the backfill looks back over, in calendar days.
DEFAULT_DAYS_BACK = 180
