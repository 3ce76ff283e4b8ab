"""Column expressions shared by the operators: dates, IDs, numbers and text matching.

Every helper returns a built-in Spark ``Column`` so it stays inside whole-stage codegen.
"""

from quoteflow.functions.dates import (
    date_part,
    day_of_week,
    day_text,
    id_text,
    in_window,
    is_weekday,
    midnight,
    ntz_literal,
    parse_day_text,
)
from quoteflow.functions.ids import alert_stage_id, canonical_id, id_exchange, unit_id
from quoteflow.functions.numbers import to_price, to_whole
from quoteflow.functions.text import mentions

__all__ = [
    "alert_stage_id",
    "canonical_id",
    "date_part",
    "day_of_week",
    "day_text",
    "id_exchange",
    "id_text",
    "in_window",
    "is_weekday",
    "mentions",
    "midnight",
    "ntz_literal",
    "parse_day_text",
    "to_price",
    "to_whole",
    "unit_id",
]
