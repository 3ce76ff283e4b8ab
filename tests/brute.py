"""Plain-Python statements of the XML-dependent jobs, for comparison with the Spark plans.

They read the Parquet tables with pyarrow, parse documents with the standard
library and compute results row by row: slow, but obviously right.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from xml.etree import ElementTree

import pyarrow.parquet as pq

AS_OF = dt.date(2024, 3, 15)
NOW = dt.datetime(2024, 3, 15, 17, 0, 0)
ATTRS = ("Symbol", "Open", "High", "Low", "Close", "Volume")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_pulls(folder: str) -> dict[int, dict]:
    out = {}
    for row in table(folder, "quote_pulls"):
        out.setdefault(row["pull_id"], row)
    return out


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def parse(payload):
    """(status, message, [attribute dicts]) of one quote document."""
    if payload is None:
        return "no_response", None, []
    try:
        root = ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return "not_xml", None, []
    message = root.attrib.get("Message")
    containers = [c for c in root if _local(c.tag) == "QUOTES"]
    if not containers:
        return "error_reply", message, []
    quotes = [{a: e.attrib.get(a) for a in ATTRS} for c in containers for e in c if isinstance(e.tag, str)]
    return ("quotes" if quotes else "empty"), message, quotes


def outcomes(folder: str) -> dict[int, dict]:
    out = {}
    for pid, row in distinct_pulls(folder).items():
        status, message, quotes = parse(row["payload"])
        out[pid] = dict(row, status=status, message=message, quotes=quotes)
    return out


def usable(o: dict) -> bool:
    return o["status"] in ("quotes", "empty")


def current_by_unit(outs: dict[int, dict]) -> dict[tuple, dict]:
    best = {}
    for o in outs.values():
        if not usable(o):
            continue
        key = (o["se"], o["quote_date"])
        if key not in best or (o["pulled_at"], o["pull_id"]) > (best[key]["pulled_at"], best[key]["pull_id"]):
            best[key] = o
    return best


def _number(text):
    if text is None or "_" in text:
        return None
    try:
        value = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    return value if value.is_finite() else None


def price(text):
    value = _number(text)
    if value is None:
        return None
    value = value.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 14 else None


def whole(text):
    value = _number(text)
    if value is None or value != value.to_integral_value():
        return None
    number = int(value)
    return number if -(2**63) <= number < 2**63 else None


def day(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if text and len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def typed(se, quote_date, q):
    return (se, q["Symbol"], day(quote_date), price(q["Open"]), price(q["High"]), price(q["Low"]), price(q["Close"]), whole(q["Volume"]))


def day_text(ts):
    return ts.strftime("%Y%m%d") if ts is not None else None


def pending_units(folder: str) -> set[tuple]:
    """Distinct (ID, exchange, date) of pending quote rows."""
    units = set()
    for r in table(folder, "file_load_log"):
        if r["data_package_id"] == "DP001" and r["file_processed_flag"] == "N":
            units.add((r["file_extraction_id"], r["file_extraction_id"][17:], day_text(r["file_extraction_date"])))
    return units


def served(folder: str) -> list[str]:
    return [m["se"] for m in table(folder, "markets") if m["active_flag"] == "Y"]


def login_replies(folder: str) -> list[dict]:
    out = []
    for r in table(folder, "login_replies"):
        token = message = None
        if r["body"] is not None:
            try:
                root = ElementTree.fromstring(r["body"])
                token = root.attrib.get("Token")
                message = root.attrib.get("Message")
            except ElementTree.ParseError:
                pass
        out.append(dict(r, token=token, message=message, ok=bool(token)))
    return out
