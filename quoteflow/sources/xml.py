"""Parsing of quote documents and login replies.

A quote document has a root (``RESPONSE``, often in a default namespace) whose
``QUOTES`` children hold the quote elements; every value is an attribute. Parsing
runs on the executors with Spark's built-in ``from_xml``, so no Python worker is
involved and the result feeds straight into codegen'd projections.

Each document gets a status:

* ``no_response`` - no payload landed;
* ``not_xml`` - the payload is not well-formed XML (truncated, empty, plain text);
* ``error_reply`` - well-formed, but the root has no ``QUOTES`` child (service
  errors, HTML gateway pages);
* ``empty`` - ``QUOTES`` children exist but hold no element;
* ``quotes`` - at least one quote element.

``quotes`` and ``empty`` documents are *usable*: they stand for the unit's day.

Every child element of a container is a quote, whatever its tag, and names are compared
without namespace. ``from_xml`` needs tag names and accepts text after the root, so
documents with other tags, or whose end isn't plainly that of the root, are read by the
standard library parser in Arrow batches; all others pass it by as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import codes
from quoteflow.sources.shipping import ship_with_tasks

# Quote attributes read from each element, and the columns holding their raw text.
QUOTE_ATTRIBUTES = ("Symbol", "Open", "High", "Low", "Close", "Volume")
QUOTE_TEXT_FIELDS = ("symbol", "open_text", "high_text", "low_text", "close_text", "volume_text")

QUOTE_TEXT_TYPE = T.StructType([T.StructField(name, T.StringType(), True) for name in QUOTE_TEXT_FIELDS])
QUOTES_TYPE = T.ArrayType(QUOTE_TEXT_TYPE, containsNull=False)

# Options that keep attribute text exactly as written (after entity decoding).
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "ignoreNamespace": "true"}

# Where from_xml puts elements that the schema doesn't name.
_OTHER_ELEMENTS = "xs_any"

# Columns every parse adds.
PARSED_COLUMNS = ("status", "message", "quote_count", "quotes")


def parse_once(df: DataFrame, parse: Column, name: str) -> DataFrame:
    """Add the result of an expensive per-row ``parse`` as column ``name``, computed once.

    Catalyst inlines a projected expression into every later expression and filter
    that uses it, so a parse referenced five times would run five times, and a
    filter on a derived column could move it below a repartition meant to spread
    the work. A generator's output is a real column: producing the parse through a
    one-element ``inline`` evaluates it exactly once per row, where it is written.
    """
    return df.select("*", F.inline(F.array(F.struct(parse.alias(name)))))


def _element_type() -> str:
    return "struct<" + ",".join(f"_{a}:string" for a in QUOTE_ATTRIBUTES) + ">"


def quote_document_schema(container_tag: str = "QUOTES", row_tag: str = "QUOTE") -> str:
    """DDL of the parsed document: the containers, the root message and the corrupt marker."""
    return (
        f"{container_tag} array<struct<{row_tag}:array<{_element_type()}>,{_OTHER_ELEMENTS}:array<string>>>, "
        "_Message string, _corrupt_record string"
    )


def _status(payload: Column, well_formed: Column, has_container: Column, quote_count: Column) -> Column:
    return (
        F.when(payload.isNull(), F.lit(codes.NO_RESPONSE))
        .when(~well_formed, F.lit(codes.NOT_XML))
        .when(~has_container, F.lit(codes.ERROR_REPLY))
        .when(quote_count == 0, F.lit(codes.EMPTY))
        .otherwise(F.lit(codes.QUOTES))
    )


def _ends_with_root(payload: Column) -> Column:
    """Whether the text ends with the only end tag of its root, so nothing follows the root."""
    root = F.regexp_extract(payload, r"^\s*(?:<\?[^<>]*\?>\s*)?<([^\s<>/!?]+)", 1)
    text, end = F.rtrim(F.translate(payload, "\r\n\t", "   ")), F.concat(F.lit("</"), root, F.lit(">"))
    return (root != "") & (F.instr(text, end) == F.length(text) - F.length(end) + 1)


def _read_exactly(payload: Column, container_tag: str) -> Column:
    """``status``, ``message`` and ``quotes`` by the standard library parser; NULL for NULL."""
    ship_with_tasks("quoteflow")

    def read(payloads: pa.Array) -> pa.Array:
        found = [None if p is None else _parse_any_tag(p, container_tag) for p in payloads.to_pylist()]
        rows = [r and dict(zip(("status", "message", "quotes"), r, strict=True)) for r in found]
        quote = pa.struct([(f, pa.string()) for f in QUOTE_TEXT_FIELDS])
        return pa.array(rows, pa.struct([("status", pa.string()), ("message", pa.string()), ("quotes", pa.list_(quote))]))

    result = T.StructType().add("status", "string").add("message", "string").add("quotes", QUOTES_TYPE)
    return F.arrow_udf(read, result)(payload)


def parse_quote_documents(
    df: DataFrame,
    payload_col: str = "payload",
    container_tag: str = "QUOTES",
    row_tag: str = "QUOTE",
) -> DataFrame:
    """Add ``status``, ``message``, ``quote_count`` and ``quotes`` (raw attribute text).

    ``quotes`` lists the elements of every container in document order; repeated
    elements stay. ``message`` is the root's ``Message`` attribute, NULL when absent
    or when the payload did not parse.
    """
    payload = F.col(payload_col)
    doc = F.from_xml(payload, quote_document_schema(container_tag, row_tag), _XML_OPTIONS)
    empty = F.array().cast(f"array<{_element_type()}>")
    parsed = parse_once(df, doc, "_doc")
    containers = F.col(f"_doc.{container_tag}")
    well_formed = F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull()
    has_container = well_formed & containers.isNotNull() & (F.size(containers) > 0)
    elements = F.flatten(F.transform(containers, lambda c: F.coalesce(c[row_tag], empty)))
    quotes = F.when(
        has_container,
        F.transform(
            elements,
            lambda q: F.struct(*[q[f"_{a}"].alias(f) for a, f in zip(QUOTE_ATTRIBUTES, QUOTE_TEXT_FIELDS)]),
        ),
    ).otherwise(F.array().cast(QUOTES_TYPE))
    other_tags = F.exists(containers, lambda c: F.size(c[_OTHER_ELEMENTS]) > 0)
    odd = well_formed & (F.coalesce(other_tags, F.lit(False)) | ~_ends_with_root(payload))
    exact = F.col("_exact")
    return (
        parsed.withColumn("_exact", _read_exactly(F.when(odd, payload), container_tag))
        .withColumn("quotes", F.when(exact.isNotNull(), exact["quotes"]).otherwise(quotes))
        .withColumn("quote_count", F.size("quotes").cast("int"))
        .withColumn("status", F.coalesce(exact["status"], _status(payload, well_formed, has_container, F.col("quote_count"))))
        .withColumn("message", F.when(exact.isNotNull(), exact["message"]).when(well_formed, F.col("_doc._Message")))
        .drop("_doc", "_exact")
    )


def _local_name(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _parse_any_tag(payload: str | None, container_tag: str) -> tuple[str, str | None, list[dict]]:
    from xml.etree import ElementTree

    if payload is None:
        return codes.NO_RESPONSE, None, []
    try:
        root = ElementTree.fromstring(payload)
    except ElementTree.ParseError:
        return codes.NOT_XML, None, []
    message = next((v for k, v in root.attrib.items() if _local_name(k) == "Message"), None)
    containers = [child for child in root if _local_name(child.tag) == container_tag]
    if not containers:
        return codes.ERROR_REPLY, message, []
    quotes = []
    for container in containers:
        for element in container:
            if not isinstance(element.tag, str):
                continue
            attrs = {_local_name(k): v for k, v in element.attrib.items()}
            quotes.append({f: attrs.get(a) for a, f in zip(QUOTE_ATTRIBUTES, QUOTE_TEXT_FIELDS)})
    return (codes.QUOTES if quotes else codes.EMPTY), message, quotes


def parse_quote_documents_any_tag(
    df: DataFrame, payload_col: str = "payload", container_tag: str = "QUOTES"
) -> DataFrame:
    """Like :func:`parse_quote_documents`, for quote elements of any tag.

    Every child element of a container counts, whatever its name, and names are
    compared without namespace. Runs the standard library XML parser on Arrow batches.
    """
    out_schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("status", T.StringType(), True),
            T.StructField("message", T.StringType(), True),
            T.StructField("quote_count", T.IntegerType(), True),
            T.StructField("quotes", QUOTES_TYPE, True),
        ]
    )

    ship_with_tasks("quoteflow")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [_parse_any_tag(p, container_tag) for p in batch[payload_col]]
            batch = batch.copy()
            batch["status"] = [r[0] for r in results]
            batch["message"] = [r[1] for r in results]
            batch["quote_count"] = [len(r[2]) for r in results]
            batch["quotes"] = [r[2] for r in results]
            yield batch

    return df.mapInPandas(parse, out_schema)


def xml_root_attribute(df: DataFrame, col: str, name: str, alias: str | None = None) -> DataFrame:
    """Add the root element's attribute ``name`` of the XML in ``col`` (e.g. ``Token``).

    NULL when the text is NULL, not well-formed, or the root has no such attribute;
    an empty attribute gives the empty string.
    """
    doc = F.from_xml(F.col(col), f"_{name} string, _corrupt_record string", _XML_OPTIONS)
    parsed = parse_once(df, doc, "_root")
    well_formed = F.col("_root").isNotNull() & F.col("_root._corrupt_record").isNull()
    return parsed.withColumn(alias or name, F.when(well_formed, F.col(f"_root._{name}"))).drop("_root")


def parse_login_replies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``token``, ``message`` and ``ok`` from each login reply's root attributes.

    ``token`` is the root's ``Token`` attribute as written; NULL when the body is NULL,
    not well-formed, or has no such attribute. ``ok`` is true for a non-empty token.
    """
    doc = F.from_xml(F.col(body_col), "_Token string, _Message string, _corrupt_record string", _XML_OPTIONS)
    parsed = parse_once(df, doc, "_doc")
    well_formed = F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull()
    token = F.when(well_formed, F.col("_doc._Token"))
    return (
        parsed.withColumn("token", token)
        .withColumn("message", F.when(well_formed, F.col("_doc._Message")))
        .withColumn("ok", F.coalesce(F.col("token") != "", F.lit(False)))
        .drop("_doc")
    )
