"""Streams of raw XML files whose paths say what they hold."""

from __future__ import annotations

import datetime as dt

from quoteflow.streaming import xml_files
from tests.helpers import quote_doc


def land(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")


def test_latest_usable_file_stands_in_any_landing_order(spark, tmp_path):
    landing, sink, checkpoint = tmp_path / "land ing+%41", str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def run(files: dict[str, str]) -> set:
        land(landing, files)
        xml_files.start_xml_stream(spark, str(landing), sink, checkpoint, max_files_per_trigger=2).awaitTermination()
        return {(r.landing_name, r.se, r.symbol, r.eod_date, r.volume) for r in xml_files.read_xml_quotes(spark, sink).collect()}

    # Made-up quote documents, some of them damaged on purpose.
    one, two = ('<QUOTE Symbol="A" Volume="1"/>', '<QUOTE Symbol="É" Volume="2"/>')
    day, newest, odd = dt.date(2024, 1, 2), "X/20240102/20240103T010000_10.xml", "É +%41 b/20240102/20240102T230000_1.xml"
    first = run({newest: quote_doc(two), odd: quote_doc(one), "X/20240102/20240104T000000_11.xml": "<RESPONSE><QUOTES>", "X/20240104/20240104T000000_12.xml": quote_doc(one)})
    assert first == {(newest, "X", "É", day, 2), (odd, "É +%41 b", "A", day, 1), ("X/20240104/20240104T000000_12.xml", "X", "A", dt.date(2024, 1, 4), 1)}
    # An older file and a smaller number come too late; an empty day replaces quotes.
    second = run({"X/20240102/20240102T230000_99.xml": quote_doc(one), "X/20240102/20240103T010000_9.xml": quote_doc(one), "X/20240104/20240105T000000_13.xml": quote_doc(), "X/20240230/20240301T000000_1.xml": quote_doc(one), "X/notes.xml": quote_doc(one), "X/20240105/20240105T000000_14.xml": ""})
    assert second == {(newest, "X", "É", day, 2), (odd, "É +%41 b", "A", day, 1)} == run({})
    aside = {r.landing_name: r.reason for r in xml_files.read_set_aside(spark, sink).collect()}
    assert aside == {"X/20240102/20240104T000000_11.xml": "not_xml", "X/20240230/20240301T000000_1.xml": "other_path", "X/notes.xml": "other_path"}
