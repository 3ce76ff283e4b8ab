"""Hand-written edge cases over tiny made-up inputs (every row here is invented for the test)."""

from __future__ import annotations

import datetime as dt
import decimal

from quoteflow import codes
from quoteflow.operators import calendar, db_log, file_log, pulls
from quoteflow.plans.backfill import plan_backfill
from quoteflow.plans.params import RunParams
from quoteflow.sources.xml import parse_quote_documents, parse_quote_documents_any_tag
from quoteflow import schemas
from tests.helpers import NOW, db_row, frame, holidays, log_row, markets, pull_row, quote_doc

AS_OF = dt.date(2024, 3, 15)
PARAMS = RunParams(as_of=AS_OF, now=NOW, days_back=180)


def test_short_window_gives_yesterday(spark):
    for days_back in (1, 0, -3):
        rows = calendar.date_spine(spark, AS_OF, days_back).collect()
        assert [(r.lvl, r.extraction_date) for r in rows] == [(1, dt.date(2024, 3, 14))]


def test_spine_without_served_exchange_is_empty(spark):
    none_served = markets(spark, ["NYSE"]).where("active_flag = 'N'").select("se")
    assert calendar.date_spine(spark, AS_OF, 5, none_served).count() == 0


def test_weekend_and_holiday_register_nothing(spark):
    served = markets(spark, ["NYSE", "NASDAQ"]).select("se")
    assert calendar.today_candidates(served, holidays(spark, []), dt.date(2024, 3, 16)).count() == 0
    assert calendar.today_candidates(served, holidays(spark, [AS_OF]), AS_OF).count() == 0
    assert calendar.today_candidates(served, holidays(spark, []), AS_OF).count() == 2


def test_null_holiday_removes_every_day_and_empty_list_keeps_all(spark):
    spine = calendar.date_spine(spark, AS_OF, 14)
    assert calendar.trading_days(spine, holidays(spark, [dt.date(2024, 3, 1), None])).count() == 0
    assert calendar.trading_days(spine, holidays(spark, [])).count() == 10
    repeated = holidays(spark, [dt.date(2024, 3, 13), dt.date(2024, 3, 13)])
    assert calendar.trading_days(spine, repeated).count() == 9


def _plan(spark, log_rows, codes_=("NYSE", "NASDAQ"), match="contains", days_back=7, hol=()):
    log = frame(spark, log_rows, schemas.FILE_LOG) if log_rows else spark.createDataFrame([], schemas.FILE_LOG)
    params = RunParams(as_of=AS_OF, now=NOW, days_back=days_back, match=match)
    return plan_backfill(log, holidays(spark, list(hol)), markets(spark, list(codes_)).select("se"), params)


def test_null_processed_date_blocks_only_that_exchange(spark):
    # made-up log: one done NYSE row without a date
    plan = _plan(spark, [log_row("20240301-00:00:00NYSE", None, "Y")])
    ids = {r.file_extraction_id for r in plan.collect()}
    assert ids and all(i.endswith("NASDAQ") for i in ids)


def test_substring_match_and_exact_match(spark):
    rows = [log_row("20240312-00:00:00NYSEX", dt.date(2024, 3, 12), "Y")]
    contains = {r.file_extraction_id for r in _plan(spark, rows).collect()}
    exact = {r.file_extraction_id for r in _plan(spark, rows, match="exact").collect()}
    assert "20240312-00:00:00NYSE" not in contains
    assert "20240312-00:00:00NYSE" in exact


def test_replanning_after_append_adds_nothing(spark):
    log = spark.createDataFrame([], schemas.FILE_LOG)
    served = markets(spark, ["NYSE", "NASDAQ", "NYSEX"]).select("se")
    hol = holidays(spark, [dt.date(2024, 3, 11)])
    first = plan_backfill(log, hol, served, PARAMS)
    appended = file_log.append_log(log, first)
    assert first.count() > 0
    assert plan_backfill(appended, hol, served, PARAMS).count() == 0


def test_nothing_pending_gives_one_null_row_and_no_next_unit(spark):
    log = frame(spark, [log_row("20240301-00:00:00NYSE", dt.date(2024, 3, 1), "Y")], schemas.FILE_LOG)
    oldest = file_log.oldest_pending(log)
    assert [tuple(r) for r in oldest.collect()] == [(None, None)]
    assert file_log.next_unit(oldest).count() == 0


def test_unscoped_oldest_picks_other_exchange(spark):
    log = frame(
        spark,
        [log_row("20240302-00:00:00NYSE", dt.date(2024, 3, 2), "N"), log_row("20240305-00:00:00NASDAQ", dt.date(2024, 3, 5), "N")],
        schemas.FILE_LOG,
    )
    assert tuple(file_log.oldest_pending(log).first()) == ("20240302", "20240302-00:00:00NYSE")
    per = {r.se: r.file_extraction_id for r in file_log.oldest_pending_per_exchange(log, markets(spark, ["NYSE", "NASDAQ"])).collect()}
    assert per == {"NYSE": "20240302-00:00:00NYSE", "NASDAQ": "20240305-00:00:00NASDAQ"}


def test_reopen_keeps_old_processed_date(spark):
    old = dt.datetime(2024, 3, 15, 9, 0)
    log = frame(spark, [log_row("20240315-00:00:00NYSE", AS_OF, "Y", processed=old)], schemas.FILE_LOG)
    entries = file_log.file_log_entries(
        spark.createDataFrame([("NYSE", AS_OF), ("NASDAQ", AS_OF)], "se string, extraction_date date"), NOW, codes.TODAY_SOURCE
    )
    rows = {r.file_extraction_id: r for r in file_log.upsert_file_log(log, entries, NOW).collect()}
    reopened = rows["20240315-00:00:00NYSE"]
    assert (reopened.file_processed_flag, reopened.file_modified_flag, reopened.file_processed_date) == ("N", "Y", old)
    assert reopened.load_date == NOW and reopened.file_read_date == NOW and reopened.file_modification_date == NOW
    inserted = rows["20240315-00:00:00NASDAQ"]
    assert (inserted.record_source, inserted.file_processed_flag, inserted.seq_no) == ("today_job", "N", None)
    assert len(rows) == 2


def test_complete_twice_keeps_timestamp_but_stage_log_restamps(spark):
    first = dt.datetime(2024, 3, 14, 10, 0)
    log = frame(spark, [log_row("20240314-00:00:00NYSE", dt.date(2024, 3, 14), "Y", processed=first)], schemas.FILE_LOG)
    ids = spark.createDataFrame([("20240314-00:00:00NYSE",)], "file_extraction_id string")
    assert file_log.complete_file_log(log, ids, NOW).first().file_processed_date == first
    dblog = frame(spark, [db_row("20240314STOCKALERT", "Y", processed=first), db_row("20240314STOCKALERT", "N", package="DP004", seq=1)], schemas.DB_LOG)
    stage = spark.createDataFrame([("20240314STOCKALERT",)], "db_extraction_id string")
    closed = db_log.complete_db_log(dblog, stage, NOW).collect()
    assert {(r.db_processed_flag, r.db_processed_date) for r in closed} == {("Y", NOW)}


def test_exchanges_share_one_stage_row_per_date(spark):
    days = spark.createDataFrame([("20240314",), ("20240314",)], "quote_date string")
    entries = db_log.db_log_entries(db_log.stage_ids(days), NOW)
    assert [r.db_extraction_id for r in entries.collect()] == ["20240314STOCKALERT"]


def _parsed(spark, payloads, any_tag=False):
    rows = [pull_row(i, "NYSE", "20240314", p, dt.datetime(2024, 3, 14, 20, i)) for i, p in enumerate(payloads)]
    df = frame(spark, rows, schemas.QUOTE_PULLS)
    parse = parse_quote_documents_any_tag if any_tag else parse_quote_documents
    return {r.pull_id: r for r in parse(df).collect()}


SAMPLE = quote_doc(
    '<QUOTE Symbol="AAA" Open="10.5" High="11" Low="10.25" Close="10.75" Volume="1200"/>',
    '<QUOTE Symbol="007" High="2" Low="1" Close="1.5" Volume="3000000000"/>',
)


def test_statuses_of_documents(spark):
    docs = [
        SAMPLE,
        "<RESPONSE><QUOTES/></RESPONSE>",
        '<RESPONSE Message="denied"/>',
        '<RESPONSE><QUOTES><QUOTE Symbol="A"/><QUO',
        None,
        "<html><head><title>502</title></head><body><p>upstream</p></body></html>",
        "",
    ]
    for any_tag in (False, True):
        got = {i: (r.status, r.quote_count, r.message) for i, r in _parsed(spark, docs, any_tag).items()}
        assert got == {
            0: ("quotes", 2, "Success"),
            1: ("empty", 0, None),
            2: ("error_reply", 0, "denied"),
            3: ("not_xml", 0, None),
            4: ("no_response", 0, None),
            5: ("error_reply", 0, None),
            6: ("not_xml", 0, None),
        }


def test_missing_attribute_does_not_shift_values(spark):
    df = frame(spark, [pull_row(1, "NYSE", "20240314", SAMPLE, dt.datetime(2024, 3, 14, 20))], schemas.QUOTE_PULLS)
    rows = pulls.project_quotes(pulls.flatten_quote_xml(df)).orderBy("symbol").collect()
    second = rows[0]
    assert second.symbol == "007" and second.open is None and second.high == decimal.Decimal("2.0000")
    assert second.volume == 3_000_000_000 and second.eod_date == dt.date(2024, 3, 14)


def test_containers_repeats_and_odd_numbers(spark):
    one = quote_doc('<QUOTE Symbol="A"/>')
    two = quote_doc('<QUOTE Symbol="A"/>', containers=2)
    repeated = quote_doc('<QUOTE Symbol=" A "/>', '<QUOTE Symbol=" A "/>')
    odd = quote_doc('<QUOTE Symbol="X" Open="" High="1.5E2" Low="1.23455" Close="-1.23455" Volume="100.0"/>',
                    '<QUOTE Symbol="Y" Volume="n/a"/>', '<QUOTE Symbol="Z" Volume="12.5"/>')
    got = {i: r for i, r in _parsed(spark, [one, two, repeated, odd]).items()}
    assert [got[i].quote_count for i in range(4)] == [1, 2, 2, 3]
    assert [q.symbol for q in got[2].quotes] == [" A ", " A "]
    df = frame(spark, [pull_row(9, "NYSE", "20240314", odd, dt.datetime(2024, 3, 14, 20))], schemas.QUOTE_PULLS)
    typed = {r.symbol: r for r in pulls.project_quotes(pulls.flatten_quote_xml(df)).collect()}
    x = typed["X"]
    assert (x.open, x.high, x.low, x.close, x.volume) == (
        None, decimal.Decimal("150.0000"), decimal.Decimal("1.2346"), decimal.Decimal("-1.2346"), 100
    )
    assert typed["Y"].volume is None and typed["Z"].volume is None


def test_any_tag_parse_reads_other_tags_and_prefixes(spark):
    doc = '<r:RESPONSE xmlns:r="urn:q"><r:QUOTES><r:Q Symbol="A" Open="1"/><Other Symbol="B"/></r:QUOTES></r:RESPONSE>'
    got = _parsed(spark, [doc], any_tag=True)[0]
    assert got.status == "quotes" and [(q.symbol, q.open_text) for q in got.quotes] == [("A", "1"), ("B", None)]


def test_current_pull_ignores_arrival_order_and_counts_copies_once(spark):
    v1 = quote_doc('<QUOTE Symbol="A" Close="1"/>')
    v2 = quote_doc('<QUOTE Symbol="A" Close="2"/>')
    rows = [
        pull_row(1, "NYSE", "20240314", v1, dt.datetime(2024, 3, 14, 20), dt.datetime(2024, 3, 20)),
        pull_row(2, "NYSE", "20240314", v2, dt.datetime(2024, 3, 15, 20), dt.datetime(2024, 3, 16)),
        pull_row(2, "NYSE", "20240314", v2, dt.datetime(2024, 3, 15, 20), dt.datetime(2024, 3, 16)),
        pull_row(3, "NYSE", "20240314", '<RESPONSE Message="busy"/>', dt.datetime(2024, 3, 16, 20)),
    ]
    df = frame(spark, rows, schemas.QUOTE_PULLS)
    current = pulls.current_unit_pull(pulls.pull_outcomes(df)).first()
    assert (current.pull_id, current.usable_pulls, current.all_pulls) == (2, 2, 3)
    assert [r.close for r in pulls.current_unit_quotes(df).collect()] == [decimal.Decimal("2.0000")]


def test_number_rows_is_dense_and_ordered(spark):
    from quoteflow.operators.ordering import number_rows

    df = spark.range(0, 1000, numPartitions=7).selectExpr("(id * 7919) % 1000 AS k")
    rows = number_rows(df, ["k"]).collect()
    assert sorted((r.position, r.k) for r in rows) == [(i + 1, i) for i in range(1000)]


def test_root_attribute_and_any_tag_flatten(spark):
    from quoteflow.sources.xml import xml_root_attribute

    replies = spark.createDataFrame(
        [(1, '<LOGIN Token="T1"/>'), (2, '<LOGIN Token=""/>'), (3, "<LOGIN"), (4, None), (5, '<LOGIN Message="no"/>')],
        "login_id long, body string",
    )
    got = {r.login_id: r.Token for r in xml_root_attribute(replies, "body", "Token").collect()}
    assert got == {1: "T1", 2: "", 3: None, 4: None, 5: None}
    doc = '<RESPONSE><QUOTES><Q Symbol="A"/><QUOTE Symbol="B"/></QUOTES></RESPONSE>'
    df = frame(spark, [pull_row(1, "NYSE", "20240314", doc, dt.datetime(2024, 3, 14, 20))], schemas.QUOTE_PULLS)
    assert sorted(r.symbol for r in pulls.flatten_quote_xml(df, row_tag=None).collect()) == ["A", "B"]
    assert sorted(r.symbol for r in pulls.flatten_quote_xml(df).collect()) == ["A", "B"]


def test_any_tag_any_prefix_and_nothing_after_the_root(spark):
    from quoteflow.sources.xml import parse_login_replies

    docs = {
        '<QUOTES><ROW Symbol="A"/></QUOTES>': ("quotes", ["A"]),
        '<QUOTES><QUOTE Symbol="A"/><ROW Symbol="B &amp; C"/></QUOTES>': ("quotes", ["A", "B & C"]),
        '<QUOTES><ROW Symbol="A"/></QUOTES><QUOTES/><QUOTES><QUOTE/></QUOTES>': ("quotes", ["A", None]),
        "<QUOTES/>": ("empty", []),
        "": ("error_reply", []),
    }
    payloads = {f'<RESPONSE Message="m">{body}</RESPONSE>\n': (status, "m", symbols) for body, (status, symbols) in docs.items()}
    payloads['<e:RESPONSE xmlns:e="u"><e:QUOTES><e:QUOTE e:Symbol="A"/></e:QUOTES></e:RESPONSE>'] = ("quotes", None, ["A"])
    payloads['<RESPONSE Message="m"/>'] = ("error_reply", "m", [])
    payloads['<RESPONSE><QUOTES><QUOTE Symbol="A"/></QUOTES></RESPONSE><!-- end -->'] = ("quotes", None, ["A"])
    for after in ("text", "<RESPONSE/>", "<RESPONSE></RESPONSE>"):
        payloads[f'<RESPONSE><QUOTES><QUOTE Symbol="A"/></QUOTES></RESPONSE>{after}'] = ("not_xml", None, [])
    got = _parsed(spark, list(payloads))
    assert [(r.status, r.message, [q.symbol for q in r.quotes]) for _, r in sorted(got.items())] == list(payloads.values())
    login = spark.createDataFrame([('<x:LOGIN xmlns:x="u" x:Token="T"/>',)], "body string")
    assert parse_login_replies(login).first().token == "T"


def test_numbering_many_rows_across_dates(spark, tmp_path):
    from pyspark.sql import functions as F

    from quoteflow.operators.ordering import number_rows

    rows = spark.range(0, 1_000_000, numPartitions=9).select(F.format_string("202401%02d-%07d", F.col("id") * 7 % 28 + 1, F.col("id") * 7919 % 1_000_000).alias("uid"), F.lit("x").alias("more"))
    number_rows(rows, ["uid"], F.substring("uid", 1, 8)).write.parquet(str(tmp_path / "numbered"))
    numbered = spark.read.parquet(str(tmp_path / "numbered"))
    before = numbered.select((F.col("position") + 1).alias("position"), F.col("uid").alias("earlier"))
    assert numbered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, 1_000_000, 1_000_000)
    assert numbered.join(before, "position").where("uid <= earlier").isEmpty()


def test_now_literal_ignores_session_time_zone(spark):
    from quoteflow.functions import ntz_literal

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert spark.range(1).select(ntz_literal(NOW).alias("t")).first().t == NOW
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
