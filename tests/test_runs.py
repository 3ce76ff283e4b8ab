"""Runs over a small made-up table folder: failures, reruns, empty days and streaming restarts.

All tables here are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.plans.backfill import run_backfill
from quoteflow.plans.cycle import run_cycle
from quoteflow.plans.params import RunParams
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables
from quoteflow.streaming import pulls as stream
from tests.compare import spark_rows
from tests.helpers import NOW, db_row, frame, log_row, pull_row, quote_doc, write_tables

AS_OF = dt.date(2024, 3, 15)
PARAMS = RunParams(as_of=AS_OF, now=NOW, days_back=5)


def _market(code):
    return dict(se=code, market_name=code, active_flag="Y", added_at=dt.datetime(2020, 1, 1))


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="quoteflow-runs-")
    quotes = quote_doc('<QUOTE Symbol="A" Open="1" High="2" Low="1" Close="1.5" Volume="10"/>')
    pulls = [
        pull_row(1, "NYSE", "20240311", quotes, dt.datetime(2024, 3, 11, 22)),
        pull_row(2, "NYSE", "20240312", "<RESPONSE><QUOTES/></RESPONSE>", dt.datetime(2024, 3, 12, 22)),
        pull_row(3, "NYSE", "20240313", '<RESPONSE Message="Invalid Token"/>', dt.datetime(2024, 3, 13, 22)),
        pull_row(4, "NYSE", "20240314", "<RESPONSE><QUOTES><QUOTE Sym", dt.datetime(2024, 3, 14, 22)),
        pull_row(5, "NASDAQ", "20240311", quotes, dt.datetime(2024, 3, 11, 22)),
        pull_row(6, "NYSE", "20240315", quotes, dt.datetime(2024, 3, 15, 14)),
    ]
    return write_tables(
        spark,
        root,
        quote_pulls=pulls,
        login_replies=[dict(login_id=1, requested_at=dt.datetime(2024, 3, 11), http_status=200, body='<LOGIN Token="t"/>')],
        file_load_log=[log_row("20240308-00:00:00NYSE", dt.date(2024, 3, 8), "Y", processed=dt.datetime(2024, 3, 9), seq=1)],
        db_load_log=[db_row("20240311STOCKALERT", "Y", seq=1)],
        bank_holidays=[dict(se_bank_holiday=None, holiday_name=None)][:0],
        markets=[_market("NYSE"), _market("NASDAQ")],
    )


def _flags(log):
    return {(r.file_extraction_id, r.file_processed_flag) for r in log.collect()}


def test_backfill_loads_usable_units_and_reports_the_rest(spark, folder):
    result = run_backfill(Tables(spark, folder), Workspace(spark, tempfile.mkdtemp()), PARAMS)
    flags = dict(_flags(result.log))
    assert flags["20240311-00:00:00NYSE"] == "Y" and flags["20240311-00:00:00NASDAQ"] == "Y"
    assert flags["20240312-00:00:00NYSE"] == "Y"  # empty day completes
    assert flags["20240313-00:00:00NYSE"] == "N" and flags["20240314-00:00:00NYSE"] == "N"
    reasons = {r.file_extraction_id: r.reason for r in result.load.unloaded.collect()}
    assert reasons["20240313-00:00:00NYSE"] == "error_reply"
    assert reasons["20240314-00:00:00NYSE"] == "not_xml"
    assert reasons["20240312-00:00:00NASDAQ"] == "not_pulled"
    assert result.load.staged.count() == 2


def test_second_cycle_plans_nothing_new(spark, folder):
    ws = Workspace(spark, tempfile.mkdtemp())
    tables = Tables(spark, folder)
    first = run_cycle(tables, ws, PARAMS).log
    later = dt.datetime(2024, 3, 15, 18, 0)
    second = run_cycle(tables, ws, PARAMS.with_now(later)).log
    assert first.count() == second.count()
    today_ids = {"20240315-00:00:00NYSE", "20240315-00:00:00NASDAQ"}
    time_cols = {"load_date", "file_read_date", "file_modification_date", "file_processed_date"}
    keep = [c for c in schemas.FILE_LOG_COLUMNS if c not in time_cols]
    assert spark_rows(first.where(~first.file_extraction_id.isin(*today_ids)).select(*keep)) == spark_rows(
        second.where(~second.file_extraction_id.isin(*today_ids)).select(*keep)
    )
    reopened = second.where(second.file_extraction_id == "20240315-00:00:00NYSE").first()
    assert reopened.load_date == later and reopened.file_modified_flag == "Y"


def test_stream_restatement_late_pull_and_restart(spark):
    root = tempfile.mkdtemp(prefix="quoteflow-stream-")
    landing, sink, checkpoint = (os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))
    v1 = quote_doc('<QUOTE Symbol="A" Close="1"/>', '<QUOTE Symbol="B" Close="1"/>')
    v2 = quote_doc('<QUOTE Symbol="A" Close="2"/>')
    batches = [
        [pull_row(1, "NYSE", "20240314", v1, dt.datetime(2024, 3, 14, 22)), pull_row(2, "NYSE", "20240313", None, dt.datetime(2024, 3, 14, 1))],
        [pull_row(3, "NYSE", "20240314", v2, dt.datetime(2024, 4, 1, 9)), pull_row(3, "NYSE", "20240314", v2, dt.datetime(2024, 4, 1, 9))],
        [pull_row(4, "NYSE", "20240314", v1, dt.datetime(2024, 3, 20, 9), dt.datetime(2024, 4, 2))],
    ]
    totals = []
    for i, rows in enumerate(batches):
        frame(spark, rows, schemas.QUOTE_PULLS).coalesce(1).write.mode("append").parquet(landing)
        stream.start_quote_stream(spark, landing, sink, checkpoint).awaitTermination()
        totals.append(sorted((r.symbol, str(r.close)) for r in stream.read_stream_quotes(spark, sink).collect()))
    assert totals[0] == [("A", "1.0000"), ("B", "1.0000")]
    assert totals[1] == [("A", "2.0000")]
    assert totals[2] == [("A", "2.0000")]  # the late, older pull does not win
    superfluous = stream.compact_stream_quotes(spark, sink)
    assert len(superfluous) == 3
    assert spark.read.parquet(f"{sink}/quotes/compacted/*/rows").count() == 1  # superseded rows are gone
    stream.start_quote_stream(spark, landing, sink, checkpoint).awaitTermination()
    assert stream.read_stream_quotes(spark, sink).count() == 1
    held = [(r.pull_id, r.reason) for r in stream.read_quarantine(spark, sink).collect()]
    assert held == [(2, "no_response")]


def test_stream_sink_reads_empty_before_first_batch(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="quoteflow-sink-"), "sink")
    assert stream.read_stream_quotes(spark, sink).count() == 0
    assert stream.read_quarantine(spark, sink).count() == 0


def test_replayed_micro_batch_replaces_its_own_output(spark):
    sink = os.path.join(tempfile.mkdtemp(prefix="quoteflow-replay-"), "sink")
    ingest = stream.ingest_batch(sink)
    doc = quote_doc('<QUOTE Symbol="A" Close="1"/>', '<QUOTE Symbol="A" Close="1"/>')
    rows = [pull_row(1, "NYSE", "20240314", doc, dt.datetime(2024, 3, 14, 22)), pull_row(2, "NYSE", "20240313", "<RESPONSE", dt.datetime(2024, 3, 14, 1))]
    batch = frame(spark, rows + rows[:1], schemas.QUOTE_PULLS).select(
        "*", F.lit("f").alias("_source_file"), F.monotonically_increasing_id().alias("_source_row")
    )
    for _ in range(3):
        ingest(batch, 0)
    assert stream.read_stream_quotes(spark, sink).count() == 2
    assert [(r.pull_id, r.reason) for r in stream.read_quarantine(spark, sink).collect()] == [(2, "not_xml")]


class _FlakyService:
    """A made-up service: logs in, answers one exchange, times out for the other."""

    def login(self, username, password):
        return 200, '<LOGIN Message="Success" Token="t"/>'

    def quotes(self, token, exchange, quote_date):
        if exchange == "NASDAQ":
            raise TimeoutError("read timeout after 120 s")
        return 200, quote_doc(f'<QUOTE Symbol="{exchange}" Close="1"/>')


class _ExpiringService(_FlakyService):
    """A made-up service whose tokens are good for two requests; it keeps its requests in a folder."""

    def __init__(self, folder, fail_at=None):
        self.folder, self.fail_at, self.left = folder, fail_at, 0

    def login(self, username, password):
        self.left = 2
        return super().login(username, password)

    def quotes(self, token, exchange, quote_date):
        if exchange == self.fail_at:
            raise KeyboardInterrupt  # the task is lost
        self.left -= 1
        if self.left < 0:
            return 200, '<RESPONSE Message="invalid TOKEN"/>'
        with open(os.path.join(self.folder, f"{exchange}-{os.urandom(8).hex()}"), "w"):
            return (200, '<RESPONSE Message="Invalid Token"/>') if exchange == "E1" else super().quotes(token, exchange, quote_date)


class _ClosedService(_FlakyService):
    """A made-up service that refuses the login; it must not be asked for quotes."""

    def login(self, username, password):
        return 200, '<LOGIN Message="Invalid user"/>'


def test_resumed_fetch_parses_landed_documents_once(spark, folder):
    from quoteflow.operators.pulls import with_copy_key
    from quoteflow.plans.loading import landed_or_fetched

    ws, landed = Workspace(spark, tempfile.mkdtemp(prefix="quoteflow-resumed-")), Tables(spark, folder).pulls()
    known = landed.select("se", "quote_date").distinct()
    units = known.union(spark.createDataFrame([("NEW", "20240314")], "se string, quote_date string"))
    asked = []

    def fetch(missing):
        asked.append(missing)
        return with_copy_key(landed).limit(0)

    pulls = landed_or_fetched(landed, fetch, ws)(units)
    assert "NEW" in {r.se for r in asked[0].collect()}
    assert {(r.se, r.quote_date) for r in pulls.collect()} | {tuple(r) for r in asked[0].collect()} == {tuple(r) for r in units.collect()}
    for frame_read_again in (asked[0], pulls):
        assert "from_xml" not in frame_read_again._jdf.queryExecution().toString()


def test_todays_run_stopped_before_the_alert_stage_leaves_an_open_row(spark, folder, monkeypatch):
    from quoteflow.plans import today

    ws = Workspace(spark, tempfile.mkdtemp(prefix="quoteflow-stopped-"))
    tables = Tables(spark, folder)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(today, "finish_alert_stage", stop)
        with pytest.raises(KeyboardInterrupt):
            today.run_today(tables, ws, PARAMS)
    completed = ws.snapshots("file_load_log", schemas.FILE_LOG).read()
    assert dict(_flags(completed))["20240315-00:00:00NYSE"] == "Y"
    stopped = ws.snapshots("db_load_log", schemas.DB_LOG).read()
    assert {r.db_extraction_id: r.db_processed_flag for r in stopped.collect()}["20240315STOCKALERT"] == "N"
    rerun = today.run_today(tables, ws, PARAMS).db_log
    assert {r.db_extraction_id: r.db_processed_flag for r in rerun.collect()}["20240315STOCKALERT"] == "Y"


def test_results_do_not_depend_on_partitioning(spark):
    from quoteflow.operators import pulls as pull_ops
    from quoteflow.sources.tables import read_pulls, table_path
    from tests.conftest import tables_dir

    location = table_path(tables_dir("odd"), "quote_pulls")
    baseline = spark_rows(pull_ops.current_unit_quotes(read_pulls(spark, location)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert spark_rows(pull_ops.current_unit_quotes(read_pulls(spark, location))) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
