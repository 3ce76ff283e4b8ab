"""Shape of the physical plans: the properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io

import pytest

from quoteflow import jobs
from quoteflow.operators.pulls import current_unit_quotes
from quoteflow.sources.tables import Tables
from tests.conftest import tables_dir

READ_ONLY_JOBS = [
    "date_spine", "today_candidates", "weekdays_only", "exclude_holidays", "trading_days", "file_log_entries",
    "log_by_status", "log_for_exchange", "date_functions", "value_functions", "login_tokens", "flatten_quote_xml",
    "project_quotes", "dedupe_pulls", "plan_backfill", "outstanding_quotes", "current_unit_pull", "current_unit_quotes",
    "restated_units", "repeated_symbols", "quote_conversion_failures", "empty_days", "login_failures",
    "pull_attempts_per_unit", "upsert_file_log", "complete_file_log", "upsert_db_log", "complete_db_log",
    "db_log_entries", "stuck_units", "late_restatements", "unit_coverage", "ambiguous_unit_ids", "plan_blockers",
    "log_landing_reconciliation", "pending_backlog_by_exchange", "open_alert_stages", "exclude_logged",
    "exclude_processed", "quotes_for_units", "oldest_pending", "next_unit", "oldest_pending_per_exchange",
    "order_plan", "pending_units",
]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_pairing_joins_and_no_row_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.01")), "simple")
    for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert operator not in text
    # Python only gets the documents that from_xml can't read, in Arrow batches.
    assert all("ArrowEvalPython [read(CASE WHEN" in line for line in text.splitlines() if "EvalPython" in line)


def test_unit_choice_is_an_aggregation_not_a_window(spark):
    text = plan_text(jobs.current_unit_quotes(spark, tables_dir("sf0.01")), "simple")
    assert "Window" not in text
    assert "partial_max" in text


def test_scans_read_only_what_they_use(spark):
    text = plan_text(current_unit_quotes(Tables(spark, tables_dir("sf0.01")).pulls()))
    schemas_read = [line for line in text.splitlines() if line.startswith("ReadSchema:") and "payload" in line]
    assert schemas_read and all("fetch_error" not in s and "login_id" not in s and "landing_name" not in s for s in schemas_read)


def test_log_filters_reach_the_scan(spark):
    text = plan_text(jobs.log_by_status(spark, tables_dir("sf0.01")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and "EqualTo(data_package_id,DP001)" in pushed[0] and "EqualTo(file_processed_flag,N)" in pushed[0]


def test_each_document_is_parsed_once_per_pass(spark):
    text = plan_text(jobs.current_unit_pull(spark, tables_dir("sf0.01")), "simple")
    assert text.count("from_xml(") == 1


@pytest.mark.parametrize("name", ["current_unit_quotes", "outstanding_quotes", "repeated_symbols"])
def test_documents_are_joined_only_as_the_streamed_side(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.01")), "simple")
    payload_joins = [line for line in text.splitlines() if "HashJoin" in line and "_source_file" in line]
    assert payload_joins and all("LeftSemi" in line and "BuildRight" in line for line in payload_joins)
