"""Stage output rebuilt from its runs and refreshed, against plain-Python statements."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from quoteflow import jobs, schemas
from quoteflow.plans import loading, stage_runs
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables
from tests import brute
from tests.compare import assert_same, normalise, spark_rows
from tests.conftest import tables_dir
from tests.helpers import NOW


@pytest.fixture(scope="module", params=("sf0.001", "sf0.01", "odd"))
def scale(request):
    folder = tables_dir(request.param)
    runs = sorted((r for r in brute.table(folder, "stage_runs") if r["stage_status"] == "done"), key=lambda r: (r["started_at"], r["stage_run_id"]))
    return folder, brute.outcomes(folder), {r["file_extraction_id"]: r for r in runs}


def _quotes(unit, pull):
    usable = pull is not None and brute.usable(pull)
    return [brute.typed(unit[17:], unit[:8], q) for q in pull["quotes"]] if usable else []


def test_rebuild_stage_output(spark, scale):
    folder, outs, runs = scale
    expected = [(unit, r["stage_run_id"], r["pull_id"], *q) for unit, r in runs.items() for q in _quotes(unit, outs.get(r["pull_id"]))]
    assert_same(spark_rows(jobs.rebuild_stage_output(spark, folder)), normalise(expected))


def _changes(outs, runs):
    current, expected = brute.current_by_unit(outs), []
    for unit, run in runs.items():
        new = current.get((unit[17:], unit[:8]))
        if new:
            old, new = (Counter(_quotes(unit, p)) for p in (outs.get(run["pull_id"]), new))
            expected += [(unit, "added", *q) for q in (new - old).elements()] + [(unit, "removed", *q) for q in (old - new).elements()]
    return expected


def test_refresh_stage_output(spark, scale):
    folder, outs, runs = scale
    assert_same(spark_rows(jobs.refresh_stage_output(spark, folder)), normalise(_changes(outs, runs)))


def test_replay_in_parts_and_second_refresh(spark):
    folder = tables_dir("sf0.01")
    ws, t = Workspace(spark, tempfile.mkdtemp(prefix="quoteflow-runs-")), Tables(spark, folder)
    documents, store = loading.save_documents(t.pulls(), ws), stage_runs.run_output(spark, ws.path("output"))
    stage_runs.replay_runs(t.stage_runs().where("stage_run_id % 2 = 0"), documents, store)
    for _ in range(2):
        stage_runs.replay_runs(t.stage_runs(), documents, store)
    assert_same(spark_rows(store.read()), spark_rows(jobs.rebuild_stage_output(spark, folder)))
    runs = ws.snapshots("stage_runs", schemas.STAGE_RUNS, t.path("stage_runs"))
    before = runs.read().count()
    changed = {r[0] for r in stage_runs.refresh_output(store, runs, documents, ws, NOW).select("file_extraction_id").collect()}
    new = runs.read().where("record_source = 'refresh_job'").collect()
    assert changed and {r.file_extraction_id for r in new} == changed and len({r.stage_run_id for r in new}) == len(new) == runs.read().count() - before
    assert stage_runs.refresh_output(store, runs, documents, ws, NOW).count() == 0
    assert runs.read().count() == before + len(new)
