"""Today's run: register or reopen today's unit, load each exchange's oldest pending unit.

A unit reopened today is loaded again later, which is how an intraday pull gets
replaced by the final one. Each served exchange loads at most one unit per run, its
oldest pending one; the alert stage then runs once for the loaded dates.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteflow import codes
from quoteflow.operators.calendar import today_candidates
from quoteflow.operators.file_log import file_log_entries, oldest_pending_per_exchange, upsert_file_log
from quoteflow.plans.loading import LoadResult, load_units
from quoteflow.plans.params import RunParams
from quoteflow.plans.stages import (
    Stage,
    db_log_table,
    file_log_table,
    finish_alert_stage,
    loaded_day_texts,
    no_alerts,
    open_alert_stage,
    passthrough,
    run_load_stage,
)
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables


def today_entries(served: DataFrame, holidays: DataFrame, params: RunParams) -> DataFrame:
    """Pending rows for today's unit of each served exchange; none when today does not trade."""
    return file_log_entries(today_candidates(served, holidays, params.as_of), params.now, codes.TODAY_SOURCE)


def register_today(log: DataFrame, served: DataFrame, holidays: DataFrame, params: RunParams) -> DataFrame:
    """The log with today's units inserted, or reopened where already logged."""
    return upsert_file_log(log, today_entries(served, holidays, params), params.now)


def next_units(log: DataFrame, served: DataFrame) -> DataFrame:
    """Each served exchange's oldest pending unit as ``(file_extraction_id, se, quote_date)``."""
    return oldest_pending_per_exchange(log, served).select("file_extraction_id", "se", "quote_date")


@dataclasses.dataclass
class TodayResult:
    log: DataFrame
    db_log: DataFrame
    load: LoadResult


def run_today(
    tables: Tables,
    workspace: Workspace,
    params: RunParams,
    load_stage: Stage = passthrough,
    alert_stage: Stage = no_alerts,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
) -> TodayResult:
    """Register today, load the oldest pending unit of each served exchange, run both stages.

    The alert rows of the loaded dates are opened before their units are marked done, so a
    run stopped in between leaves a pending unit or an open alert row, never neither.

    With ``fetch`` (see :func:`quoteflow.sources.transport.fetch_from`) the units are first
    requested from the service, and only its replies are loaded; otherwise the landed
    pulls of ``tables`` are.
    """
    file_log = file_log_table(workspace, tables.path("file_load_log"))
    db_log = db_log_table(workspace, tables.path("db_load_log"))
    served = tables.served()
    registered = file_log.commit(register_today(file_log.read(), served, tables.holidays(), params))
    units = next_units(registered, served)
    load = load_units(units, fetch(units) if fetch else tables.pulls(), workspace)
    days = loaded_day_texts(load.loaded)
    open_alert_stage(days, db_log, params.now)
    stage = run_load_stage(load.staged, load.loaded, file_log, workspace, params.now, load_stage)
    new_db_log = finish_alert_stage(days, db_log, workspace, params.now, alert_stage)
    return TodayResult(log=stage.log, db_log=new_db_log, load=load)
