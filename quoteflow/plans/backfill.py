"""Backfill: find the trading days missing from the extraction log, then load them.

For every served exchange and every trading day of the last ``days_back`` days, a
unit is planned unless the log already has a quote row with its ID and date, or a
done quote row on that date whose ID names the exchange. Planning twice adds
nothing. All exchanges are planned and loaded in one job.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteflow import codes
from quoteflow.functions import day_text, id_exchange
from quoteflow.operators.calendar import date_spine, exchange_days, trading_days
from quoteflow.operators.codes import code_mentions
from quoteflow.operators.file_log import (
    append_log,
    candidate_units,
    exclude_logged,
    exclude_processed,
    file_log_entries,
    log_by_status,
)
from quoteflow.plans.loading import LoadResult, load_units
from quoteflow.plans.params import RunParams
from quoteflow.plans.stages import Stage, file_log_table, passthrough, run_load_stage
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables


def backfill_grid(log: DataFrame, holidays: DataFrame, served: DataFrame, params: RunParams) -> DataFrame:
    """Every served exchange with every trading day of the window."""
    spine = date_spine(log.sparkSession, params.as_of, params.days_back, served)
    return exchange_days(served, trading_days(spine, holidays))


def plan_backfill(log: DataFrame, holidays: DataFrame, served: DataFrame, params: RunParams) -> DataFrame:
    """Pending log rows (25 columns) for the trading days the log is missing."""
    candidates = candidate_units(backfill_grid(log, holidays, served, params))
    kept = exclude_processed(exclude_logged(candidates, log), log, served, match=params.match)
    return file_log_entries(kept, params.now, codes.BACKFILL_SOURCE)


def served_pending_units(log: DataFrame, served: DataFrame) -> DataFrame:
    """Pending quote units whose ID names a served exchange (substring, any case).

    The unit's exchange is its ID's part from character 18 on, its date the row's
    ``yyyyMMdd``.
    """
    pending = log_by_status(log).select(
        "file_extraction_id",
        id_exchange("file_extraction_id").alias("se"),
        day_text("file_extraction_date").alias("quote_date"),
    )
    naming = code_mentions(pending.select("file_extraction_id").dropDuplicates(), "file_extraction_id", served)
    return pending.join(naming.select("file_extraction_id"), "file_extraction_id", "left_semi").dropDuplicates(
        ["file_extraction_id", "quote_date"]
    )


@dataclasses.dataclass
class BackfillResult:
    log: DataFrame
    load: LoadResult
    stage_output: DataFrame


def run_backfill(
    tables: Tables,
    workspace: Workspace,
    params: RunParams,
    load_stage: Stage = passthrough,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
) -> BackfillResult:
    """Plan, append, then load and complete every pending unit of the served exchanges.

    Order: planned rows are committed, the batch is staged, the load stage writes its
    output, and only then are the units marked done. Each log change is a new
    snapshot, so a run stopped anywhere converges when started again.

    With ``fetch`` (see :func:`quoteflow.sources.transport.fetch_from`) the units are first
    requested from the service, and only its replies are loaded; otherwise the landed
    pulls of ``tables`` are.
    """
    file_log = file_log_table(workspace, tables.path("file_load_log"))
    served = tables.served()
    log0 = file_log.read()
    planned = file_log.commit(append_log(log0, plan_backfill(log0, tables.holidays(), served, params)))
    units = served_pending_units(planned, served)
    load = load_units(units, fetch(units) if fetch else tables.pulls(), workspace)
    stage = run_load_stage(load.staged, load.loaded, file_log, workspace, params.now, load_stage)
    return BackfillResult(log=stage.log, load=load, stage_output=stage.output)


def pending_reasons(result: BackfillResult) -> DataFrame:
    """Units the run left pending and why (latest pull status, or ``not_pulled``)."""
    return result.load.unloaded.select("file_extraction_id", "se", "quote_date", "attempts", "last_pulled_at", "reason")


__all__ = [
    "BackfillResult",
    "backfill_grid",
    "pending_reasons",
    "plan_backfill",
    "run_backfill",
    "served_pending_units",
]
