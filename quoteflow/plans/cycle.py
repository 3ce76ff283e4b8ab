"""One hourly cycle: backfill, then today's run, for every served exchange in one job."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame

from quoteflow.plans.backfill import BackfillResult, run_backfill
from quoteflow.plans.params import RunParams
from quoteflow.plans.stages import Stage, no_alerts, passthrough
from quoteflow.plans.today import TodayResult, run_today
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables


@dataclasses.dataclass
class CycleResult:
    backfill: BackfillResult
    today: TodayResult

    @property
    def log(self) -> DataFrame:
        return self.today.log


def run_cycle(
    tables: Tables,
    workspace: Workspace,
    params: RunParams,
    load_stage: Stage = passthrough,
    alert_stage: Stage = no_alerts,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
) -> CycleResult:
    """Backfill, then today's run, sharing one workspace so today's run sees the backfill.

    Each run parses only the pulls of the units that it loads; with ``fetch`` it requests
    those units from the service first.
    """
    backfill = run_backfill(tables, workspace, params, load_stage, fetch)
    today = run_today(tables, workspace, params, load_stage, alert_stage, fetch)
    return CycleResult(backfill=backfill, today=today)
