"""Run parameters: the clock and window one run works with.

A run fixes ``as_of`` (the trading date it treats as today) and ``now`` (the time
it stamps on log rows) once, so every step agrees. Unset values come from the Spark
conf ``spark.quoteflow.asOf`` / ``spark.quoteflow.now`` / ``spark.quoteflow.daysBack``,
else from the clock at the start of the run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import SparkSession

from quoteflow import codes


@dataclasses.dataclass(frozen=True)
class RunParams:
    as_of: dt.date = dataclasses.field(default_factory=dt.date.today)
    now: dt.datetime = dataclasses.field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    days_back: int = codes.DEFAULT_DAYS_BACK
    match: str = "contains"

    @classmethod
    def from_conf(cls, spark: SparkSession, clock: dt.datetime | None = None) -> RunParams:
        """Parameters set in the session; unset times come from ``clock``, by default the real one."""
        conf = spark.conf
        as_of = conf.get("spark.quoteflow.asOf", None)
        now = conf.get("spark.quoteflow.now", None)
        days_back = conf.get("spark.quoteflow.daysBack", None)
        clock = clock or dt.datetime.now().replace(microsecond=0)
        return cls(
            as_of=dt.date.fromisoformat(as_of) if as_of else clock.date(),
            now=dt.datetime.fromisoformat(now) if now else clock,
            days_back=int(days_back) if days_back else codes.DEFAULT_DAYS_BACK,
        )

    def with_now(self, now: dt.datetime) -> RunParams:
        return dataclasses.replace(self, now=now)
