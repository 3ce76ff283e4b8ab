"""Counts of the service's answers across micro-batches, restarts and late copies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quoteflow import schemas
from quoteflow.streaming import health
from tests.helpers import frame, pull_row, quote_doc


def test_copies_late_pulls_and_replay(spark):
    root = tempfile.mkdtemp(prefix="quoteflow-health-")
    landing, sink, checkpoint = (os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))
    assert health.read_health(spark, sink).count() == 0
    ten = dt.datetime(2024, 3, 10, 2, 59, 59)  # an hour that daylight saving skips in some zones
    first = pull_row(1, "NYSE", "20240308", quote_doc('<QUOTE Symbol="A"/>'), ten)
    batches = [
        [first, first, pull_row(2, "NYSE", "20240308", None, ten), pull_row(3, "NYSE", "20240307", "<RESPONSE", dt.datetime(2024, 3, 10, 3))],
        [first, pull_row(4, "NYSE", "20240307", "<RESPONSE/>", ten.replace(minute=0), dt.datetime(2024, 6, 1))],
    ]
    for rows in batches:
        frame(spark, rows, schemas.QUOTE_PULLS).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            health.start_health_stream(spark, landing, sink, checkpoint).awaitTermination()
    health.count_batch(sink)(frame(spark, batches[1], schemas.QUOTE_PULLS), 1)  # a batch repeated after a stop
    found = {r.hour_start: tuple(r)[2:] for r in health.read_health(spark, sink).collect()}
    assert found == {dt.datetime(2024, 3, 10, 2): (3, 1, 1, 0, 1, 2), dt.datetime(2024, 3, 10, 3): (1, 0, 0, 1, 0, 1)}
