"""Command line: run a cycle, a backfill or today's run, or drain a landing folder.

    python -m quoteflow cycle    --tables DIR [--as-of 2024-03-15] [--now 2024-03-15T17:00:00]
    python -m quoteflow backfill --tables DIR [--days-back 180]
    python -m quoteflow today    --tables DIR
    python -m quoteflow stream   --landing DIR --sink DIR --checkpoint DIR

With ``--service URL`` the batch runs first request their units from the quote service,
with the user name and password in ``QUOTE_SERVICE_USER`` and ``QUOTE_SERVICE_PASSWORD``;
without it they load the pulls landed in ``--tables``.

State goes under the session's ``spark.checkpoint.dir``. The web UI stays off unless
``spark.ui.enabled`` is set when submitting. Prints the units left
pending and why (batch runs) or the current quote count (stream).
"""

from __future__ import annotations

import argparse
import datetime as dt
import functools
import os

from pyspark import SparkConf
from pyspark.sql import SparkSession

from quoteflow.plans.backfill import run_backfill
from quoteflow.plans.cycle import run_cycle
from quoteflow.plans.params import RunParams
from quoteflow.plans.today import run_today
from quoteflow.sources.store import Workspace
from quoteflow.sources.tables import Tables
from quoteflow.sources.transport import HttpTransport, fetch_from
from quoteflow.streaming.pulls import read_stream_quotes, start_quote_stream


def _params(spark: SparkSession, args: argparse.Namespace) -> RunParams:
    base = RunParams.from_conf(spark)
    return RunParams(
        as_of=dt.date.fromisoformat(args.as_of) if args.as_of else base.as_of,
        now=dt.datetime.fromisoformat(args.now) if args.now else base.now,
        days_back=args.days_back if args.days_back is not None else base.days_back,
        match=args.match,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quoteflow")
    parser.add_argument("command", choices=["cycle", "backfill", "today", "stream"])
    parser.add_argument("--tables")
    parser.add_argument("--service", help="address of the quote service to request the units from")
    parser.add_argument("--as-of")
    parser.add_argument("--now")
    parser.add_argument("--days-back", type=int)
    parser.add_argument("--match", choices=["contains", "exact"], default="contains")
    parser.add_argument("--landing")
    parser.add_argument("--sink")
    parser.add_argument("--checkpoint")
    parser.add_argument("--every", help="run the stream on this interval instead of draining once")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"quoteflow-{args.command}")
    if not SparkConf().contains("spark.ui.enabled"):
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.command == "stream":
        query = start_quote_stream(
            spark, args.landing, args.sink, args.checkpoint, available_now=args.every is None, interval=args.every or "1 hour"
        )
        query.awaitTermination()
        print(f"current quotes: {read_stream_quotes(spark, args.sink).count()}")
        return
    tables, workspace, params = Tables(spark, args.tables), Workspace(spark), _params(spark, args)
    fetch = None
    if args.service:
        credentials = os.environ["QUOTE_SERVICE_USER"], os.environ["QUOTE_SERVICE_PASSWORD"]
        fetch = fetch_from(functools.partial(HttpTransport, args.service), credentials, workspace)
    if args.command == "cycle":
        result = run_cycle(tables, workspace, params, fetch=fetch)
        pending = [result.backfill.load.unloaded, result.today.load.unloaded]
    elif args.command == "backfill":
        pending = [run_backfill(tables, workspace, params, fetch=fetch).load.unloaded]
    else:
        pending = [run_today(tables, workspace, params, fetch=fetch).load.unloaded]
    for report in pending:
        report.show(truncate=False)


if __name__ == "__main__":
    main()
