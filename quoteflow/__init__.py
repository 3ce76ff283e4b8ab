"""quoteflow: incremental ingestion of end-of-day stock quotes on Spark.

* ``functions``: column expressions (dates, IDs, numbers, code matching).
* ``sources``: readers, XML parsing, the fetch transport, JDBC, log snapshots.
* ``operators``: calendar, extraction log, alert-stage log, pulls and reports.
* ``plans``: loading, stages, backfill, today's run and the hourly cycle.
* ``streaming``: the Structured Streaming ingest of landed documents.
* ``jobs``: one ready-to-run job per query over a folder of tables.
"""
