"""Structured Streaming ingest of landed quote documents.

Pulls are read from a landing folder as a file stream with a fixed schema. Each
micro-batch is parsed on the executors and written by ``foreachBatch``:

* ``quotes``: the quotes of each unit's newest usable pull, as a change of a
  :class:`~quoteflow.sources.unit_store.UnitStore`. The pull with the latest ``pulled_at``
  stands, ties to the larger ``pull_id``, whatever the arrival order, and an empty day
  replaces quotes too. A batch neither reads nor rewrites what earlier ones brought;
* ``quarantine``: unusable pulls with the reason, in a folder per batch.

Replaying a batch after a restart repeats a change that counts once, so nothing is duplicated
or lost. A long-running stream should call :func:`compact_stream_quotes` now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow import schemas
from quoteflow.operators.pulls import COPY_KEY, is_usable, typed_quotes
from quoteflow.sources.store import list_folders
from quoteflow.sources.tables import with_position
from quoteflow.sources.unit_store import UnitStore
from quoteflow.sources.xml import parse_quote_documents

QUARANTINE_COLUMNS = ["pull_id", "se", "quote_date", "pulled_at", "reason", "fetch_error", "http_status"]
_QUARANTINE_ROW = T.StructType(
    [schemas.QUOTE_PULLS[c] for c in ("pull_id", "se", "quote_date", "pulled_at")]
    + [T.StructField("reason", T.StringType(), True), schemas.QUOTE_PULLS["fetch_error"], schemas.QUOTE_PULLS["http_status"]]
)


def pull_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pulls as a stream, read with the fixed pull schema, tagged with each row's
    file and position so that copies can be told apart without moving payloads."""
    reader = spark.readStream.schema(schemas.QUOTE_PULLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_position(reader.parquet(landing))


def write_batch(df: DataFrame, location: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")


def _quote_store(spark: SparkSession, sink: str) -> UnitStore:
    rank = T.StructType([schemas.QUOTE_PULLS["pulled_at"], schemas.QUOTE_PULLS["pull_id"]])
    schema = T.StructType([schemas.QUOTE_PULLS["quote_date"], *schemas.EOD.fields])
    return UnitStore(spark, f"{sink}/quotes", schema, ("se", "quote_date"), rank)


def ingest_batch(sink: str, quarantine: str | None = None):
    """The ``foreachBatch`` function that parses one micro-batch into the sinks.

    Each row is parsed once (the parsed batch is cached for its outputs, without the
    documents); copies of a pull and superseded pulls are told apart on compact rows.
    """
    quarantine = quarantine or f"{sink}/quarantine"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_quote_documents(batch).drop("payload").persist()
        try:
            facts = ["se", "quote_date", "pulled_at", "status", "quote_count", "fetch_error", "http_status"]
            pulls = parsed.groupBy("pull_id").agg(F.min(F.struct(*COPY_KEY, *facts)).alias("_pull")).select("pull_id", "_pull.*")
            held = pulls.where(~is_usable()).withColumnRenamed("status", "reason")
            write_batch(held.select(*QUARANTINE_COLUMNS), quarantine, batch_id)
            newest = F.max(F.struct("pulled_at", "pull_id", *COPY_KEY)).alias("_newest")
            current = pulls.where(is_usable()).groupBy("se", "quote_date").agg(newest).select("se", "quote_date", "_newest.*")
            rows = parsed.join(current.select(*COPY_KEY), COPY_KEY, "left_semi").select("se", "quote_date", F.inline("quotes"))
            _quote_store(batch.sparkSession, sink).replace(typed_quotes(rows, keep=("quote_date",)), current)
        finally:
            parsed.unpersist()

    return ingest


def start_quote_stream(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 hour",
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Start ingesting ``landing`` into ``sink``; ``available_now`` drains what has landed and stops.

    Otherwise it runs every ``interval``, the cadence of the service's updates. A long
    backlog is taken in batches of ``max_files_per_trigger`` files.
    """
    writer = (
        pull_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_quotes(spark: SparkSession, landing: str, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest quote documents from ``landing`` into ``target`` as they arrive.

    Read the result with :func:`read_stream_quotes`: each unit's newest usable pull
    supersedes its earlier ones.
    """
    return start_quote_stream(spark, landing, target, checkpoint, available_now=available_now)


def _read_sink(spark: SparkSession, location: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """All batches written to a sink; empty (with ``schema``) before the first batch."""
    if not list_folders(spark, location):
        empty = T.StructType([schema[c] for c in columns] + [T.StructField("batch_id", T.LongType(), True)])
        return spark.createDataFrame([], empty)
    return spark.read.option("basePath", location).parquet(f"{location}/batch_id=*").select(*columns, F.col("batch_id").cast("long"))


def read_stream_quotes(spark: SparkSession, sink: str) -> DataFrame:
    """The quotes of every unit's current pull, as they stand in the sink."""
    return _quote_store(spark, sink).read().select(*schemas.EOD.fieldNames())


def compact_stream_quotes(spark: SparkSession, sink: str) -> list[str]:
    """Gather the quotes that stand into one change. Returns the folders that are no longer
    needed."""
    store = _quote_store(spark, sink)
    store.compact()
    return store.superfluous()


def read_quarantine(spark: SparkSession, sink: str, quarantine: str | None = None) -> DataFrame:
    """Quarantined pulls, once each even if a copy landed in another batch."""
    held = _read_sink(spark, quarantine or f"{sink}/quarantine", QUARANTINE_COLUMNS, _QUARANTINE_ROW)
    return held.groupBy("pull_id").agg(F.min(F.struct("batch_id", *QUARANTINE_COLUMNS[1:])).alias("_q")).select(
        "pull_id", *[F.col(f"_q.{c}").alias(c) for c in QUARANTINE_COLUMNS[1:]]
    )


__all__ = [
    "compact_stream_quotes",
    "ingest_batch",
    "pull_stream",
    "read_quarantine",
    "read_stream_quotes",
    "start_quote_stream",
    "stream_quotes",
]
