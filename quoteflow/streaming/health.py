"""How the quote service answers, followed as a stream of landed pulls.

Every micro-batch adds its pulls as compact rows (no payloads) and counts the hours that they
belong to anew from all rows of these hours. Copies are told by their ``pull_id`` whichever batch
brings them, and a pull counts in the hour in which it was pulled however late it lands. Replaying
a batch after a restart writes the same rows and the same counts. Readers see the counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow import codes, schemas
from quoteflow.operators.pulls import is_usable
from quoteflow.sources.unit_store import UnitStore
from quoteflow.sources.xml import parse_quote_documents
from quoteflow.streaming.pulls import pull_stream, write_batch

_HOUR = T.StructType([schemas.QUOTE_PULLS["se"], T.StructField("hour_start", T.TimestampNTZType())])
_ROW = T.StructType([schemas.QUOTE_PULLS["pull_id"], *_HOUR.fields, schemas.QUOTE_PULLS["quote_date"], T.StructField("status", T.StringType())])
_COUNTS = T.StructType([*_HOUR.fields, *(T.StructField(c, T.LongType()) for c in ("pulls", "usable", codes.ERROR_REPLY, codes.NOT_XML, codes.NO_RESPONSE, "units"))])


def full_hour(time: str) -> Column:
    """A time without zone cut to its hour; by its text, as ``date_trunc`` would apply the session's zone."""
    return F.concat(F.substring(F.col(time).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def answers_by_hour(rows: DataFrame) -> DataFrame:
    """Per exchange and hour, how many distinct pulls got which answer, and for how many dates."""
    return rows.dropDuplicates(["pull_id"]).groupBy("se", "hour_start").agg(
        F.count("*").alias("pulls"),
        F.count_if(is_usable()).alias("usable"),
        *(F.count_if(F.col("status") == s).alias(s) for s in (codes.ERROR_REPLY, codes.NOT_XML, codes.NO_RESPONSE)),
        F.count_distinct("quote_date").alias("units"),
    )


def _hours(spark: SparkSession, sink: str) -> UnitStore:
    return UnitStore(spark, f"{sink}/hours", _COUNTS, ("se", "hour_start"))


def count_batch(sink: str):
    """The ``foreachBatch`` function that takes one micro-batch into the counts."""

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_quote_documents(batch.select("pull_id", "se", "quote_date", "pulled_at", "payload"))
        write_batch(parsed.withColumn("hour_start", full_hour("pulled_at")).select(*_ROW.fieldNames()), f"{sink}/pulls", batch_id)
        touched = spark.read.schema(_ROW).parquet(f"{sink}/pulls/batch_id={batch_id}").select("se", "hour_start").distinct()
        first, last = touched.agg(F.min("hour_start"), F.max("hour_start")).first()
        if first is not None:  # the range keeps the scan to files that have such hours
            rows = spark.read.schema(_ROW).parquet(f"{sink}/pulls").where(F.col("hour_start").between(*(F.lit(str(t)).cast("timestamp_ntz") for t in (first, last))))
            _hours(spark, sink).replace(answers_by_hour(rows.join(touched, ["se", "hour_start"], "left_semi")), touched)

    return count


def start_health_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, interval: str | None = None, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Count the pulls of ``landing`` into ``sink``: those that have landed, or on every ``interval``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = pull_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(count_batch(sink))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_health(spark: SparkSession, sink: str) -> DataFrame:
    """Per exchange and hour: distinct pulls, how the service answered, and dates asked for."""
    return _hours(spark, sink).read()
