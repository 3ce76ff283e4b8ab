"""Structured Streaming ingest of raw XML quote files.

A file's path below the landing folder says what it is: ``SE/yyyyMMdd/yyyyMMddTHHmmss_N.xml`` is
pull ``N`` of the exchange's quotes of a date, and when it was made. Each micro-batch writes:

* ``quotes``: the quotes of each exchange and date's latest usable file, as a change of a
  :class:`~quoteflow.sources.unit_store.UnitStore`. Files may land in any order, and an empty
  document replaces quotes too;
* ``set_aside``: unusable files and those with another form of path, with the reason.

A batch that is repeated after a restart writes the same again, which counts once. Files must
appear whole: write them under another folder, or a name that starts with ``_``, then rename them.
Spark's file sources pass over files of no bytes, so these are not set aside either.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow import schemas
from quoteflow.functions import parse_day_text
from quoteflow.operators.pulls import is_usable, typed_quotes
from quoteflow.sources.store import qualified
from quoteflow.sources.unit_store import UnitStore
from quoteflow.sources.xml import parse_quote_documents
from quoteflow.streaming.pulls import write_batch

PATH_FORM = r"^([^/]+)/([0-9]{8})/([0-9]{8}T[0-9]{6})_([0-9]{1,38})\.xml$"
#: Reason for setting a file aside whose path has another form.
OTHER_PATH = "other_path"

_NAME = T.StructField("landing_name", T.StringType())
_FILE = T.StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long").add("content", "binary")
_SET_ASIDE = T.StructType([_NAME, T.StructField("reason", T.StringType())])
_RANK = T.StructType().add("pulled_at", "string").add("number", "decimal(38,0)").add(_NAME)


def _quotes(spark: SparkSession, sink: str) -> UnitStore:
    return UnitStore(spark, f"{sink}/quotes", T.StructType([_NAME, schemas.QUOTE_PULLS["quote_date"], *schemas.EOD.fields]), ("se", "quote_date"), _RANK)


def xml_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Every file below ``landing``: its path from there, as ``landing_name``, and its text as ``payload``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": max_files_per_trigger, "maxFileAge": "3650d"}
    files = spark.readStream.format("binaryFile").schema(_FILE).options(**options).load(landing)
    above = re.sub("^file:/+", "/", qualified(spark, landing)).rstrip("/") + "/"
    path = F.regexp_replace("path", "^file:/+", "/")
    return files.select(path.substr(F.lit(len(above) + 1), F.length(path)).alias("landing_name"), F.make_valid_utf8(F.col("content").cast("string")).alias("payload"))


def ingest_files(sink: str):
    """The ``foreachBatch`` function that parses the files of one micro-batch into ``sink``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        part = [F.regexp_extract("landing_name", PATH_FORM, i) for i in range(1, 5)]
        named = batch.select("*", part[0].alias("se"), part[1].alias("quote_date"), part[2].alias("pulled_at"), F.try_to_number(part[3], F.lit("9" * 38)).alias("number"))
        dated = parse_day_text("quote_date").isNotNull() & F.try_to_timestamp("pulled_at", F.lit("yyyyMMdd'T'HHmmss")).isNotNull()
        parsed = parse_quote_documents(named).drop("payload").withColumn("reason", F.when(~dated, OTHER_PATH).when(~is_usable(), F.col("status"))).persist()
        try:
            write_batch(parsed.where(F.col("reason").isNotNull()).select(*_SET_ASIDE.fieldNames()), f"{sink}/set_aside", batch_id)
            usable = parsed.where(F.col("reason").isNull())
            current = usable.groupBy("se", "quote_date").agg(F.max(F.struct(*_RANK.fieldNames())).alias("_newest")).select("se", "quote_date", "_newest.*")
            rows = usable.join(current.select("landing_name"), "landing_name", "left_semi").select("landing_name", "se", "quote_date", F.inline("quotes"))
            _quotes(batch.sparkSession, sink).replace(typed_quotes(rows, keep=("landing_name", "quote_date")), current)
        finally:
            parsed.unpersist()

    return ingest


def start_xml_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str, interval: str | None = None, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Take the files of ``landing`` into ``sink``: those that have landed, or on every ``interval``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = xml_file_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(ingest_files(sink))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_xml_quotes(spark: SparkSession, sink: str) -> DataFrame:
    """The quotes of each exchange and date's latest usable file, with its path."""
    return _quotes(spark, sink).read().drop("quote_date")


def read_set_aside(spark: SparkSession, sink: str) -> DataFrame:
    """Files that gave no quotes, with the reason. At least one batch must have run."""
    return spark.read.schema(_SET_ASIDE).parquet(f"{sink}/set_aside").select(*_SET_ASIDE.fieldNames())
