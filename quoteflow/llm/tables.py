"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.sources.shipping import ship_with_tasks
from quoteflow.sources.store import Workspace


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the corpus folder. Operators run Python on the executors, so
    this also sends the package's code along with their tasks."""
    ship_with_tasks("quoteflow")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: lost executors cost only unfinished work, and several readers share
    one computation. The folders hold intermediate data and may be deleted after the run.
    """
    spark = df.sparkSession
    location = Workspace(spark).fresh("corpus")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def with_text(documents: DataFrame, text) -> DataFrame:
    """``documents`` with new texts; ``n_chars`` follows where the table has it."""
    changed = documents.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else changed
