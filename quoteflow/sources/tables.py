"""Readers of the input tables, with their fixed schemas.

Each reader takes a location and returns a lazy DataFrame; filters and column
selections that callers add are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import schemas
from quoteflow.functions import date_part

# Hidden columns naming the physical copy of a landed row: its file and row number.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema; nothing is inferred."""
    return spark.read.schema(schema).parquet(location)


def read_log(spark: SparkSession, location: str, schema: T.StructType = schemas.FILE_LOG) -> DataFrame:
    """Scan a load log (extraction log by default) with its fixed column list and order."""
    return read_table(spark, location, schema).select(*schema.fieldNames())


def read_file_log(spark: SparkSession, location: str) -> DataFrame:
    """The extraction log: 25 columns in their declared order and types."""
    return read_log(spark, location, schemas.FILE_LOG)


def read_db_log(spark: SparkSession, location: str) -> DataFrame:
    """The alert-stage log: 12 columns in their declared order and types."""
    return read_log(spark, location, schemas.DB_LOG)


def read_holidays(spark: SparkSession, location: str) -> DataFrame:
    """The closure list cut to dates: one ``holiday`` per row, NULL kept, repeats kept."""
    return holiday_dates(read_table(spark, location, schemas.BANK_HOLIDAYS))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Cut closure timestamps to their date part; one list applies to every exchange."""
    return holidays.select(date_part("se_bank_holiday").alias("holiday"))


def read_markets(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.MARKETS)


def read_logins(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.LOGIN_REPLIES)


def read_pulls(spark: SparkSession, location: str) -> DataFrame:
    """Scan landed pulls, tagging each row with the file and position it came from.

    Rows landed twice are identical, so the physical position is what tells two copies
    apart; operators use it to keep exactly one copy without shuffling payloads.

    Parsing documents is the costly step and a Parquet row group can't be split, so a
    landing with fewer splits than there are cores is dealt out to all of them. Only the
    columns that a job reads are moved.
    """
    scan = with_position(read_table(spark, location, schemas.QUOTE_PULLS))
    cores = spark.sparkContext.defaultParallelism
    return scan.repartition(cores, SOURCE_ROW) if scan.rdd.getNumPartitions() < cores else scan


def with_position(scan: DataFrame) -> DataFrame:
    """A Parquet scan, batch or stream, with the file and row number of each row."""
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def served_exchanges(markets: DataFrame) -> DataFrame:
    """Exchanges the jobs serve: markets rows flagged ``active_flag = 'Y'``, codes as written."""
    return markets.where(F.col("active_flag") == "Y").select("se")


class Tables:
    """The input tables of one run, read from a folder of Parquet tables.

    Each table's DataFrame is built once per instance and reused, so repeated use in
    one plan is the same scan (and Spark can reuse its exchanges).
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[tuple, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def _once(self, key: tuple, build) -> DataFrame:
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    def file_log(self) -> DataFrame:
        return self._once(("file_load_log",), lambda: read_file_log(self.spark, self.path("file_load_log")))

    def db_log(self) -> DataFrame:
        return self._once(("db_load_log",), lambda: read_db_log(self.spark, self.path("db_load_log")))

    def holidays(self) -> DataFrame:
        return self._once(("holidays",), lambda: read_holidays(self.spark, self.path("bank_holidays")))

    def markets(self) -> DataFrame:
        return self._once(("markets",), lambda: read_markets(self.spark, self.path("markets")))

    def served(self) -> DataFrame:
        return self._once(("served",), lambda: served_exchanges(self.markets()))

    def pulls(self) -> DataFrame:
        return self._once(("quote_pulls",), lambda: read_pulls(self.spark, self.path("quote_pulls")))

    def logins(self) -> DataFrame:
        return self._once(("login_replies",), lambda: read_logins(self.spark, self.path("login_replies")))

    def unlanded(self) -> DataFrame:
        return self._once(("unlanded_replies",), lambda: read_table(self.spark, self.path("unlanded_replies"), schemas.UNLANDED_REPLIES))

    def stage_runs(self) -> DataFrame:
        return self._once(("stage_runs",), lambda: read_table(self.spark, self.path("stage_runs"), schemas.STAGE_RUNS))
