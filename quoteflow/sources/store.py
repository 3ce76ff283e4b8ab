"""Where jobs keep their state: log snapshots, staging, stage output, quarantine.

Parquet tables cannot be updated in place, and overwriting a path while it is being
read destroys it. So a log is a series of immutable snapshots: each change writes a
new folder, committed by Spark's ``_SUCCESS`` marker, and readers take the newest
committed one. A stopped run leaves at most an uncommitted folder that no reader
picks, so a rerun converges. A single writer per log is assumed.

The root folder must be shared by the whole cluster. It defaults to the session's
``spark.checkpoint.dir``; only a local session without one gets a fresh temporary
folder.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quoteflow.sources.tables import read_table


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").startswith("local"):
        return tempfile.mkdtemp(prefix="quoteflow-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its store, for readers other than Spark."""
    fs, jpath = _fs(spark, path)
    return re.sub("^file:/+", "file:///", fs.makeQualified(jpath).toString())


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def committed(spark: SparkSession, path: str, part: str) -> list[str]:
    """The folders below ``path`` in which ``part`` was written to its end, oldest first."""
    fs, jpath = _fs(spark, f"{path}/*/{part}/_SUCCESS")
    return sorted(status.getPath().getParent().getParent().toString() for status in fs.globStatus(jpath) or [])


def fresh_name() -> str:
    """A folder name that sorts after every earlier one."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class Workspace:
    """A job's folder of tables under a shared root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def fresh(self, *parts: str) -> str:
        """A new folder name under ``parts`` that sorts after every earlier one."""
        return self.path(*parts, fresh_name())

    def snapshots(self, name: str, schema: T.StructType, seed: str | None = None) -> SnapshotTable:
        return SnapshotTable(self, name, schema, seed)


class SnapshotTable:
    """A table kept as immutable, time-ordered snapshot folders.

    Before the first commit the table reads from ``seed``, the location it starts from.
    """

    def __init__(self, workspace: Workspace, name: str, schema: T.StructType, seed: str | None = None):
        self.workspace = workspace
        self.name = name
        self.schema = schema
        self.seed = seed

    @property
    def spark(self) -> SparkSession:
        return self.workspace.spark

    def latest_location(self) -> str | None:
        base = self.workspace.path(self.name)
        for child in reversed(list_folders(self.spark, base)):
            location = f"{base}/{child}"
            if _exists(self.spark, f"{location}/_SUCCESS"):
                return location
        return self.seed

    def read(self) -> DataFrame:
        location = self.latest_location()
        if location is None:
            return self.spark.createDataFrame([], self.schema)
        return read_table(self.spark, location, self.schema).select(*self.schema.fieldNames())

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the newest snapshot and return it read back.

        The new folder never equals one being read, so ``df`` may be derived from
        :meth:`read`.
        """
        location = self.workspace.fresh(self.name)
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(location)
        return read_table(self.spark, location, self.schema)


def replace_table(df: DataFrame, location: str, schema: T.StructType) -> DataFrame:
    """Replace everything at ``location`` with ``df`` and return it read back.

    A static overwrite: old files and partitions are all removed, and an empty ``df``
    leaves an empty table.
    """
    spark = df.sparkSession
    (
        df.select(*schema.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(location)
    )
    return read_table(spark, location, schema)


def replace_staging(quotes: DataFrame, location: str) -> DataFrame:
    """Replace the staging table at ``location`` with the batch of typed quotes."""
    from quoteflow import schemas

    return replace_table(quotes, location, schemas.EOD)
