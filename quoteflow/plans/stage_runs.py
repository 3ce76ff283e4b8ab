"""Stage output kept by the runs that made it: rebuilt from their record, and refreshed.

A run hands over the quotes of one pull for one log unit. Exchange and date of the rows come
from the unit's ID. The store ranks a unit's runs by start, so they can be replayed in any
order, in parts, and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import codes, schemas
from quoteflow.functions import id_exchange, ntz_literal
from quoteflow.operators.ordering import number_rows
from quoteflow.operators.pulls import COPY_KEY, current_pulls, is_usable, pull_outcomes, quote_elements, typed_quotes
from quoteflow.sources.store import SnapshotTable, Workspace
from quoteflow.sources.unit_store import UnitStore

UNIT = "file_extraction_id"
RUN = ["started_at", "stage_run_id", "pull_id"]


def run_output(spark: SparkSession, location: str) -> UnitStore:
    """The store of stage output by log unit, with the run and the pull behind each row."""
    run = [schemas.STAGE_RUNS[c] for c in RUN]
    return UnitStore(spark, location, T.StructType([schemas.STAGE_RUNS[UNIT], *run[1:], *schemas.EOD.fields]), (UNIT,), T.StructType(run))


def newest_runs(runs: DataFrame) -> DataFrame:
    """Each unit's latest run that ended well, with its pull."""
    done = runs.where(F.col("stage_status") == "done")
    return done.groupBy(UNIT).agg(F.max(F.struct(*RUN)).alias("_run")).select(UNIT, "_run.*")


def _run_quotes(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """The quotes that each run hands over; none for a pull that is missing or not usable."""
    usable = pull_outcomes(documents).where(is_usable()).select("pull_id", *COPY_KEY)
    chosen = runs.join(usable, "pull_id").select(UNIT, "stage_run_id", "pull_id", *COPY_KEY)
    rows = quote_elements(documents, chosen).drop("se", "quote_date").join(chosen, COPY_KEY)
    rows = rows.withColumn("_se", id_exchange(UNIT)).withColumn("_day", F.substring(UNIT, 1, 8))
    return typed_quotes(rows, "_se", "_day", keep=(UNIT, "stage_run_id", "pull_id"))


def replay_runs(runs: DataFrame, documents: DataFrame, store: UnitStore) -> None:
    """Write the output of the recorded ``runs``; units that the store has from the same run or a
    later one are left out, so a replay that was stopped goes on with the rest.

    ``documents`` are pulls from :func:`quoteflow.plans.loading.save_documents`.
    """
    newest = newest_runs(runs)
    known = store.units().select(UNIT, F.struct("started_at", "stage_run_id").alias("_known"))
    outstanding = newest.join(known, UNIT, "left").where(F.col("_known").isNull() | (F.struct("started_at", "stage_run_id") > F.col("_known")))
    store.replace(_run_quotes(outstanding, documents), outstanding)


def refresh_output(store: UnitStore, runs: SnapshotTable, documents: DataFrame, workspace: Workspace, now: dt.datetime) -> DataFrame:
    """Load the current document of every unit whose output differs from it, and return the
    quotes that changed: one row per quote ``added`` or ``removed``, repeats counted.

    Only units whose current pull is another one than that of their output are compared. Each
    reload becomes a run of its own, recorded after its output is written; a reload whose record
    a stop prevented is recorded by the next refresh.
    """
    spark = store.spark
    current = current_pulls(pull_outcomes(documents)).select("se", "quote_date", F.col("pull_id").alias("_pull"))
    units = store.units().withColumn("se", id_exchange(UNIT)).withColumn("quote_date", F.substring(UNIT, 1, 8))
    behind = units.join(current, ["se", "quote_date"]).where(~F.col("pull_id").eqNullSafe(F.col("_pull")))
    behind = behind.select(UNIT, F.greatest("started_at", ntz_literal(now)).alias("started_at"), F.lit(None).cast("bigint").alias("stage_run_id"), F.col("_pull").alias("pull_id"))
    location = workspace.fresh("behind")
    behind.write.parquet(location)
    behind = spark.read.schema(behind.schema).parquet(location)

    columns = [UNIT, *schemas.EOD.fieldNames()]
    before = store.read().join(behind, UNIT, "left_semi").select(*columns, F.lit(-1).alias("_n"))
    after = _run_quotes(behind, documents).select(*columns, F.lit(1).alias("_n"))
    changed = before.unionByName(after).groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    changed = changed.select(UNIT, change, *columns[1:], F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copy")).drop("_copy")
    location = workspace.fresh("changed_quotes")
    changed.write.parquet(location)
    changed = spark.read.schema(changed.schema).parquet(location)

    last = runs.read().agg(F.coalesce(F.max("stage_run_id"), F.lit(0))).scalar()
    reloads = number_rows(behind.join(changed, UNIT, "left_semi"), [UNIT], F.substring(UNIT, 1, 8), "_number")
    reloads = reloads.withColumn("stage_run_id", last + F.col("_number")).select(UNIT, *RUN)
    location = workspace.fresh("reloads")
    reloads.write.parquet(location)
    reloads = spark.read.schema(reloads.schema).parquet(location)
    store.replace(_run_quotes(reloads, documents), reloads)

    recorded = runs.read()
    new = store.units().join(recorded, "stage_run_id", "left_anti")
    new = new.select("stage_run_id", "started_at", F.lit(codes.REFRESH_SOURCE).alias("record_source"), UNIT, "pull_id", F.lit("done").alias("stage_status"))
    runs.commit(recorded.unionByName(new))
    return changed
