"""Closes that moved outside the range that their symbol has kept to so far.

What a symbol has done so far is a quantile sketch of its moves (close divided by the close
before). Sketches merge, so a new day extends the one that is kept and no earlier day is read
again. They hold up to ``SKETCH_SIZE`` moves exactly, sixteen years of trading days; beyond
that their ranks are off by 0.13 percentage points at most (with 99 % confidence).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.sources.unit_store import UnitStore

SKETCH_SIZE = 4096
#: Moves below the first or above the second of these quantiles are unusual.
LOW, HIGH = 0.01, 0.99

_RANGE = T.StructType().add("se", "string").add("symbol", "string").add("last_date", "date").add("moves", "binary")


def range_store(spark: SparkSession, location: str) -> UnitStore:
    """Each symbol's moves up to ``last_date``, as a sketch, kept at ``location``."""
    return UnitStore(spark, location, _RANGE, ("se", "symbol"))


def _merged(one: Column, other: Column) -> Column:
    return F.coalesce(F.kll_sketch_merge_double(one, other), one, other)


def watch_moves(changes: DataFrame, ranges: UnitStore) -> DataFrame:
    """Judge each symbol's new moves by all of its earlier ones, and add them to ``ranges``.

    ``changes`` holds ``se``, ``symbol``, ``eod_date`` and ``ratio``, once per symbol and date;
    rows without a ratio are no moves. Only moves after a symbol's ``last_date`` count as new, so
    a day that is passed again changes nothing. After a correction of earlier days, start an
    empty store. Returns the new moves that have an earlier one, with its ``low`` and ``high``
    quantiles. ``changes`` is read twice; pass a saved table.
    """
    known = ranges.read()
    dated = changes.where(F.col("ratio").isNotNull()).select("se", "symbol", "eod_date", "ratio").join(known, ["se", "symbol"], "left")
    new = dated.where(F.col("last_date").isNull() | (F.col("eod_date") > F.col("last_date")))
    sketch = F.kll_sketch_agg_double("ratio", F.lit(SKETCH_SIZE))

    extended = new.groupBy("se", "symbol").agg(F.max("eod_date").alias("last_date"), F.first("moves").alias("_known"), sketch.alias("_new"))
    ranges.replace(extended.withColumn("moves", _merged(F.col("_known"), F.col("_new"))), new.select("se", "symbol").distinct())

    before = Window.partitionBy("se", "symbol").orderBy("eod_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier_new = F.when(F.count("ratio").over(before) > 0, sketch.over(before))
    judged = new.withColumn("_history", _merged(F.col("moves"), earlier_new)).where(F.col("_history").isNotNull())
    low, high = (F.kll_sketch_get_quantile_double("_history", F.lit(q)) for q in (LOW, HIGH))
    return judged.select("se", "symbol", "eod_date", "ratio", F.kll_sketch_get_n_double("_history").alias("earlier_moves"), low.alias("low"), high.alias("high")).withColumn(
        "unusual", (F.col("ratio") < F.col("low")) | (F.col("ratio") > F.col("high"))
    )
