"""Numbering rows in a global order without moving them into one task.

``row_number()`` over an unpartitioned window sends every row to a single task. Here
the rows are numbered within groups that follow each other in the order, such as dates,
and shifted by the row counts of the groups before them; only one count per group meets
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column | str], group: Column | str | None = None, name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, ascending; ties take consecutive numbers.

    ``group`` must never fall as rows go up in the order; by default it is the first
    ordering column.
    """
    grouped = df.withColumn("_group", F.struct((F.col(order[0]) if isinstance(order[0], str) else order[0]) if group is None else group))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("_group").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    numbered = grouped.withColumn("_within", within).join(offsets, "_group")
    return numbered.withColumn(name, (F.col("_within") + F.col("_offset")).cast("int")).drop("_group", "_within", "_offset")
