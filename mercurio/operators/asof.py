"""As-of lookup: what was last true of a key when something else happened to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, key: str, time: str, mark: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the greatest ``mark`` of the same ``key`` at or before each row's ``time``.

    A mark is a struct that starts with its time; it is NULL on rows that set none.  Rows are ordered within hours
    only.  What an hour inherits comes from one row for each earlier hour, so the rows of one very active key are
    spread over many tasks.  ``rows`` are read twice.
    """
    hourly = rows.withColumn("_hour", F.date_trunc("hour", time))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (hourly.groupBy(key, "_hour").agg(F.max(mark).alias("_last"))
                 .select(key, "_hour", F.max("_last").over(before).alias("_inherited")))
    so_far = Window.partitionBy(key, "_hour").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (hourly.withColumn(name, F.max(mark).over(so_far)).join(inherited, [key, "_hour"], "left")
            .withColumn(name, F.coalesce(name, "_inherited")).drop("_hour", "_inherited"))
