"""Calendar spines: every hour, day or month between two dates, so that periods without rows are not missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH", "month_end": "INTERVAL 1 MONTH"}


def calendar_spine(span: DataFrame, step: str, name: str | None = None) -> DataFrame:
    """One row, in column ``name``, for each ``step`` from the first to the last value in the one row of ``span`` (first, last).

    Hours are timestamps, all others dates.  ``month`` gives first days of months, ``month_end`` last days.  NULL bounds give no rows.
    """
    first, last = F.col("first"), F.col("last")
    if step == "hour":
        first, last = F.date_trunc("hour", first), F.date_trunc("hour", last)
    elif step == "day":
        first, last = F.to_date(first), F.to_date(last)
    else:
        first, last = F.to_date(F.date_trunc("month", first)), F.to_date(F.date_trunc("month", last))
    points = span.select(F.explode(F.sequence(first, last, F.expr(_STEPS[step]))).alias(name or step))
    return points.select(F.last_day(name or step).alias(name or step)) if step == "month_end" else points
