"""A caller's own aggregate over groups whose size is checked first."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GroupTooLarge(ValueError):
    """A group holds more values than one task may take."""


def apply_to_groups(df: DataFrame, key: str, value: str, function: Callable[[np.ndarray], float | None], max_rows: int) -> DataFrame:
    """``key``, n, result: ``function`` of all non-NULL values of each group, in no particular order.

    Equal values of a group travel as one row with their number.  A group above ``max_rows`` ends the job before
    anything is computed.  NULL is a group too.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_times"))
    largest = counts.groupBy(key).agg(F.sum("_times").alias("n")).filter(F.col("n") > max_rows).first()
    if largest is not None:
        raise GroupTooLarge(f"group {key} = {largest[0]} has {largest.n} values; at most {max_rows} are allowed")

    def result(group: pd.DataFrame) -> pd.DataFrame:
        values = np.repeat(group["_value"].to_numpy(), group["_times"].to_numpy())
        found = function(values)
        return pd.DataFrame({key: group[key].iloc[:1], "n": [len(values)], "result": [None if found is None else float(found)]})

    key_type = df.schema[key].dataType.simpleString()
    return counts.groupBy(key).applyInPandas(result, f"{key} {key_type}, n bigint, result double")


def excess_kurtosis(values: np.ndarray) -> float | None:
    """Excess kurtosis, corrected for bias; None below four values, 0 when all are equal."""
    n, apart = len(values), values - values.mean() if len(values) else values
    if n < 4:
        return None
    if values.min() == values.max():
        return 0.0
    shape = (apart**4).mean() / (apart**2).mean() ** 2
    return (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (shape - 3) + 6)
