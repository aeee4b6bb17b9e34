"""Model-ready features of shoppers: texts coded as numbers, gaps filled, and everything on one scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import stripped
from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables
from . import facts

#: Segments from the least to the most committed customers.
SEGMENT_LEVELS = {"nuevo": 1, "regular": 2, "premium": 3, "vip": 4}


def columns_of_type(df: DataFrame, *kinds: type[T.DataType]) -> list[str]:
    """Names of the columns whose type is one of ``kinds``, in table order."""
    return [f.name for f in df.schema if isinstance(f.dataType, kinds)]


def ordinal(text: Column | str, levels: Mapping[str, int]) -> Column:
    """The number of a text in ``levels`` (lower-cased keys); white space around it and case play no part.  Other texts give NULL."""
    pairs = [F.lit(x) for pair in levels.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), F.lower(stripped(text)))


def standardized(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, feature, value, filled: each column with its gaps filled by its mean, then shifted and scaled to mean 0 and deviation 1.

    NULL and NaN are gaps.  A constant column gives zeros, one without any value is left out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(key, *[F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in columns]).checkpoint()
    moments = [F.struct(F.count(c).alias("known"), F.avg(c).alias("mean"), F.var_pop(c).alias("variance")).alias(c) for c in columns]
    found = rows.agg(F.count(F.lit(1)).alias("_rows"), *moments).first()
    features = []
    for c in columns:
        if found[c].known:
            # Filled values lie on the mean, so they add rows but no variance.
            deviation = (found[c].variance * found[c].known / found["_rows"]) ** 0.5
            gap = F.col(c).isNull()
            value = F.when(gap, 0.0).otherwise((F.col(c) - found[c].mean) / deviation) if deviation else F.lit(0.0)
            features.append(F.struct(F.lit(c).alias("feature"), value.alias("value"), gap.alias("filled")))
    listed = F.array(*features) if features else F.lit(None).cast("array<struct<feature:string,value:double,filled:boolean>>")
    return rows.select(key, F.explode(listed).alias("f")).select(key, "f.*")


def shopper_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper and feature, the standardised value: the segment's level and every numeric column of the extract."""
    shoppers = Tables(spark, data_dir).shoppers
    numbers = [c for c in columns_of_type(shoppers, T.NumericType) if c != "customer_id"]
    current = facts.current_shoppers(shoppers, "segment", *numbers)
    return standardized(current.withColumn("segment_level", ordinal("segment", SEGMENT_LEVELS)), "customer_id", ["segment_level", *numbers])


SHOPPER_MODEL_FEATURES_SQL = """
WITH c AS (SELECT customer_id, nullif(monthly_income, 'NaN'::DOUBLE) AS monthly_income, nullif(monthly_spend, 'NaN'::DOUBLE) AS monthly_spend,
                  CASE lower(trim(segment)) WHEN 'nuevo' THEN 1 WHEN 'regular' THEN 2 WHEN 'premium' THEN 3 WHEN 'vip' THEN 4 END::DOUBLE AS segment_level
           FROM shoppers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1),
f AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (x FOR feature IN (segment_level, monthly_income, monthly_spend))),
s AS (SELECT feature, avg(x) AS mean, sqrt(var_pop(x) * count(x) / count(*)) AS deviation FROM f GROUP BY 1 HAVING count(x) > 0)
SELECT customer_id, feature, CASE WHEN x IS NULL OR deviation = 0 THEN 0 ELSE (x - mean) / deviation END AS value, x IS NULL AS filled
FROM f JOIN s USING (feature)"""
