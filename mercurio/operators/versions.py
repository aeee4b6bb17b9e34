"""Pick one version of each entity out of change extracts.

Extracts deliver an entity many times (a later status, a corrected address,
an exact repeat).  ``latest_by`` keeps the version with the greatest ordering
value per key.  It is a grouped ``max_by`` rather than a window: the aggregate
combines map-side, so a key that holds a third of all rows still shuffles one
partial row per map task instead of sorting all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str | Sequence[str], order: str | Column, *, earliest: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest (or least) ``order``.

    Rows tied on ``order`` must be identical (or the caller accepts any of
    them).  The output keeps the input's columns and column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    pick = F.min_by if earliest else F.max_by
    # A hash of the whole row breaks ties, so even when tied rows differ every
    # column is taken from the same row.
    ranked = df.withColumn("_tie", F.xxhash64(*[F.col(c) for c in df.columns]))
    ordering = F.struct(order_col.alias("_o"), F.col("_tie"))
    values = [pick(F.col(c), ordering).alias(c) for c in df.columns if c not in keys]
    return ranked.groupBy(*keys).agg(*values).select(*df.columns)


#: What decides which of several copies of an event was delivered first.
DELIVERY_ORDER = ("received_at", "event_time", "user_id", "event_type", "properties")


def delivery_rank(columns: Sequence[str], of: str = "") -> Column:
    """A value that is smaller for copies delivered earlier; ties go by the other fields, NULLs last.

    ``of`` names the struct that holds the columns.
    """
    order = [*(c for c in DELIVERY_ORDER if c in columns), *(c for c in columns if c not in DELIVERY_ORDER and c != "event_id")]
    place = f"{of}." if of else ""
    return F.struct(*[part for c in order for part in (F.col(place + c).isNull().alias(f"no_{c}"), F.col(place + c).alias(c))])


def first_delivered(events: DataFrame) -> DataFrame:
    """Each event_id once: the copy that was delivered first.  Copies combine map-side."""
    first = events.groupBy("event_id").agg(F.min(delivery_rank(events.columns)).alias("first"))
    return first.select(*[F.col(c) if c == "event_id" else F.col(f"first.{c}") for c in events.columns])
