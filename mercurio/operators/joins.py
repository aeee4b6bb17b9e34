"""Joins against tables whose size is checked before they are broadcast.

Stored reference tables are checked by a cheap scan.  Summaries derived inside a job (one row per
channel, say) are computed once, kept, counted and then broadcast, so that raw values joined to them
stay where they are instead of gathering in one task per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Rows up to which a dimension is shipped to every task instead of shuffled.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when it really has at most ``max_rows`` rows.

    The count reads just the (small) dimension.  Above the bound the frame is
    returned unchanged and the join shuffles; adaptive execution may still
    switch to a broadcast at run time from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_summary(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """A derived summary, computed once and broadcast when it has at most ``max_rows`` rows."""
    return bounded_broadcast(df.persist(), max_rows)

def looked_up(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the columns of ``table``, which has one row for each ``keys``; NULLs where it has none.

    Keys that hold a large share of ``df`` are looked up in a broadcast table, all others through a shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most 4 * tasks keys can have more rows than this.
    share = max(rows.count() // (4 * tasks), 1000)
    common = rows.groupBy(*keys).count().filter(F.col("count") > share).select(*keys).checkpoint()
    if common.isEmpty():
        return rows.join(table, keys, "left")
    known = table.join(F.broadcast(common), keys, "left_semi").checkpoint()
    often = common.join(known, keys, "left").withColumn("_often", F.lit(True))
    marked = rows.join(F.broadcast(often), keys, "left")
    rest = marked.filter("_often is null").select(*df.columns).join(table, keys, "left")
    return marked.filter("_often").select(*rest.columns).union(rest)
