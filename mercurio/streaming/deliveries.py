"""First deliveries across micro-batches.

Collectors deliver some events several times, and copies may differ.  Only the one delivered first counts, and
which one that is must not depend on how a stream is cut into batches.  ``merge_deliveries`` keeps the first copy of
each event in a stored table and tells, for each batch, what changes: new first copies, and earlier ones
that they replace.  Sums over these signed rows correct results that were already written.

The store is partitioned by month of arrival and by batch.  A batch only looks up the months in which an earlier
copy may have arrived; older events are forgotten.  Replaying a batch overwrites its own partitions and ignores what
it or later batches wrote, so it gives the same changes again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.versions import delivery_rank, first_delivered
from ..plans.storage import has_data, refresh_partitions

#: How long after its first delivery an event may be delivered again.
REDELIVERY = dt.timedelta(days=4)


def merge_deliveries(batch: DataFrame, store: str, batch_id: int, redelivery: dt.timedelta = REDELIVERY) -> DataFrame:
    """The columns of ``batch`` and ``sign``: 1 for each event's new first copy, -1 for a stored one that it replaces."""
    spark, columns = batch.sparkSession, batch.columns
    found = first_delivered(batch)
    if has_data(spark, store):
        first_day = batch.agg(F.min(F.to_date("received_at"))).first()[0]
        stored = spark.read.parquet(store).filter(F.col("batch") < batch_id)
        if first_day is not None:
            stored = stored.filter(F.col("month").isNull() | (F.col("month") >= F.lit((first_day - redelivery).replace(day=1))))
        known = first_delivered(stored.select(*columns)).select(F.struct(*columns).alias("known"))
        both = found.select(F.struct(*columns).alias("new")).join(known, F.col("new.event_id").eqNullSafe(F.col("known.event_id")), "left")
        earlier = both.filter(F.col("known").isNull() | (delivery_rank(columns, "new") < delivery_rank(columns, "known")))
        signed = F.array(F.struct("new.*", F.lit(1).alias("sign")), F.when(F.col("known").isNotNull(), F.struct("known.*", F.lit(-1).alias("sign"))))
        changes = earlier.select(F.explode(signed).alias("row")).filter("row is not null").select("row.*")
    else:
        changes = found.withColumn("sign", F.lit(1))
    changes = changes.persist()
    added = changes.filter("sign = 1").drop("sign")
    dated = added.withColumn("month", F.to_date(F.date_trunc("month", "received_at"))).withColumn("batch", F.lit(batch_id))
    # A task writes a narrow span of arrival times, so it writes few files.
    refresh_partitions(dated.repartitionByRange("received_at"), store, ["month", "batch"], read_back=False)
    return changes
