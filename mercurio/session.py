"""Session settings and shared storage locations for the jobs.

Every calendar rule in this library is defined in UTC, so jobs pin the session
time zone to UTC.  Tables that a job writes go under a shared folder: the one
the cluster names in ``spark.checkpoint.dir`` (or ``mercurio.workspace.dir``
when a deployment sets it).  Only where neither is set -- a developer laptop or
a test -- does the library pick the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "mercurio.workspace.dir"


def build_session(app_name: str = "mercurio", master: str | None = None, partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: dates, months and weekdays are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (targets, staging, quarantine, checkpoints)."""
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder."""
    root = workspace_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared workspace."""
    return f"{workspace_root(spark)}/mercurio/{job}/run-{uuid.uuid4().hex}"
