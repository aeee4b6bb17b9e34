"""Writing job outputs: plain overwrites, per-partition refreshes and atomic publishes.

Parquet folders have no transactions.  ``publish_version`` gets the effect of
an atomic replace the way a data lake does it: the new contents go to a fresh
version folder, and only after that write (and any audit) succeeds is a new
pointer file added.  A pointer is a single small file that either exists or
does not, so readers always see one complete version, and a failed run leaves
the previous version readable.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER_DIR = "_pointers"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    if not path_exists(spark, path):
        return False
    fs, hpath = _fs(spark, path)
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: Sequence[str] = (),
                compression: str = "snappy") -> None:
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_and_read(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and hand back the stored rows."""
    write_table(df, path, **kwargs)
    return df.sparkSession.read.parquet(path)


def refresh_partitions(df: DataFrame, path: str, partition_by: Sequence[str], read_back: bool = True) -> DataFrame | None:
    """Replace only the partitions present in ``df``; other partitions of ``path`` stay."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(path) if read_back else None


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """A new small file on whatever file system ``path`` names."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def publish_version(df: DataFrame, base: str, audit: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base`` and make it current.

    ``audit`` receives the written version and may raise to abort the publish;
    the previous version then stays current.  Returns the version folder.
    """
    spark = df.sparkSession
    version = f"{base}/versions/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    written = spark.read.parquet(version)
    if audit is not None:
        audit(written)
    pointer = f"{base}/{POINTER_DIR}/{version.rsplit('/', 1)[1]}.json"
    write_file(spark, pointer, json.dumps({"version": version}).encode("utf-8"))
    return version


def current_version(spark: SparkSession, base: str) -> str | None:
    pointers = f"{base}/{POINTER_DIR}"
    if not path_exists(spark, pointers):
        return None
    fs, hpath = _fs(spark, pointers)
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().endswith(".json"))
    if not names:
        return None
    fs2, ppath = _fs(spark, f"{pointers}/{names[-1]}")
    stream = fs2.open(ppath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        text = reader.readLine()
    finally:
        stream.close()
    return json.loads(text)["version"]


def read_published(spark: SparkSession, base: str) -> DataFrame | None:
    version = current_version(spark, base)
    return spark.read.parquet(version) if version else None
