"""Building blocks of the streaming jobs.

Sources are folders of Parquet files that land over time; a stream reads
them in arrival order with the declared schema.  Three kinds of
stored tables on the shared file system hold results:

* a *log* holds each arriving row once.  Copies of a row share its key and
  its arrival time, so the log is partitioned by arrival month and a batch is
  checked only against the months it touches before it is appended;
* a *versioned table* (a small result such as daily totals or per-month
  sums) is written as a new version folder per refresh, and a marker row written last publishes it; readers take the newest
  published version, so a half-written one is never seen;
* an *updated table* gets new values of the rows that a refresh touches,
  and readers take the newest of each key.

Every micro-batch is idempotent: replaying it after a failure re-derives the
same rows, finds them already stored and writes nothing twice, which with
the stream's checkpoint gives exactly-once results across restarts.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.schema import SCHEMAS
from shoplens.session import use_shop_calendar

ARRIVAL_MONTH = "arrival_month"
# A micro-batch takes about this much of what has landed, in however many files.
BATCH_BYTES = 256 << 20


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``source_dir`` with ``table``'s schema.

    Micro-batches are limited by size, so that many small files don't make
    many small batches; ``max_files_per_trigger`` limits them by files instead."""
    use_shop_calendar(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source_dir)


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_log(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stored log's rows in the table's declared columns (empty if none yet)."""
    found = try_read(spark, path)
    if found is None:
        return spark.createDataFrame([], SCHEMAS[table])
    return found.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table]])


def new_log_rows(spark: SparkSession, batch: DataFrame, log_path: str, key: str) -> DataFrame:
    """Rows of ``batch`` (one per key) not yet in the log, tagged with their
    arrival month.  Only the log partitions of the batch's arrival months are read."""
    rows = batch.dropDuplicates([key]).withColumn(ARRIVAL_MONTH, F.trunc("created_at", "month"))
    stored = try_read(spark, log_path)
    if stored is None:
        return rows
    months = rows.select(ARRIVAL_MONTH).distinct()
    seen = stored.join(months, ARRIVAL_MONTH, "left_semi").select(key)
    return rows.join(seen, key, "left_anti")


def append_to_log(rows: DataFrame, log_path: str) -> None:
    """Append rows to a log, partitioned by arrival month."""
    rows.hint("rebalance", ARRIVAL_MONTH).write.mode("append").partitionBy(ARRIVAL_MONTH).parquet(log_path)


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published version of a versioned table under ``root``."""
    markers = try_read(spark, os.path.join(root, "published"))
    newest = markers.agg(F.max_by("folder", "written_at")).first()[0] if markers else None
    return spark.read.parquet(os.path.join(root, newest)) if newest else None


def write_version(df: DataFrame, root: str) -> None:
    """Write a new version to a folder of its own, then publish it."""
    folder = f"version-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(root, folder))
    marker = df.sparkSession.createDataFrame([(folder, time.time_ns())], "folder string, written_at long")
    marker.coalesce(1).write.mode("append").parquet(os.path.join(root, "published"))


def update_rows(rows: DataFrame, path: str) -> None:
    """Store new values of some rows of a table; see :func:`newest_rows`."""
    rows.withColumn("written_at", F.lit(time.time_ns())).write.mode("append").parquet(path)


def newest_rows(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """A table that :func:`update_rows` keeps, with the newest row of each ``key``; None if nothing is stored."""
    stored = try_read(spark, path)
    if stored is None:
        return None
    values = [c for c in stored.columns if c not in (key, "written_at")]
    return (stored.groupBy(key).agg(F.max_by(F.struct(*values), "written_at").alias("newest"))
            .select(key, "newest.*"))
