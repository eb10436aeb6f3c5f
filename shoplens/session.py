"""Session settings and the staging helper for multi-pass jobs."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# The shop keeps its calendar in UTC: months, days and cohorts are UTC.
SHOP_TIME_ZONE = "UTC"

# Settings a job wants on any cluster: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": SHOP_TIME_ZONE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Columns of ids and times compress so well that a task of Spark's default sizes holds tens of millions of rows.
# Smaller parts of files and of shuffles bound the memory of one task.
TASK_SIZES: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def bound_task_sizes(spark: SparkSession) -> None:
    """Set the sizes of a task's input where the session leaves them open."""
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def use_shop_calendar(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every date the shop reports."""
    if spark.conf.get("spark.sql.session.timeZone") != SHOP_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SHOP_TIME_ZONE)


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_shop_calendar(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def stage(df: DataFrame) -> DataFrame:
    """Materialize a frame that several later passes read.

    With a shared checkpoint folder configured, the frame is written there
    once as Parquet and read back, which cuts its lineage (a lost executor
    costs only a re-read) and lets later passes prune columns.  Without one
    the frame is persisted to memory and disk; a lost block is then
    recomputed from lineage, which stays correct because every staged frame
    here is a deterministic function of its inputs.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base:
        path = os.path.join(base, "shoplens-stage", uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
