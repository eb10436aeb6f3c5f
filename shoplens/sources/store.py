"""Stored datasets: write, publish and read shop tables as Parquet.

A dataset is written as a snapshot: every table of one load goes into a new
folder under the dataset root, parents before children, and a small
``_manifest`` table is written last.  Spark marks each finished table with
``_SUCCESS``; the manifest's presence marks the whole snapshot as published.
Readers resolve the newest published snapshot, so they see either the old
tables or all of the new ones, never a half-written set, and a rerun adds a
snapshot instead of a second copy of the rows.  Older snapshots stay in
place for readers that hold them; retention is left to the operator.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import SCHEMAS, TABLE_ORDER
from shoplens.session import checkpoint_dir
from shoplens.sources.tables import ShopTables, read_table, shop_from_frames

MANIFEST = "_manifest"
SNAPSHOT_PREFIX = "snapshot-"


def new_snapshot_path(root: str) -> str:
    """A new, sortable snapshot folder name under ``root``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return os.path.join(root, f"{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write one table of a snapshot as ``<folder>/<name>.parquet``."""
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_snapshot(spark: SparkSession, root: str, frames: dict[str, DataFrame],
                     order: tuple[str, ...] = TABLE_ORDER) -> str:
    """Write ``frames`` as a new snapshot under ``root`` and publish it.

    Tables are written in ``order`` (parents first); the manifest, holding
    each table's row count and largest first-column id, is written last.
    Returns the snapshot folder.
    """
    folder = new_snapshot_path(root)
    rows = []
    for name in [n for n in order if n in frames]:
        path = write_table(frames[name], folder, name)
        key = frames[name].columns[0]
        stats = spark.read.parquet(path).agg(F.count("*").alias("rows"),
                                             F.max(key).alias("max_id")).first()
        max_id = stats["max_id"] if isinstance(stats["max_id"], int) else None
        rows.append((name, int(stats["rows"]), max_id))
    manifest = spark.createDataFrame(rows, "table_name string, row_count bigint, max_id bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, MANIFEST))
    return folder


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The newest published snapshot under ``root``, or None."""
    pattern = os.path.join(root, f"{SNAPSHOT_PREFIX}*", MANIFEST)
    try:
        manifests = spark.read.parquet(pattern).select(F.col("_metadata.file_path").alias("p"))
    except AnalysisException:
        return None
    newest = manifests.agg(F.max("p")).first()[0]
    if newest is None:
        return None
    path = newest.split(f"/{MANIFEST}/")[0]
    return path[len("file:"):] if path.startswith("file:") else path


def read_snapshot_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest published snapshot under ``root``."""
    folder = current_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return read_table(spark, folder, name)


def read_current_shop(spark: SparkSession, root: str) -> ShopTables:
    """The eight tables of the newest published snapshot under ``root``."""
    folder = current_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return shop_from_frames({n: read_table(spark, folder, n) for n in TABLE_ORDER})


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's output under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``), which every executor sees."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return os.path.join(base, "shoplens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` projected and cast to the declared schema of table ``name``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])
