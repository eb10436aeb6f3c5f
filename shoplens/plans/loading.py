"""Loading, exporting and storing whole datasets."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import validate_constraints
from shoplens.schema import PRIMARY_KEYS, SCHEMAS, TABLE_ORDER
from shoplens.session import bound_task_sizes, stage, use_shop_calendar
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.store import publish_snapshot, read_current_shop, work_folder
from shoplens.sources.tables import ShopTables, read_table, shop_from_frames


def open_inputs(spark: SparkSession, source: str) -> ShopTables:
    """Bind all eight input tables with their declared schemas.

    Binding checks that each path exists and lists its files, but reads no
    rows, so a missing table fails the load before any table is read.
    """
    use_shop_calendar(spark)
    bound_task_sizes(spark)
    frames = {name: read_table(spark, source, name) for name in TABLE_ORDER}
    return shop_from_frames(frames)


def load_shop_dataset(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, str | None]:
    """Validate the eight tables under ``source`` and publish them to
    ``target`` only when every rule holds.

    Returns the per-table load report (rows read, violations, id high-water
    mark, loaded) and the published snapshot folder (None when rejected).
    """
    return _publish_when_valid(spark, open_inputs(spark, source), target)


def load_csv_dataset(spark: SparkSession, source: str, target: str,
                     multi_line: bool = False) -> tuple[DataFrame, str | None]:
    """As :func:`load_shop_dataset`, from headered CSV exports in one folder
    per table under ``source`` (see :func:`export_csv`).

    All eight must exist before any is read, and every row is parsed before
    anything is published: one malformed row fails the whole load."""
    use_shop_calendar(spark)
    bound_task_sizes(spark)
    exports = {name: read_csv(spark, name, os.path.join(source, name), multi_line) for name in TABLE_ORDER}
    parsed = {name: stage(df) for name, df in exports.items()}
    return _publish_when_valid(spark, shop_from_frames(parsed), target)


def _publish_when_valid(spark: SparkSession, t: ShopTables, target: str) -> tuple[DataFrame, str | None]:
    violations = (validate_constraints(t).groupBy("table_name")
                  .agg(F.sum("violations").cast("bigint").alias("violations")))
    stats = reduce(DataFrame.unionByName, [
        t.as_dict()[name].agg(F.count("*").alias("rows_read"),
                              F.max(PRIMARY_KEYS[name]).cast("bigint").alias("max_id"))
        .select(F.lit(name).alias("table_name"), "rows_read", "max_id")
        for name in TABLE_ORDER])
    report_rows = stats.join(violations, "table_name", "left").collect()
    clean = all((r["violations"] or 0) == 0 for r in report_rows)
    snapshot = publish_snapshot(spark, target, t.as_dict()) if clean else None
    report = spark.createDataFrame(
        [(r["table_name"], r["rows_read"], r["violations"] or 0, r["max_id"], clean)
         for r in report_rows],
        "table_name string, rows_read bigint, violations bigint, max_id bigint, loaded boolean")
    return report, snapshot


def load_shop_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Load report of the dataset under ``root``, published under the shared work folder when clean."""
    report, _ = load_shop_dataset(spark, root, work_folder(spark, "load"))
    return report


def write_tables_full_refresh(spark: SparkSession, source: str, target: str,
                              runs: int = 2) -> DataFrame:
    """Replace the stored dataset under ``target`` with the tables of
    ``source``, ``runs`` times in a row, and report the rows a reader then
    finds per table: the input count, never a multiple of it."""
    t = open_inputs(spark, source)
    for _ in range(runs):
        publish_snapshot(spark, target, t.as_dict())
    stored = read_current_shop(spark, target)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").cast("bigint").alias("rows_stored"))
        .select(F.lit(name).alias("table_name"), "rows_stored")
        for name, df in stored.as_dict().items()])


def write_tables_full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh target twice from ``root`` and report the rows stored."""
    return write_tables_full_refresh(spark, root, work_folder(spark, "refresh"))


def export_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Export every table as headered CSV (one folder per table) and report
    rows written and the header line."""
    t = open_inputs(spark, source)
    parts = []
    for name, df in t.as_dict().items():
        path = os.path.join(target, name)
        write_csv(df, name, path)
        header = ",".join(SCHEMAS[name].fieldNames())
        written = read_csv(spark, name, path, multi_line=True)
        parts.append(written.agg(F.count("*").cast("bigint").alias("rows_written"))
                     .select(F.lit(name).alias("table_name"), "rows_written",
                             F.lit(header).alias("header")))
    return reduce(DataFrame.unionByName, parts)


def export_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the tables under ``root`` as CSV into a fresh work folder."""
    return export_csv(spark, root, work_folder(spark, "export"))


def write_clustered_layout(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store the fact tables laid out for the reports' access paths.

    Orders are partitioned by order month, so a month filter prunes whole
    folders; lines are clustered by order then product, payments by order
    and returns by return date, so row-group statistics skip most files for
    a key range.  Returns rows per stored order-month partition.
    """
    from shoplens.functions import month_start

    t = open_inputs(spark, source)
    orders = t.shop_orders.withColumn("order_month", month_start("order_date"))
    # Range partitioning on (month, order id) gives each task a contiguous
    # slice of one month, so a month's folder gets a few large files and no
    # single task holds a whole busy month.
    (orders.repartitionByRange("order_month", "order_id").write.mode("errorifexists")
     .partitionBy("order_month").parquet(os.path.join(target, "shop_orders")))
    (t.order_items.repartitionByRange("order_id").sortWithinPartitions("order_id", "product_id")
     .write.mode("errorifexists").parquet(os.path.join(target, "order_items")))
    (t.payments.repartitionByRange("order_id").sortWithinPartitions("order_id", "paid_at")
     .write.mode("errorifexists").parquet(os.path.join(target, "payments")))
    (t.order_returns.repartitionByRange("return_date").sortWithinPartitions("return_date")
     .write.mode("errorifexists").parquet(os.path.join(target, "order_returns")))
    stored = spark.read.parquet(os.path.join(target, "shop_orders"))
    return (stored.groupBy("order_month").agg(F.count("*").cast("bigint").alias("row_count"))
            .select(F.col("order_month").cast("date").alias("order_month"), "row_count"))


def write_clustered_layout_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables under ``root`` in the clustered layout in a fresh work folder."""
    return write_clustered_layout(spark, root, work_folder(spark, "layout"))
