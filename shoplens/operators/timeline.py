"""Each customer's payments and refunds in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import DEFAULT_ROWS_PER_RANGE, add_running_sum
from shoplens.schema import GOOD_PAYMENT_STATUSES
from shoplens.sources.tables import ShopTables

# Folders that the stored timeline is cut into by customer.
CUSTOMER_BUCKETS = 64


def cash_movements(t: ShopTables) -> DataFrame:
    """Every good payment and every return of an existing order, as money
    received and money given back, with the order's customer."""
    orders = t.shop_orders.select("order_id", "customer_id").distinct()
    payments = t.payments_once().filter(F.col("status").isin(*GOOD_PAYMENT_STATUSES)).select(
        "order_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("source_id"),
        F.col("paid_at").alias("moved_at"), F.col("paid_amount").cast("decimal(38,2)").alias("amount"))
    refunds = t.returns_once().select(
        "order_id", F.lit("refund").alias("kind"), F.col("return_id").alias("source_id"),
        F.col("return_date").alias("moved_at"), (-F.col("refund_amount")).cast("decimal(38,2)").alias("amount"))
    return payments.unionByName(refunds).join(orders, "order_id").select(
        "customer_id", "moved_at", "kind", "source_id", "order_id", "amount")


def customer_cash_timeline(t: ShopTables, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """The cash movements with each customer's net revenue so far.

    Movements at the same time count payments first, then by id.  A customer
    with many movements, such as the guest account, is summed range by range."""
    order = [("moved_at", True), ("kind", True), ("source_id", True)]
    summed = add_running_sum(cash_movements(t), "customer_id", "amount", order, "running_net", rows_per_range)
    return summed.withColumn("running_net", F.col("running_net").cast("decimal(38,2)"))


def _bucket(customer):
    return F.pmod(F.xxhash64(customer), F.lit(CUSTOMER_BUCKETS)).cast("int")


def store_timeline(timeline: DataFrame, path: str) -> None:
    """Store a timeline in one folder per bucket of customers, sorted by customer and time."""
    (timeline.withColumn("customer_bucket", _bucket(F.col("customer_id")))
     .repartitionByRange("customer_bucket", "customer_id", "moved_at")
     .sortWithinPartitions("customer_bucket", "customer_id", "moved_at", "kind", "source_id")
     .write.mode("errorifexists").partitionBy("customer_bucket").parquet(path))


def read_timeline(spark: SparkSession, path: str, customer_id: int | None = None) -> DataFrame:
    """The stored timeline, or one customer's part of it, for which only that
    customer's folder is read and statistics skip most of its files."""
    stored = spark.read.parquet(path)
    if customer_id is not None:
        wanted = F.lit(customer_id).cast("bigint")
        stored = stored.filter((F.col("customer_bucket") == _bucket(wanted)) & (F.col("customer_id") == wanted))
    return stored.drop("customer_bucket")
