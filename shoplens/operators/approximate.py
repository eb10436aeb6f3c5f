"""Sketch-based monthly figures for dashboards at scale.

Distinct customers per month use HyperLogLog++ and order-value quantiles use
Spark's Greenwald-Khanna summaries.  Both merge partial sketches across
tasks, so no month's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import month_start
from shoplens.schema import COMPLETED
from shoplens.sources.tables import ShopTables

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# error budget is several standard deviations wide.
DISTINCT_RSD = 0.01
# Rank error of the quantile summaries is 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(t: ShopTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated distinct customers with a completed order, and
    the exact number of distinct completed orders."""
    orders = (t.shop_orders.filter(F.col("status") == COMPLETED)
              .select(month_start("order_date").alias("month"), "order_id", "customer_id")
              .distinct())
    return orders.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.count("*").alias("exact_orders"))


def approx_order_value_quantiles(t: ShopTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: approximate median, 90th and 99th percentile of the order
    total of distinct completed orders, and the exact order count."""
    orders = (t.completed_orders("order_date", "order_total")
              .select(month_start("order_date").alias("month"), "order_total"))
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("month").agg(F.count("*").alias("orders"), q.alias("q"))
    return agg.select("month", F.col("orders").cast("bigint").alias("orders"),
                      F.col("q")[0].cast("decimal(14,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(14,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(14,2)").alias("p99"))
