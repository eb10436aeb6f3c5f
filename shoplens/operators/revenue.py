"""Cash revenue per order and the KPI reports built on it.

Cash revenue is what good payments (captured or authorized) brought in less
what returns refunded.  The order net revenue view joins every order to each
of its good payments and each of its returns, so an order with two good
payments and one return yields two rows; the KPI reports count and sum those
rows exactly as the view defines them.

The reports never build the cross product, though.  Per order they carry the
number and sum of good payments (P, SP) and of returns (R, SR); the view
rows of one order number max(1, P) x max(1, R) and their net revenue sums to
max(1, R) * SP - max(1, P) * SR.  That keeps one row per order through the
shuffle, whatever a hot order carries.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_quotient, month_start, pct
from shoplens.schema import CANCELLED, COMPLETED, GOOD_PAYMENT_STATUSES, MONEY
from shoplens.sources.tables import ShopTables, distinct_by_key


def zero_money() -> Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def good_payments(t: ShopTables) -> DataFrame:
    """Distinct good payments (copies merged by payment id)."""
    good = t.payments.filter(F.col("status").isin(*GOOD_PAYMENT_STATUSES))
    return distinct_by_key(good, "payment_id", cluster_by="order_id")


def returns_by_order(t: ShopTables) -> DataFrame:
    """Distinct returns (copies merged by return id)."""
    return distinct_by_key(t.order_returns, "return_id", cluster_by="order_id")


def order_net_revenue(t: ShopTables) -> DataFrame:
    """One row per order x good payment x return, as the revenue view defines.

    Every order appears, whatever its status; a missing payment or return
    counts 0.  Payments and returns of unknown orders are ignored.
    """
    orders = t.shop_orders.select("order_id", "customer_id", "order_date", "channel", "status").distinct()
    pays = good_payments(t).select("order_id", "paid_amount")
    rets = returns_by_order(t).select("order_id", "refund_amount")
    paid = F.coalesce(F.col("paid_amount"), zero_money())
    refund = F.coalesce(F.col("refund_amount"), zero_money())
    return (orders.join(pays, "order_id", "left")
            .join(rets, "order_id", "left")
            .select("order_id", "customer_id", "order_date", "channel", "status",
                    paid.alias("paid_amount"), refund.alias("refund_amount"),
                    (paid - refund).cast("decimal(15,2)").alias("net_revenue")))


ROLLUP_COLUMNS = ["order_id", "customer_id", "order_date", "status", "channel", "shipping_fee"]


def order_cash_rollup(t: ShopTables, collapse_payments: bool = False) -> DataFrame:
    """One row per distinct order with its good payments and returns summed.

    Columns: ROLLUP_COLUMNS of the order, ``good_payments`` and ``paid_total``,
    ``returns`` and ``refund_total`` (0 when absent), ``view_rows`` (its row
    count in the revenue view) and ``view_net`` (the sum of its view rows'
    net revenue).  With ``collapse_payments`` every order counts as one row
    whose net revenue is all good payments less all refunds, instead of one
    row per (good payment, return) pair.
    """
    orders = t.shop_orders.select(*ROLLUP_COLUMNS).distinct()
    pays = (good_payments(t).groupBy("order_id")
            .agg(F.count("*").alias("good_payments"), F.sum("paid_amount").alias("paid_total")))
    rets = (returns_by_order(t).groupBy("order_id")
            .agg(F.count("*").alias("returns"), F.sum("refund_amount").alias("refund_total")))
    zero_sum = F.lit(Decimal("0.00")).cast("decimal(24,2)")
    rolled = (orders.join(pays, "order_id", "left").join(rets, "order_id", "left")
              .withColumns({
                  "good_payments": F.coalesce("good_payments", F.lit(0).cast("bigint")),
                  "paid_total": F.coalesce("paid_total", zero_sum),
                  "returns": F.coalesce("returns", F.lit(0).cast("bigint")),
                  "refund_total": F.coalesce("refund_total", zero_sum),
              }))
    if collapse_payments:
        return rolled.withColumns({
            "view_rows": F.lit(1).cast("bigint"),
            "view_net": (F.col("paid_total") - F.col("refund_total")).cast("decimal(38,2)"),
        })
    p_rows = F.greatest(F.col("good_payments"), F.lit(1))
    r_rows = F.greatest(F.col("returns"), F.lit(1))
    return rolled.withColumns({
        "view_rows": p_rows * r_rows,
        "view_net": (r_rows * F.col("paid_total") - p_rows * F.col("refund_total"))
        .cast("decimal(38,2)"),
    })


def order_net_revenue_collapsed(t: ShopTables) -> DataFrame:
    """Exactly one row per order: all good payments and all refunds summed."""
    return order_cash_rollup(t).select(
        "order_id", "customer_id", "order_date", "channel", "status",
        F.col("paid_total").cast("decimal(38,2)").alias("paid_amount"),
        F.col("refund_total").cast("decimal(38,2)").alias("refund_amount"),
        (F.col("paid_total") - F.col("refund_total")).cast("decimal(38,2)").alias("net_revenue"))


def _kpi_aggregates() -> list[Column]:
    completed = F.col("status") == COMPLETED
    cancelled = F.col("status") == CANCELLED
    rows = F.col("view_rows")
    return [
        F.sum(F.when(completed, rows).otherwise(0)).alias("completed_orders"),
        F.sum(F.when(cancelled, rows).otherwise(0)).alias("cancelled_orders"),
        F.sum(rows).alias("view_rows"),
        F.sum(F.when(completed, F.col("view_net"))).alias("net_revenue"),
    ]


def _kpi_columns(keys: list[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        pct("cancelled_orders", "view_rows").alias("cancel_rate_pct"),
        F.col("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
        exact_quotient("net_revenue", "completed_orders", 2, num_scale=2).alias("aov_net"),
    ]


def monthly_kpis_from_rollup(rollup: DataFrame) -> DataFrame:
    """Monthly KPIs from :func:`order_cash_rollup` rows (used by the upsert too)."""
    return (rollup.withColumn("month", month_start("order_date"))
            .groupBy("month").agg(*_kpi_aggregates())
            .select(*_kpi_columns(["month"])))


def monthly_kpis(t: ShopTables, collapse_payments: bool = False) -> DataFrame:
    """Per UTC month of order date: completed and cancelled view rows, cancel
    rate, completed net revenue and net revenue per completed row (per
    completed order with ``collapse_payments``)."""
    return monthly_kpis_from_rollup(order_cash_rollup(t, collapse_payments))


def monthly_kpis_by_channel(t: ShopTables, collapse_payments: bool = False) -> DataFrame:
    """Monthly KPIs per (month, channel as stored; null is its own channel)."""
    return (order_cash_rollup(t, collapse_payments).withColumn("month", month_start("order_date"))
            .groupBy("month", "channel").agg(*_kpi_aggregates())
            .select(*_kpi_columns(["month", "channel"])))


def channel_performance(t: ShopTables, collapse_payments: bool = False) -> DataFrame:
    """Per channel: completed rows, mean net revenue of completed rows, cancel rate."""
    kpis = (order_cash_rollup(t, collapse_payments).groupBy("channel").agg(*_kpi_aggregates()))
    return kpis.select(
        "channel",
        F.col("completed_orders").cast("bigint").alias("completed_orders"),
        exact_quotient("net_revenue", "completed_orders", 2, num_scale=2)
        .alias("avg_order_value_net"),
        pct("cancelled_orders", "view_rows").alias("cancel_rate_pct"))


def customer_order_summary(t: ShopTables) -> DataFrame:
    """Per customer seen in orders: order counts by status, first and last
    order, and the cash net revenue of completed orders (0 when none)."""
    rollup = order_cash_rollup(t)
    completed = F.col("status") == COMPLETED
    net = F.col("paid_total") - F.col("refund_total")
    return (rollup.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(completed).alias("completed_orders"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.when(completed, net).otherwise(F.lit(Decimal("0.00")))).alias("net_revenue"))
        .select("customer_id", "orders", "completed_orders", "cancelled_orders",
                "first_order_date", "last_order_date",
                F.col("net_revenue").cast("decimal(38,2)").alias("net_revenue")))


def revenue_reconciliation_monthly(t: ShopTables) -> DataFrame:
    """Per month of completed orders: line revenue against cash net revenue,
    with shipping, refunds and unpaid orders in between."""
    rollup = order_cash_rollup(t).filter(F.col("status") == COMPLETED)
    lines = distinct_by_key(t.order_items, "order_item_id", cluster_by="order_id")
    line_net = (F.col("quantity") * F.col("unit_price")
                - F.coalesce(F.col("discount_amount"), zero_money()))
    per_order_lines = lines.groupBy("order_id").agg(F.sum(line_net).alias("line_revenue"))
    joined = rollup.join(per_order_lines, "order_id", "left")
    return (joined.withColumn("month", month_start("order_date"))
            .groupBy("month").agg(
                F.sum(F.coalesce("line_revenue", F.lit(Decimal("0.00")))).alias("line_revenue"),
                F.sum("shipping_fee").alias("shipping"),
                F.sum("paid_total").alias("paid"),
                F.sum("refund_total").alias("refunds"),
                F.count_if(F.col("good_payments") == 0).alias("unpaid_orders"))
            .select("month",
                    F.col("line_revenue").cast("decimal(38,2)").alias("line_revenue"),
                    F.col("shipping").cast("decimal(38,2)").alias("shipping"),
                    F.col("paid").cast("decimal(38,2)").alias("paid"),
                    F.col("refunds").cast("decimal(38,2)").alias("refunds"),
                    (F.col("paid") - F.col("refunds")).cast("decimal(38,2)").alias("cash_net"),
                    F.col("unpaid_orders").cast("bigint").alias("unpaid_orders")))


def payment_method_mix(t: ShopTables) -> DataFrame:
    """Per UTC month of ``paid_at`` and payment method as stored: distinct
    payments, good payments and their value, the method's share of the
    month's good value, and its failure rate.

    The share divides by a per-month total taken over the aggregated rows
    (a handful of methods per month), not over the payments themselves.
    """
    pays = t.payments_once().withColumn("month", month_start("paid_at"))
    good = F.col("status").isin(*GOOD_PAYMENT_STATUSES)
    agg = pays.groupBy("month", "method").agg(
        F.count("*").alias("payments"),
        F.count_if(good).alias("good_payments"),
        F.sum(F.when(good, F.col("paid_amount")).otherwise(zero_money())).alias("good_paid"),
        F.count_if(F.col("status") == "failed").alias("failed"))
    month_total = F.sum("good_paid").over(Window.partitionBy("month"))
    return agg.select(
        "month", "method",
        F.col("payments").cast("bigint").alias("payments"),
        F.col("good_payments").cast("bigint").alias("good_payments"),
        F.col("good_paid").cast("decimal(38,2)").alias("good_paid"),
        pct(F.col("good_paid"), month_total, num_scale=2, den_scale=2).alias("paid_share_pct"),
        pct("failed", "payments").alias("failure_rate_pct"))
