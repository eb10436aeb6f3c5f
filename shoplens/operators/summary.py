"""One-row headline figures and per-table row counts."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import exact_quotient, pct
from shoplens.operators.customers import cohort_retention
from shoplens.operators.quality import one_row
from shoplens.operators.revenue import order_cash_rollup
from shoplens.operators.sales import category_profit
from shoplens.schema import CANCELLED, COMPLETED, TABLE_ORDER
from shoplens.sources.tables import ShopTables


def headline_kpis(t: ShopTables, collapse_payments: bool = False) -> DataFrame:
    """Total cash net revenue of completed orders, total gross profit and
    margin over sales lines, the share of completed orders with a return,
    and the unweighted mean month-1 retention over cohorts."""
    completed = F.col("status") == COMPLETED
    cash = order_cash_rollup(t, collapse_payments).filter(completed).agg(
        F.sum("view_net").alias("net"), F.count_if(F.col("returns") > 0).alias("returned"),
        F.count("*").alias("completed"))
    profit = category_profit(t).agg(F.sum("gross_profit").alias("profit"),
                                    F.sum("revenue").alias("revenue"))
    retention = (cohort_retention(t).filter(F.col("month_index") == 1)
                 .agg(F.sum("retention_pct").alias("ret_sum"), F.count("*").alias("ret_n")))
    row = one_row([cash, profit, retention])
    return row.select(
        F.coalesce(F.col("net"), F.lit(Decimal("0.00"))).cast("decimal(38,2)")
        .alias("total_net_revenue"),
        F.coalesce(F.col("profit"), F.lit(Decimal("0.00"))).cast("decimal(38,2)")
        .alias("total_gross_profit"),
        pct("profit", "revenue", num_scale=2, den_scale=2).alias("gross_margin_pct"),
        pct("returned", "completed").alias("return_rate_pct"),
        exact_quotient("ret_sum", "ret_n", 2, num_scale=2).alias("month1_retention_pct"))


def dataset_summary(t: ShopTables) -> DataFrame:
    """Rows of each table as stored, plus distinct completed and cancelled orders."""
    tables = t.as_dict()
    parts = [tables[name].agg(F.count("*").alias("row_count"))
             .select(F.lit(name).alias("item"), "row_count") for name in TABLE_ORDER]
    statuses = (t.shop_orders.filter(F.col("status").isin(COMPLETED, CANCELLED))
                .select("order_id", "status").distinct()
                .agg(F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
                     F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders")))
    parts.append(statuses.selectExpr(
        "stack(2, 'completed_orders', completed_orders, 'cancelled_orders', cancelled_orders)"
        " AS (item, row_count)"))
    return reduce(DataFrame.unionByName, parts).select(
        "item", F.col("row_count").cast("bigint").alias("row_count"))
