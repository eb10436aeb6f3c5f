"""Sketch-based figures stay inside their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions import month_start
from shoplens.operators.approximate import approx_monthly_active_customers, approx_order_value_quantiles
from shoplens.sources.tables import read_shop


def test_distinct_customers_within_five_percent(spark, data_dir):
    t = read_shop(spark, f"{data_dir}/sf0.01")
    exact = {r["month"]: r["n"] for r in t.shop_orders.filter(F.col("status") == "completed")
             .groupBy(month_start("order_date").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = approx_monthly_active_customers(t).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        assert abs(r["approx_customers"] - exact[r["month"]]) <= 0.05 * exact[r["month"]]
    # repeated rows do not move the estimate
    doubled = t.with_tables(shop_orders=t.shop_orders.unionByName(t.shop_orders))
    again = {r["month"]: r["approx_customers"] for r in approx_monthly_active_customers(doubled).collect()}
    assert all(again[r["month"]] == r["approx_customers"] for r in got)


def test_quantiles_are_values_of_the_right_rank(spark, data_dir):
    t = read_shop(spark, f"{data_dir}/sf0.01")
    orders = (t.orders_once().filter(F.col("status") == "completed")
              .select(month_start("order_date").alias("month"), "order_total").collect())
    by_month: dict = {}
    for r in orders:
        by_month.setdefault(r["month"], []).append(r["order_total"])
    for r in approx_order_value_quantiles(t).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
