"""Physical plans: no Python in the hot path, no window that funnels a fact
table into one task, and filters and projections reach the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, ranking, sales
from shoplens.plans import jobs
from shoplens.sources.tables import read_shop


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _funnels_rows(plan: str) -> bool:
    """True when rows (not one partial aggregate per task, or the count of
    one range of ranked rows) move into a single partition."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            range_count = "HashAggregate(keys=[__range#" in below and "functions=[count(1)]" in below
            if not range_count and ("HashAggregate(keys=[]" not in below or "partial_" not in below):
                return True
    return False


@pytest.mark.parametrize("name", ["monthly_kpis", "category_profit", "cohort_retention",
                                  "validate_constraints", "top_products",
                                  "category_return_rate", "headline_kpis"])
def test_no_python_and_no_single_partition_over_facts(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert not _funnels_rows(plan)


def test_status_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.category_profit(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,status:string>" in plan


def test_top_products_is_a_top_k(spark, data_dir):
    plan = _plan(jobs.top_products(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_global_ranks_spread_over_ranges(spark, data_dir):
    # above rows_per_range the ranking runs one window partition per key range
    t = read_shop(spark, f"{data_dir}/sf0.01")
    for df in (customers.rfm_scores(t, rows_per_range=100),
               ranking.order_value_quintiles(t, rows_per_range=1000)):
        plan = _plan(df)
        assert not _funnels_rows(plan) and "PythonUDF" not in plan


def test_top_k_per_category_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_products_per_category(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedupe_merges_copies_before_the_shuffle(spark, data_dir):
    # copies of a line merge in a partial aggregate ahead of the first exchange
    plan = _plan(jobs.category_profit(spark, f"{data_dir}/sf0.01"))
    assert "REPARTITION_BY_COL" not in plan


def test_a_hot_product_is_split_in_the_category_join(spark, data_dir):
    # a third of the lines carry one product; sizes are set so low that its partition counts as skewed
    t = read_shop(spark, f"{data_dir}/sf0.01")
    hot = t.products.join(t.categories, "category_id", "left_semi").agg(F.min("product_id")).first()[0]
    lines = t.order_items.select("order_item_id", F.when(F.col("order_item_id") % 3 == 0, F.lit(hot))
                                 .otherwise(F.col("product_id")).alias("product_id"))
    names = {r["product_id"]: r["category_name"] for r in sales.category_lookup(t).collect()}
    expected = sorted((r["order_item_id"], r["product_id"], names[r["product_id"]])
                      for r in lines.collect() if r["product_id"] in names)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = sales.with_category(t, lines.repartition(8))
        got = sorted((r["order_item_id"], r["product_id"], r["category_name"]) for r in joined.collect())
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == expected


def test_repeat_purchases_keep_two_orders_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.repeat_purchase_interval(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan and "SortMergeJoin" not in plan
