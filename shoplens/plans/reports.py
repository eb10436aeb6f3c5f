"""Batch entry points: every report in one run, and SQL access for analysts."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import customers, quality, revenue, sales, summary
from shoplens.schema import TABLE_ORDER
from shoplens.session import build_session, use_shop_calendar
from shoplens.sources.store import work_folder
from shoplens.sources.tables import ShopTables, read_shop

# The shop's standing reports, with their default parameters.
REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "order_net_revenue": revenue.order_net_revenue,
    "monthly_kpis": revenue.monthly_kpis,
    "channel_performance": revenue.channel_performance,
    "category_profit": sales.category_profit,
    "top_products": sales.top_products,
    "category_return_rate": sales.category_return_rate,
    "rfm_scores": customers.rfm_scores,
    "rfm_segment_summary": lambda t: customers.rfm_segment_summary(customers.rfm_scores(t)),
    "cohort_retention": customers.cohort_retention,
    "headline_kpis": summary.headline_kpis,
    "category_revenue_share": sales.category_revenue_share,
    "data_quality_report": quality.data_quality_report,
}


def run_all_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write every report of the dataset under ``source`` to its own folder
    under ``target`` (Parquet) and return the row count of each, counted from
    what was written."""
    use_shop_calendar(spark)
    t = read_shop(spark, source)
    parts = []
    for name, report in REPORTS.items():
        path = os.path.join(target, name)
        report(t).write.mode("errorifexists").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count("*").cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("report"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def run_all_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every standing report of ``root`` into a fresh work folder and count rows."""
    return run_all_reports(spark, root, work_folder(spark, "reports"))


def register_views(spark: SparkSession, t: ShopTables) -> list[str]:
    """Register the eight tables and ``v_order_net_revenue`` as temporary
    views of this session, so SQL can query them by name."""
    for name, df in t.as_dict().items():
        df.createOrReplaceTempView(name)
    revenue.order_net_revenue(t).createOrReplaceTempView("v_order_net_revenue")
    return [*TABLE_ORDER, "v_order_net_revenue"]


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the views and report the rows a SQL count over each returns."""
    names = register_views(spark, read_shop(spark, root))
    return reduce(DataFrame.unionByName, [
        spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names])


def main(argv: list[str] | None = None) -> int:
    """``python -m shoplens.plans.reports SOURCE TARGET``: write every report."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m shoplens.plans.reports SOURCE_FOLDER TARGET_FOLDER", file=sys.stderr)
        return 2
    spark = build_session("shoplens-reports")
    for row in run_all_reports(spark, args[0], args[1]).collect():
        print(f"{row['report']}\t{row['row_count']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
