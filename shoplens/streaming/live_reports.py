"""Reports kept current while orders, lines, payments and returns stream in.

Each source lands in a stored log that holds every row once, however late it
comes, and each micro-batch notes the days or orders it touches.  Once all
that has landed is stored, the noted days, months or orders are computed anew
from the logs by the batch reports' own functions, so sources may arrive in any
order and a repeated batch changes nothing.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import month_start
from shoplens.operators.quality import OVERPAY_TOLERANCE, overpaid_pairs
from shoplens.operators.sales import category_margins, price_sales, product_sales
from shoplens.plans.maintenance import upsert_monthly_kpis
from shoplens.schema import GOOD_PAYMENT_STATUSES, SCHEMAS, TABLE_ORDER
from shoplens.session import stage
from shoplens.sources.tables import ShopTables, shop_from_frames
from shoplens.streaming.common import latest_version, newest_rows, read_log, try_read, update_rows, write_version
from shoplens.streaming.ingest import ingest_stream

KPI_SCHEMA = ("month date, completed_orders bigint, cancelled_orders bigint, cancel_rate_pct decimal(38,2), "
              "net_revenue decimal(38,2), aov_net decimal(38,2)")


def _log(target: str, table: str) -> str:
    return os.path.join(target, "logs", table)


def _logged_shop(spark: SparkSession, target: str, **tables: DataFrame) -> ShopTables:
    """The rows stored so far as shop tables; tables without a log are empty."""
    return shop_from_frames({name: tables.get(name) or read_log(spark, _log(target, name), name)
                             for name in TABLE_ORDER})


def _follow(spark: SparkSession, sources: dict[str, str], target: str, checkpoint: str, touches: Column,
            refresh: Callable[[DataFrame], None], max_files_per_trigger: int | None) -> None:
    """Land every source in its log, then refresh the report once for the
    distinct ``touches`` of all rows that came.

    Micro-batches store what they touch, and a finished refresh stores how far
    it got: what a crash leaves unrefreshed is refreshed by the next run."""
    notes, progress = os.path.join(target, "touched"), os.path.join(target, "refreshed")

    def note(batch: DataFrame) -> None:
        (batch.select(touches).distinct().withColumn("noted_at", F.lit(time.time_ns()))
         .write.mode("append").parquet(notes))

    for table, source in sources.items():
        ingest_stream(spark, source, table, SCHEMAS[table].fieldNames()[0], _log(target, table),
                      os.path.join(checkpoint, table), max_files_per_trigger, after_batch=note)
    noted, done = try_read(spark, notes), try_read(spark, progress)
    if noted is None:
        return
    if done is not None:
        noted = noted.filter(F.col("noted_at") > (done.agg(F.max("noted_at")).first()[0] or 0))
    newest = noted.agg(F.max("noted_at")).first()[0]
    if newest is not None:
        refresh(noted.drop("noted_at").distinct())
        spark.createDataFrame([(newest,)], "noted_at long").coalesce(1).write.mode("append").parquet(progress)


def daily_payments(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Totals of good payments per UTC day of ``paid_at``, late payments
    included, with the number of failed ones.  Only the days that new payments
    touch are written.  Returns the stored table."""
    good = F.col("status").isin(*GOOD_PAYMENT_STATUSES)
    table = os.path.join(target, "days")

    def refresh(days: DataFrame) -> None:
        fresh = (_logged_shop(spark, target).payments.withColumn("paid_day", F.to_date("paid_at"))
                 .join(days, "paid_day", "left_semi").groupBy("paid_day")
                 .agg(F.count_if(good).alias("good_payments"),
                      F.coalesce(F.sum(F.when(good, F.col("paid_amount"))), F.lit(Decimal("0.00")))
                      .cast("decimal(38,2)").alias("paid_total"),
                      F.count_if(F.col("status") == "failed").alias("failed_payments")))
        update_rows(fresh, table)

    _follow(spark, {"payments": source_dir}, target, checkpoint, F.to_date("paid_at").alias("paid_day"), refresh,
            max_files_per_trigger)
    stored = newest_rows(spark, table, "paid_day")
    if stored is None:
        return spark.createDataFrame([], "paid_day date, good_payments bigint, "
                                         "paid_total decimal(38,2), failed_payments bigint")
    return stored.filter(F.col("good_payments") > 0)


def monthly_kpis_stream(spark: SparkSession, sources: dict[str, str], target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly KPI table over the orders, payments and returns landed so
    far, in whatever order they came.  Only touched months are recomputed."""
    def stored() -> DataFrame:
        found = latest_version(spark, target)
        return spark.createDataFrame([], KPI_SCHEMA) if found is None else found

    def refresh(order_ids: DataFrame) -> None:
        shop = _logged_shop(spark, target)
        touched = shop.shop_orders.join(order_ids, "order_id", "left_semi")
        write_version(upsert_monthly_kpis(stored(), shop, touched), target)

    _follow(spark, sources, target, checkpoint, F.col("order_id"), refresh, max_files_per_trigger)
    return stored()


def refund_overpaid_alerts(spark: SparkSession, sources: dict[str, str], target: str,
                           checkpoint: str, tolerance: Decimal = OVERPAY_TOLERANCE,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """One stored alert per (return, payment) of one order whose refund
    exceeds the payment by more than ``tolerance``, raised once both have
    arrived.  Returns the stored alerts."""
    alerts = os.path.join(target, "alerts")

    def refresh(orders: DataFrame) -> None:
        shop = _logged_shop(spark, target)
        pairs = overpaid_pairs(shop.with_tables(
            payments=shop.payments.join(orders, "order_id", "left_semi").select(shop.payments.columns),
            order_returns=shop.order_returns.join(orders, "order_id", "left_semi")
            .select(shop.order_returns.columns)), tolerance)
        raised = try_read(spark, alerts)
        if raised is not None:
            pairs = pairs.join(raised.select("return_id", "payment_id"), ["return_id", "payment_id"], "left_anti")
        pairs.write.mode("append").parquet(alerts)

    _follow(spark, sources, target, checkpoint, F.col("order_id"), refresh, max_files_per_trigger)
    stored = try_read(spark, alerts)
    return overpaid_pairs(_logged_shop(spark, target)) if stored is None else stored


def category_margin_alerts(spark: SparkSession, sources: dict[str, str], products: DataFrame,
                           categories: DataFrame, target: str, checkpoint: str,
                           target_pct: int = 20, max_files_per_trigger: int | None = None) -> DataFrame:
    """Category-months whose margin is below ``target_pct`` percent.

    Units and revenue are stored per month and product, and priced with the
    given catalogue on reading: a changed cost counts for past sales, as in
    the batch report, and sales of a product count once it is listed."""
    def refresh(order_ids: DataFrame) -> None:
        shop = _logged_shop(spark, target)
        months = stage(shop.shop_orders.join(order_ids, "order_id", "left_semi")
                       .select(month_start("order_date").alias("month")).distinct())
        orders = (shop.shop_orders.withColumn("month", month_start("order_date"))
                  .join(F.broadcast(months), "month", "left_semi").drop("month"))
        fresh = product_sales(shop.with_tables(shop_orders=orders), by_month=True)
        stored = latest_version(spark, target)
        write_version(fresh if stored is None else
                      stored.join(months, "month", "left_anti").unionByName(fresh), target)

    _follow(spark, sources, target, checkpoint, F.col("order_id"), refresh, max_files_per_trigger)
    shop = _logged_shop(spark, target, products=products, categories=categories)
    stored = latest_version(spark, target)
    sales = product_sales(shop, by_month=True) if stored is None else stored
    return (category_margins(price_sales(sales, shop, ["month"]), target_pct)
            .filter("below_target").drop("below_target"))
