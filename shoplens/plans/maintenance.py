"""Table maintenance: defaults, id assignment, cascading deletes, upserts,
quarantine and the customer master's current and historical views."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import month_start
from shoplens.operators.customers import current_customers, customer_history
from shoplens.operators.quality import classify_lines
from shoplens.operators.ranking import OrderSpec, add_global_ranks
from shoplens.operators.revenue import monthly_kpis_from_rollup, order_cash_rollup
from shoplens.schema import CANCELLED, SCHEMAS, TABLE_ORDER
from shoplens.sources.store import publish_snapshot, read_current_shop, work_folder
from shoplens.streaming.common import latest_version, write_version
from shoplens.sources.tables import ShopTables, read_shop

DEFAULT_NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def column_defaults(now: dt.datetime) -> dict[str, dict[str, Column]]:
    """The schema's column defaults: creation times are ``now``, amounts 0,
    products active, payments captured and returns requested."""
    ts = F.lit(now).cast("timestamp")
    zero = F.lit(Decimal("0.00")).cast("decimal(14,2)")
    return {
        "customers": {"created_at": ts, "updated_at": ts},
        "categories": {"created_at": ts},
        "products": {"is_active": F.lit(True), "created_at": ts, "updated_at": ts},
        "shop_orders": {"shipping_fee": zero, "items_subtotal": zero, "discount_total": zero,
                        "order_total": zero, "created_at": ts, "updated_at": ts},
        "order_items": {"discount_amount": zero, "created_at": ts},
        "payments": {"status": F.lit("captured"), "created_at": ts},
        "order_returns": {"status": F.lit("requested"), "refund_amount": zero, "created_at": ts},
        "return_items": {"refund_amount": zero},
    }


def apply_defaults(df: DataFrame, table: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Fill the columns ``df`` omits with their defaults; a column present
    with a null keeps the null.  Returns the table's declared columns."""
    defaults = column_defaults(now)[table]
    missing = [f for f in SCHEMAS[table] if f.name not in df.columns]
    absent_required = [f.name for f in missing if f.name not in defaults]
    if absent_required:
        raise ValueError(f"{table}: no default for omitted columns {absent_required}")
    filled = df.withColumns({f.name: defaults[f.name].cast(f.dataType) for f in missing})
    return filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def key_high_water(t: ShopTables) -> DataFrame:
    """Per table, its largest first-column id (null when empty): new rows
    continue after it."""
    from shoplens.schema import PRIMARY_KEYS

    return reduce(DataFrame.unionByName, [
        df.agg(F.max(PRIMARY_KEYS[name]).cast("bigint").alias("max_id"))
        .select(F.lit(name).alias("table_name"), "max_id")
        for name, df in t.as_dict().items()])


def assign_ids(new_rows: DataFrame, existing: DataFrame, key: str, order: OrderSpec,
               **rank_options) -> DataFrame:
    """Number ``new_rows`` from one past the largest ``key`` of ``existing``
    (0 when empty), in ``order`` (which must be total over the new rows)."""
    high_water = existing.agg(F.max(key)).first()[0] or 0
    ranked, _ = add_global_ranks(new_rows, {"__new_id": order}, **rank_options)
    return ranked.withColumn(key, (F.col("__new_id") + F.lit(int(high_water))).cast("bigint")) \
        .drop("__new_id")


PAYMENT_ID_ORDER: OrderSpec = [("paid_at", True), ("order_id", True), ("created_at", True),
                               ("paid_amount", True), ("method", True), ("status", True),
                               ("provider_txn_id", True)]


def append_with_new_ids(spark: SparkSession, stored_path: str, batch: DataFrame) -> DataFrame:
    """Append a batch of payments (without ids) to the stored payments table,
    numbering it after the largest stored id.  Existing files are never
    rewritten.  Returns the appended rows."""
    existing = spark.read.schema(SCHEMAS["payments"]).parquet(stored_path)
    numbered = assign_ids(batch.distinct(), existing, "payment_id", PAYMENT_ID_ORDER)
    out = numbered.select(*SCHEMAS["payments"].fieldNames())
    staged_ids = out.select("payment_id")
    out.write.mode("append").parquet(stored_path)
    appended = spark.read.schema(SCHEMAS["payments"]).parquet(stored_path)
    return appended.join(staged_ids, "payment_id", "left_semi")


def default_orders_to_delete(t: ShopTables, before: dt.datetime = dt.datetime(
        2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Cancelled orders placed before ``before``."""
    return (t.shop_orders.filter((F.col("status") == CANCELLED)
                                 & (F.col("order_date") < F.lit(before).cast("timestamp")))
            .select("order_id").distinct())


def delete_orders(t: ShopTables, order_ids: DataFrame) -> ShopTables:
    """The tables without the given orders and everything hanging off them:
    their lines, payments and returns, and returned lines whose return or
    order line went."""
    gone = order_ids.select("order_id").distinct()
    orders = t.shop_orders.join(gone, "order_id", "left_anti")
    lines = t.order_items.join(gone, "order_id", "left_anti")
    payments = t.payments.join(gone, "order_id", "left_anti")
    returns = t.order_returns.join(gone, "order_id", "left_anti")
    removed_returns = t.order_returns.join(gone, "order_id", "left_semi").select("return_id")
    removed_lines = t.order_items.join(gone, "order_id", "left_semi").select("order_item_id")
    return_items = (t.return_items.join(removed_returns, "return_id", "left_anti")
                    .join(removed_lines, "order_item_id", "left_anti"))
    return t.with_tables(shop_orders=orders, order_items=lines, payments=payments,
                         order_returns=returns, return_items=return_items)


def delete_orders_cascade(spark: SparkSession, source: str, target: str,
                          order_ids: DataFrame | None = None) -> DataFrame:
    """Write the dataset under ``source`` minus the chosen orders (default:
    cancelled before July 2024) as a new snapshot under ``target``, and
    report rows before and after per table."""
    t = read_shop(spark, source)
    ids = order_ids if order_ids is not None else default_orders_to_delete(t)
    publish_snapshot(spark, target, delete_orders(t, ids).as_dict())
    after = read_current_shop(spark, target)
    parts = []
    for name in TABLE_ORDER:
        before_n = t.as_dict()[name].agg(F.count("*").alias("rows_before"))
        after_n = after.as_dict()[name].agg(F.count("*").alias("rows_after"))
        parts.append(before_n.unionByName(after_n, allowMissingColumns=True)
                     .agg(F.max("rows_before").cast("bigint").alias("rows_before"),
                          F.max("rows_after").cast("bigint").alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    return reduce(DataFrame.unionByName, parts)


def delete_orders_cascade_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete the default orders from the dataset under ``root`` into a fresh snapshot."""
    return delete_orders_cascade(spark, root, work_folder(spark, "delete"))


def upsert_monthly_kpis(stored: DataFrame, t: ShopTables, batch_orders: DataFrame) -> DataFrame:
    """Merge new orders into a stored monthly KPI table.

    ``t`` holds the tables with the batch already included.  Only the months
    the batch touches are recomputed (from those months' orders with all
    their payments and returns); other stored months pass through unchanged
    and new months are inserted.  Replaying a batch gives the same table.
    """
    touched = (batch_orders.select(month_start("order_date").alias("month")).distinct())
    in_touched = (t.shop_orders.withColumn("month", month_start("order_date"))
                  .join(F.broadcast(touched), "month", "left_semi").drop("month"))
    ids = in_touched.select("order_id")
    part = t.with_tables(shop_orders=in_touched, payments=t.payments.join(ids, "order_id", "left_semi"),
                         order_returns=t.order_returns.join(ids, "order_id", "left_semi"))
    fresh = monthly_kpis_from_rollup(order_cash_rollup(part))
    kept = stored.join(F.broadcast(touched), "month", "left_anti")
    return kept.unionByName(fresh)


def write_kpi_table(df: DataFrame, path: str) -> None:
    """Write a monthly KPI table as a new folder (never over an existing one)."""
    df.write.mode("errorifexists").parquet(path)


def quarantine_invalid_rows(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split distinct order lines into a clean table and a quarantine table
    (tagged with the first rule each breaks) and return both, read back."""
    t = read_shop(spark, source)
    classified = classify_lines(t)
    clean_path, bad_path = os.path.join(target, "order_items"), os.path.join(target, "quarantine")
    classified.filter(F.col("rule").isNull()).drop("rule").write.mode("errorifexists").parquet(clean_path)
    classified.filter(F.col("rule").isNotNull()).write.mode("errorifexists").parquet(bad_path)
    clean = spark.read.parquet(clean_path).withColumn("rule", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(bad_path))


def quarantine_invalid_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the lines under ``root`` into clean and quarantined tables in a fresh work folder."""
    return quarantine_invalid_rows(spark, root, work_folder(spark, "quarantine"))


def publish_current_customers(spark: SparkSession, customers: DataFrame, target: str) -> DataFrame:
    """Write the current customer table as a new snapshot under ``target``
    and return it read back.  Rerunning on the same input publishes the same
    rows, and rerunning on the output (versions dropped) changes nothing."""
    folder = publish_snapshot(spark, target, {"customers": current_customers(customers)},
                              order=("customers",))
    return spark.read.parquet(os.path.join(folder, "customers.parquet"))


def current_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current customers of the dataset under ``root`` and return them."""
    t = read_shop(spark, root)
    return publish_current_customers(spark, t.customers, work_folder(spark, "customers"))


def merge_customer_history(history: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Merge new customer versions into a stored history.

    Customers the batch does not touch keep their rows as stored; for the
    others the stored versions and the new ones are re-sequenced, which
    closes the previous current row at the new version's ``updated_at``.
    """
    touched = new_versions.select("customer_id").distinct()
    untouched = history.join(touched, "customer_id", "left_anti")
    old_versions = history.join(touched, "customer_id", "left_semi").select(
        "customer_id", "full_name", "email", "city", "created_at",
        F.col("valid_from").alias("updated_at"))
    cols = ["customer_id", "full_name", "email", "city", "created_at", "updated_at"]
    redone = customer_history(old_versions.unionByName(new_versions.select(*cols)).distinct())
    return untouched.unionByName(redone)


def update_customer_history(spark: SparkSession, target: str, new_versions: DataFrame) -> DataFrame:
    """Merge new customer versions into the history stored under ``target``
    (none yet: start one) and return the stored table.  A replay of the same
    versions changes nothing."""
    stored = latest_version(spark, target)
    write_version(customer_history(new_versions) if stored is None
                  else merge_customer_history(stored, new_versions), target)
    return latest_version(spark, target)
