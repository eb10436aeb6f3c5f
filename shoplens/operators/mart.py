"""One table of sales lines in which an order's cash is shared out to its lines.

Payments and refunds belong to orders, products and categories to lines.
Sharing both to the cent lets reports cut cash by category, channel or city
and still reach the totals of the orders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import month_start
from shoplens.operators.customers import customer_history
from shoplens.operators.ledger import allocate_pro_rata
from shoplens.operators.revenue import good_payments, returns_by_order
from shoplens.operators.sales import distinct_lines, line_revenue
from shoplens.session import stage
from shoplens.sources.tables import ShopTables

MART_COLUMNS = ["order_id", "order_item_id", "order_date", "status", "channel", "customer_id", "customer_city",
                "product_id", "category_name", "line_revenue", "line_cost", "paid", "refunded"]


def _money(column: Column) -> Column:
    return F.coalesce(column, F.lit(Decimal("0.00"))).cast("decimal(38,2)")


def orders_with_city(t: ShopTables) -> DataFrame:
    """Distinct orders with the customer's city when the order was placed.

    Orders older than a customer's first version take that version's city."""
    orders = t.shop_orders.select("order_id", "order_date", "status", "channel", "customer_id").distinct()
    earlier = F.lag("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    cities = customer_history(t.customers).select(
        F.col("customer_id").alias("known_customer"), F.col("city").alias("customer_city"),
        F.when(earlier.isNotNull(), F.col("valid_from")).alias("since"), F.col("valid_to").alias("until"))
    placed_in = (F.col("since").isNull() | (F.col("order_date") >= F.col("since"))) \
        & (F.col("until").isNull() | (F.col("order_date") < F.col("until")))
    return (orders.join(cities, (F.col("customer_id") == F.col("known_customer")) & placed_in, "left")
            .drop("known_customer", "since", "until"))


def _refunds_by_line(t: ShopTables, slots: DataFrame) -> DataFrame:
    """Refunds per order line: each return is shared by the lines of its order
    that it names, or by all of them if it names none."""
    named = t.return_items.select("return_id", F.col("order_item_id").alias("slot")).distinct()
    returns = returns_by_order(t).select("return_id", "order_id", "refund_amount")
    shares = stage(returns.join(slots, "order_id")
                   .join(named.withColumn("named", F.lit(True)), ["return_id", "slot"], "left"))
    naming = shares.filter("named").select("return_id").distinct().withColumn("names_lines", F.lit(True))
    chosen = (shares.join(naming, "return_id", "left")
              .filter(F.col("named") | F.col("names_lines").isNull()))
    return (allocate_pro_rata(chosen, "return_id", "refund_amount", "weight", "slot")
            .groupBy("order_id", "slot").agg(F.sum("allocated").alias("refunded")))


def sales_mart(t: ShopTables) -> DataFrame:
    """One row per line of an existing order, and one for an order without
    lines, with its revenue and cost and its share of the cash.

    Shares follow the lines' net value; the last line takes the remainder, so
    an order's shares add up to what it was paid and refunded."""
    lines = distinct_lines(t).select(
        "order_id", "order_item_id", "product_id", "quantity", line_revenue().alias("line_revenue"))
    # An order without lines keeps its cash in one slot of its own.
    orders = t.shop_orders.select("order_id").distinct()
    sold = stage(orders.join(lines, "order_id", "left").withColumns({
        "slot": F.coalesce("order_item_id", F.lit(0).cast("bigint")),
        "weight": F.greatest(_money(F.col("line_revenue")), _money(F.lit(None)))}))
    slots = sold.select("order_id", "slot", "weight")
    paid = good_payments(t).groupBy("order_id").agg(F.sum("paid_amount").alias("order_paid"))
    paid_by_line = (allocate_pro_rata(slots.join(paid, "order_id"), "order_id", "order_paid", "weight", "slot")
                    .select("order_id", "slot", F.col("allocated").alias("paid")))
    catalogue = (t.products.select("product_id", "category_id", "unit_cost")
                 .join(t.categories.select("category_id", "category_name"), "category_id", "left"))
    return (sold.join(paid_by_line, ["order_id", "slot"], "left")
            .join(_refunds_by_line(t, slots), ["order_id", "slot"], "left")
            .join(orders_with_city(t), "order_id")
            .join(catalogue, "product_id", "left")
            .withColumns({
                "line_revenue": _money(F.col("line_revenue")),
                "line_cost": _money(F.col("quantity") * F.col("unit_cost")),
                "paid": _money(F.col("paid")), "refunded": _money(F.col("refunded"))})
            .select(*MART_COLUMNS))


def store_mart(mart: DataFrame, path: str) -> None:
    """Store the sales table in one folder per order month, sorted by order."""
    (mart.withColumn("order_month", month_start("order_date"))
     .repartitionByRange("order_month", "order_id").sortWithinPartitions("order_month", "order_id", "order_item_id")
     .write.mode("errorifexists").partitionBy("order_month").parquet(path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored sales table; filters on ``order_month`` skip whole folders."""
    return spark.read.parquet(path)
