"""Line-based reports: category profit, top products, return rates, margins.

A sales line is an order line of a completed order whose product and the
product's category both exist.  Line revenue is quantity x unit price less
the discount (a null discount counts 0); line cost is quantity x the
product's current unit cost (a null cost adds nothing).

Lines are aggregated per product before they meet the catalogue.  The cost
of a product's lines is its unit cost times the units sold, so nothing is
lost, and a hot product (gift wrap sits on a tenth of all lines) collapses
into one partial row per task instead of skewing a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_quotient, month_start, pct
from shoplens.schema import COMPLETED, MONEY
from shoplens.session import stage
from shoplens.sources.tables import ShopTables, distinct_by_key


def zero_money() -> Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def line_revenue() -> Column:
    """Quantity x unit price less the discount, a null discount counting 0."""
    return F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount_amount"), zero_money())


def distinct_lines(t: ShopTables) -> DataFrame:
    """Distinct order lines (copies merged by line id)."""
    return distinct_by_key(t.order_items, "order_item_id", cluster_by="order_id")


def completed_order_ids(t: ShopTables) -> DataFrame:
    """Ids of orders whose status is exactly 'completed' (copies included)."""
    return t.shop_orders.filter(F.col("status") == COMPLETED).select("order_id")


def completed_lines(t: ShopTables, with_order_date: bool = False) -> DataFrame:
    """Distinct lines of completed orders (product not yet checked)."""
    lines = distinct_lines(t)
    if not with_order_date:
        return lines.join(completed_order_ids(t), "order_id", "left_semi")
    return lines.join(t.completed_orders("order_date"), "order_id", "inner")


def product_catalogue(t: ShopTables) -> DataFrame:
    """Products whose category exists, with the category name."""
    cats = t.categories.select("category_id", "category_name")
    return (t.products.select("product_id", "category_id", "product_name", "unit_cost")
            .join(cats, "category_id", "inner"))


def _product_sales(lines: DataFrame, extra_keys: list[str]) -> DataFrame:
    keys = ["product_id", *extra_keys]
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(line_revenue()).alias("revenue"))


def product_sales(t: ShopTables, by_month: bool = False) -> DataFrame:
    """Units sold and revenue per product of completed lines (and per order
    month with ``by_month``), whether or not the product is listed."""
    lines = completed_lines(t, with_order_date=by_month)
    if by_month:
        lines = lines.withColumn("month", month_start("order_date"))
    return _product_sales(lines, ["month"] if by_month else [])


def price_sales(sales: DataFrame, t: ShopTables, extra: list[str]) -> DataFrame:
    """``product_sales`` of listed products with names and the current cost."""
    joined = sales.join(product_catalogue(t), "product_id", "inner")
    cogs = F.coalesce(F.col("units_sold") * F.col("unit_cost"), F.lit(Decimal("0.00")))
    return joined.select(
        "product_id", *extra, "product_name", "category_name",
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        cogs.cast("decimal(38,2)").alias("cogs"))


def product_profit(t: ShopTables, by_month: bool = False) -> DataFrame:
    """Per product of a sales line (and per order month with ``by_month``):
    units sold, revenue, cost, gross profit, with product and category names."""
    return price_sales(product_sales(t, by_month), t, ["month"] if by_month else [])


def _margin(profit: str, revenue: str) -> Column:
    return pct(profit, revenue, num_scale=2, den_scale=2)


def category_profit(t: ShopTables) -> DataFrame:
    """Per category name as stored: revenue, cost, gross profit and margin %."""
    per_product = product_profit(t)
    return (per_product.groupBy("category_name")
            .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
            .select("category_name",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    F.col("cogs").cast("decimal(38,2)").alias("cogs"),
                    (F.col("revenue") - F.col("cogs")).cast("decimal(38,2)").alias("gross_profit"))
            .withColumn("gross_margin_pct", _margin("gross_profit", "revenue")))


def category_margin_monthly(t: ShopTables, target: int = 20) -> DataFrame:
    """Per (order month, category): revenue, cost, profit, margin and whether
    the margin is below ``target`` percent."""
    return category_margins(product_profit(t, by_month=True), target)


def category_margins(per_product: DataFrame, target: int) -> DataFrame:
    """The rows of ``category_margin_monthly`` from monthly sales per product."""
    out = (per_product.groupBy("month", "category_name")
           .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
           .select("month", "category_name",
                   F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                   F.col("cogs").cast("decimal(38,2)").alias("cogs"),
                   (F.col("revenue") - F.col("cogs")).cast("decimal(38,2)").alias("gross_profit"))
           .withColumn("gross_margin_pct", _margin("gross_profit", "revenue")))
    return out.withColumn("below_target",
                          F.col("gross_margin_pct") < F.lit(Decimal(target)).cast("decimal(38,2)"))


def category_revenue_share(t: ShopTables) -> DataFrame:
    """Each category's share of total sales-line revenue, beside its margin.

    The total is taken over the per-category result, one row per category
    of the fixed-size category table, so that window is small by construction.
    """
    per_cat = category_profit(t)
    total = F.sum("revenue").over(Window.partitionBy())
    return (per_cat.withColumn("total_revenue", total)
            .select("category_name", "revenue",
                    pct("revenue", "total_revenue", num_scale=2, den_scale=2)
                    .alias("revenue_share_pct"),
                    "gross_margin_pct"))


def _product_rows(per_product: DataFrame) -> DataFrame:
    return per_product.select(
        "product_id", "product_name", "category_name", "units_sold", "revenue",
        (F.col("revenue") - F.col("cogs")).cast("decimal(38,2)").alias("gross_profit"))


def top_products(t: ShopTables, n: int = 20) -> DataFrame:
    """The ``n`` products with the largest gross profit; ties by smaller id.

    Planned as a top-k (each task keeps its best ``n``), not a full sort.
    """
    rows = _product_rows(product_profit(t))
    return rows.orderBy(F.col("gross_profit").desc(), F.col("product_id").asc()).limit(n)


def top_products_per_category(t: ShopTables, k: int = 5) -> DataFrame:
    """Per category, its ``k`` products with the largest gross profit."""
    rows = _product_rows(product_profit(t))
    w = Window.partitionBy("category_name").orderBy(F.col("gross_profit").desc(),
                                                    F.col("product_id").asc())
    ranked = rows.withColumn("product_rank", F.row_number().over(w))
    return (ranked.filter(F.col("product_rank") <= k)
            .select("category_name", F.col("product_rank").cast("int").alias("product_rank"),
                    "product_id", "units_sold", "revenue", "gross_profit"))


def _returned_order_ids(t: ShopTables) -> DataFrame:
    return t.order_returns.select("order_id").distinct()


def category_return_rate(t: ShopTables) -> DataFrame:
    """Per category: completed orders holding it, how many of them have any
    return (any status), and the rate.  A return is charged to every
    category of its order."""
    returned = _returned_order_ids(t).withColumn("has_return", F.lit(True))
    return (order_categories(t).join(returned, "order_id", "left").groupBy("category_name")
            .agg(F.count_if(F.col("has_return").isNotNull()).alias("returned_orders"),
                 F.count("*").alias("completed_orders"))
            .select("category_name",
                    F.col("returned_orders").cast("bigint").alias("returned_orders"),
                    F.col("completed_orders").cast("bigint").alias("completed_orders"),
                    pct("returned_orders", "completed_orders").alias("return_rate_pct")))


def product_return_rate(t: ShopTables) -> DataFrame:
    """Per product sold on a completed order: orders holding it, how many of
    those returned a line of it, and the rate."""
    lines = completed_lines(t)
    sold = lines.select("order_id", "product_id").distinct()
    all_lines = distinct_lines(t).select("order_item_id", F.col("product_id").alias("line_product"))
    returned = (t.return_items.select("return_id", "order_item_id")
                .join(t.order_returns.select("return_id", "order_id"), "return_id", "inner")
                .join(all_lines, "order_item_id", "inner")
                .select("order_id", F.col("line_product").alias("product_id"))
                .distinct()
                .withColumn("was_returned", F.lit(True)))
    counts = (sold.join(returned, ["order_id", "product_id"], "left")
              .groupBy("product_id")
              .agg(F.count("*").alias("completed_orders"),
                   F.count_if(F.col("was_returned").isNotNull()).alias("returned_orders")))
    cats = t.categories.select("category_id", "category_name")
    named = t.products.select("product_id", "sku", "category_id").join(cats, "category_id", "left")
    return (counts.join(named, "product_id", "left")
            .select("product_id", "sku", "category_name",
                    F.col("completed_orders").cast("bigint").alias("completed_orders"),
                    F.col("returned_orders").cast("bigint").alias("returned_orders"),
                    pct("returned_orders", "completed_orders").alias("return_rate_pct")))


def category_lookup(t: ShopTables) -> DataFrame:
    """product_id -> category_name for products whose category exists."""
    return product_catalogue(t).select("product_id", "category_name")


def with_category(t: ShopTables, df: DataFrame) -> DataFrame:
    """Rows of ``df`` (with a ``product_id``) whose product and category
    exist, with the category name.

    The join is at line level: adaptive execution broadcasts the lookup when
    its real size allows, and otherwise splits the partition of a hot product.
    """
    return df.join(category_lookup(t), "product_id", "inner")


def order_categories(t: ShopTables) -> DataFrame:
    """Each completed order with each category it holds.

    Copies of a line name the same order and product, so they need no removal
    of their own, and all steps after the category share one shuffle by order."""
    return (with_category(t, t.order_items.select("order_id", "product_id"))
            .join(completed_order_ids(t), "order_id", "left_semi").select("order_id", "category_name").distinct())


def with_returned_lines(t: ShopTables, returned: DataFrame) -> ShopTables:
    """The tables with only those order lines that ``returned`` names by ``order_item_id``."""
    return t.with_tables(order_items=t.order_items.join(returned.select("order_item_id"), "order_item_id", "left_semi"))


def sales_line_categories(t: ShopTables) -> DataFrame:
    """order_item_id -> category_name for every sales line."""
    return with_category(t, completed_lines(t).select("order_item_id", "product_id")) \
        .select("order_item_id", "category_name")


def margin_after_refunds(t: ShopTables) -> DataFrame:
    """Per category: gross profit and margin before and after the refunds paid
    (return status 'refunded') on its returned sales lines."""
    base = category_profit(t)
    refunded = t.order_returns.filter(F.col("status") == "refunded").select("return_id")
    ret_lines = (t.return_items.dropDuplicates(["return_item_id"])
                 .join(refunded, "return_id", "left_semi")
                 .select("order_item_id", "refund_amount"))
    refunds = (ret_lines.join(sales_line_categories(with_returned_lines(t, ret_lines)), "order_item_id", "inner")
               .groupBy("category_name").agg(F.sum("refund_amount").alias("refunds")))
    joined = base.join(refunds, "category_name", "left").withColumn(
        "refunds", F.coalesce(F.col("refunds"), F.lit(Decimal("0.00"))).cast("decimal(38,2)"))
    return joined.select(
        "category_name", "revenue", "gross_profit", "refunds",
        (F.col("gross_profit") - F.col("refunds")).cast("decimal(38,2)").alias("net_profit"),
        "gross_margin_pct").withColumn(
        "net_margin_pct", _margin("net_profit", "revenue")).select(
        "category_name", "revenue", "gross_profit", "refunds", "net_profit",
        "gross_margin_pct", "net_margin_pct")


def reason_label(reason: Column) -> Column:
    """The short label of a free-text reason: text before the first ':',
    trimmed of white space and lower-cased."""
    head = F.substring_index(reason, ":", 1)
    return F.lower(F.regexp_replace(head, r"^\s+|\s+$", ""))


def return_reasons_by_category(t: ShopTables) -> DataFrame:
    """Per (category of a returned line, reason label): returns and their refunds."""
    lines = distinct_lines(t).select("order_item_id", "product_id")
    ret_cats = (t.return_items.select("return_id", "order_item_id")
                .join(lines, "order_item_id", "inner"))
    ret_cats = (with_category(t, ret_cats)
                .select("return_id", "category_name").distinct())
    headers = t.order_returns.dropDuplicates(["return_id"]).select(
        "return_id", reason_label(F.col("reason")).alias("reason_label"), "refund_amount")
    return (ret_cats.join(headers, "return_id", "inner")
            .groupBy("category_name", "reason_label")
            .agg(F.count("*").alias("return_count"), F.sum("refund_amount").alias("refund_total"))
            .select("category_name", "reason_label",
                    F.col("return_count").cast("bigint").alias("return_count"),
                    F.col("refund_total").cast("decimal(38,2)").alias("refund_total")))


def return_latency_by_reason(t: ShopTables) -> DataFrame:
    """Per normalized return reason: returns of known orders and the whole
    UTC days from order to return (exact mean to one place, minimum and
    maximum), to spot reasons that surface late."""
    orders = t.orders_once().select("order_id", "order_date")
    rets = t.returns_once().select("return_id", "order_id", "return_date",
                                   reason_label(F.col("reason")).alias("reason_label"))
    days = F.datediff(F.to_date("return_date"), F.to_date("order_date"))
    joined = rets.join(orders, "order_id", "inner").withColumn("days", days)
    return (joined.groupBy("reason_label")
            .agg(F.count("*").alias("returns"), F.sum("days").alias("total_days"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days"))
            .select("reason_label", F.col("returns").cast("bigint").alias("returns"),
                    exact_quotient("total_days", "returns", 1).alias("avg_days"),
                    F.col("min_days").cast("int").alias("min_days"),
                    F.col("max_days").cast("int").alias("max_days")))


def margin_after_refunds_monthly(t: ShopTables, target: int = 20) -> DataFrame:
    """Per (order month, category): gross profit and margin before and after
    the refunds paid on the month's returned sales lines, flagging months
    whose margin after refunds falls under ``target`` percent."""
    base = category_margin_monthly(t, target=target).drop("below_target")
    refunded = t.order_returns.filter(F.col("status") == "refunded").select("return_id")
    ret_lines = (t.return_items.dropDuplicates(["return_item_id"])
                 .join(refunded, "return_id", "left_semi")
                 .select("order_item_id", "refund_amount"))
    lines = (completed_lines(with_returned_lines(t, ret_lines), with_order_date=True)
             .select("order_item_id", "product_id", month_start("order_date").alias("month")))
    line_keys = with_category(t, lines).select("order_item_id", "month", "category_name")
    refunds = (ret_lines.join(line_keys, "order_item_id", "inner")
               .groupBy("month", "category_name").agg(F.sum("refund_amount").alias("refunds")))
    joined = base.join(refunds, ["month", "category_name"], "left").withColumn(
        "refunds", F.coalesce(F.col("refunds"), F.lit(Decimal("0.00"))).cast("decimal(38,2)"))
    out = joined.select(
        "month", "category_name", "revenue", "gross_profit", "refunds",
        (F.col("gross_profit") - F.col("refunds")).cast("decimal(38,2)").alias("net_profit"),
        "gross_margin_pct").withColumn("net_margin_pct", _margin("net_profit", "revenue"))
    return out.withColumn("below_target",
                          F.col("net_margin_pct") < F.lit(Decimal(target)).cast("decimal(38,2)"))


def category_cross_sell(t: ShopTables) -> DataFrame:
    """Per pair of categories bought together in a completed order: orders
    holding both, orders holding each, and the lift over chance.

    Orders are first counted by the set of categories they hold, and pairs
    are then formed once per set, so a busy pair costs no more than a rare one."""
    named = with_category(t, completed_lines(t).select("order_id", "product_id"))
    sets = stage(named.groupBy("order_id").agg(F.sort_array(F.collect_set("category_name")).alias("categories"))
                 .groupBy("categories").agg(F.count(F.lit(1)).alias("orders")))
    total = sets.agg(F.sum("orders")).first()[0] or 0
    alone = (sets.select(F.explode("categories").alias("category"), "orders")
             .groupBy("category").agg(F.sum("orders").alias("orders")))
    first = sets.select("categories", "orders", F.posexplode("categories").alias("place", "category_a"))
    pairs = (first.select("category_a", "orders", F.explode(F.expr("slice(categories, place + 2, size(categories))")).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("orders").alias("orders_both")))
    lift = (F.col("orders_both").cast("double") * F.lit(float(total))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return (pairs.join(alone.select(F.col("category").alias("category_a"), F.col("orders").alias("orders_a")), "category_a")
            .join(alone.select(F.col("category").alias("category_b"), F.col("orders").alias("orders_b")), "category_b")
            .select("category_a", "category_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


def margin_sensitivity(t: ShopTables, rise: int = 2) -> DataFrame:
    """Per category: the margin after refunds if the return rate rose by
    ``rise`` percentage points, each further returned order costing the
    present mean refund; null where no order was returned."""
    refunded = t.order_returns.filter(F.col("status") == "refunded").select("return_id")
    returned = with_returned_lines(t, t.return_items.join(refunded, "return_id", "left_semi"))
    some = order_categories(returned).groupBy("category_name").agg(F.count(F.lit(1)).alias("returned_orders"))
    orders = (order_categories(t).groupBy("category_name").agg(F.count(F.lit(1)).alias("completed_orders"))
              .join(some, "category_name", "left")
              .withColumn("returned_orders", F.coalesce("returned_orders", F.lit(0).cast("bigint"))))
    wide = "decimal(38,2)"
    further = F.lit(rise) * F.col("completed_orders") * F.col("refunds")
    left = 100 * F.col("returned_orders") * (F.col("gross_profit") - F.col("refunds")) - further
    return margin_after_refunds(t).join(orders, "category_name").select(
        "category_name", "revenue", "gross_profit", "refunds", "completed_orders", "returned_orders", "net_margin_pct",
        exact_quotient(further.cast(wide), 100 * F.col("returned_orders"), 2, num_scale=2).alias("extra_refunds"),
        exact_quotient(left.cast(wide), (F.col("returned_orders") * F.col("revenue")).cast(wide), 2,
                       num_scale=2, den_scale=2).alias("stressed_margin_pct"))


def profit_change_drivers(t: ShopTables) -> DataFrame:
    """Per month and category sold in it and in the month before: the change
    in gross profit, explained by volume, prices, discounts and assortment.

    A product sold in both months splits its own change: volume is last
    month's profit scaled by the change in units, price what the new prices
    add to the gross of the units sold now, discount the rest.  The whole
    change of any other product is assortment.  Each month's sales are dealt
    to that month and the next one, so lines are aggregated once.
    """
    lines = completed_lines(t, with_order_date=True).withColumn("month", month_start("order_date"))
    sales = lines.groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("gross"))
    cost = F.coalesce(F.col("units") * F.col("unit_cost"), F.lit(Decimal("0.00")))
    figures = F.struct("units", F.col("gross").cast("decimal(38,2)").alias("gross"),
                       (F.col("revenue") - cost).cast("decimal(38,2)").alias("profit"))
    dealt = sales.join(product_catalogue(t), "product_id").withColumn("figures", figures).select(
        "product_id", "category_name", "figures", F.posexplode(F.array("month", F.add_months("month", 1))).alias("age", "month"))
    products = dealt.groupBy("month", "category_name", "product_id").agg(
        F.max(F.when(F.col("age") == 0, F.col("figures"))).alias("now"),
        F.max(F.when(F.col("age") == 1, F.col("figures"))).alias("before"))

    nothing = F.lit(Decimal("0.00")).cast("decimal(38,2)")
    units, units_before = F.col("now.units"), F.col("before.units")
    change = F.coalesce("now.profit", nothing) - F.coalesce("before.profit", nothing)
    in_both = F.coalesce((units > 0) & (units_before > 0), F.lit(False))
    volume = exact_quotient(F.col("before.profit") * (units - units_before), units_before, 2, num_scale=2)
    price = exact_quotient(F.col("now.gross") * units_before - F.col("before.gross") * units, units_before, 2,
                           num_scale=2)
    split = products.select(
        "month", "category_name", "now", "before", change.alias("change"),
        F.when(in_both, volume).alias("volume"), F.when(in_both, price).alias("price"),
        F.when(~in_both, change).alias("assortment"))
    effects = {"gross_profit": F.col("now.profit"), "profit_change": F.col("change"),
               "volume_effect": F.col("volume"), "price_effect": F.col("price"),
               "discount_effect": F.col("change") - F.col("volume") - F.col("price"),
               "assortment_effect": F.col("assortment")}
    return (split.groupBy("month", "category_name")
            .agg(F.count("now").alias("sold_now"), F.count("before").alias("sold_before"),
                 *[F.coalesce(F.sum(c), nothing).cast("decimal(38,2)").alias(name) for name, c in effects.items()])
            .filter((F.col("sold_now") > 0) & (F.col("sold_before") > 0))
            .select("month", "category_name", *effects))
