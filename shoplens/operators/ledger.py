"""Ledger derivations: order totals, line pricing, payments, refunds, returns.

These turn tables into tables the way the shop's own bookkeeping does.
Wherever a rule needs a random draw, it takes the outcome as an input column
or draws it from a seeded hash of the row's key, so results are repeatable
and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import clamp, exact_quotient, month_start
from shoplens.functions.hashing import uniform_hash
from shoplens.operators.ranking import add_global_ranks
from shoplens.schema import CANCELLED, COMPLETED, MONEY
from shoplens.sources.tables import ShopTables, distinct_by_key


def zero_money() -> Column:
    """0.00 as money."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def _line_net() -> Column:
    return F.col("quantity") * F.col("unit_price") - F.coalesce(F.col("discount_amount"), zero_money())


def recomputed_totals(t: ShopTables) -> DataFrame:
    """Every distinct order with its stored totals and totals recomputed from
    its lines (0 when it has none); lines of unknown orders are ignored."""
    lines = distinct_by_key(t.order_items, "order_item_id", cluster_by="order_id")
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("items_subtotal_calc"),
        F.sum(F.coalesce(F.col("discount_amount"), zero_money())).alias("discount_total_calc"))
    zero = F.lit(Decimal("0.00"))
    joined = t.orders_once().join(per_order, "order_id", "left").withColumns({
        "items_subtotal_calc": F.coalesce("items_subtotal_calc", zero).cast("decimal(38,2)"),
        "discount_total_calc": F.coalesce("discount_total_calc", zero).cast("decimal(38,2)"),
    })
    total = F.greatest(zero, F.col("items_subtotal_calc") - F.col("discount_total_calc")
                       + F.col("shipping_fee"))
    return joined.withColumn("order_total_calc", total.cast("decimal(38,2)"))


def order_totals(t: ShopTables) -> DataFrame:
    """Per distinct order: subtotal, discount and total from its lines and
    shipping fee; the total is floored at 0."""
    return recomputed_totals(t).select(
        "order_id", "shipping_fee",
        F.col("items_subtotal_calc").alias("items_subtotal"),
        F.col("discount_total_calc").alias("discount_total"),
        F.col("order_total_calc").alias("order_total"))


def price_lines(requests: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Price requested lines of listed products and known orders.

    ``requests`` holds order_item_id, order_id, product_id, quantity and two
    ratios, each as two amounts of money: the price factor
    ``price_part / price_whole`` and the discount rate ``discount_part /
    discount_whole``.  A ratio with a whole of 0 counts as 0.  The unit price
    is list price x factor; the discount is gross x rate, at most the gross
    amount and never below 0.  Both are rounded once, from exact products.
    The line takes its order's ``created_at``.
    """
    catalogue = products.select("product_id", "list_price")
    order_times = orders.dropDuplicates(["order_id"]).select("order_id", "created_at")
    priced = requests.join(catalogue, "product_id", "inner").join(order_times, "order_id", "inner")

    def share(amount: Column, part: str, whole: str) -> Column:
        return F.coalesce(exact_quotient(amount * F.col(part), F.col(whole), 2, num_scale=4, den_scale=2), zero_money())

    priced = priced.withColumn("unit_price", share(F.col("list_price"), "price_part", "price_whole").cast(MONEY))
    gross = F.col("quantity") * F.col("unit_price")
    discount = F.greatest(zero_money(), F.least(gross, share(gross, "discount_part", "discount_whole")))
    return priced.select(
        "order_item_id", "order_id", "product_id", F.col("quantity").cast("int").alias("quantity"),
        "unit_price", discount.cast(MONEY).alias("discount_amount"), "created_at")


def derive_payments(orders: DataFrame, attempts: DataFrame,
                    delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One payment per distinct completed order from its attempt outcome.

    ``attempts`` holds order_id and status.  A failed attempt pays 0.00 and
    has no transaction id; otherwise the order total is paid and the id is
    'TXN-' and the order id padded to 10 digits.  Payment time is order time
    plus ``delay``.
    """
    completed = (orders.filter(F.col("status") == COMPLETED).dropDuplicates(["order_id"])
                 .select("order_id", "order_date", "order_total"))
    joined = completed.join(attempts.select("order_id", F.col("status")), "order_id", "inner")
    failed = F.col("status") == "failed"
    seconds = int(delay.total_seconds())
    return joined.select(
        "order_id", "status",
        F.when(failed, zero_money()).otherwise(F.col("order_total")).cast(MONEY).alias("paid_amount"),
        F.timestamp_add("SECOND", F.lit(seconds), F.col("order_date")).alias("paid_at"),
        F.when(failed, F.lit(None).cast("string"))
        .otherwise(F.format_string("TXN-%010d", F.col("order_id"))).alias("provider_txn_id"))


def last_payment_per_order(payments: DataFrame) -> DataFrame:
    """Per order, its distinct payment with the largest payment id."""
    distinct = distinct_by_key(payments, "payment_id", cluster_by="order_id")
    last = distinct.groupBy("order_id").agg(
        F.max_by(F.struct("payment_id", "paid_amount"), F.col("payment_id")).alias("p"))
    return last.select("order_id", F.col("p.payment_id").alias("payment_id"),
                       F.col("p.paid_amount").alias("paid_amount"))


def return_eligible_orders(t: ShopTables) -> DataFrame:
    """Completed orders whose last payment paid more than 0."""
    completed = t.shop_orders.filter(F.col("status") == COMPLETED).select("order_id")
    return (last_payment_per_order(t.payments).join(completed, "order_id", "left_semi")
            .filter(F.col("paid_amount") > 0)
            .select("order_id", "payment_id", "paid_amount"))


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int, **rank_options) -> DataFrame:
    """Exactly floor(n x fraction) distinct rows of ``df`` (unique on ``key``)
    without replacement.

    Rows are ordered by a seeded hash of the key (ties by key) and the first
    k are kept, so every row has the same chance and the same seed draws the
    same rows whatever the partitioning.  The order is ranked globally by
    key ranges, never in one task.
    """
    frac = Decimal(str(fraction))

    def take(n: int) -> int:
        return int(math.floor(frac * n))

    keyed = df.withColumn("__draw", uniform_hash(seed, key))
    ranked, _ = add_global_ranks(keyed, {"__pick": [("__draw", True), (key, True)]},
                                 keep_ranks_up_to=take, **rank_options)
    return ranked.drop("__draw", "__pick")


def sample_orders_exact(t: ShopTables, fraction: float = 0.06, seed: int = 42,
                        **rank_options) -> DataFrame:
    """A repeatable exact sample of the return-eligible orders."""
    pool = return_eligible_orders(t).select("order_id")
    return sample_exact(pool, "order_id", fraction, seed, **rank_options)


def sample_per_group(df: DataFrame, group: str, key: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` distinct rows per group, chosen by a seeded hash of the key.

    Groups here are orders, whose line counts are small; the literal bound
    lets Spark keep only the top ``k`` per group before the window sort.
    """
    w = Window.partitionBy(group).orderBy(uniform_hash(seed, key), F.col(key))
    return df.withColumn("__pick", F.row_number().over(w)).filter(F.col("__pick") <= k) \
        .drop("__pick")


def sample_lines_per_order(t: ShopTables, k: int = 3, seed: int = 42) -> DataFrame:
    """For each returned order with lines, min(k, its lines) distinct lines."""
    returned = t.order_returns.select("order_id")
    lines = (t.order_items.select("order_id", "order_item_id")
             .join(returned, "order_id", "left_semi")
             .dropDuplicates(["order_id", "order_item_id"]))
    return sample_per_group(lines, "order_id", "order_item_id", k, seed) \
        .select("order_id", "order_item_id")


def assign_weighted(df: DataFrame, key: str, weights: Sequence[tuple[str, float]],
                    seed: int, label: str = "label") -> DataFrame:
    """Give each row one label, drawn in proportion to ``weights`` from a
    seeded hash of its key."""
    total = sum(w for _, w in weights)
    u = uniform_hash(seed, key)
    expr: Column | None = None
    running = 0.0
    for name, w in weights[:-1]:
        running += w / total
        expr = F.when(u < running, name) if expr is None else expr.when(u < running, name)
    last = weights[-1][0]
    expr = F.lit(last) if expr is None else expr.otherwise(last)
    return df.withColumn(label, expr)


PAYMENT_METHOD_WEIGHTS = (("cod", 0.38), ("card", 0.37), ("wallet", 0.25))


def assign_weighted_labels(t: ShopTables, seed: int = 42) -> DataFrame:
    """A payment-method label for every distinct completed order."""
    orders = t.shop_orders.filter(F.col("status") == COMPLETED).select("order_id").distinct()
    return assign_weighted(orders, "order_id", PAYMENT_METHOD_WEIGHTS, seed, "method") \
        .select("order_id", "method")


def _return_line_values(t: ShopTables) -> DataFrame:
    lines = t.lines_once().select("order_item_id", "quantity", "unit_price", "discount_amount")
    return lines.select("order_item_id", F.greatest(zero_money(), _line_net()).alias("line_value"))


def cap_refunds(t: ShopTables) -> DataFrame:
    """Each return's refund capped at its lines' net value (when above 0),
    then held between 0 and the order's last payment."""
    named = t.return_items.select("return_id", "order_item_id").distinct()
    values = (named.join(_return_line_values(t), "order_item_id", "inner")
              .groupBy("return_id").agg(F.sum("line_value").alias("lines_net")))
    paid = last_payment_per_order(t.payments).select("order_id", "paid_amount")
    rets = t.returns_once().select("return_id", "order_id", "refund_amount")
    joined = (rets.join(values, "return_id", "left").join(paid, "order_id", "left")
              .withColumns({
                  "lines_net": F.coalesce("lines_net", F.lit(Decimal("0.00"))).cast("decimal(38,2)"),
                  "paid_amount": F.coalesce("paid_amount", zero_money()).cast(MONEY)}))
    capped = F.when(F.col("lines_net") > 0, F.least("refund_amount", "lines_net")) \
        .otherwise(F.col("refund_amount"))
    held = clamp(capped, F.lit(Decimal("0.00")), F.col("paid_amount"))
    return joined.select("return_id", "order_id", "refund_amount", "lines_net", "paid_amount",
                         held.cast("decimal(38,2)").alias("capped_refund"))


def allocate_pro_rata(lines: DataFrame, group: str, amount: str, weight: str,
                      order_by: str) -> DataFrame:
    """Split ``amount`` (equal on every row of a group) over the group's rows
    in proportion to ``weight``, to the cent.

    Every row but the last in ``order_by`` (unique within a group) gets
    amount x weight / total, rounded half away from zero (equal shares when
    all weights are 0); the last row takes the remainder, so the parts sum
    exactly to the amount.  Group totals come from partial aggregates joined
    back by group, so no group's rows need to meet in one sorted window.
    """
    stats = lines.groupBy(group).agg(
        F.count("*").alias("__n"), F.sum(weight).alias("__total"),
        F.max(order_by).alias("__last"))
    staged = lines.join(stats, group, "inner")
    share = F.when(F.col("__total") > 0,
                   exact_quotient(F.col(amount) * F.col(weight), F.col("__total"), 2,
                                  num_scale=4, den_scale=2)) \
        .otherwise(exact_quotient(F.col(amount), F.col("__n"), 2, num_scale=2))
    is_last = F.col(order_by) == F.col("__last")
    staged = staged.withColumn("__share", F.when(~is_last, share))
    others = staged.groupBy(group).agg(F.sum("__share").alias("__others"))
    last = F.col(amount) - F.coalesce(F.col("__others"), F.lit(Decimal("0.00")))
    allocated = F.when(~is_last, F.col("__share")).otherwise(last)
    return (staged.join(others, group, "inner")
            .withColumn("allocated", allocated.cast("decimal(38,2)"))
            .drop("__n", "__total", "__last", "__share", "__others"))


def allocate_refund_pro_rata(t: ShopTables) -> DataFrame:
    """Each return's refund split over its resolvable returned lines by line
    net value; the floored amount is what a line can actually be refunded."""
    items = t.return_lines_once().select("return_item_id", "return_id", "order_item_id")
    headers = t.returns_once().select("return_id", F.col("refund_amount").alias("amount"))
    joined = (items.join(_return_line_values(t), "order_item_id", "inner")
              .join(headers, "return_id", "inner")
              .withColumn("weight", F.col("line_value").cast("decimal(38,2)")))
    out = allocate_pro_rata(joined, "return_id", "amount", "weight", "return_item_id")
    return out.select("return_item_id", "return_id", "order_item_id", "weight", "allocated",
                      F.greatest(F.lit(Decimal("0.00")), F.col("allocated"))
                      .cast("decimal(38,2)").alias("allocated_floor"))


def build_returns(requests: DataFrame, requested_lines: DataFrame, order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return headers and returned lines from return requests.

    ``requests`` holds return_id, order_id, return_date, reason, the refund
    ``asked`` and the amount ``paid``; ``requested_lines`` holds
    return_item_id, return_id, order_item_id and quantity.  A request's lines
    are those of its own order; of several rows naming one line the smallest
    return_item_id stands.  A request without such a line builds nothing.

    The refund is at most the lines' net value (when that is above 0) and
    held between 0 and paid.  It is split over the lines by net value and
    floored at 0.  A line returns at most the quantity sold, and at least 1.
    """
    asked_for = requested_lines.groupBy("return_id", "order_item_id").agg(
        F.min(F.struct("return_item_id", "quantity")).alias("first"))
    sold = (distinct_by_key(order_items, "order_item_id", cluster_by="order_id")
            .select("order_id", "order_item_id", F.col("quantity").alias("sold"),
                    F.greatest(zero_money(), _line_net()).cast("decimal(38,2)").alias("line_value")))
    lines = (asked_for.join(requests.select("return_id", "order_id"), "return_id")
             .join(sold, ["order_id", "order_item_id"])
             .select("return_id", "order_item_id", "first.return_item_id", "line_value",
                     F.greatest(F.lit(1), F.least("first.quantity", "sold")).cast("int").alias("quantity")))
    value = lines.groupBy("return_id").agg(F.sum("line_value").alias("lines_net"))
    capped = F.when(F.col("lines_net") > 0, F.least("asked", "lines_net")).otherwise(F.col("asked"))
    headers = requests.join(value, "return_id").select(
        "return_id", "order_id", F.lit("refunded").alias("status"), "return_date", "reason",
        clamp(capped, F.lit(Decimal("0.00")), F.col("paid")).cast("decimal(38,2)").alias("header_refund"))
    spread = allocate_pro_rata(lines.join(headers.select("return_id", F.col("header_refund").alias("amount")), "return_id"),
                               "return_id", "amount", "line_value", "return_item_id")
    return headers, spread.select(
        "return_item_id", "return_id", "order_item_id", "quantity",
        F.greatest(F.lit(Decimal("0.00")), F.col("allocated")).cast("decimal(38,2)").alias("line_refund"))


# Seasonal adjustment of the cancel rate: demand peaks lower it.
SEASON_FACTORS = ((11, 1.25), (12, 1.25), (9, 1.10), (10, 1.10), (1, 0.95), (2, 0.95))


def season_factor(ts: Column) -> Column:
    """Demand factor of an order month: 1.25 in Nov-Dec, 1.10 in Sep-Oct, 0.95 in Jan-Feb, else 1."""
    m = F.month(ts)
    expr = None
    for month, factor in SEASON_FACTORS:
        cond = m == month
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(1.0))


def seasonal_cancel_rate(t: ShopTables, base_rate: float = 0.07,
                         low: float = 0.02, high: float = 0.15) -> DataFrame:
    """Per order month: season factor, the cancel rate it implies, and the
    observed rate among completed and cancelled orders."""
    orders = t.orders_once().select("order_id", "order_date", "status") \
        .withColumn("month", month_start("order_date"))
    agg = orders.groupBy("month").agg(
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count_if(F.col("status").isin(COMPLETED, CANCELLED)).alias("decided"))
    factor = season_factor(F.col("month"))
    expected = clamp(F.lit(base_rate) / factor, F.lit(low), F.lit(high))
    observed = F.when(F.col("decided") > 0, F.col("cancelled") / F.col("decided"))
    return agg.select("month", factor.alias("season_factor"),
                      expected.alias("expected_cancel_rate"),
                      observed.cast("double").alias("observed_cancel_rate"))
