"""Customer reports: RFM scoring, cohorts, and the customer master's versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import exact_quotient, month_offset, month_start, pct, utc_date
from shoplens.operators.links import components
from shoplens.operators.ranking import add_global_ranks, ntile_of_rank
from shoplens.operators.revenue import order_cash_rollup
from shoplens.schema import COMPLETED
from shoplens.session import stage
from shoplens.sources.tables import ShopTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_PROPENSITY_DATE = dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc)

RFM_COLUMNS = ["customer_id", "last_order_date", "frequency", "monetary", "recency_days",
               "r_score", "f_score", "m_score", "segment"]


def rfm_base(t: ShopTables, as_of: dt.date = DEFAULT_AS_OF,
             collapse_payments: bool = False) -> DataFrame:
    """Per customer with a completed, well-paid order: last order, distinct
    orders and monetary value.

    Monetary value sums paid - refund over every (good payment, return)
    pair of the customer's completed orders; per order that is
    max(1, returns) x paid total - good payments x refund total.  With
    ``collapse_payments`` an order adds its paid total less its refunds once.
    """
    paid = (order_cash_rollup(t)
            .filter((F.col("status") == COMPLETED) & (F.col("good_payments") > 0)))
    r_rows = F.greatest(F.col("returns"), F.lit(1))
    per_order = r_rows * F.col("paid_total") - F.col("good_payments") * F.col("refund_total")
    if collapse_payments:
        per_order = F.col("paid_total") - F.col("refund_total")
    return (paid.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("frequency"),
        F.sum(per_order).alias("monetary"))
        .select("customer_id", "last_order_date",
                F.col("frequency").cast("bigint").alias("frequency"),
                F.col("monetary").cast("decimal(38,2)").alias("monetary"),
                F.datediff(F.lit(as_of), utc_date("last_order_date")).cast("int")
                .alias("recency_days")))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """First matching rule: VIP, Loyal, At Risk, Lost, else Potential."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "VIP")
            .when((r >= 4) & ((f >= 3) | (m >= 3)), "Loyal")
            .when((r <= 2) & ((f >= 4) | (m >= 4)), "At Risk")
            .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
            .otherwise("Potential"))


def rfm_scores(t: ShopTables, as_of: dt.date = DEFAULT_AS_OF, scoring: str = "inverted",
               collapse_payments: bool = False, **rank_options) -> DataFrame:
    """Recency, frequency and monetary quintile scores with a segment.

    ``scoring="inverted"`` (the default) sorts recency ascending and frequency and
    monetary descending, so bucket 1 holds the most recent, most frequent
    and highest-spending customers while the segment rules treat 4 and 5 as
    best: "VIP" then marks the stalest, rarest, lowest-spending customers.
    ``scoring="conventional"`` uses 6 - score, so 5 is best.  Ties go to
    the smaller customer id.
    """
    if scoring not in ("inverted", "conventional"):
        raise ValueError(f"unknown scoring {scoring!r}")
    base = rfm_base(t, as_of, collapse_payments)
    ranked, n = add_global_ranks(base, {
        "r_rank": [("recency_days", True), ("customer_id", True)],
        "f_rank": [("frequency", False), ("customer_id", True)],
        "m_rank": [("monetary", False), ("customer_id", True)],
    }, **rank_options)
    scores = {s: ntile_of_rank(F.col(f"{s[0]}_rank"), n, 5) for s in ("r_score", "f_score", "m_score")}
    if scoring == "conventional":
        scores = {k: (F.lit(6) - v).cast("int") for k, v in scores.items()}
    scored = ranked.withColumns(scores)
    return scored.withColumn(
        "segment", rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    ).select(*RFM_COLUMNS)


def rfm_segment_summary(scores: DataFrame) -> DataFrame:
    """Per segment: customers and exact means of recency (1 place),
    frequency and monetary value (2 places)."""
    agg = scores.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("recency_days").alias("sum_recency"),
        F.sum("frequency").alias("sum_frequency"),
        F.sum("monetary").alias("sum_monetary"))
    return agg.select(
        "segment", F.col("customers").cast("bigint").alias("customers"),
        exact_quotient("sum_recency", "customers", 1).alias("avg_recency_days"),
        exact_quotient("sum_frequency", "customers", 2).alias("avg_frequency"),
        exact_quotient("sum_monetary", "customers", 2, num_scale=2).alias("avg_monetary"))


def cohort_retention(t: ShopTables, max_month: int = 6) -> DataFrame:
    """Per first-purchase month and month offset 0..max_month: cohort size,
    active customers and retention %.  Empty cells have no row.

    Each customer's active months are gathered into a set by one aggregate
    on customer id.  The set holds at most one entry per calendar month, and
    partial aggregation merges a busy customer's orders inside each task.
    """
    months = (t.shop_orders.filter(F.col("status") == COMPLETED)
              .groupBy("customer_id")
              .agg(F.collect_set(month_start("order_date")).alias("months"))
              .withColumn("cohort_month", F.array_min("months")))
    sizes = months.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    active = (months.select("cohort_month", F.explode("months").alias("active_month"))
              .withColumn("month_index",
                          month_offset("active_month", "cohort_month").cast("int"))
              .filter(F.col("month_index").between(0, max_month))
              .groupBy("cohort_month", "month_index")
              .agg(F.count("*").alias("active_customers")))
    return (active.join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month_index",
                    F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
                    F.col("active_customers").cast("bigint").alias("active_customers"),
                    exact_quotient("active_customers", "cohort_customers", 2, multiplier=100)
                    .alias("retention_pct")))


def customer_first_cohort(t: ShopTables) -> DataFrame:
    """Per customer with a completed order: the first one (earliest, ties to
    the smaller id), its time, month cohort and channel, and the count of
    distinct completed orders."""
    orders = t.completed_orders("customer_id", "order_date", "channel")
    first = F.min(F.struct("order_date", "order_id", "channel")).alias("first")
    agg = orders.groupBy("customer_id").agg(first, F.count("*").alias("completed_orders"))
    return agg.select(
        "customer_id",
        F.col("first.order_id").alias("first_order_id"),
        F.col("first.order_date").alias("first_order_date"),
        month_start("first.order_date").alias("cohort_month"),
        F.col("first.channel").alias("first_channel"),
        F.col("completed_orders").cast("bigint").alias("completed_orders"))


CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "city", "created_at", "updated_at"]


def customer_versions(customers: DataFrame) -> DataFrame:
    """Distinct customer versions.

    Two rows of one customer with the same ``updated_at`` are copies, so
    copies are removed by that pair.
    """
    return customers.select(*CUSTOMER_COLUMNS).dropDuplicates(["customer_id", "updated_at"])


def current_customers(customers: DataFrame) -> DataFrame:
    """One row per customer: the version with the latest ``updated_at``, as
    stored, and how many distinct versions the customer had.

    A per-key ``max_by`` of the whole row: partial aggregation keeps one
    candidate per key per task, so no customer's versions meet in one place
    beyond what the key itself holds.
    """
    versions = customer_versions(customers)
    latest = versions.groupBy("customer_id").agg(
        F.max_by(F.struct(*CUSTOMER_COLUMNS), F.col("updated_at")).alias("row"),
        F.count("*").alias("versions"))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in CUSTOMER_COLUMNS],
                         F.col("versions").cast("bigint").alias("versions"))


def customer_history(customers: DataFrame) -> DataFrame:
    """Every distinct customer version with its validity interval
    [valid_from, valid_to) and a current flag (the open interval)."""
    versions = customer_versions(customers)
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return versions.select(
        "customer_id", "full_name", "email", "city", "created_at",
        F.col("updated_at").alias("valid_from"), nxt.alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def normalized_email(email: Column) -> Column:
    """Email with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def customer_email_conflicts(customers: DataFrame) -> DataFrame:
    """Normalized emails held by two or more current customers."""
    current = current_customers(customers).filter(F.col("email").isNotNull())
    keyed = current.select("customer_id", normalized_email(F.col("email")).alias("email_normalized"))
    return (keyed.groupBy("email_normalized")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.min("customer_id").alias("min_customer_id"))
            .filter(F.col("customers") >= 2)
            .select("email_normalized", F.col("customers").cast("bigint").alias("customers"),
                    "min_customer_id"))


def repeat_purchase_interval(t: ShopTables) -> DataFrame:
    """Per first-purchase month cohort: customers, how many came back for a
    second completed order, the exact mean whole UTC days between first and
    second order (one place), and the shares returning within 30 and 90 days.

    Orders rank by time, ties to the smaller order id.  Every task keeps only
    its two earliest orders of a customer before the shuffle.  Orders without
    a customer count as one customer who never returns.
    """
    by_time = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    earliest = (t.completed_orders("customer_id", "order_date")
                .withColumn("place", F.row_number().over(by_time)).filter(F.col("place") <= 2))
    returned = (F.col("place") == 2) & F.col("customer_id").isNotNull()
    both = earliest.groupBy("customer_id").agg(
        F.min(F.when(F.col("place") == 1, F.col("order_date"))).alias("first"),
        F.min(F.when(returned, F.col("order_date"))).alias("second")).select(
        month_start("first").alias("cohort_month"),
        F.datediff(F.to_date("second"), F.to_date("first")).alias("days"))
    agg = both.groupBy("cohort_month").agg(
        F.count("*").alias("customers"), F.count("days").alias("repeat_customers"),
        F.sum("days").alias("total_days"),
        F.count_if(F.col("days") <= 30).alias("within_30"),
        F.count_if(F.col("days") <= 90).alias("within_90"))
    return agg.select(
        "cohort_month", F.col("customers").cast("bigint").alias("customers"),
        F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
        exact_quotient("total_days", "repeat_customers", 1).alias("avg_days_to_second"),
        pct("within_30", "customers").alias("repeat_within_30d_pct"),
        pct("within_90", "customers").alias("repeat_within_90d_pct"))


def merge_customer_accounts(t: ShopTables) -> DataFrame:
    """Accounts merged into persons: those that ever had the same email
    address (see :func:`normalized_email`), directly or through others.

    One row per customer id with the person's smallest id, number of accounts
    and number of distinct orders.  Each address links its accounts to the
    smallest of them, so one shared by thousands adds thousands of links, not
    all their pairs."""
    emails = (t.customers.select("customer_id", normalized_email(F.col("email")).alias("email"))
              .filter(F.col("email") != "").distinct())
    least = emails.groupBy("email").agg(F.min("customer_id").alias("b"))
    persons = components(emails.join(least, "email").select(F.col("customer_id").alias("a"), "b"))
    orders = (t.shop_orders.select("order_id", "customer_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    accounts = (t.customers.select("customer_id").distinct()
                .join(persons.withColumnRenamed("id", "customer_id"), "customer_id", "left")
                .join(orders, "customer_id", "left")
                .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"), "orders"))
    totals = accounts.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("person_orders"))
    return accounts.join(totals, "person_id").select("customer_id", "person_id", "accounts", "person_orders")


# Further buyers each level of the propensity model is credited with, at the mean share.
PRIOR_CUSTOMERS = 5


def repeat_purchase_propensity(t: ShopTables, as_of: dt.datetime = DEFAULT_PROPENSITY_DATE,
                               days: int = 30) -> DataFrame:
    """How likely each customer is to order again within ``days`` of ``as_of``.

    The model looks one window back: of the customers who then had 1, 2 to 3,
    4 to 7 and so on orders, which share bought in the window that ended at
    ``as_of``?  Customers get the share of the level they have reached since;
    small levels lean towards the mean.  Orders from ``as_of`` on decide only
    ``bought``, whether the customer really came back.  One row per customer
    with a completed order before ``as_of``."""
    now = F.lit(as_of).cast("timestamp")
    start, end = (F.timestamp_add("DAY", F.lit(n), now) for n in (-days, days))
    placed = F.col("order_date")
    history = stage(t.completed_orders("customer_id", "order_date").groupBy("customer_id").agg(
        F.count_if(placed < start).alias("then_before"), F.max((placed >= start) & (placed < now)).alias("then_bought"),
        F.count_if(placed < now).alias("orders_before"), F.max((placed >= now) & (placed < end)).alias("bought")))

    def level(orders: str) -> Column:
        return F.floor(F.log2(F.greatest(F.col(orders), F.lit(1)))).alias("level")

    seen = history.filter("then_before > 0")
    mean = seen.agg(F.avg(F.col("then_bought").cast("int"))).first()[0] or 0.0
    shares = seen.groupBy(level("then_before")).agg(
        ((F.count_if("then_bought") + PRIOR_CUSTOMERS * mean) / (F.count(F.lit(1)) + PRIOR_CUSTOMERS)).alias("share"))
    return (history.filter("orders_before > 0").withColumn("level", level("orders_before")).join(shares, "level", "left")
            .select("customer_id", "orders_before", "bought", F.coalesce("share", F.lit(mean)).alias("score")))


def customer_growth_monthly(t: ShopTables) -> DataFrame:
    """Per calendar month: active customers, split into new, retained and won
    back ones, those lost since the month before, and the cash net revenue of
    new and returning customers.  Months without completed orders are listed.

    Orders collapse to one row per customer and month before customers'
    months are put in order, so the busiest customer holds one row a month.
    The last steps see one row per month.
    """
    completed = order_cash_rollup(t, collapse_payments=True).filter(F.col("status") == COMPLETED)
    active = (completed.groupBy("customer_id", month_start("order_date").alias("month"))
              .agg(F.sum("view_net").alias("net")))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    seen = active.withColumns({"earlier": F.lag("month").over(by_customer),
                               "later": F.lead("month").over(by_customer)})
    is_new = F.col("earlier").isNull()
    is_retained = F.col("earlier") == F.add_months("month", -1)
    monthly = seen.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_retained).alias("retained_customers"),
        F.count_if(~is_new & ~is_retained).alias("reactivated_customers"),
        F.count_if(~F.col("later").eqNullSafe(F.add_months("month", 1))).alias("leaving"),
        F.sum(F.when(is_new, F.col("net"))).alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("net"))).alias("returning_revenue"))

    in_order = Window.orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    figures = [c for c in monthly.columns if c != "month"]
    own_month = F.col("calendar_month") == F.col("month")
    calendar = (monthly.withColumn("until", until)
                .withColumn("calendar_month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
                .select(F.col("calendar_month").alias("month"),
                        *[F.coalesce(F.when(own_month, F.col(c)), F.lit(0)).alias(c) for c in figures]))
    counts = ["active_customers", "new_customers", "retained_customers", "reactivated_customers"]
    return calendar.select(
        "month", *[F.col(c).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.lag("leaving").over(in_order), F.lit(0)).cast("bigint").alias("lost_customers"),
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("new_revenue", "returning_revenue")])
