"""Runnable jobs: each reads a dataset folder and returns one report.

Every job takes ``(spark, root)`` where ``root`` holds the eight tables as
``<name>.parquet``, and returns a lazy DataFrame; nothing runs until the
caller acts on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import approximate as _approximate
from shoplens.operators import customers as _customers
from shoplens.operators import ledger as _ledger
from shoplens.operators import mart as _mart
from shoplens.operators import quality as _quality
from shoplens.operators import ranking as _ranking
from shoplens.operators import revenue as _revenue
from shoplens.operators import sales as _sales
from shoplens.operators import summary as _summary
from shoplens.operators import timeline as _timeline
from shoplens.sources import buckets as _buckets
from shoplens.sources.store import work_folder
from shoplens.sources.tables import read_shop


def _shop(spark: SparkSession, root: str):
    return read_shop(spark, root)


# Cash revenue and KPIs
def order_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """One row per order x good payment x return, as the revenue view defines."""
    return _revenue.order_net_revenue(_shop(spark, root))


def order_net_revenue_collapsed(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one row per order: all good payments and all refunds summed."""
    return _revenue.order_net_revenue_collapsed(_shop(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of order date: completed and cancelled view rows, cancel rate,
    completed net revenue and net revenue per completed row."""
    return _revenue.monthly_kpis(_shop(spark, root))


def monthly_kpis_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly KPIs per (month, channel as stored; null is its own channel)."""
    return _revenue.monthly_kpis_by_channel(_shop(spark, root))


def channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: completed rows, mean net revenue of completed rows, cancel rate."""
    return _revenue.channel_performance(_shop(spark, root))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer seen in orders: order counts by status, first and last order, and the
    cash net revenue of completed orders (0 when none)."""
    return _revenue.customer_order_summary(_shop(spark, root))


def revenue_reconciliation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month of completed orders: line revenue against cash net revenue, with shipping,
    refunds and unpaid orders in between."""
    return _revenue.revenue_reconciliation_monthly(_shop(spark, root))


# Sales lines
def category_profit(spark: SparkSession, root: str) -> DataFrame:
    """Per category name as stored: revenue, cost, gross profit and margin %."""
    return _sales.category_profit(_shop(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 products with the largest gross profit; ties by smaller id."""
    return _sales.top_products(_shop(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per category, its 5 products with the largest gross profit."""
    return _sales.top_products_per_category(_shop(spark, root))


def category_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per category: completed orders holding it, how many of them have any return (any
    status), and the rate. A return is charged to every category of its order."""
    return _sales.category_return_rate(_shop(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of total sales-line revenue, beside its margin."""
    return _sales.category_revenue_share(_shop(spark, root))


def category_margin_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per (order month, category): revenue, cost, profit, margin and whether the margin is
    below 20 percent."""
    return _sales.category_margin_monthly(_shop(spark, root))


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product sold on a completed order: orders holding it, how many of those returned
    a line of it, and the rate."""
    return _sales.product_return_rate(_shop(spark, root))


def margin_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Per category: gross profit and margin before and after the refunds paid (return
    status 'refunded') on its returned sales lines."""
    return _sales.margin_after_refunds(_shop(spark, root))


def return_reasons_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Per (category of a returned line, reason label): returns and their refunds."""
    return _sales.return_reasons_by_category(_shop(spark, root))


# Customers
def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores with a segment."""
    return _customers.rfm_scores(_shop(spark, root))


def rfm_scores_conventional(spark: SparkSession, root: str) -> DataFrame:
    """RFM scores with conventional direction: 5 marks the most recent, frequent and
    highest-spending customers."""
    return _customers.rfm_scores(_shop(spark, root), scoring="conventional")


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per RFM segment (inverted scoring): customers and exact means of recency, frequency
    and monetary value."""
    return _customers.rfm_segment_summary(_customers.rfm_scores(_shop(spark, root)))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month and month offset 0..max_month: cohort size, active
    customers and retention %. Empty cells have no row."""
    return _customers.cohort_retention(_shop(spark, root))


def customer_first_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with a completed order: the first one (earliest, ties to the smaller
    id), its time, month cohort and channel, and the count of distinct completed orders."""
    return _customers.customer_first_cohort(_shop(spark, root))


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: the version with the latest ``updated_at``, as stored, and how
    many distinct versions the customer had."""
    return _customers.current_customers(_shop(spark, root).customers)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer version with its validity interval [valid_from, valid_to)
    and a current flag (the open interval)."""
    return _customers.customer_history(_shop(spark, root).customers)


def customer_email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Normalized emails held by two or more current customers."""
    return _customers.customer_email_conflicts(_shop(spark, root).customers)


def order_value_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct completed order with its exact rank by order total (descending, ties
    by smaller id) and its quintile of that ranking."""
    return _ranking.order_value_quintiles(_shop(spark, root))


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: estimated distinct customers with a completed order, and the exact number
    of distinct completed orders."""
    return _approximate.approx_monthly_active_customers(_shop(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per month: approximate median, 90th and 99th percentile of the order total of
    distinct completed orders, and the exact order count."""
    return _approximate.approx_order_value_quantiles(_shop(spark, root))


# Headline figures
def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total cash net revenue of completed orders, total gross profit and margin over sales
    lines, the share of completed orders with a return, and the unweighted mean month-1
    retention over cohorts."""
    return _summary.headline_kpis(_shop(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table as stored, plus distinct completed and cancelled orders."""
    return _summary.dataset_summary(_shop(spark, root))


# Data quality
def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders whose customer matches no customer (any version)."""
    return _quality.orphan_orders(_shop(spark, root))


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines missing their order, their product, or both (counted once)."""
    return _quality.orphan_items(_shop(spark, root))


def bad_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose order exists with a non-null status other than 'completed'."""
    return _quality.bad_returns(_shop(spark, root))


def refund_overpaid(spark: SparkSession, root: str) -> DataFrame:
    """Number of (return, payment) pairs whose refund exceeds paid + tolerance."""
    return _quality.refund_overpaid(_shop(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The four counts in one row."""
    return _quality.data_quality_report(_shop(spark, root))


def validate_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every schema rule over the eight tables: distinct rows breaking each, one row per
    (table, rule), zeros included."""
    return _quality.validate_constraints(_shop(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per (table, required column) with nulls: distinct rows holding a null."""
    return _quality.null_violations(_shop(spark, root))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per (table, key value) that is null or held by more than one row: rows (copies
    included) and distinct rows among them."""
    return _quality.primary_key_violations(_shop(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values of unique columns shared by several distinct rows. For customers only current
    versions count."""
    return _quality.unique_violations(_shop(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per (child table, column, missing id): distinct child rows whose non-null reference
    matches no parent key."""
    return _quality.foreign_key_violations(_shop(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """All 13 range rules with the distinct rows breaking each (0 included)."""
    return _quality.range_violations(_shop(spark, root))


def enum_violations(spark: SparkSession, root: str) -> DataFrame:
    """Non-null values outside the five enumerations, with distinct rows each."""
    return _quality.enum_violations(_shop(spark, root))


def line_discount_violations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines whose discount exceeds quantity x unit price."""
    return _quality.line_discount_violations(_shop(spark, root))


def returns_not_completed(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose order is missing or whose status is not 'completed' (null included)."""
    return _quality.returns_not_completed(_shop(spark, root))


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored totals differ from the totals of their lines."""
    return _quality.order_total_mismatches(_shop(spark, root))


def return_refund_line_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Returns whose header refund differs from the sum of their lines' refunds."""
    return _quality.return_refund_line_mismatch(_shop(spark, root))


def multiple_good_payments(spark: SparkSession, root: str) -> DataFrame:
    """Orders holding two or more distinct good payments."""
    return _quality.multiple_good_payments(_shop(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct rows and exact copies beyond the first."""
    return _quality.duplicate_deliveries(_shop(spark, root))


# Ledger derivations over the stored tables
def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct order: subtotal, discount and total from its lines and shipping fee;
    the total is floored at 0."""
    return _ledger.order_totals(_shop(spark, root))


def return_eligible_orders(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders whose last payment paid more than 0."""
    return _ledger.return_eligible_orders(_shop(spark, root))


def sample_orders_exact(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable exact sample of the return-eligible orders."""
    return _ledger.sample_orders_exact(_shop(spark, root))


def sample_lines_per_order(spark: SparkSession, root: str) -> DataFrame:
    """For each returned order with lines, min(k, its lines) distinct lines."""
    return _ledger.sample_lines_per_order(_shop(spark, root))


def assign_weighted_labels(spark: SparkSession, root: str) -> DataFrame:
    """A payment-method label for every distinct completed order."""
    return _ledger.assign_weighted_labels(_shop(spark, root))


def cap_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Each return's refund capped at its lines' net value (when above 0), then held
    between 0 and the order's last payment."""
    return _ledger.cap_refunds(_shop(spark, root))


def allocate_refund_pro_rata(spark: SparkSession, root: str) -> DataFrame:
    """Each return's refund split over its resolvable returned lines by line net value; the
    floored amount is what a line can actually be refunded."""
    return _ledger.allocate_refund_pro_rata(_shop(spark, root))


def seasonal_cancel_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: season factor, the cancel rate it implies, and the observed rate
    among completed and cancelled orders."""
    return _ledger.seasonal_cancel_rate(_shop(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of ``paid_at`` and payment method as stored: distinct payments, good
    payments and their value, the method's share of the month's good value, and its failure
    rate."""
    return _revenue.payment_method_mix(_shop(spark, root))


def return_latency_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per normalized return reason: returns of known orders and the whole UTC days from
    order to return (exact mean to one place, minimum and maximum), to spot reasons that
    surface late."""
    return _sales.return_latency_by_reason(_shop(spark, root))


def margin_after_refunds_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per (order month, category): gross profit and margin before and after the refunds
    paid on the month's returned sales lines, flagging months whose margin after refunds
    falls under 20 percent."""
    return _sales.margin_after_refunds_monthly(_shop(spark, root))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Per first-purchase month cohort: customers, how many came back for a second
    completed order, the exact mean whole UTC days between first and second order (one
    place), and the shares returning within 30 and 90 days."""
    return _customers.repeat_purchase_interval(_shop(spark, root))


# Customers as persons, and what they bought together and paid
def merge_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the person it belongs to: accounts that share an email address are one person."""
    return _customers.merge_customer_accounts(_shop(spark, root))


def customer_cash_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every payment and refund of each customer with the running net revenue, stored by customer."""
    path = work_folder(spark, "timeline")
    _timeline.store_timeline(_timeline.customer_cash_timeline(_shop(spark, root)), path)
    return _timeline.read_timeline(spark, path)


def category_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of categories, completed orders holding both and the lift over chance."""
    return _sales.category_cross_sell(_shop(spark, root))


def margin_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the margin after refunds if two points more of its orders were returned."""
    return _sales.margin_sensitivity(_shop(spark, root))


def repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the estimated probability of a completed order within 30 days, and whether one came."""
    return _customers.repeat_purchase_propensity(_shop(spark, root))


def customer_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month, customers gained, kept, won back and lost, and the revenue of new and returning ones."""
    return _customers.customer_growth_monthly(_shop(spark, root))


def profit_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per month and category, the change in gross profit by volume, prices, discounts and assortment."""
    return _sales.profit_change_drivers(_shop(spark, root))


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with their share of payments and refunds, stored by order month for the reports to read."""
    path = work_folder(spark, "sales-mart")
    _mart.store_mart(_mart.sales_mart(_shop(spark, root)), path)
    return _mart.read_mart(spark, path).select(*_mart.MART_COLUMNS)


def store_orders_for_joins(spark: SparkSession, root: str) -> DataFrame:
    """Orders and what hangs off them stored in buckets by order, and the rows each order has in every table."""
    database = f"orders_{uuid.uuid4().hex[:12]}"
    _buckets.store_by_order(_shop(spark, root), database, work_folder(spark, "order-buckets"))
    return _buckets.rows_per_order(_buckets.read_by_order(spark, database))
