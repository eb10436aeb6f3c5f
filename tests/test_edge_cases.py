"""Edge cases of the revenue view, checks and ledger rules on small built shops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplens.functions import exact_quotient
from shoplens.operators import customers, ledger, quality, revenue, sales
from shoplens.operators.customers import rfm_scores

from shop_builder import T0, d, frames, golden, golden_rows, ts


def _net(df):
    return sorted(r["net_revenue"] for r in df.filter(F.col("order_id") == 1).collect())


def test_two_good_payments_multiply_view_rows(spark):
    rows = golden_rows()
    hour = dt.timedelta(hours=1)
    when = ts("2024-11-10 12:00:00") + hour
    payments = [p for p in rows["payments"] if p[1] != 1] + [
        (10, 1, "card", "captured", d("100.00"), when, "TXN-A", when),
        (11, 1, "wallet", "captured", d("23.00"), when, "TXN-B", when)]
    shop = golden(spark, payments=payments)
    assert _net(revenue.order_net_revenue(shop)) == [D("5.00"), D("82.00")]
    assert _net(revenue.order_net_revenue_collapsed(shop)) == [D("105.00")]
    kpis = {r["month"]: r for r in revenue.monthly_kpis(shop).collect()}
    nov = kpis[dt.date(2024, 11, 1)]
    assert nov["completed_orders"] == 3 and nov["net_revenue"] == D("87.00")


def test_rejected_return_still_counts_and_refunded_payment_pays_nothing(spark):
    rows = golden_rows()
    rejected = [(1, 1, "rejected", *rows["order_returns"][0][3:])]
    assert _net(revenue.order_net_revenue(golden(spark, order_returns=rejected))) == [D("105.00")]
    refunded = [(1, 1, "card", "refunded", *rows["payments"][0][4:])] + rows["payments"][1:]
    assert _net(revenue.order_net_revenue(golden(spark, payments=refunded))) == [D("-18.00")]


def test_overpaid_tolerance(spark):
    rows = golden_rows()
    head = rows["order_returns"][0]
    for refund, expected in (("123.01", 0), ("123.02", 1)):
        shop = golden(spark, order_returns=[(*head[:5], d(refund), head[6])])
        assert quality.refund_overpaid(shop).collect()[0]["refund_overpaid"] == expected


def test_line_missing_order_and_product_counts_once(spark):
    rows = golden_rows()
    stray = (99, 999, 999, 1, d("1.00"), d("0.00"), T0)
    shop = golden(spark, order_items=rows["order_items"] + [stray, stray])
    assert quality.orphan_items(shop).collect()[0]["orphan_items"] == 1


def test_return_of_missing_order(spark):
    rows = golden_rows()
    stray = (7, 777, "requested", T0, "Defective", d("1.00"), T0)
    shop = golden(spark, order_returns=rows["order_returns"] + [stray])
    assert quality.bad_returns(shop).collect()[0]["bad_returns"] == 0
    got = [(r["return_id"], r["problem"]) for r in quality.returns_not_completed(shop).collect()]
    assert got == [(7, "missing order")]


def test_fully_discounted_category_has_no_margin(spark):
    rows = golden_rows()
    items = [(i, o, p, q, u, (q * u if p == 2 else disc), c)
             for (i, o, p, q, u, disc, c) in rows["order_items"]]
    got = {r["category_name"]: r["gross_margin_pct"]
           for r in sales.category_profit(golden(spark, order_items=items)).collect()}
    assert got["Garden"] is None


def test_equal_frequencies_split_by_customer_id(spark):
    custs = [(i, f"Customer {i}", f"c{i}@example.test", "Springfield", T0, T0) for i in range(1, 8)]
    when = ts("2025-01-01 10:00:00")
    orders = [(i, i, when, "completed", "web", d("0.00"), d("0.00"), d("0.00"), d("10.00"), when, when)
              for i in range(1, 8)]
    pays = [(i, i, "card", "captured", d("10.00"), when, f"TXN-{i}", when) for i in range(1, 8)]
    shop = frames(spark, customers=custs, shop_orders=orders, payments=pays)
    got = [r["f_score"] for r in rfm_scores(shop).orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_cohort_keeps_offset_six_and_drops_seven(spark):
    months = [ts(f"2024-{m:02d}-15 00:00:00") for m in (1, 7, 8)]
    orders = [(i, 1, w, "completed", "web", d("0.00"), d("0.00"), d("0.00"), d("1.00"), w, w)
              for i, w in enumerate(months, start=1)]
    shop = frames(spark, shop_orders=orders)
    assert sorted(r["month_index"] for r in customers.cohort_retention(shop).collect()) == [0, 6]


def test_top_products_tie_keeps_lower_id(spark):
    when = ts("2025-01-01 10:00:00")
    cats = [(1, "Audio", T0)]
    prods = [(p, 1, f"SKU-{p}", f"P{p}", d("1.00"), d("2.00"), True, T0, T0) for p in range(1, 23)]
    orders = [(1, 1, when, "completed", "web", d("0.00"), d("0.00"), d("0.00"), d("0.00"), when, when)]
    items = [(p, 1, p, 1, d("2.00"), d("0.00"), when) for p in range(1, 23)]
    shop = frames(spark, categories=cats, products=prods, shop_orders=orders, order_items=items)
    got = [r["product_id"] for r in sales.top_products(shop).collect()]
    assert got == list(range(1, 21))


def test_order_without_lines_totals_its_shipping(spark):
    when = ts("2025-01-01 10:00:00")
    orders = [(1, 1, when, "completed", "web", d("7.50"), d("0.00"), d("0.00"), d("7.50"), when, when)]
    got = ledger.order_totals(frames(spark, shop_orders=orders)).collect()[0]
    assert (got["items_subtotal"], got["discount_total"], got["order_total"]) == \
        (D("0.00"), D("0.00"), D("7.50"))


def test_pro_rata_splits(spark):
    def split(amount, weights):
        df = spark.createDataFrame(
            [(1, i, D(amount), D(w)) for i, w in enumerate(weights)],
            "g int, i int, amount decimal(14,2), w decimal(38,2)")
        out = ledger.allocate_pro_rata(df, "g", "amount", "w", "i")
        return [r["allocated"] for r in out.orderBy("i").collect()]

    assert split("100.00", ["5", "5", "5"]) == [D("33.33"), D("33.33"), D("33.34")]
    assert split("100.00", ["0", "0", "0"]) == [D("33.33"), D("33.33"), D("33.34")]
    assert split("0.01", ["1", "1", "0"]) == [D("0.01"), D("0.01"), D("-0.01")]


def test_exact_quotient(spark):
    df = spark.createDataFrame([(D("2.01"), 2), (D("100.00"), 20001), (D("-0.05"), 2),
                                (D("1.00"), 0)], "n decimal(14,2), k int")
    got = [r[0] for r in df.select(exact_quotient("n", "k", 2, num_scale=2)).collect()]
    assert got == [D("1.01"), D("0.00"), D("-0.03"), None]


def test_empty_tables(spark):
    shop = frames(spark)
    assert revenue.monthly_kpis(shop).count() == 0
    assert sales.category_profit(shop).count() == 0
    r = quality.data_quality_report(shop).collect()
    assert [tuple(x) for x in r] == [(0, 0, 0, 0)]


def test_collapsed_payments_count_each_order_once(spark):
    rows = golden_rows()
    when = ts("2024-11-10 13:00:00")
    payments = [p for p in rows["payments"] if p[1] != 1] + [
        (10, 1, "card", "captured", d("100.00"), when, "TXN-A", when),
        (11, 1, "wallet", "captured", d("23.00"), when, "TXN-B", when)]
    shop = golden(spark, payments=payments)
    kpis = {r["month"]: r for r in revenue.monthly_kpis(shop, collapse_payments=True).collect()}
    nov = kpis[dt.date(2024, 11, 1)]
    assert nov["completed_orders"] == 2 and nov["net_revenue"] == D("105.00")
    scores = {r["customer_id"]: r["monetary"]
              for r in rfm_scores(shop, collapse_payments=True).collect()}
    assert scores[1] == D("170.00")
    assert {r["customer_id"]: r["monetary"] for r in rfm_scores(shop).collect()}[1] == D("152.00")


def test_key_high_water(spark):
    from shoplens.plans.maintenance import key_high_water

    got = {r["table_name"]: r["max_id"] for r in key_high_water(golden(spark)).collect()}
    assert got["shop_orders"] == 5 and got["order_items"] == 7 and got["payments"] == 5
