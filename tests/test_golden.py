"""The five-order shop: every report against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from shoplens.operators import customers, quality, revenue, sales, summary
from shoplens.operators.customers import rfm_scores, rfm_segment_summary

from shop_builder import T0, d, golden, golden_rows


@pytest.fixture(scope="module")
def shop(spark):
    return golden(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_order_net_revenue(shop):
    got = rows(revenue.order_net_revenue(shop), "order_id", "net_revenue")
    assert got == [(1, D("105.00")), (2, D("65.00")), (3, D("0.00")), (4, D("0.00")),
                   (5, D("205.00"))]


def test_monthly_kpis(shop):
    got = rows(revenue.monthly_kpis(shop), "month", "completed_orders", "cancelled_orders",
               "cancel_rate_pct", "net_revenue", "aov_net")
    assert got == [
        (dt.date(2024, 11, 1), 2, 0, D("0.00"), D("105.00"), D("52.50")),
        (dt.date(2024, 12, 1), 0, 1, D("100.00"), None, None),
        (dt.date(2025, 1, 1), 2, 0, D("0.00"), D("270.00"), D("135.00")),
    ]


def test_channel_performance(shop):
    got = rows(revenue.channel_performance(shop), "channel", "completed_orders",
               "avg_order_value_net", "cancel_rate_pct")
    assert got == [("app", 2, D("32.50"), D("0.00")), ("web", 2, D("155.00"), D("33.33"))]


def test_category_profit(shop):
    got = rows(sales.category_profit(shop), "category_name", "revenue", "cogs", "gross_profit",
               "gross_margin_pct")
    assert got == [("Audio", D("360.00"), D("240.00"), D("120.00"), D("33.33")),
                   ("Garden", D("28.00"), D("15.00"), D("13.00"), D("46.43"))]


def test_top_products(shop):
    df = sales.top_products(shop)
    got = [(r["product_id"], r["units_sold"], r["revenue"], r["gross_profit"]) for r in df.collect()]
    assert got == [(1, 3, D("280.00"), D("100.00")), (3, 4, D("80.00"), D("20.00")),
                   (2, 3, D("28.00"), D("13.00"))]


def test_category_return_rate_charges_every_category(shop):
    got = rows(sales.category_return_rate(shop), "category_name", "returned_orders",
               "completed_orders", "return_rate_pct")
    assert got == [("Audio", 1, 3, D("33.33")), ("Garden", 1, 2, D("50.00"))]


def test_rfm_scores_and_summary(shop):
    scores = rfm_scores(shop, as_of=dt.date(2025, 2, 1))
    got = rows(scores, "customer_id", "frequency", "monetary", "recency_days", "r_score",
               "f_score", "m_score", "segment")
    # customer 2's only completed order has a failed payment, so it is absent
    assert got == [(1, 2, D("170.00"), 27, 2, 1, 2, "Lost"), (3, 1, D("205.00"), 12, 1, 2, 1, "Lost")]
    summary_rows = rows(rfm_segment_summary(scores), "segment", "customers", "avg_recency_days",
                        "avg_frequency", "avg_monetary")
    assert summary_rows == [("Lost", 2, D("19.5"), D("1.50"), D("187.50"))]


def test_rfm_conventional_mirrors_inverted(shop):
    inv = {r["customer_id"]: r for r in rfm_scores(shop, as_of=dt.date(2025, 2, 1)).collect()}
    conv = rfm_scores(shop, as_of=dt.date(2025, 2, 1), scoring="conventional").collect()
    for r in conv:
        for s in ("r_score", "f_score", "m_score"):
            assert r[s] + inv[r["customer_id"]][s] == 6


def test_cohort_retention(shop):
    got = rows(customers.cohort_retention(shop), "cohort_month", "month_index",
               "cohort_customers", "active_customers", "retention_pct")
    assert got == [(dt.date(2024, 11, 1), 0, 2, 2, D("100.00")),
                   (dt.date(2024, 11, 1), 2, 2, 1, D("50.00")),
                   (dt.date(2025, 1, 1), 0, 1, 1, D("100.00"))]


def test_headline_kpis(shop):
    r = summary.headline_kpis(shop).collect()
    assert len(r) == 1
    assert (r[0]["total_net_revenue"], r[0]["total_gross_profit"], r[0]["gross_margin_pct"],
            r[0]["return_rate_pct"], r[0]["month1_retention_pct"]) == \
        (D("375.00"), D("133.00"), D("34.28"), D("25.00"), None)


def test_category_revenue_share(shop):
    got = rows(sales.category_revenue_share(shop), "category_name", "revenue_share_pct")
    assert got == [("Audio", D("92.78")), ("Garden", D("7.22"))]


def test_quality_counts_are_zero_on_clean_shop(shop):
    r = quality.data_quality_report(shop).collect()[0]
    assert (r["orphan_orders"], r["orphan_items"], r["bad_returns"], r["refund_overpaid"]) == (0, 0, 0, 0)
    bad = [x for x in quality.validate_constraints(shop).collect()
           if x["violations"] and not x["rule"].startswith("not_null:provider")]
    assert bad == []


def test_each_rule_counts_its_distinct_rows(spark):
    rows = golden_rows()
    no_units = (8, 1, 1, 0, d("-1.00"), d("0.00"), T0)
    dirty = golden(
        spark,
        customers=rows["customers"] + [(5, "Customer 5", "c2@example.test", "Springfield", T0, T0)],
        products=rows["products"] + [(4, 77, "SKU-1", "Lamp", d("1.00"), d("2.00"), True, T0, T0)],
        order_items=rows["order_items"] + [no_units, no_units, (7, 999, 3, 1, d("20.00"), d("30.00"), T0)],
        payments=rows["payments"] + [(6, 1, None, "captured", d("1.00"), T0, "TXN-0000000006", T0)],
        order_returns=rows["order_returns"] + [(2, 4, "lost", T0, "Late", d("1.00"), T0),
                                               (3, 1, "refunded", T0, "Late", d("1.00"), T0)])
    got = {(r["table_name"], r["rule"]): r["violations"] for r in quality.validate_constraints(dirty).collect()}
    assert {k: n for k, n in got.items() if n and k[1] != "not_null:provider_txn_id"} == {
        ("customers", "unique:email"): 2,
        ("products", "unique:sku"): 2,
        ("products", "foreign_key:category_id"): 1,
        ("order_items", "range:quantity"): 1,
        ("order_items", "range:unit_price"): 1,
        ("order_items", "line_discount"): 1,
        ("order_items", "primary_key"): 2,
        ("order_items", "foreign_key:order_id"): 1,
        ("payments", "not_null:method"): 1,
        ("order_returns", "enum:status"): 1,
        ("order_returns", "unique:order_id"): 2,
        ("order_returns", "returns_completed"): 1,
    }
