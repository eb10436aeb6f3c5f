"""Accounts merged into persons, cash timelines and categories bought together."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, sales, timeline
from shoplens.operators.revenue import order_net_revenue_collapsed
from shoplens.sources.tables import read_shop

from shop_builder import T0, d, frames, golden, golden_rows


def test_accounts_merge_along_chains_and_busy_addresses(spark):
    people = [(i, "x", f" A{i // 2}@example.test" if i % 2 else f"a{i // 2}@Example.test ", "x", T0, T0) for i in range(1, 41)]
    # A later version links each pair to the next.
    people += [(i, "x", f"a{i // 2 + 1}@example.test", "x", T0, T0) for i in range(1, 40, 2)]
    people += [(i, "x", "shared@example.test", "x", T0, T0) for i in range(1000, 4000)]
    people += [(i, "x", e, "x", T0, T0) for i, e in ((5000, None), (5001, None), (5002, " "), (5003, ""))]
    order = golden_rows()["shop_orders"][0]
    orders = [(1, 7, *order[2:]), (2, 40, *order[2:]), (2, 40, *order[2:]), (3, 2500, *order[2:]), (4, 9999, *order[2:])]
    got = {r["customer_id"]: tuple(r)[1:] for r in
           customers.merge_customer_accounts(frames(spark, customers=people, shop_orders=orders)).collect()}
    assert len(got) == 40 + 3000 + 4
    assert {got[i] for i in range(1, 41)} == {(1, 40, 2)}
    assert {got[i] for i in range(1000, 4000)} == {(1000, 3000, 1)}
    assert all(got[i] == (i, 1, 0) for i in range(5000, 5004))


@pytest.mark.parametrize("rows_per_range", [50, 2_000_000])
def test_running_net_of_a_busy_customer(spark, data_dir, scratch, rows_per_range):
    rng = random.Random(1)
    rows = golden_rows()
    order, pay, back = rows["shop_orders"][0], rows["payments"][0], rows["order_returns"][0]
    orders = [(i, 1 if i % 3 else i, *order[2:]) for i in range(1, 301)]
    times = [T0.replace(day=x) for x in range(1, 20)]
    payments = [(i, rng.randrange(1, 310), "card", rng.choice(["captured", "authorized", "failed"]), d(f"{rng.randrange(9999)}.25"),
                 rng.choice(times), None, T0) for i in range(1, 400)]
    returns = [(i, rng.randrange(1, 310), "rejected", rng.choice(times), "x", d("3.50"), T0) for i in range(1, 90)]
    t = frames(spark, shop_orders=orders + orders[:9], payments=payments + payments[:9], order_returns=returns)
    owner = {o[0]: o[1] for o in orders}
    moves = [(owner[p[1]], p[5], "payment", p[0], p[1], p[4]) for p in payments if p[3] != "failed" and p[1] in owner]
    moves += [(owner[r[1]], r[3], "refund", r[0], r[1], -r[5]) for r in returns if r[1] in owner]
    net, expected = defaultdict(lambda: d("0")), set()
    for m in sorted(moves):
        net[m[0]] += m[5]
        expected.add((m[0], m[2], m[3], m[4], m[5], net[m[0]]))
    timeline.store_timeline(timeline.customer_cash_timeline(t, rows_per_range), f"{scratch}/t")
    stored = timeline.read_timeline(spark, f"{scratch}/t")
    assert {(r[0], *r[2:]) for r in stored.collect()} == expected
    assert stored.count() == len(expected)
    one = timeline.read_timeline(spark, f"{scratch}/t", 1)
    assert {(r[0], *r[2:]) for r in one.collect()} == {e for e in expected if e[0] == 1}
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(customer_bucket" in plan
    revenue = {r[0]: r[1] for r in order_net_revenue_collapsed(t).groupBy("customer_id").agg({"net_revenue": "sum"}).collect()}
    assert {k: v for k, v in revenue.items() if k in net} == dict(net)


def test_categories_bought_together(spark):
    rng = random.Random(3)
    rows = golden_rows()
    categories = [(i, name, T0) for i, name in enumerate(["b", "B", "b ", "é", "b", "solo"])]
    products = [(i, i if i < 6 else 99, f"s{i}", "x", d("1"), d("1"), True, T0, T0) for i in range(7)]
    orders = [(i, 1, T0, "completed" if i % 5 else "cancelled", *rows["shop_orders"][0][4:]) for i in range(60)]
    lines = [(k, rng.randrange(62), min(int(rng.expovariate(0.5)), 6), 1, d("1"), d("0"), T0) for k in range(200)]
    t = frames(spark, categories=categories, products=products, shop_orders=orders + orders[:4], order_items=lines + lines[:9])
    held = defaultdict(set)
    for _, order, product, *_ in lines:
        if order < 60 and order % 5 and product < 6:
            held[order].add(categories[product][1])
    alone, both = Counter(), Counter()
    for found in held.values():
        alone.update(found)
        both.update(combinations(sorted(found), 2))
    got = {(r[0], r[1]): tuple(r)[2:5] for r in sales.category_cross_sell(t).collect()}
    assert got == {(a, b): (n, alone[a], alone[b]) for (a, b), n in both.items()}
    for r in sales.category_cross_sell(t).collect():
        assert r["lift"] == pytest.approx(r["orders_both"] * len(held) / r["orders_a"] / r["orders_b"])


def test_margin_under_more_returns(spark):
    # Garden sells 18 + 10 with cost 15 and has one refund of 18 in two orders; Audio has no return.
    got = {r["category_name"]: tuple(r)[1:] for r in sales.margin_sensitivity(golden(spark)).collect()}
    assert got["Garden"] == (d("28.00"), d("13.00"), d("18.00"), 2, 1, d("-17.86"), d("0.72"), d("-20.43"))
    assert got["Audio"][3:5] == (3, 0) and got["Audio"][6:] == (None, None)
    level = sales.margin_sensitivity(golden(spark), rise=0).filter("stressed_margin_pct is not null")
    assert level.filter("stressed_margin_pct <> net_margin_pct or extra_refunds <> 0").count() == 0


def _brier(rows, score):
    return sum((score(r) - r["bought"]) ** 2 for r in rows) / len(rows)


def test_propensity_beats_one_score_for_all(spark, data_dir):
    t = read_shop(spark, f"{data_dir}/sf0.01")
    rows = customers.repeat_purchase_propensity(t).collect()
    assert all(0 <= r["score"] <= 1 and r["orders_before"] > 0 for r in rows)
    assert len({r["customer_id"] for r in rows}) == len(rows)
    earlier = customers.repeat_purchase_propensity(t, customers.DEFAULT_PROPENSITY_DATE - dt.timedelta(days=30)).collect()
    constant = sum(r["bought"] for r in earlier) / len(earlier)
    assert _brier(rows, lambda r: r["score"]) <= 0.97 * _brier(rows, lambda r: constant)


def test_later_orders_never_change_a_propensity(spark, data_dir):
    t = read_shop(spark, f"{data_dir}/sf0.001")
    known = t.with_tables(shop_orders=t.shop_orders.filter(F.col("order_date") < F.lit(customers.DEFAULT_PROPENSITY_DATE)))
    with_later, without = ({r["customer_id"]: r["score"] for r in customers.repeat_purchase_propensity(x).collect()}
                           for x in (t, known))
    assert with_later == without
    assert customers.repeat_purchase_propensity(frames(spark)).count() == 0
