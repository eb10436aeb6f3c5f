"""Streaming jobs: rows landed in waves, with copies and late rows, end in
the same results as the batch reports, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from shoplens.operators import quality, revenue, sales
from shoplens.streaming import common, ingest, live_reports
from shoplens.streaming.common import latest_version, write_version

from shop_builder import d, golden, golden_rows, ts


def _land(spark, rows, table, folder, name):
    from shoplens.schema import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(os.path.join(folder, name))


def _waves(rows):
    """First and second half of rows in created_at order, the first row of
    the first half delivered again in the second."""
    half = max(1, len(rows) // 2)
    return rows[:half], rows[half:] + rows[:1]


def test_ingest_drops_copies_and_resumes(spark, scratch):
    rows = golden_rows()["shop_orders"]
    first, second = _waves(rows)
    landing, target, ckpt = (os.path.join(scratch, x) for x in ("landing", "orders", "ckpt"))
    _land(spark, first, "shop_orders", landing, "w1")
    out1 = ingest.ingest_stream(spark, os.path.join(landing, "*"), "shop_orders", "order_id",
                                target, ckpt)
    assert sorted(r["order_id"] for r in out1.collect()) == sorted(r[0] for r in first)
    _land(spark, second, "shop_orders", landing, "w2")
    out2 = ingest.ingest_stream(spark, os.path.join(landing, "*"), "shop_orders", "order_id",
                                target, ckpt)
    assert sorted(r["order_id"] for r in out2.collect()) == [1, 2, 3, 4, 5]


def test_micro_batches_are_limited_by_size_not_by_files(spark, scratch, monkeypatch):
    landing, batches = os.path.join(scratch, "landing"), []
    for i, row in enumerate(golden_rows()["payments"]):
        _land(spark, [row], "payments", landing, f"w{i}")

    def run(name):
        batches.clear()
        out = ingest.ingest_stream(spark, os.path.join(landing, "*"), "payments", "payment_id", os.path.join(scratch, name),
                                   os.path.join(scratch, f"{name}-ckpt"), after_batch=lambda batch: batches.append(batch.count()))
        return out.count()

    stored = run("small-files")
    assert len(batches) == 1 and stored == batches[0]
    monkeypatch.setattr(common, "BATCH_BYTES", 1)
    assert run("large-files") == stored
    assert len(batches) > 1 and sum(batches) == stored


def test_daily_payments_counts_late_rows_once(spark, scratch):
    rows = golden_rows()["payments"]
    late_at = ts("2025-03-01 00:00:00")
    late = (9, 2, "card", "captured", d("1.00"), ts("2024-11-10 13:00:00"), "TXN-9", late_at)
    landing = os.path.join(scratch, "landing")
    _land(spark, rows[:2], "payments", landing, "w1")
    _land(spark, rows[2:] + rows[:1] + [late], "payments", landing, "w2")
    out = live_reports.daily_payments(spark, os.path.join(landing, "*"), os.path.join(scratch, "daily"),
                                      os.path.join(scratch, "ckpt"))
    got = {r["paid_day"]: (r["good_payments"], r["paid_total"], r["failed_payments"]) for r in out.collect()}
    assert got[dt.date(2024, 11, 10)] == (2, D("124.00"), 0)
    assert got[dt.date(2025, 1, 5)] == (1, D("65.00"), 0)
    assert dt.date(2024, 12, 1) not in got


def test_monthly_kpis_stream_matches_batch(spark, scratch):
    rows = golden_rows()
    tables = ("shop_orders", "payments", "order_returns")
    landing = {t: os.path.join(scratch, "landing", t) for t in tables}
    # payments land before their orders, returns last
    _land(spark, rows["payments"], "payments", landing["payments"], "w1")
    _land(spark, rows["shop_orders"][:2], "shop_orders", landing["shop_orders"], "w1")

    def run():
        return live_reports.monthly_kpis_stream(
            spark, {t: os.path.join(p, "*") for t, p in landing.items()},
            os.path.join(scratch, "kpis"), os.path.join(scratch, "ckpt"))

    run()
    _land(spark, rows["shop_orders"][2:] + rows["shop_orders"][:1], "shop_orders",
          landing["shop_orders"], "w2")
    _land(spark, rows["order_returns"], "order_returns", landing["order_returns"], "w2")
    out = run()
    expected = revenue.monthly_kpis(golden(spark))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_refund_alerts_match_batch_pairs(spark, scratch):
    rows = golden_rows()
    head = rows["order_returns"][0]
    returns = [(*head[:5], d("200.00"), head[6])]
    tables = ("order_returns", "payments")
    landing = {t: os.path.join(scratch, "landing", t) for t in tables}
    _land(spark, returns, "order_returns", landing["order_returns"], "w1")
    _land(spark, rows["payments"][:1], "payments", landing["payments"], "w1")
    args = ({t: os.path.join(p, "*") for t, p in landing.items()}, os.path.join(scratch, "alerts"),
            os.path.join(scratch, "ckpt"))
    live_reports.refund_overpaid_alerts(spark, *args)
    extra = (20, 1, "card", "failed", d("0.00"), ts("2024-11-10 12:30:00"), None, ts("2024-11-10 12:30:00"))
    _land(spark, rows["payments"][:1] + [extra], "payments", landing["payments"], "w2")
    out = live_reports.refund_overpaid_alerts(spark, *args)
    shop = golden(spark, order_returns=returns, payments=rows["payments"] + [extra])
    expected = quality.overpaid_pairs(shop)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    assert out.count() == 2


def test_category_margin_alerts_match_batch(spark, scratch):
    rows = golden_rows()
    shop = golden(spark)
    tables = ("order_items", "shop_orders")
    landing = {t: os.path.join(scratch, "landing", t) for t in tables}
    # lines of orders 1-3 land with every order; the rest come later, with a copy
    _land(spark, rows["order_items"][:4], "order_items", landing["order_items"], "w1")
    _land(spark, rows["shop_orders"], "shop_orders", landing["shop_orders"], "w1")
    args = ({t: os.path.join(p, "*") for t, p in landing.items()}, shop.products, shop.categories,
            os.path.join(scratch, "margins"), os.path.join(scratch, "ckpt"))
    live_reports.category_margin_alerts(spark, *args, target_pct=40)
    _land(spark, rows["order_items"][4:] + rows["order_items"][:1], "order_items",
          landing["order_items"], "w2")
    out = live_reports.category_margin_alerts(spark, *args, target_pct=40)
    batch = sales.category_margin_monthly(shop, target=40)
    expected = batch.filter("below_target").drop("below_target")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    assert out.count() > 0


def test_late_rows_large_ids_and_early_payments(spark, scratch):
    """Payments land alone first, with ids beyond 2^53; one arrives months late."""
    rows = golden_rows()
    big = 2 ** 53
    pay = lambda i, at, amount: (i, 1, "card", "captured", d(amount), ts("2024-11-10 13:00:00"), f"TXN-{i}", ts(at))
    early = [pay(big, "2025-06-01 00:00:00", "1.00"), pay(big + 1, "2025-06-01 00:00:00", "1.00")]
    late = [pay(big + 2, "2024-11-10 13:00:00", "1.00")]
    tables = ("shop_orders", "payments")
    landing = {t: os.path.join(scratch, "landing", t) for t in tables}
    os.makedirs(landing["shop_orders"])
    _land(spark, early, "payments", landing["payments"], "w1")
    daily = (os.path.join(landing["payments"], "*"), os.path.join(scratch, "daily"), os.path.join(scratch, "d-ckpt"))
    kpis = ({"payments": os.path.join(landing["payments"], "*")}, os.path.join(scratch, "kpis"),
            os.path.join(scratch, "k-ckpt"))
    live_reports.daily_payments(spark, *daily)
    assert live_reports.monthly_kpis_stream(spark, *kpis).count() == 0
    _land(spark, late, "payments", landing["payments"], "w2")
    _land(spark, rows["shop_orders"], "shop_orders", landing["shop_orders"], "w1")
    assert live_reports.daily_payments(spark, *daily).first()["good_payments"] == 3
    kpis[0]["shop_orders"] = os.path.join(landing["shop_orders"], "*")
    got = live_reports.monthly_kpis_stream(spark, *kpis)
    expected = revenue.monthly_kpis(golden(spark, payments=early + late, order_returns=[]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_half_written_version_is_ignored(spark, scratch):
    first = spark.createDataFrame([(1,)], "n int")
    write_version(first, scratch)
    os.makedirs(os.path.join(scratch, "version-half-written"))
    assert latest_version(spark, scratch).collect() == first.collect()
    write_version(first.limit(0), scratch)
    assert latest_version(spark, scratch).count() == 0


def test_margin_alerts_follow_the_current_cost(spark, scratch):
    rows, shop = golden_rows(), golden(spark)
    tables = ("order_items", "shop_orders")
    landing = {t: os.path.join(scratch, "landing", t) for t in tables}
    for t in tables:
        _land(spark, rows[t], t, landing[t], "w1")
    run = lambda products: live_reports.category_margin_alerts(
        spark, {t: os.path.join(p, "*") for t, p in landing.items()}, products, shop.categories,
        os.path.join(scratch, "margins"), os.path.join(scratch, "ckpt"))
    run(shop.products.limit(0))
    dearer = shop.products.withColumn("unit_cost", (shop.products.list_price * 2).cast("decimal(14,2)"))
    expected = sales.category_margin_monthly(shop.with_tables(products=dearer)).filter("below_target")
    got = run(dearer)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.drop("below_target").collect()))
    assert got.count() > 0


def test_one_refresh_serves_all_micro_batches_and_survives_a_crash(spark, scratch, monkeypatch):
    tables = ("shop_orders", "payments", "order_returns")
    shop = golden(spark)
    for name in tables:
        for part in range(2):
            getattr(shop, name).write.parquet(os.path.join(scratch, name, f"wave-{part}"))
    args = (spark, {n: os.path.join(scratch, n, "*") for n in tables}, os.path.join(scratch, "kpis"),
            os.path.join(scratch, "checkpoint"), 1)
    upsert, calls = live_reports.upsert_monthly_kpis, []

    def fails_first(*given):
        calls.append(given)
        if len(calls) == 1:
            raise RuntimeError("stopped by the test")
        return upsert(*given)

    monkeypatch.setattr(live_reports, "upsert_monthly_kpis", fails_first)
    with pytest.raises(RuntimeError):
        live_reports.monthly_kpis_stream(*args)
    got = live_reports.monthly_kpis_stream(*args)
    assert len(calls) == 2
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, revenue.monthly_kpis(shop).collect()))
    live_reports.monthly_kpis_stream(*args)
    assert len(calls) == 2
