"""CSV round trips, snapshot publishing, loading and table maintenance."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, quality, revenue
from shoplens.plans import loading, maintenance, reports
from shoplens.schema import TABLE_ORDER
from shoplens.sources.store import current_snapshot, publish_snapshot, read_current_shop

from shop_builder import T0, d, frames, golden, golden_rows, ts

# Reasons made up for the test: quotes, commas, line breaks, Unicode, spaces,
# an empty string and a null.
ODD_REASONS = ['He said "no", twice', "line one\nline two", "  padded  ", "Größe passt nicht; 破損",
               "", None]


def _returns(spark):
    rows = [(i, 100 + i, "refunded", ts("2025-01-01 10:00:00.123456"), r, d("1.50"),
             ts("2025-01-02 00:00:00.000001")) for i, r in enumerate(ODD_REASONS, start=1)]
    return frames(spark, order_returns=rows).order_returns


def test_snapshots_publish_one_copy(spark, scratch):
    shop = golden(spark)
    publish_snapshot(spark, scratch, shop.as_dict())
    second = publish_snapshot(spark, scratch, shop.as_dict())
    assert current_snapshot(spark, scratch).endswith(os.path.basename(second))
    stored = read_current_shop(spark, scratch)
    assert stored.shop_orders.count() == 5 and stored.order_items.count() == 7


def _write_dataset(shop, folder):
    for name, df in shop.as_dict().items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_load_publishes_only_clean_data(spark, scratch):
    clean_src, dirty_src = os.path.join(scratch, "clean"), os.path.join(scratch, "dirty")
    _write_dataset(golden(spark), clean_src)
    rows = golden_rows()
    orphan = (99, 999, 1, 1, d("1.00"), d("0.00"), T0)
    _write_dataset(golden(spark, order_items=rows["order_items"] + [orphan]), dirty_src)
    report, snap = loading.load_shop_dataset(spark, clean_src, os.path.join(scratch, "out1"))
    assert snap is not None and all(r["loaded"] for r in report.collect())
    report, snap = loading.load_shop_dataset(spark, dirty_src, os.path.join(scratch, "out2"))
    got = {r["table_name"]: r for r in report.collect()}
    assert snap is None and not any(r["loaded"] for r in got.values())
    assert got["order_items"]["violations"] == 1 and got["order_items"]["max_id"] == 99
    assert current_snapshot(spark, os.path.join(scratch, "out2")) is None


def test_load_fails_before_reading_when_a_table_is_missing(spark, scratch):
    for name, df in golden(spark).as_dict().items():
        if name != "return_items":
            df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(Exception):
        loading.open_inputs(spark, scratch)


def test_delete_cascade(spark):
    shop = golden(spark)
    ids = spark.createDataFrame([(1,)], "order_id long")
    left = maintenance.delete_orders(shop, ids)
    assert left.shop_orders.count() == 4
    assert left.order_items.filter(F.col("order_id") == 1).count() == 0
    assert left.payments.filter(F.col("order_id") == 1).count() == 0
    assert left.order_returns.count() == 0 and left.return_items.count() == 0
    fk = [r for r in quality.foreign_key_violations(left).collect()]
    assert fk == []


def test_upsert_equals_full_recompute(spark):
    shop = golden(spark)
    cut = F.lit(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    early = shop.with_tables(shop_orders=shop.shop_orders.filter(F.col("created_at") < cut))
    batch = shop.shop_orders.filter(F.col("created_at") >= cut)
    stored = revenue.monthly_kpis(early)
    once = maintenance.upsert_monthly_kpis(stored, shop, batch)
    twice = maintenance.upsert_monthly_kpis(once, shop, batch)
    full = revenue.monthly_kpis(shop)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))


def test_apply_defaults_keeps_explicit_nulls(spark):
    batch = _returns(spark).drop("status", "refund_amount", "created_at")
    out = maintenance.apply_defaults(batch, "order_returns").collect()
    assert {r["status"] for r in out} == {"requested"}
    assert {r["refund_amount"] for r in out} == {D("0.00")}
    assert sum(r["reason"] is None for r in out) == 1


def test_assign_ids_continue_after_high_water(spark):
    existing = spark.createDataFrame([(5,), (9,)], "payment_id long")
    new = spark.createDataFrame([(3, "b"), (1, "a"), (2, None)], "k long, s string")
    got = sorted((r["payment_id"], r["k"]) for r in
                 maintenance.assign_ids(new, existing, "payment_id", [("k", True)]).collect())
    assert got == [(10, 1), (11, 2), (12, 3)]


def test_customer_history_merge(spark):
    v1 = [(1, "A", "a@example.test", "X", T0, ts("2024-01-01 00:00:00")),
          (2, "B", "b@example.test", "Y", T0, ts("2024-01-01 00:00:00"))]
    v2 = [(1, "A", "a2@example.test", "Z", T0, ts("2024-06-01 00:00:00"))]
    schema = "customer_id long, full_name string, email string, city string, created_at timestamp, updated_at timestamp"
    history = customers.customer_history(spark.createDataFrame(v1, schema))
    merged = maintenance.merge_customer_history(history, spark.createDataFrame(v2, schema))
    full = customers.customer_history(spark.createDataFrame(v1 + v2, schema))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    current = merged.filter("is_current").collect()
    assert sorted(r["customer_id"] for r in current) == [1, 2]


def test_current_customers_is_idempotent(spark):
    schema = "customer_id long, full_name string, email string, city string, created_at timestamp, updated_at timestamp"
    rows = [(1, "A", "a@example.test", "X", T0, ts("2024-01-01 00:00:00")),
            (1, "A", "a2@example.test", "Z", T0, ts("2024-06-01 00:00:00"))]
    first = customers.current_customers(spark.createDataFrame(rows, schema))
    again = customers.current_customers(first.drop("versions"))
    assert [r["email"] for r in first.collect()] == ["a2@example.test"]
    assert sorted(map(tuple, first.drop("versions").collect())) == \
        sorted(map(tuple, again.drop("versions").collect()))


def test_quarantine_covers_the_distinct_input(spark):
    rows = golden_rows()
    items = rows["order_items"] + [rows["order_items"][0],
                                   (50, 1, 1, 0, d("1.00"), d("0.00"), T0),
                                   (51, 1, 1, 1, d("1.00"), d("5.00"), T0)]
    shop = golden(spark, order_items=items)
    out = {r["order_item_id"]: r["rule"] for r in quality.classify_lines(shop).collect()}
    assert len(out) == 9 and out[50] == "quantity" and out[51] == "discount"
    assert sum(v is None for v in out.values()) == 7


def test_run_all_reports_writes_every_report(spark, scratch):
    src = os.path.join(scratch, "src")
    _write_dataset(golden(spark), src)
    counts = {r["report"]: r["row_count"] for r in
              reports.run_all_reports(spark, src, os.path.join(scratch, "out")).collect()}
    assert set(counts) == set(reports.REPORTS)
    assert counts["monthly_kpis"] == 3 and counts["headline_kpis"] == 1
    assert all(os.path.isdir(os.path.join(scratch, "out", n)) for n in counts)


def test_register_views(spark):
    names = reports.register_views(spark, golden(spark))
    assert set(names) == {*TABLE_ORDER, "v_order_net_revenue"}
    assert spark.sql("SELECT COUNT(*) FROM v_order_net_revenue").first()[0] == 5
