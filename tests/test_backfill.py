"""Appending orders of another system under new ids."""

from __future__ import annotations

from shoplens.plans.backfill import ORDER_TABLES, append_orders
from shoplens.sources.store import write_table
from shoplens.sources.tables import read_table

from shop_builder import d, frames, golden, golden_rows


def test_ids_continue_and_references_follow(spark, scratch):
    stored = golden(spark).as_dict()
    for name in ORDER_TABLES:
        write_table(stored[name], scratch, name)
    rows = golden_rows()
    batch = {
        "shop_orders": [(70, *rows["shop_orders"][0][1:]), (3, *rows["shop_orders"][1][1:])] * 2,
        "order_items": [(9, 70, *rows["order_items"][0][2:]), (1, 3, *rows["order_items"][0][2:]), (2, 55, *rows["order_items"][0][2:])],
        "payments": [(4, 3, *rows["payments"][0][2:])],
        "order_returns": [(8, 70, *rows["order_returns"][0][2:])],
        "return_items": [(1, 8, 9, 1, d("1.00")), (2, 8, 6, 1, d("1.00"))],
    }
    got = append_orders(spark, scratch, frames(spark, **batch).as_dict())
    assert {tuple(r) for r in got.collect()} == {
        ("shop_orders", 3, 6, None, None), ("shop_orders", 70, 7, None, None),
        ("order_items", 1, 8, 6, None), ("order_items", 2, 9, 55, None), ("order_items", 9, 10, 7, None),
        ("payments", 4, 6, 6, None), ("order_returns", 8, 2, 7, None),
        # Line 6 isn't part of the batch, so the reference to it stays.
        ("return_items", 1, 2, 2, 10), ("return_items", 2, 3, 2, 6)}
    for name in ORDER_TABLES:
        after = read_table(spark, scratch, name)
        assert stored[name].exceptAll(after).count() == 0
        assert after.count() == stored[name].count() + len(set(batch[name]))


def test_the_first_batch_starts_at_one(spark, scratch):
    empty = frames(spark).as_dict()
    for name in ORDER_TABLES:
        write_table(empty[name], scratch, name)
    got = append_orders(spark, scratch, golden(spark).as_dict())
    assert {(r["old_id"], r["new_id"]) for r in got.filter("table_name = 'payments'").collect()} == {(1, 1), (2, 2), (3, 3), (5, 4)}
