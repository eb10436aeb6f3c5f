"""Orders stored in buckets: joins by order move no rows, and rows come back as they were."""

from __future__ import annotations

import itertools
import os
import uuid

import pytest

from shoplens.sources.buckets import ORDER_TABLES, bucket_count, read_by_order, rows_per_order, store_by_order
from shoplens.sources.tables import read_shop

from shop_builder import golden, golden_rows


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    shop, database = read_shop(spark, f"{data_dir}/sf0.001"), f"test_{uuid.uuid4().hex}"
    store_by_order(shop, database, str(tmp_path_factory.mktemp("buckets") / "db"))
    return shop, read_by_order(spark, database)


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_of_any_two_tables_have_no_exchange(stored, no_broadcast):
    shop, tables = stored
    for a, b in itertools.combinations(ORDER_TABLES, 2):
        assert "Exchange" not in _plan(tables[a].join(tables[b], "order_id"))
    assert "Exchange" in _plan(shop.shop_orders.join(shop.order_items, "order_id"))


def test_only_counts_per_order_are_exchanged(stored):
    plan = _plan(rows_per_order(stored[1]))
    assert plan.count("Exchange") == 1 and plan.count("Bucketed: true") == 4


def test_stored_rows_are_the_given_rows(stored):
    shop, tables = stored
    for name, df in tables.items():
        given = shop.as_dict()[name]
        assert df.columns == given.columns
        assert df.exceptAll(given).isEmpty() and given.exceptAll(df).isEmpty()


def test_repeats_and_unknown_orders_count(spark, scratch):
    rows = golden_rows()
    shop = golden(spark, shop_orders=rows["shop_orders"] + rows["shop_orders"][:1],
                  payments=[(9, 77, *rows["payments"][0][2:])] * 2, order_returns=[], order_items=rows["order_items"][:3])
    database = f"test_{uuid.uuid4().hex}"
    store_by_order(shop, database, os.path.join(scratch, "db"), buckets=4)
    got = {tuple(r) for r in rows_per_order(read_by_order(spark, database)).collect()}
    assert got == {(1, 2, 2, 0, 0), (2, 1, 1, 0, 0), (3, 1, 0, 0, 0), (4, 1, 0, 0, 0), (5, 1, 0, 0, 0), (77, 0, 0, 2, 0)}


def test_buckets_grow_with_the_rows_in_powers_of_two():
    assert [bucket_count(n, 100) for n in (0, 800, 801, 5000)] == [8, 8, 16, 64]
