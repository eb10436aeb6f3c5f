"""Batches checked against a key index break the rules that a full validation finds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.quality import validate_constraints
from shoplens.plans.arrivals import find_entries, index_stored_tables, validate_arriving_batch
from shoplens.sources.tables import ShopTables, read_shop

from shop_builder import T0, d, frames, golden, golden_rows

LATER = T0 + dt.timedelta(days=1)


def _found(df) -> dict[tuple, int]:
    return {(r["table_name"], r["rule"], r["row_id"]): r["violations"] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_add_up_to_full_validation(spark, data_dir, scratch, folder):
    """One batch of everything matches the full validation.  Cut in two, the
    second half finds what the single batch found for its rows."""
    t = read_shop(spark, f"{data_dir}/{folder}")
    whole = validate_arriving_batch(spark, os.path.join(scratch, "a"), t)
    sums = {(r[0], r[1]): r[2] for r in whole.groupBy("table_name", "rule").sum("violations").collect()}
    assert sums == {(r[0], r[1]): r[2] for r in validate_constraints(t).collect() if r[2]}

    # Rows that share their first column stay together, so ids tell the halves apart.
    late = {name: F.coalesce(F.pmod(F.xxhash64(df.columns[0]), F.lit(4)) == 0, F.lit(False))
            for name, df in t.as_dict().items()}
    index = os.path.join(scratch, "b")
    index_stored_tables(ShopTables(**{n: df.filter(~late[n]) for n, df in t.as_dict().items()}), index, 1000)
    got = validate_arriving_batch(
        spark, index, ShopTables(**{n: df.filter(late[n]) for n, df in t.as_dict().items()}), 1000)
    want = whole.filter(F.pmod(F.xxhash64("row_id"), F.lit(4)) == 0)
    assert _found(got) == _found(want)


def test_clashes_with_stored_rows_and_newer_versions(spark, scratch):
    rows, index = golden_rows(), os.path.join(scratch, "keys")
    index_stored_tables(golden(spark), index)
    batch = frames(
        spark,
        customers=[
            # Customer 1 gives up its email, which 7 may take; 8 takes that of 2, who keeps it.
            (1, "Customer 1", "new@example.test", "Springfield", T0, LATER),
            (7, "Customer 7", "c1@example.test", "Springfield", T0, LATER),
            (8, "Customer 8", "c2@example.test", "Springfield", T0, LATER),
            # An older version than the stored one doesn't count, though its email clashes.
            (3, "Customer 3", "c4@example.test", "Springfield", T0, T0 - dt.timedelta(days=1))],
        order_items=[rows["order_items"][0],                       # a copy of a stored line
                     (2, 1, 99, 1, d("1.00"), d("3.00"), LATER)],  # another line under a stored id
        order_returns=[(5, 4, "refunded", LATER, "Late", d("1.00"), LATER),
                       (6, 1, "refunded", LATER, "Again", d("1.00"), LATER)])
    want = {("customers", "unique:email", 8): 1, ("customers", "primary_key", 1): 1,
            ("customers", "primary_key", 3): 1, ("order_items", "primary_key", 2): 1,
            ("order_items", "foreign_key:product_id", 2): 1, ("order_items", "line_discount", 2): 1,
            ("order_returns", "returns_completed", 5): 1, ("order_returns", "unique:order_id", 6): 1}
    assert _found(validate_arriving_batch(spark, index, batch)) == want
    # A rerun after a crash finds the same, and the next batch meets this one.
    assert _found(validate_arriving_batch(spark, index, batch)) == want
    following = frames(spark, customers=[(9, "Customer 9", "new@example.test", "Springfield", T0, LATER)],
                       shop_orders=[(50, 7, *rows["shop_orders"][0][2:])])
    assert _found(validate_arriving_batch(spark, index, following)) == {("customers", "unique:email", 9): 1}


def test_an_empty_batch_and_a_missing_index(spark, scratch):
    assert _found(validate_arriving_batch(spark, os.path.join(scratch, "none"), frames(spark))) == {}


def test_only_touched_folders_are_read(spark, scratch):
    index = os.path.join(scratch, "keys")
    index_stored_tables(golden(spark), index, ids_per_folder=2)
    wanted = spark.createDataFrame([("shop_orders.order_id", 2, "5")], "key_name string, folder bigint, value string")
    found = find_entries(spark, index, wanted)
    assert [r["value"] for r in found.collect()] == ["5"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "folder" in plan.split("PartitionFilters: [")[1].split("]")[0]
