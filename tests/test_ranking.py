"""Distributed global ranks equal a single-window row_number and ntile."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import add_global_ranks, global_rank, ntile_of_rank


@pytest.fixture(scope="module")
def values(spark):
    # heavy ties in v, some nulls, a unique id to make the order total
    rows = [(i, (i * 7919) % 13 if i % 11 else None, D(i % 5) / 4) for i in range(1, 2001)]
    return spark.createDataFrame(rows, "id long, v int, m decimal(10,2)")


@pytest.mark.parametrize("rows_per_range", [1_000_000, 150, 7])
def test_ranks_match_row_number(spark, values, rows_per_range):
    orders = {"r_asc": [("v", True), ("id", True)], "r_desc": [("m", False), ("v", False), ("id", True)]}
    ranked, n = add_global_ranks(values, orders, rows_per_range=rows_per_range)
    assert n == 2000
    w1 = Window.orderBy(F.col("v").asc_nulls_first(), "id")
    w2 = Window.orderBy(F.col("m").desc_nulls_last(), F.col("v").desc_nulls_last(), "id")
    expected = values.select("id", F.row_number().over(w1).alias("e1"),
                             F.row_number().over(w2).alias("e2"))
    bad = ranked.join(expected, "id").filter((F.col("r_asc") != F.col("e1")) | (F.col("r_desc") != F.col("e2")))
    assert bad.count() == 0
    assert ranked.count() == 2000


@pytest.mark.parametrize("n", list(range(1, 40)) + [1999])
def test_ntile_formula(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    got = df.select(ntile_of_rank(F.col("rank"), n, 5).alias("b"),
                    F.ntile(5).over(Window.orderBy("rank")).alias("e"))
    assert got.filter(F.col("b") != F.col("e")).count() == 0


def test_keep_ranks_up_to(spark, values):
    ranked, _ = add_global_ranks(values, {"r": [("id", True)]}, rows_per_range=100,
                                 keep_ranks_up_to=lambda n: n // 10)
    assert sorted(r["id"] for r in ranked.collect()) == list(range(1, 201))


@pytest.mark.parametrize("name", ["__place", "__range", "__start"])
def test_rank_of_many_ranges_under_any_name(spark, values, name):
    ranked = global_rank(values, [("id", True)], name, rows_per_range=150)
    assert ranked.columns == [*values.columns, name]
    assert ranked.filter(F.col(name) != F.col("id")).count() == 0
