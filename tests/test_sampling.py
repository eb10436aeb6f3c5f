"""Exact, repeatable samples and seeded labels."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplens.operators.ledger import PAYMENT_METHOD_WEIGHTS, assign_weighted, sample_exact, sample_per_group


def test_sample_exact_size_and_repeatability(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "order_id")
    a = sample_exact(df, "order_id", 0.06, 42, rows_per_range=400)
    b = sample_exact(df.repartition(7), "order_id", 0.06, 42, rows_per_range=1_000_000)
    got_a = sorted(r[0] for r in a.collect())
    got_b = sorted(r[0] for r in b.collect())
    assert len(got_a) == math.floor(5003 * 0.06) == 300
    assert got_a == got_b and len(set(got_a)) == len(got_a)
    other = sorted(r[0] for r in sample_exact(df, "order_id", 0.06, 7).collect())
    assert other != got_a


def test_sample_exact_empty_when_floor_is_zero(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "order_id")
    assert sample_exact(df, "order_id", 0.06, 42).count() == 0


def test_sample_per_group(spark):
    rows = [(g, g * 100 + i) for g in range(50) for i in range(g % 6 + 1)]
    df = spark.createDataFrame(rows, "order_id long, order_item_id long")
    picked = sample_per_group(df, "order_id", "order_item_id", 3, 42)
    counts = {r["order_id"]: r["count"] for r in picked.groupBy("order_id").count().collect()}
    assert all(counts[g] == min(3, g % 6 + 1) for g in range(50))
    again = sample_per_group(df.repartition(5), "order_id", "order_item_id", 3, 42)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, again.collect()))


def test_weighted_labels_follow_weights(spark):
    n = 20000
    df = spark.range(0, n).withColumnRenamed("id", "order_id")
    labelled = assign_weighted(df, "order_id", PAYMENT_METHOD_WEIGHTS, 42, "method")
    shares = {r["method"]: r["count"] / n for r in labelled.groupBy("method").count().collect()}
    for name, w in PAYMENT_METHOD_WEIGHTS:
        assert abs(shares[name] - w) <= 2 / math.sqrt(n)
    again = assign_weighted(df.repartition(3), "order_id", PAYMENT_METHOD_WEIGHTS, 42, "method")
    assert labelled.exceptAll(again).count() == 0
    assert labelled.filter(F.col("method").isNull()).count() == 0
