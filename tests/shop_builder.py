"""Builds small shop datasets from Python rows for tests.

All names, emails and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from shoplens.schema import SCHEMAS, TABLE_ORDER
from shoplens.sources.tables import ShopTables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> Decimal:
    return Decimal(text)


def frames(spark: SparkSession, **rows: list[tuple]) -> ShopTables:
    """A ShopTables bundle; tables not given are empty."""
    out = {}
    for name in TABLE_ORDER:
        out[name] = spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
    return ShopTables(**out)


T0 = ts("2023-01-01 00:00:00")


def golden_rows() -> dict[str, list[tuple]]:
    """Five orders of four customers over two categories and three products.

    Lines sell at list price with 5.00 shipping.  Order 1 has a 18.00 return
    on its Garden line; order 3's payment failed; order 4 is cancelled.
    """
    customers = [(i, f"Customer {i}", f"c{i}@example.test", "Springfield", T0, T0)
                 for i in (1, 2, 3, 4)]
    categories = [(1, "Audio", T0), (2, "Garden", T0)]
    products = [
        (1, 1, "SKU-1", "Speaker", d("60.00"), d("100.00"), True, T0, T0),
        (2, 2, "SKU-2", "Trowel", d("5.00"), d("10.00"), True, T0, T0),
        (3, 1, "SKU-3", "Cable", d("15.00"), d("20.00"), True, T0, T0),
    ]
    when = {1: ts("2024-11-10 12:00:00"), 2: ts("2025-01-05 12:00:00"),
            3: ts("2024-11-30 23:59:59"), 4: ts("2024-12-01 00:00:00"),
            5: ts("2025-01-20 12:00:00")}
    orders = [
        (1, 1, when[1], "completed", "web", d("5.00"), d("120.00"), d("2.00"), d("123.00"), when[1], when[1]),
        (2, 1, when[2], "completed", "app", d("5.00"), d("60.00"), d("0.00"), d("65.00"), when[2], when[2]),
        (3, 2, when[3], "completed", "app", d("5.00"), d("10.00"), d("0.00"), d("15.00"), when[3], when[3]),
        (4, 2, when[4], "cancelled", "web", d("5.00"), d("100.00"), d("0.00"), d("105.00"), when[4], when[4]),
        (5, 3, when[5], "completed", "web", d("5.00"), d("220.00"), d("20.00"), d("205.00"), when[5], when[5]),
    ]
    items = [
        (1, 1, 1, 1, d("100.00"), d("0.00"), when[1]),
        (2, 1, 2, 2, d("10.00"), d("2.00"), when[1]),
        (3, 2, 3, 3, d("20.00"), d("0.00"), when[2]),
        (4, 3, 2, 1, d("10.00"), d("0.00"), when[3]),
        (5, 4, 1, 1, d("100.00"), d("0.00"), when[4]),
        (6, 5, 1, 2, d("100.00"), d("20.00"), when[5]),
        (7, 5, 3, 1, d("20.00"), d("0.00"), when[5]),
    ]
    hour = dt.timedelta(hours=1)
    payments = [
        (1, 1, "card", "captured", d("123.00"), when[1] + hour, "TXN-0000000001", when[1] + hour),
        (2, 2, "cod", "authorized", d("65.00"), when[2] + hour, "TXN-0000000002", when[2] + hour),
        (3, 3, "wallet", "failed", d("0.00"), when[3] + hour, None, when[3] + hour),
        (5, 5, "card", "captured", d("205.00"), when[5] + hour, "TXN-0000000005", when[5] + hour),
    ]
    returns = [(1, 1, "refunded", when[1] + dt.timedelta(days=5), "Wrong size", d("18.00"),
                when[1] + dt.timedelta(days=5))]
    return_items = [(1, 1, 2, 2, d("18.00"))]
    return {"customers": customers, "categories": categories, "products": products,
            "shop_orders": orders, "order_items": items, "payments": payments,
            "order_returns": returns, "return_items": return_items}


def golden(spark: SparkSession, **changes: list[tuple]) -> ShopTables:
    rows = golden_rows()
    rows.update(changes)
    return frames(spark, **rows)
