"""Line pricing and returns built from requests, worked out by hand."""

from __future__ import annotations

from shoplens.operators import ledger

from shop_builder import T0, d, golden

PRICE_REQUEST = ("order_item_id long, order_id long, product_id long, quantity int, price_part decimal(14,2), "
                 "price_whole decimal(14,2), discount_part decimal(14,2), discount_whole decimal(38,2)")


def test_lines_are_priced_from_exact_ratios(spark):
    t = golden(spark)
    requests = spark.createDataFrame([
        (1, 1, 1, 2, d("1"), d("3"), d("1"), d("7")),        # 100 / 3 = 33.33; 66.66 / 7 = 9.52
        (2, 1, 3, -4, d("20"), d("20"), d("5"), d("10")),    # a negative gross amount has no discount
        (3, 2, 2, 100, d("10"), d("10"), d("9"), d("3")),    # a discount is at most the gross amount
        (4, 2, 2, 1, d("10"), d("0"), d("1"), d("0")),       # ratios without a whole count 0
        (5, 3, 2, 500, d("9.99"), d("10"), d("4995"), d("0.01")),
        (6, 3, 2, 3, d("10"), d("10"), d("-2"), d("30")),
        (7, 99, 2, 1, d("1"), d("1"), d("0"), d("1")),       # unknown order
        (8, 1, 99, 1, d("1"), d("1"), d("0"), d("1")),       # unknown product
    ], PRICE_REQUEST)
    got = {r["order_item_id"]: (r["unit_price"], r["discount_amount"])
           for r in ledger.price_lines(requests, t.products, t.shop_orders).collect()}
    assert got == {1: (d("33.33"), d("9.52")), 2: (d("20.00"), d("0.00")), 3: (d("10.00"), d("1000.00")),
                   4: (d("0.00"), d("0.00")), 5: (d("9.99"), d("4995.00")), 6: (d("10.00"), d("0.00"))}


def test_returns_are_built_from_their_requests(spark):
    t = golden(spark)
    requests = spark.createDataFrame([
        (10, 5, T0, "first", d("30.00"), d("205.00")),
        (11, 5, T0, "second return of the order", d("500.00"), d("205.00")),
        (12, 1, T0, "names a line of another order only", d("5.00"), d("123.00")),
        (13, 1, T0, "asks less than nothing", d("-5.00"), d("123.00")),
        (14, 2, T0, "more than was paid", d("60.00"), d("40.00")),
    ], "return_id long, order_id long, return_date timestamp, reason string, asked decimal(14,2), paid decimal(14,2)")
    lines = spark.createDataFrame([
        (1, 10, 6, 1), (2, 10, 7, 9), (3, 10, 6, 2),    # line 6 is named twice: the first stands
        (4, 11, 6, 0), (5, 12, 6, 1), (6, 13, 1, 1), (7, 14, 3, 2), (8, 77, 1, 1),
    ], "return_item_id long, return_id long, order_item_id long, quantity int")
    headers, built = ledger.build_returns(requests, lines, t.order_items)
    assert {r["return_id"]: r["header_refund"] for r in headers.collect()} == {
        10: d("30.00"), 11: d("180.00"), 13: d("0.00"), 14: d("40.00")}
    # 30 over net values 180 and 20 is 27 and 3; at most one of line 7 was sold.
    assert {tuple(r) for r in built.collect()} == {
        (1, 10, 6, 1, d("27.00")), (2, 10, 7, 1, d("3.00")), (4, 11, 6, 1, d("180.00")), (6, 13, 1, 1, d("0.00")),
        (7, 14, 3, 2, d("40.00"))}
