"""Data-quality counts and set-based validation of the schema's rules.

Parquet and CSV enforce no constraint, so every rule of the data model is a
job: not-null, primary key, unique, foreign key, range, enumeration, the
line-discount rule and the completed-orders rule for returns.  Checks count
distinct rows: an extract's exact copies are one row.  Rows that break a rule
are found first, by a filter or by their key alone, and only those are
compared whole to remove copies.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.customers import current_customers
from shoplens.schema import (
    COMPLETED,
    ENUMS,
    FOREIGN_KEYS,
    GOOD_PAYMENT_STATUSES,
    NON_NEGATIVE,
    POSITIVE,
    PRIMARY_KEYS,
    SCHEMAS,
    TABLE_ORDER,
    UNIQUE_COLUMNS,
    required_columns,
)
from shoplens.sources.tables import ShopTables

OVERPAY_TOLERANCE = Decimal("0.01")


def _count_row(name: str, df: DataFrame, condition: Column | None = None) -> DataFrame:
    """A one-row frame holding the number of rows of df (matching condition)."""
    agg = F.count("*") if condition is None else F.count_if(condition)
    return df.agg(agg.cast("bigint").alias(name))


# --- the four counts ---------------------------------------------------------

def orphan_orders(t: ShopTables) -> DataFrame:
    """Distinct orders whose customer matches no customer (any version).

    Orders are counted per customer before the join, so a busy customer is one row there."""
    per_customer = t.orders_once().groupBy("customer_id").agg(F.count("*").alias("orders"))
    unknown = per_customer.join(t.customers.select("customer_id"), "customer_id", "left_anti")
    return unknown.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orphan_orders"))


def orphan_items(t: ShopTables) -> DataFrame:
    """Distinct lines missing their order, their product, or both (counted once).

    Only distinct products meet the catalogue; lines then meet the few unknown ones."""
    orders = t.shop_orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    unknown = (t.order_items.select("product_id").distinct()
               .join(t.products.select("product_id"), "product_id", "left_anti")
               .select(F.col("product_id").alias("unknown_product"), F.lit(True).alias("no_product")))
    flagged = (t.lines_once().select("order_item_id", "order_id", "product_id")
               .join(orders, "order_id", "left")
               .join(unknown, F.col("product_id").eqNullSafe(F.col("unknown_product")), "left"))
    return _count_row("orphan_items", flagged,
                      F.col("has_order").isNull() | F.col("no_product").isNotNull())


def bad_returns(t: ShopTables) -> DataFrame:
    """Returns whose order exists with a non-null status other than 'completed'."""
    not_completed = t.shop_orders.filter(
        F.col("status").isNotNull() & (F.col("status") != COMPLETED)).select("order_id")
    hits = t.returns_once().join(not_completed, "order_id", "left_semi")
    return _count_row("bad_returns", hits)


def overpaid_pairs(t: ShopTables, tolerance: Decimal = OVERPAY_TOLERANCE) -> DataFrame:
    """(return, payment) pairs of one order where refund > paid + tolerance.

    Payments of every status count.  The join is on order id; an order has a
    handful of payments and returns, so the pairs stay per order.
    """
    rets = t.returns_once().select("return_id", "order_id", "refund_amount")
    pays = t.payments_once().select("payment_id", "order_id", "paid_amount")
    return (rets.join(pays, "order_id", "inner")
            .filter(F.col("refund_amount") > F.col("paid_amount") + F.lit(tolerance))
            .select("return_id", "payment_id", "order_id", "refund_amount", "paid_amount"))


def refund_overpaid(t: ShopTables, tolerance: Decimal = OVERPAY_TOLERANCE) -> DataFrame:
    """Number of (return, payment) pairs whose refund exceeds paid + tolerance."""
    return _count_row("refund_overpaid", overpaid_pairs(t, tolerance))


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row frames, no column in two of them, into one row.

    The frames are stacked and folded by a global aggregate, so no join of
    unrelated frames is planned.
    """
    names = [c for p in parts for c in p.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def data_quality_report(t: ShopTables) -> DataFrame:
    """The four counts in one row."""
    return one_row([orphan_orders(t), orphan_items(t), bad_returns(t), refund_overpaid(t)])


# --- per-rule listings ---------------------------------------------------------

def _tables(t: ShopTables) -> dict[str, DataFrame]:
    return t.as_dict()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies removed (all columns equal, nulls equal to nulls)."""
    return df.distinct()


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def null_violations(t: ShopTables) -> DataFrame:
    """Per (table, required column) with nulls: distinct rows holding a null."""
    parts = []
    for name, df in _tables(t).items():
        cols = required_columns(name)
        broken = distinct_rows(df.filter(_any([F.col(c).isNull() for c in cols])))
        counts = broken.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    out = reduce(DataFrame.unionByName, parts)
    return out.filter(F.col("null_rows") > 0).select(
        "table_name", "column_name", F.col("null_rows").cast("bigint").alias("null_rows"))


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Per value of ``col`` that is null or held by several rows: row_count
    and distinct_rows.

    Values are counted on the column alone; only rows of those found are
    compared whole."""
    found = (df.groupBy(col).agg(F.count("*").alias("__n"))
             .filter(F.col(col).isNull() | (F.col("__n") > 1)).select(F.col(col).alias("__value")))
    rows = df.join(found, F.col(col).eqNullSafe(F.col("__value")), "left_semi")
    return (rows.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
            .groupBy(col).agg(F.sum("__copies").cast("bigint").alias("row_count"),
                              F.count("*").cast("bigint").alias("distinct_rows")))


def primary_key_violations(t: ShopTables) -> DataFrame:
    """Per (table, key value) that is null or held by more than one row:
    rows (copies included) and distinct rows among them."""
    return reduce(DataFrame.unionByName, [
        repeated_values(df, PRIMARY_KEYS[name]).select(
            F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).cast("bigint").alias("key_value"),
            "row_count", "distinct_rows")
        for name, df in _tables(t).items()])


def unique_violations(t: ShopTables) -> DataFrame:
    """Values of unique columns shared by several distinct rows.  For
    customers only current versions count."""
    parts = []
    for table, col in UNIQUE_COLUMNS:
        rows = current_customers(t.customers).drop("versions") if table == "customers" else getattr(t, table)
        shared = (repeated_values(rows.filter(F.col(col).isNotNull()), col)
                  .filter(F.col("distinct_rows") > 1))
        parts.append(shared.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("shared_value"),
            F.col("distinct_rows").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(t: ShopTables) -> DataFrame:
    """Per (child table, column, missing id): distinct child rows whose
    non-null reference matches no parent key.

    Distinct references meet the parents; rows are read again only for the
    missing ones."""
    tables = _tables(t)
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        missing = (tables[child].select(col).filter(F.col(col).isNotNull()).distinct()
                   .join(tables[parent].select(F.col(key).alias(col)), col, "left_anti"))
        orphans = distinct_rows(tables[child].join(missing, col, "left_semi"))
        parts.append(orphans.groupBy(col).agg(F.count("*").alias("row_count")).select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("bigint").alias("missing_id"),
            F.col("row_count").cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def _range_rules() -> list[tuple[str, str, str]]:
    rules = [(tb, c, "non_negative") for tb, c in NON_NEGATIVE]
    rules += [(tb, c, "positive") for tb, c in POSITIVE]
    order = {name: i for i, name in enumerate(TABLE_ORDER)}
    return sorted(rules, key=lambda r: order[r[0]])


def _breaks_range(col: str, kind: str) -> Column:
    c = F.col(col)
    return (c < 0) if kind == "non_negative" else (c <= 0)


def range_violations(t: ShopTables) -> DataFrame:
    """All 13 range rules with the distinct rows breaking each (0 included)."""
    tables = _tables(t)
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, col, kind in _range_rules():
        by_table.setdefault(table, []).append((col, kind))
    for table, rules in by_table.items():
        broken = distinct_rows(tables[table].filter(_any([_breaks_range(c, k) for c, k in rules])))
        counts = broken.agg(*[F.count_if(_breaks_range(c, k)).alias(c) for c, k in rules])
        stack = ", ".join(f"'{c}', `{c}`" for c, _ in rules)
        parts.append(counts.selectExpr(
            f"'{table}' AS table_name", f"stack({len(rules)}, {stack}) AS (column_name, violations)"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("violations").cast("bigint").alias("violations"))


def enum_violations(t: ShopTables) -> DataFrame:
    """Non-null values outside the five enumerations, with distinct rows each."""
    tables = _tables(t)
    parts = []
    for table, col, allowed in ENUMS:
        bad = distinct_rows(tables[table]).filter(
            F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        parts.append(bad.groupBy(col).agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).alias("bad_value"), F.col("row_count").cast("bigint").alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def line_discount_violations(t: ShopTables) -> DataFrame:
    """Distinct lines whose discount exceeds quantity x unit price."""
    gross = F.col("quantity") * F.col("unit_price")
    return (distinct_rows(t.order_items)
            .filter(F.col("discount_amount").isNotNull() & (F.col("discount_amount") > gross))
            .select("order_item_id", "order_id", "quantity", "unit_price", "discount_amount",
                    gross.cast("decimal(38,2)").alias("gross_amount")))


def returns_not_completed(t: ShopTables) -> DataFrame:
    """Returns whose order is missing or whose status is not 'completed'
    (null included)."""
    statuses = t.shop_orders.select("order_id", F.col("status").alias("order_status")).distinct()
    joined = t.returns_once().select("return_id", "order_id").join(statuses, "order_id", "left")
    known = t.shop_orders.select("order_id").distinct().withColumn("exists", F.lit(True))
    joined = joined.join(known, "order_id", "left")
    problem = (F.when(F.col("exists").isNull(), "missing order")
               .when(~F.col("order_status").eqNullSafe(F.lit(COMPLETED)), "not completed"))
    return (joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("return_id", "order_id", "order_status", "problem"))


def order_total_mismatches(t: ShopTables) -> DataFrame:
    """Orders whose stored totals differ from the totals of their lines."""
    from shoplens.operators.ledger import recomputed_totals

    calc = recomputed_totals(t)
    differs = ((F.col("items_subtotal") != F.col("items_subtotal_calc"))
               | (F.col("discount_total") != F.col("discount_total_calc"))
               | (F.col("order_total") != F.col("order_total_calc")))
    return calc.filter(differs).select(
        "order_id", "items_subtotal", "items_subtotal_calc", "discount_total",
        "discount_total_calc", "order_total", "order_total_calc")


def return_refund_line_mismatch(t: ShopTables) -> DataFrame:
    """Returns whose header refund differs from the sum of their lines' refunds."""
    lines = (t.return_lines_once().groupBy("return_id")
             .agg(F.sum("refund_amount").alias("lines_refund"), F.count("*").alias("lines")))
    joined = t.returns_once().select("return_id", "refund_amount").join(lines, "return_id", "left")
    lines_refund = F.coalesce(F.col("lines_refund"), F.lit(Decimal("0.00"))).cast("decimal(38,2)")
    return (joined.select("return_id", "refund_amount", lines_refund.alias("lines_refund"),
                          F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))
            .withColumn("difference",
                        (F.col("refund_amount") - F.col("lines_refund")).cast("decimal(38,2)"))
            .filter(F.col("difference") != 0))


def multiple_good_payments(t: ShopTables) -> DataFrame:
    """Orders holding two or more distinct good payments."""
    good = t.payments_once().filter(F.col("status").isin(*GOOD_PAYMENT_STATUSES))
    return (good.groupBy("order_id")
            .agg(F.count("*").alias("good_payments"), F.sum("paid_amount").alias("paid_total"))
            .filter(F.col("good_payments") >= 2)
            .select("order_id", F.col("good_payments").cast("bigint").alias("good_payments"),
                    F.col("paid_total").cast("decimal(38,2)").alias("paid_total")))


def duplicate_deliveries(t: ShopTables) -> DataFrame:
    """Per table: rows, distinct rows and exact copies beyond the first."""
    parts = []
    for name, df in _tables(t).items():
        total = df.agg(F.count("*").alias("row_count"))
        distinct = df.distinct().agg(F.count("*").alias("distinct_rows"))
        parts.append(one_row([total, distinct]).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


# --- validate: every rule, per table ----------------------------------------

def with_shared_flag(df: DataFrame, col: str, flag: str) -> DataFrame:
    """``df`` plus a boolean ``flag``: another row holds the same non-null
    ``col`` value.

    Values held more than once are found by an aggregate, which merges a
    busy value's rows inside each task, and are joined back; adaptive
    execution broadcasts that (usually tiny) set when its size allows.
    """
    shared = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("__n"))
              .filter(F.col("__n") > 1).select(col).withColumn(flag, F.lit(True)))
    return df.join(shared, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def row_rules(table: str) -> list[tuple[str, Column]]:
    """The rules of a table that one row breaks by itself."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in required_columns(table)]
    rules += [(f"range:{col}", _breaks_range(col, kind)) for name, col, kind in _range_rules() if name == table]
    rules += [(f"enum:{col}", ~F.col(col).isin(*allowed)) for name, col, allowed in ENUMS if name == table]
    if table == "order_items":
        rules.append(("line_discount", F.col("discount_amount") > F.col("quantity") * F.col("unit_price")))
    return rules


def _key_rule_names(table: str) -> list[str]:
    return (["primary_key"] + [f"unique:{col}" for name, col in UNIQUE_COLUMNS if name == table]
            + [f"foreign_key:{col}" for child, col, _, _ in FOREIGN_KEYS if child == table]
            + ["returns_completed"] * (table == "order_returns"))


def validate_constraints(t: ShopTables) -> DataFrame:
    """Every schema rule over the eight tables: distinct rows breaking each,
    one row per (table, rule), zeros included.

    Rows that break a rule by themselves are filtered before copies are
    removed; rules on keys add up the listings above."""
    parts = []
    for name, df in _tables(t).items():
        rules = row_rules(name)
        counts = distinct_rows(df.filter(_any([flag for _, flag in rules]))).agg(
            *[F.count_if(flag).alias(f"r{i}") for i, (_, flag) in enumerate(rules)])
        pairs = [f"'{rule}', r{i}" for i, (rule, _) in enumerate(rules)]
        pairs += [f"'{rule}', 0L" for rule in _key_rule_names(name)]
        parts.append(counts.selectExpr(
            f"'{name}' AS table_name", f"stack({len(pairs)}, {', '.join(pairs)}) AS (rule, violations)"))
    parts.append(primary_key_violations(t).filter(F.col("key_value").isNull() | (F.col("distinct_rows") > 1))
                 .select("table_name", F.lit("primary_key").alias("rule"), F.col("distinct_rows").alias("violations")))
    for kind, listing in (("unique:", unique_violations(t)), ("foreign_key:", foreign_key_violations(t))):
        parts.append(listing.select("table_name", F.concat(F.lit(kind), "column_name").alias("rule"),
                                    F.col("row_count").alias("violations")))
    completed = t.shop_orders.filter(F.col("status") == COMPLETED).select("order_id")
    parts.append(distinct_rows(t.order_returns).join(completed, "order_id", "left_anti").select(
        F.lit("order_returns").alias("table_name"), F.lit("returns_completed").alias("rule"),
        F.lit(1).cast("bigint").alias("violations")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "rule")
            .agg(F.sum("violations").cast("bigint").alias("violations")))


# --- quarantine -----------------------------------------------------------------

QUARANTINE_RULES = ("not_null", "quantity", "price", "discount", "order", "product",
                    "duplicate_key")


def classify_lines(t: ShopTables) -> DataFrame:
    """Every distinct order line with the first rule it breaks (null = valid)."""
    cols = SCHEMAS["order_items"].fieldNames()
    lines = distinct_rows(t.order_items)
    orders = t.shop_orders.select("order_id").distinct().withColumn("__order", F.lit(True))
    products = t.products.select("product_id").distinct().withColumn("__product", F.lit(True))
    enriched = (with_shared_flag(lines, "order_item_id", "__key_shared")
                .join(orders, "order_id", "left").join(products, "product_id", "left"))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    rule = (F.when(any_null, "not_null")
            .when(~(F.col("quantity") > 0), "quantity")
            .when((F.col("unit_price") < 0) | (F.col("discount_amount") < 0), "price")
            .when(F.col("discount_amount") > F.col("quantity") * F.col("unit_price"), "discount")
            .when(F.col("__order").isNull(), "order")
            .when(F.col("__product").isNull(), "product")
            .when(F.col("__key_shared"), "duplicate_key"))
    return enriched.select(*cols, rule.alias("rule"))
