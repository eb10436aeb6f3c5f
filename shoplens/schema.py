"""Declared schemas and the rules of the shop's data model.

Money is ``decimal(14,2)``, ids are 64-bit, times are UTC timestamps.  The
rules below (required columns, keys, references, ranges, enumerations) are
the ones the loaders and validators enforce; Parquet and CSV enforce none
of them on their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)

_TS = T.TimestampType()
_ID = T.LongType()
_STR = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _ID),
        ("full_name", _STR),
        ("email", _STR),
        ("city", _STR),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "categories": _struct(
        ("category_id", _ID),
        ("category_name", _STR),
        ("created_at", _TS),
    ),
    "products": _struct(
        ("product_id", _ID),
        ("category_id", _ID),
        ("sku", _STR),
        ("product_name", _STR),
        ("unit_cost", MONEY),
        ("list_price", MONEY),
        ("is_active", T.BooleanType()),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "shop_orders": _struct(
        ("order_id", _ID),
        ("customer_id", _ID),
        ("order_date", _TS),
        ("status", _STR),
        ("channel", _STR),
        ("shipping_fee", MONEY),
        ("items_subtotal", MONEY),
        ("discount_total", MONEY),
        ("order_total", MONEY),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "order_items": _struct(
        ("order_item_id", _ID),
        ("order_id", _ID),
        ("product_id", _ID),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount_amount", MONEY),
        ("created_at", _TS),
    ),
    "payments": _struct(
        ("payment_id", _ID),
        ("order_id", _ID),
        ("method", _STR),
        ("status", _STR),
        ("paid_amount", MONEY),
        ("paid_at", _TS),
        ("provider_txn_id", _STR),
        ("created_at", _TS),
    ),
    "order_returns": _struct(
        ("return_id", _ID),
        ("order_id", _ID),
        ("status", _STR),
        ("return_date", _TS),
        ("reason", _STR),
        ("refund_amount", MONEY),
        ("created_at", _TS),
    ),
    "return_items": _struct(
        ("return_item_id", _ID),
        ("return_id", _ID),
        ("order_item_id", _ID),
        ("quantity", T.IntegerType()),
        ("refund_amount", MONEY),
    ),
}

# Parents before children: the order in which a load writes tables.
TABLE_ORDER: tuple[str, ...] = (
    "customers",
    "categories",
    "products",
    "shop_orders",
    "order_items",
    "payments",
    "order_returns",
    "return_items",
)

# The primary key of every table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fieldNames()[0] for name in TABLE_ORDER}

# Every column is required except the payment provider's transaction id.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {"payments": frozenset({"provider_txn_id"})}


def required_columns(table: str) -> list[str]:
    """Columns of ``table`` that must not be null."""
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    return [c for c in SCHEMAS[table].fieldNames() if c not in optional]


# Columns whose non-null values must be unique.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "email"),
    ("categories", "category_name"),
    ("products", "sku"),
    ("order_returns", "order_id"),
)

# (child table, child column, parent table, parent key)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("order_returns", "order_id", "shop_orders", "order_id"),
    ("return_items", "return_id", "order_returns", "return_id"),
    ("return_items", "order_item_id", "order_items", "order_item_id"),
)

# Money columns must be >= 0, quantities > 0; a null passes.
NON_NEGATIVE: tuple[tuple[str, str], ...] = (
    ("products", "unit_cost"),
    ("products", "list_price"),
    ("shop_orders", "shipping_fee"),
    ("shop_orders", "items_subtotal"),
    ("shop_orders", "discount_total"),
    ("shop_orders", "order_total"),
    ("order_items", "unit_price"),
    ("order_items", "discount_amount"),
    ("payments", "paid_amount"),
    ("order_returns", "refund_amount"),
    ("return_items", "refund_amount"),
)
POSITIVE: tuple[tuple[str, str], ...] = (
    ("order_items", "quantity"),
    ("return_items", "quantity"),
)

# The five enumerated columns and their allowed values.
ENUMS: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shop_orders", "status", ("completed", "cancelled")),
    ("shop_orders", "channel", ("web", "app")),
    ("payments", "method", ("cod", "card", "wallet")),
    ("payments", "status", ("authorized", "captured", "failed", "refunded")),
    ("order_returns", "status", ("requested", "approved", "rejected", "received", "refunded")),
)

# A payment in one of these states counts as money received.
GOOD_PAYMENT_STATUSES: tuple[str, ...] = ("captured", "authorized")

COMPLETED = "completed"
CANCELLED = "cancelled"
