"""The eight shop tables as one bundle, read with their declared schemas.

Extracts may repeat rows.  For the tables whose rows sharing a key are
always identical copies (orders, order lines, payments), a report that
counts a repeated row once removes copies by key rather than by whole row:
the result is the same and only the key is hashed.  De-duplication is an
aggregate, so copies merge inside each task before the shuffle; a row
delivered a million times costs one row of shuffle per task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schema import COMPLETED, SCHEMAS, TABLE_ORDER
from shoplens.session import bound_task_sizes, use_shop_calendar


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class ShopTables:
    """The shop's eight tables, as stored (repeats included)."""

    customers: DataFrame
    categories: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    order_returns: DataFrame
    return_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changes: DataFrame) -> ShopTables:
        return replace(self, **changes)

    # Distinct rows.  Copies of an order, a line or a payment share their
    # key, and rows sharing that key are identical, so de-duplicating by key
    # keeps exactly the distinct rows.
    def orders_once(self) -> DataFrame:
        return self.shop_orders.dropDuplicates(["order_id"])

    def completed_orders(self, *columns: str) -> DataFrame:
        """These columns of the distinct completed orders, ``order_id`` first."""
        return (self.shop_orders.filter(F.col("status") == COMPLETED)
                .select("order_id", *columns).distinct())

    def lines_once(self) -> DataFrame:
        return self.order_items.dropDuplicates(["order_item_id"])

    def payments_once(self) -> DataFrame:
        return self.payments.dropDuplicates(["payment_id"])

    def returns_once(self) -> DataFrame:
        return self.order_returns.dropDuplicates(["return_id"])

    def return_lines_once(self) -> DataFrame:
        return self.return_items.dropDuplicates(["return_item_id"])


def distinct_by_key(df: DataFrame, key: str, cluster_by: str | None = None) -> DataFrame:
    """Distinct rows of a table whose rows sharing ``key`` are copies.

    ``cluster_by`` names a column that copies also share (such as the order
    of a payment); it is added to the de-duplication key so the rows keep
    it.  Copies merge in map-side partial aggregation before any shuffle, so
    neither a burst of copies nor a busy order lands whole in one task; the
    following join or aggregate on ``cluster_by`` shuffles the de-duplicated
    rows.
    """
    if cluster_by is None or cluster_by == key:
        return df.dropDuplicates([key])
    return df.dropDuplicates([cluster_by, key])


def read_shop(spark: SparkSession, root: str) -> ShopTables:
    """Read the eight tables stored under ``root`` as ``<name>.parquet``."""
    use_shop_calendar(spark)
    bound_task_sizes(spark)
    return ShopTables(**{name: read_table(spark, root, name) for name in TABLE_ORDER})


def shop_from_frames(frames: dict[str, DataFrame]) -> ShopTables:
    """Bundle eight frames, each projected to its declared column order."""
    return ShopTables(**{name: frames[name].select(*SCHEMAS[name].fieldNames())
                         for name in TABLE_ORDER})
