"""Appending orders from another system, with everything that hangs off them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ranking import add_global_ranks
from shoplens.schema import FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS
from shoplens.session import stage
from shoplens.sources.tables import read_table, table_path

# Parents before children, so a reader never meets a line whose order is still missing.
ORDER_TABLES = ("shop_orders", "order_items", "payments", "order_returns", "return_items")


def renumber(batch: dict[str, DataFrame], last_ids: dict[str, int]) -> dict[str, DataFrame]:
    """The distinct rows of the five order tables under new ids.

    Per table, ids continue ``last_ids`` in the order of the old ones, which
    stay in ``old_id``.  References to rows of the batch follow them; others
    stay as they are."""
    done: dict[str, DataFrame] = {}
    for name in ORDER_TABLES:
        key, rows = PRIMARY_KEYS[name], batch[name].distinct()
        for child, col, parent, parent_key in FOREIGN_KEYS:
            if child == name and parent in done:
                moved = done[parent].select(F.col("old_id").alias(col), F.col(parent_key).alias("__new"))
                rows = rows.join(moved, col, "left").withColumn(col, F.coalesce("__new", col)).drop("__new")
        ranked, _ = add_global_ranks(rows, {"__place": [(key, True)]})
        done[name] = stage(ranked.withColumn("old_id", F.col(key)).withColumn(key, F.col("__place") + last_ids[name])
                           .select(*SCHEMAS[name].fieldNames(), "old_id"))
    return done


def append_orders(spark: SparkSession, stored: str, batch: dict[str, DataFrame]) -> DataFrame:
    """Append a batch of orders, lines, payments, returns and returned lines to
    the tables under ``stored``, under ids that continue the stored ones.

    Stored files are never rewritten.  All rows are numbered and staged
    before the first is appended.  Returns one row per appended row:
    table_name, old_id, new_id, parent_id (its order; for a returned line
    its return) and returned_line_id (the order line of a returned line)."""
    last = {name: read_table(spark, stored, name).agg(F.max(PRIMARY_KEYS[name])).first()[0] or 0 for name in ORDER_TABLES}
    rows = renumber(batch, last)
    for name in ORDER_TABLES:
        rows[name].drop("old_id").write.mode("append").parquet(table_path(stored, name))
    parents = {"shop_orders": F.lit(None), "return_items": F.col("return_id")}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "old_id", F.col(PRIMARY_KEYS[name]).alias("new_id"),
                  parents.get(name, F.col("order_id")).cast("bigint").alias("parent_id"),
                  (F.col("order_item_id") if name == "return_items" else F.lit(None)).cast("bigint").alias("returned_line_id"))
        for name, df in rows.items()])
