"""Orders, lines, payments and returns stored so that joins by order move no rows.

All four tables are cut into the same number of buckets by a hash of
``order_id``.  Spark knows this from the catalog and joins or groups bucket
by bucket, without redistributing either side.  The tables live in a database
of their own; a persistent metastore makes them visible to other sessions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import ShopTables

# Each bucketed table with the column that counts its rows per order.
ORDER_TABLES = {"shop_orders": "order_rows", "order_items": "line_rows", "payments": "payment_rows",
                "order_returns": "return_rows"}
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 8


def bucket_count(largest_table: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets that hold about ``rows_per_bucket`` rows of the largest table: a
    power of two, so that stores of different sizes still join bucket by bucket."""
    wanted = max(MIN_BUCKETS, -(-largest_table // rows_per_bucket))
    return 1 << (wanted - 1).bit_length()


def store_by_order(t: ShopTables, database: str, folder: str, buckets: int | None = None) -> None:
    """Store every row of the four tables, repeats included, as tables of the
    new ``database``, whose files lie in ``folder``.

    Rows are dealt to tasks as they are to buckets, so a bucket is one file."""
    spark = t.shop_orders.sparkSession
    tables = {name: t.as_dict()[name] for name in ORDER_TABLES}
    buckets = buckets or bucket_count(max(df.count() for df in tables.values()))
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for name, df in tables.items():
        (df.repartition(buckets, "order_id").write.format("parquet")
         .bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(f"`{database}`.`{name}`"))


def read_by_order(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The stored tables by name."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in ORDER_TABLES}


def rows_per_order(tables: dict[str, DataFrame]) -> DataFrame:
    """Per order id found in any of the tables, its rows in each (0 if none).

    Rows are counted where they lie; one count per order and table is exchanged."""
    counted = [
        df.groupBy("order_id").agg(F.count("*").alias("rows")).select(
            "order_id", *[(F.col("rows") if column == own else F.lit(0).cast("bigint")).alias(column)
                          for column in ORDER_TABLES.values()])
        for own, df in ((ORDER_TABLES[name], df) for name, df in tables.items())]
    return (reduce(DataFrame.unionByName, counted).groupBy("order_id")
            .agg(*[F.sum(column).cast("bigint").alias(column) for column in ORDER_TABLES.values()]))
