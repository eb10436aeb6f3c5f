"""Checking an arriving batch against everything stored, by keys alone.

Rules on keys (primary keys, unique columns, references) depend on stored
rows.  A key index keeps what they need of each stored row: its keys and a
mark by which exact copies are told from other rows.  The index is cut into
folders by key, ids by range, so a batch reads the folders its keys fall into
and never the stored tables.  Checked batches join the index; adding a batch
again only repeats entries, so a job that failed half-way can be rerun.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import row_rules
from shoplens.schema import COMPLETED, FOREIGN_KEYS, PRIMARY_KEYS, TABLE_ORDER, UNIQUE_COLUMNS
from shoplens.session import stage
from shoplens.sources.tables import ShopTables

# Ids of one range share a folder; texts are dealt to folders by hash.
IDS_PER_FOLDER = 50_000_000
TEXT_FOLDERS = 64

# mark: two hashes of the whole row.  customer_id and updated_at are kept for
# customers' keys, completed for orders' keys.
ENTRY_SCHEMA = ("value string, mark struct<a: bigint, b: bigint>, customer_id bigint, updated_at timestamp, "
                "completed boolean, key_name string, folder bigint")
TEXT_KEYS = {"customers.email", "categories.category_name", "products.sku"}


def _own_keys(table: str) -> list[tuple[str, str]]:
    columns = [PRIMARY_KEYS[table]] + [column for name, column in UNIQUE_COLUMNS if name == table]
    return [(f"{table}.{column}", column) for column in columns]


def _references(table: str) -> list[tuple[str, str]]:
    return [(f"{parent}.{key}", column) for child, column, parent, key in FOREIGN_KEYS if child == table]


def _folder(key_name: str, column: str, ids_per_folder: int) -> Column:
    if key_name in TEXT_KEYS:
        return F.pmod(F.xxhash64(column), F.lit(TEXT_FOLDERS))
    return F.floor(F.col(column) / ids_per_folder).cast("bigint")


def marked_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with a mark that is equal for copies only (128 bits of hash)."""
    # Hashes skip nulls, so each column also says whether it is null.
    parts = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return df.distinct().withColumn("mark", F.struct(
        F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b")))


def _keys(rows: DataFrame, table: str, keys: list[tuple[str, str]], ids_per_folder: int) -> DataFrame:
    """The non-null values of ``keys`` in marked rows, as index entries."""
    values = F.array(*[F.struct(F.lit(key_name).alias("key_name"), _folder(key_name, c, ids_per_folder).alias("folder"),
                                F.col(c).cast("string").alias("value")) for key_name, c in keys])
    is_customer = table == "customers"
    return rows.select(
        F.explode(values).alias("key"), "mark",
        (F.col("customer_id") if is_customer else F.lit(None)).cast("bigint").alias("customer_id"),
        (F.col("updated_at") if is_customer else F.lit(None)).cast("timestamp").alias("updated_at"),
        (F.col("status").eqNullSafe(COMPLETED) if table == "shop_orders" else F.lit(None)).cast("boolean")
        .alias("completed")).filter(F.col("key.value").isNotNull()).select(
        "key.value", "mark", "customer_id", "updated_at", "completed", "key.key_name", "key.folder")


def add_to_index(batch: dict[str, DataFrame], index: str, ids_per_folder: int = IDS_PER_FOLDER) -> None:
    """Add the keys of marked rows, by table name, to the index stored at ``index``."""
    entries = reduce(DataFrame.unionByName, [_keys(rows, name, _own_keys(name), ids_per_folder)
                                             for name, rows in batch.items()])
    (entries.repartitionByRange("key_name", "folder", "value").sortWithinPartitions("key_name", "folder", "value")
     .write.mode("append").partitionBy("key_name", "folder").parquet(index))


def index_stored_tables(t: ShopTables, index: str, ids_per_folder: int = IDS_PER_FOLDER) -> None:
    """Index tables that were stored before batches are checked."""
    add_to_index({name: marked_rows(df) for name, df in t.as_dict().items()}, index, ids_per_folder)


def find_entries(spark: SparkSession, index: str, wanted: DataFrame) -> DataFrame:
    """Index entries of the wanted keys (key_name, folder, value).

    The driver learns which folders are touched, at most as many as there are."""
    try:
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(index)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY_SCHEMA)
    touched = wanted.groupBy("key_name").agg(F.collect_set("folder").alias("folders")).collect()
    in_folders = reduce(Column.__or__, [(F.col("key_name") == row["key_name"]) & F.col("folder").isin(row["folders"])
                                        for row in touched], F.lit(False))
    return entries.filter(in_folders).join(wanted.select("key_name", "value").distinct(), ["key_name", "value"],
                                           "left_semi")


def _values(entries: DataFrame, key_name: str) -> DataFrame:
    return entries.filter(F.col("key_name") == key_name)


def _shared_emails(spark: SparkSession, index: str, known: DataFrame, customers: DataFrame,
                   ids_per_folder: int) -> DataFrame:
    """Customers whose current version came with the batch and whose email
    another customer's current version holds."""
    key, email = "customers.customer_id", "customers.email"
    latest = customers.groupBy("customer_id").agg(F.max_by("email", "updated_at").alias("email"),
                                                  F.max("updated_at").alias("updated_at"))
    newest_known = _values(known, key).groupBy("customer_id").agg(F.max("updated_at").alias("known_at"))
    current = (latest.join(newest_known, "customer_id", "left")
               .filter(F.col("email").isNotNull()
                       & (F.col("known_at").isNull() | (F.col("known_at") <= F.col("updated_at"))))
               .select("customer_id", "email", F.lit(True).alias("arrived")))
    # Stored versions with these emails count if nothing newer is known of their customers.
    rivals = (_values(known, email).select("customer_id", F.col("value").alias("email"), "updated_at").distinct())
    wanted = rivals.select("customer_id").distinct().select(
        F.lit(key).alias("key_name"), _folder(key, "customer_id", ids_per_folder).alias("folder"),
        F.col("customer_id").cast("string").alias("value"))
    versions = (find_entries(spark, index, wanted).select("customer_id", "updated_at")
                .unionByName(customers.select("customer_id", "updated_at")))
    newest = versions.groupBy("customer_id").agg(F.max("updated_at").alias("updated_at"))
    holders = current.unionByName(rivals.join(newest, ["customer_id", "updated_at"], "left_semi")
                                  .select("customer_id", "email", F.lit(False).alias("arrived")))
    shared = (holders.groupBy("email").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
              .filter(F.col("first") != F.col("last")).select("email"))
    return current.join(shared, "email", "left_semi").select("customer_id")


def batch_violations(spark: SparkSession, index: str, batch: dict[str, DataFrame],
                     ids_per_folder: int = IDS_PER_FOLDER) -> DataFrame:
    """Per table, rule and first-column id: distinct rows of the batch that
    break the rule among all stored and arriving rows.  ``batch`` holds
    marked rows by table name."""
    wanted = reduce(DataFrame.unionByName, [
        _keys(rows, name, _own_keys(name) + _references(name), ids_per_folder)
        for name, rows in batch.items()]).select("key_name", "folder", "value").distinct()
    known = stage(find_entries(spark, index, stage(wanted)))

    found = []

    def report(table: str, rule: Column | str, rows: DataFrame) -> None:
        rule = F.lit(rule) if isinstance(rule, str) else rule
        found.append(rows.select(F.lit(table).alias("table_name"), rule.alias("rule"),
                                 F.col(PRIMARY_KEYS[table]).alias("row_id")))

    for table, rows in batch.items():
        key = PRIMARY_KEYS[table]
        broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in row_rules(table)]))
        report(table, F.col("rule"), rows.select(key, F.explode(broken).alias("rule")))
        report(table, "primary_key", rows.filter(F.col(key).isNull()))
        for key_name, column in _own_keys(table):
            rule = "primary_key" if column == key else f"unique:{column}"
            if key_name == "customers.email":
                report(table, rule, _shared_emails(spark, index, known, rows, ids_per_folder))
                continue
            marks = (rows.select(F.col(column).cast("string").alias("value"), "mark")
                     .unionByName(_values(known, key_name).select("value", "mark")))
            shared = (marks.groupBy("value").agg(F.min("mark").alias("first"), F.max("mark").alias("last"))
                      .filter(F.col("first") != F.col("last")).select("value"))
            report(table, rule, rows.join(shared, F.col(column).cast("string") == F.col("value"), "left_semi"))
        for key_name, column in _references(table):
            parent, parent_key = key_name.split(".")
            parents = (batch[parent].select(F.col(parent_key).cast("string").alias("value"))
                       .unionByName(_values(known, key_name).select("value")))
            missing = (rows.filter(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
                       .distinct().join(parents, "value", "left_anti"))
            report(table, f"foreign_key:{column}",
                   rows.join(missing, F.col(column).cast("string") == F.col("value"), "left_semi"))
    completed = (batch["shop_orders"].filter(F.col("status") == COMPLETED)
                 .select(F.col("order_id").cast("string").alias("value"))
                 .unionByName(_values(known, "shop_orders.order_id").filter("completed").select("value")))
    report("order_returns", "returns_completed", batch["order_returns"].join(
        completed, F.col("order_id").cast("string") == F.col("value"), "left_anti"))
    return (reduce(DataFrame.unionByName, found).groupBy("table_name", "rule", "row_id")
            .agg(F.count("*").cast("bigint").alias("violations")))


def validate_arriving_batch(spark: SparkSession, index: str, batch: ShopTables,
                            ids_per_folder: int = IDS_PER_FOLDER) -> DataFrame:
    """Report the rules that the batch's rows break, then index the batch, so
    that the next one is checked against it too."""
    tables = batch.as_dict()
    rows = {name: stage(marked_rows(tables[name])) for name in TABLE_ORDER}
    violations = stage(batch_violations(spark, index, rows, ids_per_folder))
    add_to_index(rows, index, ids_per_folder)
    return violations
