"""Loading CSV exports that hold bad rows: the good ones are published, the
others set aside with the rule they break."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.quality import row_rules
from shoplens.schema import COMPLETED, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, TABLE_ORDER, UNIQUE_COLUMNS
from shoplens.session import bound_task_sizes, stage, use_shop_calendar
from shoplens.sources.csv import read_csv
from shoplens.sources.store import publish_snapshot
from shoplens.sources.tables import shop_from_frames

PUBLISHED = "published"
OLD_VERSION = "old_version"


def _any(flags: list[Column]) -> Column:
    return reduce(Column.__or__, flags, F.lit(False))


def _first_rule(name: str, rows: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``rule``, the first rule that each breaks by itself, by
    its key or by its parents; only published parents count.

    Keys are judged by themselves.  The keys found broken are few and staged,
    so the rows meet them by a broadcast and stay where they are."""
    kinds: dict[str, list[Column]] = {}
    for rule, broken in row_rules(name):
        kinds.setdefault(rule.split(":")[0], []).append(F.coalesce(broken, F.lit(False)))
    key = PRIMARY_KEYS[name]
    shared = stage(rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                   .filter("__n > 1").select(key, F.lit(True).alias("__shared")))
    flagged, orphaned, unfit = rows.join(shared, key, "left"), [], F.lit(False)
    for child, col, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            fit = F.col("status") == COMPLETED if name == "order_returns" else F.lit(True)
            parents = published[parent].select(F.col(parent_key).alias(col), fit.alias("__fit"))
            # True: the parent is published but unfit; false: it is not published.
            broken = stage(rows.filter(F.col(col).isNotNull()).select(col).distinct().join(parents, col, "left")
                           .filter(~F.coalesce("__fit", F.lit(False)))
                           .select(col, F.col("__fit").isNotNull().alias(f"__{col}")))
            flagged = flagged.join(broken, col, "left")
            orphaned.append(~F.col(f"__{col}"))
            if name == "order_returns":
                unfit = F.col(f"__{col}")
    rule = (F.when(_any(kinds["not_null"]), "not_null")
            .when(F.col("__shared"), "primary_key")
            .when(_any(kinds.get("range", [])), "range")
            .when(_any(kinds.get("enum", [])), "enum")
            .when(_any(kinds.get("line_discount", [])), "line_discount")
            .when(_any(orphaned), "foreign_key")
            .when(unfit, "returns_completed"))
    return flagged.select(*SCHEMAS[name].fieldNames(), rule.alias("rule"))


def _keep_first_of_shared(name: str, rows: DataFrame) -> DataFrame:
    """Of the rows without a rule that share a value of a unique column, all
    but the one with the smallest id break ``unique``."""
    key = PRIMARY_KEYS[name]
    for table, col in UNIQUE_COLUMNS:
        if table == name:
            shared = (rows.filter(F.col("rule").isNull()).groupBy(col)
                      .agg(F.min(key).alias("__first"), F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n"))
            again = F.col("rule").isNull() & (F.col(key) > F.col("__first"))
            rows = (rows.join(shared, col, "left").withColumn("rule", F.when(again, "unique").otherwise(F.col("rule")))
                    .select(*SCHEMAS[name].fieldNames(), "rule"))
    return rows


def classify_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every distinct row of the eight tables with ``rule``: null for rows to
    publish, else the first rule broken, or that a newer version of the
    customer replaces the row.

    Parents are judged first, and a row counts as a parent only if it is
    published itself: a bad order takes its lines, payments and returns
    along.  The distinct rows of each table are staged, since its keys are
    judged apart, and again once judged, since its children read them."""
    judged: dict[str, DataFrame] = {}
    published: dict[str, DataFrame] = {}
    for name in TABLE_ORDER:
        rows = stage(tables[name].distinct())
        replaced = None
        if name == "customers":
            newest = rows.groupBy("customer_id").agg(F.max("updated_at").alias("__newest"))
            versions = rows.join(newest, "customer_id", "left")
            old = F.coalesce(F.col("updated_at") < F.col("__newest"), F.lit(False))
            replaced = versions.filter(old).drop("__newest").withColumn("rule", F.lit(OLD_VERSION))
            rows = versions.filter(~old).drop("__newest")
        result = _first_rule(name, rows, published)
        if any(table == name for table, _ in UNIQUE_COLUMNS):
            result = _keep_first_of_shared(name, stage(result))
        if replaced is not None:
            result = result.unionByName(replaced)
        judged[name] = stage(result)
        published[name] = judged[name].filter(F.col("rule").isNull()).drop("rule")
    return judged


def load_csv_exports(spark: SparkSession, source: str, target: str, multi_line: bool = False) -> DataFrame:
    """Load the headered CSV exports under ``source`` (one folder per table).

    All eight must exist before any is read, and one malformed row fails the
    load with nothing published.  Rows that keep every rule become the new
    dataset under ``target``; the others are stored before it under
    ``target/quarantined``, one table each, with their rule.

    Returns the number of distinct rows per table and outcome: ``published``,
    ``old_version`` or the rule broken."""
    use_shop_calendar(spark)
    bound_task_sizes(spark)
    exports = {name: read_csv(spark, name, os.path.join(source, name), multi_line) for name in TABLE_ORDER}
    judged = classify_tables(exports)
    publish_snapshot(spark, os.path.join(target, "quarantined"),
                     {name: df.filter(F.col("rule").isNotNull()) for name, df in judged.items()})
    publish_snapshot(spark, target, shop_from_frames(
        {name: df.filter(F.col("rule").isNull()) for name, df in judged.items()}).as_dict())
    return reduce(DataFrame.unionByName, [
        df.groupBy(F.coalesce("rule", F.lit(PUBLISHED)).alias("outcome")).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "outcome", "row_count") for name, df in judged.items()])
