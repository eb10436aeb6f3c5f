"""Exact global ranks and equal-count buckets without a single partition.

``row_number()`` or ``ntile()`` over a window with no partitioning moves
every row into one task.  Here Spark range-partitions the rows in the wanted
order and sorts each range, which fixes every row's place in its range; one
count per range then gives the ranks the range starts at.  The number of
ranges grows with the rows, and no row or boundary reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stage

# (column name, ascending).  Ascending puts nulls first and descending puts
# them last, as Spark's ``asc()`` and ``desc()`` do.
OrderSpec = Sequence[tuple[str, bool]]

DEFAULT_ROWS_PER_RANGE = 2_000_000
# monotonically_increasing_id() holds the partition above this bit and the
# row's place in it below.
_PLACE_BITS = 33


def _sort_exprs(order: OrderSpec) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def _with_rank(df: DataFrame, name: str, order: OrderSpec, ranges: int) -> DataFrame:
    sort = _sort_exprs(order)
    if ranges == 1:
        return (df.repartitionByRange(1, *sort).sortWithinPartitions(*sort)
                .withColumn(name, F.monotonically_increasing_id() + 1))
    placed = stage(df.repartitionByRange(ranges, *sort).sortWithinPartitions(*sort)
                   .withColumn("__id", F.monotonically_increasing_id())
                   .withColumns({"__range": F.shiftright("__id", _PLACE_BITS),
                                 "__place": F.col("__id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))})
                   .drop("__id"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("__range").agg(F.count("*").alias("__rows"))
              .select("__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start")))
    # One row per range, so the broadcast holds a few numbers per million rows.
    # The rank may bear a helper column's name, so the result is selected, not dropped down to.
    return (placed.join(F.broadcast(starts), "__range")
            .select(*df.columns, (F.col("__start") + F.col("__place") + 1).alias(name)))


def add_global_ranks(df: DataFrame, orders: dict[str, OrderSpec], *,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                     keep_ranks_up_to: int | Callable[[int], int] | None = None,
                     ) -> tuple[DataFrame, int]:
    """Add one 1-based rank column per entry of ``orders``; returns (frame, n).

    Each order must be total (end in a unique key) so ranks are exact and
    repeatable.  ``keep_ranks_up_to`` drops rows ranked beyond it; it may be a
    function of the row count n.
    """
    ranked = stage(df)
    n = ranked.count()
    if callable(keep_ranks_up_to):
        keep_ranks_up_to = keep_ranks_up_to(n)
    for name, order in orders.items():
        ranked = _with_rank(ranked, name, order, max(1, math.ceil(n / rows_per_range)))
        if keep_ranks_up_to is not None:
            ranked = ranked.filter(F.col(name) <= keep_ranks_up_to)
    return ranked, n


def global_rank(df: DataFrame, order: OrderSpec, rank_col: str = "rank", **kwargs) -> DataFrame:
    """``df`` with an exact 1-based rank in ``order`` (which must be total)."""
    out, _ = add_global_ranks(df, {rank_col: order}, **kwargs)
    return out


def add_running_sum(df: DataFrame, group: str, value: str, order: OrderSpec, name: str,
                    rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add the sum of ``value`` over each group's rows up to and including
    this one in ``order``, which must be total within a group.

    Rows are range-partitioned by group and order, so a group that holds much
    of the table is summed range by range; only one subtotal per group and
    range is carried forward."""
    rows = stage(df)
    ranges = max(1, math.ceil(rows.count() / rows_per_range))
    sort = _sort_exprs(order)
    placed = stage(rows.repartitionByRange(ranges, F.col(group), *sort).withColumn("__range", F.spark_partition_id()))
    within = Window.partitionBy("__range", group).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("__range", group).agg(F.sum(value).alias("__subtotal"))
               .select(F.col("__range").alias("__r"), F.col(group).alias("__g"), F.sum("__subtotal").over(earlier).alias("__carried"))
               .filter(F.col("__carried").isNotNull()))
    return (placed.withColumn("__inside", F.sum(value).over(within))
            .join(carried, (F.col("__range") == F.col("__r")) & F.col(group).eqNullSafe(F.col("__g")), "left")
            .withColumn(name, F.col("__inside") + F.coalesce(F.col("__carried"), F.lit(0)))
            .drop("__range", "__r", "__g", "__inside", "__carried"))


def ntile_of_rank(rank: Column, n: int, k: int) -> Column:
    """Bucket 1..k of a 1-based rank among n rows, sizes differing by at most
    one with the larger buckets first (SQL ``NTILE`` semantics)."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    i = rank - 1
    first = (i - i % (q + 1)) / (q + 1) + 1
    q_safe = max(q, 1)
    rest = i - big
    second = (rest - rest % q_safe) / q_safe + r + 1
    return F.when(rank <= big, first).otherwise(second).cast("int")


def order_value_quintiles(t, k: int = 5, **kwargs) -> DataFrame:
    """Every distinct completed order with its exact rank by order total
    (descending, ties by smaller id) and its quintile of that ranking."""
    orders = t.completed_orders("order_total")
    ranked, n = add_global_ranks(
        orders, {"order_rank": [("order_total", False), ("order_id", True)]}, **kwargs)
    return ranked.select("order_id", "order_total",
                         F.col("order_rank").cast("bigint").alias("order_rank"),
                         ntile_of_rank(F.col("order_rank"), n, k).alias("quintile"))
