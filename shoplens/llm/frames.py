"""Frame helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import stage

ROWS_PER_BUCKET = 50_000


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of ``df``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)
        # The process may serve other stages next: hand memory of past batches back.
        pa.default_memory_pool().release_unused()
    return df.mapInArrow(run, schema)


def running_totals(df: DataFrame, group: str, size: str, order: list[str], total: str,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the sum of ``size`` over the rows before each row of its group.

    ``group`` must not be null.  Rows lie in hashed buckets; only one total
    per bucket is summed across a group, so a group may hold most of the
    rows.  ``df`` is read several times and should be staged.  Rows equal in
    ``order`` stand in any order.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_bucket").agg(F.sum(size).alias("_size"))
               .select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_before", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(offsets, [group, "_bucket"])
            .withColumn(total, (F.col("_offset") + F.col("_before")).cast("long"))
            .drop("_bucket", "_offset", "_before"))


def sample_labels(labels: DataFrame, label: str, sizes: dict[int, int], id_col: str = "doc_id") -> DataFrame:
    """About ``sizes[v]`` of the rows whose ``label`` is v, for each v, with
    ``weight``, the number of rows that each stands for.

    Rows are taken where a hash of their id lies under a bound that follows
    from the counts, a little below the size asked for so that more are
    practically never taken.  No row is shuffled and reruns take the same
    ones, so the result can be broadcast to the table that holds the texts.
    """
    counts = {r[label]: r["count"] for r in labels.filter(F.col(label).isin(list(sizes))).groupBy(label).count().collect()}
    taken = F.lit(False)
    weight = F.lit(1.0)
    for value, count in counts.items():
        share = min(1.0, max(1.0, sizes[value] - 4 * math.sqrt(sizes[value])) / count)
        is_value = F.col(label) == value
        taken |= is_value & (F.xxhash64(F.lit("sample"), id_col) <= F.lit(min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)))
        weight = F.when(is_value, 1 / share).otherwise(weight)
    return labels.filter(taken).withColumn("weight", weight)
