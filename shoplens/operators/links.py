"""Groups of rows that links hold together, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stage

# Links that one task takes; few of them need no exchange between many tasks.
LINKS_PER_TASK = 100_000


def _star(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Point the neighbours of each node (all of them, or the smaller ones and
    the node itself) at the least of its neighbourhood."""
    if keep_larger:
        near = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("_least"))
    joined = near.join(least, "a")
    if keep_larger:
        out = (joined.filter(F.col("b") > F.col("a"))
               .select(F.col("b").alias("a"), F.least("a", "_least").alias("b")))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
    return out.filter(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (id, component) for
    each linked id, where component is the least id it reaches.

    Alternates the large-star and small-star steps, which need a number of
    rounds that grows with the logarithm of the longest path; each round is
    staged, in as many partitions as its links need, and no link ever reaches
    the driver.
    """
    edges = stage(links.filter(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        edges = edges.coalesce(row[0] // LINKS_PER_TASK + 1)
        if row == state or not row[0]:
            break
        state = row
        edges = stage(_star(_star(edges, True), False))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
