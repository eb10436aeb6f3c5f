"""Exact near-duplicate search among vectors: a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c.  After a rotation
the coordinates are split into blocks, each with a share of that distance in
proportion to its variance: a close pair stays within the share of at least
one block.  Each block is range-joined on its first coordinate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.operators.links import components
from shoplens.session import stage

BLOCKS = 4
ROWS_PER_CHUNK = 2000
SAMPLE_VECTORS = 4000
# Rotated coordinates are rounded to this grid, so that sums of their products
# are exact and every task finds the same block distances.
_GRID = 2.0 ** 22


def _usable(df: DataFrame, vector_col: str, label_col: str, id_col: str) -> DataFrame:
    """Rows that can link, with the vector as doubles in binary form."""
    types = dict(df.dtypes)

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = []
        for v in batch.column(2):
            x = np.array(v.as_py() or [], float)
            good = len(x) and np.isfinite(x).all() and x.any()
            vectors.append((x / np.abs(x).max()).tobytes() if good else None)
        out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.binary())],
                                         ["id", "label", "vector"])
        return out.filter(out.column(2).is_valid())

    rows = df.filter(F.col(label_col).isNotNull()).select(id_col, label_col, vector_col)
    return map_batches(rows, check, f"id {types[id_col]}, label {types[label_col]}, vector binary")


def _rotations(vectors: DataFrame, budget: float) -> dict[int, tuple[list[np.ndarray], np.ndarray]]:
    """Per dimension: an orthonormal basis for each block, and the blocks' shares.

    Axes of a bounded sample's covariance are dealt to the blocks in turn;
    the sample affects speed only, since any rotation keeps distances."""
    by_dim: dict[int, list[np.ndarray]] = {}
    for row in vectors.select("vector").limit(SAMPLE_VECTORS).collect():
        x = np.frombuffer(row[0])
        by_dim.setdefault(len(x), []).append(x / np.linalg.norm(x))
    out = {}
    for dim, rows in by_dim.items():
        x = np.array(rows)
        variance, axes = np.linalg.eigh(np.cov(x.T).reshape(dim, dim) if len(x) > 1 else np.eye(dim))
        variance, axes = np.maximum(variance[::-1], 1e-6), axes[:, ::-1]
        blocks = min(BLOCKS, dim)
        share = np.array([variance[b::blocks].sum() for b in range(blocks)])
        out[dim] = ([axes[:, b::blocks] for b in range(blocks)], budget * share / share.sum())
    return out


def _plain_rotation(dim: int, budget: float) -> tuple[list[np.ndarray], np.ndarray]:
    blocks = min(BLOCKS, dim)
    return [np.eye(dim)[:, b::blocks] for b in range(blocks)], np.full(blocks, budget / blocks)


def _tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as the symmetric matrix ``linked``."""
    unseen, edges = linked.any(axis=1), []
    for root in np.flatnonzero(unseen):
        if unseen[root]:
            unseen[root], todo = False, [root]
            while todo:
                row = linked[todo.pop()] & unseen
                found = np.flatnonzero(row)
                unseen[found] = False
                todo += found.tolist()
                edges += [(root, int(i)) for i in found]
    return edges


def similar_vectors(df: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``df``: id_col, n_links (other vectors of the same
    label with a cosine of at least ``min_cosine``) and component_id (the
    least id reachable over links).

    A null label, and a vector that is null, empty, zero or holds a null, NaN
    or infinite part, links with nothing, as do vectors of unequal length.
    Ids must not be null.  Equal vectors are compared once and counted each.
    A crowded range is cut into chunks and every pair of chunks is a task of
    its own; tasks return counts and a spanning tree, never all pairs.
    """
    budget = (2 - 2 * min_cosine) * (1 + 1e-5) + 1e-9
    usable = stage(_usable(df, vector_col, label_col, id_col))
    copies = stage(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    rotations = _rotations(copies, budget)
    id_type, label_type = dict(usable.dtypes)["id"], dict(usable.dtypes)["label"]

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each vector's range in each block, as a member and as a guest of the next range."""
        rows, dims, blocks, cells, guests = [], [], [], [], []
        for i, v in enumerate(batch.column("vector")):
            x = np.frombuffer(v.as_py())
            bases, shares = rotations.get(len(x)) or _plain_rotation(len(x), budget)
            x = x / np.linalg.norm(x)
            for b, (basis, share) in enumerate(zip(bases, shares)):
                cell = int(np.floor(np.rint(x @ basis[:, 0] * _GRID) / _GRID / (np.sqrt(share) * 1.001)))
                for guest in (0, 1):
                    rows.append(i)
                    dims.append(len(x))
                    blocks.append(b)
                    cells.append(cell + guest)
                    guests.append(guest)
        taken = batch.take(pa.array(rows, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [*taken.columns, *(pa.array(c, pa.int32()) for c in (dims, blocks, cells, guests))],
            [*taken.schema.names, "dim", "block", "cell", "guest"])

    place = ["label", "dim", "block", "cell"]
    members = map_batches(copies, spread, f"label {label_type}, vector binary, id {id_type}, copies long, "
                                          "dim int, block int, cell int, guest int")
    crowds = members.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    tasks = (members.join(crowds, place).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumns({"first": F.least("chunk", "other"), "second": F.greatest("chunk", "other")}))

    def link(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(table.num_rows, -1)
        x = x / np.linalg.norm(x, axis=1)[:, None]
        guest, part, copies = (table.column(c).to_numpy() for c in ("guest", "chunk", "copies"))
        block, split = table.column("block")[0].as_py(), table.column("first")[0] != table.column("second")[0]
        bases, shares = rotations.get(x.shape[1]) or _plain_rotation(x.shape[1], budget)
        turned = [np.rint(x @ basis * _GRID) / _GRID for basis in bases[:block + 1]]
        linked = np.zeros((len(x), len(x)), bool)
        for a in range(0, len(x), 500):
            rows = slice(a, a + 500)
            close = x[rows] @ x.T >= min_cosine
            for b, y in enumerate(turned):
                square = (y * y).sum(axis=1)
                within = square[rows, None] + square[None, :] - 2 * (y[rows] @ y.T) <= shares[b]
                # A pair counts in the first block that holds it.
                close &= within if b == block else ~within
            linked[rows] = close & ~((guest[rows, None] == 1) & (guest[None, :] == 1))
            if split:
                linked[rows] &= part[rows, None] != part[None, :]
        np.fill_diagonal(linked, False)
        linked |= linked.T
        rows = np.flatnonzero(linked.any(axis=1))
        counts = linked[rows] @ copies
        edges = np.array(_tree(linked), np.int64).reshape(-1, 2)
        ids = table.column("id").combine_chunks()
        none = pa.nulls(len(rows), ids.type)
        return pa.table({"id": pa.concat_arrays([ids.take(pa.array(rows)), ids.take(pa.array(edges[:, 0]))]),
                         "linked_to": pa.concat_arrays([none, ids.take(pa.array(edges[:, 1]))]),
                         "links": np.append(counts, np.zeros(len(edges), np.int64)).astype(np.int64)})

    found = stage(tasks.select("id", "vector", "copies", "guest", "chunk", *place, "first", "second")
                  .groupBy(*place, "first", "second")
                  .applyInArrow(link, f"id {id_type}, linked_to {id_type}, links long"))
    links = found.filter("linked_to is null").groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(found.filter("linked_to is not null").select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    judged = (copies.join(links, "id", "left")
              .join(classes, "id", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    named = usable.join(judged, ["label", "vector"]).select("id", "n_links", "component_id")
    return (df.select(F.col(id_col)).join(named.dropDuplicates(["id"]), F.col(id_col) == F.col("id"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", id_col).alias("component_id")))
