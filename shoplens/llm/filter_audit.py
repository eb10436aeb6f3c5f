"""How text filters overlap, and what each costs at its place in a chain.

A table-driven byte transducer reads the UTF-8 bytes of many texts in one
pass.  It has two states, between words and inside one.  A byte alone decides
the next state, so the states of a whole batch are known at once, and a table
of (state, byte) says what the byte adds to the counts.  The words it finds go
into a hash table that compares bytes, which yields the distinct ones.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.llm.span_table import SpanTable
from shoplens.llm.words import SPACE_CHARS, text_slices

SYMBOLS = "#$%&*|"
COUNTS = ("n_words", "n_capitals", "n_code_points", "n_symbols", "n_distinct_words")

# Conditions under which a text fails, over the counts above.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
}
COPY_FILTER = "E"

_BETWEEN, _INSIDE = 0, 1
_WORD, _CAPITAL, _CODE_POINT, _SYMBOL = 1, 2, 4, 8


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what a byte emits in each state."""
    space = np.isin(np.arange(256), list(SPACE_CHARS.encode()))
    after = np.where(space, _BETWEEN, _INSIDE).astype(np.uint8)
    emits = np.zeros((2, 256), np.uint8)
    emits[_BETWEEN, ~space] |= _WORD
    emits[:, ord("A"):ord("Z") + 1] |= _CAPITAL
    emits[:, [b for b in range(256) if b >> 6 != 0b10]] |= _CODE_POINT
    emits[:, list(SYMBOLS.encode())] |= _SYMBOL
    return after, emits


_AFTER, _EMITS = _transducer()


def scan_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The counts named in ``COUNTS`` for every text, one column per text."""
    after = _AFTER[data]
    state = np.append(np.uint8(_BETWEEN), after[:-1])[:len(data)]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    state[begins] = _BETWEEN
    emitted = _EMITS[state, data]
    counts = []
    for kind in (_WORD, _CAPITAL, _CODE_POINT, _SYMBOL):
        counts.append(np.diff(np.searchsorted(np.flatnonzero(emitted & kind), offsets)))
    # A word ends where the state falls back, or where its text ends.
    start = np.flatnonzero(emitted & _WORD)
    falls = np.append((state == _INSIDE) & (after == _BETWEEN), True)
    falls[offsets] = True
    stops = np.flatnonzero(falls)
    end = stops[np.searchsorted(stops, start, "right")] if len(start) else start
    text = np.searchsorted(offsets, start, "right") - 1
    distinct = SpanTable(data, start, end, text).distinct()
    return np.stack([*counts, np.bincount(text[distinct], minlength=len(offsets) - 1)])


def count_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with the counts of ``COUNTS``
    (input columns of these names are replaced).  A null text counts as empty."""
    docs = docs.drop(*COUNTS)
    at = docs.columns.index(text_col)
    names = [n for n in docs.columns if n != text_col]

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.concatenate([scan_texts(data, offsets) for _, data, offsets in text_slices(batch.column(at))], axis=1)
        return pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at),
                                           *(pa.array(row.astype(np.int64)) for row in found)], [*names, *COUNTS])

    kept = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes if n != text_col)
    return map_batches(docs, count, f"{kept}, " + ", ".join(f"{n} long" for n in COUNTS))


def _chain_steps(names: list[str]) -> Column:
    """Every step of every order of the filters: its order, place, filter bit and the bits before it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(f"named_struct('filter_order', '{''.join(names[k] for k in order)}', 'step', {step}, "
                         f"'_bit', {1 << i}, '_before', {before})")
            before |= 1 << i
    return F.expr(f"inline(array({', '.join(steps)}))")


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text", filters: dict[str, str] | None = None,
                  copy_filter: str = COPY_FILTER) -> DataFrame:
    """What every order of the filters keeps and removes in each part of ``docs``.

    ``filters`` maps one-letter names to SQL conditions of failing, over ``COUNTS``
    (six at most); ``copy_filter`` names one more, which fails texts equal to
    that of any smaller id in the whole table.  Rows without an id never fail
    it, nor do rows that repeat the smallest id.  Null parts count as ''.
    ``labels`` has the id, quality and toxic; a repeated id counts as 1 if any of its rows does.

    Returns per part, filter_order and step (from 1): kept, removed,
    redundant (failing, but removed earlier), unique_fails (failing this
    filter alone), good_lost and toxic_lost (removed here with quality or
    toxic 1), and shapley (removed by this filter, summed over all orders).
    An empty table has no parts and gives no rows.

    Only one row per document with its text's digest is shuffled; equal texts
    merge before they meet, so any number of copies is fine.
    """
    filters = FILTERS if filters is None else filters
    names = [*filters, copy_filter]
    copy_bit = 1 << len(filters)
    counted = count_texts(docs.select(
        F.col(id_col).alias("_id"), F.coalesce(part_col, F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("_digest"), F.col(text_col).alias("_text")), "_text")
    fails = sum((F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("_good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("_toxic"))
    kinds = ["part", "_fails", "_good", "_toxic"]
    rows = (counted.select("_id", "part", "_digest", fails.alias("_fails")).join(marks, "_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("_good", "_toxic")})
            .groupBy("_id", "_digest", *kinds).agg(F.count(F.lit(1)).alias("_n")))
    texts = rows.groupBy("_digest", *kinds).agg(
        F.sum("_n").alias("_n"), F.sum(F.when(F.col("_id").isNull(), F.col("_n")).otherwise(0)).alias("_nameless"),
        F.min(F.when(F.col("_id").isNotNull(), F.struct("_id", "_n"))).alias("_least"))
    first = F.col("_least._id") == F.min("_least._id").over(Window.partitionBy("_digest"))
    originals = F.col("_nameless") + F.when(first, F.col("_least._n")).otherwise(0)
    cells = (texts.withColumn("_originals", originals)
             .select("part", "_good", "_toxic", F.inline(F.array(
                 F.struct(F.col("_fails"), F.col("_originals").alias("_n")),
                 F.struct(F.col("_fails").bitwiseOR(F.lit(copy_bit)).alias("_fails"),
                          (F.col("_n") - F.col("_originals")).alias("_n")))))
             .groupBy(*kinds).agg(F.sum("_n").alias("_n")))

    bit, before, mask, n = (F.col(c) for c in ("_bit", "_before", "_fails", "_n"))
    failing, passed = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) == 0

    def total(condition: Column, value: Column = n) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return (cells.select("*", _chain_steps(names)).groupBy("part", "filter_order", "step").agg(
        total(~failing & passed).alias("kept"), total(failing & passed).alias("removed"),
        total(failing & ~passed).alias("redundant"), total(mask == bit).alias("unique_fails"),
        total(failing & passed & F.col("_good")).alias("good_lost"),
        total(failing & passed & F.col("_toxic")).alias("toxic_lost"),
        # Of the filters a text fails, each comes first in equally many orders.
        total(failing, n * F.expr(f"{factorial(len(names))} div greatest(bit_count(_fails), 1)")).alias("shapley")))
