"""Packing token sequences: exact complements first, then best fit."""

from __future__ import annotations

import threading
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import running_totals
from shoplens.llm.text_tokens import WordTokenizer
from shoplens.session import stage

CAPACITY = 4096
END_OF_DOCUMENT = 1
_TEXTS_AT_ONCE = 500
_IDLE_SECONDS = 5


_kept: dict[str, WordTokenizer] = {}
_release: threading.Timer | None = None


def _tokenizer(path: str) -> WordTokenizer:
    """This process's tokenizer for a file, with the words it knows.

    Spark reuses Python processes for later stages, so it is let go once no
    batch has asked for it for a while."""
    global _release
    if _release:
        _release.cancel()
    _release = threading.Timer(_IDLE_SECONDS, _kept.clear)
    _release.daemon = True
    _release.start()
    found = _kept.get(path) or WordTokenizer(path)
    _kept[path] = found
    return found


def token_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                 capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id_col, piece, start, length,
    ids_crc32 and, on request, ids (binary, little-endian 32-bit).

    Each document ends with one end-of-document id; a null or empty text is
    that id alone.  ``tokenizer_path`` must exist on every executor."""
    id_type = dict(docs.dtypes)[id_col]

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        rows, piece, start, length, crc, ids = [], [], [], [], [], []
        for row, data in enumerate(tokenizer.encode(batch.column(1))):
            data += end
            for k, at in enumerate(range(0, len(data), 4 * capacity)):
                part = data[at:at + 4 * capacity]
                rows.append(row)
                piece.append(k)
                start.append(at // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
                ids.append(part if with_ids else None)
        columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                   pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        names = [id_col, "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns.append(pa.array(ids, pa.binary()))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time, so that ids never pile up beside their texts.
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                yield pieces(batch.slice(first, _TEXTS_AT_ONCE))

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + (", ids binary" if with_ids else ""))


class _Supply:
    """Available lengths.  ``present`` has bit n set where length n is
    available and ``mirrored`` bit capacity - n, so that all pairs with a
    given sum are found by one AND."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.counts, self.present, self.mirrored = capacity, [0] * (capacity + 1), 0, 0
        for n, times in histogram.items():
            self.take(n, -times)

    def take(self, n: int, times: int = 1) -> None:
        before, self.counts[n] = self.counts[n], self.counts[n] - times
        if (before > 0) != (self.counts[n] > 0):
            self.present ^= 1 << n
            self.mirrored ^= 1 << (self.capacity - n)

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``, or 0."""
        return max((self.present & ((1 << (limit + 1)) - 1)).bit_length() - 1, 0)

    def pair(self, total: int) -> tuple[int, ...]:
        both = self.present & (self.mirrored >> (self.capacity - total)) & ((1 << total) - 1)
        while both:
            a = both.bit_length() - 1
            if 2 * a != total or self.counts[a] > 1:
                return a, total - a
            both ^= 1 << a
        return ()

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths that sum to ``gap``, or none."""
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.longest(gap - 2) if gap > 2 else 0
        while first:
            self.take(first)
            found = self.pair(gap - first)
            self.take(first, -1)
            if found:
                return (first, *found)
            first = self.longest(first - 1)
        return ()


def plan_packs(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``histogram`` (pieces by length) into bins: (lengths, times).

    The longest lengths go first.  Each takes the one to three lengths that
    fill its bin exactly, as often as supplies last; where there are none the
    longest piece that fits joins it, and the search goes on for the rest of
    the gap.  Work depends on the number of distinct lengths, not of pieces.
    """
    supply, plan = _Supply(histogram, capacity), []
    while longest := supply.longest(capacity):
        lengths, gap, fill = [], capacity, (longest,)
        while fill and fill[0]:
            for n in fill:
                supply.take(n)
            lengths += fill
            gap -= sum(fill)
            fill = gap and (supply.exact(gap) or (supply.longest(gap),))
        each = {n: lengths.count(n) for n in lengths}
        more = min(supply.counts[n] // k for n, k in each.items())
        for n, k in each.items():
            supply.take(n, more * k)
        plan.append((tuple(lengths), more + 1))
    return plan


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    Only the number of pieces of each length reaches the driver.  Pieces are
    numbered within their length in order of ``order``; pieces equal in it
    may swap places.  Sequences are filled from 0 without gaps.
    """
    pieces = stage(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence = [], 0
    used = dict.fromkeys(histogram, 0)
    for lengths, times in plan_packs(histogram, capacity):
        offset = 0
        for n in lengths:
            slots.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    first_of_length = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    # Only lengths and ranks go to Python; the ids stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        slot = np.empty(len(length), np.int64)
        for n in np.unique(length):
            rows, a, b = length == n, first_of_length[n], first_of_length[n + 1]
            slot[rows] = a + np.searchsorted(table[a:b, 1], rank[rows], "right") - 1
        return pa.StructArray.from_arrays([pa.array(table[slot, 2] + rank - table[slot, 1]), pa.array(table[slot, 3])],
                                          ["sequence_id", "offset"])

    ranked = running_totals(pieces.withColumn("_one", F.lit(1)), "length", "_one", order, "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                   capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize documents and place every piece in a sequence.  Columns other
    than the id and the text are left out; repeated rows are packed each."""
    pieces = token_pieces(docs, tokenizer_path, text_col, id_col, capacity, with_ids)
    return pack_pieces(pieces, [id_col, "piece", "length", "ids_crc32"], capacity)


def assemble(packed: DataFrame) -> DataFrame:
    """The token ids (binary) of each sequence of ``pack_documents``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))
