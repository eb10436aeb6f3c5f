"""Words and their hashes for whole Arrow batches of texts.

A word is a longest run of characters other than the six ASCII white-space
characters (space and ``\\t\\n\\v\\f\\r``).  Hashes are 64 bits and computed with
numpy over the UTF-8 bytes of many texts at once, from prefix sums of a
polynomial, in windows of bounded size, so one very long text needs only a
few bytes of memory per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"

_WINDOW = 1 << 17
_SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _WINDOW)
_INVERSES = _powers(_BASE_INVERSE, _WINDOW)
_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACE_CHARS])
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about 2 MB: (first row,
    bytes, offsets of the rows within the bytes).  Null is an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; runs end where a text ends."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(offsets)
    edges = edges[edges < len(inside)]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes are white space."""
    return _SPACE[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of the texts."""
    return spans(~spaces(data), offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """A hash of the bytes of each span; starts and ends must not decrease.
    With ``lower``, A-Z count as a-z."""
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, base + _WINDOW, "left")))
        values = table[data[base:int(end[j - 1])]]
        long = len(values) > _WINDOW
        values *= _powers(_BASE, len(values)) if long else _POWERS[:len(values)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        s = start[i:j] - base
        out[i:j] = (sums[end[i:j] - base] - sums[s]) * _INVERSES[s]
        i = j
    return mix(out)


def words_per_text(start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first word of each text, and the number of words at the end."""
    return np.searchsorted(start, offsets)
