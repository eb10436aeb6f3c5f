"""A hash table of byte spans, filled for many spans at once and checked byte by byte."""

from __future__ import annotations

import numpy as np

from shoplens.llm.words import mix, span_hashes

_WORD = 8
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(_WORD)] + [(1 << 64) - 1], np.uint64)


class SpanTable:
    """Groups equal spans of ``data`` (padded by the table).

    ``owner`` names, for each span, the span that stands for all spans with
    the same bytes and the same ``text``.  Hashes only choose where a span is
    looked up; spans count as equal after their bytes were compared."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray | None = None):
        padded = np.append(data, np.zeros(_WORD, np.uint8))
        # One 64-bit word from every byte on, without copying.
        self._words = np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))
        self._start, self._size, self._text = start, end - start, text
        n = len(start)
        self.owner = np.empty(n, np.int64)
        hashes = span_hashes(data, start, end, lower=False)
        if text is not None:
            hashes = mix(hashes + text.astype(np.uint64))
        mask = (1 << max(4, (2 * n).bit_length())) - 1
        table = np.full(mask + 1, -1, np.int64)
        slot, pending = (hashes & np.uint64(mask)).astype(np.int64), np.arange(n)
        while len(pending):
            free = table[slot] < 0
            table[slot[free]] = pending[free]
            found = table[slot]
            same = self._equal(found, pending)
            self.owner[pending[same]] = found[same]
            pending, slot = pending[~same], (slot[~same] + 1) & mask

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether spans ``a`` and ``b`` agree, eight bytes at a time."""
        same = self._size[a] == self._size[b]
        if self._text is not None:
            same &= self._text[a] == self._text[b]
        left = np.flatnonzero(same & (a != b))
        at = 0
        while len(left):
            x, y = a[left], b[left]
            mask = _MASKS[np.minimum(self._size[x] - at, _WORD)]
            alike = ((self._words[self._start[x] + at] ^ self._words[self._start[y] + at]) & mask) == 0
            same[left[~alike]] = False
            at += _WORD
            left = left[alike & (self._size[x] > at)]
        return same

    def distinct(self) -> np.ndarray:
        """The spans that stand for all others, in order of their place."""
        return np.flatnonzero(self.owner == np.arange(len(self.owner)))
