"""Token ids of whole texts, coded one distinct word at a time.

Texts are cut at white space where a tokenizer never merges: a single space
goes with the word behind it, and longer gaps stand alone but for their last
character.  Each distinct word of a batch is looked up or coded once, and numpy
puts the ids of all words in a row.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoplens.llm.words import SPACE_CHARS, spaces, text_slices

# What a known word takes beside its characters and ids, and the longest one kept.
_ENTRY_BYTES = 200
_LONGEST_CACHED = 48
_WORDS_AT_ONCE = 400_000
# Latin letters but for the dotted capital I, which takes two characters in lower case, and up to three marks.
_LATIN = re.compile(r"( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+)([!-&(-/:;=-@[-`{-~]{0,3})").fullmatch
# Byte-level vocabularies write bytes that can't be printed as characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of each word or gap of the texts."""
    gap = spaces(data)
    cut = gap.copy()
    # A gap is cut at its start and before its last character, but not at the end of a text.
    cut[1:-1] &= ~gap[:-2] | ~gap[2:]
    edges = np.unique(offsets)
    last = edges[edges > 1] - 1
    cut[last] = gap[last] & ~gap[last - 1]
    # Only a space belongs to the word behind it.
    cut[1:] |= gap[:-1] & ~gap[1:] & (data[:-1] != ord(" "))
    cut[edges[edges < len(data)]] = True
    return np.flatnonzero(cut)


class TextTokenizer:
    """A tokenizer of the tokenizers library that remembers frequent words, in up to ``cached_bytes``."""

    def __init__(self, path: str, cached_bytes: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._room = cached_bytes
        self._marks: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _prepared(self, data: np.ndarray) -> np.ndarray:
        """The bytes of texts, with differences taken out that make none to the ids."""
        return data

    def _spelt(self, letters: str) -> str:
        """Latin letters, and a space before them, as the model gets them."""
        return letters

    def _needs_text(self, word: str) -> bool:
        """Whether ids around this word could depend on the gaps beside it."""
        return False

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of words with other characters than Latin letters, many to a call."""
        raise NotImplementedError

    def _code(self, words: list[bytes]) -> dict[bytes, bytes | None]:
        """Ids of distinct words; none for those that need their whole text."""
        out: dict[bytes, bytes | None] = {}
        others, known, tokenize = [], self._known, self._tokenizer.model.tokenize
        for word in words:
            text = word.decode()
            if found := _LATIN(text):
                # Marks behind letters never merge with them.
                letters, marks = found.groups()
                stem = word[:len(word) - len(marks)]
                ids = known.get(stem) or out.get(stem)
                if ids is None:
                    spelt = self._spelt(letters).encode().decode("latin-1").translate(_BYTE_CHARS)
                    ids = out[stem] = array("I", [t.id for t in tokenize(spelt)]).tobytes()
                if marks:
                    if marks not in self._marks:
                        self._marks[marks] = self._whole(marks)
                    out[word] = ids + self._marks[marks]
            elif self._needs_text(text):
                out[word] = None
            else:
                others.append((word, text))
        out.update(zip((w for w, _ in others), self._learn([t for _, t in others]), strict=True))
        for word, ids in out.items():
            # Once the cache is full only words met early, the frequent ones, stay.
            if ids is not None and len(word) <= _LONGEST_CACHED:
                size = _ENTRY_BYTES + len(word) + len(ids)
                if size <= self._room:
                    self._room -= size
                    self._known[word] = ids
        return out

    def _run(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words in a row, the number of each word's, and which words need their whole text."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self._known.get, distinct))
        new = self._code([w for w, ids in zip(distinct, found) if ids is None])
        found = [new[w] if ids is None else ids for w, ids in zip(distinct, found)]
        odd = np.fromiter((ids is None for ids in found), bool, len(found)) if None in new.values() else np.zeros(len(found), bool)
        found = [ids or b"" for ids in found]
        length = np.fromiter(map(len, found), np.int32, len(found)) // 4
        begin = np.cumsum(length, dtype=np.int32) - length
        which = coded.indices.to_numpy()
        each = length[which]
        at = np.repeat(begin[which] - (np.cumsum(each, dtype=np.int32) - each), each)
        at += np.arange(len(at), dtype=np.int32)
        return np.frombuffer(b"".join(found), "<u4")[at], each, odd[which]

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; null is an empty text."""
        column = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts
        for _, data, offsets in text_slices(column):
            starts = word_cuts(data, offsets) if len(data) else np.empty(0, np.int64)
            bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
            words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(self._prepared(data))])
            runs = [self._run(words.slice(i, _WORDS_AT_ONCE)) for i in range(0, len(starts), _WORDS_AT_ONCE)]
            if not runs:
                yield from (b"" for _ in offsets[1:])
                continue
            ids, each, odd = (np.concatenate(x) if len(runs) > 1 else x[0] for x in zip(*runs))
            first = np.searchsorted(starts, offsets)
            ends = np.append(0, np.cumsum(each, dtype=np.int64))[first].tolist()
            whole = set((np.searchsorted(offsets, starts[odd], "right") - 1).tolist())
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                yield (self._whole(data[offsets[i]:offsets[i + 1]].tobytes().decode()) if i in whole
                       else ids[a:b].tobytes())


class WordTokenizer(TextTokenizer):
    """For vocabularies of lower-cased words, which drop white space."""

    # A control character that is a token of its own.
    _SEPARATOR = "\x01"
    _LOWER = np.array([c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256)], np.uint8)

    def __init__(self, path: str, cached_bytes: int = 60_000_000):
        super().__init__(path, cached_bytes)
        separator = np.frombuffer(self._whole(self._SEPARATOR), "<u4")
        self._separator = separator[0] if len(separator) == 1 else None

    def _prepared(self, data: np.ndarray) -> np.ndarray:
        return self._LOWER[data]

    def _spelt(self, letters: str) -> str:
        return letters.lstrip(" ").lower()

    def _learn(self, words: list[str]) -> list[bytes]:
        if self._separator is None or any(self._SEPARATOR in w for w in words):
            return [self._whole(w) for w in words]
        out: list[bytes] = []
        for i in range(0, len(words), 100):
            part = words[i:i + 100]
            raw = self._whole(f" {self._SEPARATOR} ".join(part))
            cuts = np.flatnonzero(np.frombuffer(raw, "<u4") == self._separator) * 4
            out += [raw[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)], strict=True)]
        return out


class ByteTokenizer(TextTokenizer):
    """For byte-level vocabularies, where white space counts.

    Texts that may hold a special token, or white space beyond ASCII beside a
    gap, are coded whole."""

    def __init__(self, path: str, cached_bytes: int = 120_000_000):
        super().__init__(path, cached_bytes)
        self._break = np.frombuffer(self._whole("\n"), "<u4")[0]

    def _letters(self, word: str) -> str:
        """What the model gets of a word of Latin letters; nothing for other words."""
        raise NotImplementedError

    def _needs_text(self, word: str) -> bool:
        return "<|" in word or word.strip() != word.strip(SPACE_CHARS)

    def _learn(self, words: list[str]) -> list[bytes]:
        # A line break between two words is a token of its own.
        solid = [w for w in words if not w.isspace()]
        found = {w: self._whole(w) for w in words if w.isspace()}
        for i in range(0, len(solid), 100):
            part = solid[i:i + 100]
            raw = self._whole("\n".join(part))
            cuts = np.flatnonzero(np.frombuffer(raw, "<u4") == self._break) * 4
            found.update((w, raw[a:b]) for w, a, b in zip(
                part, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(raw)], strict=True))
        return [found[w] for w in words]
