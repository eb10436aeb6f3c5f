"""Token ids in binary files where any token can be read on its own.

A file holds ids as directly addressable codes.  An id is split into chunks of
bits, lowest first, and only as many chunks as it needs are stored: the first
chunks of all ids lie together, then the second chunks of those that have one,
and so on.  A bitmap beside each level marks the ids that continue, and a
directory of its running counts leads from an id to its chunk on the next
level.  So one id is a few reads of a few bytes, and a run of ids is one run on
each level.  Chunk sizes are chosen for each file to make it smallest.

Layout, all numbers little-endian: the magic bytes; the number of levels and
of ids; per level its bits and its number of chunks; then per level its
directory, bitmap (both missing on the last level) and chunks, each padded to
eight bytes; at the end the documents as an Arrow stream (id, start, n_tokens).
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.text_tokens import ByteTokenizer
from shoplens.session import stage

MAGIC = b"TOKDAC01"
END_OF_DOCUMENT = 0
TOKENS_PER_FILE = 1 << 24
# Ids that share one entry of the directory, and ids coded or decoded at once.
RANK_BITS = 512
RUN = 1 << 20


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def _packed(chunks: np.ndarray, bits: int) -> bytes:
    """Numbers of ``bits`` bits each, in a row; eight spare bytes allow whole-word reads."""
    out = []
    for i in range(0, len(chunks), RUN):
        each = (chunks[i:i + RUN, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
        out.append(np.packbits(each.astype(np.uint8), bitorder="little").tobytes())
    return _padded(b"".join(out)) + bytes(8)


def chunk_bits(ids: np.ndarray) -> list[int]:
    """Chunk sizes that store ``ids`` in the fewest bits.

    ``best[i]`` is the least cost of all bits from bit i on, over the ids that have any there."""
    longer = [len(ids), *(int(np.count_nonzero(ids >> np.uint32(i))) for i in range(1, 32)), 0]
    top = next(i for i, n in enumerate(longer) if not n and i)
    best, choice = {top: 0}, {}
    for i in range(top - 1, -1, -1):
        # Every level but the last has a bitmap, one bit for each of its ids.
        best[i], choice[i] = min((longer[i] * (j - i + (j < top)) + best[j], j) for j in range(i + 1, top + 1))
    sizes, i = [], 0
    while i < top:
        sizes.append(choice[i] - i)
        i = choice[i]
    return sizes


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of ``ids`` (unsigned 32-bit), with their header."""
    header, body = [], []
    sizes, rest = chunk_bits(ids), ids
    for k, bits in enumerate(sizes):
        header.append(struct.pack("<QQ", bits, len(rest)))
        chunks = rest & np.uint32((1 << bits) - 1)
        if k + 1 < len(sizes):
            more = (rest >> np.uint32(bits)) > 0
            bitmap = np.packbits(np.append(more, np.zeros(-len(more) % RANK_BITS, bool)), bitorder="little")
            ones = np.bitwise_count(bitmap.view(np.uint64)).reshape(-1, RANK_BITS // 64).sum(axis=1, dtype=np.uint64)
            body += [np.append(np.uint64(0), np.cumsum(ones, dtype=np.uint64)).tobytes(), bitmap.tobytes()]
            rest = rest[more] >> np.uint32(bits)
        body.append(_packed(chunks, bits))
    return MAGIC + struct.pack("<QQ", len(sizes), len(ids)) + b"".join(header) + b"".join(body)


class TokenFile:
    """Reads ids from a file of this format, fetching only the bytes it needs."""

    def __init__(self, source: pa.NativeFile):
        self._file = source
        if self._read(0, 8) != MAGIC:
            raise ValueError("not a token file")
        n_levels, self.n_tokens = struct.unpack("<QQ", self._read(8, 16))
        levels, at = struct.unpack(f"<{2 * n_levels}Q", self._read(24, 16 * n_levels)), 24 + 16 * n_levels
        self._levels = []
        for bits, n in zip(levels[::2], levels[1::2]):
            last = len(self._levels) == n_levels - 1
            blocks = -(-n // RANK_BITS)
            ranks, bitmap = at, at + 8 * (blocks + 1)
            chunks = at if last else bitmap + blocks * RANK_BITS // 8
            self._levels.append((bits, ranks, bitmap, chunks, last))
            at = chunks + -(-(-(-n * bits // 8)) // 8) * 8 + 8
        self._documents = at

    def _read(self, at: int, size: int) -> bytes:
        self._file.seek(at)
        return self._file.read(size)

    def documents(self) -> pa.Table:
        """The documents in order: id, start and n_tokens."""
        self._file.seek(self._documents)
        return pa.ipc.open_stream(self._file).read_all()

    def _continuing(self, ranks: int, bitmap: int, a: int, b: int) -> tuple[int, np.ndarray]:
        """How many ids before ``a`` continue, and which of ``a`` to ``b`` do."""
        block = a // RANK_BITS
        before, = struct.unpack("<Q", self._read(ranks + 8 * block, 8))
        first = block * RANK_BITS
        bits = np.unpackbits(np.frombuffer(self._read(bitmap + first // 8, (b - first + 7) // 8), np.uint8),
                             bitorder="little")[:b - first]
        return before + int(np.count_nonzero(bits[:a - first])), bits[a - first:].astype(bool)

    def read(self, a: int, b: int) -> np.ndarray:
        """Ids ``a`` to ``b``, without reading those before."""
        ids = np.zeros(b - a, np.uint32)
        at, shift = np.arange(b - a), 0
        for bits, ranks, bitmap, chunks, last in self._levels:
            if a == b:
                break
            begin = a * bits // 8
            raw = np.frombuffer(self._read(chunks + begin, (b * bits + 7) // 8 - begin + 8), np.uint8)
            # Each chunk lies in the eight bytes from its first byte on.
            words = np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,))
            place = np.arange(a, b) * bits - 8 * begin
            found = (words[place >> 3] >> (place & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)
            ids[at] |= found.astype(np.uint32) << np.uint32(shift)
            if not last:
                before, more = self._continuing(ranks, bitmap, a, b)
                at, a, b = at[more], before, before + int(np.count_nonzero(more))
                shift += bits
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])

    def __len__(self) -> int:
        return self.n_tokens


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


@functools.cache
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def encode_texts(texts: list[str | None] | pa.Array, tokenizer_path: str) -> Iterator[np.ndarray]:
    """Ids of each text and the end-of-document id; null is an empty text."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    for ids in _tokenizer(tokenizer_path).encode(texts):
        yield np.frombuffer(ids + end, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Write the ids of all ``docs`` to files under ``folder``, in ascending order
    of id, and return the files: file, start (ids in the files before), n_tokens, n_documents.

    Null ids come first; rows that repeat an id follow each other in the
    order of a hash of their texts.  A file is closed after the document that brings it to
    ``tokens_per_file``.  ``folder`` is a path or URI that all executors
    share.  Each attempt of a task writes under names of its own and only
    files named in the result count, so files that a lost executor left
    behind do no harm.  The result is one row per file and is staged.
    """
    ordered = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(F.col("id").asc_nulls_first(), F.xxhash64("text"))
               .sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        part, number = TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal number
            lengths = np.array([len(t) for t in tokens], np.int64)
            name = f"tokens-{part:06d}-{number:04d}-{uuid.uuid4().hex}.bin"
            with system.open_output_stream(f"{base}/{name}") as out:
                out.write(encode_ids(np.concatenate(tokens)))
                table = pa.table({"id": pa.concat_arrays(ids), "start": np.cumsum(lengths) - lengths, "n_tokens": lengths})
                with pa.ipc.new_stream(out, table.schema) as stream:
                    stream.write_table(table)
            row = pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                              "file": [name], "n_tokens": [int(lengths.sum())], "n_documents": [len(tokens)]})
            number += 1
            ids.clear(), tokens.clear()
            return row

        for batch in batches:
            done = 0
            for i, coded in enumerate(encode_texts(batch.column(1), tokenizer_path)):
                tokens.append(coded)
                size += len(coded)
                if size >= tokens_per_file or i + 1 == batch.num_rows:
                    ids.append(batch.column(0).slice(done, i + 1 - done))
                    done = i + 1
                if size >= tokens_per_file:
                    size = 0
                    yield close()
        if tokens:
            yield close()

    files = stage(ordered.mapInArrow(write, "part int, number int, file string, n_tokens long, n_documents long"))
    # One row per file: few enough for one task's running sum.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                        "n_tokens", "n_documents")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str, id_type: str = "long",
                     with_ids: bool = False) -> DataFrame:
    """Every document of ``files``: id, start (ids of all documents before it),
    n_tokens, ids_crc32 and, on request, ids (binary, little-endian 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_folder(folder)
        for batch in batches:
            for name, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{base}/{name}") as source:
                    tokens = TokenFile(source)
                    documents = tokens.documents()
                    ends = np.append(0, np.cumsum(documents["n_tokens"].to_numpy()))
                    i = 0
                    while i < documents.num_rows:
                        j = max(i + 1, int(np.searchsorted(ends, ends[i] + RUN, "right")) - 1)
                        coded = tokens.read(int(ends[i]), int(ends[j])).astype("<u4", copy=False)
                        raw = [coded[a - ends[i]:b - ends[i]].tobytes() for a, b in zip(ends[i:j], ends[i + 1:j + 1])]
                        some = documents.slice(i, j - i)
                        columns = {"id": some["id"].combine_chunks(), "start": pa.array(begin + ends[i:j]),
                                   "n_tokens": some["n_tokens"].combine_chunks(),
                                   "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64())}
                        yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(raw, pa.binary())} if with_ids else {}))
                        i = j

    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")
    tasks = max(1, min(files.count(), 8 * spark.sparkContext.defaultParallelism))
    return files.select("file", "start").repartition(tasks).mapInArrow(read, schema)
