"""Mixing sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches, running_totals
from shoplens.llm.words import text_slices, word_spans
from shoplens.session import stage

BLOCK_WORDS = 256
BLOCKS_PER_SHARD = 1 << 17
MAX_REPEATS = 2


def share_by_weight(sizes: dict, weights: dict, total: float, max_repeats: int = MAX_REPEATS) -> dict:
    """Split ``total`` over sources by weight; none gets more than
    ``max_repeats`` times its size, and what is over goes to the others by
    weight until none is above."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level >= max_repeats * sizes[s]}
        if not full:
            return targets | {s: weights[s] * level for s in open_sources}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
            left -= targets[s]
        open_sources -= full
    return targets


def permute(index: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 for each seed, at ``index``.

    Four Feistel rounds over the next power of four; results beyond n go
    round again, which ends at a value below n."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    half = half.astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, m, s = out[todo], half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for k in range(4):
            f = (right + s + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def draw_shards(quotas: np.ndarray, blocks_per_shard: int, seed: int) -> list[np.ndarray]:
    """Blocks of each source in each shard: multinomial draws by what is left
    of the quotas, so the shards together meet every quota exactly."""
    rng, left, shards = np.random.default_rng(seed), quotas.astype(np.int64).copy(), []
    while left.sum():
        size = int(min(blocks_per_shard, left.sum()))
        taken = np.zeros_like(left)
        while (missing := size - int(taken.sum())) > 0:
            rest = left - taken
            taken += np.minimum(rest, rng.multinomial(missing, rest / rest.sum()))
        shards.append(taken)
        left -= taken
    return shards


def _spans(docs: DataFrame, block_words: int, text_col: str | None) -> DataFrame:
    """Cut rows with _start and _size (words, from the start of the source)
    where blocks end, texts included: one row per block that a row touches."""
    names = docs.columns

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        start, size = (batch.column(c).to_numpy() for c in ("_start", "_size"))
        n = np.where(size > 0, (start + size - 1) // block_words - start // block_words + 1, 0)
        rows = np.repeat(np.arange(len(n)), n)
        block = start[rows] // block_words + np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        begin = np.maximum(block * block_words, start[rows]) - start[rows]
        end = np.minimum((block + 1) * block_words, start[rows] + size[rows]) - start[rows]
        columns = {c: batch.column(c) for c in names if c != text_col}
        out = {c: v.take(pa.array(rows)) for c, v in columns.items()}
        if text_col:
            texts = []
            for first, data, offsets in text_slices(batch.column(text_col)):
                word, _ = word_spans(data, offsets)
                first_word = np.searchsorted(word, offsets)
                mine = np.flatnonzero((rows >= first) & (rows < first + len(offsets) - 1))
                r = rows[mine] - first
                edges = np.append(word, len(data))
                a = np.where(begin[mine] == 0, offsets[r], edges[first_word[r] + begin[mine]])
                b = np.where(end[mine] == size[rows[mine]], offsets[r + 1], edges[first_word[r] + end[mine]])
                raw = data.tobytes()
                texts += [raw[i:j].decode("utf-8", "replace") for i, j in zip(a.tolist(), b.tolist())]
            out[text_col] = pa.array(texts, pa.string())
        return pa.RecordBatch.from_arrays([*(out[c] for c in names), pa.array(block), pa.array(end - begin)],
                                          [*names, "_block", "words"])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", _block long, words long"
    return map_batches(docs, cut, schema)


def mix_sources(docs: DataFrame, weights, total_share: float, size_col: str, order: list[str],
                source_col: str = "source", text_col: str | None = None, block_words: int = BLOCK_WORDS,
                blocks_per_shard: int = BLOCKS_PER_SHARD, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Draw a mix in which each source has its target number of words.

    ``docs`` has the number of words of each row in ``size_col``.  Each
    source's rows, in the pseudorandom order of a hash of ``order``, form one
    stream of words cut into blocks.  ``weights`` maps the sources found
    (null included) to weights; the targets share ``total_share`` times all
    words.  Each shard draws how many blocks it takes from each source; the
    k-th draw of a source takes the block at place k of the source's own
    permutation, so no block is taken again before all others were.

    Returns the sources (source, source_size, target) and the mix: one row
    for each taken part of a row, with the input's columns, shard, slot and
    words; ``text_col``, if given, holds the part's text.  Parts of a block
    share a slot.  Rows without words are never taken.  The driver sees one
    number per source and shard.  Reruns draw the same mix.
    """
    spark = docs.sparkSession
    keyed = (docs.drop("shard", "slot", "words")
             .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")))
             .withColumn("_size", F.col(size_col).cast("long"))
             .withColumn("_order", F.xxhash64(F.lit(seed), *order)))
    keyed = stage(keyed)
    sizes = {r["_source"]: r["n"] for r in keyed.groupBy("_source").agg(F.sum("_size").alias("n")).collect()}
    name = {key: key[1:] if key else None for key in sizes}
    weight = weights(list(name.values()))
    targets = share_by_weight(sizes, {k: weight[name[k]] for k in sizes}, total_share * sum(sizes.values()))
    sources = spark.createDataFrame([(name[k], int(sizes[k]), float(targets[k])) for k in sorted(sizes)],
                                    f"{source_col} string, source_size long, target double")

    filled = [k for k in sorted(sizes) if sizes[k]]
    blocks = np.array([-(-sizes[k] // block_words) for k in filled], np.int64)
    quotas = np.array([min(MAX_REPEATS * b, round(targets[k] * b / sizes[k])) for k, b in zip(filled, blocks)], np.int64)
    draws, before = [], np.zeros_like(quotas)
    for shard, taken in enumerate(draw_shards(quotas, blocks_per_shard, seed)):
        draws += [(shard, k, int(a), int(n), int(b), i) for i, (k, a, n, b) in enumerate(
            zip(filled, before, taken, blocks)) if n]
        before = before + taken

    def take_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        draw, n, source = (batch.column(c).to_numpy() for c in ("draw", "blocks", "number"))
        block = permute(draw % n, n, source * 1_000_003 + seed)
        return pa.RecordBatch.from_arrays(
            [batch.column("shard"), batch.column("_source"), pa.array(block), batch.column("slot")],
            ["shard", "_source", "_block", "slot"])

    slots = (spark.createDataFrame(draws, "shard int, _source string, first long, n long, blocks long, number long")
             .repartition(max(1, len(draws) // 4))
             .select("shard", "_source", "blocks", "number",
                     F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
             .withColumn("slot", F.xxhash64(F.lit(seed), "_source", "draw")))
    taken = map_batches(slots, take_blocks, "shard int, _source string, _block long, slot long")
    placed = running_totals(keyed, "_source", "_size", ["_order", *order], "_start")
    parts = _spans(placed, block_words, text_col)
    mix = parts.join(taken, ["_source", "_block"]).drop("_source", "_block", "_size", "_order")
    return sources, mix.withColumnRenamed("_start", "source_offset")
