"""How far the sources of a language differ in the words they use.

Each source's smoothed word shares are compared with those of every other
source and of the whole language.  A share depends only on how often the
source holds the word, so words are kept as bit sets, one for each source and
count: AND and popcount of two bit sets say how many words occur c times here
and d times there, and the divergence of all these words is one product.
Words missing in one or both sources follow as complements.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.llm.span_table import SpanTable
from shoplens.llm.words import spans, text_slices
from shoplens.session import stage

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 10 ** 9
# Counts of a language are cut into blocks of about this many, each one task's work.
COUNTS_PER_BLOCK = 200_000

# ASCII letters and every byte of a character beyond ASCII.
_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)], np.uint8)


def count_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term of ``docs`` (lang, source, text; none null):
    n, its occurrences, and docs, the documents that hold it.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case.  Counts merge in every task before they are shuffled."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        found = []
        for first, data, offsets in text_slices(batch.column(2)):
            start, end = spans(_LETTER[data], offsets)
            if not len(start):
                continue
            data, text = _LOWER[data], np.searchsorted(offsets, start, "right") - 1
            owner = SpanTable(data, start, end).owner
            cell, n = np.unique(text * len(start) + owner, return_counts=True)
            text, owner = cell // len(start), cell % len(start)
            cell, place = np.unique(group[first + text] * len(start) + owner, return_inverse=True)
            term, at = np.unique(cell % len(start), return_inverse=True)
            raw = data.tobytes()
            terms = pa.array([raw[a:b] for a, b in zip(start[term].tolist(), end[term].tolist())], pa.binary())
            found.append((cell // len(start), terms.cast(pa.string()).take(pa.array(at)),
                          np.bincount(place, n).astype(np.int64), np.bincount(place)))
        groups = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(groups // len(sources.dictionary))),
             sources.dictionary.take(pa.array(groups % len(sources.dictionary))),
             pa.concat_arrays([f[1] for f in found]) if found else pa.array([], pa.string()),
             *(pa.array(np.concatenate([f[i] for f in found]) if found else groups) for i in (2, 3))],
            ["lang", "source", "term", "n", "docs"])

    counts = map_batches(docs.select("lang", "source", "text"), count,
                         "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column) -> Column:
    """The smoothed share of a word, in units of 1 / SCALE, rounded down; at least 1."""
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"),
                               total.cast("decimal(20,0)"))


def _divergence(p, q):
    return (p - q) * (p - q) // q


class _Levels:
    """A source's bit sets of terms, one for each count; only 64-bit words that hold a term are kept."""

    def __init__(self, term: np.ndarray, n: np.ndarray, total: int, n_words: int):
        counts, level = np.unique(n, return_inverse=True)
        order = np.lexsort((level, term >> 6))
        term, level = term[order], level[order]
        word = term >> 6
        begins = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (level[1:] != level[:-1]))[:len(term)])
        bits = np.uint64(1) << (term & 63).astype(np.uint64)
        self.bits = np.bitwise_or.reduceat(bits, begins) if len(begins) else bits
        self.word, self.level = word[begins], level[begins]
        self.per_word = np.bincount(self.word, minlength=n_words)
        self.first = np.cumsum(self.per_word) - self.per_word
        self.terms = np.bincount(level, minlength=len(counts))
        # Python's whole numbers, since the product may pass 64 bits.
        self.shares = np.array([1 + SCALE * (c + 1) // total for c in counts.tolist()], np.int64)
        self.absent = 1 + SCALE // total if total else 1


def _compare(a: _Levels, b: _Levels, n_terms: int) -> tuple[int, int]:
    """The divergence of ``a`` from ``b`` and of ``b`` from ``a`` over all terms."""
    times = b.per_word[a.word]
    i = np.repeat(np.arange(len(a.word)), times)
    j = np.arange(len(i)) + np.repeat(b.first[a.word] - np.cumsum(times) + times, times)
    both = np.bitwise_count(a.bits[i] & b.bits[j]).astype(np.int64)
    i, j, both = a.level[i[both > 0]], b.level[j[both > 0]], both[both > 0]
    only_a = a.terms - np.bincount(i, both, len(a.terms)).astype(np.int64)
    only_b = b.terms - np.bincount(j, both, len(b.terms)).astype(np.int64)
    neither = n_terms - int(both.sum() + only_a.sum() + only_b.sum())
    forth = (both @ _divergence(a.shares[i], b.shares[j]) + only_a @ _divergence(a.shares, b.absent)
             + only_b @ _divergence(a.absent, b.shares) + neither * _divergence(a.absent, b.absent))
    back = (both @ _divergence(b.shares[j], a.shares[i]) + only_a @ _divergence(b.absent, a.shares)
            + only_b @ _divergence(b.shares, a.absent) + neither * _divergence(b.absent, a.absent))
    return int(forth), int(back)


def _compare_block(table: pa.Table) -> pa.Table:
    """Divergences of all sources of a language over one block of its terms."""
    sources = table["source"].combine_chunks().dictionary_encode()
    source = sources.indices.to_numpy()
    total = np.zeros(len(sources.dictionary), np.int64)
    total[source] = table["total"].to_numpy()
    used = table.filter(pc.is_valid(table["term"]))
    source = source[pc.is_valid(table["term"]).to_numpy()]
    terms = used["term"].combine_chunks().dictionary_encode()
    n, term, n_terms = used["n"].to_numpy(), terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
    # Terms of like frequency lie next to each other, so fewer counts meet in a word.
    place = np.empty(n_terms, np.int64)
    place[np.argsort(np.bincount(term, n, n_terms), kind="stable")] = np.arange(n_terms)
    order = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[order], np.arange(len(total) + 1))
    levels = [_Levels(place[term[order[a:b]]], n[order[a:b]], int(t), n_terms // 64 + 1)
              for a, b, t in zip(bounds[:-1], bounds[1:], total)]
    here, there, value = [], [], []
    for i, a in enumerate(levels):
        for j, b in enumerate(levels[:i]):
            here += [i, j]
            there += [j, i]
            value += _compare(a, b, n_terms)
    return pa.table({"lang": table["lang"].combine_chunks().take(pa.array(np.zeros(len(here), np.int64))),
                     "source": sources.dictionary.take(pa.array(here, pa.int64())),
                     "item": sources.dictionary.take(pa.array(there, pa.int64())), "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                  counts_per_block: int = COUNTS_PER_BLOCK) -> DataFrame:
    """Divergences between the sources of each language, and each source's marking terms.

    ``docs`` has lang, source and text, null read as ''.  A language keeps
    the terms found in at least ``min_documents`` of its rows (repeated rows
    count each).  With p = 1 + floor(10^9 (count + 1) / (all counts + kept
    terms)) for a source and q the same for what it is compared with, a term
    adds floor((p - q)^2 / q).

    Returns lang, source, part, item, value and rank (by value, then item).
    Part ``pair`` has every other source of the language, with the sum over
    all kept terms (0 without any); part ``term`` the ``top_terms`` terms
    that the source uses more than the language does.  An empty table gives
    no rows.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stage(count_terms(texts))
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .filter(F.col("docs") >= min_documents).drop("docs"))
    used = stage(counts.drop("docs").join(kept, ["lang", "term"]))

    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"))
    of_lang = of_source.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("rows").alias("rows"))
    n_terms = used.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = stage(
        texts.select("lang", "source").distinct()
        .join(of_source.drop("rows"), ["lang", "source"], "left").join(of_lang, "lang", "left").join(n_terms, "lang", "left")
        .fillna(0).select("lang", "source", (F.col("n") + F.col("terms")).alias("total"),
                          (F.col("lang_total") + F.col("terms")).alias("lang_total"),
                          F.greatest(F.lit(1), F.ceil(F.col("rows") / counts_per_block)).alias("blocks")))
    used = used.join(groups, ["lang", "source"])

    # A row without a term stands for each source in each block, so that none is missing there.
    present = groups.select("lang", "source", "total", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    placed = used.select("lang", "source", "total", "term", "n", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"))
    pairs = (placed.unionByName(present).groupBy("lang", "block")
             .applyInArrow(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("lang_n"), F.col("lang_total"))
    marking = (used.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
               .select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(marking, "term").filter(F.col("rank") <= top_terms))
