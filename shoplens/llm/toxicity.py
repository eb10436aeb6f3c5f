"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are words and word beginnings, so unseen forms of a known stem still
match.  Every word of the examples is a dimension.  Terms that mark toxic
examples hold a fixed share of a vector: in a long text a single insult would
otherwise drown in ordinary words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.llm.logistic import fit_logistic, sigmoid
from shoplens.llm.words import mix, span_hashes, spans, text_slices
from shoplens.session import stage

# Labelled examples to search, by label (1: toxic).
EXAMPLES = {0: 9000, 1: 3000}
NEIGHBOURS = 15
MIN_TEXTS = 3
MIN_LIFT = 10.0
PREFIX_BYTES = (4, 5, 6, 7, 8)
MARKING_SHARE = 0.9
VOTE_POWER = 2
COMMON_TERMS = 512
TEXTS_PER_BLOCK = 128

# Letters: ASCII letters and every byte of a character beyond ASCII.
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() or b > 127 for b in range(256)])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and term hash of every word and word beginning."""
    start, end = spans(_LETTER[data], offsets)
    text = np.searchsorted(offsets, start, "right") - 1
    terms, texts = [span_hashes(data, start, end)], [text]
    for k in PREFIX_BYTES:
        longer = end - start > k
        terms.append(mix(span_hashes(data, start[longer], start[longer] + k) + np.uint64(k)))
        texts.append(text[longer])
    return np.concatenate(texts), np.concatenate(terms)


def _term_counts(texts: DataFrame, known: np.ndarray | None) -> DataFrame:
    """In how many texts each term (of ``known``, if given) occurs."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for _, data, offsets in text_slices(batch.column(0)):
            text, term = _terms(data, offsets)
            if known is not None:
                at = np.minimum(np.searchsorted(known, term), len(known) - 1)
                text, term = text[known[at] == term], term[known[at] == term]
            order = np.lexsort((text, term))
            text, term = text[order], term[order]
            found.append(term[np.append(True, (term[1:] != term[:-1]) | (text[1:] != text[:-1]))[:len(term)]])
        terms, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    return map_batches(texts, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class ExampleIndex:
    """Labelled examples as an inverted index.

    ``terms`` (sorted), ``idf`` and ``marking`` describe the dimensions.
    Posting lists are ordered by term, then example.  Long lists are also
    rows of ``common``, and ``common_row`` has a term's row or -1."""

    terms: np.ndarray
    idf: np.ndarray
    marking: np.ndarray
    begins: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    common_row: np.ndarray
    toxic: np.ndarray
    names: np.ndarray
    base_rate: float
    clean_weight: float
    calibration: np.ndarray

    @functools.cached_property
    def common(self) -> np.ndarray:
        """Weights of the longest lists by example; built where it is used, so that it never travels."""
        out = np.zeros((int(self.common_row.max(initial=-1)) + 1, len(self.toxic)), np.float32)
        for term in np.flatnonzero(self.common_row >= 0):
            own = slice(self.begins[term], self.begins[term + 1])
            out[self.common_row[term], self.examples[own]] = self.weights[own]
        return out

    def search(self, at: np.ndarray, weight: np.ndarray, begins: np.ndarray, k: int, but: np.ndarray | None = None):
        """For each text its exact ``k`` most similar examples and their
        similarities, without example ``but``; ties go to the earlier example."""
        for low in range(0, len(begins) - 1, TEXTS_PER_BLOCK):
            bounds = begins[low:low + TEXTS_PER_BLOCK + 1]
            terms, weights = at[bounds[0]:bounds[-1]], weight[bounds[0]:bounds[-1]]
            text, row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), self.common_row[terms]
            block = np.zeros((len(bounds) - 1, len(self.common)), np.float32)
            block[text[row >= 0], row[row >= 0]] = weights[row >= 0]
            for i, sums in enumerate(block @ self.common):
                rare = np.flatnonzero(row[bounds[i] - bounds[0]:bounds[i + 1] - bounds[0]] < 0) + bounds[i] - bounds[0]
                first, size = self.begins[terms[rare]], self.begins[terms[rare] + 1] - self.begins[terms[rare]]
                places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
                sums = sums + np.bincount(self.examples[places], self.weights[places] * np.repeat(weights[rare], size), len(sums))
                if but is not None:
                    sums[but[low + i]] = 0
                # Rounded, since equal examples may differ in the last digit.
                order = np.round(sums, 6)
                least = np.partition(order, -k)[-k] if len(order) > k else 0
                best = np.flatnonzero((order >= least) & (order > 0))
                best = best[np.lexsort((best, -order[best]))[:k]]
                yield best, sums[best]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples of one text."""
        return next(self.search(terms, weights, np.array([0, len(terms)]), k))

    def vote(self, examples: np.ndarray, similarity: np.ndarray) -> float:
        """Share of toxic votes, each weighted by a power of its similarity; the
        base rate votes too, with the weight of one weak neighbour."""
        weight = similarity ** VOTE_POWER * np.where(self.toxic[examples], 1.0, self.clean_weight)
        return float((weight @ self.toxic[examples] + 0.1 * self.base_rate) / (weight.sum() + 0.1))


def _vectors(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray, idf: np.ndarray, marking: np.ndarray):
    """Per text its term numbers and unit TF-IDF weights, as flat arrays with begins.
    Marking terms hold ``MARKING_SHARE`` of the squared length where both kinds occur."""
    n = len(offsets) - 1
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0), np.zeros(n + 1, np.int64)
    text, term = _terms(data, offsets)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    hit = terms[at] == term
    cells, counts = np.unique(text[hit] * len(terms) + at[hit], return_counts=True)
    text, at = cells // len(terms), cells % len(terms)
    weight = (1 + np.log(counts)) * idf[at]
    marks = marking[at]
    of_marks, of_others = (np.bincount(text, weight ** 2 * kind, n)[text] for kind in (marks, ~marks))
    share = np.where(marks, MARKING_SHARE, 1 - MARKING_SHARE) ** ((of_marks > 0) & (of_others > 0))
    return at, weight * np.sqrt(share / np.where(marks, of_marks, of_others)), np.searchsorted(text, np.arange(n + 1))


def _few_at_once(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a few texts at a time, so that their terms take little memory."""
    for first in range(0, len(texts), TEXTS_PER_BLOCK):
        for _, data, offsets in text_slices(texts.slice(first, TEXTS_PER_BLOCK)):
            yield data, offsets


def _word_counts(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts (sorted hashes) and in how many texts each occurs."""
    found = []
    for data, offsets in _few_at_once(texts):
        start, end = spans(_LETTER[data], offsets)
        text, word = np.searchsorted(offsets, start, "right") - 1, span_hashes(data, start, end)
        order = np.lexsort((text, word))
        text, word = text[order], word[order]
        found.append(word[np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(word)]])
    return np.unique(np.concatenate(found), return_counts=True)


def build_index(labelled: DataFrame, text_col: str = "text", name_col: str = "doc_id") -> ExampleIndex | None:
    """Index the rows labelled ``toxic`` (1 or 0); None without examples of both kinds.

    All examples reach the driver and every task, so ``labelled`` should be a
    sample of bounded size, see ``EXAMPLES``.  Its optional column ``weight`` says
    how many labelled texts a row stands for."""
    rows = stage(labelled.filter(F.col("toxic").isNotNull()).select(
        F.coalesce(text_col, F.lit("")).alias("t"), F.col("toxic").cast("int").alias("y"), F.col(name_col).alias("name"),
        (F.col("weight") if "weight" in labelled.columns else F.lit(1.0)).alias("weight")))
    # Columns rather than rows reach the driver: texts and term counts take little more than their own size.
    sample = rows.toArrow().combine_chunks()
    order = sorted(range(sample.num_rows), key=lambda i: (-sample["y"][i].as_py(), str(sample["name"][i])))
    sample = sample.take(pa.array(order, pa.int64()))
    toxic, weights, texts = sample["y"].to_numpy() == 1, sample["weight"].to_numpy(), sample["t"]
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not (n_toxic and n_clean):
        return None
    in_kind = {y: rows.filter(F.col("y") == y).select("t") for y in (0, 1)}

    def counted(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        table = found.toArrow()
        terms = table["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        return terms[order], table["n"].to_numpy()[order].astype(float)

    known, in_toxic = counted(_term_counts(in_kind[1], None).filter(F.col("n") >= MIN_TEXTS))
    in_clean = np.zeros(len(known))
    if len(known):
        found, counts = counted(_term_counts(in_kind[0], known))
        in_clean[np.searchsorted(known, found)] = counts
    # Counts less and plus a margin of chance, so that rare terms need a clear lead.
    chosen = (in_toxic - np.sqrt(in_toxic)) / n_toxic >= MIN_LIFT * (in_clean + 0.5) / n_clean
    words, in_texts = _word_counts(texts)
    terms = np.union1d(words, known[chosen])
    counts = np.zeros(len(terms))
    counts[np.searchsorted(terms, words)] = in_texts
    counts[np.searchsorted(terms, known[chosen])] = (in_toxic + in_clean)[chosen]
    marking, idf = np.isin(terms, known[chosen]), np.log((len(toxic) + 1) / np.maximum(counts, 1))

    parts, begin = [], 0
    for data, offsets in _few_at_once(texts):
        at, weight, begins = _vectors(data, offsets, terms, idf, marking)
        parts.append((at.astype(np.int32), weight.astype(np.float32),
                      np.repeat(np.arange(len(begins) - 1, dtype=np.int32), np.diff(begins)) + np.int32(begin)))
        begin += len(begins) - 1
    at, weight, example = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(at, kind="stable")
    begins = np.searchsorted(at[order], np.arange(len(terms) + 1))
    frequent = np.argsort(-np.diff(begins), kind="stable")[:COMMON_TERMS]
    common_row = np.full(len(terms), -1, np.int32)
    common_row[frequent] = np.arange(len(frequent))
    clean_weight = weights[~toxic].mean() / weights[toxic].mean()
    own = np.searchsorted(example, np.arange(len(toxic) + 1))
    bare = np.bincount(example, marking[at], len(toxic)) == 0
    rate = (bare & toxic).sum() / max(1e-9, (bare & toxic).sum() + clean_weight * (bare & ~toxic).sum())
    index = ExampleIndex(terms, idf, marking, begins, example[order], weight[order], common_row, toxic,
                         np.array(sample["name"].to_pylist()), float(rate), clean_weight, np.zeros(2))
    # Each example, judged by the others, shows what a share of votes is worth.
    raw = np.array([index.vote(*near) for near in index.search(at, weight, own, NEIGHBOURS, np.arange(len(toxic)))])
    calibration = fit_logistic(raw, toxic.astype(float), np.where(toxic, 1.0, clean_weight), ridge=0.01)
    return replace(index, calibration=calibration)


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", name_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with ``score`` (probability that it is toxic) and
    ``evidence`` (names of up to three nearest examples); input columns of
    these names are replaced.

    ``labelled`` has a text, a name and toxic (1 or 0), see ``build_index``.
    Texts that share no term with the examples, null and empty ones included,
    have no neighbours and get the score of examples without a marking term.  Without labels of both
    kinds the score is 0.
    """
    kept = docs.drop("score", "evidence")
    index = build_index(labelled, text_col, name_col)
    if index is None:
        return kept.withColumns({"score": F.lit(0.0), "evidence": F.array().cast("array<string>")})
    column = kept.columns.index(text_col)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes, evidence = [], []
        for _, data, offsets in text_slices(batch.column(column)):
            vectors = _vectors(data, offsets, index.terms, index.idf, index.marking)
            for near, similarity in index.search(*vectors, NEIGHBOURS):
                votes.append(index.vote(near, similarity))
                evidence.append([str(x) for x in index.names[near[:3]]])
        scores = sigmoid(index.calibration[0] + index.calibration[1] * np.array(votes))
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.string()))],
            [*batch.schema.names, "score", "evidence"])

    return map_batches(kept, score, ", ".join(f"`{n}` {t}" for n, t in kept.dtypes)
                       + ", score double, evidence array<string>")
