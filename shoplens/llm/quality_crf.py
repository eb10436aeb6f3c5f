"""Text quality from lines: a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.llm.logistic import fit_logistic, sigmoid
from shoplens.llm.words import span_hashes, spans, text_slices, word_spans

# Labelled texts to learn from, by label (1: good).
TRAINING_TEXTS = {0: 4000, 1: 4000}
STEPS = 250


def _classes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_NEWLINE = _classes("\n")
_UPPER = _classes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _classes("0123456789")
_SYMBOL = _classes("#*$%&|<>{}[]=~^\\_@")
_MARK = _classes("!?")
_STOP = _classes(".,;:")


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: their own and neighbouring features, their length in
    bytes, and the index of each text's first line (and the end)."""
    start, end = spans(~_NEWLINE[data], offsets)
    word, word_end = word_spans(data, offsets)
    first_word = np.searchsorted(word, start)
    n_words = np.searchsorted(word, end) - first_word
    kept = n_words > 0
    start, end, first_word, n_words = start[kept], end[kept], first_word[kept], n_words[kept]
    first_line = np.searchsorted(start, offsets)
    n = len(start)
    if not n:
        return np.zeros((0, 34)), np.zeros(0), first_line
    size = (end - start).astype(float)

    def share(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (sums[end] - sums[start]) / size

    hashes = span_hashes(data, word, word_end)
    line = np.repeat(np.arange(n), n_words).astype(np.uint64)
    distinct = np.unique((line << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
    distinct = np.bincount(distinct.astype(np.int64), minlength=n)
    again = np.append(False, hashes[1:] == hashes[:-1])
    again[first_word] = False
    again = np.bincount(line.astype(np.int64), weights=again, minlength=n) / n_words
    own = np.column_stack([
        np.log1p(n_words) / 5, np.minimum(size / n_words / 10, 3), share(_UPPER), share(_DIGIT),
        np.minimum(10 * share(_SYMBOL), 3), np.minimum(10 * share(_MARK), 3), 5 * share(_STOP),
        1 - distinct / n_words, again, _STOP[data[word_end[first_word + n_words - 1] - 1]], np.ones(n)])
    blank = np.zeros((1, own.shape[1]))
    before, after = np.vstack([blank, own[:-1]]), np.vstack([own[1:], blank])
    begins = first_line[:-1][np.diff(first_line) > 0]
    ends = first_line[1:][np.diff(first_line) > 0] - 1
    before[begins], after[ends] = 0, 0
    return np.hstack([own, before, after, (n_words < 4)[:, None]]), size, first_line


@dataclass(frozen=True)
class LineField:
    """Weights of the field: ``emission`` gives each line's log-odds of being
    good, ``stay`` the log-odds weight of keeping a bad or a good label on the
    next line, and ``calibration`` turns a text's good share into a score."""

    emission: np.ndarray
    stay: np.ndarray
    calibration: np.ndarray


def _step(message: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Carry the log-odds of one line to its neighbour."""
    return np.logaddexp(message + stay[1], 0) - np.logaddexp(message, stay[0])


def marginals(odds: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once: the log-odds of each line seen
    from before (itself included), from behind (itself excluded), and both."""
    forward, backward = odds.copy(), np.zeros_like(odds)
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    begins, ends, lengths = first[:-1][order], first[1:][order] - 1, n[order]
    for k in range(1, int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -k, "left"))
        at = begins[:active] + k
        forward[at] += _step(forward[at - 1], stay)
        at = ends[:active] - k
        backward[at] = _step(backward[at + 1] + odds[at + 1], stay)
    return forward, backward, forward + backward


def _good_share(p: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.vstack([[0, 0], np.cumsum(np.column_stack([p * size, size]), axis=0)])
    good, total = (sums[first[1:]] - sums[first[:-1]]).T
    return np.where(total > 0, good / np.maximum(total, 1), 0)


def fit_field(texts: list[str], good: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximize the likelihood of the texts' labels on their lines (Adam)."""
    features, sizes, firsts, begin = [], [], [np.zeros(1, np.int64)], 0
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        x, size, first = line_features(data, offsets)
        features.append(x)
        sizes.append(size)
        firsts.append(first[1:] + begin)
        begin += len(x)
    x, size, first = np.vstack(features), np.concatenate(sizes), np.concatenate(firsts)
    n = np.diff(first)
    y = np.repeat(good.astype(float), n)
    # Both kinds of text and texts of any length count alike.
    balance = np.where(good > 0, 0.5 / max(1, (good > 0).sum()), 0.5 / max(1, (good == 0).sum()))
    weight = np.repeat(balance / np.maximum(n, 1), n)
    inner = np.ones(len(x), bool)
    inner[first[1:][n > 0] - 1] = False
    inner = np.flatnonzero(inner)
    c = np.zeros(x.shape[1] + 2)
    mean, square = np.zeros_like(c), np.zeros_like(c)
    for t in range(1, steps + 1):
        odds, stay = x @ c[:-2], c[-2:]
        forward, backward, both = marginals(odds, first, stay)
        a, b = forward[inner], backward[inner + 1] + odds[inner + 1]
        joint = np.stack([np.full_like(a, stay[0]), a, b, a + b + stay[1]])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        w, label = weight[inner], y[inner]
        slope = np.concatenate([x.T @ (weight * (y - sigmoid(both))),
                                [(w * ((label == 0) - joint[0])).sum(), (w * ((label == 1) - joint[3])).sum()]])
        slope -= 1e-4 * c
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        c = c + 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    share = _good_share(sigmoid(marginals(x @ c[:-2], first, c[-2:])[2]), size, first)
    return LineField(c[:-2], c[-2:], fit_logistic(share, good.astype(float), ridge=0.01))


def score_quality(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score``, the probability of good quality;
    an input column of that name is replaced.

    ``labelled`` has a text and good (1 or 0).  All its rows are brought to the driver to fit the field, so
    it should be a sample of bounded size, see ``TRAINING_TEXTS``.  Texts without words score 0.
    Without labels of both kinds the score is the share of good ones, or 0.5.
    """
    sample = sorted(labelled.filter(F.col("good").isNotNull())
                    .select("good", F.coalesce(text_col, F.lit("")).alias("t")).collect())
    good = np.array([r["good"] for r in sample])
    kept = docs.drop("score")
    if len(set(good.tolist())) < 2:
        return kept.withColumn("score", F.lit(float(good.mean()) if len(good) else 0.5))
    field = fit_field([r["t"] for r in sample], good)
    column = kept.columns.index(text_col)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = []
        for _, data, offsets in text_slices(batch.column(column)):
            x, size, first = line_features(data, offsets)
            p = sigmoid(marginals(x @ field.emission, first, field.stay)[2])
            share = _good_share(p, size, first)
            calibrated = sigmoid(field.calibration[0] + field.calibration[1] * share)
            scores.append(np.where(np.diff(first) > 0, calibrated, 0.0))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                          [*batch.schema.names, "score"])

    return map_batches(kept, score, ", ".join(f"`{n}` {t}" for n, t in kept.dtypes) + ", score double")
