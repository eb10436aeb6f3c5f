"""Source divergences against sums over every term.

All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import source_divergence
from shoplens.llm.span_table import SpanTable

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
SCALE = 10 ** 9


def _expected(rows, top):
    counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= 3]
        whole = Counter()
        for s in names:
            whole.update(counts[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (count[t] + 1) // total for t in kept}

        q, share = shares(whole), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            p = share[s]
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o.encode()) for o, r in share.items() if o != s]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def _rows():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("Ab", "naïve", "日本", "the", "Zz") for b in "abcdefghijklmnop"]
    rows = []
    for i in range(160):
        # One source holds most rows; another has no term that is kept.
        source = "hot" if i % 3 else rng.choice(["a", "b", None, "", "é"])
        text = " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(rng.choice([0, 5, 60])))
        rows.append((rng.choice(["en", "de", None]), source, text))
    return rows + [("en", "rare", "onlyhere 12"), ("xx", "one", "few words"), ("xx", "two", None), ("yy", "alone", "a a a")]


@pytest.mark.parametrize("counts_per_block", [40, 200_000])
def test_divergences_match_sums_over_every_term(spark, counts_per_block):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, n int")
    got = source_divergence.audit_sources(docs, top_terms=7, counts_per_block=counts_per_block).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _expected(rows, 7)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(docs).count() == 0


def test_span_table_tells_all_spans_apart():
    rng = random.Random(6)
    words = ["".join(rng.choice("ab") for _ in range(rng.choice([1, 7, 8, 9, 17]))).encode() for _ in range(5000)]
    ends = np.cumsum([len(w) for w in words])
    table = SpanTable(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert len(table.distinct()) == len(set(words))
    assert all(words[i] == words[j] for i, j in enumerate(table.owner))
