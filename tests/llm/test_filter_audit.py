"""The filter audit against a plain run of every order of the filters.

All texts and labels are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from shoplens.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng: random.Random) -> str:
    words = [rng.choice(["the", "Of", "naïve", "日本", "x" * 20, f"w{rng.randrange(300)}"]) for _ in range(rng.choice([20, 250]))]
    return rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", " cost $5", " A*B"])


def _rows() -> list[tuple]:
    rng = random.Random(4)
    texts = [_text(rng) for _ in range(30)] + [None, "", " ", "same same", "A", "SHOUTING " * 300, "　 \x1c"]
    texts += [rng.choice(texts) for _ in range(40)]
    return [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]


def _expected(rows, quality, toxic):
    least, kinds = {}, []
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        kinds.append((part or "", i, {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and i > least[text]}))
    out, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, i, fails in kinds:
            gone = False
            for step, name in enumerate(order, 1):
                cell = out[part, order, step]
                cell["unique_fails"] += fails[name] and sum(fails.values()) == 1
                if not fails[name]:
                    cell["kept"] += not gone
                elif gone:
                    cell["redundant"] += 1
                else:
                    gone = True
                    cell["removed"] += 1
                    cell["good_lost"] += i in quality
                    cell["toxic_lost"] += i in toxic
                    shapley[part, name] += 1
    for (part, order, step), cell in out.items():
        cell["shapley"] = shapley[part, order[step - 1]]
    return out


def _check(spark, rows):
    quality, toxic = {i for i in range(0, 80, 3)}, {i for i in range(0, 80, 7)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n_words int, part string")
    labels = spark.createDataFrame([(i, int(i in quality), int(i in toxic) if i % 2 == 0 or i in toxic else None)
                                    for i in range(0, 200)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels).collect()
    expected = _expected(rows, quality, toxic)
    assert len(got) == len(expected)
    for row in got:
        cell = expected[row["part"], row["filter_order"], row["step"]]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"):
            assert row[name] == cell[name], (row, cell)


def test_every_order_matches_a_plain_run(spark):
    _check(spark, _rows())


def test_repeated_rows_and_rows_without_an_id(spark):
    _check(spark, _rows()[:12] + _rows()[:6] + [(None, "same", "en"), (None, "same", "en"), (90, "same", "de"), (91, "same", "en")])


def test_counts_of_odd_texts(spark):
    texts = [None, "", "\t\n", "É é É", "a" * 300_000, "one\x0bone two", "🙂🙂 🙂🙂 #", "x\x00y"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    for row in filter_audit.count_texts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        assert (row["n_words"], row["n_distinct_words"], row["n_code_points"], row["n_capitals"], row["n_symbols"]) == (
            len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)))


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
    assert filter_audit.count_texts(docs).select(F.sum("n_words")).first()[0] is None
