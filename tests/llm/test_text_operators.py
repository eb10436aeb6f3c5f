"""Text operators against brute force, exact round trips and odd rows.

All texts, urls and keys here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import (embedding_dedup, frames, jaccard_join, jobs, line_dedup, mixing, packing, quality_crf,
                          quality_rules, secret_scan, toxicity, url_filter)
from shoplens.operators.links import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, slot string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < .3 else f"w{rng.randrange(4000)}"
                    for _ in range(n))


def _texts() -> list[str | None]:
    """Plain texts, near and exact copies, and odd ones."""
    rng = random.Random(5)
    base = [_sentence(rng, rng.choice([8, 40, 120, 300])) for _ in range(40)]
    near = []
    for text in base[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", "  \n\t ", "one", "One two", "one TWO", "é\u3000ü \x0b x", "a b c a b c a b c",
           "w " * 30_000, "same\nsame\nsame\nother line\n\n"]
    return base + near + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_rule_metrics_match_a_plain_count(docs):
    for row in quality_rules.apply_quality_rules(docs).collect():
        text = row["text"] or ""
        words, m = WORD.findall(text), row["metrics"]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row["kept"] == (not row["broken_rules"])


def test_near_duplicates_match_all_pairs(docs):
    texts, lower = dict(enumerate(_texts())), str.maketrans({c: c + 32 for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = [w.translate(lower) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    label[a] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_under_a_repeated_id(spark):
    rng = random.Random(8)
    one, other = _sentence(rng, 200), _sentence(rng, 200)
    rows = [(1, one), (1, other), (1, other), (2, one + " more"), (3, other + " more"), (4, _sentence(rng, 200))]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in got.collect()) == [(1, 1)] * 3 + [(2, 1), (3, 1), (4, 4)]


def test_one_of_near_duplicates_stays_whatever_the_ids(spark):
    rng = random.Random(11)
    a, b, c, d = (_sentence(rng, 200) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a + " more"), (None, c), (None, d), (None, b + " more"), (3, d + " more"), (None, None)]
    got = corpus_pipeline.keep_one_of_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, got)) == Counter([(1, a), (1, b), (None, c), (3, d + " more"), (None, None)])


def test_common_shingles_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COUNTED_TEXTS", 700)
    often, seldom = "one two three four five", "six seven eight nine ten"
    rows = [(often if i % 250 == 0 else seldom if i % 2400 == 1 else f"word number {i} stands alone",) for i in range(12_000)]
    texts = spark.createDataFrame(rows, "text string")
    found = jaccard_join._common_shingles(texts, "text")
    expected = [v[0] for v in jaccard_join.shingle_sets(pa.array([often]))]
    assert found.tolist() == expected


def test_a_large_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(120)]
    rows = []
    for i in range(150):
        copy = list(base)
        copy[rng.randrange(120)] = f"changed{i}"
        rows.append((i, " ".join(copy)))
        # Four texts each share a passage.
        rows.append((1000 + i, " ".join([f"w{i}x{k}" for k in range(120)] + [f"p{i // 4}x{k}" for k in range(80)])))
    compared, moved = [], []
    verified, stage = jaccard_join._verified, jaccard_join.stage

    def counting(pairs, *args):
        compared.append(pairs.count())
        return verified(pairs, *args)

    def watching(df):
        staged = stage(df)
        if "text" in staged.columns:
            moved.append(staged.count())
        return staged

    monkeypatch.setattr(jaccard_join, "_verified", counting)
    monkeypatch.setattr(jaccard_join, "stage", watching)
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {i: 0 if i < 150 else i for i, _ in rows}
    assert sum(compared) <= 2 * len(rows)
    # Texts that only share a passage aren't fetched.
    assert sum(moved) <= 150


def test_near_copies_meet_once_whatever_number_of_keys_they_share(spark, monkeypatch):
    rng = random.Random(4)
    made = []
    for i in range(40):
        copy = [f"b{k}" for k in range(300)]
        copy[rng.randrange(300)] = f"changed{i}"
        made.append(" ".join(copy))
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    keys = jaccard_join._key_rows(texts, "text", np.empty(0, np.uint64)).withColumn("class", F.col("set"))
    sketches = jaccard_join._signatures(texts, "doc_id", "text").drop("doc_id", "_row")
    met = jaccard_join._pairs_across(keys, sketches)
    assert met.distinct().count() == 40 * 39 // 2
    assert met.count() < 1.1 * 40 * 39 // 2


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 9, 30, 255, 256, 700):
        for _ in range(40):
            a = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64))
            common = np.sort(rng.choice(a, len(a) * int(rng.integers(0, 3)) // 2, replace=False))
            lost = len(a) // 5
            b = np.sort(a[lost:])
            if 100 * len(b) >= 80 * len(a):
                assert set(jaccard_join.sketch_keys(a, common)) & set(jaccard_join.sketch_keys(b, common))


def test_keys_are_short():
    values = np.unique(np.random.default_rng(5).integers(0, 2 ** 63, 600).astype(np.uint64))
    keys = jaccard_join.sketch_keys(values, values[:0])
    assert len(keys) > 600 // 4 and keys.max() < 2 ** 40


def test_few_links_take_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = components(spark.range(1, 400).selectExpr("id AS a", "id - id % 4 AS b"))
        assert found.rdd.getNumPartitions() <= 2
        assert {r["id"]: r["component"] for r in found.collect()} == {n: n - n % 4 for n in range(400) if n != 0} | {0: 0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_each_pair_moves_one_text_more(spark, monkeypatch):
    """The text that many others are compared with is stored once, the others not at all."""
    words = [f"w{k}" for k in range(200)]
    rows = [(n, " ".join(words[:-1] + [f"x{n}"])) for n in range(30)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string")
    signed = jaccard_join._signatures(docs, "doc_id", "text").dropDuplicates(["set"])
    names = {r["doc_id"]: r["set"] for r in signed.collect()}
    pairs = spark.createDataFrame([(names[0], names[n]) for n in range(1, 30)], "a long, b long")
    stored, stage = [], jaccard_join.stage

    def watching(df):
        out = stage(df)
        stored.extend(out.count() for kind in df.dtypes if kind[0].startswith("text"))
        return out
    monkeypatch.setattr(jaccard_join, "stage", watching)
    found = jaccard_join._verified(pairs, signed, docs, "doc_id", "text")
    assert {(r["a"], r["b"]) for r in found.collect()} == {(names[0], names[n]) for n in range(1, 30)}
    assert stored == [1]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 8))
    vectors = [v.tolist() for v in np.vstack([base, base[:12] + rng.normal(scale=.15, size=(12, 8)), base[:3]])]
    vectors += [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {i: set() for i, _, _ in rows}
    for i, a, x in rows[:45]:
        for j, b, y in rows[:45]:
            if i != j and x is not None and x == y:
                if np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links[i].add(j)
    got = {r["vec_id"]: r for r in embedding_dedup.similar_vectors(df).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert all(got[i]["component_id"] == got[j]["component_id"] for i in links for j in links[i])


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path()
    plain = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, capacity=256)
    rows = packed.orderBy("doc_id", "start").collect()
    whole = {r["sequence_id"]: r["ids"] for r in packing.assemble(packed).collect()}
    assert max(map(len, whole.values())) <= 4 * 256
    found: dict[int, list[int]] = {}
    for r in rows:
        ids = np.frombuffer(whole[r["sequence_id"]], "<u4")[r["offset"]:r["offset"] + r["length"]]
        found.setdefault(r["doc_id"], []).extend(ids.tolist())
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(_texts())}


def test_packing_job_carries_token_ids(spark, docs, scratch):
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    got = jobs.pack_texts(spark, scratch)
    assert "crc32(ids" in got._jdf.queryExecution().optimizedPlan().toString()
    want = packing.pack_documents(docs, jobs.tokenizer_path(), with_ids=False)
    assert got.dtypes == want.dtypes
    key = ["doc_id", "piece", "length", "ids_crc32"]
    assert sorted(map(tuple, got.select(key).collect())) == sorted(map(tuple, want.select(key).collect()))


def test_tokens_of_odd_words():
    encode = packing.WordTokenizer(jobs.tokenizer_path())
    texts = ["don't we'll. it's, a.b,c 12,345. x , .", "<|endoftext|> A<|startoftext|>b", "Σίσυφος ΟΔΟΣ. x\x1cy\x01z",
             "e\u0301 é. \u0301a , .", "..., .,. ,", "İ. ß, ŒÀ"]
    assert list(encode.encode(texts)) == [encode._whole(t) for t in texts]


def test_token_ids_stay_out_of_python_while_pieces_are_placed(spark, docs):
    packed = packing.pack_documents(docs, jobs.tokenizer_path())
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    (sent,) = re.findall(r"ArrowEvalPython \[place\((.*?)\)", plan)
    assert "length" in sent and "ids" not in sent
    assert "MapInArrow" not in plan


def test_plan_uses_every_piece_once():
    histogram = {4096: 3, 4000: 50, 96: 20, 60: 30, 36: 30, 1500: 7, 2: 9, 1: 1}
    used: Counter = Counter()
    for lengths, times in packing.plan_packs(histogram):
        assert sum(lengths) <= 4096
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == histogram
    assert packing.plan_packs({}) == []


def test_mix_meets_targets_and_keeps_texts(spark, docs):
    sized = docs.withColumn("size", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"),
                                                    lambda w: w != "")))
    sources, mix = mixing.mix_sources(sized, jobs.source_weights, 1.5, "size", ["doc_id"], text_col="text",
                                      block_words=64)
    targets = {r["source"]: r for r in sources.collect()}
    taken, per_doc = Counter(), Counter()
    sizes = {r["doc_id"]: r["size"] for r in sized.collect()}
    texts = dict(enumerate(_texts()))
    for r in mix.collect():
        assert len(WORD.findall(r["text"])) == r["words"] and r["text"] in texts[r["doc_id"]]
        taken[r["source"]] += r["words"]
        per_doc[r["doc_id"]] += r["words"]
    assert all(abs(taken[s] - r["target"]) <= 64 for s, r in targets.items())
    assert all(n <= 2 * sizes[i] for i, n in per_doc.items())


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"Shared footer\nstory {i} has words of its own\n\nmore {i}", "a") for i in range(20)]
    rows += [(100 + i, "copied page\nwith two lines", "a") for i in range(20)] + [(200, None, "a"), (201, "", None)]
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_pages=5).collect()}
    assert got[3]["text"] == "story 3 has words of its own\n\nmore 3" and got[3]["dropped_lines"] == 1
    assert got[100]["text"] == "copied page\nwith two lines"
    assert got[200]["text"] is None and got[201]["text"] == "" and len(got) == len(rows)


def test_boilerplate_goes_from_short_pages(spark):
    footer = "a shared footer longer than the page around it"
    rows = [(i, f"{footer}\nstory {i}", "a") for i in range(20)] + [(50, footer, "a")]
    rows += [(100 + i, "copied page\n" + "\n" * i + " two lines", "a") for i in range(20)]
    got = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (f"story {i}", 1) if i < 50 else ("", 1) if i == 50 else (t, 0) for i, t, _ in rows}


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.org", "/x", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://WWW.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
            "http://example.net": ("example.net", "", None, "allow"), "x://b.a.org/xy#z": ("b.a.org", "/xy", "a.org/x", "block"),
            "http://ba.org/x": ("ba.org", "/x", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, *urls]], "url string, rule string")
    got = url_filter.filter_urls(pages, rules).collect()
    assert len(got) == 2 * len(urls)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in got)
    assert url_filter.filter_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(got)


def test_secrets_are_told_from_numbers(spark):
    rng = random.Random(2)
    hexed = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"some words password=f{hexed(20)} and more" if i % 2 else f"call {rng.randrange(10**15, 10**16)} now", "s")
            for i in range(60)] + [(99, None, None), (98, "", "s")]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {i: bool(i % 2) for i in range(60)}


def test_every_secret_of_a_word_is_a_candidate(spark):
    # Keys made up for the test.
    text = 'é set S3_SECRET_ACCESS_KEY=wJalrXUtnFEMI7MDENG now {"token":"a1b2c3d4e5f6a7","id":"a1b2c3d4e5f6a7"} end'
    got = secret_scan.find_candidates(spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string"))
    rows = sorted(got.collect(), key=lambda r: r["position"])
    assert [r["candidate"] for r in rows] == ["S3_SECRET_ACCESS_KEY", "wJalrXUtnFEMI7MDENG", *["a1b2c3d4e5f6a7"] * 2]
    assert all(text[r["position"]:].startswith(r["candidate"]) for r in rows) and len({r["position"] for r in rows}) == 4
    assert rows[1]["before"] == "é set S3_SECRET_ACCESS_KEY=" and rows[1]["after"] == "now"
    judged = [r["credential_before"] for r in secret_scan.with_features(got).orderBy("position").collect()]
    assert judged == [0, 1, 1, 0]


def test_values_of_credential_names_and_links_are_candidates(spark):
    # Passwords made up for the test.
    texts = {"password=Tr0ub4dor&3": ["Tr0ub4dor&3"], 'secret="qwertyuiopasdfgh"': ["qwertyuiopasdfgh"],
             "postgres://svc:correcthorsebattery@db": ["correcthorsebattery"], "pwd: 'a b\\'c'": ["a b\\'c"],
             "a://u:p@ss@h,b://u:x@h": ["p@ss", "x"], "http://h/?token=ab&secret=cd&id=1": ["ab", "cd"],
             '{\\"api_key\\":\\"k~1\\"}': ["k~1"], "Authorization: Bearer x.y~z end": ["x.y~z"],
             "Server=h;Password=q;w;Connect Timeout=3": ["q;w"], 'password=""': [], "the author: someone": [],
             "token=" + "ab," * 5000: None}
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [
        (100 + i, f"call {10 ** 15 + i} now or visit http://h/page-number-{i}", "s") for i in range(40)]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for i, (text, want) in enumerate(texts.items()):
        mine = sorted((r["position"], r["candidate"]) for r in got if r["doc_id"] == i)
        assert want is None or [c for _, c in mine] == want
        assert all(text[at:].startswith(c) for at, c in mine)
    assert all(r["kept"] for r in got if r["doc_id"] < 3) and not any(r["kept"] for r in got if r["doc_id"] >= 100)


def test_line_field_separates_junk(spark):
    rng = random.Random(4)
    good = [_sentence(rng, 30) + ".\n" + _sentence(rng, 20) + "." for _ in range(60)]
    bad = ["BUY!! NOW!! " * 12 + "\n" + _sentence(rng, 5) for _ in range(60)]
    schema = "text string, good int, score string"
    learn = spark.createDataFrame([(t, 1, "") for t in good[:40]] + [(t, 0, "") for t in bad[:40]], schema)
    judge = spark.createDataFrame([(t, 1, "") for t in good[40:]] + [(t, 0, "") for t in [*bad[40:], None, "", " \n"]], schema)
    assert all((r["score"] >= 0.3) == bool(r["good"])
               for r in quality_crf.score_quality(judge, learn).collect())
    assert quality_crf.score_quality(judge, learn.limit(0)).first()["score"] == 0.5


def test_marginals_sum_over_all_labellings():
    odds, stay = np.array([0.5, -1.0, 2.0, 0.3]), np.array([0.7, 0.2])
    weight = lambda y: math.exp(sum(o for o, v in zip(odds, y) if v) + sum(
        stay[a] for a, b in zip(y, y[1:]) if a == b))
    ways = [[i >> k & 1 for k in range(4)] for i in range(16)]
    want = [sum(weight(y) for y in ways if y[k]) / sum(map(weight, ways)) for k in range(4)]
    got = quality_crf.sigmoid(quality_crf.marginals(odds, np.array([0, 4]), stay)[2])
    assert np.allclose(got, want)


def test_toxic_examples_teach_words_and_stems(spark):
    rng = random.Random(6)
    clean = [_sentence(rng, 60) for _ in range(200)]
    toxic = [f"{_sentence(rng, 50)} {rng.choice(['grumblefoo', 'zorkish' + rng.choice('abcdefgh') * 2])} end" for _ in range(80)]
    row = lambda i, t, y: (i, t, y)
    learn = spark.createDataFrame([row(i, t, 0) for i, t in enumerate(clean[:150])]
                                  + [row(500 + i, t, 1) for i, t in enumerate(toxic[:60])], "doc_id long, text string, toxic int")
    judge = spark.createDataFrame([row(i, t, 0) for i, t in enumerate([*clean[150:], None, ""])]
                                  + [row(900 + i, t, 1) for i, t in enumerate([*toxic[60:], "a zorkishxyz"])], learn.schema)
    got = toxicity.score_toxicity(judge, learn).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in got)
    index = toxicity.build_index(learn)
    terms, weights = np.array([0, 1]), np.array([0.8, 0.6])
    every = np.zeros(len(index.toxic))
    for t, w in zip(terms, weights):
        part = slice(index.begins[t], index.begins[t + 1])
        every[index.examples[part]] += w * index.weights[part]
    _, near = index.nearest(terms, weights, 5)
    assert np.allclose(near, np.sort(every)[::-1][:len(near)])


def test_toxic_example_of_ordinary_words_is_found(spark):
    rng = random.Random(9)
    texts = [_sentence(rng, 40) for _ in range(160)]
    learn = spark.createDataFrame([(i, t, int(i >= 120)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    judge = spark.createDataFrame([(i, " ".join(reversed(texts[i].split())), 0) for i in (5, 130)], learn.schema)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(judge, learn).collect()}
    assert {i: r["evidence"][0] for i, r in got.items()} == {5: "5", 130: "130"}
    assert got[130]["score"] > got[5]["score"]


@pytest.mark.parametrize("job", [jobs.judge_text_rules, jobs.score_toxic_texts, jobs.score_text_quality,
                                 jobs.find_secrets, jobs.clean_lines, jobs.near_duplicate_texts, jobs.mix_texts,
                                 jobs.pack_texts])
def test_empty_tables(spark, scratch, job):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert job(spark, scratch).count() == 0
