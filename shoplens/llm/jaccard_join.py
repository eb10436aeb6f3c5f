"""Exact near-duplicate classes of texts by the Jaccard similarity of word shingles.

A document's set holds its distinct five-word shingles.  Sets are hashed into
parity sketches: each part of a sketch is the XOR of the hashes of the
shingles that fall in it, so a part differs only where the symmetric
difference has a shingle.  Two sets with Jaccard similarity of at least 0.8
differ in at most (|A| + |B|) / 9 shingles, hence in at most a / 4 parts,
where a is either size: among any floor(a / 4) + 1 occupied parts one is equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.frames import map_batches
from shoplens.llm.words import mix, span_hashes, text_slices, word_spans
from shoplens.operators.links import components
from shoplens.session import stage

SHINGLE_WORDS = 5
# Shingles found in more than this share of the texts are left out of the
# sketches: leaving the same shingles out of both sets never adds differences.
COMMON_SHARE = 0.002
# Texts whose shingles are counted at once, and the most pairs whose texts are looked up by a broadcast.
COUNTED_TEXTS = 5_000
BROADCAST_PAIRS = 500_000
# 64-bit words of a set's sketch.
SKETCH_WORDS = 16
# Bits of a key.  Most of the data moved are keys, and short ones compress; a
# key that unlike sets share by chance only adds a comparison of their sketches.
KEY_BITS = 40
# Keys of a set, before each of its keys, that tell whether a pair was met already.
KEYS_BEFORE = 32

_FACTORS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_sets(column: pa.Array):
    """The sorted distinct shingle hashes of each text of a batch.

    Words are lower-cased for A-Z.  A text with fewer than five words has
    its whole word sequence as one shingle; one without words has none."""
    for _, data, offsets in text_slices(column):
        start, end = word_spans(data, offsets)
        words = span_hashes(data, start, end)
        first = np.searchsorted(start, offsets)
        n = len(words) - SHINGLE_WORDS + 1
        rolled = mix(sum(words[k:k + n] * f for k, f in enumerate(_FACTORS))) if n > 0 else words[:0]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                values = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
                yield values[np.append(True, values[1:] != values[:-1])]
            elif b > a:
                yield mix(np.sum(words[a:b] * _FACTORS[:b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def _set_id(values: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names."""
    total = np.sum(mix(values), keepdims=True) + np.uint64(len(values))
    return int(mix(total)[0] >> np.uint64(1))


def _signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: a hash of its id and text, set size, set name and a 1,024-bit parity sketch of the set."""
    id_type = dict(docs.dtypes)[id_col]

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, name, sketch = [], [], []
        for values in shingle_sets(batch.column(2)):
            size.append(len(values))
            name.append(_set_id(values))
            bits = np.bincount((values & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
            sketch.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
        sketches = np.array(sketch, np.int64).reshape(-1, SKETCH_WORDS)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(size, pa.int64()), pa.array(name, pa.int64()),
             *(pa.array(np.ascontiguousarray(sketches[:, k])) for k in range(SKETCH_WORDS))],
            [id_col, "_row", "n_shingles", "set", *(f"s{k}" for k in range(SKETCH_WORDS))])

    schema = f"`{id_col}` {id_type}, _row long, n_shingles long, `set` long, " + ", ".join(
        f"s{k} long" for k in range(SKETCH_WORDS))
    return map_batches(docs.select(id_col, F.xxhash64(id_col, text_col).alias("_row"), text_col), sign, schema)


def _common_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    """All shingles found in more than COMMON_SHARE of the texts, and none
    found in less than half of that share.

    Texts are counted in blocks.  A block names the shingles above half the
    share of its own texts, so a common one misses less than half of its count.
    They only make the search faster; any choice gives the same result."""
    def count(batches):
        def block() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > max(1, COMMON_SHARE / 2 * len(sets))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(values[often].view(np.int64), 0)), pa.array(np.append(counts[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), len(sets)))], ["h", "found", "texts"])

        sets: list[np.ndarray] = []
        for batch in batches:
            for values in shingle_sets(batch.column(0)):
                sets.append(values)
                if len(sets) == COUNTED_TEXTS:
                    yield block()
                    sets = []
        if sets:
            yield block()

    # A row with texts above 0 tells the size of a block and names no shingle.
    counted = stage(docs.select(text_col).mapInArrow(count, "h long, found long, texts long"))
    texts = counted.agg(F.sum("texts")).first()[0] or 0
    found = (counted.filter("texts = 0").groupBy("h").agg(F.sum("found").alias("found"))
             .filter(F.col("found") > max(5, COMMON_SHARE / 2 * texts)))
    return np.sort(np.array([r["h"] for r in found.select("h").collect()], np.int64).view(np.uint64))


def sketch_keys(values: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Keys such that linked sets share one.

    Size bands double; a set large enough to be linked with one of the next
    band also gets that band's keys.  Of the occupied parts the first
    floor(a / 4) + 1 serve: the shorter of two such runs lies inside the
    longer.  A set with too few occupied parts adds the first floor(a / 5) + 1
    of its shingles, common ones last: two linked sets share one of those."""
    size = len(values)
    if not size:
        return values
    rare, ordered = values, values
    if len(common):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        rare = values[common[at] != values]
        ordered = np.concatenate([rare, values[common[at] == values]])
    band, needed, keys = size.bit_length(), size // 4 + 1, []
    for b in (band, band + 1) if 5 * size >= 4 << band else (band,):
        parts = np.uint64(max(2, int(0.28 * (1 << b)) + 1))
        part = ((rare >> np.uint64(32)) * parts) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(rare) else np.empty(0, np.int64)
        if len(begins):
            sums = np.bitwise_xor.reduceat(mix(rare), begins)[:needed]
            keys.append(mix(sums + part[begins[:needed]] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b)))
        if len(begins) < needed:
            keys.append(mix(ordered[:size // 5 + 1] + np.uint64(1)))
    return np.unique(np.concatenate(keys) >> np.uint64(64 - KEY_BITS))


def _key_rows(docs: DataFrame, text_col: str, common: np.ndarray) -> DataFrame:
    """Rows (key, set), each set once per task at most."""
    def rows(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, names = [], []
            for values in shingle_sets(batch.column(0)):
                name = _set_id(values)
                if len(values) and name not in seen:
                    seen.add(name)
                    keys.append(sketch_keys(values, common))
                    names.append(np.full(len(keys[-1]), name, np.int64))
                if len(keys) >= 500:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names))], ["key", "set"])
                    keys, names = [], []
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names))], ["key", "set"])
    return docs.select(text_col).mapInArrow(rows, "key long, `set` long")


def _differing(a: str, b: str):
    """Differing bits of two sketches, at most the number of shingles in one of the sets only."""
    return sum((F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(SKETCH_WORDS)), F.lit(0))


def _may_link(a: str, b: str):
    """Whether sizes and sketches leave room for a similarity of 0.8."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (5 * x >= 4 * y) & (5 * y >= 4 * x) & (9 * _differing(a, b) <= x + y)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is at least 0.8, from their texts.

    Only texts of these pairs leave their place in ``docs``."""
    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= 80 * (len(x) + len(y) - both))
        return batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    few = pairs.count() <= BROADCAST_PAIRS
    small = F.broadcast if few else lambda frame: frame
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    needed = stage(sets.select("set", "_row").join(small(named), "set"))
    texts = (docs.select(F.xxhash64(id_col, text_col).alias("_row"), F.col(text_col).alias("text"))
             .join(small(needed), "_row").select("set", "text"))
    if not few:
        texts = stage(texts)
    # Each first set's text is kept once, though rows may repeat; a pair repeated by rows of its second set is still one link.
    first = stage(texts.join(small(pairs.select(F.col("a").alias("set")).distinct()), "set")
                  .select("set", "text").dropDuplicates(["set"]))
    second = (texts.join(small(pairs.select("a", F.col("b").alias("set"))), "set")
              .select("a", F.col("set").alias("b"), F.col("text").alias("text_b")))
    full = second.join(first.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    return map_batches(full, verify, "a long, b long")


def _most_similar(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each ``b`` of the candidates (a, b) the ``a`` whose sketch is nearest, if any may link.

    Of a pair found both ways one row stays."""
    nearest = (candidates.distinct()
               .join(sketches.alias("x"), F.col("a") == F.col("x.set"))
               .join(sketches.alias("y"), F.col("b") == F.col("y.set"))
               .filter(_may_link("x", "y")).select("a", "b", _differing("x", "y").alias("differing"))
               .groupBy("b").agg(F.min_by("a", F.struct("differing", "a")).alias("a")))
    return (nearest.groupBy(F.least("a", "b").alias("_lo"), F.greatest("a", "b").alias("_hi")).agg(F.min("a").alias("a"))
            .select("a", F.when(F.col("a") == F.col("_lo"), F.col("_hi")).otherwise(F.col("_lo")).alias("b")))


def _several_classes(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of keys whose sets lie in several classes: key, set, class and
    ``other``, a set of another class under the same key."""
    per_key = Window.partitionBy("key")
    member = F.struct("class", "set")
    return (buckets.join(classes, F.col("set") == F.col("id"), "left")
            .select("key", "set", F.coalesce("component", "set").alias("class"))
            .withColumns({"lo": F.min(member).over(per_key), "hi": F.max(member).over(per_key)})
            .filter("lo.class < hi.class")
            .select("key", "set", "class", F.expr("if(class = lo.class, hi.set, lo.set)").alias("other")))


def _pairs_across(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets of different classes that share a key and may link.

    Near copies share most of their keys.  A pair is left out under a key
    where both sets have a common one among those shortly before it, so it
    comes about once, and always under its first common key."""
    before = Window.partitionBy("set").orderBy("key").rowsBetween(-KEYS_BEFORE, -1)
    left = stage(rows.select("key", "set", "class", F.collect_list("key").over(before).alias("before")).join(sketches, "set"))
    x, y = left.alias("x"), left.alias("y")
    return (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.class") < F.col("y.class")) & _may_link("x", "y")
                   & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id_col, n_shingles (size of the set) and
    component_id, the least id reachable over links; texts link when their
    sets' Jaccard similarity is at least 0.8, and those without words link
    with nothing.

    Ids must not be null.  Rows that repeat an id keep one class when their
    texts link.  Equal sets are compared once.  Every set is compared first
    with one other, the most similar by sketch of the least sets of its keys.
    Where that leaves several classes under one key, each set is compared with
    one of another class, again and again while most comparisons join many classes.
    All pairs across the classes left that the sketches allow follow.
    """
    signed = stage(_signatures(docs, id_col, text_col))
    sets = stage(signed.filter("n_shingles > 0").groupBy("set").agg(
        F.min(F.struct(id_col, "_row")).alias("_least"), F.min("n_shingles").alias("n_shingles"),
        *[F.min(f"s{k}").alias(f"s{k}") for k in range(SKETCH_WORDS)])
        .withColumns({"_first": F.col("_least")[id_col], "_row": F.col("_least._row")}).drop("_least"))
    keys = _key_rows(docs, text_col, _common_shingles(docs, text_col))
    per_key = Window.partitionBy("key")
    buckets = stage(keys.withColumns({"least": F.min("set").over(per_key), "greatest": F.max("set").over(per_key)})
                    .filter("least < greatest").select("key", "set", "least").distinct())

    sketches = sets.drop("_first", "_row")
    tried = stage(_most_similar(buckets.filter("set <> least").select(F.col("least").alias("a"), F.col("set").alias("b")),
                                sketches))
    classes = stage(components(_verified(tried, sets, docs, id_col, text_col)))
    while True:
        still_open = stage(_several_classes(buckets, classes))
        pairs = stage(_most_similar(still_open.select(F.col("other").alias("a"), F.col("set").alias("b")), sketches))
        found = stage(_verified(pairs, sets, docs, id_col, text_col))
        tried = tried.union(pairs)
        classes = stage(components(classes.toDF("a", "b").union(found)))
        joined = found.distinct().count()
        # All pairs among so few sets are a few for each text at most.
        if 2 * joined <= pairs.count() or joined ** 2 <= 4 * signed.count():
            break

    still_open = _several_classes(buckets, classes)
    # Keys from one shared passage often have the same members; one of them serves for all.
    members = still_open.groupBy("key").agg(F.bit_xor(F.xxhash64("set")).alias("_a"),
                                            F.bit_xor(F.xxhash64(F.lit(1), "set")).alias("_b"), F.count(F.lit(1)).alias("_n"))
    telling = members.groupBy("_a", "_b", "_n").agg(F.min("key").alias("key")).select("key")
    more = stage(_pairs_across(still_open.join(telling, "key", "left_semi"), sketches).distinct()
                 .join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    classes = stage(components(classes.toDF("a", "b").union(_verified(more, sets, docs, id_col, text_col))))

    placed = (sets.select("set", "_first").join(classes, F.col("set") == F.col("id"), "left")
              .select("set", "_first", F.coalesce("component", "set").alias("class")))
    least = placed.groupBy("class").agg(F.min("_first").alias("component_id"))
    named = placed.join(least, "class").select("set", "component_id")
    return (signed.select(id_col, "set", "n_shingles").join(named, "set", "left")
            .select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id")))
