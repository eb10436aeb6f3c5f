"""Block and allow lists for URLs: a blocked Bloom filter, then an exact join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is four 64-bit words; each listed key sets one bit in every word of
# its block.  The filter never exceeds MAX_BLOCKS blocks (2 MB): a longer list
# lets more misses through to the exact join and changes no verdict.
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 12
MAX_BLOCKS = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or a url without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _bits(key: Column) -> list[Column]:
    h = F.xxhash64(key, F.lit(7))
    return [F.pmod(F.shiftright(h, 8 * i), F.lit(64)).cast("int") for i in range(WORDS_PER_BLOCK)]


def bloom_filter(keys: DataFrame, key_col: str, n_keys: int) -> tuple[Column, int]:
    """The filter's bytes as a literal, and its number of blocks."""
    blocks = min(MAX_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, n_keys) / KEYS_PER_BLOCK))))
    names = [f"w{i}" for i in range(WORDS_PER_BLOCK)]
    words = [F.call_function("shiftleft", F.lit(1).cast("long"), b).alias(n)
             for b, n in zip(_bits(F.col(key_col)), names)]
    filled = (keys.select(F.pmod(F.xxhash64(key_col), F.lit(blocks)).alias("id"), *words)
              .groupBy("id").agg(*[F.bit_or(n).alias(n) for n in names]))
    dense = keys.sparkSession.range(blocks).join(filled, "id", "left").select("id", F.concat(
        *[F.lpad(F.hex(F.coalesce(n, F.lit(0).cast("long"))), 16, "0") for n in names]).alias("words"))
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("id", "words"))), lambda b: b["words"])
    return F.lit(bytes(dense.agg(F.unhex(F.array_join(ordered, ""))).first()[0])), blocks


def _may_hold(table: Column, blocks: int, key: Column) -> Column:
    block = F.pmod(F.xxhash64(key), F.lit(blocks)) * (8 * WORDS_PER_BLOCK)
    found = F.lit(True)
    for i, bit in enumerate(_bits(key)):
        at = (block + 8 * (i + 1) - F.floor(bit / 8)).cast("int")
        byte = F.conv(F.hex(F.substring(table, at, F.lit(1))), 16, 10).cast("int")
        found = found & (F.call_function("getbit", byte, F.pmod(bit, F.lit(8))) == 1)
    return found


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains when the path of the url starts with the rule's path; of
    several the longest (host and path together, then the longer host) wins,
    and of rules with equal host and path the alphabetically first verdict.
    ``rule`` is the winning host and path, or null where the verdict is
    ``default``.  Rules holding a null are ignored.  Input columns named
    like the four results are replaced; rows are neither lost nor merged.

    All keys that could match a url (each parent domain with each path
    prefix as long as a listed path) are tried on the Bloom filter; only
    possible hits are joined with the list.
    """
    listed = (rules.filter("host is not null and path is not null and verdict is not null")
              .select(F.lower("host").alias("host"), "path", "verdict")
              .withColumn("key", F.concat("host", F.lit("\0"), "path"))
              .groupBy("key").agg(F.min("verdict").alias("_verdict"), F.first("host").alias("_host"),
                                  F.first("path").alias("_path")))
    # Distinct path lengths are bounded by the length of a url.
    shape = listed.agg(F.count(F.lit(1)), F.collect_set(F.length("_path"))).first()
    url = F.col(url_col)
    named = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    if not shape[0]:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    table, blocks = bloom_filter(listed, "key", shape[0])

    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(
        F.slice(parts, i, F.size(parts)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted(shape[1])])
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(
        prefixes, lambda p: F.concat(h, F.lit("\0"), p))))
    possible = F.filter(keys, lambda k: _may_hold(table, blocks, k))
    urls = named.select("host", "path").distinct()
    hits = urls.select("host", "path", F.explode(possible).alias("key")).join(listed, "key")
    rank = F.struct(F.length(F.concat("_host", "_path")), F.length("_host"))
    best = hits.groupBy("host", "path").agg(F.max_by(
        F.struct(F.concat("_host", "_path").alias("rule"), F.col("_verdict").alias("verdict")), rank).alias("_best"))
    return (named.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce(F.col("_best.verdict"), F.lit(default))}).drop("_best"))
