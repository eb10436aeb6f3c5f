"""Boilerplate lines: those that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import WORD_PATTERN
from shoplens.session import stage

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5
BROADCAST_LINES = 250_000


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Lines found on more than ``ratio`` of a site's pages and on at least
    ``min_pages`` of them: columns site, line (hash), pages, site_pages.

    Texts with the same set of lines count as one page, so copies of a page
    do not turn its content into boilerplate.  Lines are compared without
    outer spaces; lines without a word are never boilerplate.
    """
    keys = F.array_sort(F.array_distinct(F.transform(F.filter(
        _lines(F.col(text_col)), lambda x: x.rlike(WORD_PATTERN)), _line_key)))
    pages = (docs.select(F.col(site_col).cast("string").alias("site"), keys.alias("lines"))
             .withColumn("page", F.xxhash64("lines")))
    counts = (pages.select("site", "page", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.count_distinct("page").alias("pages"))
              .filter(F.col("pages") >= min_pages))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("site_pages"))
    return (counts.join(totals.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
            .filter(F.col("pages") > ratio * F.col("site_pages")).drop("_site"))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Every row of ``docs`` with the boilerplate lines of its site taken out of
    the text, and ``dropped_lines`` (long) saying how many; an input column of
    that name is replaced.

    Null texts stay null; rows without a site form one site.

    A site has at most (lines per page / ratio) such lines, so one array per
    site holds them.  The arrays are broadcast while they hold at most
    ``BROADCAST_LINES`` lines together, and joined by site beyond that.
    """
    found = stage(boilerplate_lines(docs, site_col, text_col, ratio, min_pages))
    by_site = found.groupBy(F.col("site").alias("_site")).agg(F.collect_list("line").alias("_boilerplate"))
    if found.count() <= BROADCAST_LINES:
        by_site = F.broadcast(by_site)
    joined = docs.drop("dropped_lines").join(
        by_site, F.col(site_col).cast("string").eqNullSafe(F.col("_site")), "left")

    def clean(boilerplate: Column) -> Column:
        kept = F.filter(_lines(F.col(text_col)), lambda x: (
            ~x.rlike(WORD_PATTERN) | ~F.array_contains(boilerplate, _line_key(x))))
        return F.struct(F.array_join(kept, "\n").alias("text"),
                        (F.size(_lines(F.col(text_col))) - F.size(kept)).cast("long").alias("dropped"))

    cleaned = F.when(F.col(text_col).isNotNull() & F.col("_boilerplate").isNotNull(),
                     F.transform(F.array("_boilerplate"), clean)[0])
    return (joined.withColumn("_clean", cleaned)
            .withColumn("dropped_lines", F.coalesce("_clean.dropped", F.lit(0).cast("long")))
            .withColumn(text_col, F.coalesce("_clean.text", text_col))
            .drop("_site", "_boilerplate", "_clean"))
