"""Text jobs over a dataset folder: each reads whole tables and returns its
whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (embedding_dedup, filter_audit, jaccard_join, line_dedup, mixing, packing, quality_crf,
                          quality_rules, secret_scan, source_divergence, token_files, toxicity, url_filter)
from shoplens.llm.frames import sample_labels
from shoplens.llm.words import WORD_PATTERN
from shoplens.session import stage
from shoplens.sources.store import work_folder

# Site rules of the crawl, longest first in effect: (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def judge_text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    m = F.col("metrics")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return (quality_rules.apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
                    m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
                    m["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                    (~failed & F.col("kept")).alias("kept"), "broken_rules"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret candidate of every document with the forest's verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return secret_scan.scan_secrets(docs)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
        for h, p, v in URL_RULES])).alias("r")).select("r.*")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return (url_filter.filter_urls(pages, rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate class."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and place of every token piece of every document.

    Length and checksum are those of the token ids that reached the sequence."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return packed.withColumns({"length": (F.octet_length("ids") / 4).cast("long"),
                               "ids_crc32": F.crc32("ids")}).drop("ids")


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Weights 5, 2, 1 in turn over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}


def mix_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times all words takes."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    docs = stage(_table(spark, folder, "documents").select("doc_id", "source", words.alias("size")))
    sources, mix = mixing.mix_sources(docs, source_weights, 1.5, "size", ["doc_id"])
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (docs.join(taken, "doc_id", "left")
            .join(F.broadcast(sources.withColumnRenamed("source", "_source")),
                  F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
                    "source"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sizes: dict[int, int]) -> DataFrame:
    """A sample of the labelled documents with their texts, about ``sizes[v]``
    of each label v; only the texts of the sample leave the scan."""
    chosen = sample_labels(labels.select("doc_id", label), label, sizes)
    return stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    held_out = _fold(4) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    examples = labelled_texts(docs, _table(spark, folder, "labels").filter(~held_out), "toxic", toxicity.EXAMPLES)
    return (toxicity.score_toxicity(docs, examples)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"))


def score_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    held_out = _fold(5) == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~held_out).withColumnRenamed("quality", "good")
    return (quality_crf.score_quality(docs, labelled_texts(docs, labels, "good", quality_crf.TRAINING_TEXTS))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    found = embedding_dedup.similar_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files and read them back:
    place, length and checksum of each document's ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    target = work_folder(spark, "token-files")
    files = token_files.write_token_files(docs, target, byte_tokenizer_path())
    return (token_files.read_token_files(spark, files, target, dict(docs.dtypes)["doc_id"])
            .withColumnRenamed("id", "doc_id"))


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents").select("doc_id", "lang", "text"),
                                      _table(spark, folder, "labels"))


def audit_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words diverge from other sources and from its language."""
    return source_divergence.audit_sources(_table(spark, folder, "documents").select("lang", "source", "text"))
