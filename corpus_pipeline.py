"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a frame; its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jaccard_join, jobs, line_dedup, mixing, packing, quality_crf
from shoplens.llm.words import WORD_PATTERN
from shoplens.session import stage

MIN_QUALITY = 0.3
# Long blocks keep most documents whole in the mix.
MIX_BLOCK_WORDS = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the line model, taught by the folder's labels, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "good")
    scored = quality_crf.score_quality(docs, jobs.labelled_texts(docs, labels, "good", quality_crf.TRAINING_TEXTS))
    return scored.filter(F.col("score") >= MIN_QUALITY).drop("score")


def clean_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's boilerplate lines out of its documents."""
    return (line_dedup.drop_boilerplate(docs).drop("dropped_lines")
            .withColumn("n_chars", F.length("text").cast("long")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class.

    Ids may be missing or repeat with other texts, so id and text together
    tell documents apart; those without an id come last in their class."""
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                             F.xxhash64("text").alias("text_hash")))
    classes = jaccard_join.near_duplicates(keyed, "_key").filter("_key = component_id").select("_key").distinct()
    return keyed.dropDuplicates(["_key"]).join(classes, "_key", "left_semi").drop("_key")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; each row is a taken part of a document."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    _, mix = mixing.mix_sources(docs.withColumn("_words", words), jobs.source_weights, 1.5, "_words", ["doc_id"],
                                text_col="text", block_words=MIX_BLOCK_WORDS)
    return mix.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and place every piece, with its token ids, in a sequence."""
    return packing.pack_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", clean_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder))
    return docs
