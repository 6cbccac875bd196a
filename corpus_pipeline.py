"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes what the one before it kept, stored as Parquet. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.llm import byte_pairs, contamination, line_quality, repeated_spans, similar_texts
from civic_analytics.llm.words import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame) -> DataFrame:
    """The documents' columns, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk lines, and documents that are mostly junk, too short or repetitive."""
    judged = line_quality.judge_lines(docs).where("kept")
    return _with_text(judged.withColumn("text", F.col("cleaned")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Ids may be null or repeat, so rows are told apart by a key of their own. A
    document without an id stays only if no other of its group has one.
    """
    keyed = stored(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "keyed-documents")
    groups = similar_texts.group_similar(keyed.select(F.col("row").alias("doc_id"), "text"))
    first = (
        groups.select(F.col("doc_id").alias("row"), "class_id").join(keyed.select("row", "doc_id"), "row")
        .groupBy("class_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    )
    return keyed.join(first, "row", "left_semi").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents with nothing else go."""
    return _with_text(repeated_spans.remove_repeats(docs).where("n_removed < n_words"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination.find_contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.withColumn("coded", byte_pairs.round_trip(F.col("text"), ranks)).select("*", "coded.*")
    return coded.select(
        "doc_id", "lang", "source", "ids",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
