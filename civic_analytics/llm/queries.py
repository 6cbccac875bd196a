"""The corpus queries: each applies one operator to its whole table.

``data_dir`` holds ``documents``, ``pages`` and ``benchmark`` as
``<table>.parquet``. Every function returns one row per document or page with
short digests of what the operator produced.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.llm import byte_pairs, contamination, lexical_search, line_quality, packed_ids, page_text, piece_counts, quality_model, repeated_spans, similar_texts, url_rules, vector_codes
from civic_analytics.llm.words import stored
from civic_analytics.sources.workspace import fresh_dir

#: The context length that token counts are compared with.
CONTEXT_TOKENS = 4096
#: The token written after each document in packed files.
END_ID = 2

#: A document counts as good from this score on.
GOOD_SCORE = 0.7
#: Sums per label are broadcast up to this many labels.
BROADCAST_LABELS = 500_000

#: The site rules: host, path and what to do with pages there.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether its lines and repetitions let it stay."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_quality.judge_lines(docs).drop("text", "cleaned")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of them."""
    found = contamination.find_contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        "contaminated",
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the piece vocabulary, and which exceed a model's context."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        piece_counts.token_count(F.col("text"), _tokenizer("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to packed files and returns a digest of what they hold."""
    manifest = packed_ids.write_packed(
        _table(spark, data_dir, "documents"), fresh_dir(spark, "packed-ids"), _tokenizer("word_bpe_49k.json"), END_ID
    )
    return packed_ids.read_packed(manifest).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document and returns digests of the ids and the decoded bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = _table(spark, data_dir, "documents").select("doc_id", byte_pairs.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    extracted = page_text.extract_text(_table(spark, data_dir, "pages"), fresh_dir(spark, "parsed-pages"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one already holds, and a digest of the others."""
    left = repeated_spans.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), line_quality.SPACE), "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and how many documents are similar to it."""
    return similar_texts.group_similar(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the terms they share."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"))
    return lexical_search.search(index, _table(spark, data_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with the same label."""
    rows = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    found, codebooks = vector_codes.compress(rows)
    found = stored(found, "compressed-vectors")
    labels = stored(found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality_model.fit_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
