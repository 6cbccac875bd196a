"""Finds passages of a benchmark inside documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document can
only hold a window if it holds the window's rarest word, so that one word per
window is enough to find candidates: the words of a document are looked up
among those rare words, bounds on the position drop windows that would run over
the document's ends, and the surrounding words then confirm the whole window.

DataFrame expressions only. The documents are read once; what is shuffled is a
row per document and one per confirmed window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.sources.workspace import reused

#: What separates words: ASCII characters other than letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
#: A document is contaminated when at least one of this many of its words lies in a window.
MIN_SHARE = 20
#: Up to this many windows (about 50 MB) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 100_000
#: Stands behind the last word of each document; every document finds it.
END = "\n"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BREAK), "")


def _ascii_lower(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _key(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each window of each item with the place of its rarest word.

    Columns: ``item_id``, ``words``, ``key`` (hash of the rarest word) and
    ``offset`` (its position in the window). Items shorter than a window are one
    window; items without words have none. Rarity is counted over the
    benchmark; among equally rare words the longest comes first.
    """
    worded = items.select(F.col(item_id).alias("item_id"), F.transform(_words(text), _ascii_lower).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (WINDOW - 1), F.lit(1)))
    windows = (
        worded.where(F.size("all") > 0)
        .select("item_id", "all", F.explode(starts).alias("start"))
        .select("item_id", F.slice("all", F.col("start"), WINDOW).alias("words"))
        .distinct()
    )
    placed = windows.select("item_id", "words", F.posexplode("words").alias("offset", "word"))
    counts = placed.groupBy("word").agg(F.count("*").alias("n"))
    order = F.struct(F.col("n"), -F.length("word"), F.col("offset"))
    return (
        placed.join(counts, "word")
        .groupBy("item_id", "words")
        .agg(F.min_by(F.struct("word", "offset"), order).alias("rarest"))
        .select("item_id", "words", _key(F.col("rarest.word")).alias("key"), F.col("rarest.offset").alias("offset"))
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: how many of its words lie in windows of which items.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a window), ``items`` (sorted ids of the items found) and ``contaminated``.
    Words are compared with ASCII letters lower-cased. Null and empty texts have
    no words. Rows that repeat a document id count as one document. Items with a
    null id add hits but no id.
    """
    windows = reused(benchmark_windows(items))
    end = windows.sparkSession.range(1).select(
        F.lit(None).cast(windows.schema["item_id"].dataType).alias("item_id"),
        F.lit(None).cast("array<string>").alias("words"),
        _key(F.lit(END)).alias("key"),
        F.lit(0).alias("offset"),
    )
    index = windows.unionByName(end).select(
        "item_id", "key", "offset",
        F.size("words").alias("size"),
        F.lower(F.element_at("words", 1)).alias("first"),
        F.lower(F.element_at("words", -1)).alias("final"),
        F.array_join("words", " ").alias("passage"),
    )
    if windows.count() <= BROADCAST_WINDOWS:
        index = F.broadcast(index)

    split = docs.select(F.col(doc_id).alias("doc_id"), _words(text).alias("text_words"))
    keys = F.transform(F.concat("text_words", F.array(F.lit(END))), _key)
    # the outer form: the plain one would split every text a second time to test for empty arrays
    placed = split.select("doc_id", "text_words", F.posexplode_outer(keys).alias("position", "key"))
    start = F.col("position") - F.col("offset")
    stop = start + F.col("size")
    is_end = F.col("passage").isNull() & (F.col("position") == F.size("text_words"))
    # the outer words drop nearly all candidates before the whole passage is compared
    is_hit = (
        (start >= 0) & (stop <= F.size("text_words"))
        & (F.lower(F.get("text_words", start)) == F.col("first"))
        & (F.lower(F.get("text_words", stop - 1)) == F.col("final"))
        & (_ascii_lower(F.array_join(F.slice("text_words", start + 1, F.col("size")), " ")) == F.col("passage"))
    )
    span = F.struct(start.alias("start"), stop.alias("stop"))
    found = placed.join(index, "key").where(is_end | is_hit).select(
        "doc_id", "item_id",
        F.when(F.col("passage").isNull(), F.col("position")).alias("n_words"),
        F.when(F.col("passage").isNotNull(), span).alias("span"),
    )
    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("last"))
    covered = F.aggregate(
        F.sort_array("spans"), nothing,
        lambda acc, s: F.struct(
            (acc.total + F.greatest(s.stop - F.greatest(acc.last, s.start), F.lit(0))).alias("total"),
            F.greatest(acc.last, s.stop).alias("last"),
        ),
        lambda acc: acc.total,
    )
    per_doc = found.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.collect_set("span").alias("spans"),
        F.collect_set("item_id").alias("items"),
    ).select("doc_id", "n_words", covered.cast("bigint").alias("n_hit"), F.sort_array("items").alias("items"))
    return per_doc.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (MIN_SHARE * F.col("n_hit") >= F.col("n_words"))
    )
