"""Allow and block rules for URLs, matched by hashed host and path expressions.

Each URL is expanded into its host suffixes combined with its path prefixes.
The expressions meet the rules in an equi-join on a short prefix of their
digests; the full digests confirm a match, and the longest rule wins. The work
per URL depends on the number of labels in its host and of path lengths among
the rules, not on the number of rules.

DataFrame expressions only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the digest that the join compares first.
SHORT = 8
#: Up to this many rules (about 100 MB) are broadcast; more are joined by a shuffle.
BROADCAST_RULES = 500_000
DEFAULT_VERDICT = "allow"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(
    pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """Host, path, winning rule and verdict of every row of ``pages``.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path; the longest
    fitting rule wins, then the one with the longer host, then ``block``. URLs
    without a fitting rule, null URLs and URLs without ``://`` (empty host and
    path) get a null rule and the verdict ``allow``. Repeated rows each keep
    their row.
    """
    spark = pages.sparkSession
    ranked = rules.where(F.col("host").isNotNull()).select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
        "verdict",
        _digest(F.col("host"), F.coalesce("path", F.lit(""))).alias("rule_digest"),
        F.char_length("host").alias("host_length"),
        F.char_length(F.coalesce("path", F.lit(""))).alias("path_length"),
    )
    lengths = [r[0] for r in ranked.select("path_length").distinct().collect()]  # at most the longest path
    index = ranked.withColumn("short", F.substring("rule_digest", 1, SHORT)).drop("path_length")
    if rules.count() <= BROADCAST_RULES:
        index = F.broadcast(index)

    # equal rows are judged once and counted, so that a row's expressions can be grouped again
    who = ["page_id", "url", "host", "path"]
    rows = (
        pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
        .groupBy("page_id", "url").agg(F.count("*").alias("copies"))
        .select("page_id", "url", "copies", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, 10**9), "."))
    fitting = F.filter(F.lit(sorted(lengths)) if lengths else F.array().cast("array<int>"), lambda n: n <= F.char_length("path"))
    expressions = (
        rows.select(*who, "copies", F.explode(suffixes).alias("suffix"))
        .select(*who, "copies", "suffix", F.explode_outer(fitting).alias("n"))
        .select(*who, "copies", _digest(F.col("suffix"), F.expr("left(path, n)")).alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT))
    )
    best = F.max_by(
        F.struct("rule", "verdict"),
        F.when(F.col("rule_digest") == F.col("digest"), F.struct(F.char_length("rule"), F.col("host_length"), F.col("verdict"))),
    )
    return (
        expressions.join(index, "short", "left")
        .groupBy(*who, "copies").agg(best.alias("best"))
        .select(
            "page_id", "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"),
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy"),
        )
        .drop("copy")
    )
