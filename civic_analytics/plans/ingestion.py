"""Monitoring of the fetch side: endpoints, daily health, payload sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.values import epoch_micros
from civic_analytics.operators.sequence import carry_forward
from civic_analytics.sources.pages import (
    classify_responses,
    distinct_pages,
    payload_record_count,
    spread_for_parsing,
)


def fetch_health_daily(pages: DataFrame) -> DataFrame:
    """Per feed, fetch date and outcome: attempts and body bytes (NULL bodies count 0)."""
    checked = classify_responses(spread_for_parsing(distinct_pages(pages), pages))
    return checked.groupBy(
        "dataset", F.to_date("fetched_at").alias("fetch_date"), "outcome"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("body_bytes"),
    )


def payload_record_counts(docs: DataFrame) -> DataFrame:
    """``dataset, page_id, record_count`` for accepted documents."""
    return docs.select("dataset", "page_id", payload_record_count("document"))


def endpoint_status(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """Per configured feed: fetchable, pages and accepted pages, last good fetch.

    A page belongs to a feed when its URL starts with the feed's non-empty
    URL. Pages are first reduced to one row per URL, then matched to the
    small endpoint table by prefix.
    """
    checked = classify_responses(spread_for_parsing(distinct_pages(pages), pages)).where(
        F.col("url").isNotNull() & (F.col("url") != "")
    )
    per_url = checked.groupBy("url").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("outcome") == "ok").alias("accepted"),
        F.max(F.when(F.col("outcome") == "ok", F.col("fetched_at"))).alias("last_ok_at"),
    )
    feeds = endpoints.select(
        "dataset",
        (F.col("enabled") & F.col("url").isNotNull() & (F.col("url") != "")).alias("fetchable"),
        F.when(F.col("url") != "", F.col("url")).alias("base_url"),
    )
    matched = per_url.join(
        F.broadcast(feeds.where(F.col("base_url").isNotNull())), F.col("url").startswith(F.col("base_url"))
    )
    stats = matched.groupBy("dataset").agg(
        F.sum("pages").alias("pages"), F.sum("accepted").alias("accepted"), F.max("last_ok_at").alias("last_ok_at")
    )
    return feeds.join(stats, "dataset", "left").select(
        "dataset", "fetchable",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        "last_ok_at",
    )


def fetch_recovery(pages: DataFrame) -> DataFrame:
    """For each failed page, the next accepted fetch of the same page of its feed, if any.

    Pages of a feed and page number are walked from the newest fetch back, carrying the last accepted one along; at
    equal times accepted pages come first, and of these the least page id is carried on. A page number with very many
    fetches is split over tasks. ``recovered_by`` and ``recovered_at`` are NULL while the page is still missing.
    """
    checked = classify_responses(spread_for_parsing(distinct_pages(pages), pages))
    accepted = F.col("outcome") == "ok"
    rows = checked.select(
        "dataset", "page_id", "page_no", "outcome", F.col("fetched_at").alias("failed_at"),
        (-epoch_micros("fetched_at")).alias("_back"), (~accepted).alias("_failed"), (-F.col("page_id")).alias("_id"),
        F.when(accepted, F.struct(F.col("page_id").alias("by"), F.col("fetched_at").alias("at"))).alias("_good"),
    )
    found = carry_forward(rows, ["dataset", "page_no"], ["_back", "_failed", "_id"], "_good", "recovered")
    return found.where(F.col("_failed")).select(
        "dataset", "page_id", "page_no", "outcome", "failed_at",
        F.col("recovered.by").alias("recovered_by"), F.col("recovered.at").alias("recovered_at"))
