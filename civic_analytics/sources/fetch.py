"""Fetch one page per enabled feed endpoint, on the executors.

Endpoints are spread over tasks and fetched with ``mapInPandas``; the
transport is a plain function ``url -> (status_code, body)``; ``recorded_transport`` is
one that serves earlier responses instead of the network. The result should be stored once: every
action on the returned DataFrame fetches again.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.sources.snapshots import arrow_filesystem

TIMEOUT_SECONDS = 30

FETCHED_SCHEMA = "dataset string, url string, fetched_at timestamp_ntz, status_code int, body string"


def http_transport(url: str, timeout: float = TIMEOUT_SECONDS):
    """GET ``url``; ``(status, text)``, or ``(None, None)`` when no response came back."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def newest_responses(endpoints: DataFrame, pages: DataFrame) -> DataFrame:
    """The newest recorded response of each endpoint URL: ``url, status_code, body``.

    A page belongs to an endpoint when its URL starts with the endpoint's. Rows without a status
    brought no response. The newest page is found from times and ids; only its body is read.
    """
    urls = endpoints.where(F.col("url") != "").select(F.col("url").alias("endpoint")).distinct()
    answered = pages.where(F.col("status_code").isNotNull())
    newest = answered.select("url", "fetched_at", "page_id").join(
        F.broadcast(urls), F.col("url").startswith(F.col("endpoint"))
    ).groupBy("endpoint").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest")).select("endpoint", "newest.page_id")
    replies = answered.join(F.broadcast(newest), "page_id")
    return replies.select(F.col("endpoint").alias("url"), "status_code", "body").dropDuplicates(["url"])


def recorded_transport(path: str):
    """A transport that answers from responses stored as Parquet at ``path`` (``url, status_code, body``).

    Like the network, it gives ``(None, None)`` where there is no response. ``path`` must be reachable from all executors.
    """

    def transport(url: str):
        from pyarrow import dataset

        filesystem, folder = arrow_filesystem(path)
        found = dataset.dataset(folder, filesystem=filesystem, format="parquet").to_table(filter=dataset.field("url") == url)
        return (found["status_code"][0].as_py(), found["body"][0].as_py()) if len(found) else (None, None)

    return transport


def fetch_feeds(endpoints: DataFrame, transport=http_transport, partitions: int | None = None) -> DataFrame:
    """One fetch per enabled endpoint with a non-empty URL.

    Returns ``dataset, url, fetched_at, status_code, body``.
    """
    todo = endpoints.where(F.col("enabled") & F.col("url").isNotNull() & (F.col("url") != "")).select(
        "dataset", "url"
    )
    if partitions:
        todo = todo.repartition(partitions)

    def run(batches):
        for pdf in batches:
            rows = []
            for dataset, url in zip(pdf["dataset"], pdf["url"]):
                status, body = transport(url)
                rows.append((dataset, url, datetime.now(), status, body))
            yield pd.DataFrame(rows, columns=["dataset", "url", "fetched_at", "status_code", "body"]).astype(
                {"status_code": "Int32"}
            )

    return todo.mapInPandas(run, FETCHED_SCHEMA)
