"""Page tables: raw fetch records of the paged feeds.

Each row is one HTTP fetch of one result page: ``page_id, url, page_no,
fetched_at, status_code, body``. Rows that are equal in ``page_id`` are
copies of one fetch. This module reads those tables, removes the copies
without moving page bodies through a shuffle, classifies every response and
yields the accepted JSON documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.sources.workspace import reused

# Feed name of each page table.
FEED_TABLES = {
    "service_requests": "request_pages",
    "property_parcels": "parcel_pages",
    "public_safety_facilities": "facility_pages",
}

PAGE_COLUMNS = ["page_id", "url", "page_no", "fetched_at", "status_code", "body"]

# File and row that hold a page, where it comes from a stored table.
PLACE = "_place"
# Page id and place of the page that a row was read from, while copies are still to be dropped.
ORIGIN = "_origin"

# Outcomes of response validation, in the order their rules are tried.
OUTCOMES = ["missing_url", "http_error", "invalid_json", "api_error", "ok"]
EXCERPT_CHARS = 300

# Key sets (repeated page ids, a batch's page ids, ledger hits) are broadcast
# only up to this many keys at once.
REPEATED_BROADCAST_LIMIT = 500_000


def read_pages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one page table stored as ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def place() -> Column:
    """The file and row that a page is read from, to tell copies of a page apart."""
    return F.struct("_metadata.file_path", "_metadata.row_index").alias(PLACE)


def read_feed(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Pages of one feed with a ``dataset`` column and their place in the stored table."""
    return read_pages(spark, data_dir, FEED_TABLES[dataset]).select(F.lit(dataset).alias("dataset"), *PAGE_COLUMNS, place())


def with_dataset(pages: DataFrame, dataset: str) -> DataFrame:
    """The page columns with a literal ``dataset`` column in front."""
    return pages.select(F.lit(dataset).alias("dataset"), *PAGE_COLUMNS)


def all_feeds(spark: SparkSession, data_dir: str, datasets=None) -> DataFrame:
    """Pages of several feeds stacked, tagged by ``dataset``."""
    names = list(datasets or FEED_TABLES)
    return reduce(DataFrame.unionByName, [read_feed(spark, data_dir, d) for d in names])


def spread_for_parsing(pages: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread pages over the cluster's cores before parsing, when the scan is narrow.

    A page table with few large row groups scans as a handful of tasks, and
    parsing 100 KB bodies is then bound to those cores. When the scan has
    fewer partitions than the default parallelism, a round-robin repartition
    spreads the parse; large tables already scan wide and are left alone,
    so no shuffle of bodies is added at scale. ``scan`` is the plain table
    scan behind ``pages``; asking it is cheap, while planning ``pages`` itself
    would plan its joins.
    """
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (scan if scan is not None else pages).rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def _bounded_keys(keys: DataFrame, key: str, limit: int) -> DataFrame | None:
    """The keys as a small local table when there are at most ``limit``, else None."""
    found = [row[0] for row in keys.select(key).limit(limit + 1).collect()]
    if len(found) > limit:
        return None
    key_type = keys.schema[key].dataType
    return keys.sparkSession.createDataFrame(
        [(k,) for k in found], T.StructType([T.StructField(key, key_type, False)]))


def exclude_keys(rows: DataFrame, done: DataFrame | None, key: str = "page_id",
                 limit: int = REPEATED_BROADCAST_LIMIT) -> DataFrame:
    """Rows whose ``key`` is not in ``done`` (a ledger of processed keys).

    The ledger grows with every batch and the rows may carry page bodies, so
    only keys meet. A batch with at most ``limit`` distinct keys broadcasts
    them into a scan of the ledger's key column (no shuffle of the ledger);
    the hits found there are at most as many and are broadcast back to drop
    rows where they lie. Larger batches join key columns with a shuffle, and
    only when the hits are many do the rows themselves shuffle.
    """
    if done is None:
        return rows
    batch_keys = rows.select(key).distinct()
    small_batch = _bounded_keys(batch_keys, key, limit)
    if small_batch is not None:
        if small_batch.isEmpty():
            return rows
        hits = done.select(key).join(F.broadcast(small_batch), key, "left_semi").distinct()
    else:
        hits = done.select(key).join(batch_keys, key, "left_semi").distinct()
    small = _bounded_keys(hits, key, limit)
    if small is None:
        return rows.join(hits, key, "left_anti")
    if small.isEmpty():
        return rows
    return rows.join(F.broadcast(small), key, "left_anti")


def _repeated_pages(pages: DataFrame) -> DataFrame:
    """Ids that stand in more than one row of a stored table, and the place of the row to keep.

    Found from ids and places alone, without reading a body.
    """
    return reused(
        pages.groupBy(F.col("page_id").alias("_repeated")).agg(F.min(PLACE).alias("_kept"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1").select("_repeated", "_kept")
    )


def distinct_pages(pages: DataFrame, limit: int = REPEATED_BROADCAST_LIMIT) -> DataFrame:
    """One row per page id; copies of a fetch are identical rows.

    Pages read by ``read_feed`` know their place in the stored table. Up to ``limit`` repeated ids are broadcast to drop the
    surplus copies during the one scan that reads the bodies, which are not shuffled. More ids than that, and pages
    without a place, are compared in a shuffle; ``once_per_page`` spares large tables that.
    """
    if PLACE not in pages.columns:
        return pages.dropDuplicates(["page_id"])
    repeated = _repeated_pages(pages)
    if repeated.count() <= limit:
        repeated = F.broadcast(repeated)
    surplus = (F.col("page_id") == F.col("_repeated")) & (F.col(PLACE) != F.col("_kept"))
    return pages.join(repeated, surplus, "left_anti").drop(PLACE)


def once_per_page(pages: DataFrame, read: Callable[[DataFrame], DataFrame], limit: int = REPEATED_BROADCAST_LIMIT) -> DataFrame:
    """What ``read`` makes of pages, as if each page were recorded once.

    Where more than ``limit`` page ids repeat, all copies are read, and the rows of surplus ones are dropped afterwards by the
    place of their page. Only rows without bodies are shuffled then, and nothing that grows with the number of copies is
    held in memory. For this, ``read`` must work page by page and keep the column ``ORIGIN`` if it is there.
    """
    if PLACE not in pages.columns:
        return read(distinct_pages(pages))
    repeated = _repeated_pages(pages)
    surplus = (F.col(f"{ORIGIN}.page_id") == F.col("_repeated")) & (F.col(f"{ORIGIN}.{PLACE}") != F.col("_kept"))
    marked = pages.withColumn(ORIGIN, F.struct("page_id", PLACE)).drop(PLACE)
    if repeated.count() <= limit:
        return read(marked.join(F.broadcast(repeated), surplus, "left_anti").drop(ORIGIN))
    return read(marked).join(repeated.hint("merge"), surplus, "left_anti").drop(ORIGIN)


def origin(rows: DataFrame) -> list[str]:
    """The column that tells copies of a page apart, if ``rows`` have it."""
    return [ORIGIN] if ORIGIN in rows.columns else []


def classify_responses(pages: DataFrame) -> DataFrame:
    """Add ``document`` (parsed body), ``outcome`` and ``excerpt``.

    First rule that matches: ``missing_url`` (url NULL or ''), ``http_error``
    (status not 200, NULL included), ``invalid_json`` (NULL body or not one
    complete JSON value), ``api_error`` (object with a top-level 'error' key,
    any value), else ``ok``. Rejects keep the first 300 characters of body.
    """
    # Parse each body once. The parse sits behind a one-row generator so the
    # optimizer cannot copy it into every filter and projection that reads
    # the document (which would parse a 100 KB body several times per row).
    # A marker behind the body shows that it is one complete value and nothing follows. The marker
    # is the body's own digest, so no body can hold it.
    marked = F.struct(
        F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), F.md5("body"), F.lit('"]'))).alias("_wrapped"),
        F.md5("body").alias("_marker"),
    )
    parsed = pages.select("*", F.inline(F.array(marked)))
    doc = F.when(
        (F.try_variant_get("_wrapped", "$[1]", "string") == F.col("_marker"))
        & F.try_variant_get("_wrapped", "$[2]", "variant").isNull(),
        F.try_variant_get("_wrapped", "$[0]", "variant"),
    )
    with_doc = parsed.withColumn("document", doc).drop("_wrapped", "_marker")
    outcome = (
        F.when(F.col("url").isNull() | (F.col("url") == ""), "missing_url")
        .when(F.col("status_code").isNull() | (F.col("status_code") != 200), "http_error")
        .when(F.col("document").isNull(), "invalid_json")
        .when(F.try_variant_get("document", "$['error']", "variant").isNotNull(), "api_error")
        .otherwise("ok")
    )
    return with_doc.withColumn("outcome", outcome).withColumn(
        "excerpt", F.when(F.col("outcome") != "ok", F.substring("body", 1, EXCERPT_CHARS))
    )


def validate_responses(pages: DataFrame) -> DataFrame:
    """``dataset, page_id, outcome, excerpt`` for every distinct page.

    ``pages`` must carry a ``dataset`` column (see ``with_dataset``).
    """
    def outcomes(some: DataFrame) -> DataFrame:
        return classify_responses(spread_for_parsing(some, pages)).select("dataset", "page_id", "outcome", "excerpt", *origin(some))

    return once_per_page(pages, outcomes)


def page_documents(pages: DataFrame, *more: str, scan: DataFrame | None = None) -> DataFrame:
    """Accepted pages with their parsed document, copies included; see ``accepted_documents``."""
    checked = classify_responses(spread_for_parsing(pages, scan))
    return checked.where(F.col("outcome") == "ok").select(
        "dataset", "page_id", "page_no", "url", "fetched_at", "document", *more, *origin(pages)
    )


def accepted_documents(pages: DataFrame, *more: str) -> DataFrame:
    """Accepted pages with their parsed document, one row per page id.

    Columns: ``dataset, page_id, page_no, url, fetched_at, document`` (variant), and
    those named in ``more``. The body text is dropped right after parsing, unless it is
    named, so it is not carried on.
    """
    return page_documents(distinct_pages(pages), *more, scan=pages)


def payload_record_count(document: Column | str) -> Column:
    """Records in a payload: the length of a top-level 'features' array,
    else the number of top-level elements of an array or keys of an object,
    else 0 for a scalar."""
    d = F.col(document) if isinstance(document, str) else document
    features = F.try_variant_get(d, "$['features']", "array<variant>")
    as_array = F.try_variant_get(d, "$", "array<variant>")
    as_object = F.try_variant_get(d, "$", "map<string,variant>")
    return F.coalesce(
        F.size(features).cast("long"),
        F.size(as_array).cast("long"),
        F.size(as_object).cast("long"),
        F.lit(0).cast("long"),
    ).alias("record_count")
