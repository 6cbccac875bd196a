"""Streams of fetched pages: silver, running city counts, current state, hourly windows.

Page rows arrive as files in a folder and are read with ``readStream``.
Rows may come in any order, twice, or again after a restart. Source offsets
live in the stream's checkpoint; each micro-batch is merged with
``foreachBatch`` into stored tables whose rows and ledger of processed page
ids commit together (``sources.tables``). A replayed batch therefore finds
its pages in the ledger and adds nothing, and a batch stopped before its
commit is simply written again. Results do not depend on arrival order
because every merge is order-free.

The hourly fetch window is a plain windowed aggregation with a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.functions.text import matches_category, non_blank, normalize_key
from civic_analytics.functions.values import EPOCH, epoch_micros
from civic_analytics.plans.refresh import read_current_requests, run_timestamp, upsert_current_requests
from civic_analytics.plans.silver import silver_requests
from civic_analytics.sources.pages import (
    accepted_documents,
    classify_responses,
    distinct_pages,
    exclude_keys,
    page_documents,
    payload_record_count,
    place,
)
from civic_analytics.sources.tables import TableLog, is_folder

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def page_stream(spark: SparkSession, source: str, dataset: str, files_per_batch: int | None = None) -> DataFrame:
    """Read page files as a stream, tagged by ``dataset``.

    ``source`` is a folder of Parquet page files, whatever its name, one
    Parquet file, or ``folder/name-glob`` to take only matching files of a
    shared folder.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, pattern = source.rstrip("/").rpartition("/")
    if "*" in pattern or not is_folder(spark, source):
        reader = reader.option("pathGlobFilter", pattern)
    else:
        folder = source
    return reader.parquet(folder).select("*", F.lit(dataset).alias("dataset"), place())


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _new_pages(batch: DataFrame, ledger: DataFrame | None) -> DataFrame:
    return exclude_keys(distinct_pages(batch), ledger)


def silver_requests_sink(store_path: str):
    """``foreachBatch`` handler appending silver rows, rejects and the page ledger."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = TableLog(spark, store_path)
        fresh = _new_pages(batch, store.read("pages"))
        if fresh.select("page_id").isEmpty():
            return
        checked = classify_responses(fresh)
        rows = silver_requests(page_documents(fresh), run_timestamp())
        store.append({
            "silver_requests": rows,
            "quarantine": checked.where(F.col("outcome") != "ok").select(
                "dataset", "page_id", "fetched_at", "outcome", "excerpt"),
            "pages": fresh.select("page_id"),
        })

    return handle


def stream_silver_requests(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the request-page stream to the end of its input; return stored silver rows."""
    _run(page_stream(spark, source, "service_requests", files_per_batch), checkpoint,
         silver_requests_sink(store_path))
    return TableLog(spark, store_path).read("silver_requests", silver_requests_schema(spark)).drop("loaded_at")


def _total_counts(counts: DataFrame) -> DataFrame:
    """One row per city from the counts of several batches."""
    return counts.groupBy("city").agg(
        F.sum("total_311_requests").alias("total_311_requests"),
        F.sum("total_property_violations").alias("total_property_violations"),
    )


def city_counts_sink(store_path: str):
    """``foreachBatch`` handler adding a batch's per-city counts; reading sums them."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        table = TableLog(batch.sparkSession, store_path)
        fresh = _new_pages(batch, table.read("pages"))
        if fresh.select("page_id").isEmpty():
            return
        r = silver_requests(page_documents(fresh))
        counts = r.where(non_blank("city")).groupBy(normalize_key("city").alias("city")).agg(
            F.count(F.lit(1)).alias("total_311_requests"),
            F.count_if(matches_category("request_type")).alias("total_property_violations"),
        )
        table.append({"counts": counts, "pages": fresh.select("page_id")})
        table.compact({"counts": _total_counts, "pages": lambda ids: ids})

    return handle


def stream_city_request_counts(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running per-city request and violation counts; state survives restarts."""
    _run(page_stream(spark, source, "service_requests", files_per_batch), checkpoint,
         city_counts_sink(store_path))
    return _total_counts(TableLog(spark, store_path).read(
        "counts", "city string, total_311_requests long, total_property_violations long"))


def current_requests_sink(store_path: str):
    """``foreachBatch`` handler upserting a batch into the current-requests table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = silver_requests(accepted_documents(batch), keep_versions=True)
        upsert_current_requests(spark, versions, store_path)

    return handle


def stream_current_requests(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Maintain the current-requests table from the page stream."""
    _run(page_stream(spark, source, "service_requests", files_per_batch), checkpoint,
         current_requests_sink(store_path))
    return read_current_requests(spark, store_path, silver_requests_schema(spark, keep_versions=True))


def silver_requests_schema(spark: SparkSession, keep_versions: bool = False) -> T.StructType:
    """Schema of silver request rows, with their version columns if asked."""
    empty = spark.createDataFrame([], PAGE_SCHEMA).withColumn("dataset", F.lit("service_requests"))
    return silver_requests(accepted_documents(empty), keep_versions=keep_versions).schema


def wall_clock(at: str) -> Column:
    """The UTC wall clock of a TIMESTAMP."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(at), F.lit(EPOCH).cast("timestamp_ntz"))


def hourly_fetch_window(pages: DataFrame, lateness: str = "6 days") -> DataFrame:
    """Pages and records per feed and fetch hour, for a stream of page rows.

    The watermark bounds state: a window is final once the newest fetch
    seen is ``lateness`` past it, covering backfills that arrive days late.
    Repeated page ids within the watermark are dropped.
    """
    # watermarks need TIMESTAMP; wall-clock times are taken as UTC there and back, whatever the session zone
    timed = pages.withColumn("_event", F.timestamp_micros(epoch_micros("fetched_at")))
    records = F.when(F.col("outcome") == "ok", payload_record_count("document")).otherwise(F.lit(0))
    checked = classify_responses(timed.withWatermark("_event", lateness)).select(
        "dataset", "page_id", "_event", "outcome", records.alias("records")
    ).dropDuplicatesWithinWatermark(["page_id"])
    return checked.groupBy(F.window("_event", "1 hour").alias("w"), "dataset").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("outcome") == "ok").alias("accepted_pages"),
        F.sum("records").alias("records"),
    ).select(
        "dataset",
        wall_clock("w.start").alias("window_start"), wall_clock("w.end").alias("window_end"),
        "pages", "accepted_pages", F.col("records").cast("long").alias("records"),
    )


HOURLY_SCHEMA = (
    "dataset string, window_start timestamp_ntz, window_end timestamp_ntz, pages long, "
    "accepted_pages long, records long"
)


def hourly_sink(store_path: str):
    """``foreachBatch`` handler replacing the updated windows in the stored table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = TableLog(spark, store_path)
        old = table.read("windows")
        rows = batch
        if old is not None:
            keys = ["dataset", "window_start"]
            rows = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.replace({"windows": rows})

    return handle


def stream_hourly_fetch_window(spark: SparkSession, sources: dict[str, str], store_path: str,
                               checkpoint: str, lateness: str = "6 days") -> DataFrame:
    """Run the hourly window over the given feeds' page streams.

    Update mode emits each window as it changes; the sink replaces those
    windows, so the stored table always holds the latest count of every
    window, and state for windows older than the watermark is dropped.
    """
    streams = [page_stream(spark, path, dataset) for dataset, path in sources.items()]
    pages = streams[0]
    for s in streams[1:]:
        pages = pages.unionByName(s)
    query = (
        hourly_fetch_window(pages, lateness).writeStream.outputMode("update")
        .foreachBatch(hourly_sink(store_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return TableLog(spark, store_path).read("windows", HOURLY_SCHEMA)


__all__ = [
    "hourly_fetch_window",
    "page_stream",
    "stream_city_request_counts",
    "stream_current_requests",
    "stream_hourly_fetch_window",
    "stream_silver_requests",
]
