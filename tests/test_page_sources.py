"""Page tables as folders, strict JSON, and endpoints matched by prefix."""

from datetime import datetime, timedelta

from civic_analytics import jobs
from civic_analytics.plans.current import near_duplicate_requests
from civic_analytics.plans.ingestion import endpoint_status
from civic_analytics.plans.models import request_closure_model
from civic_analytics.sources.pages import distinct_pages, read_feed, validate_responses
from civic_analytics.streaming.pages import PAGE_SCHEMA, page_stream

AT = datetime(2026, 3, 1, 12)


def _pages(spark, rows):
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, PAGE_SCHEMA).withColumn("dataset", F.lit("service_requests"))


def test_text_behind_a_json_value_is_rejected(spark):
    bodies = ['{"a":1}', '{"a":1}] junk', '{"a":1}, 2', '{"a":1} x', ' [1, 2] ', "", '{"a":1}],"~end~"]']
    rows = [(k, "http://x", 0, AT, 200, body) for k, body in enumerate(bodies)]
    got = {r.page_id: r.outcome for r in validate_responses(_pages(spark, rows)).collect()}
    assert [got[k] == "ok" for k in range(7)] == [True, False, False, False, True, False, False]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    pages = spark.read.parquet(f"{data_root}/sf0.001/request_pages.parquet").select(*PAGE_SCHEMA.names)
    folder = str(tmp_path / "request_pages.parquet")
    pages.repartition(3).write.parquet(folder)
    for source in (folder, f"{data_root}/sf0.001/request_pages.parquet"):
        query = (
            page_stream(spark, source, "service_requests").writeStream.format("memory")
            .queryName("pages_read").trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert spark.table("pages_read").count() == pages.count()
        spark.catalog.dropTempView("pages_read")


def test_endpoints_match_by_prefix(spark):
    rows = [(1, "http://x/feed/7", 0, AT, 200, "{}"), (2, "http://y?a", 0, AT, 200, "{}")]
    feeds = spark.createDataFrame([("a", "http://x/feed", 1, True)], "dataset string, url string, page_size int, enabled boolean")
    assert [(r.pages, r.accepted) for r in endpoint_status(feeds, _pages(spark, rows)).collect()] == [(1, 1)]


def _stored_pages(spark, folder, bodies):
    """A data folder with made-up pages; the first is recorded twice."""
    rows = [(k, "http://x", 0, AT, 200, body) for k, body in enumerate(bodies)]
    pages = spark.createDataFrame([rows[0], *rows], PAGE_SCHEMA)
    for name in ("request_pages", "parcel_pages", "facility_pages"):
        (pages if name == "request_pages" else pages.limit(0)).write.parquet(f"{folder}/{name}.parquet")


def test_repeated_pages_leave_one_scan_of_bodies(spark, tmp_path):
    _stored_pages(spark, tmp_path, ['{"features":[]}', "{}", "{}"])
    pages = distinct_pages(read_feed(spark, str(tmp_path), "service_requests"))
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange hashpartitioning" not in plan
    assert sorted(r.page_id for r in pages.collect()) == [0, 1, 2]


def test_bronze_keeps_key_order_and_digits(spark, tmp_path):
    records = ['{"b":12345678901234567890123456789012345678901234,"a":{"z":1,"y":1.25}}', '"{text}"', "null", "7"]
    _stored_pages(spark, tmp_path, ['{"features":[' + ",".join(records) + "]}", '{"features":3}', "[1]"])
    rows = jobs.bronze_records(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.record_data for r in rows] == records


def test_near_duplicates_opened_beyond_the_range_of_pandas(spark):
    far = datetime(9999, 12, 31)
    rows = [("a", "1 Road", "Noise", far), ("b", "1 road", "noise", far), ("c", "1 Road", "Noise", AT)]
    requests = spark.createDataFrame(rows, "request_id string, address string, request_type string, date_time_opened timestamp_ntz")
    assert sorted(tuple(r) for r in near_duplicate_requests(requests).collect()) == [("a", "a", 2), ("b", "a", 2)]


def test_fetch_uses_the_given_transport(spark, tmp_path):
    feeds = [("a", "http://x", 1, True), ("b", "http://y", 1, True), ("c", None, 1, True), ("d", "http://z", 1, False)]
    spark.createDataFrame(feeds, "dataset string, url string, page_size int, enabled boolean").write.parquet(f"{tmp_path}/feed_endpoints.parquet")
    rows = jobs.fetch_feeds(spark, str(tmp_path), transport=lambda url: (200, url) if url == "http://x" else (None, None)).collect()
    assert sorted((r.dataset, r.status_code, r.body) for r in rows) == [("a", 200, "http://x"), ("b", None, None)]


def test_closure_model_finds_a_signal_and_skips_unknown_outcomes(spark):
    rows = []
    for k in range(400):  # made up: potholes close in a day, the rest after a month
        opened = AT + timedelta(hours=k)
        fast = k % 2 == 0
        rows.append((("Pothole", "Noise")[not fast], "X", "1", opened, opened + timedelta(days=1 if fast else 30), AT + timedelta(days=60)))
    rows += [("Pothole", "X", "1", AT + timedelta(days=58), None, AT + timedelta(days=60))] * 200
    requests = spark.createDataFrame(rows, "request_type string, city string, council_district string, date_time_opened timestamp_ntz, "
                                     "date_time_closed timestamp_ntz, last_seen_at timestamp_ntz")
    result = request_closure_model(requests).first()
    assert result.test_auc > 0.95 and result.train_rows + result.test_rows == 400
