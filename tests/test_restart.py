"""Incremental loads and streams: any batching, replays and stops give the full result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civic_analytics import jobs
from civic_analytics.plans.layers import requests_silver
from civic_analytics.plans.refresh import incremental_load, upsert_current_requests
from civic_analytics.plans import current as cur
from civic_analytics.sources.pages import read_feed
from civic_analytics.sources.tables import TableLog
from civic_analytics.streaming.pages import stream_city_request_counts, stream_silver_requests
from civic_analytics.plans.marts import request_side

SILVER_COLUMNS = ["request_id", "request_type", "status", "city", "date_time_opened", "source_file_name"]


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_pages(spark, data_dir, parts):
    """Write the request pages as several files, newest first, with a repeated file."""
    pages = spark.read.parquet(f"{data_dir}/request_pages.parquet")
    folder = tempfile.mkdtemp(prefix="pages-")
    ordered = pages.withColumn("_b", F.ntile(parts).over(Window.orderBy(F.col("fetched_at").desc())))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b}")
    # a replayed copy of the first batch
    ordered.where(F.col("_b") == 1).drop("_b").coalesce(1).write.parquet(f"{folder}/part{parts + 1}")
    files = []
    for b in range(1, parts + 2):
        sub = f"{folder}/part{b}"
        files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    stream_dir = tempfile.mkdtemp(prefix="pages-stream-")
    for i, f in enumerate(sorted(files)):
        os.link(f, f"{stream_dir}/batch-{i:03d}.parquet")
    return folder, stream_dir


def test_incremental_batches_with_replay_and_stop(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = read_feed(spark, data_dir, "service_requests")
    root = tempfile.mkdtemp(prefix="incr-")
    cut = pages.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    first = pages.where(F.col("fetched_at") <= cut)
    second = pages.where(F.col("fetched_at") > cut)
    incremental_load(spark, second, root)
    incremental_load(spark, second, root)  # replayed batch adds nothing
    # a stop mid-write: an uncommitted batch folder is ignored
    first.limit(3).write.parquet(f"{root}/run=99-99-stopped/silver_requests")
    incremental_load(spark, first, root)
    incremental_load(spark, pages, root)  # everything again: nothing new
    stored = TableLog(spark, root).read("silver_requests")
    expected = requests_silver(spark, data_dir)
    assert _multiset(stored, SILVER_COLUMNS) == _multiset(expected, SILVER_COLUMNS)


def test_current_requests_any_batch_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    versions = requests_silver(spark, data_dir, keep_versions=True)
    path = tempfile.mkdtemp(prefix="current-")
    cut = versions.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    upsert_current_requests(spark, versions.where(F.col("fetched_at") > cut), path)
    upsert_current_requests(spark, versions.where(F.col("fetched_at") > cut), path)
    merged = upsert_current_requests(spark, versions.where(F.col("fetched_at") <= cut), path)
    cols = ["request_id", "status", "city", "first_seen_at", "last_seen_at", "versions"]
    assert _multiset(merged, cols) == _multiset(cur.current_requests(versions), cols)


def test_streams_match_batch_results(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    _, stream_dir = _split_pages(spark, data_dir, 3)
    store, checkpoint = tempfile.mkdtemp(prefix="s-"), tempfile.mkdtemp(prefix="c-")
    rows = stream_silver_requests(spark, stream_dir, store, checkpoint, files_per_batch=1)
    expected = requests_silver(spark, data_dir)
    assert _multiset(rows, SILVER_COLUMNS) == _multiset(expected, SILVER_COLUMNS)
    # a restart on the same checkpoint with the same files adds nothing
    again = stream_silver_requests(spark, stream_dir, store, checkpoint, files_per_batch=1)
    assert again.count() == expected.count()
    counts = stream_city_request_counts(spark, stream_dir, tempfile.mkdtemp(), tempfile.mkdtemp(), 1)
    cols = ["city", "total_311_requests", "total_property_violations"]
    assert _multiset(counts, cols) == _multiset(request_side(expected), cols)


def test_current_requests_stream_matches_batch(spark, data_root):
    from civic_analytics.streaming.pages import stream_current_requests

    data_dir = os.path.join(data_root, "sf0.001")
    _, stream_dir = _split_pages(spark, data_dir, 3)
    got = stream_current_requests(spark, stream_dir, tempfile.mkdtemp(), tempfile.mkdtemp(), files_per_batch=1)
    expected = cur.current_requests(requests_silver(spark, data_dir, keep_versions=True))
    cols = ["request_id", "status", "city", "date_time_closed", "first_seen_at", "last_seen_at", "versions"]
    assert _multiset(got, cols) == _multiset(expected, cols)


def test_hourly_window_counts_every_page_once(spark, data_root):
    from civic_analytics.sources.pages import classify_responses, distinct_pages, payload_record_count
    from civic_analytics.streaming.pages import stream_hourly_fetch_window

    data_dir = os.path.join(data_root, "sf0.001")
    _, stream_dir = _split_pages(spark, data_dir, 2)
    got = stream_hourly_fetch_window(spark, {"service_requests": stream_dir}, tempfile.mkdtemp(),
                                     tempfile.mkdtemp())
    pages = classify_responses(distinct_pages(read_feed(spark, data_dir, "service_requests")))
    totals = got.agg(F.sum("pages"), F.sum("accepted_pages"), F.sum("records")).first()
    expected = pages.agg(
        F.count(F.lit(1)), F.count_if(F.col("outcome") == "ok"),
        F.sum(F.when(F.col("outcome") == "ok", payload_record_count("document")).otherwise(0)),
    ).first()
    assert tuple(totals) == tuple(expected)


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_batch_writes_only_itself(spark, data_root, tmp_path):
    versions = requests_silver(spark, os.path.join(data_root, "sf0.001"), keep_versions=True)
    path = str(tmp_path)
    last_page = versions.agg(F.max("page_id")).first()[0]
    upsert_current_requests(spark, versions.where(F.col("page_id") != last_page), path)
    before = _files(path)
    small = versions.where(F.col("page_id") == last_page)
    merged = upsert_current_requests(spark, small, path)
    after = _files(path)
    assert {f: after[f] for f in before} == before
    states = [f for f in after if f not in before and "/state/" in f and f.endswith(".parquet")]
    written = spark.read.parquet(*states)
    assert written.count() == small.where("request_id is not null").select("request_id").distinct().count()
    cols = ["request_id", "status", "first_seen_at", "last_seen_at", "versions"]
    assert _multiset(merged, cols) == _multiset(cur.current_requests(versions), cols)


def _numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def _content(log):
    return sorted(r.n for r in log.read("rows", "n int").collect())


def test_stopped_writes_change_nothing(spark, tmp_path, monkeypatch):
    log = TableLog(spark, str(tmp_path))
    monkeypatch.setattr(TableLog, "FAN_IN", 3)
    assert _content(log) == []
    log.append({"rows": _numbers(spark, 1), "more": _numbers(spark, 1)})
    log.append({"rows": _numbers(spark, 2), "more": _numbers(spark, 2)})
    bad = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("n"))
    # the second part fails, so the first does not count either
    for write in (log.append, log.replace):
        with pytest.raises(Exception, match="stopped"):
            write({"rows": _numbers(spark, 7), "more": bad})
        assert _content(log) == [1, 2]
    log.append({"rows": _numbers(spark, 3), "more": _numbers(spark, 3)})
    with pytest.raises(Exception, match="stopped"):
        log.compact({"rows": lambda rows: rows, "more": lambda rows: rows.select(F.raise_error(F.lit("stopped")).alias("n"))})
    assert _content(log) == [1, 2, 3] and len(log.runs()) == 3
    log.compact({"rows": lambda rows: rows, "more": lambda rows: rows})
    assert _content(log) == [1, 2, 3] and len(log.runs()) == 1
    log.replace({"rows": _numbers(spark, 9), "more": _numbers(spark, 9)})
    assert _content(log) == [9]


def test_compaction_keeps_few_runs_and_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(TableLog, "FAN_IN", 2)
    log = TableLog(spark, str(tmp_path))
    for n in range(9):
        log.append({"rows": _numbers(spark, n)})
        log.compact({"rows": lambda rows: rows.coalesce(1)})
        assert _content(log) == list(range(n + 1))
        assert len(log.runs()) <= (n + 1).bit_length()


def test_second_run_on_the_same_state_adds_nothing(spark, data_root, tmp_path):
    """Every job that keeps state, run twice on one folder: same result, and no new file but a stream's own notes."""
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.land_snapshots, jobs.incremental_refresh, jobs.current_requests, jobs.current_parcels,
                jobs.stream_silver_requests, jobs.stream_city_request_counts, jobs.stream_current_requests):
        state = str(tmp_path / job.__name__)
        first = _multiset(job(spark, data_dir, state_dir=state), ["*"])
        files = _files(state)
        assert first and _multiset(job(spark, data_dir, state_dir=state), ["*"]) == first
        assert {f for f in _files(state) if "/checkpoint/" not in f} == {f for f in files if "/checkpoint/" not in f}


def test_landing_goes_on_after_a_stop(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    whole = _multiset(jobs.land_snapshots(spark, data_dir, str(tmp_path / "whole")), ["*"])
    state = str(tmp_path / "stopped")
    jobs.land_snapshots(spark, data_dir, state)
    # as if the run had stopped between writing the files and committing its manifest
    for name in os.listdir(f"{state}/manifest/_log"):
        os.remove(f"{state}/manifest/_log/{name}")
    kept = {f: t for f, t in _files(state).items() if "/files/" in f}
    assert _multiset(jobs.land_snapshots(spark, data_dir, state), ["*"]) == whole
    assert {f: t for f, t in _files(state).items() if "/files/" in f} == kept
