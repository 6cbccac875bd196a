"""Validation, payload counts, bronze records and fetch monitoring against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import pytest

from civic_analytics import jobs
from civic_analytics.sources.fetch import fetch_feeds
from civic_analytics.sources.pages import FEED_TABLES


class _Invalid(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise _Invalid(name)


def _parse(body):
    try:
        return True, json.loads(body, object_pairs_hook=_pairs, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False, None


def _outcome(row):
    if row.url is None or row.url == "":
        return "missing_url"
    if pd.isna(row.status_code) or int(row.status_code) != 200:
        return "http_error"
    if row.body is None:
        return "invalid_json"
    ok, doc = _parse(row.body)
    if not ok:
        return "invalid_json"
    if isinstance(doc, dict) and "error" in doc:
        return "api_error"
    return "ok"


def _record_count(doc):
    if isinstance(doc, dict) and isinstance(doc.get("features"), list):
        return len(doc["features"])
    if isinstance(doc, (dict, list)):
        return len(doc)
    return 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    frames = []
    for dataset, table in FEED_TABLES.items():
        df = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet")).drop_duplicates("page_id")
        df["dataset"] = dataset
        frames.append(df)
    pages = pd.concat(frames, ignore_index=True)
    pages["url"] = pages.url.where(pages.url.notna(), None)
    pages["body"] = pages.body.where(pages.body.notna(), None)
    pages["outcome"] = [_outcome(r) for r in pages.itertuples()]
    return data_dir, pages


def test_validate_responses(spark, pages):
    data_dir, expected = pages
    got = {(r.dataset, r.page_id): (r.outcome, r.excerpt) for r in jobs.validate_responses(spark, data_dir).collect()}
    assert len(got) == len(expected)
    for r in expected.itertuples():
        outcome, excerpt = got[(r.dataset, r.page_id)]
        assert outcome == r.outcome, (r.dataset, r.page_id, (r.body or "")[:80])
        want = None if r.outcome == "ok" or r.body is None else r.body[:300]
        assert excerpt == want


def test_payload_record_count(spark, pages):
    data_dir, expected = pages
    ok = expected[expected.outcome == "ok"]
    want = {(r.dataset, r.page_id): _record_count(_parse(r.body)[1]) for r in ok.itertuples()}
    got = {(r.dataset, r.page_id): r.record_count for r in jobs.payload_record_count(spark, data_dir).collect()}
    assert got == want


def test_bronze_records(spark, pages):
    data_dir, expected = pages
    ok = expected[expected.outcome == "ok"]
    want = {}
    for r in ok.itertuples():
        doc = _parse(r.body)[1]
        if isinstance(doc, dict) and isinstance(doc.get("features"), list):
            for i, feature in enumerate(doc["features"]):
                want[(r.dataset, r.page_id, i)] = feature
    got = {(r.dataset, r.page_id, r.position): json.loads(r.record_data)
           for r in jobs.bronze_records(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_fetch_health_daily(spark, pages):
    data_dir, expected = pages
    expected = expected.assign(day=pd.to_datetime(expected.fetched_at).dt.date,
                               size=[len(b.encode("utf-8")) if b is not None else 0 for b in expected.body])
    want = {(d, day, o): (len(g), int(g["size"].sum()))
            for (d, day, o), g in expected.groupby(["dataset", "day", "outcome"])}
    got = {(r.dataset, r.fetch_date, r.outcome): (r.attempts, r.body_bytes)
           for r in jobs.fetch_health_daily(spark, data_dir).collect()}
    assert got == want


def test_endpoint_status(spark, pages):
    data_dir, expected = pages
    endpoints = pd.read_parquet(os.path.join(data_dir, "feed_endpoints.parquet"))
    got = {r.dataset: r for r in jobs.endpoint_status(spark, data_dir).collect()}
    assert set(got) == set(endpoints.dataset)
    for e in endpoints.itertuples():
        url = e.url if isinstance(e.url, str) else None
        fetchable = bool(e.enabled) and bool(url)
        mine = expected[expected.url.map(lambda u: bool(url) and isinstance(u, str) and u.startswith(url))]
        ok = mine[mine.outcome == "ok"]
        r = got[e.dataset]
        assert (r.fetchable, r.pages, r.accepted) == (fetchable, len(mine), len(ok))
        want_last = None if ok.empty else pd.Timestamp(ok.fetched_at.max())
        assert (r.last_ok_at is None and want_last is None) or pd.Timestamp(r.last_ok_at) == want_last


def test_fetch_feeds_with_a_file_transport(spark):
    # endpoints and responses are made up for the test; no network is used
    endpoints = spark.createDataFrame(
        [("a", "https://feeds.example.test/a", 10, True), ("b", "", 10, True),
         ("c", None, None, True), ("d", "https://feeds.example.test/d", 10, False),
         ("e", "https://feeds.example.test/e", 5, True)],
        "dataset string, url string, page_size int, enabled boolean")
    responses = {"https://feeds.example.test/a": (200, '{"features": []}'),
                 "https://feeds.example.test/e": (None, None)}
    got = {r.dataset: (r.url, r.status_code, r.body)
           for r in fetch_feeds(endpoints, transport=lambda url: responses[url]).collect()}
    assert got == {"a": ("https://feeds.example.test/a", 200, '{"features": []}'),
                   "e": ("https://feeds.example.test/e", None, None)}
    assert Counter(v[1] for v in got.values()) == Counter([200, None])
