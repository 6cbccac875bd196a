"""Recovery of failed fetches and replayed responses against plain Python walks."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from civic_analytics import jobs
from civic_analytics.operators.sequence import carry_forward, exact_medians
from civic_analytics.plans.ingestion import fetch_recovery
from civic_analytics.sources.pages import all_feeds, validate_responses

SCHEMA = "dataset string, page_id long, url string, page_no int, fetched_at timestamp_ntz, status_code int, body string"


def _recoveries(pages):
    """From ``(dataset, page_id, page_no, fetched_at, outcome)`` tuples."""
    good = defaultdict(list)
    for dataset, page_id, page_no, at, outcome in pages:
        if outcome == "ok":
            good[dataset, page_no].append((at, page_id))
    out = set()
    for dataset, page_id, page_no, at, outcome in pages:
        if outcome != "ok":
            later = min((g for g in good[dataset, page_no] if g[0] >= at), default=(None, None))
            out.add((dataset, page_id, page_no, outcome, at, later[1], later[0]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recovery_over_recorded_pages(spark, data_root, folder):
    pages = all_feeds(spark, os.path.join(data_root, folder))
    outcomes = {(r.dataset, r.page_id): r.outcome for r in validate_responses(pages).collect()}
    rows = {(r.dataset, r.page_id, r.page_no, r.fetched_at) for r in pages.drop("body").collect()}
    expected = _recoveries([(*r, outcomes[r[:2]]) for r in rows])
    got = [tuple(r) for r in fetch_recovery(pages).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_recovery_of_a_page_with_a_third_of_all_fetches(spark):
    rng = random.Random(4)
    start = datetime(2026, 3, 1)
    pages = []
    for page_id in range(900):
        page_no = 0 if page_id % 3 == 0 else page_id
        at = start + timedelta(hours=rng.randrange(60))  # many fetches at equal times
        pages.append(("feed", page_id, page_no, at, "ok" if rng.random() < 0.1 else "http_error"))
    df = spark.createDataFrame([(d, i, "u", n, at, 200 if outcome == "ok" else 500, "{}") for d, i, n, at, outcome in pages], SCHEMA)
    assert {tuple(r) for r in fetch_recovery(df).collect()} == _recoveries(pages)


def test_values_are_carried_across_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", n, rng.choice([None, None, None, n])) for n in range(400)]
    rows += [(f"k{n % 90:02d}", n, rng.choice([None, n])) for n in range(300)] + [("never", n, None) for n in range(100)]
    for partitions in (1, 13):
        df = spark.createDataFrame(rows, "key string, seq int, value int")
        got = {(r.key, r.seq): r.filled for r in carry_forward(df, ["key"], ["seq"], "value", "filled", partitions).collect()}
        expected, last = {}, {}
        for key, seq, value in sorted(rows, key=lambda r: r[:2]):
            last[key] = value if value is not None else last.get(key)
            expected[key, seq] = last[key]
        assert got == expected
    assert carry_forward(df.where("false"), ["key"], ["seq"], "value", "filled").count() == 0


def test_exact_medians_of_a_hot_key(spark):
    rng = random.Random(6)
    values = {"hot": [rng.choice([1.0, rng.random()]) for _ in range(501)], "even": [4.0, 1.0, 2.0, 9.0], "one": [3.0], "equal": [2.0] * 6}
    rows = [(k, v, 1) for k, found in values.items() for v in found]
    df = spark.createDataFrame(rows, "key string, value double, one int").groupBy("key", "value").count()
    got = {r.key: r.median for r in exact_medians(df, ["key"], "value", "count", partitions=11).collect()}
    from statistics import median

    assert got == {k: pytest.approx(median(found)) for k, found in values.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_serves_the_newest_response(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = [r for r in all_feeds(spark, data_dir).collect() if r.status_code is not None and r.url]
    expected = set()
    for e in spark.read.parquet(f"{data_dir}/feed_endpoints.parquet").collect():
        if e.enabled and e.url:
            found = max((r for r in pages if r.url.startswith(e.url)), key=lambda r: (r.fetched_at, r.page_id), default=None)
            expected.add((e.dataset, e.url, found and found.status_code, found and found.body))
    got = [tuple(r) for r in jobs.fetch_feeds_replay(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(status is None for *_, status, _ in got)
