"""Analyses over current state and the approximate summaries, against pandas walks."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from civic_analytics import jobs
from civic_analytics.plans import current as cur
from civic_analytics.plans.layers import housing_silver, requests_silver


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def now(spark, data_dir):
    return cur.current_requests(requests_silver(spark, data_dir, keep_versions=True)).toPandas()


def _blank(s: pd.Series) -> pd.Series:
    return s.isna() | (s.fillna("").str.strip(" ") == "")


def _violation(s: pd.Series) -> pd.Series:
    return s.fillna("").str.strip(" ").str.upper().str.contains("PROPERTY VIOLATION", regex=False) & s.notna()


def test_open_backlog(spark, data_dir, now):
    rows = now[~_blank(now.city)]
    open_ = rows[rows.status.isna() | (rows.status.fillna("").str.strip(" ").str.upper() != "CLOSED")]
    expected = {c: (len(g), g.date_time_opened.min()) for c, g in open_.groupby("city")}
    got = {r.city: (r.open_requests, r.oldest_opened) for r in jobs.open_backlog_by_city(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for c, (n, oldest) in expected.items():
        assert got[c][0] == n
        assert (pd.isna(oldest) and got[c][1] is None) or pd.Timestamp(got[c][1]) == oldest


def test_requests_opened_daily(spark, data_dir, now):
    rows = now[now.date_time_opened.notna()].copy()
    rows["d"] = rows.date_time_opened.dt.date
    rows["c"] = rows.city.where(~_blank(rows.city), "UNKNOWN")
    rows["v"] = _violation(rows.request_type)
    expected = {(d, c): (len(g), int(g.v.sum())) for (d, c), g in rows.groupby(["d", "c"])}
    for d, g in rows.groupby("d"):
        expected[(d, "ALL")] = (len(g), int(g.v.sum()))
    got = {(r.opened_date, r.city): (r.requests, r.violations) for r in jobs.requests_opened_daily(spark, data_dir).collect()}
    assert got == expected


def test_resolution_time(spark, data_dir, now):
    rows = now[~_blank(now.request_type) & now.date_time_opened.notna() & now.date_time_closed.notna()].copy()
    rows["h"] = (rows.date_time_closed - rows.date_time_opened).dt.total_seconds() / 3600.0
    got = {r.request_type: r for r in jobs.resolution_time_by_type(spark, data_dir).collect()}
    assert set(got) == set(rows.request_type)
    for t, g in rows.groupby("request_type"):
        good = g[g.h >= 0]
        r = got[t]
        assert r.closed_requests == len(good) and r.bad_intervals == len(g) - len(good)
        if len(good):
            assert r.average_hours == pytest.approx(good.h.mean()) and r.max_hours == pytest.approx(good.h.max())
        else:
            assert r.average_hours is None and r.max_hours is None


def test_daily_request_changes(spark, data_dir, now):
    versions = requests_silver(spark, data_dir, keep_versions=True)
    history = cur.request_status_history(versions).toPandas()
    dates = versions.where("request_id is not null").select("fetched_at").toPandas().fetched_at.dt.date
    new = now.first_seen_at.dt.date.value_counts()
    last = now.last_seen_at.dt.date.value_counts()
    changes = history[history.step > 1].seen_at.dt.date.value_counts()
    got = {r.fetch_date: (r.new_requests, r.status_changes, r.last_seen)
           for r in jobs.daily_request_changes(spark, data_dir).collect()}
    assert set(got) == set(dates)
    for d, v in got.items():
        assert v == (int(new.get(d, 0)), int(changes.get(d, 0)), int(last.get(d, 0)))


def test_owner_portfolios(spark, data_dir):
    parcels = cur.current_parcels(housing_silver(spark, data_dir, keep_versions=True)).toPandas()
    rows = parcels[~_blank(parcels.owner_name)].copy()
    rows["owner"] = rows.owner_name.str.strip(" ").str.upper()
    agg = rows.groupby("owner").agg(parcels=("parcel_id", "size"), total_value=("total_appraised_value", "sum"))
    agg = agg.reset_index().sort_values(["parcels", "total_value", "owner"], ascending=[False, False, True]).head(20)
    got = [(r.owner, r.parcels, r.total_value) for r in jobs.owner_portfolios(spark, data_dir).collect()]
    assert [(o, p) for o, p, _ in got] == list(zip(agg.owner, agg.parcels))
    assert [v for _, _, v in got] == pytest.approx(list(agg.total_value))


def test_approx_distinct_within_five_percent(spark, data_dir):
    silver = requests_silver(spark, data_dir).toPandas()
    rows = silver[~_blank(silver.city)]
    exact = rows.groupby("city").request_id.nunique()
    got = {r.city: r.distinct_requests for r in jobs.approx_distinct_requests_by_city(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_approx_quantiles_rank_bound(spark, data_dir):
    parcels = cur.current_parcels(housing_silver(spark, data_dir, keep_versions=True)).toPandas()
    rows = parcels[~_blank(parcels.property_city) & parcels.total_appraised_value.notna()]
    got = {r.property_city: r for r in jobs.approx_appraisal_quantiles_by_city(spark, data_dir).collect()}
    assert set(got) == set(rows.property_city)
    for c, g in rows.groupby("property_city"):
        values = sorted(g.total_appraised_value)
        n = len(values)
        tol = max(1, 0.01 * n)
        assert got[c].parcels == n
        for q, v in ((0.5, got[c].median_value), (0.9, got[c].p90_value)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (c, q)


def test_approx_top_types(spark, data_dir):
    silver = requests_silver(spark, data_dir).toPandas()
    rows = silver[~_blank(silver.request_type)]
    counts = rows.request_type.value_counts()
    n = len(rows)
    tenth = sorted(counts, reverse=True)[min(9, len(counts) - 1)]
    got = {r.request_type: r.estimated_requests for r in jobs.approx_top_request_types(spark, data_dir).collect()}
    assert len(got) == min(10, len(counts))
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.005 * n and counts[t] >= tenth - 0.01 * n
    for t, c in counts.items():
        if c > tenth + 0.01 * n:
            assert t in got


def test_request_backlog_aging(spark, data_dir, now):
    as_of = now.last_seen_at.max()
    rows = now[~_blank(now.city)]
    rows = rows[rows.status.isna() | (rows.status.fillna("").str.strip(" ").str.upper() != "CLOSED")].copy()
    days = ((as_of - rows.date_time_opened).dt.total_seconds() // 86400)

    def bucket(d):
        if pd.isna(d):
            return "unknown"
        if d < 0:
            return "opened after last fetch"
        return "0-7" if d <= 7 else "8-30" if d <= 30 else "31-90" if d <= 90 else "over 90"

    rows["b"] = [bucket(d) for d in days]
    expected = {(c, b): len(g) for (c, b), g in rows.groupby(["city", "b"])}
    got = {(r.city, r.age_bucket): r.open_requests for r in jobs.request_backlog_aging(spark, data_dir).collect()}
    assert got == expected
