"""Current state, history and near-duplicate chains against plain Python walks."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from civic_analytics.plans import current as cur
from civic_analytics.plans.layers import housing_silver, requests_silver


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def versions(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    return requests_silver(spark, data_dir, keep_versions=True), data_dir


def _walks(rows):
    by_id = {}
    for r in rows:
        if r.request_id is not None:
            by_id.setdefault(r.request_id, []).append(r)
    for items in by_id.values():
        items.sort(key=lambda r: (r.fetched_at, r.page_id, r.position))
    return by_id


def test_current_requests(versions):
    df, _ = versions
    walks = _walks(df.collect())
    got = {r.request_id: r for r in cur.current_requests(df).collect()}
    assert set(got) == set(walks)
    for rid, items in walks.items():
        latest, row = items[-1], got[rid]
        assert (row.status, row.city, row.date_time_opened) == (latest.status, latest.city, latest.date_time_opened)
        assert row.first_seen_at == items[0].fetched_at and row.last_seen_at == latest.fetched_at
        assert row.versions == len(items)


def test_status_history(versions):
    df, _ = versions
    expected = set()
    for rid, items in _walks(df.collect()).items():
        step, prev = 0, object()
        for v in items:
            if step == 0 or v.status != prev:
                step += 1
                expected.add((rid, step, v.status, v.fetched_at))
            prev = v.status
    got = {(r.request_id, r.step, r.status, r.seen_at) for r in cur.request_status_history(df).collect()}
    assert got == expected


def test_near_duplicates(versions, spark):
    df, _ = versions
    now = cur.current_requests(df).collect()
    rows = [r for r in now if r.address and r.address.strip(" ") and r.request_type
            and r.request_type.strip(" ") and r.date_time_opened is not None]
    # union-find over all pairs of equal keys: fine for the small test tables
    parent = {r.request_id: r.request_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def key(r):
        return (r.address.strip(" ").upper(), r.request_type.strip(" ").upper())

    same_key = {}
    for r in rows:
        same_key.setdefault(key(r), []).append(r)
    for members in same_key.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if abs(a.date_time_opened - b.date_time_opened) <= timedelta(hours=24):
                    parent[find(a.request_id)] = find(b.request_id)
    groups = {}
    for r in rows:
        groups.setdefault(find(r.request_id), []).append(r.request_id)
    expected = {(m, min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    got = {(r.request_id, r.group_id, r.group_size) for r in cur.near_duplicate_requests(
        spark.createDataFrame(now, cur.current_requests(df).schema)).collect()}
    assert got == expected


def test_parcel_value_changes(spark, data_root):
    df = housing_silver(spark, os.path.join(data_root, "sf0.001"), keep_versions=True)
    by_id = {}
    for r in df.collect():
        if r.parcel_id is not None and r.total_appraised_value is not None:
            by_id.setdefault(r.parcel_id, []).append(r)
    expected = set()
    for pid, items in by_id.items():
        items.sort(key=lambda r: (r.fetched_at, r.page_id, r.position))
        first, last = items[0].total_appraised_value, items[-1].total_appraised_value
        if first != last:
            changed = next(v.fetched_at for v in items if v.total_appraised_value != first)
            expected.add((pid, first, last, last - first, changed))
    got = {tuple(r) for r in cur.parcel_value_changes(df).collect()}
    assert got == expected
