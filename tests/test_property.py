"""Parcel history, activity and assessments, backlog and closure curves against plain Python walks."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import pytest

from civic_analytics import jobs
from civic_analytics.plans import current as cur
from civic_analytics.plans import property as prop
from civic_analytics.plans.layers import housing_silver, requests_silver
from civic_analytics.plans.silver import HOUSING_COLUMNS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    housing, requests = housing_silver(spark, data_dir, keep_versions=True), requests_silver(spark, data_dir, keep_versions=True)
    return housing.checkpoint(), requests.checkpoint(), data_dir


def _periods(versions):
    """Periods of parcels from ``(parcel_id, fetched_at, page_id, position, state)`` tuples."""
    walks = defaultdict(list)
    for v in versions:
        walks[v[0]].append(v[1:])
    out = set()
    for parcel, items in walks.items():
        periods = []
        for at, _, _, state in sorted(items, key=lambda v: v[:3]):
            if not periods or periods[-1][1] != state:
                periods.append((at, state))
        ends = [at for at, _ in periods[1:]] + [None]
        out |= {(parcel, n, at, end, *state) for n, ((at, state), end) in enumerate(zip(periods, ends), 1)}
    return out


def test_parcel_history(tables):
    housing, _, data_dir = tables
    columns = [c for c in HOUSING_COLUMNS if c != "parcel_id"]
    expected = _periods((r.parcel_id, r.fetched_at, r.page_id, r.position, tuple(r[c] for c in columns))
                        for r in housing.collect() if r.parcel_id is not None)
    history = jobs.parcel_history(housing.sparkSession, data_dir)
    got = [tuple(r) for r in history.collect()]
    assert len(got) == len(expected) and set(got) == expected
    now = {tuple(r) for r in cur.current_parcels(housing).select("parcel_id", *columns).collect()}
    assert {tuple(r) for r in history.where("valid_to is null").select("parcel_id", *columns).collect()} == now


def test_parcel_history_of_one_hot_parcel(spark, tables):
    """A parcel with a third of all versions changes back and forth; periods run across task borders."""
    start = datetime(2026, 3, 1)
    versions = [("hot", n, start + timedelta(hours=n), "AB"[n // 7 % 2]) for n in range(300)]
    versions += [(f"p{n}", 300 + n, start, "A") for n in range(600)]
    rows = [(parcel, owner, at, page, 0) for parcel, page, at, owner in versions]
    empty = tables[0].limit(0)
    df = empty.unionByName(spark.createDataFrame(
        rows, "parcel_id string, owner_name string, fetched_at timestamp_ntz, page_id long, position int"), allowMissingColumns=True)
    got = {(r.parcel_id, r.period, r.valid_from, r.valid_to, r.owner_name) for r in prop.parcel_history(df).collect()}
    assert got == _periods((p, at, page, 0, (owner,)) for p, page, at, owner in versions)


def _open(r):
    return r.status is None or r.status.strip(" ").upper() != "CLOSED"


def _filled(text):
    return text is not None and text.strip(" ") != ""


def test_parcel_request_activity(tables):
    housing, requests, _ = tables
    parcels, now = cur.current_parcels(housing), cur.current_requests(requests)
    # requests at the addresses of parcels, one of them with very many; made up for the test
    places = [(r.property_address, r.property_city) for r in parcels.where("trim(property_city) <> ''").limit(5).collect()]
    base = now.limit(60).collect()
    moved = [r.asDict() | {"request_id": f"made-up-{n}-{k}", "address": f" {places[n % 5 if k else 0][0].lower()} ", "city": places[n % 5 if k else 0][1]}
             for n, r in enumerate(base) for k in range(2)]
    now = now.unionByName(now.sparkSession.createDataFrame(moved, now.schema))
    by_place = defaultdict(list)
    for r in now.collect():
        if _filled(r.address) and _filled(r.city):
            by_place[r.address.strip(" ").upper(), r.city].append(r)
    expected = Counter()
    for p in parcels.collect():
        found = by_place.get((p.property_address.strip(" ").upper(), p.property_city), []) if _filled(p.property_address) else []
        violations = [r for r in found if r.request_type and "PROPERTY VIOLATION" in r.request_type.strip(" ").upper()]
        opened = [r.date_time_opened for r in found if r.date_time_opened]
        expected[p.parcel_id, p.owner_name, len(found), len(violations), sum(map(_open, violations)), max(opened, default=None)] += 1
    got = Counter(tuple(r) for r in prop.parcel_request_activity(parcels, now).collect())
    assert got == expected and max(key[2] for key in got) >= 60


def test_assessment_ratio_study(tables):
    parcels = cur.current_parcels(tables[0])
    groups = defaultdict(list)
    for r in parcels.collect():
        if _filled(r.land_use_description) and (r.total_appraised_value or 0) > 0 and (r.sale_price or 0) > 0:
            groups[r.land_use_description].append((r.total_appraised_value, r.sale_price))
    got = {r.land_use_description: r for r in prop.assessment_ratio_study(parcels).collect()}
    assert set(got) == set(groups) and {len(g) % 2 for g in groups.values()} == {0, 1}
    for land_use, sales in groups.items():
        ratios = [a / b for a, b in sales]
        middle, r = median(ratios), got[land_use]
        assert r.sales == len(sales) and r.median_ratio == pytest.approx(middle, rel=1e-12)
        assert r.dispersion == pytest.approx(100 * mean(abs(x - middle) for x in ratios) / middle, abs=1e-9)
        assert r.price_bias == pytest.approx(mean(ratios) / (sum(a for a, _ in sales) / sum(b for _, b in sales)), rel=1e-9)


def test_backlog_trend(tables):
    now = cur.current_requests(tables[1])
    events = defaultdict(Counter)
    for r in now.collect():
        if _filled(r.city) and r.date_time_opened:
            if not _open(r):
                if r.date_time_closed is None or r.date_time_closed < r.date_time_opened:
                    continue
                events[r.city][r.date_time_closed.date(), "closed"] += 1
            events[r.city][r.date_time_opened.date(), "opened"] += 1
    expected = set()
    for city, counts in events.items():
        balance = 0
        for day in sorted({day for day, _ in counts}):
            balance += counts[day, "opened"] - counts[day, "closed"]
            expected.add((city, day, counts[day, "opened"], counts[day, "closed"], balance))
    assert {tuple(r) for r in cur.backlog_trend_by_city(now).collect()} == expected
    backlog = {r.city: r.open_requests for r in cur.open_backlog_by_city(now.where("date_time_opened is not null")).collect()}
    last = {city: balance for city, _, _, _, balance in sorted(expected)}
    assert {city: n for city, n in last.items() if n} == backlog


def test_closure_curve(tables):
    now = cur.current_requests(tables[1])
    ages = defaultdict(list)
    for r in now.collect():
        end = r.last_seen_at if _open(r) else r.date_time_closed
        if _filled(r.request_type) and r.date_time_opened and end and (_open(r) or end >= r.date_time_opened):
            ages[r.request_type].append(((end - r.date_time_opened) // timedelta(days=1), _open(r)))
    got = {(r.request_type, r.day): r for r in cur.closure_curve_by_type(now).collect()}
    assert set(got) == {(t, day) for t, found in ages.items() for day, is_open in found if not is_open}
    for t, found in ages.items():
        share = 1.0
        for day in sorted({day for day, is_open in found if not is_open}):
            closed, at_risk = sum(a == day and not o for a, o in found), sum(a >= day for a, _ in found)
            share *= 1 - closed / at_risk
            r = got[t, day]
            assert (r.closed, r.at_risk) == (closed, at_risk) and r.share_open == pytest.approx(share, abs=1e-12)
