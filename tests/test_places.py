"""Facilities near parcels, and values that typing loses, against plain Python walks over the page tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civic_analytics import jobs
from civic_analytics.plans import places
from civic_analytics.plans.layers import housing_silver, requests_silver
from civic_analytics.plans.silver import HOUSING_MODEL, REQUEST_MODEL
from civic_analytics.sources.pages import accepted_documents, read_feed


def _features(spark, data_dir, dataset):
    """(order, feature) of every accepted page, each page once."""
    docs = accepted_documents(read_feed(spark, data_dir, dataset), "body").select("fetched_at", "page_id", "body").collect()
    for at, page, body in docs:
        whole = json.loads(body)
        found = whole.get("features") if isinstance(whole, dict) else None
        for position, feature in enumerate(found if isinstance(found, list) else []):
            if isinstance(feature, dict):
                yield (at, page, position), feature


def _point(feature):
    geometry = feature.get("geometry")
    values = [geometry.get(axis) for axis in "xy"] if isinstance(geometry, dict) else [None]
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return tuple(map(float, values))
    return None


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_public_safety_by_city(spark, data_root, size):
    data_dir = os.path.join(data_root, size)
    newest = {}
    for order, feature in _features(spark, data_dir, "public_safety_facilities"):
        attributes = feature.get("attributes") or {}
        key = next((attributes[a] for a in ("GLOBALID", "OBJECTID") if attributes.get(a) is not None), None)
        if key is not None:
            version = (order, attributes.get("City"), _point(feature))
            newest[str(key)] = max(newest.get(str(key), version), version, key=lambda v: v[0])
    points = {order: _point(feature) for order, feature in _features(spark, data_dir, "property_parcels")}
    parcels = {}
    for r in housing_silver(spark, data_dir, keep_versions=True).where("parcel_id is not null").collect():
        order = (r.fetched_at, r.page_id, r.position)
        version = (order, r.property_city, points[order])
        parcels[r.parcel_id] = max(parcels.get(r.parcel_id, version), version, key=lambda v: v[0])
    sites = {p for _, _, p in newest.values() if p}
    facilities = Counter((city or "").strip(" ").upper() for _, city, _ in newest.values())
    counts, distances = Counter(), defaultdict(list)
    for _, city, point in parcels.values():
        counts[city or ""] += 1
        if point and sites:
            distances[city or ""].append(min(math.dist(point, s) for s in sites))
    got = {r.city: r for r in jobs.public_safety_by_city(spark, data_dir).collect()}
    assert set(got) == (set(counts) | set(facilities)) - {""} and got
    for city, r in got.items():
        assert (r.facilities, r.parcels) == (facilities[city], counts[city])
        own = distances[city]
        assert (r.average_distance, r.largest_distance) == (pytest.approx((sum(own) / len(own), max(own))) if own else (None, None))


def test_nearest_site_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(places, "SITES_AT_ONCE", 7)
    point = F.struct(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")).alias("point")
    sites = [(k * 37 % 101, k * 53 % 97) for k in range(60)]
    asked = [(k, 3 * k % 50) for k in range(40)] * 2
    frames = [spark.createDataFrame(rows, "x int, y int").select(point) for rows in (asked, sites)]
    got = {tuple(r.point): r.distance for r in places.nearest_distance(*frames).collect()}
    assert got == {p: pytest.approx(min(math.dist(p, s) for s in sites)) for p in asked}
    assert places.nearest_distance(frames[0], frames[1].limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_unreadable_values_account_for_every_null(spark, data_root, size):
    data_dir = os.path.join(data_root, size)
    rows = jobs.unreadable_values(spark, data_dir).collect()
    assert len({r[:3] for r in rows}) == len(rows) and all(0 <= r.recoverable <= r.records for r in rows)
    assert any(r.recoverable for r in rows) or size == "odd"
    lost = Counter()
    for r in rows:
        lost[r.column_name] += r.records
    for dataset, silver, model in (("service_requests", requests_silver, REQUEST_MODEL), ("property_parcels", housing_silver, HOUSING_MODEL)):
        typed = [(name, aliases) for name, aliases, kind in model if kind in ("double", "timestamp")]
        held = Counter()
        for _, feature in _features(spark, data_dir, dataset):
            attributes = feature.get("attributes") or {}
            held.update(name for name, aliases in typed if any(attributes.get(a) is not None for a in aliases))
        read = silver(spark, data_dir).agg(*[F.count(name).alias(name) for name, _ in typed]).first()
        for name, _ in typed:
            assert read[name] + lost[name] == held[name], name
