"""Snapshot landing and raw loading: exact round trip, idempotent reruns, strict parsing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civic_analytics.sources.pages import classify_responses, distinct_pages, payload_record_count, read_feed
from civic_analytics.sources.snapshots import land_snapshots, load_raw_snapshots


def _accepted(spark, data_dir):
    pages = read_feed(spark, data_dir, "property_parcels")
    checked = classify_responses(distinct_pages(pages))
    return checked.where(F.col("outcome") == "ok").select("dataset", "page_id", "fetched_at", "body")


def test_land_then_load_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="landing-")
    accepted = _accepted(spark, data_dir)
    first = land_snapshots(accepted, root).collect()
    assert first and all(r.written for r in first)
    again = land_snapshots(accepted, root).collect()
    assert len(again) == len(first) and not any(r.written for r in again)
    names = {r.page_id: r.source_file_name for r in first}
    for name in names.values():
        assert os.path.isfile(os.path.join(root, name))
    raw = load_raw_snapshots(spark, root, "property_parcels").collect()
    assert len(raw) == len(first)
    bodies = {r.page_id: r.body for r in accepted.collect()}
    by_name = {v: k for k, v in names.items()}
    for r in raw:
        assert r.raw_data == bodies[by_name[r.source_file_name]]
    assert len({r.loaded_at for r in raw}) == 1


def test_landing_holds_few_bodies_at_once_and_always_writes(spark, capfd):
    root = tempfile.mkdtemp(prefix="landing-")
    pages = spark.range(300).repartition(1).selectExpr(
        "'property_parcels' AS dataset", "id AS page_id", "TIMESTAMP '2024-01-02 03:04:05' AS fetched_at", "'[1]' AS body")
    landed = land_snapshots(pages, root)
    landed.explain()
    plan = capfd.readouterr().out
    assert "BatchEvalPython" in plan and "InPandas" not in plan and "Arrow" not in plan
    assert landed.count() == 300
    assert len(os.listdir(os.path.join(root, "property_parcels"))) >= 300


def test_bad_file_stops_the_load(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "service_requests"))
    with open(os.path.join(root, "service_requests", "good.json"), "w") as f:
        f.write('{"features": []}')
    with open(os.path.join(root, "service_requests", "cut.json"), "w") as f:
        f.write('{"features": [')  # made up for the test: a document cut short
    with pytest.raises(Exception):
        load_raw_snapshots(spark, root, "service_requests").collect()


def test_payload_record_count(spark):
    bodies = {
        '{"features": {"a": 1}, "b": 2}': 2,
        "[1, 2, 3]": 3,
        "42": 0,
        '{"features": []}': 0,
        '{"features": [1, 2], "x": 1}': 2,
        '{"a": null, "b": 1}': 2,
        '"text"': 0,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.record_count for r in df.select("body", payload_record_count(F.parse_json("body"))).collect()}
    assert got == bodies
