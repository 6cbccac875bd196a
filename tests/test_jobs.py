"""Published jobs against a plain Python reading of the recorded pages."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pytest

from civic_analytics import jobs
from civic_analytics.functions.values import attribute_text
from civic_analytics.plans.quality import CITY_ATTRIBUTES, NOT_NULL_TESTS
from civic_analytics.plans.silver import REQUEST_COLUMNS
from civic_analytics.sources.tables import read_table

FEEDS = {"service_requests": "request_pages", "property_parcels": "parcel_pages", "public_safety_facilities": "facility_pages"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(spark, data_dir):
    """``(dataset, fetch date, feature)`` for all records of accepted pages, and the number of pages per feed."""
    ok = {r.page_id for r in jobs.validate_responses(spark, data_dir).where("outcome = 'ok'").collect()}
    found, pages = [], Counter()
    for dataset, table in FEEDS.items():
        rows = {r.page_id: r for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect() if r.page_id in ok}
        pages[dataset] = len(rows)
        for r in rows.values():
            document = json.loads(r.body)
            features = document.get("features") if isinstance(document, dict) else None
            found += [(dataset, r.fetched_at.date(), f) for f in features or []] if isinstance(features, list) else []
    return found, pages


def _attributes(feature):
    return feature.get("attributes") if isinstance(feature, dict) and isinstance(feature.get("attributes"), dict) else None


def test_table_counts(spark, data_dir, records):
    found, pages = records
    bronze = Counter(dataset for dataset, _, _ in found)
    silver = Counter(dataset for dataset, _, f in found if isinstance(f, dict) and "attributes" in f)
    assert {tuple(r) for r in jobs.table_counts(spark, data_dir).collect()} == {
        ("raw_requests", pages["service_requests"]), ("raw_parcels", pages["property_parcels"]),
        ("raw_facilities", pages["public_safety_facilities"]), ("bronze_requests", bronze["service_requests"]),
        ("bronze_parcels", bronze["property_parcels"]), ("bronze_facilities", bronze["public_safety_facilities"]),
        ("silver_requests", silver["service_requests"]), ("silver_housing", silver["property_parcels"]),
    }
    assert jobs.silver_requests(spark, data_dir).count() == silver["service_requests"]


def test_sample_attributes(spark, data_dir, records):
    got = {r.dataset: json.loads(r.sample_attributes) for r in jobs.sample_attributes(spark, data_dir).collect()}
    held = defaultdict(list)
    for dataset, _, feature in records[0]:
        if _attributes(feature) is not None:
            held[dataset].append(_attributes(feature))
    assert set(got) == set(held)
    assert all(sample in held[dataset] for dataset, sample in got.items())


def test_attribute_key_profile(spark, data_dir, records):
    expected = defaultdict(lambda: [0, 0])
    for dataset, day, feature in records[0]:
        for key, value in (_attributes(feature) or {}).items():
            expected[dataset, day, key][0] += 1
            expected[dataset, day, key][1] += value is not None
    got = {tuple(r)[:3]: list(r)[3:] for r in jobs.attribute_key_profile(spark, data_dir).collect()}
    assert got == expected


def test_city_name_variants(spark, data_dir, records):
    expected = Counter()
    for dataset, _, feature in records[0]:
        values = [(_attributes(feature) or {}).get(name) for name in CITY_ATTRIBUTES.get(dataset, [])]
        chosen = next((v for v in values if v is not None), None)
        if chosen is not None:
            expected[dataset, chosen, chosen.strip(" ").upper()] += 1
    assert {tuple(r)[:3]: r.records for r in jobs.city_name_variants(spark, data_dir).collect()} == expected


def test_distinct_request_records(spark, data_dir):
    rows = Counter(tuple(r) for r in jobs.silver_requests(spark, data_dir).select(*REQUEST_COLUMNS).collect())
    got = jobs.distinct_request_records(spark, data_dir).select(*REQUEST_COLUMNS, "copies").collect()
    assert Counter({tuple(r)[:-1]: r.copies for r in got}) == rows and len(got) == len(rows)


def test_previews(spark, data_dir):
    requests = {(r.request_id, r.request_type, r.subrequest_type, r.status, r.city) for r in jobs.silver_requests(spark, data_dir).collect()}
    shown = jobs.preview_silver(spark, data_dir).collect()
    assert Counter(r.table_name for r in shown) == {"silver_requests": 10, "silver_housing": 10}
    assert all(tuple(r)[1:] in requests for r in shown if r.table_name == "silver_requests")

    summary = jobs.city_operations_summary(spark, data_dir).collect()
    top = sorted(summary, key=lambda r: (-r.total_311_requests, -r.total_properties, r.city))[:10]
    gold = [tuple(r) for r in jobs.preview_gold(spark, data_dir).collect()]
    assert sorted(r[1:] for r in gold if r[0] == "summary") == sorted((r.city, r.total_311_requests) for r in top)
    types = {tuple(r) for r in jobs.requests_by_type(spark, data_dir).collect()}
    assert len([r for r in gold if r[0] == "types"]) == 5 and {r[1:] for r in gold if r[0] == "types"} <= types


def test_top_lists_and_one_city(spark, data_dir):
    def top(df, key, measure, k):
        return {tuple(r) for r in sorted(df.select(key, measure).collect(), key=lambda r: (-r[1], r[0]))[:k]}

    land_uses = jobs.housing_by_land_use(spark, data_dir)
    assert {tuple(r) for r in jobs.top_land_uses(spark, data_dir).collect()} == top(land_uses, "land_use_description", "total_properties", 7)
    summary = jobs.city_operations_summary(spark, data_dir)
    assert {tuple(r) for r in jobs.top_cities_by_requests(spark, data_dir).collect()} == top(summary, "city", "total_311_requests", 10)
    in_city = jobs.housing_by_city_land_use(spark, data_dir).where("property_city = 'ARDENVALE'")
    assert {tuple(r) for r in jobs.city_top_land_uses(spark, data_dir).collect()} == top(in_city, "land_use_description", "total_properties", 7)
    assert jobs.city_top_land_uses(spark, data_dir, "no such city").count() == 0
    city = jobs.housing_by_city(spark, data_dir).where("property_city = 'ARDENVALE'").collect()
    assert [r.average_appraised_value for r in jobs.city_appraisal(spark, data_dir).collect()] == [pytest.approx(r.average_appraised_value) for r in city]
    assert jobs.city_appraisal(spark, data_dir, "no such city").count() == 0


def test_not_null_tests(spark, data_dir):
    expected = set()
    for table, columns in NOT_NULL_TESTS.items():
        rows = getattr(jobs, table)(spark, data_dir).select(*columns).collect()
        for column in columns:
            failures = sum(r[column] is None for r in rows)
            expected.add((table, column, failures, failures == 0))
    assert {tuple(r) for r in jobs.not_null_tests(spark, data_dir).collect()} == expected
    assert any(not passed for *_, passed in expected)


def test_daily_refresh_counts_and_rerun(spark, data_dir, tmp_path):
    got = {r.table_name: r.record_count for r in jobs.daily_refresh(spark, data_dir, str(tmp_path)).collect()}
    counts = {r.table_name: r.record_count for r in jobs.table_counts(spark, data_dir).collect()}
    assert {t: n for t, n in got.items() if t in counts} == {t: n for t, n in counts.items() if not t.startswith("bronze")}
    for table in set(got) - set(counts):
        assert got[table] == getattr(jobs, table)(spark, data_dir).count(), table
    assert len(got) == 14
    rows = read_table(spark, f"{tmp_path}/warehouse/requests_by_city_type").coalesce(1).collect()
    assert [r.city for r in rows] == sorted(r.city for r in rows)
    again = {r.table_name: r.record_count for r in jobs.daily_refresh(spark, data_dir, str(tmp_path)).collect()}
    assert again == got


@pytest.mark.parametrize("value, text", [
    ("7", "7"), ("-12", "-12"), ("0.25", "0.25"), ("12345678901234567890", "12345678901234567890"),
    ('"7.0"', "7.0"), ("true", "true"), ("null", None), ('""', ""), ('" x "', " x "),
    # trailing zeros and exponents are not kept: the value is the same, the spelling is not
    ("7.0", "7"), ("1e3", "1000.0"),
])
def test_attribute_text(spark, value, text):
    row = spark.createDataFrame([(f'{{"v": {value}}}',)], "body string")
    assert row.selectExpr("parse_json(body) AS attrs").select(attribute_text("attrs", "v")).first()[0] == text


def test_models_learn_something(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    spots = jobs.request_hotspots(spark, data_dir).collect()
    now = jobs.current_requests(spark, data_dir)
    assert len(spots) == 8 and 0 < sum(r.requests for r in spots) <= now.where("latitude is not null and longitude is not null").count()
    assert all(-90 <= r.center_latitude <= 90 and -180 <= r.center_longitude <= 180 for r in spots)
    model = jobs.appraisal_value_model(spark, data_dir).first()
    assert model.rmse < model.baseline_rmse and 0 < model.r2 <= 1 and min(model.train_rows, model.test_rows) > 0
