"""Invariants that must hold on any input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civic_analytics.sources.tables import read_table
from civic_analytics.plans import current as cur
from civic_analytics.plans import marts
from civic_analytics.plans.refresh import daily_refresh
from civic_analytics.plans.silver import silver_housing, silver_requests
from civic_analytics.sources.pages import accepted_documents, all_feeds, read_feed


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_city_type_plus_no_city_gives_type_totals(spark, data_dir):
    r = silver_requests(accepted_documents(read_feed(spark, data_dir, "service_requests")))
    by_type = {x.request_type: x.total_requests for x in marts.requests_by_type(r).collect()}
    summed = {}
    for x in marts.requests_by_city_type(r).collect():
        summed[x.request_type] = summed.get(x.request_type, 0) + x.total_requests
    for x in cur.requests_without_city(r).collect():
        summed[x.request_type] = summed.get(x.request_type, 0) + x.total_requests
    assert summed == by_type


def test_violations_never_exceed_requests(spark, data_dir):
    r = silver_requests(accepted_documents(read_feed(spark, data_dir, "service_requests")))
    h = silver_housing(accepted_documents(read_feed(spark, data_dir, "property_parcels")))
    rows = marts.city_operations_summary(r, h).collect()
    assert rows and all(x.total_property_violations <= x.total_311_requests for x in rows)


def test_copies_under_new_ids_multiply_counts(spark, data_dir):
    def summary(pages):
        docs = accepted_documents(pages)
        r = silver_requests(docs.where(F.col("dataset") == "service_requests"))
        h = silver_housing(docs.where(F.col("dataset") == "property_parcels"))
        return {x.city: x for x in marts.city_operations_summary(r, h).collect()}

    pages = all_feeds(spark, data_dir, ["service_requests", "property_parcels"])
    once = summary(pages)
    offset = pages.agg(F.max("page_id")).first()[0] + 1
    copies = pages.unionByName(pages.withColumn("page_id", F.col("page_id") + F.lit(offset)))
    twice = summary(copies)
    assert set(once) == set(twice)
    for city, a in once.items():
        b = twice[city]
        assert (b.total_311_requests, b.total_property_violations, b.total_properties) == (
            2 * a.total_311_requests, 2 * a.total_property_violations, 2 * a.total_properties)
        assert b.average_appraised_value == pytest.approx(a.average_appraised_value)


def test_refresh_rerun_is_stable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = all_feeds(spark, data_dir)
    warehouse, landing = tempfile.mkdtemp(prefix="wh-"), tempfile.mkdtemp(prefix="land-")
    first = {x.table_name: x.record_count for x in daily_refresh(spark, pages, warehouse, landing).collect()}
    files = sorted(os.path.relpath(os.path.join(d, f), landing) for d, _, fs in os.walk(landing) for f in fs)
    second = {x.table_name: x.record_count for x in daily_refresh(spark, pages, warehouse, landing).collect()}
    files_again = sorted(os.path.relpath(os.path.join(d, f), landing) for d, _, fs in os.walk(landing) for f in fs)
    assert first == second and len(first) == 14
    assert files == files_again
    tests = read_table(spark, f"{warehouse}/not_null_tests").collect()
    assert len(tests) == 10
