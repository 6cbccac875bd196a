"""Dashboard queries on small hand-built gold tables (city names are made up)."""

from __future__ import annotations

import pytest

from civic_analytics.plans import dashboard as dash
from civic_analytics.plans import marts

SUMMARY_SCHEMA = ("city string, total_311_requests long, total_property_violations long, "
                  "total_properties long, average_appraised_value double")


@pytest.fixture(scope="module")
def summary(spark):
    rows = [
        ("ALPHA", 10, 2, 4, 100.0),     # on both sides
        ("BETA", 10, 1, 0, 0.0),        # requests only
        ("GAMMA", 0, 0, 3, 300.0),      # parcels only
        ("DELTA\t", 5, 0, 1, 50.0),     # a tab makes it a city of its own
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def test_ranking_and_options(summary):
    ranking = [(r["rank"], r.city) for r in dash.city_ranking(summary).orderBy("rank").collect()]
    assert ranking == [(1, "ALPHA"), (2, "BETA"), (3, "DELTA\t"), (4, "GAMMA")]
    options = [(r.position, r.option) for r in dash.city_options(summary).orderBy("position").collect()]
    assert options[0] == (0, "ALL CITIES") and options[1:] == ranking


def test_kpis(summary, spark):
    allc = dash.kpis_all_cities(summary).first()
    assert (allc.total_311_requests, allc.total_property_violations, allc.total_properties) == (25, 3, 8)
    assert allc.average_appraised_value == pytest.approx(112.5)  # mean of city means, zeros included
    empty = dash.kpis_all_cities(summary.where("false")).first()
    assert tuple(empty) == (0, 0, 0, 0.0)
    assert tuple(dash.kpis_for_city(summary, "GAMMA").first()) == (0, 0, 3, 300.0)
    assert tuple(dash.kpis_for_city(summary, "NOWHERE").first()) == (0, 0, 0, 0.0)
    assert dash.city_request_total(summary, "GAMMA").collect()[0].total_311_requests == 0
    assert dash.city_request_total(summary, "NOWHERE").count() == 0


def test_labels(spark):
    kpis = spark.createDataFrame([(1234567, 2, 0, 250000.5)], "total_311_requests long, "
                                 "total_property_violations long, total_properties long, average_appraised_value double")
    got = {r.measure: r.label for r in dash.kpi_labels(kpis).collect()}
    assert got == {"total_311_requests": "1,234,567", "total_property_violations": "2",
                   "total_properties": "0", "average_appraised_value": "$250,000"}


def test_top_k_ties_and_nulls(spark):
    by_city = spark.createDataFrame(
        [("A", 1, 5.0), ("B", 1, None), ("C", 1, 7.0), ("D", 1, 7.0)],
        "property_city string, total_properties long, average_appraised_value double")
    got = [r.property_city for r in dash.top_cities_by_appraisal(by_city, k=3).collect()]
    assert got == ["B", "C", "D"]
    by_type = spark.createDataFrame([("x", 3), ("b", 3), ("a", 3), ("z", 9)], "request_type string, total_requests long")
    assert [r.request_type for r in dash.top_request_types(by_type, k=3).collect()] == ["z", "a", "b"]


def test_one_city_drilldowns(spark):
    by_city_type = spark.createDataFrame(
        [("ALPHA", "Noise", 3), ("ALPHA", "Noise ", 1), ("BETA", "Noise", 9)],
        "city string, request_type string, total_requests long")
    got = [(r.request_type, r.total_requests) for r in dash.city_top_request_types(by_city_type, "ALPHA").collect()]
    assert got == [("Noise", 3), ("Noise ", 1)]
    assert dash.city_top_request_types(by_city_type, "NOWHERE").count() == 0


def test_summary_zero_fills_one_sided_cities(spark):
    r = spark.createDataFrame(
        [("ALPHA", "Property Violation - Junk"), ("ALPHA", None), ("BETA", "Noise"), (" ", "Noise")],
        "city string, request_type string")
    h = spark.createDataFrame([("alpha ", 100.0), ("GAMMA", None)], "property_city string, total_appraised_value double")
    got = {x.city: tuple(x)[1:] for x in marts.city_operations_summary(r, h).collect()}
    assert got == {"ALPHA": (2, 1, 1, 100.0), "BETA": (1, 0, 0, 0.0), "GAMMA": (0, 0, 1, 0.0)}
