"""Validation and silver parsing on hand-written pages.

All pages, ids, names and addresses below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

from civic_analytics.plans.silver import silver_housing, silver_requests
from civic_analytics.sources.pages import accepted_documents, validate_responses, with_dataset

URL = "https://feeds.example.test/requests/query?offset=0"
FETCHED = datetime(2026, 3, 2, 6, 30, 5)


def _page(page_id, body, url=URL, status=200):
    return (page_id, url, 0, FETCHED, status, body)


def _envelope(*attrs, raw=None):
    feats = raw if raw is not None else [{"attributes": a, "geometry": {"x": 1.0, "y": 2.0}} for a in attrs]
    return json.dumps({"displayFieldName": "x", "features": feats, "exceededTransferLimit": False})


def _pages(spark, rows, dataset="service_requests"):
    df = spark.createDataFrame(
        rows, "page_id long, url string, page_no int, fetched_at timestamp_ntz, status_code int, body string")
    return with_dataset(df, dataset)


def test_validation_outcomes(spark):
    good = _envelope({"GlobalID": "{A}"})
    rows = [
        _page(1, good),
        _page(1, good),  # a copy of the same fetch
        _page(2, good, url=None),
        _page(3, good, url=""),
        _page(4, "<html>busy</html>", status=503),
        _page(5, None, status=None),
        _page(6, "<html>maintenance</html>"),
        _page(7, '{"features": [1, 2'),
        _page(8, '{"a": 1} trailing'),
        _page(9, '{"a": 1, "a": 2}'),
        _page(10, '{"error": {"code": 400}}'),
        _page(11, '  {"error": null}  '),
        _page(12, "[1, 2, 3]"),
        _page(13, "42"),
        _page(14, "", status=200),
    ]
    got = {r.page_id: (r.outcome, r.excerpt) for r in validate_responses(_pages(spark, rows)).collect()}
    assert len(got) == 14
    assert got[1] == ("ok", None)
    assert got[2][0] == got[3][0] == "missing_url"
    assert got[4] == ("http_error", "<html>busy</html>")
    assert got[5] == ("http_error", None)
    for pid in (6, 7, 8, 9, 14):
        assert got[pid][0] == "invalid_json", pid
    assert got[10][0] == got[11][0] == "api_error"
    assert got[12] == ("ok", None) and got[13] == ("ok", None)


def test_silver_requests_rules(spark):
    body = _envelope(raw=[
        {"attributes": {"GlobalID": "{G1}", "OBJECTID": 1, "Request_Type": "Property Violations",
                        "Subrequest_Type": "Tall Grass", "Status": "New", "City": " ardenvale ",
                        "Council_District": 7, "Latitude": 36.1, "Longitude": "-86.7",
                        "Date_Time_Opened": 1762968251123, "Date_Time_Closed": "2025-11-13 08:00:00"}},
        {"attributes": {"GlobalID": None, "OBJECTID": 2, "Additional_Subrequest_Type": "Junk",
                        "City": "Großmoor\t", "Latitude": "n/a", "Longitude": "1d",
                        "Date_Time_Opened": "2026-02-28T11:03:55.141Z", "Date_Time_Closed": "05/01/2026"}},
        {"attributes": {"GLOBALID": "{UPPER}", "Status": "", "Date_Time_Opened": "N/A",
                        "Date_Time_Closed": "2026-02-28 11:03"}},
        {"attributes": None},
        {"geometry": {"x": 0, "y": 0}},
    ])
    rows = silver_requests(accepted_documents(_pages(spark, [_page(20, body), _page(20, body)]))).collect()
    assert len(rows) == 4
    by_id = {r.request_id: r for r in rows}
    a = by_id["{G1}"]
    assert (a.request_type, a.subrequest_type, a.status, a.city) == (
        "Property Violations", "Tall Grass", "New", "ARDENVALE")
    assert a.council_district == "7" and a.latitude == 36.1 and a.longitude == -86.7
    assert a.date_time_opened == datetime(2025, 11, 12, 17, 24, 11, 123000)
    assert a.date_time_closed == datetime(2025, 11, 13, 8, 0, 0)
    assert a.source_file_name == "service_requests/service_requests_20260302_063005_20.json"
    b = by_id["2"]
    assert (b.request_type, b.subrequest_type, b.status) == ("Junk", "Junk", "Closed")
    assert b.city == "GROSSMOOR\t" and b.latitude is None and b.longitude is None
    assert b.date_time_opened == datetime(2026, 2, 28, 11, 3, 55, 141000)
    assert b.date_time_closed == datetime(2026, 5, 1)
    blanks = [r for r in rows if r.request_id is None]
    assert len(blanks) == 2  # the GLOBALID spelling is not an alias; attributes null gives a row
    upper = [r for r in blanks if r.status == ""]
    assert len(upper) == 1 and upper[0].date_time_opened is None and upper[0].date_time_closed is None
    null_attrs = [r for r in blanks if r.status == "Closed"]
    assert len(null_attrs) == 1 and null_attrs[0].city is None


def test_silver_housing_aliases(spark):
    body = _envelope(
        {"APN": "0123", "Owner": "Test Owner", "PropCity": None, "PropertyCity": "elmsford", "TotlAppr": "n/a",
         "TotalAppr": 250000, "LUCode": "011", "Acres": "0.25", "SalePrice": 0},
        {"APN": "0123.00", "OwnerName": "Other", "SitusCity": " mossbank", "TotlAppr": "",
         "TotalAppraisal": 99, "LUDesc": "SINGLE FAMILY", "DeededAcreage": 1},
    )
    rows = {r.parcel_id: r for r in silver_housing(
        accepted_documents(_pages(spark, [_page(30, body)], "property_parcels"))).collect()}
    a, b = rows["0123"], rows["0123.00"]
    assert a.property_city == "ELMSFORD" and a.total_appraised_value is None
    assert a.land_use_description == "011" and a.acres == 0.25 and a.sale_price == 0.0
    assert b.owner_name == "Other" and b.property_city == "MOSSBANK"
    assert b.total_appraised_value is None and b.acres == 1.0
