"""The silver models and gold marts stated in plain SQL, for testing the jobs.

Each statement runs in DuckDB over the page tables registered as views under
their names (``request_pages``, ``parcel_pages``). It parses the bodies with
DuckDB's JSON functions, so it shares no parsing code with the Spark jobs.
DuckDB upper-cases 'ß' to 'ẞ', so city keys replace it with 'SS' first.
"""

from __future__ import annotations


def _accepted(table: str) -> str:
    return f"""
    pages AS (SELECT DISTINCT ON (page_id) * FROM {table}),
    ok AS (
        SELECT page_id, body FROM pages
        WHERE url IS NOT NULL AND url <> '' AND status_code = 200 AND body IS NOT NULL
          AND json_valid(body)
          AND NOT (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error'))
    ),
    feat AS (
        SELECT unnest(json_extract(body, '$.features[*]')) AS rec FROM ok
        WHERE json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.features')) = 'ARRAY'
    ),
    attrs AS (SELECT json_extract(rec, '$.attributes') AS a FROM feat
              WHERE json_extract(rec, '$.attributes') IS NOT NULL)"""


def _text(*aliases: str) -> str:
    return "coalesce(" + ", ".join(f"json_extract_string(a, '$.{x}')" for x in aliases) + ")"


def _key(expr: str) -> str:
    return f"upper(replace(trim({expr}, ' '), 'ß', 'SS'))"


def _double(expr: str) -> str:
    pattern = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


SILVER_REQUESTS_SQL = f"""WITH {_accepted('request_pages')},
    r AS (
        SELECT {_text('GlobalID', 'OBJECTID')} AS request_id,
               {_text('Request_Type', 'Additional_Subrequest_Type', 'Subrequest_Type')} AS request_type,
               {_text('Subrequest_Type', 'Additional_Subrequest_Type')} AS subrequest_type,
               coalesce({_text('Status')}, 'Closed') AS status,
               {_key(_text('City'))} AS city,
               {_text('Council_District')} AS council_district
        FROM attrs)"""

SILVER_HOUSING_SQL = f"""WITH {_accepted('parcel_pages')},
    h AS (
        SELECT {_text('APN')} AS parcel_id,
               {_key(_text('PropCity', 'PropertyCity', 'SitusCity', 'City'))} AS property_city,
               {_text('LUDesc', 'LandUse', 'LandUseDescription', 'LUCode')} AS land_use_description,
               {_double(_text('TotlAppr', 'TotalAppr', 'TotalAppraisal', 'TotalAppraisedValue'))}
                   AS total_appraised_value
        FROM attrs)"""

_NB = "{c} IS NOT NULL AND trim({c}, ' ') <> ''"


def _nb(c: str) -> str:
    return _NB.format(c=c)


_VIOLATION = "upper(trim(request_type, ' ')) LIKE '%PROPERTY VIOLATION%'"

REQUESTS_BY_TYPE_SQL = SILVER_REQUESTS_SQL + f"""
SELECT request_type, count(*)::BIGINT AS total_requests FROM r WHERE {_nb('request_type')} GROUP BY 1"""

REQUESTS_BY_STATUS_SQL = SILVER_REQUESTS_SQL + f"""
SELECT status, count(*)::BIGINT AS total_requests FROM r WHERE {_nb('status')} GROUP BY 1"""

REQUESTS_BY_CITY_TYPE_SQL = SILVER_REQUESTS_SQL + f"""
SELECT city, request_type, count(*)::BIGINT AS total_requests FROM r
WHERE {_nb('city')} AND {_nb('request_type')} GROUP BY 1, 2"""

REQUESTS_BY_CITY_STATUS_SQL = SILVER_REQUESTS_SQL + f"""
SELECT city, status, count(*)::BIGINT AS total_requests FROM r
WHERE {_nb('city')} AND {_nb('status')} GROUP BY 1, 2"""

VIOLATIONS_BY_SUBREQUEST_TYPE_SQL = SILVER_REQUESTS_SQL + f"""
SELECT subrequest_type, count(*)::BIGINT AS total_requests FROM r
WHERE {_VIOLATION} AND {_nb('subrequest_type')} GROUP BY 1"""

HOUSING_BY_CITY_SQL = SILVER_HOUSING_SQL + f"""
SELECT property_city, count(*)::BIGINT AS total_properties, avg(total_appraised_value) AS average_appraised_value
FROM h WHERE {_nb('property_city')} GROUP BY 1"""

HOUSING_BY_LAND_USE_SQL = SILVER_HOUSING_SQL + f"""
SELECT land_use_description, count(*)::BIGINT AS total_properties,
       avg(total_appraised_value) AS average_appraised_value,
       min(total_appraised_value) AS minimum_appraised_value,
       max(total_appraised_value) AS maximum_appraised_value
FROM h WHERE {_nb('land_use_description')} GROUP BY 1"""

HOUSING_BY_CITY_LAND_USE_SQL = SILVER_HOUSING_SQL + f"""
SELECT property_city, land_use_description, count(*)::BIGINT AS total_properties,
       avg(total_appraised_value) AS average_appraised_value
FROM h WHERE {_nb('property_city')} AND {_nb('land_use_description')} GROUP BY 1, 2"""

CITY_OPERATIONS_SUMMARY_SQL = f"""WITH {_accepted('request_pages')},
    r AS (SELECT {_key(_text('City'))} AS city,
                 {_text('Request_Type', 'Additional_Subrequest_Type', 'Subrequest_Type')} AS request_type
          FROM attrs),
    rs AS (SELECT city, count(*) AS n, count(*) FILTER (WHERE {_VIOLATION}) AS v
           FROM r WHERE {_nb('city')} GROUP BY 1),
    hp AS (SELECT DISTINCT ON (page_id) * FROM parcel_pages),
    hok AS (SELECT body FROM hp
            WHERE url IS NOT NULL AND url <> '' AND status_code = 200 AND body IS NOT NULL
              AND json_valid(body)
              AND NOT (json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'error'))),
    hf AS (SELECT unnest(json_extract(body, '$.features[*]')) AS rec FROM hok
           WHERE json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.features')) = 'ARRAY'),
    ha AS (SELECT json_extract(rec, '$.attributes') AS a FROM hf
           WHERE json_extract(rec, '$.attributes') IS NOT NULL),
    h AS (SELECT {_key(_text('PropCity', 'PropertyCity', 'SitusCity', 'City'))} AS city,
                 {_double(_text('TotlAppr', 'TotalAppr', 'TotalAppraisal', 'TotalAppraisedValue'))} AS value
          FROM ha),
    hs AS (SELECT city, count(*) AS n, avg(value) AS avg_value FROM h WHERE {_nb('city')} GROUP BY 1)
SELECT coalesce(rs.city, hs.city) AS city,
       coalesce(rs.n, 0)::BIGINT AS total_311_requests,
       coalesce(rs.v, 0)::BIGINT AS total_property_violations,
       coalesce(hs.n, 0)::BIGINT AS total_properties,
       coalesce(hs.avg_value, 0.0)::DOUBLE AS average_appraised_value
FROM rs FULL OUTER JOIN hs ON rs.city = hs.city"""

REQUESTS_WITHOUT_CITY_SQL = SILVER_REQUESTS_SQL + f"""
SELECT request_type, count(*)::BIGINT AS total_requests FROM r
WHERE {_nb('request_type')} AND NOT ({_nb('city')}) GROUP BY 1"""

REQUESTS_BY_COUNCIL_DISTRICT_SQL = SILVER_REQUESTS_SQL + f"""
SELECT trim(council_district, ' ') AS council_district, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE {_VIOLATION})::BIGINT AS violations
FROM r WHERE {_nb('council_district')} GROUP BY 1"""

CHECK_UNIQUE_REQUEST_ID_SQL = SILVER_REQUESTS_SQL + """
SELECT request_id, count(*)::BIGINT AS occurrences FROM r WHERE request_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

CHECK_ACCEPTED_STATUS_SQL = SILVER_REQUESTS_SQL + """
SELECT status, count(*)::BIGINT AS occurrences FROM r
WHERE status IS NOT NULL AND status NOT IN ('New', 'In Progress', 'Closed', 'Referred', 'On Hold')
GROUP BY 1"""

# Query name -> statement.
STATEMENTS = {
    "requests_by_type": REQUESTS_BY_TYPE_SQL,
    "requests_by_status": REQUESTS_BY_STATUS_SQL,
    "requests_by_city_type": REQUESTS_BY_CITY_TYPE_SQL,
    "requests_by_city_status": REQUESTS_BY_CITY_STATUS_SQL,
    "violations_by_subrequest_type": VIOLATIONS_BY_SUBREQUEST_TYPE_SQL,
    "housing_by_city": HOUSING_BY_CITY_SQL,
    "housing_by_land_use": HOUSING_BY_LAND_USE_SQL,
    "housing_by_city_land_use": HOUSING_BY_CITY_LAND_USE_SQL,
    "city_operations_summary": CITY_OPERATIONS_SUMMARY_SQL,
    "requests_without_city": REQUESTS_WITHOUT_CITY_SQL,
    "requests_by_council_district": REQUESTS_BY_COUNCIL_DISTRICT_SQL,
    "check_unique_request_id": CHECK_UNIQUE_REQUEST_ID_SQL,
    "check_accepted_status": CHECK_ACCEPTED_STATUS_SQL,
}
