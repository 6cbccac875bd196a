"""Published queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of page tables stored as ``<table>.parquet``:
``request_pages``, ``parcel_pages``, ``facility_pages`` and
``feed_endpoints``. Every job reads those tables (or what Spark derives from
them) in full and returns a lazy DataFrame. Jobs whose output is a stored
table write it under the session's shared work folder and return it read back.

Jobs that keep state take a ``state_dir``. Given one, a run goes on from what earlier runs left there: pages that
they have processed are skipped, and nothing of them is written again. Without one, each run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.operators.flatten import bronze_records as flatten_bronze
from civic_analytics.plans import current as cur
from civic_analytics.plans import dashboard as dash
from civic_analytics.plans import ingestion as ing
from civic_analytics.plans import marts
from civic_analytics.plans import places
from civic_analytics.plans import property as prop
from civic_analytics.plans import quality as qa
from civic_analytics.plans.layers import from_documents, housing_silver, requests_silver
from civic_analytics.plans.silver import HOUSING_MODEL, REQUEST_MODEL
from civic_analytics.sources.fetch import fetch_feeds as fetch
from civic_analytics.sources.fetch import http_transport, newest_responses, recorded_transport
from civic_analytics.sources.pages import accepted_documents, all_feeds, read_pages
from civic_analytics.sources.pages import validate_responses as classify
from civic_analytics.sources.tables import publish
from civic_analytics.sources.workspace import fresh_dir, reused


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a table in a fresh folder and return the stored table."""
    return publish(df, fresh_dir(spark, name))


def _silver(spark, data_dir):
    return requests_silver(spark, data_dir), housing_silver(spark, data_dir)


# ---- silver and bronze -------------------------------------------------------


def silver_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed 311 requests from the request pages, stored in full."""
    return _stored(spark, requests_silver(spark, data_dir), "silver_requests")


def silver_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed parcels from the parcel pages, stored in full."""
    return _stored(spark, housing_silver(spark, data_dir), "silver_housing")


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature of every accepted page of the three feeds, one table per feed."""
    bronze = flatten_bronze(accepted_documents(all_feeds(spark, data_dir), "body"))
    root = fresh_dir(spark, "bronze")
    bronze.write.partitionBy("dataset").parquet(root)
    return spark.read.parquet(root).select("dataset", "page_id", "position", "record_data")


# ---- gold marts ----------------------------------------------------------------


def _mart(spark, data_dir, name):
    """Build one gold mart from the silver table(s) it needs, lazily."""
    def r():
        return requests_silver(spark, data_dir)

    def h():
        return housing_silver(spark, data_dir)

    builders = {
        "requests_by_type": lambda: marts.requests_by_type(r()),
        "requests_by_status": lambda: marts.requests_by_status(r()),
        "requests_by_city_type": lambda: marts.requests_by_city_type(r()),
        "requests_by_city_status": lambda: marts.requests_by_city_status(r()),
        "violations_by_subrequest_type": lambda: marts.violations_by_subrequest_type(r()),
        "housing_by_city": lambda: marts.housing_by_city(h()),
        "housing_by_land_use": lambda: marts.housing_by_land_use(h()),
        "housing_by_city_land_use": lambda: marts.housing_by_city_land_use(h()),
        "city_operations_summary": lambda: marts.city_operations_summary(r(), h()),
    }
    return builders[name]()


def requests_by_type(spark, data_dir):
    """Requests per request type, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "requests_by_type"), "requests_by_type")


def requests_by_status(spark, data_dir):
    """Requests per status exactly as stored, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "requests_by_status"), "requests_by_status")


def requests_by_city_type(spark, data_dir):
    """Requests per city and type, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "requests_by_city_type"), "requests_by_city_type")


def requests_by_city_status(spark, data_dir):
    """Requests per city and status, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "requests_by_city_status"), "requests_by_city_status")


def violations_by_subrequest_type(spark, data_dir):
    """Property-violation requests per subrequest type, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "violations_by_subrequest_type"), "violations_by_subrequest_type")


def housing_by_city(spark, data_dir):
    """Parcels and average appraisal per city, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "housing_by_city"), "housing_by_city")


def housing_by_land_use(spark, data_dir):
    """Parcels and appraisal summary per land use, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "housing_by_land_use"), "housing_by_land_use")


def housing_by_city_land_use(spark, data_dir):
    """Parcels and average appraisal per city and land use, stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "housing_by_city_land_use"), "housing_by_city_land_use")


def city_operations_summary(spark, data_dir):
    """Per city: requests, violations, parcels, average appraisal; stored as a gold table."""
    return _stored(spark, _mart(spark, data_dir, "city_operations_summary"), "city_operations_summary")


# ---- dashboard -----------------------------------------------------------------


def city_ranking(spark, data_dir):
    """Every city of the operations summary with its rank by service requests (ties by city)."""
    return dash.city_ranking(_mart(spark, data_dir, "city_operations_summary"))


def city_options(spark, data_dir):
    """The city picker: 'ALL CITIES' at position 0, then every city in ranking order."""
    return dash.city_options(_mart(spark, data_dir, "city_operations_summary"))


def kpis_all_cities(spark, data_dir):
    """One row of headline figures over all cities: three totals and the mean of city averages."""
    return dash.kpis_all_cities(_mart(spark, data_dir, "city_operations_summary"))


def kpis_for_city(spark, data_dir, city: str = dash.DEFAULT_CITY):
    """The headline figures of one city, or zeros when the city is unknown."""
    return dash.kpis_for_city(_mart(spark, data_dir, "city_operations_summary"), city)


def kpi_labels(spark, data_dir):
    """The all-cities headline figures formatted as display labels."""
    return dash.kpi_labels(kpis_all_cities(spark, data_dir))


def top_request_types(spark, data_dir):
    """The seven request types with the most requests."""
    return dash.top_request_types(_mart(spark, data_dir, "requests_by_type"))


def top_cities_by_appraisal(spark, data_dir):
    """The seven cities with the highest average appraisal (NULL averages first)."""
    return dash.top_cities_by_appraisal(_mart(spark, data_dir, "housing_by_city"))


def top_land_uses(spark, data_dir):
    """The seven land uses with the most parcels."""
    return dash.top_land_uses(_mart(spark, data_dir, "housing_by_land_use"))


def top_cities_by_requests(spark, data_dir):
    """The ten cities with the most service requests."""
    return dash.top_cities_by_requests(_mart(spark, data_dir, "city_operations_summary"))


def city_top_request_types(spark, data_dir, city: str = dash.DEFAULT_CITY):
    """The seven request types with the most requests in one city."""
    return dash.city_top_request_types(_mart(spark, data_dir, "requests_by_city_type"), city)


def city_appraisal(spark, data_dir, city: str = dash.DEFAULT_CITY):
    """The average appraisal of one city, or no row."""
    return dash.city_appraisal(_mart(spark, data_dir, "housing_by_city"), city)


def city_top_land_uses(spark, data_dir, city: str = dash.DEFAULT_CITY):
    """The seven land uses with the most parcels in one city."""
    return dash.city_top_land_uses(_mart(spark, data_dir, "housing_by_city_land_use"), city)


def city_request_total(spark, data_dir, city: str = dash.DEFAULT_CITY):
    """The service-request total of one city, or no row."""
    return dash.city_request_total(_mart(spark, data_dir, "city_operations_summary"), city)


# ---- ingestion -----------------------------------------------------------------


def validate_responses(spark, data_dir):
    """Outcome of every distinct page of the three feeds; rejects go to a quarantine table."""
    pages = all_feeds(spark, data_dir)
    checked = classify(pages)
    stored = _stored(spark, checked, "validated")
    _stored(spark, stored.where(F.col("outcome") != "ok"), "quarantine")
    return stored


def payload_record_count(spark, data_dir):
    """Records in each accepted page, as counted after a good fetch."""
    return ing.payload_record_counts(accepted_documents(all_feeds(spark, data_dir)))


def endpoint_status(spark, data_dir):
    """Per configured feed: fetchable, pages fetched and accepted, last good fetch."""
    endpoints = read_pages(spark, data_dir, "feed_endpoints")
    return ing.endpoint_status(endpoints, all_feeds(spark, data_dir))


def fetch_health_daily(spark, data_dir):
    """Per feed, fetch day and outcome: attempts and body bytes."""
    return ing.fetch_health_daily(all_feeds(spark, data_dir))


def fetch_recovery(spark, data_dir):
    """Every failed page with the next good fetch of the same page, or none while it is still missing."""
    return ing.fetch_recovery(all_feeds(spark, data_dir))


# ---- quality -------------------------------------------------------------------


def not_null_tests(spark, data_dir):
    """The ten declared not-null tests on silver and gold, with failure counts."""
    r, h = reused(requests_silver(spark, data_dir)), housing_silver(spark, data_dir)
    tables = {
        "silver_requests": r,
        "requests_by_type": marts.requests_by_type(r),
        "requests_by_status": marts.requests_by_status(r),
        "housing_by_city": marts.housing_by_city(h),
    }
    return qa.not_null_tests(tables)


def check_unique_request_id(spark, data_dir):
    """Request ids that occur in more than one silver row."""
    return qa.check_unique(requests_silver(spark, data_dir), "request_id")


def check_accepted_status(spark, data_dir):
    """Status values outside the accepted list, with their row counts."""
    return qa.check_accepted_values(requests_silver(spark, data_dir), "status")


def table_counts(spark, data_dir):
    """Row counts of the raw, bronze and silver tables."""
    return qa.table_counts(accepted_documents(all_feeds(spark, data_dir)))


def sample_attributes(spark, data_dir):
    """One attributes object per feed, to discover field names."""
    return qa.sample_attributes(qa.feed_records(accepted_documents(all_feeds(spark, data_dir))))


def attribute_key_profile(spark, data_dir):
    """Attribute keys per feed and fetch day, with records and non-null counts."""
    return qa.attribute_key_profile(qa.feed_records(accepted_documents(all_feeds(spark, data_dir))))


def city_name_variants(spark, data_dir):
    """Raw city spellings of both feeds and the normalised keys they map to."""
    docs = accepted_documents(all_feeds(spark, data_dir, ["service_requests", "property_parcels"]))
    return qa.city_name_variants(qa.feed_records(docs))


def unreadable_values(spark, data_dir):
    """Feed values that are no number or timestamp where one is due, and how many another attribute could replace."""
    requests = from_documents(
        spark, data_dir, "service_requests", lambda docs: qa.unreadable_values(docs, REQUEST_MODEL, "silver_requests"))
    parcels = from_documents(
        spark, data_dir, "property_parcels", lambda docs: qa.unreadable_values(docs, HOUSING_MODEL, "silver_housing"))
    return qa.count_unreadable(requests.unionByName(parcels))


def preview_silver(spark, data_dir):
    """Up to ten rows of each silver table with their main columns."""
    r, h = _silver(spark, data_dir)
    return qa.preview_silver(r, h)


def preview_gold(spark, data_dir):
    """The leading cities of the summary and a few rows of two marts."""
    r, h = reused(requests_silver(spark, data_dir)), reused(housing_silver(spark, data_dir))
    return qa.preview_gold(marts.city_operations_summary(r, h), marts.requests_by_type(r), marts.housing_by_city(h))


def requests_without_city(spark, data_dir):
    """Requests per type whose city is blank: the gap between type and city totals."""
    return cur.requests_without_city(requests_silver(spark, data_dir))


def requests_by_council_district(spark, data_dir):
    """Requests and violations per council district."""
    return cur.requests_by_council_district(requests_silver(spark, data_dir))


# ---- current state and history ---------------------------------------------------


def _request_versions(spark, data_dir):
    return requests_silver(spark, data_dir, keep_versions=True)


def _parcel_versions(spark, data_dir):
    return housing_silver(spark, data_dir, keep_versions=True)


def current_requests(spark, data_dir, state_dir: str | None = None):
    """Latest version of every request, upserted into a stored current-requests table."""
    from civic_analytics.plans.refresh import upsert_current_requests

    return upsert_current_requests(
        spark, _request_versions(spark, data_dir), state_dir or fresh_dir(spark, "current_requests"))


def current_parcels(spark, data_dir, state_dir: str | None = None):
    """Latest version of every parcel, upserted into a stored current-parcels table."""
    from civic_analytics.plans.refresh import upsert_current_parcels

    return upsert_current_parcels(
        spark, _parcel_versions(spark, data_dir), state_dir or fresh_dir(spark, "current_parcels"))


def _requests_now(spark, data_dir):
    return cur.current_requests(_request_versions(spark, data_dir))


def _parcels_now(spark, data_dir):
    return cur.current_parcels(_parcel_versions(spark, data_dir))


def distinct_request_records(spark, data_dir):
    """Distinct silver request records with the number of copies of each."""
    return cur.distinct_request_records(requests_silver(spark, data_dir))


def request_status_history(spark, data_dir):
    """Each request's first status and every later status change."""
    return cur.request_status_history(
        reused(_request_versions(spark, data_dir).select("request_id", "status", *cur.ORDER)))


def daily_request_changes(spark, data_dir):
    """Per fetch day: requests first seen, status changes, requests last seen."""
    return cur.daily_request_changes(reused(_request_versions(spark, data_dir)))


def city_operations_summary_current(spark, data_dir):
    """The operations summary counted once per current request and parcel."""
    return cur.city_operations_summary_current(_requests_now(spark, data_dir), _parcels_now(spark, data_dir))


def open_backlog_by_city(spark, data_dir):
    """Open current requests per city and the oldest opening."""
    return cur.open_backlog_by_city(_requests_now(spark, data_dir))


def request_backlog_aging(spark, data_dir):
    """Open current requests per city by age since opening."""
    return cur.request_backlog_aging(reused(_requests_now(spark, data_dir)))


def requests_opened_daily(spark, data_dir):
    """Current requests opened per day, per city and overall."""
    return cur.requests_opened_daily(_requests_now(spark, data_dir))


def resolution_time_by_type(spark, data_dir):
    """Hours from opening to closing per request type, with bad intervals counted."""
    return cur.resolution_time_by_type(_requests_now(spark, data_dir))


def backlog_trend_by_city(spark, data_dir):
    """Requests opened, closed and open per city and day."""
    return cur.backlog_trend_by_city(_requests_now(spark, data_dir))


def closure_curve_by_type(spark, data_dir):
    """The share of requests still open after each number of days, per request type."""
    return cur.closure_curve_by_type(_requests_now(spark, data_dir))


def parcel_history(spark, data_dir):
    """Every state of every parcel with the period it held, stored as a table."""
    return _stored(spark, prop.parcel_history(_parcel_versions(spark, data_dir)), "parcel_history")


def parcel_request_activity(spark, data_dir):
    """Service requests and violations at the address of every current parcel."""
    return prop.parcel_request_activity(_parcels_now(spark, data_dir), _requests_now(spark, data_dir))


def assessment_ratio_study(spark, data_dir):
    """Appraisals against sale prices per land use: median ratio, dispersion and price bias."""
    return prop.assessment_ratio_study(
        reused(_parcels_now(spark, data_dir).select("land_use_description", "total_appraised_value", "sale_price")))


def public_safety_by_city(spark, data_dir):
    """Facilities, parcels and distances to the nearest facility per city, stored as a gold table."""
    parcels = places.latest(from_documents(spark, data_dir, "property_parcels", places.parcel_points), "parcel_id")
    facilities = places.latest(from_documents(spark, data_dir, "public_safety_facilities", places.facility_points), "facility_id")
    found = places.public_safety_by_city(reused(parcels.select("property_city", "point")), reused(facilities.select("city", "point")))
    return _stored(spark, found, "public_safety_by_city")


def owner_portfolios(spark, data_dir):
    """The twenty owners with the most current parcels and their total value."""
    return cur.owner_portfolios(_parcels_now(spark, data_dir))


def parcel_value_changes(spark, data_dir):
    """Parcels whose appraisal changed between snapshots, with when it first changed."""
    return cur.parcel_value_changes(
        reused(_parcel_versions(spark, data_dir).select("parcel_id", "total_appraised_value", *cur.ORDER)))


def near_duplicate_requests(spark, data_dir):
    """Groups of repeated reports: same address and type, opened within a day, chained."""
    return cur.near_duplicate_requests(_requests_now(spark, data_dir))


# ---- fetching, snapshots and refreshes -----------------------------------------------------


def fetch_feeds(spark, data_dir, transport=http_transport):
    """Fetch one page of every enabled endpoint once; without a response the status is NULL."""
    return _stored(spark, fetch(read_pages(spark, data_dir, "feed_endpoints"), transport), "fetched")


def fetch_feeds_replay(spark, data_dir):
    """Fetch every enabled endpoint from its newest recorded response instead of the network."""
    recorded = fresh_dir(spark, "recorded-responses")
    publish(newest_responses(read_pages(spark, data_dir, "feed_endpoints"), all_feeds(spark, data_dir)), recorded)
    return fetch_feeds(spark, data_dir, recorded_transport(recorded)).drop("fetched_at")


def land_snapshots(spark, data_dir, state_dir: str | None = None):
    """Land every accepted page of the three feeds as a snapshot file; returns the manifest."""
    from civic_analytics.plans.refresh import land_new_pages

    landed = land_new_pages(spark, all_feeds(spark, data_dir), state_dir or fresh_dir(spark, "landing"))
    return landed.select("dataset", "page_id", "source_file_name")


def load_raw_snapshots(spark, data_dir, state_dir: str | None = None):
    """Land accepted pages, then bulk-load each dataset's files into its raw table."""
    from functools import reduce

    from civic_analytics.plans.refresh import RAW_TABLES, land_new_pages, run_timestamp
    from civic_analytics.sources.snapshots import load_raw_snapshots as load

    landing = state_dir or fresh_dir(spark, "landing")
    land_new_pages(spark, all_feeds(spark, data_dir), landing)
    loaded_at = run_timestamp()
    parts = [_stored(spark, load(spark, f"{landing}/files", dataset, loaded_at), name) for dataset, name in RAW_TABLES.items()]
    raw = reduce(DataFrame.unionByName, parts)
    return raw.select("dataset", "source_file_name", "raw_data", F.col("loaded_at").cast("timestamp"))


def daily_refresh(spark, data_dir, state_dir: str | None = None):
    """The full daily job over all recorded pages; one row per produced table with its count."""
    from civic_analytics.plans.refresh import daily_refresh as refresh

    root = state_dir or fresh_dir(spark, "daily")
    return refresh(spark, all_feeds(spark, data_dir), f"{root}/warehouse", f"{root}/landing")


def incremental_refresh(spark, data_dir, state_dir: str | None = None):
    """Restartable load of all request and parcel pages into append-only silver tables."""
    from civic_analytics.plans.refresh import incremental_counts, incremental_load

    pages = all_feeds(spark, data_dir, ["service_requests", "property_parcels"])
    store = incremental_load(spark, pages, state_dir or fresh_dir(spark, "incremental"))
    return incremental_counts(store)


# ---- streams -------------------------------------------------------------------


def _stream_dirs(spark, name, state_dir):
    """Where a stream keeps its result and its progress."""
    root = state_dir or fresh_dir(spark, name)
    return f"{root}/store", f"{root}/checkpoint"


def stream_silver_requests(spark, data_dir, state_dir: str | None = None):
    """Silver requests built by a restartable stream over the request pages."""
    from civic_analytics.streaming.pages import stream_silver_requests as run

    store, checkpoint = _stream_dirs(spark, "stream_silver_requests", state_dir)
    return run(spark, f"{data_dir.rstrip('/')}/request_pages.parquet", store, checkpoint)


def stream_city_request_counts(spark, data_dir, state_dir: str | None = None):
    """Running per-city request and violation counts from the request page stream."""
    from civic_analytics.streaming.pages import stream_city_request_counts as run

    store, checkpoint = _stream_dirs(spark, "stream_city_request_counts", state_dir)
    return run(spark, f"{data_dir.rstrip('/')}/request_pages.parquet", store, checkpoint)


def stream_current_requests(spark, data_dir, state_dir: str | None = None):
    """The current-requests table maintained from the request page stream."""
    from civic_analytics.streaming.pages import stream_current_requests as run

    store, checkpoint = _stream_dirs(spark, "stream_current_requests", state_dir)
    return run(spark, f"{data_dir.rstrip('/')}/request_pages.parquet", store, checkpoint)


def stream_hourly_fetch_window(spark, data_dir, state_dir: str | None = None):
    """Hourly fetched pages and records per feed, with a lateness watermark."""
    from civic_analytics.streaming.pages import stream_hourly_fetch_window as run

    store, checkpoint = _stream_dirs(spark, "stream_hourly_fetch_window", state_dir)
    base = data_dir.rstrip("/")
    sources = {"service_requests": f"{base}/request_pages.parquet",
               "property_parcels": f"{base}/parcel_pages.parquet"}
    return run(spark, sources, store, checkpoint)


# ---- approximate summaries -------------------------------------------------------


def approx_distinct_requests_by_city(spark, data_dir):
    """Distinct request ids per city, estimated with HyperLogLog++."""
    from civic_analytics.functions.text import non_blank
    from civic_analytics.operators.sketches import approx_distinct_by

    r = requests_silver(spark, data_dir).where(non_blank("city"))
    return approx_distinct_by(r, ["city"], "request_id", "distinct_requests")


def approx_appraisal_quantiles_by_city(spark, data_dir):
    """Median and 90th-percentile total appraisal per city over current parcels."""
    from civic_analytics.functions.text import non_blank
    from civic_analytics.operators.sketches import approx_quantiles_by

    p = _parcels_now(spark, data_dir).where(
        non_blank("property_city") & F.col("total_appraised_value").isNotNull())
    return approx_quantiles_by(p, ["property_city"], "total_appraised_value",
                               {"median_value": 0.5, "p90_value": 0.9}, "parcels").select(
        "property_city", F.col("parcels").cast("long"), "median_value", "p90_value")


def approx_top_request_types(spark, data_dir):
    """The ten most frequent request types with their counts."""
    from civic_analytics.functions.text import non_blank
    from civic_analytics.operators.sketches import frequent_items

    r = requests_silver(spark, data_dir).where(non_blank("request_type"))
    return frequent_items(r, "request_type", 10, "estimated_requests")


# ---- learned models --------------------------------------------------------------


def appraisal_value_model(spark, data_dir):
    """Held-out quality of a parcel value model trained on current parcels."""
    from civic_analytics.plans.models import appraisal_value_model as fit

    return fit(_parcels_now(spark, data_dir))


def request_closure_model(spark, data_dir):
    """Held-out quality of a seven-day closure model trained on current requests."""
    from civic_analytics.plans.models import request_closure_model as fit

    return fit(_requests_now(spark, data_dir))


def request_hotspots(spark, data_dir):
    """k-means hotspots of current request coordinates with counts per cluster."""
    from civic_analytics.plans.models import request_hotspots as fit

    return fit(_requests_now(spark, data_dir))
