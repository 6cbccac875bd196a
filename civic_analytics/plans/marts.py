"""Gold marts over the silver tables.

Each mart drops rows whose grouping keys are blank (NULL or empty after
trimming spaces). City keys are trimmed and upper-cased again; other keys
are grouped exactly as stored, so 'Noise' and 'Noise ' are two groups.
Every mart is one partial plus final aggregate: a dominant city or type is
collapsed map-side before the shuffle, so key skew does not reach a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.text import matches_category, non_blank, normalize_key
from civic_analytics.operators.relational import count_by, drop_null_keys, outer_merge, sort_by, sort_by_keys, zero_fill

# Names of the nine gold tables, in build order.
GOLD_TABLES = [
    "requests_by_type",
    "requests_by_status",
    "requests_by_city_type",
    "requests_by_city_status",
    "violations_by_subrequest_type",
    "housing_by_city",
    "housing_by_land_use",
    "housing_by_city_land_use",
    "city_operations_summary",
]


def requests_by_type(r: DataFrame) -> DataFrame:
    """Requests per request type as stored (non-blank types)."""
    return count_by(r.where(non_blank("request_type")), ["request_type"], "total_requests")


def requests_by_status(r: DataFrame) -> DataFrame:
    """Requests per status as stored (non-blank statuses)."""
    return count_by(r.where(non_blank("status")), ["status"], "total_requests")


def requests_by_city_type(r: DataFrame) -> DataFrame:
    """Requests per city key and request type."""
    kept = r.where(non_blank("city", "request_type"))
    return count_by(kept, [normalize_key("city").alias("city"), "request_type"], "total_requests")


def requests_by_city_status(r: DataFrame) -> DataFrame:
    """Requests per city key and status."""
    kept = r.where(non_blank("city", "status"))
    return count_by(kept, [normalize_key("city").alias("city"), "status"], "total_requests")


def violations_by_subrequest_type(r: DataFrame) -> DataFrame:
    """Property-violation requests per subrequest type."""
    kept = r.where(matches_category("request_type") & non_blank("subrequest_type"))
    return count_by(kept, ["subrequest_type"], "total_requests")


def housing_by_city(h: DataFrame) -> DataFrame:
    """Parcels and mean appraisal per city key."""
    return (
        h.where(non_blank("property_city"))
        .groupBy(normalize_key("property_city").alias("property_city"))
        .agg(
            F.count(F.lit(1)).alias("total_properties"),
            F.avg("total_appraised_value").alias("average_appraised_value"),
        )
    )


def housing_by_land_use(h: DataFrame) -> DataFrame:
    """Parcels and appraisal mean, minimum and maximum per land use."""
    return (
        h.where(non_blank("land_use_description"))
        .groupBy("land_use_description")
        .agg(
            F.count(F.lit(1)).alias("total_properties"),
            F.avg("total_appraised_value").alias("average_appraised_value"),
            F.min("total_appraised_value").alias("minimum_appraised_value"),
            F.max("total_appraised_value").alias("maximum_appraised_value"),
        )
    )


def housing_by_city_land_use(h: DataFrame) -> DataFrame:
    """Parcels and mean appraisal per city key and land use."""
    return (
        h.where(non_blank("property_city", "land_use_description"))
        .groupBy(normalize_key("property_city").alias("property_city"), "land_use_description")
        .agg(
            F.count(F.lit(1)).alias("total_properties"),
            F.avg("total_appraised_value").alias("average_appraised_value"),
        )
    )


def request_side(r: DataFrame) -> DataFrame:
    """Per city: requests and property violations (non-blank cities only)."""
    return (
        r.where(non_blank("city"))
        .groupBy(normalize_key("city").alias("city"))
        .agg(
            F.count(F.lit(1)).alias("total_311_requests"),
            F.count_if(matches_category("request_type")).alias("total_property_violations"),
        )
    )


def housing_side(h: DataFrame) -> DataFrame:
    """Per city: parcels and the mean of non-NULL total appraisals."""
    return (
        h.where(non_blank("property_city"))
        .groupBy(normalize_key("property_city").alias("city"))
        .agg(
            F.count(F.lit(1)).alias("total_properties"),
            F.avg("total_appraised_value").alias("average_appraised_value"),
        )
    )


SUMMARY_MEASURES = [
    "total_311_requests",
    "total_property_violations",
    "total_properties",
    "average_appraised_value",
]


def city_operations_summary(r: DataFrame, h: DataFrame) -> DataFrame:
    """Per city: requests, violations, parcels and average appraisal.

    Both sides are aggregated before they meet, so counts are never
    multiplied; the full outer join then sees one row per city per side.
    A city on one side only gets zeros for the other.
    """
    merged = drop_null_keys(outer_merge(request_side(r), housing_side(h), "city"), "city")
    filled = zero_fill(merged, SUMMARY_MEASURES)
    return filled.select(
        "city",
        F.col("total_311_requests").cast("long"),
        F.col("total_property_violations").cast("long"),
        F.col("total_properties").cast("long"),
        F.col("average_appraised_value").cast("double"),
    )


def build_gold(r: DataFrame, h: DataFrame) -> dict[str, DataFrame]:
    """All nine marts from the two silver tables, by name, in the order in which people read them.

    Marts of one key start with the largest count; those per city and another key go by city, largest first.
    """
    return {
        "requests_by_type": sort_by(requests_by_type(r), "total_requests"),
        "requests_by_status": sort_by(requests_by_status(r), "total_requests"),
        "requests_by_city_type": sort_by_keys(requests_by_city_type(r), ["city"], "total_requests"),
        "requests_by_city_status": sort_by_keys(requests_by_city_status(r), ["city"], "total_requests"),
        "violations_by_subrequest_type": sort_by(violations_by_subrequest_type(r), "total_requests"),
        "housing_by_city": sort_by(housing_by_city(h), "total_properties"),
        "housing_by_land_use": sort_by(housing_by_land_use(h), "total_properties"),
        "housing_by_city_land_use": sort_by_keys(housing_by_city_land_use(h), ["property_city"], "total_properties"),
        "city_operations_summary": sort_by(city_operations_summary(r, h), "total_311_requests"),
    }
