"""Dashboard queries over the gold marts.

They return small lazy DataFrames; rows reach the driver only when the
caller collects. Rankings break ties on the key ascending so the row set of
every top-k is fixed. A chosen city is compared exactly with the stored key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.text import kpi_label
from civic_analytics.operators.relational import drop_null_keys, grand_totals, ranked, sum_by, top_k, where_equals
from civic_analytics.plans.marts import SUMMARY_MEASURES

ALL_CITIES = "ALL CITIES"
DEFAULT_CITY = "ARDENVALE"


def city_ranking(summary: DataFrame) -> DataFrame:
    """Every summary row with ``rank`` 1..n by requests desc, then city asc."""
    order = [F.col("total_311_requests").desc(), F.col("city").asc()]
    return ranked(summary, order, "rank").select(
        F.col("rank").cast("int"), "city", *SUMMARY_MEASURES
    )


def city_options(summary: DataFrame) -> DataFrame:
    """Picker list: position 0 is 'ALL CITIES', then non-NULL cities by rank."""
    ranking = drop_null_keys(city_ranking(summary), "city")
    first = summary.sparkSession.createDataFrame([(0, ALL_CITIES)], "position int, option string")
    rest = ranking.select(F.col("rank").cast("int").alias("position"), F.col("city").alias("option"))
    return first.unionByName(rest)


def kpis_all_cities(summary: DataFrame) -> DataFrame:
    """One row: sums of the three counts and the plain mean of city averages."""
    return grand_totals(
        summary,
        ["total_311_requests", "total_property_violations", "total_properties"],
        ["average_appraised_value"],
    )


def kpis_for_city(summary: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Always one row: that city's four measures, or zeros when it is absent."""
    chosen = where_equals(summary, "city", city)
    return chosen.agg(
        F.coalesce(F.max("total_311_requests"), F.lit(0)).cast("long").alias("total_311_requests"),
        F.coalesce(F.max("total_property_violations"), F.lit(0)).cast("long").alias("total_property_violations"),
        F.coalesce(F.max("total_properties"), F.lit(0)).cast("long").alias("total_properties"),
        F.coalesce(F.max("average_appraised_value"), F.lit(0.0)).cast("double").alias("average_appraised_value"),
    )


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """``measure, label``: the headline figures formatted for display."""
    rows = [
        F.struct(F.lit("total_311_requests").alias("measure"), kpi_label("total_311_requests").alias("label")),
        F.struct(F.lit("total_property_violations").alias("measure"), kpi_label("total_property_violations").alias("label")),
        F.struct(F.lit("total_properties").alias("measure"), kpi_label("total_properties").alias("label")),
        F.struct(F.lit("average_appraised_value").alias("measure"),
                 kpi_label("average_appraised_value", currency=True).alias("label")),
    ]
    return kpis.select(F.explode(F.array(*rows)).alias("k")).select("k.measure", "k.label")


def top_request_types(by_type: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` request types with the most requests, ties by type."""
    order = [F.col("total_requests").desc(), F.col("request_type").asc()]
    return top_k(by_type.select("request_type", "total_requests"), order, k)


def top_cities_by_appraisal(by_city: DataFrame, k: int = 7) -> DataFrame:
    """Highest average appraisal first; a NULL average ranks above every number."""
    order = [F.col("average_appraised_value").desc_nulls_first(), F.col("property_city").asc()]
    return top_k(by_city.select("property_city", "average_appraised_value"), order, k)


def top_land_uses(by_land_use: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` land uses with the most parcels, ties by land use."""
    order = [F.col("total_properties").desc(), F.col("land_use_description").asc()]
    return top_k(by_land_use.select("land_use_description", "total_properties"), order, k)


def top_cities_by_requests(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most requests, ties by city."""
    order = [F.col("total_311_requests").desc(), F.col("city").asc()]
    return top_k(summary.select("city", "total_311_requests"), order, k)


def city_top_request_types(by_city_type: DataFrame, city: str = DEFAULT_CITY, k: int = 7) -> DataFrame:
    """The ``k`` request types with the most requests in one city."""
    chosen = where_equals(by_city_type, "city", city)
    summed = sum_by(chosen, ["request_type"], "total_requests")
    order = [F.col("total_requests").desc(), F.col("request_type").asc()]
    return top_k(summed.select("request_type", F.col("total_requests").cast("long")), order, k)


def city_appraisal(by_city: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's average appraisal, or no row."""
    return where_equals(by_city, "property_city", city).select(
        "property_city", "average_appraised_value"
    )


def city_top_land_uses(by_city_land_use: DataFrame, city: str = DEFAULT_CITY, k: int = 7) -> DataFrame:
    """The ``k`` land uses with the most parcels in one city."""
    chosen = where_equals(by_city_land_use, "property_city", city)
    summed = sum_by(chosen, ["land_use_description"], "total_properties")
    order = [F.col("total_properties").desc(), F.col("land_use_description").asc()]
    return top_k(summed.select("land_use_description", F.col("total_properties").cast("long")), order, k)


def city_request_total(summary: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's request total, or no row."""
    return where_equals(summary, "city", city).select("city", "total_311_requests")
