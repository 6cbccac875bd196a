"""Parcels over time, beside the requests at their address, and against their sale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.functions.text import matches_category, non_blank, normalize_key
from civic_analytics.operators.sequence import exact_medians, sequence_segments
from civic_analytics.plans.current import ORDER, is_open
from civic_analytics.plans.silver import HOUSING_COLUMNS


def parcel_history(housing_with_versions: DataFrame) -> DataFrame:
    """Every state of every parcel with the period in which it held.

    Versions are walked by ``fetched_at``, page and position; a period ends where any attribute differs from the
    version before. ``period`` numbers them 1, 2, ... within a parcel, ``valid_to`` is the start of the
    next one and NULL for the current state. The walk splits a parcel with very many versions over tasks, and
    each period meets its successor by number, so no parcel is gathered in one place.
    """
    values = [field for field in housing_with_versions.schema if field.name in HOUSING_COLUMNS and field.name != "parcel_id"]
    # -0.0 equals 0.0 but would read differently
    state = F.struct(*[(F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).alias(f.name) for f in values])
    versions = housing_with_versions.where(F.col("parcel_id").isNotNull()).select(
        "parcel_id", *ORDER, F.to_json(state, {"ignoreNullFields": "false"}).alias("state"))
    periods = sequence_segments(versions, ["parcel_id"], ORDER, "state").where("is_boundary").select(
        "parcel_id", F.col("segment").cast("int").alias("period"), F.col("fetched_at").alias("valid_from"),
        F.from_json("state", T.StructType(values)).alias("state"))
    following = periods.select("parcel_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["parcel_id", "period"], "left").select(
        "parcel_id", "period", "valid_from", "valid_to", "state.*")


def parcel_request_activity(parcels_now: DataFrame, requests_now: DataFrame) -> DataFrame:
    """Requests, violations and open violations at each parcel's address, and the latest opening.

    Requests are counted per address and city before they meet the parcels, so an address with very many
    requests brings one row. Parcels without requests stay, with zeros.
    """
    violation = F.coalesce(matches_category("request_type"), F.lit(False))
    at_address = requests_now.where(non_blank("address", "city")).groupBy(
        normalize_key("address").alias("_address"), F.col("city").alias("_city")
    ).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(violation).alias("violations"),
        F.count_if(violation & is_open()).alias("open_violations"), F.max("date_time_opened").alias("last_opened"),
    )
    same_place = (normalize_key("property_address") == F.col("_address")) & (F.col("property_city") == F.col("_city"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("requests", "violations", "open_violations")]
    return parcels_now.join(at_address, same_place, "left").select("parcel_id", "owner_name", *counts, "last_opened")


def assessment_ratio_study(parcels_now: DataFrame) -> DataFrame:
    """How near appraisals are to sale prices, per land use.

    A sold parcel's ratio is its appraisal over its price. ``dispersion`` is the mean absolute difference from the
    median ratio in percent of it; ``price_bias`` is above 1 where cheap properties are appraised higher, relative to
    their price, than dear ones. Medians are exact; equal ratios are counted before they are put in order.
    """
    sold = parcels_now.where(non_blank("land_use_description") & (F.col("total_appraised_value") > 0) & (F.col("sale_price") > 0))
    rows = sold.select("land_use_description", "total_appraised_value", "sale_price",
                       (F.col("total_appraised_value") / F.col("sale_price")).alias("ratio"))
    keys = ["land_use_description"]
    ratios = rows.groupBy(*keys, "ratio").agg(F.count(F.lit(1)).alias("parcels"))
    medians = exact_medians(ratios, keys, "ratio", "parcels")
    spread = ratios.join(medians, keys).groupBy(*keys).agg(
        F.first("median").alias("median_ratio"),
        (F.sum(F.abs(F.col("ratio") - F.col("median")) * F.col("parcels")) / F.sum("parcels")).alias("difference"))
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales"),
        (F.avg("ratio") / (F.sum("total_appraised_value") / F.sum("sale_price"))).alias("price_bias"))
    return totals.join(spread, keys).select(
        *keys, "sales", "median_ratio", (100 * F.col("difference") / F.col("median_ratio")).alias("dispersion"), "price_bias")
