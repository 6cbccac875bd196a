"""Parcels and public-safety facilities as points on the map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.text import normalize_key
from civic_analytics.functions.values import attribute, first_attribute
from civic_analytics.operators.flatten import flatten_features
from civic_analytics.plans.current import ORDER
from civic_analytics.plans.silver import HOUSING_MODEL, project_model
from civic_analytics.sources.pages import origin

#: Sites held together in one array while distances are measured.
SITES_AT_ONCE = 1_000
NUMBER_TYPES = "^(BIGINT|DECIMAL.*|DOUBLE)$"


def coordinate(record: str, axis: str) -> Column:
    """``x`` or ``y`` of a feature's geometry as a double; NULL unless it is a JSON number."""
    value = F.try_variant_get(record, f"$.geometry.{axis}", "variant")
    return F.when(F.schema_of_variant(value).rlike(NUMBER_TYPES), F.try_variant_get(record, f"$.geometry.{axis}", "double"))


def _located_features(documents: DataFrame) -> DataFrame:
    flat = flatten_features(documents.select("page_id", "fetched_at", "document", *origin(documents)))
    x, y = coordinate("record", "x"), coordinate("record", "y")
    return flat.withColumn("point", F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y"))))


def parcel_points(documents: DataFrame) -> DataFrame:
    """Every version of every parcel with its ``point`` (x and y), NULL where the feed gives none."""
    columns = ["property_city", "land_use_description", "sale_price"]
    versions = project_model(_located_features(documents), HOUSING_MODEL).where(F.col("parcel_id").isNotNull())
    return versions.select("parcel_id", *ORDER, *columns, "point", *origin(documents))


def facility_points(documents: DataFrame) -> DataFrame:
    """Every version of every facility with its ``city`` and ``point``; features without an id are left out."""
    features = _located_features(documents).withColumn("_attrs", attribute("record", "attributes"))
    return features.select(
        first_attribute("_attrs", "GLOBALID", "OBJECTID").alias("facility_id"), *ORDER,
        normalize_key(first_attribute("_attrs", "City")).alias("city"), "point", *origin(documents),
    ).where(F.col("facility_id").isNotNull())


def latest(versions: DataFrame, key: str) -> DataFrame:
    """The newest version per key, by fetch time, page and position."""
    values = [c for c in versions.columns if c != key and c not in ORDER]
    newest = versions.groupBy(key).agg(F.max(F.struct(*ORDER, *values)).alias("newest"))
    return newest.select(key, *[F.col(f"newest.{c}").alias(c) for c in values])


def distance(a: Column, b: Column) -> Column:
    """The straight line between two points, in map units."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return F.sqrt(dx * dx + dy * dy)


def nearest_distance(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``point, distance`` for each different point: how far the nearest of the ``sites`` is.

    Sites are few beside points. They are dealt into blocks of about ``SITES_AT_ONCE``; each point meets each
    block once, and the least distance over the blocks counts. Neither side is gathered in one task, however many there are.
    """
    sites = sites.where(F.col("point").isNotNull()).select("point").distinct()
    blocks = math.ceil(sites.count() / SITES_AT_ONCE)
    dealt = sites.groupBy(F.pmod(F.xxhash64("point"), F.lit(blocks or 1)).cast("int").alias("block")).agg(F.collect_list("point").alias("sites"))
    asked = points.where(F.col("point").isNotNull()).select("point").distinct().withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))))
    near = F.array_min(F.transform("sites", lambda site: distance(F.col("point"), site)))
    return asked.join(dealt, "block").groupBy("point").agg(F.min(near).alias("distance"))


def public_safety_by_city(parcels: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facilities and parcels per city, and how far its parcels lie from the nearest facility anywhere.

    ``parcels`` has ``property_city, point`` and ``facilities`` has ``city, point``, one row each. Parcels or facilities
    without a point count, but have no distance. Cities found on one side only have 0 on the other.
    """
    near = nearest_distance(parcels, facilities)
    of_parcels = parcels.join(near, "point", "left").groupBy(F.col("property_city").alias("city")).agg(
        F.count(F.lit(1)).alias("parcels"), F.avg("distance").alias("average_distance"), F.max("distance").alias("largest_distance"))
    of_facilities = facilities.groupBy("city").agg(F.count(F.lit(1)).alias("facilities"))
    return of_facilities.where("city <> ''").join(of_parcels.where("city <> ''"), "city", "full").select(
        "city", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("facilities", "parcels")], "average_distance", "largest_distance")
