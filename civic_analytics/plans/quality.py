"""Data tests, counts, previews and schema-drift profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.text import normalize_key
from civic_analytics.functions.values import (
    attribute, attribute_text, first_attribute, flexible_timestamp, has_attributes, try_decimal_double,
)
from civic_analytics.operators.flatten import flatten_features
from civic_analytics.operators.relational import null_failures, take_rows
from civic_analytics.sources.pages import origin

# The declared not-null tests: table -> columns.
NOT_NULL_TESTS = {
    "silver_requests": ["request_id", "request_type", "status"],
    "requests_by_type": ["request_type", "total_requests"],
    "requests_by_status": ["status", "total_requests"],
    "housing_by_city": ["property_city", "total_properties", "average_appraised_value"],
}

# Status values a request may carry.
ACCEPTED_STATUSES = ["New", "In Progress", "Closed", "Referred", "On Hold"]

# Kinds of silver columns that text may fail to fit.
UNREADABLE_KINDS = ("double", "timestamp")

# Raw city attribute of each feed: the chosen spelling before normalising.
CITY_ATTRIBUTES = {
    "service_requests": ["City"],
    "property_parcels": ["PropCity", "PropertyCity", "SitusCity", "City"],
}


def not_null_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, failures, passed`` for the declared tests.

    One aggregate pass per table; failures are reported, never raised, so
    publication goes on.
    """
    parts = [null_failures(tables[name], name, cols) for name, cols in NOT_NULL_TESTS.items()]
    return reduce(DataFrame.unionByName, parts)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring in two or more rows, with ``occurrences``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values=ACCEPTED_STATUSES) -> DataFrame:
    """Distinct non-NULL values not exactly in ``values``, with ``occurrences``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# Labels of each feed's row counts: documents, records, and typed rows where the feed has a silver table.
COUNTED_TABLES = {
    "service_requests": ("raw_requests", "bronze_requests", "silver_requests"),
    "property_parcels": ("raw_parcels", "bronze_parcels", "silver_housing"),
    "public_safety_facilities": ("raw_facilities", "bronze_facilities", None),
}


def table_counts(docs: DataFrame) -> DataFrame:
    """``table_name, record_count`` of the raw, bronze and silver tables that ``docs`` make.

    Raw counts accepted documents, bronze the elements of their 'features' arrays, silver
    those elements that hold an 'attributes' key. One aggregate reads every document once;
    a feed without documents counts 0.
    """
    features = F.try_variant_get("document", "$['features']", "array<variant>")
    typed = F.filter("features", has_attributes)
    sizes = docs.select("dataset", F.inline(F.array(F.struct(features.alias("features"))))).select(
        "dataset", F.size("features").alias("records"), F.size(typed).alias("typed"))
    per_feed = sizes.groupBy("dataset").agg(
        F.array(
            F.count(F.lit(1)), F.coalesce(F.sum(F.greatest("records", F.lit(0))), F.lit(0)),
            F.coalesce(F.sum(F.greatest("typed", F.lit(0))), F.lit(0)),
        ).alias("counts"))
    labels = [(dataset, layer, name) for dataset, names in COUNTED_TABLES.items()
              for layer, name in enumerate(names) if name]
    tables = docs.sparkSession.createDataFrame(labels, "dataset string, layer int, table_name string")
    return tables.join(F.broadcast(per_feed), "dataset", "left").select(
        "table_name", F.coalesce(F.col("counts")[F.col("layer")], F.lit(0)).cast("long").alias("record_count"))


def sample_attributes(records: DataFrame) -> DataFrame:
    """One attributes object per feed, as JSON text, to discover field names.

    ``records`` holds ``dataset`` and a VARIANT ``record``. ``any_value`` is
    combined map-side, so a dominant feed is never gathered in one task.
    """
    attrs = F.try_variant_get("record", "$['attributes']", "map<string,variant>")
    obj = records.select("dataset", F.try_variant_get("record", "$['attributes']", "variant").alias("a"),
                         attrs.alias("m"))
    return obj.where(F.col("m").isNotNull()).groupBy("dataset").agg(
        F.any_value(F.to_json("a")).alias("sample_attributes")
    )


def attribute_key_profile(records: DataFrame) -> DataFrame:
    """Per feed, fetch date and attribute key: records holding the key and non-null values.

    ``records`` holds ``dataset, fetched_at`` and a VARIANT ``record``. Keys
    are spelled exactly as in the feed, so alias drift shows as separate rows.
    """
    attrs = F.try_variant_get("record", "$['attributes']", "map<string,variant>")
    keyed = records.select(
        "dataset", F.to_date("fetched_at").alias("fetch_date"), F.explode(attrs).alias("attribute_key", "v")
    )
    return keyed.groupBy("dataset", "fetch_date", "attribute_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.is_variant_null("v")).alias("non_null"),
    )


def city_name_variants(records: DataFrame) -> DataFrame:
    """How raw city spellings map onto normalised city keys, per feed.

    ``records`` holds ``dataset`` and a VARIANT ``record`` for the request
    and parcel feeds.
    """
    attrs = F.try_variant_get("record", "$['attributes']", "variant")
    raw = F.when(
        F.col("dataset") == "service_requests", first_attribute(attrs, *CITY_ATTRIBUTES["service_requests"])
    ).when(
        F.col("dataset") == "property_parcels", first_attribute(attrs, *CITY_ATTRIBUTES["property_parcels"])
    )
    rows = records.select("dataset", raw.alias("raw_value")).where(F.col("raw_value").isNotNull())
    return rows.groupBy("dataset", "raw_value").agg(F.count(F.lit(1)).alias("records")).select(
        "dataset", "raw_value", normalize_key("raw_value").alias("city_key"), "records"
    )


def preview_silver(requests: DataFrame, housing: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of each silver table with their main columns."""
    r = requests.select(
        F.lit("silver_requests").alias("table_name"), F.col("request_id").alias("id"),
        F.col("request_type").alias("a"), F.col("subrequest_type").alias("b"),
        F.col("status").alias("c"), F.col("city").alias("d"),
    )
    h = housing.select(
        F.lit("silver_housing").alias("table_name"), F.col("parcel_id").alias("id"),
        F.col("property_city").alias("a"), F.col("land_use_description").alias("b"),
        F.col("total_appraised_value").cast("string").alias("c"), F.lit(None).cast("string").alias("d"),
    )
    return take_rows(r, n).unionByName(take_rows(h, n))


def preview_gold(summary: DataFrame, by_type: DataFrame, by_city: DataFrame) -> DataFrame:
    """Top 10 cities by requests (then parcels, then city), and 5 rows of two marts."""
    top = summary.orderBy(
        F.col("total_311_requests").desc(), F.col("total_properties").desc(), F.col("city").asc()
    ).limit(10).select(F.lit("summary").alias("part"), F.col("city").alias("name"),
                       F.col("total_311_requests").cast("long").alias("measure"))
    types = take_rows(by_type, 5).select(F.lit("types").alias("part"), F.col("request_type").alias("name"),
                                    F.col("total_requests").cast("long").alias("measure"))
    housing = take_rows(by_city, 5).select(F.lit("housing").alias("part"), F.col("property_city").alias("name"),
                                      F.col("total_properties").cast("long").alias("measure"))
    return top.unionByName(types).unionByName(housing)


def feed_records(docs: DataFrame) -> DataFrame:
    """Flattened records of accepted documents: ``dataset, page_id, fetched_at, position, record``."""
    return flatten_features(docs.select("dataset", "page_id", "fetched_at", "document"))


def unreadable_values(documents: DataFrame, model, table_name: str) -> DataFrame:
    """Feed values that typing turns into NULL, per column of a silver table, with how many features hold each.

    A column takes its first non-NULL alias. Where that text is no number or timestamp, ``raw_value`` tells it as
    stored, and ``recoverable`` counts the features in which a later alias held a good value.
    """
    carried = origin(documents)
    flat = flatten_features(documents.select("document", *carried)).where(has_attributes("record"))
    attrs = flat.select(attribute("record", "attributes").alias("_attrs"), *carried)
    typed = [(name, aliases, kind) for name, aliases, kind in model if kind in UNREADABLE_KINDS]
    held = attrs.select(*carried, F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                 F.array_compact(F.array(*[attribute_text("_attrs", a) for a in aliases])).alias("texts"))
        for name, aliases, kind in typed
    ]))).where(F.size("texts") > 0)

    def readable(text: Column) -> Column:
        return F.when(F.col("kind") == "double", try_decimal_double(text).isNotNull()).otherwise(flexible_timestamp(text).isNotNull())

    lost = held.withColumn("raw_value", F.col("texts")[0]).where(~readable(F.col("raw_value")))
    return lost.select(
        F.lit(table_name).alias("table_name"), "column_name", "raw_value",
        F.exists("texts", readable).cast("long").alias("recoverable"), *carried)


def count_unreadable(values: DataFrame) -> DataFrame:
    """``records`` and ``recoverable`` per table, column and raw value."""
    return values.groupBy("table_name", "column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("records"), F.sum("recoverable").alias("recoverable"))
