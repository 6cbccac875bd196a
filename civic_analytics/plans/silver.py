"""Silver models: typed service-request and parcel tables.

A model is data: an ordered list of ``(column, aliases, kind)``. The first
alias whose value is not NULL wins, before any cast, so an unparsable first
alias hides a good later one. A new feed needs a new list, not new code.

Both models read accepted documents (see ``sources.pages``) or stored raw
documents; each is one narrow stage: flatten, keep features holding an
'attributes' key, project. No shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.functions.text import normalize_key
from civic_analytics.functions.values import (
    attribute,
    first_attribute,
    flexible_timestamp,
    has_attributes,
    try_decimal_double,
    with_default,
)
from civic_analytics.operators.flatten import flatten_features
from civic_analytics.sources.pages import origin

# Attribute aliases of the service-request feed, in priority order.
REQUEST_MODEL = [
    ("request_id", ["GlobalID", "OBJECTID"], "text"),
    ("request_type", ["Request_Type", "Additional_Subrequest_Type", "Subrequest_Type"], "text"),
    ("subrequest_type", ["Subrequest_Type", "Additional_Subrequest_Type"], "text"),
    ("status", ["Status"], "status"),
    ("city", ["City"], "key"),
    ("address", ["Address"], "text"),
    ("council_district", ["Council_District"], "text"),
    ("latitude", ["Latitude"], "double"),
    ("longitude", ["Longitude"], "double"),
    ("date_time_opened", ["Date_Time_Opened"], "timestamp"),
    ("date_time_closed", ["Date_Time_Closed"], "timestamp"),
]

# Attribute aliases of the property-parcel feed, in priority order; old and
# new spellings after the feed's schema change.
HOUSING_MODEL = [
    ("parcel_id", ["APN"], "text"),
    ("owner_name", ["Owner", "OwnerName", "OwnerName1"], "text"),
    ("property_address", ["PropAddr", "PropertyAddress", "Address", "SitusAddress"], "text"),
    ("property_city", ["PropCity", "PropertyCity", "SitusCity", "City"], "key"),
    ("property_state", ["PropState", "PropertyState", "State"], "text"),
    ("property_zip_code", ["PropZip", "PropertyZip", "Zip"], "text"),
    ("land_use_description", ["LUDesc", "LandUse", "LandUseDescription", "LUCode"], "text"),
    ("total_appraised_value", ["TotlAppr", "TotalAppr", "TotalAppraisal", "TotalAppraisedValue"], "double"),
    ("land_appraised_value", ["LandAppr", "LandAppraisal", "LandAppraisedValue"], "double"),
    ("improvement_appraised_value", ["ImprAppr", "ImprovementAppr", "ImprovementAppraisal"], "double"),
    ("acres", ["Acres", "DeededAcreage"], "double"),
    ("sale_price", ["SalePrice", "SaleAmount"], "double"),
]

# A request without a Status attribute is taken as closed.
DEFAULT_STATUS = "Closed"

LINEAGE_COLUMNS = ["source_file_name", "loaded_at"]
VERSION_COLUMNS = ["page_id", "position", "fetched_at"]


def model_columns(model) -> list[str]:
    """Output column names of a model, in order."""
    return [name for name, _, _ in model]


def snapshot_file_name(dataset: Column | str, fetched_at: Column | str, page_id: Column | str) -> Column:
    """``<dataset>/<dataset>_<yyyyMMdd_HHmmss>_<page_id>.json``, the landed file of a page."""
    d = F.col(dataset) if isinstance(dataset, str) else dataset
    ts = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    pid = F.col(page_id) if isinstance(page_id, str) else page_id
    return F.concat(
        d, F.lit("/"), d, F.lit("_"), F.date_format(ts, "yyyyMMdd_HHmmss"),
        F.lit("_"), pid.cast("string"), F.lit(".json"),
    )


def _cast_text(text: Column, kind: str) -> Column:
    if kind == "text":
        return text
    if kind == "status":
        return with_default(text, DEFAULT_STATUS)
    if kind == "key":
        return normalize_key(text)
    if kind == "double":
        return try_decimal_double(text)
    if kind == "timestamp":
        return flexible_timestamp(text)
    raise ValueError(f"unknown column kind {kind!r}")


def project_model(records: DataFrame, model, record: str = "record") -> DataFrame:
    """Apply a model to flattened records that hold an 'attributes' key.

    Keeps every non-record column of ``records`` after the model columns.
    Each column's text (first non-NULL alias) is read once per feature and
    placed behind a one-row generator, so the optimizer cannot copy the
    variant lookups into every branch of the number and timestamp parsing.
    """
    kept = [c for c in records.columns if c != record]
    with_attrs = records.where(has_attributes(record)).select(*kept, attribute(record, "attributes").alias("_attrs"))
    texts = F.struct(*[first_attribute("_attrs", *aliases).alias(f"_t_{name}") for name, aliases, _ in model])
    read = with_attrs.select(*kept, F.inline(F.array(texts)))
    return read.select(
        *[_cast_text(F.col(f"_t_{name}"), kind).alias(name) for name, _, kind in model], *kept
    )


def silver_from_documents(docs: DataFrame, model, loaded_at: Column | None = None,
                          keep_versions: bool = False) -> DataFrame:
    """Silver rows from accepted documents.

    ``docs`` has ``dataset, page_id, fetched_at, document`` and optionally
    ``source_file_name``; without it the landed file name is derived from the
    page. ``loaded_at`` defaults to the current local time (zone-less).
    With ``keep_versions`` the rows also carry ``page_id, position,
    fetched_at``, the order in which versions of a record supersede each other.
    """
    if "source_file_name" not in docs.columns:
        docs = docs.withColumn(
            "source_file_name", snapshot_file_name("dataset", "fetched_at", "page_id")
        )
    if loaded_at is None:
        loaded_at = F.localtimestamp()
    carried = [c for c in ("page_id", "fetched_at") if c in docs.columns] + origin(docs)
    base = docs.select(*carried, "source_file_name", "document")
    flat = flatten_features(base)
    typed = project_model(flat, model)
    cols = [F.col(c) for c in model_columns(model)] + [
        F.col("source_file_name"), loaded_at.cast("timestamp_ntz").alias("loaded_at")
    ]
    if keep_versions:
        cols += [F.col("page_id"), F.col("position").cast("int").alias("position"), F.col("fetched_at")]
    return typed.select(*cols, *origin(docs))


def silver_requests(docs: DataFrame, loaded_at: Column | None = None, keep_versions: bool = False) -> DataFrame:
    """Typed 311 service requests (11 model columns plus lineage)."""
    return silver_from_documents(docs, REQUEST_MODEL, loaded_at, keep_versions)


def silver_housing(docs: DataFrame, loaded_at: Column | None = None, keep_versions: bool = False) -> DataFrame:
    """Typed property parcels (12 model columns plus lineage)."""
    return silver_from_documents(docs, HOUSING_MODEL, loaded_at, keep_versions)


REQUEST_COLUMNS = model_columns(REQUEST_MODEL)
HOUSING_COLUMNS = model_columns(HOUSING_MODEL)
