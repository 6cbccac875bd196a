"""Lateral flatten of the ``features`` array of each document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_features(docs: DataFrame, document: str = "document", path: str = "$['features']") -> DataFrame:
    """One row per element of the array at ``path``, parent columns kept.

    Adds ``position`` (0-based index) and ``record`` (the element as a
    VARIANT) and drops the document, so the envelope is not copied onto
    every record. A missing, non-array or empty array gives no rows.
    """
    keep = [c for c in docs.columns if c != document]
    return docs.select(
        *keep,
        F.posexplode(F.try_variant_get(F.col(document), path, "array<variant>")).alias(
            "position", "record"
        ),
    )


def bronze_records(docs: DataFrame) -> DataFrame:
    """Unfiltered flatten: ``dataset, page_id, position, record_data`` (JSON text).

    Reads the ``body`` next to the ``document``: objects keep the order of their keys and
    the value of every number, however long. Elements without 'attributes' are kept; a request
    repeated in several pages gives several rows.
    """
    texts = F.from_json("body", "features array<string>")["features"]
    records = F.try_variant_get("document", "$['features']", "array<variant>")
    flat = docs.select(
        "dataset", "page_id",
        F.posexplode(F.arrays_zip(records.alias("record"), F.coalesce(texts, F.array().cast("array<string>")).alias("text"))),
    )
    # only objects: text elements would lose their quotes
    is_object = F.schema_of_variant("col.record").startswith("OBJECT") & F.col("col.text").isNotNull()
    return flat.select(
        "dataset", "page_id", F.col("pos").cast("int").alias("position"),
        F.when(is_object, F.col("col.text")).otherwise(F.to_json("col.record")).alias("record_data"),
    )
