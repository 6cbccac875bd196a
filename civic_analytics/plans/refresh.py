"""Refresh jobs: the daily full refresh, the restartable incremental load and
the upserts that keep the current-state tables.

State that must survive a stop is written as runs of a ``TableLog``: rows and the
ids of the pages they come from are written together and count only once they are committed. A stop at any
point therefore loses nothing and counts nothing twice; the next run simply
redoes the uncommitted step.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.operators.relational import labelled_counts
from civic_analytics.plans import current as cur
from civic_analytics.plans import marts
from civic_analytics.plans import quality as qa
from civic_analytics.plans.silver import silver_housing, silver_requests
from civic_analytics.sources.pages import (
    classify_responses,
    distinct_pages,
    exclude_keys,
    page_documents,
    spread_for_parsing,
)
from civic_analytics.sources.snapshots import LANDED_SCHEMA, land_snapshots, load_raw_snapshots
from civic_analytics.sources.tables import (
    TableLog,
    read_table,
    replace_table,
    write_tables,
)
from civic_analytics.sources.workspace import reused

RAW_TABLES = {
    "service_requests": "raw_requests",
    "property_parcels": "raw_parcels",
    "public_safety_facilities": "raw_facilities",
}


def run_timestamp() -> Column:
    """One zone-less load time for a whole run: the local wall clock, as text so
    that the session time zone does not shift it."""
    return F.lit(datetime.now().replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")


# ---- current-state upserts -----------------------------------------------------


def _merge_versions(spark: SparkSession, versions: DataFrame, path: str, key: str, state_of) -> None:
    """Add what a batch of versions changes to the log of merge states at ``path``.

    The batch's own state, its rows without a key and the ids of its pages are committed together; nothing that is
    stored already is read for it but page ids, and pages merged before are skipped.
    """
    log = TableLog(spark, path)
    # several outputs are written from the batch: parse its pages once
    fresh = exclude_keys(reused(versions), log.read("pages"))
    pages = fresh.select("page_id").distinct()
    if not pages.isEmpty():
        log.append({"state": state_of(fresh), "unkeyed": fresh.where(F.col(key).isNull()), "pages": pages})
    log.compact({"state": lambda states: cur.merge_states(states, key), "unkeyed": lambda rows: rows, "pages": lambda ids: ids})


def _merged_state(spark: SparkSession, path: str, key: str, empty: DataFrame) -> DataFrame:
    """One merge state per key from all stored batches."""
    return cur.merge_states(TableLog(spark, path).read("state", empty.schema), key)


def read_current_requests(spark: SparkSession, path: str, versions_schema) -> DataFrame:
    """The stored current-requests table."""
    empty = cur.request_state(spark.createDataFrame([], versions_schema))
    return cur.current_requests_from_state(_merged_state(spark, path, "request_id", empty))


def upsert_current_requests(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Merge a batch of request versions into the stored current-requests table.

    ``versions`` are silver rows with ``page_id, position, fetched_at``, of whole pages.
    Pages already merged are skipped, rows with a NULL id are set aside, and
    the merge is order-free, so any batching of the same pages ends in the
    same table. A batch writes its own rows only; small batches are merged from time to time.
    """
    _merge_versions(spark, versions, path, "request_id", cur.request_state)
    return read_current_requests(spark, path, versions.schema)


def upsert_current_parcels(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Merge a batch of parcel versions into the stored current-parcels table."""
    _merge_versions(spark, versions, path, "parcel_id", cur.parcel_state)
    empty = cur.parcel_state(spark.createDataFrame([], versions.schema))
    return cur.current_parcels_from_state(_merged_state(spark, path, "parcel_id", empty))


# ---- landing ---------------------------------------------------------------------


def land_new_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Land accepted pages as snapshot files under ``<root>/files`` and return the manifest of all that are there.

    The manifest under ``<root>/manifest`` also remembers rejected pages, so a later run
    reads the bodies of new pages only. Without any, it writes nothing. A run that was stopped keeps the files it wrote, and
    the next one enters them in the manifest. Columns: ``dataset, page_id, source_file_name, written``.
    """
    manifest = TableLog(spark, f"{root}/manifest")
    new = exclude_keys(distinct_pages(pages), manifest.read("pages"))
    ids = new.select("page_id")
    if not ids.isEmpty():
        accepted = classify_responses(new).where(F.col("outcome") == "ok").select("dataset", "page_id", "fetched_at", "body")
        manifest.append({"landed": land_snapshots(accepted, f"{root}/files"), "pages": ids})
    return manifest.read("landed", LANDED_SCHEMA)


# ---- incremental load ----------------------------------------------------------


def incremental_load(spark: SparkSession, batch_pages: DataFrame, root: str,
                     loaded_at: Column | None = None) -> TableLog:
    """Append one batch of page rows to the stored silver tables.

    ``batch_pages`` has the page columns and ``dataset``. Pages whose ids are
    in the committed ledger are skipped, so a replayed batch or a row that
    arrives twice adds nothing. The batch's silver rows and its page ids are
    committed together.
    """
    store = TableLog(spark, root)
    done = store.read("pages")
    batch = exclude_keys(distinct_pages(batch_pages), done)
    if batch.select("page_id").isEmpty():
        return store
    loaded_at = loaded_at if loaded_at is not None else run_timestamp()
    docs = reused(page_documents(batch))
    req = silver_requests(docs.where(F.col("dataset") == "service_requests"), loaded_at, keep_versions=True)
    hou = silver_housing(docs.where(F.col("dataset") == "property_parcels"), loaded_at, keep_versions=True)
    store.append({
        "silver_requests": req,
        "silver_housing": hou,
        "pages": batch.select("page_id"),
    })
    return store


def incremental_counts(store: TableLog) -> DataFrame:
    """Final stored row counts of both silver tables."""
    return labelled_counts({name: store.read(name, "source_file_name string") for name in ("silver_requests", "silver_housing")})


# ---- daily full refresh ----------------------------------------------------------


def daily_refresh(spark: SparkSession, pages: DataFrame, warehouse: str, landing: str,
                  loaded_at: Column | None = None) -> DataFrame:
    """The whole daily job, from recorded pages to gold tables and data tests.

    1. validate every distinct page; rejects go to ``quarantine``;
    2. land accepted pages as snapshot files (append only);
    3. load each dataset's files into its raw table (full replace);
    4. build and store ``silver_requests`` and ``silver_housing`` from raw;
    5. build and store the nine gold tables;
    6. run the not-null tests and store the report (failures do not stop
       publication).

    Returns ``table_name, record_count`` for every table produced.
    """
    wh = warehouse.rstrip("/")
    loaded_at = loaded_at if loaded_at is not None else run_timestamp()

    checked = classify_responses(spread_for_parsing(distinct_pages(pages), pages))
    replace_table(checked.select("dataset", "page_id", "fetched_at", "outcome", "excerpt"), f"{wh}/validated")
    validated = read_table(spark, f"{wh}/validated")
    replace_table(validated.where(F.col("outcome") != "ok"), f"{wh}/quarantine")

    accepted = checked.where(F.col("outcome") == "ok").select("dataset", "page_id", "fetched_at", "body")
    replace_table(land_snapshots(accepted, landing), f"{wh}/landed")

    write_tables({f"{wh}/{name}": load_raw_snapshots(spark, landing, dataset, loaded_at)
                  for dataset, name in RAW_TABLES.items()})
    raw_schema = load_raw_snapshots(spark, landing, "service_requests", loaded_at).schema
    raw = {dataset: read_table(spark, f"{wh}/{name}", schema=raw_schema) for dataset, name in RAW_TABLES.items()}

    silver = {
        "silver_requests": silver_requests(raw["service_requests"], loaded_at),
        "silver_housing": silver_housing(raw["property_parcels"], loaded_at),
    }
    write_tables({f"{wh}/{name}": df for name, df in silver.items()})
    r = read_table(spark, f"{wh}/silver_requests", schema=silver["silver_requests"].schema)
    h = read_table(spark, f"{wh}/silver_housing", schema=silver["silver_housing"].schema)

    gold = marts.build_gold(r, h)
    write_tables({f"{wh}/{name}": df for name, df in gold.items()})
    stored_gold = {name: read_table(spark, f"{wh}/{name}", schema=df.schema) for name, df in gold.items()}

    tests = qa.not_null_tests({"silver_requests": r, **stored_gold})
    replace_table(tests, f"{wh}/not_null_tests")

    counted = {name: raw[d] for d, name in RAW_TABLES.items()}
    counted.update({"silver_requests": r, "silver_housing": h})
    counted.update(stored_gold)
    return labelled_counts(counted)


__all__ = [
    "daily_refresh",
    "incremental_counts",
    "incremental_load",
    "read_current_requests",
    "upsert_current_parcels",
    "upsert_current_requests",
]
