"""The standard path from page tables to silver, shared by jobs and refreshes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from civic_analytics.plans.silver import silver_housing, silver_requests
from civic_analytics.sources.pages import once_per_page, page_documents, read_feed


def requests_silver(spark: SparkSession, data_dir: str, loaded_at: Column | None = None,
                    keep_versions: bool = False) -> DataFrame:
    """Silver requests built straight from the request page table."""
    pages = read_feed(spark, data_dir, "service_requests")
    return once_per_page(pages, lambda some: silver_requests(page_documents(some, scan=pages), loaded_at, keep_versions))


def housing_silver(spark: SparkSession, data_dir: str, loaded_at: Column | None = None,
                   keep_versions: bool = False) -> DataFrame:
    """Silver parcels built straight from the parcel page table."""
    pages = read_feed(spark, data_dir, "property_parcels")
    return once_per_page(pages, lambda some: silver_housing(page_documents(some, scan=pages), loaded_at, keep_versions))


def from_documents(spark: SparkSession, data_dir: str, dataset: str, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``read`` makes of the accepted documents of a feed, each page once; see ``once_per_page``."""
    pages = read_feed(spark, data_dir, dataset)
    return once_per_page(pages, lambda some: read(page_documents(some, scan=pages)))
