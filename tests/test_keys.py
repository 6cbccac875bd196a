"""Copy removal and ledger exclusion give the same rows on the broadcast and shuffle paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civic_analytics.sources.pages import distinct_pages, exclude_keys, read_feed


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return read_feed(spark, os.path.join(data_root, "odd"), "service_requests").select(
        "page_id", "fetched_at", "status_code", F.length("body").alias("n"))


@pytest.mark.parametrize("limit", [1, 500_000])
def test_distinct_pages_paths(pages, limit):
    got = sorted(tuple(r) for r in distinct_pages(pages, limit=limit).collect())
    expected = sorted(set(tuple(r) for r in pages.collect()))
    assert got == expected
    assert len({r[0] for r in got}) == len(got)


@pytest.mark.parametrize("limit", [1, 3, 500_000])
def test_exclude_keys_paths(spark, pages, limit):
    ids = sorted({r.page_id for r in pages.select("page_id").collect()})
    done = spark.createDataFrame([(i,) for i in ids[::3]] + [(-1,)], "page_id long")
    got = sorted(r.page_id for r in exclude_keys(pages, done, limit=limit).select("page_id").collect())
    expected = sorted(r.page_id for r in pages.select("page_id").collect() if r.page_id not in set(ids[::3]))
    assert got == expected
    assert exclude_keys(pages, None, limit=limit).count() == pages.count()


def test_copies_are_dropped_after_parsing_when_many(spark, data_root):
    """Too many repeated ids to broadcast: same silver rows and outcomes, and no shuffle of bodies."""
    from civic_analytics.plans.silver import silver_requests
    from civic_analytics.sources.pages import once_per_page, page_documents, read_feed

    pages = read_feed(spark, f"{data_root}/odd", "service_requests")
    assert pages.count() > pages.select("page_id").distinct().count()

    def rows(some):
        return silver_requests(page_documents(some, scan=pages)).drop("loaded_at")

    few, many = once_per_page(pages, rows), once_per_page(pages, rows, limit=0)
    assert few.columns == many.columns
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    assert all("body" not in line for line in plan.splitlines() if "hashpartitioning" in line)
