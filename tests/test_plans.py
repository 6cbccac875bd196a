"""Physical plan shape: what must and must not appear in the core paths."""

from __future__ import annotations

import os
import re

import pytest

from civic_analytics.plans import marts
from civic_analytics.plans.layers import housing_silver, requests_silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_silver_has_no_python_and_no_body_shuffle(spark, data_dir):
    for df in (requests_silver(spark, data_dir), housing_silver(spark, data_dir)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        for line in plan.splitlines():
            if "Exchange" not in line:
                continue
            # allowed: spreading a narrow scan, the key-only copy check, broadcasts
            assert ("RoundRobinPartitioning" in line or "hashpartitioning(page_id" in line
                    or "BroadcastExchange" in line or "SinglePartition" in line), line


def test_key_only_copy_check_prunes_columns(spark, data_dir):
    from civic_analytics.sources.pages import read_feed
    from pyspark.sql import functions as F

    pages = read_feed(spark, data_dir, "service_requests")
    check = pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies"))
    # the row number is made by the reader, not read
    assert re.search(r"ReadSchema: struct<page_id:bigint(,_tmp_metadata_row_index:bigint)?>", _plan(check))


def test_summary_joins_after_both_aggregates(spark, data_dir):
    summary = marts.city_operations_summary(requests_silver(spark, data_dir), housing_silver(spark, data_dir))
    plan = _plan(summary)
    assert not any(node in plan for node in PYTHON_NODES)
    join = re.search(r"(SortMergeJoin|ShuffledHashJoin|BroadcastHashJoin).*FullOuter", plan)
    assert join, plan
    below = plan[join.end():]
    # both sides are aggregated (partial and final) before they meet
    for fn in ("partial_count(", "functions=[count(", "partial_avg(", "avg("):
        assert fn in below, fn


def test_marts_have_partial_aggregation(spark, data_dir):
    r = requests_silver(spark, data_dir)
    plan = _plan(marts.requests_by_type(r))
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)
