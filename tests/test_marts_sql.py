"""Jobs over the page tables must equal the plain-SQL statements run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from civic_analytics import jobs
from civic_analytics.plans.marts_sql import STATEMENTS

TABLES = ["request_pages", "parcel_pages", "facility_pages", "feed_endpoints"]


def _duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    con = _duck(data_dir)
    rel = con.sql(STATEMENTS[name])
    expected = _rows(rel.fetchall())
    got_df = getattr(jobs, name)(spark, data_dir).select(*rel.columns)
    got = _rows([tuple(r) for r in got_df.collect()])
    assert got == expected
