"""Column functions: tolerant parsing and wall-clock arithmetic in a zone with daylight saving.

The test session runs in America/Chicago, where 2026-03-08 02:00-03:00 does
not exist as local time; zone-less values there must still come out exact.
"""

from __future__ import annotations

import calendar
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civic_analytics.functions.text import is_blank, kpi_label, matches_category, non_blank, normalize_key
from civic_analytics.functions.values import elapsed_seconds, flexible_timestamp, try_decimal_double, try_number


def _epoch_ms(dt: datetime) -> str:
    return str(calendar.timegm(dt.timetuple()) * 1000 + dt.microsecond // 1000)


@pytest.mark.parametrize("text, expected", [
    (_epoch_ms(datetime(2026, 3, 8, 2, 30, 0, 123000)), datetime(2026, 3, 8, 2, 30, 0, 123000)),
    (_epoch_ms(datetime(2026, 11, 1, 1, 30)), datetime(2026, 11, 1, 1, 30)),
    ("20260501", datetime(1970, 1, 1, 5, 37, 40, 501000)),
    ("2026-03-08T02:30:00.5Z", datetime(2026, 3, 8, 2, 30, 0, 500000)),
    ("2026-02-28 11:03:55", datetime(2026, 2, 28, 11, 3, 55)),
    ("2026-02-28T11:03:55-05:00", datetime(2026, 2, 28, 11, 3, 55)),
    ("05/01/2026", datetime(2026, 5, 1)),
    ("5/1/2026", datetime(2026, 5, 1)),
    ("02/30/2026", None),
    ("2026-02-28", None),
    ("2026-02-28 11:03", None),
    ("N/A", None),
    ("", None),
    ("99999999999999999999", None),
])
def test_flexible_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(flexible_timestamp("t").alias("ts")).first().ts
    assert got == expected


def test_numbers(spark):
    rows = [("40.5",), (" -86.7 ",), ("1e3",), ("n/a",), ("1d",), ("1_000",), ("NaN",), ("",), (None,), ("12.5",)]
    got = spark.createDataFrame(rows, "t string").select(
        try_decimal_double("t").alias("d"), try_number("t").alias("n")).collect()
    assert [r.d for r in got] == [40.5, -86.7, 1000.0, None, None, None, None, None, None, 12.5]
    assert got[-1].n == 13


def test_elapsed_seconds_ignores_daylight_saving(spark):
    df = spark.createDataFrame(
        [("2026-03-05 20:26:44.220", "2026-03-08 02:58:58.763"), ("2026-03-08 01:59:00", "2026-03-08 02:30:00"),
         ("2026-03-09 00:00:00", "2026-03-08 00:00:00")], "a string, b string")
    got = [r.s for r in df.select(elapsed_seconds(F.col("a").cast("timestamp_ntz"),
                                                  F.col("b").cast("timestamp_ntz")).alias("s")).collect()]
    assert got == pytest.approx([196334.543, 1860.0, -86400.0])


def test_text_helpers(spark):
    rows = [(" ardenvale ",), ("Großmoor\t",), ("",), ("  ",), (None,), ("\t",)]
    got = spark.createDataFrame(rows, "c string").select(
        normalize_key("c").alias("k"), is_blank("c").alias("b"), non_blank("c").alias("nb")).collect()
    assert [r.k for r in got] == ["ARDENVALE", "GROSSMOOR\t", "", "", None, "\t"]
    assert [r.b for r in got] == [False, False, True, True, True, False]
    assert [r.nb for r in got] == [True, True, False, False, False, True]
    cats = spark.createDataFrame([("property violation - junk",), (" Property Violations",), ("Noise",), (None,)],
                                 "c string").select(matches_category("c").alias("m")).collect()
    assert [r.m for r in cats] == [True, True, False, None]
    labels = spark.createDataFrame([(2.5, 1234567.0)], "a double, b double").select(
        kpi_label("a").alias("a"), kpi_label("b", currency=True).alias("b")).first()
    assert (labels.a, labels.b) == ("2", "$1,234,567")
