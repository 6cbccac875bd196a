"""Property tests: the tolerant parsers agree with a plain-Python reading on generated text."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from civic_analytics.functions.values import flexible_timestamp, try_decimal_double

ISO = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
US = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")
DECIMAL = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _timestamp(t):
    if re.fullmatch(r"[0-9]+", t):
        n = int(t)
        return datetime(1970, 1, 1) + timedelta(milliseconds=n) if n <= 253402300799999 else None
    m = ISO.match(t)
    if m:
        try:
            return datetime.fromisoformat(f"{m.group(1)} {m.group(2)[:15]}")
        except ValueError:
            return None
    m = US.match(t)
    if m:
        try:
            return datetime(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def _double(t):
    if not DECIMAL.match(t):
        return None
    return float(t.strip())  # overflowing text reads as +-inf, as in SQL engines


moments = st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2099, 12, 31))
epoch_text = moments.map(lambda d: str(int((d - datetime(1970, 1, 1)).total_seconds() * 1000)))
iso_text = st.tuples(moments, st.sampled_from([" ", "T"]), st.sampled_from(["", ".5", ".123", ".123456"]),
                     st.sampled_from(["", "Z", "+05:00", "-0500", "+01"])).map(
    lambda x: x[0].strftime("%Y-%m-%d") + x[1] + x[0].strftime("%H:%M:%S") + x[2] + x[3])
us_text = st.tuples(st.integers(1, 13), st.integers(1, 32), st.integers(1990, 2030)).map(
    lambda x: f"{x[0]:02d}/{x[1]:02d}/{x[2]}")
junk = st.text(alphabet="0123456789-:/ TZ.aN", max_size=24)
timestamp_texts = st.lists(st.one_of(epoch_text, iso_text, us_text, junk), min_size=50, max_size=200)

number_texts = st.lists(st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**9, 10**9).map(str),
    st.text(alphabet="0123456789.-+eE d_", max_size=12),
    st.sampled_from(["9e999", "-9e999", "1e-999", " 7 ", "+.5", "5.", "."]),
), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(texts=timestamp_texts)
def test_flexible_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(flexible_timestamp("t").alias("ts")).collect()]
    assert got == [_timestamp(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(texts=number_texts)
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(try_decimal_double("t").alias("d")).collect()]
    assert got == [_double(t) for t in texts]
