"""The ordered scan must equal a plain per-key walk, however rows are split."""

from __future__ import annotations

import random

import pytest

from civic_analytics.operators.sequence import sequence_scan


def brute_force(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: r[1])
        run = 0
        prev = None
        for i, r in enumerate(items):
            run += 1 if r[3] else 0
            out[(key, r[1])] = (i == 0, prev, run)
            prev = r[2]
    return out


def test_sequence_scan_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # one hot key holding about a third of all rows, plus many small keys
    for i in range(600):
        rows.append(("hot", i, rng.choice(["a", "b", None]), rng.random() < 0.3))
    for k in range(300):
        for i in range(rng.randint(1, 5)):
            rows.append((f"k{k:03d}", i, rng.choice(["a", "b"]), rng.random() < 0.5))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, seq int, status string, flag boolean")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sequence_scan(df, ["key"], ["seq"], lag=["status"], running="flag", partitions=13).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["is_first"], r["prev_status"], r["running_count"]) == expected[(r["key"], r["seq"])], r


def test_sequence_scan_single_partition_and_empty(spark):
    df = spark.createDataFrame([("x", 1, "a", True), ("x", 2, "a", False), ("y", 1, "b", True)],
                               "key string, seq int, status string, flag boolean")
    got = {(r["key"], r["seq"]): r for r in sequence_scan(df, ["key"], ["seq"], ["status"], "flag", partitions=1).collect()}
    assert got[("x", 1)]["is_first"] and got[("x", 1)]["prev_status"] is None
    assert not got[("x", 2)]["is_first"] and got[("x", 2)]["prev_status"] == "a"
    assert got[("x", 2)]["running_count"] == 1 and got[("y", 1)]["running_count"] == 1
    empty = df.where("false")
    assert sequence_scan(empty, ["key"], ["seq"], ["status"], "flag").count() == 0


def _segments_brute(rows, gap=None):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: r[1])
        seg, prev = 0, None
        for i, r in enumerate(items):
            if gap is None:
                boundary = i == 0 or r[2] != prev[2]
            else:
                boundary = i == 0 or (r[3] - prev[3]).total_seconds() > gap
            seg += 1 if boundary else 0
            out[(key, r[1])] = (boundary, seg)
            prev = r
    return out


@pytest.mark.parametrize("gap", [None, 3600.0])
def test_sequence_segments_match_brute_force(spark, gap):
    from datetime import datetime, timedelta

    from civic_analytics.operators.sequence import sequence_segments

    rng = random.Random(11)
    rows = []
    t0 = datetime(2026, 3, 8, 0, 0)
    for i in range(500):  # one hot key with long runs
        rows.append(("hot", i, rng.choice(["a", "a", "a", "b", None]), t0 + timedelta(minutes=rng.choice([10, 30, 90]) * i)))
    for k in range(200):
        for i in range(rng.randint(1, 6)):
            rows.append((f"k{k:03d}", i, rng.choice(["a", "b"]), t0 + timedelta(hours=rng.choice([0.5, 2]) * i)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, seq int, status string, ts timestamp_ntz")
    col = "status" if gap is None else "ts"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        got = sequence_segments(df, ["key"], ["seq"], col, gap_seconds=gap, partitions=17).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = _segments_brute(rows, gap)
    assert len(got) == len(rows)
    for r in got:
        assert (r["is_boundary"], r["segment"]) == expected[(r["key"], r["seq"])], r
