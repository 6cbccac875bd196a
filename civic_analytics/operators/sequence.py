"""Ordered scans within keys that stay balanced when one key is huge.

``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the data becomes one giant task. ``sequence_scan``
instead range-partitions on ``(key, order)``: a hot key's rows are cut into
many partitions by the sampled range bounds. Each partition is scanned in
order with pandas (previous-row values and running counts within the key),
and the few rows at the head of each partition are then corrected from a
summary of the partitions before it. That summary has one row per
partition, so its size is bounded by the partition count, not the data.
The scanned partitions are checkpointed once so that the summary and the
correction read identical partitions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.sources.workspace import reused, work_root

_PART = "_seq_part"


def _local_scan(keys, lag, running):
    """Scan one sorted partition, batch by batch, carrying the last row over."""

    def scan(batches):
        carried = None  # last input row of the previous batch of this partition
        carried_run = 0
        head_open = True
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            has_prev = carried is not None
            ext = pd.concat([carried, pdf], ignore_index=True) if has_prev else pdf
            same = pd.Series(True, index=ext.index)
            for k in keys:
                same &= ext[k].eq(ext[k].shift(1))
            same.iloc[0] = False
            off = 1 if has_prev else 0
            out = pdf.copy()
            out["_seq_same"] = same.iloc[off:].to_numpy()
            for c in lag:
                out[f"prev_{c}"] = ext[c].shift(1).where(same).iloc[off:].to_numpy()
            if running:
                ind = ext[running].fillna(False).astype("int64")
                if has_prev:
                    ind.iloc[0] = carried_run
                seg = (~same).cumsum()
                out["_seq_run"] = ind.groupby(seg).cumsum().iloc[off:].to_numpy()
            first = np.zeros(len(pdf), dtype=bool)
            if not has_prev:
                first[0] = True
            out["_seq_first"] = first
            change = (~out["_seq_same"].to_numpy()) & ~first
            if head_open:
                head = np.cumsum(change) == 0
                head_open = not change.any()
            else:
                head = np.zeros(len(pdf), dtype=bool)
            out["_seq_head"] = head
            carried = pdf.iloc[[-1]]
            if running:
                carried_run = int(out["_seq_run"].iloc[-1])
            yield out

    return scan


def sequence_scan(df: DataFrame, keys: list[str], order: list[str], lag: list[str] = (),
                  running: str | None = None, partitions: int | None = None) -> DataFrame:
    """Scan rows of each key in ``order`` without a per-key task.

    Adds ``is_first`` (first row of its key), ``prev_<c>`` for each column in
    ``lag`` (value of the previous row of the same key, NULL for the first),
    and, with ``running`` (a boolean or whole-number column), ``running_count``: its sum
    over the rows up to and including this one, within the key; a true value counts 1.
    Keys must not be NULL. Rows come back range-partitioned by key and order.
    """
    spark = df.sparkSession
    lag = list(lag)
    n = partitions or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_rows = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn(_PART, F.spark_partition_id())
    )
    fields = list(sorted_rows.schema.fields)
    by_name = {f.name: f for f in fields}
    extra = [T.StructField("_seq_same", T.BooleanType())]
    extra += [T.StructField(f"prev_{c}", by_name[c].dataType) for c in lag]
    if running:
        extra.append(T.StructField("_seq_run", T.LongType()))
    extra += [T.StructField("_seq_first", T.BooleanType()), T.StructField("_seq_head", T.BooleanType())]
    schema = T.StructType(fields + extra)
    # Both the partition summary and the row fix-up must see the very same
    # partitions. Range bounds are sampled per execution, so the scanned rows
    # are written once with a reliable checkpoint (the shared checkpoint
    # folder) and both branches read that.
    work_root(spark)
    local = sorted_rows.mapInPandas(_local_scan(keys, lag, running), schema).checkpoint(eager=True)

    # One row per non-empty partition: its last row (key, lag values, running count).
    last_cols = [*keys, *lag] + (["_seq_run"] if running else [])
    tails = local.groupBy(_PART).agg(
        F.max_by(F.struct(*[F.col(c) for c in last_cols]), F.struct(*[F.col(c) for c in [*keys, *order]])).alias("t")
    ).select(_PART, *[F.col(f"t.{c}").alias(f"_tail_{c}") for c in last_cols])
    by_part = Window.orderBy(_PART)
    carry_cols = [F.lag(f"_tail_{c}").over(by_part).alias(f"_carry_{c}") for c in [*keys, *lag]]
    carry = tails.select(_PART, *carry_cols, *[F.col(f"_tail_{k}") for k in keys],
                         *([F.col("_tail__seq_run")] if running else []))
    if running:
        # running count carried into a partition: the sum over earlier
        # partitions whose last key is the key the previous partition ended on
        same_key = Window.partitionBy(*[f"_tail_{k}" for k in keys]).orderBy(_PART)
        carry = carry.withColumn(
            "_cum", F.sum("_tail__seq_run").over(same_key.rowsBetween(Window.unboundedPreceding, 0))
        )
        prev_key_cum = F.lag("_cum").over(by_part)
        carry = carry.withColumn("_carry_run", prev_key_cum)
    carry = carry.select(_PART, *[f"_carry_{c}" for c in [*keys, *lag]],
                         *(["_carry_run"] if running else []))

    joined = local.join(F.broadcast(carry), _PART, "left")
    continues = F.lit(True)
    for k in keys:
        continues = continues & F.col(k).eqNullSafe(F.col(f"_carry_{k}"))
    continues = F.col("_seq_head") & continues
    first_row_continues = F.col("_seq_first") & continues
    out = joined.withColumn(
        "is_first", ~F.col("_seq_same") & ~first_row_continues
    )
    for c in lag:
        out = out.withColumn(
            f"prev_{c}", F.when(first_row_continues, F.col(f"_carry_{c}")).otherwise(F.col(f"prev_{c}"))
        )
    if running:
        out = out.withColumn(
            "running_count",
            F.col("_seq_run") + F.when(continues, F.coalesce(F.col("_carry_run"), F.lit(0))).otherwise(0),
        )
    drop = [c for c in out.columns if c.startswith("_seq_") or c.startswith("_carry_")]
    return out.drop(*drop)


def _segment_scan(keys, col, gap_seconds):
    """Per partition: boundary flags (value change or gap) and segment numbers within keys."""

    def boundary(prev, cur):
        if gap_seconds is None:
            both_null = prev.isna() & cur.isna()
            return ~(both_null | (prev == cur))
        if pd.api.types.is_numeric_dtype(cur):
            return cur - prev > gap_seconds * 1e6
        return (cur - prev).dt.total_seconds() > gap_seconds

    def scan(batches):
        carried = None  # last input row of the previous batch of this partition
        carried_seg = 0
        head_open = True
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            has_prev = carried is not None
            ext = pd.concat([carried, pdf], ignore_index=True) if has_prev else pdf
            same = pd.Series(True, index=ext.index)
            for k in keys:
                same &= ext[k].eq(ext[k].shift(1))
            same.iloc[0] = False
            flag = (~same) | (same & boundary(ext[col].shift(1), ext[col]).fillna(False).astype(bool))
            counts = flag.astype("int64")
            if has_prev:
                counts.iloc[0] = carried_seg
            seg = counts.groupby((~same).cumsum()).cumsum()
            off = 1 if has_prev else 0
            out = pdf.copy()
            out["_seq_same"] = same.iloc[off:].to_numpy()
            out["_seq_flag"] = flag.iloc[off:].to_numpy()
            out["_seq_run"] = seg.iloc[off:].to_numpy()
            first = np.zeros(len(pdf), dtype=bool)
            if not has_prev:
                first[0] = True
            out["_seq_first"] = first
            change = (~out["_seq_same"].to_numpy()) & ~first
            if head_open:
                head = np.cumsum(change) == 0
                head_open = not change.any()
            else:
                head = np.zeros(len(pdf), dtype=bool)
            out["_seq_head"] = head
            carried = pdf.iloc[[-1]]
            carried_seg = int(out["_seq_run"].iloc[-1])
            yield out

    return scan


def sequence_segments(df: DataFrame, keys: list[str], order: list[str], col: str,
                      gap_seconds: float | None = None, partitions: int | None = None) -> DataFrame:
    """Number the segments of each key's ordered rows in one balanced pass.

    A segment starts at the first row of a key and wherever ``col`` differs
    from the previous row's (NULL equal to NULL), or, with ``gap_seconds``,
    wherever ``col`` (a TIMESTAMP_NTZ, or whole microseconds, which have no
    range of years) is more than that many seconds after the previous row's. Adds ``is_boundary`` (the row starts a segment) and
    ``segment`` (1, 2, ... within the key). Rows are range-partitioned on
    ``(key, order)`` as in ``sequence_scan``; rows at the head of a partition
    are corrected from a per-partition summary. ``order`` must be total.
    """
    from civic_analytics.functions.values import elapsed_seconds

    spark = df.sparkSession
    n = partitions or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_rows = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn(_PART, F.spark_partition_id())
    )
    extra = [
        T.StructField("_seq_same", T.BooleanType()),
        T.StructField("_seq_flag", T.BooleanType()),
        T.StructField("_seq_run", T.LongType()),
        T.StructField("_seq_first", T.BooleanType()),
        T.StructField("_seq_head", T.BooleanType()),
    ]
    schema = T.StructType(list(sorted_rows.schema.fields) + extra)
    work_root(spark)
    local = sorted_rows.mapInPandas(_segment_scan(keys, col, gap_seconds), schema).checkpoint(eager=True)

    def changed(prev, cur):
        if gap_seconds is None:
            return ~cur.eqNullSafe(prev)
        in_micros = isinstance(df.schema[col].dataType, T.LongType)
        seconds = (cur - prev) / 1e6 if in_micros else elapsed_seconds(prev, cur)
        return F.coalesce(seconds > F.lit(float(gap_seconds)), F.lit(False))

    # One row per non-empty partition: its first and last rows. Each
    # partition counted its first row as a segment start; when that row in
    # fact continues the previous partition's segment, the counts it passes
    # on are one too high.
    ordered = F.struct(*[F.col(c) for c in [*keys, *order]])
    edge_cols = [*keys, col]
    parts = local.groupBy(_PART).agg(
        F.min_by(F.struct(*[F.col(c) for c in edge_cols]), ordered).alias("f"),
        F.max_by(F.struct(*[F.col(c) for c in [*edge_cols, "_seq_run"]]), ordered).alias("t"),
    ).select(
        _PART,
        *[F.col(f"f.{c}").alias(f"_first_{c}") for c in edge_cols],
        *[F.col(f"t.{c}").alias(f"_tail_{c}") for c in [*edge_cols, "_seq_run"]],
    )
    by_part = Window.orderBy(_PART)
    for c in edge_cols:
        parts = parts.withColumn(f"_carry_{c}", F.lag(f"_tail_{c}").over(by_part))
    cont = F.lit(True)
    for k in keys:
        cont = cont & F.col(f"_first_{k}").eqNullSafe(F.col(f"_carry_{k}"))
    single_key = F.lit(True)
    for k in keys:
        single_key = single_key & F.col(f"_first_{k}").eqNullSafe(F.col(f"_tail_{k}"))
    parts = parts.withColumn("_cont", cont).withColumn(
        "_first_true", changed(F.col(f"_carry_{col}"), F.col(f"_first_{col}")))
    overcount = F.when(F.col("_cont") & ~F.col("_first_true") & single_key, F.lit(1)).otherwise(F.lit(0))
    same_key = Window.partitionBy(*[f"_tail_{k}" for k in keys]).orderBy(_PART)
    parts = parts.withColumn(
        "_cum", F.sum(F.col("_tail__seq_run") - overcount).over(same_key.rowsBetween(Window.unboundedPreceding, 0)))
    carry = parts.select(
        _PART, *[f"_carry_{k}" for k in keys], "_first_true",
        F.lag("_cum").over(by_part).alias("_carry_run"),
    )

    joined = local.join(F.broadcast(carry), _PART, "left")
    continues = F.col("_seq_head")
    for k in keys:
        continues = continues & F.col(k).eqNullSafe(F.col(f"_carry_{k}"))
    adjust = F.coalesce(F.col("_carry_run"), F.lit(0)) - F.when(F.col("_first_true"), F.lit(0)).otherwise(F.lit(1))
    out = joined.withColumn(
        "is_boundary",
        F.when(F.col("_seq_first") & continues, F.col("_first_true")).otherwise(F.col("_seq_flag")),
    ).withColumn("segment", F.col("_seq_run") + F.when(continues, adjust).otherwise(F.lit(0)))
    drop = [c for c in out.columns if c.startswith("_seq_") or c.startswith("_carry_") or c == "_first_true"]
    return out.drop(*drop)


def carry_forward(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the latest value of ``value`` that is not NULL, up to and including each row of its key.

    Rows are range-partitioned on ``(key, order)``, so the rows of a hot key are split over many tasks. Each
    partition is filled on its own; what its first key carries over from the partitions before comes from a
    summary of one row per partition. ``order`` must be total, and keys must not be NULL.
    """
    spark = df.sparkSession
    n = partitions or max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # range bounds are sampled per execution, and two branches must see the same partitions
    split = reused(df.repartitionByRange(n, *keys, *order).withColumn(_PART, F.spark_partition_id()))
    so_far = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = split.withColumn(name, F.last(value, ignorenulls=True).over(so_far))

    ordered = F.struct(*keys, *order)
    tails = split.groupBy(_PART).agg(F.max(F.struct(*keys)).alias("_tail"))
    values = split.join(F.broadcast(tails), _PART).where(F.struct(*keys) == F.col("_tail")).where(F.col(value).isNotNull())
    last = values.groupBy(_PART).agg(F.max_by(value, ordered).alias("_value"))
    by_part = Window.orderBy(_PART)
    same_key = Window.partitionBy("_tail").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    carry = (
        tails.join(last, _PART, "left").withColumn("_value", F.last("_value", ignorenulls=True).over(same_key))
        .select(_PART, F.lag("_tail").over(by_part).alias("_carry_key"), F.lag("_value").over(by_part).alias("_carry"))
    )
    continued = F.when(F.struct(*keys) == F.col("_carry_key"), F.col("_carry"))
    return filled.join(F.broadcast(carry), _PART, "left").withColumn(name, F.coalesce(name, continued)).drop(
        _PART, "_carry_key", "_carry")


def exact_medians(df: DataFrame, keys: list[str], value: str, count: str, partitions: int | None = None) -> DataFrame:
    """The exact median of each key, as ``keys, median``, without gathering a key in one task.

    ``df`` holds each distinct ``value`` of a key once, with the number of rows that have it in ``count``. The values
    are put in order by ``sequence_scan``; with an even number of rows the median is the mean of the middle two.
    """
    totals = df.groupBy(*keys).agg(F.sum(count).alias("_rows"))
    placed = sequence_scan(df.select(*keys, value, count), keys, [value], running=count, partitions=partitions)
    lower, upper = F.floor((F.col("_rows") + 1) / 2), F.floor(F.col("_rows") / 2) + 1

    def at(place):
        reached = (F.col("running_count") >= place) & (F.col("running_count") - F.col(count) < place)
        return F.max(F.when(reached, F.col(value)))

    return placed.join(totals, keys).groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias("median"))
