"""Grouping, merging, ranking and labelling operators over DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, keys, name: str = "total") -> DataFrame:
    """``COUNT(*)`` per group; partial aggregation collapses hot keys map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "record_count") -> DataFrame:
    """Ungrouped ``COUNT(*)`` as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def where_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact match on ``col``; ``None`` means no filter."""
    return df if value is None else df.where(F.col(col) == F.lit(value))


def drop_null_keys(df: DataFrame, col: str) -> DataFrame:
    """Remove rows whose key is NULL."""
    return df.where(F.col(col).isNotNull())


def sort_by(df: DataFrame, col: str, descending: bool = True) -> DataFrame:
    """One-key sort; NULLs first when descending, last when ascending."""
    c = F.col(col)
    return df.orderBy(c.desc_nulls_first() if descending else c.asc_nulls_last())


def sort_by_keys(df: DataFrame, keys, measure: str) -> DataFrame:
    """Keys ascending, then the measure descending."""
    return df.orderBy(*[F.col(k).asc() for k in keys], F.col(measure).desc())


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (an unordered ``LIMIT``), for previews."""
    return df.limit(n)


def sum_by(df: DataFrame, keys, measure: str, name: str | None = None) -> DataFrame:
    """Re-aggregate a stored measure per group."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name or measure))


def outer_merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join of two pre-aggregated tables; the key is coalesced."""
    return left.join(right, key, "full")


def zero_fill(df: DataFrame, cols) -> DataFrame:
    """``COALESCE(x, 0)`` on the given measures."""
    return df.fillna(0, subset=list(cols))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """``ORDER BY ... LIMIT k``; planned as a per-partition top-k then a merge.

    Callers pass a total order (ties broken on the key) so the row set is fixed.
    """
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1..n rank without gaps for a small, already aggregated table.

    A global window sorts in one task, so use it only on gold tables whose
    row count is bounded by a dimension (cities, types), never on facts.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def grand_totals(df: DataFrame, sums, means) -> DataFrame:
    """One row: column sums (0 when empty) and plain means (0 when empty)."""
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums]
    aggs += [F.coalesce(F.avg(c), F.lit(0.0)).cast("double").alias(c) for c in means]
    return df.agg(*aggs)


def labelled_counts(tables: dict[str, DataFrame], label: str = "table_name",
                    measure: str = "record_count") -> DataFrame:
    """``label, measure`` rows, one ungrouped count per named table."""
    parts = [
        row_count(t, measure).select(F.lit(name).alias(label), measure)
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def null_failures(df: DataFrame, table_name: str, cols) -> DataFrame:
    """Not-null test of several columns in one pass over a table.

    ``table_name, column_name, failures, passed`` with one row per column.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
        ).alias("t")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "t.column_name",
        "t.failures",
        (F.col("t.failures") == 0).alias("passed"),
    )
