"""Stored tables: whole replacements, appended batches and merged state.

Parquet folders on any Hadoop-compatible path. Every table is a log of runs (``TableLog``).
A run is written to a folder of its own that no earlier write has used, and counts only once its name stands in the
log, after all its parts are complete. Nothing is overwritten or deleted, so a job stopped
at any step leaves the table as it was, and readers keep the files they started with.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


def publish(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return what is stored there."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """``CREATE OR REPLACE TABLE``: make ``df`` the content of the table at ``path``."""
    TableLog(df.sparkSession, path).replace({"rows": df})


def write_tables(tables: dict[str, DataFrame], parallel: int = 4) -> None:
    """Replace several independent tables, submitting their jobs concurrently.

    Spark runs jobs from different threads side by side, so small writes
    overlap instead of queueing; any failure is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = [pool.submit(replace_table, df, path) for path, df in tables.items()]
    for f in futures:
        f.result()


def read_table(spark: SparkSession, path: str, columns=None, schema=None) -> DataFrame:
    """The current content of a table, optionally with a column list (pruned at the scan).

    With the ``schema`` it was written with, no job is spent reading file
    footers to infer it.
    """
    df = TableLog(spark, path).read("rows", schema)
    if df is None:
        raise FileNotFoundError(f"no table is stored at {path}")
    return df.select(*columns) if columns else df


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p, _ = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class Run(NamedTuple):
    """A committed folder and the writes, by number, whose content it holds."""

    first: int
    last: int
    folder: str


class TableLog:
    """A table of named parts that change together, as a log of runs under ``path``.

    ``append`` adds a run, ``replace`` adds one that takes the place of all before it, and ``compact`` one
    that takes the place of several small ones. Run folders are called ``run=<first>-<last>-<id>``; the empty file
    of the same name in ``_log`` commits them. Where runs overlap, the wider one is read.

    One writer at a time may change a table; any number may read it meanwhile. Folders that
    are no longer read stay until the storage's own retention removes them.
    """

    #: So many runs of about equal size are merged into one.
    FAN_IN = 8

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> list[Run]:
        """The runs that make up the table, oldest first."""
        named = (re.fullmatch(r"run=(\d+)-(\d+)-\w+", name) for name in list_children(self.spark, f"{self.path}/_log"))
        committed = [Run(int(m[1]), int(m[2]), m[0]) for m in named if m]
        live: list[Run] = []
        for run in sorted(committed, key=lambda r: (-r.last, r.first, r.folder)):
            if not live or run.last < live[-1].first:
                live.append(run)
        return live[::-1]

    def _next(self) -> int:
        runs = self.runs()
        return runs[-1].last + 1 if runs else 1

    def _commit(self, first: int, last: int, parts: dict[str, DataFrame]) -> None:
        folder = f"run={first}-{last}-{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.parquet(f"{self.path}/{folder}/{name}")
        fs, marker, _ = _hadoop_fs(self.spark, f"{self.path}/_log/{folder}")
        fs.create(marker, False).close()

    def append(self, parts: dict[str, DataFrame]) -> None:
        """Add rows to the parts."""
        n = self._next()
        self._commit(n, n, parts)

    def replace(self, parts: dict[str, DataFrame]) -> None:
        """Make these the whole content of the parts."""
        self._commit(1, self._next(), parts)

    def _read(self, runs: list[Run], part: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.path}/{run.folder}/{part}" for run in runs])

    def read(self, part: str, schema=None) -> DataFrame | None:
        """The rows of a part over all runs; without any run an empty table of the ``schema``, or None."""
        runs = self.runs()
        if runs:
            return self._read(runs, part, schema)
        return None if schema is None else self.spark.createDataFrame([], schema)

    def compact(self, merges: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Merge the newest runs where ``FAN_IN`` of about equal size have come together.

        ``merges`` says for every part how the rows of several runs become one run. Each row is
        rewritten once per power of ``FAN_IN`` of batches, so a batch costs little more than itself.
        """
        while True:
            runs = self.runs()
            size = 1
            while runs and runs[-1].last - runs[-1].first + 1 >= size * self.FAN_IN:
                size *= self.FAN_IN
            alike = 0
            while alike < len(runs) and runs[-1 - alike].last - runs[-1 - alike].first + 1 < size * self.FAN_IN:
                alike += 1
            if alike < self.FAN_IN:
                return
            some = runs[-alike:]
            self._commit(some[0].first, some[-1].last, {part: merge(self._read(some, part)) for part, merge in merges.items()})
