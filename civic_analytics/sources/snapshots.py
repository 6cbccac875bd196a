"""Snapshot files: land accepted pages as JSON documents and load them back.

Landing writes one file per accepted page, named
``<dataset>/<dataset>_<yyyyMMdd_HHmmss>_<page_id>.json`` after its fetch
time. Executors write their own rows, a few at a time, each file first under
a temporary name and then moved into place, and a file that already exists
is never touched: a rerun or a retried task after a lost executor writes no
second copy and changes nothing. Loading reads every file of a dataset as
one whole document, checks it parses as JSON (a bad file stops the load)
and keeps the text as written, so key order survives.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_analytics.plans.silver import snapshot_file_name

LANDED_SCHEMA = "dataset string, page_id long, source_file_name string, written boolean"


@lru_cache(maxsize=8)
def arrow_filesystem(root: str):
    """Arrow's file system and the folder in it; Arrow knows the stores that Spark calls s3a as s3."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1) if root.startswith("s3a://") else root)


def _writer(root: str):
    def write(name: str, body: str) -> bool:
        from pyarrow import fs as pafs

        filesystem, base = arrow_filesystem(root)
        target = f"{base.rstrip('/')}/{name}"
        if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
            return False
        folder = target.rsplit("/", 1)[0]
        filesystem.create_dir(folder, recursive=True)
        temp = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp) as out:
            out.write(body.encode("utf-8"))
        filesystem.move(temp, target)
        return True

    return write


def land_snapshots(accepted: DataFrame, root: str) -> DataFrame:
    """Write each accepted page under ``root`` and return what was landed.

    ``accepted`` holds ``dataset, page_id, fetched_at, body`` with one row per
    page. Returns ``dataset, page_id, source_file_name, written`` where
    ``written`` is false for files kept from an earlier run. The returned
    DataFrame performs the writes when it is computed; callers store or
    collect it once.
    """
    named = accepted.select(
        "dataset", "page_id", snapshot_file_name("dataset", "fetched_at", "page_id").alias("source_file_name"),
        "body",
    )
    # Plain Python functions get a hundred rows at a time; Arrow batches would hold thousands of bodies.
    write = F.udf(_writer(root), "boolean", useArrow=False).asNondeterministic()
    landed = named.select("dataset", "page_id", "source_file_name", write("source_file_name", "body").alias("written"))
    return landed.where(F.col("written").isNotNull())  # so that files are written whatever columns are read


def load_raw_snapshots(spark: SparkSession, root: str, dataset: str,
                       loaded_at: Column | None = None) -> DataFrame:
    """Raw table of one dataset: one row per landed file.

    ``dataset, source_file_name, raw_data`` (text as landed), ``document``
    (VARIANT, schema left open) and ``loaded_at`` (one time for the run).
    A file that is not valid JSON makes the load fail when it runs.
    """
    base = root.rstrip("/")
    files = spark.read.text(f"{base}/{dataset}", wholetext=True).select(
        F.col("value").alias("raw_data"), F.col("_metadata.file_path").alias("_path")
    )
    if loaded_at is None:
        loaded_at = F.localtimestamp()
    marker = f"/{dataset}/"
    relative = F.concat(F.lit(dataset + "/"), F.substring_index(F.col("_path"), marker, -1))
    return files.select(
        F.lit(dataset).alias("dataset"),
        relative.alias("source_file_name"),
        "raw_data",
        F.parse_json("raw_data").alias("document"),
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
    )
