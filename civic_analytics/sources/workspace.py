"""Where jobs keep what they store: the cluster's shared checkpoint folder.

Jobs that publish tables, land snapshot files or keep restart state write
under the folder the cluster names in ``spark.checkpoint.dir``. A session
without that setting gets a fresh folder of its own if it runs on one machine, and an error on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's stored state."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="civic-run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root, for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reused(df):
    """Materialize ``df`` once when several outputs read it.

    A reliable checkpoint in the shared work folder: later reads scan the
    written rows instead of parsing the page bodies again, and the rows
    survive the loss of an executor.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
