"""Removes passages that a document with a smaller id already holds.

A passage counts when ``WINDOW`` consecutive words of it are the same. Every
document is a reference for all later ones, so the references are not held in
memory: windows meet through their hashes in Spark's own joins.

1. From each window one short run of words is chosen by its hash, the same run
   wherever the window stands. Only runs found in several documents can lie
   in a repeated window, and neighbouring windows mostly share their run.
2. For windows around such runs, Spark finds the smallest document id.
3. Words under a window that starts in a smaller document are removed.

Equal windows are combined before they are shuffled, so that a passage in a
third of all documents is no burden to any single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.words import Words, hashed_words, run_hashes, stored

WINDOW = 50
#: Length of the runs that are looked up first.
RUN = 25


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the hash of the run chosen from it."""
    last = len(words.hashes) - WINDOW
    if last < 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = np.arange(len(words.hashes) - RUN + 1)
    hashes = run_hashes(words.hashes, runs, runs + RUN)
    chosen = hashes[:last + 1].copy()
    for k in range(1, WINDOW - RUN + 1):
        np.minimum(chosen, hashes[k:last + 1 + k], out=chosen)
    rows = words.of_rows()
    starts = np.flatnonzero(rows[:last + 1] == rows[WINDOW - 1:])  # windows end with their document
    return starts, chosen[starts].view(np.int64)


def _chosen_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for words in hashed_words(batch["text"]):
            starts, runs = _windows(words)
            doc_ids = ids[words.first + words.of_rows()[starts]]
            new = np.ones(len(starts), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (doc_ids[1:] != doc_ids[:-1])
            yield pa.record_batch({"run": runs[new], "doc_id": doc_ids[new]})


def _windows_to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        shared = batch["runs"]
        for words in hashed_words(batch["text"]):
            starts, runs = _windows(words)
            rows = words.of_rows()[starts]
            edges = np.searchsorted(rows, np.arange(len(words.edges)))
            wanted = np.zeros(len(starts), bool)
            for k in np.flatnonzero(np.diff(edges)):
                own = slice(edges[k], edges[k + 1])
                wanted[own] = np.isin(runs[own], shared[int(words.first + k)].values.to_numpy())
            starts, rows = starts[wanted], rows[wanted]
            yield pa.record_batch({
                "window": run_hashes(words.hashes, starts, starts + WINDOW).view(np.int64),
                "doc_id": ids[words.first + rows],
                "start": (starts - words.edges[rows]).astype(np.int32),
            })


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for words in hashed_words(batch["text"]):
            for k in range(len(words.edges) - 1):
                row = words.first + k
                first, count = int(words.edges[k]), int(words.edges[k + 1] - words.edges[k])
                repeated = batch["starts"][row]
                n_words.append(count)
                if not repeated.is_valid:
                    texts.append(batch["text"][row].as_py())
                    n_removed.append(0)
                    continue
                change = np.zeros(count + WINDOW + 1, np.int32)
                starts = repeated.values.to_numpy()
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW, -1)
                kept = np.zeros(count + 2, np.int8)
                kept[1:-1] = np.cumsum(change)[:count] == 0
                begins, ends = np.flatnonzero(np.diff(kept) == 1), np.flatnonzero(np.diff(kept) == -1) - 1
                parts = [
                    words.data[words.starts[first + a]:words.stops[first + b]].tobytes().decode()
                    for a, b in zip(begins, ends)
                ]
                texts.append("\n".join(parts))
                n_removed.append(count - int(kept.sum()))
        changed = {
            "text": pa.array(texts, pa.string()),
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
        }
        rest = {name: batch[name] for name in batch.schema.names if name not in changed and name != "starts"}
        yield pa.record_batch(rest | changed)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its remaining ``text``, ``n_words`` before and ``n_removed``.

    Words are what stands between ASCII white space. Texts that lose nothing stay
    as they are, null ones included; elsewhere the remaining passages keep their
    white space and are joined by a line end. Windows are judged on the input, not
    on what is left. Rows that repeat an id are treated as copies of one document
    and never as references for each other. Columns named ``n_words``,
    ``n_removed`` or ``starts`` in ``docs`` are replaced or dropped.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    runs = stored(texts.mapInArrow(_chosen_runs, "run long, doc_id long"), "text-runs")
    shared = (
        runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where(F.col("low") < F.col("high")).select("run")
    )
    suspects = runs.join(shared, "run").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    windows = stored(
        texts.join(suspects, "doc_id").mapInArrow(_windows_to_compare, "window long, doc_id long, start int"),
        "text-windows",
    )
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    repeated = (
        windows.join(earliest, "window").where(F.col("earliest") < F.col("doc_id"))
        .groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    )
    whole = docs.drop("n_words", "n_removed", "starts").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    # the schema lists columns in the order in which the function returns them
    result = whole.drop("text").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    return whole.join(repeated, "doc_id", "left").mapInArrow(_without_repeats, result)
