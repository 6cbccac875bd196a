"""Compresses vectors to short codes: per part of a vector, the number of its nearest codebook entry.

Codebooks are learned by rounds of assigning every part to its nearest entry and moving each entry to the
mean of its parts. Most assignments stay the same from one round to the next, and a bound shows it without comparing
a part with all entries: when a part is compared with all of them, the distance to the second nearest is kept,
stamped with the round. Later, no other entry can be nearer than this distance less the way that entry has moved since,
measured straight from where it stood in the stamped round to where it stands now. The codebooks of all rounds are
kept for this; adding up the moves of single rounds would give looser bounds. Only parts whose own entry is
not nearer than the bound are compared with all entries again.

Components are whole numbers, so distances and means are exact and every run gives the same codes, however
the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_analytics.llm.words import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Scaled components are kept within this magnitude, so that no distance exceeds 64 bits.
LARGEST = 2**28
#: Up to this magnitude, distances are exact in floating point.
EXACT_FLOAT = 2**22

STATE = "vectors binary, codes binary, stamps binary, bounds binary, sums binary"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(components: np.ndarray) -> np.ndarray:
    """Whole numbers for floating-point components."""
    return np.clip(np.floor(components.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each part to each entry."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT_FLOAT:
        x, c = parts.astype(float), entries.astype(float)
        return ((x * x).sum(1)[:, None] + (c * c).sum(1)) - 2 * (x @ c.T)
    return np.stack([((parts - entry) ** 2).sum(1) for entry in entries], axis=1)


def _net_moves(history: Sequence[np.ndarray], part: int) -> np.ndarray:
    """For each earlier round and entry, the farthest that any other entry has moved since then."""
    now = history[-1][part].astype(float)
    moves = np.array([np.sqrt(((now - then[part]) ** 2).sum(1)) for then in history])
    if moves.shape[1] == 1:
        return np.zeros_like(moves)
    order = np.argsort(moves, axis=1)
    farthest, second = order[:, -1:], order[:, -2:-1]
    others = np.repeat(np.take_along_axis(moves, farthest, 1), moves.shape[1], axis=1)
    np.put_along_axis(others, farthest, np.take_along_axis(moves, second, 1), 1)
    return others


class Codes:
    """The codes of some vectors (rows, parts, positions), with a stamped bound for each."""

    def __init__(self, vectors: np.ndarray, codes=None, stamps=None, bounds=None):
        shape = vectors.shape[:2]
        self.vectors = vectors
        self.fresh = codes is None
        self.codes = np.zeros(shape, np.uint8) if codes is None else codes.reshape(shape).copy()
        self.stamps = np.zeros(shape, np.uint8) if stamps is None else stamps.reshape(shape).copy()
        self.bounds = np.zeros(shape, np.float32) if bounds is None else bounds.reshape(shape).copy()
        self.compared = 0  # parts compared with all entries

    def assign(self, history: Sequence[np.ndarray]) -> np.ndarray:
        """Give each part the nearest entry of the newest codebook, and return the squared distances."""
        distances = np.empty(self.codes.shape, np.int64)
        for part, entries in enumerate(history[-1]):
            x, code = self.vectors[:, part], self.codes[:, part]
            own = ((x - entries[code]) ** 2).sum(1)
            if self.fresh:
                again = np.arange(len(x))
            else:
                reach = self.bounds[:, part] - _net_moves(history, part)[self.stamps[:, part], code]
                # a margin far above rounding errors keeps the test on the safe side
                again = np.flatnonzero(np.sqrt(own) * (1 + 1e-6) + 1e-3 >= reach)
            self.compared += len(again)
            if len(again):
                found = squared_distances(x[again], entries)
                nearest = found.argmin(1)  # the lowest index among equals
                own[again] = found[np.arange(len(again)), nearest]
                code[again] = nearest
                second = np.partition(found, 1, axis=1)[:, 1] if len(entries) > 1 else np.full(len(again), np.inf)
                self.bounds[again, part] = np.sqrt(second) * (1 - 1e-6)
                self.stamps[again, part] = len(history) - 1
            distances[:, part] = own
        self.fresh = False
        return distances

    def sums(self, entries: int) -> np.ndarray:
        """For each part and entry, the number of its parts and the sums of their components."""
        parts, width = self.vectors.shape[1:]
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for part in range(parts):
            code = self.codes[:, part]
            total[part, :, 0] = np.bincount(code, minlength=entries)
            for k in range(width):
                total[part, :, 1 + k] = np.bincount(code, self.vectors[:, part, k], minlength=entries)
        return total


def _packed(batches: Iterator[pa.RecordBatch], parts: int, kept: list[str]) -> Iterator[tuple[list[pa.Array], Codes]]:
    """The kept columns, as one list each, and the vectors of every batch of rows."""
    for batch in batches:
        if batch.num_rows:
            vectors = scaled(batch.column(0).flatten().to_numpy(zero_copy_only=False)).reshape(batch.num_rows, parts, -1)
            offsets = pa.array([0, batch.num_rows], pa.int32())
            yield [pa.ListArray.from_arrays(offsets, batch.column(name)) for name in kept], Codes(vectors)


def _unpacked(batches: Iterator[pa.RecordBatch], parts: int, width: int, kept: list[str]) -> Iterator[tuple[list[pa.Array], Codes]]:
    """The same from a stored table of packed rows."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
            raw, codes, stamps, bounds = (row.column(name)[0].as_py() for name in ("vectors", "codes", "stamps", "bounds"))
            size = len(raw) // (len(codes) * width)
            vectors = np.frombuffer(raw, f"<i{size}").astype(np.int64).reshape(-1, parts, width)
            state = (np.frombuffer(codes, np.uint8), np.frombuffer(stamps, np.uint8), np.frombuffer(bounds, np.float32))
            yield [row.column(name) for name in kept], Codes(vectors, *state)


def _assign_round(read, history: list[np.ndarray], names: list[str]):
    """Assigns all vectors of a task and ends with a row of the sums that the next codebook needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = history[-1].shape[1]
        total = 0
        for kept, codes in read(batches):
            codes.assign(history)
            total = total + codes.sums(entries)
            small = np.abs(codes.vectors).max() < 2**15
            state = (codes.vectors.astype("<i2" if small else "<i4"), codes.codes, codes.stamps, codes.bounds)
            columns = [pa.array([values.tobytes()], pa.binary()) for values in state]
            yield pa.RecordBatch.from_arrays([*kept, *columns, pa.nulls(1, pa.binary())], names)
        if isinstance(total, np.ndarray):
            empty = [pa.nulls(1, column.type) for column in (*kept, *columns)]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([total.tobytes()], pa.binary())], names)

    return run


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for packed in batch.column(0):
            total = total + np.frombuffer(packed.as_py(), np.int64)
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])


def _moved(book: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The codebook with each used entry at the mean of its parts, rounded down."""
    sums = assigned.where(F.col("sums").isNotNull()).select("sums").mapInArrow(_add_sums, "place long, total long")
    parts, entries, width = book.shape
    total = np.zeros(parts * entries * (1 + width), np.int64)
    for place, value in sums.groupBy("place").agg(F.sum("total")).collect():
        total[place] = value
    total = total.reshape(parts, entries, 1 + width)
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), book)


def compress(rows: DataFrame, vector: str = "embedding", order: str = "vec_id", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes for the vectors of all ``rows``, and the codebooks they refer to.

    Vectors are cut into ``parts`` equal parts, each with a codebook that starts as the parts of the first ``entries``
    (at most 256) vectors by ``order``. After ``rounds`` rounds of assigning and moving, parts are assigned once more.
    Returns the other columns of ``rows`` with ``code`` (binary, a byte per part) and ``error`` (squared distances
    summed over the parts, in scaled units), and the codebooks as an array (part, entry, position).

    Rows whose vector is null, empty or holds anything but finite numbers are left out, and those whose vector
    differs in length from the first by ``order``. That length must be a multiple of ``parts``. With fewer rows than ``entries``
    the codebooks are smaller; without rows they and the result are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    good = rows.where(usable(F.col(vector)))
    first = [row[0] for row in good.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    start = scaled(np.array([v for v in first if len(v) == length], float).reshape(-1, parts, width))
    history = [np.ascontiguousarray(start.transpose(1, 0, 2))]

    others = [field for field in rows.schema if field.name != vector]
    plain = [f"c{i}" for i in range(len(others))]  # so that no name of the table can clash with those used here
    table = good.where(F.size(vector) == length).select(F.col(vector).alias("vector"), *[F.col(f"`{f.name}`").alias(c) for f, c in zip(others, plain)])
    packed = T.StructType([T.StructField(c, T.ArrayType(f.dataType)) for f, c in zip(others, plain)])
    packed = T.StructType([*packed, *T.StructType.fromDDL(STATE)])
    result = T.StructType([*[T.StructField(c, f.dataType) for f, c in zip(others, plain)],
                           T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def read_packed(batches):
        return _packed(batches, parts, plain)

    def read_stored(batches):
        return _unpacked(batches, parts, width, plain)

    read = read_packed
    for _ in range(rounds if first else 0):
        table = stored(table.mapInArrow(_assign_round(read, list(history), packed.names), packed), "vector-codes")
        history.append(_moved(history[-1], table))
        table, read = table.where(F.col("vectors").isNotNull()).drop("sums"), read_stored

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, codes in read(batches):
            error = codes.assign(history).sum(1)
            code = pa.array([c.tobytes() for c in codes.codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*[k.flatten() for k in kept], code, pa.array(error)], result.names)

    done = table.mapInArrow(finish, result)
    return done.select(*[F.col(c).alias(f.name) for f, c in zip(others, plain)], "code", "error"), history[-1]
