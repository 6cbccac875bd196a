"""Words of many texts as arrays of 64-bit hashes, and tables stored between steps."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civic_analytics.sources.tables import publish
from civic_analytics.sources.workspace import fresh_dir

#: Bytes of text hashed at once, unless one text alone is longer.
GROUP_BYTES = 4_000_000
#: True for every byte that is part of a word: all but the ASCII white space.
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_powers = {_MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64."""
    known = _powers[base]
    if len(known) < count:
        factors = np.full(2 * count, base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole width."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:stop]`` of 64-bit values that depends on their order."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_MULTIPLIER, len(values)), out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """The words of consecutive rows: those of row ``first + k`` are ``edges[k]:edges[k + 1]``."""

    first: int
    hashes: np.ndarray
    edges: np.ndarray
    starts: np.ndarray  # of each word in ``data``
    stops: np.ndarray
    data: np.ndarray

    def of_rows(self) -> np.ndarray:
        """For each word, the row that holds it, counted from ``first``."""
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def hashed_words(texts: pa.Array, lower: bool = False, in_word: np.ndarray = IN_WORD, group_bytes: int = GROUP_BYTES) -> Iterator[Words]:
    """Hashes of the words of each text, some rows at a time; null texts have no words.

    ``in_word`` says for each of the 256 bytes whether it is part of a word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    everything = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + group_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        data = everything[offsets[row]:offsets[stop]]
        if lower:
            data = LOWER[data]
        edges = offsets[row:stop + 1] - offsets[row]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = in_word[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]  # words end with their row
        begins[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = run_hashes(_BYTE_VALUES[data], starts, stops)
        yield Words(row, hashes, np.searchsorted(starts, edges), starts, stops, data)
        row = stop


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return the written table.

    Tables between steps are as large as the corpus, so they are compressed more tightly than usual.
    """
    return publish(df, fresh_dir(df.sparkSession, name), compression="zstd")
