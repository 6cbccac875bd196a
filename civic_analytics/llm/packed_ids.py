"""Token ids in binary files that pack every id into the fewest bits.

A file holds, after a header, the ids of its documents in blocks of
``BLOCK_IDS`` ids. Every id takes as many bits as the largest id of the
vocabulary needs, so that a block is unpacked by a few numpy operations and the
block of any id is found without reading the others. Behind the blocks stand
their offsets and the id and first token of every document.

Documents are range-partitioned by id: each task writes one file, and files
and documents together are in ascending order. Every attempt of a task writes a
file of its own name; only the files named in the returned manifest count, so a
lost executor or a repeated task leaves nothing double.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_analytics.sources.workspace import reused

BLOCK_IDS = 65_536
MAGIC = b"PACKIDS1"
#: Magic, bits per id, ids per block, number of blocks, ids and documents.
HEADER = struct.Struct("<8sIIQQQ")
#: Words remembered per worker, about 150 MB; the memory starts anew when full.
REMEMBERED = 800_000
#: Marks that often end a word.
MARKS = ".,;:!?"
#: Characters split into words at once, unless one text alone is longer.
CHARS_AT_ONCE = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after the other, the lowest bit of each first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = (ids[:, None].astype(np.uint32) >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(flags.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data``."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return flags.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def _open(path: str):
    """Arrow's file system for a path or URI, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", path))


class Writer:
    """Writes one file, holding at most one block of ids in memory."""

    def __init__(self, path: str, bits: int):
        system, inner = _open(path)
        self.out = system.open_output_stream(inner)
        self.bits, self.blocks, self.n_ids = bits, [], 0
        self.doc_ids, self.starts = [], []
        self.rest = np.empty(0, np.uint32)
        self.at = 0
        self._write(bytes(HEADER.size))

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        self._write(pack(ids, self.bits))

    def add(self, doc_ids: list[int], encoded: list[np.ndarray]) -> None:
        """Append documents with their ids."""
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.doc_ids.append(np.asarray(doc_ids, np.int64))
        self.starts.append(self.n_ids + np.cumsum(sizes) - sizes)
        self.n_ids += int(sizes.sum())
        ids = np.concatenate([self.rest, *encoded])
        full = len(ids) - len(ids) % BLOCK_IDS
        for k in range(0, full, BLOCK_IDS):
            self._block(ids[k:k + BLOCK_IDS])
        self.rest = ids[full:]

    def close(self) -> None:
        """Write the last block, the index and, at the very end, the header's values."""
        if len(self.rest):
            self._block(self.rest)
        docs = np.concatenate([np.empty(0, np.int64), *self.doc_ids])
        for index in (np.asarray(self.blocks, np.int64), docs, np.concatenate([np.empty(0, np.int64), *self.starts])):
            self._write(index.astype("<i8").tobytes())
        self._write(HEADER.pack(MAGIC, self.bits, BLOCK_IDS, len(self.blocks), self.n_ids, len(docs)))
        self.out.close()


class Reader:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, inner = _open(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        magic, self.bits, self.block_ids, blocks, self.n_ids, docs = HEADER.unpack(self._read(size - HEADER.size, HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} does not hold packed ids")
        index = np.frombuffer(self._read(size - HEADER.size - 8 * (blocks + 2 * docs), 8 * (blocks + 2 * docs)), "<i8")
        self.blocks, self.doc_ids = index[:blocks], index[blocks:blocks + docs]
        self.starts = np.append(index[blocks + docs:], self.n_ids)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, reading only their blocks."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        count = min(self.n_ids, (last + 1) * self.block_ids) - first * self.block_ids
        data = self._read(int(self.blocks[first]), -(-count * self.bits // 8))
        skip = first * self.block_ids
        return unpack(data, self.bits, count)[start - skip:stop - skip]

    def groups(self, ids_at_once: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """All documents in order, some at a time: their ids, first tokens and tokens."""
        k = 0
        while k < len(self.doc_ids):
            stop = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + ids_at_once, "right")) - 1)
            stop = min(stop, len(self.doc_ids))
            edges = self.starts[k:stop + 1]
            ids = self.ids(int(edges[0]), int(edges[-1]))
            yield self.doc_ids[k:stop], edges[:-1], np.split(ids, (edges[1:-1] - edges[0]))
            k = stop


class Encoder(dict):
    """Token ids of texts, encoding each distinct word once; maps the words seen so far to their ids.

    The vocabulary drops white space and never joins characters over it, so a
    text's ids are those of its words.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.letters = self._letters()
        self.simple = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{MARKS}]*)").fullmatch if self.letters else lambda word: None
        self.marks: dict[str, bytes] = {}

    def _letters(self) -> dict[int, str]:
        """Latin letters as the model takes them, if words of them, without marks at the end, go to it in one piece."""
        def pieces(text):
            text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
            return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

        each = {c: pieces(c) for c in map(chr, range(0x250)) if c.isalpha()}
        letters = {c: found[0] for c, found in each.items() if len(found) == 1}
        whole = pieces("".join(letters) + MARKS) == ["".join(letters.values()), *pieces(MARKS)]
        added = (t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        if not whole or any(set(content) <= {*letters, *MARKS} for content in added):
            return {}
        return {ord(c): piece for c, piece in letters.items()}

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if simple := self.simple(text):
            letters, marks = simple.groups()
            ids = array("I", [t.id for t in self.model.tokenize(letters.translate(self.letters))]).tobytes()
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._whole(marks)
                ids += self.marks[marks]
        else:
            ids = self._whole(text)
        if len(self) >= REMEMBERED:
            self.clear()
            self.marks.clear()
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None], end_id: int | None = None) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id`` if given."""
        end = b"" if end_id is None else array("I", [end_id]).tobytes()
        of = self.__getitem__
        return [np.frombuffer(b"".join(map(of, t.encode().split() if t else ())) + end, np.uint32) for t in texts]  # at ASCII white space


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(tokenizer_file)


def write_packed(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None) -> DataFrame:
    """Encode ``doc_id, text`` and write the files under ``folder``, a new folder that all executors share.

    Returns the manifest, one row per file: ``path``, ``first_doc``, ``n_docs``
    and ``start`` (ids in all files before it). Null texts count as empty;
    documents without a ``doc_id`` come first, as id -1; rows with equal ids
    follow one another. An empty table writes no file.
    """
    _open_folder, inner = _open(folder)
    _open_folder.create_dir(inner, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, encoder = None, _encoder(tokenizer_file)
        for batch in batches:
            if len(batch):
                if writer is None:
                    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.ids"
                    writer, first = Writer(path, encoder.bits), int(batch.doc_id.iloc[0])
                group = batch.text.str.len().fillna(0).astype("int64").cumsum().to_numpy() // CHARS_AT_ONCE
                for _, part in batch.groupby(group, sort=False):
                    writer.add(part.doc_id.tolist(), encoder.encode(part.text.tolist(), end_id))
        if writer is not None:
            writer.close()
            n_docs = sum(map(len, writer.doc_ids))
            yield pd.DataFrame({"path": [path], "first_doc": [first], "n_docs": [n_docs], "n_ids": [writer.n_ids]})

    ordered = (
        docs.select(F.coalesce("doc_id", F.lit(-1)).cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    files = reused(ordered.mapInPandas(write, "path string, first_doc long, n_docs long, n_ids long"))
    spark, start, manifest = docs.sparkSession, 0, []
    for row in sorted(files.collect(), key=lambda r: r.first_doc):  # one row per file
        manifest.append((row.path, row.first_doc, row.n_docs, start))
        start += row.n_ids
    listed = spark.createDataFrame(manifest, "path string, first_doc long, n_docs long, start long")
    return listed.repartition(max(len(manifest), 1))


def read_packed(manifest: DataFrame) -> DataFrame:
    """The documents of packed files: ``doc_id``, ``start`` (ids before it in all files) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset in zip(batch.path, batch.start):
                for doc_ids, starts, tokens in Reader(path).groups():
                    ids = [t.astype("<u4").tobytes() for t in tokens]
                    yield pd.DataFrame({"doc_id": doc_ids, "start": starts + offset, "ids": ids})

    return manifest.mapInPandas(read, "doc_id long, start long, ids binary")
