"""Byte-level byte-pair encoding by replaying the merges over many words at once.

Texts are split by a pattern, and the distinct words of a batch are encoded
together. An inverted index leads from each mergeable pair to the places where
it stands; the merges are applied in order of rank, each at all its places in
one step, and only the neighbours of a merged pair get new index entries.
Encoded words are remembered per worker. Token ids are stored as little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before encoding: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in the pattern. The separators U+001C to U+001F do not count as such.
SPACES = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
#: Words numbered and remembered per worker, about 100 MB; the memory starts anew when full.
REMEMBERED = 400_000
#: Characters split into words at once, and words whose ids are joined at once. With the bounds below they
#: bound a worker's memory, whatever the length of a text and the number of texts in a batch.
PIECE_CHARS = 1_000_000
PENDING_WORDS = 4_000_000
#: Distinct words encoded together, and their bytes, unless one word alone is longer.
NEW_WORDS = 200_000
GROUP_BYTES = 2_000_000

NONE = np.iinfo(np.int32).max


class BytePairs:
    """One vocabulary of ranked byte sequences, read from a file of base64 tokens and ranks."""

    def __init__(self, rank_file: str):
        import regex

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        space = SPACES[1:-1]
        self.split = regex.compile(PATTERN.replace(r"[^\s", f"[^{space}").replace(r"\S", f"[^{space}]").replace(r"\s", SPACES)).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # every way to make a token from two others, as one sorted key per pair
        pairs = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pair_keys = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [NONE], np.int32)
        # tokens that can take part in a merge of lower rank than their own
        left, right = self.pair_keys[:-1] >> 32, self.pair_keys[:-1] & 0xFFFFFFFF
        merged = self.pair_ranks[:-1]
        self.out_of_order = {*left[merged < left].tolist(), *right[merged < right].tolist()}
        self._forget()

    def _forget(self) -> None:
        self.ids: list[bytes] = []  # of each word, by number
        self.numbers: dict[str, int] = defaultdict(count().__next__)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, NONE if they don't merge or a word ends between them."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def _undisturbed(self, r, where, taken, symbol, previous, following, ends) -> np.ndarray:
        """Which of the ``taken`` pairs can merge together although the token ``r`` is in a pair of lower rank.

        All can in words where no merge makes such a pair; in the others only the first.
        """
        merges = where[taken]
        after = symbol[following[following[merges]]]
        before = np.where(previous[merges] >= 0, symbol[previous[merges]], -1)
        token = np.full(len(merges), r, np.int32)
        early = np.minimum.reduce([self._rank(token, after), self._rank(before, token), self._rank(token, token)]) < r
        word = np.searchsorted(ends, where)
        disturbed = np.isin(word, word[taken][early])
        first = np.r_[True, np.diff(word) > 0]
        return np.where(disturbed, first, taken)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, all words encoded together."""
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        symbol = self.byte_ids[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        symbol[ends] = -1  # stands after each word
        n = len(symbol)
        following, previous = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        alive = symbol >= 0
        rank = np.full(n, NONE, np.int32)  # of the pair that starts at each place
        rank[:-1] = self._rank(symbol[:-1], symbol[1:])
        places: dict[int, list[np.ndarray]] = {}  # from a pair's rank to where it may stand
        queue: list[int] = []

        def index(where: np.ndarray) -> None:
            found = rank[where]
            order = np.argsort(found, kind="stable")
            found, where = found[order], where[order]
            cuts = np.flatnonzero(np.diff(found)) + 1
            for r, group in zip(found[np.r_[0, cuts]].tolist(), np.split(where, cuts)):
                if r not in places:
                    places[r] = []
                    heapq.heappush(queue, r)
                places[r].append(group)

        mergeable = np.flatnonzero(rank != NONE)
        if len(mergeable):
            index(mergeable)
        while queue:
            r = heapq.heappop(queue)
            where = np.concatenate(places.pop(r))
            where = np.sort(where[rank[where] == r])
            where = where[np.r_[True, where[1:] != where[:-1]]] if len(where) else where
            if not len(where):
                continue
            # in a run of overlapping pairs, such as those of "aaaa", every second one merges
            numbers = np.arange(len(where))
            begins = np.r_[True, previous[where[1:]] != where[:-1]]
            taken = (numbers - np.maximum.accumulate(np.where(begins, numbers, 0))) % 2 == 0
            if r in self.out_of_order:
                # the merged token may join a pair of lower rank, which comes before the next merge in its word
                taken = self._undisturbed(r, where, taken, symbol, previous, following, ends)
                if not taken.all():
                    index(where[~taken])
            where = where[taken]
            gone = following[where]
            after = following[gone]
            symbol[where] = r
            alive[gone] = False
            rank[gone] = NONE
            following[where] = after
            previous[after] = where
            before = previous[where]
            rank[where] = self._rank(symbol[where], symbol[after])
            inside = before >= 0
            before = before[inside]
            rank[before] = self._rank(symbol[before], symbol[where[inside]])
            touched = np.concatenate((where, before))
            touched = touched[rank[touched] != NONE]
            if len(touched):
                index(touched)
        ids = symbol[alive].astype("<u4").tobytes()
        stops = np.cumsum(alive)[ends] * 4
        return [ids[a:b] for a, b in zip([0, *stops[:-1].tolist()], stops.tolist())]

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """The words of a text, some at a time."""
        start, size = 0, PIECE_CHARS
        while start + size < len(text):
            stop = end = start + size
            words = self.split(text, start, stop)
            while words and end > stop - 3:  # the last words may go on behind the cut
                end -= len(words.pop())
            if words:
                yield words
                start, size = end, PIECE_CHARS
            else:
                size *= 2
        yield self.split(text, start)

    def _learn(self) -> None:
        """Encode the words that have a number but no ids yet."""
        group: list[bytes] = []
        size = 0
        for word in islice(self.numbers, len(self.ids), None):
            group.append(word.encode())
            size += len(group[-1])
            if size > GROUP_BYTES:
                self.ids += self.encode_words(group)
                group, size = [], 0
        if group:
            self.ids += self.encode_words(group)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; None and empty texts have none. Long texts are encoded piece by piece."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        pending: list[tuple[int, np.ndarray]] = []  # rows and the numbers of their words
        size = 0

        def finish() -> None:
            self._learn()
            for row, numbers in pending:
                encoded[row].append(b"".join(map(self.ids.__getitem__, numbers.tolist())))
            pending.clear()
            if len(self.ids) > REMEMBERED:
                self._forget()

        for row, text in enumerate(texts):
            for words in self._pieces(text) if text else ():
                pending.append((row, np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))))
                size += len(words)
                if size > PENDING_WORDS or len(self.numbers) - len(self.ids) > NEW_WORDS:
                    finish()
                    size = 0
        finish()
        return [b"".join(parts) for parts in encoded]

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def _pairs(rank_file: str) -> BytePairs:
    """One vocabulary per worker process, kept from task to task."""
    return BytePairs(rank_file)


def encoded(text: Column, rank_file: str) -> Column:
    """Packed token ids of each text, empty for null and empty texts."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_pairs(rank_file).encode(texts.tolist()), dtype=object)

    return encode.asNondeterministic()(text)  # so that Spark never plans it twice


def round_trip(text: Column, rank_file: str) -> Column:
    """A struct of each text's packed token ``ids`` and the bytes they ``decoded`` to, made by one worker."""

    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            pairs = _pairs(rank_file)
            ids = pairs.encode(texts.tolist())
            yield pd.DataFrame({"ids": ids, "decoded": [pairs.decode(i) for i in ids]}, dtype=object)

    return encode.asNondeterministic()(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for, empty for null."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([_pairs(rank_file).decode(p) for p in packed], dtype=object)

    return decode.asNondeterministic()(ids)
