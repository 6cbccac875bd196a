"""Counts the tokens of texts without producing the tokens.

The vocabulary of a sentence-piece byte-pair model merges adjacent symbols in
order of rank. A text's token count is the number of its symbols minus the
number of merges, so a heap of mergeable pairs and a linked list of symbol ends
are all that is needed. Merges never reach over certain borders, found from the
vocabulary itself: texts are cut there, and a piece that occurs again is
counted once per worker.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The model writes spaces as this mark.
SPACE = "▁"
#: Pieces remembered per worker, about 100 MB; the memory starts anew when full.
REMEMBERED = 500_000
#: Longer pieces are counted but not remembered.
REMEMBERED_CHARS = 40


class PieceCounter:
    """Token counts under one byte-pair model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}  # the lowest merges first
        self.characters = frozenset(piece for piece in self.ranks if len(piece) == 1)
        # a cut before a space is safe if no vocabulary entry continues over it
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ranks)
        self.cut = re.compile(r".+" if inner else rf"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)
        self.known: dict[str, int] = {}

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece: symbols minus merges, characters outside the vocabulary as bytes."""
        rank_of = self.ranks.get
        whole = len(piece)
        size = [1] * whole  # length of the symbol that starts here, 0 once merged away
        before = list(range(-1, whole - 1))
        heap = []
        for i in range(whole - 1):
            rank = rank_of(piece[i:i + 2])
            if rank is not None:
                heap.append((rank, i, 2))
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, length = heapq.heappop(heap)
            right = left + size[left]
            if right == left or right >= whole or right + size[right] != left + length:
                continue  # one of the two has been merged meanwhile
            size[left] = length
            size[right] = 0
            merges += 1
            after = left + length
            if after < whole:
                before[after] = left
                rank = rank_of(piece[left:after + size[after]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, length + size[after]))
            previous = before[left]
            if previous >= 0:
                rank = rank_of(piece[previous:after])
                if rank is not None:
                    heapq.heappush(heap, (rank, previous, after - previous))
        if self.characters.issuperset(piece):
            return whole - merges
        unknown = (c for c, n in zip(piece, size) if n == 1 and c not in self.characters)
        return whole - merges + sum(len(c.encode()) - 1 for c in unknown)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        known = self.known
        total = 0
        for piece in self.cut.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(piece)
            if n is None:
                n = self.count_piece(piece)
                if len(piece) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = n
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PieceCounter:
    """One counter per worker process, kept from task to task."""
    return PieceCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of each text, as a long; null and empty texts have none."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_file)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return counted(text)
