"""Token counts by a learned list of joins, as data rather than a library's file.

A text starts as its code points, spaces written as ``▁``. While two neighbours
stand in the list, the pair listed earliest is joined, at its leftmost place. No
join reaches across a space, so a text is counted word by word and known words
are looked up.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.shipping import ship_package

SPACE = "▁"
KNOWN_WORDS = 200_000
_WORDS = re.compile(f"{SPACE}[^{SPACE}]*|[^{SPACE}]+").findall


class TokenCounter:
    """Counts the tokens of texts for one list of joins, ``left right`` each."""

    def __init__(self, merges: Sequence[str]) -> None:
        self.rank: dict[tuple[str, str], int] = {}
        for k, merge in enumerate(merges):
            self.rank.setdefault(tuple(merge.split(" ")), k)
        self._word = lru_cache(maxsize=KNOWN_WORDS)(self._count_word)

    def count(self, text: str) -> int:
        return sum(map(self._word, _WORDS(text.replace(" ", SPACE))))

    def _count_word(self, word: str) -> int:
        """Joins are taken from a heap by rank and place; those whose tokens have
        changed since are passed over."""
        tokens = list(word)
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        due = [(self.rank[pair], k, *pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.rank]
        heapq.heapify(due)
        left = len(tokens)
        while due:
            _, k, one, two = heapq.heappop(due)
            other = after[k]
            if tokens[k] != one or other >= len(tokens) or tokens[other] != two:
                continue
            tokens[k], tokens[other], after[k] = one + two, "", after[other]
            if after[k] < len(tokens):
                before[after[k]] = k
            left -= 1
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(tokens) and (pair := (tokens[a], tokens[b])) in self.rank:
                    heapq.heappush(due, (self.rank[pair], a, *pair))
        return left


@lru_cache(maxsize=64)
def _counter(merges: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(merges)


def token_count(text: Column, model: Column, merges: Mapping[str, Sequence[str]]) -> Column:
    """Tokens of ``text`` by the joins of the named ``model``; null for a model
    without any. ``merges`` is sent to every task: a few hundred joins a model."""
    ship_package(SparkSession.active())
    tables = {name: tuple(joins) for name, joins in merges.items()}

    @F.arrow_udf("long")
    def count(texts: pa.Array, models: pa.Array) -> pa.Array:
        counters = {name: _counter(joins) for name, joins in tables.items()}
        pairs = zip(texts.to_pylist(), models.to_pylist(), strict=True)
        return pa.array([counters[m].count(t) if m in counters else None for t, m in pairs], pa.int64())

    return count(text, model)
