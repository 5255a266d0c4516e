"""Finds stretches of a text in which the same few words repeat over and over.

A run is a stretch of words with smallest period q: words q apart are equal, and no
neighbouring word continues that. It counts from four periods and six words on.

Runs are found as maximal pairs. Two places of a text at which the same L words start
form a maximal pair if the words before them differ and the words after them differ.
The words from the first place to the end of the second copy then have the distance q
of the places as a period, and no word next to them keeps it: with L >= 3q the pair is
a run as it stands.

The pairs come from the tree of longest-common-prefix intervals over the sorted suffixes
of a text, taken from the bottom up. An interval holds the places at which its L words
start, in order, each with the class of the word on its left. When two intervals join,
places that become neighbours differ on the right; if their left words differ too, they
are a maximal pair. Places further apart needn't be compared: with another place between
them, their distance is a multiple of a smaller period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick.llm.text_arrays import TextBlock, blocks, map_texts, mix_within, runs

PERIODS = 4  # least length of a run in periods
WORDS = 6  # and in words

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the index at which each one's group of equals starts."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def repeated_suffixes(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share four words or more with another one of their text, sorted.

    Gives their places and, for each, the words it shares with the one before it (0 at the
    first of a group). Suffixes are ranked by their first 1, 2, 4, ... words until all differ.
    """
    n = len(word)
    left = np.searchsorted(text, text, side="right") - np.arange(n)  # words up to the text's end
    order = np.argsort(mix_within(word, text), kind="stable")
    start = _group_starts(mix_within(word, text)[order])
    rank = np.empty(n, np.int64)
    rank[order] = start
    ranks, size, places, shared = [], 1, np.zeros(0, np.int64), np.zeros(0, np.int64)
    sorted_places = order.copy()
    while True:
        # Only suffixes that still equal another one are sorted further.
        count = np.bincount(start, minlength=n)
        order = order[count[start] > 1]
        if size == 4:
            shared = np.unique(rank[order])
        if not len(order):
            break
        ranks.append(rank.astype(np.int32))
        ahead = np.where(left[order] > size, rank[np.minimum(order + size, n - 1)] + 1, 0)
        key = rank[order] * (n + 1) + ahead
        by = np.argsort(key, kind="stable")
        order, key = order[by], key[by]
        old = rank[order]
        start = old + _group_starts(key) - _group_starts(old)
        sorted_places[old + np.arange(len(order)) - _group_starts(old)] = order
        rank = rank.copy()
        rank[order] = start
        size *= 2
    if not len(shared):
        return places, shared
    four = ranks[2]
    members = np.bincount(four, minlength=n)[shared]
    first = np.repeat(shared, members)
    places = sorted_places[first + np.arange(len(first)) - np.repeat(np.cumsum(members) - members, members)]
    common = np.zeros(len(places), np.int64)
    a, b = places[:-1], places[1:]
    for level in range(len(ranks) - 1, -1, -1):
        at, to = a + common[1:], b + common[1:]
        inside = (left[a] > common[1:]) & (left[b] > common[1:])
        same = inside & (ranks[level][np.minimum(at, n - 1)] == ranks[level][np.minimum(to, n - 1)])
        common[1:] += same.astype(np.int64) << level
    common[1:][first[1:] != first[:-1]] = 0
    return places, common


def _join(a: list[int], b: list[int], depth: int, before: np.ndarray, found: list[tuple[int, int, int]]) -> list[int]:
    """Join the places of two intervals of common length ``depth`` and note the runs between them."""
    if len(a) < len(b):
        a, b = b, a
    reach = depth // (PERIODS - 1)
    last = -1
    for i, x in enumerate(b):
        at = bisect(a, x)
        after = b[i + 1] if i + 1 < len(b) else x + reach + 1
        for near in (a[at - 1] if at and a[at - 1] > last else None, a[at] if at < len(a) and a[at] < after else None):
            if near is not None and abs(x - near) <= reach and before[x] != before[near]:
                period = abs(x - near)
                if depth + period >= WORDS:
                    found.append((min(x, near), depth + period, period))
        last = x
    for x in b:
        insort(a, x)
    return a


def find_runs(word: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs; ``text`` gives the text of each word, in ascending order."""
    if not len(word):
        return []
    places, common = repeated_suffixes(word, text)
    # The word on the left of each place; a text's first word has none, which equals no other.
    before = np.concatenate((np.zeros(1, np.uint64), mix_within(word, text)[:-1])).view(np.int64)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    before[first] = -1 - first
    found: list[tuple[int, int, int]] = []
    open_intervals: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for place, depth in zip(places.tolist() + [-1], common.tolist() + [0]):
        while open_intervals and open_intervals[-1][0] > depth:
            inner, held = open_intervals.pop()
            last = _join(held, last, inner, before, found)
        if depth:
            if open_intervals and open_intervals[-1][0] == depth:
                held = open_intervals.pop()[1]
                last = _join(held, last, depth, before, found)
            open_intervals.append((depth, last))
        last = [place]
    return sorted(found, key=lambda r: (r[0], r[2]))


def _runs_of_block(block: TextBlock) -> list[list[tuple[int, int, int]]]:
    starts, ends = runs(~block.is_space())
    text = block.text_of(starts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(block))]
    first = np.searchsorted(text, np.arange(len(block)))
    for start, length, period in find_runs(block.hashes(starts, ends), text):
        owner = text[start]
        out[owner].append((start - int(first[owner]), length, period))
    return out


def _collapse(text: str | None, found: list[tuple[int, int, int]]) -> str:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def collapse_runs(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``runs`` (by start, then period) and ``collapsed``.

    ``collapsed`` holds the text's words, joined by one space, with only the first period of
    each run. Runs count words from 0. Null and empty texts have no runs and collapse to "".
    Kept columns named ``runs`` or ``collapsed`` are replaced.
    """
    def make():
        def compute(texts: Sequence[str | None]) -> dict[str, object]:
            found = [r for block in blocks(texts) for r in _runs_of_block(block)]
            return {"runs": [[dict(zip(RUN.names, r)) for r in rows] for rows in found],
                    "collapsed": [_collapse(t, r) for t, r in zip(texts, found)]}
        return compute

    fields = [T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    return map_texts(docs, text_col, fields, make, keep)
