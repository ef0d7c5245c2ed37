"""Periodic runs: stretches of a text in which a group of words repeats again and again.

A run with period q is found through the suffixes at its first word and q
words later: they agree up to the run's end, and no suffix between them agrees
as far.  So the suffixes of a text are united into classes by falling length
of their common prefix, and each class keeps its positions in order.  Two
positions that become neighbours in a class, at a distance no longer than the
common prefix, start a run, and every run is found this way exactly once at
its first word.

Only suffixes that can belong to a run long enough take part, and a text
without any repeated stretch of that length is done after one look.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKED = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"


def shortest_common(min_length: int, min_exponent: int) -> int:
    """The least common prefix of two suffixes that start a run, over all periods."""
    return min(max((min_exponent - 1) * q, min_length - q) for q in range(1, min_length + 1))


def repeats(ids: np.ndarray, span: int) -> bool:
    """False if no ``span`` values in a row occur twice (true may be wrong, in rare cases)."""
    n = len(ids) - span + 1
    if n < 2:
        return False
    mixed = np.zeros(n, np.uint64)
    for k in range(span):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n].astype(np.uint64) + np.uint64(1)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffix_neighbours(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in sorted order, and the common prefix length of each with the next one."""
    n, ranks, width = len(ids), [np.unique(ids, return_inverse=True)[1]], 1
    while width < n and ranks[-1].max() < n - 1:
        follow = np.zeros(n, np.int64)
        follow[:n - width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + follow, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        # Equal ranks also mean equal distance to the end, so no match reaches beyond the text.
        inside = np.maximum(a, b) + (1 << level) <= n
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        step = same * (1 << level)
        a, b, common = a + step, b + step, common + step
    return order, common


def new_neighbours(small: list[int], large: list[int]) -> list[tuple[int, int]]:
    """Pairs next to each other in the union of two sorted lists, one from each."""
    pairs, gap, last = [], -1, -1
    for x in small:
        at = bisect_left(large, x)
        if at != gap:
            if 0 <= gap < len(large):
                pairs.append((last, large[gap]))
            if at:
                pairs.append((large[at - 1], x))
            gap = at
        last = x
    if gap < len(large):
        pairs.append((last, large[gap]))
    return pairs


def find_runs(ids: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """All maximal runs ``(start, length, period)`` of a sequence, by start and period.

    A run has at least ``min_length`` values and ``min_exponent`` periods (2 or more).
    """
    if min_exponent < 2:
        raise ValueError("a run repeats its period at least twice")
    least = shortest_common(min_length, min_exponent)
    if not repeats(ids, least):
        return []
    order, common = suffix_neighbours(ids)
    places = np.flatnonzero(common >= least)
    places = places[np.argsort(-common[places], kind="stable")]
    parent, values = list(range(len(ids))), ids.tolist()
    members = [[i] for i in order.tolist()]
    runs = []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for place, shared in zip(places.tolist(), common[places].tolist()):
        a, b = root(place), root(place + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        for i, j in new_neighbours(small, large):
            q = j - i
            if shared + q >= max(min_length, min_exponent * q) and (i == 0 or values[i - 1] != values[j - 1]):
                runs.append((i, shared + q, q))
        if len(small) * 32 < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        parent[b], members[b] = a, []
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_words(text: bytes, min_length: int, min_exponent: int) -> tuple[list[dict], bytes]:
    """A text's runs, and its words without the repetitions, joined by single spaces."""
    words = text.split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), min_length, min_exponent)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return [{"start": s, "length": n, "period": q} for s, n, q in runs], b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``docs`` with the periodic runs of ``text`` and the text without their repetitions.

    ``runs`` lists ``start, length, period`` in words, by start and period;
    ``collapsed`` keeps the first period of each run.  Words are what ASCII
    white space separates.  Null and empty texts have no runs and collapse to
    an empty text.  Columns named like the two results are replaced.
    """
    @F.pandas_udf(MARKED)
    def mark(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([collapse_words(t, min_length, min_exponent) for t in texts], columns=["runs", "collapsed"])

    # Marked as not deterministic, so that Spark computes it once and not for each use of its fields.
    marked = docs.withColumn("_marked", mark.asNondeterministic()(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    return marked.withColumns({runs: F.col("_marked.runs"), collapsed: F.col("_marked.collapsed").cast("string")}) \
        .drop("_marked")
