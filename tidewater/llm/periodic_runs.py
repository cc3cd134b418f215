"""Stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical, as long as
it goes. Runs are found from a text's suffixes: the suffixes at a run's start and one period later
begin alike for as long as the run lasts, and no suffix between them does so. Suffixes are
therefore united into classes by decreasing length of their common beginnings, as in Kruskal's
algorithm. Each class keeps its positions in order, so every union shows which positions have
become neighbours; neighbours no farther apart than their common beginning are the seed of a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix

#: Up to so many positions are inserted one by one into a class, more are merged with it.
FEW = 12
_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def _repeated_parts(words: np.ndarray, size: int) -> np.ndarray:
    """Positions covered by any ``size`` words in a row that occur more than once."""
    n = len(words) - size + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(size):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n].astype(np.uint64))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    change = np.zeros(len(words) + 1, np.int64)
    begins = np.union1d(order[1:][same], order[:-1][same])
    change[begins] += 1
    change[begins + size] -= 1
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _neighbouring_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes next to each other in sorted order, and the length of their common beginning.

    Suffixes are ranked by their first word, then by twice as many words each time. The last
    number of ``text`` must occur once.
    """
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1]
    ranks = [rank]
    while rank.max() < n - 1:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        rank = np.unique(key, return_inverse=True)[1]
        ranks.append(rank)
        step *= 2
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        common += (ranks[level][a + common] == ranks[level][b + common]) * (1 << level)
    return a, b, common


def _new_neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs that follow each other in the union of two ordered sets, but in neither of them."""
    last = len(small) - 1
    for k, x in enumerate(small):
        at = bisect_left(large, x)
        if at and (k == 0 or small[k - 1] < large[at - 1]):
            yield large[at - 1], x
        if at < len(large) and (k == last or small[k + 1] > large[at]):
            yield x, large[at]


def find_runs(words: list, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, by start and period.

    Runs have at least ``min_length`` words and ``min_exponent`` periods (2 or more). The period
    is the smallest possible, and no neighbouring word extends the run.
    """
    # The suffixes at a run's start and one period later share at least so many words.
    size = min(max(min_length - p, (min_exponent - 1) * p) for p in range(1, min_length + 1))
    if len(words) <= size:
        return []
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    covered = _repeated_parts(ids, size)
    if not len(covered):
        return []
    # Repeated parts in a row, each followed by a number of its own.
    part = np.concatenate([[0], np.cumsum(np.diff(covered) > 1)])
    text = np.arange(len(covered) + part[-1] + 1) + len(numbers)
    place = np.arange(len(covered)) + part
    text[place] = ids[covered]
    origin = np.zeros(len(text), np.int64)
    origin[place] = covered

    a, b, common = _neighbouring_suffixes(text)
    order = np.argsort(-common, kind="stable")
    order = order[common[order] >= size]
    classes: dict[int, list[int]] = {}
    parent = list(range(len(text)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    runs = []
    for i, j, shared in zip(a[order].tolist(), b[order].tolist(), common[order].tolist(), strict=True):
        i, j = root(i), root(j)
        large, small = classes.pop(i, [i]), classes.pop(j, [j])
        if len(large) < len(small):
            i, j, large, small = j, i, small, large
        for first, second in _new_neighbours(large, small):
            period = second - first
            if shared + period >= max(min_length, min_exponent * period) and (
                    first == 0 or text[first - 1] != text[second - 1]):
                runs.append((int(origin[first]), shared + period, period))
        if len(small) <= FEW:
            for x in small:
                large.insert(bisect_left(large, x), x)
        else:
            large.extend(small)
            large.sort()
        parent[j] = i
        classes[i] = large
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that only repeat the first period of a run."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(documents: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``documents`` (doc_id, text).

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of each run, by start
    and period; ``collapsed`` is the text with each run cut to its first period and its words
    joined by one space. Words are runs of anything but ASCII white space. Null and blank texts
    have no runs and an empty ``collapsed``; repeated rows each have their own result; other
    columns are ignored. Each text is handled whole and on its own, so memory grows with the
    longest one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                found = find_runs(words, min_length, min_exponent)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pa.record_batch([batch.column(0), pa.array(runs, _RUNS), pa.array(texts)],
                                  ["doc_id", "runs", "collapsed"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                             "collapsed string"))
