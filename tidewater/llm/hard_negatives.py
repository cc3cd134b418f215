"""Hard negatives: vectors of another label that are nearly as close to an anchor as a positive.

Vectors lie in blocks of bounded size, each with an inverted multi-index: both halves of the
dimensions have a codebook of their own, and the vectors that share both codes form a cell. For
an anchor, a half's code promises at most (centroid x anchor + radius x anchor's length). A heap
visits the cells by the sum of their halves' promises, so that the search may stop as soon as no
unseen cell can change the answer.

Every anchor meets every block, first to find its positives, then to find the negatives in the
score window that each positive sets. Only each block's best few go on.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table

#: Codes of each half's codebook, and steps of its k-means.
CODES, STEPS = 12, 8
#: Numbers in a block of candidates and in a block of anchors, at most but for chance.
CANDIDATE_VALUES, ANCHOR_VALUES = 1 << 21, 1 << 19
#: Cells are scored together until they hold so many vectors.
SCORED_ROWS = 2048
_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = f"{_POSITIVES}, negative_id long, negative_score long"


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)`` with each component x as floor(scale * x).

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    Of rows that share an id, the one with the smallest label and vector stays.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    whole = F.transform(values, lambda x: F.floor(x * scale).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                          & F.col("embedding").isNotNull() & finite)
            .groupBy(F.col("vec_id").cast("long"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                                whole.alias("vector"))).alias("v"))
            .select("vec_id", "v.*"))


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.array(frame["vector"].tolist(), np.float64).reshape(len(frame), -1)


def codebook(half: np.ndarray) -> np.ndarray:
    """The k-means code of every row; the first centroids are rows at even distances."""
    centroids = half[np.linspace(0, len(half) - 1, min(CODES, len(half))).astype(int)]
    for _ in range(STEPS):
        codes = (half @ centroids.T * -2 + (centroids ** 2).sum(axis=1)).argmin(axis=1)
        for code in np.unique(codes):
            centroids[code] = half[codes == code].mean(axis=0)
    return codes


class MultiIndex:
    """Vectors of one block by the cells that their halves' codes form."""

    def __init__(self, rows: pd.DataFrame):
        vectors = _matrix(rows)
        cut = vectors.shape[1] // 2
        codes = [codebook(half) for half in (vectors[:, :cut], vectors[:, cut:])]
        order = np.lexsort((rows["vec_id"], codes[1], codes[0]))
        self.ids, self.labels = (rows[c].to_numpy()[order] for c in ("vec_id", "label"))
        self.vectors, self.places, self.cut = vectors[order], np.arange(len(order)), cut
        self.halves = []
        for half, code in zip((vectors[:, :cut], vectors[:, cut:]), codes, strict=True):
            centroids = np.stack([half[code == c].mean(axis=0) if (code == c).any()
                                  else np.zeros(half.shape[1]) for c in range(CODES)])
            radii = np.zeros(CODES)
            np.maximum.at(radii, code, np.linalg.norm(half - centroids[code], axis=1))
            self.halves.append((centroids, radii))
        cells = codes[0][order] * CODES + codes[1][order]
        self.starts = np.searchsorted(cells, np.arange(CODES * CODES + 1)).tolist()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """``(highest, lowest, rows)`` of every filled cell: what its scores with ``anchor`` can
        be, from the highest possible score down."""
        high, low, codes = [], [], []
        for part, (centroids, radii) in zip((anchor[:self.cut], anchor[self.cut:]), self.halves,
                                            strict=True):
            middle, slack = centroids @ part, radii * np.linalg.norm(part)
            order = np.argsort(-(middle + slack))
            high.append((middle + slack)[order].tolist())
            low.append((middle - slack)[order].tolist())
            codes.append(order.tolist())
        heap = [(-high[0][0] - high[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < CODES:
                heapq.heappush(heap, (-high[0][i] - high[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < CODES:
                heapq.heappush(heap, (-high[0][i + 1] - high[1][0], i + 1, 0))
            cell = codes[0][i] * CODES + codes[1][j]
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.start < rows.stop:
                yield -bound, low[0][i] + low[1][j], rows


    def scored(self, anchor: np.ndarray, fits: np.ndarray, floor: float = -np.inf,
               ceiling: float = np.inf) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """``(highest, scores, ids)`` of the next cells' vectors among those that ``fits`` marks
        and that score from ``floor`` to ``ceiling``, by falling score and rising id; no vector
        from here on scores above ``highest``.
        """
        waiting, places, size, highest = [], [], 0, 0.0
        for bound, lowest, rows in chain(self.cells(anchor), [(None, -np.inf, None)]):
            if waiting and (bound is None or size >= SCORED_ROWS):
                at, scores = np.concatenate(places), np.concatenate(waiting).astype(np.int64)
                fit = fits[at] & (scores >= floor) & (scores <= ceiling)
                at, scores = at[fit], scores[fit]
                order = np.lexsort((self.ids[at], -scores))
                yield highest, scores[order], self.ids[at][order]
                waiting, places, size = [], [], 0
            # Scores are whole numbers, so half a unit covers the bounds' rounding.
            if bound is not None and lowest <= ceiling + 0.5:
                highest = highest if waiting else bound + 0.5
                waiting.append(self.vectors[rows] @ anchor)
                places.append(self.places[rows])
                size += rows.stop - rows.start


def _best(found: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, count: int
          ) -> list[tuple[int, int]]:
    """The ``count`` first of (score, id) pairs, by falling score and rising id."""
    more = zip(scores[:count].tolist(), ids[:count].tolist(), strict=True)
    return sorted([*found, *more], key=lambda f: (-f[0], f[1]))[:count]


def nearest_positives(index: MultiIndex, anchor_id: int, label: int, anchor: np.ndarray,
                      count: int) -> list[tuple[int, int]]:
    """The ``count`` highest ``(score, id)`` of other vectors with the anchor's label."""
    found: list[tuple[int, int]] = []
    fits = (index.labels == label) & (index.ids != anchor_id)
    for highest, scores, ids in index.scored(anchor, fits):
        if len(found) == count and highest < found[-1][0]:
            break
        found = _best(found, scores, ids, count)
    return found


def window_negatives(index: MultiIndex, anchor_id: int, label: int, anchor: np.ndarray,
                     windows: list[tuple[int, int]], count: int) -> list[list[tuple[int, int]]]:
    """For each ``(lowest, highest)`` score window, its ``count`` first ``(score, id)`` of vectors
    with another label."""
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    unsettled = [w for w, (low, high) in enumerate(windows) if low <= high]
    fits = (index.labels != label) & (index.ids != anchor_id)
    if not unsettled:
        return found
    floor, ceiling = min(windows[w][0] for w in unsettled), max(windows[w][1] for w in unsettled)
    for highest, scores, ids in index.scored(anchor, fits, floor, ceiling):
        # A window is settled when it is full of better scores, or lies above all that is left.
        unsettled = [w for w in unsettled if highest >= windows[w][0] and not (
            len(found[w]) == count and highest < found[w][-1][0])]
        if not unsettled:
            break
        for w in unsettled:
            low, high = windows[w]
            first, last = np.searchsorted(-scores, [-high, -low + 1])
            if first < last:
                found[w] = _best(found[w], scores[first:last], ids[first:last], count)
    return found


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5,
                        negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables hold ``vec_id`` (unique), ``label`` and an integer-valued ``vector``, as
    ``labelled_vectors`` returns them; scores are inner products and must stay below 2**53. An
    anchor's positives are the ``positives`` highest-scoring other vectors of its label. For each
    of them the result lists the first ``negatives`` vectors of other labels whose score is at
    least ``window[0]`` and at most ``window[1]`` percent of the positive's, from the highest
    score down. Ties go to the smaller id; where there are fewer, all are listed; a positive with
    a negative score has no such window. Only vectors of the same length are compared.
    """
    size = F.size("vector").alias("dimensions")
    vectors, anchors = (save_table(t.select("vec_id", "label", "vector", size), "labelled-vectors")
                        for t in (vectors, anchors))
    values = F.coalesce(F.sum("dimensions"), F.lit(0))
    blocks = [max(1, -(-2 * t.agg(values).first()[0] // most)) for t, most in
              ((vectors, CANDIDATE_VALUES), (anchors, ANCHOR_VALUES))]

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["dimensions", "candidate_block", "anchor_block"]
    cells = (vectors.withColumn("candidate_block", block(blocks[0]))
             .withColumn("anchor_block", every(blocks[1])).groupBy(*key))

    def search(asked: DataFrame, look: Callable[[MultiIndex, tuple], list[tuple]], schema: str
               ) -> DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]

        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            found: list[tuple] = []
            if len(left) and len(right):
                index = MultiIndex(right)
                for row in left.itertuples(index=False):
                    found.extend(look(index, row))
            return pd.DataFrame(found, columns=names).astype("int64")

        placed = (asked.withColumn("anchor_block", block(blocks[1]))
                  .withColumn("candidate_block", every(blocks[0])).groupBy(*key))
        return placed.cogroup(cells).applyInPandas(run, schema)

    def look_for_positives(index: MultiIndex, row) -> list[tuple]:
        return [(row.vec_id, i, s) for s, i in nearest_positives(
            index, row.vec_id, row.label, np.asarray(row.vector), positives)]

    def look_for_negatives(index: MultiIndex, row) -> list[tuple]:
        chosen = [(p["positive_id"], p["positive_score"]) for p in row.positives]
        windows = [(-(-window[0] * s // 100), window[1] * s // 100) for _, s in chosen]
        found = window_negatives(index, row.vec_id, row.label, np.asarray(row.vector), windows,
                                 negatives)
        return [(row.vec_id, p, ps, i, s) for (p, ps), best in zip(chosen, found, strict=True)
                for s, i in best]

    def first(rows: DataFrame, group: list[str], name: str, count: int) -> DataFrame:
        best = Window.partitionBy(*group).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    own = first(search(anchors, look_for_positives, _POSITIVES), ["anchor_id"], "positive", positives)
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = save_table(anchors.join(own, "vec_id"), "anchors")
    return (first(search(asked, look_for_negatives, _NEGATIVES), ["anchor_id", "positive_id"],
                  "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
