"""Exact inner-product search over integer vectors with one uniform threshold per query.

Vectors and queries are laid out as a grid of bounded blocks. Within a cell, each slice of the
dimensions is a source with its own partial scores. The search takes three phases:

1. every cell lists each source's best candidates; their whole scores give, for each query, a
   score that at least ``k`` candidates reach: the cutoff;
2. a candidate at or above the cutoff has a partial score of at least cutoff / sources in some
   source, so every cell keeps just the entries that reach this;
3. their scores are completed from the other sources, and the best ``k`` of all cells remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table

SOURCES = 4
#: Rows of a block of candidates and of a block of queries; a cell holds one of each.
CANDIDATE_ROWS, QUERY_ROWS = 8192, 1024
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component x as floor(scale * x).

    Rows without an id, and vectors that are null or hold a null or non-finite component, are
    left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("double"))
                    .alias("vector")))


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.array(frame["vector"].tolist(), np.float64).reshape(len(frame), -1)


def _sources(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Partial scores of each slice of the dimensions, one row per query."""
    return [q @ c.T for q, c in zip(np.array_split(queries, SOURCES, axis=1),
                                    np.array_split(candidates, SOURCES, axis=1), strict=True)]


def _best(ids: pd.DataFrame, k: int) -> pd.DataFrame:
    return (ids.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            .groupby("query_id", sort=False).head(k))


def _search_cell(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best of a cell for each query, in runs of queries that bound the memory."""
    if queries.empty or candidates.empty:
        return
    vectors, ids = _matrix(candidates), candidates["vec_id"].to_numpy()
    for i in range(0, len(queries), 128):
        part = queries.iloc[i:i + 128]
        own = part["vec_id"].to_numpy()
        partial = _sources(_matrix(part), vectors)
        other = own[:, None] != ids[None, :]
        if "cutoff" in part:
            keep = np.zeros(other.shape, bool)
            for scores in partial:
                keep |= scores >= part["cutoff"].to_numpy()[:, None] / SOURCES
        else:
            keep = np.zeros(other.shape, bool)
            n = min(k + 1, len(ids))  # the query itself may be among them
            for scores in partial:
                top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                np.put_along_axis(keep, top, True, axis=1)
        row, column = np.nonzero(keep & other)
        score = np.sum([scores[row, column] for scores in partial], axis=0)
        yield _best(pd.DataFrame({"query_id": own[row], "vec_id": ids[column],
                                  "score": score.astype(np.int64)}), k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    Both tables hold ``vec_id`` and an integer-valued ``vector``. A query is not compared with
    vectors of its own id, ties go to the smaller id, and a query with fewer candidates gets
    them all. Only vectors of the same length are compared. Scores must stay below 2**53.
    """
    size = F.size("vector").alias("dimensions")
    vectors, queries = (save_table(t.select("vec_id", "vector", size).distinct(), "vectors")
                        for t in (vectors, queries))
    rows = vectors.count(), queries.count()
    blocks = [max(1, -(-n // most)) for n, most in
              zip(rows, (CANDIDATE_ROWS // 2, QUERY_ROWS // 2), strict=True)]

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    key = ["dimensions", "candidate_block", "query_block"]
    cells = (vectors.withColumn("candidate_block", block(blocks[0]))
             .withColumn("query_block", every(blocks[1])).groupBy(*key))

    def search(asked: DataFrame) -> DataFrame:
        placed = (asked.withColumn("query_block", block(blocks[1]))
                  .withColumn("candidate_block", every(blocks[0])).groupBy(*key))

        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            found = list(_search_cell(left, right, k))
            return pd.concat(found) if found else pd.DataFrame(
                {c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

        return placed.cogroup(cells).applyInPandas(run, _FOUND)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = F.row_number().over(best)
    first = save_table(search(queries), "first-scores")
    cutoffs = (first.withColumn("rank", ranked).where(F.col("rank") == k)
               .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double")
                       .alias("cutoff")))
    asked = queries.join(cutoffs, "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    return (search(asked).withColumn("rank", ranked).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
