"""Interval joins and nearest-site distances on ``(key, start, end)`` half-open intervals, and
position-weight-matrix motif scoring of DNA strings.

Range joins are binned: every interval is exploded into the fixed-width bins it covers, pairs
are equi-joined on ``(key, bin)``, and each pair is emitted only from the bin holding the later
of the two starts, so no pair is produced twice and no Cartesian product is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import reverse_complement
from tidewater.operators.relational import running_agg

DEFAULT_BIN = 3600


def _binned(df: DataFrame, start: str, end: str, width: int) -> DataFrame:
    first = F.floor(F.col(start) / width)
    last = F.floor((F.col(end) - 1) / width)
    return df.withColumn("_bin", F.explode(F.sequence(first, F.greatest(first, last))))


def interval_join(a: DataFrame, b: DataFrame, key: str = "key", width: int = DEFAULT_BIN,
                  a_prefix: str = "a_", b_prefix: str = "b_") -> DataFrame:
    """Pairs with equal key and ``a.end > b.start AND a.start < b.end``; touching intervals
    do not match. Columns of each side are prefixed; repeated rows give repeated pairs."""
    left = _binned(a, "start", "end", width).select(
        F.col(key).alias("_k"), "_bin", *[F.col(c).alias(a_prefix + c) for c in a.columns])
    right = _binned(b, "start", "end", width).select(
        F.col(key).alias("_k"), "_bin", *[F.col(c).alias(b_prefix + c) for c in b.columns])
    joined = left.join(right, ["_k", "_bin"])
    a_s, a_e = F.col(a_prefix + "start"), F.col(a_prefix + "end")
    b_s, b_e = F.col(b_prefix + "start"), F.col(b_prefix + "end")
    overlap = (a_e > b_s) & (a_s < b_e)
    home = F.col("_bin") == F.floor(F.greatest(a_s, b_s) / width)
    return joined.where(overlap & home).drop("_k", "_bin")


def interval_flag(a: DataFrame, b: DataFrame, key: str = "key", width: int = DEFAULT_BIN,
                  name: str = "overlaps") -> DataFrame:
    """Every row of ``a`` with whether any row of ``b`` on its key overlaps it."""
    ids = a.select(key, "start", "end").distinct()
    left = _binned(ids, "start", "end", width)
    right = _binned(b.select(key, "start", "end"), "start", "end", width).select(
        F.col(key), "_bin", F.col("start").alias("_bs"), F.col("end").alias("_be"))
    cond = ((left[key] == right[key]) & (left["_bin"] == right["_bin"])
            & (left["end"] > right["_bs"]) & (left["start"] < right["_be"]))
    hit = left.join(right, cond, "left_semi").select(key, "start", "end").distinct()
    flagged = hit.withColumn(name, F.lit(True))
    return (a.join(flagged, [key, "start", "end"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def nearest_distance(points: DataFrame, sites: DataFrame, key: str = "key",
                     pos: str = "pos") -> DataFrame:
    """``(key, pos, distance)`` for each distinct point: absolute distance to the nearest site
    on the same key, null when the key has no site.

    A two-way as-of join: points and sites are put in one total order by (key, position); the
    nearest site at or before a point is a running max, the one at or after a running min,
    both computed across range partitions so a hot key never lands in a single task.
    """
    s = sites.select(F.col(key).alias("_k"), F.col(pos).alias("_p")).distinct().select(
        "_k", "_p", F.lit(0).alias("_kind"), F.struct("_k", "_p").alias("_site"))
    p = points.select(F.col(key).alias("_k"), F.col(pos).alias("_p")).distinct().select(
        "_k", "_p", F.lit(1).alias("_kind"), F.lit(None).cast(s.schema["_site"].dataType)
        .alias("_site"))
    both = s.unionByName(p)
    fwd = running_agg(both, [F.col("_k"), F.col("_p"), F.col("_kind")], ["_site"], "max",
                      prefix="before")
    bwd = running_agg(fwd, [F.col("_k").desc(), F.col("_p").desc(), F.col("_kind")],
                      ["_site"], "min", prefix="after")
    before, after = F.col("before_site"), F.col("after_site")
    d_before = F.when(before["_k"] == F.col("_k"), F.col("_p") - before["_p"])
    d_after = F.when(after["_k"] == F.col("_k"), after["_p"] - F.col("_p"))
    return (bwd.where(F.col("_kind") == 1)
            .select(F.col("_k").alias(key), F.col("_p").alias(pos),
                    F.least(d_before, d_after).alias("distance")))


# Position weight matrix of a 4-base motif: one row per position, weights for A, C, G, T.
MOTIF_WEIGHTS = [
    [0.6, 0.1, 0.2, 0.1],
    [0.1, 0.1, 0.7, 0.1],
    [0.25, 0.25, 0.25, 0.25],
    [0.1, 0.8, 0.05, 0.05],
]


def motif_score(seq: Column, matrix: list[list[float]] = MOTIF_WEIGHTS) -> Column:
    """Largest product of position weights over every window of both strands."""
    width = len(matrix)
    tables = [F.create_map(*[x for base, w in zip("ACGT", row) for x in (F.lit(base), F.lit(w))])
              for row in matrix]

    def best(s: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(s) - width + 1)

        def window_score(i):
            score = F.lit(1.0)
            for j, table in enumerate(tables):
                score = score * F.element_at(table, F.substring(s, i + j, 1))
            return score

        return F.array_max(F.transform(starts, window_score))

    return F.greatest(best(seq), best(reverse_complement(seq)))


def md5_dna(text: Column) -> Column:
    """A 32-base DNA string from md5 of the text: hex digit value v becomes 'ACGT'[v mod 4]."""
    return F.translate(F.md5(text), "0123456789abcdef", "ACGTACGTACGTACGT")


def extract_sequence(intervals: DataFrame, genome: DataFrame, chunk: int) -> DataFrame:
    """The bases under each interval from a genome stored as fixed-size chunks
    ``(contig, chunk_index, bases)``: each interval joins only the chunks it covers, and the
    pieces are concatenated in order."""
    first = F.floor(F.col("start") / chunk)
    last = F.floor((F.col("end") - 1) / chunk)
    need = intervals.withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "chunk_index", F.explode(F.sequence(first, F.greatest(first, last))))
    pieces = need.join(genome, ["contig", "chunk_index"])
    lo = F.greatest(F.col("start") - F.col("chunk_index") * chunk, F.lit(0)) + 1
    hi = F.least(F.col("end") - F.col("chunk_index") * chunk, F.lit(chunk))
    cut = pieces.withColumn("_piece", F.substring("bases", lo.cast("int"), (hi - lo + 1).cast("int")))
    keys = [c for c in intervals.columns]
    return (cut.groupBy("_id", *keys)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                F.struct("chunk_index", "_piece"))), lambda s: s["_piece"]), "").alias("sequence"))
            .drop("_id"))
