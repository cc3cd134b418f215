"""Relational building blocks: exact global ranks and running sums without a single-task window,
top-k per group, ordered collection, distinct counts and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


_COMBINE = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest),
            "min": (F.min, F.least)}


def running_agg(df: DataFrame, order: Sequence[Column], cols: Sequence[str], fn: str = "sum",
                prefix: str = "cum_", inclusive: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><c>``: ``fn`` (sum, max or min) of ``c`` over the rows before this one
    in ``order`` (and this one when ``inclusive``).

    ``order`` must be a total order. Rows are range-partitioned on it, so a hot key is split
    over several tasks; each task aggregates its own rows, and the totals of the partitions
    before it (one small row per partition) are folded in through a broadcast join.
    """
    agg, combine = _COMBINE[fn]
    n = _partitions(df, partitions)
    # Range bounds come from a sample, and a recomputed input may be sampled differently; the
    # partitioned rows are therefore written once to the checkpoint folder and read by both
    # the per-partition pass and the offsets pass.
    ranged = cut_lineage(df.repartitionByRange(n, *order)).withColumn(
        "_pid", F.spark_partition_id())
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                     end)
    local = ranged.select("*", *[agg(c).over(local_w).alias(f"_loc_{c}") for c in cols])
    totals = ranged.groupBy("_pid").agg(*[agg(c).alias(f"_tot_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[agg(f"_tot_{c}").over(before).alias(f"_off_{c}")
                                      for c in cols])
    joined = local.join(F.broadcast(offsets), "_pid")

    def fold(c):
        loc, off = F.col(f"_loc_{c}"), F.col(f"_off_{c}")
        if fn == "sum":
            return F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0))
        return F.coalesce(combine(loc, off), loc, off)

    return joined.select(*[F.col(c) for c in df.columns],
                         *[fold(c).alias(f"{prefix}{c}") for c in cols])


def running_sums(df: DataFrame, order: Sequence[Column], sums: Sequence[str],
                 prefix: str = "cum_", partitions: int | None = None) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over every row at or before this one in ``order``."""
    return running_agg(df, order, sums, "sum", prefix, True, partitions)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (a total order), computed across partitions."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, order, ["_one"], prefix="_pos", partitions=partitions)
    return ranked.withColumnRenamed("_pos_one", name).drop("_one")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (``k`` bounds the result)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark trims each group map-side before the shuffle."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def lg_config_k(rsd: float) -> int:
    """Smallest HLL register exponent whose standard error 1.04/sqrt(2^k) is at most ``rsd``."""
    k = 4
    while 1.04 / (2 ** k) ** 0.5 > rsd:
        k += 1
    return min(k, 21)


def approx_distinct(col: str, rsd: float = 0.05) -> Column:
    """Approximate distinct count from a mergeable HLL sketch; exact for small counts."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k(rsd)))


def transform_column(df: DataFrame, col: str, expr: Column, alias: str) -> DataFrame:
    """Replace ``col`` by ``expr`` named ``alias``, keeping the order of the other columns."""
    return df.select(*[expr.alias(alias) if c == col else F.col(c) for c in df.columns])


def filter_bounds(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]
                  ) -> DataFrame:
    """Rows strictly inside every ``(low, high)`` bound (``None`` leaves a side open)."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        if lo is not None:
            cond = cond & (F.col(c) > lo)
        if hi is not None:
            cond = cond & (F.col(c) < hi)
    return df.where(cond)


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each value combination, largest first (ties by value)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), *[F.col(c).asc_nulls_last() for c in cols]))


def count_distribution(df: DataFrame, col: str) -> DataFrame:
    """How many values of ``col`` occur exactly n times: ``(n, values)``."""
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("n").agg(F.count(F.lit(1)).alias("values"))


def left_join_default(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      defaults: dict[str, object]) -> DataFrame:
    """Left outer join; unmatched rows take ``defaults`` for the right-hand columns."""
    joined = left.join(right, list(keys), "left")
    return joined.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c)
                           if c in defaults else F.col(c) for c in joined.columns])


def resolve_aliases(df: DataFrame, aliases: DataFrame, col: str) -> DataFrame:
    """Replace ids found in ``aliases(alias, canonical)`` by their canonical id (one hop);
    unmatched ids are kept."""
    a = aliases.select(F.col("alias").alias(col), F.col("canonical").alias("_canon"))
    return (df.join(a, col, "left").withColumn(col, F.coalesce("_canon", col))
            .select(*df.columns))


def off_topic_visits(events: DataFrame, users: DataFrame, user: str = "user_id",
                     topic: str = "topic", topics: str = "topics") -> DataFrame:
    """Per user, events whose topic is not in the user's topic list."""
    joined = events.join(users.select(user, topics), user)
    return (joined.where(~F.array_contains(F.col(topics), F.col(topic)))
            .groupBy(user).agg(F.count(F.lit(1)).alias("off_topic")))


def sample_rows(df: DataFrame, fraction: float, key: str | None = None, seed: int = 7,
                with_replacement: bool = False) -> DataFrame:
    """A sample of rows: Spark's sampler, or with ``key`` a repeatable one that keeps a row
    when the md5 hash of (key, seed) falls below ``fraction``."""
    if key is None:
        return df.sample(with_replacement, fraction, seed)
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.col(key).cast("string"), F.lit(seed))),
                           1, 8), 16, 10).cast("double") / float(1 << 32)
    return df.where(h < fraction)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()
