"""Portfolio risk: factor moments, per-instrument least squares, Monte Carlo trials, exact
order statistics at scale, Kupiec back-testing and kernel density estimates."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.vectors import signed_power_features
from tidewater.operators.relational import global_rank


def common_days(returns: DataFrame, series: str = "symbol", day: str = "day") -> DataFrame:
    """Days on which every series of ``returns`` has a row."""
    n = returns.select(series).distinct().agg(F.count(F.lit(1)).alias("_s"))
    per_day = returns.groupBy(day).agg(F.count_distinct(series).alias("_c"))
    return per_day.crossJoin(F.broadcast(n)).where(F.col("_c") == F.col("_s")).select(day)


def factor_moments(factors: DataFrame, series: str = "symbol", day: str = "day",
                   value: str = "ret") -> DataFrame:
    """Per ordered factor pair: mean of the first, sample covariance and the day count, over
    days common to all factors."""
    on = factors.join(common_days(factors, series, day), day, "left_semi")
    a = on.select(day, F.col(series).alias("factor_a"), F.col(value).alias("_a"))
    b = on.select(day, F.col(series).alias("factor_b"), F.col(value).alias("_b"))
    return a.join(b, day).groupBy("factor_a", "factor_b").agg(
        F.avg("_a").alias("mean_a"), F.covar_samp("_a", "_b").alias("covariance"),
        F.count(F.lit(1)).alias("days"))


def factor_features(factors: DataFrame, series: str = "symbol", day: str = "day",
                    value: str = "ret") -> DataFrame:
    """``(day, features)``: signed powers of the factor returns (factors in name order) on the
    days common to all factors."""
    on = factors.join(common_days(factors, series, day), day, "left_semi")
    arr = on.groupBy(day).agg(F.transform(F.array_sort(F.collect_list(
        F.struct(F.col(series), F.col(value)))), lambda s: s[value]).alias("_x"))
    return arr.select(day, signed_power_features(F.col("_x")).alias("features"))


def _ols(pdf: pd.DataFrame) -> pd.DataFrame:
    x = np.vstack(pdf["features"].to_numpy())
    y = pdf["ret"].to_numpy(dtype=float)
    design = np.hstack([np.ones((len(y), 1)), x])
    if len(y) < design.shape[1] or np.linalg.matrix_rank(design) < design.shape[1]:
        return pd.DataFrame({"symbol": [], "term": [], "weight": []})
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    terms = ["intercept"] + [f"f{i}" for i in range(design.shape[1] - 1)]
    return pd.DataFrame({"symbol": pdf["symbol"].iloc[0], "term": terms, "weight": coef})


def instrument_weights(stocks: DataFrame, features: DataFrame, day: str = "day") -> DataFrame:
    """Per instrument, ordinary least squares with intercept of its return on the day's
    features. Each instrument's days (a bounded history) are solved in one task with NumPy;
    instruments without full rank are left out."""
    rows = stocks.select("symbol", day, "ret").join(features, day)
    return rows.groupBy("symbol").applyInPandas(
        _ols, "symbol string, term string, weight double")


def portfolio_model(weights: DataFrame, moments: DataFrame):
    """Model-sized summary on the driver: factor means, covariance, total weights.

    The portfolio return is linear in the features, so the instruments' weights are summed once.
    """
    mom = moments.orderBy("factor_a", "factor_b").collect()
    names = sorted({r["factor_a"] for r in mom})
    k = len(names)
    mean = np.zeros(k)
    cov = np.zeros((k, k))
    for r in mom:
        i, j = names.index(r["factor_a"]), names.index(r["factor_b"])
        cov[i, j] = r["covariance"]
        if i == j:
            mean[i] = r["mean_a"]
    totals = {r["term"]: r["w"] for r in
              weights.groupBy("term").agg(F.sum("weight").alias("w")).collect()}
    w = np.array([totals.get(f"f{i}", 0.0) for i in range(3 * k)])
    return mean, cov, w, totals.get("intercept", 0.0)


def monte_carlo_returns(spark, mean, cov, weights, intercept, trials: int, seed: int = 42,
                        partitions: int | None = None) -> DataFrame:
    """``(trial, ret)``: portfolio returns under multivariate-normal factor draws.

    Draws are ``mean + L z`` with ``L`` the Cholesky factor of the covariance (a k x k literal
    in the plan) and ``z`` independent standard normals generated inside each task.
    """
    k = len(mean)
    chol = np.linalg.cholesky(cov + np.eye(k) * 1e-18)
    n_parts = partitions or max(spark.sparkContext.defaultParallelism, trials // 1_000_000)
    base = spark.range(0, trials, numPartitions=n_parts)
    # A task's generator starts at its seed plus its partition number, so seeds lie further apart.
    z = [F.randn(seed + j * n_parts) for j in range(k)]
    x = [F.lit(float(mean[i])) + sum((F.lit(float(chol[i, j])) * z[j] for j in range(i + 1)),
                                     F.lit(0.0)) for i in range(k)]
    feats = [F.signum(v) * v * v for v in x] + [F.signum(v) * F.sqrt(F.abs(v)) for v in x] + x
    ret = sum((F.lit(float(weights[i])) * feats[i] for i in range(3 * k)), F.lit(float(intercept)))
    return base.select(F.col("id").alias("trial"), ret.alias("ret"))


def smallest_stats(df: DataFrame, col: str, m: int, n: int, slack: float = 0.002
                   ) -> tuple[float, float]:
    """The ``m``-th smallest value of ``col`` (no interpolation) and the mean of the ``m``
    smallest, exactly.

    An approximate quantile brackets the m-th value; only rows inside the bracket are ranked
    exactly. If the bracket misses, every row is ranked.
    """
    q = m / n
    lo_q, hi_q = max(q - slack, 0.0), min(q + slack, 1.0)
    bounds = df.agg(F.percentile_approx(col, [lo_q, hi_q], 10_000).alias("b")).first()["b"]
    lo, hi = bounds
    s = df.agg(F.count(F.when(F.col(col) < lo, 1)).alias("below"),
               F.sum(F.when(F.col(col) < lo, F.col(col))).alias("below_sum"),
               F.count(F.when((F.col(col) >= lo) & (F.col(col) <= hi), 1)).alias("inside")
               ).first()
    below, below_sum = s["below"], s["below_sum"] or 0.0
    if below < m <= below + s["inside"]:
        part = df.where((F.col(col) >= lo) & (F.col(col) <= hi))
        need = m - below
    else:
        part, need, below_sum = df, m, 0.0
    ranked = global_rank(part.select(col), [F.col(col)], "_r").where(F.col("_r") <= need)
    r = ranked.agg(F.max(col).alias("v"), F.sum(col).alias("t")).first()
    return float(r["v"]), float((below_sum + r["t"]) / m)


def tail_contributions(returns: DataFrame, daily: DataFrame, var: float) -> DataFrame:
    """Per symbol of ``returns`` (symbol, day, ret): its mean return on the days whose portfolio
    return in ``daily`` (day, ret) is at most ``var``, on all days, and its share of the tail's
    sum over symbols (null if that is 0)."""
    days = daily.select("day", (F.col("ret") <= var).alias("tail"))
    means = returns.join(days, "day").groupBy("symbol").agg(
        F.count(F.when(F.col("tail"), 1)).alias("tail_days"),
        F.avg(F.when(F.col("tail"), F.col("ret"))).alias("tail_return"),
        F.avg("ret").alias("mean_return"))
    total = means.agg(F.sum("tail_return").alias("total"))
    return means.crossJoin(F.broadcast(total)).select(
        "symbol", "tail_days", "tail_return", "mean_return",
        F.when(F.col("total") != 0, F.col("tail_return") / F.col("total")).alias("share"))


def kupiec(n: int, failures: int, p: float) -> tuple[float, float]:
    """Kupiec proportion-of-failures likelihood ratio and its chi-squared(1) p-value, with
    ``0 ln 0`` taken as 0."""
    def xlogy(x, y):
        return 0.0 if x == 0 else x * math.log(y)

    q = failures / n
    lr = -2.0 * (xlogy(n - failures, 1 - p) + xlogy(failures, p)
                 - xlogy(n - failures, 1 - q) - xlogy(failures, q))
    lr = max(lr, 0.0)
    return lr, math.erfc(math.sqrt(lr / 2.0))


def kernel_density(sample: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian density on ``points`` even grid points over ``[min, max)`` with bandwidth
    ``1.06 * sigma * n^(-1/5)`` (population sigma). The grid is broadcast; each task sums its
    own samples' contributions."""
    st = sample.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                    F.stddev_pop(col).alias("sd"), F.count(F.lit(1)).alias("n"))
    spark = sample.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("i")).crossJoin(st).select(
        "i", (F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / points).alias("x"),
        (1.06 * F.col("sd") * F.pow(F.col("n"), -0.2)).alias("h"))
    z = (F.col("x") - F.col(col)) / F.col("h")
    dens = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) / F.col("h")
    return (sample.select(col).crossJoin(F.broadcast(grid))
            .groupBy("i", "x").agg(F.avg(dens).alias("density")))


def poisson_one(u):
    """A Poisson(1) draw from a uniform column by inverting the CDF (truncated where the
    remaining mass is below 1e-12)."""
    draws, cdf, term, k = F.lit(0), 0.0, math.exp(-1.0), 0
    while 1.0 - cdf > 1e-12:
        cdf += term
        draws = draws + F.when(u > F.lit(cdf), 1).otherwise(0)
        k += 1
        term /= k
    return draws


def bootstrap_var(rets: DataFrame, col: str, resamples: int, seed: int, level: float = 0.05,
                  band: float = 0.01) -> DataFrame:
    """``(replicate, var)``: the value at risk of ``resamples`` Poisson-bootstrap resamples.

    Every trial gets a Poisson(1) weight per replicate; a replicate's VaR is the value where the
    cumulative weight, in value order, first reaches (total weight) div 20. Only trials inside
    a band around the level's quantile can hold that value, so only they are weighted one by
    one; the total weight below and above the band is a single Poisson count per replicate.
    """
    spark = rets.sparkSession
    lo, hi = rets.agg(F.percentile_approx(col, [max(level - band, 0.0), min(level + band, 1.0)],
                                          10_000).alias("b")).first()["b"]
    c = rets.agg(F.count(F.when(F.col(col) < lo, 1)).alias("below"),
                 F.count(F.when(F.col(col) > hi, 1)).alias("above")).first()
    rng = np.random.default_rng(seed)
    reps = spark.createDataFrame(
        [(r, int(b), int(a)) for r, (b, a) in enumerate(zip(
            rng.poisson(c["below"], resamples), rng.poisson(c["above"], resamples)))],
        "replicate int, below long, above long")
    inside = rets.where((F.col(col) >= lo) & (F.col(col) <= hi)).select(col)
    weighted = inside.select(col, F.explode(F.sequence(F.lit(0), F.lit(resamples - 1)))
                             .alias("replicate")).withColumn("w", poisson_one(F.rand(seed)))
    weighted = weighted.where(F.col("w") > 0).join(F.broadcast(reps), "replicate")
    per = Window.partitionBy("replicate")
    run = per.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    scored = (weighted.withColumn("_tot", F.sum("w").over(per) + F.col("below") + F.col("above"))
              .withColumn("_cum", F.sum("w").over(run) + F.col("below")))
    target = F.greatest(F.floor(F.col("_tot") * level), F.lit(1))
    found = scored.where(F.col("_cum") >= target).groupBy("replicate").agg(
        F.min(col).alias("var"), F.first("below").alias("_b"), F.first(target).alias("_m"))
    bad = found.where(F.col("_b") >= F.col("_m")).limit(1).count()
    if bad or found.count() < resamples:
        raise RuntimeError("bootstrap band too narrow for this sample; widen it")
    return found.select("replicate", "var")
