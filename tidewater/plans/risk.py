"""Price-history and portfolio-risk jobs over ``price_history``: cleaned weekday series,
two-week moves, factor moments and weights, Monte Carlo and historical value at risk, Kupiec
back-test and return density."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import risk, series
from tidewater.session import cut_lineage, read_table

START = dt.date(2019, 1, 1)
END = dt.date(2024, 1, 1)
MIN_POINTS = 1310
RETURN_LAG = 9
TRIALS = 10_000_000
LEVEL = 0.05


def price_series_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday closing prices per symbol over the study window, gaps carried forward."""
    daily = series.daily_closes(read_table(spark, base_dir, "price_history"))
    trimmed = series.trim_series(daily, START, END, MIN_POINTS)
    return series.fill_weekdays(trimmed, START, END)


def two_week_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weekday's price minus the price nine weekdays earlier."""
    return series.lagged_difference(price_series_filled(spark, base_dir), RETURN_LAG)


def _returns(spark, base_dir):
    r = two_week_returns(spark, base_dir)
    return r.where(F.col("kind") == "factor"), r.where(F.col("kind") == "stock")


def factor_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    factors, _ = _returns(spark, base_dir)
    return risk.factor_moments(factors)


def factor_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    factors, stocks = _returns(spark, base_dir)
    return risk.instrument_weights(stocks, risk.factor_features(factors))


def _model(spark, base_dir):
    factors, stocks = _returns(spark, base_dir)
    weights = risk.instrument_weights(stocks, risk.factor_features(factors))
    return risk.portfolio_model(weights, risk.factor_moments(factors))


def monte_carlo_var(spark: SparkSession, base_dir: str, trials: int = TRIALS, seed: int = 42
                    ) -> DataFrame:
    """5% value at risk and conditional value at risk over simulated market scenarios."""
    mean, cov, w, b = _model(spark, base_dir)
    rets = risk.monte_carlo_returns(spark, mean, cov, w, b, trials, seed)
    m = max(trials // 20, 1)
    var, cvar = risk.smallest_stats(rets, "ret", m, trials)
    return spark.createDataFrame([(trials, var, cvar)], "trials long, var double, cvar double")


def var_bootstrap_interval(spark: SparkSession, base_dir: str, trials: int = TRIALS,
                           resamples: int = 100, p: float = 0.05, seed: int = 42) -> DataFrame:
    """Bootstrap interval of the simulated VaR: each resample weights every trial by a
    Poisson(1) count; the resample's VaR is its weighted m-th smallest return. The sorted
    resample statistics are read at positions int(R p / 2 - 1) and ceil(R (1 - p / 2)),
    clamped to the range."""
    mean, cov, w, b = _model(spark, base_dir)
    rets = risk.monte_carlo_returns(spark, mean, cov, w, b, trials, seed)
    stats = risk.bootstrap_var(rets, "ret", resamples, seed)
    lo_i = max(int(resamples * p / 2 - 1), 0)
    hi_i = min(math.ceil(resamples * (1 - p / 2)), resamples - 1)
    vals = sorted(r["var"] for r in stats.collect())
    return spark.createDataFrame([(resamples, lo_i, vals[lo_i], hi_i, vals[hi_i])],
                                 "resamples int, low_position int, low double, "
                                 "high_position int, high double")


def portfolio_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(day, ret)``: summed stock returns on days where every stock has a return."""
    _, stocks = _returns(spark, base_dir)
    on = stocks.join(risk.common_days(stocks), "day", "left_semi")
    return on.groupBy("day").agg(F.sum("ret").alias("ret"))


def historical_var_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    hist = portfolio_history(spark, base_dir).cache()
    n = hist.count()
    m = max(n // 20, 1)
    var, _ = risk.smallest_stats(hist, "ret", m, n)
    failures = hist.where(F.col("ret") < var).count()
    lr, p_value = risk.kupiec(n, failures, LEVEL)
    hist.unpersist()
    return spark.createDataFrame([(n, var, failures, lr, p_value)],
                                 "days long, var double, failures long, lr double, "
                                 "p_value double")


def portfolio_risk_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock's mean return on the portfolio's worst days and its share of that loss."""
    _, stocks = _returns(spark, base_dir)
    daily = cut_lineage(portfolio_history(spark, base_dir))
    n = daily.count()
    var = risk.smallest_stats(daily, "ret", max(n // 20, 1), n)[0] if n else 0.0
    return risk.tail_contributions(stocks, daily, var)


def return_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.kernel_density(portfolio_history(spark, base_dir), "ret", 100).select(
        "i", "x", "density")


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_FILLED_SQL = """
WITH daily AS (SELECT symbol, day, max(close) AS close, max(kind) AS kind FROM price_history
               WHERE symbol IS NOT NULL AND day IS NOT NULL AND close IS NOT NULL GROUP BY ALL),
keep AS (SELECT symbol FROM daily GROUP BY symbol HAVING count(*) >= 1310),
win AS (SELECT * FROM daily WHERE symbol IN (SELECT symbol FROM keep)
        AND day BETWEEN DATE '2019-01-01' AND DATE '2024-01-01'),
firsts AS (SELECT symbol, max(kind) AS kind, arg_min(close, day) AS first_close FROM win
           GROUP BY symbol),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2024-01-01',
        INTERVAL 1 DAY) t(d)),
grid AS (SELECT f.symbol, f.kind, f.first_close, c.day FROM firsts f CROSS JOIN cal c),
filled AS (SELECT g.symbol, g.kind, g.day,
             coalesce(last(w.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), g.first_close) AS close
           FROM grid g LEFT JOIN win w ON w.symbol = g.symbol AND w.day = g.day),
wk AS (SELECT * FROM filled WHERE isodow(day) <= 5)
"""

PRICE_SERIES_FILLED_SQL = _FILLED_SQL + "SELECT symbol, kind, day, close FROM wk"

TWO_WEEK_RETURNS_SQL = _FILLED_SQL + """
SELECT symbol, kind, day, ret FROM (
  SELECT symbol, kind, day,
         close - lag(close, 9) OVER (PARTITION BY symbol ORDER BY day) AS ret FROM wk)
WHERE ret IS NOT NULL
"""

FACTOR_MOMENTS_SQL = _FILLED_SQL + """
, r AS (SELECT symbol, day, close - lag(close, 9) OVER (PARTITION BY symbol ORDER BY day) AS ret
        FROM wk WHERE kind = 'factor'),
f AS (SELECT * FROM r WHERE ret IS NOT NULL),
d AS (SELECT day FROM f GROUP BY day
      HAVING count(DISTINCT symbol) = (SELECT count(DISTINCT symbol) FROM f)),
c AS (SELECT * FROM f WHERE day IN (SELECT day FROM d))
SELECT a.symbol AS factor_a, b.symbol AS factor_b, avg(a.ret) AS mean_a,
       covar_samp(a.ret, b.ret) AS covariance, count(*) AS days
FROM c a JOIN c b USING (day) GROUP BY ALL
"""

RETURN_DENSITY_SQL = _FILLED_SQL + """
, r AS (SELECT symbol, kind, day,
               close - lag(close, 9) OVER (PARTITION BY symbol ORDER BY day) AS ret FROM wk),
s AS (SELECT * FROM r WHERE kind = 'stock' AND ret IS NOT NULL),
d AS (SELECT day FROM s GROUP BY day
      HAVING count(DISTINCT symbol) = (SELECT count(DISTINCT symbol) FROM s)),
p AS (SELECT day, sum(ret) AS ret FROM s WHERE day IN (SELECT day FROM d) GROUP BY day),
st AS (SELECT min(ret) AS lo, max(ret) AS hi, stddev_pop(ret) AS sd, count(*) AS n FROM p),
g AS (SELECT i::INTEGER AS i, lo + i * (hi - lo) / 100 AS x, 1.06 * sd * power(n, -0.2) AS h
      FROM st, range(100) t(i))
SELECT g.i, g.x, avg(exp(-power((g.x - p.ret) / g.h, 2) / 2) / sqrt(2 * pi()) / g.h) AS density
FROM g, p GROUP BY g.i, g.x
"""

PORTFOLIO_RISK_CONTRIBUTIONS_SQL = _FILLED_SQL + """
, r AS (SELECT symbol, kind, day,
               close - lag(close, 9) OVER (PARTITION BY symbol ORDER BY day) AS ret FROM wk),
s AS (SELECT * FROM r WHERE kind = 'stock' AND ret IS NOT NULL),
d AS (SELECT day FROM s GROUP BY day
      HAVING count(DISTINCT symbol) = (SELECT count(DISTINCT symbol) FROM s)),
p AS MATERIALIZED (SELECT day, sum(ret) AS ret FROM s WHERE day IN (SELECT day FROM d)
                   GROUP BY day),
o AS (SELECT ret, row_number() OVER (ORDER BY ret) AS i, count(*) OVER () AS n FROM p),
v AS (SELECT ret AS var FROM o WHERE i = greatest(n // 20, 1)),
m AS (SELECT symbol, count(*) FILTER (p.ret <= var) AS tail_days,
             avg(s.ret) FILTER (p.ret <= var) AS tail_return, avg(s.ret) AS mean_return
      FROM s JOIN p USING (day), v GROUP BY symbol)
SELECT *, tail_return / nullif(sum(tail_return) OVER (), 0) AS share FROM m
"""
