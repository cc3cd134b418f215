"""Ordered-series operators over long tables ``(series, day, value)``: trimming and padding to a
study window, weekday calendars with last-value carry, lagged differences and alignment.

Windows are partitioned by series and ordered by day; a series holds at most one row per day
of the study window, so every window partition is bounded by the window length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_closes(prices: DataFrame, series: str = "symbol", day: str = "day",
                 value: str = "close") -> DataFrame:
    """One usable row per (series, day): non-null values, the largest on a repeated day."""
    usable = prices.where(F.col(series).isNotNull() & F.col(day).isNotNull()
                          & F.col(value).isNotNull())
    return usable.groupBy(series, day).agg(F.max(value).alias(value), F.max("kind").alias("kind"))


def trim_series(daily: DataFrame, start: dt.date, end: dt.date, min_points: int,
                series: str = "symbol", day: str = "day") -> DataFrame:
    """Drop series with fewer than ``min_points`` days over their whole history, then keep
    the days in ``[start, end]``."""
    counts = daily.groupBy(series).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_points).select(series)
    return (daily.join(counts, series, "left_semi")
            .where((F.col(day) >= F.lit(start)) & (F.col(day) <= F.lit(end))))


def fill_weekdays(trimmed: DataFrame, start: dt.date, end: dt.date, series: str = "symbol",
                  day: str = "day", value: str = "close") -> DataFrame:
    """Every weekday in ``[start, end)`` for every series, carrying the latest value at or
    before the day forward (weekend values included); days before the first in-window value
    take that first value."""
    n_days = (end - start).days
    spark = trimmed.sparkSession
    calendar = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int"))
                                          .alias(day))
    keys = trimmed.groupBy(series).agg(F.max("kind").alias("kind"),
                                       F.min_by(value, day).alias("_first"))
    grid = keys.crossJoin(F.broadcast(calendar))
    joined = grid.join(trimmed.select(series, day, value), [series, day], "left")
    w = Window.partitionBy(series).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    carried = F.coalesce(F.last(value, ignorenulls=True).over(w), F.col("_first"))
    filled = joined.withColumn(value, carried)
    return (filled.where(F.dayofweek(day).between(2, 6))
            .select(series, "kind", day, value))


def lagged_difference(df: DataFrame, lag: int, series: str = "symbol", day: str = "day",
                      value: str = "close", out: str = "ret") -> DataFrame:
    """``value - value(lag rows earlier)`` per series in day order; the first ``lag`` rows of
    each series give no row."""
    w = Window.partitionBy(series).orderBy(day)
    return (df.withColumn(out, F.col(value) - F.lag(value, lag).over(w))
            .where(F.col(out).isNotNull()).drop(value))


def align_series(df: DataFrame, names: list[str], series: str = "symbol", day: str = "day",
                 value: str = "ret") -> DataFrame:
    """One row per day and one column per named series."""
    return df.groupBy(day).pivot(series, names).agg(F.first(value))
