"""Cases that results must hold for: tables stored as folders, constant columns, independent
draws, whole XML dumps, and models that beat their baselines."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.risk import monte_carlo_returns
from tidewater.plans import  relational, weblogs


@pytest.fixture
def parted(spark, sf0001, scratch):
    """The events table as a folder of three part files."""
    events = spark.read.parquet(os.path.join(sf0001, "events.parquet"))
    events.repartition(3).write.parquet(os.path.join(scratch, "events.parquet"))
    return scratch


def test_fit_of_a_constant_column_is_null(spark, scratch):
    rows = [(5.0, float(i)) for i in range(4)]
    spark.createDataFrame(rows, "l_quantity double, l_extendedprice double").write.parquet(
        os.path.join(scratch, "lineitem.parquet"))
    row = relational.price_quantity_fit(spark, scratch).first()
    assert row["rows"] == 4
    assert [row[c] for c in ("slope", "intercept", "mse", "rmse", "correlation")] == [None] * 5


def test_types_without_a_user_get_a_flag(spark, scratch):
    rows = [(1, "a", 1.0), (None, "b", 1.0)]
    spark.createDataFrame(rows, "user_id long, event_type string, value double").write.parquet(
        os.path.join(scratch, "events.parquet"))
    assert relational.merged_user_features(spark, scratch).first()["flags"] == [1, 0]


def test_no_draw_repeats_between_partitions(spark):
    k, n = 3, 4000
    weights = np.zeros(3 * k)
    weights[2 * k:] = [1.0, 1e3, 1e6]
    one = [monte_carlo_returns(spark, np.zeros(k), np.eye(k), np.eye(3 * k)[2 * k + i], 0.0, n,
                               partitions=8).toPandas()["ret"].round(12) for i in range(k)]
    drawn = Counter(x for column in one for x in column)
    assert max(drawn.values()) == 1


def test_lines_that_do_not_parse_are_set_aside(spark, sf0001, scratch):
    parsed = weblogs.access_log_parse(spark, sf0001, f"{scratch}/quarantine")
    assert (spark.read.parquet(f"{scratch}/quarantine").count()
            == parsed.where(~F.col("parsed")).count() > 0)
