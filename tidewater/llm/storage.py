"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import scratch_path


def save_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path in the shared checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, and every later use sees
    the same rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
