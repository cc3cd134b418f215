"""Visits: a visitor's web requests, cut where the visitor paused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.relational import running_agg, running_sums

PAUSE_SECONDS = 30 * 60
VISITOR = ["client_ip", "user_agent"]


def visits(logs: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit of each visitor (address and agent) in parsed log lines.

    A request more than ``pause_seconds`` after the visitor's previous one starts a new visit.
    Lines without a time or an address are left out. Requests are first summed per second; the
    cuts then come from running values over all visitors in order, so that a very busy visitor
    is spread over tasks.
    """
    parts = F.split("request", " ", -1)
    uri = F.when(F.size(parts) >= 2, F.get(parts, F.lit(1)))
    size = F.when(F.col("bytes").rlike("^[0-9]+$"), F.col("bytes").try_cast("long"))
    seconds = (logs.where(F.col("request_ts").isNotNull() & (F.col("client_ip") != ""))
               .groupBy(*VISITOR, "request_ts")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count(F.when(F.col("status").cast("int") >= 400, 1)).alias("errors"),
                    F.sum(F.coalesce(size, F.lit(0))).alias("bytes"), F.min(uri).alias("uri")))
    order = [F.col(c) for c in (*VISITOR, "request_ts")]
    me = F.struct(*VISITOR, "request_ts").alias("me")
    before = running_agg(seconds.select("*", me), order, ["me"], "max", "before_", inclusive=False)
    same = (F.col("before_me.client_ip") == F.col("client_ip")) & (
        F.col("before_me.user_agent") == F.col("user_agent"))
    gap = F.unix_seconds("request_ts") - F.unix_seconds("before_me.request_ts")
    starts = F.when(same & (gap <= pause_seconds), 0).otherwise(1).cast("long")
    numbered = running_sums(before.select(*seconds.columns, starts.alias("starts")), order, ["starts"])
    asked = F.when(F.col("uri").isNotNull(), F.struct("request_ts", "uri"))
    found = numbered.groupBy(*VISITOR, "cum_starts").agg(
        F.min("request_ts").alias("start_ts"), F.max("request_ts").alias("end_ts"),
        *[F.sum(c).alias(c) for c in ("requests", "errors", "bytes")],
        F.min(asked)["uri"].alias("entry_uri"), F.max(asked)["uri"].alias("exit_uri"))
    first = found.groupBy(*VISITOR).agg(F.min("cum_starts").alias("first"))
    return found.join(first, VISITOR).select(
        *VISITOR, (F.col("cum_starts") - F.col("first") + 1).cast("int").alias("visit"),
        "start_ts", "end_ts", "requests", "errors", "bytes", "entry_uri", "exit_uri")
