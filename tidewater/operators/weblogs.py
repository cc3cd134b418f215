"""Web access-log analytics on combined-format lines, parsed with one JVM regex per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Combined log format: optional IPv4 address, client, user, [time], "request", status, bytes,
# "referrer", "agent". Unanchored, first match, lazy quoted fields.
COMBINED_PATTERN = (r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" '
                    r'(\d{3}) (\S+) "(.*?)" "(.*?)"')
FIELDS = ["client_ip", "client_id", "user_id", "date_time", "request", "status", "bytes",
          "referrer", "user_agent"]
REQUEST_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def parse_access_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``parsed`` and the nine fields; an unparsable line gets nine empty strings."""
    ok = F.col(col).rlike(COMBINED_PATTERN)
    fields = [F.when(ok, F.regexp_extract(col, COMBINED_PATTERN, i + 1)).otherwise(F.lit(""))
              .alias(name) for i, name in enumerate(FIELDS)]
    return lines.select("*", ok.alias("parsed"), *fields)


def request_parts(logs: DataFrame) -> DataFrame:
    """Method, URI and protocol when the request splits on single spaces into three parts."""
    parts = F.split(F.col("request"), " ", -1)
    three = F.size(parts) == 3
    return logs.select("*", *[F.when(three, parts[i]).alias(n)
                              for i, n in enumerate(["method", "uri", "protocol"])])


def request_time(logs: DataFrame) -> DataFrame:
    """The bracketed time before its first space, as a timestamp; the offset is ignored."""
    inner = F.regexp_extract("date_time", r"\[(.*?) .+\]", 1)
    return logs.withColumn("request_ts", F.try_to_timestamp(inner, F.lit(REQUEST_TIME_FORMAT)))


def parsed_log(lines: DataFrame) -> DataFrame:
    return request_time(request_parts(parse_access_log(lines)))


def status_counts(logs: DataFrame) -> DataFrame:
    """Lines per status; unparsable lines count under '0'."""
    status = F.when(F.col("parsed"), F.col("status")).otherwise(F.lit("0"))
    return logs.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("lines"))


def broken_uris(logs: DataFrame, status: str = "404") -> DataFrame:
    """Distinct (request, uri) pairs answered with ``status``, with their hits."""
    return (logs.where(F.col("parsed") & (F.col("status") == status))
            .groupBy("request", "uri").agg(F.count(F.lit(1)).alias("hits")))


def uri_hits(logs: DataFrame) -> DataFrame:
    """Hits per URI (second space-separated part of the request) of parsed lines."""
    parts = F.split(F.col("request"), " ", -1)
    return (logs.where(F.col("parsed") & (F.size(parts) >= 2))
            .groupBy(parts[1].alias("uri")).agg(F.count(F.lit(1)).alias("hits")))
