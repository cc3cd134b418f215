"""Access-log jobs over the ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import weblogs
from tidewater.operators.relational import top_k
from tidewater.operators.visits import visits
from tidewater.session import read_table, scratch_path


def access_log_parse(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None
                     ) -> DataFrame:
    """Every access line with its nine fields, request parts and request time. Lines that do not
    parse are also written to ``quarantine_dir``, by default a new shared folder."""
    lines = read_table(spark, base_dir, "access_lines")
    parsed = weblogs.parsed_log(lines).select(
        "source", "line", "parsed", *weblogs.FIELDS, "method", "uri", "protocol", "request_ts")
    write_parse_quarantine(parsed, quarantine_dir or scratch_path(spark, "access-quarantine"))
    return parsed


def write_parse_quarantine(parsed: DataFrame, path: str) -> None:
    """Write the lines that did not parse to a new folder."""
    (parsed.where(~F.col("parsed")).select("source", "line").write.mode("errorifexists")
     .parquet(path))


def access_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per HTTP status; unparsable lines under '0'."""
    lines = read_table(spark, base_dir, "access_lines")
    return weblogs.status_counts(weblogs.parse_access_log(lines))


def access_broken_uris(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests and URIs answered with 404."""
    lines = read_table(spark, base_dir, "access_lines")
    return weblogs.broken_uris(weblogs.request_parts(weblogs.parse_access_log(lines)))


def access_top_uris(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most requested URIs."""
    lines = read_table(spark, base_dir, "access_lines")
    hits = weblogs.uri_hits(weblogs.parse_access_log(lines))
    ranked = top_k(hits, [F.col("hits").desc(), F.col("uri").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "uri", "hits")


def access_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visitor's visits, cut at pauses of more than 30 minutes."""
    return visits(weblogs.parsed_log(read_table(spark, base_dir, "access_lines")))


_PARSED_SQL = r"""
WITH p AS (
  SELECT source, line,
    regexp_matches(line, '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"') AS parsed,
    regexp_extract(line, '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"',
      ['client_ip','client_id','user_id','date_time','request','status','bytes','referrer','user_agent']) AS f
  FROM access_lines),
q AS (
  SELECT source, line, parsed,
    CASE WHEN parsed THEN f.client_ip ELSE '' END AS client_ip,
    CASE WHEN parsed THEN f.client_id ELSE '' END AS client_id,
    CASE WHEN parsed THEN f.user_id ELSE '' END AS user_id,
    CASE WHEN parsed THEN f.date_time ELSE '' END AS date_time,
    CASE WHEN parsed THEN f.request ELSE '' END AS request,
    CASE WHEN parsed THEN f.status ELSE '' END AS status,
    CASE WHEN parsed THEN f.bytes ELSE '' END AS bytes,
    CASE WHEN parsed THEN f.referrer ELSE '' END AS referrer,
    CASE WHEN parsed THEN f.user_agent ELSE '' END AS user_agent
  FROM p),
r AS (SELECT *, string_split(request, ' ') AS rp FROM q)
"""

ACCESS_LOG_PARSE_SQL = _PARSED_SQL + r"""
SELECT source, line, parsed, client_ip, client_id, user_id, date_time, request, status, bytes,
  referrer, user_agent,
  CASE WHEN len(rp) = 3 THEN rp[1] END AS method,
  CASE WHEN len(rp) = 3 THEN rp[2] END AS uri,
  CASE WHEN len(rp) = 3 THEN rp[3] END AS protocol,
  try_strptime(regexp_extract(date_time, '\[(.*?) .+\]', 1), '%d/%b/%Y:%H:%M:%S') AS request_ts
FROM r
"""

ACCESS_STATUS_COUNTS_SQL = _PARSED_SQL + """
SELECT CASE WHEN parsed THEN status ELSE '0' END AS status, count(*) AS lines FROM r GROUP BY 1
"""

ACCESS_BROKEN_URIS_SQL = _PARSED_SQL + """
SELECT request, CASE WHEN len(rp) = 3 THEN rp[2] END AS uri, count(*) AS hits
FROM r WHERE parsed AND status = '404' GROUP BY ALL
"""

ACCESS_TOP_URIS_SQL = _PARSED_SQL + """
SELECT row_number() OVER (ORDER BY hits DESC, uri)::INTEGER AS rank, uri, hits FROM (
  SELECT rp[2] AS uri, count(*) AS hits FROM r WHERE parsed AND len(rp) >= 2 GROUP BY 1
  ORDER BY hits DESC, uri LIMIT 10)
"""

ACCESS_VISITS_SQL = _PARSED_SQL + r"""
, timed AS (
  SELECT client_ip, user_agent, status, bytes, CASE WHEN len(rp) >= 2 THEN rp[2] END AS uri,
    try_strptime(regexp_extract(date_time, '\[(.*?) .+\]', 1), '%d/%b/%Y:%H:%M:%S') AS ts
  FROM r WHERE client_ip <> ''),
cut AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM timed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY client_ip, user_agent ORDER BY ts)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY client_ip, user_agent ORDER BY ts
                              ROWS UNBOUNDED PRECEDING)::INTEGER AS visit FROM cut)
SELECT client_ip, user_agent, visit, min(ts) AS start_ts, max(ts) AS end_ts,
  count(*) AS requests, count(*) FILTER (WHERE status::INTEGER >= 400) AS errors,
  sum(CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN bytes::BIGINT ELSE 0 END)::BIGINT AS bytes,
  first(uri ORDER BY ts, uri) FILTER (WHERE uri IS NOT NULL) AS entry_uri,
  first(uri ORDER BY ts DESC, uri) FILTER (WHERE uri IS NOT NULL) AS exit_uri
FROM numbered GROUP BY ALL
"""
