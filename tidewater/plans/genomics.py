"""Interval-feature jobs. Intervals are built from ``events``: key = user, start = epoch seconds
of the event, end = start + 1 + floor(|value|). Views are peaks, clicks and purchases are signal
intervals, sign-ups are sites. DNA strings come from md5 digests of ``documents`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import intervals as iv
from tidewater.session import read_table


def event_intervals(events: DataFrame) -> DataFrame:
    """``(event_id, event_type, key, start, end, value)`` for events with user, time and value."""
    start = F.unix_seconds(F.col("ts").cast("timestamp"))
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("value").isNotNull())
            .select("event_id", "event_type", F.col("user_id").alias("key"),
                    start.alias("start"),
                    (start + 1 + F.floor(F.abs("value"))).cast("long").alias("end"),
                    "value"))


def _peaks_signals(spark, base_dir):
    ints = event_intervals(read_table(spark, base_dir, "events"))
    peaks = ints.where(F.col("event_type") == "view").select("event_id", "key", "start", "end")
    signals = ints.where(F.col("event_type").isin("click", "purchase")).select(
        "event_id", "key", "start", "end", "value")
    return peaks, signals


def interval_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    peaks, signals = _peaks_signals(spark, base_dir)
    pairs = iv.interval_join(peaks, signals.drop("value"), "key", a_prefix="peak_",
                             b_prefix="signal_")
    return pairs.select(F.col("peak_key").alias("key"), "peak_event_id", "peak_start",
                        "peak_end", "signal_event_id", "signal_start", "signal_end"
                        ).withColumnRenamed("peak_event_id", "peak_event").withColumnRenamed(
        "signal_event_id", "signal_event")


def interval_overlap_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    peaks, signals = _peaks_signals(spark, base_dir)
    flagged = iv.interval_flag(peaks, signals, "key")
    return flagged.select(F.col("event_id").alias("peak_event"), "key", "start", "end",
                          "overlaps")


def interval_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    peaks, signals = _peaks_signals(spark, base_dir)
    pairs = iv.interval_join(peaks, signals, "key", a_prefix="p_", b_prefix="s_")
    return (pairs.groupBy(F.col("p_event_id").alias("peak_event"), F.col("p_key").alias("key"),
                          F.col("p_start").alias("start"), F.col("p_end").alias("end"))
            .agg(F.count(F.lit(1)).alias("signals"), F.avg("s_value").alias("mean"),
                 F.max("s_value").alias("max"), F.min("s_value").alias("min")))


def nearest_site_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    events = read_table(spark, base_dir, "events")
    peaks, _ = _peaks_signals(spark, base_dir)
    sites = (events.where((F.col("event_type") == "signup") & F.col("user_id").isNotNull()
                          & F.col("ts").isNotNull())
             .select(F.col("user_id").alias("key"),
                     F.unix_seconds(F.col("ts").cast("timestamp")).alias("pos")))
    ends = peaks.select("key", F.col("start").alias("pos")).unionByName(
        peaks.select("key", F.col("end").alias("pos")))
    near = iv.nearest_distance(ends, sites, "key", "pos")
    ds = near.select("key", F.col("pos").alias("start"), F.col("distance").alias("_ds"))
    de = near.select("key", F.col("pos").alias("end"), F.col("distance").alias("_de"))
    return (peaks.join(ds, ["key", "start"], "left").join(de, ["key", "end"], "left")
            .select(F.col("event_id").alias("peak_event"), "key", "start", "end",
                    F.least("_ds", "_de").alias("distance")))


def motif_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_table(spark, base_dir, "documents").where(F.col("text").isNotNull())
    seq = iv.md5_dna(F.col("text"))
    return docs.select("doc_id", seq.alias("sequence")).withColumn(
        "score", iv.motif_score(F.col("sequence")))


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_INTERVALS_SQL = """
WITH i AS (SELECT event_id, event_type, user_id AS key, (epoch_us(ts) // 1000000) AS start,
                  (epoch_us(ts) // 1000000) + 1 + floor(abs(value))::BIGINT AS "end", value
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
peaks AS (SELECT * FROM i WHERE event_type = 'view'),
sig AS (SELECT * FROM i WHERE event_type IN ('click', 'purchase'))
"""

INTERVAL_OVERLAP_PAIRS_SQL = _INTERVALS_SQL + """
SELECT p.key, p.event_id AS peak_event, p.start AS peak_start, p."end" AS peak_end,
       s.event_id AS signal_event, s.start AS signal_start, s."end" AS signal_end
FROM peaks p JOIN sig s ON p.key = s.key AND p."end" > s.start AND p.start < s."end"
"""

INTERVAL_OVERLAP_FLAG_SQL = _INTERVALS_SQL + """
SELECT p.event_id AS peak_event, p.key, p.start, p."end",
       EXISTS (SELECT 1 FROM sig s WHERE s.key = p.key AND p."end" > s.start
               AND p.start < s."end") AS overlaps
FROM peaks p
"""

INTERVAL_SIGNAL_SQL = _INTERVALS_SQL + """
SELECT p.event_id AS peak_event, p.key, p.start, p."end", count(*) AS signals,
       avg(s.value) AS mean, max(s.value) AS max, min(s.value) AS min
FROM peaks p JOIN sig s ON p.key = s.key AND p."end" > s.start AND p.start < s."end"
GROUP BY ALL
"""

NEAREST_SITE_DISTANCE_SQL = _INTERVALS_SQL + """
, sites AS (SELECT DISTINCT user_id AS key, (epoch_us(ts) // 1000000) AS pos FROM events
            WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL)
SELECT p.event_id AS peak_event, p.key, p.start, p."end",
       (SELECT min(least(abs(p.start - s.pos), abs(p."end" - s.pos))) FROM sites s
        WHERE s.key = p.key) AS distance
FROM peaks p
"""

MOTIF_SCORES_SQL = """
WITH d AS (SELECT doc_id, translate(md5(text), '0123456789abcdef', 'ACGTACGTACGTACGT') AS sequence
           FROM documents WHERE text IS NOT NULL),
w AS (SELECT * FROM (VALUES
  (1, 'A', 0.6), (1, 'C', 0.1), (1, 'G', 0.2), (1, 'T', 0.1),
  (2, 'A', 0.1), (2, 'C', 0.1), (2, 'G', 0.7), (2, 'T', 0.1),
  (3, 'A', 0.25), (3, 'C', 0.25), (3, 'G', 0.25), (3, 'T', 0.25),
  (4, 'A', 0.1), (4, 'C', 0.8), (4, 'G', 0.05), (4, 'T', 0.05)) t(pos, base, wt)),
strands AS (SELECT doc_id, sequence, sequence AS s FROM d
            UNION ALL SELECT doc_id, sequence, reverse(translate(sequence, 'ACGT', 'TGCA')) FROM d),
win AS (SELECT doc_id, sequence, s, unnest(range(1, 30)) AS i FROM strands),
sc AS (SELECT win.doc_id, win.sequence, win.s, win.i, product(w.wt) AS score
       FROM win JOIN w ON w.base = substr(win.s, win.i + w.pos - 1, 1)
       GROUP BY ALL)
SELECT doc_id, sequence, max(score) AS score FROM sc GROUP BY doc_id, sequence
"""


def binding_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training table for binding-site prediction, one row per peak and sample (the UTC day
    of the peak): motif score of the key's sequence (the md5-derived DNA of the document whose
    id equals the key), count and mean, max and min of overlapping signal values, distance to
    the nearest site, and the label: whether a purchase interval overlaps the peak. The signal
    comes from clicks alone, so no feature holds the label."""
    events = event_intervals(read_table(spark, base_dir, "events"))
    peaks, bindings = (events.where(F.col("event_type") == t).select("event_id", "key", "start",
                                                                     "end")
                       for t in ("view", "purchase"))
    clicks = events.where(F.col("event_type") == "click").select("key", "start", "end", "value")
    peaks = iv.interval_flag(peaks, bindings, name="bound")
    peaks = peaks.withColumn("sample", F.to_date(F.timestamp_seconds("start")))
    overlaps = iv.interval_join(peaks.select("event_id", "key", "start", "end").distinct(), clicks)
    stats = overlaps.groupBy(*[F.col(f"a_{c}").alias(c) for c in ("event_id", "key", "start", "end")]
                             ).agg(F.count(F.lit(1)).alias("signals"),
                                   F.avg("b_value").alias("signal_mean"),
                                   F.max("b_value").alias("signal_max"),
                                   F.min("b_value").alias("signal_min"))
    near = nearest_site_distance(spark, base_dir).select(
        F.col("peak_event").alias("event_id"), "key", "start", "end",
        F.col("distance").alias("nearest_site")).distinct()
    docs = read_table(spark, base_dir, "documents").where(F.col("text").isNotNull())
    motif = docs.select(F.col("doc_id").alias("key"),
                        iv.motif_score(iv.md5_dna(F.col("text"))).alias("motif_score"))
    keys = ["event_id", "key", "start", "end"]
    table = (peaks.join(motif, "key", "left").join(stats, keys, "left").join(near, keys, "left")
             .select("sample", F.col("event_id").alias("peak_event"), "key", "start", "end",
                     "motif_score", F.coalesce("signals", F.lit(0)).alias("signals"),
                     "signal_mean", "signal_max", "signal_min", "nearest_site",
                     F.col("bound").cast("int").alias("bound")))
    return table
