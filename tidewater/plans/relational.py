"""Relational jobs over the order, line-item and event tables: ranked totals, top-k per group,
ordered lists, distinct counts, a least-squares fit, hashed folds and sparse feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.hashing import md5_u32
from tidewater.operators.relational import (
    approx_distinct,
    global_rank,
    top_k_per_group,
)
from tidewater.session import read_table


def ranked_supplier_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total quantity per supplier and return flag, ranked from the largest total down."""
    li = read_table(spark, base_dir, "lineitem")
    totals = (li.where(F.col("l_suppkey").isNotNull() & F.col("l_quantity").isNotNull())
              .groupBy("l_suppkey", "l_returnflag").agg(F.sum("l_quantity").alias("total")))
    order = [F.col("total").desc(), F.col("l_suppkey").asc(),
             F.col("l_returnflag").asc_nulls_last()]
    return global_rank(totals, order).select("l_suppkey", "l_returnflag", "total", "rank")


RANKED_SUPPLIER_TOTALS_SQL = """
SELECT l_suppkey, l_returnflag, total,
       row_number() OVER (ORDER BY total DESC, l_suppkey, l_returnflag NULLS LAST) AS rank
FROM (SELECT l_suppkey, l_returnflag, sum(l_quantity) AS total FROM lineitem
      WHERE l_suppkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL)
"""


def top_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's three most expensive orders."""
    o = read_table(spark, base_dir, "orders").where(
        F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    top = top_k_per_group(o, ["o_custkey"],
                          [F.col("o_totalprice").desc(), F.col("o_orderkey").asc()], 3)
    return top.select("o_custkey", F.col("rank").cast("int"), "o_orderkey", "o_totalprice")


TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT o_custkey, rank::INTEGER AS rank, o_orderkey, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)
         AS rank
  FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL) WHERE rank <= 3
"""


def order_part_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """All part keys of each order in one sorted list, duplicates kept, with its line count."""
    li = read_table(spark, base_dir, "lineitem")
    return li.groupBy("l_orderkey").agg(
        F.sort_array(F.collect_list("l_partkey")).alias("parts"),
        F.count(F.lit(1)).alias("lines"))


ORDER_PART_LISTS_SQL = """
SELECT l_orderkey, coalesce(list_sort(list(l_partkey) FILTER (WHERE l_partkey IS NOT NULL)),
                            []::BIGINT[]) AS parts,
       count(*) AS lines
FROM lineitem GROUP BY l_orderkey
"""


def user_event_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's event types joined with ',' in time order (null time last)."""
    ev = read_table(spark, base_dir, "events").where(F.col("user_id").isNotNull())
    item = F.struct(F.col("ts").isNull().alias("no_ts"), F.col("ts"), F.col("event_id"),
                    F.coalesce(F.col("event_type"), F.lit("")).alias("t"))
    seq = F.array_sort(F.collect_list(item))
    return ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_join(F.transform(seq, lambda s: s["t"]), ",").alias("sequence"))


USER_EVENT_SEQUENCE_SQL = """
SELECT user_id, count(*) AS events,
       string_agg(coalesce(event_type, ''), ',' ORDER BY ts NULLS LAST, event_id,
                  coalesce(event_type, '')) AS sequence
FROM events WHERE user_id IS NOT NULL GROUP BY user_id
"""


def event_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users and rows per event type, plus one overall row."""
    ev = read_table(spark, base_dir, "events")
    agg = ev.rollup("event_type").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, "all").otherwise("type").alias("scope"),
                      "event_type", "users", "rows")


EVENT_DISTINCT_USERS_SQL = """
SELECT 'type' AS scope, event_type, count(DISTINCT user_id) AS users, count(*) AS rows
FROM events GROUP BY event_type
UNION ALL
SELECT 'all', NULL, count(DISTINCT user_id), count(*) FROM events
"""


def event_approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per event type (relative standard deviation 5%)."""
    ev = read_table(spark, base_dir, "events")
    return ev.groupBy("event_type").agg(approx_distinct("user_id", 0.05).alias("users_estimate"),
                                        F.count(F.lit(1)).alias("rows"))


def price_quantity_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of extended price on quantity, its error and the correlation."""
    li = read_table(spark, base_dir, "lineitem")
    x, y = F.col("l_quantity"), F.col("l_extendedprice")
    ok = li.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    s = ok.agg(F.count(F.lit(1)).alias("rows"), F.covar_pop(x, y).alias("cxy"),
               F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.avg(x).alias("mx"),
               F.avg(y).alias("my"))
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    mse = F.col("vy") - slope * F.col("cxy")
    mse = F.when(mse.isNotNull(), F.greatest(mse, F.lit(0.0)))
    return s.select("rows", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    mse.alias("mse"), F.sqrt(mse).alias("rmse"),
                    F.try_divide("cxy", F.sqrt("vx") * F.sqrt("vy")).alias("correlation"))


PRICE_QUANTITY_FIT_SQL = """
WITH d AS (SELECT l_quantity AS x, l_extendedprice AS y FROM lineitem
           WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
f AS (SELECT count(*) AS rows, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
             corr(y, x) AS correlation FROM d)
SELECT rows, slope, intercept, (SELECT avg(power(y - intercept - slope * x, 2)) FROM d) AS mse,
       sqrt((SELECT avg(power(y - intercept - slope * x, 2)) FROM d)) AS rmse, correlation
FROM f
"""


def order_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five repeatable folds and a 10% sample of orders from an md5 hash of the key."""
    o = read_table(spark, base_dir, "orders")
    h = md5_u32(F.col("o_orderkey"))
    return o.select("o_orderkey", F.pmod(h, F.lit(5)).cast("int").alias("fold"),
                    (F.pmod(h, F.lit(100)) < 10).alias("in_sample"))


ORDER_FOLDS_SQL = """
WITH h AS (SELECT o_orderkey,
  ('0x' || substr(md5(CAST(o_orderkey AS VARCHAR)), 1, 8))::UBIGINT AS h FROM orders)
SELECT o_orderkey, (h % 5)::INTEGER AS fold, (h % 100) < 10 AS in_sample FROM h
"""


def sparse_feature_remap(spark: SparkSession, base_dir: str, first_id: int = 1000
                         ) -> DataFrame:
    """Sparse rows per order (part -> summed quantity), with part keys renumbered through a
    consecutive dictionary starting at ``first_id``; label 1 when any line was returned."""
    li = read_table(spark, base_dir, "lineitem")
    labels = li.groupBy("l_orderkey").agg(
        F.max(F.when(F.col("l_returnflag") == "R", 1).otherwise(0)).alias("label"))
    feats = (li.where(F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull())
             .groupBy("l_orderkey", "l_partkey").agg(F.sum("l_quantity").alias("value")))
    dictionary = global_rank(feats.select("l_partkey").distinct(), [F.col("l_partkey")],
                             name="_pos")
    dictionary = dictionary.select("l_partkey",
                                   (F.col("_pos") + (first_id - 1)).cast("int").alias("index"))
    remapped = feats.join(dictionary, "l_partkey")
    rows = remapped.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct("index", "value"))).alias("_f"))
    return (rows.join(labels, "l_orderkey")
            .select("l_orderkey", F.col("label").cast("int"),
                    F.transform("_f", lambda s: s["index"]).alias("indices"),
                    F.transform("_f", lambda s: s["value"]).alias("values")))


SPARSE_FEATURE_REMAP_SQL = """
WITH f AS (SELECT l_orderkey, l_partkey, sum(l_quantity) AS v FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_quantity IS NOT NULL GROUP BY ALL),
d AS (SELECT l_partkey, (999 + row_number() OVER (ORDER BY l_partkey))::INTEGER AS idx
      FROM (SELECT DISTINCT l_partkey FROM f)),
lab AS (SELECT l_orderkey, max(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END)::INTEGER
        AS label FROM lineitem GROUP BY l_orderkey)
SELECT f.l_orderkey, lab.label, list(d.idx ORDER BY d.idx) AS indices,
       list(f.v ORDER BY d.idx) AS "values"
FROM f JOIN d USING (l_partkey) JOIN lab USING (l_orderkey)
GROUP BY f.l_orderkey, lab.label
"""


def merged_user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 'type:value' feature list per user, and a 0/1 vector over every event type."""
    ev = read_table(spark, base_dir, "events")
    feed = ev.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                    & (F.col("event_type") != ""))
    per_type = feed.groupBy("user_id", "event_type").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"))
    types = (ev.where(F.col("event_type") != "").select("event_type").distinct()
             .withColumn("_i", F.row_number().over(Window.orderBy("event_type")) - 1))
    n_types = types.agg(F.count(F.lit(1)).alias("_n"))
    indexed = per_type.join(types, "event_type")
    users = indexed.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("event_type", "value", "_i"))).alias("_f"))
    items = F.transform("_f", lambda s: F.concat(s["event_type"], F.lit(":"),
                                                 F.format_string("%.4f", s["value"])))
    have = F.transform("_f", lambda s: s["_i"])
    flags = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                        lambda i: F.when(F.array_contains(have, i), 1).otherwise(0))
    return (users.crossJoin(F.broadcast(n_types))
            .select("user_id", F.array_join(items, " ").alias("features"),
                    flags.alias("flags")))


MERGED_USER_FEATURES_SQL = """
WITH feed AS (SELECT user_id, event_type, value FROM events
              WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_type <> ''),
pt AS (SELECT user_id, event_type, coalesce(sum(value), 0.0) AS v FROM feed GROUP BY ALL),
types AS (SELECT DISTINCT event_type FROM events WHERE event_type <> ''),
u AS (SELECT user_id, string_agg(event_type || ':' || printf('%.4f', v), ' '
                                 ORDER BY event_type) AS features FROM pt GROUP BY user_id)
SELECT u.user_id, u.features,
       (SELECT list(CASE WHEN EXISTS (SELECT 1 FROM pt WHERE pt.user_id = u.user_id
                                        AND pt.event_type = t.event_type) THEN 1 ELSE 0 END
                    ORDER BY t.event_type) FROM types t) AS flags
FROM u
"""
