"""Jobs over the ``embeddings`` table: fixed-centre clustering, anomalies, exemplars, per-dimension
statistics, chance accuracy and cosine search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clustering as cl
from tidewater.session import read_table

FIXED_CENTRES = 5


def fixed_centre_assignment(spark: SparkSession, base_dir: str, k: int = FIXED_CENTRES
                            ) -> DataFrame:
    """Usable vectors assigned to the ``k`` lowest-id usable vectors as centres."""
    emb = read_table(spark, base_dir, "embeddings")
    usable = cl.with_centre_length(cl.clean_vectors(emb))
    centres = cl.first_rows_as_centres(usable, k)
    return cl.assign_clusters(usable, centres)


def embedding_assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest of five fixed centres and the distance to it, per usable vector."""
    return fixed_centre_assignment(spark, base_dir).select("vec_id", "label", "cluster",
                                                           "distance")


def embedding_cluster_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cluster_cost(fixed_centre_assignment(spark, base_dir))


def embedding_cluster_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cluster_label_counts(fixed_centre_assignment(spark, base_dir))


def embedding_cluster_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cluster_entropy(fixed_centre_assignment(spark, base_dir)).select(
        "cluster", "rows", "entropy", "weighted_entropy")


def embedding_cluster_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cl.cluster_anomalies(fixed_centre_assignment(spark, base_dir), 100)
    return out.select("vec_id", "cluster", "distance", "threshold")


def embedding_cluster_exemplars(spark: SparkSession, base_dir: str) -> DataFrame:
    out = cl.cluster_exemplars(fixed_centre_assignment(spark, base_dir), 20)
    return out.select("cluster", F.col("rank").cast("int"), "vec_id", "label", "distance")


def embedding_vector_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per position: min, max, mean, sample variance, L1 and L2 norms, non-zero count."""
    emb = cl.modal_length(cl.clean_vectors(read_table(spark, base_dir, "embeddings")))
    x = F.col("x")
    return (emb.select(F.posexplode("vec").alias("position", "x"))
            .groupBy(F.col("position").cast("int").alias("position"))
            .agg(F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
                 F.var_samp(x).alias("variance"), F.sum(F.abs(x)).alias("l1"),
                 F.sqrt(F.sum(x * x)).alias("l2"),
                 F.count(F.when(x != 0, 1)).alias("nonzero")))


def embedding_chance_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of guessing labels at training class rates, on a hold-out of vec_id mod 5 = 0."""
    emb = read_table(spark, base_dir, "embeddings")
    part = F.when(F.pmod("vec_id", F.lit(5)) == 0, "holdout").otherwise("train")
    counts = emb.withColumn("_part", part).groupBy("label").agg(
        F.count(F.when(F.col("_part") == "train", 1)).alias("_tr"),
        F.count(F.when(F.col("_part") == "holdout", 1)).alias("_ho"))
    tot = counts.agg(F.sum("_tr").alias("_ttr"), F.sum("_ho").alias("_tho"))
    shares = counts.crossJoin(F.broadcast(tot)).select(
        "label", F.coalesce(F.try_divide("_tr", "_ttr"), F.lit(0.0)).alias("train_share"),
        F.coalesce(F.try_divide("_ho", "_tho"), F.lit(0.0)).alias("holdout_share"))
    shares = shares.withColumn("product", F.col("train_share") * F.col("holdout_share"))
    total = shares.agg(F.sum("product").alias("chance_accuracy"))
    return shares.crossJoin(F.broadcast(total))


def similar_vectors(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` vectors most similar by cosine to the lowest-id usable vector."""
    emb = cl.modal_length(cl.clean_vectors(read_table(spark, base_dir, "embeddings")))
    emb = emb.where(cl.nonzero(F.col("vec")))
    query = emb.orderBy("vec_id").limit(1).select(F.col("vec").alias("q"))
    top = cl.most_similar(emb, query, n)
    return top.select(F.col("rank").cast("int"), "vec_id", "cosine")


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_CLEAN_SQL = """
WITH clean AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))),
"""

_ASSIGN_SQL = _CLEAN_SQL + """
usable AS (SELECT * FROM clean WHERE len(e) = (SELECT len(e) FROM clean ORDER BY vec_id LIMIT 1)),
centres AS (SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INTEGER AS c, e AS ce
            FROM (SELECT * FROM usable ORDER BY vec_id LIMIT 5)),
d AS (SELECT u.vec_id, u.label, c.c, list_distance(u.e, c.ce) AS dist
      FROM usable u CROSS JOIN centres c),
a AS (SELECT vec_id, label, c AS cluster, dist AS distance FROM (
        SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, c) AS rn FROM d)
      WHERE rn = 1)
"""

EMBEDDING_ASSIGN_CLUSTERS_SQL = _ASSIGN_SQL + "SELECT vec_id, label, cluster, distance FROM a"

EMBEDDING_CLUSTER_COST_SQL = _ASSIGN_SQL + """
SELECT count(*) AS rows, sum(distance * distance) AS cost, avg(distance) AS mean_distance FROM a
"""

EMBEDDING_CLUSTER_LABEL_COUNTS_SQL = _ASSIGN_SQL + """
SELECT cluster, label, count(*) AS rows FROM a GROUP BY ALL
"""

EMBEDDING_CLUSTER_ENTROPY_SQL = _ASSIGN_SQL + """
, lc AS (SELECT cluster, label, count(*) AS n FROM a GROUP BY ALL),
e2 AS (SELECT cluster, sum(n)::BIGINT AS rows FROM lc GROUP BY cluster),
e3 AS (SELECT lc.cluster, -sum((lc.n / e2.rows) * ln(lc.n / e2.rows)) AS entropy
       FROM lc JOIN e2 USING (cluster) GROUP BY lc.cluster)
SELECT e2.cluster, e2.rows, e3.entropy,
       sum(e2.rows * e3.entropy) OVER () / sum(e2.rows) OVER () AS weighted_entropy
FROM e2 JOIN e3 USING (cluster)
"""

EMBEDDING_CLUSTER_ANOMALIES_SQL = _ASSIGN_SQL + """
, t AS (SELECT min(distance) AS threshold FROM
        (SELECT distance FROM a ORDER BY distance DESC LIMIT 100))
SELECT vec_id, cluster, distance, threshold FROM a, t WHERE distance > threshold
"""

EMBEDDING_CLUSTER_EXEMPLARS_SQL = _ASSIGN_SQL + """
SELECT cluster, rank::INTEGER AS rank, vec_id, label, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY distance, vec_id) AS rank FROM a)
WHERE rank <= 20
"""

_MODAL_SQL = _CLEAN_SQL + """
modal AS (SELECT * FROM clean WHERE len(e) = (
  SELECT l FROM (SELECT len(e) AS l, count(*) AS n FROM clean GROUP BY 1 ORDER BY n DESC, l LIMIT 1)))
"""

EMBEDDING_VECTOR_STATS_SQL = _MODAL_SQL + """
, x AS (SELECT unnest(generate_series(0, len(e) - 1))::INTEGER AS position, unnest(e) AS v
        FROM modal)
SELECT position, min(v) AS min, max(v) AS max, avg(v) AS mean, var_samp(v) AS variance,
       sum(abs(v)) AS l1, sqrt(sum(v * v)) AS l2, count(*) FILTER (WHERE v <> 0) AS nonzero
FROM x GROUP BY position
"""

EMBEDDING_CHANCE_ACCURACY_SQL = """
WITH c AS (SELECT label, count(*) FILTER (WHERE vec_id % 5 <> 0) AS tr,
                  count(*) FILTER (WHERE vec_id % 5 = 0) AS ho FROM embeddings GROUP BY label),
s AS (SELECT label, coalesce(tr / nullif(sum(tr) OVER (), 0), 0.0) AS train_share,
             coalesce(ho / nullif(sum(ho) OVER (), 0), 0.0) AS holdout_share FROM c)
SELECT label, train_share, holdout_share, train_share * holdout_share AS product,
       sum(train_share * holdout_share) OVER () AS chance_accuracy FROM s
"""

SIMILAR_VECTORS_SQL = _MODAL_SQL + """
, nz AS (SELECT * FROM modal WHERE list_bool_or(list_transform(e, lambda x: x <> 0))),
q AS (SELECT e AS qe FROM nz ORDER BY vec_id LIMIT 1),
s AS (SELECT vec_id, list_dot_product(e, qe) / (sqrt(list_dot_product(e, e)) * sqrt(list_dot_product(qe, qe))) AS cosine
      FROM nz, q)
SELECT row_number() OVER (ORDER BY cosine DESC, vec_id)::INTEGER AS rank, vec_id, cosine
FROM s ORDER BY cosine DESC, vec_id LIMIT 10
"""
