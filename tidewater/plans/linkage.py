"""Record-linkage jobs over ``linkage_pairs``: score profiles, feature separation, rule scores,
and regularised logistic and SVM match models."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import evaluation, features, graph, models
from tidewater.session import cut_lineage, read_table, scratch_path

COMPARISONS = ["cmp_first_1", "cmp_first_2", "cmp_last_1", "cmp_last_2", "cmp_sex",
               "cmp_birth_day", "cmp_birth_month", "cmp_birth_year", "cmp_postcode"]
RULE_FEATURES = ["cmp_last_1", "cmp_birth_day", "cmp_birth_month", "cmp_birth_year",
                 "cmp_postcode"]
RULE_THRESHOLDS = [4.0, 2.0]
L2 = 0.005


def _zero_missing(c: str):
    return F.when(features.missing(F.col(c)), 0.0).otherwise(F.col(c))


def linkage_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = read_table(spark, base_dir, "linkage_pairs")
    return features.profile(pairs, COMPARISONS, ["is_match"]).select(
        "feature", "is_match", "present", "missing", "mean", "stddev_pop", "min", "max")


def linkage_feature_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per comparison: missing values, and mean over matches minus mean over non-matches."""
    pairs = read_table(spark, base_dir, "linkage_pairs")
    long = features.unpivot_values(pairs.select("is_match", *COMPARISONS), COMPARISONS,
                                   ["is_match"])
    ok = ~features.missing(F.col("value"))
    return long.groupBy("feature").agg(
        F.count(F.when(~ok, 1)).alias("missing"),
        (F.avg(F.when(ok & F.col("is_match"), F.col("value")))
         - F.avg(F.when(ok & ~F.col("is_match"), F.col("value")))).alias("delta"))


def _rule_score():
    return sum((_zero_missing(c) for c in RULE_FEATURES[1:]), _zero_missing(RULE_FEATURES[0]))


def linkage_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity of every record: the smallest record it is linked with over any number of pairs
    that score at least 4, and how many records the entity has."""
    pairs = read_table(spark, base_dir, "linkage_pairs")
    links = pairs.where((_rule_score() >= RULE_THRESHOLDS[0]) & (F.col("id_1") != F.col("id_2")))
    found = graph.connected_components(links.select(F.col("id_1").alias("src"),
                                                    F.col("id_2").alias("dst")))
    records = pairs.select(F.col("id_1").alias("record_id")).union(pairs.select("id_2")).distinct()
    entities = cut_lineage(
        records.join(found.withColumnRenamed("vertex", "record_id"), "record_id", "left")
        .select("record_id", F.coalesce("component", "record_id").alias("entity")))
    sizes = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    return entities.join(sizes, "entity").select("record_id", "entity", "records")


def linkage_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = read_table(spark, base_dir, "linkage_pairs")
    scored = pairs.select("is_match", _rule_score().alias("score"),
                          F.explode(F.array(*[F.lit(t) for t in RULE_THRESHOLDS]))
                          .alias("threshold"))
    return (scored.groupBy("threshold", "is_match",
                           (F.col("score") >= F.col("threshold")).alias("above"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def _training(spark, base_dir):
    pairs = read_table(spark, base_dir, "linkage_pairs").where(F.col("is_match").isNotNull())
    return pairs.select("id_1", "id_2", F.col("is_match").cast("double").alias("label"),
                        F.array(*[_zero_missing(c) for c in COMPARISONS]).alias("features"))


def linkage_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of an L2 logistic match model and its training ROC AUC.

    The fitted pipeline is saved with its threshold, reloaded, and the reloaded model scores
    the training rows.
    """
    train = models.as_vectors(_training(spark, base_dir)).cache()
    model = models.fit_and_roundtrip(models.l2_logistic(L2), train,
                                     scratch_path(spark, "linkage-logistic"))
    lr = model.stages[-1]
    scored = models.positive_probability(model.transform(train))
    auc = evaluation.binary_auc(scored, "score", "label").select(
        F.col("roc_auc").alias("train_auc"))
    coef = models.coefficient_rows(COMPARISONS, lr.coefficients.toArray(), lr.intercept, spark)
    train.unpersist()
    return coef.crossJoin(auc)


def linkage_linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw margin of an L2 linear SVM for every candidate pair."""
    train = models.as_vectors(_training(spark, base_dir)).cache()
    model = models.l2_linear_svm(L2).fit(train)
    out = model.transform(train).select(
        "id_1", "id_2", F.col("label").cast("int").alias("label"),
        vector_to_array("rawPrediction")[1].alias("margin"))
    return out.withColumn("prediction", (F.col("margin") > 0).cast("int"))


# --- The same results stated in SQL (DuckDB) --------------------------------------------

_LONG_SQL = """
WITH b AS (SELECT is_match, cmp_first_1, cmp_first_2, cmp_last_1, cmp_last_2, cmp_sex,
                  cmp_birth_day, cmp_birth_month, cmp_birth_year, cmp_postcode
           FROM linkage_pairs),
l AS (SELECT * FROM b UNPIVOT INCLUDE NULLS (value FOR feature IN (cmp_first_1, cmp_first_2,
      cmp_last_1, cmp_last_2, cmp_sex, cmp_birth_day, cmp_birth_month, cmp_birth_year,
      cmp_postcode))),
m AS (SELECT *, value IS NULL OR isnan(value) AS miss FROM l)
"""

LINKAGE_SUMMARY_STATS_SQL = _LONG_SQL + """
SELECT feature, is_match, count(*) FILTER (WHERE NOT miss) AS present,
       count(*) FILTER (WHERE miss) AS missing,
       avg(value) FILTER (WHERE NOT miss) AS mean,
       stddev_pop(value) FILTER (WHERE NOT miss) AS stddev_pop,
       min(value) FILTER (WHERE NOT miss) AS min, max(value) FILTER (WHERE NOT miss) AS max
FROM m GROUP BY feature, is_match
"""

LINKAGE_FEATURE_SEPARATION_SQL = _LONG_SQL + """
SELECT feature, count(*) FILTER (WHERE miss) AS missing,
       avg(value) FILTER (WHERE NOT miss AND is_match)
         - avg(value) FILTER (WHERE NOT miss AND NOT is_match) AS delta
FROM m GROUP BY feature
"""

LINKAGE_SCORES_SQL = """
WITH s AS (SELECT is_match,
  coalesce(CASE WHEN isnan(cmp_last_1) THEN 0 ELSE cmp_last_1 END, 0)
  + coalesce(CASE WHEN isnan(cmp_birth_day) THEN 0 ELSE cmp_birth_day END, 0)
  + coalesce(CASE WHEN isnan(cmp_birth_month) THEN 0 ELSE cmp_birth_month END, 0)
  + coalesce(CASE WHEN isnan(cmp_birth_year) THEN 0 ELSE cmp_birth_year END, 0)
  + coalesce(CASE WHEN isnan(cmp_postcode) THEN 0 ELSE cmp_postcode END, 0) AS score
  FROM linkage_pairs),
t AS (SELECT * FROM (VALUES (4.0::DOUBLE), (2.0::DOUBLE)) v(threshold))
SELECT threshold, is_match, score >= threshold AS above, count(*) AS pairs
FROM s, t GROUP BY ALL
"""
