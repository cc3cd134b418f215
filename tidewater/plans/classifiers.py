"""Model selection over the ``embeddings`` table: a k sweep for k-means, tuned trees and a
forest with per-tree vote shares, and a comparison of linear, Bayes and tree classifiers on
raw, scaled and category-augmented features.

Rows split repeatably by an md5 hash of ``vec_id``: 0-5 train, 6-7 validation, 8-9 test (out
of 10); the k sweep holds out ``vec_id mod 5 = 0``.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import md5_u32
from tidewater.operators import clustering, models
from tidewater.session import read_table

K_RANGE = [2, 4, 6, 8, 10, 12, 15, 20]
TREE_GRID = {"impurity": ["gini", "entropy"], "maxDepth": [1, 5, 10, 20], "maxBins": [10, 32]}
FOREST_TREES = 20
CATEGORY_COUNT = 14


def _usable(spark, base_dir):
    emb = clustering.modal_length(clustering.clean_vectors(read_table(spark, base_dir,
                                                                      "embeddings")))
    part = F.pmod(md5_u32(F.col("vec_id")), F.lit(10))
    return (emb.where(F.col("label").isNotNull())
            .withColumn("split", F.when(part <= 5, "train").when(part <= 7, "validation")
                        .otherwise("test"))
            .withColumn("features", array_to_vector("vec"))
            .withColumn("y", F.col("label").cast("double")))


def embedding_choose_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per k: training cost and mean distance, size-weighted label entropy, and the held-out
    cost (rows with vec_id mod 5 = 0 are held out)."""
    emb = clustering.modal_length(clustering.clean_vectors(
        read_table(spark, base_dir, "embeddings")))
    emb = models.spread(emb.withColumn("features", array_to_vector("vec"))).cache()
    train = emb.where(F.pmod("vec_id", F.lit(5)) != 0)
    hold = emb.where(F.pmod("vec_id", F.lit(5)) == 0)
    rows = []
    for k in K_RANGE:
        model = KMeans(k=k, seed=1, maxIter=20, tol=1e-4, initSteps=5).fit(train)
        centres = spark.createDataFrame(
            [([float(x) for x in c],) for c in model.clusterCenters()], "c array<double>"
        ).agg(F.collect_list("c").alias("centres"))
        tr = clustering.assign_clusters(train, centres)
        ho = clustering.assign_clusters(hold, centres)
        cost = clustering.cluster_cost(tr).first()
        ent = clustering.cluster_entropy(tr).select("weighted_entropy").first()[0]
        held = ho.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
        rows.append((k, float(cost["cost"]), float(cost["mean_distance"]), float(ent),
                     float(held or 0.0)))
    emb.unpersist()
    return spark.createDataFrame(rows, "k int, train_cost double, mean_distance double, "
                                       "entropy double, holdout_cost double")


def _accuracy(df, label="y"):
    return MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy").evaluate(df)


def embedding_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune a decision tree over impurity, depth and bins on validation accuracy, refit the
    winner on train plus validation and score it on test; do the same for a 20-tree entropy
    forest and report the mean share of its trees that vote for its prediction."""
    data = models.spread(_usable(spark, base_dir)).cache()
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "validation")
    test = data.where(F.col("split") == "test")
    fit_set = data.where(F.col("split") != "test")
    tree = models.tree_classifier().setLabelCol("y")
    grid = (ParamGridBuilder().addGrid(tree.impurity, TREE_GRID["impurity"])
            .addGrid(tree.maxDepth, TREE_GRID["maxDepth"])
            .addGrid(tree.maxBins, TREE_GRID["maxBins"]).build())
    rows = []
    scored = []
    for index, model in tree.fitMultiple(train, grid):
        p = grid[index]
        acc = _accuracy(model.transform(val))
        params = (p[tree.impurity], p[tree.maxDepth], p[tree.maxBins])
        scored.append((-acc, params))
        rows.append(("tree", *params, "validation", acc, None))
    _, best = min(scored)
    final = models.tree_classifier(*best).setLabelCol("y").fit(fit_set)
    rows.append(("tree", *best, "test", _accuracy(final.transform(test)), None))
    forest = models.forest_classifier(FOREST_TREES, "entropy", 10, 32).setLabelCol("y").fit(
        fit_set)
    pred = forest.transform(test)
    votes = pred
    names = []
    for i, t in enumerate(forest.trees):
        name = f"_t{i}"
        votes = (t.setPredictionCol(name).setRawPredictionCol(f"_r{i}")
                 .setProbabilityCol(f"_q{i}").transform(votes).drop(f"_r{i}", f"_q{i}"))
        names.append(name)
    share = sum((F.col(n) == F.col("prediction")).cast("double") for n in names) / len(names)
    mean_share = votes.agg(F.avg(share)).first()[0]
    rows.append(("forest", "entropy", 10, 32, "test", _accuracy(pred), float(mean_share)))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, impurity string, depth int, bins int, "
                                       "split string, accuracy double, vote_share double")


def _categories(df):
    """14 indicators of the position of the largest component, modulo 14."""
    pos = F.array_position(F.col("vec"), F.array_max("vec")) - 1
    cat = F.pmod(pos, F.lit(CATEGORY_COUNT))
    return df.withColumn("cat", F.transform(F.sequence(F.lit(0), F.lit(CATEGORY_COUNT - 1)),
                                            lambda i: F.when(i == cat, 1.0).otherwise(0.0)))


def web_page_classifier_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic, SVM, naive Bayes and tree classifiers of a binary target (label 5 or more)
    on raw, scaled and category-augmented features, each tuned on validation ROC AUC and
    reported on test: accuracy, ROC AUC and PR AUC."""
    data = _categories(_usable(spark, base_dir)).withColumn(
        "b", (F.col("label") >= 5).cast("double"))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True,
                            withStd=True).fit(data.where(F.col("split") != "test"))
    data = scaler.transform(data)
    data = (data.withColumn("with_cat", array_to_vector(F.concat(vector_to_array("scaled"),
                                                                 F.col("cat"))))
            .withColumn("cat_only", array_to_vector("cat")))
    data = models.spread(data).cache()
    sets = {"raw": "features", "scaled": "scaled", "with_categories": "with_cat"}
    candidates = []
    for fs, col in sets.items():
        for reg in [0.0, 0.01, 0.1]:
            candidates.append(("logistic", fs, f"reg={reg}", LogisticRegression(
                featuresCol=col, labelCol="b", regParam=reg, maxIter=200)))
        for reg in [0.01, 0.1]:
            candidates.append(("svm", fs, f"reg={reg}", LinearSVC(
                featuresCol=col, labelCol="b", regParam=reg, maxIter=200)))
        for depth in [3, 5, 10]:
            candidates.append(("tree", fs, f"depth={depth}", models.tree_classifier(
                "gini", depth).setFeaturesCol(col).setLabelCol("b")))
    for smoothing in [0.5, 1.0]:
        candidates.append(("naive_bayes", "categories", f"smoothing={smoothing}", NaiveBayes(
            featuresCol="cat_only", labelCol="b", smoothing=smoothing)))
    train = data.where(F.col("split") == "train")
    val = data.where(F.col("split") == "validation")
    test = data.where(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(labelCol="b", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC", numBins=0)
    best = {}
    for name, fs, param, est in candidates:
        score = auc.evaluate(est.fit(train).transform(val))
        if (name, fs) not in best or score > best[(name, fs)][0]:
            best[(name, fs)] = (score, param, est)
    rows = []
    fit_set = data.where(F.col("split") != "test")
    for (name, fs), (_, param, est) in sorted(best.items()):
        out = est.fit(fit_set).transform(test)
        acc = MulticlassClassificationEvaluator(labelCol="b", metricName="accuracy").evaluate(out)
        roc = auc.evaluate(out)
        pr = auc.copy({auc.metricName: "areaUnderPR"}).evaluate(out)
        rows.append((name, fs, param, float(acc), float(roc), float(pr)))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, features string, chosen string, "
                                       "accuracy double, roc_auc double, pr_auc double")

