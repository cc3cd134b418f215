"""Model evaluation as DataFrame aggregates: ROC and precision-recall areas, confusion matrices
and per-class metrics, regression errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import running_sums


def binary_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: positives, negatives, ROC AUC (ties count one half) and PR AUC.

    Rows are first reduced to one per distinct score; cumulative counts from the highest score
    down come from ``running_sums``, so no single task sees every score.
    PR points are (recall, precision) at each distinct score, with (0, precision at the
    highest score) prepended, integrated by trapezoids.
    """
    by_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("neg"))
    cum = running_sums(by_score, [F.col("s").desc()], ["pos", "neg"])
    totals = by_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    x = cum.crossJoin(F.broadcast(totals))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(
        precision)
    recall_step = F.col("pos") / F.col("P")
    roc_term = F.col("pos") * ((F.col("N") - fp) + 0.5 * F.col("neg"))
    pr_term = recall_step * (precision + prev_precision) / 2
    agg = x.agg(F.first("P").alias("P"), F.first("N").alias("N"),
                F.sum(roc_term).alias("_roc"), F.sum(pr_term).alias("_pr"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        F.coalesce(F.col("P"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("long").alias("negatives"),
        F.when(ok, F.col("_roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(ok, F.col("_pr")).alias("pr_auc"))


def confusion_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted"
                      ) -> DataFrame:
    """Counts per (actual, predicted) with accuracy and the actual class's precision/recall."""
    cm = df.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    correct = F.sum(F.when(F.col(actual) == F.col(predicted), F.col("rows")).otherwise(0)).over(
        everything)
    cls = cm.select(F.col(actual).alias("_c"),
                    F.when(F.col(actual) == F.col(predicted), F.col("rows")).otherwise(0)
                    .alias("_tp"), F.col("rows").alias("_r"))
    per_actual = cls.groupBy("_c").agg(F.sum("_tp").alias("_tp"), F.sum("_r").alias("_real"))
    per_pred = cm.groupBy(F.col(predicted).alias("_c")).agg(F.sum("rows").alias("_pred"))
    stats = per_actual.join(per_pred, "_c", "left")
    out = cm.withColumn("accuracy", correct / total).join(
        stats, cm[actual] == stats["_c"], "left")
    return out.select(actual, predicted, "rows", "accuracy",
                      F.try_divide(F.col("_tp"), F.col("_pred")).cast("double").alias("precision"),
                      F.try_divide(F.col("_tp"), F.col("_real")).cast("double").alias("recall"))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    err = F.col(label) - F.col(prediction)
    return df.agg(F.avg(err * err).alias("mse")).withColumn("rmse", F.sqrt("mse"))
