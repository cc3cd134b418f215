"""Click prediction: which exposures were clicked, and which of their attributes drive clicks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.strings import is_blank
from tidewater.functions.times import epoch_millis
from tidewater.operators.models import fit_and_roundtrip, l2_logistic
from tidewater.operators.relational import running_agg


def labelled_exposures(exposures: DataFrame, clicks: DataFrame, fields: Sequence[str]
                       ) -> DataFrame:
    """Distinct exposure lines with ``fields``, the UTC ``hour`` and ``label``: 1 if clicked.

    A click belongs to the latest exposure of the same cookie and ad up to its own time, ties
    going to the smallest line. Both are put in one order in which the latest exposure so far is a
    running maximum, so clicks and exposures are never paired. Blank cookies match nothing.
    """
    ms = epoch_millis(F.col("logtime")).alias("ms")
    shown = exposures.select("line", "cookie", "adid", ms, *[
        F.coalesce(f, F.lit("")).alias(f"_{f}") for f in fields]).distinct()
    known = ~is_blank(F.col("cookie")) & F.col("adid").isNotNull()
    key = ["cookie", "adid", "ms"]
    first = shown.where(known).groupBy(*key).agg(F.min("line").alias("line")).select(
        *key, F.lit(0).alias("mark"), F.struct(*key, "line").alias("seen"))
    clicked = clicks.select("cookie", "adid", ms).where(known).distinct().select(
        *key, F.lit(1).alias("mark"), F.lit(None).cast(first.schema["seen"].dataType).alias("seen"))
    latest = running_agg(first.union(clicked), [F.col(c) for c in (*key, "mark")], ["seen"],
                         "max", "last_")
    credited = latest.where((F.col("mark") == 1) & (F.col("last_seen.cookie") == F.col("cookie"))
                            & (F.col("last_seen.adid") == F.col("adid"))).select(
        "last_seen.line", F.lit(1).alias("hit")).distinct()
    return shown.join(credited, "line", "left").select(
        "line", *[F.col(f"_{f}").alias(f) for f in fields],
        F.date_format(F.timestamp_millis("ms"), "HH").alias("hour"),
        F.coalesce("hit", F.lit(0)).alias("label"))


def click_drivers(examples: DataFrame, fields: Sequence[str], reg: float, model_path: str
                  ) -> DataFrame:
    """``field, value, exposures, clicked, coefficient`` of a logistic model on one indicator per
    value of ``fields``, and a row ``intercept`` with the totals.

    Equal examples are counted together and weigh as many. The model is saved to ``model_path``
    with its dictionary of values and read back. If all labels are equal there is no model, and
    coefficients are null.
    """
    spark = examples.sparkSession
    counted = examples.groupBy(*fields, "label").agg(
        F.count(F.lit(1)).cast("double").alias("weight")).persist()
    # Feature names may not be empty, but values may.
    named = counted.select("label", "weight", *[F.concat(F.lit("="), f).alias(f) for f in fields])
    rows = []
    if counted.select("label").distinct().count() > 1:
        ids, flags = [f"{f}_id" for f in fields], [f"{f}_flags" for f in fields]
        model = fit_and_roundtrip(Pipeline(stages=[
            StringIndexer(inputCols=list(fields), outputCols=ids, stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=ids, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"),
            l2_logistic(reg).setWeightCol("weight")]), named, model_path).stages[0]
        names = [(f, v[1:]) for f, values in zip(fields, model.stages[0].labelsArray, strict=True)
                 for v in values]
        fitted = model.stages[-1]
        rows = [(*n, float(c)) for n, c in zip(names, fitted.coefficients.toArray(), strict=True)]
        rows.append(("intercept", "", float(fitted.intercept)))
    found = spark.createDataFrame(rows, "field string, value string, coefficient double")
    sums = [F.coalesce(F.sum(w), F.lit(0)).cast("long").alias(name) for name, w in (
        ("exposures", F.col("weight")), ("clicked", F.col("weight") * F.col("label")))]
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                 for f in fields])).alias("of")
    per_value = counted.select(values, "weight", "label").groupBy("of.field", "of.value").agg(*sums)
    total = counted.agg(*sums).select(F.lit("intercept").alias("field"), F.lit("").alias("value"),
                                      "exposures", "clicked")
    return per_value.union(total).join(found, ["field", "value"], "left")
