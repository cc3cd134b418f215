"""Labelled feature files: LIBSVM (1-based sparse indices), 'label,v1 v2 ...' text and the
bracketed vector layouts of older training jobs."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features",
                 mode: str = "errorifexists") -> None:
    """``label i:v ...`` with the non-zero entries of an ``array<double>``, 1-based indices."""
    pairs = F.filter(F.transform(F.col(features), lambda v, i: F.struct(
        (i + 1).alias("i"), v.alias("v"))), lambda p: p["v"] != 0)
    items = F.transform(pairs, lambda p: F.concat(p["i"].cast("string"), F.lit(":"),
                                                   p["v"].cast("string")))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_join(items, " "))
    df.select(F.trim(line).alias("value")).write.mode(mode).text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """``(label double, features array<double>)`` with zeros restored; blank and '#' lines are
    skipped; the width is inferred when not given."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path).select("label", vector_to_array("features").alias("features"))


def write_feature_text(df: DataFrame, path: str, label: str = "label",
                       features: str = "features", mode: str = "errorifexists") -> None:
    """``label,v1 v2 ...`` text lines."""
    line = F.concat(F.col(label).cast("double").cast("string"), F.lit(","),
                    F.array_join(F.transform(F.col(features), lambda v: v.cast("string")), " "))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_feature_text(spark: SparkSession, path: str) -> DataFrame:
    """The inverse of ``write_feature_text``."""
    raw = spark.read.text(path).where(F.trim("value") != "")
    parts = F.split(F.col("value"), ",", 2)
    values = F.split(F.trim(parts[1]), " +")
    return raw.select(parts[0].cast("double").alias("label"),
                      F.transform(values, lambda v: v.cast("double")).alias("features"))


_LIST = r"\[([^\[\]()]*)\]"
_SPARSE = rf"\(\s*(\d+)\s*,\s*{_LIST}\s*,\s*{_LIST}\s*\)"
_VALUE = r"([^\[\](),]+)"
#: Each layout's pattern and what its groups hold.
VECTOR_LAYOUTS = {
    "dense": (_LIST, ("values",)),
    "sparse": (_SPARSE, ("size", "indices", "values")),
    "labelled_dense": (rf"\({_VALUE},\s*{_LIST}\s*\)", ("label", "values")),
    "labelled_sparse": (rf"\({_VALUE},\s*{_SPARSE}\s*\)", ("label", "size", "indices", "values")),
    "with_id": (rf"\({_VALUE},{_VALUE},([^\[\]()]*)\)", ("label", "id", "values")),
}


def write_vector_text(df: DataFrame, path: str, layout: str, mode: str = "errorifexists") -> None:
    """One line for each row of ``df`` (id, label, features) in one of ``VECTOR_LAYOUTS``:
    ``[v1,v2]``, ``(size,[indices],[values])`` with 0-based indices of the non-zero values,
    ``(label,vector)`` of either kind, or ``(label,id,v1,v2)``."""
    def listed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda v: v.cast("string")), ",")

    entries = F.filter(F.transform("features", lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                       lambda e: e["v"] != 0)
    label = F.col("label").cast("double").cast("string")
    dense = F.concat(F.lit("["), listed(F.col("features")), F.lit("]"))
    sparse = F.concat(F.lit("("), F.size("features").cast("string"), F.lit(",["),
                      listed(entries["i"]), F.lit("],["), listed(entries["v"]), F.lit("])"))
    line = {"dense": dense, "sparse": sparse,
            "labelled_dense": F.concat(F.lit("("), label, F.lit(","), dense, F.lit(")")),
            "labelled_sparse": F.concat(F.lit("("), label, F.lit(","), sparse, F.lit(")")),
            "with_id": F.concat(F.lit("("), label, F.lit(","), F.col("id").cast("string"),
                                F.lit(","), listed(F.col("features")), F.lit(")"))}[layout]
    df.select(line.alias("value")).write.mode(mode).text(path)


def _filled(size: Column, entries: Column) -> Column:
    """The full vector of ``entries`` (index, value), sorted by index, with zeros between them."""
    def with_gap(entry: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(entries, k - 1)["index"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(0.0), (entry["index"] - before - 1).cast("int")),
                        F.array(entry["value"]))
    last = F.coalesce(F.get(entries, F.size(entries) - 1)["index"], F.lit(-1))
    return F.concat(F.flatten(F.transform(entries, with_gap)),
                    F.array_repeat(F.lit(0.0), (size - last - 1).cast("int")))


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """``(layout, id long, label double, features array<double>)`` of every line in any of
    ``VECTOR_LAYOUTS``; what a layout lacks is null, and blank lines are skipped.

    White space around numbers doesn't matter. A line that fits no layout fails the job, which
    names it; so do an entry that is no number and indices that repeat or exceed the size.
    """
    line = F.trim(F.regexp_replace("value", r"\s", " "))
    layout = F.coalesce(*[F.when(F.col("line").rlike(f"^{pattern}$"), F.lit(name))
                          for name, (pattern, _) in VECTOR_LAYOUTS.items()])

    def group(what: str) -> Column:
        return F.coalesce(*[
            F.when(F.col("layout") == name, F.regexp_extract("line", f"^{pattern}$",
                                                             groups.index(what) + 1))
            for name, (pattern, groups) in VECTOR_LAYOUTS.items() if what in groups])

    def numbers(text: str, kind: str) -> Column:
        return F.when(F.trim(text) == "", F.array().cast(f"array<{kind}>")).otherwise(
            F.transform(F.split(text, ",", -1), lambda v: F.trim(v).try_cast(kind)))

    texts = [group(what).alias(f"{what}_text")
             for what in ("label", "id", "size", "indices", "values")]
    parsed = F.struct("line", "layout", "label_text", "id_text",
                      F.col("size_text").try_cast("long").alias("size"),
                      numbers("indices_text", "long").alias("indices"),
                      numbers("values_text", "double").alias("values"))
    # A filter moves below a projection and repeats its expressions, here hundreds of pattern
    # matches a line, but it stays above a generator.
    read = (spark.read.text(path).select(line.alias("line")).where("line != ''")
            .withColumn("layout", layout).select("line", "layout", *texts)
            .select(F.inline(F.array(parsed))))
    label, ident = F.trim("label_text").try_cast("double"), F.trim("id_text").try_cast("long")
    indices = F.col("indices")
    placed = F.col("layout").endswith("sparse")
    fits = (F.col("layout").isNotNull() & ~F.exists("values", lambda v: v.isNull())
            & (F.col("label_text").isNull() | label.isNotNull())
            & (F.col("id_text").isNull() | ident.isNotNull())
            & (~placed | (F.col("size").isNotNull() & (F.size(indices) == F.size("values"))
                          & ~F.exists(indices, lambda i: i.isNull() | (i < 0) | (i >= F.col("size")))
                          & (F.size(F.array_distinct(indices)) == F.size(indices)))))
    failed = F.raise_error(F.concat(F.lit("no vector layout fits the line: "), "line"))
    entries = F.array_sort(F.transform(indices, lambda i, k: F.struct(
        i.alias("index"), F.get("values", k).alias("value"))))
    return (read.where(F.when(fits, F.lit(True)).otherwise(failed.cast("boolean")))
            .withColumn("entries", entries)
            .select("layout", ident.alias("id"), label.alias("label"),
                    F.when(placed, _filled(F.col("size"), F.col("entries")))
                    .otherwise(F.col("values")).alias("features")))
