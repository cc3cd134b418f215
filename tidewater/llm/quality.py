"""Text quality by a sparse rule ensemble.

Shallow trees are grown on text statistics; every path from a root becomes a conjunctive rule.
A lasso-penalised logistic regression weighs the rules and drops most of them. What is left is
compiled into one Spark column, so scoring a corpus needs no Python and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table

ACCEPT_SCORE = 0.7
#: Labelled rows used to fit the rules; a larger set is cut to those with the smallest id hash.
FIT_ROWS = 20_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; null counts as an empty text, whose statistics are all 0."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    chars = F.length(text)
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def chars_in(keep: str) -> Column:
        return share(F.length(F.regexp_replace(text, f"[^{keep}]+", "")), chars)

    return {
        "n_words": F.size(words).cast("double"),
        "mean_word_length": share(chars, F.size(words)),
        "distinct_word_share": share(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_line_share": F.when(chars > 0, F.size(F.array_distinct(lines))
                                      / F.size(lines)).otherwise(F.lit(0.0)),
        "upper_share": chars_in(r"\p{Lu}"),
        "digit_share": chars_in(r"0-9"),
        "symbol_share": chars_in(r"#$%&*+/<=>@\\^_`{|}~\[\]"),
        "stop_share": chars_in(r"!?.,;:"),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, is_above, threshold)`` conditions."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [
            F.col(name) > t if above else F.col(name) <= t for name, above, t in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over statistics columns; ``score()`` is their logistic sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [
            F.when(rule.column(), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules],
            F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(forest, names: list[str]) -> list[Rule]:
    """Every distinct root-to-node path of every tree, keeping one bound per side and statistic."""
    found: dict[Rule, None] = {}

    def walk(node, bounds: dict[tuple[str, bool], float]) -> None:
        if bounds:
            found[Rule(tuple(sorted((n, up, t) for (n, up), t in bounds.items())))] = None
        if node.subtreeDepth() == 0:
            return
        split = node.split()
        name, t = names[split.featureIndex()], float(split.threshold())
        below, above = (name, False), (name, True)
        walk(node.leftChild(), bounds | {below: min(t, bounds.get(below, t))})
        walk(node.rightChild(), bounds | {above: max(t, bounds.get(above, t))})

    for tree in forest.trees:
        walk(tree._java_obj.rootNode(), {})
    return list(found)


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 16, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit a rule model on statistics columns ``names`` and a 0/1 column ``label``.

    Rows with a null label are left out. With one class only, or no rows, the model has no
    rules and its score is close to that class, or 0.5.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select(
        *names, F.col("label").cast("double"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(6.0 * (2 * next(iter(counts)) - 1) if counts else 0.0, ())
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy="onethird").fit(
            VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled))
    rules = tree_rules(forest, names)
    if not rules:
        return RuleModel(0.0, ())
    flags = labelled.select("label", *[r.column().cast("double").alias(f"rule_{i}")
                                       for i, r in enumerate(rules)])
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0,
                               regParam=penalty, standardization=False, maxIter=60).fit(
        VectorAssembler(inputCols=flags.columns[1:], outputCol="rules").transform(flags))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept),
                     tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> RuleModel:
    """Learn quality from ``labels`` (doc_id, quality) of ``documents`` (doc_id, text).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of their id, so the
    joined side is bounded and can be broadcast.
    """
    chosen = (labels.where(F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    stats = text_statistics(F.col("text"))
    labelled = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("label", *[c.alias(n) for n, c in stats.items()]))
    return fit_rules(save_table(labelled, "quality-fit"), list(stats))


def score_quality(documents: DataFrame, model: RuleModel, score: str = "score") -> DataFrame:
    """``documents`` with column ``score`` (0 to 1) from their ``text``; one row per input row.

    A column already named like ``score`` is replaced; null and empty texts are scored too.
    """
    inputs = [c for c in documents.columns if c.lower() != score.lower()]
    names = text_statistics(F.col("text"))
    held = documents.select(F.struct(*inputs).alias("_document"),
                            *[c.alias(n) for n, c in names.items()])
    return held.select("_document.*", model.score().alias(score))
