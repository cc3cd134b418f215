"""Toxic text by its nearest labelled examples.

Terms are the beginnings of words, so that inflected and compound forms of an insult still match.
A term that occurs 2, 4, 8 ... times also counts as a term of its own for each of these steps.
Terms that are significantly more frequent in toxic examples are kept. The examples lie in an
inverted index with the highest weight of each term in every block of examples. A text's exact
TF-IDF cosines are worked out block by block, from the block with the highest possible cosine
down, until no other block can hold a nearer example. The nearest examples vote by their
similarity, and a logistic curve fitted on the examples themselves turns votes into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import save_table

ACCEPT_SCORE = 0.7
#: Labelled examples, chosen by a hash of their id, and terms, chosen by significance. Together
#: they bound the index that goes to every task.
FIT_ROWS, FIT_TERMS = 8192, 2048
#: Least chi-squared value of a term (one degree of freedom; p is about one in two million).
SIGNIFICANT = 25.0
NEIGHBOURS, BLOCK_ROWS = 15, 64
#: Sets of terms whose answers a task remembers, for texts that are alike.
REMEMBERED = 10_000
#: Weight of the overall share of toxic examples among the votes.
PRIOR_WEIGHT = 0.5
_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 3, 8


@lru_cache(maxsize=4)
def _heads(stems: frozenset[str]) -> frozenset[str]:
    return frozenset(s[:_SHORTEST] for s in stems)


def text_terms(text: str | None, stems: frozenset[str] | None = None) -> list[str]:
    """Distinct terms of a text: word beginnings, and ``stem n`` for n = 2, 4, 8 ... occurrences.

    With ``stems``, only those beginnings are looked for.
    """
    counts: Counter = Counter()
    heads = None if stems is None else _heads(stems)
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        if heads is None or word[:_SHORTEST] in heads:
            for end in range(_SHORTEST, min(len(word), _LONGEST) + 1):
                if stems is None or word[:end] in stems:
                    counts[word[:end]] += n
    return [s if level == 0 else f"{s} {1 << level}"
            for s, n in counts.items() for level in range(n.bit_length())]


@dataclass(frozen=True)
class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples by term and block; a term's weight is its IDF."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    cuts: np.ndarray  # postings of term t in block b: cuts[t, b] to cuts[t, b + 1]
    rows: np.ndarray
    weights: np.ndarray
    highest: np.ndarray

    @classmethod
    def build(cls, terms: dict[str, float], examples: list[tuple[int, int, list[str]]]
              ) -> ExampleIndex:
        """An index of ``(id, label, terms)`` examples; ``terms`` gives each known term's IDF."""
        number = {t: i for i, t in enumerate(terms)}
        idf = np.array(list(terms.values()), np.float64)
        known = [(sorted(number[t] for t in ts if t in number), i, y) for i, y, ts in examples]
        known = sorted(k for k in known if k[0])  # like examples come together
        row = np.repeat(np.arange(len(known)), [len(k[0]) for k in known])
        term = np.array([t for k in known for t in k[0]], np.int64)
        length = np.sqrt(np.bincount(row, idf[term] ** 2, len(known)))
        weight = idf[term] / np.where(length > 0, length, 1)[row] if len(row) else np.empty(0)
        order = np.lexsort((row, term))
        row, term, weight = row[order], term[order], weight[order]
        blocks = -(-len(known) // BLOCK_ROWS)
        cuts = np.searchsorted(term * (blocks + 1) + row // BLOCK_ROWS,
                               np.arange(len(terms))[:, None] * (blocks + 1) + np.arange(blocks + 1))
        highest = np.zeros((len(terms), blocks))
        np.maximum.at(highest, (term, row // BLOCK_ROWS), weight)
        return cls(number, idf, np.array([k[1] for k in known], np.int64),
                   np.array([k[2] for k in known], np.int64), cuts, row, weight, highest)

    def nearest(self, terms: list[str], count: int, but: int | None = None
                ) -> list[tuple[float, int, int]]:
        """``(cosine, id, label)`` of the ``count`` nearest examples that share a term.

        Ties go to the smaller id; the example with id ``but`` is passed over.
        """
        own = np.array(sorted(self.terms[t] for t in terms if t in self.terms), np.int64)
        if not len(own) or not self.idf[own].any():
            return []
        weights = self.idf[own] / np.linalg.norm(self.idf[own])
        bounds = weights @ self.highest[own]
        found: list[tuple[float, int, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(found) == count and bounds[block] < found[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK_ROWS)
            for t, w in zip(own.tolist(), weights.tolist(), strict=True):
                part = slice(self.cuts[t, block], self.cuts[t, block + 1])
                scores[self.rows[part] - block * BLOCK_ROWS] += w * self.weights[part]
            at = np.flatnonzero(scores)
            rows = at + block * BLOCK_ROWS
            found += [f for f in zip(scores[at].round(9).tolist(), self.ids[rows].tolist(),
                                     self.labels[rows].tolist(), strict=True) if f[1] != but]
            found = sorted(found, key=lambda f: (-f[0], f[1]))[:count]
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples and the curve ``1 / (1 + exp(-(slope * vote + shift)))``."""

    index: ExampleIndex
    share: float
    slope: float
    shift: float

    def vote(self, near: list[tuple[float, int, int]]) -> float:
        """Toxic share of the nearest examples, weighted by squared similarity."""
        weights = [s * s for s, _, _ in near]
        toxic = sum(w for w, (_, _, y) in zip(weights, near, strict=True) if y)
        return (toxic + self.share * PRIOR_WEIGHT) / (sum(weights) + PRIOR_WEIGHT)

    def probability(self, vote: float) -> float:
        return 1 / (1 + math.exp(-(self.slope * vote + self.shift)))


def known_terms(documents: DataFrame, terms: Collection[str] | None = None) -> DataFrame:
    """``documents`` with ``terms`` instead of ``text``: those of ``terms`` that each text has.

    Without ``terms``, a text's terms are all kept. Null and empty texts have none.
    """
    stems = None if terms is None else frozenset(t.split(" ")[0] for t in terms)
    known = None if terms is None else frozenset(terms)
    other = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t for t in text_terms(text.as_py(), stems) if known is None or t in known]
                     for text in batch.column(len(other))]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.list_(pa.string()))],
                                  [*other, "terms"])

    rows = documents.select(*other, F.col("text").cast("string"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField(
        "terms", T.ArrayType(T.StringType()))]))


def labelled_examples(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``(doc_id, label, terms)`` of at most ``fit_rows`` of ``documents`` (doc_id, text) that
    ``labels`` (doc_id, toxic) marks as 0 or 1."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    joined = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    return save_table(known_terms(joined), "toxicity-examples")


def significant_terms(examples: DataFrame, fit_terms: int = FIT_TERMS) -> list[str]:
    """The terms most clearly more frequent in toxic examples, by the chi-squared statistic."""
    total, toxic = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    clean = total - toxic
    if not toxic or not clean:
        return []
    a, b = F.col("a").cast("double"), F.col("n").cast("double") - F.col("a")
    chi = total * F.pow(a * clean - b * toxic, 2) / ((a + b) * (total - a - b) * toxic * clean)
    return [r["term"] for r in
            examples.select("label", F.explode("terms").alias("term"))
            .groupBy("term").agg(F.sum("label").alias("a"), F.count("label").alias("n"))
            .where((F.col("n") < total) & (a * clean > b * toxic))
            .withColumn("chi", chi).where(F.col("chi") >= SIGNIFICANT)
            .orderBy(F.desc("chi"), "term").limit(fit_terms).collect()]


def fit_toxicity(examples: DataFrame, terms: list[str], corpus: DataFrame) -> ToxicityModel:
    """Index ``examples`` by ``terms``, whose document frequencies come from the whole ``corpus``
    (as ``known_terms`` returns it), and fit the curve that turns votes into probabilities.

    Without terms every text gets the same score: the share of toxic examples, near 0 or 1 where
    all are alike, and 0.5 without any.
    """
    total, toxic = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / total if total else 0.5
    if not terms:
        likely = min(max(share, 0.0025), 0.9975)
        return ToxicityModel(ExampleIndex.build({}, []), share, 0.0, math.log(likely / (1 - likely)))
    n = corpus.count()
    counts = {r["term"]: r["count"] for r in
              corpus.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    idf = {t: math.log((1 + n) / (1 + counts.get(t, 0))) for t in terms}
    held = examples.select("doc_id", "label", F.array_intersect(
        "terms", F.array(*[F.lit(t) for t in terms])).alias("terms"))
    known = [(r["doc_id"], r["label"], r["terms"]) for r in held.where(F.size("terms") > 0).collect()]
    model = ToxicityModel(ExampleIndex.build(idf, known), share, 1.0, 0.0)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[model.vote(model.index.nearest(ts.as_py(), NEIGHBOURS, i.as_py()))]
                     for i, ts in zip(batch.column(0), batch.column(2), strict=True)]
            yield pa.record_batch([batch.column(1), pa.array(found, pa.list_(pa.float64()))],
                                  ["label", "vote"])

    voted = save_table(held.mapInArrow(votes, "label int, vote array<double>"), "toxicity-votes")
    curve = LogisticRegression(labelCol="label", featuresCol="votes", regParam=1e-4).fit(
        voted.select("label", array_to_vector("vote").alias("votes")))
    return ToxicityModel(model.index, share, float(curve.coefficients[0]), float(curve.intercept))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, evidence)`` for every row of ``documents`` (doc_id, terms), as
    ``known_terms`` returns them.

    ``score`` is the probability that the text is toxic. ``evidence`` lists the nearest examples
    as ``(doc_id, similarity, label)``, the nearest first; it is empty for null and empty texts and
    for those without a known term, which get the score of a vote without neighbours. Repeated
    rows are scored alike; other columns are ignored.
    """
    near_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()),
                                    ("label", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], tuple[float, list[dict]]] = {}
        for batch in batches:
            found = []
            for terms in batch.column(1).to_pylist():
                key = tuple(sorted(terms))
                if key not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    near = model.index.nearest(terms, NEIGHBOURS)
                    known[key] = model.probability(model.vote(near)), [
                        {"doc_id": i, "similarity": s, "label": y} for s, i, y in near]
                found.append(known[key])
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.float64()),
                                   pa.array([f[1] for f in found], near_type)],
                                  ["doc_id", "score", "evidence"])

    return (documents.select(F.col("doc_id").cast("long"), "terms")
            .mapInArrow(run, "doc_id long, score double, "
                             "evidence array<struct<doc_id: long, similarity: double, label: int>>"))
