"""Periodic runs, hard negatives and toxicity over small made-up rows, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tidewater.llm.hard_negatives import labelled_vectors, mine_hard_negatives
from tidewater.llm.periodic_runs import collapse, find_runs, periodic_runs
from tidewater.llm.toxicity import (
    ExampleIndex, fit_toxicity, known_terms, labelled_examples, score_toxicity, significant_terms,
    text_terms,
)


def all_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found, n = [], len(words)
    for period in range(1, n + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(min_length, min_exponent * period) and not any(
                    words[i:i + length - p] == words[i + p:i + length] for p in range(1, period)):
                found.append((i, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = rng.choices("abcde"[:rng.randint(1, 5)], k=rng.randrange(50))
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 7)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert find_runs(words) == all_runs(words, 6, 4)
        assert find_runs(words, 4, 2) == all_runs(words, 4, 2)


def test_runs_of_documents(spark):
    texts = ["a b\n" * 5, "x " * 2_000, "one two three", " ".join(map(str, range(9_000))), "", None,
             " \t", "c a b a b a b a b a b d", "c a b a b a b a b a b d"]
    rows = [(i, t, "not a run") for i, t in enumerate(texts)] + [(None, "y " * 6, None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert len(by_id) == len(rows)
    for i, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words, 6, 4) if len(words) < 1_000 else (
            [(0, 2_000, 1)] if words[0] == "x" else [])
        assert [tuple(r) for r in by_id[i].runs] == runs
        kept = [w for k, w in enumerate(words)
                if not any(s + p <= k < s + n for s, n, p in runs)]
        assert by_id[i].collapsed == " ".join(kept) == " ".join(collapse(words, runs))
    assert by_id[7].collapsed == "c a b d"
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in loose groups, with equal ones, a repeated row, and rows left out."""
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in middle[i % 6] + rng.normal(size=8) * 0.4], int(rng.integers(3)), "")
            for i in range(400)]
    rows += [(i, rows[i - 400][1], 1, "") for i in range(400, 420)] + [rows[0]]
    rows += [(500, None, 1, ""), (501, [1.0, None] * 4, 1, ""), (502, [float("nan")] * 8, 1, ""),
             (503, [1.0] * 8, None, ""), (None, [1.0] * 8, 1, ""), (504, [0.0] * 8, 2, "")]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int, negative_id string")


def test_hard_negatives_match_brute_force(vectors):
    usable = labelled_vectors(vectors)
    rows = {r.vec_id: (r.label, np.array(r.vector)) for r in usable.collect()}
    assert set(rows) == {*range(420), 504}
    expected = []
    for a in [i for i in rows if i % 7 == 0]:
        label, anchor = rows[a]
        scores = sorted(((-int(v @ anchor), i) for i, (_, v) in rows.items() if i != a))
        for s, p in [(-s, i) for s, i in scores if rows[i][0] == label][:5]:
            fits = [(i, -t) for t, i in scores if rows[i][0] != label and 50 * s <= -100 * t <= 95 * s]
            expected += [(a, p, k, i, s, t) for k, (i, t) in enumerate(fits[:3], 1)]
    found = mine_hard_negatives(usable, usable.where("vec_id % 7 = 0"))
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_without_rows(vectors):
    usable = labelled_vectors(vectors)
    assert mine_hard_negatives(usable.limit(0), usable.limit(0)).count() == 0
    alone = usable.where("vec_id = 3")
    assert mine_hard_negatives(alone, alone).count() == 0


def test_nearest_examples_match_all_cosines():
    rng = random.Random(8)
    idf = {f"t{i}": 0.5 + i / 10 for i in range(40)}
    examples = [(i, i % 2, rng.sample(sorted(idf), rng.randint(0, 6))) for i in range(500)]
    index = ExampleIndex.build(idf, examples)

    def vector(terms: list[str]) -> np.ndarray:
        v = np.array([idf[t] if t in terms else 0.0 for t in idf])
        return v / max(np.linalg.norm(v), 1e-12)

    for i, _, terms in examples[:60]:
        near = sorted(((-round(float(vector(ts) @ vector(terms)), 9), j, y)
                       for j, y, ts in examples if j != i and set(ts) & set(terms)))[:9]
        found = index.nearest([*terms, "unknown"], 9, but=i)
        assert [(j, y) for _, j, y in found] == [(j, y) for _, j, y in near]
        assert [s for s, _, _ in found] == pytest.approx([-s for s, _, _ in near])


def test_terms_of_text():
    assert sorted(text_terms("Idiot, idiots; IDIOT a1b")) == sorted(
        [f"{s}{n}" for s in ("idi", "idio", "idiot") for n in ("", " 2")] + ["idiots"])
    assert text_terms(None) == text_terms("") == []
    assert text_terms("idiot scum", frozenset(["idio"])) == ["idio"]


def test_toxicity(spark):
    """Made-up texts; "grubble" stands for an insult."""
    rng = random.Random(6)
    words = ["river", "stone", "light", "market", "garden", "paper", "winter", "music"]
    texts = [" ".join(rng.choices(words, k=40) + ["Grubbles!"] * (i % 5 == 0)) for i in range(400)]
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, "grubble " * 30_000), (0, texts[0])]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")

    def scores(labels: DataFrame) -> list:
        examples = labelled_examples(documents.distinct(), labels)
        terms = significant_terms(examples)
        found = known_terms(documents, terms)
        return score_toxicity(found, fit_toxicity(examples, terms, found)).collect()

    found = scores(labels)
    assert len(found) == len(rows)
    for r in found:
        toxic = r.doc_id == 902 or (r.doc_id < 400 and r.doc_id % 5 == 0)
        assert (r.score >= 0.7) == toxic and 0 <= r.score <= 1
        assert bool(r.evidence) == toxic and all(e.label == 1 for e in r.evidence)
    for some in (labels.limit(0), labels.where("toxic = 0"), labels.withColumn("toxic", labels.toxic * 0)):
        equal = {r.score for r in scores(some)}
        assert len(equal) == 1 and equal.pop() <= 0.5
