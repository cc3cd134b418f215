"""Model-selection jobs and the binding-feature table: shape and invariants."""

from __future__ import annotations

from tidewater.plans import classifiers, genomics
from tidewater.session import read_table


def test_choose_k_cost_falls(spark, sf001):
    rows = sorted(classifiers.embedding_choose_k(spark, sf001).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == classifiers.K_RANGE
    assert rows[-1]["train_cost"] < rows[0]["train_cost"]


def test_forest_classifier_report(spark, sf001):
    rows = classifiers.embedding_forest_classifier(spark, sf001).collect()
    grid = 2 * 4 * 2
    assert sum(r["split"] == "validation" for r in rows) == grid
    forest = [r for r in rows if r["model"] == "forest"][0]
    assert 0 < forest["vote_share"] <= 1 and 0 <= forest["accuracy"] <= 1


def test_classifier_comparison(spark, sf001):
    rows = classifiers.web_page_classifier_comparison(spark, sf001).collect()
    assert {r["model"] for r in rows} == {"logistic", "svm", "tree", "naive_bayes"}
    assert all(0 <= r["roc_auc"] <= 1 and 0 <= r["pr_auc"] <= 1 for r in rows)


def test_binding_features(spark, sf001):
    table = genomics.binding_features(spark, sf001)
    assert len(table.columns) == 12
    events = genomics.event_intervals(read_table(spark, sf001, "events")).collect()
    bought: dict = {}
    for e in events:
        if e.event_type == "purchase":
            bought.setdefault(e.key, []).append((e.start, e.end))
    rows = table.collect()
    assert len(rows) == sum(e.event_type == "view" for e in events)
    for r in rows:
        overlaps = any(r.end > start and r.start < end for start, end in bought.get(r.key, []))
        assert r.bound == int(overlaps)
    assert 0 < sum(r.bound for r in rows) < len(rows)
