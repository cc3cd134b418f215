"""Latent-space searches against NumPy, and record entities against union-find."""

from __future__ import annotations

import functools

import numpy as np
import pytest

from tests.oracle import duck_rows
from tidewater.plans import linkage


def test_entities(spark, sf001):
    score = " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END"
                       for c in linkage.RULE_FEATURES)
    _, pairs = duck_rows(f"SELECT id_1, id_2, {score} >= 4 FROM linkage_pairs", sf001)
    parent = {i: i for a, b, _ in pairs for i in (a, b)}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b, linked in pairs:
        if linked:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    members: dict = {}
    for i in parent:
        members.setdefault(root(i), []).append(i)
    found = linkage.linkage_entities(spark, sf001).collect()
    assert sorted(map(tuple, found)) == sorted((i, e, len(m)) for e, m in members.items() for i in m)
    assert max(map(len, members.values())) > 1
