"""Interval joins, nearest sites and motif scores against independent SQL, plus edge cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidewater.operators import intervals as iv
from tidewater.plans import genomics

CASES = [
    (genomics.interval_overlap_pairs, genomics.INTERVAL_OVERLAP_PAIRS_SQL),
    (genomics.interval_overlap_flag, genomics.INTERVAL_OVERLAP_FLAG_SQL),
    (genomics.interval_signal, genomics.INTERVAL_SIGNAL_SQL),
    (genomics.nearest_site_distance, genomics.NEAREST_SITE_DISTANCE_SQL),
    (genomics.motif_scores, genomics.MOTIF_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), sql, sf001) > 0


def test_touching_and_long_intervals(spark):
    a = spark.createDataFrame([(1, 0, 10), (1, 0, 10), (1, 100, 9000), (2, 5, 6)],
                              "key long, start long, end long")
    b = spark.createDataFrame([(1, 10, 20), (1, 9, 11), (1, 5000, 5001), (3, 5, 6)],
                              "key long, start long, end long")
    pairs = sorted((r.a_start, r.a_end, r.b_start, r.b_end)
                   for r in iv.interval_join(a, b, width=100).collect())
    assert pairs == [(0, 10, 9, 11), (0, 10, 9, 11), (100, 9000, 5000, 5001)]
    flags = sorted((r.key, r.start, r.overlaps) for r in iv.interval_flag(a, b).collect())
    assert flags == [(1, 0, True), (1, 0, True), (1, 100, True), (2, 5, False)]


def test_nearest_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    pts = [(k, rng.randint(0, 1000)) for k in range(4) for _ in range(30)]
    sites = [(k, rng.randint(0, 1000)) for k in range(3) for _ in range(5)] + [(0, 0)] * 3
    near = iv.nearest_distance(spark.createDataFrame(pts, "key long, pos long"),
                               spark.createDataFrame(sites, "key long, pos long"))
    got = {(r.key, r.pos): r.distance for r in near.collect()}
    for k, p in set(pts):
        cand = [abs(p - s) for sk, s in sites if sk == k]
        assert got[(k, p)] == (min(cand) if cand else None)
