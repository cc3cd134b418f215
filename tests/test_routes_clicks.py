"""Shortest routes, travel times, click model, risk shares and vector text against plain Python,
NumPy and SQL."""

from __future__ import annotations

import datetime as dt
import heapq
import os

import numpy as np
import pytest

from tests.oracle import assert_same
from tidewater.operators import clicks
from tidewater.operators.routes import shortest_routes
from tidewater.plans import  risk
from tidewater.sources import features


def _dijkstra(roads, blocked, start):
    """Best (length, hops, path) from ``start`` to every junction, passing no blocked one."""
    best, heap = {}, [(0, 0, (start,))]
    while heap:
        length, hops, path = heapq.heappop(heap)
        at = path[-1]
        if at in best:
            continue
        best[at] = (length, hops, path)
        if at == start or at not in blocked:
            for to, more in roads.get(at, {}).items():
                if to not in best:
                    heapq.heappush(heap, (length + more, hops + 1, (*path, to)))
    return best


@pytest.mark.parametrize("max_links", [0, 4, 100])
def test_equal_routes_and_free_roads(spark, max_links):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b), int(n)) for a, b, n in zip(
        rng.integers(0, 30, 120), rng.integers(0, 30, 120), rng.integers(0, 3, 120))]
    roads = {}
    for a, b, n in edges:
        if a != b:
            roads.setdefault(a, {})[b] = min(n, roads.get(a, {}).get(b, n))
    blocked = set(range(8))
    pairs = [(a, b) for a in blocked for b in blocked if a != b]
    got = shortest_routes(spark.createDataFrame(edges, "src long, dst long, length long"),
                          spark.createDataFrame(pairs, "source long, target long"),
                          spark.createDataFrame([(v,) for v in blocked], "vertex long"), max_links)
    want = {(a, b): _dijkstra(roads, blocked, a).get(b) for a, b in pairs}
    assert {(r.source, r.target): (r.length, r.hops, tuple(r.path)) for r in got.collect()} == {
        k: v for k, v in want.items() if v}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risk_shares_match_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(risk.portfolio_risk_contributions(spark, base),
                risk.PORTFOLIO_RISK_CONTRIBUTIONS_SQL, base)


def test_latest_exposure_is_clicked(spark):
    """Made-up exposures and clicks."""
    schema = "line string, cookie string, adid string, logtime string, place string"
    shown = [("b", "c", "1", "1709539200000", "x"), ("a", "c", "1", "1709539200000", None),
             ("d", "c", "1", "1709539300000", "x"), ("e", " ", "1", "1709539200000", "x"),
             ("a", "c", "1", "1709539200000", None)]
    clicked = [("k", "c", "1", "1709539299999", ""), ("l", " ", "1", "1709539299999", ""),
               ("m", "c", "2", "1709539299999", ""), ("n", "c", "1", "1709539199999", "")]
    got = clicks.labelled_exposures(spark.createDataFrame(shown, schema),
                                    spark.createDataFrame(clicked, schema), ["place"])
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", "", "08", 1), ("b", "x", "08", 0), ("d", "x", "08", 0), ("e", "x", "08", 0)]


def test_vector_lines(spark, scratch):
    def read(*lines):
        path = os.path.join(scratch, str(abs(hash(lines))))
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
        return [tuple(r) for r in features.read_vector_text(spark, path).collect()]

    assert read(" ( 1.0 , ( 5 , [ 3 , 1 ] , [ 2.5 , -1e3 ] ) ) ", "", "(2,[],[])",
                "(0.0,9007199254740993, 1,2 )") == [
        ("labelled_sparse", None, 1.0, [0.0, -1000.0, 0.0, 2.5, 0.0]),
        ("sparse", None, None, [0.0, 0.0]), ("with_id", 9007199254740993, 0.0, [1.0, 2.0])]
    for bad in ("[1,x]", "(2,[2],[1])", "(3,[1,1],[1,2])", "(3,[1],[1,2])", "1,2", "(a,[1])"):
        with pytest.raises(Exception, match="no vector layout fits the line"):
            read(bad)


def test_vector_lines_are_matched_once(spark, scratch):
    spark.createDataFrame([("[1,2]",)], "value string").write.text(f"{scratch}/lines")
    plan = features.read_vector_text(spark, f"{scratch}/lines")._jdf.queryExecution().executedPlan()
    assert plan.toString().count("RLIKE(") == len(features.VECTOR_LAYOUTS)
