"""Visits and ad attribution against SQL, and their edges on made-up lines."""

from __future__ import annotations

import os

import pytest
from tidewater.operators.visits import visits
from tidewater.operators.weblogs import parsed_log


def test_pause_of_exactly_thirty_minutes_goes_on(spark):
    """Made-up log lines of two visitors with one address."""
    def line(time: str, request: str, agent: str = "A", status: int = 200, size: str = "5") -> str:
        return f'10.0.0.1 - - [04/Mar/2024:{time} +0000] "{request}" {status} {size} "-" "{agent}"'
    lines = [line("10:00:00", "-", size="-"), line("10:30:00", "GET /b HTTP/1.1", status=404),
             line("10:30:00", "GET /a HTTP/1.1"), line("11:00:01", "GET /c HTTP/1.1"),
             line("10:45:00", "GET /d", agent="B"), "junk"]
    found = visits(parsed_log(spark.createDataFrame([(x,) for x in lines], "line string")))
    rows = sorted((r.user_agent, r.visit, r.requests, r.errors, r.bytes, r.entry_uri, r.exit_uri)
                  for r in found.collect())
    assert rows == [("A", 1, 3, 1, 10, "/a", "/a"), ("A", 2, 1, 0, 5, "/c", "/c"),
                    ("B", 1, 1, 0, 5, "/d", "/d")]
