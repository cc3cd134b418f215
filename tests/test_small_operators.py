"""Small operators on hand-made rows, including nulls, repeats and edge cases."""

from __future__ import annotations

import hashlib
import os
import struct

from pyspark.sql import functions as F

from tidewater.functions import hashing, strings, vectors
from tidewater.operators import  intervals, relational


def test_stable_id_matches_hashlib(spark):
    names = ["Cell Biology", "Ünïcode", "", "x" * 50]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(hashing.stable_id(F.col("n"))).collect()]
    want = [struct.unpack("<q", hashlib.md5(n.encode()).digest()[:8])[0] for n in names]
    assert got == want


def test_split_padded_and_domain(spark):
    df = spark.createDataFrame([("a\x04b\x04",), ("http://X.example:8080/p",), ("no-scheme/x",)],
                               "s string")
    rows = df.select(strings.split_padded(F.col("s"), "\x04", 4),
                     strings.url_domain(F.col("s"))).collect()
    assert rows[0][0] == ["a", "b", "", ""]
    assert rows[1][1] == "X.example:8080" and rows[2][1] == ""


def test_lookup_lines_numeric_and_flags(spark):
    lines = spark.createDataFrame([("12\t Name \tx",), ("bad\tx",), ("no tab",), ("\tx",)],
                                  "line string")
    assert [tuple(r) for r in strings.parse_lookup_lines(lines).collect()] == [(12, "Name \tx")]
    df = spark.createDataFrame([('"3"',), ("?",), ("-2",)], "v string")
    assert [r[0] for r in df.select(strings.clean_numeric(F.col("v"), None, 0.0)).collect()] == \
        [3.0, None, 0.0]
    flags = spark.createDataFrame([([0, 1, 1],)], "f array<int>")
    assert flags.select(strings.flags_to_names(F.col("f"), ["a", "b", "c"])).first()[0] == ["b", "c"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, "x"), (2, 5.0, "y"), (2, 5.0, None)],
                               "k long, v double, s string")
    assert relational.transform_column(df, "v", F.col("v") + 1, "t").columns == ["k", "t", "s"]
    assert relational.filter_bounds(df, {"v": (2.0, None)}).count() == 2
    assert relational.value_counts(df, ["k"]).first()["count"] == 2
    assert {tuple(r) for r in relational.count_distribution(df, "k").collect()} == {(1, 1), (2, 1)}
    right = spark.createDataFrame([(1, "one")], "k long, name string")
    out = relational.left_join_default(df, right, ["k"], {"name": "?"})
    assert sorted(r["name"] for r in out.collect()) == ["?", "?", "one"]
    aliases = spark.createDataFrame([(2, 20)], "alias long, canonical long")
    assert sorted(r["k"] for r in relational.resolve_aliases(df, aliases, "k").collect()) == \
        [1, 20, 20]
    sample = relational.sample_rows(spark.range(1000), 0.1, key="id")
    assert sample.count() == relational.sample_rows(spark.range(1000), 0.1, key="id").count()
    assert relational.union_all(df, df).count() == 6 and relational.distinct_rows(df).count() == 3


def test_ranks_with_a_hot_key(spark):
    rows = [(1, i) for i in range(300)] + [(k, 0) for k in range(2, 40)]
    df = spark.createDataFrame(rows, "k long, v long")
    ranked = relational.global_rank(df, [F.col("k"), F.col("v")], partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
    by = {(r["k"], r["v"]): r["rank"] for r in ranked}
    assert by[(1, 0)] == 1 and by[(1, 299)] == 300 and by[(39, 0)] == len(rows)


def test_extract_sequence(spark):
    genome = spark.createDataFrame([("c1", 0, "ACGTA"), ("c1", 1, "CCGGT"), ("c1", 2, "TT")],
                                   "contig string, chunk_index long, bases string")
    ivs = spark.createDataFrame([("c1", 3, 8), ("c1", 0, 2)], "contig string, start long, end long")
    got = {(r.start, r.sequence) for r in intervals.extract_sequence(ivs, genome, 5).collect()}
    assert got == {(3, "TACCG"), (0, "AC")}


def test_rewrite_fields_and_xml_flags(spark):
    fields = ["x"] * 124
    fields[0], fields[25], fields[26], fields[41] = "2", "a", "b", "1"
    fields[83], fields[88], fields[93], fields[98] = "p", "q", "r", "s"
    skipped = list(fields)
    skipped[41] = "0"
    df = spark.createDataFrame([("\t".join(fields),), ("\t".join(skipped),), ("short",)],
                               "line string")
    out = strings.rewrite_fields(df).collect()
    assert len(out) == 1
    parts = out[0].line.split("\t")
    assert parts[0] == "-1" and parts[25] == "ab" and parts[67] == "pqrs"
    xml = spark.createDataFrame([('<r><D M="Y">one</D><D M="N">two</D><D M="Y">three</D></r>',)],
                                "x string")
    assert xml.select(strings.xml_flagged_values(F.col("x"), "D", "M")).first()[0] == \
        ["one", "three"]
