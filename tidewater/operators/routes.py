"""Shortest routes on a directed road graph that pass through no blocked junction.

Most junctions are simple crossings that a route merely passes. These are contracted first: each
is replaced by links between its neighbours, which remember the way through it. The search then
runs over the busy junctions that are left, where a route has few steps, and so needs far fewer
rounds than one over single roads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved

#: A junction is contracted while its links in, times its links out, are at most this many.
MAX_LINKS = 100


def _append(first: str, second: str):
    """The way along ``first`` and then ``second``."""
    return F.struct((F.col(f"{first}.length") + F.col(f"{second}.length")).alias("length"),
                    (F.col(f"{first}.hops") + F.col(f"{second}.hops")).alias("hops"),
                    F.concat(f"{first}.stops", f"{second}.stops").alias("stops"))


def contract_junctions(links: DataFrame, blocked: DataFrame, max_links: int = MAX_LINKS
                       ) -> DataFrame:
    """``links`` (src, dst, way) without the simple junctions; best ways between others stay.

    Each round contracts every simple junction that comes before all of its simple neighbours in
    an order by number of links, so no two neighbours go at once. Dead ends vanish.
    """
    while True:
        ends = links.select(F.col("src").alias("vertex"), F.lit(1).alias("out"),
                            F.lit(0).alias("in")).union(
            links.select("dst", F.lit(0), F.lit(1)))
        fan = F.sum(F.col("out").cast("long")) * F.sum(F.col("in").cast("long"))
        simple = saved(
            ends.groupBy("vertex").agg(fan.alias("fan")).where(F.col("fan") <= max_links)
            .join(blocked, "vertex", "left_anti")
            .select("vertex", F.struct("fan", F.xxhash64("vertex"), "vertex").alias("turn")), "simple")
        if simple.isEmpty():
            return links
        pairs = links.select(F.col("src").alias("vertex"), F.col("dst").alias("other")).union(
            links.select("dst", "src"))
        earlier = (pairs.join(simple, "vertex")
                   .join(simple.select(F.col("vertex").alias("other"),
                                       F.col("turn").alias("other_turn")), "other")
                   .where(F.col("other_turn") < F.col("turn")).select("vertex"))
        gone = simple.join(earlier, "vertex", "left_anti").select("vertex")
        starts = gone.select(F.col("vertex").alias("src"), F.lit(True).alias("from_gone"))
        stops = gone.select(F.col("vertex").alias("dst"), F.lit(True).alias("to_gone"))
        marked = saved(links.join(starts, "src", "left").join(stops, "dst", "left"), "marked")
        into = marked.where("to_gone").select("src", F.col("dst").alias("via"),
                                              F.col("way").alias("first"))
        onward = marked.where("from_gone").select(F.col("src").alias("via"), "dst",
                                                  F.col("way").alias("second"))
        through = (into.join(onward, "via").where(F.col("src") != F.col("dst"))
                   .select("src", "dst", _append("first", "second").alias("way")))
        links = saved(
            marked.where("from_gone IS NULL AND to_gone IS NULL").select("src", "dst", "way")
            .union(through).groupBy("src", "dst").agg(F.min("way").alias("way")), "links")


def shortest_routes(edges: DataFrame, pairs: DataFrame, blocked: DataFrame,
                    max_links: int = MAX_LINKS) -> DataFrame:
    """``(source, target, path, hops, length)`` of each wanted ``(source, target)`` of ``pairs``.

    ``edges`` are ``(src, dst, length)`` with whole, non-negative lengths, so totals compare
    exactly. The shortest route wins, then the one with fewest edges, then the smallest junction
    sequence. Inner junctions are never in ``blocked`` (vertex); sources and targets must be.
    A pair without a route has no row.

    A round extends only routes that the round before improved. Every state is a source and a
    junction, spread over tasks by both.
    """
    blocked = saved(blocked.select("vertex").where("vertex IS NOT NULL").distinct(), "blocked")
    roads = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.min(F.struct(F.col("length").cast("long").alias("length"), F.lit(1).alias("hops"),
                       F.array("dst").alias("stops"))).alias("way"))
    links = contract_junctions(saved(roads, "roads"), blocked, max_links)
    wanted = saved(pairs.select("source", "target").where(
        F.col("source") != F.col("target")).distinct(), "wanted")
    onward = saved(links.join(blocked.withColumnRenamed("vertex", "src"), "src", "left_anti")
                   .select(F.col("src").alias("vertex"), "dst", F.col("way").alias("second")),
                   "onward")
    starts = wanted.select(F.col("source").alias("src")).distinct()
    reached = saved(links.join(starts, "src").select(
        F.col("src").alias("source"), F.col("dst").alias("vertex"), "way",
        F.lit(True).alias("fresh")), "reached")
    while not reached.where("fresh").isEmpty():
        step = (reached.where("fresh").withColumnRenamed("way", "first").join(onward, "vertex")
                .where(F.col("dst") != F.col("source"))
                .select("source", F.col("dst").alias("vertex"),
                        _append("first", "second").alias("way"), F.lit(True).alias("fresh")))
        known = F.min(F.when(~F.col("fresh"), F.col("way")))
        reached = saved(
            reached.withColumn("fresh", F.lit(False)).union(step).groupBy("source", "vertex")
            .agg(F.min("way").alias("way"), known.alias("known"))
            .select("source", "vertex", "way",
                    (F.col("known").isNull() | (F.col("way") < F.col("known"))).alias("fresh")),
            "reached")
    return (reached.withColumnRenamed("vertex", "target").join(wanted, ["source", "target"])
            .select("source", "target", F.concat(F.array("source"), "way.stops").alias("path"),
                    "way.hops", "way.length"))
