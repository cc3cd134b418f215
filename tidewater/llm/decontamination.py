"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. All words of a window must be in a
document that holds it, so one of them is a sufficient prefix: the window's rarest word, by
counts over the whole corpus. Only documents' occurrences of such words are joined. The word's
place in the window then gives the only possible start, the bounds of the text rule out windows
that do not fit, and the window is compared with the document's words there.

Everything runs in Spark's own operators.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table

WINDOW_WORDS = 13
#: Benchmark tables of up to this many rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")),
                        string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _bounded(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(window, item_ids)``: each distinct window of ``size`` words with the items it is in.

    An item with fewer words, but at least one, is a single window; items without an id or
    words have none.
    """
    words = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string"), text_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), F.lit(size)).alias("window"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def _with_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``word``, the window's rarest in ``documents``, and ``place``, its offset there."""
    places = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = save_table(places.select("word").distinct(), "benchmark-words")
    counts = (documents.select(F.explode(text_words(F.col("text"))).alias("word"))
              .join(_bounded(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest = (places.join(counts, "word", "left")
              .groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place"))
                   .alias("rarest")))
    return (windows.join(rarest, "window").where(F.col("rarest.n") > 0)
            .select("window", "item_ids", "rarest.word", "rarest.place"))


def window_occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, start, length, item_ids)`` of every occurrence of a window."""
    windows = save_table(_with_rarest_word(windows, documents), "benchmark-windows")
    words = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              text_words(F.col("text")).alias("words"))
             .select("*", F.posexplode("words").alias("position", "word")))
    start, length = F.col("position") - F.col("place"), F.size("window")
    return (words.join(_bounded(windows), "word")
            .where((start >= 0) & (start + length <= F.size("words")))
            .where(F.slice("words", F.greatest(start + 1, F.lit(1)), length) == F.col("window"))
            .select("doc_id", "text_hash", start.alias("start"), length.alias("length"),
                    "item_ids"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                      percent: int = 5) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items, contaminated, text_hash)`` of every document.

    ``n_hit`` counts the words inside any occurrence of an item's window, ``items`` holds the
    sorted ids of the items concerned. A document is contaminated when at least ``percent``
    percent of its words are hit, and one at least. Null and wordless texts are not. Rows are
    told apart by id and ``text_hash``; every input row is returned.
    """
    found = save_table(window_occurrences(documents, item_windows(benchmark, size)),
                       "benchmark-occurrences")
    key = ["doc_id", "text_hash"]
    end = F.col("start") + F.col("length")
    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    hits = (found.select(*key, "start", "length").distinct()
            .withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy(*key).agg(F.sum("fresh").alias("n_hit")))
    items = (found.select(*key, F.explode("item_ids").alias("item_id")).distinct()
             .groupBy(*key).agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    hits = hits.alias("h").join(items.alias("i"), _same_document("h", "i")).select(
        "h.*", "i.items")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("h.n_hit", F.lit(0))
    return (texts.alias("d").join(hits.alias("h"), _same_document("d", "h"), "left")
            .select("d.doc_id", "d.n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("h.items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("d.n_words")))
                    .alias("contaminated"), "d.text_hash"))


def _same_document(a: str, b: str) -> Column:
    return (F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id"))
            & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold too much of the benchmark; columns are kept."""
    bad = benchmark_overlap(documents, benchmark).where("contaminated").select(
        "doc_id", "text_hash").distinct()
    return documents.alias("d").join(
        save_table(bad, "contaminated").alias("b"),
        F.col("d.doc_id").eqNullSafe(F.col("b.doc_id"))
        & (F.xxhash64("d.text") == F.col("b.text_hash")), "left_anti")
