"""Near-duplicate documents by MinHash.

Each document's shingle set is reduced to many minima of universal hash functions. Bands of
them pick candidate pairs, the whole signatures and then the full sets confirm a link, and
linked documents form components.

Documents with equal sets are handled as one. Within a band's bucket, members are first
compared with one of them, which joins up most of a group of copies. Only those that this leaves
outside the bucket's largest component are then compared with the members of other components,
in cells of bounded size that hand on nothing but links. No link between components is left
untried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import shingle_sets
from tidewater.llm.storage import save_table

#: 40 bands of 6 minima: a pair of similarity 0.8 shares no band once in 190,000 times.
BANDS, BAND_ROWS = 40, 6
_RANDOM = np.random.default_rng(1_597)
_FACTORS = _RANDOM.integers(0, 2**64, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**64, BANDS * BAND_ROWS, dtype=np.uint64)
#: Shares of equal minima scatter around the similarity; pairs this far below it (over six
#: standard deviations) are left out.
SIGNATURE_SLACK = 0.16
#: Members of a bucket that are compared in one cell, about; larger buckets have several cells.
CELL_ROWS = 1024
#: Documents whose contents are handed on together; bounds the memory of both sides.
HANDED_ON = 256
_MARKS, _SETS = pa.list_(pa.int16()), pa.list_(pa.int64())


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function ``(a x + b) mod 2**64``, its upper 32 bits."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        hashed = np.multiply.outer(_FACTORS, shingles[i:i + 4096])
        hashed += _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(minima: np.ndarray) -> list[int]:
    """One hash for each band of a signature; it names the band's bucket."""
    return [int.from_bytes(hashlib.blake2b(bytes([b]) + row.tobytes(), digest_size=8).digest(),
                           "little", signed=True)
            for b, row in enumerate(minima.reshape(BANDS, BAND_ROWS))]


def _describe(size: int):
    """(doc_id, text) -> (doc_id, n_shingles, set_key, bands); the last two null when empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(signature(shingles)))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()),
                                   pa.array(keys, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _contents(size: int):
    """(doc_id, text) -> (doc_id, signature, bands, shingles); of each minimum the lowest byte
    is kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, HANDED_ON) for whole in batches
                      for i in range(0, whole.num_rows, HANDED_ON)):
            marks, bands, sets = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                minima = signature(shingles)
                marks.append((minima & 0xFF).astype(np.int16))
                bands.append(band_keys(minima))
                sets.append(shingles.view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(marks, _MARKS), pa.array(bands, _SETS),
                                   pa.array(sets, _SETS)],
                                  ["doc_id", "signature", "bands", "shingles"])
    return run


def signature_similarity(a: str, b: str) -> Column:
    """Share of equal minima."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, x: n + x) / (BANDS * BAND_ROWS)


def _confirmed(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full sets have at least ``percent`` percent similarity."""
    def with_both(pairs: DataFrame, name: str) -> DataFrame:
        sides = [contents.select(F.col("doc_id").alias(k), F.col(name).alias(f"{name}_{k}"))
                 for k in "ab"]
        return pairs.join(sides[0], "a").join(sides[1], "b")

    likely = save_table(
        with_both(pairs, "signature")
        .where(signature_similarity("signature_a", "signature_b")
               >= percent / 100 - SIGNATURE_SLACK).select("a", "b"), "similar-signatures")
    both = F.size("shingles_a") + F.size("shingles_b")
    return (with_both(likely, "shingles")
            .select("a", "b", both.alias("both"),
                    F.size(F.array_intersect("shingles_a", "shingles_b")).alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared")))
            .select("a", "b"))


def _first_pairs(members: DataFrame, alike: Column) -> DataFrame:
    """Every member of a bucket with the one whose hash is smallest there."""
    other = F.struct(F.xxhash64("bucket", "doc_id"), F.col("doc_id").alias("b"),
                     F.col("n_shingles").alias("n_b"))
    leaders = members.groupBy("bucket").agg(F.min(other).alias("leader")).select(
        "bucket", "leader.b", "leader.n_b")
    return (members.withColumnsRenamed({"doc_id": "a", "n_shingles": "n_a"}).join(leaders, "bucket")
            .where((F.col("a") != F.col("b")) & alike)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _compare_cell(percent: int):
    """Links between a cell's seekers and its members of other components."""
    least = percent / 100 - SIGNATURE_SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, component, main, n = (table[c].to_numpy() for c in
                                   ("doc_id", "component", "main", "n_shingles"))
        seeks, met = (table[c].to_numpy() for c in ("seeks", "met"))
        band = table["band"][0].as_py()
        marks = table["signature"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        sets = table["shingles"]
        found = []
        for i in np.flatnonzero(seeks):
            # Each pair once: with the main component, or from the smaller of two others; and in
            # the first band only that it shares.
            others = np.flatnonzero(
                met & (component != component[i]) & ((component == main) | (ids > ids[i]))
                & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])))
            likely = others[(marks[others] == marks[i]).mean(axis=1) >= least]
            for j in likely[(bands[likely] == bands[i]).argmax(axis=1) == band]:
                common = len(np.intersect1d(sets[int(i)].values.to_numpy(),
                                            sets[int(j)].values.to_numpy(), assume_unique=True))
                if 100 * common >= percent * (n[i] + n[j] - common):
                    found.append({"a": ids[i], "b": ids[j]})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return run


def _cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of every bucket with several components, dealt to cells of bounded size.

    Only members outside the bucket's largest component seek links. Cells pair a block of seekers
    with a block of all members, so the main component's rows are sent once for each block of
    seekers, however large it is.
    """
    placed = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "band", "doc_id", "n_shingles",
        F.coalesce("component", "doc_id").alias("component"))
    placed = save_table(placed, "bucket-members")
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    n, largest = F.col("n"), F.col("largest.n")
    mixed = (sizes.groupBy("bucket").agg(F.sum("n").alias("n"),
                                         F.max(F.struct("n", "component")).alias("largest"))
             .where(n > largest)
             .select("bucket", F.col("largest.component").alias("main"),
                     F.ceil(n / CELL_ROWS).cast("int").alias("member_blocks"),
                     F.ceil((n - largest) / CELL_ROWS).cast("int").alias("seeker_blocks")))
    outside = F.col("component") != F.col("main")

    def block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0), F.col(blocks) - 1)

    def cell(first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    as_member = F.transform(every("seeker_blocks"), lambda b: cell(b, F.col("own_second")))
    as_seeker = F.transform(every("member_blocks"), lambda b: cell(F.col("own_first"), b))
    return (placed.join(mixed, "bucket")
            .withColumn("own_first", block("seeker_blocks"))
            .withColumn("own_second", block("member_blocks"))
            .withColumn("cell", F.explode(F.when(outside, F.array_union(as_member, as_seeker))
                                          .otherwise(as_member)))
            .select("bucket", "cell.first", "cell.second", "band", "main", "doc_id", "component",
                    "n_shingles", (outside & (F.col("cell.first") == F.col("own_first"))).alias("seeks"),
                    (F.col("cell.second") == F.col("own_second")).alias("met")))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Two documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent; ``component_id`` is the smallest id reachable
    by links and ``kept`` marks the document that carries it. Words are runs of anything but
    white space, A-Z lower-cased; a shorter text is one shingle. Null and blank texts have
    none and are linked with nothing, and so are rows without an id. Of rows that share an id,
    each is judged by its own text.
    """
    described = save_table(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_describe(shingle_words),
                    "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "shingle-sets")
    known = described.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = save_table(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id")),
                         "equal-sets")
    firsts = known.join(classes.select(F.col("first_id").alias("doc_id"), "set_key"),
                        ["doc_id", "set_key"], "left_semi")
    rows = firsts.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = save_table(rows.join(shared.select("bucket"), "bucket"), "shared-buckets")

    contents = save_table(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(_contents(shingle_words), "doc_id long, signature array<short>, bands array<long>, "
                    "shingles array<long>"),
        "candidate-sets")
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    links = save_table(_confirmed(_first_pairs(members, alike), contents, percent), "links")
    components = save_table(connected_components(links), "components")
    more = save_table(_cells(members, components).join(contents, "doc_id")
                      .groupBy("bucket", "first", "second")
                      .applyInArrow(_compare_cell(percent), "a long, b long"), "links")
    links = links.union(more)
    components = connected_components(links)

    found = (classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(),
                           F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80
                         ) -> DataFrame:
    """``documents`` with one of each group of near duplicates, the one with the smallest id.

    Columns are kept. Rows that repeat both id and text count as one document. Rows without an id
    all stay, and so do those that share an id but differ in text, since their ids do not tell
    which of them a group has.
    """
    found = near_duplicates(documents, shingle_words, percent)
    texts = documents.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("least"),
                                            F.max(F.xxhash64("text")).alias("most"))
    dropped = save_table(
        found.where(~F.col("kept")).select("doc_id").distinct()
        .join(texts.where(F.col("least") == F.col("most")), "doc_id", "left_semi"), "duplicates")
    named = documents.where(F.col("doc_id").isNotNull())
    left = named.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    return left.dropDuplicates(["doc_id", "text"]).unionByName(
        documents.where(F.col("doc_id").isNull()))
