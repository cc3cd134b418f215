"""Secrets in text: fixed patterns, and random-looking strings found by two Markov models.

One character model is trained on random strings and one on ordinary identifiers. A long run of
token characters is reported when the first explains it better than the second by a margin set
on the training samples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: What the models judge: runs of token characters with no sentence marks.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CODES = {c: i for i, c in enumerate(_ALPHABET)}
#: Documents from which training strings are taken, chosen by a hash of their id.
FIT_ROWS = 20_000

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the fixed patterns: assignments with a value of 8 characters or
    more, access keys of 16 or more and hexadecimal runs of 32 or more."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character after another, and the least total to report."""

    ratios: tuple[tuple[float, ...], ...]
    threshold: float

    def score(self, run: str) -> float:
        """Log-likelihood ratio per character of ``run``; higher is more random."""
        codes = [_CODES[c] for c in run]
        return sum(self.ratios[a][b] for a, b in zip(codes, codes[1:], strict=False)) / len(run)

    def spans(self, text: str, taken: list[Span]) -> list[Span]:
        """Random runs of ``text`` that overlap none of ``taken``; plain numbers are no secrets."""
        return [("random", *m.span()) for m in _RUN.finditer(text)
                if not m[0].isdigit() and self.score(m[0]) > self.threshold
                and not any(s < m.end() and m.start() < e for _, s, e in taken)]


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Train on ``samples`` (value, is_random). Only counts of character pairs leave Spark.

    The threshold lies midway between the two classes' mean scores. Without samples of both
    classes nothing is ever reported.
    """
    usable = samples.where(F.col("value").isNotNull() & F.col("is_random").isNotNull())
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.length("value") - 1, F.lit(1))))
    pairs = (usable.select("is_random", "value", at.alias("at"))
             .groupBy("is_random", F.expr("substring(value, at, 2)").alias("pair"))
             .agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect())
    counts = np.full((2, len(_ALPHABET), len(_ALPHABET)), 0.5)
    seen = np.zeros((2, len(_ALPHABET), len(_ALPHABET)))
    for row in pairs:
        seen[int(row["is_random"]), _CODES[row["pair"][0]], _CODES[row["pair"][1]]] += row["n"]
    counts += seen
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    ratios = logs[1] - logs[0]
    if not seen[0].any() or not seen[1].any():
        return RandomnessModel(tuple(map(tuple, ratios.tolist())), math.inf)
    ordinary, random = ((seen[k] * ratios).sum() / seen[k].sum() for k in (0, 1))
    return RandomnessModel(tuple(map(tuple, ratios.tolist())), float(ordinary + random) / 2)


def training_strings(documents: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Labelled strings of a bounded sample of ``documents``: values that the fixed patterns
    find are random, words without digits elsewhere are ordinary."""
    chosen = (documents.where(F.col("text").isNotNull()).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                at = 0
                for kind, start, end in pattern_spans(text):
                    value = _ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
                    rows.append((value, True))
                    rows += ((w, False) for w in re.findall(r"[A-Za-z_-]{4,}", text[at:start]))
                    at = max(at, end)
                rows += ((w, False) for w in re.findall(r"[A-Za-z_-]{4,}", text[at:]))
            yield pd.DataFrame(rows, columns=["value", "is_random"])

    return (documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
            .mapInPandas(label, "value string, is_random boolean"))


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """``(doc_id, spans)`` of every row; a span is (kind, start, end) in code points.

    Spans are sorted by start, then kind; null and empty texts have none.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"],
                                "spans": [_all_spans(t, model) for t in frame["text"]]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _all_spans(text: str | None, model: RandomnessModel) -> list[Span]:
    if not text:
        return []
    fixed = pattern_spans(text)
    return in_order(fixed + model.spans(text, fixed))


def mask_secrets(documents: DataFrame, model: RandomnessModel, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every found span of ``text`` replaced by ``mask``; overlapping spans
    become one. Other columns and null texts stay."""
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield series.map(lambda t: t if t is None else _masked(t, model, mask))

    return documents.withColumn("text", F.pandas_udf(clean, "string")("text"))


def _masked(text: str, model: RandomnessModel, mask: str) -> str:
    parts, at = [], 0
    for _, start, end in _all_spans(text, model):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]
