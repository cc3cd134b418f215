"""Language of a text by hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of its letters,
each permuted by its place, through multiplication; a text's profile bundles its trigrams'
vectors by addition. A language's prototype bundles the profiles of its sample texts, and a text
is given the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 256
#: Documents used to fit the prototypes, chosen by a hash of their id.
FIT_ROWS = 20_000
#: Characters profiled together; bounds the working memory, but for a single longer text.
SLICE_CHARS = 1 << 18
#: Trigram counts held at once, over all texts of a slice.
COUNT_CELLS = 1 << 22
UNDETERMINED = "und"


def letter_vector(letter: int) -> np.ndarray:
    """The vector of a code point; 0 stands for a gap between words."""
    bits = np.random.default_rng([8_191, letter]).integers(0, 2, DIMENSIONS)
    return (2 * bits - 1).astype(np.float32)


class Profiler:
    """Profiles texts; keeps the vectors of letters and trigrams that it has met."""

    def __init__(self, known_trigrams: int = 50_000):
        self.letters: dict[int, np.ndarray] = {}
        self.trigrams: dict[int, np.ndarray] = {}
        self.known_trigrams = known_trigrams

    def _letter(self, letter: int) -> np.ndarray:
        if letter not in self.letters:
            self.letters[letter] = letter_vector(letter)
        return self.letters[letter]

    def _trigram(self, code: int) -> np.ndarray:
        found = self.trigrams.get(code)
        if found is None:
            if len(self.trigrams) >= self.known_trigrams:
                self.trigrams.clear()
            a, b, c = (self._letter(code >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            found = self.trigrams[code] = np.roll(a, 2) * np.roll(b, 1) * c
        return found

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One row per text, of length 1; zeros for a text without letters."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        i = 0
        while i < len(texts):
            j, chars = i, 0
            while j < len(texts) and (j == i or chars + len(texts[j]) <= SLICE_CHARS):
                chars += len(texts[j])
                j += 1
            self._profile(texts[i:j], out[i:j])
            i = j
        return out

    def _profile(self, texts: list[str], out: np.ndarray) -> None:
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
        if len(points) != len(joined):  # a few capitals have two characters in lower case
            joined = "\n".join(t if len(t.lower()) == len(t) else
                               "".join(c.lower()[0] for c in t) for t in texts) + "\n"
            points = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        kinds, which = np.unique(points, return_inverse=True)
        kinds = np.where([chr(k).isalpha() for k in kinds], kinds, 0)
        letters = kinds[which].astype(np.int64)
        keep = letters > 0
        keep[1:] |= letters[:-1] > 0  # one gap after each word
        owner = np.searchsorted(ends, np.flatnonzero(keep), side="right")
        letters = np.concatenate([[0], letters[keep]])
        if len(letters) < 3:
            return
        codes = letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:]
        whole = np.append(True, owner[:-2] == owner[2:]) | (letters[:-2] == 0)
        codes, owner = codes[whole], owner[1:][whole]
        if not len(codes):
            return
        trigrams, column = np.unique(codes, return_inverse=True)
        vectors = np.stack([self._trigram(int(t)) for t in trigrams])
        step = max(1, COUNT_CELLS // len(trigrams))
        for i in range(0, len(texts), step):
            rows = min(step, len(texts) - i)
            a, b = np.searchsorted(owner, [i, i + rows])
            counts = np.bincount((owner[a:b] - i) * len(trigrams) + column[a:b],
                                 minlength=rows * len(trigrams)).reshape(rows, -1)
            out[i:i + rows] = counts.astype(np.float32) @ vectors
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_prototypes(samples: DataFrame, fit_rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """Prototype of every ``lang`` in ``samples`` (doc_id, text, lang).

    Rows without text or language are left out; of the rest, at most ``fit_rows`` with the
    smallest id hash are used. Profiles are added up on the executors.
    """
    usable = samples.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        profiler = Profiler()
        for batch in batches:
            for lang, profile in zip(batch.column(0).to_pylist(),
                                     profiler.profiles(batch.column(1).to_pylist()), strict=True):
                sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        for lang, total in sums.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)),
                                   pa.array(total, pa.float64())], ["lang", "place", "value"])

    total = (usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
             .mapInArrow(bundle, "lang string, place long, value double")
             .groupBy("lang", "place").agg(F.sum("value").alias("value"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value")))
                                  .alias("values")))
    found = {r["lang"]: np.array([v["value"] for v in r["values"]]) for r in total.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def predict_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``documents`` (doc_id, text).

    ``score`` is the winning cosine, 0 to 1. Null texts and texts without a letter are ``und``
    with score 0, and so is everything when there are no prototypes.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]).astype(np.float32) if names else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            if matrix is None:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                cosines = profiler.profiles(texts) @ matrix.T
                best, score = cosines.argmax(axis=1), cosines.max(axis=1)
            known = [matrix is not None and has_letter(t) for t in texts]
            yield pa.record_batch(
                [batch.column(0),
                 pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
                          pa.string()),
                 pa.array(np.where(known, np.clip(score, 0, 1), 0), pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
