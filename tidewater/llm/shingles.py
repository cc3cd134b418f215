"""Word and shingle hashes of many texts at once, straight from Arrow's string buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20_240_304)
#: A random 64-bit value per byte; A-Z have those of a-z.
_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text hashed together; bounds the working memory, but for a single longer text.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers_to(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if n > SLICE_BYTES:
        return _powers_to.__wrapped__(base, n)
    return _powers_to(base, SLICE_BYTES)[:n]


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word of ``data`` and the text each belongs to.

    A word's hash is a polynomial in its bytes modulo 2**64, from differences of one running
    sum. ``starts`` holds where each text begins.
    """
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[starts[starts < len(data)]] = word[starts[starts < len(data)]]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    terms = np.where(word, _BYTES[data], np.uint64(0)) * _powers(_BASE, len(data))
    sums = np.add.reduceat(terms, first) * _powers(_INVERSE, len(data))[first]
    return mix(sums), np.searchsorted(starts, first, side="right") - 1


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    Words are runs of anything but white space, with A-Z in lower case. A text with fewer
    words has its whole word sequence as its only shingle; null and blank texts have none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        hashes, owner = _word_hashes(data[offsets[i]:offsets[j]], offsets[i:j] - offsets[i])
        ends = np.searchsorted(owner, np.arange(j - i), side="right")
        begin = 0
        for end in ends:
            words = hashes[begin:end]
            begin = end
            n = max(len(words) - size + 1, min(len(words), 1))
            out = np.zeros(n, np.uint64)
            for k in range(min(size, len(words))):
                out = mix(out * np.uint64(_BASE) + words[k:k + n])
            yield np.unique(out)
        i = j
