"""Deterministic hashes that Spark and SQL engines compute alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_u32(col: Column) -> Column:
    """The first 8 hex digits of md5 of the value's text, as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 8), 16, 10).cast("long")


def stable_id(col: Column) -> Column:
    """First 8 md5 bytes of the UTF-8 text read as a little-endian signed 64-bit id."""
    h = F.substring(F.md5(col.cast("string")), 1, 16)
    little_endian = F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])
    return F.conv(little_endian, 16, -10).cast("long")
