"""Vector maths on ``array<double>`` columns, evaluated with higher-order functions on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm2(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def vector_distance(a: Column, b: Column, squared: bool = False) -> Column:
    """Euclidean (or squared Euclidean) distance between two equal-length arrays."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                     lambda acc, v: acc + v)
    return sq if squared else F.sqrt(sq)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either vector is zero."""
    return F.try_divide(dot(a, b), norm2(a) * norm2(b))


def signed_power_features(vec: Column) -> Column:
    """``sign(x)·x²`` for each x, then ``sign(x)·sqrt(|x|)``, then ``x``, concatenated."""
    return F.concat(
        F.transform(vec, lambda x: F.signum(x) * x * x),
        F.transform(vec, lambda x: F.signum(x) * F.sqrt(F.abs(x))),
        vec,
    )


def scale_and_normalize(vec: Column, weights: Column) -> Column:
    """Multiply element-wise by ``weights`` (a diagonal), then divide by the L2 norm; a zero
    row gives null."""
    scaled = F.zip_with(vec, weights, lambda x, w: x * w)
    n = norm2(scaled)
    return F.when(n > 0, F.transform(scaled, lambda x: x / n))
