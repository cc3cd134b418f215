"""Column expressions. Each returns a ``Column`` that Spark evaluates inside generated code."""

from tidewater.functions.hashing import md5_u32, stable_id
from tidewater.functions.strings import (
    default_if_blank,
    is_blank,
    literal_split,
    part,
    reverse_complement,
    split_padded,
    strip_control,
    url_domain,
)
from tidewater.functions.vectors import (
    cosine,
    dot,
    norm2,
    signed_power_features,
    vector_distance,
)

__all__ = [
    "cosine", "default_if_blank", "dot", "is_blank",
    "literal_split", "md5_u32", "norm2", "part", "reverse_complement",
    "signed_power_features", "split_padded", "stable_id", "strip_control",
    "url_domain", "vector_distance",
]
