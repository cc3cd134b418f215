"""String helpers for raw log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters 0x00-0x20: what a JVM-style trim removes (spaces, tabs and control separators).
_CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters 0x00-0x20 (Spark's ``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(_CONTROL_CHARS))


def is_blank(col: Column) -> Column:
    """True when the value is empty after removing edge characters 0x00-0x20."""
    return strip_control(col) == F.lit("")


def default_if_blank(col: Column, default: str = "0") -> Column:
    """A value that is blank after trimming becomes ``default``; others pass untrimmed."""
    return F.when(col.isNull() | is_blank(col), F.lit(default)).otherwise(col)


def split_padded(col: Column, sep: str, n: int) -> Column:
    """Split on a literal separator, keeping trailing empty parts, padded with '' to ``n`` parts."""
    parts = F.split(col, _literal_pattern(sep), -1)
    pad = F.array_repeat(F.lit(""), F.greatest(F.lit(n) - F.size(parts), F.lit(0)))
    return F.concat(parts, pad)


def part(arr: Column, index: int | Column, default: str | None = "") -> Column:
    """Element ``index`` (0-based) of an array, or ``default`` when it is absent."""
    idx = index if isinstance(index, Column) else F.lit(index)
    value = F.get(arr, idx)
    return value if default is None else F.coalesce(value, F.lit(default))


def url_domain(col: Column) -> Column:
    """Text after the first '://' up to the next '/', empty without a scheme; case and port kept."""
    return F.regexp_extract(col, r"://([^/]*)", 1)


def reverse_complement(col: Column) -> Column:
    """Reverse complement of a DNA string (A<->T, C<->G)."""
    return F.reverse(F.translate(col, "ACGT", "TGCA"))


def _literal_pattern(sep: str) -> str:
    """A regex matching ``sep`` literally (Spark's ``split`` takes a pattern)."""
    return "".join(f"\\x{ord(c):02x}" if ord(c) < 0x80 else c for c in sep)


def literal_split(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping trailing empty parts."""
    return F.split(col, _literal_pattern(sep), -1)


def parse_lookup_lines(lines, col: str = "line"):
    """``(id, name)`` from 'id<TAB>name' lines: split at the first tab, trim the name, and drop
    lines without a tab, with a non-integer id or with an empty first field."""
    parts = F.split(F.col(col), "\t", 2)
    ident = F.trim(parts[0]).try_cast("long")
    return (lines.where((F.size(parts) == 2) & ident.isNotNull())
            .select(ident.alias("id"), F.trim(parts[1]).alias("name")))


def clean_numeric(col: Column, missing: str | None = None, floor: float | None = None) -> Column:
    """Strip quotes; '?' (or empty) becomes ``missing`` (null by default); values below
    ``floor`` are raised to it."""
    text = F.translate(col, '"', "")
    value = F.when(text.isin("?", ""), F.lit(missing)).otherwise(text).try_cast("double")
    return F.when(value.isNotNull(), F.greatest(value, F.lit(floor))) if floor is not None \
        else value


def flags_to_names(flags: Column, names: list[str]) -> Column:
    """Names at the positions where a flag is 1."""
    arr = F.array(*[F.lit(n) for n in names])
    pairs = F.filter(F.transform(flags, lambda f, i: F.struct(f.alias("f"), i.alias("i"))),
                     lambda p: p["f"] == 1)
    return F.transform(pairs, lambda p: arr[p["i"]])


def rewrite_fields(df, col: str = "line", sep: str = "\t", width: int = 124, guard: int = 41):
    """Positional repairs of wide records: for rows with ``width`` fields whose field ``guard``
    is not '0', append field 26 to field 25, put fields 83, 88, 93 and 98 together in field 67, and recode
    field 0 ('2' becomes '-1', empty becomes '22')."""
    parts = F.split(F.col(col), sep, -1)
    keep = (F.size(parts) == width) & (parts[guard] != "0")
    f0 = F.when(parts[0] == "2", "-1").when(parts[0] == "", "22").otherwise(parts[0])
    fixed = F.transform(parts, lambda v, i: F.when(i == 0, f0)
                        .when(i == 25, F.concat(v, parts[26]))
                        .when(i == 67, F.concat(parts[83], parts[88], parts[93], parts[98]))
                        .otherwise(v))
    return df.where(keep).select(F.array_join(fixed, sep).alias(col))


def xml_flagged_values(col: Column, tag: str, attr: str, flag: str = "Y") -> Column:
    """Text of descendant ``tag`` elements whose ``attr`` equals ``flag``."""
    return F.xpath(col, F.lit(f"//{tag}[@{attr}='{flag}']/text()"))
