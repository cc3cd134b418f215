"""Format-preserving pseudonyms for personal data.

Numbers and dates that pass their format's check are encrypted with a keyed Feistel network over
exactly the values of that format. Equal values get equal pseudonyms in every document, different
values different ones, and the key restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: No country code begins with another one, so it is found without a separator as well.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})")
_DAY_ONE, _DAYS = date(1900, 1, 1), 73_049  # 1900-01-01 to 2099-12-31


class Permutation:
    """A keyed permutation of the integers 0 to n - 1 for any n."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, i: int, label: str, value: int, size: int) -> int:
        text = f"{label}|{i}|{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=16).digest()) % size

    def apply(self, value: int, n: int, label: str, invert: bool = False) -> int:
        """Permute ``value``; each ``label`` has its own permutation.

        The network works on pairs (left, right) with left < a, right < b and a * b >= n, and
        is repeated until the result is below n.
        """
        if n < 2:
            return value
        b = int(n ** 0.5) + 1
        a = -(-n // b)
        while True:
            left, right = divmod(value, b)
            for i in reversed(range(ROUNDS)) if invert else range(ROUNDS):
                sign = -1 if invert else 1
                if i % 2:
                    right = (right + sign * self._round(i, label, left, b)) % b
                else:
                    left = (left + sign * self._round(i, label, right, a)) % a
            value = left * b + right
            if value < n:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a payment card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in turn."""
    following = iter(digits)
    return "".join(next(following) if c in "0123456789" else c for c in shape)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _card(p: Permutation, m: re.Match, invert: bool) -> str | None:
    digits = _digits(m[0])
    body, n = digits[:-1], len(digits) - 1
    if luhn_digit(body) != digits[-1]:
        return None
    body = str(p.apply(int(body), 10 ** n, f"card{n}", invert)).zfill(n)
    return _fill(m[0], body + luhn_digit(body))


def _phone(p: Permutation, m: re.Match, invert: bool) -> str | None:
    """The country code stays."""
    code = _COUNTRY.match(m[0])
    if code is None and m[0][0] == "+":
        return None
    country = code and code[0]
    national = m[0][len(country or ""):]
    digits = _digits(national)
    n = len(digits)
    if not 8 <= len(_digits(m[0])) <= 15:
        return None
    moved = str(p.apply(int(digits), 10 ** n, f"phone{country}/{n}", invert)).zfill(n)
    return (country or "") + _fill(national, moved)


def _address(p: Permutation, m: re.Match, invert: bool) -> str | None:
    parts = m[0].split(".")
    if any(int(x) > 255 or str(int(x)) != x for x in parts):
        return None
    value = p.apply(int.from_bytes(bytes(map(int, parts))), 2 ** 32, "address", invert)
    return ".".join(map(str, value.to_bytes(4)))


def _social(p: Permutation, m: re.Match, invert: bool) -> str | None:
    area, group, serial = map(int, m[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(p.apply(value, 898 * 99 * 9999, "social", invert), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _date(p: Permutation, m: re.Match, invert: bool) -> str | None:
    """Year first with hyphens, day first with dots, or month first with slashes; with slashes
    also day first where the first number is no month. Such a date gets a day above 12 again."""
    a, b, c = map(int, re.split("[-./]", m[0]))
    mark = m[0][4] if m[0][4] == "-" else m[0][2]
    year, month, day = {"-": (a, b, c), ".": (c, b, a), "/": (c, a, b)}[mark]
    day_first = mark == "/" and month > 12
    if day_first:
        month, day = day, month
    try:
        at = (date(year, month, day) - _DAY_ONE).days
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    while True:
        at = p.apply(at, _DAYS, "date", invert)
        moved = _DAY_ONE + timedelta(at)
        if not day_first or moved.day > 12:
            break
    return moved.strftime("%d/%m/%Y" if day_first else
                          {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[mark])


def _mailbox(p: Permutation, m: re.Match, invert: bool) -> str | None:
    """Letters and digits of the local part change; its marks and the domain stay."""
    name = m["local"]
    sets = ["0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower() else
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else c for c in name]
    value = 0
    for c, letters in zip(name, sets, strict=True):
        value = value * len(letters) + letters.index(c)
    size = 1
    for letters in sets:
        size *= len(letters)
    shape = "".join(letters[0] for letters in sets)
    value, out = p.apply(value, size, f"mailbox{shape}{m['domain'].lower()}", invert), []
    for letters in reversed(sets):
        value, i = divmod(value, len(letters))
        out.append(letters[i])
    return "".join(reversed(out)) + m["domain"]


@dataclass(frozen=True)
class Format:
    """A kind of value: its pattern, and a function that gives its pseudonym, or None when the
    match is no valid value."""

    kind: str
    pattern: str
    replace: Callable[[Permutation, re.Match, bool], str | None]


FORMATS = (
    Format("mailbox", r"(?P<local>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63})"
                      r"(?P<domain>@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})", _mailbox),
    # Before other numbers, whose patterns could match a part of it.
    Format("phone", r"(?<![\w+])\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\w|[.-]\d)", _phone),
    Format("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    Format("date", r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})"
                   r"(?![\w/-]|\.\d)", _date),
    Format("social", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    Format("card", r"(?<![\w-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}"
                   r"|\d{4}(?P<mark>[ -])\d{6}(?P=mark)\d{4,5})(?![\w-])", _card),
    Format("phone", r"(?<![\w+-])(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]\d{4}(?![\w-])", _phone),
)
_PATTERNS = [(f, re.compile(f.pattern, re.ASCII)) for f in FORMATS]


def pseudonymize(text: str, key: bytes, invert: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with every valid value replaced, and how many of each kind there were.

    Kinds are tried in the order of ``FORMATS``; what one has replaced is not looked at again.
    """
    permutation, counts = Permutation(key), {}
    parts = [(text, False)]
    for form, pattern in _PATTERNS:
        following = []
        for part, done in parts:
            at = 0
            for m in () if done else pattern.finditer(part):
                new = form.replace(permutation, m, invert)
                if new is not None:
                    following += [(part[at:m.start()], False), (new, True)]
                    at = m.end()
                    counts[form.kind] = counts.get(form.kind, 0) + 1
            following.append((part[at:], done))
        parts = following
    return "".join(p for p, _ in parts), counts


def replace_personal_data(documents: DataFrame, key: bytes, invert: bool = False) -> DataFrame:
    """``documents`` with pseudonyms in ``text`` and a map ``replaced`` of counts by kind.

    Null texts stay null with an empty map; a column already named ``replaced`` is overwritten.
    With ``invert`` and the same key the original values come back.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            pairs = [(None, {}) if t is None else pseudonymize(t, key, invert) for t in series]
            yield pd.DataFrame(pairs, columns=["text", "replaced"])

    changed = F.pandas_udf(run, "text string, replaced map<string,long>")
    kept = [c for c in documents.columns if c.lower() not in ("replaced", "_changed")]
    return (documents.select(*kept, changed(F.col("text").cast("string")).alias("_changed"))
            .select(*[F.col("_changed.text").alias(c) if c.lower() == "text" else F.col(c)
                      for c in kept], "_changed.replaced"))
