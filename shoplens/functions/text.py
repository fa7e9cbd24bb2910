"""String expressions: names, phones, product descriptions.

All are native Spark expressions, so they run inside whole-stage codegen and
never start a Python worker.  ``F.split`` and ``F.regexp_*`` read their
pattern as a Java regex, so literal separators are quoted here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard telephone keypad (ITU E.161): each letter and the digit it sits on.
KEYPAD_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYPAD_DIGITS = "22233344455566677778889999"

# White space: Java regex \s plus the Unicode space separators (no-break space).
_WS = r"[\s\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def surname(name: Column | str) -> Column:
    """Second token of ``name`` split on single spaces; null when there is none.

    A double space makes the second token empty, as splitting on single
    spaces does.
    """
    return F.get(F.split(_col(name), " "), 1)


def first_name(name: Column | str) -> Column:
    """Text before the first space, or the whole name when it has none."""
    return F.substring_index(_col(name), " ", 1)


def keypad_number(word: Column | str) -> Column:
    """Spell a word on a phone keypad as ``ddd-ddd-dddd``.

    Null in, null out.  A word holding anything but the letters A-Z (either
    case) gives null; an all-letter word that is not exactly ten long gives
    the empty string.
    """
    w = _col(word)
    digits = F.translate(F.upper(w), KEYPAD_LETTERS, KEYPAD_DIGITS)
    formatted = F.concat_ws("-", F.substring(digits, 1, 3), F.substring(digits, 4, 3),
                            F.substring(digits, 7, 4))
    return (F.when(w.isNull(), F.lit(None).cast("string"))
            .when(w.rlike("[^A-Za-z]"), F.lit(None).cast("string"))
            .when(F.length(w) == 10, formatted)
            .otherwise(F.lit("")))


def initials(name: Column | str) -> Column:
    """Upper-cased first character of every non-empty space-separated token."""
    tokens = F.filter(F.split(_col(name), " "), lambda t: t != "")
    return F.array_join(F.transform(tokens, lambda t: F.upper(F.substring(t, 1, 1))), "")


def word_alternation(words: list[str]) -> str:
    """A regex matching any of ``words`` as a plain substring."""
    return "|".join(re.escape(w) for w in words)


def first_bracket(desc: Column | str) -> Column:
    """Text inside the first pair of round brackets, shortest match.

    Null when there is no bracket pair; the empty string for ``()``.
    """
    d = _col(desc)
    pattern = r"\(([^)]*)\)"
    return F.when(d.rlike(pattern), F.regexp_extract(d, pattern, 1))


def item_of(desc: Column | str) -> Column:
    """Description before its first ``' ('``, or all of it; not trimmed."""
    return F.substring_index(_col(desc), " (", 1)


def replace_first(c: Column | str, literal: str, replacement: str = "") -> Column:
    """Replace the first occurrence of a literal string (no regex)."""
    col = _col(c)
    pos = F.instr(col, literal)
    before = col.substr(F.lit(1), pos - 1)
    after = col.substr(pos + len(literal), F.length(col) + 1)
    return F.when(pos > 0, F.concat(before, F.lit(replacement), after)).otherwise(col)


def split_exact(c: Column | str, sep: str, n: int) -> list[Column]:
    """Split on a literal separator into exactly ``n + 1`` parts.

    Missing parts are null and parts beyond ``n + 1`` are dropped.
    """
    parts = F.split(_col(c), re.escape(sep))
    return [F.get(parts, i) for i in range(n + 1)]


def category_of(sku: Column | str) -> Column:
    """Product category: the first three characters of the sku."""
    return F.substring(_col(sku), 1, 3)


def city_of(citystatezip: Column | str) -> Column:
    """City: text before the first comma, trimmed, case kept."""
    return trim_space(F.substring_index(_col(citystatezip), ",", 1))


def phone_digits(phone: Column | str) -> Column:
    """Digits of a phone number, only when exactly ten remain; else null."""
    digits = F.regexp_replace(_col(phone), "[^0-9]", "")
    return F.when(F.length(digits) == 10, digits)


def norm_name(name: Column | str) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed; accents kept."""
    return F.regexp_replace(trim_space(F.lower(_col(name))), f"{_WS}+", " ")
