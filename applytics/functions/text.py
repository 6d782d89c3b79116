"""Column expressions for whitespace normalization, case conversion and substring matching."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
)

# Code points with the Unicode White_Space property; Spark's built-in trim only strips the ASCII space.
_SPACE_CODES = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))
SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space, then trim."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def title_ascii(text: Column | str) -> Column:
    """Title-case ASCII words, treating a suffix after an apostrophe as part of the word (``Don't``)."""

    def capitalize(token: Column) -> Column:
        return concat(
            translate(F.substring(token, 1, 1), ascii_lowercase, ascii_uppercase),
            translate(substr(token, lit(2)), ascii_uppercase, ascii_lowercase),
        )

    tokens = regexp_extract_all(text, lit("[A-Za-z]+(?:'[A-Za-z]+)?|[^A-Za-z]+"), 0)
    return array_join(transform(tokens, capitalize), "")


def title_unicode(text: Column | str) -> Column:
    """Title-case every run of cased letters in any script (``Queen'S``, ``École``)."""
    tokens = regexp_extract_all(text, lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return array_join(transform(tokens, initcap), "")


def lower_of(text: Column | str) -> Column:
    """Replace the whole word ``Of`` with ``of``."""
    return regexp_replace(text, r"(?<![\p{L}\p{N}_])Of(?![\p{L}\p{N}_])", "of")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings. Supports Parquet predicate pushdown."""
    return reduce(
        operator.or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def char_ngrams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}})).?"), 1))
