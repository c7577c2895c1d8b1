"""Strict reading of signed 64-bit integers from text.

A number is an optional '+' or '-' followed by one or more decimal digits,
with no spaces, decimal point or exponent, and must fit in a signed 64-bit
integer. Any Unicode decimal digit (general category Nd, e.g. full-width or
Arabic-Indic digits) counts by its value, as Java's ``Long.parseLong`` does.
Spark's own cast accepts surrounding spaces and rejects non-ASCII digits,
so the text is first mapped to ASCII digits and checked with a pattern.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_NUMBER = r"^[+-]?[0-9]+\z"


@functools.lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """(digits, values): every non-ASCII Unicode decimal digit and its ASCII value.

    Built by rule from the Unicode database rather than listed by hand.
    """
    chars: list[str] = []
    values: list[str] = []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            chars.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(chars), "".join(values)


def _ascii_digits(c: Column) -> Column:
    digits, values = unicode_digit_map()
    return F.translate(c, digits, values)


def strict_long(c: str | Column) -> Column:
    """The integer value of valid text, NULL otherwise.

    Plain ASCII numbers take the fast path; only other text is mapped
    through the Unicode digit table before the same check.
    """
    c = F.col(c) if isinstance(c, str) else c
    mapped = _ascii_digits(c)
    return (
        F.when(c.rlike(_ASCII_NUMBER), c.try_cast("bigint"))
        .when(mapped.rlike(_ASCII_NUMBER), mapped.try_cast("bigint"))
    )


def strict_long_valid(c: str | Column) -> Column:
    """True when the text is a valid signed 64-bit integer (NULL is invalid)."""
    return strict_long(c).isNotNull()


def strict_long_or_fail(c: str | Column, what: str) -> Column:
    """The integer value, failing the query on text that is not a valid integer."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(strict_long_valid(c), strict_long(c)).otherwise(
        F.raise_error(F.concat(F.lit(f"not a 64-bit integer {what}: '"),
                               F.coalesce(c, F.lit("NULL")), F.lit("'")))
    )
