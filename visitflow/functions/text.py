"""Normalisation of free-text search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_keyword(c: str | Column) -> Column:
    """Trim U+0020 at both ends, collapse inner runs of U+0020, lower-case.

    Lower-casing is Unicode default case mapping; there is no other folding,
    so full-width letters and accented letters stay distinct.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.trim(c), " {2,}", " "))
