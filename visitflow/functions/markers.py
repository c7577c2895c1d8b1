"""Absence markers of the action log.

The log writes "absent" as -1 in numeric id columns and as the exact text
``null`` in text columns. A true SQL NULL (from other producers) also means
absent. Every other value, including 0, -2, '' and 'NULL', is a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_MARKER = -1
TEXT_MARKER = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_present(c: str | Column) -> Column:
    """True when a numeric id is neither NULL nor the -1 marker."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(ID_MARKER))


def text_present(c: str | Column) -> Column:
    """True when a text field is neither NULL nor the exact text 'null'."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(TEXT_MARKER))


def decode_id(c: str | Column) -> Column:
    """The id, or NULL where it carries the -1 marker."""
    c = _col(c)
    return F.when(c != F.lit(ID_MARKER), c)


def decode_text(c: str | Column) -> Column:
    """The text, or NULL where it is exactly 'null'."""
    c = _col(c)
    return F.when(c != F.lit(TEXT_MARKER), c)
