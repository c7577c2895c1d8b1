"""Items of a comma-separated id list, with the log writer's split rules.

The log's lists were produced and read with Java's ``String.split(",")``:
trailing empty items vanish, inner empty items stay, and the empty string is
one empty item. Items are kept as untrimmed text, so '01', ' 1' and '1' are
three different ids, and repeated items each count.

    '1,2,'  -> ['1', '2']      '1,,2' -> ['1', '', '2']
    ','     -> []              ''     -> ['']
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_items(c: str | Column) -> Column:
    """Array of list items; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r",+\z", "")
    only_commas = (stripped == F.lit("")) & (c != F.lit(""))
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )
