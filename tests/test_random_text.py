"""Random text against plain-Python statements of the list and number rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from visitflow.functions import list_items, strict_long

_NUMBER = re.compile(r"[+-]?\d+")


def java_split(text: str, sep: str) -> list[str]:
    """Java's String.split on a literal one-character separator."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_long(text: str):
    if not _NUMBER.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


LIST_TEXT = st.text(alphabet=st.sampled_from([",", "1", "0", " ", "x", "\n", "é"]), max_size=12)
NUMBER_TEXT = st.one_of(
    st.text(alphabet=st.sampled_from(list("+-0123456789 .x\r") + ["１", "٣", "\U0001d7d9"]), max_size=21),
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(LIST_TEXT, min_size=200, max_size=200))
def test_list_items_match_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    for r in df.select("x", list_items("x").alias("items")).collect():
        assert r["items"] == java_split(r["x"], ","), repr(r["x"])


@settings(max_examples=1, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=300, max_size=300))
def test_strict_long_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    for r in df.select("x", strict_long("x").alias("v")).collect():
        assert r["v"] == python_long(r["x"]), repr(r["x"])
