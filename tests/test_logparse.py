"""Raw line parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from conftest import line_rows
from visitflow.schema import LOG_COLUMNS
from visitflow.sources.ingest import (
    ingest_action_log,
    ingest_with_quarantine,
    read_quarantine,
    read_typed_actions,
    read_valid_actions,
)
from visitflow.sources.logparse import parse_log_lines, parse_log_lines_strict, validation_summary
from visitflow.sources.tables import read_log_lines

_NUMBER = re.compile(r"[+-]?\d+")   # \d is any Unicode decimal digit for str patterns
_INTS = (1, 3, 6, 7, 12)


def _fields(value: str) -> list[str]:
    parts = value.split("_")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _number(text: str):
    if not _NUMBER.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def brute_force(value: str):
    """(outcome, typed fields or None) for one line."""
    f = _fields(value)
    if len(f) < 13:
        return "too_few_fields", None
    if any(_number(f[i]) is None for i in _INTS):
        return "bad_number", None
    return "valid", tuple(_number(v) if i in _INTS else v for i, v in enumerate(f[:13]))


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_dir, store):
    lines = read_log_lines(spark, f"{data_dir}/{store}")
    got = parse_log_lines(lines).select("value", "outcome", *LOG_COLUMNS).collect()
    for r in got:
        outcome, typed = brute_force(r["value"])
        assert r["outcome"] == outcome, repr(r["value"])
        if typed is not None:
            assert tuple(r[c] for c in LOG_COLUMNS) == typed, repr(r["value"])


def test_validation_summary_counts_every_line(spark, data_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.01")
    expected = Counter((r["source_file"], brute_force(r["value"])[0]) for r in lines.collect())
    got = {(r["source_file"], r["outcome"]): r["line_count"] for r in validation_summary(lines).collect()}
    assert got == dict(expected)


# Lines below are made up for the tests; several are damaged on purpose.
GOOD = "2024-01-01_1_s1_1_2024-01-01 10:00:00_kw_-1_-1_null_null_null_null_1"


def test_edge_lines(spark):
    lines = [
        GOOD,
        GOOD + "_extra",                         # 14 fields: the extra one is dropped
        GOOD + "_",                              # empty trailing field is dropped
        GOOD.replace("_kw_", '_"quoted_'),       # a quote is kept as text
        GOOD.replace("_kw_", "_a_b_"),           # '_' in a keyword shifts fields
        GOOD.replace("_1_s1_", "_ 1_s1_"),       # padded number
        GOOD.replace("_1_s1_", "_x_s1_"),        # not a number
        GOOD + "\r",                             # carriage return at the end
        "",                                      # blank line
        "2024-01-01_1_s1",                       # cut short
        GOOD.replace("_1_s1_", "_１_s1_"),        # full-width digit
    ]
    got = parse_log_lines(line_rows(spark, lines)).orderBy("line_no").select("outcome", "search_keyword", "user_id").collect()
    assert [r["outcome"] for r in got] == [
        "valid", "valid", "valid", "valid", "bad_number", "bad_number", "bad_number",
        "bad_number", "too_few_fields", "too_few_fields", "valid"]
    assert got[3]["search_keyword"] == '"quoted'
    assert got[10]["user_id"] == 1


def test_strict_parse_fails_on_any_bad_line(spark, scratch):
    lines = line_rows(spark, [GOOD, GOOD.replace("_1_s1_", "_x_s1_")])
    with pytest.raises((PySparkException, CapturedException)):
        parse_log_lines_strict(lines).select("date").collect()
    target = f"{scratch}/typed"
    with pytest.raises((PySparkException, CapturedException)):
        ingest_action_log(lines, target)
    import os
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))


def test_failed_strict_ingest_keeps_the_earlier_table(spark, scratch):
    target = ingest_action_log(line_rows(spark, [GOOD, GOOD]), f"{scratch}/kept")
    with pytest.raises((PySparkException, CapturedException), match="invalid log line"):
        ingest_action_log(line_rows(spark, [GOOD, "too short"]), target)
    assert read_typed_actions(spark, target).count() == 2


def test_strict_ingest_writes_when_all_valid(spark, scratch):
    out = ingest_action_log(line_rows(spark, [GOOD, GOOD]), f"{scratch}/typed")
    rows = read_typed_actions(spark, out).collect()
    assert len(rows) == 2 and rows[0]["click_category_id"] == -1 and rows[0]["order_category_ids"] == "null"


def test_quarantine_routes_every_line_once(spark, data_dir, scratch):
    lines = read_log_lines(spark, f"{data_dir}/sf0.01")
    out = ingest_with_quarantine(lines, f"{scratch}/ingest")
    valid = read_valid_actions(spark, out)
    bad = read_quarantine(spark, out)
    assert valid.count() + bad.count() == lines.count()
    expected_bad = Counter(brute_force(r["value"])[0] for r in lines.collect())
    got_bad = Counter(r["reason"] for r in bad.select("reason").collect())
    assert got_bad == Counter({k: v for k, v in expected_bad.items() if k != "valid"})
    assert valid.where(F.col("user_id").isNull()).count() == 0
