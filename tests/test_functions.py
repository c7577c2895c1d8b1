"""Column expressions: markers, kinds, list items, strict numbers, formats."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitflow.functions import (
    action_kind,
    list_items,
    normalize_keyword,
    rate_pct,
    strict_long,
    strict_long_valid,
)
from visitflow.functions.markers import decode_id, decode_text, id_present, text_present


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_list_items_follow_java_split(spark):
    cases = {
        "1,2,": ["1", "2"],
        "1,,2": ["1", "", "2"],
        ",1": ["", "1"],
        ",": [],
        ",,,": [],
        "": [""],
        "01,1": ["01", "1"],
        " 115,0229": [" 115", "0229"],
        "57,57,229": ["57", "57", "229"],
        "4,,5,,": ["4", "", "5"],
        "1,\n": ["1", "\n"],
    }
    df = _one_col(spark, list(cases) + [None])
    got = {r["x"]: r["items"] for r in df.select("x", list_items("x").alias("items")).collect()}
    for text, items in cases.items():
        assert got[text] == items, text
    assert got[None] is None


def test_markers(spark):
    df = spark.createDataFrame([(-1, "null"), (0, "NULL"), (-2, ""), (None, None), (5, " null")],
                               "i bigint, t string")
    rows = df.select(id_present("i").alias("ip"), text_present("t").alias("tp"),
                     decode_id("i").alias("di"), decode_text("t").alias("dt")).collect()
    assert [r["ip"] for r in rows] == [False, True, True, False, True]
    assert [r["tp"] for r in rows] == [False, True, True, False, True]
    assert [r["di"] for r in rows] == [None, 0, -2, None, 5]
    assert [r["dt"] for r in rows] == [None, "NULL", "", None, " null"]


def test_action_kind_precedence(spark):
    rows = [
        (5, "1,2", "3"),       # click with an order list: click
        (-1, "1,2", "3"),      # order and pay: order
        (-1, "null", "3"),     # pay
        (-1, "null", "null"),  # other
        (0, "null", "null"),   # category 0 is a click
        (-2, "null", "null"),  # category -2 is a click
        (None, None, ""),      # '' is a present list: pay
        (-1, "NULL", "null"),  # 'NULL' is a value: order
    ]
    df = spark.createDataFrame(rows, "click_category_id bigint, order_category_ids string, pay_category_ids string")
    kinds = [r[0] for r in df.select(action_kind()).collect()]
    assert kinds == ["click", "order", "pay", "other", "click", "click", "pay", "order"]


def test_strict_long(spark):
    cases = {
        "7": 7, "+7": 7, "-7": -7, "007": 7, "-0": 0,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None, " 7": None, "7 ": None, "x": None, "1.0": None,
        "": None, "-": None, "+": None, "1e3": None, "7\r": None,
        "１２": 12,              # full-width digits
        "٤٢": 42,              # Arabic-Indic digits
        "-१०": -10,            # Devanagari digits
        "\U0001d7ce\U0001d7cf": 1,       # mathematical bold digits (outside the BMP)
    }
    df = _one_col(spark, list(cases) + [None])
    got = {r["x"]: (r["v"], r["ok"]) for r in
           df.select("x", strict_long("x").alias("v"), strict_long_valid("x").alias("ok")).collect()}
    for text, value in cases.items():
        assert got[text] == (value, value is not None), repr(text)
    assert got[None] == (None, False)


def test_rate_pct(spark):
    df = spark.createDataFrame([(1, 200), (1, 32), (3, 32), (1, 1), (2, 3), (1, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rate_pct(F.col("n") / F.col("d"))).collect()]
    assert got == [".50%", "3.12%", "9.38%", "100.00%", "66.67%", "33.33%"]


def test_normalize_keyword(spark):
    cases = {
        "  Phone  Case ": "phone case",
        "PHONE": "phone",
        "Ｐhone": "ｐhone",       # full-width P lower-cases to full-width p
        "cafÉ": "café",
        "\tphone": "\tphone",             # only U+0020 is trimmed
        "   ": "",
    }
    df = _one_col(spark, list(cases))
    got = {r["x"]: r["k"] for r in df.select("x", normalize_keyword("x").alias("k")).collect()}
    assert got == cases
