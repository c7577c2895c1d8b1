"""Parsing raw action-log lines into typed actions.

A line holds 13 fields separated by '_', with no header and no quoting.
The line is split the way Java's ``String.split`` splits it: empty
fields at the end are dropped, inner empty fields stay, and fields after the
13th are ignored. A line is valid when at least 13 fields remain and the five
integer fields (user_id, page_id, click_category_id, click_product_id,
city_id) are strict 64-bit integers (see ``visitflow.functions.numbers``).
Nothing is trimmed: ' 7' or a trailing carriage return make a field invalid.
Text fields are kept unchanged, markers such as 'null' and -1 included.

Every field is validated, even fields no report uses, so a damaged line is
never half-used. Parsing is one projection over the lines; it runs inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.numbers import strict_long
from visitflow.schema import LOG_FIELDS, LOG_COLUMNS, PARSED_COLUMNS

FIELD_COUNT = len(LOG_FIELDS)

VALID = "valid"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

_INTEGER_POSITIONS = [i for i, (_, t) in enumerate(LOG_FIELDS) if isinstance(t, T.LongType)]


def line_fields(value: str | Column = "value") -> Column:
    """The fields of a line: split on '_' after dropping trailing empty fields."""
    value = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(value, r"_+\z", ""), "_")


def numbers_of(fields: Column, clean: Callable[[Column], Column] = lambda field: field) -> Column:
    """The integer fields as one struct, null where they are invalid.

    ``clean`` is applied to each field before it is read.
    """
    return F.struct(*[strict_long(clean(F.get(fields, F.lit(i)))).alias(LOG_FIELDS[i][0])
                      for i in _INTEGER_POSITIONS])


def line_outcome(fields: Column, numbers: Column | None = None) -> Column:
    """'valid', 'too_few_fields' or 'bad_number' for an array of line fields.

    ``numbers`` is the struct of the integer fields, if it has been read.
    """
    numbers = numbers_of(fields) if numbers is None else numbers
    bad = F.lit(False)
    for i in _INTEGER_POSITIONS:
        bad = bad | numbers[LOG_FIELDS[i][0]].isNull()
    return (
        F.when(F.size(fields) < FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(bad, F.lit(BAD_NUMBER))
        .otherwise(F.lit(VALID))
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every line with its outcome and, for valid lines, its typed fields.

    Columns: the 13 log fields, source_file, line_no, value, outcome.
    Each number is read once; its null also tells that it is invalid.
    """
    read = (lines.select("source_file", "line_no", "value", line_fields("value").alias("_fields"))
            .withColumn("_numbers", numbers_of(F.col("_fields"))))
    typed = [F.col("_numbers")[name].alias(name) if isinstance(dtype, T.LongType)
             else F.get("_fields", F.lit(i)).alias(name) for i, (name, dtype) in enumerate(LOG_FIELDS)]
    return read.select(*typed, "source_file", "line_no", "value",
                       line_outcome(F.col("_fields"), F.col("_numbers")).alias("outcome"))


def parse_log_lines_strict(lines: DataFrame) -> DataFrame:
    """Typed actions of all lines, failing the query on the first invalid line.

    Columns: the 13 log fields, source_file, line_no. The check is part of the
    same projection, so any action on the result (a count, a write, a report)
    fails before anything is committed.
    """
    parsed = parse_log_lines(lines)
    guard = F.when(F.col("outcome") == VALID, F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("invalid log line ("), F.col("outcome"), F.lit(") at "),
            F.coalesce(F.col("source_file"), F.lit("?")), F.lit(":"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
        ))
    )
    return parsed.where(guard).select(*PARSED_COLUMNS)


def valid_actions(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines of ``parse_log_lines`` output."""
    return parsed.where(F.col("outcome") == VALID).select(*PARSED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines of ``parse_log_lines`` output with their reason."""
    return parsed.where(F.col("outcome") != VALID).select(
        "source_file", "line_no", "value", F.col("outcome").alias("reason"))


def validation_summary(lines: DataFrame) -> DataFrame:
    """Line counts per source_file and outcome; repeated lines count each time."""
    outcome = line_outcome(line_fields("value"))
    return lines.groupBy("source_file", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("line_count"))


__all__ = [
    "FIELD_COUNT", "VALID", "TOO_FEW_FIELDS", "BAD_NUMBER", "LOG_COLUMNS",
    "line_fields", "line_outcome", "numbers_of", "parse_log_lines", "parse_log_lines_strict",
    "valid_actions", "quarantined_lines", "validation_summary",
]
