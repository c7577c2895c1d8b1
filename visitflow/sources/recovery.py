"""Repairs quarantined log lines whose fault is a known quirk of the collectors.

Three quirks are undone: a carriage return at the end of the line, spaces
around a number, and a search keyword that holds the field separator '_'.
Whatever else is wrong with a line keeps it in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schema import LOG_FIELDS, PARSED_COLUMNS
from visitflow.sources.ingest import RECOVERED, STORE_SCHEMA, read_quarantine
from visitflow.sources.logparse import FIELD_COUNT, VALID, line_fields, line_outcome, numbers_of

KEYWORD = [name for name, _ in LOG_FIELDS].index("search_keyword")
AFTER_KEYWORD = FIELD_COUNT - KEYWORD - 1


def _is_valid(fields: Column) -> Column:
    """Whether the fields make a valid line if spaces around numbers are ignored."""
    return line_outcome(fields, numbers_of(fields, F.trim)) == VALID


def recover_lines(quarantined: DataFrame) -> DataFrame:
    """Typed actions of the quarantined lines that can be repaired.

    quarantined has source_file, line_no and value. A line is first read as it
    stands; if that fails and it has too many fields, what lies between the
    fields before and after the search keyword is taken as the keyword.
    """
    fields = F.col("_fields")
    size = F.size(fields)
    middle = F.array_join(F.slice(fields, F.lit(KEYWORD + 1), size - (FIELD_COUNT - 1)), "_")
    rejoined = F.concat(F.slice(fields, 1, KEYWORD), F.array(middle),
                        F.slice(fields, -AFTER_KEYWORD, AFTER_KEYWORD))
    read = quarantined.select(
        "source_file", "line_no", line_fields(F.regexp_replace("value", r"\r\z", "")).alias("_fields"))
    readings = F.array_compact(F.array(fields, F.when(size > FIELD_COUNT, rejoined)))
    found = (read.select("source_file", "line_no", F.get(F.filter(readings, _is_valid), F.lit(0)).alias("_found"))
             .where(F.col("_found").isNotNull())
             .withColumn("_numbers", numbers_of(F.col("_found"), F.trim)))
    typed = [F.col("_numbers")[name].alias(name) if isinstance(kind, T.LongType)
             else F.get("_found", F.lit(i)).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)]
    return found.select(*typed, "source_file", "line_no").select(*PARSED_COLUMNS)


def recover_quarantine(spark: SparkSession, path: str) -> str:
    """Add the repairable lines in quarantine to the typed actions of the same table.

    path is a table of ``ingest_with_quarantine``. The recovered rows are a
    partition of their own, which a rerun replaces, so no line is added twice;
    the quarantine no longer shows these lines. A run that stops halfway
    leaves the lines in quarantine.
    """
    (recover_lines(read_quarantine(spark, path, with_recovered=True))
     .withColumn("value", F.lit(None).cast("string"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/outcome={RECOVERED}"))
    return path


def read_recovered(spark: SparkSession, path: str) -> DataFrame:
    """The typed actions that ``recover_quarantine`` added."""
    return (spark.read.schema(STORE_SCHEMA).parquet(path)
            .where(F.col("outcome") == RECOVERED).select(*PARSED_COLUMNS))
