"""Ingest jobs: raw log lines into the typed action table.

Strict ingest fails the whole job on any invalid line and commits nothing.
Quarantine ingest keeps valid lines and routes invalid ones, with a reason,
to a quarantine table. Both outputs of the quarantine ingest are written by
one job from one scan: the rows are stored in one table partitioned by
``outcome`` ('valid', 'too_few_fields', 'bad_number'), so every line lands in
exactly one output and both outputs become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schema import PARSED_COLUMNS, PARSED_SCHEMA
from visitflow.sources.logparse import VALID, parse_log_lines, parse_log_lines_strict
from visitflow.sources.sinks import publish

#: Outcome of lines that were repaired after they had been quarantined.
RECOVERED = "recovered"

STORE_SCHEMA = T.StructType(
    PARSED_SCHEMA.fields
    + [T.StructField("value", T.StringType(), True),
       T.StructField("outcome", T.StringType(), True)]
)


def ingest_action_log(lines: DataFrame, path: str) -> str:
    """Parse every line strictly and write the typed table; any bad line fails the job.

    An earlier table at ``path`` is replaced only after every line was read.
    """
    return publish(parse_log_lines_strict(lines), path)


def read_typed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The typed table written by ``ingest_action_log``."""
    return spark.read.schema(PARSED_SCHEMA).parquet(path).select(*PARSED_COLUMNS)


def _store_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines keep their typed fields; invalid ones keep only their text."""
    valid = F.col("outcome") == VALID
    cols = [F.when(valid, F.col(c)).alias(c) for c in PARSED_COLUMNS
            if c not in ("source_file", "line_no")]
    return parsed.select(*cols, "source_file", "line_no",
                         F.when(~valid, F.col("value")).alias("value"), "outcome")


def ingest_with_quarantine(lines: DataFrame, path: str) -> str:
    """Parse lines, writing valid rows and quarantined lines in one atomic job."""
    (_store_rows(parse_log_lines(lines)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("outcome").parquet(path))
    return path


def read_valid_actions(spark: SparkSession, path: str) -> DataFrame:
    """Typed actions of an ingest-with-quarantine table, recovered lines included."""
    return (spark.read.schema(STORE_SCHEMA).parquet(path)
            .where(F.col("outcome").isin(VALID, RECOVERED)).select(*PARSED_COLUMNS))


def read_quarantine(spark: SparkSession, path: str, with_recovered: bool = False) -> DataFrame:
    """Quarantined lines: source_file, line_no, value, reason.

    Lines that were recovered since are left out unless ``with_recovered``.
    """
    rows = spark.read.schema(STORE_SCHEMA).parquet(path)
    bad = rows.where(~F.col("outcome").isin(VALID, RECOVERED)).select(
        "source_file", "line_no", "value", F.col("outcome").alias("reason"))
    if with_recovered:
        return bad
    recovered = rows.where(F.col("outcome") == RECOVERED).select(
        F.col("source_file").alias("_file"), F.col("line_no").alias("_line"))
    return bad.join(recovered, F.col("source_file").eqNullSafe(F.col("_file"))
                    & F.col("line_no").eqNullSafe(F.col("_line")), "left_anti")
