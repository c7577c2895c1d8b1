"""Continuous ingest of raw log files as they land.

Lines are parsed like the batch quarantine ingest; each micro-batch writes
its valid rows and quarantined lines together under ``batch_id=N``, which a
replayed batch overwrites, so every line lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow.schema import PARSED_COLUMNS
from visitflow.sources.ingest import STORE_SCHEMA, _store_rows
from visitflow.sources.logparse import VALID, parse_log_lines
from visitflow.sources.textlog import number_lines
from visitflow.streaming.sinks import read_batches, start_foreach_batch, write_batch


def start_log_ingest(lines: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse landed lines into typed actions and quarantined lines."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_store_rows(parse_log_lines(batch)), f"{out}/data", batch_id)
    return start_foreach_batch(lines, "append", sink, checkpoint, trigger)


def start_listed_log_ingest(manifest: DataFrame, lines: Callable[[], DataFrame], out: str,
                            checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Read log files as the landing manifest lists them, each once.

    manifest is a stream with a column source_file; a file may be announced
    again at any time. ``lines`` is called for each micro-batch and gives the landed
    lines (source_file, line_no, value), of which those of newly listed files
    are read. The files of each batch are kept beside its rows, so a batch that is
    replayed takes the same files again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        listed = batch.select("source_file").where(F.col("source_file").isNotNull()).distinct()
        if batch_id:
            earlier = read_batches(batch.sparkSession, f"{out}/files", listed.schema).where(
                F.col("batch_id") < batch_id)
            listed = listed.join(earlier, "source_file", "left_anti")
        write_batch(listed, f"{out}/files", batch_id)
        new = batch.sparkSession.read.schema(listed.schema).parquet(f"{out}/files/batch_id={batch_id}")
        rows = lines().join(new, "source_file", "left_semi")
        write_batch(_store_rows(parse_log_lines(rows)), f"{out}/data", batch_id)
    return start_foreach_batch(manifest, "append", sink, checkpoint, trigger)


def start_text_log_ingest(raw_lines: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Parse text log files landing as a stream (from ``textlog.text_log_stream``).

    Each micro-batch numbers the lines of its files, then parses and writes
    them like ``start_log_ingest``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_store_rows(parse_log_lines(number_lines(batch))), f"{out}/data", batch_id)
    return start_foreach_batch(raw_lines, "append", sink, checkpoint, trigger)


def read_ingested_actions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/data", STORE_SCHEMA).where(
        F.col("outcome") == VALID).select(*PARSED_COLUMNS)


def read_ingested_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/data", STORE_SCHEMA).where(
        F.col("outcome") != VALID).select("source_file", "line_no", "value",
                                          F.col("outcome").alias("reason"))
