"""Incremental ingest of landed log files, exactly once across stops.

A file is ready once the landing manifest lists it; it is taken at its first
landing however often it is announced. Each run takes the next ready files
in landing order, parses their lines (invalid lines are quarantined), and
writes them as one batch. Layout under the target folder:

* ``data/batch_id=N/`` - the parsed rows of batch N (valid and quarantined,
  distinguished by ``outcome``);
* ``commits/`` - the commit log, one row per file of every committed batch.

A run first writes its batch partition (overwriting any leftovers of an
earlier attempt of the same batch), then appends its files to the commit
log; that append is the commit point. Readers only see committed batches,
so a run stopped at any point is simply repeated by the next run: nothing is
lost and nothing is read twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.schema import PARSED_COLUMNS
from visitflow.sources.ingest import STORE_SCHEMA, _store_rows
from visitflow.sources.logparse import VALID, parse_log_lines

COMMITS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("first_landed_at", T.TimestampType()),
])

DATA_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _paths(target: str) -> tuple[str, str]:
    return f"{target.rstrip('/')}/data", f"{target.rstrip('/')}/commits"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_commits(spark: SparkSession, target: str) -> DataFrame:
    """The commit log: batch_id, source_file, first_landed_at."""
    _, commits = _paths(target)
    if not _exists(spark, commits):
        return spark.createDataFrame([], COMMITS_SCHEMA)
    return spark.read.schema(COMMITS_SCHEMA).parquet(commits)


def ready_files(log_files: DataFrame, committed: DataFrame) -> DataFrame:
    """Listed files not yet committed, with their first landing time."""
    first = log_files.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(F.min("landed_at").alias("first_landed_at"))
    return first.join(committed.select("source_file"), "source_file", "left_anti")


def write_next_batch(spark: SparkSession, log_files: DataFrame, lines: DataFrame | Callable,
                     target: str, max_files: int, share: float = 0.0) -> DataFrame | None:
    """Phase 1 of a run: write the next batch of up to ``max_files`` ready files.

    Where ``share`` of all ready files is more than that, it takes so many.

    ``lines`` is a table of landed lines (source_file, line_no, value) or a
    function that returns the lines of a list of file names.

    Returns the batch's file list (batch_id, source_file, first_landed_at) to
    pass to ``commit_batch``, or None when no file is ready. Until committed,
    the batch is invisible to readers and is rewritten by the next attempt.
    """
    data, _ = _paths(target)
    committed = read_commits(spark, target)
    # The next batch number and the chosen file list are small driver-side
    # metadata: one aggregate row and the names of the batch's files.
    last = committed.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else int(last) + 1
    ready = ready_files(log_files, committed)
    if share:
        max_files = max(max_files, math.ceil(share * ready.count()))
    chosen = (ready.orderBy("first_landed_at", "source_file").limit(max_files)
              .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    chosen_rows = chosen.collect()
    if not chosen_rows:
        return None
    files = spark.createDataFrame(chosen_rows, chosen.schema)
    names = [r["source_file"] for r in chosen_rows]
    if callable(lines):
        # read just these files, e.g. lambda names: read_text_log(spark, names)
        batch_lines = lines(names)
    else:
        # the range of names reaches the Parquet scan as a pushed filter, so row
        # groups of files outside it can be skipped
        batch_lines = lines.where(F.col("source_file").between(min(names), max(names))).join(
            F.broadcast(files.select("source_file")), "source_file", "left_semi")
    # Written straight to the batch's folder: it replaces what an earlier attempt
    # left there even when the chosen files hold no lines.
    (_store_rows(parse_log_lines(batch_lines)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(f"{data}/batch_id={batch_id}"))
    return files.select("batch_id", "source_file", "first_landed_at")


def commit_batch(spark: SparkSession, target: str, files: DataFrame) -> None:
    """Phase 2 of a run: record the batch's files in the commit log (the commit point)."""
    _, commits = _paths(target)
    files.coalesce(1).write.mode("append").parquet(commits)


def ingest_next_files(spark: SparkSession, log_files: DataFrame, lines: DataFrame | Callable,
                      target: str, max_files: int, share: float = 0.0) -> int:
    """One run: write and commit the next batch; returns the number of files taken."""
    files = write_next_batch(spark, log_files, lines, target, max_files, share)
    if files is None:
        return 0
    commit_batch(spark, target, files)
    return files.count()


def ingest_ready_files(spark: SparkSession, log_files: DataFrame, lines: DataFrame | Callable,
                       target: str, files_per_run: int, max_runs: int | None = None,
                       share: float = 0.0) -> int:
    """Catch up: repeat runs of at most ``files_per_run`` files until none is ready.

    With a ``share``, a run takes that part of the ready files if it is more, so
    that the number of runs hardly grows with the backlog.
    ``max_runs`` stops early (as a scheduler stop would); the next call resumes.
    Returns the number of files taken.
    """
    total, runs = 0, 0
    while max_runs is None or runs < max_runs:
        taken = ingest_next_files(spark, log_files, lines, target, files_per_run, share)
        runs += 1
        if taken == 0:
            break
        total += taken
    return total


def _committed_rows(spark: SparkSession, target: str) -> DataFrame:
    data, _ = _paths(target)
    batches = read_commits(spark, target).select("batch_id").distinct()
    if not _exists(spark, data):
        return spark.createDataFrame([], DATA_SCHEMA)
    return spark.read.schema(DATA_SCHEMA).parquet(data).join(batches, "batch_id", "left_semi")


def read_committed_actions(spark: SparkSession, target: str) -> DataFrame:
    """Typed actions of every committed batch."""
    return _committed_rows(spark, target).where(F.col("outcome") == VALID).select(*PARSED_COLUMNS)


def read_committed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Quarantined lines of every committed batch."""
    return _committed_rows(spark, target).where(F.col("outcome") != VALID).select(
        "source_file", "line_no", "value", F.col("outcome").alias("reason"))
