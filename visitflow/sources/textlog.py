"""Reading the action log from plain text files.

``read_text_log`` returns one row per line with the file it came from and
its 1-based line number, the same shape as the landed-lines table, so the
parser and ingest jobs take either source.

Line numbers are computed without reading any file on the driver. A large
file is read as several splits, possibly by different tasks, and small files
may share a task. Within a task rows arrive in file order, so
``monotonically_increasing_id`` numbers them consecutively inside each
split; a per-split aggregate gives each split's first id and line count,
and a running sum over the splits of each file (ordered by their start
offset) gives the lines before the split. Only '\\n' ends a line, so a
carriage return stays part of the line, where the strict parser rejects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _text_scan(reader, paths):
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Line numbers for rows of a text scan (value, source_file, _start).

    Every file must be wholly inside ``raw``, as it is for a plain scan and
    for a micro-batch of a file stream.
    """
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("source_file", "_start").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("source_file", "_start", "_first_id",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return raw.join(splits, ["source_file", "_start"]).select(
        "source_file",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def read_text_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files under ``path`` (a folder, a file, or a list of them).

    Columns: source_file (the file's full path as a URI, as Spark reports
    it), line_no, value.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return number_lines(_text_scan(spark.read, paths))


def text_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Text log files landing in a folder as a stream of (value, source_file, _start).

    Micro-batches take whole files; ``number_lines`` inside ``foreachBatch``
    turns each batch into numbered lines.
    """
    return _text_scan(spark.readStream.option("maxFilesPerTrigger", files_per_batch), landing_dir)
