"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.session import checkpoint_dir, new_work_dir

#: Bytes of a batch of rows that a Python worker gets at once.
BATCH_BYTES = 4 << 20

#: Whether Spark deletes what a job shuffled as soon as the job has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """df computed once and kept in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """df computed once and kept as Parquet in the shared checkpoint folder.

    Takes less room than settled() where rows hold text. What was shuffled on the
    way is deleted at once, as the files take its place.
    """
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def text_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """columns of docs, to be handed to Python in batches of a few MB.

    Sets the session's limit, as Spark's own lets a batch of texts grow to 64 MB
    on both sides.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.select(*columns)


def free_name(df: DataFrame, name: str) -> str:
    """name, with underscores added until df has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Start and end of runs of texts of about most bytes, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield start, end
        start = end
