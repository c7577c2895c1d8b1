"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the store's folder, and returns a DataFrame. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.llm import mixing, packing, quality, simhash, templates
from visitflow.llm.frames import word_count
from visitflow.session import new_work_dir
from visitflow.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    weights = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.drop_bad(docs, weights, ["source", "lang"])


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that recur across documents."""
    return templates.drop_recurring_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """In training order, each document as often as its source's weight asks."""
    return mixing.mix_sources(docs, word_count("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences, in training order."""
    return packing.pack_documents(docs, stretch=packing.file_stretch())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_copies),
    ("mixing sources", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_dir(spark, name.lower().replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
