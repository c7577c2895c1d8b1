"""The corpus operators applied to a store's tables: job(spark, store)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (
    alignment, digests, forest, neighbours, packing, quality, repeats, simhash, suffix_tree, templates,
    toxicity)
from visitflow.llm.frames import settled, word_count
from visitflow.sources.tables import table_path


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(store, name))


def near_duplicate_documents(spark: SparkSession, store: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, store, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Each document's probability of being good, and whether it is kept."""
    docs = _table(spark, store, "documents")
    weights = quality.fit_quality(docs, _table(spark, store, "labels"))
    judged = quality.judge_quality(docs, weights, [F.col("source"), F.col("lang")],
                                   keep=["doc_id", "source", "lang"])
    return judged.select("doc_id", "source", "lang", "evidence", "site_share", "quality",
                         (F.col("quality") >= quality.KEEP_FROM).alias("kept"))


def documents_without_recurring_lines(spark: SparkSession, store: str) -> DataFrame:
    """The documents without lines whose template recurs."""
    return templates.drop_recurring_lines(_table(spark, store, "documents"))


def pack_documents(spark: SparkSession, store: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return packing.pack_documents(_table(spark, store, "documents"))


#: Every how many ids a vector is also a query.
QUERY_STEP = 20


def nearest_embeddings(spark: SparkSession, store: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, store, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def document_toxicity(spark: SparkSession, store: str) -> DataFrame:
    """Each document's probability of being junk and of being toxic.

    Junk comes first in the chain: much of what looks like insults in it is noise.
    """
    docs = _table(spark, store, "documents")
    labels = _table(spark, store, "labels").withColumn("junk", 1 - F.col("quality"))
    found = toxicity.judge_toxicity(docs, toxicity.fit_chain(docs, labels, ["junk", "toxic"]))
    return found.withColumn("toxic", F.col("p_toxic") >= 0.5)


def document_digests(spark: SparkSession, store: str) -> DataFrame:
    """Each document's digest beside those of an edited copy and of the next document."""
    return digests.compare_neighbours(_table(spark, store, "documents"))


def document_scores(spark: SparkSession, store: str) -> DataFrame:
    """Log10 probability of each text by a model that a tenth of them is held out of."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return suffix_tree.score_texts(_table(spark, store, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, store: str) -> DataFrame:
    """What is left of each text without passages that occur more than once."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return repeats.remove_repeats(_table(spark, store, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, store: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in each text."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(
        _table(spark, store, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, store: str) -> DataFrame:
    """Each document's group of near duplicates, by shingles of four words."""
    return forest.near_duplicates(_table(spark, store, "documents"), words=4)
