"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.frames import free_name, settled, text_rows

#: Seed of the shingles' hashes.
SEED = 42

#: A fingerprint is looked up by segments of this many bits.
SEGMENT_BITS = 32

#: Hashes whose bits are counted at once; bounds the memory of long texts.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits; each is 1 if it is set in over half the shingles' hashes.

    A-Z count as a-z, and words are what ASCII white space separates. A text
    of fewer words than a shingle has is one shingle; one without words, or
    null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        octets = hashes[i:i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (a signed 64-bit number) of every row of docs."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in part["text"]],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(marks.view(np.int64))],
                                             ["doc_id", "fingerprint"])
            pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_rows(docs, "doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, fingerprint bigint")


def fingerprint_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints differing in up to max_bits (0 to 2).

    marks has one column, fingerprint, of distinct values. A fingerprint has
    two segments, each looked up with the other one held. Every fingerprint
    enters the table under itself and under each value that differs by one
    bit in one segment. Two within 2 bits always meet under a value between
    them, wherever the bits lie. Few can meet there, the 64 neighbours of a
    value and itself, so the rows of the table grow with the fingerprints and
    never with the pairs among them. What meets is linked to the smallest one
    found there, after a count of all differing bits.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return marks.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    segments = range(0, 64, SEGMENT_BITS)
    balls = [F.shiftleft(F.lit(1).cast("bigint"), low + bit)
             for low in segments for bit in range(SEGMENT_BITS)]
    ball = F.array(F.lit(0).cast("bigint"), *balls)
    met = (
        marks.select("fingerprint", F.explode(ball).alias("flipped"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flipped")).alias("value"))
        .agg(F.collect_list("fingerprint").alias("found"))
        .where(F.size("found") > 1)
    )
    if max_bits == 1:  # then only the value itself, if it is a fingerprint, is near enough to all
        met = met.where(F.array_contains("found", F.col("value"))).withColumn("to", F.col("value"))
    else:
        met = met.withColumn("to", F.array_min("found"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (met.select(F.explode("found").alias("a"), F.col("to").alias("b"))
            .where((F.col("a") != F.col("b")) & (differing <= max_bits)).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints chain up within max_bits.

    docs has doc_id and text; a null text counts as empty, and all texts
    without words are alike. Returns a row per row of docs: doc_id,
    fingerprint, component_id, the smallest doc_id of the group. Equal
    fingerprints are one node of the graph, so thousands of copies cost one.
    """
    marked = settled(fingerprints(docs, shingle_words))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits))
    grouped = (
        nodes.join(found, F.col("fingerprint") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("mark"), "first_id",
                F.coalesce("component", "fingerprint").alias("component"))
    )
    first = grouped.groupBy(F.col("component").alias("of")).agg(
        F.min("first_id").alias("component_id"))
    ids = grouped.join(first, F.col("component") == F.col("of")).select("mark", "component_id")
    return marked.join(ids, F.col("fingerprint") == F.col("mark")).select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """docs with one row of each group of near duplicates, that of the smallest doc_id.

    All columns stay. Of rows that repeat a doc_id one stays; rows without
    one are kept, as nothing tells them apart.
    """
    kept = free_name(docs, "kept_id")
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.select(F.col("component_id").alias(kept)).where(F.col(kept).isNotNull()).distinct()
    known = docs.where(F.col("doc_id").isNotNull()).join(
        first, F.col("doc_id") == F.col(kept), "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where(F.col("doc_id").isNull()))
