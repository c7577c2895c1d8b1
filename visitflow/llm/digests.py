"""Similarity digests of improbable features.

A feature is a window of 64 bytes. Windows are ranked by how rare their
entropy is in the whole corpus; those that are the rarest of their
neighbourhood for a while are put into a chain of small Bloom filters. Two
texts are alike as far as their filters share more bits than chance gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import text_rows, text_slices

WINDOW = 64

#: Steps between entropy 0 and that of 64 different bytes.
LEVELS = 1024

#: Successive neighbourhoods in which a window must be the rarest one.
POPULAR = 8

#: Bits of a filter, bits set for a feature, and features in a filter.
BITS, HASHES, FEATURES = 2048, 5, 160

#: Bytes whose entropies are worked out at once, and texts taken together.
BLOCK, SLICE_BYTES = 1 << 15, 1 << 20

#: Documents in a run that one task reads in order, on average.
RUN_DOCUMENTS = 2000

#: count * log2(count) for the counts that a window can hold.
COUNT_LOG = np.array([0.0, *(c * np.log2(c) for c in range(1, WINDOW + 2))], np.float32)

#: What one more of a byte adds to that.
STEP = np.diff(COUNT_LOG)

#: Multiplier that mixes the bits of a hash.
MIX = np.uint64(0x9E3779B97F4A7C15)


def _block_levels(octets: np.ndarray) -> np.ndarray:
    n = len(octets)
    before, after, same = np.zeros(n, np.uint8), np.zeros(n, np.uint8), np.empty(n, np.uint8)
    for lag in range(1, WINDOW):
        equal = same[lag:]
        np.equal(octets[lag:], octets[:-lag], out=equal.view(bool))
        before[lag:] += equal
        after[:-lag] += equal
    # The window moves on: one byte leaves it, then one enters.
    first = COUNT_LOG[np.bincount(octets[:WINDOW])].sum()
    moves = STEP[before[WINDOW:]] - STEP[after[:n - WINDOW]]
    total = first + np.concatenate([[0.0], np.cumsum(moves, dtype=np.float64)])
    level = (LEVELS - 1) * (1 - total / (WINDOW * np.log2(WINDOW)))
    return np.clip(np.rint(level), 0, LEVELS - 1).astype(np.int16)


def entropy_levels(octets: np.ndarray) -> np.ndarray:
    """The entropy of each window of WINDOW bytes, as a level from 0 to LEVELS - 1."""
    return np.concatenate([np.zeros(0, np.int16), *(
        _block_levels(octets[i:i + BLOCK + WINDOW - 1])
        for i in range(0, len(octets) - WINDOW + 1, BLOCK))])


def text_levels(texts: list[bytes]) -> Iterator[np.ndarray]:
    """entropy_levels() of each text, worked out together as most texts are short."""
    levels = entropy_levels(np.frombuffer(b"".join(texts), np.uint8))
    end = 0
    for text in texts:
        start, end = end, end + len(text)
        yield levels[start:max(start, end - WINDOW + 1)]


def level_counts(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for part in parts:
            for start, end in text_slices(part["text"], SLICE_BYTES):
                texts = [_bytes(t) for t in part["text"][start:end].to_pylist()]
                for levels in text_levels(texts):
                    counts += np.bincount(levels, minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)],
                                         ["level", "n"])

    rows = (text_rows(docs, "text").mapInArrow(batches, "level bigint, n bigint")
            .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(LEVELS, np.int64)
    for level, n in rows:
        counts[level] = n
    return counts


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def features(octets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """64-bit hashes of the chosen windows, in order, each once.

    ranks has each window's place by rarity. A text shorter than a window is
    one feature.
    """
    if len(octets) < WINDOW:
        octets = np.concatenate([octets, np.zeros(WINDOW - len(octets), np.uint8)])
        chosen = np.zeros(1, np.int64)
    else:
        at = ranks.astype(np.uint64) << np.uint64(40)
        at |= np.arange(len(at), dtype=np.uint64)
        width = 1
        while width < WINDOW and len(at) > width:  # the rarest window from each place onwards
            at = np.minimum(at[:-width], at[width:])
            width *= 2
        at = (at & np.uint64((1 << 40) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        lengths = np.diff(np.append(starts, len(at)))
        chosen = at[starts[lengths >= min(POPULAR, lengths.max())]]
    words = octets[chosen[:, None] + np.arange(WINDOW)].view("<u8")
    hashes = np.zeros(len(words), np.uint64)
    for word in words.T:
        hashes = (hashes ^ word) * MIX
        hashes ^= hashes >> np.uint64(29)
    _, first = np.unique(hashes, return_index=True)
    return hashes[np.sort(first)]


def digests(texts: list[str], rank: np.ndarray) -> list[np.ndarray]:
    """Each text's filters: rows of BITS / 8 bytes. An empty text has none.

    rank gives each entropy level's place, the rarest first.
    """
    data = [_bytes(text) for text in texts]
    return [_filters(features(np.frombuffer(octets, np.uint8), rank[levels]))
            if octets else np.zeros((0, BITS // 8), np.uint8)
            for octets, levels in zip(data, text_levels(data))]


def _filters(hashes: np.ndarray) -> np.ndarray:
    place = np.arange(len(hashes)) // FEATURES
    filters = np.zeros((place[-1] + 1, BITS), np.uint8)
    for i in range(HASHES):
        filters[place, ((hashes >> np.uint64(11 * i)) % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: how much of the shorter digest's filters is found in the other.

    Each filter counts by its best match, from the bits that chance would
    share up to all that can be shared. Two empty digests are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    of_a, of_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for i, one in enumerate(a):
        shared = np.bitwise_count(one & b).sum(axis=1, dtype=np.int64)
        chance = of_a[i] * of_b / BITS
        most = np.minimum(of_a[i], of_b)
        best[i] = np.max((shared - chance) / np.maximum(most - chance, 1e-9))
    return float(np.clip(best, 0, 1) @ of_a / of_a.sum())


def edited(text: str, following: str) -> str:
    """text with its last half replaced by as much of the start of following."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_runs(docs: DataFrame) -> DataFrame:
    """docs by descending doc_id, in runs that overlap by a row.

    Columns: doc_id, text, run, own. Each run ends with the first row of the
    next one, the last with the very first; there own is false. A run's rows
    are in one partition, in order. Equal ids are ordered by text, nulls come
    last. The driver sees one id per run.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("key"))
    runs = ids.count() // RUN_DOCUMENTS + 1
    tops = sorted(top for _, top in ids.repartitionByRange(runs, "key")
                  .groupBy(F.spark_partition_id()).agg(F.max("key")).collect())
    bounds = np.array(tops, np.int64)

    @F.pandas_udf("array<bigint>")
    def runs_of(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(bounds, keys.to_numpy())
        # The first row of a run also ends the run above it.
        ends = np.where(bounds[at] == keys, (at + 1) % len(bounds), -1)
        return pd.Series([[a] if e < 0 else [a, e] for a, e in zip(at, ends)])

    order = [F.desc("run"), F.desc("own"), F.desc("key"), F.xxhash64("text"), F.col("text")]
    return (
        docs.select("doc_id", "text", key.alias("key"))
        .select("*", F.posexplode(runs_of("key")).alias("at", "run"))
        .withColumn("own", F.col("at") == 0)
        .repartition(runs, "run").sortWithinPartitions(*order)
        .select("doc_id", "text", "run", "own")
    )


OUT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
       "edited_fingerprint string, near_edited double, near_next double")

ARROW_OUT = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(),
                                       "double": pa.float64()}[c.split()[1]])
                       for c in OUT.split(", ")])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Digest of each text and of an edited copy, and how alike they are.

    In the copy the start of the next text, by descending doc_id, stands in
    for the last half. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness to the copy's
    and to the next text's digest. A null text counts as empty; an only
    document is its own next.
    """
    counts = level_counts(docs)
    rank = np.empty(LEVELS, np.int64)
    rank[np.lexsort([np.arange(LEVELS), counts])] = np.arange(LEVELS)

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        """A result for each row but the last, and for none that isn't its run's own."""
        texts = [text for _, text, _ in rows]
        pairs = [i for i, (*_, own) in enumerate(rows[:-1]) if own]
        copies = [edited(texts[i], texts[i + 1]) for i in pairs]
        marks = digests(texts, rank)
        out = [(rows[i][0], len(texts[i]), hashlib.sha256(_bytes(copy)).hexdigest(),
                marks[i].tobytes().hex(), mark.tobytes().hex(), likeness(marks[i], mark),
                likeness(marks[i], marks[i + 1]))
               for i, copy, mark in zip(pairs, copies, digests(copies, rank))]
        names = [column.split()[0] for column in OUT.split(", ")]
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], ARROW_OUT)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for part in parts:
            for start, end in text_slices(part["text"], SLICE_BYTES):
                rows = part.slice(start, end - start)
                rows = last + [(i, t or "", own) for i, t, own in zip(
                    *(rows[c].to_pylist() for c in ("doc_id", "text", "own")))]
                last = rows[-1:]
                yield compare(rows)

    return in_runs(docs).mapInArrow(batches, OUT)
