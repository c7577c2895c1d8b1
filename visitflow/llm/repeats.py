"""Removing long passages that occur more than once, byte for byte.

The suffixes of all texts are put into buckets by the bytes they begin with,
and buckets are refined by what stands at later offsets; a suffix that is
alone in its bucket is done with. A bucket is known by a 64-bit name of its
bytes, so that names of longer stretches can be told anywhere without a
sorted list of all suffixes.

Only some suffixes are looked at. Each window of LENGTH bytes is led by an
anchor, the smallest hash among its first places. Equal windows are led by
equal anchors, so what repeats always meets in an anchor's bucket:

1. Anchors are bucketed by the bytes that all their windows share.
2. Buckets of several anchors are refined by all the bytes of their windows.
   If these are equal throughout, every window there repeats.
3. Where they differ, one text of each kind is fetched, and the bucket is
   refined window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import settled, text_rows, text_slices, written

#: Bytes of a passage that counts as repeated.
LENGTH = 400

#: Places at a window's start where its anchor can be, and bytes hashed there.
PLACES, GRAM = 256, 8

#: Windows looked at together.
BLOCK = 1 << 19

#: Kinds of text in a bucket up to which one task refines it. Larger buckets
#: are refined by a shuffle of their windows' names.
KINDS = 2000

MIX = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64), dtype=np.uint64)


#: Names are sums of letter values times powers of an odd number, modulo 2**64,
#: taken back to power 0.
POWER = _powers(MIX, 2 * BLOCK)
BACK = _powers(pow(MIX, -1, 1 << 64), 2 * BLOCK)
LETTER = np.frombuffer(b"".join(hashlib.blake2b(bytes([b]), digest_size=8).digest()
                                for b in range(256)), "<u8")


def prefix_sums(octets: np.ndarray) -> np.ndarray:
    """What names() needs; up to 2 * BLOCK - 1 bytes."""
    sums = np.zeros(len(octets) + 1, np.uint64)
    np.cumsum(LETTER[octets] * POWER[:len(octets)], out=sums[1:])
    return sums


def names(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit names of the stretches from start to end."""
    return ((sums[end] - sums[start]) * BACK[start]).view(np.int64)


def anchors(octets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: start, windows, core, whole.

    core names the bytes that all windows led by such an anchor share, whole
    names all bytes of the run's windows and where the anchor lies in them.
    """
    for begin in range(0, len(octets) - LENGTH + 1, BLOCK):
        part = octets[begin:begin + BLOCK + LENGTH - 1]
        count = len(part) - LENGTH + 1
        grams = part.astype(np.uint64)
        for size in (1, 2, 4):
            grams = grams[:-size] | grams[size:] << np.uint64(8 * size)
        least = (grams * np.uint64(MIX) >> np.uint64(32) << np.uint64(32)
                 | np.arange(len(grams), dtype=np.uint64))[:count + PLACES - 1]
        width = 1
        while width < PLACES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(start[1:], count)
        anchor, sums = anchor[start], prefix_sums(part)
        core = names(sums, anchor, anchor + LENGTH - PLACES + 1)
        whole = names(sums, start, end + LENGTH - 1) ^ (anchor - start) * 0x5851F42D4C957F2D
        yield start + begin, end - start, core, whole


def _octets(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _find_anchors(docs: DataFrame) -> DataFrame:
    """row_key, start, windows, core and whole of every anchor."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last in text_slices(part["text"], 1 << 22):
                found = [[np.full(len(run[0]), key), *run]
                         for key, text in zip(part["row_key"][first:last].to_pylist(),
                                              part["text"][first:last])
                         for run in anchors(np.frombuffer(_octets(text.as_py()), np.uint8))]
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int32() if i == 2 else pa.int64())
                         for i, c in enumerate(columns)],
                        ["row_key", "start", "windows", "core", "whole"])

    return docs.select("row_key", "text").mapInArrow(
        batches, "row_key bigint, start bigint, windows int, core bigint, whole bigint")


def _packed(docs: DataFrame) -> DataFrame:
    """docs with the text as compressed bytes, which halves what is shuffled."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for part in parts:
            packed = [press.compress(_octets(t.as_py())) for t in part["text"]]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["row_key"], pa.array(packed, pa.binary())],
                ["doc_id", "row_key", "packed"])

    return docs.select("doc_id", "row_key", "text").mapInArrow(
        batches, "doc_id bigint, row_key bigint, packed binary")


def _texts_of_kinds(kinds: DataFrame, packed: DataFrame) -> DataFrame:
    """kinds (core, whole, n, many, place) with the text of their windows."""
    wanted = kinds.groupBy(F.col("place.row_key").alias("of_row")).agg(F.collect_list(
        F.struct("core", "whole", "n", "many", "place.start", "place.windows")).alias("kinds"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_up = zstandard.ZstdDecompressor()
        for part in parts:
            for octets, kinds in zip(part["packed"], part["kinds"]):
                text = open_up.decompress(octets.as_py())
                rows = pa.RecordBatch.from_struct_array(kinds.values)
                spans = zip(rows["start"].to_pylist(), rows["windows"].to_pylist())
                texts = [text[at:at + windows + LENGTH - 1] for at, windows in spans]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("core", "whole", "n", "many")), pa.array(texts, pa.binary())],
                    ["core", "whole", "n", "many", "octets"])

    return packed.join(wanted, F.col("row_key") == F.col("of_row")).select("packed", "kinds").mapInArrow(
        batches, "core bigint, whole bigint, n bigint, many boolean, octets binary")


def window_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the texts its name, its text's row and its place there."""
    found = []
    for first, last in text_slices(texts, BLOCK):
        data = texts[first:last].to_pylist()
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        counts, begin = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(data)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begin[row] + place
        sums = prefix_sums(np.frombuffer(b"".join(data), np.uint8))
        found.append((names(sums, at, at + LENGTH), row + first, place))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(place: np.ndarray) -> list[list[int]]:
    """First and last of each run of successive numbers."""
    breaks = np.flatnonzero(np.diff(place) != 1)
    return [[int(a), int(b)] for a, b in zip(place[np.append(0, breaks + 1)],
                                             place[np.append(breaks, len(place) - 1)])]


RUNS = "core bigint, whole bigint, runs array<array<bigint>>"


def _refine_here(rows: DataFrame) -> DataFrame:
    """The runs of windows that repeat, for buckets of up to KINDS kinds."""

    def refine(bucket: pa.Table) -> pa.RecordBatch:
        name, row, place = window_names(bucket["octets"].combine_chunks())
        core, n = bucket["core"].to_numpy(), bucket["n"].to_numpy()
        name = name ^ core[row]
        _, of = np.unique(name, return_inverse=True)
        again = np.bincount(of, n[row])[of] > 1
        row, place = row[again], place[again]
        cuts = np.flatnonzero(np.diff(row)) + 1
        kinds = row[np.append(0, cuts)] if len(row) else row
        runs = [_runs(p) for p in np.split(place, cuts)] if len(row) else []
        return pa.RecordBatch.from_arrays(
            [pa.array(core[kinds]), pa.array(bucket["whole"].to_numpy()[kinds]),
             pa.array(runs, pa.list_(pa.list_(pa.int64())))], ["core", "whole", "runs"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in parts:
            now = pa.Table.from_batches([part])
            now = pa.concat_tables([rest, now]) if rest is not None else now
            core = now["core"].to_numpy()
            cut = int(np.searchsorted(core, core[-1]))  # the last bucket may go on
            if cut:
                yield refine(now.slice(0, cut))
            rest = now.slice(cut)
        if rest is not None and rest.num_rows:
            yield refine(rest)

    return (rows.repartition("core").sortWithinPartitions("core")
            .select("core", "whole", "n", "octets").mapInArrow(batches, RUNS))


def _refine_apart(rows: DataFrame) -> DataFrame:
    """The same for larger buckets, by a row for each window's name."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            name, row, place = window_names(part["octets"])
            columns = [part[c].to_numpy()[row] for c in ("core", "whole", "n")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, name, place)],
                                             ["core", "whole", "n", "name", "place"])

    windows = rows.select("core", "whole", "n", "octets").mapInArrow(
        batches, "core bigint, whole bigint, n bigint, name bigint, place bigint")
    again = (windows.groupBy(F.col("core").alias("of_core"), F.col("name").alias("of_name"))
             .agg(F.sum("n").alias("times")).where("times > 1"))
    return (windows.join(again, (F.col("core") == F.col("of_core"))
                         & (F.col("name") == F.col("of_name")), "left_semi")
            .groupBy("core", "whole").agg(F.transform(
                F.collect_set("place"), lambda p: F.array(p, p)).alias("runs")))


def repeated_spans(docs: DataFrame, packed: DataFrame) -> DataFrame:
    """row_key, spans: where a row's text has bytes of repeated windows."""
    found = written(_find_anchors(docs), "anchors")
    shared = (found.groupBy(F.col("core").alias("of_core")).agg(
        F.count("whole").alias("n"), (F.min("whole") != F.max("whole")).alias("varied"))
        .where("n > 1").drop("n"))
    found = written(found.join(shared, F.col("core") == F.col("of_core")).drop("of_core"),
                    "shared_anchors")
    kinds = settled(found.where("varied").groupBy("core", "whole").agg(
        F.count("start").alias("n"), F.min(F.struct("row_key", "start", "windows")).alias("place")))
    many = (kinds.groupBy(F.col("core").alias("of_core")).agg(F.count("whole").alias("kinds"))
            .where(F.col("kinds") > KINDS))
    kinds = kinds.join(many, F.col("core") == F.col("of_core"), "left").withColumn(
        "many", F.col("of_core").isNotNull())
    texts = written(_texts_of_kinds(kinds, packed), "kinds")
    runs = _refine_here(texts.where("not many")).unionByName(_refine_apart(texts.where("many")))
    runs = runs.select(F.col("core").alias("of_core"), F.col("whole").alias("of_whole"), "runs")
    some = found.where("varied").join(runs, (F.col("core") == F.col("of_core"))
                                      & (F.col("whole") == F.col("of_whole")))
    span = lambda first, last: F.array(F.col("start") + first, F.col("start") + last + LENGTH)
    spans = some.select("row_key", F.transform("runs", lambda r: span(r[0], r[1])).alias("spans"))
    spans = spans.unionByName(found.where("not varied").select(
        "row_key", F.array(span(F.lit(0), F.col("windows") - 1)).alias("spans")))
    return spans.groupBy("row_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def joined(spans: list[list[int]]) -> list[list[int]]:
    """The spans in order, with those that touch or overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


RESULT = "doc_id bigint, n_bytes bigint, spans array<array<bigint>>, kept binary"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that lie in a window found elsewhere too.

    docs has doc_id and text. A window is LENGTH bytes of one text; it may
    repeat in another text or at another place of the same one, overlaps
    included, and all its occurrences go. Texts are taken as UTF-8, null as
    empty. Columns: doc_id, n_bytes, spans (the removed stretches, start and
    end), kept (the other bytes, which may no longer be whole characters). A
    row that repeats another one in all columns is a copy like any other.
    """
    docs = text_rows(docs, F.col("doc_id").cast("bigint"), "text",
                     F.xxhash64("doc_id", "text").alias("row_key"))
    packed = _packed(docs)
    spans = repeated_spans(docs, packed).withColumnRenamed("row_key", "of_row")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_up = zstandard.ZstdDecompressor()
        for part in parts:
            rows = {"doc_id": part["doc_id"], "n_bytes": [], "spans": [], "kept": []}
            for octets, found in zip(part["packed"], part["spans"]):
                text, found = open_up.decompress(octets.as_py()), joined(found.as_py() or [])
                edges = [0, *(x for span in found for x in span), len(text)]
                rows["n_bytes"].append(len(text))
                rows["spans"].append(found)
                rows["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                ("spans", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())]))

    return (packed.join(spans, F.col("row_key") == F.col("of_row"), "left")
            .select("doc_id", "packed", "spans").mapInArrow(batches, RESULT))
