"""Packing token sequences: best fit, then a local search by swaps.

Texts are cut into tokens where they lie; only lengths and checksums travel
on. Pieces are packed in groups of a bounded size, and what a group leaves in
sequences that are not full is packed once more together with the leftovers
of other groups. Where the texts' order counts, a group is a stretch of it.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import settled, text_rows, text_slices

#: Pieces packed together, on average.
GROUP_PIECES = 2000

#: Neighbouring stretches whose leftovers are packed together.
STRETCHES = 8

#: Token that ends each document.
END_ID = 0

#: Words whose tokens one Python worker remembers.
REMEMBERED_WORDS = 800_000

#: Words that are encoded as one text. Longer texts take longer for each word.
RUN_WORDS = 100

#: A letter and the full stop or comma after it.
MARKED = "([A-Za-z])([.,])"

#: Bytes of text that are cut at once.
SLICE_BYTES = 1_000_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

#: Bits of a stretch that number it within its file.
STRETCH_BITS = 19


def file_stretch() -> Column:
    """The stretch of a row of a Parquet table that was written in order.

    Spark numbers a table's files in order: part-00000-..., part-00001-...
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("bigint")
    return F.shiftleft(file, STRETCH_BITS) + F.floor(F.col("_metadata.row_index") / GROUP_PIECES)


class WordTokens:
    """Token ids of texts by a tokenizer that never joins words across white space.

    Such a tokenizer gives a text the ids of its words in turn, so each
    distinct word is encoded once. Words are encoded many at a time, with a
    special token between them. If the tokenizer parts a full stop or comma
    from the letter before it, words are known without them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode = tokenizer.encode_batch_fast
        added = tokenizer.get_added_tokens_decoder()
        self.mark_id, self.mark = next((i, t.content) for i, t in added.items() if t.special)
        parts = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        self.parted = (all(len(parts(text)) == 2 for text in ("a.", "a,"))
                       and not any(re.search(MARKED, t.content) for t in added.values()))
        self._forget()

    def _forget(self) -> None:
        # Words are known by their hashes, in order; place is where their ids are listed.
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.sizes = self.starts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in turn."""
        texts = pc.fill_null(texts, "")
        if self.parted:
            texts = pc.replace_substring_regex(texts, MARKED, r"\1 \2")
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(distinct, categorize=False)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, 0)[at] != hashes
        new |= at == len(self.known)
        self._learn(distinct[new].tolist(), hashes[new])
        place = self.place[np.searchsorted(self.known, hashes)]
        sizes, starts = self.sizes[place], self.starts[place]
        order, at = words.indices.to_numpy(zero_copy_only=False), 0
        for end in np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)):
            of = order[at:end]
            at, lengths = end, sizes[of]
            ends = np.cumsum(lengths)
            shift = starts[of] - (ends - lengths)
            yield self.ids[np.repeat(shift, lengths) + np.arange(len(of) and ends[-1])]

    def _learn(self, new: list[str], hashes: np.ndarray) -> None:
        marked = np.array([self.mark in w for w in new], bool)
        plain = [w for w, m in zip(new, marked) if not m]
        runs = [plain[i:i + RUN_WORDS] for i in range(0, len(plain), RUN_WORDS)]
        texts = [self.mark.join(["", *run]) for run in runs]
        found = [np.array(e.ids, np.uint32)
                 for e in self.encode(texts, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        marks = np.flatnonzero(ids == self.mark_id)
        sizes = [np.diff(np.append(marks, len(ids))) - 1]
        ids = [ids[ids != self.mark_id]]
        for word in (odd := [w for w in new if self.mark in w]):
            ids.append(np.array(self.encode([word], add_special_tokens=False)[0].ids, np.uint32))
            sizes.append(np.array([len(ids[-1])]))
        hashes = np.concatenate([hashes[~marked], hashes[marked]])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.place = np.insert(self.place, at, order + len(self.sizes))
        self.known = np.insert(self.known, at, hashes[order])
        self.sizes = np.concatenate([self.sizes, *sizes]).astype(np.int32)
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int32)
        self.ids = np.concatenate([self.ids, *ids])


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at path, with the words that earlier tasks of this process met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document's tokens, and END_ID after them, in pieces of up to capacity.

    Only the last piece of a document is shorter than capacity. Columns:
    doc_id, piece (from 0), start, length and ids_crc32, the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers. The document's
    stretch comes last.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = word_tokens(tokenizer)
        for part in parts:
            for start, end in text_slices(part["text"], SLICE_BYTES):
                rows = []
                ids_of = zip(part["doc_id"][start:end].to_pylist(), cut(part["text"][start:end]),
                             part["stretch"][start:end].to_pylist())
                for doc_id, ids, stretch in ids_of:
                    ids = np.append(ids, END_ID).astype("<u4")
                    rows += [(doc_id, n, at, min(capacity, len(ids) - at),
                              zlib.crc32(ids[at:at + capacity].tobytes()), stretch)
                             for n, at in enumerate(range(0, len(ids), capacity))]
                columns = zip(("doc_id", "piece", "start", "length", "ids_crc32", "stretch"),
                              zip(*rows))
                types = dict(doc_id=pa.int64(), piece=pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {k: pa.array(v, types.get(k, pa.int64())) for k, v in columns})
            pa.default_memory_pool().release_unused()

    return text_rows(docs, F.col("doc_id").cast("bigint"), "text", "stretch").mapInArrow(
        batches, f"{PIECES}, stretch bigint")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of lengths: longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if some bin has room r
    for length in sorted(lengths, reverse=True):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(length)
        else:
            room, at = capacity, len(bins)
            bins.append([length])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def empty_bins(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """The bins after a local search that empties as many as it can.

    The least filled bin gives its documents to other bins that are not full:
    it moves one, or swaps one or two for a single shorter one. Each step
    takes the largest gain, moves length from a less to a more filled bin and
    so raises the sum of squared fills, which ends the search.
    """
    full = [b for b in bins if sum(b) == capacity]
    open_bins = sorted((b for b in bins if sum(b) < capacity), key=sum)
    done: list[list[int]] = []
    while open_bins:
        giver, takers = open_bins[0], open_bins[1:]
        rooms = np.array([capacity - sum(b) for b in takers], np.int64)
        if sum(giver) > rooms.sum():  # no bin can be emptied any more
            break
        # What a taker may give back: nothing (a move) or one document.
        back = np.array([0, *(x for b in takers for x in (0, *b))][1:], np.int64)
        of = np.repeat(np.arange(len(takers)), [len(b) + 1 for b in takers])
        while giver:
            step = _best_step(giver, back, rooms[of])
            if step is None:
                break
            given, at = step
            taker, returned = of[at], int(back[at])
            for x in given:
                giver.remove(x)
                takers[taker].append(x)
            if returned:
                takers[taker].remove(returned)
                giver.append(returned)
            rooms[taker] -= sum(given) - returned
            keep = of != taker
            back = np.concatenate([back[keep], [0, *takers[taker]]])
            of = np.concatenate([of[keep], np.full(len(takers[taker]) + 1, taker)])
        if giver:
            done.append(giver)
        open_bins = sorted((b for b in takers if sum(b) < capacity), key=sum)
        full += [b for b in takers if sum(b) == capacity]
    return full + done + open_bins


def _best_step(giver: list[int], back: np.ndarray, room: np.ndarray) -> tuple | None:
    """Documents to give and the place in back of what is returned for them."""
    distinct = sorted(set(giver))
    options = [(x,) for x in distinct]
    options += [(x, y) for i, x in enumerate(giver) for y in giver[i + 1:]]
    best, found = 0, None
    for given in dict.fromkeys(tuple(sorted(o)) for o in options):
        gain = sum(given) - back
        gain[(gain > room) | ((back == 0) & (len(given) > 1))] = 0
        if len(gain) and gain[at := int(gain.argmax())] > best:
            best, found = int(gain[at]), (given, at)
    return found


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """pieces with bin (from 0), offset and fill, the length that the bin holds."""
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ignore_index=True)
    waiting: dict[int, list[int]] = defaultdict(list)
    for row, length in enumerate(pieces["length"]):
        waiting[length].append(row)
    bins = empty_bins(best_fit(pieces["length"].tolist(), capacity), capacity)
    row, number, offset, fill = [], [], [], []
    for n, lengths in enumerate(bins):
        at = 0
        for length in lengths:
            row.append(waiting[length].pop())
            number.append(n)
            offset.append(at)
            at += length
        fill += [at] * len(lengths)
    return pieces.loc[row].assign(bin=number, offset=offset, fill=fill)


def _packed(pieces: DataFrame, capacity: int, level: int) -> DataFrame:
    """pieces, which have a column group, with sequence_id, offset and fill."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        out = pack_group(group, capacity)
        number = out.pop("bin") + ((group["group"].iloc[0] * 2 + level) << 24)
        return out.drop(columns="group").assign(sequence_id=number)

    return pieces.groupBy("group").applyInPandas(
        pack, f"{PIECES}, offset bigint, fill bigint, sequence_id bigint")


def _packed_in_order(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces in sequences whose numbers grow with the pieces' stretches."""
    first = settled(_packed(pieces.withColumnRenamed("stretch", "group"), capacity, 0))
    roomy = F.col("fill") < capacity * 0.98
    run = F.shiftright("sequence_id", 25)  # the stretch again
    rest = first.where(roomy).withColumn("group", run - F.pmod(run, F.lit(STRETCHES)))
    again = _packed(rest.drop("sequence_id", "offset", "fill"), capacity, 1)
    return first.where(~roomy).unionByName(again).drop("fill")


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = 2048, stretch: Column | None = None) -> DataFrame:
    """All documents in as few sequences of at most capacity tokens as can be found.

    docs has doc_id and text; a null text counts as empty and takes one token,
    END_ID. Rows that repeat, or have no doc_id, are packed as they come. An
    empty table gives an empty table. tokenizer is the path of a tokenizer
    file that every executor can read, by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.

    stretch, a number from 0, keeps an order: texts are packed with those of
    the same stretch, leftovers with those of the stretches next to it, and
    sequence_id grows with the stretch. Without it texts are spread at random.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, the piece's place in its sequence.
    """
    ordered = stretch is not None
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stretch = F.lit(None) if stretch is None else stretch
    docs = docs.select("doc_id", "text", stretch.cast("bigint").alias("stretch"))
    pieces = settled(token_pieces(docs, tokenizer, capacity))
    if ordered:
        return _packed_in_order(pieces, capacity)
    pieces = pieces.drop("stretch")
    spread = F.xxhash64("doc_id", "piece", "ids_crc32")
    groups = lambda rows: F.pmod(spread, F.lit(rows // GROUP_PIECES + 1))
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    first = settled(_packed(short.withColumn("group", groups(short.count())), capacity, 0))
    # Sequences with more room than most are opened again, across groups.
    roomy = F.col("fill") < capacity * 0.98
    rest = first.where(roomy).drop("sequence_id", "offset", "fill")
    again = _packed(rest.withColumn("group", groups(rest.count())), capacity, 1)
    return (first.where(~roomy).unionByName(again).drop("fill")
            .unionByName(whole))
