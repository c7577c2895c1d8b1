"""Scoring texts with a probabilistic suffix tree over words.

The tree's states are contexts of up to two words before a word; a text begins
with two marks that count as such words. A context is kept only where what
follows it diverges enough from what follows its suffix, and where it was met
more than once. A word is scored from the longest kept context before it, which
leaves part of its probability to its suffix. What the empty context leaves is
shared out among new words by a smaller tree of the same kind, which spells them
and whose states are the letters before a letter.

Counts of word sequences outgrow the texts, so they are handled in packs.
Documents are put into blocks. A block asks for the sums of its distinct
sequences over the corpus, known by 64-bit hashes: sorted, a pack for each
range of hashes. One task adds up a range, and answers every block with a
number for each hash, in the order asked. All blocks ask at most once for a
sequence, so that frequent ones take no more room than others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import text_rows, written
from visitflow.llm.repeats import LETTER, MIX

#: Longest context of a letter, in bytes.
DEPTH = 3

#: Share of all letters below which a context of letters is left out. It bounds
#: the spelling tree, which every task gets; the tree of words has no such bound.
MIN_SHARE = 1e-6

#: Weight, in letters, of what a context's suffix says.
PRIOR = 4.0

#: Log likelihood that a context of letters must gain over its suffix.
MIN_GAIN = 5.0

#: Divergence from its suffix, in nats a word, from which a context of words is kept.
MIN_DIVERGENCE = 0.02

#: Nats that each word kept as a follower of a context must earn, as rare words
#: follow frequent ones twice by chance.
STEP_COST = 4.0

#: What each count of a word sequence gives up to sequences not met.
DISCOUNT = 0.75

#: Bytes of text in a block, and of the corpus for each range of hashes.
BLOCK_BYTES, RANGE_BYTES = 8_000_000, 8_000_000

#: Bits of a sequence's hash beside one for each doubling of the ranges. There are
#: fewer sequences than bytes, so one in four million shares its hash at most.
HASH_BITS = 45

#: Numbers in a pack from which each of their bytes is compressed by itself.
OWN_CODE = 4096

#: Stands for the end of a text among the words, none of which is empty; its
#: letter is a byte that UTF-8 never uses.
END, END_LETTER, SPACE = "", 0xFF, 0x20

#: What is added to each count for the scores by word counts alone.
SMOOTH = 0.1

#: Hashes of the end of a text and of the marks before it.
END_KEY, START_KEY = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b"", b" "))

#: What blocks ask for: counts of one to three words, of letters, and how
#: contexts of one and two words differ from their suffixes.
WORDS, LETTERS, CONTEXTS = (1, 2, 3), 4, (5, 6)

PACK = "kind int, part int, block bigint, data binary"


def _octets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words in a row, and each word's number of them."""
    words = pa.concat_arrays([words.cast(pa.large_string())])
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = words.buffers()[2]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of the words after its DEPTH bytes, as a number, and its word's row.

    A word is followed by a space, which counts as its last letter.
    """
    data, sizes = _octets(words)
    rows = np.repeat(np.arange(len(words)), sizes + 1)
    at = np.arange(len(rows)) + (rows + 1) * DEPTH
    last = np.cumsum(sizes + 1) - 1
    octets = np.full(len(rows) + len(words) * DEPTH, SPACE, np.int64)
    octets[at[last[sizes == 0]]] = END_LETTER
    octets[np.delete(at, last)] = data
    keys = np.zeros(len(rows), np.int64)
    for back in range(DEPTH, -1, -1):
        keys = keys << 8 | octets[at - back]
    return keys, rows


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes: sums of letter values times powers of an odd number."""
    data, sizes = _octets(words)
    start = np.cumsum(sizes) - sizes
    power = np.full(int(sizes.max(initial=0)) + 1, MIX, np.uint64)
    np.cumprod(power, out=power)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = LETTER[data] * power[np.arange(len(data)) - np.repeat(start, sizes)]
    np.cumsum(values, out=sums[1:])
    return sums[start + sizes] - sums[start]


@dataclass(frozen=True)
class Level:
    """The states of one context length: parallel sorted arrays.

    left is what a state leaves to its suffix; share what it gives to a next
    letter beyond that, by context and letter.
    """

    contexts: np.ndarray
    left: np.ndarray
    steps: np.ndarray
    share: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


def probability(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Of each letter, given the bytes before it."""
    p = np.full(len(keys), 1 / 257)
    for length, level in enumerate(levels):
        key = keys & ((1 << 8 * (length + 1)) - 1)
        at, state = _find(level.contexts, key >> 8)
        if not state.any():
            continue
        step, seen = _find(level.steps, key)
        p = np.where(state, np.where(seen, level.share[step], 0) + level.left[at] * p, p)
    return p


def grow(steps: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """The tree's levels from counts, by context length: (context and letter, count)."""
    levels: list[Level] = []
    for length in range(DEPTH + 1):
        keys, counts = steps.get(length, (np.zeros(0, np.int64), np.zeros(0)))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        contexts, of = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(of, counts, len(contexts))
        before = probability(levels, keys)
        share = counts / (total + PRIOR)[of]
        left = PRIOR / (total + PRIOR)
        gain = np.bincount(of, counts * np.log((share + left[of] * before) / before), len(contexts))
        kept = gain >= (MIN_GAIN if length else -np.inf)
        levels.append(Level(contexts[kept], left[kept], keys[kept[of]], share[kept[of]]))
    return levels


def count_steps(packs: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Counts of letters after the contexts that at least MIN_SHARE of them have, by length."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for data in part["data"]:
                keys, n = unpacked(data.as_py(), np.uint64, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.cumsum(keys, dtype=np.uint64).view(np.int64)), pa.array(n)], ["key", "n"])

    whole = packs.select("data").mapInArrow(batches, "key bigint, n bigint")
    every = F.array(*[F.struct(F.lit(length).alias("length"), F.col("key").bitwiseAND(
        F.lit((1 << 8 * (length + 1)) - 1)).alias("step")) for length in range(DEPTH + 1)])
    steps = written(whole.select(F.explode(every).alias("at"), "n").groupBy("at.length", "at.step")
                    .agg(F.sum("n").alias("n")), "letters")
    met = steps.where("length = 0").agg(F.sum("n")).first()[0] or 0
    kept = (steps.groupBy("length", F.shiftright("step", 8).alias("context"))
            .agg(F.sum("n").alias("total"), F.collect_list(F.struct("step", "n")).alias("next"))
            .where(F.col("total") >= F.lit(MIN_SHARE * met))
            .select("length", F.inline("next")).toArrow())
    length, step, n = (kept[c].to_numpy() for c in ("length", "step", "n"))
    return {k: (step[length == k], n[length == k]) for k in range(DEPTH + 1)}


def _tokens(texts: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, coded by distinct word, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    words = lists.flatten().dictionary_encode()
    filled = np.asarray(pc.not_equal(words.dictionary, ""))[words.indices.to_numpy()]
    of = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    sizes = np.bincount(of[filled], minlength=len(lists))
    return pa.DictionaryArray.from_arrays(words.indices.filter(pa.array(filled)),
                                          words.dictionary), sizes


def packed(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Sorted hashes and a few numbers for each, which compress best byte by byte.

    The first bytes of all numbers come first, then the second ones, and so on.
    Where there are many, each such plane gets a code of its own.
    """
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [plane.tobytes() for a in (steps, *values)
              for plane in a.view(np.uint8).reshape(len(a), a.itemsize).T]
    if max(map(len, planes)) < OWN_CODE:
        return zstandard.compress(b"".join(planes), 1)
    packer = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, planes)))
    return b"".join(packer.compress(plane) + packer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                    for plane in planes) + packer.flush()


def unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays of a pack, the hashes included, whose types are kinds."""
    octets = np.frombuffer(zstandard.decompress(data), np.uint8)
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    count, at, out = len(octets) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        plane = octets[at:at + size * count].reshape(size, count)
        out.append(np.ascontiguousarray(plane.T).view(kind).ravel())
        at += size * count
    return out


def rounded(values: np.ndarray, octets: int) -> np.ndarray:
    """The values as 32-bit floats, with the last octets rounded off, which saves room."""
    half = np.uint32(1 << 8 * octets - 1)
    whole = values.astype(np.float32).view(np.uint32) + np.where(values != 0, half, np.uint32(0))
    return (whole & ~np.uint32((1 << 8 * octets) - 1)).view(np.float32)


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of a followed by b."""
    mixed = (a ^ a >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes, sorted, and each one's place among them.

    Sorts numbers made of the hash's first bits and its row, which is several
    times faster than to sort rows by hash. Should hashes of equal first bits
    come out of order, they are sorted the long way.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    rows = (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).view(np.int64)
    ordered = keys[rows]
    if (ordered[1:] < ordered[:-1]).any():
        return np.unique(keys, return_inverse=True)
    new = np.ones(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    of = np.empty(len(keys), np.int64)
    of[rows] = np.cumsum(new) - 1
    return ordered[new], of


class Block:
    """The words of a block's texts, in order, each text followed by its end."""

    def __init__(self, data: bytes, bits: int):
        rows = pa.ipc.open_stream(data).read_all().combine_chunks()
        self.doc_id, self.held_out = rows["doc_id"], np.asarray(rows["held_out"])
        words, sizes = _tokens(rows["text"])
        self.words = words.dictionary
        keys = word_hashes(self.words)
        self.sizes = sizes + 1
        self.of = np.repeat(np.arange(len(sizes)), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.trained = ~self.held_out[self.of]
        self.word = np.full(len(self.of), -1)
        is_word = np.ones(len(self.of), bool)
        is_word[self.first + sizes] = False
        self.word[is_word] = words.indices.to_numpy()
        token = np.append(keys, END_KEY)[self.word]
        before = self.back(token, START_KEY)
        contexts = before, paired(self.back(before, START_KEY), before)
        high = np.uint64((1 << 64) - (1 << max(64 - HASH_BITS - bits, 0)))
        self.contexts = [context & high for context in contexts]
        self.steps = [token, *(paired(context, token) & high for context in contexts)]

    def back(self, values: np.ndarray, start: object) -> np.ndarray:
        """The value of the word before each, or start where a text begins."""
        moved = np.empty_like(values)
        moved[1:] = values[:-1]
        moved[self.first] = start
        return moved


def asked(kind: int, block: int, bits: int, keys: np.ndarray, *values: np.ndarray) -> Iterator[tuple]:
    """A pack for each range of the sorted keys: kind, part, block, data."""
    part = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(keys)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield kind, int(part[a]), block, packed(keys[a:b], *(v[a:b] for v in values))


def _rows(found: list[tuple]) -> pa.Table:
    columns = list(zip(*found)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (
        pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["kind", "part", "block", "data"])


def _kept_share(mass: np.ndarray, seen: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """What contexts leave to their suffixes; 2 for those that are not kept."""
    left = np.maximum(1 - mass, 1e-6)
    divergence = gain + np.maximum(1 - seen, 0) * np.log(left)
    return np.where(divergence >= MIN_DIVERGENCE, left, 2.0).astype(np.float32)


def add_up(asks: DataFrame, bits: int) -> DataFrame:
    """The answers to all packs, and rows without a block on the corpus.

    These hold, for words, how many there are and how many distinct ones, and
    for letters all keys with their counts.
    """

    def answer(group: pa.Table) -> pa.Table:
        kind, part = group["kind"][0].as_py(), group["part"][0].as_py()
        types = (np.float32,) * 3 if kind in CONTEXTS else (np.int64,)
        packs = [unpacked(data.as_py(), np.uint64, *types) for data in group["data"]]
        keys = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in packs])
        keys, of = np.unique(keys, return_inverse=True) if kind == LETTERS else distinct_keys(
            keys << np.uint64(bits))  # the first bits are the same in a range
        sums = [np.bincount(of, np.concatenate([p[i] for p in packs]), len(keys))
                for i in range(1, len(types) + 1)]
        result = _kept_share(*sums) if kind in CONTEXTS else sums[0].astype(np.int64)
        if kind == LETTERS:
            return _rows([(kind, part, None, packed(keys, result))])
        ends = np.cumsum([len(p[0]) for p in packs])
        found = [(kind, part, block, packed(np.zeros(0, np.uint64), values)) for block, values in
                 zip(group["block"].to_pylist(), np.split(result[of], ends[:-1]))]
        if kind == WORDS[0]:
            whole = np.array([result.sum(), (result > 0).sum()], ">i8")
            found.append((kind, part, None, whole.tobytes()))
        return _rows(found)

    return asks.groupBy("kind", "part").applyInArrow(answer, PACK)


class Answers:
    """The answers that a block got, by kind of sequence."""

    def __init__(self, rows: pa.Table):
        self.packs: dict[int, list] = {}
        for kind, part, data in zip(*(rows[c].to_pylist() for c in ("kind", "part", "data"))):
            self.packs.setdefault(kind, []).append((part, data))

    def on(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The answer for each of the keys, all of which the block asked for."""
        if not len(keys):
            return np.zeros(0)
        answer = np.float32 if kind in CONTEXTS else np.int64
        values = np.concatenate([unpacked(data, answer)[0] for _, data in sorted(self.packs[kind])])
        return values[distinct_keys(keys)[1]]


def counted(block: Block, answers: Answers, texts: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """How often training texts hold the sequences that end with each word, and its contexts.

    Sequences that share a hash are counted as one, which may give more than
    there are of their beginning. No more than those are taken.
    """
    times, before = [answers.on(WORDS[0], block.steps[0])], []
    for kind, keys in zip(WORDS[1:], block.steps[1:]):
        before.append(block.back(times[-1], texts))
        times.append(np.minimum(answers.on(kind, keys), before[-1]))
    return times, before


def gather_blocks(docs: DataFrame) -> DataFrame:
    """block, rows: documents (doc_id, held_out, text) by BLOCK_BYTES, compressed."""

    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, parts[0].schema, options=options) as stream:
            stream.write_table(pa.Table.from_batches(parts).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), pa.array([sink.getvalue().to_pybytes()])],
            ["block", "rows"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in parts:
            if part.num_rows:
                waiting.append(part)
                size += part.nbytes
            if size >= BLOCK_BYTES:
                yield block(waiting)
                waiting, size = [], 0
        if waiting:
            yield block(waiting)

    return docs.mapInArrow(batches, "block bigint, rows binary")


def ask_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """Packs that ask how often training texts hold each block's sequences and letters."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for name, data in zip(part["block"].to_pylist(), part["rows"]):
                block = Block(data.as_py(), bits)
                for kind, keys in zip(WORDS, block.steps):
                    keys, of = distinct_keys(keys)
                    n = np.bincount(of[block.trained], minlength=len(keys)).astype(np.int64)
                    yield from _rows(list(asked(kind, name, bits, keys, n))).to_batches()
                n = np.bincount(block.word[block.trained] + 1, minlength=len(block.words) + 1)
                keys, rows = letters(pa.concat_arrays([pa.array([END], block.words.type), block.words]))
                keys, of = distinct_keys(keys.astype(np.uint64) << np.uint64(32))
                keys, n = keys >> np.uint64(32), np.bincount(of, n[rows], len(keys)).astype(np.int64)
                yield from _rows([(LETTERS, name % (1 << bits), name,
                                   packed(keys, n))]).to_batches()
                pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(batches, PACK)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts, by the tree and by word counts alone.

    docs has doc_id and text; held_out says which rows are not learned from.
    A null text counts as empty, and a null held_out as false. A-Z count as
    a-z; ASCII white space separates words. Columns: doc_id, held_out,
    n_tokens (words and the end), n_known (those met in training),
    train_tokens, base_score (by counts, all new words being one outcome) and
    score (by the tree, new words spelt out). A row that repeats another one
    counts like any other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(size // RANGE_BYTES).bit_length()
    blocks = written(gather_blocks(text_rows(
        docs, F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text")), "text_blocks")
    counts = written(add_up(ask_counts(blocks, bits), bits), "sequence_counts")
    of_corpus = counts.where("block is null")
    number = lambda at: F.conv(F.hex(F.substring("data", at, 8)), 16, 10).cast("bigint")
    total, distinct = (n or 0 for n in of_corpus.where(F.col("kind") == WORDS[0]).agg(
        F.sum(number(1)), F.sum(number(9))).first())
    texts = docs.where(~F.coalesce(held_out, F.lit(False))).count()
    tree = docs.sparkSession.sparkContext.broadcast(
        grow(count_steps(of_corpus.where(F.col("kind") == LETTERS))))
    counts = counts.where("block is not null")

    def ask_contexts(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(group["rows"][0].as_py(), bits)
        times, before = counted(block, Answers(answers), texts)
        expected = times[0] / max(total, 1), times[1] / np.maximum(before[0], 1)
        asks = []
        for kind, context, n, now, usual in zip(CONTEXTS, block.contexts, before, times[1:], expected):
            keys, of = distinct_keys(context[n > 1])
            again = block.trained & (now > 1)
            of, n, now = of[again[n > 1]], n[again], now[again]
            gain = np.log((now - DISCOUNT) / n / usual[again]) - STEP_COST / now
            sums = [rounded(np.bincount(of, v / n, len(keys)), octets) for v, octets in (
                (1 - DISCOUNT / now, 1), (np.ones(len(n)), 1), (gain, 2))]
            asks += asked(kind, group["block"][0].as_py(), bits, keys, *sums)
        return _rows(asks)

    by_block = lambda rows: blocks.groupBy("block").cogroup(rows.groupBy("block"))
    contexts = written(add_up(by_block(counts).applyInArrow(ask_contexts, PACK), bits), "contexts")
    whole = total + SMOOTH * (distinct + 1)
    free = DISCOUNT * distinct / total if total else 1.0

    def score_block(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(group["rows"][0].as_py(), bits)
        answers = Answers(answers)
        times, before = counted(block, answers, texts)
        known = times[0] > 0
        p = np.where(known, (times[0] - DISCOUNT) / max(total, 1), free)
        for kind, context, n, now in zip(CONTEXTS, block.contexts, before, times[1:]):
            left = np.full(len(n), 2.0)
            left[n > 1] = answers.on(kind, context[n > 1])
            share = np.where(now > 1, now - DISCOUNT, 0) / np.maximum(n, 1)
            p = np.where(left <= 1, share + left * p, p)
        score, new = np.log10(p), np.unique(block.word[~known])
        keys, rows = letters(pa.array([block.words[w].as_py() if w >= 0 else END for w in new], pa.string()))
        spelt = np.bincount(rows, np.log10(probability(tree.value, keys)), len(new))
        score[~known] += spelt[np.searchsorted(new, block.word[~known])]
        summed = lambda values: np.bincount(block.of, values, len(block.sizes))
        return pa.table({
            "doc_id": block.doc_id, "held_out": pa.array(block.held_out),
            "n_tokens": pa.array(block.sizes), "n_known": pa.array(summed(known).astype(np.int64)),
            "train_tokens": pa.array(np.full(len(block.sizes), total)),
            "base_score": pa.array(summed(np.log10((times[0] + SMOOTH) / whole))),
            "score": pa.array(summed(score))})

    return by_block(counts.unionByName(contexts)).applyInArrow(
        score_block, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double")
