"""Aligning the tokens that two tokenizers cut the same text into.

Two token sequences over the same bytes share some of their cuts. Both lists
of ids are cut into groups at the bytes where tokens of both end, and tokens
that end together are linked. How often a pair of ids is linked over the whole
corpus tells which tokens stand for each other.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import text_rows, text_slices, written

#: Words whose alignment one Python worker remembers.
REMEMBERED_WORDS = 400_000

#: Bytes of text whose words are looked up at once.
SLICE_BYTES = 1_000_000

#: Neither tokenizer joins what stands before such a place with what follows.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")

#: How byte-level vocabularies write bytes: visible Latin-1 characters stand
#: for themselves, all others for the characters from 256 on, in order.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in VISIBLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def token_groups(a_ends: Sequence[int], b_ends: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The bytes at which tokens of both end, and how many tokens of either end by then.

    The sequences are given by the bytes at which their tokens end. Tokens
    beyond the last shared end are in no group.
    """
    a_index = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    b_index = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    ends = sorted(a_index.keys() & b_index.keys())
    return ends, [a_index[e] for e in ends], [b_index[e] for e in ends]


def group_links(a_ends: Sequence[int], b_ends: Sequence[int], a_last: int, b_last: int) -> list[tuple[int, int]]:
    """Indexes of the tokens that end together where a group ends; some may be empty."""
    end = a_ends[a_last - 1]
    a = range(a_last - 1, bisect_left(a_ends, end) - 1, -1)
    b = range(b_last - 1, bisect_left(b_ends, end) - 1, -1)
    return [(i, j) for i in reversed(a) for j in reversed(b)]


#: What is known of a word whose bytes a tokenizer does not keep.
LOST = (0, 0, 0, "", b"")


class Aligner:
    """Alignments of words, each worked out once.

    A word begins with the space before it, and both tokenizers end a token
    where it ends, so a text's groups are those of its words in turn.
    """

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(byte_level)
        tokenizer.encode_special_tokens = True
        self.a = tokenizer.encode_batch_fast
        special = tokenizer.get_added_tokens_decoder()
        self.a_bytes = {i: token.encode() if i in special else bytes(BYTE_OF[c] for c in token)
                        for token, i in tokenizer.get_vocab().items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.known: dict[str, tuple | None] = {}

    def align(self, words: list[str]) -> Iterator[tuple]:
        """Sizes, groups as text and links of each word; they are cut together."""
        text = " ".join(words)
        a = self.a([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text) if text else [self.b.piece_to_id("▁")]
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            half = len(words) // 2
            yield from (x for part in (words[:half], words[half:]) for x in self.align(part)) if half else [LOST]
            return
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        ends, a_cuts, b_cuts = token_groups(a_ends, b_ends)
        a_told, b_told = list(map(str, a)), list(map(str, b))
        told = [f"{','.join(a_told[i:k])}|{','.join(b_told[j:m])}"
                for i, k, j, m in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]
        if b"" in a_parts or b"" in b_parts:
            links = [array("q", [a[i] << 32 | b[j] for i, j in group_links(a_ends, b_ends, k, m)]).tobytes()
                     for k, m in zip(a_cuts, b_cuts)]
        else:  # then one token of each ends with a group
            links = [(a[k - 1] << 32 | b[m - 1]).to_bytes(8, "little") for k, m in zip(a_cuts, b_cuts)]
        group_of = dict(zip(ends, range(1, len(ends) + 1)))
        first = 0
        for word_end in accumulate(len(w.encode()) + 1 for w in words):
            last = group_of[word_end]
            yield (a_cuts[last - 1] - (first and a_cuts[first - 1]), b_cuts[last - 1] - (first and b_cuts[first - 1]),
                   last - first, ";".join(told[first:last]), b"".join(links[first:last]))
            first = last

    def learn(self, words: set[str]) -> None:
        """Words without the space before them."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(dict.fromkeys(new))
        plain = [w for w in new if w and not w[0].isspace()]  # others meet white space: see __call__
        for i in range(0, len(plain), 1000):
            self.known.update(zip(plain[i:i + 1000], self.align(plain[i:i + 1000])))

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Numbers of a's tokens, b's tokens and groups; groups as text; links."""
        split = [text.split(" ") if text else [] for text in texts]
        self.learn({w for words in split for w in words})
        for text, words in zip(texts, split):
            found = [self.known[w] for w in words]
            if None in found:  # spaces beside other white space are cut together
                found = [x for part in BEFORE_SPACE.split(" " + text) for x in self.align([part[1:]])]
            n_a, n_b, n_groups, groups, links = zip(*found or [LOST])
            yield (sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)) if all(n_a) else LOST


@functools.lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two vocabularies, with the words that earlier tasks met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Aligner(byte_level, pieces)


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Every text's groups in numbers and as a digest, and its links, packed.

    Columns: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links (the
    linked ids, a's in the upper 32 bits, compressed).
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, align = zstandard.ZstdCompressor(level=1), aligner(byte_level, pieces)
        for part in parts:
            rows = []
            for first, last in text_slices(part["text"], SLICE_BYTES):
                texts = [t or "" for t in part["text"][first:last].to_pylist()]
                for *sizes, groups, links in align(texts):
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    rows.append([*sizes, len(links) // 8, digest, press.compress(links)])
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_rows(docs, "doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, {ALIGNED}, links binary")


def _links(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch, and the row of each."""
    open_up = zstandard.ZstdDecompressor()
    found = [np.frombuffer(open_up.decompress(x.as_py()), np.int64) for x in part["links"]]
    return (np.concatenate([*found, np.zeros(0, np.int64)]),
            np.repeat(np.arange(len(found)), [len(x) for x in found]))


def count_links(aligned: DataFrame) -> DataFrame:
    """link, n: how often each pair of ids is linked in the texts of align_texts()."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            pairs, n = np.unique(_links(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["link", "n"])

    return (aligned.select("links").mapInArrow(batches, "link bigint, n bigint")
            .groupBy("link").agg(F.sum("n").alias("n")))


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every text.

    docs has doc_id and text. byte_level is the file of a byte-level BPE
    tokenizer, pieces that of a SentencePiece model; each text is cut with a
    space before it and without special tokens. Columns: doc_id, n_a and n_b
    (tokens of either), n_groups, n_links, n_best (links whose pair of ids is
    linked at least as often as any other pair with the same id of pieces),
    count_sum (how often the links' pairs are linked, summed), groups_sha256.
    A text that is null or empty, or that a tokenizer does not keep byte for
    byte, has zeros and an empty digest. Rows that repeat count like others.

    Pairs that are ever linked are sent to every task: of two tokens that end
    together one is the end of the other, so they are fewer than the bytes of
    both vocabularies.
    """
    aligned = written(align_texts(docs, byte_level, pieces), "aligned_texts")
    counts = count_links(aligned).orderBy("link").toArrow()
    link, n = (counts[c].to_numpy() for c in ("link", "n"))
    most = np.zeros(int((link & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, link & 0xFFFFFFFF, n)
    shared = docs.sparkSession.sparkContext.broadcast((link, n, n == most[link & 0xFFFFFFFF]))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for part in parts:
            found, row = _links(part)
            at = np.searchsorted(link, found)
            n_best = np.bincount(row[best[at]], minlength=part.num_rows)
            ends = np.append(0, np.cumsum(n[at]))[np.searchsorted(row, np.arange(part.num_rows + 1))]
            yield pa.RecordBatch.from_arrays(
                [*(part[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                 pa.array(n_best, pa.int64()), pa.array(np.diff(ends)), part["groups_sha256"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(
        batches, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "n_best bigint, count_sum bigint, groups_sha256 string")
