"""Aligned tokens against whole texts cut by both tokenizers."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from visitflow.llm import alignment

TEXTS = [
    "Hello world, it's a test.\nNew line  with two spaces", None, "", " ", "  ", "a ", " a", "a\n b \n\n  c\t d ",
    "x \t\n y", "Ünïcode straße 漢字 🙂 é", "a▁b", "<|endoftext|> <s> </s> <unk>", "  nbsp  x",
    "don't can't we'll ... !!!", "1234567890 3.14", "word " * 3000, "a" * 5000, "\r\n\r\n", "x\x00y", "Hello world",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_tokens(text: str, paths) -> tuple[list, list]:
    """Ids and ends of both, from the whole text at once."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    a.decoder = ByteLevel()
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    whole = (" " + text).encode()
    offsets = {i: c for i, c in alignment.BYTE_OF.items()}
    a_parts = [bytes(offsets[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
               b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
        return [], []
    return (list(zip(a_ids, accumulate(map(len, a_parts)))), list(zip(b_ids, accumulate(map(len, b_parts)))))


def test_groups_and_links_equal_those_of_whole_texts(spark, paths):
    plain = [plain_tokens(t or "", paths) for t in TEXTS]
    links = [[(i, j) for i, at in a for j, to in b if at == to] if len(a) < 4000 else
             [(i, dict((to, j) for j, to in b)[at]) for i, at in a if at in {to for _, to in b}] for a, b in plain]
    counts = Counter(link for row in links for link in row)
    most = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    expected = []
    for (a, b), row in zip(plain, links):
        cuts = sorted({at for _, at in a} & {at for _, at in b})
        groups = [",".join(str(i) for i, at in a if lo < at <= hi) + "|" + ",".join(str(i) for i, at in b if lo < at <= hi)
                  for lo, hi in zip([0, *cuts], cuts)] if len(cuts) < 2000 else None
        digest = None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((len(a), len(b), len(cuts), len(row), sum(counts[x] == most[x[1]] for x in row),
                         sum(counts[x] for x in row), digest))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, links int")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths).collect()}
    for i, row in enumerate(expected):
        assert found[i][:6] == row[:6], TEXTS[i]
        assert row[6] is None or found[i][6] == row[6], TEXTS[i]
    assert sum(1 for r in expected if r[0]) >= 14
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_empty_tokens_end_with_their_neighbours():
    a, b = [2, 2, 5], [1, 2, 2, 5]  # the second of a and the third of b are empty
    assert alignment.token_groups(a, b) == ([2, 5], [2, 3], [3, 4])
    assert alignment.group_links(a, b, 2, 3) == [(0, 1), (0, 2), (1, 1), (1, 2)]
    assert alignment.group_links(a, b, 3, 4) == [(2, 3)]
