"""Near duplicates, repeated passages and recurring lines against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from visitflow.llm import components, repeats, simhash, templates

DOCS = "doc_id bigint, text string, mark string"


def sentence(rng: random.Random, words: int) -> str:
    """Made-up words."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def plain_fingerprint(text: str | None) -> int:
    words = [w.lower() for w in (text or "").split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_groups_equal_those_of_all_pairs(spark, bits):
    rng = random.Random(bits)
    base = [sentence(rng, 400) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", *base, *base[:2]]
    for text in base * 6:
        words = text.split()
        words[rng.randrange(400)] = "edited"
        texts.append(" ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    marks = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in marks}
    for _ in rows:  # the smallest id spreads over links until nothing changes
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= bits) for i in marks}
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS), 3, bits).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == marks
    assert {r.doc_id: r.component_id for r in found} == group


def test_one_row_of_a_group_stays_with_all_columns(spark):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "y"), (2, "a b c d", "y"), (3, "other words here", "z"),
            (None, "a b c d", "n")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "mark"]
    assert sorted(r.mark for r in kept.collect()) == ["n", "x", "z"]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(40)}}


def plain_removal(texts: list[bytes]) -> list[bytes]:
    size = repeats.LENGTH
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for text in texts:
        gone = {j for i in range(len(text) - size + 1) if seen[text[i:i + size]] > 1
                for j in range(i, i + size)}
        out.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return out


@pytest.mark.parametrize("kinds", [1, 2000])
def test_repeated_passages_go_wherever_they_are(spark, monkeypatch, kinds):
    monkeypatch.setattr(repeats, "KINDS", kinds)  # 1: all buckets are refined by a shuffle
    rng = random.Random(5)
    shared, near = sentence(rng, 150), sentence(rng, 90)
    texts = [None, "", "short", "ab" * 450, shared, shared, near[:399] + "é", near[:400] + "x",
             *(sentence(rng, 30) + shared[i * 9:600 + i * 5] + sentence(rng, 30) for i in range(8)),
             near[3:405] + sentence(rng, 9) + near[:410]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, "", "x")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    expected = plain_removal([(t or "").encode() for _, t, _ in rows])
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(
        (row[0], kept) for row, kept in zip(rows, expected))


def test_lines_of_one_template_go_and_copied_texts_stay(spark):
    rng = random.Random(3)
    copied = "\n".join(sentence(rng, 12) for _ in range(5))
    rows = [(i, f"{sentence(rng, 20)}\nPage {i} of 99 printed by user{i} today\n\n{sentence(rng, 20)}", "x")
            for i in range(20)]
    rows += [(100 + i, copied, "copy") for i in range(30)] + [(200, None, "x"), (201, "", "x"), (None, "a\nb", "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.char_length("text"))
    kept = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    for doc_id, text, mark in rows:
        lines = text.split("\n") if text is not None else None
        expected = "\n".join([lines[0], *lines[2:]]) if doc_id is not None and doc_id < 20 else text
        assert kept[doc_id].text == expected and kept[doc_id].mark == mark
        assert kept[doc_id].n_chars == (None if text is None else len(expected))


def test_a_widespread_line_goes_though_texts_share_their_words(spark):
    rng = random.Random(4)
    words = sentence(rng, 60).split()  # one small language
    prose = lambda n: " ".join(rng.choices(words, k=n))
    own = {i: prose(80) for i in range(150)}
    rows = [(i, f"{text}\nShare this page\nShare this story\nShare this picture", "x") for i, text in own.items()]
    copied = [prose(40) for _ in range(6)]
    for i in range(200, 260):  # copies, each with a word changed
        lines = [line.split() for line in copied]
        lines[i % 6][rng.randrange(5, 40)] = f"edit{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "copy"))
    kept = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {i: own.get(i, text) for i, text, _ in rows}


def test_all_templates_of_a_leaf_go(spark, monkeypatch):
    monkeypatch.setattr(templates, "FIRST_MODELS", 2)  # several passes
    rng = random.Random(8)
    ends = [sentence(rng, 6) for _ in range(5)]
    own = {i: sentence(rng, 40) for i in range(75)}
    rows = [(i, f"{text}\nRead more about {sentence(rng, 1)} {ends[i % 5]}", "x") for i, text in own.items()]
    rare = f"Read more about {sentence(rng, 7)}"
    rows.append((100, rare, "x"))
    kept = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {**own, 100: rare}


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, simhash.drop_near_duplicates, repeats.remove_repeats,
    templates.drop_recurring_lines])
def test_empty_tables_give_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
