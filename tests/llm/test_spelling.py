"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from visitflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), counts[w], len(near[w]), counts.get(forms.get(w))) for w in counts}


def made_up_counts(rng: random.Random) -> dict[str, int]:
    """Words over few letters, with misspellings of misspellings."""
    words = {"".join(rng.choices("abéth", k=rng.randint(7, 10))) for _ in range(120)}
    words |= {"a" * 7, "a" * 8, "a" * 9, "abababab", "babababa", "ababababa"}
    for word in sorted(words):
        for _ in range(6):
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + "x" + word[i:], word[:i] + "ÿ" + word[i + 1:]])
            words.add(word)
    return {w: rng.choice([2, 3, 20, 31, 200, 2500]) for w in words if len(w) >= 7}


def test_variants_equal_those_of_all_pairs(spark):
    counts = made_up_counts(random.Random(2))
    rows = [(w, 1) for w in counts] + [(w, n - 1) for w, n in counts.items()]
    rows += [("onceonly", 1), ("short", 50), (None, 9)]
    found = spelling.group_spellings(spark.createDataFrame(rows, "word string, n bigint")).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(counts)
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling.group_spellings(empty).count() == 0


def test_near_words_share_a_key_whatever_is_frequent():
    rng = random.Random(4)
    for _ in range(20):
        words = list(made_up_counts(rng))[:250]
        grams = Counter(w[i:i + n] for w in words for n in (3, 4) for i in range(len(w)))
        frequent = {g: n for g, n in grams.items() if rng.random() < 0.5}
        keys = {w: set(spelling.index_keys(w, frequent)) for w in words}
        assert all(keys[a] & keys[b] for a in words for b in words if one_edit(a, b))


def test_words_of_texts(spark):
    texts = [("Straßen-STRASSEN ÀRBOLES àrboles",), ("strassen, sedentary sedentary",), (None,), ("",)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string")).collect()
    assert {r.word: r.n for r in found} == {
        "straßen": 1, "strassen": 2, "Àrboles": 1, "àrboles": 1, "sedentary": 2}
