"""Near duplicates by shared word shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from visitflow.llm import forest

DOCS = "doc_id bigint, text string, n_shingles string"


def plain_set(text: str | None, words: int) -> frozenset:
    found = (text or "").lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def plain_groups(rows: list[tuple], words: int, percent: int) -> list[int]:
    sets = [plain_set(r[1], words) for r in rows]
    linked = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    group = [r[0] for r in rows]
    while (now := [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(rows))]) != group:
        group = now
    return group


def edited(rng: random.Random, words: list[str], share: float) -> str:
    return " ".join("changed%d" % rng.randrange(10**6) if rng.random() < share else w for w in words)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "a b c d"]
    for share in (0.005, 0.02, 0.04, 0.06, 0.2):  # around the limit for some copies
        for size in (40, 300):
            base = [word() for _ in range(size)]
            texts += [edited(rng, base, share) for _ in range(25)] + [" ".join(base)] * 2
    passage = [word() for _ in range(150)]  # shared by many texts that are else unlike
    texts += [" ".join(passage + [word() for _ in range(150)]) for _ in range(150)]
    rng.shuffle(texts)
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in forest.near_duplicates(spark.createDataFrame(rows, DOCS), 4, 80).collect()}
    assert [found[r[0]].component_id for r in rows] == plain_groups(rows, 4, 80)
    assert [found[r[0]].n_shingles for r in rows] == [len(plain_set(r[1], 4)) for r in rows]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_a_large_group_of_near_copies_stays_together(spark):
    rng = random.Random(5)
    base = ["w%d" % i for i in range(200)]
    rows = [(i, edited(rng, base, 0.01), "x") for i in range(1500)]
    found = forest.near_duplicates(spark.createDataFrame(rows, DOCS), 4, 80).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(groups) == 1500
    # Whoever is outside the large group must be like nobody in another group.
    sets = [plain_set(r[1], 4) for r in rows]
    outside = [i for i in groups if groups[i] != 0]
    assert len(outside) < 100
    assert not any(100 * len(sets[i] & s) >= 80 * len(sets[i] | s)
                   for i in outside for j, s in enumerate(sets) if groups[j] != groups[i])


def test_near_copies_below_the_limit_are_seldom_compared(spark):
    rng = random.Random(8)
    base = ["w%d" % i for i in range(150)]
    texts = {edited(rng, base, rng.choice([0.01, 0.04, 0.05])) for _ in range(400)}
    rows = [(i, t, "x") for i, t in enumerate(sorted(texts))]
    nodes = forest.sketches(spark.createDataFrame(rows, DOCS), 4).withColumn("group", F.col("key"))
    id_of = {r.key: r.doc_id for r in nodes.collect()}
    found = {tuple(sorted((id_of[r.a], id_of[r.b]))) for r in forest.candidates_apart(nodes, 0.8).collect()}
    sets = [plain_set(r[1], 4) for r in rows]
    alike = {(i, j): len(a & sets[j]) / len(a | sets[j]) for i, a in enumerate(sets) for j in range(i + 1, len(sets))}
    similar = {pair for pair, share in alike.items() if share >= 0.8}
    assert len(similar) > 1000 and similar <= found
    assert len(found) < 1.1 * len(similar)


def test_odd_rows_and_an_empty_table(spark):
    rows = [(2, "a b c d e", "x"), (2, "a b c d e", "x"), (None, "a b c d e", "y"), (None, None, "z"),
            (2, "other words stand here now", "x")]
    found = forest.near_duplicates(spark.createDataFrame(rows, DOCS), 4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found) == [
        ("2", 2, "2", True), ("2", 2, "2", True), ("2", 2, "2", True),
        ("None", 0, "None", True), ("None", 2, "2", False)]
    assert forest.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_neighbours_pair_regions_whole():
    values = np.array(sorted(bytes(r) for r in np.random.default_rng(1).integers(0, 2, (200, 96), np.uint8)))
    values = np.frombuffer(b"".join(v.ljust(96, b"\0") for v in values.tolist()), np.uint8).reshape(-1, 96)
    pairs = {(int(a), int(b)) for x, y in forest.Order(values, 1000).neighbours() for a, b in zip(x, y)}
    starts = [bytes(v[:forest.DEPTH]) for v in values]
    assert pairs == {(i, j) for i in range(200) for j in range(i + 1, 200) if starts[i] == starts[j]}
