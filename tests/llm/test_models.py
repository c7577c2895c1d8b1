"""Nearest neighbours, text scores and digests against plain versions."""

from __future__ import annotations

import hashlib
import functools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from visitflow.llm import digests, neighbours, suffix_tree


def test_neighbours_find_most_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [math.nan] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 == 0"), 10).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        best = sorted((-scores[query, i], i) for i in range(1500) if i != query)[:10]
        hits += len({i for _, i in best} & set(part.vec_id))
        assert list(part["rank"]) == list(range(1, 11)) and query not in set(part.vec_id)
        assert np.allclose(part.score, scores[query, part.vec_id.astype(int)])
        assert list(zip(-part.score, part.vec_id)) == sorted(zip(-part.score, part.vec_id))
    assert found.query_id.nunique() == 75 and hits >= 0.9 * 750
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_of_a_small_shard_are_distinct(spark):
    vectors = np.random.default_rng(3).normal(size=(40, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table).toPandas()
    assert (found.groupby("query_id").vec_id.nunique() == 20).all()


def test_large_graphs_are_built_from_small_groups(monkeypatch):
    compared, links = [], neighbours.level_links
    monkeypatch.setattr(neighbours, "level_links", lambda v, width: compared.append(len(v)) or links(v, width))
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(9000, 32)).astype(np.float32)
    graph = neighbours.build_shard(pd.DataFrame({
        "order": rng.permutation(9000), "embedding": list(vectors), "ids": [[i] for i in range(9000)],
        "size": 32, "shard": 0}))
    assert max(compared) <= 1600
    asked = pd.DataFrame({"query_id": range(100), "embedding": list(vectors[:100])})
    found = neighbours.search_shard(graph, asked, 20)
    scores = vectors[:100].astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :20]
    hits = [len(set(part.vec_id) & set(best[query])) for query, part in found.groupby("query_id")]
    assert len(hits) == 100 and sum(hits) >= 0.95 * 2000
    assert found.groupby("query_id").vec_id.nunique().eq(20).all()


def plain_scores(trained, texts):
    """Scores of texts of known words, one sequence at a time."""
    sequences = lambda words: [(a, b, c) for a, b, c in zip(["<", "<", *words], ["<", *words], words)]
    met = [s for words in trained for s in sequences(words)]
    times = Counter(s[k:] for s in met for k in range(3))
    before = Counter(s[k:2] for s in met for k in range(2))
    followers = {}
    for s in times:
        followers.setdefault(s[:-1], []).append(s)
    total = len(met)

    steps, distinct = Counter(), len({s[2] for s in met})
    for (word,), n in ((s, n) for s, n in times.items() if len(s) == 1):
        for key in suffix_tree.letters(pa.array([(word or b"").decode()]))[0]:
            steps[int(key)] += n
    counts = {}
    for length in range(suffix_tree.DEPTH + 1):
        short = Counter()
        for key, n in steps.items():
            short[key & ((1 << 8 * (length + 1)) - 1)] += n
        counts[length] = np.array(list(short)), np.array(list(short.values()))
    levels = suffix_tree.grow(counts)

    @functools.cache
    def spelt(word):
        keys = suffix_tree.letters(pa.array([(word or b"").decode()]))[0]
        return math.prod(suffix_tree.probability(levels, keys))

    @functools.cache
    def left(context):
        often = [s for s in followers.get(context, []) if times[s] > 1]
        n = before[context]
        if n < 2:
            return None
        rest = max(1 - sum(times[s] - 0.75 for s in often) / n, 1e-6)
        usual = lambda s: times[s[1:]] / (before[s[1:-1]] if len(s) > 2 else total)
        gain = sum(times[s] * math.log((times[s] - 0.75) / n / usual(s)) for s in often)
        gain += (n - sum(times[s] for s in often)) * math.log(rest) - suffix_tree.STEP_COST * len(often)
        return rest if gain / n >= suffix_tree.MIN_DIVERGENCE else None

    def score(s):
        known = times[s[2:]]
        p = (known - 0.75) / total if known else 0.75 * distinct / total
        for k in (1, 0):
            if (rest := left(s[k:2])) is not None:
                p = (times[s[k:]] - 0.75 if times[s[k:]] > 1 else 0) / before[s[k:2]] + rest * p
        return math.log10(p if known else p * spelt(s[2]))

    return [sum(map(score, sequences(words))) for words in texts]


def test_order_of_words_counts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    passages = [rng.choices(words, k=12) for _ in range(40)]
    texts = [[w for p in rng.choices(passages, k=6) for w in p] for _ in range(200)]
    mixed = [rng.sample(t, len(t)) for t in texts[:40]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts + mixed)],
                                 "doc_id bigint, text string")
    held_out = (F.col("doc_id") < 40) | (F.col("doc_id") >= 200)
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, held_out).collect()}
    assert all(found[i].score > found[200 + i].score + 20 for i in range(40))
    assert all(found[i].score > found[i].base_score + 20 for i in range(40))
    assert all(math.isclose(found[i].base_score, found[200 + i].base_score) for i in range(40))


def test_sequences_that_share_a_hash(spark):
    texts = [f"{numbers} and and and and" for numbers in ("1315 of 3933", "1474 of 5407", "2 of 3")]
    first, last = (suffix_tree.word_hashes(pa.array([t.split()[i] for t in texts])) for i in (0, 2))
    middle = suffix_tree.word_hashes(pa.array(["of"] * 3))
    keys = suffix_tree.paired(suffix_tree.paired(first, middle), last) >> np.uint64(64 - suffix_tree.HASH_BITS)
    assert keys[0] == keys[1] != keys[2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.lit(False)).collect()}
    assert [found[i].n_known for i in range(3)] == [8, 8, 8]
    assert math.isclose(found[0].score, found[2].score) and math.isclose(found[1].score, found[2].score)


def test_scores_by_counts_and_by_the_tree(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices(["ta", "ri", "no", "sel"], k=rng.randint(1, 7))) for _ in range(5000)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(5000)], k=60)) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", "É x Tari\ttari"]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    count = Counter(w for i, words in tokens.items() if i % 10 for w in words)
    whole = sum(count.values()) + 0.1 * (len(count) + 1)
    for i, words in tokens.items():
        row = found[i]
        assert row.held_out == (i % 10 == 0) and row.n_tokens == len(words)
        assert row.n_known == sum(w in count for w in words) and row.train_tokens == sum(count.values())
        assert math.isclose(row.base_score, sum(math.log10((count[w] + 0.1) / whole) for w in words))
    plain = plain_scores([tokens[i] for i, _ in rows if i % 10], [tokens[i] for i, _ in rows])
    for (i, _), score in zip(rows, plain):
        assert math.isclose(found[i].score, score, rel_tol=1e-4)
    assert suffix_tree.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_tree_gives_probabilities():
    keys, rows = suffix_tree.letters(pa.array(["ab", "abc", "", "b"]))
    assert np.bincount(rows).tolist() == [3, 4, 1, 2]
    steps = {}
    for length in range(suffix_tree.DEPTH + 1):
        found, n = np.unique(keys & ((1 << 8 * (length + 1)) - 1), return_counts=True)
        steps[length] = found, n * 50
    levels = suffix_tree.grow(steps)
    for context in (b"    a", b"   ab", b"zzzzz"):
        every = int.from_bytes(context, "big") << 8 | np.arange(256)
        assert 0.9 < suffix_tree.probability(levels, every).sum() <= 1 + 1e-9


def test_entropy_levels_equal_those_of_each_window():
    octets = np.random.default_rng(2).integers(0, 9, 500).astype(np.uint8)
    for at, level in enumerate(digests.entropy_levels(octets)):
        share = np.bincount(octets[at:at + 64]) / 64
        entropy = -sum(p * math.log2(p) for p in share if p)
        assert abs(level - entropy * 1023 / 6) <= 0.51


def test_digests_tell_edited_from_other_texts(spark, monkeypatch):
    monkeypatch.setattr(digests, "RUN_DOCUMENTS", 7)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdefghijklmnop é", k=3000)) for _ in range(40)] + [None, "", "short", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in digests.compare_neighbours(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if i in range(1, 40):
            assert found[i].near_edited > 0.3 > found[i].near_next
    assert found[42].fingerprint == found[43].fingerprint and found[43].near_next == 1
    assert digests.compare_neighbours(docs.limit(0)).count() == 0
    assert digests.compare_neighbours(docs.limit(1)).first().near_next == 1
