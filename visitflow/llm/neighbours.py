"""Nearest neighbours by inner product, from a navigable graph per shard.

Each shard holds up to some 65,000 distinct vectors and a hierarchical navigable
small-world graph over them: level 0 links all vectors, each level above a
random sixteenth of the one below. Links are found within small groups of near
vectors, which several random trees form anew, so that a graph's cost grows with
its vectors and not with their pairs. Blocks of queries meet every shard, and
the shards' answers are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.frames import settled

#: Distinct vectors in a shard, at most on average. A search takes little longer in
#: a large graph than in a small one, so few large shards cost least.
SHARD_VECTORS = 65_536

#: Most vectors that are all compared with each other to find links.
GROUP_VECTORS = 1600

#: Trees that divide a larger level into such groups, and the links from each.
TREES, TREE_LINKS = 8, 12

#: Queries searched together.
BLOCK_QUERIES = 512

#: Links of a vector on the upper levels; level 0 has twice as many.
LINKS = 16

#: Nearest vectors from which links are chosen.
CANDIDATES = 64

#: Best vectors that a search keeps as it moves on.
BEAM = 200

GRAPH = "size int, shard bigint, vectors binary, ids array<array<bigint>>, levels array<int>, widths array<int>, links binary"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def level_links(vectors: np.ndarray, width: int) -> np.ndarray:
    """For each vector the rows it links to, width of them, -1 where there are fewer.

    Links go to near vectors, leaving out those nearer to one already linked,
    so that they lead in different directions; each is then made both ways.
    """
    n = len(vectors)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    count = min(CANDIDATES, n - 1)
    links = np.full((n, width), -1, np.int32)
    if count < 1:
        return links
    found = np.argpartition(-near, count - 1, axis=1)[:, :count]
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
    used, rows, half = np.zeros(n, np.int64), np.arange(n), max(width // 2, 1)
    for candidate in found.T:
        others = near[candidate[:, None], links[:, :half]]
        others[links[:, :half] < 0] = -np.inf
        take = (used < half) & (near[rows, candidate] > others.max(axis=1))
        links[rows[take], used[take]] = candidate[take]
        used += take
    source, target = np.repeat(rows, width), links.ravel()
    both = np.unique(np.concatenate([np.column_stack([source, target])[target >= 0],
                                     np.column_stack([target, source])[target >= 0]]), axis=0)
    order = np.lexsort([-near[both[:, 0], both[:, 1]], both[:, 0]])
    source, target = both[order].T
    place = np.arange(len(source)) - np.searchsorted(source, source)
    kept = place < width
    links[:] = -1
    links[source[kept], place[kept]] = target[kept]
    return links


def near_groups(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Rows in groups of equal size, halved again and again along random directions."""
    groups = [np.arange(len(vectors))]
    while len(groups[-1]) > GROUP_VECTORS:
        halves = []
        for rows in groups:
            one, other = vectors[rng.choice(rows, 2, replace=False)]
            half = len(rows) // 2
            order = np.argpartition(vectors[rows] @ (one - other), half)
            halves += [rows[order[:half]], rows[order[half:]]]
        groups = halves
    return groups


def graph_links(vectors: np.ndarray, width: int) -> np.ndarray:
    """level_links() of a small level; of a larger one, those in the groups of all trees."""
    if len(vectors) <= GROUP_VECTORS:
        return level_links(vectors, width)
    rng = np.random.default_rng(len(vectors))
    links = np.full((len(vectors), TREES * TREE_LINKS), -1, np.int32)
    for tree in range(TREES):
        for rows in near_groups(vectors, rng):
            found = level_links(vectors[rows], TREE_LINKS)
            links[rows, tree * TREE_LINKS:(tree + 1) * TREE_LINKS] = np.where(found < 0, -1, rows[found])
    links.sort(axis=1)
    links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
    links.sort(axis=1)
    return links[:, (links >= 0).any(axis=0)]


def level_vectors(vectors: np.ndarray) -> np.ndarray:
    """vectors with one more component that gives all the same length.

    Then the largest inner product also means the smallest distance.
    """
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    more = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.column_stack([vectors, more]).astype(np.float32)


def build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a shard's vectors, their ids and the graph's flat links."""
    rows = rows.sort_values("order")  # the levels are the first rows, in a random order
    vectors = np.stack(rows["embedding"].to_list()).astype(np.float32)
    sizes = [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(sizes[-1] // LINKS)
    level = level_vectors(vectors)
    links = [graph_links(level[:n], LINKS * (1 if i else 2)) for i, n in enumerate(sizes)]
    return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]],
                         "vectors": [vectors.tobytes()], "ids": [[list(i) for i in rows["ids"]]],
                         "levels": [sizes], "widths": [[found.shape[1] for found in links]],
                         "links": [b"".join(found.tobytes() for found in links)]})


def search_level(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray,
                 start: np.ndarray, beam: int) -> np.ndarray:
    """The best rows found for each query, best first; -1 where there are fewer.

    start has distinct rows for each query, and -1 where there are fewer.

    All queries move at once: each visits the links of the best row that it
    has not left yet, until its beam holds none.
    """
    n = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # for links of -1
    seen[n[:, None], start] = True
    width = max(beam, start.shape[1])
    best = np.full((len(queries), width), -1, np.int32)
    best[:, :start.shape[1]] = start
    score = np.full(best.shape, -np.inf, np.float32)
    score[:, :start.shape[1]] = np.where(
        start < 0, -np.inf, np.einsum("qsd,qd->qs", vectors[start], queries))
    left = best < 0
    while len(active := n[~left[n].all(axis=1)]):
        n = active
        at = np.where(left[n], -np.inf, score[n]).argmax(axis=1)
        left[n, at] = True
        new = links[best[n, at]]
        fresh = ~seen[n[:, None], new]
        seen[n[:, None], new] = True
        near = np.where(fresh, np.einsum("qsd,qd->qs", vectors[new], queries[n]), -np.inf)
        every = np.concatenate([score[n], near], axis=1)
        top = np.argpartition(-every, width - 1, axis=1)[:, :width]
        score[n] = np.take_along_axis(every, top, 1)
        best[n] = np.take_along_axis(np.concatenate([best[n], new], axis=1), top, 1)
        left[n] = np.take_along_axis(np.concatenate([left[n], ~fresh], axis=1), top, 1)
    order = np.argsort(-score, axis=1)
    return np.where(np.take_along_axis(score, order, 1) > -np.inf,
                    np.take_along_axis(best, order, 1), -1)


def search_shard(graph: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest that a shard's graph gives for each query: query_id, vec_id, score."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    if graph.empty or queries.empty:
        return empty
    shard, asked = graph.iloc[0], np.stack(queries["embedding"].to_list())
    vectors = np.frombuffer(shard["vectors"], np.float32).reshape(-1, asked.shape[1])
    links, sizes, widths = np.frombuffer(shard["links"], np.int32), shard["levels"], shard["widths"]
    ends = np.cumsum([n * w for n, w in zip(sizes, widths)])
    wanted = asked.astype(np.float32)
    start = np.tile(np.arange(sizes[-1]), (len(asked), 1))
    for level in range(len(sizes) - 1, -1, -1):
        n, width = sizes[level], widths[level]
        found = search_level(vectors[:n], links[ends[level] - n * width:ends[level]].reshape(n, width),
                             wanted, start, 4 if level else max(BEAM, 2 * k))
        start = found[:, :4]
    out = []
    for query_id, query, rows in zip(queries["query_id"], asked.astype(np.float64), found):
        rows = rows[rows >= 0]
        scores = vectors[rows].astype(np.float64) @ query
        pairs = [(-s, i) for r, s in zip(rows, scores) for i in shard["ids"][r] if i != query_id]
        out += [(query_id, i, -s) for s, i in sorted(pairs)[:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]) if out else empty


def _each(count: int) -> Column:
    """A row for each number below count, of the type that pmod() gives."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Nearest means the largest inner
    product, ties going to the smaller vec_id; score is that product in double
    precision. A row is no neighbour of its own id. Rows without an id and
    vectors that are null, zero or not finite take no part; vectors of other
    lengths than the query's are not compared with it. The search is
    approximate: it may miss some of the nearest.

    Equal vectors are one node of a graph. It carries their k + 1 smallest
    ids, which are all that a result can need.
    """
    rows = (vectors.select("vec_id", "embedding")
            .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = settled(
        rows.distinct().withColumn("turn", F.row_number().over(same)).where(F.col("turn") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("order", F.xxhash64("embedding")).withColumn("size", F.size("embedding")))
    shards = nodes.count() // SHARD_VECTORS + 1
    graphs = settled(nodes.withColumn("shard", F.pmod("order", F.lit(shards)))
                     .groupBy("size", "shard").applyInPandas(build_shard, GRAPH))
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding")
             .where(F.col("query_id").isNotNull() & usable(F.col("embedding"))).distinct())
    blocks = asked.count() // BLOCK_QUERIES + 1
    asked = (asked.withColumn("size", F.size("embedding"))
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
             .withColumn("shard", _each(shards)))
    graphs = graphs.withColumn("block", _each(blocks))
    key = ["size", "shard", "block"]
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        lambda graph, block: search_shard(graph, block, k),
        "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
