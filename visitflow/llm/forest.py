"""Near duplicates by word shingles, found in an LSH forest.

A document's signature holds the least hash of its shingles under many hash
functions. The forest sorts the documents by their signatures several times,
each order starting at another value. Documents that agree in the first values
of an order stand next to each other there, and the more so the more they
agree. Candidates are the documents around each one: those that share its
first DEPTH values, or more where so many do that the region is dense. There
each one is also compared with the region's most typical document.

Near copies that fall just short of the limit are candidates in great numbers.
Parities tell most of them apart: a bit for each of some places, set if an odd
number of a document's shingles falls there. Two documents differ in no more
places than there are shingles that only one of them has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.frames import settled, text_rows, text_slices, written

#: Orders, and values that documents must share at the start of one. Two
#: documents of similarity 0.8 miss each other in all orders once in 300,000.
ORDERS, DEPTH = 24, 4

#: Values of a signature, a byte each.
VALUES = ORDERS * DEPTH

#: Documents that share the start of an order before more values are asked for,
#: in the first search and in the one between the groups that it finds.
DENSE, DENSE_APART = 64, 1024

#: Documents of a region from which it has a centre.
CENTRED = 16

#: Equal values that candidates need. At a similarity of 0.8 fewer are met once
#: in 50,000 pairs.
AGREEING = 59

#: Places of a parity, a bit each; a power of two.
PLACES = 1024

#: Multipliers of the hash functions, odd.
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)

MIX = np.uint64(0x9E3779B97F4A7C15)


#: Tells the rows of a table apart, but for those that repeat.
ROW_KEY = "xxhash64(doc_id, text)"


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of a text's distinct shingles, sorted.

    A-Z count as a-z, and words are what ASCII white space separates. Fewer
    words than a shingle has are one shingle; none have none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.zeros(len(hashes) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of VALUES bytes for each set, none of which is empty."""
    whole = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.column_stack([np.minimum.reduceat(whole * factor, starts) for factor in FACTORS]).astype(np.uint8)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """A row of PLACES bits for each set: whether an odd number of its hashes falls there."""
    place = (np.concatenate(sets) >> np.uint64(65 - PLACES.bit_length())).astype(np.int64)
    found = np.zeros((len(sets), PLACES // 8), np.uint8)
    octet = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * (PLACES // 8) + place // 8
    np.bitwise_xor.at(found.reshape(-1), octet, (1 << place % 8).astype(np.uint8))
    return found


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, row_key, n_shingles, key (the same for equal sets), signature, parity.

    row_key tells rows apart; key, signature and parity are null for empty sets.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last in text_slices(part["text"], 1 << 20):
                sets = [shingles(t.as_py(), words) for t in part["text"][first:last]]
                some = [s for s in sets if len(s)]
                signed = iter(signatures(some) if some else [])
                odd = iter(parities(some) if some else [])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"][first:last], part["row_key"][first:last],
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None
                              for s in sets], pa.int64()),
                    pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(odd).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "row_key", "n_shingles", "key", "signature", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_rows(docs, "doc_id", "text", F.expr(ROW_KEY).alias("row_key")).mapInArrow(
        batches, f"doc_id {kind}, row_key bigint, n_shingles bigint, key bigint, signature binary, parity binary")


class Order:
    """The rows of one sorted order of signatures, divided into regions.

    Regions share DEPTH values; those of more than dense rows fall apart into
    regions that share one more, and so on. centre is the most typical row of
    the dense regions that a row was in and of all rows that share DEPTH values
    with it, if they are CENTRED or more: the one it agrees with most, -1 if
    there is none.
    """

    def __init__(self, values: np.ndarray, dense: int):
        same = np.logical_and.accumulate(values[1:] == values[:-1], axis=1).sum(axis=1)
        shared = np.append(-1, same)  # values in common with the row before
        needed = np.full(len(values), DEPTH)
        self.values, self.dense = values, dense
        self.centre, agreeing = np.full(len(values), -1), np.zeros(len(values), np.int64)
        first = True
        while True:
            starts = np.flatnonzero(shared < needed)
            sizes = np.diff(np.append(starts, len(values)))
            large = (sizes > dense) & (needed[starts] < values.shape[1])
            self.end, self.size = np.repeat(starts + sizes, sizes), np.repeat(sizes, sizes)
            centred = sizes >= CENTRED if first else large
            for start, size in zip(starts[centred], sizes[centred]):
                rows = values[start:start + size]
                usual = [np.bincount(column).argmax() for column in rows.T]
                typical = (rows == np.array(usual)).sum(axis=1).argmax()
                found = (rows == rows[typical]).sum(axis=1)
                better = np.flatnonzero(found > agreeing[start:start + size]) + start
                self.centre[better], agreeing[better] = start + typical, found[better - start]
            if not large.any():
                break
            first = False
            needed += np.repeat(large, sizes)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of all pairs within a region, a step apart at a time.

        In a dense region, whose signatures are all equal, only rows next to
        each other are paired.
        """
        most = np.where(self.size > self.dense, 1, self.dense)
        rows, apart = np.arange(len(self.end)), 1
        while len(rows := rows[(rows + apart < self.end[rows]) & (apart <= most[rows])]):
            yield rows, rows + apart
            apart += 1


def most_apart(sizes: np.ndarray, least: float) -> np.ndarray:
    """In how many places the parities of two sets as similar as least can differ.

    sizes are sums of both sets' sizes. Long texts differ in so many shingles
    that these often share a place. The limit is then the usual number of
    places and six standard deviations.
    """
    shingles_apart = sizes * (1 - least) / (1 + least)
    usual = -np.expm1(-2 * shingles_apart / PLACES) * PLACES / 2
    return np.minimum(shingles_apart + 1e-6, usual + 3 * PLACES ** 0.5)


def _agreeing(rows: pa.Table, order: Order, a: np.ndarray, b: np.ndarray, least: float) -> tuple:
    """The pairs that may be as similar as least, with their numbers of equal values."""
    size = rows["n_shingles"].to_numpy()
    fits = np.minimum(size[a], size[b]) >= least * np.maximum(size[a], size[b])
    a, b = a[fits], b[fits]
    n = (order.values[a] == order.values[b]).sum(axis=1)
    return a[n >= AGREEING], b[n >= AGREEING], n[n >= AGREEING]


def _search(nodes: DataFrame, look: Callable[[pa.Table, Order], pa.RecordBatch], schema: str,
            dense: int) -> DataFrame:
    """What look finds in each stretch of the orders of nodes; no region is cut."""
    turned = F.concat(F.expr(f"substring(signature, at * {DEPTH} + 1)"),
                      F.expr(f"substring(signature, 1, at * {DEPTH})"))
    orders = (nodes.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
              .withColumn("turned", turned).drop("signature"))

    def one_order_each(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cuts = [0, *(np.flatnonzero(np.diff(rows["at"].to_numpy())) + 1), len(rows)]
        for first, last in zip(cuts, cuts[1:]):
            part = rows.slice(first, last - first)
            values = np.frombuffer(b"".join(part["turned"].to_pylist()), np.uint8)
            yield look(part, Order(values.reshape(-1, VALUES), dense))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in parts:
            now = pa.Table.from_batches([part])
            now = pa.concat_tables([rest, now]) if rest is not None else now
            starts = [(a, t[:DEPTH]) for a, t in zip(now["at"].to_pylist(), now["turned"].to_pylist())]
            cut = next((i for i in range(len(starts) - 1, 0, -1) if starts[i - 1] != starts[-1]), 0)
            if cut:  # the last region may go on
                yield from one_order_each(now.slice(0, cut))
            rest = now.slice(cut)
        if rest is not None and rest.num_rows:
            yield from one_order_each(rest)

    return (orders.repartitionByRange("at", "turned").sortWithinPartitions("at", "turned")
            .mapInArrow(batches, schema))


def nearest_candidates(nodes: DataFrame, least: float) -> DataFrame:
    """key, to: the one or two candidates to compare each node with first.

    Each order has one: the centre of a dense region, else the neighbour of a
    smaller key that agrees most, else null. Of these it is the one that agrees
    most, and the smallest, which many nodes of a region have in common and so
    become one group. Nodes without any candidate are left out. nodes has key,
    n_shingles and signature.
    """

    def look(rows: pa.Table, order: Order) -> pa.RecordBatch:
        key = rows["key"].to_numpy()
        seen, best, most = np.zeros(len(key), bool), np.full(len(key), -1), np.zeros(len(key), np.int64)
        for a, b in order.neighbours():
            a, b, n = _agreeing(rows, order, a, b, least)
            seen[a] = seen[b] = True
            for one, other in ((a, b), (b, a)):
                better = (key[other] < key[one]) & (n > most[one])
                best[one[better]], most[one[better]] = other[better], n[better]
        central = np.flatnonzero((order.centre >= 0) & (order.centre != np.arange(len(key))))
        central, to, n = _agreeing(rows, order, central, order.centre[central], least)
        seen[central] = seen[to] = True
        best[central], most[central] = to, n + VALUES  # before all neighbours
        return pa.RecordBatch.from_arrays(
            [pa.array(key[seen]), pa.array(key[best[seen]], mask=best[seen] < 0), pa.array(most[seen])],
            ["key", "to", "agreeing"])

    return (_search(nodes.select("key", "n_shingles", "signature"), look,
                    "key bigint, to bigint, agreeing bigint", DENSE)
            .groupBy("key").agg(F.max(F.struct("agreeing", "to")).alias("most"), F.min("to").alias("smallest"))
            .select("key", F.explode(F.array_distinct(F.array("most.to", "smallest"))).alias("to")))


def candidates_apart(nodes: DataFrame, least: float) -> DataFrame:
    """a, b: neighbours of different groups that may be similar, a being the smaller key.

    nodes has the columns parity and group besides.
    """

    def look(rows: pa.Table, order: Order) -> pa.RecordBatch:
        key, group, size = (rows[c].to_numpy() for c in ("key", "group", "n_shingles"))
        parity = np.frombuffer(b"".join(rows["parity"].to_pylist()), np.uint64).reshape(len(key), -1)
        found = [np.zeros((2, 0), np.int64)]
        for a, b in order.neighbours() if (group != group[0]).any() else ():
            apart = group[a] != group[b]
            a, b, _ = _agreeing(rows, order, a[apart], b[apart], least)
            near = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1) <= most_apart(size[a] + size[b], least)
            found.append(np.sort([key[a[near]], key[b[near]]], axis=0))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["a", "b"])

    return _search(nodes.select("key", "n_shingles", "signature", "parity", "group"), look,
                   "a bigint, b bigint", DENSE_APART).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar; texts has key and packed."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_up = zstandard.ZstdDecompressor()
        unpacked = lambda octets: shingles(open_up.decompress(octets).decode("utf-8", "surrogatepass"), words)
        last, one = None, None
        for part in parts:
            kept = []
            for a, packed_a, packed_b in zip(part["a"].to_pylist(), part["packed_a"], part["packed_b"]):
                if a != last:
                    last, one = a, unpacked(packed_a.as_py())
                other = unpacked(packed_b.as_py())
                shared = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(
                pa.array(kept, pa.bool_()))

    one = texts.select(F.col("key").alias("key_a"), F.col("packed").alias("packed_a"))
    other = texts.select(F.col("key").alias("key_b"), F.col("packed").alias("packed_b"))
    return (pairs.select("a", "b").join(other, F.col("b") == F.col("key_b"))
            .join(one, F.col("a") == F.col("key_a")).select("a", "b", "packed_a", "packed_b")
            .mapInArrow(batches, "a bigint, b bigint"))


def _packed_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """key, packed: the compressed text of the row that stands for each of the nodes."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for part in parts:
            packed = [press.compress(t.as_py().encode("utf-8", "surrogatepass")) for t in part["text"]]
            yield pa.RecordBatch.from_arrays([part["key"], pa.array(packed, pa.binary())], ["key", "packed"])

    wanted = nodes.select("key", "row_key")
    return (docs.select("text", F.expr(ROW_KEY).alias("of_row")).join(wanted, F.col("of_row") == F.col("row_key"))
            .select("key", "text").mapInArrow(batches, "key bigint, packed binary"))


def similar_links(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """a, b: confirmed links that connect all nodes which are similar.

    First each node is compared with one or two candidates. After that only
    those that are still in different groups are compared, so a large group of
    near copies costs a comparison or a few for each of them.
    """
    nearest = settled(nearest_candidates(nodes, percent / 100))
    some = nodes.join(nearest.select(F.col("key").alias("of_key")), F.col("key") == F.col("of_key"), "left_semi")
    texts = written(_packed_texts(docs, some), "candidate_texts")
    first = settled(confirmed(nearest.where("to is not null").select(F.col("to").alias("a"), F.col("key").alias("b")),
                              texts, words, percent))
    groups = connected_components(first)
    grouped = some.join(groups, F.col("key") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "key"))
    return first.union(confirmed(settled(candidates_apart(grouped, percent / 100)), texts, words, percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that chain up by similar sets of word shingles.

    docs has doc_id and text. Two texts are linked if percent of their
    distinct shingles of that many words, or more, are shared. A text that is
    null or has no words is linked with nothing, not even its like. Returns a
    row per row of docs, repeated ones included: doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept, whether that is
    the row's own. Equal sets are one node of the graph.
    """
    marked = written(sketches(docs, words), "sketches")
    nodes = written(marked.where("key is not null").dropDuplicates(["key"]).drop("doc_id"), "distinct_sets")
    groups = connected_components(similar_links(docs, nodes, words, percent))
    known = (marked.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first_id"))
             .join(groups, F.col("key") == F.col("node"), "left")
             .select(F.col("key").alias("of_key"), "first_id", F.coalesce("component", "key").alias("component")))
    first = known.groupBy(F.col("component").alias("of")).agg(F.min("first_id").alias("component_id"))
    ids = known.join(first, F.col("component") == F.col("of")).select("of_key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return marked.join(ids, F.col("key") == F.col("of_key"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))
