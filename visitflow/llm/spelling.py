"""Grouping spelling variants by an index of variable-length grams.

Every word is cut into grams, one from each place. A gram is as short as it
can be: it grows only while the dictionary lists it as frequent. A single
edit changes no more grams of a word than lie over one of its letters. Of the
word's rarest grams one more than that is indexed, so two words one edit apart
always share an indexed gram that the edit left alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import settled, text_rows, written

#: A word is a run of Latin-1 letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

#: Shortest and longest gram. The end of a word counts as a letter.
SHORTEST, LONGEST, END = 3, 5, "$"

#: Letters of the shortest word for which an edit leaves some gram alone.
LEAST_LETTERS = LONGEST + 2

#: Share of all grams of a length from which one is frequent. At most one in
#: SHARE of them can be, which bounds the dictionary on any vocabulary.
SHARE = 2e-5

#: A word's form is this many times as frequent.
TIMES = 10


def lowered(text: str | None) -> str:
    """The text with A-Z as a-z; other letters stay as they are."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word, n: how often the texts hold each word, with A-Z as a-z."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = Counter()
            for text in part["text"]:
                found.update(LETTERS.findall(lowered(text.as_py())))
            rows = [(w, n) for w, n in found.items() if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                ["word", "n"])

    return (text_rows(docs, "text").mapInArrow(batches, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def gram_dictionary(words: DataFrame, share: float = SHARE) -> dict[str, int]:
    """The frequent grams of the words and how many places have them."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = Counter(
                word[i:i + size] for word in (w.as_py() + END for w in part["word"])
                for size in range(SHORTEST, LONGEST + 1) for i in range(len(word) - size + 1))
            yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())}, pa.schema(
                [("gram", pa.string()), ("n", pa.int64())]))

    counted = words.select("word").mapInArrow(batches, "gram string, n bigint")
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    kept = (counted.groupBy("gram").agg(F.sum("n").alias("n"))
            .where(F.col("n") > F.lit(letters * share)).toArrow())
    return dict(zip(kept["gram"].to_pylist(), kept["n"].to_pylist()))


def grams(word: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of the gram at each place of a word that ends in END."""
    found = []
    for start in range(len(word) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and end < len(word) and word[start:end] in frequent:
            end += 1
        found.append((start, end))
    return found


def most_affected(spans: list[tuple[int, int]]) -> int:
    """How many grams one edit can change: the most that lie over one letter."""
    return max(sum(start <= at < end for start, end in spans) for at in {s for s, _ in spans})


def index_keys(word: str, frequent: dict[str, int]) -> list[tuple[str, str]]:
    """The grams a word is indexed by, each with what precedes and with what follows it.

    One edit leaves alone either all that precedes an unchanged gram or all
    that follows it.
    """
    word += END
    spans = grams(word, frequent)
    rarest = sorted(spans, key=lambda s: (frequent.get(word[s[0]:s[1]], 0), word[s[0]:s[1]], s))
    return [key for start, end in rarest[:most_affected(spans) + 1]
            for key in ((word[start:end], "<" + word[:start]), (word[start:end], ">" + word[end:]))]


def near_words(words: DataFrame) -> DataFrame:
    """a, b: all pairs of words, a before b, that differ by one edit.

    words has word, distinct and of LEAST_LETTERS at least.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(xxhash.xxh3_64_intdigest("\0".join(key).encode()) - (1 << 63), word)
                    for word in part["word"].to_pylist() for key in index_keys(word, shared.value)]
            keys, found = zip(*rows) if rows else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(found, pa.string())], ["key", "word"])

    # Keys are known by their hashes; words that meet by chance fail the comparison.
    index = written(words.select("word").mapInArrow(batches, "key bigint, word string"), "gram_index")
    other = index.select(F.col("key").alias("key_"), F.col("word").alias("b"))
    return (index.join(other, (F.col("key") == F.col("key_")) & (F.col("word") < F.col("b"))
                       & (F.levenshtein("word", "b", 1) == 1))
            .select(F.col("word").alias("a"), "b").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where the forms lead from each word that has one."""
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("via"), F.col("root").alias("further"))
        roots = settled(roots.join(on, F.col("root") == F.col("via"), "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("via").isNotNull().alias("moved")))
        if not roots.where("moved").take(1):
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_spellings(words: DataFrame, least: int = 2) -> DataFrame:
    """The more usual spelling of each word, where there is one.

    words has word and n, its number of occurrences; rows of one word add up.
    Words of fewer than LEAST_LETTERS letters or least occurrences are left
    out, as are nulls. Columns: word, n, n_near (words one inserted, deleted
    or replaced letter away), form (the most frequent of them, the first in
    code-point order among equals, if TIMES as frequent as the word), form_n,
    root (where forms lead to in the end, the word itself without one).
    """
    words = written(words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word")
                    .agg(F.sum("n").alias("n")).where(F.col("n") >= least), "vocabulary")
    pairs = settled(near_words(words))
    both = pairs.union(pairs.select("b", "a"))
    near = (both.join(words, F.col("b") == F.col("word"))
            .groupBy(F.col("a").alias("of")).agg(
                F.count("b").alias("n_near"), F.min(F.struct(-F.col("n"), F.col("b"))).alias("best"))
            .select("of", "n_near", F.col("best.b").alias("form"), (-F.col("best.col1")).alias("form_n")))
    usual = F.col("form_n") >= TIMES * F.col("n")
    found = settled(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    roots = _roots(found.where("form is not null")).withColumnRenamed("word", "of")
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
