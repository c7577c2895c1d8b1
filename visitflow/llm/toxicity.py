"""Toxicity by a chain of linear classifiers.

The chain has a model per category. Each reads the words of a text and the
probabilities that the models before it gave. For training, those
probabilities come from models that did not see the document, so that a later
model learns how far it can trust them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import settled, text_rows
from visitflow.llm.quality import fit_logistic

#: Labelled documents that the chain is fitted on, at most.
TRAINING_ROWS = 20_000

#: Words that a category's model reads.
CATEGORY_WORDS = 200

#: Labelled documents that must hold a word before a model reads it.
MIN_DOCUMENTS = 5

FOLDS = 4

LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The distinct runs of letters in a text, in lower case."""
    return set(LETTERS.findall((text or "").lower()))


@dataclass(frozen=True)
class Chain:
    """Fitted models: words by column, and weights of each category in turn.

    A category's weights are a constant, one per word, and one per category
    before it.
    """

    categories: tuple[str, ...]
    words: dict[str, int]
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of each category, a row per text."""
        known = np.zeros((len(texts), len(self.words) + 1))
        known[:, 0] = 1
        for row, text in enumerate(texts):
            columns = [self.words[w] for w in text_words(text) & self.words.keys()]
            known[row, columns] = 1
        for weights in self.weights:
            odds = np.clip(known @ weights, -30, 30)
            known = np.column_stack([known, 1 / (1 + np.exp(-odds))])
        return known[:, len(self.words) + 1:]


def category_words(docs: DataFrame, categories: Sequence[str]) -> list[str]:
    """The words that tell most about each category, by a chi-squared test.

    docs has text and a column of 0 or 1 per category. Words are counted in
    Spark; only the chosen ones reach the driver.
    """
    kinds = ", ".join(f"k{i} int" for i, _ in enumerate(categories))

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(word, *labels) for text, *labels in part.itertuples(index=False)
                    for word in text_words(text)]
            yield pd.DataFrame(rows, columns=["word", *(f"k{i}" for i, _ in enumerate(categories))])

    totals = docs.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    counts = (docs.select("text", *categories).mapInPandas(batches, f"word string, {kinds}")
              .groupBy("word").agg(F.count("word").alias("n"), *[
                  F.sum(f"k{i}").alias(f"k{i}") for i, _ in enumerate(categories)])
              .where(F.col("n") >= MIN_DOCUMENTS))
    chosen: dict[str, None] = {}
    for i, _ in enumerate(categories):
        expected = F.col("n") * F.lit((totals[i + 1] or 0) / max(totals[0], 1))
        surprise = (F.col(f"k{i}") - expected) ** 2 / (expected + 1)
        top = counts.orderBy(surprise.desc(), "word").limit(CATEGORY_WORDS).select("word")
        chosen.update(dict.fromkeys(row.word for row in top.collect()))
    return list(chosen)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
              training_rows: int = TRAINING_ROWS) -> Chain:
    """A chain for categories, which are columns of labels with 0 or 1, in that order.

    At most training_rows labelled documents are used, those first by a hash
    of doc_id. Rows of labels with a null are passed over. Without labels
    every text gets probability one half.
    """
    known = labels.select("doc_id", *categories).dropna()
    chosen = (known.groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    # chosen has training_rows rows at most.
    rows = settled(text_rows(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", *categories))
    words = {w: i + 1 for i, w in enumerate(category_words(rows, categories))}
    empty = Chain(tuple(categories), words, ())

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [[words[w] for w in text_words(t) & words.keys()] for t in part["text"]]
            yield part[list(categories)].assign(columns=found)

    table = rows.mapInPandas(
        batches, ", ".join(f"{c} int" for c in categories) + ", columns array<int>").toPandas()
    if table.empty:
        return Chain(empty.categories, words,
                     tuple(np.zeros(len(words) + 1 + i) for i, _ in enumerate(categories)))
    features = np.zeros((len(table), len(words) + 1))
    features[:, 0] = 1
    for row, columns in enumerate(table["columns"]):
        features[row, columns] = 1
    fold = np.arange(len(table)) % FOLDS
    weights = []
    for category in categories:
        wanted = table[category].to_numpy(float)
        weights.append(fit_logistic(features, wanted, ridge=1.0))
        unseen = np.zeros(len(table))
        for part in range(FOLDS):
            if (out := fold == part).all() or not out.any():
                continue
            odds = features[out] @ fit_logistic(features[~out], wanted[~out], ridge=1.0)
            unseen[out] = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        features = np.column_stack([features, unseen])
    return Chain(empty.categories, words, tuple(weights))


def judge_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id and the probability of each category for every row of docs.

    A null text counts as empty.
    """
    names = [f"p_{c}" for c in chain.categories]

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = pd.DataFrame(chain.predict(list(part["text"])), columns=names)
            yield pd.concat([part[["doc_id"]].reset_index(drop=True), found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_rows(docs, "doc_id", "text").mapInPandas(
        batches, f"doc_id {kind}, " + ", ".join(f"{n} double" for n in names))
