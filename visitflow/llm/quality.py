"""Document quality from a text classifier and its sites' records.

A linear classifier judges each text. Sites, and sections within a site, get
a posterior share of good documents: the classifier's mean over their
documents, drawn towards the level above as far as the spread among sites
says (empirical Bayes). A document's own evidence is then weighed with its
section's posterior as prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.frames import free_name, settled, text_rows, written

#: Kind of each byte: 1 symbol, 2 upper-case letter, 3 digit, 0 anything else.
KIND = np.array([0 if chr(b) in ".," or b <= 32 or b >= 127 else 2 if chr(b).isupper()
                 else 3 if chr(b).isdigit() else 0 if chr(b).isalpha() else 1
                 for b in range(256)])

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000

#: Log odds that a text alone can give, either way.
MOST_EVIDENCE = 12.0

#: Documents are kept from this probability of being good.
KEEP_FROM = 0.5

#: Shares of good documents stay this far from 0 and 1.
LEAST_SHARE = 1e-3

#: Sections up to which their shares are sent to every task, and the parts
#: into which each site's documents are split beyond that.
BROADCAST_SECTIONS, SITE_PARTS = 100_000, 32


def text_features(text: str | None) -> list[float]:
    """Numbers that tell prose from junk, each about 0 to 1, over the whole text."""
    octets = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    kinds = np.bincount(KIND[octets], minlength=4) / max(len(octets), 1)
    words = (text or "").split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    count = max(len(words), 1)
    return [*kinds[1:], len(set(words)) / count, math.log1p(len(words)) / 10,
            min(lengths.sum() / count / 10, 3.0), (lengths <= 3).sum() / count]


def widened(features: np.ndarray) -> np.ndarray:
    """The features, their squares and products, and a constant."""
    n = features.shape[1]
    products = [features[:, i] * features[:, j] for i in range(n) for j in range(i, n)]
    return np.column_stack([np.ones(len(features)), features, *products])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2,
                 steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame,
                training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Classifier weights from labels (doc_id, quality 0 or 1).

    At most training_rows labelled documents are used, those first by a hash
    of doc_id. Rows without a label or doc_id are passed over. Without any
    usable label all weights are 0, and every document is as good as another.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    rows = text_rows(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", _features("text"))
    rows = rows.toArrow()
    if not rows.num_rows:
        return np.zeros(0)
    features = np.array(rows["features"].to_pylist(), float)
    return fit_logistic(widened(features), rows["quality"].to_numpy().astype(float))


def _features(text: str) -> Column:
    @F.pandas_udf("array<double>")
    def features(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(text_features)

    return features(text).alias("features")


def evidence(text: str, weights: np.ndarray) -> Column:
    """The classifier's log odds that a text is good, from weights of fit_quality."""
    @F.pandas_udf("double")
    def log_odds(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            features = np.array([text_features(t) for t in part], float)
            yield pd.Series((widened(features) @ weights).clip(-MOST_EVIDENCE, MOST_EVIDENCE)
                            if len(weights) and len(part) else np.zeros(len(part)))

    return log_odds(text)


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _named(columns: Sequence[str], suffix: str) -> dict[str, str]:
    return {c: f"{c}{suffix}" for c in columns}


def _same(pairs: dict[str, str]) -> Column:
    """Whether columns are equal in pairs, nulls included."""
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in pairs.items()), F.lit(True))


def site_shares(sections: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, float]:
    """Each section's posterior share of good documents, and the share of all.

    sections has the keys, n (documents) and good (how many of them are). Each
    level is drawn towards the level above it: hosts to the share of all,
    sections to their own host. How far is told by how much more the shares
    differ around those above them than chance has it. Columns: keys, site_share.
    """
    whole = sections.agg(F.sum("n"), F.sum("good")).first()
    share = min(max((whole[1] or 0.0) / (whole[0] or 1), LEAST_SHARE), 1 - LEAST_SHARE)
    above = None
    for depth in range(1, len(keys) + 1):
        own, parent = keys[:depth], _named(keys[:depth - 1], "_above")
        level = sections.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        level = (level.join(above.withColumnsRenamed(parent), _same(parent)) if parent
                 else level.withColumn("above", F.lit(share)))
        level = settled(level.select(*own, "n", "good", "above"))
        chance = F.col("above") * (1 - F.col("above"))
        apart = F.col("n") * (F.col("good") / F.col("n") - F.col("above")) ** 2
        # One degree of freedom goes to each level above, whose share these sections make up.
        n, spread, expected, room = level.groupBy(*keys[:depth - 1]).agg(
            F.sum("n").alias("n"), F.sum(apart).alias("spread"),
            (F.sum(chance) - F.first(chance)).alias("expected"),
            (F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("room"),
        ).agg(F.sum("n"), F.sum("spread"), F.sum("expected"), F.sum("room")).first()
        mean_chance = level.agg(F.sum(F.col("n") * chance) / F.sum("n")).first()[0] or 0.25
        between = (spread - expected) / room if n and room > 0 else 0.0
        strength = mean_chance / max(between, mean_chance * 1e-4)
        posterior = (F.col("good") + strength * F.col("above")) / (F.col("n") + strength)
        above = level.select(*own, F.greatest(F.least(posterior, F.lit(1 - LEAST_SHARE)), F.lit(LEAST_SHARE))
                             .alias("above"))
    return above.withColumnRenamed("above", "site_share"), share


def _with_shares(judged: DataFrame, shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """judged with site_share; a site of any size is spread over many tasks."""
    shares = settled(shares.withColumnsRenamed(_named(keys, "of")))
    same = _same(_named(keys, "of"))
    if shares.count() <= BROADCAST_SECTIONS:
        return judged.join(F.broadcast(shares), same, "left").drop(*_named(keys, "of").values())
    part = free_name(judged, "part")
    judged = judged.withColumn(part, F.pmod(F.monotonically_increasing_id(), F.lit(SITE_PARTS)))
    copies = shares.withColumn(f"{part}of", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
    return judged.join(copies, same & (F.col(part) == F.col(f"{part}of")), "left").drop(
        part, f"{part}of", *_named(keys, "of").values())


def judge_quality(docs: DataFrame, weights: np.ndarray, site: Sequence[Column],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """docs with the columns evidence, site_share and quality.

    site names a document's host and then its path, as many levels as there
    are; nulls are a site of their own. evidence is the classifier's log odds,
    site_share the posterior share of good documents in the section, quality
    the probability that the document is good. A null text counts as empty.
    Only the columns keep are taken over from docs, all by default; those that
    have one of the new names are replaced. Every text is judged once, and the
    result stays in the shared checkpoint folder.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("evidence", "site_share", "quality")]
    keys = [free_name(docs, f"site_{level}_") for level in range(len(site))]
    judged = written(text_rows(docs, *keep, *[c.alias(k) for c, k in zip(site, keys)],
                               evidence("text", weights).alias("evidence")), "judged")
    good = 1 / (1 + F.exp(-F.col("evidence")))
    sections = settled(judged.groupBy(*keys).agg(F.count("evidence").alias("n"), F.sum(good).alias("good")))
    shares, share = site_shares(sections, keys)
    odds = F.col("evidence") - float(np.log(share / (1 - share))) + _odds(F.col("site_share"))
    return _with_shares(judged, shares, keys).withColumn("quality", 1 / (1 + F.exp(-odds))).drop(*keys)


def drop_bad(docs: DataFrame, weights: np.ndarray, site: Sequence[str]) -> DataFrame:
    """docs without those that are probably bad; all columns stay as they are.

    site names the columns of docs that hold a document's host and path.
    """
    apart = docs.select(F.struct(*docs.columns).alias("document"), "text", *site)
    judged = judge_quality(apart, weights, [F.col(c) for c in site], keep=["document"])
    return judged.where(F.col("quality") >= KEEP_FROM).select("document.*")
