"""Posterior shares of sites, and documents that keep their columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from visitflow.llm import quality

SECTIONS = "host string, path string, n bigint, good double"


def test_sparse_sections_stay_near_their_host(spark):
    # Sections of three documents, good by chance alone: nine in ten at one host, one in ten at the other.
    rng = random.Random(8)
    rows = [(host, f"p{i}", 3, float(sum(rng.random() < share for _ in range(3))))
            for host, share in (("good", 0.9), ("bad", 0.1)) for i in range(300)]
    shares, whole = quality.site_shares(spark.createDataFrame(rows, SECTIONS), ["host", "path"])
    found = shares.collect()
    assert len(found) == 600 and 0.45 < whole < 0.55
    assert min(r.site_share for r in found if r.host == "good") > 0.8
    assert max(r.site_share for r in found if r.host == "bad") < 0.2


def test_sections_that_differ_keep_their_own_share(spark):
    rows = [("h", f"p{i}", 500, 500 * (0.1 if i % 2 else 0.9)) for i in range(20)] + [(None, None, 1, 1.0)]
    found = quality.site_shares(spark.createDataFrame(rows, SECTIONS), ["host", "path"])[0].collect()
    assert all(abs(r.site_share - (0.1 if int(r.path[1:]) % 2 else 0.9)) < 0.02 for r in found if r.host)
    assert len(found) == 21


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_columns_of_the_same_names_survive(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality, "BROADCAST_SECTIONS", broadcast)
    prose = "the quick brown fox jumps over the lazy dog and runs away from the farm again "
    rows = [(i, (prose if i % 2 else "#$%& 12 @@ ") * 5, None if i % 5 == 0 else "h", i * 1.0, "e", "s")
            for i in range(200)] + [(None, None, None, 1.0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, quality double, "
                                       "evidence string, site_share string")
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    kept = quality.drop_bad(docs, quality.fit_quality(docs, labels), ["source"])
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.where("doc_id is not null").collect()) == [r for r in rows[:-1] if r[0] % 2]
