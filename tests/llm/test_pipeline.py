"""Every stage from raw documents to sequences, on odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
           "quality double, component_id string, size int, copies string, position string")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up prose, copies, repeated rows, nulls and junk, with columns that operators also use."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
    texts = [" ".join(word() for _ in range(120)) + "." for _ in range(60)]
    texts += texts[:5] + [None, "", " \n ", "short"] + ["@@ ## 00 $$ " * 40] * 8 + ["long " * 30000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, 1, 0.5, "c", i, "x", "y")
            for i, t in enumerate(texts)]
    rows += rows[:3] + [(None, texts[9], None, None, None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("store"))
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int("@@" not in (t or "@@"))) for i, t in enumerate(texts)],
                          "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, rows


def test_stages_keep_rows_whole_and_take_empty_tables(spark, tables):
    folder, docs, rows = tables
    known = {r[0]: r for r in rows if r[0] is not None}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        found = kept.collect()
        assert len(found) > 40, name
        for row in found:
            if row.doc_id is not None:  # line dedup changes the text and its length, nothing changes the rest
                assert tuple(row)[2:4] + tuple(row)[5:] == known[row.doc_id][2:4] + known[row.doc_id][5:], name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_all_stages_in_turn(spark, tables):
    folder, _, rows = tables
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {r[0]: r[1] for r in rows}
    ids = {r.doc_id for r in found}
    assert len(ids) > 50 and not any("@@" in (texts[i] or "") for i in ids if i is not None)
    assert all(0 < r.length and r.offset + r.length <= 2048 for r in found)
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
