"""The command line runs a query and saves or shows its result."""

from __future__ import annotations

from visitflow.__main__ import available, main


def test_lists_every_query_with_a_description():
    queries = available()
    assert "top_categories" in queries and "page_conversion" in queries
    assert all(doc for doc in queries.values())


def test_saves_a_query_result(spark, data_dir, scratch):
    out = f"{scratch}/top"
    assert main(["top_categories", f"{data_dir}/sf0.001", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))


def test_reports_on_a_text_log(spark, scratch):
    # Log lines made up for the test.
    pages = [1, 3, 1, 2]
    with open(f"{scratch}/actions.log", "w") as log:
        for n, page in enumerate(pages):
            log.write(f"2024-01-01_1_s_{page}_2024-01-01 00:00:0{n}_null_7_8_null_null_null_null_5\n")
    assert main(["--text-log", f"{scratch}/actions.log", "--path", "1,3", "--out", f"{scratch}/out"]) == 0
    rate, = spark.read.parquet(f"{scratch}/out/conversion").collect()
    assert rate["rate"] == 0.5
    assert spark.read.parquet(f"{scratch}/out/categories").first()["click_count"] == 4
    assert spark.read.parquet(f"{scratch}/out/sessions").count() == 1
