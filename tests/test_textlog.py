"""Reading text log files: every line once, with its exact line number."""

from __future__ import annotations

import os

from visitflow.sources.logparse import parse_log_lines
from visitflow.sources.textlog import read_text_log


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_across_splits_and_files(spark, scratch):
    # Made-up log files; the second one has damaged lines on purpose.
    files = {
        "a/one.log": [f"line {i:03d} " + "x" * (i % 7) for i in range(1, 301)],
        "b/two.log": ["first", "", "   ", "ends in cr\r", "last"],
        "b/three.log": ["only"],
    }
    for name, lines in files.items():
        _write(f"{scratch}/logs/{name}", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scan = spark.read.option("recursiveFileLookup", "true").text(f"{scratch}/logs")
        assert scan.rdd.getNumPartitions() > 3
        df = read_text_log(spark, f"{scratch}/logs")
        got = {(r["source_file"].split("/logs/")[1], r["line_no"]): r["value"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    want = {(name, i + 1): v for name, lines in files.items() for i, v in enumerate(lines)}
    assert got == want


def test_text_lines_feed_the_parser(spark, scratch):
    # Made-up log lines in the positional 13-field layout.
    good = "2024-01-01_1_s1_1_2024-01-01 10:00:00_kw_-1_-1_null_null_null_null_1"
    _write(f"{scratch}/logs/x.log", [good, good + "\r", ""])
    outcomes = [r["outcome"] for r in parse_log_lines(read_text_log(spark, f"{scratch}/logs"))
                .orderBy("line_no").collect()]
    assert outcomes == ["valid", "bad_number", "too_few_fields"]


def test_incremental_ingest_from_text_files(spark, scratch):
    from pyspark.sql import functions as F

    from visitflow.sources import incremental

    # Made-up landed files: three text logs, one announced twice, one never listed.
    good = "2024-01-01_1_s1_1_2024-01-01 10:00:00_kw_-1_-1_null_null_null_null_1"
    files = {"a.log": [good, "cut_short"], "b.log": [good, good], "c.log": [good], "z.log": [good]}
    for name, lines in files.items():
        _write(f"{scratch}/logs/{name}", lines)
    manifest = spark.createDataFrame(
        [("a.log", "c1", "2024-01-01 00:00:00", "2024-01-01 06:00:00"),
         ("b.log", "c1", "2024-01-01 06:00:00", "2024-01-01 12:00:00"),
         ("b.log", "c1", "2024-01-01 06:00:00", "2024-01-02 12:00:00"),
         ("c.log", "c2", "2024-01-01 00:00:00", "2024-01-01 08:00:00")],
        "source_file string, collector string, opened_at string, landed_at string",
    ).select("source_file", "collector", F.to_timestamp("opened_at").alias("opened_at"),
             F.to_timestamp("landed_at").alias("landed_at"))

    def lines_of(names):
        df = read_text_log(spark, [f"{scratch}/logs/{n}" for n in names])
        return df.withColumn("source_file", F.regexp_extract("source_file", r"([^/]+)$", 1))

    target = f"{scratch}/inc"
    taken = incremental.ingest_ready_files(spark, manifest, lines_of, target, files_per_run=2)
    assert taken == 3
    got = sorted((r["source_file"], r["line_no"]) for r in incremental.read_committed_actions(spark, target).collect())
    assert got == [("a.log", 1), ("b.log", 1), ("b.log", 2), ("c.log", 1)]
    bad = [(r["source_file"], r["line_no"], r["reason"]) for r in incremental.read_committed_quarantine(spark, target).collect()]
    assert bad == [("a.log", 2, "too_few_fields")]


def test_streaming_ingest_of_text_files(spark, scratch):
    from visitflow.sources.textlog import text_log_stream
    from visitflow.streaming.ingest import read_ingested_actions, read_ingested_quarantine, start_text_log_ingest

    # Made-up landed text logs, landing in two rounds with a restart between.
    good = "2024-01-01_1_s1_1_2024-01-01 10:00:00_kw_-1_-1_null_null_null_null_1"
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    rounds = [{"a.log": [good, good, "bad"]}, {"b.log": ["", good], "c.log": [good]}]
    for files in rounds:
        for name, lines in files.items():
            _write(f"{landing}/{name}", lines)
        q = start_text_log_ingest(text_log_stream(spark, landing), out, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
    got = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"]) for r in read_ingested_actions(spark, out).collect())
    assert got == [("a.log", 1), ("a.log", 2), ("b.log", 2), ("c.log", 1)]
    bad = sorted((r["source_file"].rsplit("/", 1)[1], r["line_no"], r["reason"])
                 for r in read_ingested_quarantine(spark, out).collect())
    assert bad == [("a.log", 3, "too_few_fields"), ("b.log", 1, "too_few_fields")]
