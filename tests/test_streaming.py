"""Streaming jobs: state updates with late rows, and restarts without double counting."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import line_rows
from visitflow.operators import categories, paths, sessions as batch_sessions
from visitflow.schema import ACTIONS_SCHEMA
from visitflow.sources.tables import LOG_FILES_SCHEMA, read_visit_actions
from visitflow.streaming import aggregates, ordered_state, sessions
from visitflow.streaming.ingest import (
    read_ingested_actions, read_ingested_quarantine, start_listed_log_ingest)
from visitflow.streaming.sources import action_stream, manifest_stream


class FakeMapState:
    """In-memory stand-in for a keyed map state."""

    def __init__(self):
        self.d = {}

    def containsKey(self, k):
        return k in self.d

    def getValue(self, k):
        return self.d.get(k)

    def updateValue(self, k, v):
        self.d[k] = tuple(v)


class FakeValueState:
    def __init__(self):
        self.v = None

    def get(self):
        return self.v

    def update(self, v):
        self.v = tuple(v)


class FakeHandle:
    def __init__(self):
        self.states = {}

    def getMapState(self, name, *schemas):
        return self.states.setdefault(name, FakeMapState())

    def getValueState(self, name, *schemas):
        return self.states.setdefault(name, FakeValueState())


def _pairs(rows):
    rows = sorted(rows)
    return Counter((a[2], b[2]) for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_state_deltas_match_full_recount(seed):
    rnd = random.Random(seed)

    def when():
        return (f"2024-01-{rnd.randint(1, 4):02d} {rnd.choice([0, 1, 23]):02d}:"
                f"{rnd.choice([0, 1, 59]):02d}:{rnd.randint(0, 3):02d}")

    # Made-up session: seconds spread over days, hours and minutes, ties,
    # copies, and rows delivered out of time order.
    rows = [(when(), i, rnd.randint(1, 4)) for i in range(150)]
    rows += [rows[3], rows[10], rows[10]]
    rnd.shuffle(rows)
    proc = ordered_state.SessionOrderProcessor()
    proc.init(FakeHandle())
    pair_totals, page_totals, seen = Counter(), Counter(), []
    size = rnd.randint(1, 15)
    for start in range(0, len(rows), size):
        batch = rows[start:start + size]
        pdf = pd.DataFrame(batch, columns=["action_time", "action_seq", "page_id"])
        for out in proc.handleInputRows(("s",), iter([pdf]), None):
            for r in out.itertuples():
                if r.kind == "pair":
                    pair_totals[(r.from_page, r.to_page)] += r.delta
                else:
                    page_totals[r.from_page] += r.delta
        seen += batch
        assert +pair_totals == _pairs(seen) and min(pair_totals.values(), default=0) >= 0
        assert page_totals == Counter(p for _, _, p in seen)


def _land(spark, df, landing, pieces):
    bounds = sorted(r[0] for r in df.select("action_seq").collect())
    step = max(1, len(bounds) // pieces)
    cuts = bounds[::step][1:] + [bounds[-1] + 1]
    lo = None
    for hi in cuts:
        cond = F.col("action_seq") < hi if lo is None else (F.col("action_seq") >= lo) & (F.col("action_seq") < hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(landing)
        lo = hi


@pytest.mark.parametrize("job,read,batch", [
    (aggregates.start_category_metrics, aggregates.read_category_metrics,
     lambda a: categories.category_metrics(a)),
    (aggregates.start_top_categories, aggregates.read_top_categories,
     lambda a: categories.top_categories(a)),
    (aggregates.start_page_counts, aggregates.read_page_counts, lambda a: paths.page_counts(a)),
    (aggregates.start_top_category_sessions, aggregates.read_top_category_sessions,
     lambda a: batch_sessions.top_category_sessions(a)),
    (sessions.start_session_summary, sessions.read_session_summary,
     lambda a: batch_sessions.session_summary(a)),
    (sessions.start_page_conversion, sessions.read_page_conversion,
     lambda a: paths.page_conversion(a)),
    (sessions.start_dedupe_actions, sessions.read_dedupe_actions, lambda a: a.dropDuplicates(["action_seq"])),
])
def test_stream_with_restart_equals_batch(spark, data_dir, scratch, job, read, batch):
    actions = read_visit_actions(spark, f"{data_dir}/sf0.001")
    half = actions.approxQuantile("action_seq", [0.5], 0.0)[0]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for part in (actions.where(F.col("action_seq") <= half), actions.where(F.col("action_seq") > half)):
        _land(spark, part, landing, 3)
        q = job(action_stream(spark, landing, 1), out, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
    got = read(spark, out)
    want = batch(actions).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def test_late_actions_are_paired_again_across_days(spark, scratch):
    rnd = random.Random(5)
    # Made-up actions: two sessions over five days, with ties and copies, delivered out of order.
    rows = [(rnd.choice("ab"), f"2024-01-{rnd.randint(1, 5):02d} {rnd.randint(0, 23):02d}:00:{rnd.randint(0, 1):02d}",
             i, rnd.randint(1, 4)) for i in range(120)]
    rows += rows[3:6]
    landing, out, seen = f"{scratch}/landing", f"{scratch}/out", []
    for part in (rows[:60], rows[60:62], rows[62:63], rows[63:]):
        full = [dict(zip(("session_id", "action_time", "action_seq", "page_id"), r)) for r in part]
        spark.createDataFrame([tuple(r.get(c) for c in ACTIONS_SCHEMA.names) for r in full],
                              ACTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sessions.start_page_conversion(action_stream(spark, landing, None), out, f"{scratch}/ckpt",
                                       trigger={"availableNow": True}).awaitTermination()
        seen += part
        want = sum((_pairs(r[1:] for r in seen if r[0] == s) for s in "ab"), Counter())
        got = sessions.read_page_conversion(spark, out, [1, 1, 2, 2, 3, 3, 4, 4, 1, 3, 1]).collect()
        edges = {(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4), (4, 1), (1, 3), (3, 1)}
        assert {(r.from_page, r.to_page): r.transition_count for r in got} == {e: want[e] for e in edges if want[e]}
        pages = Counter(r[3] for r in seen)
        assert all(r.page_count == pages[r.from_page] for r in got)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hourly_clicks_between_on_time_and_all(spark, data_dir, scratch, zone):
    actions = read_visit_actions(spark, f"{data_dir}/sf0.001")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, actions, landing, 4)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        aggregates.start_hourly_category_clicks(action_stream(spark, landing, 1), out, ckpt,
                                                trigger={"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {(r["window"], r["category_id"]): r["click_count"]
           for r in aggregates.read_hourly_category_clicks(spark, out).collect()}
    clicks = [r for r in actions.orderBy("action_seq").collect()
              if r["click_category_id"] is not None and r["click_category_id"] != -1]
    everything = Counter((r["action_time"][:13], r["click_category_id"]) for r in clicks)
    for key, n in got.items():
        assert n <= everything[key]
    assert set(got) <= set(everything)
    # A click is on time when it is at most two hours older than the newest
    # action_time among rows with a smaller action_seq; those must be counted.
    on_time, newest = Counter(), None
    rows = actions.orderBy("action_seq").select("action_seq", "action_time", "click_category_id").collect()
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j]["action_seq"] == rows[i]["action_seq"]:
            j += 1
        group = rows[i:j]
        for r in group:
            c = r["click_category_id"]
            if c is None or c == -1:
                continue
            t = datetime.strptime(r["action_time"], "%Y-%m-%d %H:%M:%S")
            if newest is None or t >= newest - timedelta(hours=2):
                on_time[(r["action_time"][:13], c)] += 1
        for r in group:
            t = datetime.strptime(r["action_time"], "%Y-%m-%d %H:%M:%S")
            newest = t if newest is None or t > newest else newest
        i = j
    for key, n in on_time.items():
        assert got.get(key, 0) >= n, key


def test_listed_files_are_read_once_however_often_announced(spark, scratch):
    # Log lines made up for the test.
    line = "2024-01-01_1_s_1_2024-01-01 00:00:00_null_-1_-1_null_null_null_null_5"
    landed, out = [line_rows(spark, [line, "cut"], name) for name in "abc"], f"{scratch}/out"
    lines = landed[0].unionByName(landed[1]).unionByName(landed[2])
    for files in ["a", "ba", "ab"]:  # c is never listed
        now = datetime(2024, 1, 1)
        rows = [tuple({"source_file": f, "landed_at": now}.get(c) for c in LOG_FILES_SCHEMA.names) for f in files]
        spark.createDataFrame(rows, LOG_FILES_SCHEMA).write.mode("append").parquet(f"{scratch}/manifest")
        start_listed_log_ingest(manifest_stream(spark, f"{scratch}/manifest"), lambda: lines, out,
                                f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    assert sorted(r["source_file"] for r in read_ingested_actions(spark, out).collect()) == ["a", "b"]
    assert sorted(r["source_file"] for r in read_ingested_quarantine(spark, out).collect()) == ["a", "b"]
