"""What the corpus operators leave on disk while they run."""

from __future__ import annotations

import time

import numpy as np
import pytest

from visitflow.llm import suffix_tree
from visitflow.llm.frames import SHUFFLE_CLEANUP, written


def shuffled_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_rows_leave_nothing_shuffled(spark):
    before, setting = shuffled_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = written(spark.range(1000).repartition(5, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffled_files(spark) - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled_files(spark) - before
    assert rows.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting


@pytest.mark.parametrize("count", [0, 100, 30_000])
def test_packs_are_small_and_whole(count):
    rng = np.random.default_rng(5)
    keys = np.sort(rng.integers(0, 1 << 52, count).astype(np.uint64)) << np.uint64(12)
    times = rng.geometric(0.9, count)
    data = suffix_tree.packed(keys, times)
    steps, found = suffix_tree.unpacked(data, np.uint64, np.int64)
    assert (np.cumsum(steps, dtype=np.uint64) == keys).all() and (found == times).all()
    if count == 30_000:  # 38.6 bits of hash and 0.5 of count for each, by their entropy
        assert len(data) < 5.2 * count
