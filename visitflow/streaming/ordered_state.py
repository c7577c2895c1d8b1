"""Keyed streaming state for a session's order, with bounded work per action.

A session's rows are kept grouped by their second (``action_time``); within
a second they are ordered by ``action_seq``. Besides the groups, the state
holds an index of the occupied seconds by text prefix: the seconds of each
minute, the minutes of each hour, the hours of each day, and the days. Each
index entry is a short sorted list (at most 60, 60, 24 entries and one per
day of the session's span), so finding the occupied second just before or
after a given one reads a handful of small entries, never the whole session.

For a micro-batch the processor merges the new rows into their seconds and
emits transition count changes:

* inside a touched second: its pairs after the merge minus before;
* across seconds: over the touched seconds and their nearest occupied
  neighbours, the consecutive pairs after the change minus those before.
  Neighbours that are not adjacent in the full order appear in both lists
  with unchanged pages and cancel out.

Every new row also adds one to its page's count. Summing all changes gives
the transition and page counts of all rows seen, with late rows placed where
they belong. The state lives in the RocksDB state store, one small entry per
occupied second, so a session with billions of rows never becomes one value.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

# Text prefixes of 'yyyy-MM-dd HH:mm:ss' naming the minute, hour and day.
MINUTE, HOUR, DAY = 16, 13, 10

_TEXT_KEY = StructType([StructField("k", StringType())])
_GROUP = StructType([StructField("seqs", ArrayType(LongType())), StructField("pages", ArrayType(LongType()))])
_ITEMS = StructType([StructField("items", ArrayType(StringType()))])


class _Lists:
    """Read-through, write-back cache over a map state of sorted text lists."""

    def __init__(self, state):
        self.state = state
        self.cache: dict[str, list[str]] = {}
        self.dirty: set[str] = set()

    def get(self, key: str) -> list[str]:
        if key not in self.cache:
            value = self.state.getValue((key,))
            self.cache[key] = list(value[0]) if value is not None else []
        return self.cache[key]

    def add(self, key: str, item: str) -> bool:
        """Insert item into the list at key; True when the list was empty before."""
        items = self.get(key)
        was_empty = not items
        i = bisect.bisect_left(items, item)
        if i == len(items) or items[i] != item:
            items.insert(i, item)
            self.dirty.add(key)
        return was_empty

    def flush(self) -> None:
        for key in self.dirty:
            self.state.updateValue((key,), (self.cache[key],))
        self.dirty.clear()


def _pairs(pages: list[int]) -> Counter:
    return Counter(zip(pages[:-1], pages[1:]))


class SessionOrderProcessor(StatefulProcessor):
    """Per session: merge new actions into the ordered state and emit count changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.groups = handle.getMapState("groups", _TEXT_KEY, _GROUP)
        self.minute_state = handle.getMapState("minutes", _TEXT_KEY, _ITEMS)
        self.hour_state = handle.getMapState("hours", _TEXT_KEY, _ITEMS)
        self.day_state = handle.getMapState("days", _TEXT_KEY, _ITEMS)
        self.days_state = handle.getValueState("day_list", _ITEMS)

    # -- index of occupied seconds --------------------------------------------------

    def _begin(self) -> None:
        self.minutes = _Lists(self.minute_state)
        self.hours = _Lists(self.hour_state)
        self.day_lists = _Lists(self.day_state)
        v = self.days_state.get()
        self.days = list(v[0]) if v is not None else []
        self.days_dirty = False

    def _index_insert(self, t: str) -> None:
        if self.minutes.add(t[:MINUTE], t):
            if self.hours.add(t[:HOUR], t[:MINUTE]):
                if self.day_lists.add(t[:DAY], t[:HOUR]):
                    i = bisect.bisect_left(self.days, t[:DAY])
                    if i == len(self.days) or self.days[i] != t[:DAY]:
                        self.days.insert(i, t[:DAY])
                        self.days_dirty = True

    def _last_second_of_day(self, d: str) -> str:
        return self.minutes.get(self.hours.get(self.day_lists.get(d)[-1])[-1])[-1]

    def _first_second_of_day(self, d: str) -> str:
        return self.minutes.get(self.hours.get(self.day_lists.get(d)[0])[0])[0]

    def _before(self, t: str) -> str | None:
        secs = self.minutes.get(t[:MINUTE])
        i = bisect.bisect_left(secs, t)
        if i > 0:
            return secs[i - 1]
        mins = self.hours.get(t[:HOUR])
        i = bisect.bisect_left(mins, t[:MINUTE])
        if i > 0:
            return self.minutes.get(mins[i - 1])[-1]
        hrs = self.day_lists.get(t[:DAY])
        i = bisect.bisect_left(hrs, t[:HOUR])
        if i > 0:
            return self.minutes.get(self.hours.get(hrs[i - 1])[-1])[-1]
        i = bisect.bisect_left(self.days, t[:DAY])
        return self._last_second_of_day(self.days[i - 1]) if i > 0 else None

    def _after(self, t: str) -> str | None:
        secs = self.minutes.get(t[:MINUTE])
        i = bisect.bisect_right(secs, t)
        if i < len(secs):
            return secs[i]
        mins = self.hours.get(t[:HOUR])
        i = bisect.bisect_right(mins, t[:MINUTE])
        if i < len(mins):
            return self.minutes.get(mins[i])[0]
        hrs = self.day_lists.get(t[:DAY])
        i = bisect.bisect_right(hrs, t[:HOUR])
        if i < len(hrs):
            return self.minutes.get(self.hours.get(hrs[i])[0])[0]
        i = bisect.bisect_right(self.days, t[:DAY])
        return self._first_second_of_day(self.days[i]) if i < len(self.days) else None

    def _ends(self, t: str) -> tuple[int, int]:
        pages = self.groups.getValue((t,))[1]
        return int(pages[0]), int(pages[-1])

    # -- one micro-batch of one session --------------------------------------------------

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        times = [str(t) for t in new["action_time"].tolist()]
        seqs_in = [int(x) for x in new["action_seq"].tolist()]
        pages_in = [int(x) for x in new["page_id"].tolist()]
        by_second: dict[str, list[tuple[int, int]]] = {}
        for t, q, p in zip(times, seqs_in, pages_in):
            by_second.setdefault(t, []).append((q, p))
        self._begin()
        deltas: Counter = Counter()
        old_ends: dict[str, tuple[int, int]] = {}
        new_ends: dict[str, tuple[int, int]] = {}

        for t in sorted(by_second):
            stored = self.groups.getValue((t,))
            had = stored is not None
            seqs, pages = ([int(x) for x in stored[0]], [int(x) for x in stored[1]]) if had else ([], [])
            # stable merge by seq: stored rows keep their order among equal seqs
            merged = sorted([(q, i, p) for i, (q, p) in enumerate(zip(seqs, pages))]
                            + [(q, len(seqs) + i, p) for i, (q, p) in enumerate(by_second[t])])
            merged_pages = [p for _, _, p in merged]
            deltas.update(_pairs(merged_pages))
            deltas.subtract(_pairs(pages))
            if had:
                old_ends[t] = (pages[0], pages[-1])
            else:
                self._index_insert(t)
            new_ends[t] = (merged_pages[0], merged_pages[-1])
            self.groups.updateValue((t,), ([q for q, _, _ in merged], merged_pages))

        touched = set(new_ends)
        region = set(touched)
        for t in touched:
            for u in (self._before(t), self._after(t)):
                if u is not None:
                    region.add(u)
        kept = {u: self._ends(u) for u in region - touched}

        def ends_before(u):
            return old_ends[u] if u in touched else kept[u]

        def ends_after(u):
            return new_ends[u] if u in touched else kept[u]

        before = sorted(u for u in region if u not in touched or u in old_ends)
        after = sorted(region)
        deltas.update(Counter((ends_after(a)[1], ends_after(b)[0]) for a, b in zip(after, after[1:])))
        deltas.subtract(Counter((ends_before(a)[1], ends_before(b)[0]) for a, b in zip(before, before[1:])))

        self.minutes.flush()
        self.hours.flush()
        self.day_lists.flush()
        if self.days_dirty:
            self.days_state.update((self.days,))

        pair_rows = [(a, b, d) for (a, b), d in deltas.items() if d != 0]
        page_counts = Counter(pages_in)
        yield pd.DataFrame({
            "kind": ["pair"] * len(pair_rows) + ["page"] * len(page_counts),
            "from_page": [a for a, _, _ in pair_rows] + list(page_counts),
            "to_page": pd.array([b for _, b, _ in pair_rows] + [None] * len(page_counts), dtype="Int64"),
            "delta": [d for _, _, d in pair_rows] + list(page_counts.values()),
        })

    def close(self) -> None:
        pass
