"""Sessions per key, kept in streaming state.

The state of a key holds only sessions that further events may still reach. A
batch returns the sessions it changed, so a table of sessions grows by what
changes and is read without merging its history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MICROS = 1_000_000


def merged_intervals(rows: np.ndarray, gap: int) -> np.ndarray:
    """Rows (first, last, events) chained into sessions while a start is at most ``gap`` after all ends before it."""
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    ends = np.maximum.accumulate(rows[:, 1])
    starts = np.flatnonzero(np.concatenate([[True], rows[1:, 0] > ends[:-1] + gap]))
    return np.stack([rows[starts, 0], np.maximum.reduceat(rows[:, 1], starts), np.add.reduceat(rows[:, 2], starts)], axis=1)


def changed_sessions(events: DataFrame, key: str, gap_seconds: int, delay_seconds: int = 5,
                     event_time: str = "event_timestamp") -> DataFrame:
    """Sessions that each batch of a stream starts, extends or joins: key, window_start, window_end, num_trips.

    A session goes on while the next event comes at most ``gap_seconds`` after
    the last one; ``window_end`` is the last event plus the gap. Key and start
    name a session. One that another has absorbed comes with ``num_trips`` 0.
    An event is late, and left out, when its own session would have ended
    ``delay_seconds`` before the latest event of earlier batches. NULL is a key.
    """
    gap = gap_seconds * MICROS
    kind = events.schema[key].dataType.simpleString()

    # Events less than the gap apart always share a session, so each task sends
    # one row per key and gap, however many events a busy key has.
    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby([key, batch["at"] // gap], dropna=False)["at"]
            yield groups.agg(first="min", last="max", events="count").reset_index(level=0).reset_index(drop=True)

    at = F.unix_micros(F.col(event_time).cast("timestamp")).alias("at")
    parts = (events.select(key, at).mapInPandas(combine, f"`{key}` {kind}, first long, last long, events long")
             .withColumn("last_event", F.timestamp_micros("last"))
             .withWatermark("last_event", f"{gap_seconds + delay_seconds} seconds"))

    def merge(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = np.frombuffer(state.get[0], np.int64).reshape(-1, 3) if state.exists else np.zeros((0, 3), np.int64)
        fresh = [batch[["first", "last", "events"]].to_numpy(np.int64) for batch in batches]
        sessions = merged_intervals(np.concatenate([known, *fresh]), gap)
        # Each known session lies in one of the new ones; where both are equal nothing changed.
        same = np.zeros(len(sessions), dtype=bool)
        home = np.searchsorted(sessions[:, 0], known[:, 0], side="right") - 1
        same[home[(sessions[home] == known).all(axis=1)]] = True
        absorbed = known[~np.isin(known[:, 0], sessions[:, 0])]
        out = np.concatenate([sessions[~same], absorbed * [1, 1, 0]])
        watermark = state.getCurrentWatermarkMs() * 1000
        still_open = sessions[sessions[:, 1] + gap > watermark]
        if len(still_open):
            state.update((still_open.tobytes(),))
            state.setTimeoutTimestamp(int(still_open[:, 1].max() + gap) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"key": pd.Series([None if pd.isna(group[0]) else group[0]] * len(out), dtype=object),
                            "first": out[:, 0], "last": out[:, 1], "events": out[:, 2]})

    found = parts.groupBy(key).applyInPandasWithState(
        merge, f"key {kind}, first long, last long, events long", "sessions binary", "update",
        GroupStateTimeout.EventTimeTimeout)
    time = {name: F.timestamp_micros(F.col(source)).cast("timestamp_ntz").alias(name)
            for name, source in (("window_start", "first"), ("window_end", "last"))}
    return found.withColumn("last", F.col("last") + gap).select(
        time["window_start"], time["window_end"], F.col("key").alias(key), F.col("events").alias("num_trips"))
