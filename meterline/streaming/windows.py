"""Event-time windows over trip events, for batch and streaming DataFrames.

Tumbling windows use Spark's watermarked streaming aggregation: a row
whose window has already closed is dropped by the engine, and update mode
emits every changed window each micro-batch. Sessions per key are kept in
streaming state by ``sessions.changed_sessions``; those over all keys are
merged by ``sinks.SessionSink``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.relational import lookup_join
from meterline.operators.scan import merge_intervals, sessions

EVENT_TIME = "event_timestamp"


def _finite(c: str) -> Column:
    """The value with NaN treated as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def watermarked(events: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Event time as an instant column ``__event_time`` with a watermark on streams."""
    df = events.withColumn("__event_time", F.col(EVENT_TIME).cast("timestamp"))
    return df.withWatermark("__event_time", delay) if df.isStreaming else df


def tumbling_counts(events: DataFrame, size: str = "5 minutes", key: str = "PULocationID",
                    delay: str = "5 seconds") -> DataFrame:
    """Events per window and key; windows align to the epoch, start inclusive."""
    df = watermarked(events, delay)
    return (df.groupBy(F.window("__event_time", size).alias("w"), F.col(key))
            .agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), key, "num_trips"))


def tumbling_sum(events: DataFrame, col: str, out: str, size: str = "1 hour",
                 delay: str = "5 seconds") -> DataFrame:
    """Sum of ``col`` per window over all keys; NULL and NaN skipped."""
    df = watermarked(events, delay)
    return (df.groupBy(F.window("__event_time", size).alias("w"))
            .agg(F.sum(_finite(col).cast("double")).alias(out))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), out))


def counts_of_single_rows(events: DataFrame, row_id: Sequence[str], size: str = "5 minutes",
                          key: str = "PULocationID", delay: str = "5 seconds") -> DataFrame:
    """As ``tumbling_counts``, but rows pass the watermark one by one.

    A windowed count combines rows before it compares them with the
    watermark, so the stream reports groups and not rows as dropped. Telling
    rows apart by ``row_id`` within their window first makes that number exact.
    """
    df = watermarked(events, delay).withColumn("w", F.window("__event_time", size))
    return (df.dropDuplicates(["w", *row_id]).groupBy("w", key).agg(F.count(F.lit(1)).alias("num_trips"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), key, "num_trips"))


def revenue_per_place(rides: DataFrame, places: DataFrame, on: str, place: str, size: str = "1 hour",
                      delay: str = "1 hour") -> DataFrame:
    """Rides and revenue per window and ``place``, the name that ``places`` gives to ``on`` (NULL if none).

    A message sent again has the same ``message_id`` and counts once. Its id
    stays in the state until the watermark passes its time; after that a
    repeat is late and dropped like any late ride. NULL and NaN amounts are
    skipped.
    """
    once = watermarked(rides, delay).dropDuplicates(["message_id", "__event_time"])
    return (lookup_join(once, places, on)
            .groupBy(F.window("__event_time", size).alias("w"), place)
            .agg(F.count(F.lit(1)).alias("num_rides"), F.sum(_finite("total_amount")).alias("revenue"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), place, "num_rides", "revenue"))


def keyed_sessions(events: DataFrame, key: str = "PULocationID", gap_seconds: int = 300) -> DataFrame:
    """Batch sessions per key (NULL is its own key)."""
    return sessions(events, [key], EVENT_TIME, gap_seconds)


def merge_global_sessions(intervals: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Intervals of all keys chained into common sessions, with event counts per key inside each."""
    gap = F.make_interval(secs=F.lit(gap_seconds))
    merged = merge_intervals(intervals, [], "__start", "__last", gap_seconds)
    bounds = merged.groupBy("session_start").agg(F.max("__last").alias("__end"))
    per_key = merged.groupBy("session_start", key).agg(F.sum("__n").cast("bigint").alias("num_trips"))
    return (per_key.join(bounds, "session_start")
            .select(F.col("session_start").alias("window_start"), (F.col("__end") + gap).alias("window_end"),
                    key, "num_trips"))


def top_windows(counts: DataFrame, k: int, metric: str, *tiebreak: Column) -> DataFrame:
    return counts.orderBy(F.col(metric).desc(), *tiebreak).limit(k)
