"""Ordered scans that stay distributed: running maxima and interval merging.

A running aggregate over a whole ordered table (every row sees the rows
before it) would, written as one window without a partition key, run in
a single task. These scans cut the order into time buckets instead:

1. a window partitioned by (key, bucket) gives the running value inside
   each bucket;
2. one aggregate row per (key, bucket) gives each bucket's total, and a
   window over those rows (one per bucket, a small table) gives the
   running value of all earlier buckets;
3. the two are combined after a join on (key, bucket).

A key holding a large share of the rows is spread over its buckets, so
no task holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def running_max(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column],
                value: str, out: str, include_current: bool = False,
                buckets_per_range: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key ordered before
    this one. With ``include_current`` this row and those tied with it count too.

    ``bucket`` must be non-decreasing along ``order`` within a key. Where the
    buckets of one key are too many for one task, ``buckets_per_range`` scans
    them in ranges of that many, the same way as the rows in a bucket.
    """
    ordered = Window.partitionBy(*keys, bucket).orderBy(*order)
    inner = (ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow) if include_current
             else ordered.rowsBetween(Window.unboundedPreceding, -1))
    with_inner = df.withColumn("__inner", F.max(value).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("__bucket_max"))
    if buckets_per_range:
        ranged = per_bucket.withColumn("__range", F.floor(F.col(bucket) / buckets_per_range))
        scanned = running_max(ranged, keys, "__range", [F.col(bucket)], "__bucket_max", "__earlier")
        prefix = scanned.select(*keys, bucket, F.col("__earlier").alias("__before"))
    else:
        earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        prefix = per_bucket.select(*keys, bucket, F.max("__bucket_max").over(earlier).alias("__before"))
    cond = [with_inner[bucket] == prefix[bucket]] + [with_inner[k].eqNullSafe(prefix[k]) for k in keys]
    joined = with_inner.join(prefix, cond, "left").drop(prefix[bucket])
    for k in keys:
        joined = joined.drop(prefix[k])
    return (joined.withColumn(out, F.greatest("__inner", "__before")).drop("__inner", "__before"))


def merge_intervals(intervals: DataFrame, keys: Sequence[str], start: str, last: str, gap_seconds: int,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Assign each interval ``[start, last]`` to its session within its key.

    Intervals chain into one session while the next start is at most
    ``gap_seconds`` after the largest ``last`` so far. Adds ``session_start``,
    the start of the interval's session.
    """
    gap = F.make_interval(secs=F.lit(gap_seconds))
    df = intervals.withColumn("__bucket", time_bucket(start, bucket_seconds))
    order = [F.col(start), F.col(last)]
    df = running_max(df, keys, "__bucket", order, last, "__prev_last")
    df = df.withColumn("__opens", F.when(F.col("__prev_last").isNull()
                                         | (F.col(start) > F.col("__prev_last") + gap), F.col(start)))
    df = running_max(df, keys, "__bucket", order, "__opens", "session_start", include_current=True)
    return df.drop("__bucket", "__prev_last", "__opens")


def event_intervals(events: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Events as intervals of no length, those of one key and time counted together."""
    return (events.groupBy(F.col(ts).alias("__start"), *keys).agg(F.count(F.lit(1)).alias("__n"))
            .withColumn("__last", F.col("__start")))


def session_intervals(stored: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Stored sessions as intervals from their first to their last event."""
    gap = F.make_interval(secs=F.lit(gap_seconds))
    return stored.select(F.col("window_start").alias("__start"), (F.col("window_end") - gap).alias("__last"),
                         *keys, F.col("num_trips").alias("__n"))


def merge_sessions(intervals: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Intervals of one key chained into sessions, their event counts added.

    One row per session: window_start (first event), window_end (last event
    plus the gap), keys, num_trips.
    """
    merged = merge_intervals(intervals, keys, "__start", "__last", gap_seconds)
    gap = F.make_interval(secs=F.lit(gap_seconds))
    return (merged.groupBy(*keys, "session_start")
            .agg(F.max("__last").alias("__end"), F.sum("__n").cast("bigint").alias("num_trips"))
            .select(F.col("session_start").alias("window_start"),
                    (F.col("__end") + gap).alias("window_end"), *keys, "num_trips"))


def sessions(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int) -> DataFrame:
    """Sessions per key: a new one starts when the gap to the previous event exceeds ``gap_seconds``."""
    return merge_sessions(event_intervals(events, keys, ts), keys, gap_seconds)
