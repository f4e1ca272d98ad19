"""Streaming sinks that survive restarts and replayed micro-batches.

A stream that stops between writing a micro-batch and recording it in its
checkpoint delivers that batch again. The sinks here write what each batch
adds to a folder of its own and never change stored files. A folder counts
once Spark has put its success file there, which it does last, so a half
written batch is invisible. A batch delivered again is written again, since
Spark needs it computed to restore the state of aggregations, and readers
take one folder per batch.

Readers combine the batches: ``UpsertSink`` takes the newest row per key,
``SessionSink`` merges the stored sessions, and ``LatestSink`` returns the
newest batch. The cost of a batch follows the batch, but for one in
``MERGE_EVERY``, which also stores the combined table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.loads import matching_paths, write_table
from meterline.operators.scan import event_intervals, merge_sessions, session_intervals
from meterline.streaming.windows import merge_global_sessions


MERGE_EVERY = 32  # batches


class BatchFolders:
    """The finished micro-batches of one stream under ``path``.

    Every ``MERGE_EVERY`` batches the sinks store their table as it then is.
    A read opens the newest of these and the batches after it, so it costs the
    same however many batches there have been. Older folders are not read any
    more, and may be deleted while no read runs.
    """

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def _finished(self, spark: SparkSession, name: str) -> str | None:
        """One finished attempt at the batch or merge ``name``."""
        found = matching_paths(spark, f"{self.path}/{name}/attempt=*/_SUCCESS")
        return found[0].rsplit("/", 1)[0] if found else None

    def _add(self, rows: DataFrame, name: str) -> None:
        write_table(rows, f"{self.path}/{name}/attempt={uuid.uuid4().hex}", mode="error")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._add(rows, f"batch_id={batch_id}")

    def add_merged(self, table: DataFrame, batch_id: int) -> None:
        """Store the whole table as it is after ``batch_id``."""
        self._add(table, f"merged={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest merged table and all finished batches after it, with ``batch_id``; no rows before the first."""
        names = [path.rsplit("/", 1)[1].split("=") for path in matching_paths(spark, f"{self.path}/*=*")]
        numbers = {kind: sorted((int(n) for k, n in names if k == kind), reverse=True) for kind in ("merged", "batch_id")}
        merged = next(((n, f) for n in numbers["merged"] if (f := self._finished(spark, f"merged={n}"))), (-1, None))
        folders = [f for n in numbers["batch_id"] if n > merged[0] and (f := self._finished(spark, f"batch_id={n}"))]
        with_batch = StructType(self.schema.fields + StructType.fromDDL("batch_id bigint, attempt string").fields)
        if folders:
            rows = spark.read.schema(with_batch).option("basePath", self.path).parquet(*folders)
        else:
            rows = spark.createDataFrame([], with_batch)
        if merged[1]:
            table = spark.read.schema(self.schema).parquet(merged[1])
            rows = rows.drop("attempt").unionByName(table.withColumn("batch_id", F.lit(merged[0]).cast("bigint")))
        return rows.drop("attempt")


class BatchSink:
    """A ``foreachBatch`` target that stores what each batch adds, and now and then its whole table."""

    def __init__(self, path: str, schema: StructType):
        self.batches = BatchFolders(path, schema)

    def added(self, batch: DataFrame) -> DataFrame:
        """What a batch adds to the table."""
        return batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.batches.add(self.added(batch), batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            self.batches.add_merged(self.read(batch.sparkSession), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError


class UpsertSink(BatchSink):
    """Rows replace earlier rows with the same key (NULL equals NULL)."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        super().__init__(path, schema)
        self.keys = list(keys)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = self.batches.schema.names
        values = F.struct(*[c for c in columns if c not in self.keys])
        newest = self.batches.read(spark).groupBy(*self.keys).agg(F.max_by(values, "batch_id").alias("__row"))
        return newest.select(*self.keys, "__row.*").select(*columns)


class LatestSink(UpsertSink):
    """For complete mode: each batch is the whole result."""

    def __init__(self, path: str, schema: StructType):
        super().__init__(path, [], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        stored = self.batches.read(spark)
        return stored.filter(F.col("batch_id") == stored.select(F.max("batch_id")).scalar()).drop("batch_id")


class SessionSink(BatchSink):
    """Takes raw events and keeps the sessions inside each batch, per key or over all keys.

    Merging the sessions of all batches gives the sessions of all events,
    in whatever order the events came.
    """

    def __init__(self, path: str, key: str, key_type: str, gap_seconds: int, across_keys: bool = False,
                 event_time: str = "event_timestamp"):
        super().__init__(path, StructType.fromDDL("window_start timestamp_ntz, window_end timestamp_ntz, "
                                                  f"`{key}` {key_type}, num_trips bigint"))
        self.key, self.gap, self.across_keys, self.event_time = key, gap_seconds, across_keys, event_time

    def _merge(self, intervals: DataFrame) -> DataFrame:
        if self.across_keys:
            return merge_global_sessions(intervals, self.key, self.gap)
        return merge_sessions(intervals, [self.key], self.gap)

    def added(self, batch: DataFrame) -> DataFrame:
        return self._merge(event_intervals(batch, [self.key], self.event_time))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merge(session_intervals(self.batches.read(spark), [self.key], self.gap))


def drain(stream: DataFrame, sink: BatchSink, checkpoint: str, output_mode: str = "update") -> dict[int, int]:
    """Run ``stream`` into ``sink`` until the source is drained.

    Returns for each batch how many rows its stateful steps dropped because
    the watermark had passed them, as the stream reports it.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    dropped, done = {}, False
    while not done:  # the stream keeps only its last reports
        done = query.awaitTermination(1)
        dropped |= {report["batchId"]: sum(step["numRowsDroppedByWatermark"] for step in report["stateOperators"])
                    for report in query.recentProgress}
    return dropped


def drain_to_files(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream to Parquet files with the file sink's exactly-once log; returns the table."""
    query = (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
