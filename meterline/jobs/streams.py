"""Streaming jobs over the stored trip topic.

The stored topic table is read as a file stream and drained with an
``availableNow`` trigger; in production the same transforms read a Kafka
topic through ``messages.read_kafka``. A job called with ``out`` keeps its
table there and its checkpoint beside it, so the next call with the same
``out`` reads only new messages and extends the table. Without ``out`` it
starts a new table. Queries that look at the whole topic at once (top
windows, late rows) run as batch jobs over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.operators.loads import materialize_table, write_table
from meterline.session import work_dir
from meterline.sources.taxi import TaxiTables
from meterline.streaming import messages as msg
from meterline.streaming import windows as win
from meterline.streaming.sessions import changed_sessions
from meterline.streaming.sinks import LatestSink, SessionSink, UpsertSink, drain, drain_to_files


def topic_stream(t: TaxiTables, topics=None) -> DataFrame:
    return msg.read_topic_dump(t.spark, t.path("trip_messages"), topics, stream=True)


def topic_batch(t: TaxiTables, topics=None) -> DataFrame:
    return msg.read_topic_dump(t.spark, t.path("trip_messages"), topics)


def stream_with_origin(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every message of both topics with its origin, appended to a table by a stream."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "raw_messages")
    return drain_to_files(msg.with_origin(topic_stream(t)), out, f"{out}_checkpoint")


def quarantine(t: TaxiTables, topic: str, root: str) -> None:
    """Invalid messages of ``topic`` appended to a quarantine table by their own stream."""
    drain_to_files(msg.rejected(topic_stream(t, [topic])), f"{root}_quarantine", f"{root}_quarantine_checkpoint")


def stream_pass_through(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ride events appended to the processed-events table; invalid ones quarantined."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "processed_events")
    quarantine(t, msg.RIDES_TOPIC, out)
    return drain_to_files(msg.decode_rides(topic_stream(t, [msg.RIDES_TOPIC])), out, f"{out}_checkpoint")


def stream_decode_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Green-trip messages decoded.

    The invalid ones are written to ``{out}/rejected`` and their number to
    ``{out}/rejected_count``.
    """
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "green_trips_decoded")
    messages = topic_batch(t, [msg.GREEN_TOPIC])
    rejected = materialize_table(msg.rejected(messages), f"{out}/rejected")
    write_table(rejected.agg(F.count(F.lit(1)).alias("rejected_messages")), f"{out}/rejected_count")
    return msg.decode_green(messages)


def stream_tumbling_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Green trips per 5 minutes and pickup location, upserted by key."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "trips_per_location_window")
    counts = win.tumbling_counts(msg.green_events(topic_stream(t, [msg.GREEN_TOPIC])), "5 minutes")
    sink = UpsertSink(out, ["window_start", "PULocationID"], counts.schema)
    drain(counts, sink, f"{out}_checkpoint", "update")
    quarantine(t, msg.GREEN_TOPIC, out)
    return sink.read(spark)


def stream_hourly_tips(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Green-trip tips per hour over all locations, upserted by window."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "tips_per_hour")
    sums = win.tumbling_sum(msg.green_events(topic_stream(t, [msg.GREEN_TOPIC])), "tip_amount",
                            "total_tips", "1 hour")
    sink = UpsertSink(out, ["window_start", "window_end"], sums.schema)
    drain(sums, sink, f"{out}_checkpoint", "update")
    return sink.read(spark)


def stream_borough_revenue(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rides and revenue per hour and pickup borough, upserted by both; retried messages count once."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "borough_revenue")
    zones = t.zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("borough"))
    revenue = win.revenue_per_place(msg.ride_events(topic_stream(t, [msg.RIDES_TOPIC])), zones, "PULocationID", "borough")
    sink = UpsertSink(out, ["window_start", "borough"], revenue.schema)
    drain(revenue, sink, f"{out}_checkpoint", "update")
    quarantine(t, msg.RIDES_TOPIC, out)
    return sink.read(spark)


def stream_session_by_location(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sessions per pickup location (5-minute gap) with their trip counts, upserted as they change."""
    events = msg.green_events(topic_stream(TaxiTables(spark, data_dir), [msg.GREEN_TOPIC]))
    out = out or work_dir(spark, "sessions_per_location")
    sessions = changed_sessions(events, "PULocationID", 300)
    sink = UpsertSink(out, ["PULocationID", "window_start"], sessions.schema)
    drain(sessions, sink, f"{out}_checkpoint", "update")
    return sink.read(spark).filter("num_trips > 0")


def stream_session_global(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sessions over the whole stream (5-minute gap), trips per location inside each."""
    events = msg.green_events(topic_stream(TaxiTables(spark, data_dir), [msg.GREEN_TOPIC]))
    out = out or work_dir(spark, "sessions_global")
    sink = SessionSink(out, "PULocationID", "int", 300, across_keys=True)
    drain(events.select("event_timestamp", "PULocationID"), sink, f"{out}_checkpoint", "append")
    return sink.read(spark)


def running_counts(messages: DataFrame) -> DataFrame:
    """Valid trips, those over 5 miles, and invalid messages."""
    valid = msg.is_json_object("value")
    distance = msg.parse_fields([("trip_distance", "double")])[0]
    long_trip = valid & distance.isNotNull() & ~F.isnan(distance) & (distance > 5)
    return messages.agg(F.count_if(valid).alias("total_trips"),
                        F.count_if(long_trip).alias("long_trips"),
                        F.count_if(~valid).alias("invalid_messages"))


def stream_running_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Drain the green-trip topic keeping running totals in streaming state."""
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "green_trip_counts")
    counts = running_counts(topic_stream(t, [msg.GREEN_TOPIC]))
    sink = LatestSink(out, counts.schema)
    drain(counts, sink, f"{out}_checkpoint", "complete")
    return sink.read(spark)


def counts_and_drops(t: TaxiTables, out: str) -> tuple[DataFrame, DataFrame]:
    """Green trips per 5 minutes and location, and the rows each batch dropped since their window had closed."""
    events = msg.green_events(topic_stream(t, [msg.GREEN_TOPIC]))
    counts = win.counts_of_single_rows(events, ["partition", "offset"])
    windows = UpsertSink(f"{out}/windows", ["window_start", "PULocationID"], counts.schema)
    dropped = drain(counts, windows, f"{out}/windows_checkpoint", "update")
    schema = StructType.fromDDL("stream_batch bigint, dropped_rows bigint")
    drops = UpsertSink(f"{out}/dropped", ["stream_batch"], schema)
    if dropped:
        drops(t.spark.createDataFrame(list(dropped.items()), schema), max(dropped))
    return windows.read(t.spark), drops.read(t.spark)


def stream_late_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Green-trip events whose 5-minute window had closed when they arrived.

    They are judged message by message in the order of arrival, and written to
    ``{out}/rows``. Beside them a stream counts trips per window in
    ``{out}/windows`` and the rows it dropped itself in ``{out}/dropped``;
    those are fewer, because its watermark moves once per batch.
    """
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "late_rows")
    counts_and_drops(t, out)
    return materialize_table(msg.late_rows(msg.green_events(topic_batch(t, [msg.GREEN_TOPIC])), 300, 5), f"{out}/rows")


def busiest_location_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three (5-minute window, pickup location) pairs with the most green trips."""
    t = TaxiTables(spark, data_dir)
    counts = win.tumbling_counts(msg.green_events(topic_batch(t, [msg.GREEN_TOPIC])), "5 minutes")
    return win.top_windows(counts, 3, "num_trips", F.col("window_start").asc(),
                           F.col("PULocationID").asc_nulls_last())


def longest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-location session with the most green trips."""
    t = TaxiTables(spark, data_dir)
    s = win.keyed_sessions(msg.green_events(topic_batch(t, [msg.GREEN_TOPIC])), "PULocationID", 300)
    return win.top_windows(s, 1, "num_trips", F.col("window_start").asc(),
                           F.col("PULocationID").asc_nulls_last()) \
        .select("window_start", "window_end", "PULocationID", "num_trips")


def best_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour window with the largest total green-trip tips."""
    t = TaxiTables(spark, data_dir)
    sums = win.tumbling_sum(msg.green_events(topic_batch(t, [msg.GREEN_TOPIC])), "tip_amount",
                            "total_tips", "1 hour")
    return sums.orderBy(F.col("total_tips").desc_nulls_last(), F.col("window_start").asc()).limit(1)


def stream_publish_trips(spark: SparkSession, data_dir: str,
                         file_name: str = "green_tripdata_2020-10.csv") -> DataFrame:
    """One month of green trips published as JSON events to a topic folder, read back."""
    t = TaxiTables(spark, data_dir)
    out = work_dir(spark, "green_trips_topic")
    events = msg.encode_green(t.green.filter(F.col("filename") == file_name))
    published = materialize_table(events.select(F.lit(msg.GREEN_TOPIC).alias("topic"), "value"), out)
    fields = msg.parse_fields([(n, "string") for n in ("lpep_pickup_datetime", "lpep_dropoff_datetime")]
                              + [("PULocationID", "int"), ("DOLocationID", "int")]
                              + [(n, "double") for n in msg.PUBLISHED_NUMBERS])
    return published.select("value", *fields)


# ---- reference SQL (DuckDB, source tables as views) stating what each job returns ----

def _json_number(field: str, to: str, integral: bool = False) -> str:
    """A JSON field as a number of type ``to``; NULL when absent or not a number."""
    kinds = "('BIGINT', 'UBIGINT')" if integral else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (f"CASE WHEN json_type(value, '$.{field}') IN {kinds} "
            f"THEN CAST(json_extract(value, '$.{field}') AS {to}) END")


def _json_text(field: str) -> str:
    return f"json_extract_string(value, '$.{field}')"


_VALID_SQL = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"


def _parsed_topic(topic: str) -> str:
    """Messages of one topic with values that are not valid JSON replaced by NULL."""
    return (f"SELECT topic, \"partition\", \"offset\", \"timestamp\", "
            f"CASE WHEN json_valid(value) THEN value END AS value "
            f"FROM trip_messages WHERE topic = '{topic}'")


STREAM_DECODE_MESSAGES_SQL = f"""
SELECT "partition", "offset", {_json_text("lpep_pickup_datetime")} AS lpep_pickup_datetime,
       {_json_text("lpep_dropoff_datetime")} AS lpep_dropoff_datetime,
       {_json_number("PULocationID", "INTEGER", True)} AS PULocationID,
       {_json_number("DOLocationID", "INTEGER", True)} AS DOLocationID,
       {_json_number("passenger_count", "FLOAT")} AS passenger_count,
       {_json_number("trip_distance", "FLOAT")} AS trip_distance,
       {_json_number("tip_amount", "FLOAT")} AS tip_amount,
       {_json_number("total_amount", "FLOAT")} AS total_amount,
       try_strptime({_json_text("lpep_pickup_datetime")}, '%Y-%m-%d %H:%M:%S') AS event_timestamp
FROM ({_parsed_topic("green-trips")}) WHERE {_VALID_SQL}
"""

_EVENTS_SQL = f"SELECT * FROM ({STREAM_DECODE_MESSAGES_SQL}) WHERE event_timestamp IS NOT NULL"

STREAM_TUMBLING_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL '5 minutes', event_timestamp) AS window_start, PULocationID,
       count(*)::BIGINT AS num_trips
FROM ({_EVENTS_SQL}) GROUP BY window_start, PULocationID
"""

BUSIEST_LOCATION_WINDOWS_SQL = f"""
SELECT * FROM ({STREAM_TUMBLING_COUNTS_SQL})
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 3
"""

STREAM_HOURLY_TIPS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL '1 hour' AS window_end,
       sum(CAST(tip_amount AS DOUBLE)) FILTER (WHERE NOT isnan(tip_amount)) AS total_tips
FROM ({_EVENTS_SQL}) GROUP BY ALL
"""

BEST_TIP_HOUR_SQL = f"""
SELECT * FROM ({STREAM_HOURLY_TIPS_SQL}) ORDER BY total_tips DESC NULLS LAST, window_start LIMIT 1
"""

STREAM_SESSION_BY_LOCATION_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
flagged AS (
    SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY PULocationID
                                                                    ORDER BY event_timestamp, "partition", "offset")
                        <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS opens
    FROM e),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY PULocationID ORDER BY event_timestamp, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
    FROM flagged)
SELECT min(event_timestamp) AS window_start, max(event_timestamp) + INTERVAL '5 minutes' AS window_end,
       PULocationID, count(*)::BIGINT AS num_trips
FROM numbered GROUP BY PULocationID, session_id
"""

LONGEST_SESSION_SQL = f"""
SELECT * FROM ({STREAM_SESSION_BY_LOCATION_SQL})
ORDER BY num_trips DESC, window_start, PULocationID NULLS LAST LIMIT 1
"""

STREAM_SESSION_GLOBAL_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
flagged AS (
    SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (ORDER BY event_timestamp, "partition", "offset")
                        <= INTERVAL '5 minutes' THEN 0 ELSE 1 END AS opens
    FROM e),
numbered AS (
    SELECT *, sum(opens) OVER (ORDER BY event_timestamp, "partition", "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
    FROM flagged),
bounds AS (
    SELECT session_id, min(event_timestamp) AS window_start,
           max(event_timestamp) + INTERVAL '5 minutes' AS window_end
    FROM numbered GROUP BY session_id)
SELECT b.window_start, b.window_end, n.PULocationID, count(*)::BIGINT AS num_trips
FROM numbered n JOIN bounds b USING (session_id)
GROUP BY b.window_start, b.window_end, n.PULocationID
"""

STREAM_LATE_ROWS_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
arrived AS (
    SELECT m."partition", m."offset", m."timestamp", e.event_timestamp, e.PULocationID
    FROM e JOIN trip_messages m ON m.topic = 'green-trips' AND m."partition" = e."partition"
                               AND m."offset" = e."offset"),
marked AS (
    SELECT *, max(event_timestamp) OVER (ORDER BY "timestamp", "partition", "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL '5 seconds' AS watermark,
           time_bucket(INTERVAL '5 minutes', event_timestamp) AS window_start
    FROM arrived)
SELECT "partition", "offset", event_timestamp, PULocationID, window_start, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(event_timestamp)) / 1000000) AS BIGINT) AS lateness_seconds
FROM marked WHERE watermark IS NOT NULL AND window_start + INTERVAL '5 minutes' <= watermark
"""

STREAM_BOROUGH_REVENUE_SQL = f"""
WITH rides AS (
    SELECT DISTINCT value FROM ({_parsed_topic("rides")}) WHERE {_VALID_SQL}),
events AS (
    SELECT make_timestamp({_json_number("tpep_pickup_datetime", "BIGINT", True)} * 1000) AS event_timestamp,
           {_json_number("PULocationID", "INTEGER", True)} AS PULocationID,
           {_json_number("total_amount", "DOUBLE")} AS total_amount
    FROM rides)
SELECT date_trunc('hour', event_timestamp) AS window_start, z.Borough AS borough, count(*)::BIGINT AS num_rides,
       sum(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS revenue
FROM events LEFT JOIN taxi_zones z ON z.LocationID = PULocationID
WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_RUNNING_COUNTS_SQL = f"""
WITH m AS (
    SELECT {_VALID_SQL} AS valid, CASE WHEN {_VALID_SQL} THEN value END AS value
    FROM trip_messages WHERE topic = 'green-trips')
SELECT count(*) FILTER (WHERE valid)::BIGINT AS total_trips,
       count(*) FILTER (WHERE valid AND {_json_number("trip_distance", "DOUBLE")} > 5
                        AND NOT isnan({_json_number("trip_distance", "DOUBLE")}))::BIGINT AS long_trips,
       count(*) FILTER (WHERE NOT valid)::BIGINT AS invalid_messages
FROM m
"""

STREAM_PASS_THROUGH_SQL = f"""
SELECT "partition", "offset", {_json_number("PULocationID", "INTEGER", True)} AS PULocationID,
       {_json_number("DOLocationID", "INTEGER", True)} AS DOLocationID,
       {_json_number("trip_distance", "DOUBLE")} AS trip_distance,
       {_json_number("total_amount", "DOUBLE")} AS total_amount,
       make_timestamp({_json_number("tpep_pickup_datetime", "BIGINT", True)} * 1000) AS pickup_datetime
FROM ({_parsed_topic("rides")}) WHERE {_VALID_SQL}
"""

STREAM_WITH_ORIGIN_SQL = 'SELECT topic, "partition", "offset", "timestamp", value FROM trip_messages'
