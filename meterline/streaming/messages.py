"""Trip messages: the topic as rows, decoding, validation and encoding.

A message is ``(topic, partition, offset, timestamp, value)`` with a
UTF-8 JSON value, the shape a Kafka source returns and the shape stored
topic dumps have. Decoding and encoding are column expressions, so they
run unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import format_timestamp, from_epoch_ms, parse_timestamp, sanitize_float

GREEN_TOPIC = "green-trips"
RIDES_TOPIC = "rides"

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp_ntz, value string"

# Fields of a green-trip event and of a ride event, by JSON key.
GREEN_EVENT_FIELDS = [("lpep_pickup_datetime", "string"), ("lpep_dropoff_datetime", "string"),
                      ("PULocationID", "int"), ("DOLocationID", "int"),
                      ("passenger_count", "float"), ("trip_distance", "float"),
                      ("tip_amount", "float"), ("total_amount", "float")]
RIDE_EVENT_FIELDS = [("PULocationID", "int"), ("DOLocationID", "int"), ("trip_distance", "double"),
                     ("total_amount", "double"), ("tpep_pickup_datetime", "bigint")]

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def _schema(fields: Sequence[tuple[str, str]]) -> str:
    return "struct<" + ",".join(f"`{n}`:{t}" for n, t in fields) + ">"


def is_json_object(value: str | Column = "value") -> Column:
    """True when the text parses as a JSON object (NaN and infinities count as numbers)."""
    v = F.col(value) if isinstance(value, str) else value
    # As the only element of an array, blank text and text behind the object do not parse.
    probe = F.from_json(F.concat(F.lit("["), v, F.lit("]")), f"array<struct<{_CORRUPT}:string>>",
                        {**_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    return F.coalesce((F.size(probe) == 1) & F.get(probe, F.lit(0)).isNotNull(), F.lit(False))


def parse_fields(fields: Sequence[tuple[str, str]], value: str = "value") -> list[Column]:
    """The named fields of a JSON value as typed columns; missing keys give NULL,
    unknown keys are ignored, a value of the wrong type gives NULL for that field."""
    parsed = F.from_json(F.col(value), _schema(fields), _JSON_OPTIONS)
    return [parsed.getField(n).alias(n) for n, _ in fields]


def read_topic_dump(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                    stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet rows, as a batch or a streaming DataFrame."""
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if is_file(spark, path):
            # A file stream watches a folder; a single stored file is
            # watched through its folder, restricted to the file's name.
            folder, name = path.rstrip("/").rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
            path = folder
        df = reader.parquet(path)
    else:
        df = spark.read.parquet(path)
    return df.filter(F.col("topic").isin(list(topics))) if topics else df


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_kafka(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest",
               stream: bool = True) -> DataFrame:
    """Messages from Kafka in the same shape as a stored dump (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz"),
                      F.col("value").cast("string"))


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Publish ``topic`` and ``value`` of each message to Kafka (needs the Kafka connector)."""
    (messages.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def with_origin(messages: DataFrame) -> DataFrame:
    """Topic, partition, offset and append time beside each raw payload."""
    return messages.select("topic", "partition", "offset", "timestamp", "value")


def decode_green(messages: DataFrame) -> DataFrame:
    """Valid green-trip messages as typed rows with their position and event time."""
    return (messages.filter(is_json_object("value"))
            .select("partition", "offset", *parse_fields(GREEN_EVENT_FIELDS))
            .withColumn("event_timestamp", parse_timestamp("lpep_pickup_datetime")))


def green_events(messages: DataFrame) -> DataFrame:
    """Decoded green trips with a readable event time (the rest have none to window on).

    Keeps ``timestamp`` (append time) for arrival order.
    """
    return (messages.filter(is_json_object("value"))
            .select("partition", "offset", "timestamp", *parse_fields(GREEN_EVENT_FIELDS))
            .withColumn("event_timestamp", parse_timestamp("lpep_pickup_datetime"))
            .filter(F.col("event_timestamp").isNotNull()))


def rejected(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, for the quarantine table."""
    return messages.filter(~is_json_object("value")).select("topic", "partition", "offset", "timestamp", "value")


def decode_rides(messages: DataFrame) -> DataFrame:
    """Valid ride messages with the epoch pickup as a UTC time."""
    fields = parse_fields(RIDE_EVENT_FIELDS)
    return (messages.filter(is_json_object("value"))
            .select("partition", "offset", *fields)
            .select("partition", "offset", "PULocationID", "DOLocationID", "trip_distance", "total_amount",
                    from_epoch_ms("tpep_pickup_datetime").alias("pickup_datetime")))


def ride_events(messages: DataFrame) -> DataFrame:
    """Valid ride messages with a pickup time, as ``event_timestamp``.

    ``message_id`` is a digest of the value, so a message sent again has the
    id of the first one.
    """
    return (messages.filter(is_json_object("value"))
            .select(F.unhex(F.md5("value")).alias("message_id"), *parse_fields(RIDE_EVENT_FIELDS))
            .withColumn("event_timestamp", from_epoch_ms("tpep_pickup_datetime"))
            .filter(F.col("event_timestamp").isNotNull()))


# Numeric fields of a published green-trip event.
PUBLISHED_NUMBERS = ["passenger_count", "trip_distance", "tip_amount", "total_amount"]


def encode_green(trips: DataFrame) -> DataFrame:
    """Green trip rows as JSON event values.

    Times become ``yyyy-MM-dd HH:mm:ss`` text, locations integers (NULL
    when not one), and numbers are cleaned: NULL, NaN and unparsable become
    0.0. An infinite number fails the job instead of being published.
    """
    cols = [format_timestamp("lpep_pickup_datetime").alias("lpep_pickup_datetime"),
            format_timestamp("lpep_dropoff_datetime").alias("lpep_dropoff_datetime"),
            F.col("PULocationID").try_cast("int").alias("PULocationID"),
            F.col("DOLocationID").try_cast("int").alias("DOLocationID")]
    for name in PUBLISHED_NUMBERS:
        clean = sanitize_float(name)
        guarded = F.when(F.abs(clean) == F.lit(float("inf")),
                         F.raise_error(F.lit(f"non-finite {name} cannot be published"))).otherwise(clean)
        cols.append(guarded.alias(name))
    fields = trips.select(*cols)
    value = F.to_json(F.struct(*[F.col(c) for c in fields.columns]), {"ignoreNullFields": "false"})
    return fields.select(value.alias("value"), *fields.columns)


def late_rows(events: DataFrame, window_seconds: int, delay_seconds: int,
              bucket_seconds: int = 1) -> DataFrame:
    """Events whose event-time window had closed when they arrived.

    Arrival order is (timestamp, partition, offset). Each event's watermark
    is the largest event time among earlier arrivals minus the delay; the
    event is late when its window ends at or before that watermark. The
    running maximum is computed by the bucketed scan, so it is distributed.
    """
    from meterline.operators.scan import running_max, time_bucket

    size = F.make_interval(secs=F.lit(window_seconds))
    delay = F.make_interval(secs=F.lit(delay_seconds))
    w = F.window(F.col("event_timestamp"), f"{window_seconds} seconds")
    df = (events.withColumn("__bucket", time_bucket("timestamp", bucket_seconds))
          .withColumn("window_start", w.getField("start").cast("timestamp_ntz")))
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    df = running_max(df, [], "__bucket", order, "event_timestamp", "__max_before", buckets_per_range=3600)
    df = df.withColumn("watermark", F.col("__max_before") - delay)
    late = df.filter(F.col("watermark").isNotNull() & (F.col("window_start") + size <= F.col("watermark")))
    lateness = F.floor(F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("watermark"))
                       / F.lit(1_000_000)).cast("bigint")
    return late.select(F.col("partition").cast("int"), F.col("offset").cast("bigint"), "event_timestamp",
                       "PULocationID", "window_start", "watermark", lateness.alias("lateness_seconds"))
