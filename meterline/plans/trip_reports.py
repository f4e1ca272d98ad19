"""Reports over raw trip rows: counts, spans, zone rankings, file tallies.

Every report is one aggregation over the whole table. Lookups against
the zone table are broadcast after a size check; aggregations run a
partial phase per task before the shuffle, so hot pickup zones only
contribute one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import duration_hours
from meterline.operators.relational import count_by, filter_on_date, lookup_join, top_k


def trips_on_day(trips: DataFrame, ts: str, day: str) -> DataFrame:
    """Rows picked up on one calendar day, counted."""
    return filter_on_date(trips, ts, day).agg(F.count(F.lit(1)).alias("trip_count"))


def longest_trip_hours(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Largest dropoff-minus-pickup in whole seconds / 3600 over rows with both times."""
    return (trips.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
            .agg(F.max(duration_hours(start, end)).alias("longest_hours")))


def trips_per_zone_name(trips: DataFrame, zones: DataFrame, location: str = "PULocationID") -> DataFrame:
    """Trips per zone name; the location text is read as an integer; unmatched rows left out.

    Trips are first counted per location id (partial aggregation per task),
    so the join sees one row per id instead of one per trip.
    """
    per_id = (trips.select(F.col(location).try_cast("int").alias("LocationID"))
              .filter(F.col("LocationID").isNotNull())
              .groupBy("LocationID").agg(F.count(F.lit(1)).alias("trip_count")))
    named = lookup_join(per_id, zones.select("LocationID", "Zone"), "LocationID", how="inner")
    return named.groupBy("Zone").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def rarest_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone name with the fewest trips among names with any; ties by name."""
    counts = trips_per_zone_name(trips, zones)
    return top_k(counts, [F.col("trip_count").asc(), F.col("Zone").asc()], 1)


def count_where(df: DataFrame, predicate, name: str) -> DataFrame:
    return df.filter(predicate).agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def approx_distinct_pairs(df: DataFrame, a: str, b: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (a, b) pairs with both set, in one pass.

    The sketch is deterministic for a given input and merges per task, so
    it needs no shuffle of the rows themselves.
    """
    pairs = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    return pairs.agg(F.approx_count_distinct(F.struct(a, b), rsd=relative_error)
                     .cast("double").alias("estimate"))


def rows_per_source_file(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows each monthly file delivered, per service."""
    from functools import reduce

    tallies = [count_by(df.select("filename"), ["filename"], "row_count")
               .withColumn("service", F.lit(service)) for service, df in frames.items()]
    out = reduce(DataFrame.unionByName, tallies)
    return out.select("service", "filename",
                      F.regexp_extract("filename", r"(\d{4}-\d{2})", 1).alias("file_month"),
                      F.col("row_count").cast("bigint"))
