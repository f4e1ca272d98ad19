"""Trip warehouse models: staging, union, cleaning, star schema, reports.

Data flows raw green and yellow trips -> staged -> unioned -> cleaned
(trip id, payment description, one row per trip) -> trip fact (zones,
duration) -> monthly revenue per pickup zone. Each model is a function
from DataFrames to a DataFrame, so one call chain composes one logical
plan and Catalyst optimises it end to end. Executors meet at two
shuffles: the per-trip deduplication and the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import (
    MONEY,
    duration_minutes,
    format_timestamp,
    month_start,
    safe_cast,
    strict_cast,
    surrogate_key,
    to_money,
    vendor_name,
)
from meterline.operators.relational import ascending_nulls_last, dedup_first, lookup_join

# Money and distance columns of a staged trip, in staged order.
MONEY_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                 "tolls_amount", "improvement_surcharge", "total_amount"]

STAGED_YELLOW_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    *MONEY_COLUMNS, "payment_type",
]
STAGED_GREEN_COLUMNS = [*STAGED_YELLOW_COLUMNS, "trip_type", "ehail_fee"]
UNIONED_COLUMNS = [*STAGED_GREEN_COLUMNS, "service_type"]
CLEAN_COLUMNS = ["trip_id", *UNIONED_COLUMNS, "payment_type_description"]

# The trip fact's declared columns and types; the write is refused when
# the built DataFrame differs.
TRIP_FACT_CONTRACT = [
    ("trip_id", "string"), ("vendor_id", "int"), ("service_type", "string"),
    ("rate_code_id", "int"), ("pickup_location_id", "int"), ("pickup_borough", "string"),
    ("pickup_zone", "string"), ("dropoff_location_id", "int"), ("dropoff_borough", "string"),
    ("dropoff_zone", "string"), ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"), ("store_and_fwd_flag", "string"),
    ("passenger_count", "int"), ("trip_distance", MONEY), ("trip_type", "int"),
    ("trip_duration_minutes", "bigint"), ("fare_amount", MONEY), ("extra", MONEY),
    ("mta_tax", MONEY), ("tip_amount", MONEY), ("tolls_amount", MONEY),
    ("ehail_fee", MONEY), ("improvement_surcharge", MONEY), ("total_amount", MONEY),
    ("payment_type", "int"), ("payment_type_description", "string"),
]
TRIP_FACT_COLUMNS = [name for name, _ in TRIP_FACT_CONTRACT]

REVENUE_SUMS = [("fare", "fare_amount"), ("extra", "extra"), ("mta_tax", "mta_tax"),
                ("tip_amount", "tip_amount"), ("tolls_amount", "tolls_amount"),
                ("ehail_fee", "ehail_fee"), ("improvement_surcharge", "improvement_surcharge"),
                ("total_amount", "total_amount")]


def _staged_common(raw: DataFrame, pickup: str, dropoff: str, code_cast) -> list:
    return [
        strict_cast("VendorID", "int").alias("vendor_id"),
        code_cast("RatecodeID", "int").alias("rate_code_id"),
        strict_cast("PULocationID", "int").alias("pickup_location_id"),
        strict_cast("DOLocationID", "int").alias("dropoff_location_id"),
        F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag").cast("string"),
        strict_cast("passenger_count", "int").alias("passenger_count"),
        *[to_money(c).alias(c) for c in MONEY_COLUMNS],
        code_cast("payment_type", "int").alias("payment_type"),
    ]


def stage_yellow(raw: DataFrame) -> DataFrame:
    """17 typed, renamed columns; strict casts; rows without a vendor dropped."""
    return (raw.filter(F.col("VendorID").isNotNull())
            .select(*_staged_common(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", strict_cast)))


def stage_green(raw: DataFrame) -> DataFrame:
    """19 typed columns; lenient casts on rate code, trip type and payment type."""
    return (raw.filter(F.col("VendorID").isNotNull())
            .select(*_staged_common(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime", safe_cast),
                    safe_cast("trip_type", "int").alias("trip_type"),
                    to_money("ehail_fee").alias("ehail_fee")))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Seven typed, renamed for-hire columns; rows without a dispatching base dropped."""
    return (raw.filter(F.col("dispatching_base_num").isNotNull())
            .select(F.col("dispatching_base_num").cast("string"),
                    F.col("pickup_datetime").cast("timestamp_ntz"),
                    F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
                    strict_cast("PUlocationID", "int").alias("pickup_location_id"),
                    strict_cast("DOlocationID", "int").alias("dropoff_location_id"),
                    strict_cast("SR_Flag", "int").alias("sr_flag"),
                    F.col("Affiliated_base_number").cast("string").alias("affiliated_base_number")))


def fhv_monthly_base_trips(staged: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, and how many were shared rides.

    Base numbers are heavily skewed; the count is a partial aggregate, so a
    base with a large share of the trips is combined in every map task
    before the shuffle. A NULL pickup time forms its own month group.
    """
    month = F.date_trunc("month", F.col("pickup_datetime")).cast("date")
    return (staged.groupBy("dispatching_base_num", month.alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.count_if(F.col("sr_flag") == 1).alias("shared_ride_count")))


def union_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Staged green and yellow trips stacked into 20 columns with a service label.

    Yellow trips are street hails with no e-hail fee, so they get trip type 1
    and a zero fee.
    """
    green_rows = green.select(*STAGED_GREEN_COLUMNS, F.lit("Green").alias("service_type"))
    yellow_rows = yellow.select(
        *STAGED_YELLOW_COLUMNS,
        F.lit(1).cast("int").alias("trip_type"),
        F.lit(0).cast(MONEY).alias("ehail_fee"),
        F.lit("Yellow").alias("service_type"),
    ).select(*UNIONED_COLUMNS)
    return green_rows.unionByName(yellow_rows)


def trip_id(vendor="vendor_id", pickup="pickup_datetime", location="pickup_location_id",
            service="service_type"):
    """Trip id: hex MD5 of vendor, pickup second, pickup zone and service."""
    return surrogate_key(vendor, format_timestamp(pickup), location, service)


def with_payment_description(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """NULL payment codes become 0; codes without a lookup row read 'Unknown'."""
    lookup = payments.select(F.col("payment_type").cast("int").alias("payment_type"),
                             F.col("description").alias("payment_type_description"))
    return (lookup_join(trips.withColumn("payment_type", F.coalesce("payment_type", F.lit(0))),
                        lookup, "payment_type")
            .withColumn("payment_type_description",
                        F.coalesce("payment_type_description", F.lit("Unknown"))))


def clean_trips(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """Trip id and payment description added, then one row per trip id.

    Per vendor, pickup second, pickup zone and service the earliest dropoff
    wins (NULL last); remaining ties go to the row first in ascending order
    of the other columns, so the pick is deterministic. Columns that a union
    has beyond the known ones are kept.
    """
    more = [c for c in unioned.columns if c not in UNIONED_COLUMNS]
    described = with_payment_description(unioned, payments)
    order = [F.col("dropoff_datetime").asc_nulls_last(),
             *ascending_nulls_last([c for c in CLEAN_COLUMNS if c not in ("trip_id", "dropoff_datetime")])]
    # The parts of the trip id group exactly the rows of one trip and spread hot
    # zones over many keys, and the id's 32 characters are not shuffled. The
    # service is one of them, so a filter on it reaches the scans.
    key = [F.date_trunc("second", "pickup_datetime"), "vendor_id", "pickup_location_id", "service_type"]
    return dedup_first(described, key, order).withColumn("trip_id", trip_id()).select(*CLEAN_COLUMNS, *more)


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup keyed by ``location_id``."""
    return zones.select(F.col("LocationID").cast("int").alias("location_id"),
                        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"),
                        F.col("service_zone"))


def trip_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips with pickup and dropoff zones and the duration in minutes.

    The zone lookup is joined twice, once per role. Columns of the clean
    trips beyond the known ones follow the declared columns.
    """
    more = [c for c in clean.columns if c not in CLEAN_COLUMNS]
    dim = zone_dimension(zones)
    pickup = dim.select(F.col("location_id").alias("pickup_location_id"),
                        F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    dropoff = dim.select(F.col("location_id").alias("dropoff_location_id"),
                         F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    joined = lookup_join(lookup_join(clean, pickup, "pickup_location_id"), dropoff, "dropoff_location_id")
    return (joined.withColumn("trip_duration_minutes",
                              duration_minutes("pickup_datetime", "dropoff_datetime"))
            .select(*TRIP_FACT_COLUMNS, *more))


def zone_pair_daily_trips(fact: DataFrame) -> DataFrame:
    """Trips and fare total per pickup zone, dropoff zone and pickup day.

    A route report over the trip fact; the count and sum are partial
    aggregates, so a busy zone pair is combined before the shuffle.
    """
    return (fact.groupBy("pickup_zone", "dropoff_zone", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount")))


def vendor_dimension(trips: DataFrame) -> DataFrame:
    """Vendors seen in the trips, with their names."""
    return (trips.select("vendor_id").distinct()
            .withColumn("vendor_name", vendor_name("vendor_id")))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: money sums, trips and means.

    Rows group by the zone name itself, so ids sharing a name merge; trips
    without a zone form one group labelled 'Unknown Zone'. Sums stay exact
    decimals until the final cast; the mean distance is the exact sum
    divided by the non-null count.
    """
    sums = [F.sum(src).cast("double").alias(f"revenue_monthly_{name}") for name, src in REVENUE_SUMS]
    grouped = fact.groupBy(F.col("pickup_zone"), month_start("pickup_datetime").alias("revenue_month"),
                           F.col("service_type"))
    return (grouped.agg(*sums,
                        F.count(F.lit(1)).alias("total_monthly_trips"),
                        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                        (F.sum("trip_distance").cast("double") / F.count("trip_distance"))
                        .alias("avg_monthly_trip_distance"))
            .withColumn("pickup_zone", F.coalesce("pickup_zone", F.lit("Unknown Zone"))))


def zone_revenue_ranking(monthly: DataFrame, service: str, year: int) -> DataFrame:
    """Zones of one service ranked by revenue summed over one year.

    The input is the monthly report, already one row per zone and month, so
    the ranking window sees at most one row per zone name.
    """
    from pyspark.sql import Window

    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    totals = (monthly.filter((F.col("service_type") == service)
                             & (F.col("revenue_month") >= F.to_date(F.lit(start)))
                             & (F.col("revenue_month") < F.to_date(F.lit(end))))
              .groupBy("pickup_zone")
              .agg(F.sum("revenue_monthly_total_amount").alias("total_revenue"),
                   F.sum("total_monthly_trips").cast("bigint").alias("total_trips")))
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return totals.withColumn("rank", F.rank().over(w).cast("int"))


def monthly_trip_total(monthly: DataFrame, service: str, month: str) -> DataFrame:
    """Trips of one service in one month (``YYYY-MM``), 0 when none."""
    return (monthly.filter((F.col("service_type") == service)
                           & (F.col("revenue_month") == F.to_date(F.lit(f"{month}-01"))))
            .agg(F.coalesce(F.sum("total_monthly_trips"), F.lit(0)).cast("bigint").alias("total_trips")))
