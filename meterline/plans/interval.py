"""Interval ELT: ingest a month range, stage one run interval, report daily.

A run covers the half-open interval ``[start, end)``. Ingestion reads
every monthly file that overlaps it, stacks the services by column name
and snake-cases the names; staging keeps the trips picked up in the
interval, names the payment type and keeps one row per trip; the report
sums fares per day, service and payment name. Checks run between the
steps, and a failing check stops the steps after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.naming import normalize_names
from meterline.operators import quality
from meterline.operators.relational import ascending_nulls_last, dedup_first, lookup_join, union_by_name

# Column order of the raw ingestion table: the yellow and green columns
# merged, each service's time columns side by side.
INGESTED_ORDER = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
                  "lpep_dropoff_datetime", "passenger_count", "trip_distance", "ratecode_id",
                  "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type", "fare_amount",
                  "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
                  "total_amount", "trip_type", "congestion_surcharge"]

STAGED_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id",
                  "fare_amount", "taxi_type", "payment_type_name"]
DEDUP_KEY = STAGED_COLUMNS[:5]


def months_overlapping(start: str | date, end: str | date) -> list[str]:
    """``YYYY-MM`` of every month overlapping ``[start, end)``; empty when end <= start."""
    s, e = datetime.fromisoformat(str(start)), datetime.fromisoformat(str(end))
    out = []
    y, m = s.year, s.month
    while s < e and datetime(y, m, 1) < e:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_file_name(service: str, month: str) -> str:
    return f"{service}_tripdata_{month}.csv"


def require_files(frames: Mapping[str, DataFrame], wanted: Mapping[str, Sequence[str]]) -> None:
    """Fail when a wanted monthly file delivered no rows.

    Only the distinct file names of the wanted months are collected, a list
    bounded by the number of files.
    """
    for service, names in wanted.items():
        if not names:
            continue
        present = {r[0] for r in frames[service].select("filename")
                   .filter(F.col("filename").isin(list(names))).distinct().collect()}
        missing = sorted(set(names) - present)
        if missing:
            raise FileNotFoundError(f"missing monthly files for {service}: {missing}")


def ingest_months(frames: Mapping[str, DataFrame], start, end,
                  extracted_at: datetime | None = None, check_files: bool = True) -> DataFrame:
    """Rows of every monthly file overlapping ``[start, end)`` for the given services.

    ``frames`` maps a service name to its raw rows, each naming its file in
    ``filename``. Columns are stacked by name (missing ones NULL), renamed
    to snake case, labelled with ``taxi_type`` and stamped with one UTC
    extraction time for the run.
    """
    months = months_overlapping(start, end)
    wanted = {s: [monthly_file_name(s, m) for m in months] for s in frames}
    if check_files:
        require_files(frames, wanted)
    stamp = (extracted_at or datetime.now(timezone.utc)).replace(tzinfo=None)
    parts = [df.filter(F.col("filename").isin(wanted[s])).drop("filename")
             .withColumn("taxi_type", F.lit(s)) for s, df in frames.items()]
    stacked = normalize_names(union_by_name(parts))
    ordered = [c for c in INGESTED_ORDER if c in stacked.columns]
    ordered += [c for c in stacked.columns if c not in ordered and c != "taxi_type"]
    return stacked.select(*ordered, "taxi_type", F.lit(stamp).cast("timestamp_ntz").alias("extracted_at"))


def stage_interval(ingested: DataFrame, payments: DataFrame, start, end) -> DataFrame:
    """Trips picked up in ``[start, end)`` with the payment name, one row per trip.

    A trip is its pickup, dropoff, both locations and fare (NULLs equal);
    the kept row is the first by taxi type, then payment name, NULL last.
    """
    cols = set(ingested.columns)
    pickup = F.coalesce(*[F.col(c) for c in ("tpep_pickup_datetime", "lpep_pickup_datetime") if c in cols])
    dropoff = F.coalesce(*[F.col(c) for c in ("tpep_dropoff_datetime", "lpep_dropoff_datetime") if c in cols])
    trips = (ingested.select(pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"),
                             "pu_location_id", "do_location_id", "fare_amount", "taxi_type", "payment_type")
             .filter((F.col("pickup_datetime") >= F.lit(str(start)).cast("timestamp_ntz"))
                     & (F.col("pickup_datetime") < F.lit(str(end)).cast("timestamp_ntz"))))
    names = payments.select(F.col("payment_type"), F.col("description").alias("payment_type_name"))
    named = lookup_join(trips, names, "payment_type").drop("payment_type")
    return dedup_first(named, DEDUP_KEY, ascending_nulls_last(["taxi_type", "payment_type_name"])) \
        .select(*STAGED_COLUMNS)


def exact_sum(col: str) -> F.Column:
    """Sum of a money double through an exact decimal, so the result does not
    depend on the order rows are added in."""
    return F.sum(F.col(col).cast("decimal(38,10)"))


def daily_report(staged: DataFrame, start, end) -> DataFrame:
    """Per pickup date, taxi type and payment name: trips, total and mean fare."""
    rows = staged.filter((F.col("pickup_datetime") >= F.lit(str(start)).cast("timestamp_ntz"))
                         & (F.col("pickup_datetime") < F.lit(str(end)).cast("timestamp_ntz")))
    return (rows.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type",
                         F.col("payment_type_name").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 exact_sum("fare_amount").alias("__sum"),
                 F.count("fare_amount").alias("__n"))
            .select("trip_date", "taxi_type", "payment_type", "trip_count",
                    F.col("__sum").cast("double").alias("total_fare"),
                    (F.col("__sum").cast("double") / F.col("__n")).alias("avg_fare")))


def lookup_checks(payments: DataFrame) -> list[DataFrame]:
    return [quality.not_null_summary(payments, "payment_type", "payment_lookup_id_not_null"),
            quality.unique_summary(payments, "payment_type", "payment_lookup_id_unique")]


def staging_checks(staged: DataFrame) -> list[DataFrame]:
    nonempty = staged.agg(F.when(F.count(F.lit(1)) > 0, 0).otherwise(1).cast("bigint").alias("failures"))
    return [quality.not_null_summary(staged, "pickup_datetime", "staging_pickup_not_null"),
            nonempty.select(F.lit("staging_row_count_greater_than_zero").alias("check_name"), "failures",
                            F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))]


def report_checks(report: DataFrame) -> list[DataFrame]:
    return [quality.summary(quality.negative_violations(report, "trip_count"),
                            "report_trip_count_non_negative")]


def has_rows(df: DataFrame) -> DataFrame:
    """One row, one column: 1 when ``df`` has a row, else 0."""
    return df.limit(1).agg(F.when(F.count(F.lit(1)) > 0, 1).otherwise(0).cast("int").alias("result"))
