"""Warehouse jobs over a data folder: staged tables, star schema, reports.

Each job takes a Spark session and the folder holding the source tables
and returns the model's DataFrame. Jobs whose model is a stored table
write it to a fresh folder under the shared checkpoint root and return
the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import NULL_KEY_PART, file_month, month_start
from meterline.operators import quality
from meterline.operators.loads import (
    change_partitions,
    filter_after_max,
    materialize_table,
    materialize_view,
    merge_upsert,
    path_exists,
    replace_contents,
    stable,
    write_table,
)
from meterline.operators.tested_tables import Tests, build
from meterline.plans import warehouse as wh
from meterline.session import work_dir
from meterline.sources.taxi import TaxiTables


def staged_yellow(t: TaxiTables) -> DataFrame:
    return wh.stage_yellow(t.yellow)


def staged_green(t: TaxiTables) -> DataFrame:
    return wh.stage_green(t.green)


def unioned(t: TaxiTables) -> DataFrame:
    return wh.union_services(staged_green(t), staged_yellow(t))


def cleaned(t: TaxiTables) -> DataFrame:
    return wh.clean_trips(unioned(t), t.payments)


def fact(t: TaxiTables) -> DataFrame:
    return wh.trip_fact(cleaned(t), t.zones)


def monthly(t: TaxiTables, start: str | None = None, end: str | None = None) -> DataFrame:
    """Monthly revenue, of the months from ``start`` to before ``end`` if given.

    The range is applied to the staged trips, so the scans read no others. A
    trip id names the pickup second, so no trip has rows on both sides.
    """
    if start is None:
        return wh.monthly_zone_revenue(fact(t))
    first, stop = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
    trips = unioned(t).filter((F.col("pickup_datetime") >= first) & (F.col("pickup_datetime") < stop))
    return wh.monthly_zone_revenue(wh.trip_fact(wh.clean_trips(trips, t.payments), t.zones))


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, written as the staged yellow table."""
    t = TaxiTables(spark, data_dir)
    return materialize_table(staged_yellow(t), work_dir(spark, "stg_yellow_tripdata"))


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, written as the staged green table."""
    t = TaxiTables(spark, data_dir)
    return materialize_table(staged_green(t), work_dir(spark, "stg_green_tripdata"))


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips, named as the view ``stg_fhv_tripdata``."""
    return materialize_view(wh.stage_fhv(TaxiTables(spark, data_dir).fhv), "stg_fhv_tripdata")


def fhv_monthly_base_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly for-hire trips and shared rides per dispatching base."""
    return wh.fhv_monthly_base_trips(wh.stage_fhv(TaxiTables(spark, data_dir).fhv))


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow staged trips stacked, named as the view ``int_trips_unioned``."""
    return materialize_view(unioned(TaxiTables(spark, data_dir)), "int_trips_unioned")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips written as a table; the trip id is checked unique and not null."""
    t = TaxiTables(spark, data_dir)
    table = materialize_table(cleaned(t), work_dir(spark, "int_trips"))
    quality.require_passed([quality.not_null_summary(table, "trip_id", "int_trips.trip_id"),
                            quality.unique_summary(table, "trip_id", "int_trips.trip_id")])
    return table


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.zone_dimension(TaxiTables(spark, data_dir).zones)


def update_trip_fact(trips: DataFrame, payments: DataFrame, zones: DataFrame, target_path: str) -> DataFrame:
    """Build or extend the trip fact at ``target_path`` from unioned trips and return it.

    The first run, or a run into a table without any pickup time, loads
    every trip. Later runs take only trips picked up after the target's
    latest pickup. They are appended, old files staying as they are, unless
    one has the id of a stored trip; then the table is merged by trip id and
    the stored row replaced. New source columns are added to the table, old
    rows holding NULL. The declared columns are checked against the contract
    before anything is written.
    """
    spark = trips.sparkSession
    latest = None
    if path_exists(spark, target_path):
        target = spark.read.option("mergeSchema", True).parquet(target_path)
        latest = target.agg(F.max("pickup_datetime")).first()[0]
    if latest is not None:
        # A trip id names the pickup second, so all rows of a trip pass or none does.
        second = F.lit(latest.replace(microsecond=0)).cast("timestamp_ntz")
        trips = trips.filter(F.col("pickup_datetime") >= second)
    built = wh.trip_fact(wh.clean_trips(trips, payments), zones)
    quality.require_contract(built.select(*wh.TRIP_FACT_COLUMNS), wh.TRIP_FACT_CONTRACT)
    if latest is None:
        return materialize_table(built, target_path)
    new_rows = stable(filter_after_max(built, target, "pickup_datetime"))
    same_second = target.filter(F.col("pickup_datetime") >= second)
    if new_rows.join(same_second, "trip_id", "left_semi").isEmpty():
        write_table(new_rows, target_path, mode="append")
    else:
        replace_contents(merge_upsert(target, new_rows, "trip_id"), target_path)
    return spark.read.option("mergeSchema", True).parquet(target_path)


def trip_fact(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The trip fact, extended when ``out`` names an earlier run's table, else built anew."""
    t = TaxiTables(spark, data_dir)
    return update_trip_fact(unioned(t), t.payments, t.zones, out or work_dir(spark, "fct_trips"))


def vendor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.vendor_dimension(unioned(TaxiTables(spark, data_dir)))


def zone_pair_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and fares per pickup and dropoff zone pair."""
    return wh.zone_pair_daily_trips(fact(TaxiTables(spark, data_dir)))


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, written as a table replaced on each run; its key is checked."""
    t = TaxiTables(spark, data_dir)
    table = materialize_table(monthly(t), work_dir(spark, "fct_monthly_zone_revenue"))
    quality.require_passed([quality.unique_combination_summary(
        table, ["pickup_zone", "revenue_month", "service_type"], "monthly_zone_revenue_key")])
    return table


def zone_revenue_ranking(spark: SparkSession, data_dir: str, service: str = "Green",
                         year: int = 2020) -> DataFrame:
    months = monthly(TaxiTables(spark, data_dir), f"{year}-01-01", f"{year + 1}-01-01")
    return wh.zone_revenue_ranking(months, service, year)


def monthly_trip_total(spark: SparkSession, data_dir: str, service: str = "Green",
                       month: str = "2019-10") -> DataFrame:
    year, number = map(int, month.split("-"))
    after = f"{year + number // 12}-{number % 12 + 1:02d}-01"
    return wh.monthly_trip_total(monthly(TaxiTables(spark, data_dir), f"{month}-01", after), service, month)


def append_new_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow rows as the target, staged green rows (two more columns) appended.

    The batch files are added beside the target's files, so the old files
    stay as written; reading with schema merging widens the table.
    """
    t = TaxiTables(spark, data_dir)
    target_path = work_dir(spark, "stg_trips_widening")
    write_table(staged_yellow(t), target_path)
    write_table(staged_green(t), target_path, mode="append")
    widened = spark.read.option("mergeSchema", True).parquet(target_path)
    return widened.select(*wh.STAGED_GREEN_COLUMNS)


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches between the built trip fact and its declared columns."""
    t = TaxiTables(spark, data_dir)
    return quality.contract_mismatches(fact(t), wh.TRIP_FACT_CONTRACT)


def merge_upsert_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Clean trips of files up to 2020-06, then those from 2020-06 on, merged by trip id into a table by pickup month.

    ``table`` names the stored table, created where absent; without it a new one is made.
    """
    t = TaxiTables(spark, data_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    table = table or f"taxi_loads.int_trips_{uuid.uuid4().hex[:12]}"
    for files in (file_month() <= "2020-06", file_month() >= "2020-06"):
        trips = wh.union_services(wh.stage_green(t.green.filter(files)), wh.stage_yellow(t.yellow.filter(files)))
        batch = wh.clean_trips(trips, t.payments).withColumn("pickup_month", month_start("pickup_datetime"))
        change_partitions(table, batch, "trip_id", "pickup_month", "pickup_datetime", merge_upsert)
    return spark.table(table).drop("pickup_month")


SERVICES = ["Green", "Yellow"]
TRIP_NOT_NULL = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
REVENUE_KEY = ["pickup_zone", "revenue_month", "service_type"]

DECLARED_TESTS = {
    "payment_types": Tests(not_null=["payment_type"], unique=["payment_type"]),
    "stage_green_trips": Tests(not_null=["vendor_id", "pickup_datetime"]),
    "stage_yellow_trips": Tests(not_null=["vendor_id", "pickup_datetime"]),
    "clean_trips": Tests(not_null=TRIP_NOT_NULL, unique=["trip_id"], accepted={"service_type": SERVICES}),
    "zone_dimension": Tests(not_null=["location_id"], unique=["location_id"]),
    "trip_fact": Tests(not_null=TRIP_NOT_NULL, unique=["trip_id"],
                       accepted={"service_type": SERVICES, "payment_type": [1, 2, 3, 4, 5]},
                       relationships={c: ("zone_dimension", "location_id")
                                      for c in ("pickup_location_id", "dropoff_location_id")}),
    "vendor_dimension": Tests(not_null=["vendor_id"], unique=["vendor_id"]),
    "monthly_zone_revenue": Tests(not_null=[*REVENUE_KEY, "revenue_monthly_total_amount", "total_monthly_trips"],
                                  unique_together=REVENUE_KEY, accepted={"service_type": SERVICES}),
}


def checked_fact(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip fact, refused when its columns differ from the declared ones."""
    built = wh.trip_fact(clean, zones)
    quality.require_contract(built, wh.TRIP_FACT_CONTRACT)
    return built


def built_warehouse(t: TaxiTables, out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """All models written under ``out``, each from the tables before it, and the results of their tests."""
    return build(t.spark, {
        "payment_types": lambda _: t.payments,
        "stage_green_trips": lambda _: staged_green(t),
        "stage_yellow_trips": lambda _: staged_yellow(t),
        "clean_trips": lambda w: wh.clean_trips(
            wh.union_services(w["stage_green_trips"], w["stage_yellow_trips"]), w["payment_types"]),
        "zone_dimension": lambda _: wh.zone_dimension(t.zones),
        "trip_fact": lambda w: checked_fact(w["clean_trips"], t.zones),
        "vendor_dimension": lambda w: wh.vendor_dimension(w["trip_fact"]),
        "monthly_zone_revenue": lambda w: wh.monthly_zone_revenue(w["trip_fact"]),
    }, DECLARED_TESTS, out)


def warehouse_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the whole warehouse at ``out`` and test it: rows, tests and failed tests of each model.

    Tables of an earlier run are replaced. Which tests failed, and on how many
    rows, is in ``{out}/test_results``.
    """
    _, results = built_warehouse(TaxiTables(spark, data_dir), out or work_dir(spark, "warehouse"))
    return results.groupBy("model", "row_count").agg(
        F.count("test").cast("int").alias("tests"), F.count_if(F.col("status") == "fail").cast("int").alias("failed_tests"))


def warehouse_tests(spark: SparkSession, data_dir: str, as_of: str = "2022-01-02 12:00:00") -> DataFrame:
    """Every declared warehouse test, one row each: check name, failures, status.

    The warehouse is built once and its written tables are tested. Freshness
    counts 1 for a source in error; a warning does not fail.
    """
    t = TaxiTables(spark, data_dir)
    tables, results = built_warehouse(t, work_dir(spark, "warehouse"))
    checks = [results.select(F.concat_ws(".", "model", "test").alias("check_name"), "failures", "status"),
              quality.summary(quality.contract_mismatches(tables["trip_fact"], wh.TRIP_FACT_CONTRACT), "trip_fact.contract")]
    for service, ts in [("green", "lpep_pickup_datetime"), ("fhv", "pickup_datetime"),
                        ("yellow", "tpep_pickup_datetime")]:
        fresh = quality.freshness(t.trips(service, [ts]), ts, as_of, service)
        checks.append(quality.row_tests(fresh, {f"source_freshness.{service}": F.col("status") == "error"}))
    return quality.report(checks)


# ---- reference SQL (DuckDB, source tables as views) stating what each model returns ----

_MONEY_SQL = ", ".join(f"CAST({c} AS DECIMAL(18,3)) AS {c}" for c in wh.MONEY_COLUMNS)

STAGE_YELLOW_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count, {_MONEY_SQL}, CAST(payment_type AS INTEGER) AS payment_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_GREEN_TRIPS_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count, {_MONEY_SQL},
       TRY_CAST(payment_type AS INTEGER) AS payment_type, TRY_CAST(trip_type AS INTEGER) AS trip_type,
       CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id, CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
       CAST(SR_Flag AS INTEGER) AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_MONTHLY_BASE_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*)::BIGINT AS trip_count, count(*) FILTER (WHERE TRY_CAST(SR_Flag AS INTEGER) = 1)::BIGINT
       AS shared_ride_count
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
GROUP BY 1, 2
"""

UNION_TRIPS_SQL = f"""
SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_TRIPS_SQL})
UNION ALL
SELECT *, 1 AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, 'Yellow' AS service_type
FROM ({STAGE_YELLOW_TRIPS_SQL})
"""

_NULL_PART = f"'{NULL_KEY_PART}'"

_TRIP_ID_SQL = f"""md5(concat_ws('-',
    coalesce(CAST(vendor_id AS VARCHAR), {_NULL_PART}),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), {_NULL_PART}),
    coalesce(CAST(pickup_location_id AS VARCHAR), {_NULL_PART}),
    coalesce(service_type, {_NULL_PART})))"""

_CLEAN_ORDER_SQL = ", ".join(["dropoff_datetime NULLS LAST"] + [
    f"{c} NULLS LAST" for c in wh.CLEAN_COLUMNS if c != "dropoff_datetime"])

CLEAN_TRIPS_SQL = f"""
WITH u AS ({UNION_TRIPS_SQL}),
described AS (
    SELECT {_TRIP_ID_SQL} AS trip_id, u.* EXCLUDE (payment_type),
           coalesce(u.payment_type, 0) AS payment_type
    FROM u),
named AS (
    SELECT d.*, coalesce(p.description, 'Unknown') AS payment_type_description
    FROM described d LEFT JOIN payment_types p ON d.payment_type = p.payment_type)
SELECT {", ".join(wh.CLEAN_COLUMNS)} FROM named
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {_CLEAN_ORDER_SQL}) = 1
"""

ZONE_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
"""

TRIP_FACT_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL})
SELECT c.trip_id, c.vendor_id, c.service_type, c.rate_code_id, c.pickup_location_id,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, c.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, c.pickup_datetime, c.dropoff_datetime,
       c.store_and_fwd_flag, c.passenger_count, c.trip_distance, c.trip_type,
       CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime))
            AS BIGINT) AS trip_duration_minutes,
       c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee, c.improvement_surcharge,
       c.total_amount, c.payment_type, c.payment_type_description
FROM c LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.LocationID
       LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.LocationID
"""

VENDOR_DIMENSION_SQL = f"""
SELECT DISTINCT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM ({TRIP_FACT_SQL})
"""

_REVENUE_SUMS_SQL = ", ".join(f"CAST(sum({src}) AS DOUBLE) AS revenue_monthly_{name}" for name, src in wh.REVENUE_SUMS)

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, revenue_month, service_type, {_REVENUE_SUMS_SQL},
       count(*)::BIGINT AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM (SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month FROM ({TRIP_FACT_SQL}))
GROUP BY pickup_zone, revenue_month, service_type
"""

ZONE_REVENUE_RANKING_SQL = f"""
WITH totals AS (
    SELECT pickup_zone, sum(revenue_monthly_total_amount) AS total_revenue,
           sum(total_monthly_trips)::BIGINT AS total_trips
    FROM ({MONTHLY_ZONE_REVENUE_SQL})
    WHERE service_type = 'Green' AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
    GROUP BY pickup_zone)
SELECT pickup_zone, total_revenue, total_trips,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
SELECT coalesce(sum(total_monthly_trips), 0)::BIGINT AS total_trips FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

CHECK_UNIQUE_SQL = f"""
SELECT trip_id, count(*)::BIGINT AS occurrences
FROM (SELECT {_TRIP_ID_SQL} AS trip_id FROM ({UNION_TRIPS_SQL}))
WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = f"""
SELECT CAST(pickup_location_id AS VARCHAR) AS failing_value, count(*)::BIGINT AS failing_rows
FROM ({TRIP_FACT_SQL}) f
WHERE pickup_location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = f.pickup_location_id)
GROUP BY pickup_location_id
"""

CHECK_CONTRACT_SQL = """
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
       CAST(NULL AS VARCHAR) AS actual_type
WHERE false
"""

APPEND_NEW_COLUMNS_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DECIMAL(18,3)) AS ehail_fee
FROM ({STAGE_YELLOW_TRIPS_SQL})
UNION ALL SELECT * FROM ({STAGE_GREEN_TRIPS_SQL})
"""


def _clean_of_months(condition: str) -> str:
    """Clean trips over the source rows whose file month satisfies ``condition``."""
    month = "regexp_extract(filename, '(\\d{4}-\\d{2})', 1)"
    return (CLEAN_TRIPS_SQL
            .replace("FROM yellow_trips WHERE", f"FROM yellow_trips WHERE {month} {condition} AND")
            .replace("FROM green_trips WHERE", f"FROM green_trips WHERE {month} {condition} AND"))


MERGE_UPSERT_SQL = f"""
WITH t AS ({_clean_of_months("<= '2020-06'")}),
     b AS ({_clean_of_months(">= '2020-06'")})
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM b)
UNION ALL SELECT * FROM b
"""

ZONE_PAIR_DAILY_TRIPS_SQL = f"""
SELECT pickup_zone, dropoff_zone, CAST(pickup_datetime AS DATE) AS pickup_date,
       count(*)::BIGINT AS trip_count, sum(total_amount) AS total_amount
FROM ({TRIP_FACT_SQL})
GROUP BY 1, 2, 3
"""


def _failing(table: str, tests: dict[str, str]) -> str:
    """One row for a model: its rows and how many of the given failing-row counts are above zero."""
    failed = " + ".join(f"CAST(({count}) > 0 AS INTEGER)" for count in tests.values())
    return (f"SELECT '{table}' AS model, (SELECT count(*) FROM {table})::BIGINT AS row_count, "
            f"{len(tests)} AS tests, CAST({failed} AS INTEGER) AS failed_tests")


def _model_tests(table: str, tests: Tests) -> dict[str, str]:
    """The count of failing rows of each test as a scalar query."""
    found = {f"{c} not null": f"SELECT count(*) FROM {table} WHERE {c} IS NULL" for c in tests.not_null}
    for keys in [[c] for c in tests.unique] + ([tests.unique_together] if tests.unique_together else []):
        given = f"WHERE {keys[0]} IS NOT NULL" if len(keys) == 1 else ""
        names = ", ".join(keys)
        found[f"{names} unique"] = (f"SELECT count(*) FROM (SELECT {names} FROM {table} {given} "
                                    f"GROUP BY {names} HAVING count(*) > 1)")
    for c, values in tests.accepted.items():
        found[f"{c} accepted"] = f"SELECT count(*) FROM {table} WHERE {c} NOT IN ({', '.join(map(repr, values))})"
    for c, (parent, key) in tests.relationships.items():
        found[f"{c} known"] = f"SELECT count(*) FROM {table} WHERE {c} NOT IN (SELECT {key} FROM {parent})"
    return found


WAREHOUSE_BUILD_SQL = f"""
WITH stage_green_trips AS ({STAGE_GREEN_TRIPS_SQL}), stage_yellow_trips AS ({STAGE_YELLOW_TRIPS_SQL}),
     clean_trips AS MATERIALIZED ({CLEAN_TRIPS_SQL}), zone_dimension AS ({ZONE_DIMENSION_SQL}),
     trip_fact AS MATERIALIZED ({TRIP_FACT_SQL}), vendor_dimension AS ({VENDOR_DIMENSION_SQL}),
     monthly_zone_revenue AS MATERIALIZED ({MONTHLY_ZONE_REVENUE_SQL})
{" UNION ALL ".join(_failing(name, _model_tests(name, tests)) for name, tests in DECLARED_TESTS.items())}
"""
