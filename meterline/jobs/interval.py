"""Interval ELT jobs over a data folder, for the run interval 2020-01-01 to 2020-04-01."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import quality
from meterline.operators.loads import materialize_table, write_table
from meterline.plans import interval as iv
from meterline.session import work_dir
from meterline.sources.taxi import TaxiTables

START, END = "2020-01-01", "2020-04-01"
SERVICES = ("yellow", "green")


def ingested(t: TaxiTables, start: str = START, end: str = END) -> DataFrame:
    return iv.ingest_months({s: t.trips(s) for s in SERVICES}, start, end)


def staged(t: TaxiTables, start: str = START, end: str = END) -> DataFrame:
    return iv.stage_interval(ingested(t, start, end), t.payments, start, end)


def ingest_months(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The run's rows appended to the raw ingestion table (fresh here), read back."""
    t = TaxiTables(spark, data_dir)
    path = work_dir(spark, "ingestion_trips")
    write_table(ingested(t, start, end), path, mode="append")
    return spark.read.parquet(path)


def stage_interval(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The staged interval, written as a table replaced on each run and checked."""
    t = TaxiTables(spark, data_dir)
    quality.require_passed(iv.lookup_checks(t.payments))
    table = materialize_table(staged(t, start, end), work_dir(spark, "staging_trips"))
    quality.require_passed(iv.staging_checks(table))
    return table


def daily_trip_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The daily report, built from the checked staging table and checked itself."""
    table = stage_interval(spark, data_dir, start, end)
    report = materialize_table(iv.daily_report(table, start, end), work_dir(spark, "reports_trips_report"))
    quality.require_passed(iv.report_checks(report))
    return report


def interval_quality_checks(spark: SparkSession, data_dir: str, start: str = START,
                            end: str = END) -> DataFrame:
    """Every declared check of the interval run, in run order, one row each.

    A failing check stops the run: the steps after it are not built, and the
    report ends with the checks made so far.
    """
    t = TaxiTables(spark, data_dir)
    checks = iv.lookup_checks(t.payments)
    if quality.failed(checks):
        return quality.report(checks)
    table = materialize_table(staged(t, start, end), work_dir(spark, "staging_trips"))
    checks += iv.staging_checks(table)
    if quality.failed(checks):
        return quality.report(checks)
    report = iv.daily_report(table, start, end)
    checks += iv.report_checks(report)
    return quality.report(checks)


def check_custom_row_count(spark: SparkSession, data_dir: str, start: str = START,
                           end: str = END) -> DataFrame:
    """The staged interval must not be empty: 1 expected from a has-rows query."""
    t = TaxiTables(spark, data_dir)
    return quality.custom_check(iv.has_rows(staged(t, start, end)), 1)


# ---- reference SQL (DuckDB, source tables as views) for the 2020-01-01 to 2020-04-01 run ----

STAGE_INTERVAL_SQL = """
WITH ingested AS (
    SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID AS pu_location_id, DOLocationID AS do_location_id, fare_amount, 'yellow' AS taxi_type,
           payment_type
    FROM yellow_trips
    WHERE filename IN ('yellow_tripdata_2020-01.csv', 'yellow_tripdata_2020-02.csv', 'yellow_tripdata_2020-03.csv')
    UNION ALL
    SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, 'green',
           payment_type
    FROM green_trips
    WHERE filename IN ('green_tripdata_2020-01.csv', 'green_tripdata_2020-02.csv', 'green_tripdata_2020-03.csv')),
named AS (
    SELECT i.*, p.description AS payment_type_name
    FROM ingested i LEFT JOIN payment_types p ON i.payment_type = p.payment_type
    WHERE i.pickup_datetime >= TIMESTAMP '2020-01-01' AND i.pickup_datetime < TIMESTAMP '2020-04-01')
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type, payment_type_name
FROM named
QUALIFY row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
                                        fare_amount
                           ORDER BY taxi_type NULLS LAST, payment_type_name NULLS LAST) = 1
"""

DAILY_TRIP_REPORT_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       count(*)::BIGINT AS trip_count, CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_fare,
       CAST(sum(CAST(fare_amount AS DECIMAL(38,10))) AS DOUBLE) / count(fare_amount) AS avg_fare
FROM ({STAGE_INTERVAL_SQL})
WHERE pickup_datetime >= TIMESTAMP '2020-01-01' AND pickup_datetime < TIMESTAMP '2020-04-01'
GROUP BY trip_date, taxi_type, payment_type_name
"""

INTERVAL_QUALITY_CHECKS_SQL = f"""
WITH checks AS (
    SELECT 'payment_lookup_id_not_null' AS check_name, count(*) FILTER (WHERE payment_type IS NULL) AS failures
    FROM payment_types
    UNION ALL
    SELECT 'payment_lookup_id_unique', coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM payment_types WHERE payment_type IS NOT NULL
          GROUP BY payment_type HAVING count(*) > 1)
    UNION ALL
    SELECT 'staging_pickup_not_null', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM ({STAGE_INTERVAL_SQL})
    UNION ALL
    SELECT 'staging_row_count_greater_than_zero', CASE WHEN count(*) > 0 THEN 0 ELSE 1 END
    FROM ({STAGE_INTERVAL_SQL})
    UNION ALL
    SELECT 'report_trip_count_non_negative', count(*) FILTER (WHERE trip_count < 0) FROM ({DAILY_TRIP_REPORT_SQL}))
SELECT check_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
"""

CHECK_CUSTOM_ROW_COUNT_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END::INTEGER AS result, 1 AS expected,
       (CASE WHEN count(*) > 0 THEN 1 ELSE 0 END) = 1 AS passed
FROM ({STAGE_INTERVAL_SQL})
"""
