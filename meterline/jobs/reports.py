"""Reports on trips and on the quality of their monthly files, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import file_month
from meterline.jobs import warehouse
from meterline.operators.loads import materialize_table, write_table
from meterline.operators.relational import union_by_name
from meterline.plans import fact_reports
from meterline.plans import warehouse as wh
from meterline.session import work_dir
from meterline.sources.taxi import TaxiTables

PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}


def file_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every monthly file: rows, nulls and distinct values, to show where a column thins out."""
    t = TaxiTables(spark, data_dir)
    return union_by_name([fact_reports.column_profile(t.trips(service)).select(F.lit(service).alias("service"), "*")
                          for service in PICKUP])


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, the share of its rows picked up in another month."""
    t = TaxiTables(spark, data_dir)
    return union_by_name([fact_reports.late_arrivals(t.trips(service, ["filename", pickup]), pickup)
                          .select(F.lit(service).alias("service"), "*") for service, pickup in PICKUP.items()])


def vendor_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.vendor_monthly_revenue(warehouse.fact(TaxiTables(spark, data_dir)))


def zone_revenue_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.year_on_year(warehouse.monthly(TaxiTables(spark, data_dir)))


def trip_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Trips that cannot be right, with the rules they break.

    The trip fact is written once to ``{out}/trips`` and split into
    ``{out}/accepted`` and ``{out}/quarantined``.
    """
    t = TaxiTables(spark, data_dir)
    out = out or work_dir(spark, "trip_quarantine")
    judged = materialize_table(warehouse.fact(t), f"{out}/trips").withColumn("broken_rules", fact_reports.broken_rules())
    write_table(judged.filter("broken_rules = ''").drop("broken_rules"), f"{out}/accepted")
    quarantined = materialize_table(judged.filter("broken_rules != ''"), f"{out}/quarantined")
    return quarantined.select("trip_id", "service_type", "broken_rules")


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row per service and pickup month: kept, without a vendor, or a repeat."""
    t = TaxiTables(spark, data_dir)
    raw = {name: (t.trips(service, ["VendorID", PICKUP[service]]), PICKUP[service])
           for name, service in (("Yellow", "yellow"), ("Green", "green"))}
    return fact_reports.count_reconciliation(raw, warehouse.unioned(t), warehouse.fact(t))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late files changed each month's trips and revenue since it was first published.

    All rows of a trip have one pickup month, so the trips first published are
    those built from the files up to that month.
    """
    t = TaxiTables(spark, data_dir)

    def on_time(service: str) -> DataFrame:
        month = file_month()
        return t.trips(service).filter((month != "") & (month <= F.date_format(PICKUP[service], "yyyy-MM")))

    first = wh.union_services(wh.stage_green(on_time("green")), wh.stage_yellow(on_time("yellow")))
    return fact_reports.restatements(wh.clean_trips(first, t.payments), warehouse.cleaned(t))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.route_travel_times(warehouse.fact(TaxiTables(spark, data_dir)))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_reports.peak_trips(warehouse.fact(TaxiTables(spark, data_dir)))


# ---- reference SQL (DuckDB, source tables as views) stating what each report returns ----

_FACT = warehouse.TRIP_FACT_SQL

# Columns by service, those with fractions apart: NaN and -0.0 need care there.
_PROFILED = {
    "yellow": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
               "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
               "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge"],
    "green": ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "RatecodeID", "PULocationID",
              "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
              "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
              "congestion_surcharge"],
    "fhv": ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID", "SR_Flag",
            "Affiliated_base_number"],
}

FILE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{service}' AS service, filename, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count "
    f"FROM {service}_trips GROUP BY filename" for service, columns in _PROFILED.items() for c in columns)

LATE_ARRIVAL_SHARE_SQL = " UNION ALL ".join(f"""
SELECT '{service}' AS service, filename, count(*)::BIGINT AS row_count,
       CASE WHEN regexp_matches(filename, '\\d{{4}}-\\d{{2}}') THEN count(*) FILTER (WHERE strftime({pickup}, '%Y-%m')
            != regexp_extract(filename, '\\d{{4}}-\\d{{2}}')) END::BIGINT AS other_month_rows,
       other_month_rows / row_count AS other_month_share
FROM {service}_trips GROUP BY filename
""" for service, pickup in PICKUP.items())

VENDOR_MONTHLY_REVENUE_SQL = f"""
SELECT v.vendor_name, CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS revenue_month,
       CAST(sum(f.total_amount) AS DOUBLE) AS revenue
FROM ({_FACT}) f LEFT JOIN ({warehouse.VENDOR_DIMENSION_SQL}) v ON f.vendor_id = v.vendor_id
GROUP BY 1, 2
"""

ZONE_REVENUE_YEAR_ON_YEAR_SQL = f"""
WITH m AS MATERIALIZED ({warehouse.MONTHLY_ZONE_REVENUE_SQL})
SELECT n.pickup_zone, n.revenue_month, n.service_type, n.revenue_monthly_total_amount AS revenue,
       e.revenue_monthly_total_amount AS revenue_year_earlier,
       CASE WHEN revenue_year_earlier > 0 THEN revenue / revenue_year_earlier END AS revenue_ratio
FROM m n LEFT JOIN m e ON e.pickup_zone = n.pickup_zone AND e.service_type = n.service_type
                      AND e.revenue_month + INTERVAL 12 MONTH = n.revenue_month
"""

TRIP_QUARANTINE_SQL = f"""
SELECT trip_id, service_type, concat_ws(',',
    CASE WHEN pickup_datetime IS NULL THEN 'no_pickup_time' END,
    CASE WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup' END,
    CASE WHEN fare_amount < 0 THEN 'negative_fare' END,
    CASE WHEN pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)
           OR dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_zone' END) AS broken_rules
FROM ({_FACT}) WHERE broken_rules != ''
"""

TRIP_COUNT_RECONCILIATION_SQL = f"""
WITH raw AS (
    SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS pickup, VendorID FROM yellow_trips
    UNION ALL SELECT 'Green', lpep_pickup_datetime, VendorID FROM green_trips),
delivered AS (
    SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, count(*)::BIGINT AS raw_rows,
           count(*) FILTER (WHERE VendorID IS NULL)::BIGINT AS no_vendor_rows
    FROM raw GROUP BY 1, 2),
kept AS (
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*)::BIGINT AS fact_rows
    FROM ({_FACT}) GROUP BY 1, 2)
SELECT d.service_type, d.pickup_month, raw_rows, no_vendor_rows,
       raw_rows - no_vendor_rows - coalesce(fact_rows, 0) AS repeated_rows, coalesce(fact_rows, 0) AS fact_rows
FROM delivered d LEFT JOIN kept k ON k.service_type = d.service_type
                                 AND k.pickup_month IS NOT DISTINCT FROM d.pickup_month
"""


def _published(fact: str, name: str) -> str:
    return (f"SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, "
            f"count(*)::BIGINT AS {name}_trips, CAST(sum(total_amount) AS DOUBLE) AS {name}_revenue FROM ({fact}) GROUP BY 1, 2")


def _on_time(pickup: str) -> str:
    return f"regexp_extract(filename, '\\d{{4}}-\\d{{2}}') BETWEEN '0' AND strftime({pickup}, '%Y-%m')"


_FIRST = (warehouse.CLEAN_TRIPS_SQL
          .replace("FROM yellow_trips WHERE", f"FROM yellow_trips WHERE {_on_time(PICKUP['yellow'])} AND")
          .replace("FROM green_trips WHERE", f"FROM green_trips WHERE {_on_time(PICKUP['green'])} AND"))

REVENUE_RESTATEMENTS_SQL = f"""
SELECT b.service_type, b.revenue_month, coalesce(first_trips, 0) AS first_trips, final_trips, first_revenue, final_revenue
FROM ({_published(warehouse.CLEAN_TRIPS_SQL, "final")}) b LEFT JOIN ({_published(_FIRST, "first")}) a
     ON a.service_type = b.service_type AND a.revenue_month = b.revenue_month
"""

_PLAUSIBLE = f"""
SELECT * FROM ({_FACT})
WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 1 DAY
"""

ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*)::BIGINT AS trips, quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.5) AS median_minutes,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.9) AS p90_minutes
FROM ({_PLAUSIBLE}) GROUP BY 1, 2, 3
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS MATERIALIZED ({_PLAUSIBLE}),
days AS (
    SELECT pickup_borough AS borough, greatest(pickup_datetime, day) AS start, least(dropoff_datetime, day + INTERVAL 1 DAY) AS stop,
           CAST(day AS DATE) AS day
    FROM (SELECT *, unnest([date_trunc('day', pickup_datetime), date_trunc('day', pickup_datetime) + INTERVAL 1 DAY]) AS day
          FROM trips)
    WHERE dropoff_datetime > day),
changes AS (
    SELECT borough, day, moment, sum(change) AS change
    FROM (SELECT borough, day, start AS moment, 1 AS change FROM days UNION ALL SELECT borough, day, stop, -1 FROM days)
    GROUP BY ALL),
levels AS (SELECT *, sum(change) OVER (PARTITION BY borough, day ORDER BY moment) AS trips FROM changes)
SELECT borough, day, trips::BIGINT AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_start FROM levels
QUALIFY row_number() OVER (PARTITION BY borough, day ORDER BY trips DESC, moment) = 1
"""
