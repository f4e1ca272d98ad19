"""Jobs over the raw trip tables: reports, layouts, checks and loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import file_month, month_start
from meterline.functions.naming import normalize_names
from meterline.operators import loads, quality
from meterline.plans import layout, trip_reports
from meterline.plans import warehouse as wh
from meterline.session import work_dir
from meterline.sources.taxi import SOURCE_TABLES, TaxiTables



def trips_on_day(spark: SparkSession, data_dir: str, day: str = "2021-11-15") -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.trips_on_day(t.trips("yellow", ["tpep_pickup_datetime"]), "tpep_pickup_datetime", day)


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.longest_trip_hours(t.yellow, "tpep_pickup_datetime", "tpep_dropoff_datetime")


def trips_per_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.trips_per_zone_name(t.trips("yellow", ["PULocationID"]), t.zones)


def rarest_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.rarest_pickup_zone(t.trips("yellow", ["PULocationID"]), t.zones)


def count_zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.count_where(t.trips("yellow", ["fare_amount"]), F.col("fare_amount") == 0,
                                    "zero_fare_trips")


def count_distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.count_distinct_values(t.trips("yellow", ["PULocationID"]), "PULocationID",
                                              "distinct_pickup_locations")


def approx_distinct_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.approx_distinct_pairs(t.trips("yellow", ["PULocationID", "DOLocationID"]),
                                              "PULocationID", "DOLocationID")


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_names(TaxiTables(spark, data_dir).yellow)


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return trip_reports.rows_per_source_file(
        {s: t.trips(s, ["filename"]) for s in ("yellow", "green", "fhv")})


def _yellow_schema_with(t: TaxiTables, name: str, type_: str = "date"):
    from pyspark.sql.types import StructType, _parse_datatype_string

    base = t.yellow.schema
    return StructType(base.fields).add(name, _parse_datatype_string(type_))


def partition_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written partitioned by pickup day and read back."""
    t = TaxiTables(spark, data_dir)
    path = work_dir(spark, "yellow_by_pickup_day")
    layout.write_partitioned(t.yellow, path, "tpep_pickup_datetime", "pickup_date")
    return layout.read_partitioned(spark, path, _yellow_schema_with(t, "pickup_date"))


def cluster_trips_by_vendor(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Yellow trips by dropoff day, each file sorted by vendor; a table already at ``out`` is used as it is."""
    t = TaxiTables(spark, data_dir)
    path = out or work_dir(spark, "yellow_by_dropoff_day")
    if not loads.path_exists(spark, f"{path}/_SUCCESS"):
        layout.write_clustered(t.yellow, path, "tpep_dropoff_datetime", "dropoff_date", ["VendorID"])
    return layout.read_partitioned(spark, path, _yellow_schema_with(t, "dropoff_date"))


def vendors_between(table: DataFrame, day_col: str, first: str, last: str) -> DataFrame:
    """Distinct vendors on days ``first`` to ``last`` inclusive, pruned by partition."""
    return (table.filter(F.col(day_col).between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
            .select("VendorID").distinct())


def distinct_vendors_in_range(spark: SparkSession, data_dir: str, first: str = "2020-03-01",
                              last: str = "2020-03-15", table: str | None = None) -> DataFrame:
    """Distinct vendors dropped off in a date range, from the day-partitioned table at ``table``.

    The table is written first where it is absent.
    """
    return vendors_between(cluster_trips_by_vendor(spark, data_dir, table), "dropoff_date", first, last)


def external_trip_table(spark: SparkSession, data_dir: str, pattern: str = "*.parquet") -> DataFrame:
    """The yellow trip files that fit ``pattern``, registered in place as ``taxi_raw.yellow_trips_external``."""
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_raw")
    return layout.register_external(spark, "taxi_raw.yellow_trips_external",
                                    TaxiTables(spark, data_dir).path("yellow_trips"), pattern)


def rewrite_into_files(spark: SparkSession, data_dir: str, file_name: str = "yellow_tripdata_2021-11.csv",
                       path: str | None = None) -> DataFrame:
    """One month of yellow trips rewritten as exactly four similar files, read back."""
    t = TaxiTables(spark, data_dir)
    path = path or work_dir(spark, "yellow_2021_11_in_four")
    layout.write_in_files(t.yellow.filter(F.col("filename") == file_name), path, 4)
    return spark.read.parquet(path)


def file_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "yellow_2021_11_in_four")
    rewrite_into_files(spark, data_dir, path=path)
    return layout.file_size_report(spark, path)


def register_sources(spark: SparkSession, data_dir: str, database: str = "taxi_sources") -> str:
    """Register the source tables of ``data_dir`` in one namespace, read in place."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SOURCE_TABLES:
        layout.register_external(spark, f"{database}.{name}", f"{data_dir.rstrip('/')}/{name}.parquet")
    return database


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    TaxiTables(spark, data_dir)
    return layout.describe_tables(spark, register_sources(spark, data_dir))


# ---- data-quality checks on raw and modelled trips ----

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_violations(TaxiTables(spark, data_dir).yellow, "VendorID")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_violations(TaxiTables(spark, data_dir).yellow, "fare_amount")


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_positive_violations(TaxiTables(spark, data_dir).yellow, "trip_distance")


# Rate codes of the trip-record data dictionary.
ACCEPTED_RATE_CODES = ["1", "2", "3", "4", "5", "6"]


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return quality.accepted_values_violations(t.trips("yellow", ["RatecodeID"]), "RatecodeID",
                                              ACCEPTED_RATE_CODES)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TaxiTables(spark, data_dir)
    return quality.unique_combination_violations(
        t.yellow, ["VendorID", "tpep_pickup_datetime", "PULocationID"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids of unioned trips that repeat before deduplication."""
    from meterline.jobs.warehouse import unioned

    t = TaxiTables(spark, data_dir)
    return quality.unique_violations(unioned(t).select(wh.trip_id().alias("trip_id")), "trip_id")


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones of the trip fact without a zone row; clean trips hold the same ids."""
    from meterline.jobs.warehouse import cleaned

    t = TaxiTables(spark, data_dir)
    return quality.relationship_violations(cleaned(t), "pickup_location_id", t.zones, "LocationID")


def check_freshness(spark: SparkSession, data_dir: str, as_of: str = "2022-01-02 12:00:00") -> DataFrame:
    t = TaxiTables(spark, data_dir)
    sources = [("green", "green", "lpep_pickup_datetime"), ("fhv", "fhv", "pickup_datetime"),
               ("yellow", "yellow", "tpep_pickup_datetime")]
    return quality.report([quality.freshness(t.trips(s, [ts]), ts, as_of, label)
                           for label, s, ts in sources])


# ---- load strategies ----

def delete_insert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Files up to 2020-06, then files from 2020-06 on, each replacing the stored trips whose keys it holds.

    ``table`` names the stored table, partitioned by pickup month and created
    where absent; without it a new one is made.
    """
    t = TaxiTables(spark, data_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    table = table or f"taxi_loads.yellow_by_month_{uuid.uuid4().hex[:12]}"
    trips = t.yellow.withColumn("pickup_month", month_start("tpep_pickup_datetime"))
    for files in (file_month() <= "2020-06", file_month() >= "2020-06"):
        loads.change_partitions(table, trips.filter(files), ["VendorID", "tpep_pickup_datetime", "PULocationID"],
                                "pickup_month", "tpep_pickup_datetime", loads.delete_insert)
    return spark.table(table).select(*t.yellow.columns)


def trips_by_day(t: TaxiTables) -> str:
    """All yellow trips as a new stored table partitioned by pickup day; returns its name."""
    t.spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    name = f"taxi_loads.yellow_by_day_{uuid.uuid4().hex[:12]}"
    rows = layout.with_day(t.yellow, "tpep_pickup_datetime", "pickup_date")
    (rows.repartitionByRange(layout.write_tasks(rows), "pickup_date", "tpep_pickup_datetime")
     .write.partitionBy("pickup_date").saveAsTable(name))
    return name


def replace_interval(spark: SparkSession, data_dir: str, file_name: str = "yellow_tripdata_2020-04.csv",
                     start: str = "2020-03-01", end: str = "2020-04-01", table: str | None = None) -> DataFrame:
    """``[start, end)`` of the trip table replaced, in place, by that range of one monthly file.

    ``table`` names a stored table partitioned by ``pickup_date``; without it
    one is made of all yellow trips.
    """
    t = TaxiTables(spark, data_dir)
    table = table or trips_by_day(t)
    loads.replace_days(table, t.yellow.filter(F.col("filename") == file_name), "tpep_pickup_datetime", "pickup_date",
                       start, end)
    return spark.table(table).select(*t.yellow.columns)


def load_append(spark: SparkSession, data_dir: str, again: str = "yellow_tripdata_2020-01.csv") -> DataFrame:
    """Every monthly file appended to an empty table, then one file appended again."""
    t = TaxiTables(spark, data_dir)
    path = work_dir(spark, "yellow_append")
    loads.write_table(t.yellow, path, mode="append")
    loads.write_table(t.yellow.filter(F.col("filename") == again), path, mode="append")
    return spark.read.parquet(path)


def load_replace(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Monthly files loaded into a table that each load empties first, its schema kept.

    Each load replaces the one before, so of the files between the first and
    the last nothing would stay, and they are not written. ``table`` names the
    table, which is created where absent; without it a new one is made.
    """
    t = TaxiTables(spark, data_dir)
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    table = table or f"taxi_loads.yellow_replace_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], t.yellow.schema).write.saveAsTable(table)
    names = t.trips("yellow", ["filename"])
    for pick in (F.min, F.max):
        t.yellow.filter(F.col("filename") == names.select(pick("filename")).scalar()).write.insertInto(table, overwrite=True)
    return spark.table(table)


# ---- reference SQL (DuckDB, source tables as views) stating what each job returns ----

TRIPS_ON_DAY_SQL = """
SELECT count(*)::BIGINT AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2021-11-15' AND tpep_pickup_datetime < TIMESTAMP '2021-11-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000) / 3600.0)
       AS longest_hours
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""

TRIPS_PER_ZONE_NAME_SQL = """
SELECT z.Zone, count(*)::BIGINT AS trip_count
FROM yellow_trips y JOIN taxi_zones z ON TRY_CAST(y.PULocationID AS INTEGER) = z.LocationID
GROUP BY z.Zone
"""

RAREST_PICKUP_ZONE_SQL = f"""
SELECT * FROM ({TRIPS_PER_ZONE_NAME_SQL}) ORDER BY trip_count, Zone LIMIT 1
"""

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, filename
FROM yellow_trips
"""

COUNT_ZERO_FARE_TRIPS_SQL = """
SELECT count(*)::BIGINT AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0
"""

COUNT_DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT count(DISTINCT PULocationID)::BIGINT AS distinct_pickup_locations FROM yellow_trips
"""

ROWS_PER_SOURCE_FILE_SQL = """
SELECT service, filename, regexp_extract(filename, '(\\d{4}-\\d{2})', 1) AS file_month, count(*)::BIGINT AS row_count
FROM (SELECT 'yellow' AS service, filename FROM yellow_trips
      UNION ALL SELECT 'green', filename FROM green_trips
      UNION ALL SELECT 'fhv', filename FROM fhv_trips)
GROUP BY service, filename
"""

PARTITION_TRIPS_BY_DAY_SQL = """
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips
"""

CLUSTER_TRIPS_BY_VENDOR_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
"""

EXTERNAL_TRIP_TABLE_SQL = "SELECT * FROM yellow_trips"

DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-03-15'
"""

REWRITE_INTO_FILES_SQL = """
SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2021-11.csv'
"""

DESCRIBE_TABLES_SQL = """
WITH counts AS (
    SELECT 'yellow_trips' AS table_name, count(*) AS row_count FROM yellow_trips
    UNION ALL SELECT 'green_trips', count(*) FROM green_trips
    UNION ALL SELECT 'fhv_trips', count(*) FROM fhv_trips
    UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
    UNION ALL SELECT 'payment_types', count(*) FROM payment_types
    UNION ALL SELECT 'trip_messages', count(*) FROM trip_messages
    UNION ALL SELECT 'book_pages', count(*) FROM book_pages
    UNION ALL SELECT 'ride_pages', count(*) FROM ride_pages
    UNION ALL SELECT 'product_feeds', count(*) FROM product_feeds)
SELECT c.table_name, (SELECT count(*) FROM duckdb_columns() d WHERE d.table_name = c.table_name)::INTEGER
       AS column_count, c.row_count::BIGINT AS row_count
FROM counts c
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM yellow_trips WHERE VendorID IS NULL"

CHECK_NON_NEGATIVE_SQL = "SELECT * FROM yellow_trips WHERE fare_amount < 0"

CHECK_POSITIVE_SQL = "SELECT * FROM yellow_trips WHERE trip_distance <= 0"

CHECK_ACCEPTED_VALUES_SQL = """
SELECT RatecodeID AS failing_value, count(*)::BIGINT AS failing_rows FROM yellow_trips
WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN ('1', '2', '3', '4', '5', '6')
GROUP BY RatecodeID
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT VendorID, tpep_pickup_datetime, PULocationID, count(*)::BIGINT AS occurrences FROM yellow_trips
GROUP BY VendorID, tpep_pickup_datetime, PULocationID HAVING count(*) > 1
"""

CHECK_FRESHNESS_SQL = """
WITH newest AS (
    SELECT 'green' AS source, max(lpep_pickup_datetime) AS newest FROM green_trips
    UNION ALL SELECT 'fhv', max(pickup_datetime) FROM fhv_trips
    UNION ALL SELECT 'yellow', max(tpep_pickup_datetime) FROM yellow_trips),
aged AS (
    SELECT source, newest,
           trunc((epoch_us(TIMESTAMP '2022-01-02 12:00:00') - epoch_us(newest)) / 1000000) / 3600.0 AS age_hours
    FROM newest)
SELECT source, newest, age_hours,
       CASE WHEN newest IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM aged
"""

DELETE_INSERT_SQL = """
WITH t AS (SELECT * FROM yellow_trips WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) <= '2020-06'),
     b AS (SELECT * FROM yellow_trips WHERE regexp_extract(filename, '(\\d{4}-\\d{2})', 1) >= '2020-06')
SELECT * FROM t WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.VendorID = t.VendorID AND b.tpep_pickup_datetime = t.tpep_pickup_datetime
                      AND b.PULocationID = t.PULocationID)
UNION ALL SELECT * FROM b
"""

REPLACE_INTERVAL_SQL = """
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2020-03-01'
   OR tpep_pickup_datetime >= TIMESTAMP '2020-04-01'
UNION ALL
SELECT * FROM yellow_trips
WHERE filename = 'yellow_tripdata_2020-04.csv'
  AND tpep_pickup_datetime >= TIMESTAMP '2020-03-01' AND tpep_pickup_datetime < TIMESTAMP '2020-04-01'
"""

LOAD_APPEND_SQL = """
SELECT * FROM yellow_trips
UNION ALL SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2020-01.csv'
"""

LOAD_REPLACE_SQL = """
SELECT * FROM yellow_trips WHERE filename = 'yellow_tripdata_2021-12.csv'
"""
