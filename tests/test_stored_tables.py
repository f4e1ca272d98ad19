"""Loads that change stored tables: what the tables hold afterwards, and what stays untouched."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterline.jobs import interval, trips
from meterline.operators.loads import change_partitions, delete_insert, merge_insert_only, merge_upsert
from meterline.sources.taxi import TaxiTables


def files_by_day(spark, table):
    rows = spark.table(table).select("pickup_date", F.col("_metadata.file_path").alias("f"),
                                     F.col("_metadata.file_modification_time").alias("at")).distinct().collect()
    days = {}
    for r in rows:
        days.setdefault(r.pickup_date, set()).add((r.f, r.at))
    return days


def test_replaced_interval_changes_the_stored_table(spark, small_dir):
    t = TaxiTables(spark, small_dir)
    table = trips.trips_by_day(t)
    before = files_by_day(spark, table)
    result = trips.replace_interval(spark, small_dir, table=table)
    after = files_by_day(spark, table)
    march = {day for day in before if day and f"{day:%Y-%m}" == "2020-03"}
    late = t.yellow.filter("filename = 'yellow_tripdata_2020-04.csv'").filter(
        "tpep_pickup_datetime >= '2020-03-01' AND tpep_pickup_datetime < '2020-04-01'")
    days = {r[0] for r in late.select(F.to_date("tpep_pickup_datetime")).distinct().collect()}
    assert march - days and {day for day in after if day and f"{day:%Y-%m}" == "2020-03"} == days
    assert {day: files for day, files in after.items() if day not in march | days} == {
        day: files for day, files in before.items() if day not in march}
    shown = {r[0].split("=")[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert not shown & {str(day) for day in march - days}
    assert spark.table(table).count() == result.count() == t.yellow.count() - t.yellow.filter(
        "tpep_pickup_datetime >= '2020-03-01' AND tpep_pickup_datetime < '2020-04-01'").count() + late.count()


@pytest.mark.parametrize("change,name", [(merge_upsert, "merged"), (delete_insert, "deleted")])
def test_merge_rewrites_only_partitions_it_touches(spark, change, name):
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    table = f"taxi_loads.{name}_by_day"
    spark.sql(f"DROP TABLE IF EXISTS {table}")

    def load(*rows):
        made = spark.createDataFrame(rows, "id int, v string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
        change_partitions(table, made.withColumn("pickup_date", F.to_date("at")), ["id"], "pickup_date", "at", change)

    load((1, "a", "2020-01-01 08:00:00"), (2, "b", "2020-01-02 08:00:00"), (3, "c", "2020-01-03 08:00:00"),
         (4, "d", "2020-01-03 09:00:00"), (5, "e", None))
    before = files_by_day(spark, table)
    # 2 moves to a new day and leaves its own empty, 3 changes in place, 5 gets a time.
    load((2, "B", "2020-01-04 08:00:00"), (3, "C", "2020-01-03 08:00:00"), (5, "E", "2020-01-04 09:00:00"))
    after = files_by_day(spark, table)
    assert sorted((r.id, r.v) for r in spark.table(table).collect()) == [(1, "a"), (2, "B"), (3, "C"), (4, "d"), (5, "E")]
    assert {str(day) for day in after} == {"2020-01-01", "2020-01-03", "2020-01-04"}
    kept = {day for day in before if str(day) == "2020-01-01"}
    assert all(after[day] == before[day] for day in kept) and len(kept) == 1
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 3
    load((6, "f", None))
    assert {r.id for r in spark.table(table).filter("pickup_date IS NULL").collect()} == {6}


def test_reload_empties_a_table_that_holds_rows(spark, small_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS taxi_loads")
    spark.sql("DROP TABLE IF EXISTS taxi_loads.held")
    t = TaxiTables(spark, small_dir)
    t.yellow.withColumn("filename", F.lit("held before")).write.saveAsTable("taxi_loads.held")
    schema = spark.table("taxi_loads.held").schema
    trips.load_replace(spark, small_dir, "taxi_loads.held")
    assert {r[0] for r in spark.table("taxi_loads.held").select("filename").distinct().collect()} == {
        "yellow_tripdata_2021-12.csv"}
    assert spark.table("taxi_loads.held").schema == schema


def test_external_table_reads_only_files_that_fit_the_pattern(spark, small_dir, tmp_path):
    rows = TaxiTables(spark, small_dir).yellow
    folder = f"{tmp_path}/yellow_trips.parquet"
    rows.limit(5).coalesce(1).write.parquet(folder)
    table = trips.external_trip_table(spark, str(tmp_path), "part-*.parquet")
    assert table.count() == 5
    (tmp_path / "yellow_trips.parquet" / "notes.parquet").write_text("not a table file")
    rows.limit(3).coalesce(1).write.mode("append").parquet(folder)
    spark.catalog.refreshTable("taxi_raw.yellow_trips_external")
    assert spark.table("taxi_raw.yellow_trips_external").count() == 8


@pytest.mark.parametrize("codes,expected", [
    ([1, 1, 2], {"payment_lookup_id_not_null": (0, "pass"), "payment_lookup_id_unique": (2, "fail")}),
    ([None, 2], {"payment_lookup_id_not_null": (1, "fail"), "payment_lookup_id_unique": (0, "pass")})])
def test_failing_lookup_is_reported_and_stops_the_interval_run(spark, small_dir, tmp_path, codes, expected):
    t = TaxiTables(spark, small_dir)
    for name in ("yellow_trips", "green_trips"):
        t.read(name).limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([(c, "x") for c in codes], "payment_type int, description string").write.parquet(
        f"{tmp_path}/payment_types.parquet")
    rows = interval.interval_quality_checks(spark, str(tmp_path)).collect()
    assert {r.check_name: (r.failures, r.status) for r in rows} == expected
