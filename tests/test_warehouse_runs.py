"""Repeated runs of the trip fact and planted faults in the warehouse tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterline.jobs import warehouse
from meterline.operators.quality import CheckFailed
from meterline.operators.tested_tables import build
from meterline.plans import warehouse as wh
from meterline.sources.taxi import TaxiTables


def test_second_run_adds_later_trips_and_new_columns(spark, small_dir, tmp_path):
    t = TaxiTables(spark, small_dir)
    trips, out = warehouse.unioned(t), tmp_path / "fact"
    early = trips.filter(F.col("pickup_datetime") < F.lit("2020-06-01").cast("timestamp_ntz"))
    first = warehouse.update_trip_fact(early, t.payments, t.zones, str(out)).count()
    files = {p: p.stat().st_mtime_ns for p in out.glob("*.parquet")}
    table = warehouse.update_trip_fact(trips.withColumn("weather", F.lit("dry")), t.payments, t.zones, str(out))
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    assert table.filter("weather IS NULL").count() == first
    assert table.drop("weather").exceptAll(warehouse.fact(t)).isEmpty()
    assert table.count() == warehouse.fact(t).filter("pickup_datetime IS NOT NULL").count()
    # Nothing is later than the table now.
    assert warehouse.update_trip_fact(trips, t.payments, t.zones, str(out)).count() == table.count()


def test_each_kind_of_warehouse_test_finds_a_planted_fault(spark, small_dir, tmp_path):
    t = TaxiTables(spark, small_dir)
    fact = warehouse.fact(t).filter("payment_type BETWEEN 1 AND 5").limit(50)
    fault = (fact.limit(1).withColumns({"service_type": F.lit("Blue"), "payment_type": F.lit(0),
                                        "pickup_location_id": F.lit(999), "vendor_id": F.lit(None).cast("int")}))
    faulty = fact.union(fault).union(fault).checkpoint()
    monthly = wh.monthly_zone_revenue(faulty)
    models = {"payment_types": t.payments, "stage_green_trips": warehouse.staged_green(t),
              "stage_yellow_trips": warehouse.staged_yellow(t), "clean_trips": warehouse.cleaned(t),
              "zone_dimension": wh.zone_dimension(t.zones), "trip_fact": faulty,
              "vendor_dimension": wh.vendor_dimension(faulty), "monthly_zone_revenue": monthly.union(monthly)}
    tables, results = build(spark, {name: lambda _, df=df: df for name, df in models.items()},
                            warehouse.DECLARED_TESTS, str(tmp_path))
    failures = {f"{r.model}.{r.test}": r.failures for r in results.collect()}
    assert len(failures) == 34
    for name in ("vendor_id_not_null", "service_type_accepted_values", "payment_type_accepted_values",
                 "pickup_location_id_relationship"):
        assert failures[f"trip_fact.{name}"] == 2, name
    assert failures["trip_fact.trip_id_unique"] == 3
    assert failures["monthly_zone_revenue.key_unique"] == 2 * monthly.count()
    assert failures["clean_trips.trip_id_unique"] == failures["zone_dimension.location_id_unique"] == 0
    assert spark.read.parquet(f"{tmp_path}/test_results").count() == 34
    assert tables["trip_fact"].count() == faulty.count()


def test_fact_with_undeclared_column_is_not_written(spark, small_dir):
    t = TaxiTables(spark, small_dir)
    with pytest.raises(CheckFailed, match="undeclared"):
        warehouse.checked_fact(warehouse.cleaned(t).withColumn("undeclared", F.lit(1)), t.zones)


def test_warehouse_without_trips_has_empty_tables(spark, small_dir, tmp_path):
    t = TaxiTables(spark, small_dir)
    for name in ("yellow_trips", "green_trips"):
        t.read(name).filter("false").write.parquet(f"{tmp_path}/data/{name}.parquet")
    for name in ("taxi_zones", "payment_types"):
        t.read(name).write.parquet(f"{tmp_path}/data/{name}.parquet")
    rows = {r.model: r for r in warehouse.warehouse_build(spark, f"{tmp_path}/data", f"{tmp_path}/out").collect()}
    assert len(rows) == 8 and sum(r.tests for r in rows.values()) == 34
    assert rows["trip_fact"].row_count == 0 and rows["zone_dimension"].row_count > 0
    assert all(r.failed_tests == 0 for r in rows.values())
