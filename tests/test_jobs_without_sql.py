"""Jobs whose result SQL cannot state, checked by brute force or round trip."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterline.jobs import interval, streams, trips, warehouse
from tests import brute

GREEN_FINGERPRINT = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID",
                     "DOLocationID", "fare_amount", "trip_distance"]
HEX32 = re.compile(r"^[0-9a-f]{32}$")


def month_of(name):
    return re.search(r"(\d{4}-\d{2})", name).group(1) if name else None


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir):
    if request.param == "small":
        return small_dir
    return request.getfixturevalue("odd_dir")


def test_approx_distinct_location_pairs_within_five_percent(spark, data_dir):
    rows = brute.read_rows(data_dir, "yellow_trips", ["PULocationID", "DOLocationID"])
    exact = len({(r["PULocationID"], r["DOLocationID"]) for r in rows
                 if r["PULocationID"] is not None and r["DOLocationID"] is not None})
    first = trips.approx_distinct_location_pairs(spark, data_dir).first()["estimate"]
    again = trips.approx_distinct_location_pairs(spark, data_dir).first()["estimate"]
    assert first == again
    assert abs(first - exact) <= 0.05 * exact


def test_file_size_report_four_files_and_their_mean(spark, small_dir):
    rows = trips.file_size_report(spark, small_dir).collect()
    assert len(rows) == 4
    mean = sum(r["size_bytes"] for r in rows) / 4 / 1048576
    assert all(r["avg_size_mb"] == pytest.approx(mean) for r in rows)


def test_ingest_months_reads_whole_files_of_the_range(spark, data_dir):
    months = {"2020-01", "2020-02", "2020-03"}
    expected = Counter()
    for service in ("yellow", "green"):
        for r in brute.read_rows(data_dir, f"{service}_trips", ["filename"]):
            if r["filename"] and month_of(r["filename"]) in months:
                expected[service] += 1
    out = interval.ingest_months(spark, data_dir)
    got = Counter({r["taxi_type"]: r["count"] for r in out.groupBy("taxi_type").count().collect()})
    assert got == expected
    assert out.select("extracted_at").distinct().count() <= 1
    assert "pu_location_id" in out.columns and "ratecode_id" in out.columns


def test_ingest_months_empty_range_gives_no_rows(spark, small_dir):
    assert interval.ingest_months(spark, small_dir, "2020-01-01", "2020-01-01").count() == 0


def test_stream_publish_trips_values_parse_to_their_fields(spark, data_dir):
    name = "green_tripdata_2020-10.csv"
    expected = sum(1 for r in brute.read_rows(data_dir, "green_trips", ["filename"]) if r["filename"] == name)
    out = streams.stream_publish_trips(spark, data_dir).collect()
    assert len(out) == expected
    for r in out:
        value = json.loads(r["value"])
        for field in value:
            assert value[field] == r[field]


def test_warehouse_tests_report_every_check_once(spark, data_dir):
    rows = warehouse.warehouse_tests(spark, data_dir).collect()
    names = [r[0] for r in rows]
    assert len(names) == len(set(names)) > 5
    assert {r["status"] for r in rows} <= {"pass", "fail", "warn"}


def test_merge_upsert_job_one_row_per_trip(spark, data_dir):
    out = warehouse.merge_upsert_job(spark, data_dir)
    assert out.count() == out.select("trip_id").distinct().count()
    assert out.filter(F.col("trip_id").isNull()).count() == 0
