"""Operators on small rows built here, odd rows included (NULL keys, copies, NaN)."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from meterline.functions.naming import normalize_names, snake_case
from meterline.operators import loads
from meterline.plans.interval import months_overlapping
from meterline.sources.rest import fetch_numbered_pages
from meterline.streaming.messages import is_json_object
from meterline.operators.relational import dedup_first, share_of_total
from meterline.operators.scan import running_max, sessions
from meterline.plans.trip_reports import approx_distinct_pairs
from meterline.streaming.messages import encode_green
from meterline.streaming.sinks import SessionSink
from tests import brute

KV = "k int, v string"


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_merge_upsert_replaces_matched_and_inserts_new(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], KV)
    batch = spark.createDataFrame([(2, "B"), (4, "d")], KV)
    assert rows_of(loads.merge_upsert(target, batch, "k")) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_merge_upsert_into_empty_target_is_the_batch(spark):
    target = spark.createDataFrame([], KV)
    batch = spark.createDataFrame([(1, "x"), (2, "y")], KV)
    assert rows_of(loads.merge_upsert(target, batch, "k")) == [(1, "x"), (2, "y")]


def test_merge_insert_only_keeps_copies_inside_a_batch(spark):
    target = spark.createDataFrame([(1, "a")], KV)
    batch = spark.createDataFrame([(1, "new"), (2, "b"), (2, "b")], KV)
    assert rows_of(loads.merge_insert_only(target, batch, "k")) == [(2, "b"), (2, "b")]


def test_delete_insert_null_key_part_matches_nothing(spark):
    schema = "a int, b string, v int"
    target = spark.createDataFrame([(1, "x", 1), (1, None, 2), (2, "y", 3)], schema)
    batch = spark.createDataFrame([(1, "x", 10), (1, None, 20)], schema)
    out = rows_of(loads.delete_insert(target, batch, ["a", "b"]), "a", "b", "v")
    assert out == sorted([(1, None, 2), (2, "y", 3), (1, "x", 10), (1, None, 20)], key=repr)


def test_replace_interval_keeps_rows_outside_and_null_times(spark):
    schema = "ts timestamp_ntz, v int"
    t = dt.datetime
    target = spark.createDataFrame([(t(2020, 1, 1), 1), (t(2020, 2, 1), 2), (None, 3)], schema)
    batch = spark.createDataFrame([(t(2020, 2, 2), 20), (t(2020, 3, 1), 30)], schema)
    out = loads.replace_interval(target, batch, "ts", "2020-02-01", "2020-03-01")
    assert sorted(r["v"] for r in out.collect()) == [1, 3, 20]


def test_dedup_first_keeps_one_row_per_key_by_order(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, 9), (None, 1), (None, 0)], "k int, v int")
    out = dedup_first(df, ["k"], [F.col("v").asc()])
    assert rows_of(out, "k", "v") == sorted([(1, 3), (2, 9), (None, 0)], key=repr)


def test_running_max_matches_a_plain_scan(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), i, rng.randint(0, 100)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, v int").withColumn("b", (F.col("t") / 40).cast("int"))
    out = running_max(df, ["k"], "b", [F.col("t")], "v", "m", include_current=True)
    got = {(r["k"], r["t"]): r["m"] for r in out.collect()}
    best = {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        best[k] = max(best.get(k, v), v)
        assert got[(k, t)] == best[k]


def test_sessions_match_a_plain_scan_across_time_buckets(spark):
    rng = random.Random(11)
    base = dt.datetime(2020, 1, 1)
    events = []
    for _ in range(500):
        events.append((rng.choice([1, 2, 3, None]), rng.randint(0, 4 * 3600)))
    # Chains of events 4 minutes apart cross the hourly buckets inside one session.
    events += [(9, 3000 + 240 * i) for i in range(40)]
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=s)) for k, s in events], "k int, ts timestamp_ntz")
    got = {}
    for r in sessions(df, ["k"], "ts", 300).collect():
        start = (r["window_start"] - base).total_seconds()
        last = (r["window_end"] - base).total_seconds() - 300
        got[(r["k"], start, last)] = r["num_trips"]
    assert got == dict(brute.sessions(events, 300))


def test_snake_case_names():
    assert snake_case("PULocationID") == "pu_location_id"
    assert snake_case("RatecodeID") == "ratecode_id"
    assert snake_case("VendorID") == "vendor_id"
    assert snake_case("tpep_pickup_datetime") == "tpep_pickup_datetime"
    assert snake_case("DOLocationID") == "do_location_id"


def test_normalize_names_refuses_two_columns_with_one_name(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, vendor_id int")
    with pytest.raises(ValueError):
        normalize_names(df)


def test_share_of_total_rounds_once(spark):
    counts = spark.createDataFrame([(1, 10), (2, 200_003 - 10)], "kind int, count long")
    assert [r["percentage"] for r in share_of_total(counts, "count").orderBy("kind").collect()] == [0.0, 100.0]


def test_months_compare_full_times():
    assert months_overlapping("2020-01-15", "2020-01-15") == []
    assert months_overlapping("2020-03-15", "2020-04-01") == ["2020-03"]
    assert months_overlapping("2020-03-15", "2020-04-01 12:00:00") == ["2020-03", "2020-04"]


def test_only_whole_json_objects_are_valid(spark):
    values = ['{"a": 1}', '{"a": NaN}', "", "  ", '{"a": 1} x', '{"a": ', "1", None]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in rows.select(is_json_object("value")).collect()] == [True, True, *[False] * 6]


def pages_of_three(url: str) -> str:
    """A made-up API: three pages with one ride each, then empty pages."""
    return "[]" if int(url.rsplit("=", 1)[1]) > 3 else '[{"ride": 1}]'


def test_numbered_pages_are_read_to_the_first_empty_one(spark):
    pages = fetch_numbered_pages(spark, "http://rides.test", wave=2, fetch=pages_of_three)
    assert sorted(r["page"] for r in pages.collect()) == [1, 2, 3]


def test_approx_distinct_pairs_within_five_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 997).cast("string").alias("a"),
                                     (F.col("id") % 211).cast("string").alias("b"))
    df = df.union(spark.createDataFrame([(None, "1"), ("1", None)], "a string, b string"))
    exact = df.dropna().distinct().count()
    first = approx_distinct_pairs(df, "a", "b").first()["estimate"]
    again = approx_distinct_pairs(df, "a", "b").first()["estimate"]
    assert first == again
    assert abs(first - exact) / exact <= 0.05


def test_encode_green_cleans_numbers_and_keeps_null_locations(spark):
    # Made-up trips for the test: a NaN tip, a non-integer location and a NULL time.
    schema = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID string, "
              "DOLocationID string, passenger_count int, trip_distance double, tip_amount double, "
              "total_amount double")
    trips = spark.createDataFrame([(dt.datetime(2020, 10, 1, 8, 5), None, "12", "x7", None, 1.5,
                                    float("nan"), 9.0)], schema)
    row = encode_green(trips).first()
    value = json.loads(row["value"])
    assert value == {"lpep_pickup_datetime": "2020-10-01 08:05:00", "lpep_dropoff_datetime": None,
                     "PULocationID": 12, "DOLocationID": None, "passenger_count": 0.0,
                     "trip_distance": 1.5, "tip_amount": 0.0, "total_amount": 9.0}


def test_encode_green_fails_on_infinity(spark):
    schema = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID string, "
              "DOLocationID string, passenger_count int, trip_distance double, tip_amount double, "
              "total_amount double")
    trips = spark.createDataFrame([(None, None, "1", "2", 1, float("inf"), 0.0, 1.0)], schema)
    with pytest.raises(Exception, match="non-finite"):
        encode_green(trips).collect()


def test_session_sink_over_batches_matches_a_plain_scan(spark, tmp_path):
    rng = random.Random(5)
    base = dt.datetime(2020, 1, 1)
    events = [(rng.choice([1, 2, 3, None]), rng.randint(0, 3 * 3600)) for _ in range(300)]
    sink = SessionSink(str(tmp_path / "sessions"), "k", "int", 300, event_time="ts")
    schema = "ts timestamp_ntz, k int"
    # Batches arrive out of time order; the second one is delivered twice.
    chunks = [events[i::3] for i in range(3)]
    for batch_id, chunk in [(0, chunks[0]), (1, chunks[1]), (1, chunks[1]), (2, chunks[2])]:
        rows = [(base + dt.timedelta(seconds=s), k) for k, s in chunk]
        sink(spark.createDataFrame(rows, schema), batch_id)
    got = {}
    for r in sink.read(spark).collect():
        start = (r["window_start"] - base).total_seconds()
        last = (r["window_end"] - base).total_seconds() - 300
        got[(r["k"], start, last)] = r["num_trips"]
    assert got == dict(brute.sessions(events, 300))
