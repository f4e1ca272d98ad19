"""Streams stopped between a write and its record in the checkpoint, then started again."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meterline.jobs import streams
from meterline.sources.taxi import TaxiTables
from meterline.streaming import sinks

START = dt.datetime(2025, 10, 1, 8)


def write_messages(spark, folder, first, minutes, mode="append"):
    """Made-up trip messages, one file for each call, the pickup ``minutes`` after the start."""
    rows = []
    for i, minute in enumerate(minutes):
        at = START + dt.timedelta(minutes=minute)
        value = {"lpep_pickup_datetime": f"{at:%Y-%m-%d %H:%M:%S}", "PULocationID": 48 + i % 2,
                 "trip_distance": 3.0 * (i % 3), "tip_amount": 0.5}
        rows.append(("green-trips", 0, first + i, at, json.dumps(value)))
    rows.append(("green-trips", 0, first + len(minutes), START, '{"cut off'))
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/trip_messages.parquet")


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [streams.stream_session_by_location, streams.stream_session_global,
                                 streams.stream_tumbling_counts, streams.stream_hourly_tips,
                                 streams.stream_running_counts], ids=lambda f: f.__name__)
def test_stopped_job_started_again_equals_one_run(spark, tmp_path, monkeypatch, job):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_messages(spark, data, 0, [0, 1, 2, 4, 20, 21])
    add = sinks.BatchFolders.add

    def add_then_stop(self, rows, batch_id):
        add(self, rows, batch_id)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(sinks.BatchFolders, "add", add_then_stop)
    with pytest.raises(Exception, match="stopped after the write"):
        job(spark, data, out=out)
    monkeypatch.setattr(sinks.BatchFolders, "add", add)
    job(spark, data, out=out)
    # Two of the new trips extend the session and window open at the stop.
    write_messages(spark, data, 100, [22, 24, 50])
    assert result(job(spark, data, out=out)) == result(job(spark, data))


def test_half_written_batch_is_not_read(spark, tmp_path):
    schema = spark.createDataFrame([], "k int, n bigint").schema
    sink = sinks.UpsertSink(str(tmp_path / "t"), ["k"], schema)
    assert sink.read(spark).collect() == []
    sink(spark.createDataFrame([(1, 5), (None, 6)], schema), 0)
    sink(spark.createDataFrame([(1, 7)], schema), 1)
    next((tmp_path / "t" / "batch_id=1").glob("*/_SUCCESS")).unlink()
    assert result(sink.read(spark)) == [(1, 5), (None, 6)]
    sink(spark.createDataFrame([(1, 8)], schema), 1)
    assert result(sink.read(spark)) == [(1, 8), (None, 6)]


@pytest.mark.parametrize("job", [streams.stream_session_by_location, streams.stream_tumbling_counts],
                         ids=lambda f: f.__name__)
def test_topic_without_trips_gives_no_rows(spark, tmp_path, job):
    write_messages(spark, str(tmp_path), 0, [])
    assert job(spark, str(tmp_path)).collect() == []


def write_rides(spark, folder, first, rides):
    """Made-up ride messages (minute, location, amount), one file for each call."""
    rows = []
    for i, (minute, location, amount) in enumerate(rides):
        at = START + dt.timedelta(minutes=minute)
        value = {"PULocationID": location, "total_amount": amount,
                 "tpep_pickup_datetime": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)}
        rows.append(("rides", 0, first + i, at, json.dumps(value)))
    rows.append(("rides", 0, first + len(rides), START, '{"cut off'))
    schema = "topic string, partition int, offset bigint, timestamp timestamp_ntz, value string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/trip_messages.parquet")


def test_retried_ride_counts_once_across_a_restart(spark, tmp_path, monkeypatch):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([(1, "Queens"), (2, "Bronx")], "LocationID int, Borough string").write.parquet(f"{data}/taxi_zones.parquet")
    write_rides(spark, data, 0, [(0, 1, 2.5), (0, 1, 2.5), (1, 1, None), (70, 2, 4.0)])
    add = sinks.BatchFolders.add

    def add_then_stop(self, rows, batch_id):
        add(self, rows, batch_id)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(sinks.BatchFolders, "add", add_then_stop)
    with pytest.raises(Exception, match="stopped after the write"):
        streams.stream_borough_revenue(spark, data, out)
    monkeypatch.setattr(sinks.BatchFolders, "add", add)
    streams.stream_borough_revenue(spark, data, out)
    write_rides(spark, data, 100, [(70, 2, 4.0), (71, 2, 1.0), (72, 9, 8.0)])
    hour = dt.timedelta(hours=1)
    assert result(streams.stream_borough_revenue(spark, data, out)) == result(spark.createDataFrame(
        [(START, "Queens", 2, 2.5), (START + hour, "Bronx", 2, 5.0), (START + hour, None, 1, 8.0)],
        "a timestamp_ntz, b string, c long, d double"))
    assert spark.read.parquet(f"{out}_quarantine").count() == 2


def test_stream_reports_each_row_it_dropped(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    t = TaxiTables(spark, data)
    write_messages(spark, data, 0, [0, 1, 2, 20])
    windows, dropped = streams.counts_and_drops(t, out)
    before = result(windows)
    assert dropped.agg({"dropped_rows": "sum"}).first()[0] == 0
    # Minutes 0 to 4 and 10 are closed by now, 16 is not; two late rows share a window and location.
    write_messages(spark, data, 100, [3, 16, 3, 10, 21])
    windows, dropped = streams.counts_and_drops(t, out)
    assert dropped.agg({"dropped_rows": "sum"}).first()[0] == 3
    assert [row for row in result(windows) if row[0] < START + dt.timedelta(minutes=15)] == before[:-1]
    assert sum(row[2] for row in result(windows)) == 4 + 2


def test_sessions_join_and_leave_the_state(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    # Location 48 takes every second trip.
    batches = [[0, 90, 8, 91], [4, 92, 100, 93], [200, 201], [97, 198, 196], [300, 299, 308], [304]]
    for i, minutes in enumerate(batches):
        write_messages(spark, data, 100 * i, minutes)
        table = result(streams.stream_session_by_location(spark, data, out))
    found = sorted(((start - START).seconds // 60, (end - START).seconds // 60, trips)
                   for start, end, location, trips in table if location == 48)
    # Minutes 4 and 97 came too late. 196 came before 200 in one session, and 304 joined two.
    assert found == [(0, 5, 1), (8, 13, 1), (100, 105, 1), (196, 205, 2), (300, 313, 3)]


def test_merged_batches_replace_the_ones_before(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    schema = spark.createDataFrame([], "k int, n bigint").schema
    sink = sinks.UpsertSink(str(tmp_path / "t"), ["k"], schema)
    for i in range(7):
        sink(spark.createDataFrame([(i % 4, i)], schema), i)
    assert result(sink.read(spark)) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    # Merged after batches 2 and 5, so a read opens the second of these and batch 6.
    assert len({path.split("/t/")[1].split("/")[0] for path in sink.batches.read(spark).inputFiles()}) == 2
