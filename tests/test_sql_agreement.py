"""Each job against the DuckDB SQL that states what it returns.

Both run over the same Parquet tables: the smallest scale folder and the
folder of odd rows (nulls, repeated rows, repeated keys). Rows compare as
multisets.
"""

from __future__ import annotations

import pytest

from meterline.jobs import interval, reports, streams, trips, warehouse
from tests import sql_compare

JOBS_WITH_SQL = [
    (streams.busiest_location_windows, streams.BUSIEST_LOCATION_WINDOWS_SQL),
    (streams.longest_session, streams.LONGEST_SESSION_SQL),
    (streams.best_tip_hour, streams.BEST_TIP_HOUR_SQL),
    (streams.stream_decode_messages, streams.STREAM_DECODE_MESSAGES_SQL),
    (streams.stream_pass_through, streams.STREAM_PASS_THROUGH_SQL),
    (streams.stream_tumbling_counts, streams.STREAM_TUMBLING_COUNTS_SQL),
    (streams.stream_hourly_tips, streams.STREAM_HOURLY_TIPS_SQL),
    (streams.stream_session_by_location, streams.STREAM_SESSION_BY_LOCATION_SQL),
    (streams.stream_session_global, streams.STREAM_SESSION_GLOBAL_SQL),
    (streams.stream_borough_revenue, streams.STREAM_BOROUGH_REVENUE_SQL),
    (streams.stream_running_counts, streams.STREAM_RUNNING_COUNTS_SQL),
    (streams.stream_late_rows, streams.STREAM_LATE_ROWS_SQL),
    (streams.stream_with_origin, streams.STREAM_WITH_ORIGIN_SQL),
    (trips.trips_on_day, trips.TRIPS_ON_DAY_SQL),
    (trips.longest_trip_hours, trips.LONGEST_TRIP_HOURS_SQL),
    (trips.trips_per_zone_name, trips.TRIPS_PER_ZONE_NAME_SQL),
    (trips.rarest_pickup_zone, trips.RAREST_PICKUP_ZONE_SQL),
    (trips.normalize_column_names, trips.NORMALIZE_COLUMN_NAMES_SQL),
    (trips.count_zero_fare_trips, trips.COUNT_ZERO_FARE_TRIPS_SQL),
    (trips.count_distinct_pickup_locations, trips.COUNT_DISTINCT_PICKUP_LOCATIONS_SQL),
    (trips.rows_per_source_file, trips.ROWS_PER_SOURCE_FILE_SQL),
    (trips.partition_trips_by_day, trips.PARTITION_TRIPS_BY_DAY_SQL),
    (trips.cluster_trips_by_vendor, trips.CLUSTER_TRIPS_BY_VENDOR_SQL),
    (trips.external_trip_table, trips.EXTERNAL_TRIP_TABLE_SQL),
    (trips.distinct_vendors_in_range, trips.DISTINCT_VENDORS_IN_RANGE_SQL),
    (trips.rewrite_into_files, trips.REWRITE_INTO_FILES_SQL),
    (trips.describe_tables, trips.DESCRIBE_TABLES_SQL),
    (warehouse.merge_upsert_job, warehouse.MERGE_UPSERT_SQL),
    (trips.delete_insert, trips.DELETE_INSERT_SQL),
    (trips.replace_interval, trips.REPLACE_INTERVAL_SQL),
    (trips.load_append, trips.LOAD_APPEND_SQL),
    (trips.load_replace, trips.LOAD_REPLACE_SQL),
    (warehouse.append_new_columns_job, warehouse.APPEND_NEW_COLUMNS_SQL),
    (interval.stage_interval, interval.STAGE_INTERVAL_SQL),
    (interval.daily_trip_report, interval.DAILY_TRIP_REPORT_SQL),
    (interval.interval_quality_checks, interval.INTERVAL_QUALITY_CHECKS_SQL),
    (interval.check_custom_row_count, interval.CHECK_CUSTOM_ROW_COUNT_SQL),
    (warehouse.stage_yellow_trips, warehouse.STAGE_YELLOW_TRIPS_SQL),
    (warehouse.stage_green_trips, warehouse.STAGE_GREEN_TRIPS_SQL),
    (warehouse.stage_fhv_trips, warehouse.STAGE_FHV_TRIPS_SQL),
    (warehouse.fhv_monthly_base_trips, warehouse.FHV_MONTHLY_BASE_TRIPS_SQL),
    (warehouse.union_trips, warehouse.UNION_TRIPS_SQL),
    (warehouse.clean_trips, warehouse.CLEAN_TRIPS_SQL),
    (warehouse.zone_dimension, warehouse.ZONE_DIMENSION_SQL),
    (warehouse.vendor_dimension, warehouse.VENDOR_DIMENSION_SQL),
    (warehouse.trip_fact, warehouse.TRIP_FACT_SQL),
    (warehouse.monthly_zone_revenue, warehouse.MONTHLY_ZONE_REVENUE_SQL),
    (warehouse.zone_pair_daily_trips, warehouse.ZONE_PAIR_DAILY_TRIPS_SQL),
    (warehouse.warehouse_build, warehouse.WAREHOUSE_BUILD_SQL),
    (warehouse.zone_revenue_ranking, warehouse.ZONE_REVENUE_RANKING_SQL),
    (warehouse.monthly_trip_total, warehouse.MONTHLY_TRIP_TOTAL_SQL),
    (reports.file_column_profile, reports.FILE_COLUMN_PROFILE_SQL),
    (reports.late_arrival_share, reports.LATE_ARRIVAL_SHARE_SQL),
    (reports.vendor_monthly_revenue, reports.VENDOR_MONTHLY_REVENUE_SQL),
    (reports.zone_revenue_year_on_year, reports.ZONE_REVENUE_YEAR_ON_YEAR_SQL),
    (reports.trip_quarantine, reports.TRIP_QUARANTINE_SQL),
    (reports.trip_count_reconciliation, reports.TRIP_COUNT_RECONCILIATION_SQL),
    (reports.revenue_restatements, reports.REVENUE_RESTATEMENTS_SQL),
    (reports.route_travel_times, reports.ROUTE_TRAVEL_TIMES_SQL),
    (reports.peak_trips_under_way, reports.PEAK_TRIPS_UNDER_WAY_SQL),
    (trips.check_not_null, trips.CHECK_NOT_NULL_SQL),
    (trips.check_unique, warehouse.CHECK_UNIQUE_SQL),
    (trips.check_accepted_values, trips.CHECK_ACCEPTED_VALUES_SQL),
    (trips.check_relationship, warehouse.CHECK_RELATIONSHIP_SQL),
    (trips.check_unique_combination, trips.CHECK_UNIQUE_COMBINATION_SQL),
    (trips.check_non_negative, trips.CHECK_NON_NEGATIVE_SQL),
    (trips.check_positive, trips.CHECK_POSITIVE_SQL),
    (trips.check_freshness, trips.CHECK_FRESHNESS_SQL),
    (warehouse.check_contract, warehouse.CHECK_CONTRACT_SQL),
]


def _agree(spark, data_dir, job, sql):
    con = sql_compare.duck(data_dir)
    try:
        expected = sql_compare.rows_of_duck(con, sql)
    finally:
        con.close()
    got = sql_compare.rows_of_spark(job(spark, data_dir))
    assert sql_compare.diff(got, expected) == ""


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
def test_agrees_on_small_tables(spark, small_dir, job, sql):
    _agree(spark, small_dir, job, sql)


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
def test_agrees_on_odd_rows(spark, odd_dir, job, sql):
    _agree(spark, odd_dir, job, sql)
