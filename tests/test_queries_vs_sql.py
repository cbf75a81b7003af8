"""Every job with equivalent SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, normalized
from tripledger import jobs
from tripledger.operators import (
    approx,
    changes,
    diagnostics,
    forecast,
    loadlog,
    quality,
    revenue,
    staging,
    timeseries,
    trips,
    zones,
)
from tripledger.plans import elt, etl, marts
from tripledger.sources import landing
from tripledger.sources.tables import read_trips
from tripledger.streaming import jobs as stream_jobs
from tripledger.workspace import run_database

PAIRS = [
    (jobs.daily_revenue_report, revenue.DAILY_REVENUE_REPORT_SQL),
    (jobs.monthly_reports_full_history, revenue.MONTHLY_REPORTS_FULL_HISTORY_SQL),
    (jobs.yellow_daily_revenue_report, revenue.YELLOW_DAILY_REVENUE_REPORT_SQL),
    (jobs.daily_revenue_mart, revenue.DAILY_REVENUE_MART_SQL),
    (jobs.daily_revenue_mart_calendar_year, revenue.DAILY_REVENUE_MART_CALENDAR_YEAR_SQL),
    (jobs.yellow_daily_revenue_mart, revenue.YELLOW_DAILY_REVENUE_MART_SQL),
    (jobs.deduplicated_daily_revenue_mart, revenue.DEDUPLICATED_DAILY_REVENUE_MART_SQL),
    (jobs.staged_trips_all_colors, staging.STAGED_TRIPS_ALL_COLORS_SQL),
    (jobs.staging_null_checks, quality.STAGING_NULL_CHECKS_SQL),
    (jobs.rejected_flag_values, quality.REJECTED_FLAG_VALUES_SQL),
    (jobs.staging_check_report, quality.STAGING_CHECK_REPORT_SQL),
    (jobs.check_report_by_source_month, quality.CHECK_REPORT_BY_SOURCE_MONTH_SQL),
    (jobs.yellow_staging_check_report, quality.YELLOW_STAGING_CHECK_REPORT_SQL),
    (jobs.source_month_leakage, diagnostics.SOURCE_MONTH_LEAKAGE_SQL),
    (jobs.trip_time_anomalies, diagnostics.TRIP_TIME_ANOMALIES_SQL),
    (jobs.late_record_lag_profile, diagnostics.LATE_RECORD_LAG_PROFILE_SQL),
    (jobs.amount_component_mismatch, diagnostics.AMOUNT_COMPONENT_MISMATCH_SQL),
    (jobs.raw_rows_per_source_month, diagnostics.RAW_ROWS_PER_SOURCE_MONTH_SQL),
    (jobs.exact_duplicate_trips, diagnostics.EXACT_DUPLICATE_TRIPS_SQL),
    (jobs.revenue_by_payment_type_month, diagnostics.REVENUE_BY_PAYMENT_TYPE_MONTH_SQL),
    (jobs.unknown_location_ids, zones.UNKNOWN_LOCATION_IDS_SQL),
    (jobs.revenue_by_pickup_zone_month, zones.REVENUE_BY_PICKUP_ZONE_MONTH_SQL),
    (jobs.daily_revenue_by_borough, zones.DAILY_REVENUE_BY_BOROUGH_SQL),
    (jobs.top_pickup_zones_by_revenue, zones.TOP_PICKUP_ZONES_BY_REVENUE_SQL),
    (jobs.multi_color_daily_revenue, zones.MULTI_COLOR_DAILY_REVENUE_SQL),
    (jobs.months_to_reload, loadlog.MONTHS_TO_RELOAD_SQL),
    (jobs.double_loaded_months, loadlog.DOUBLE_LOADED_MONTHS_SQL),
    (jobs.load_attempt_summary, loadlog.LOAD_ATTEMPT_SUMMARY_SQL),
    (jobs.monthly_revenue_rollup, timeseries.MONTHLY_REVENUE_ROLLUP_SQL),
    (jobs.running_revenue_total, timeseries.RUNNING_REVENUE_TOTAL_SQL),
    (jobs.weekly_revenue_iso, timeseries.WEEKLY_REVENUE_ISO_SQL),
    (jobs.revenue_outlier_days, timeseries.REVENUE_OUTLIER_DAYS_SQL),
    (jobs.etl_elt_daily_reconciliation, timeseries.ETL_ELT_DAILY_RECONCILIATION_SQL),
    (jobs.mart_revision_history, timeseries.MART_REVISION_HISTORY_SQL),
    (jobs.deployment_mart_audit, loadlog.DEPLOYMENT_MART_AUDIT_SQL),
    (jobs.peak_trips_in_progress, trips.PEAK_TRIPS_IN_PROGRESS_SQL),
    (jobs.route_fare_profile, trips.ROUTE_FARE_PROFILE_SQL),
    (jobs.approx_heavy_pickup_zones, approx.APPROX_HEAVY_PICKUP_ZONES_SQL),
    (jobs.approx_distinct_zones_per_day, approx.APPROX_DISTINCT_ZONES_PER_DAY_SQL),
    (jobs.land_monthly_files, landing.LAND_MONTHLY_FILES_SQL),
    (jobs.etl_local_monthly_reports, etl.ETL_MONTHLY_REPORTS_SQL),
    (jobs.etl_three_stage_reports, etl.ETL_MONTHLY_REPORTS_SQL),
    (jobs.etl_cloud_monthly_tables, etl.ETL_MONTHLY_TABLES_SQL),
    (jobs.revenue_change_drivers, changes.REVENUE_CHANGE_DRIVERS_SQL),
    (jobs.column_drift_between_files, changes.COLUMN_DRIFT_BETWEEN_FILES_SQL),
    (jobs.final_revenue_estimate, forecast.FINAL_REVENUE_ESTIMATE_SQL),
    (jobs.gated_month_publish, marts.GATED_MONTH_PUBLISH_SQL),
    (jobs.quarantine_bad_trips, marts.QUARANTINE_BAD_TRIPS_SQL),
    (jobs.streaming_daily_revenue, stream_jobs.STREAMING_DAILY_REVENUE_SQL),
    (jobs.streaming_monthly_report_refresh, revenue.MONTHLY_REPORTS_FULL_HISTORY_SQL),
    (jobs.streaming_quality_counters, quality.STAGING_CHECK_REPORT_SQL),
    (jobs.streaming_raw_ingest_checkpointed, "SELECT * FROM green_trips"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    got = job(spark, path)
    expected = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert normalized(got.collect()) == normalized(expected.fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_full_run_builds_every_table_as_sql_does(spark, data_root, folder):
    path, db = f"{data_root}/{folder}", run_database(spark, "t-elt")
    made = elt.elt_full_run(spark, read_trips(spark, path, "green"), "green", 2021, "1-3", raw_table=f"{db}.raw",
                            staging_table=f"{db}.stg", mart_table=f"{db}.mart", checks_table=f"{db}.checks")
    for table, sql in [(made.raw_table, elt.ELT_RAW_LOAD_SQL), (made.staging_table, elt.ELT_STAGING_BUILD_SQL),
                       (made.mart_table, elt.ELT_MART_BUILD_SQL), (made.checks_table, quality.ELT_STAGING_TESTS_SQL)]:
        expected = duck_for(path).execute(sql)
        assert spark.table(table).columns == [d[0] for d in expected.description]
        assert normalized(spark.table(table).collect()) == normalized(expected.fetchall())


ZONE_SENSITIVE = [
    (jobs.daily_revenue_report, revenue.DAILY_REVENUE_REPORT_SQL),
    (jobs.daily_revenue_mart, revenue.DAILY_REVENUE_MART_SQL),
    (jobs.daily_revenue_mart_calendar_year, revenue.DAILY_REVENUE_MART_CALENDAR_YEAR_SQL),
    (jobs.weekly_revenue_iso, timeseries.WEEKLY_REVENUE_ISO_SQL),
    (jobs.source_month_leakage, diagnostics.SOURCE_MONTH_LEAKAGE_SQL),
    (jobs.trip_time_anomalies, diagnostics.TRIP_TIME_ANOMALIES_SQL),
    (jobs.monthly_revenue_rollup, timeseries.MONTHLY_REVENUE_ROLLUP_SQL),
    (jobs.peak_trips_in_progress, trips.PEAK_TRIPS_IN_PROGRESS_SQL),
    (jobs.route_fare_profile, trips.ROUTE_FARE_PROFILE_SQL),
]


@pytest.mark.parametrize("job, sql", ZONE_SENSITIVE, ids=[j.__name__ for j, _ in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job, sql):
    path = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = job(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert normalized(got) == normalized(duck_for(path).execute(sql).fetchall())
