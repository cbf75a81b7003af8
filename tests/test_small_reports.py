"""Zone, file, calendar and load-log reports on a few made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tripledger.operators import diagnostics, loadlog, timeseries, zones
from tripledger.sources.layouts import RAW_GREEN_SCHEMA

T = dt.datetime
PLAIN = (5, 1, 2, T(2021, 5, 1, 10), T(2021, 5, 1, 10, 20), 10.30, 1.0)

#: File month, pickup and drop-off zone, pickup and drop-off time, total, payment type.
TRIPS = [
    PLAIN, PLAIN,
    (5, 1, 999, T(2021, 5, 31, 23, 50), T(2021, 6, 1), 10.30, 2.0),
    (5, 3, 1, T(2021, 4, 29, 8), T(2021, 4, 29, 8), 20.00, None),
    (5, 999, 1, T(2021, 5, 2, 12), T(2021, 5, 2, 11), 5.50, 1.0),
    (5, 1, None, T(2021, 5, 3), T(2021, 5, 4, 0, 0, 1), None, 1.0),
    (5, None, 3, None, None, 10.30, 1.0),
    (6, 3, 3, T(2021, 6, 10, 9), T(2021, 6, 11, 9), 10.30, 2.0),
]
DAY = [T(2022, 1, d) for d in range(1, 7)]

#: Run, deployment, target, colour as typed, file month, start, status, records written, message.
RUNS = [
    (1, "east", "raw_table", " Green", 5, DAY[0], "succeeded", 100, None),
    (1, "east", "raw_table", " Green", 5, DAY[0], "succeeded", 100, None),
    (2, "east", "raw_table", "green", 5, DAY[1], "succeeded", 100, None),
    (4, "east", "raw_table", "green", 6, DAY[4], "failed", None, "no quota"),
    (3, "east", "raw_table", "green", 6, DAY[2], "succeeded", 50, None),
    (5, "east", "raw_table", "GREEN", 7, DAY[3], None, None, None),
    (6, "west", "files", "yellow", 1, DAY[0], "failed", None, "?"),
    (7, "west", "files", "Yellow ", 1, DAY[1], "succeeded", 5, None),
]


@pytest.fixture(scope="module")
def trips(spark):
    # The charges of every trip add up to 10.30.
    return spark.createDataFrame([
        (2, pick, drop, "N", 1.0, pu, do, 1.0, 1.5, 8.0, 0.5, 0.5, 1.0, 0.0, None, 0.3, total, pay, 1.0, 0.0, 2021, month)
        for month, pu, do, pick, drop, total, pay in TRIPS], RAW_GREEN_SCHEMA)


@pytest.fixture(scope="module")
def zone_table(spark):
    return spark.createDataFrame(
        [(1, "North", "Mill", "Core"), (2, "North", "Dock", "Core"), (3, "South", "Park", "Outer")],
        "LocationID long, Borough string, Zone string, service_zone string")


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame(
        [(run, where, target, color, 2021, month, start, None, status, written, message)
         for run, where, target, color, month, start, status, written, message in RUNS],
        "run_id long, deployment string, target string, color string, data_year int, data_month int, "
        "started_at timestamp_ntz, finished_at timestamp_ntz, status string, rows_written long, message string")


def rows(df):
    """The rows of ``df`` in a fixed order, amounts to the cent."""
    return sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_file_diagnostics(trips):
    assert rows(diagnostics.source_month_leakage(trips)) == [(2021, 5, 7, 1, 1, 1, 30.3), (2021, 6, 1, 0, 0, 0, None)]
    assert rows(diagnostics.trip_time_anomalies(trips)) == [(2021, 5, 1, 1, 1, 1, 1, 1), (2021, 6, 0, 0, 0, 0, 0, 0)]
    assert rows(diagnostics.amount_component_mismatch(trips)) == [(2021, 5, 6, 2, 4.9), (2021, 6, 1, 0, None)]
    assert rows(diagnostics.late_record_lag_profile(trips)) == [(2021, 5, 2, 1, 20.0)]
    assert rows(diagnostics.revenue_by_payment_type_month(trips)) == [
        (2021, 5, 1.0, 5, 36.4, 5.0), (2021, 5, 2.0, 1, 10.3, 1.0), (2021, 5, None, 1, 20.0, 1.0),
        (2021, 6, 2.0, 1, 10.3, 1.0)]


def test_record_copies(trips):
    assert rows(diagnostics.raw_rows_per_source_month(trips)) == [(2021, 5, 7, 6, 1, 1), (2021, 6, 1, 1, 0, 0)]
    copied = diagnostics.exact_duplicate_trips(trips).collect()
    assert [(r.lpep_pickup_datetime, r.copies) for r in copied] == [(PLAIN[3], 2)]


def test_zone_reports(trips, zone_table):
    assert rows(zones.revenue_by_pickup_zone_month(trips, zone_table)) == [
        (2021, 5, 1, "North", "Mill", 4, 30.9), (2021, 5, 3, "South", "Park", 1, 20.0),
        (2021, 5, 999, None, None, 1, 5.5), (2021, 5, None, None, None, 1, 10.3),
        (2021, 6, 3, "South", "Park", 1, 10.3)]
    assert rows(zones.daily_revenue_by_borough(trips, zone_table)) == [
        ("2021-05-01", "North", 2, 20.6), ("2021-05-02", "Unknown", 1, 5.5), ("2021-05-04", "North", 1, None),
        ("2021-06-11", "South", 1, 10.3)]
    assert rows(zones.top_pickup_zones_by_revenue(trips, k=2)) == [
        (2021, 5, 1, 1, 30.9), (2021, 5, 3, 2, 20.0), (2021, 6, 3, 1, 10.3)]
    assert rows(zones.unknown_location_ids({"green": trips}, zone_table)) == [
        ("green", "dropoff", 999, 1), ("green", "pickup", 999, 1)]


def test_load_log(trips, runs):
    assert rows(loadlog.months_to_reload(runs)) == [
        ("east", "raw_table", "green", 2021, 6, 4, "failed", 2, DAY[2]),
        ("east", "raw_table", "green", 2021, 7, 5, None, 1, None)]
    assert rows(loadlog.double_loaded_months(runs)) == [("east", "green", 2021, 5, 2, DAY[0], DAY[1], 200)]
    assert rows(loadlog.load_attempt_summary(runs)) == [
        ("east", "raw_table", 5, 3, 1, 1, DAY[0], DAY[4], 8), ("west", "files", 2, 1, 1, 0, DAY[0], DAY[1], 1)]
    # May was appended twice: 2 * 56.40 + 10.30.
    assert rows(loadlog.deployment_mart_audit(runs, {"green": trips})) == [("east", "green", 2021, 0, 1, 123.1, 66.7)]


def test_calendar_views(trips):
    assert rows(timeseries.monthly_revenue_rollup(trips)) == [
        ("2021-04", 20.0, 1, 1), ("2021-05", 26.1, 3, 4), ("2021-06", 20.6, 2, 2), (None, 66.7, 6, 7)]
    assert rows(timeseries.running_revenue_total(trips)) == [
        ("2021-04-29", 20.0, 20.0), ("2021-05-01", 20.6, 40.6), ("2021-05-02", 5.5, 46.1),
        ("2021-05-04", None, 46.1), ("2021-06-01", 10.3, 56.4), ("2021-06-11", 10.3, 66.7)]
    assert rows(timeseries.weekly_revenue_iso(trips).drop("week_start")) == [
        (2021, 17, 46.1, 4), (2021, 18, None, 1), (2021, 22, 10.3, 1), (2021, 23, 10.3, 1)]
