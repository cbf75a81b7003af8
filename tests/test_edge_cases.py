"""Revenue routes and checks on fifteen hand-made edge-case trips.

The rows are made up for the test: each probes one boundary (month and
ISO-year edges, nulls, refunds, rounding ties, bad flags, misfiled files).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripledger.operators import quality, revenue, staging
from tripledger.sources.layouts import RAW_GREEN_SCHEMA

T = dt.datetime
# (file month, drop-off, total_amount, store_and_fwd_flag, VendorID)
EDGE_ROWS = [
    (1, T(2020, 12, 31, 23, 59, 59), 5.00, "N", 2),
    (1, T(2021, 1, 1), 10.00, "N", 2),
    (1, T(2021, 1, 3, 23, 59, 59), 20.00, "Y", 2),
    (1, T(2021, 1, 4), 1000.25, "N", 1),
    (1, T(2021, 1, 4), 1000.25, "N", 1),
    (1, T(2021, 1, 4, 12), -0.50, None, None),
    (1, T(2021, 1, 5, 8), None, "N", 2),
    (1, T(2021, 1, 6, 8), 0.125, "y", 2),
    (1, T(2021, 1, 31, 23, 59, 59, 999999), 7.00, "N", 2),
    (1, T(2021, 2, 1), 30.00, "N", 2),
    (1, None, 99.00, "X", 2),
    (2, T(2021, 2, 1, 9), 12.50, "X", 2),
    (2, T(2009, 2, 10, 10), 8.00, "N", 2),
    (3, T(2021, 4, 1, 0, 10), 15.00, "N", 2),
    (3, T(2022, 1, 2, 10), 40.00, "N", 2),
]


@pytest.fixture(scope="module")
def edge_trips(spark):
    rows = []
    for month, drop, total, flag, vendor in EDGE_ROWS:
        rows.append((vendor, T(2021, month, 1, 0, 5), drop, flag, 1.0, 74, 75, 1.0, 1.5, 8.0, 0.5, 0.5,
                     1.0, 0.0, None, 0.3, total, 1.0, 1.0, 0.0, 2021, month))
    return spark.createDataFrame(rows, RAW_GREEN_SCHEMA)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_file_based_report(edge_trips):
    got = revenue.daily_revenue_report(edge_trips, 2021, [1, 2, 3])
    assert got.columns == ["dropoff_date", "revenue_daily_total_amount"]
    assert [r.dropoff_date for r in got.collect()] == sorted(as_dict(got))
    assert as_dict(got) == {
        "2021-01-01": "10.00", "2021-01-03": "20.00", "2021-01-04": "2,000.00", "2021-01-05": None,
        "2021-01-06": "0.12", "2021-01-31": "7.00", "2021-02-01": "12.50",
    }


def test_report_of_months_is_union_of_single_months(edge_trips):
    whole = revenue.daily_revenue_report(edge_trips, 2021, [1, 2, 3]).collect()
    parts = []
    for m in (1, 2, 3):
        parts += revenue.daily_revenue_report(edge_trips, 2021, [m]).collect()
    assert sorted(whole) == sorted(parts)
    assert revenue.daily_revenue_report(edge_trips, 2021, [3]).count() == 0


def test_repartitioning_changes_nothing(edge_trips):
    a = revenue.daily_revenue_report(edge_trips, 2021, [1, 2, 3]).collect()
    b = revenue.daily_revenue_report(edge_trips.repartition(7), 2021, [1, 2, 3]).collect()
    assert a == b


def test_iso_year_mart(edge_trips):
    got = revenue.daily_revenue_mart(staging.stage_trips(edge_trips), 2021, "iso")
    assert dict(got.dtypes) == {"dropoff_date": "string", "revenue_daily_total_amount": "double"}
    assert as_dict(got) == {
        "2021-01-04": 2000.0, "2021-01-05": None, "2021-01-06": 0.13, "2021-01-31": 7.0,
        "2021-02-01": 42.5, "2021-04-01": 15.0, "2022-01-02": 40.0,
    }


def test_calendar_year_mart(edge_trips):
    got = revenue.daily_revenue_mart(staging.stage_trips(edge_trips), 2021, "gregorian")
    assert as_dict(got) == {
        "2021-01-01": 10.0, "2021-01-03": 20.0, "2021-01-04": 2000.0, "2021-01-05": None,
        "2021-01-06": 0.13, "2021-01-31": 7.0, "2021-02-01": 42.5, "2021-04-01": 15.0,
    }


def test_appending_twice_doubles_the_mart(edge_trips):
    staged = revenue.filter_report_year(staging.stage_trips(edge_trips), "dropoff_datetime", 2021)
    raw = as_dict(revenue.sum_by_day(staged, "dropoff_datetime"))
    twice = as_dict(revenue.daily_revenue_mart(staging.stage_trips(edge_trips.unionByName(edge_trips)), 2021))
    assert twice == {k: (None if v is None else round(2 * v, 2)) for k, v in raw.items()}


def test_check_report(edge_trips):
    rows = quality.check_report(staging.stage_trips(edge_trips)).collect()
    assert len(rows) == 14
    failing = {(r.check_name, r.column_name): r.failures for r in rows if not r.passed}
    assert failing == {("not_null", "vendor_id"): 1, ("not_null", "dropoff_datetime"): 1,
                       ("not_null", "total_amount"): 1, ("accepted_values", "store_and_fwd_flag"): 2}


def test_rejected_values_and_null_counts(edge_trips):
    staged = staging.stage_trips(edge_trips)
    assert as_dict(quality.rejected_values(staged)) == {"X": 2, "y": 1}
    nulls = as_dict(quality.null_counts(staged))
    assert len(nulls) == 13 and nulls["vendor_id"] == 1 and nulls["trip_distance"] == 0


def test_checks_scan_once(edge_trips):
    plan = quality.check_report(staging.stage_trips(edge_trips))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LocalRelation") + plan.count("LogicalRDD") == 1


def test_staging_schema(edge_trips):
    staged = staging.stage_trips(edge_trips)
    assert staged.columns[:3] == ["vendor_id", "pickup_datetime", "dropoff_datetime"]
    assert len(staged.columns) == 19
    assert staged.count() == len(EDGE_ROWS)


def test_stage_drifting_types(spark, edge_trips):
    drifted = edge_trips.withColumn("payment_type", F.col("payment_type").cast("long")).drop("trip_type")
    staged = staging.stage_trips(drifted)
    assert dict(staged.dtypes)["payment_type"] == "double"
    assert staged.where(F.col("trip_type").isNull()).count() == len(EDGE_ROWS)
