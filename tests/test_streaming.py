"""Streaming jobs survive stops and restarts without losing or double counting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tripledger.operators import quality, staging
from tripledger.operators.revenue import monthly_report_rows
from tripledger.sources.landing import land_months
from tripledger.sources.tables import read_trips
from tripledger.streaming import jobs as sj
from tripledger.streaming.sources import monthly_file_stream


@pytest.fixture(scope="module")
def green(spark, small_dir):
    return read_trips(spark, small_dir, "green").where(F.col("src_year") == 2021)


def _run_in_two_parts(spark, green, tmp_path, start, read=None):
    """Land months 1-4, drain, 'stop', land 5-8 and month 2 again, restart from the checkpoint, drain."""
    land, out, cp = (str(tmp_path / d) for d in ("landing", "out", "cp"))
    land_months(green, land, "green", 2021, [3, 1, 4, 2])
    start(monthly_file_stream(spark, land, "green", max_files_per_trigger=3), out, cp).awaitTermination()
    land_months(green, land, "green", 2021, [8, 5, 6, 7, 2])
    start(monthly_file_stream(spark, land, "green", max_files_per_trigger=3), out, cp).awaitTermination()
    # A third restart with nothing new changes nothing.
    start(monthly_file_stream(spark, land, "green"), out, cp).awaitTermination()
    return (read or _read_raw)(spark, out), green.where(F.col("src_month") <= 8)


def _read_raw(spark, path):
    return spark.read.parquet(path)


def test_raw_ingest_exactly_once(spark, green, tmp_path):
    out, source = _run_in_two_parts(spark, green, tmp_path, sj.start_raw_ingest)
    assert normalized(out.collect()) == normalized(source.collect())


def _plans(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    return [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]


def test_raw_ingest_does_not_hold_a_task_s_rows_to_sort_them(spark, green, tmp_path):
    land, out, cp = (str(tmp_path / d) for d in ("landing", "out", "cp"))
    land_months(green, land, "green", 2021, "1-3")
    sj.start_raw_ingest(monthly_file_stream(spark, land), out, cp).awaitTermination()
    writes = [p for p in _plans(spark) if "InsertIntoHadoopFsRelationCommand" in p and f"file:{out}" in p]
    assert writes and not any("Sort" in p for p in writes)


def test_new_files_are_found_by_one_record_each(spark, green, tmp_path):
    land, out, cp = (str(tmp_path / d) for d in ("landing", "out", "cp"))
    land_months(green.repartition(3), land, "green", 2021, "1-2")
    sj.start_raw_ingest(monthly_file_stream(spark, land), out, cp).awaitTermination()
    finds = [p for p in _plans(spark) if "regexp_extract" in p and f"file:{land}" in p]
    assert finds and all("Filter" in p and "row_index" in p for p in finds)
    assert normalized(_read_raw(spark, out).collect()) == normalized(green.where("src_month <= 2").collect())


def test_files_without_records_leave_reports_as_they_are(spark, green, tmp_path):
    land, out, cp = (str(tmp_path / d) for d in ("landing", "out", "cp"))
    land_months(green, land, "green", 2021, "1-2")
    sj.start_monthly_report_refresh(monthly_file_stream(spark, land), out, cp).awaitTermination()
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*")}
    for month in (2, 3):
        green.limit(0).write.mode("append").parquet(f"{land}/green_tripdata_2021-{month:02d}.parquet")
    sj.start_monthly_report_refresh(monthly_file_stream(spark, land), out, cp).awaitTermination()
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "out").rglob("*")} == before


def test_daily_revenue_after_restart(spark, green, tmp_path):
    out, source = _run_in_two_parts(spark, green, tmp_path, sj.start_daily_revenue,
                                    sj.read_daily_revenue)
    expected = (source.where(F.col("lpep_dropoff_datetime").isNotNull())
                .groupBy(F.date_format("lpep_dropoff_datetime", "yyyy-MM-dd").alias("dropoff_date"))
                .agg(F.round(F.sum("total_amount"), 2).alias("revenue"), F.count("*").alias("n_trips")))
    assert normalized(out.collect()) == normalized(expected.collect())


def test_monthly_reports_after_restart(spark, green, tmp_path):
    out, source = _run_in_two_parts(spark, green, tmp_path, sj.start_monthly_report_refresh,
                                    sj.read_monthly_reports)
    assert normalized(out.collect()) == normalized(monthly_report_rows(source).collect())


def test_quality_counters_after_restart(spark, green, tmp_path):
    out, source = _run_in_two_parts(spark, green, tmp_path, sj.start_quality_counters,
                                    sj.read_quality_counters)
    expected = quality.check_report(staging.stage_trips(source))
    assert normalized(out.collect()) == normalized(expected.collect())


def test_watermark_closes_days_and_drops_late_records(spark, tmp_path):
    # Made-up trips: file (2021, 1) first, then a late file (2021, 1) re-delivery after February.
    from tripledger.sources.layouts import RAW_GREEN_SCHEMA
    import datetime as dt

    def trip(day, month, total):
        t = dt.datetime(2021, month, day, 12)
        return (2, t, t, "N", 1.0, 1, 2, 1.0, 1.0, total, 0.0, 0.5, 0.0, 0.0, None, 0.3, total, 1.0, 1.0,
                0.0, 2021, month)

    land = tmp_path / "landing"
    jan = spark.createDataFrame([trip(d, 1, 10.0) for d in range(1, 32)], RAW_GREEN_SCHEMA)
    feb = spark.createDataFrame([trip(d, 2, 20.0) for d in range(1, 29)], RAW_GREEN_SCHEMA)
    jan.coalesce(1).write.parquet(str(land / "green_tripdata_2021-01.parquet"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    sj.start_watermarked_daily_revenue(monthly_file_stream(spark, str(land)), out, cp).awaitTermination()
    feb.coalesce(1).write.parquet(str(land / "green_tripdata_2021-02.parquet"))
    sj.start_watermarked_daily_revenue(monthly_file_stream(spark, str(land)), out, cp).awaitTermination()
    late = spark.createDataFrame([trip(5, 1, 999.0)], RAW_GREEN_SCHEMA)
    late.coalesce(1).write.parquet(str(land / "green_tripdata_2021-01b.parquet"))
    sj.start_watermarked_daily_revenue(monthly_file_stream(spark, str(land)), out, cp).awaitTermination()
    days = {r.dropoff_date: (r.revenue, r.n_trips) for r in spark.read.parquet(out).collect()}
    assert days["2021-01-05"] == (10.0, 1)
    assert all(v == (10.0, 1) for k, v in days.items() if k.startswith("2021-01"))
    assert len([k for k in days if k.startswith("2021-01")]) == 31
    assert "2021-02-28" not in days


def test_misfiled_records_are_kept_aside(spark, green, tmp_path):
    land, out = str(tmp_path / "landing"), str(tmp_path / "misfiled")
    land_months(green, land, "green", 2021, "1-12")
    sj.start_misfiled_records(monthly_file_stream(spark, land), out, str(tmp_path / "cp")).awaitTermination()
    first = F.make_date("src_year", "src_month", F.lit(1))
    day = F.to_date("lpep_dropoff_datetime")
    expected = green.where(day.isNull() | (day < F.date_sub(first, 1)) | (day > F.add_months(first, 1)))
    assert expected.count() > 0
    assert normalized(spark.read.parquet(out).collect()) == normalized(expected.collect())


def test_landed_glob_matches_both_layouts():
    import fnmatch

    from tripledger.sources.landing import landed_relative_path
    from tripledger.streaming.sources import landed_glob

    for layout in ("flat", "bucket"):
        pattern = landed_glob("/land", "green", layout)
        assert fnmatch.fnmatch("/land/" + landed_relative_path("green", 2021, 3, layout), pattern)
    assert not fnmatch.fnmatch("/land/green_taxi/green_tripdata_2021-03.parquet", landed_glob("/land"))
