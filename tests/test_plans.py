"""Physical plans: pruned scans, pushed filters, no Python evaluation, one scan per report."""

from __future__ import annotations

import pytest

from tripledger import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(df):
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [jobs.daily_revenue_report, jobs.daily_revenue_mart,
                                 jobs.staging_check_report, jobs.revenue_by_pickup_zone_month,
                                 jobs.raw_rows_per_source_month, jobs.monthly_revenue_rollup,
                                 jobs.top_pickup_zones_by_revenue, jobs.approx_fare_quantiles_per_month])
def test_no_python_evaluation(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_reads_four_columns_and_pushes_file_filter(spark, small_dir):
    text = scan_lines(jobs.daily_revenue_report(spark, small_dir))
    assert ("ReadSchema: struct<lpep_dropoff_datetime:timestamp_ntz,total_amount:double,"
            "src_year:int,src_month:int>") in text
    assert "EqualTo(src_year,2021)" in text and "In(src_month, [1,2,3])" in text


def test_mart_pushes_year_range(spark, small_dir):
    text = scan_lines(jobs.daily_revenue_mart(spark, small_dir))
    assert "GreaterThanOrEqual(lpep_dropoff_datetime,2021-01-04T00:00)" in text
    assert "LessThan(lpep_dropoff_datetime,2022-01-03T00:00)" in text
    assert "ReadSchema: struct<lpep_dropoff_datetime:timestamp_ntz,total_amount:double,src_year:int>" in text


def test_checks_scan_the_trips_once(spark, small_dir):
    assert plan_of(jobs.staging_check_report(spark, small_dir)).count("FileScan parquet") == 1


def test_zone_join_happens_after_aggregation(spark, small_dir):
    text = scan_lines(jobs.revenue_by_pickup_zone_month(spark, small_dir))
    assert "BroadcastHashJoin" in text
    tree = text.split("\n\n")[0]
    # The tree prints parents first: the join sits above the aggregate, which sits above the scan.
    assert tree.index("BroadcastHashJoin") < tree.index("HashAggregate") < tree.index("Scan parquet")


def test_year_filter_runs_below_deduplication(spark, small_dir):
    text = scan_lines(jobs.deduplicated_daily_revenue_mart(spark, small_dir))
    assert "GreaterThanOrEqual(lpep_dropoff_datetime,2021-01-04T00:00)" in text
    tree = text.split("\n\n")[0]
    assert tree.rindex("HashAggregate") < tree.index("Filter")


def test_dedup_merge_is_one_grouped_shuffle(spark, small_dir):
    from tripledger.sources.rawtable import unseen_distinct_records
    from tripledger.sources.tables import read_trips, select_files

    green = read_trips(spark, small_dir, "green")
    plan = plan_of(unseen_distinct_records(select_files(green, 2021, [1, 2]), select_files(green, 2021, [1])))
    assert plan.count("Exchange") == 1 and "Join" not in plan
