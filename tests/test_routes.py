"""Landing, report folders and tables, the raw table, merges and quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tripledger.operators import staging
from tripledger.operators.revenue import daily_revenue_report, raw_year_mart
from tripledger.plans import elt, etl, marts, resume
from tripledger.sources import landing, rawtable
from tripledger.sources.tables import read_trips, select_files
from tripledger.workspace import database_at, run_database


@pytest.fixture(scope="module")
def green(spark, small_dir):
    return read_trips(spark, small_dir, "green")


def test_land_months_layouts_and_rerun(spark, green, tmp_path):
    root = str(tmp_path / "landing")
    for layout, prefix in (("flat", ""), ("bucket", "green_taxi/")):
        for _ in range(2):
            landed = landing.land_months(green, root, "green", 2021, "1-3", layout)
        assert [f.relative_path for f in landed] == [
            f"{prefix}green_tripdata_2021-0{m}.parquet" for m in (1, 2, 3)]
        for f in landed:
            copy = spark.read.parquet(f.path)
            assert copy.schema == green.schema
            assert normalized(copy.collect()) == normalized(select_files(green, 2021, [f.month]).collect())


def test_invalid_or_missing_months_write_nothing(green, tmp_path):
    root = tmp_path / "nothing"
    for bad in ("3-1", "0-2", "1-2-3"):
        with pytest.raises(ValueError):
            etl.etl_to_files(green.sparkSession, green, str(root / "l"), str(root / "o"), "green", 2021, bad)
    with pytest.raises(ValueError, match="no monthly file"):
        landing.land_months(green, str(root / "l"), "green", 2030, "1-2")
    assert not root.exists()


def test_report_folders_hold_one_sorted_file(spark, green, tmp_path):
    folders = etl.etl_to_files(spark, green, str(tmp_path / "l"), str(tmp_path / "o"), "green", 2021, "1-3")
    for m, path in folders.items():
        assert path.endswith(f"green_tripdata_2021-0{m}_daily_revenue")
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        assert len(files) == 1
        days = [r.dropoff_date for r in spark.read.parquet(path).collect()]
        assert days == sorted(days) and all(d.startswith(f"2021-0{m}") for d in days)


def test_empty_month_overwrites_stale_report(spark, green, tmp_path):
    out = str(tmp_path / "o")
    folders = etl.load(etl.transform(spark, etl.extract(green, str(tmp_path / "l"), "green", 2021, "2-2"),
                                     "green", 2021), out)
    assert spark.read.parquet(folders[2]).count() > 0
    emptied = green.where(F.col("src_month") != 2).unionByName(
        green.where(F.col("src_month") == 2).withColumn("lpep_dropoff_datetime", F.lit(None)))
    folders = etl.etl_to_files(spark, emptied, str(tmp_path / "l2"), out, "green", 2021, "2-2")
    assert spark.read.parquet(folders[2]).count() == 0


def test_three_stages_pair_reports_by_month(spark, green, tmp_path):
    landed = etl.extract(green, str(tmp_path / "l"), "green", 2021, "1-3")
    reversed_paths = dict(sorted(landed.items(), reverse=True))
    reports = etl.transform(spark, reversed_paths, "green", 2021)
    for m, df in reports.items():
        assert all(r.dropoff_date[5:7] == f"{m:02d}" for r in df.collect())


def test_monthly_tables(spark, green, tmp_path):
    db = database_at(spark, "report_tables_test", str(tmp_path))
    names = etl.etl_to_tables(spark, green, str(tmp_path / "l"), db, "green", 2021, "1-2")
    assert names == {1: f"{db}.green_2021_1_daily_revenue", 2: f"{db}.green_2021_2_daily_revenue"}
    assert os.path.isdir(tmp_path / "l" / "green_taxi")
    assert spark.table(names[1]).count() > 0


def _fresh_raw(spark, label):
    return f"{run_database(spark, label)}.merged_tripdata_2021"


def test_append_twice_keeps_two_copies(spark, green):
    table = _fresh_raw(spark, "t-append")
    elt.load_raw(green, "green", 2021, "1-1", table)
    elt.load_raw(green, "green", 2021, "1-2", table)
    n1 = select_files(green, 2021, [1]).count()
    n2 = select_files(green, 2021, [2]).count()
    counts = {r.src_month: r["count"] for r in spark.table(table).groupBy("src_month").count().collect()}
    assert counts == {1: 2 * n1, 2: n2}
    assert spark.table(table).columns == green.columns


def test_replace_months_is_idempotent(spark, green):
    table = _fresh_raw(spark, "t-replace")
    for m in (1, 2, 3):
        rawtable.append_to_raw_table(select_files(green, 2021, [m]), table)
    rawtable.append_to_raw_table(select_files(green, 2021, [2]), table)
    for _ in range(2):
        rawtable.replace_months_in_raw_table(green, table, 2021, [2, 3])
    with pytest.raises(ValueError):
        rawtable.replace_months_in_raw_table(green, table, 2030, [1])
    assert normalized(spark.table(table).collect()) == normalized(select_files(green, 2021, [1, 2, 3]).collect())


def test_dedup_merge_stores_each_record_once(spark, green):
    table = _fresh_raw(spark, "t-merge")
    for months in ([1], [2], [1, 2], [2]):
        rawtable.merge_distinct_into_raw_table(green, table, 2021, months)
    expected = select_files(green, 2021, [1, 2]).distinct()
    assert normalized(spark.table(table).collect()) == normalized(expected.collect())


def test_quarantine_partitions_the_input(spark, green):
    staged = staging.stage_trips(green)
    clean, bad = marts.split_by_checks(staged)
    assert normalized(clean.unionByName(bad.drop("failed_columns")).collect()) == normalized(staged.collect())
    assert bad.where(F.size("failed_columns") == 0).count() == 0
    assert all(r.failed_columns == sorted(set(r.failed_columns)) for r in bad.collect())


def _mart_tables(spark, label):
    db = run_database(spark, label)
    return dict(mart_table=f"{db}.m", state_table=f"{db}.s")


def test_mart_merge_equals_rebuild_and_repeats_change_nothing(spark, green):
    names = _mart_tables(spark, "t-mart")
    marts.merge_into_mart(spark, select_files(green, 2021, list(range(1, 7))), 2021, **names)
    marts.merge_into_mart(spark, select_files(green, 2021, list(range(7, 13))), 2021, **names)
    marts.merge_into_mart(spark, select_files(green, 2021, [6, 7]), 2021, **names)
    assert normalized(spark.table(names["mart_table"]).collect()) == normalized(raw_year_mart(green).collect())


def test_mart_merge_stopped_half_way_is_mended_by_a_retry(spark, green, monkeypatch):
    names = _mart_tables(spark, "t-mart-stop")
    marts.merge_into_mart(spark, select_files(green, 2021, [1, 2]), 2021, **names)
    write = marts.overwrite_month

    def stop_after_first(rows, table, year, month):
        write(rows, table, year, month)
        raise RuntimeError("stopped")

    monkeypatch.setattr(marts, "overwrite_month", stop_after_first)
    with pytest.raises(RuntimeError):
        marts.merge_into_mart(spark, select_files(green, 2021, [3, 4]), 2021, **names)
    monkeypatch.undo()
    marts.merge_into_mart(spark, select_files(green, 2021, [3, 4]), 2021, **names)
    expected = raw_year_mart(select_files(green, 2021, [1, 2, 3, 4]))
    assert normalized(spark.table(names["mart_table"]).collect()) == normalized(expected.collect())


def test_republished_month_replaces_the_old_one_everywhere(spark, green, tmp_path):
    names, raw = _mart_tables(spark, "t-republished"), _fresh_raw(spark, "t-republished-raw")
    elt.load_raw(green, "green", 2021, "1-3", raw)
    marts.merge_into_mart(spark, spark.table(raw), 2021, **names)
    before = {r[0]: r[1] for r in spark.table(names["mart_table"]).collect()}
    # Made-up correction: every February charge is 1.00 higher.
    corrected = select_files(green, 2021, [2]).withColumn("total_amount", F.col("total_amount") + 1.0)

    def refresh():
        return marts.refresh_republished_months(spark, corrected, raw, str(tmp_path), 2021, "2-2", **names)

    changed = {r.dropoff_date: (r.old_revenue, r.new_revenue) for r in refresh().collect()}
    expected = select_files(green, 2021, [1, 3]).unionByName(corrected)
    after = {r[0]: r[1] for r in raw_year_mart(expected).collect()}
    assert changed == {d: (before.get(d), v) for d, v in after.items() if before.get(d) != v}
    assert changed and refresh().count() == 0
    assert normalized(spark.table(raw).collect()) == normalized(expected.collect())
    report = spark.read.parquet(str(tmp_path / "green_tripdata_2021-02_daily_revenue"))
    assert normalized(report.collect()) == normalized(daily_revenue_report(corrected, 2021, [2]).collect())


def test_refresh_stopped_before_the_reports_lists_its_days_when_run_again(spark, green, tmp_path, monkeypatch):
    names, raw = _mart_tables(spark, "t-refresh-stop"), _fresh_raw(spark, "t-refresh-stop-raw")
    elt.load_raw(green, "green", 2021, "1-3", raw)
    marts.merge_into_mart(spark, spark.table(raw), 2021, **names)
    before = {r[0]: r[1] for r in spark.table(names["mart_table"]).collect()}
    # Made-up correction: every February charge is 1.00 higher.
    corrected = select_files(green, 2021, [2]).withColumn("total_amount", F.col("total_amount") + 1.0)

    def refresh():
        return marts.refresh_republished_months(spark, corrected, raw, str(tmp_path), 2021, "2-2", **names)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(marts, "write_monthly_report_folders", stop)
    with pytest.raises(RuntimeError):
        refresh()
    monkeypatch.undo()
    after = {r[0]: r[1] for r in spark.table(names["mart_table"]).collect()}
    changed = {r.dropoff_date: (r.old_revenue, r.new_revenue) for r in refresh().collect()}
    assert changed and changed == {d: (before.get(d), v) for d, v in after.items() if before.get(d) != v}
    assert refresh().count() == 0


def test_resume_logs_finished_months_before_a_stop(spark, green, tmp_path, monkeypatch):
    log = spark.createDataFrame([], resume.LOG_SCHEMA)
    write = resume.write_report_folder

    def stop_at_february(report, path):
        if "2021-02" in path:
            raise KeyboardInterrupt
        return write(report, path)

    monkeypatch.setattr(resume, "write_report_folder", stop_at_february)
    args = (str(tmp_path / "log"), str(tmp_path / "out"), "dep-a", "green", 2021, "1-3")
    with pytest.raises(KeyboardInterrupt):
        resume.resume_monthly_reports(spark, green, log, *args)
    monkeypatch.undo()
    logged = spark.read.parquet(str(tmp_path / "log"))
    assert {r.data_month: r.status for r in logged.collect()} == {1: "succeeded", 2: None}
    assert resume.resume_monthly_reports(spark, green, logged, *args) == [2, 3]


def test_resume_redoes_only_unfinished_months(spark, green, small_dir, tmp_path):
    # Made-up log: month 1 succeeded last, month 2 stopped, month 3 never attempted.
    log = spark.createDataFrame([
        (1, "dep-a", "files", " Green", 2021, 1, "2021-03-01 10:00:00", "2021-03-01 10:05:00", "failed", None, "x"),
        (2, "dep-a", "files", "green", 2021, 1, "2021-03-02 10:00:00", "2021-03-02 10:05:00", "succeeded", 30, None),
        (3, "dep-a", "files", "green", 2021, 2, "2021-03-02 11:00:00", None, None, None, None),
        (3, "dep-a", "files", "green", 2021, 2, "2021-03-02 11:00:00", None, None, None, None),
    ], "run_id BIGINT, deployment STRING, target STRING, color STRING, data_year INT, data_month INT, "
       "started_at STRING, finished_at STRING, status STRING, rows_written BIGINT, message STRING"
    ).withColumn("started_at", F.col("started_at").cast("timestamp_ntz")).withColumn(
        "finished_at", F.col("finished_at").cast("timestamp_ntz"))
    assert resume.months_to_redo(log, "dep-a", "green", 2021, [1, 2, 3]) == [2, 3]
    redone = resume.resume_monthly_reports(spark, green, log, str(tmp_path / "log"), str(tmp_path / "out"),
                                           "dep-a", "green", 2021, "1-3")
    assert redone == [2, 3]
    logged = spark.read.parquet(str(tmp_path / "log")).collect()
    assert sorted(r.data_month for r in logged) == [2, 3]
    assert all(r.status == "succeeded" and r.run_id > 3 for r in logged)
    assert not os.path.exists(tmp_path / "out" / "green_tripdata_2021-01_daily_revenue")


def test_scan_landed_months_aligns_drifting_files(spark, green, tmp_path):
    root = str(tmp_path / "drift")
    jan = select_files(green, 2021, [1])
    feb = select_files(green, 2021, [2])
    jan.withColumn("passenger_count", F.col("passenger_count").cast("long")).write.parquet(
        f"{root}/green_tripdata_2021-01.parquet")
    feb.select(*reversed(feb.columns)).withColumn("unexpected", F.lit("x")).write.parquet(
        f"{root}/green_tripdata_2021-02.parquet")
    from tripledger.sources.layouts import RAW_GREEN_SCHEMA
    both = landing.scan_landed_months(spark, root, "green", 2021, "1-2", schema=RAW_GREEN_SCHEMA)
    assert [(f.name, f.dataType) for f in both.schema] == [(f.name, f.dataType) for f in RAW_GREEN_SCHEMA]
    assert both.count() == jan.count() + feb.count()
    assert both.where(F.col("passenger_count").isNotNull()).count() == (
        jan.where(F.col("passenger_count").isNotNull()).count()
        + feb.where(F.col("passenger_count").isNotNull()).count())
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        landing.scan_landed_months(spark, root, "green", 2021, "1-3", schema=RAW_GREEN_SCHEMA).count()


def test_dev_sample_is_one_choice_seen_by_mart_and_checks(spark, green):
    from collections import Counter

    from tripledger.operators.quality import check_report
    from tripledger.operators.revenue import daily_revenue_mart

    table = _fresh_raw(spark, "t-dev")
    raw = elt.load_raw(green, "green", 2021, "1-3", table)
    stg = elt.build_staging(spark, raw, "dev", table=table.replace("merged_tripdata_2021", "staged"))
    sample = spark.table(stg).collect()
    assert len(sample) == min(100, spark.table(raw).count())
    staged = Counter(staging.stage_trips(spark.table(raw)).collect())
    assert all(staged[r] >= c for r, c in Counter(sample).items())
    sample_df = spark.createDataFrame(sample, spark.table(stg).schema)
    mart = elt.build_mart(spark, stg, 2021, table=table.replace("merged_tripdata_2021", "mart"))
    assert normalized(spark.table(mart).collect()) == normalized(daily_revenue_mart(sample_df).collect())
    assert normalized(elt.staging_checks(spark, stg).collect()) == normalized(check_report(sample_df).collect())


def test_file_route_reads_months_whose_types_drift(spark, green, tmp_path):
    plain = etl.extract(green, str(tmp_path / "plain"), "green", 2021, "1-1")
    drifted = str(tmp_path / "green_tripdata_2021-01.parquet")
    (spark.read.parquet(plain[1]).withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
     .drop("src_year", "src_month").write.parquet(drifted))
    assert (etl.month_report(spark, drifted, "green", 2021, 1).collect()
            == etl.month_report(spark, plain[1], "green", 2021, 1).collect())


def test_load_of_landed_months_needs_every_file(spark, green, tmp_path):
    table = _fresh_raw(spark, "t-landed")
    landing.land_months(green, str(tmp_path), "green", 2021, "1-2")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        rawtable.load_landed_months(spark, str(tmp_path), table, "green", 2021, "1-3")
    assert not spark.catalog.tableExists(table)
    rawtable.load_landed_months(spark, str(tmp_path), table, "green", 2021, "1-2")
    assert normalized(spark.table(table).collect()) == normalized(select_files(green, 2021, [1, 2]).collect())


def test_empty_month_replaces_its_table(spark, green, tmp_path):
    db = database_at(spark, "report_tables_empty", str(tmp_path))
    names = etl.etl_to_tables(spark, green, str(tmp_path / "l1"), db, "green", 2021, "2-2")
    assert spark.table(names[2]).count() > 0
    emptied = green.where(F.col("src_month") != 2).unionByName(
        green.where(F.col("src_month") == 2).withColumn("lpep_dropoff_datetime", F.lit(None)))
    names = etl.etl_to_tables(spark, emptied, str(tmp_path / "l2"), db, "green", 2021, "2-2")
    assert spark.table(names[2]).count() == 0
    assert spark.table(names[2]).columns == ["dropoff_date", "revenue_daily_total_amount"]
