"""Incremental mart upkeep and quarantine of rows that fail the checks.

The mart stores rounded revenue, and rounded values cannot be added up
exactly, so the merge keeps a state table of unrounded day sums, partitioned
by monthly file. A merge replaces the partitions of the files it brings and
derives the mart from the whole state (a row per file and day). Merging a
file again therefore changes nothing, a corrected file takes the place of
the old one, and a merge stopped at any point is mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.functions.money import round_amount
from tripledger.functions.months import MonthRange
from tripledger.operators.quality import failed_columns
from tripledger.operators.revenue import daily_revenue_report, file_day_sums, filter_report_year
from tripledger.operators.staging import stage_trips
from tripledger.sources.landing import as_month_range
from tripledger.sources.rawtable import (
    PARTITION_COLS,
    create_raw_table,
    overwrite_month,
    replace_months_in_raw_table,
    table_exists,
)
from tripledger.sources.reports import ensure_database, write_monthly_report_folders
from tripledger.sources.tables import select_files
from tripledger.workspace import cut_lineage

#: Property of the mart's earlier copy: whether the refresh that made it has yet to end.
REFRESH_OPEN = "tripledger.refresh_open"


def _ensure_db_of(spark: SparkSession, table: str) -> None:
    if "." in table:
        ensure_database(spark, table.split(".")[0])


def merge_into_mart(spark: SparkSession, batch: DataFrame, year: int = 2021,
                    mart_table: str = "fct.fct_daily_revenue",
                    state_table: str = "fct.fct_daily_revenue_state",
                    calendar: str = "iso", color: str = "green") -> str:
    """Bring whole monthly files into the mart by drop-off day; returns the mart table.

    Changed days get the new combined sum, new days are inserted, all others
    keep theirs. The mart covers the files of ``year``.
    """
    for t in (mart_table, state_table):
        _ensure_db_of(spark, t)
    day_sums = cut_lineage(file_day_sums(batch, color))
    if not table_exists(spark, state_table):
        create_raw_table(day_sums.limit(0), state_table)
    for f in day_sums.select("src_year", "src_month").distinct().collect():
        overwrite_month(day_sums, state_table, f["src_year"], f["src_month"])
    days = select_files(spark.table(state_table), year).withColumn("day", F.col("dropoff_date").cast("timestamp_ntz"))
    (filter_report_year(days, "day", year, calendar).groupBy("dropoff_date")
     .agg(round_amount(F.sum("revenue")).alias("revenue_daily_total_amount"))
     .orderBy("dropoff_date").write.format("parquet").mode("overwrite").saveAsTable(mart_table))
    return mart_table


def refresh_republished_months(spark: SparkSession, corrected: DataFrame, raw_table: str, report_root: str,
                               year: int = 2021, months: str | MonthRange | list[int] = "1-12",
                               mart_table: str = "fct.fct_daily_revenue",
                               state_table: str = "fct.fct_daily_revenue_state",
                               calendar: str = "iso", color: str = "green") -> DataFrame:
    """Put corrected monthly files in place of the old ones; returns the mart days that changed.

    Replaces the months in the raw table, merges them into the mart and
    rewrites their report folders under ``report_root``. Columns:
    dropoff_date, old_revenue, new_revenue (null where the mart lacks the day
    or has no amount). A second refresh with the same files returns no rows.

    The mart as it was is kept in ``{mart_table}_before_refresh``. After a
    refresh that did not end, the next one compares with that table, so it also
    returns the days that the stopped one had already changed.
    """
    month_list = as_month_range(months)
    old = f"{mart_table}_before_refresh"
    if not (table_exists(spark, old) and spark.sql(f"SHOW TBLPROPERTIES {old}").where(
            (F.col("key") == REFRESH_OPEN) & (F.col("value") == "true")).count()):
        spark.table(mart_table).write.format("parquet").mode("overwrite").saveAsTable(old)
        spark.sql(f"ALTER TABLE {old} SET TBLPROPERTIES ('{REFRESH_OPEN}' = 'true')")
    replace_months_in_raw_table(corrected, raw_table, year, month_list)
    loaded = select_files(spark.table(raw_table), year, month_list)
    merge_into_mart(spark, loaded, year, mart_table, state_table, calendar, color)
    write_monthly_report_folders({m: daily_revenue_report(loaded, year, [m], color) for m in month_list},
                                 report_root, color, year)
    before = spark.table(old).select("dropoff_date", F.col("revenue_daily_total_amount").alias("old_revenue"))
    after = spark.table(mart_table).select("dropoff_date", F.col("revenue_daily_total_amount").alias("new_revenue"))
    changed = cut_lineage(before.join(after, "dropoff_date", "full_outer")
                          .where(~F.col("old_revenue").eqNullSafe(F.col("new_revenue"))))
    spark.sql(f"ALTER TABLE {old} SET TBLPROPERTIES ('{REFRESH_OPEN}' = 'false')")
    return changed


def publish_checked_files(spark: SparkSession, trips: DataFrame, year: int = 2021, max_failing_per_thousand: int = 2,
                          mart_table: str = "fct.fct_daily_revenue", state_table: str = "fct.fct_daily_revenue_state",
                          held_table: str = "stg.held_files", calendar: str = "iso", color: str = "green") -> DataFrame:
    """Bring the files of ``year`` into the mart, but hold back whole files with too many bad records.

    A record is bad if it fails any staging check. All files are checked before
    the first one is published. Files held back go to ``held_table``, partitioned by
    file, and leave the mart as it is: an earlier version of the file stays.

    One row per file, in month order: n_records, n_failing, published, and the
    days and revenue of the year's mart once it had the files up to this one.
    """
    files = select_files(trips, year)
    checked = stage_trips(files, color, PARTITION_COLS).groupBy(*PARTITION_COLS).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.size(failed_columns()) > 0).alias("n_failing"))
    checked = cut_lineage(checked.withColumn(
        "published", 1000 * F.col("n_failing") <= max_failing_per_thousand * F.col("n_records")))
    by_verdict = {True: [], False: []}
    for r in checked.collect():  # twelve files at most
        by_verdict[r["published"]].append(r["src_month"])
    merge_into_mart(spark, select_files(files, year, by_verdict[True]), year, mart_table, state_table, calendar, color)
    _ensure_db_of(spark, held_table)
    if not table_exists(spark, held_table):
        create_raw_table(files.limit(0), held_table)
    for month in sorted(by_verdict[False]):
        overwrite_month(files, held_table, year, month)

    days = select_files(spark.table(state_table), year).withColumn("day", F.col("dropoff_date").cast("timestamp_ntz"))
    days = filter_report_year(days, "day", year, calendar)
    revenue = days.groupBy("src_month").agg(F.sum("revenue").alias("revenue"))
    new_days = days.groupBy("day").agg(F.min("src_month").alias("src_month")).groupBy("src_month").agg(
        F.count(F.lit(1)).alias("new_days"))
    so_far = Window.orderBy("src_month")
    return checked.join(revenue, "src_month", "left").join(new_days, "src_month", "left").select(
        *PARTITION_COLS, "n_records", "n_failing", "published",
        F.coalesce(F.sum("new_days").over(so_far), F.lit(0)).alias("mart_days"),
        round_amount(F.sum("revenue").over(so_far)).alias("mart_revenue"))


def flag_failed_checks(staged: DataFrame) -> DataFrame:
    """Staged rows with ``failed_columns``: sorted names of the checks each fails."""
    return staged.withColumn("failed_columns", failed_columns())


def split_by_checks(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``failed_columns``).

    The two sides use complementary predicates on the same deterministic
    input, so together they hold every row exactly once.
    """
    flagged = flag_failed_checks(staged)
    failing = F.size("failed_columns") > 0
    return flagged.where(~failing).drop("failed_columns"), flagged.where(failing)


def quarantine_bad_rows(staged: DataFrame, staging_table: str = "stg.stg_green_taxi",
                        quarantine_table: str = "stg.stg_green_taxi_quarantine") -> tuple[str, str]:
    """Write clean rows to the staging table and failing rows, with reasons, to quarantine."""
    spark = staged.sparkSession
    clean, bad = split_by_checks(staged)
    for t in (staging_table, quarantine_table):
        _ensure_db_of(spark, t)
    clean.write.format("parquet").mode("overwrite").saveAsTable(staging_table)
    bad.write.format("parquet").mode("overwrite").saveAsTable(quarantine_table)
    return staging_table, quarantine_table


# Equivalent SQL (DuckDB): staged green rows that fail a check, with the failed columns.
QUARANTINE_BAD_TRIPS_SQL = """
SELECT * FROM (
  SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
         lpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
         RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pickup_location_id,
         DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, trip_type,
         list_sort(list_filter([
           CASE WHEN VendorID IS NULL THEN 'vendor_id' END,
           CASE WHEN lpep_pickup_datetime IS NULL THEN 'pickup_datetime' END,
           CASE WHEN lpep_dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
           CASE WHEN trip_distance IS NULL THEN 'trip_distance' END,
           CASE WHEN PULocationID IS NULL THEN 'pickup_location_id' END,
           CASE WHEN DOLocationID IS NULL THEN 'dropoff_location_id' END,
           CASE WHEN fare_amount IS NULL THEN 'fare_amount' END,
           CASE WHEN extra IS NULL THEN 'extra' END,
           CASE WHEN mta_tax IS NULL THEN 'mta_tax' END,
           CASE WHEN tip_amount IS NULL THEN 'tip_amount' END,
           CASE WHEN tolls_amount IS NULL THEN 'tolls_amount' END,
           CASE WHEN improvement_surcharge IS NULL THEN 'improvement_surcharge' END,
           CASE WHEN total_amount IS NULL THEN 'total_amount' END,
           CASE WHEN store_and_fwd_flag NOT IN ('Y', 'N') THEN 'store_and_fwd_flag' END],
           lambda x: x IS NOT NULL)) AS failed_columns
  FROM green_trips)
WHERE len(failed_columns) > 0
"""

# Equivalent SQL (DuckDB): per file, its checks and the year's mart over the published files up to it.
GATED_MONTH_PUBLISH_SQL = """
WITH f AS (
  SELECT src_year, src_month, count(*) AS n_records, count(*) FILTER (
           VendorID IS NULL OR lpep_pickup_datetime IS NULL OR lpep_dropoff_datetime IS NULL OR trip_distance IS NULL
           OR PULocationID IS NULL OR DOLocationID IS NULL OR fare_amount IS NULL OR extra IS NULL OR mta_tax IS NULL
           OR tip_amount IS NULL OR tolls_amount IS NULL OR improvement_surcharge IS NULL OR total_amount IS NULL
           OR coalesce(store_and_fwd_flag NOT IN ('Y', 'N'), false)) AS n_failing
  FROM green_trips GROUP BY ALL),
p AS (SELECT *, 1000 * n_failing <= 2 * n_records AS published FROM f)
SELECT src_year, src_month, n_records, n_failing, published,
       (SELECT count(DISTINCT CAST(lpep_dropoff_datetime AS DATE)) FROM green_trips g JOIN p q USING (src_year, src_month)
        WHERE q.published AND q.src_year = p.src_year AND q.src_month <= p.src_month
          AND isoyear(lpep_dropoff_datetime) = p.src_year) AS mart_days,
       (SELECT round(sum(total_amount), 2) FROM green_trips g JOIN p q USING (src_year, src_month)
        WHERE q.published AND q.src_year = p.src_year AND q.src_month <= p.src_month
          AND isoyear(lpep_dropoff_datetime) = p.src_year) AS mart_revenue
FROM p
"""
