"""The load-and-transform route: raw table, staging table, mart, checks.

Monthly files are appended to a yearly raw table; the staging table is
rebuilt from it (nineteen columns, optionally 100 rows for development);
the mart is rebuilt from staging; the declared checks run on staging last
and never block the mart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripledger.functions.months import MonthRange
from tripledger.operators.quality import check_report
from tripledger.operators.revenue import daily_revenue_mart
from tripledger.operators.staging import dev_limit, stage_trips
from tripledger.sources.landing import as_month_range
from tripledger.sources.rawtable import append_to_raw_table, raw_table_name
from tripledger.sources.reports import ensure_database
from tripledger.sources.tables import select_files

STAGING_TABLE = "stg.stg_green_taxi"
MART_TABLE = "fct.fct_daily_revenue"
CHECKS_TABLE = "stg.stg_green_taxi_checks"


def load_raw(trips: DataFrame, color: str = "green", year: int = 2021,
             months: str | MonthRange | list[int] = "1-3", table: str | None = None,
             path: str | None = None) -> str:
    """Append the requested monthly files to the yearly raw table; returns its name.

    The month text is validated, and every month must have its file, before
    anything is written; earlier months stay.
    """
    month_list = as_month_range(months)
    table = table or raw_table_name(color, year)
    files = select_files(trips, year, month_list)
    missing = sorted(set(month_list) - {r["src_month"] for r in files.select("src_month").distinct().collect()})
    if missing:
        raise ValueError(f"no {color} file for {year}, months {missing}")
    append_to_raw_table(files, table, path)
    return table


def materialize(df: DataFrame, table: str, fmt: str = "parquet") -> str:
    """Rebuild ``table`` in full from ``df``, creating its schema if absent."""
    if "." in table:
        ensure_database(df.sparkSession, table.split(".")[0])
    df.write.format(fmt).mode("overwrite").saveAsTable(table)
    return table


def build_staging(spark: SparkSession, raw_table: str, target: str = "prod", color: str = "green",
                  table: str = STAGING_TABLE, dev_rows: int = 100) -> str:
    """Rebuild the staging table from the raw table.

    For the ``dev`` target any ``dev_rows`` rows are kept. The choice is
    written once as the table, so the mart and checks see the same rows.
    """
    return materialize(dev_limit(stage_trips(spark.table(raw_table), color), target, dev_rows), table)


def build_mart(spark: SparkSession, staging_table: str = STAGING_TABLE, year: int = 2021,
               calendar: str = "iso", table: str = MART_TABLE) -> str:
    """Rebuild the revenue mart from the staging table."""
    return materialize(daily_revenue_mart(spark.table(staging_table), year, calendar), table)


def staging_checks(spark: SparkSession, staging_table: str = STAGING_TABLE) -> DataFrame:
    """The fourteen declared checks on the staging table (one scan)."""
    return check_report(spark.table(staging_table))


@dataclass(frozen=True)
class EltResult:
    raw_table: str
    staging_table: str
    mart_table: str
    checks_table: str


def elt_full_run(spark: SparkSession, trips: DataFrame, color: str = "green", year: int = 2021,
                 months: str | MonthRange | list[int] = "1-3", target: str = "prod",
                 raw_table: str | None = None, raw_path: str | None = None,
                 staging_table: str = STAGING_TABLE, mart_table: str = MART_TABLE,
                 checks_table: str = CHECKS_TABLE) -> EltResult:
    """Append months to the raw table, rebuild staging and mart, then check staging.

    The check report is written to ``checks_table``. Failing checks are
    reported, not raised.
    """
    month_list = as_month_range(months)
    raw = load_raw(trips, color, year, month_list, raw_table, raw_path)
    stg = build_staging(spark, raw, target, color, staging_table)
    mart = build_mart(spark, stg, year, "iso", mart_table)
    return EltResult(raw, stg, mart, materialize(staging_checks(spark, stg), checks_table))


# Equivalent SQL (DuckDB): the raw table after loading green 2021-01 to 2021-03.
ELT_RAW_LOAD_SQL = """
SELECT * FROM green_trips WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
"""

# Equivalent SQL (DuckDB): the staging table over that raw load.
ELT_STAGING_BUILD_SQL = """
SELECT VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, trip_type
FROM green_trips WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
"""

# Equivalent SQL (DuckDB): the ISO-year 2021 mart over staging of that raw load.
ELT_MART_BUILD_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3 AND isoyear(lpep_dropoff_datetime) = 2021
GROUP BY 1
ORDER BY 1
"""
