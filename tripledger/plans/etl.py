"""The file-based route: land monthly files, report each month, write reports.

The three stages can be called one at a time:

* ``extract`` lands the requested months and returns where each landed,
  keyed by month;
* ``transform`` builds each month's report from that month's own landed
  file, keyed by the same month (never paired by position);
* ``load`` writes one Parquet folder per month, one sorted file each.

Each month's report reads only its own landed file, so months are
independent Spark jobs that ``load`` runs concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripledger.functions.months import MonthRange
from tripledger.operators.revenue import daily_revenue_report
from tripledger.sources.landing import as_month_range, land_months, read_landed_file
from tripledger.sources.layouts import layout_for
from tripledger.sources.reports import (
    ensure_database,
    read_report_folders,
    write_monthly_report_folders,
    write_monthly_report_tables,
)


def extract(trips: DataFrame, landing_root: str, color: str = "green", year: int = 2021,
            months: str | MonthRange | list[int] = "1-3", layout: str = "flat") -> dict[int, str]:
    """Land the requested months; returns the landed path of each month."""
    landed = land_months(trips, landing_root, color, year, months, layout)
    return {f.month: f.path for f in landed}


def month_report(spark: SparkSession, landed_path: str, color: str, year: int, month: int) -> DataFrame:
    """The formatted daily revenue report of one landed month, whatever types its file stores."""
    needed = T.StructType([T.StructField(layout_for(color).dropoff_col, T.TimestampNTZType()),
                           T.StructField("total_amount", T.DoubleType())])
    return daily_revenue_report(read_landed_file(spark, landed_path, year, month, needed), year, [month], color)


def transform(spark: SparkSession, landed: dict[int, str], color: str = "green",
              year: int = 2021) -> dict[int, DataFrame]:
    """Each month's report, built from its own landed file and keyed by month."""
    return {m: month_report(spark, path, color, year, m) for m, path in sorted(landed.items())}


def load(reports: dict[int, DataFrame], output_root: str, color: str = "green",
         year: int = 2021) -> dict[int, str]:
    """Write each month's report to its own Parquet folder, overwriting."""
    return write_monthly_report_folders(reports, output_root, color, year)


def etl_to_files(spark: SparkSession, trips: DataFrame, landing_root: str, output_root: str,
                 color: str = "green", year: int = 2021,
                 months: str | MonthRange | list[int] = "1-3") -> dict[int, str]:
    """Land, report and write Parquet folders; returns the folder of each month.

    The month text is validated before anything is written.
    """
    month_list = as_month_range(months)
    landed = extract(trips, landing_root, color, year, month_list)
    return load(transform(spark, landed, color, year), output_root, color, year)


def etl_to_tables(spark: SparkSession, trips: DataFrame, landing_root: str, database: str,
                  color: str = "green", year: int = 2021,
                  months: str | MonthRange | list[int] = "1-3", fmt: str = "parquet",
                  database_location: str | None = None) -> dict[int, str]:
    """Land in the bucket layout, report, and overwrite one table per month."""
    month_list = as_month_range(months)
    landed = extract(trips, landing_root, color, year, month_list, layout="bucket")
    ensure_database(spark, database, database_location)
    return write_monthly_report_tables(transform(spark, landed, color, year), database, color, year, fmt)


def read_reports(spark: SparkSession, folders: dict[int, str], color: str, year: int) -> DataFrame:
    """Written report folders read back as one DataFrame with ``output_name``."""
    return read_report_folders(spark, folders, color, year).orderBy("dropoff_date")


# Equivalent SQL (DuckDB): the written report folders of green 2021-01 to 2021-03.
ETL_MONTHLY_REPORTS_SQL = """
SELECT printf('green_tripdata_2021-%02d_daily_revenue', src_month) AS output_name,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       CASE WHEN count(total_amount) > 0 THEN format('{:,.2f}', sum(total_amount)) END
         AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
  AND year(lpep_dropoff_datetime) = src_year AND month(lpep_dropoff_datetime) = src_month
GROUP BY src_month, 2
ORDER BY 2
"""

# Equivalent SQL (DuckDB): the per-month report tables of green 2021-01 to 2021-03.
ETL_MONTHLY_TABLES_SQL = """
SELECT printf('green_2021_%d_daily_revenue', src_month) AS table_name,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       CASE WHEN count(total_amount) > 0 THEN format('{:,.2f}', sum(total_amount)) END
         AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
  AND year(lpep_dropoff_datetime) = src_year AND month(lpep_dropoff_datetime) = src_month
GROUP BY src_month, 2
ORDER BY 2
"""
