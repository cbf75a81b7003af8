"""Sinks for the monthly revenue reports: Parquet folders or catalog tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.sources.layouts import layout_for


def report_folder_name(color: str, year: int, month: int) -> str:
    """``{color}_tripdata_{year}-{MM}_daily_revenue`` (month zero-padded)."""
    return f"{layout_for(color).color}_tripdata_{year}-{month:02d}_daily_revenue"


def report_table_name(color: str, year: int, month: int) -> str:
    """``{color}_{year}_{M}_daily_revenue`` (month not zero-padded)."""
    return f"{layout_for(color).color}_{year}_{month}_daily_revenue"


def write_report_folder(report: DataFrame, path: str) -> str:
    """Overwrite ``path`` with the report as one Parquet file sorted by day.

    A report has at most 31 rows, so one file costs nothing; an empty report
    still writes its folder (with a schema-only file), so stale rows vanish.
    """
    (report.select("dropoff_date", "revenue_daily_total_amount")
     .coalesce(1).sortWithinPartitions("dropoff_date")
     .write.mode("overwrite").parquet(path))
    return path


def write_monthly_report_folders(reports: dict[int, DataFrame], root: str, color: str, year: int,
                                 parallelism: int = 4) -> dict[int, str]:
    """Write each month's report to ``{root}/{report_folder_name}``; returns paths by month."""
    root = root.rstrip("/")

    def write(item):
        m, df = item
        return m, write_report_folder(df, f"{root}/{report_folder_name(color, year, m)}")

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(reports)))) as pool:
        return dict(pool.map(write, sorted(reports.items())))


def read_report_folders(spark: SparkSession, paths: dict[int, str], color: str, year: int) -> DataFrame:
    """Read written report folders back, tagged with ``output_name``."""
    parts = [spark.read.parquet(p).select(F.lit(report_folder_name(color, year, m)).alias("output_name"),
                                          "dropoff_date", "revenue_daily_total_amount")
             for m, p in sorted(paths.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent, at ``location`` when one is given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def write_monthly_report_tables(reports: dict[int, DataFrame], database: str, color: str, year: int,
                                fmt: str = "parquet") -> dict[int, str]:
    """Overwrite one catalog table per month, ``{database}.{color}_{year}_{M}_daily_revenue``.

    An empty month replaces its table with an empty one.
    """
    names = {}
    for m, df in sorted(reports.items()):
        name = f"{database}.{report_table_name(color, year, m)}"
        (df.select("dropoff_date", "revenue_daily_total_amount").coalesce(1)
         .sortWithinPartitions("dropoff_date").write.format(fmt).mode("overwrite").saveAsTable(name))
        names[m] = name
    return names
