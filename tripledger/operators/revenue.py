"""Revenue per drop-off day, in the two forms the routes produce.

* The per-file report keeps a record only when its drop-off falls in the
  month of the file it came from, and formats the sum as text.
* The yearly mart takes every loaded record of a year whatever its file,
  keeps drop-offs in the report year (ISO week-numbering by default), and
  rounds the sum to a number.

Both are one partial/final hash aggregate keyed by day: each task ships
about one row per day to the shuffle, so a hot zone or file cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import (
    calendar_year_bounds,
    day_key,
    in_file_month,
    iso_year_bounds,
)
from tripledger.functions.money import format_amount, round_amount
from tripledger.sources.layouts import layout_for
from tripledger.sources.tables import select_files


def sum_by_day(df: DataFrame, ts_col: str, amount_col: str = "total_amount",
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum ``amount_col`` per drop-off day (``dropoff_date``) and ``keys``.

    Repeats and negatives count, nulls are skipped, and a day whose amounts
    are all null sums to null. The result column is ``revenue``.
    """
    return df.groupBy(*keys, day_key(ts_col).alias("dropoff_date")).agg(
        F.sum(amount_col).alias("revenue")
    )


def file_day_sums(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per monthly file and drop-off day: unrounded revenue and trips, null drop-offs included.

    Every file with records has rows here, so replacing a file's rows is
    enough to replace the file.
    """
    return trips.groupBy("src_year", "src_month", day_key(layout_for(color).dropoff_col).alias("dropoff_date")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_trips"))


def file_month_records(trips: DataFrame, color: str = "green") -> DataFrame:
    """Records whose drop-off lies in the calendar month of their own file."""
    return trips.where(in_file_month(layout_for(color).dropoff_col))


def monthly_report_rows(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per-file daily revenue of every file present, with the file's columns.

    Columns: src_year, src_month, dropoff_date, revenue_daily_total_amount
    (formatted text). Unordered; callers sort or write per month.
    """
    dropoff = layout_for(color).dropoff_col
    kept = file_month_records(trips.select("src_year", "src_month", dropoff, "total_amount"), color)
    return sum_by_day(kept, dropoff, keys=("src_year", "src_month")).select(
        "src_year", "src_month", "dropoff_date",
        format_amount("revenue").alias("revenue_daily_total_amount"),
    )


def report_output_name(color: str, year: int, month_col: str = "src_month"):
    """``{color}_tripdata_{year}-{MM}_daily_revenue`` for the month in ``month_col``."""
    return F.format_string(f"{layout_for(color).color}_tripdata_{year}-%02d_daily_revenue",
                           F.col(month_col))


def daily_revenue_report(trips: DataFrame, year: int = 2021, months: list[int] | None = None,
                         color: str = "green", with_output_name: bool = False) -> DataFrame:
    """The per-file formatted daily revenue report for ``months`` of ``year``.

    Each month m keeps records of file (year, m) whose drop-off falls in year
    and month m; other files never count. Ordered by ``dropoff_date``. A range
    of months gives the union of the single-month reports, in one plan.
    """
    months = list(months) if months is not None else [1, 2, 3]
    rows = monthly_report_rows(select_files(trips, year, months), color)
    cols = ["dropoff_date", "revenue_daily_total_amount"]
    if with_output_name:
        rows = rows.withColumn("output_name", report_output_name(color, year))
        cols = ["output_name", *cols]
    return rows.select(*cols).orderBy("dropoff_date")


def filter_report_year(df: DataFrame, ts_col: str, year: int, calendar: str = "iso") -> DataFrame:
    """Keep rows whose ``ts_col`` lies in the report year; null times drop out.

    ``calendar='iso'`` uses the ISO 8601 week-numbering year (2021 runs from
    2021-01-04 to 2022-01-02), ``'gregorian'`` the calendar year. The bounds
    are computed once, so the filter is a plain range comparison.
    """
    if calendar == "iso":
        lo, hi = iso_year_bounds(year)
    elif calendar == "gregorian":
        lo, hi = calendar_year_bounds(year)
    else:
        raise ValueError(f"calendar must be 'iso' or 'gregorian', not {calendar!r}")
    c = F.col(ts_col)
    # Text cast straight to TIMESTAMP_NTZ: a datetime literal would pass through
    # a zoned timestamp and move with the session time zone.
    lo_lit = F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_lit = F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where((c >= lo_lit) & (c < hi_lit))


def daily_revenue_mart(staged: DataFrame, year: int = 2021, calendar: str = "iso",
                       dropoff_col: str = "dropoff_datetime") -> DataFrame:
    """Numeric revenue per drop-off day of the report year, rounded once.

    ``staged`` holds the year's loaded records from any file. Columns:
    dropoff_date STRING, revenue_daily_total_amount DOUBLE; ordered by day.
    """
    kept = filter_report_year(staged.select(dropoff_col, "total_amount"), dropoff_col, year, calendar)
    return (
        sum_by_day(kept, dropoff_col)
        .select("dropoff_date", round_amount("revenue").alias("revenue_daily_total_amount"))
        .orderBy("dropoff_date")
    )


def raw_year_mart(trips: DataFrame, year: int = 2021, calendar: str = "iso",
                  color: str = "green") -> DataFrame:
    """The yearly mart straight from raw records: files of ``year``, any month."""
    return daily_revenue_mart(select_files(trips, year), year, calendar, layout_for(color).dropoff_col)


# Equivalent SQL (DuckDB) for the per-file report, green, 2021, months 1-3.
DAILY_REVENUE_REPORT_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       CASE WHEN count(total_amount) > 0 THEN format('{:,.2f}', sum(total_amount)) END
         AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
  AND year(lpep_dropoff_datetime) = src_year AND month(lpep_dropoff_datetime) = src_month
GROUP BY 1
ORDER BY 1
"""

# Equivalent SQL (DuckDB) for every file's report.
MONTHLY_REPORTS_FULL_HISTORY_SQL = """
SELECT CAST(src_year AS INTEGER) AS src_year, CAST(src_month AS INTEGER) AS src_month,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       CASE WHEN count(total_amount) > 0 THEN format('{:,.2f}', sum(total_amount)) END
         AS revenue_daily_total_amount
FROM green_trips
WHERE year(lpep_dropoff_datetime) = src_year AND month(lpep_dropoff_datetime) = src_month
GROUP BY 1, 2, 3
"""

# Equivalent SQL (DuckDB) for the yellow per-file report, 2021, months 1-12.
YELLOW_DAILY_REVENUE_REPORT_SQL = """
SELECT printf('yellow_tripdata_2021-%02d_daily_revenue', src_month) AS output_name,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       CASE WHEN count(total_amount) > 0 THEN format('{:,.2f}', sum(total_amount)) END
         AS revenue_daily_total_amount
FROM yellow_trips
WHERE src_year = 2021 AND src_month BETWEEN 1 AND 12
  AND year(tpep_dropoff_datetime) = src_year AND month(tpep_dropoff_datetime) = src_month
GROUP BY src_month, 2
ORDER BY 2
"""

# Equivalent SQL (DuckDB) for the 2021 mart over the ISO week-numbering year.
DAILY_REVENUE_MART_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND isoyear(lpep_dropoff_datetime) = 2021
GROUP BY 1
ORDER BY 1
"""

# Equivalent SQL (DuckDB) for the 2021 mart over the calendar year.
DAILY_REVENUE_MART_CALENDAR_YEAR_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue_daily_total_amount
FROM green_trips
WHERE src_year = 2021 AND year(lpep_dropoff_datetime) = 2021
GROUP BY 1
ORDER BY 1
"""


def deduplicated_year_mart(trips: DataFrame, year: int = 2021, calendar: str = "iso",
                           color: str = "green") -> DataFrame:
    """The yearly mart after exact repeats (all columns equal) are counted once.

    The report-year filter only reads the drop-off column, so Spark applies
    it below the de-duplication and only the year's records are shuffled.
    Copies of a record are merged inside each task before the exchange.
    """
    dropoff = layout_for(color).dropoff_col
    distinct = filter_report_year(select_files(trips, year), dropoff, year, calendar).dropDuplicates()
    return daily_revenue_mart(distinct, year, calendar, dropoff)


# Equivalent SQL (DuckDB): the 2021 ISO-year mart over distinct records.
DEDUPLICATED_DAILY_REVENUE_MART_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue_daily_total_amount
FROM (SELECT DISTINCT * FROM green_trips WHERE src_year = 2021)
WHERE isoyear(lpep_dropoff_datetime) = 2021
GROUP BY 1
ORDER BY 1
"""


# Equivalent SQL (DuckDB) for the yellow 2021 mart over the ISO week-numbering year.
YELLOW_DAILY_REVENUE_MART_SQL = """
SELECT strftime(tpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue_daily_total_amount
FROM yellow_trips
WHERE src_year = 2021 AND isoyear(tpep_dropoff_datetime) = 2021
GROUP BY 1
ORDER BY 1
"""
