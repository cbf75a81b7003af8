"""Calendar views of revenue: rollups, running totals, ISO weeks, outliers.

These work on per-day aggregates. Trips are reduced to one row per day by a
partial/final hash aggregate first; the windows and rollups then run over at
most a few hundred day rows per year, so a window without a partition key
(the year-to-date total) holds a bounded, small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import day_key, in_file_month, iso_week, iso_year, week_start
from tripledger.functions.money import round_amount
from tripledger.operators.revenue import filter_report_year
from tripledger.sources.layouts import layout_for
from tripledger.sources.tables import select_files


def day_totals(df: DataFrame, ts_col: str) -> DataFrame:
    """Per drop-off day: unrounded revenue (null if only nulls) and trip count."""
    return df.groupBy(day_key(ts_col).alias("dropoff_date")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_trips"))


def mart_day_totals(trips: DataFrame, year: int = 2021, color: str = "green") -> DataFrame:
    """Day totals of the yearly mart: files of ``year``, ISO-year drop-offs."""
    dropoff = layout_for(color).dropoff_col
    kept = filter_report_year(select_files(trips, year).select(dropoff, "total_amount"),
                              dropoff, year, "iso")
    return day_totals(kept, dropoff)


def monthly_revenue_rollup(trips: DataFrame, year: int = 2021) -> DataFrame:
    """Mart revenue rolled up to drop-off months plus a grand total (null month)."""
    days = mart_day_totals(trips, year).withColumn("dropoff_month", F.substring("dropoff_date", 1, 7))
    return days.rollup("dropoff_month").agg(
        round_amount(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_trips").alias("n_trips"),
    )


def running_revenue_total(trips: DataFrame, year: int = 2021) -> DataFrame:
    """Mart revenue per day with its year-to-date cumulative sum."""
    days = mart_day_totals(trips, year)
    # A year has at most 371 ISO-year days, so one ordered window is small.
    w = Window.orderBy("dropoff_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "dropoff_date",
        round_amount("revenue").alias("day_revenue"),
        round_amount(F.sum("revenue").over(w)).alias("cumulative_revenue"),
    ).orderBy("dropoff_date")


def weekly_revenue_iso(trips: DataFrame, color: str = "green") -> DataFrame:
    """Revenue and trips per ISO week of drop-off over all records."""
    dropoff = layout_for(color).dropoff_col
    t = trips.where(F.col(dropoff).isNotNull())
    return t.groupBy(
        iso_year(dropoff).cast("int").alias("iso_year"),
        iso_week(dropoff).cast("int").alias("iso_week"),
        week_start(dropoff).alias("week_start"),
    ).agg(round_amount(F.sum("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("n_trips"))


def revenue_outlier_days(trips: DataFrame, year: int = 2021, threshold: float = 5.0) -> DataFrame:
    """Mart days whose revenue is more than ``threshold`` MADs from their month's median.

    The median and the median absolute deviation are exact (``percentile``
    interpolates, so an even count gives the mean of the two middle values)
    and are computed over day totals, at most 31 values per month.
    """
    days = (mart_day_totals(trips, year).where(F.col("revenue").isNotNull())
            .withColumn("month", F.substring("dropoff_date", 1, 7)))
    med = days.groupBy("month").agg(F.percentile("revenue", 0.5).alias("m"))
    dev = days.join(med, "month").withColumn("d", F.abs(F.col("revenue") - F.col("m")))
    mad = dev.groupBy("month").agg(F.percentile("d", 0.5).alias("mad"))
    return (
        dev.join(mad, "month")
        .where((F.col("mad") > 0) & (F.col("d") > F.lit(threshold) * F.col("mad")))
        .select("dropoff_date", round_amount("revenue").alias("revenue"),
                F.col("m").alias("month_median"),
                ((F.col("revenue") - F.col("m")) / F.col("mad")).alias("score"))
    )


def etl_elt_daily_reconciliation(trips: DataFrame, year: int = 2021, color: str = "green") -> DataFrame:
    """Day-by-day revenue of the per-file reports against the yearly mart, from one scan."""
    dropoff = layout_for(color).dropoff_col
    in_report, in_mart = in_file_month(dropoff), iso_year(dropoff) == F.lit(year)
    amount = F.col("total_amount")
    return select_files(trips, year).where(in_report | in_mart).groupBy(
        day_key(dropoff).alias("dropoff_date")).agg(
        round_amount(F.sum(F.when(in_report, amount))).alias("report_revenue"),
        round_amount(F.sum(F.when(in_mart, amount))).alias("mart_revenue"),
        F.bool_or(in_report).alias("in_report"), F.bool_or(in_mart).alias("in_mart"))


def mart_revision_history(trips: DataFrame, color: str = "green") -> DataFrame:
    """Each mart day's revenue as it stood after every monthly file that brought trips for it.

    Each year's files are loaded in month order. Trips shrink to one row per
    file and day first, so a day's window holds at most twelve rows.
    """
    dropoff = layout_for(color).dropoff_col
    added = trips.where(iso_year(dropoff) == F.col("src_year")).groupBy(
        "src_year", "src_month", day_key(dropoff).alias("dropoff_date")).agg(
        F.count(F.lit(1)).alias("added_trips"), F.sum("total_amount").alias("added_revenue"))
    day = Window.partitionBy("src_year", "dropoff_date").orderBy("src_month")
    return added.select(
        "src_year", "src_month", "dropoff_date", F.row_number().over(day).alias("revision"), "added_trips",
        round_amount(F.sum("added_revenue").over(day)).alias("revenue"),
        F.lead("src_month").over(day).isNull().alias("is_final"))


_MART_DAYS_SQL = """
WITH d AS (
  SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
         sum(total_amount) AS revenue, count(*) AS n_trips
  FROM green_trips WHERE src_year = 2021 AND isoyear(lpep_dropoff_datetime) = 2021
  GROUP BY 1)
"""

# Equivalent SQL (DuckDB): 2021 mart rolled up to months and a grand total.
MONTHLY_REVENUE_ROLLUP_SQL = _MART_DAYS_SQL + """
SELECT substr(dropoff_date, 1, 7) AS dropoff_month, round(sum(revenue), 2) AS revenue,
       count(*) AS n_days, sum(n_trips)::BIGINT AS n_trips
FROM d GROUP BY ROLLUP (substr(dropoff_date, 1, 7))
"""

# Equivalent SQL (DuckDB): year-to-date cumulative mart revenue.
RUNNING_REVENUE_TOTAL_SQL = _MART_DAYS_SQL + """
SELECT dropoff_date, round(revenue, 2) AS day_revenue,
       round(sum(revenue) OVER (ORDER BY dropoff_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
         AS cumulative_revenue
FROM d ORDER BY dropoff_date
"""

# Equivalent SQL (DuckDB): revenue per ISO week of drop-off.
WEEKLY_REVENUE_ISO_SQL = """
SELECT CAST(isoyear(lpep_dropoff_datetime) AS INTEGER) AS iso_year,
       CAST(weekofyear(lpep_dropoff_datetime) AS INTEGER) AS iso_week,
       strftime(date_trunc('week', lpep_dropoff_datetime), '%Y-%m-%d') AS week_start,
       round(sum(total_amount), 2) AS revenue, count(*) AS n_trips
FROM green_trips WHERE lpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3
"""

# Equivalent SQL (DuckDB): mart days far from their month's median.
REVENUE_OUTLIER_DAYS_SQL = _MART_DAYS_SQL + """
, r AS (SELECT dropoff_date, substr(dropoff_date, 1, 7) AS month, revenue FROM d WHERE revenue IS NOT NULL)
, m AS (SELECT month, quantile_cont(revenue, 0.5) AS m FROM r GROUP BY 1)
, x AS (SELECT r.*, m.m, abs(r.revenue - m.m) AS dv FROM r JOIN m USING (month))
, mad AS (SELECT month, quantile_cont(dv, 0.5) AS mad FROM x GROUP BY 1)
SELECT dropoff_date, round(revenue, 2) AS revenue, m AS month_median, (revenue - m) / mad AS score
FROM x JOIN mad USING (month) WHERE mad > 0 AND dv > 5 * mad
"""

# Equivalent SQL (DuckDB): per-file report days against mart days, 2021.
ETL_ELT_DAILY_RECONCILIATION_SQL = _MART_DAYS_SQL + """
, rp AS (
  SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date, sum(total_amount) AS revenue
  FROM green_trips WHERE src_year = 2021 AND year(lpep_dropoff_datetime) = src_year
    AND month(lpep_dropoff_datetime) = src_month GROUP BY 1)
SELECT coalesce(rp.dropoff_date, d.dropoff_date) AS dropoff_date,
       round(rp.revenue, 2) AS report_revenue, round(d.revenue, 2) AS mart_revenue,
       rp.dropoff_date IS NOT NULL AS in_report, d.dropoff_date IS NOT NULL AS in_mart
FROM rp FULL OUTER JOIN d ON rp.dropoff_date = d.dropoff_date
"""

# Equivalent SQL (DuckDB): every revision of the mart days of each year.
MART_REVISION_HISTORY_SQL = """
WITH a AS (
  SELECT src_year, src_month, strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
         count(*) AS added_trips, sum(total_amount) AS added
  FROM green_trips WHERE isoyear(lpep_dropoff_datetime) = src_year GROUP BY 1, 2, 3)
SELECT src_year, src_month, dropoff_date,
       CAST(count(*) OVER w AS INTEGER) AS revision, added_trips, round(sum(added) OVER w, 2) AS revenue,
       src_month = max(src_month) OVER (PARTITION BY src_year, dropoff_date) AS is_final
FROM a WINDOW w AS (PARTITION BY src_year, dropoff_date ORDER BY src_month)
"""
