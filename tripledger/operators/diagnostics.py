"""Per-file diagnostics of raw trip records: leakage, times, amounts, copies.

Every diagnostic here is one hash aggregate keyed by the monthly file
(``src_year``, ``src_month``), so each task ships one partial row per file
to the shuffle, however the records are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.layouts import layout_for

FILE_KEYS = ["src_year", "src_month"]

# Charge components that should add up to total_amount.
AMOUNT_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
]


def _month_start():
    return F.make_timestamp_ntz(F.col("src_year"), F.col("src_month"), F.lit(1),
                                F.lit(0), F.lit(0), F.lit(0))


def source_month_leakage(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per file: records, null drop-offs, drop-offs before/after the file's month
    and the revenue of those leaked records (unrounded)."""
    drop = F.col(layout_for(color).dropoff_col)
    start = _month_start()
    end = F.add_months(start, 1).cast("timestamp_ntz")
    before = drop < start
    after = drop >= end
    return trips.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(drop.isNull()).alias("n_null_dropoff"),
        F.count_if(before).alias("n_before"),
        F.count_if(after).alias("n_after"),
        F.sum(F.when(before | after, F.col("total_amount"))).alias("leaked_revenue"),
    )


def trip_time_anomalies(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per file: null times, negative, zero and over-one-day durations, and
    pickups outside the file's calendar month."""
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    both = pick.isNotNull() & drop.isNotNull()
    outside = ~((F.year(pick) == F.col("src_year")) & (F.month(pick) == F.col("src_month")))
    return trips.groupBy(*FILE_KEYS).agg(
        F.count_if(pick.isNull()).alias("null_pickup"),
        F.count_if(drop.isNull()).alias("null_dropoff"),
        F.count_if(both & (drop < pick)).alias("negative_duration"),
        F.count_if(both & (drop == pick)).alias("zero_duration"),
        F.count_if(both & (drop > pick + F.expr("INTERVAL 24 HOURS"))).alias("over_one_day"),
        F.count_if(pick.isNotNull() & outside).alias("pickup_outside_month"),
    )


def amount_component_mismatch(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per file: records with a total, how many differ from the sum of their
    charge components by more than ``tolerance``, and the summed difference."""
    present = [c for c in AMOUNT_COMPONENTS if c in trips.columns]
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in present[1:]),
                F.coalesce(F.col(present[0]), F.lit(0.0)))
    diff = F.col("total_amount") - parts
    mismatch = F.abs(diff) > F.lit(tolerance)
    return (
        trips.where(F.col("total_amount").isNotNull())
        .groupBy(*FILE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_checked"),
            F.count_if(mismatch).alias("n_mismatch"),
            F.sum(F.when(mismatch, diff)).alias("mismatch_amount"),
        )
    )


def record_copies(trips: DataFrame) -> DataFrame:
    """Distinct records (all columns equal, null equal to null) with ``copies``.

    A grouping on every column: Spark combines copies inside each task
    before the shuffle, so even one record repeated across a third of the
    table reaches the exchange as one row per task.
    """
    return trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Records that occur at least twice, with all columns and ``copies``."""
    return record_copies(trips).where(F.col("copies") >= 2)


def raw_rows_per_source_month(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per file: records, distinct records, repeats and null drop-offs."""
    drop = layout_for(color).dropoff_col
    return (
        record_copies(trips)
        .groupBy(*FILE_KEYS)
        .agg(
            F.sum("copies").alias("n_records"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum(F.when(F.col(drop).isNull(), F.col("copies")).otherwise(0)).alias("null_dropoffs"),
        )
        .select(*FILE_KEYS, "n_records", "n_distinct",
                (F.col("n_records") - F.col("n_distinct")).alias("n_repeated"), "null_dropoffs")
    )


# Equivalent SQL (DuckDB): leakage per monthly green file.
SOURCE_MONTH_LEAKAGE_SQL = """
WITH t AS (
  SELECT *, make_timestamp(src_year, src_month, 1, 0, 0, 0) AS ms FROM green_trips)
SELECT src_year, src_month, count(*) AS n_records,
       count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS n_null_dropoff,
       count(*) FILTER (WHERE lpep_dropoff_datetime < ms) AS n_before,
       count(*) FILTER (WHERE lpep_dropoff_datetime >= ms + INTERVAL 1 MONTH) AS n_after,
       sum(total_amount) FILTER (WHERE lpep_dropoff_datetime < ms
                                 OR lpep_dropoff_datetime >= ms + INTERVAL 1 MONTH) AS leaked_revenue
FROM t GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): time anomalies per monthly green file.
TRIP_TIME_ANOMALIES_SQL = """
SELECT src_year, src_month,
  count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS null_dropoff,
  count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS negative_duration,
  count(*) FILTER (WHERE lpep_dropoff_datetime = lpep_pickup_datetime) AS zero_duration,
  count(*) FILTER (WHERE lpep_dropoff_datetime > lpep_pickup_datetime + INTERVAL 24 HOUR) AS over_one_day,
  count(*) FILTER (WHERE lpep_pickup_datetime IS NOT NULL AND NOT (year(lpep_pickup_datetime) = src_year
                   AND month(lpep_pickup_datetime) = src_month)) AS pickup_outside_month
FROM green_trips GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): total versus charge components per monthly green file.
AMOUNT_COMPONENT_MISMATCH_SQL = """
WITH t AS (
  SELECT src_year, src_month, total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0)
    + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
    + coalesce(ehail_fee, 0) + coalesce(improvement_surcharge, 0)
    + coalesce(congestion_surcharge, 0)) AS d
  FROM green_trips WHERE total_amount IS NOT NULL)
SELECT src_year, src_month, count(*) AS n_checked,
       count(*) FILTER (WHERE abs(d) > 0.005) AS n_mismatch,
       sum(d) FILTER (WHERE abs(d) > 0.005) AS mismatch_amount
FROM t GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): records and distinct records per monthly green file.
RAW_ROWS_PER_SOURCE_MONTH_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM green_trips GROUP BY ALL)
SELECT src_year, src_month, sum(c)::BIGINT AS n_records, count(*) AS n_distinct,
       (sum(c) - count(*))::BIGINT AS n_repeated,
       coalesce(sum(c) FILTER (WHERE lpep_dropoff_datetime IS NULL), 0)::BIGINT AS null_dropoffs
FROM d GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): green records delivered more than once.
EXACT_DUPLICATE_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM green_trips GROUP BY ALL HAVING count(*) >= 2
"""


def revenue_by_payment_type_month(trips: DataFrame) -> DataFrame:
    """Per file and payment type (null kept as its own group): trips, revenue and tips.

    Revenue and tips are unrounded sums (nulls skipped, null if only nulls);
    one aggregate, combined inside each task before the shuffle.
    """
    return trips.groupBy(*FILE_KEYS, "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


# Equivalent SQL (DuckDB): trips, revenue and tips per payment type and monthly green file.
REVENUE_BY_PAYMENT_TYPE_MONTH_SQL = """
SELECT src_year, src_month, payment_type, count(*) AS n_trips, sum(total_amount) AS revenue,
       sum(tip_amount) AS tips
FROM green_trips GROUP BY 1, 2, 3
"""


def late_record_lag_profile(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per file and lag: records delivered late, i.e. whose drop-off lies before the file's month.

    ``days_late`` is the number of calendar days from the drop-off day to the
    first day of the file's month (1 for the last day of the previous month).
    The profile shows how far back late records reach, which is what a
    streaming watermark delay has to cover. One aggregate keyed by file and lag.
    """
    drop = F.col(layout_for(color).dropoff_col)
    start = _month_start()
    late = trips.where(drop < start)
    return late.groupBy(*FILE_KEYS, F.datediff(F.to_date(start), F.to_date(drop)).alias("days_late")).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("total_amount").alias("revenue"))


# Equivalent SQL (DuckDB): late green records per file and number of days late.
LATE_RECORD_LAG_PROFILE_SQL = """
WITH t AS (SELECT *, make_timestamp(src_year, src_month, 1, 0, 0, 0) AS ms FROM green_trips)
SELECT src_year, src_month,
       CAST(date_diff('day', CAST(lpep_dropoff_datetime AS DATE), CAST(ms AS DATE)) AS INTEGER) AS days_late,
       count(*) AS n_records, sum(total_amount) AS revenue
FROM t WHERE lpep_dropoff_datetime < ms GROUP BY 1, 2, 3
"""
