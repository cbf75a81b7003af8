"""Cheap estimates and bounded-key counts for previews over very large loads.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) merge partial sketches across tasks, so their
memory per group is fixed however many records a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import day_key
from tripledger.sources.layouts import layout_for


def approx_distinct_zones_per_day(trips: DataFrame, color: str = "green", method: str = "exact",
                                  rsd: float = 0.01) -> DataFrame:
    """Per drop-off day: exact trips and the number of distinct pickup zones.

    ``method='exact'`` (default) counts distinct zones with a two-level
    aggregate: records collapse to (day, zone) pairs inside each task, and
    that key space is small (days times a few hundred zones), so it costs
    about what a sketch costs and has no error. ``method='sketch'`` uses
    HyperLogLog++ with relative standard deviation ``rsd``; its error is
    statistical, not bounded per row (it can miss by 10% at 20 zones).
    """
    dropoff = layout_for(color).dropoff_col
    t = trips.where(F.col(dropoff).isNotNull())
    if method == "sketch":
        return (t.groupBy(day_key(dropoff).alias("dropoff_date"))
                .agg(F.count(F.lit(1)).alias("n_trips"),
                     F.approx_count_distinct("PULocationID", rsd).cast("double").alias("est_pickup_zones")))
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    pairs = t.groupBy(day_key(dropoff).alias("dropoff_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("dropoff_date").agg(
        F.sum("n").alias("n_trips"),
        F.count("PULocationID").cast("double").alias("est_pickup_zones"))


def approx_fare_quantiles_per_month(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per file: exact count of totals and approximate p50, p90 and p99 of total_amount.

    ``accuracy`` bounds the rank error by ``n / accuracy``; every returned
    value is one of the file's totals.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (trips.where(F.col("total_amount").isNotNull())
            .groupBy("src_year", "src_month")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("src_year", "src_month", "n_values", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_pickup_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of all records, with their share.

    Zone ids are few (the lookup has 265), so the shares are counted exactly
    by one partial/final aggregate; a zone with a third of all records costs
    one partial row per task. Null ids count in the total, not as a zone.
    The total is summed over the per-zone rows (at most one per zone id).
    """
    per_zone = trips.groupBy(F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return (per_zone.withColumn("est_share", share)
            .where(F.col("pickup_location_id").isNotNull() & (F.col("est_share") >= min_share))
            .select("pickup_location_id", "est_share"))


def sampled_daily_revenue_estimate(trips: DataFrame, fraction: float = 0.1, seed: int = 42,
                                   color: str = "green") -> DataFrame:
    """Daily revenue and trips estimated from a Bernoulli sample of records.

    Each record is kept with probability ``fraction``; sums are scaled by
    ``1 / fraction`` (Horvitz-Thompson). ``se_revenue`` is the estimator's
    standard error, ``sqrt((1 - f) / f^2 * sum(y^2))`` over the sampled amounts.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    dropoff = layout_for(color).dropoff_col
    sample = (trips.select(dropoff, "total_amount").where(F.col(dropoff).isNotNull())
              .sample(withReplacement=False, fraction=fraction, seed=seed))
    f = F.lit(fraction)
    return (sample.groupBy(day_key(dropoff).alias("dropoff_date"))
            .agg(F.count(F.lit(1)).alias("n_sampled"), F.sum("total_amount").alias("s"),
                 F.sum(F.col("total_amount") * F.col("total_amount")).alias("ss"))
            .select("dropoff_date", "n_sampled",
                    (F.col("n_sampled") / f).alias("est_trips"),
                    F.round(F.col("s") / f, 2).alias("est_revenue"),
                    F.round(F.sqrt((1 - f) / (f * f) * F.col("ss")), 2).alias("se_revenue")))


# Equivalent SQL (DuckDB): pickup zones with at least one percent of records (exact shares).
APPROX_HEAVY_PICKUP_ZONES_SQL = """
SELECT PULocationID AS pickup_location_id, count(*) / (SELECT count(*) FROM green_trips) AS est_share
FROM green_trips WHERE PULocationID IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM green_trips) >= 0.01
"""

# Equivalent SQL (DuckDB): distinct pickup zones per drop-off day (exact).
APPROX_DISTINCT_ZONES_PER_DAY_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date, count(*) AS n_trips,
       CAST(count(DISTINCT PULocationID) AS DOUBLE) AS est_pickup_zones
FROM green_trips WHERE lpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""
