"""Revenue and data checks by taxi zone.

Trips are first aggregated down to one row per zone key (Spark combines
inside each task before shuffling, so a zone holding a tenth or a third of
all trips costs no more than any other), and only those few rows meet the
zone lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import day_key
from tripledger.functions.money import round_amount
from tripledger.operators.lookup import zone_names
from tripledger.operators.revenue import file_month_records
from tripledger.sources.layouts import layout_for
from tripledger.sources.tables import select_files


def revenue_by_pickup_zone_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and unrounded revenue per (file, pickup zone), with zone names."""
    per_zone = trips.groupBy("src_year", "src_month",
                             F.col("PULocationID").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("revenue"))
    names = zone_names(zones)
    return per_zone.join(names, per_zone.pickup_location_id == names.location_id, "left").select(
        "src_year", "src_month", "pickup_location_id", "borough", "zone", "n_trips", "revenue")


def daily_revenue_by_borough(trips: DataFrame, zones: DataFrame, color: str = "green") -> DataFrame:
    """Per-file-rule revenue per (drop-off day, pickup borough).

    Pickup ids with no zone row fall under ``'Unknown'``. Revenue is summed
    per (day, zone) first, then per borough, and rounded once.
    """
    dropoff = layout_for(color).dropoff_col
    kept = file_month_records(trips.select("src_year", "src_month", dropoff, "PULocationID",
                                           "total_amount"), color)
    per_zone = kept.groupBy(day_key(dropoff).alias("dropoff_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    names = zone_names(zones)
    joined = per_zone.join(names, per_zone.PULocationID == names.location_id, "left")
    return joined.groupBy("dropoff_date", F.coalesce("borough", F.lit("Unknown")).alias("borough")).agg(
        F.sum("n").alias("n_trips"), round_amount(F.sum("s")).alias("revenue"))


def top_pickup_zones_by_revenue(trips: DataFrame, k: int = 5) -> DataFrame:
    """Per file, pickup zones whose revenue rank is at most ``k``, ties kept.

    rank is one plus the number of zones of the file with strictly greater
    revenue. Zones are ranked by exact decimal sums, so equal revenues tie in
    whatever order their records are added. The window runs over per-zone totals, one partition per file,
    so each window partition holds at most the number of zones.
    """
    per_zone = (
        trips.where(F.col("PULocationID").isNotNull())
        .groupBy("src_year", "src_month", F.col("PULocationID").alias("pickup_location_id"))
        .agg(F.sum("total_amount").alias("revenue"),
             F.sum(F.col("total_amount").cast("decimal(20,6)")).alias("exact"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("src_year", "src_month").orderBy(F.col("exact").desc())
    return per_zone.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "src_year", "src_month", "pickup_location_id", "rank", "revenue")


def unknown_location_ids(trips_by_color: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Zone ids used by trips but missing from the lookup, per colour and role."""
    parts = []
    for color, trips in trips_by_color.items():
        ids = trips.select(
            F.lit(color).alias("color"),
            F.inline(F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )),
        )
        parts.append(ids.where(F.col("location_id").isNotNull())
                     .groupBy("color", "role", "location_id").agg(F.count(F.lit(1)).alias("n_records")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    known = zone_names(zones).select("location_id")
    return counts.join(known, "location_id", "left_anti").select(
        "color", "role", "location_id", "n_records")


def multi_color_daily_revenue(trips_by_color: dict[str, DataFrame], year: int = 2021,
                              months: list[int] | None = None) -> DataFrame:
    """Per-file-rule revenue and trips per (colour, drop-off day), side by side."""
    months = months or list(range(1, 13))
    parts = []
    for color, trips in trips_by_color.items():
        dropoff = layout_for(color).dropoff_col
        kept = file_month_records(
            select_files(trips, year, months).select("src_year", "src_month", dropoff, "total_amount"),
            color)
        parts.append(kept.groupBy(F.lit(color).alias("color"), day_key(dropoff).alias("dropoff_date"))
                     .agg(F.count(F.lit(1)).alias("n_trips"),
                          round_amount(F.sum("total_amount")).alias("revenue")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB): revenue per pickup zone and file, with names.
REVENUE_BY_PICKUP_ZONE_MONTH_SQL = """
SELECT t.src_year, t.src_month, t.PULocationID AS pickup_location_id, z.Borough AS borough,
       z.Zone AS zone, t.n_trips, t.revenue
FROM (SELECT src_year, src_month, PULocationID, count(*) AS n_trips, sum(total_amount) AS revenue
      FROM green_trips GROUP BY 1, 2, 3) t
LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
"""

# Equivalent SQL (DuckDB): revenue per day and pickup borough, per-file rule.
DAILY_REVENUE_BY_BOROUGH_SQL = """
SELECT strftime(t.lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       coalesce(z.Borough, 'Unknown') AS borough, count(*) AS n_trips,
       round(sum(t.total_amount), 2) AS revenue
FROM green_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE year(t.lpep_dropoff_datetime) = t.src_year AND month(t.lpep_dropoff_datetime) = t.src_month
GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): top five pickup zones per file, ties kept.
TOP_PICKUP_ZONES_BY_REVENUE_SQL = """
SELECT * FROM (
  SELECT src_year, src_month, PULocationID AS pickup_location_id,
         CAST(rank() OVER (PARTITION BY src_year, src_month ORDER BY revenue DESC) AS INTEGER) AS rank,
         revenue
  FROM (SELECT src_year, src_month, PULocationID, sum(total_amount) AS revenue
        FROM green_trips WHERE PULocationID IS NOT NULL GROUP BY 1, 2, 3)
  WHERE revenue IS NOT NULL)
WHERE rank <= 5
"""

# Equivalent SQL (DuckDB): zone ids missing from the lookup.
UNKNOWN_LOCATION_IDS_SQL = """
WITH ids AS (
  SELECT 'green' AS color, 'pickup' AS role, PULocationID AS location_id FROM green_trips
  UNION ALL SELECT 'green', 'dropoff', DOLocationID FROM green_trips
  UNION ALL SELECT 'yellow', 'pickup', PULocationID FROM yellow_trips
  UNION ALL SELECT 'yellow', 'dropoff', DOLocationID FROM yellow_trips)
SELECT color, role, location_id, count(*) AS n_records FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
"""

# Equivalent SQL (DuckDB): green and yellow revenue per day, per-file rule, 2021.
MULTI_COLOR_DAILY_REVENUE_SQL = """
SELECT 'green' AS color, strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       count(*) AS n_trips, round(sum(total_amount), 2) AS revenue
FROM green_trips WHERE src_year = 2021 AND year(lpep_dropoff_datetime) = src_year
  AND month(lpep_dropoff_datetime) = src_month GROUP BY 1, 2
UNION ALL
SELECT 'yellow', strftime(tpep_dropoff_datetime, '%Y-%m-%d'), count(*), round(sum(total_amount), 2)
FROM yellow_trips WHERE src_year = 2021 AND year(tpep_dropoff_datetime) = src_year
  AND month(tpep_dropoff_datetime) = src_month GROUP BY 1, 2
"""
