"""Trips as journeys: how many run at once, what a route usually costs, and how long taxis wait between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import day_key, wall_clock_instant
from tripledger.operators.lookup import zone_names
from tripledger.operators.staging import rename_columns
from tripledger.sources.layouts import layout_for


def _each_trip_once(trips: DataFrame, color: str, columns: list[str]) -> DataFrame:
    """``columns`` of the trips that count, with exact copies as one trip.

    A trip counts if it has both times, ends after it starts and lasts up to 24
    hours. Copies are records that agree in ``columns`` and in two 64-bit hashes
    of all their columns, so the other columns stay out of the shuffle. Hashes
    pass over nulls, so they also take in which values are null.
    """
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    record = [part for c in trips.columns for part in (F.isnull(c), F.col(c))]
    return trips.where((drop > pick) & (drop <= pick + F.expr("INTERVAL 24 HOURS"))).select(
        *columns, F.xxhash64(*record).alias("hash"), F.xxhash64(F.lit(1), *record).alias("second_hash"),
    ).distinct().select(*columns)


def peak_trips_in_progress(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per calendar day: trips in progress, the most at one instant, and when that was first reached.

    A trip runs from its pickup up to, not including, its drop-off. Exact
    copies are one trip; trips without both times, that do not end after
    they start, or that last over 24 hours do not count. A trip over midnight
    counts on both days.

    Each trip becomes a +1 where it enters a day and a -1 where it leaves
    within the day. These are summed per instant first, so the running total
    of a day passes over its distinct times, not its trips.
    """
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    runs = _each_trip_once(trips, color, [layout.pickup_col, layout.dropoff_col])
    midnight = F.date_add(F.to_date(pick), 1).cast("timestamp_ntz")

    def change(at, by: int):
        return F.struct(at.alias("at"), F.lit(by).alias("by"))

    changes = runs.select(F.inline(F.array_compact(F.array(
        change(pick, 1),
        F.when(drop != midnight, change(drop, -1)),
        F.when(drop > midnight, change(midnight, 1)),
    ))))
    instants = changes.groupBy("at").agg(F.sum("by").alias("by"), F.count_if(F.col("by") > 0).alias("entered"))
    # A day starts from nothing: trips carried over enter again at midnight.
    day = Window.partitionBy("day").orderBy("at")
    running = instants.withColumn("day", F.to_date("at")).withColumn("running", F.sum("by").over(day))
    return running.groupBy("day").agg(
        F.sum("entered").alias("n_trips"), F.max("running").alias("peak_trips"),
        F.min_by("at", F.struct(F.negative("running"), "at")).alias("peak_start"),
    ).select(day_key("day").alias("trip_date"), "n_trips", "peak_trips", "peak_start")


def route_fare_profile(trips: DataFrame, zones: DataFrame, color: str = "green") -> DataFrame:
    """Median fare, minutes and miles per (pickup zone, drop-off zone), with zone names.

    Records with both zones, a positive fare and a drop-off after the pickup
    count, repeats included. The medians are exact. Spark merges counts of
    distinct values inside each task, so a busy route costs no more than its
    distinct fares, durations and distances.
    """
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    seconds = (drop - pick).cast("interval second").cast("decimal(20,6)").cast("double")
    routes = rename_columns(
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
                    & (F.col("fare_amount") > 0) & (drop > pick)),
        {"PULocationID": "pickup_location_id", "DOLocationID": "dropoff_location_id"},
    ).groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.percentile("fare_amount", 0.5).alias("median_fare"),
        F.percentile(seconds / 60, 0.5).alias("median_minutes"),
        F.percentile("trip_distance", 0.5).alias("median_miles"))
    names = zone_names(zones)
    pickup = names.select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    dropoff = names.select(F.col("location_id").alias("dropoff_location_id"), F.col("zone").alias("dropoff_zone"))
    return routes.join(pickup, "pickup_location_id", "left").join(dropoff, "dropoff_location_id", "left").select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone",
        "n_trips", "median_fare", "median_minutes", "median_miles")


def zone_waiting_times(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per pickup zone: how long a taxi waits there from a drop-off to its next fare.

    Trips do not name their taxi, so every pickup takes the taxi that has waited
    longest in its zone, and every day starts with none. Exact copies are one
    trip; trips without both times, that do not end after they start, or that
    last over 24 hours do not count.

    Taxis leave in the order in which they came, so the k-th pickup that finds a
    taxi takes that of the day's k-th drop-off. A pickup finds none exactly when
    it brings drop-offs minus pickups to a new low.
    """
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    runs = _each_trip_once(trips, color, [layout.pickup_col, layout.dropoff_col, "PULocationID", "DOLocationID"])

    def event(zone: str, at, by: int):
        return F.struct(F.col(zone).alias("location_id"), at.alias("at"), F.lit(by).alias("by"))

    events = runs.select(F.inline(F.array(event("DOLocationID", drop, 1), event("PULocationID", pick, -1))))
    events = events.where("location_id IS NOT NULL").withColumn("day", F.to_date("at"))
    order = Window.partitionBy("location_id", "day").orderBy("at", F.desc("by"))
    rows = order.rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumns({"balance": F.sum("by").over(rows), "arrived": F.count_if(F.col("by") > 0).over(rows),
                                 "left": F.count_if(F.col("by") < 0).over(rows)})
    events = events.withColumn("missed", -F.least(F.lit(0), F.min("balance").over(rows)))
    found = F.col("missed") == F.lag("missed", 1, 0).over(order)
    events = events.withColumn("taxi", F.when(F.col("by") > 0, F.col("arrived")).when(found, F.col("left") - F.col("missed")))
    taxis = events.groupBy("location_id", "day", "taxi").agg(
        F.count_if(F.col("by") < 0).alias("pickups"), F.max(F.when(F.col("by") > 0, F.col("at"))).alias("came"),
        F.max(F.when(F.col("by") < 0, F.col("at"))).alias("went"))
    minutes = (F.col("went") - F.col("came")).cast("interval second").cast("decimal(20,6)").cast("double") / 60
    return taxis.withColumn("wait", minutes).groupBy("location_id").agg(
        F.sum("pickups").alias("n_pickups"), F.count("wait").alias("n_matched"), F.avg("wait").alias("mean_wait_minutes"),
        F.percentile("wait", 0.5).alias("median_wait_minutes")).where("n_pickups > 0")


def redelivered_trips_with_changes(trips: DataFrame, color: str = "green", seconds: int = 60) -> DataFrame:
    """Pairs of records that look like one trip, delivered again with another time or amount.

    Exact copies within a file are one delivery. Two deliveries are a pair if
    vendor and both zones agree and their pickups and drop-offs are at most
    ``seconds`` apart, and a time or the total differs. The ``first_`` one is in
    the earlier file or, within one file, starts earlier.

    Records meet by zones and by stretches of ``seconds``, each with its own
    and the two next to it, so a busy route is spread over its minutes.
    """
    layout = layout_for(color)
    same = ["vendor_id", "pickup_location_id", "dropoff_location_id"]
    own = ["src_year", "src_month", "pickup", "dropoff", "total"]
    rows = rename_columns(trips, {
        "VendorID": same[0], "PULocationID": same[1], "DOLocationID": same[2], layout.pickup_col: "pickup",
        layout.dropoff_col: "dropoff", "total_amount": "total"}).select(*same, *own)
    rows = rows.dropna(subset=[*same, "pickup", "dropoff"]).distinct().withColumn(
        "stretch", F.floor(F.unix_seconds(wall_clock_instant("pickup")) / seconds))
    first = rows.withColumnsRenamed({c: f"first_{c}" for c in own}).withColumn(
        "stretch", F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)))
    second = rows.withColumnsRenamed({c: f"second_{c}" for c in own})
    apart = F.make_dt_interval(secs=F.lit(seconds))

    def near(c: str):
        return F.col(f"second_{c}").between(F.col(f"first_{c}") - apart, F.col(f"first_{c}") + apart)

    def changed(c: str):
        return ~F.col(f"first_{c}").eqNullSafe(F.col(f"second_{c}"))

    # Structs compare field by field, null before any value.
    earlier = F.struct(*[f"first_{c}" for c in own]) < F.struct(*[f"second_{c}" for c in own])
    return first.join(second, [*same, "stretch"]).where(
        near("pickup") & near("dropoff") & earlier & (changed("pickup") | changed("dropoff") | changed("total"))).select(
        *same, *[f"first_{c}" for c in own], *[f"second_{c}" for c in own],
        (F.col("second_total") - F.col("first_total")).alias("revenue_change"))


# Equivalent SQL (DuckDB): counts the trips around every trip's entry into a day, one by one.
PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (
  SELECT lpep_pickup_datetime AS p, lpep_dropoff_datetime AS d FROM (SELECT DISTINCT * FROM green_trips)
  WHERE lpep_dropoff_datetime > lpep_pickup_datetime
    AND lpep_dropoff_datetime <= lpep_pickup_datetime + INTERVAL 24 HOUR),
x AS (
  SELECT CAST(p AS DATE) AS day, p AS s, d AS e FROM t
  UNION ALL
  SELECT CAST(d AS DATE), CAST(CAST(d AS DATE) AS TIMESTAMP), d FROM t
  WHERE CAST(d AS DATE) > CAST(p AS DATE) AND d > CAST(CAST(d AS DATE) AS TIMESTAMP)),
n AS (
  SELECT a.day, a.s, (SELECT count(*) FROM x b WHERE b.day = a.day AND b.s <= a.s AND b.e > a.s) AS running
  FROM (SELECT DISTINCT day, s FROM x) a)
SELECT strftime(day, '%Y-%m-%d') AS trip_date, (SELECT count(*) FROM x WHERE x.day = n.day) AS n_trips,
       max(running) AS peak_trips, arg_min(s, (-running, s)) AS peak_start
FROM n GROUP BY day
"""

# Equivalent SQL (DuckDB): medians per route.
ROUTE_FARE_PROFILE_SQL = """
SELECT * FROM (
  SELECT r.pickup_location_id, r.dropoff_location_id, p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
         r.n_trips, r.median_fare, r.median_minutes, r.median_miles
  FROM (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, count(*) AS n_trips,
               median(fare_amount) AS median_fare,
               median((epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 6e7) AS median_minutes,
               median(trip_distance) AS median_miles
        FROM green_trips
        WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND fare_amount > 0
          AND lpep_dropoff_datetime > lpep_pickup_datetime
        GROUP BY 1, 2) r
  LEFT JOIN taxi_zones p ON p.LocationID = r.pickup_location_id
  LEFT JOIN taxi_zones d ON d.LocationID = r.dropoff_location_id)
"""

# Equivalent SQL (DuckDB): compares every two deliveries of a route.
REDELIVERED_TRIPS_SQL = """
WITH d AS (
  SELECT DISTINCT src_year, src_month, VendorID AS v, PULocationID AS p, DOLocationID AS q,
         lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e, total_amount AS t FROM green_trips)
SELECT a.v AS vendor_id, a.p AS pickup_location_id, a.q AS dropoff_location_id,
       a.src_year AS first_src_year, a.src_month AS first_src_month, a.s AS first_pickup, a.e AS first_dropoff, a.t AS first_total,
       b.src_year AS second_src_year, b.src_month AS second_src_month, b.s AS second_pickup, b.e AS second_dropoff,
       b.t AS second_total, b.t - a.t AS revenue_change
FROM d a JOIN d b ON a.v = b.v AND a.p = b.p AND a.q = b.q
  AND abs(epoch_us(a.s) - epoch_us(b.s)) <= 60000000 AND abs(epoch_us(a.e) - epoch_us(b.e)) <= 60000000
  AND (a.s <> b.s OR a.e <> b.e OR a.t IS DISTINCT FROM b.t)
  AND (a.src_year, a.src_month, a.s, a.e, a.t IS NOT NULL, coalesce(a.t, 0))
    < (b.src_year, b.src_month, b.s, b.e, b.t IS NOT NULL, coalesce(b.t, 0))
"""
