"""What changed from one monthly file or month to the next: revenue, value distributions, lasting levels."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.functions.dates import day_key
from tripledger.operators.revenue import file_month_records
from tripledger.sources.layouts import layout_for
from tripledger.workspace import cut_lineage

FILE_KEYS = ["src_year", "src_month"]


def revenue_change_drivers(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per month: the change in revenue, split into volume, mix of pickup zones, and charge per trip.

    A record counts for the month of its file if it ends in that month and has
    an amount. Each month is compared with the latest one before it that has
    records. ``volume_effect`` is what the change in trips alone would bring,
    ``mix_effect`` what follows from trips starting in other zones, and
    ``rate_effect`` the rest, from higher or lower charges.
    """
    kept = file_month_records(trips, color).where("total_amount IS NOT NULL")
    # One row per zone and month; the windows below pass over these only.
    zones = kept.groupBy(*FILE_KEYS, "PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    zones = zones.withColumn("number", F.dense_rank().over(Window.orderBy(*FILE_KEYS)))
    before = Window.partitionBy("PULocationID").orderBy("number")
    mean = F.when(F.lag("number").over(before) == F.col("number") - 1, F.lag(F.col("revenue") / F.col("n")).over(before))
    months = zones.withColumn("mean", mean).groupBy(*FILE_KEYS).agg(
        F.sum("n").alias("n_trips"), F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum(F.col("n") * F.col("mean")), F.lit(0.0)).alias("known"),
        F.sum(F.when(F.col("mean").isNull(), F.col("n")).otherwise(0)).alias("n_new"))
    order = Window.orderBy(*FILE_KEYS)
    n_before, revenue_before = F.lag("n_trips").over(order), F.lag("revenue").over(order)
    months = months.select("*", n_before.alias("n_before"), revenue_before.alias("revenue_before")).where("n_before IS NOT NULL")
    average = F.col("revenue_before") / F.col("n_before")
    expected = F.col("known") + F.col("n_new") * average
    return months.select(
        *FILE_KEYS, "n_trips", "revenue", (F.col("revenue") - F.col("revenue_before")).alias("revenue_change"),
        (average * (F.col("n_trips") - F.col("n_before"))).alias("volume_effect"),
        (expected - average * F.col("n_trips")).alias("mix_effect"), (F.col("revenue") - expected).alias("rate_effect"))


def column_drift_between_files(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per monthly file and numeric column: how far its values are from those of the file before.

    ``drift`` is the greatest difference between the two files' shares of values
    up to any number (the two-sample Kolmogorov-Smirnov statistic), and
    ``drifted`` tells whether it is too large for chance at the 1% level. Null
    shares are reported beside it. Records are first counted per distinct
    value, so the running shares pass over distinct values only.
    """
    columns = columns or [f.name for f in trips.schema if f.dataType.typeName() in ("long", "double")]
    order = Window.orderBy(*FILE_KEYS)  # over one row per file
    files = trips.groupBy(*FILE_KEYS).agg(F.count(F.lit(1)).alias("records"), *[F.count(c).alias(c) for c in columns])
    files = cut_lineage(files.select(
        *FILE_KEYS, F.row_number().over(order).alias("file"), "records", F.lag("records").over(order).alias("records_before"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n"), F.lag(c).over(order).alias("n_before"))
                  for c in columns]).alias("columns")))
    pairs = files.where("file > 1").select(*FILE_KEYS, "file", "records", "records_before", F.inline("columns"))

    values = trips.select(*FILE_KEYS, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    counts = values.where("value IS NOT NULL").groupBy(*FILE_KEYS, "column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    # Every count is compared twice: with the file before, and with the next one.
    turns = counts.join(F.broadcast(files.select(*FILE_KEYS, F.col("file").alias("own"))), FILE_KEYS).select(
        "column_name", "value", "c", "own", F.explode(F.array("own", F.col("own") + 1)).alias("file"))
    turns = turns.join(F.broadcast(pairs.select("file", "column_name", "n", "n_before")), ["file", "column_name"])
    share = F.when(F.col("own") == F.col("file"), F.col("c") / F.col("n")).otherwise(-F.col("c") / F.col("n_before"))
    running = F.sum(share).over(Window.partitionBy("file", "column_name").orderBy("value"))  # equal values together
    drift = turns.where("n > 0 AND n_before > 0").select("file", "column_name", running.alias("gap")).groupBy(
        "file", "column_name").agg(F.max(F.abs("gap")).alias("drift"))
    n, m = F.col("n").cast("double"), F.col("n_before").cast("double")
    return pairs.join(drift, ["file", "column_name"], "left").select(
        *FILE_KEYS, "column_name", (1 - F.col("n_before") / F.col("records_before")).alias("null_share_before"),
        (1 - F.col("n") / F.col("records")).alias("null_share"), "drift",
        F.coalesce(F.col("drift") > 1.63 * F.sqrt((n + m) / (n * m)), F.lit(False)).alias("drifted"))


def best_runs(x: np.ndarray, least: int, weight: float) -> list[int]:
    """Where the runs start that divide ``x`` at the least cost.

    A run has ``least`` values or more and costs the squared distances from its
    mean; each run after the first costs ``weight`` * ln(n) * the noise, taken
    from the steps between neighbours. Of equal costs the fewest runs win.
    """
    n, noise = len(x), float(np.mean(np.diff(x) ** 2)) / 2 if len(x) > 1 else 0.0
    if n < 2 * least or not noise:
        return [0]
    y = x - x.mean()
    total, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    price, near = weight * math.log(n) * noise, 1e-12 * squares[-1]
    cost, runs, start = np.full(n + 1, np.inf), np.zeros(n + 1, "i8"), np.zeros(n + 1, "i8")
    cost[0] = -price
    for end in range(least, n + 1):
        begin = np.arange(end - least + 1)
        own = cost[begin] + price + squares[end] - squares[begin] - (total[end] - total[begin]) ** 2 / (end - begin)
        able = np.flatnonzero(own <= own.min() + near)
        first = able[np.argmin(runs[able])]
        cost[end], runs[end], start[end] = own[first], runs[first] + 1, first
    places = [int(start[n])]
    while places[-1]:
        places.append(int(start[places[-1]]))
    return places[::-1]


def revenue_level_shifts(trips: DataFrame, color: str = "green", least_days: int = 28, weight: float = 3.0) -> DataFrame:
    """Days on which a pickup zone's daily revenue moved to a new level that lasted ``least_days`` or more.

    Covers all days of the months that have files; days without revenue count
    as 0. Trips are summed per zone and day first, so the search sees one
    number per day whatever a zone's traffic.
    """
    drop = F.to_date(layout_for(color).dropoff_col)
    month = F.make_date("src_year", "src_month", F.lit(1))
    first, last = trips.agg(F.min(month), F.last_day(F.max(month))).first()
    n_days = (last - first).days + 1 if first else 0
    days = trips.where(drop.between(F.lit(first), F.lit(last)) & F.col("PULocationID").isNotNull()).groupBy(
        F.col("PULocationID").alias("zone"), F.datediff(drop, F.lit(first)).alias("day")).agg(F.sum("total_amount").alias("revenue"))

    def shifts(table: pa.Table) -> pa.Table:
        x = np.zeros(n_days)
        x[table["day"].to_numpy()] = table["revenue"].fill_null(0).to_numpy()
        runs = best_runs(x, least_days, weight)
        means = [float(part.mean()) for part in np.split(x, runs[1:])]
        return pa.table({"pickup_location_id": pa.array([table["zone"][0].as_py()] * (len(runs) - 1), pa.int64()),
                         "day": pa.array(runs[1:], pa.int32()), "revenue_before": pa.array(means[:-1], pa.float64()),
                         "revenue_after": pa.array(means[1:], pa.float64())})

    found = days.groupBy("zone").applyInArrow(
        shifts, "pickup_location_id long, day int, revenue_before double, revenue_after double")
    return found.select("pickup_location_id", day_key(F.date_add(F.lit(first).cast("date"), F.col("day"))).alias("shift_date"),
                        "revenue_before", "revenue_after")


# Equivalent SQL (DuckDB): the three effects per month.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH t AS (
  SELECT src_year, src_month, PULocationID AS zone, count(*) AS n, sum(total_amount) AS r FROM green_trips
  WHERE year(lpep_dropoff_datetime) = src_year AND month(lpep_dropoff_datetime) = src_month AND total_amount IS NOT NULL
  GROUP BY ALL),
m AS (
  SELECT *, row_number() OVER (ORDER BY src_year, src_month) AS k
  FROM (SELECT src_year, src_month, sum(n) AS n, sum(r) AS r FROM t GROUP BY ALL)),
p AS (
  SELECT m.*, b.n AS n0, b.r AS r0, b.r / b.n AS a,
         (SELECT sum(t.n * coalesce(o.r / o.n, b.r / b.n)) FROM t
          LEFT JOIN t o ON o.src_year = b.src_year AND o.src_month = b.src_month AND o.zone IS NOT DISTINCT FROM t.zone
          WHERE t.src_year = m.src_year AND t.src_month = m.src_month) AS e
  FROM m JOIN m b ON b.k = m.k - 1)
SELECT src_year, src_month, CAST(n AS BIGINT) AS n_trips, r AS revenue, r - r0 AS revenue_change,
       a * (n - n0) AS volume_effect, e - a * n AS mix_effect, r - e AS rate_effect
FROM p
"""

# Equivalent SQL (DuckDB): the greatest gap between two files' shares, over all their values.
COLUMN_DRIFT_BETWEEN_FILES_SQL = """
WITH f AS (SELECT src_year, src_month, row_number() OVER (ORDER BY src_year, src_month) AS k
           FROM (SELECT DISTINCT src_year, src_month FROM green_trips)),
v AS (
  UNPIVOT (SELECT f.k, COLUMNS(g.* EXCLUDE (lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
                                            src_year, src_month))::DOUBLE
           FROM green_trips g JOIN f USING (src_year, src_month))
  ON COLUMNS(* EXCLUDE k) INTO NAME column_name VALUE x),
c AS (SELECT k, column_name, x, count(*) AS c FROM v GROUP BY ALL),
s AS (SELECT k, column_name, sum(c) AS n FROM c GROUP BY ALL),
names AS (SELECT unnest(['VendorID', 'RatecodeID', 'PULocationID', 'DOLocationID', 'passenger_count', 'trip_distance',
  'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee', 'improvement_surcharge', 'total_amount',
  'payment_type', 'trip_type', 'congestion_surcharge']) AS column_name),
n AS (SELECT k, f.src_year, f.src_month, column_name, coalesce(s.n, 0) AS n,
             (SELECT count(*) FROM green_trips g WHERE g.src_year = f.src_year AND g.src_month = f.src_month) AS records
      FROM f CROSS JOIN names LEFT JOIN s USING (k, column_name)),
d AS (
  SELECT k, column_name, max(abs(gap)) AS drift FROM (
    SELECT a.k, a.column_name,
           sum(CASE WHEN c.k = a.k THEN c.c / a.n ELSE -c.c / b.n END) OVER (PARTITION BY a.k, a.column_name ORDER BY c.x) AS gap
    FROM n a JOIN n b ON b.k = a.k - 1 AND b.column_name = a.column_name
    JOIN c ON c.column_name = a.column_name AND c.k IN (a.k, b.k)
    WHERE a.n > 0 AND b.n > 0)
  GROUP BY ALL)
SELECT a.src_year, a.src_month, a.column_name, 1 - b.n / b.records AS null_share_before, 1 - a.n / a.records AS null_share,
       drift, coalesce(drift > 1.63 * sqrt((a.n + b.n) / (a.n * b.n)), false) AS drifted
FROM n a JOIN n b ON b.k = a.k - 1 AND b.column_name = a.column_name LEFT JOIN d ON d.k = a.k AND d.column_name = a.column_name
"""
