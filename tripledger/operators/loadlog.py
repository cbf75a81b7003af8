"""Analytics over the load-attempt log.

The log is dirty: colours are typed by hand (``' Green'``), some attempts are
logged twice under the same ``run_id``, and rows arrive out of time order.
Every function here first normalises colours and keeps one record per
``run_id``, then answers with one aggregate per load key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import iso_year
from tripledger.functions.money import round_amount
from tripledger.sources.layouts import layout_for

LOAD_KEY = ["deployment", "target", "color", "data_year", "data_month"]


def clean_load_runs(runs: DataFrame, extra: tuple = ()) -> DataFrame:
    """One record per attempt, colour trimmed and lower-cased, with the columns the
    analytics use plus ``extra`` columns or expressions.

    Records logged twice are exact copies, so a ``distinct`` over the few
    selected columns (a hash aggregate, copies merged inside each task)
    keeps one per ``run_id``.
    """
    return runs.select("run_id", "deployment", "target", F.lower(F.trim("color")).alias("color"),
                       "data_year", "data_month", "started_at", "status", *extra).distinct()


def latest_attempts(runs: DataFrame) -> DataFrame:
    """Per load key: latest attempt (greatest started_at, then run_id), attempts,
    and the start of the last succeeded attempt."""
    latest = F.max(F.struct("started_at", "run_id", "status"))
    return clean_load_runs(runs).groupBy(*LOAD_KEY).agg(
        latest.alias("latest"),
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("status") == "succeeded", F.col("started_at"))).alias("last_success"),
    ).select(*LOAD_KEY, F.col("latest.run_id").alias("latest_run_id"),
             F.col("latest.status").alias("latest_status"), "attempts", "last_success")


def months_to_reload(runs: DataFrame) -> DataFrame:
    """Load keys whose latest attempt did not succeed (failed or stopped)."""
    return latest_attempts(runs).where(
        F.col("latest_status").isNull() | (F.col("latest_status") != "succeeded"))


def double_loaded_months(runs: DataFrame) -> DataFrame:
    """Months appended to the raw table by two or more succeeded attempts."""
    ok = clean_load_runs(runs, ("rows_written",)).where((F.col("target") == "raw_table") & (F.col("status") == "succeeded"))
    return (
        ok.groupBy("deployment", "color", "data_year", "data_month")
        .agg(F.count(F.lit(1)).alias("successful_loads"), F.min("started_at").alias("first_load"),
             F.max("started_at").alias("last_load"), F.sum("rows_written").alias("rows_reported"))
        .where(F.col("successful_loads") >= 2)
    )


def load_attempt_summary(runs: DataFrame) -> DataFrame:
    """Attempts per (deployment, target) by outcome, first and last start, and
    the longest error message of a failed attempt."""
    status = F.col("status")
    runs = clean_load_runs(runs, (F.length("message").alias("message_length"),))
    return runs.groupBy("deployment", "target").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "succeeded").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status.isNull()).alias("stopped"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.max(F.when(status == "failed", F.col("message_length"))).alias("longest_error"),
    )


def deployment_mart_audit(runs: DataFrame, trips_by_color: dict[str, DataFrame]) -> DataFrame:
    """How far each deployment's yearly mart is off, from months appended repeatedly or never.

    Every succeeded raw-table attempt appended its monthly file once more.
    ``mart_revenue`` counts a file as often as it was appended,
    ``true_revenue`` counts every file of the year once, both over drop-offs
    in the ISO year. Attempts for files without records are ignored.

    Trips shrink to one row per file before they meet the log. File totals are
    decimals, so equal sets of files give equal revenue in any order.
    """
    parts = []
    for color, trips in trips_by_color.items():
        in_year = iso_year(layout_for(color).dropoff_col) == F.col("src_year")
        parts.append(trips.groupBy(F.lit(color).alias("color"), F.col("src_year").alias("data_year"),
                                   F.col("src_month").alias("data_month")).agg(
            F.sum(F.when(in_year, F.col("total_amount"))).cast("decimal(26,6)").alias("revenue")))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    years = files.groupBy("color", "data_year").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("revenue").alias("true_revenue"))
    loads = (clean_load_runs(runs)
             .where((F.col("target") == "raw_table") & (F.col("status") == "succeeded"))
             .groupBy("deployment", "color", "data_year", "data_month")
             .agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("loads")))
    marts = loads.join(files, ["color", "data_year", "data_month"]).groupBy("deployment", "color", "data_year").agg(
        F.count(F.lit(1)).alias("n_loaded"), F.count_if(F.col("loads") > 1).alias("months_repeated"),
        F.sum(F.col("revenue") * F.col("loads")).alias("mart_revenue"))
    return marts.join(years, ["color", "data_year"]).select(
        "deployment", "color", "data_year", (F.col("n_files") - F.col("n_loaded")).alias("months_missing"),
        "months_repeated", round_amount("mart_revenue").cast("double").alias("mart_revenue"),
        round_amount("true_revenue").cast("double").alias("true_revenue"))


_CLEAN_RUNS_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * REPLACE (lower(trim(color)) AS color) FROM load_runs)
"""

# Equivalent SQL (DuckDB): keys whose latest attempt did not succeed.
MONTHS_TO_RELOAD_SQL = _CLEAN_RUNS_SQL + """
, k AS (
  SELECT deployment, target, color, data_year, data_month,
         arg_max({'run_id': run_id, 'status': status}, (started_at, run_id)) AS latest,
         count(*) AS attempts,
         max(started_at) FILTER (WHERE status = 'succeeded') AS last_success
  FROM r GROUP BY 1, 2, 3, 4, 5)
SELECT deployment, target, color, data_year, data_month, latest.run_id AS latest_run_id,
       latest.status AS latest_status, attempts, last_success
FROM k WHERE latest.status IS DISTINCT FROM 'succeeded'
"""

# Equivalent SQL (DuckDB): months appended to the raw table more than once.
DOUBLE_LOADED_MONTHS_SQL = _CLEAN_RUNS_SQL + """
SELECT deployment, color, data_year, data_month, count(*) AS successful_loads,
       min(started_at) AS first_load, max(started_at) AS last_load,
       sum(rows_written)::BIGINT AS rows_reported
FROM r WHERE target = 'raw_table' AND status = 'succeeded'
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

# Equivalent SQL (DuckDB): attempts per deployment and target.
LOAD_ATTEMPT_SUMMARY_SQL = _CLEAN_RUNS_SQL + """
SELECT deployment, target, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status IS NULL) AS stopped,
       min(started_at) AS first_started, max(started_at) AS last_started,
       CAST(max(length(message)) FILTER (WHERE status = 'failed') AS INTEGER) AS longest_error
FROM r GROUP BY 1, 2
"""

# Equivalent SQL (DuckDB): each deployment's yearly mart against every file loaded once.
DEPLOYMENT_MART_AUDIT_SQL = _CLEAN_RUNS_SQL + """
, f AS (
  SELECT 'green' AS color, src_year AS data_year, src_month AS data_month,
         sum(total_amount) FILTER (WHERE isoyear(lpep_dropoff_datetime) = src_year) AS revenue
  FROM green_trips GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'yellow', src_year, src_month,
         sum(total_amount) FILTER (WHERE isoyear(tpep_dropoff_datetime) = src_year)
  FROM yellow_trips GROUP BY 1, 2, 3)
, y AS (SELECT color, data_year, count(*) AS n_files, sum(revenue) AS revenue FROM f GROUP BY 1, 2)
, l AS (SELECT deployment, color, data_year, data_month, count(*) AS n
        FROM r WHERE target = 'raw_table' AND status = 'succeeded' GROUP BY 1, 2, 3, 4)
SELECT l.deployment, l.color, l.data_year, any_value(y.n_files) - count(*) AS months_missing,
       count(*) FILTER (WHERE l.n > 1) AS months_repeated, round(sum(l.n * f.revenue), 2) AS mart_revenue,
       round(any_value(y.revenue), 2) AS true_revenue
FROM l JOIN f USING (color, data_year, data_month) JOIN y ON y.color = l.color AND y.data_year = l.data_year
GROUP BY 1, 2, 3
"""
