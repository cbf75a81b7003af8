"""Forecasts of daily revenue: days to come, and recent days whose late records are still to arrive.

The history is one row per drop-off day, as in the revenue mart: all records
that end on the day, whichever file they came in. It is small and is
checkpointed, so the trips are read once; the model is a Spark ML linear
regression on a trend, the day of the week and the month of the year. The
future days are generated from the history's last day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.revenue import file_day_sums
from tripledger.sources.layouts import layout_for
from tripledger.workspace import cut_lineage


def revenue_history(trips: DataFrame, color: str = "green") -> DataFrame:
    """Per drop-off day (``day`` DATE): its revenue, for days with amounts in the months that have files.

    Later days hold only trips that ran past the end of the last file, and
    misfiled records lie years away; neither is a full day.
    """
    month = F.make_date("src_year", "src_month", F.lit(1))
    days = cut_lineage(trips.groupBy(F.to_date(layout_for(color).dropoff_col).alias("day")).agg(
        F.sum("total_amount").alias("revenue"), F.min(month).alias("first"), F.max(month).alias("last")))
    span = days.agg(F.min("first").alias("first"), F.last_day(F.max("last")).alias("last")).first()
    return days.where(F.col("revenue").isNotNull() & F.col("day").between(
        F.lit(span["first"]), F.lit(span["last"]))).select("day", "revenue")


def final_revenue_estimate(trips: DataFrame, color: str = "green") -> DataFrame:
    """What the days of the latest file's month will earn once late records arrive in later files.

    Trips that end late in a month are more likely to come in a later file. So
    for every number of days left in the month, the earlier months tell by what
    factor revenue grew after a day's own file (the chain-ladder method).
    """
    month = F.col("src_year") * 12 + F.col("src_month")
    days = cut_lineage(file_day_sums(trips, color).select(  # one row per file and day
        month.alias("file"), F.to_date("dropoff_date").alias("day"), "revenue"))
    first, last = days.agg(F.min("file"), F.max("file")).first()
    day_month = F.year("day") * 12 + F.month("day")
    days = days.where("revenue IS NOT NULL AND day IS NOT NULL").select(
        "*", day_month.alias("month"), F.datediff(F.last_day("day"), "day").alias("days_left"))
    early = F.sum(F.when(F.col("file") <= F.col("month"), F.col("revenue")))
    factors = days.where((F.col("month") >= first) & (F.col("month") < last)).groupBy("days_left").agg(
        F.when(early > 0, F.sum("revenue") / early).otherwise(1.0).alias("late_factor"))
    recent = days.where(F.col("month") == last).groupBy("day", "days_left").agg(F.sum("revenue").alias("revenue_so_far"))
    factor = F.coalesce("late_factor", F.lit(1.0))
    return recent.join(factors, "days_left", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("dropoff_date"), "days_left", "revenue_so_far",
        factor.alias("late_factor"), (F.col("revenue_so_far") * factor).alias("estimated_revenue"))


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    return df.select("*", F.datediff("day", origin).cast("double").alias("t"),
                     (F.dayofweek("day") - 1).cast("double").alias("dow"),
                     (F.month("day") - 1).cast("double").alias("moy"))


def daily_revenue_forecast(trips: DataFrame, horizon_days: int = 28, color: str = "green",
                           history_end: str | None = None) -> DataFrame:
    """Forecast revenue for the ``horizon_days`` days after the history's last day.

    Columns: dropoff_date, forecast_revenue, lower_95, upper_95 (the band is
    the forecast plus or minus 1.96 training residual standard deviations).
    ``history_end`` ('yyyy-MM-dd') cuts the history for back-testing.
    """
    history = revenue_history(trips, color)
    if history_end is not None:
        history = history.where(F.col("day") <= F.lit(history_end).cast("date"))
    span = history.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    origin = F.lit(span.first()["first"])
    train = _calendar_features(history, origin)
    stages = [OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], dropLast=True),
              VectorAssembler(inputCols=["t", "dow_v", "moy_v"], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="revenue", regParam=1e-3)]
    model = Pipeline(stages=stages).fit(train)
    resid_sd = RegressionEvaluator(labelCol="revenue", predictionCol="prediction",
                                   metricName="rmse").evaluate(model.transform(train))
    future = span.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days)))
                         .alias("day"))
    scored = model.transform(_calendar_features(future, origin))
    band = F.lit(1.96 * resid_sd)
    return scored.select(
        F.date_format("day", "yyyy-MM-dd").alias("dropoff_date"),
        F.round("prediction", 2).alias("forecast_revenue"),
        F.round(F.col("prediction") - band, 2).alias("lower_95"),
        F.round(F.col("prediction") + band, 2).alias("upper_95"),
    ).orderBy("dropoff_date")


# Equivalent SQL (DuckDB): revenue so far, times how much earlier months grew after their own files.
FINAL_REVENUE_ESTIMATE_SQL = """
WITH t AS (
  SELECT src_year * 12 + src_month AS f, CAST(lpep_dropoff_datetime AS DATE) AS d, total_amount AS r,
         year(lpep_dropoff_datetime) * 12 + month(lpep_dropoff_datetime) AS m,
         CAST(last_day(lpep_dropoff_datetime) - CAST(lpep_dropoff_datetime AS DATE) AS INT) AS days_left
  FROM green_trips WHERE lpep_dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL),
b AS (SELECT min(src_year * 12 + src_month) AS lo, max(src_year * 12 + src_month) AS hi FROM green_trips),
k AS (
  SELECT days_left, CASE WHEN sum(r) FILTER (f <= m) > 0 THEN sum(r) / sum(r) FILTER (f <= m) ELSE 1 END AS late_factor
  FROM t, b WHERE m >= lo AND m < hi GROUP BY 1)
SELECT strftime(d, '%Y-%m-%d') AS dropoff_date, t.days_left, sum(r) AS revenue_so_far,
       coalesce(any_value(late_factor), 1) AS late_factor, sum(r) * coalesce(any_value(late_factor), 1) AS estimated_revenue
FROM t CROSS JOIN b LEFT JOIN k USING (days_left) WHERE m = hi GROUP BY d, t.days_left
"""
