"""Learned models over trip records, trained and scored with Spark ML.

Training and scoring are distributed (Spark ML's tree aggregates); the
held-out metrics are computed by Spark's evaluators over the scored records.
Training uses one year of records and evaluation the next, so the reported
quality is out-of-time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.dates import wall_clock_instant
from tripledger.sources.layouts import layout_for
from tripledger.workspace import cut_lineage


def trip_features(trips: DataFrame, color: str = "green") -> DataFrame:
    """Feature columns shared by the models (no tip or total amounts).

    duration_min is the trip time in minutes (null when a time is missing);
    categorical codes become text so a missing value is a category of its own.
    """
    layout = layout_for(color)
    pick, drop = F.col(layout.pickup_col), F.col(layout.dropoff_col)
    secs = F.unix_seconds(wall_clock_instant(drop)) - F.unix_seconds(wall_clock_instant(pick))

    def code(c):
        return F.coalesce(F.col(c).cast("long").cast("string"), F.lit("missing"))

    return trips.select(
        "*",
        (secs / 60.0).alias("duration_min"),
        F.hour(pick).alias("pickup_hour"),
        code("payment_type").alias("payment_code"),
        code("RatecodeID").alias("rate_code"),
        code("trip_type").alias("trip_code"),
        code("VendorID").alias("vendor_code"),
        code("PULocationID").alias("pickup_zone"),
        code("DOLocationID").alias("dropoff_zone"),
    )


def _measure(c: str, lo: float, hi: float, name: str) -> list[Column]:
    """A measure with 0 in place of missing or absurd values, and whether it had one."""
    x = F.col(c).cast("double")
    usual = F.coalesce(x.between(lo, hi), F.lit(False))
    return [F.when(usual, x).otherwise(0.0).alias(name), (~usual).cast("double").alias(f"{name}_odd")]


def tip_classifier(trips: DataFrame, train_year: int = 2021, test_year: int = 2022,
                   color: str = "green") -> DataFrame:
    """Learn whether a trip gets a tip (tip_amount > 0) and score the next year.

    One row: n_train, n_test, positive_rate (of the test set) and auc, the
    area under the ROC curve of the test scores (exact, ties counted half).
    The trips are read once; every step works on their few feature columns.
    """
    used = trips.where(F.col("tip_amount").isNotNull() & F.col("src_year").isin(train_year, test_year))
    feats = cut_lineage(trip_features(used, color).select(
        "src_year", (F.col("tip_amount") > 0).cast("double").alias("label"),
        "payment_code", "rate_code", "trip_code", "vendor_code",
        *_measure("fare_amount", -1000, 1000, "fare"), *_measure("trip_distance", 0, 200, "distance"),
        *_measure("duration_min", 0, 600, "duration"), *_measure("passenger_count", 0, 10, "passengers"),
        F.coalesce(F.col("pickup_hour"), F.lit(0)).cast("double").alias("hour"),
    ))
    cats = ["payment_code", "rate_code", "trip_code", "vendor_code"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["hour"] + [
                  f"{m}{odd}" for m in ("fare", "distance", "duration", "passengers") for odd in ("", "_odd")],
                              outputCol="features"),
              LogisticRegression(maxIter=25, regParam=1e-4, featuresCol="features", labelCol="label")]
    train = feats.where(F.col("src_year") == train_year)
    test = feats.where(F.col("src_year") == test_year)
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    counts = feats.agg(F.count_if(F.col("src_year") == train_year).alias("n_train"),
                       F.count_if(F.col("src_year") == test_year).alias("n_test"),
                       F.avg(F.when(F.col("src_year") == test_year, F.col("label"))).alias("positive_rate"))
    return counts.select("n_train", "n_test", "positive_rate", F.lit(float(auc)).alias("auc"))


def fare_regression(trips: DataFrame, train_year: int = 2021, test_year: int = 2022,
                    color: str = "green", usual_fares: tuple[float, float] = (0.0, 1000.0)) -> DataFrame:
    """Learn the metered fare from distance, duration, zones and rate code.

    Trains on one year's trips with a fare in ``usual_fares`` (both ends
    included; squared errors let a few absurd fares bend the whole model) and
    reports the error over every trip of the next year that has a fare: one row
    with n_train, n_test, rmse, mae and r2. A missing or absurd distance or
    duration (over 200 miles or 10 hours) is a feature of its own. The trips are
    read once.
    """
    used = trips.where(F.col("fare_amount").isNotNull() & F.col("src_year").isin(train_year, test_year))
    data = cut_lineage(trip_features(used, color).select(
        "src_year", F.col("fare_amount").alias("label"), *_measure("trip_distance", 0, 200, "distance"),
        *_measure("duration_min", 0, 600, "duration"), "rate_code", "pickup_zone", "dropoff_zone"))
    cats = ["rate_code", "pickup_zone", "dropoff_zone"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=["distance", "distance_odd", "duration", "duration_odd"] + [f"{c}_v" for c in cats],
                              outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3, maxIter=100)]
    train = data.where((F.col("src_year") == train_year) & F.col("label").between(*usual_fares))
    model = Pipeline(stages=stages).fit(train)
    error = F.col("label") - F.col("prediction")
    return model.transform(data.where(F.col("src_year") == test_year)).agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"), (1 - F.avg(error * error) / F.var_pop("label")).alias("r2"),
    ).select(F.lit(model.stages[-1].summary.numInstances).cast("long").alias("n_train"), "n_test", "rmse", "mae", "r2")
