"""Hot keys: one zone and one repeated record each holding a third of all rows.

The input is the sf0.001 green table with rows rewritten for the test: a
third of the records get pickup zone 129, and one real record is repeated
as many times again. Results must equal DuckDB's over the same rows.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tripledger.operators import diagnostics, zones
from tripledger.sources.tables import read_trips, read_zones


@pytest.fixture(scope="module")
def skewed(spark, small_dir, tmp_path_factory):
    green = read_trips(spark, small_dir, "green")
    n = green.count()
    hot_zone = green.withColumn(
        "PULocationID", F.when(F.rand(7) < 1 / 3, F.lit(129).cast("long")).otherwise(F.col("PULocationID")))
    one = green.where(F.col("total_amount").isNotNull()).limit(1)
    copies = one.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("k")
    path = str(tmp_path_factory.mktemp("skew") / "green_trips.parquet")
    hot_zone.unionByName(copies).write.parquet(path)
    return spark.read.parquet(path), path


def _duck(path, small_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW green_trips AS SELECT * FROM '{path}'")
    con.execute(f"CREATE VIEW taxi_zones AS SELECT * FROM '{small_dir}/taxi_zones.parquet'")
    return con.execute(sql).fetchall()


def test_hot_zone_and_hot_record(spark, small_dir, skewed):
    df, path = skewed
    cases = [
        (zones.revenue_by_pickup_zone_month(df, read_zones(spark, small_dir)),
         zones.REVENUE_BY_PICKUP_ZONE_MONTH_SQL),
        (diagnostics.exact_duplicate_trips(df), diagnostics.EXACT_DUPLICATE_TRIPS_SQL),
        (diagnostics.raw_rows_per_source_month(df), diagnostics.RAW_ROWS_PER_SOURCE_MONTH_SQL),
    ]
    for got, sql in cases:
        assert normalized(got.collect()) == normalized(_duck(path, small_dir, sql))


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir, skewed):
    df, _ = skewed
    plan = diagnostics.exact_duplicate_trips(df)._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate sits below the exchange, so copies merge inside each task first.
    assert plan.index("Exchange") < plan.rindex("HashAggregate")
