"""Readers for the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.sources.layouts import layout_for


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str, color: str = "green") -> DataFrame:
    """Trip records of one colour (``green_trips`` or ``yellow_trips``)."""
    return read_table(spark, data_dir, f"{layout_for(color).color}_trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup (``taxi_zones``)."""
    return read_table(spark, data_dir, "taxi_zones")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-attempt log (``load_runs``)."""
    return read_table(spark, data_dir, "load_runs")


def select_files(trips: DataFrame, year: int, months: list[int] | None = None) -> DataFrame:
    """Records of the monthly files ``(year, m)`` for ``m`` in ``months`` (all if None).

    Equality and IN predicates on the integer file columns are pushed to the
    Parquet scan (row-group statistics) and prune partitions when the table is
    partitioned by file.
    """
    cond = F.col("src_year") == F.lit(year)
    if months is not None:
        cond = cond & F.col("src_month").isin(list(months))
    return trips.where(cond)
