"""Lookup tables in the form that joins use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_names(zones: DataFrame) -> DataFrame:
    """The zone lookup as ``(location_id, borough, zone)``; Spark chooses the join by its size."""
    return zones.select(F.col("LocationID").alias("location_id"),
                        F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
