"""The stream of landed monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripledger.sources.layouts import RAW_GREEN_SCHEMA, layout_for


def landed_glob(landing_root: str, color: str = "green", layout: str = "flat") -> str:
    """Glob matching every landed monthly file of ``color`` (flat or bucket layout)."""
    c = layout_for(color).color
    prefix = f"{c}_taxi/" if layout == "bucket" else ""
    return f"{landing_root.rstrip('/')}/{prefix}{c}_tripdata_*.parquet"


def monthly_file_stream(spark: SparkSession, landing_root: str, color: str = "green",
                        schema: T.StructType | None = None,
                        max_files_per_trigger: int | None = None, layout: str = "flat") -> DataFrame:
    """Records of monthly files as they land, in any order and at any pace.

    A file stream needs a fixed schema: green uses the raw green schema;
    other colours take the schema of the files already landed. By default a
    micro-batch takes all that has landed since the last one. A file that was
    replaced before it was read is skipped; its successor arrives as a new one.
    """
    glob = landed_glob(landing_root, color, layout)
    if schema is None:
        schema = RAW_GREEN_SCHEMA if layout_for(color).color == "green" else spark.read.parquet(glob).schema
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)
