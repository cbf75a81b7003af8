"""The yearly raw table: monthly files appended, replaced or merged.

The table is partitioned by the file columns (``src_year``, ``src_month``),
so replacing a month touches only that month's folder and a merge only
compares records against the months it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.months import MonthRange
from tripledger.sources.landing import (
    as_month_range,
    month_record_counts,
    require_months,
    scan_landed_months,
)
from tripledger.sources.layouts import RAW_GREEN_SCHEMA
from tripledger.sources.reports import ensure_database
from tripledger.sources.tables import select_files
from tripledger.workspace import cut_lineage

PARTITION_COLS = ["src_year", "src_month"]


def raw_table_name(color: str, year: int) -> str:
    """``{color}_taxi_raw_merged.merged_tripdata_{year}``."""
    return f"{color}_taxi_raw_merged.merged_tripdata_{year}"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _ordered_for(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Columns in the table's order (partition columns last), for positional inserts."""
    return df.select(*spark.table(table).columns)


def create_raw_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create the raw table from ``df`` (partitioned by file), at ``path`` if given."""
    spark = df.sparkSession
    db = table.split(".")[0] if "." in table else None
    if db:
        ensure_database(spark, db)
    writer = df.write.format("parquet").partitionBy(*PARTITION_COLS)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def append_to_raw_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append records, with no de-duplication; creates the table when absent.

    Loading a month k times leaves k copies of its records.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        create_raw_table(df, table, path)
    else:
        _ordered_for(df, spark, table).write.insertInto(table)


def replace_months_in_raw_table(trips: DataFrame, table: str, year: int, months: list[int],
                                path: str | None = None) -> None:
    """Replace the requested months' rows, leaving every other month unchanged.

    All months are checked to have records before anything is written; a
    missing month is an error that changes nothing. Each month is written
    with a static-partition ``INSERT OVERWRITE``, which clears that month's
    earlier rows (from any number of earlier loads) and nothing else.
    """
    spark = trips.sparkSession
    require_months(month_record_counts(trips, year, months), year, months)
    if not table_exists(spark, table):
        create_raw_table(select_files(trips, year, months), table, path)
        return
    for m in months:
        overwrite_month(trips, table, year, m)


def overwrite_month(rows: DataFrame, table: str, year: int, month: int) -> None:
    """Replace one file's partition of ``table`` with that file's rows; other partitions stay."""
    spark = rows.sparkSession
    data_cols = [c for c in spark.table(table).columns if c not in PARTITION_COLS]
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (src_year = {year}, src_month = {month}) "
              "SELECT * FROM {rows}", rows=select_files(rows, year, [month]).select(*data_cols))


def load_landed_months(spark: SparkSession, landing_root: str, table: str, color: str = "green",
                       year: int = 2021, months: str | MonthRange | list[int] = "1-12",
                       layout: str = "flat", schema: T.StructType = RAW_GREEN_SCHEMA) -> str:
    """Append landed monthly files to the raw table under one schema; returns the table.

    Columns are matched by name and cast to ``schema``, so files whose types,
    order or columns drift from month to month load alike. A month without a
    file raises before anything is written.
    """
    files = scan_landed_months(spark, landing_root, color, year, as_month_range(months), layout, schema)
    append_to_raw_table(files, table)
    return table


def merge_distinct_into_raw_table(trips: DataFrame, table: str, year: int, months: list[int],
                                  path: str | None = None) -> None:
    """Insert only records (all columns, null equal to null) not already stored.

    The incoming months and the stored rows of the same months (equal
    records share their file columns, so other months' partitions are never
    read) are tagged and grouped once on every column: one shuffle finds the
    distinct incoming records that have no stored copy. Grouping treats null
    as equal to null, and copies merge inside each task before the shuffle.
    The new rows are materialized before the append so the table is never
    read and written by one job.
    """
    spark = trips.sparkSession
    batch = select_files(trips, year, months)
    if not table_exists(spark, table):
        create_raw_table(batch.distinct(), table, path)
        return
    stored = select_files(spark.table(table), year, months)
    new_rows = unseen_distinct_records(batch, stored)
    _ordered_for(cut_lineage(new_rows), spark, table).write.insertInto(table)


def unseen_distinct_records(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct records of ``batch`` with no equal record (null equal to null) in ``stored``.

    Both sides are tagged and grouped once on every column: one shuffle, no join.
    """
    cols = batch.columns
    tagged = (batch.withColumn("_stored", F.lit(False))
              .unionByName(stored.select(*cols).withColumn("_stored", F.lit(True))))
    return (tagged.groupBy(*cols).agg(F.max("_stored").alias("_seen"))
            .where(~F.col("_seen")).select(*cols))
