"""Streaming jobs: raw ingest, daily revenue, monthly reports, check counters,
and watermarked daily revenue.

The first four keep their results per monthly file. The stream tells which
files have new data; each micro-batch reads those files whole and replaces
their part of the result. A batch replayed after a restart writes the same
parts again, and a month landed anew takes the place of its earlier copy, so
nothing is ever counted twice and old versions do not pile up. A month that
arrives in pieces is read again with each piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger.functions.dates import instant_day_key, wall_clock_instant
from tripledger.functions.money import round_amount
from tripledger.operators.quality import (
    FLAG_COLUMN,
    NOT_NULL_COLUMNS,
    checks_to_rows,
    is_rejected_flag,
)
from tripledger.operators.revenue import file_day_sums
from tripledger.operators.staging import stage_trips
from tripledger.plans.etl import month_report
from tripledger.sources.layouts import layout_for
from tripledger.sources.reports import write_monthly_report_folders

# A landed monthly file, itself a file or a folder of part files.
LANDED_FILE = r"^(.*_tripdata_(\d{4})-(\d{2})\.parquet)"

# Months that one task writes side by side. Only a task that meets more sorts its rows by month.
OPEN_MONTHS = 64


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def _start_per_file(stream: DataFrame, refresh: Callable[[SparkSession, list[str]], None], checkpoint: str,
                    available_now: bool, interval: str | None) -> StreamingQuery:
    """Call ``refresh`` with the paths of the monthly files that have new data, batch by batch.

    It also gets the session of the stream, whose settings are the stream's own.
    ``stream`` must hold the files unfiltered: the first record of a file stands
    for it, as a path per record would take long to gather.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # One row per monthly file.
        paths = sorted(unquote(r["path"]) for r in batch.distinct().collect())
        if paths:
            refresh(batch.sparkSession, paths)

    writer = (stream.where("_metadata.row_index = 0")
              .select(F.regexp_extract("_metadata.file_path", LANDED_FILE, 1).alias("path"))
              .writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def _start_partitions(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], table_path: str,
                      checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    """Keep ``summarize`` of every monthly file in that file's partition of the table.

    ``summarize`` must return rows for every file that has records. Tasks write
    rows as they read them, so their memory does not grow with the files.
    """
    def refresh(spark: SparkSession, paths: list[str]) -> None:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS)
        files = spark.read.schema(stream.schema).parquet(*paths)
        (summarize(files).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("src_year", "src_month").parquet(table_path))

    return _start_per_file(stream, refresh, checkpoint, available_now, interval)


def start_raw_ingest(stream: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Copy every landed record, unchanged, to the raw table at ``table_path``.

    Like the batch raw table, it is partitioned by file (``src_year``,
    ``src_month``), so month filters prune it.
    """
    return _start_partitions(stream, lambda files: files, table_path, checkpoint, available_now, interval)


def start_daily_revenue(stream: DataFrame, table_path: str, checkpoint: str, color: str = "green",
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the day sums of every monthly file at ``table_path`` current as files arrive."""
    return _start_partitions(stream, lambda files: file_day_sums(files, color), table_path, checkpoint,
                             available_now, interval)


def read_daily_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """dropoff_date, revenue (rounded once) and n_trips over all files, any lateness."""
    return (spark.read.parquet(table_path).where(F.col("dropoff_date").isNotNull()).groupBy("dropoff_date")
            .agg(round_amount(F.sum("revenue")).alias("revenue"), F.sum("n_trips").alias("n_trips")))


def start_monthly_report_refresh(stream: DataFrame, report_root: str, checkpoint: str,
                                 color: str = "green", available_now: bool = True,
                                 interval: str | None = None) -> StreamingQuery:
    """Rewrite a month's formatted report folder under ``report_root`` whenever its file arrives.

    The folders are those of the batch file route.
    """
    def refresh(spark: SparkSession, paths: list[str]) -> None:
        by_year: dict[int, dict[int, DataFrame]] = {}
        for path in paths:
            year, month = map(int, re.match(LANDED_FILE, path).groups()[1:])
            by_year.setdefault(year, {})[month] = month_report(spark, path, color, year, month)
        for year, reports in by_year.items():
            write_monthly_report_folders(reports, report_root, color, year)

    return _start_per_file(stream, refresh, checkpoint, available_now, interval)


def read_monthly_reports(spark: SparkSession, report_root: str, color: str = "green") -> DataFrame:
    """src_year, src_month, dropoff_date and the formatted revenue of every report row.

    A report only holds days of its file's month, so the day names the file.
    """
    reports = spark.read.parquet(f"{report_root.rstrip('/')}/{layout_for(color).color}_tripdata_*_daily_revenue")
    return reports.select(F.substring("dropoff_date", 1, 4).cast("int").alias("src_year"),
                          F.substring("dropoff_date", 6, 2).cast("int").alias("src_month"),
                          "dropoff_date", "revenue_daily_total_amount")


def start_quality_counters(stream: DataFrame, table_path: str, checkpoint: str, color: str = "green",
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the fourteen staging check results current as records arrive.

    Each file's part holds null counts per rejected flag value (null for
    accepted or null flags); ``read_quality_counters`` folds them into the report.
    """
    def counters(files: DataFrame) -> DataFrame:
        staged = stage_trips(files, color, ("src_year", "src_month"))
        rejected = F.when(is_rejected_flag(FLAG_COLUMN), F.col(FLAG_COLUMN)).alias("rejected_flag")
        return staged.groupBy("src_year", "src_month", rejected).agg(
            *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in NOT_NULL_COLUMNS])

    return _start_partitions(stream, counters, table_path, checkpoint, available_now, interval)


def read_quality_counters(spark: SparkSession, table_path: str) -> DataFrame:
    """The 14-row check report over all files."""
    totals = spark.read.parquet(table_path).agg(
        *[F.coalesce(F.sum(f"nn_{c}"), F.lit(0)).cast("bigint").alias(f"nn_{c}") for c in NOT_NULL_COLUMNS],
        F.count_distinct("rejected_flag").alias("av_flag"))
    return checks_to_rows(totals, [], FLAG_COLUMN)


def _near_file_month(dropoff: str, margin_days: int):
    start = F.make_timestamp_ntz(F.col("src_year"), F.col("src_month"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    margin = F.expr(f"INTERVAL {margin_days} DAYS")
    return ((F.col(dropoff) >= start - margin)
            & (F.col(dropoff) < F.add_months(start, 1).cast("timestamp_ntz") + margin))


def start_watermarked_daily_revenue(stream: DataFrame, table_path: str, checkpoint: str,
                                    color: str = "green", delay: str = "2 days",
                                    misfile_margin_days: int = 1, available_now: bool = True,
                                    interval: str | None = None) -> StreamingQuery:
    """Daily revenue that closes a day once the watermark passes it.

    The watermark trails the latest drop-off seen by ``delay``; a day's row
    is appended once, when the watermark passes the day's end, and records
    for closed days are dropped. The last days therefore stay open until later
    trips arrive. Records whose drop-off lies more than
    ``misfile_margin_days`` outside their file's month (misfiled years such
    as 2035) would push the watermark years ahead and close every real day;
    ``start_misfiled_records`` keeps them in a table of their own.
    """
    dropoff = layout_for(color).dropoff_col
    events = (stream.where(_near_file_month(dropoff, misfile_margin_days))
              .select(wall_clock_instant(dropoff).alias("event_time"), "total_amount"))
    state = (events.withWatermark("event_time", delay)
             .groupBy(F.window("event_time", "1 day"))
             .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n_trips"))
             .select(instant_day_key("window.start").alias("dropoff_date"),
                     round_amount("revenue").alias("revenue"), "n_trips"))
    writer = (state.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_misfiled_records(stream: DataFrame, table_path: str, checkpoint: str, color: str = "green",
                           misfile_margin_days: int = 1, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    """Append the records that ``start_watermarked_daily_revenue`` leaves out, unchanged."""
    near = _near_file_month(layout_for(color).dropoff_col, misfile_margin_days)
    writer = (stream.where(~F.coalesce(near, F.lit(False))).writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


# Equivalent SQL (DuckDB): the daily revenue table once every record has arrived.
STREAMING_DAILY_REVENUE_SQL = """
SELECT strftime(lpep_dropoff_datetime, '%Y-%m-%d') AS dropoff_date,
       round(sum(total_amount), 2) AS revenue, count(*) AS n_trips
FROM green_trips WHERE lpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""
