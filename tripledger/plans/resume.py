"""Restarting a stopped monthly report run from the load log.

A month is redone when the log has no attempt for it or its latest attempt
(greatest ``started_at``, then ``run_id``) did not succeed. Succeeded months
keep their reports untouched; each redone month's folder is overwritten and
one attempt per redone month is appended to the log.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.months import MonthRange
from tripledger.operators.loadlog import latest_attempts
from tripledger.operators.revenue import daily_revenue_report
from tripledger.sources.landing import as_month_range
from tripledger.sources.layouts import layout_for
from tripledger.sources.reports import report_folder_name, write_report_folder
from tripledger.sources.tables import select_files

LOG_SCHEMA = ("run_id BIGINT, deployment STRING, target STRING, color STRING, data_year INT, "
              "data_month INT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, status STRING, "
              "rows_written BIGINT, message STRING")


def months_to_redo(runs: DataFrame, deployment: str, color: str, year: int, months: list[int],
                   target: str = "files") -> list[int]:
    """Requested months with no attempt or whose latest attempt did not succeed."""
    latest = (latest_attempts(runs)
              .where((F.col("deployment") == deployment) & (F.col("target") == target)
                     & (F.col("color") == layout_for(color).color) & (F.col("data_year") == year)
                     & F.col("data_month").isin(months))
              .select("data_month", "latest_status").collect())
    done = {r["data_month"] for r in latest if r["latest_status"] == "succeeded"}
    return [m for m in months if m not in done]


def resume_monthly_reports(spark: SparkSession, trips: DataFrame, runs: DataFrame, log_path: str,
                           output_root: str, deployment: str, color: str = "green", year: int = 2021,
                           months: str | MonthRange | list[int] = "1-3",
                           target: str = "files") -> list[int]:
    """Redo the months that need it, log each attempt, and return the redone months.

    ``runs`` is the log as read before the restart. Each new attempt is a
    Parquet folder of its own under ``log_path``, with run ids after the log's
    largest. It is written when the month starts, without a status, and again
    when the month ends, so a hard stop leaves every finished month logged.
    """
    redo = months_to_redo(runs, deployment, color, year, as_month_range(months), target)
    next_id = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    for run_id, m in enumerate(redo, next_id):
        entry = f"{log_path.rstrip('/')}/attempt={run_id}-{uuid.uuid4().hex[:8]}"
        started = datetime.now()

        def log(finished=None, status=None, rows=None, message=None):
            attempt = (run_id, deployment, target, color, year, m, started, finished, status, rows, message)
            spark.createDataFrame([attempt], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(entry)

        log()
        path = f"{output_root.rstrip('/')}/{report_folder_name(color, year, m)}"
        try:
            write_report_folder(daily_revenue_report(select_files(trips, year, [m]), year, [m], color), path)
            rows = spark.read.parquet(path).count()
        except Exception as exc:
            log(datetime.now(), "failed", message=str(exc))
            raise
        log(datetime.now(), "succeeded", rows)
    return redo
