"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``green_trips.parquet``, ``yellow_trips.parquet``, ``taxi_zones.parquet``,
``load_runs.parquet``) and returns the job's result as a DataFrame. Jobs that
write files or tables put them in a fresh run folder under the session's
shared checkpoint folder and return what they wrote, read back; only
``elt_full_run`` writes to lasting tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators import (
    approx,
    changes,
    dependencies,
    diagnostics,
    forecast,
    graph,
    loadlog,
    models,
    quality,
    revenue,
    staging,
    timeseries,
    trim,
    trips,
    zones,
)
from tripledger.plans import elt, etl, marts
from tripledger.sources.landing import land_all_files, land_months
from tripledger.sources.tables import read_load_runs, read_trips, read_zones
from tripledger.streaming import jobs as stream_jobs
from tripledger.streaming.sources import monthly_file_stream
from tripledger.workspace import new_run_dir, run_database


# --- revenue reports and marts ------------------------------------------------

def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green per-file formatted daily revenue, 2021, months 1 to 3."""
    return revenue.daily_revenue_report(read_trips(spark, data_dir, "green"), 2021, [1, 2, 3])


def monthly_reports_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green per-file formatted daily revenue for every file in the table."""
    return revenue.monthly_report_rows(read_trips(spark, data_dir, "green")).orderBy(
        "src_year", "src_month", "dropoff_date")


def yellow_daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow per-file formatted daily revenue, 2021, months 1 to 12."""
    return revenue.daily_revenue_report(read_trips(spark, data_dir, "yellow"), 2021,
                                        list(range(1, 13)), "yellow", with_output_name=True)


def daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 mart over the ISO week-numbering year."""
    return revenue.raw_year_mart(read_trips(spark, data_dir, "green"), 2021, "iso")


def yellow_daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow 2021 mart over the ISO week-numbering year, from the yellow layout."""
    return revenue.raw_year_mart(read_trips(spark, data_dir, "yellow"), 2021, "iso", "yellow")


def daily_revenue_mart_calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 mart over the calendar year."""
    return revenue.raw_year_mart(read_trips(spark, data_dir, "green"), 2021, "gregorian")


# --- staging and checks --------------------------------------------------------

def staged_trips_all_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow records staged into one nineteen-column table."""
    return staging.stage_all_colors(read_trips(spark, data_dir, "green"),
                                    read_trips(spark, data_dir, "yellow"))


def staging_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the thirteen not-null-checked staged columns, green."""
    return quality.null_counts(staging.stage_trips(read_trips(spark, data_dir, "green")))


def rejected_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-and-forward flag values outside 'Y'/'N', with counts, green."""
    return quality.rejected_values(staging.stage_trips(read_trips(spark, data_dir, "green")))


def staging_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen staging checks over all green records."""
    return quality.check_report(staging.stage_trips(read_trips(spark, data_dir, "green")))


def check_report_by_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen staging checks per monthly green file."""
    staged = staging.stage_trips(read_trips(spark, data_dir, "green"), keep=("src_year", "src_month"))
    return quality.check_report(staged, ["src_year", "src_month"])


def yellow_staging_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen staging checks over yellow records staged by name."""
    return quality.check_report(staging.stage_trips(read_trips(spark, data_dir, "yellow"), "yellow"))


# --- per-file diagnostics ------------------------------------------------------

def source_month_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: records whose drop-off lies outside the file's month."""
    return diagnostics.source_month_leakage(read_trips(spark, data_dir, "green"))


def late_record_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: late records by how many days before the file's month they end."""
    return diagnostics.late_record_lag_profile(read_trips(spark, data_dir, "green"))


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: missing and impossible pickup and drop-off times."""
    return diagnostics.trip_time_anomalies(read_trips(spark, data_dir, "green"))


def amount_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: totals that differ from the sum of their components."""
    return diagnostics.amount_component_mismatch(read_trips(spark, data_dir, "green"))


def raw_rows_per_source_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: records, distinct records and repeats."""
    return diagnostics.raw_rows_per_source_month(read_trips(spark, data_dir, "green"))


def revenue_by_payment_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file and payment type: trips, revenue and tips."""
    return diagnostics.revenue_by_payment_type_month(read_trips(spark, data_dir, "green"))


def exact_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green records delivered more than once, with their number of copies."""
    return diagnostics.exact_duplicate_trips(read_trips(spark, data_dir, "green"))


def deduplicated_daily_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 ISO-year mart with exact repeats counted once."""
    return revenue.deduplicated_year_mart(read_trips(spark, data_dir, "green"), 2021)


# --- zones ---------------------------------------------------------------------

def unknown_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids of green and yellow trips that the zone lookup lacks."""
    trips = {c: read_trips(spark, data_dir, c) for c in ("green", "yellow")}
    return zones.unknown_location_ids(trips, read_zones(spark, data_dir))


def revenue_by_pickup_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips and revenue per pickup zone and file, with zone names."""
    return zones.revenue_by_pickup_zone_month(read_trips(spark, data_dir, "green"),
                                              read_zones(spark, data_dir))


def daily_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green per-file-rule revenue per drop-off day and pickup borough."""
    return zones.daily_revenue_by_borough(read_trips(spark, data_dir, "green"),
                                          read_zones(spark, data_dir))


def top_pickup_zones_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-revenue pickup zones of each green file, ties kept."""
    return zones.top_pickup_zones_by_revenue(read_trips(spark, data_dir, "green"), 5)


def multi_color_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow per-file-rule revenue per drop-off day, 2021."""
    trips = {c: read_trips(spark, data_dir, c) for c in ("green", "yellow")}
    return zones.multi_color_daily_revenue(trips, 2021)


# --- load log ------------------------------------------------------------------

def months_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load keys whose latest logged attempt did not succeed."""
    return loadlog.months_to_reload(read_load_runs(spark, data_dir))


def double_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months appended to the raw table more than once by one deployment."""
    return loadlog.double_loaded_months(read_load_runs(spark, data_dir))


def load_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attempts per deployment and target, by outcome."""
    return loadlog.load_attempt_summary(read_load_runs(spark, data_dir))


# --- calendar views --------------------------------------------------------------

def monthly_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 mart revenue per drop-off month plus a grand total."""
    return timeseries.monthly_revenue_rollup(read_trips(spark, data_dir, "green"), 2021)


def running_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 mart revenue per day with the year-to-date total."""
    return timeseries.running_revenue_total(read_trips(spark, data_dir, "green"), 2021)


def weekly_revenue_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green revenue per ISO week of drop-off over all records."""
    return timeseries.weekly_revenue_iso(read_trips(spark, data_dir, "green"))


def revenue_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 mart days far from their month's median day."""
    return timeseries.revenue_outlier_days(read_trips(spark, data_dir, "green"), 2021)


def etl_elt_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green 2021 per-file report days against yearly mart days."""
    return timeseries.etl_elt_daily_reconciliation(read_trips(spark, data_dir, "green"), 2021)


def mart_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green mart revenue per day as it stood after each monthly file."""
    return timeseries.mart_revision_history(read_trips(spark, data_dir, "green"))


def deployment_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deployment's yearly mart revenue against every monthly file loaded once."""
    return loadlog.deployment_mart_audit(read_load_runs(spark, data_dir), {
        "green": read_trips(spark, data_dir, "green"), "yellow": read_trips(spark, data_dir, "yellow")})


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips under way at the busiest moment of each day."""
    return trips.peak_trips_in_progress(read_trips(spark, data_dir, "green"))


def route_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fare, minutes and miles of green trips between any two zones."""
    return trips.route_fare_profile(read_trips(spark, data_dir, "green"), read_zones(spark, data_dir))


# --- landing and the file-based route -------------------------------------------

def land_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land green files 2021-01 to 2021-03 (flat layout); one row per landed file,
    counted from the landed copy."""
    root = new_run_dir(spark, "landing")
    landed = land_months(read_trips(spark, data_dir, "green"), root, "green", 2021, "1-3", "flat")
    parts = [spark.read.parquet(f.path).select(
        F.lit(f.relative_path).alias("landed_file"), F.lit(f.year).cast("int").alias("src_year"),
        F.lit(f.month).cast("int").alias("src_month")) for f in landed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("landed_file", "src_year", "src_month").agg(F.count(F.lit(1)).alias("n_records"))


def etl_local_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, report and write green report folders, 2021-01 to 2021-03; read back."""
    run = new_run_dir(spark, "etl-local")
    folders = etl.etl_to_files(spark, read_trips(spark, data_dir, "green"), f"{run}/landing",
                               f"{run}/output", "green", 2021, "1-3")
    return etl.read_reports(spark, folders, "green", 2021)


def etl_three_stage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reports, run as separate extract, transform and load calls."""
    run = new_run_dir(spark, "etl-stages")
    landed = etl.extract(read_trips(spark, data_dir, "green"), f"{run}/landing", "green", 2021, "1-3")
    reports = etl.transform(spark, landed, "green", 2021)
    folders = etl.load(reports, f"{run}/output", "green", 2021)
    return etl.read_reports(spark, folders, "green", 2021)


def etl_cloud_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land in the bucket layout and overwrite one report table per month; read back."""
    run = new_run_dir(spark, "etl-tables")
    db = run_database(spark, "etl-report-tables")
    names = etl.etl_to_tables(spark, read_trips(spark, data_dir, "green"), f"{run}/landing", db,
                              "green", 2021, "1-3")
    parts = [spark.table(n).select(F.lit(n.split(".", 1)[1]).alias("table_name"), "dropoff_date",
                                   "revenue_daily_total_amount") for _, n in sorted(names.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dropoff_date")


# --- the load-and-transform route -------------------------------------------------

def elt_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append green files 2021-01 to 2021-03 to the raw table, rebuild staging, mart and checks; the mart.

    The tables keep their lasting names, so another run adds the files to the raw table again.
    """
    result = elt.elt_full_run(spark, read_trips(spark, data_dir, "green"), "green", 2021, "1-3")
    return spark.table(result.mart_table).orderBy("dropoff_date")


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged green records into staging and quarantine tables; the quarantine."""
    db = run_database(spark, "quarantine")
    staged = staging.stage_trips(read_trips(spark, data_dir, "green"))
    _, bad = marts.quarantine_bad_rows(staged, f"{db}.stg_green_taxi", f"{db}.stg_green_taxi_quarantine")
    return spark.table(bad)


def gated_month_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every green file that passes its checks into its year's mart, hold back the others; the decisions."""
    green = read_trips(spark, data_dir, "green")
    db = run_database(spark, "gated")
    years = sorted(r["src_year"] for r in green.select("src_year").distinct().collect())
    found = [marts.publish_checked_files(
        spark, green, year, mart_table=f"{db}.fct_daily_revenue_{year}", state_table=f"{db}.fct_daily_revenue_state",
        held_table=f"{db}.held_files") for year in years]
    return reduce(DataFrame.unionByName, found)


# --- streaming -----------------------------------------------------------------

def _stream_green(spark: SparkSession, data_dir: str, label: str):
    run = new_run_dir(spark, label)
    land_all_files(read_trips(spark, data_dir, "green"), f"{run}/landing", "green")
    return run, monthly_file_stream(spark, f"{run}/landing", "green")


def streaming_raw_ingest_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed green files into the raw table; the table once drained."""
    run, stream = _stream_green(spark, data_dir, "stream-raw")
    stream_jobs.start_raw_ingest(stream, f"{run}/raw", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{run}/raw").select(*stream.columns)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed green files into the daily revenue table; the table."""
    run, stream = _stream_green(spark, data_dir, "stream-daily")
    stream_jobs.start_daily_revenue(stream, f"{run}/daily", f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_daily_revenue(spark, f"{run}/daily")


def streaming_monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed green files into the per-file reports; the reports."""
    run, stream = _stream_green(spark, data_dir, "stream-reports")
    stream_jobs.start_monthly_report_refresh(stream, f"{run}/reports", f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_monthly_reports(spark, f"{run}/reports")


def streaming_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed green files through the fourteen checks; the check table."""
    run, stream = _stream_green(spark, data_dir, "stream-checks")
    stream_jobs.start_quality_counters(stream, f"{run}/checks", f"{run}/checkpoint").awaitTermination()
    return stream_jobs.read_quality_counters(spark, f"{run}/checks")


def streaming_watermarked_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed green files into days closed by an event-time watermark.

    The last days stay open until later trips arrive. Records dated far from
    their file go to a table of their own beside the days.
    """
    run, stream = _stream_green(spark, data_dir, "stream-watermark")
    queries = [stream_jobs.start_watermarked_daily_revenue(stream, f"{run}/days", f"{run}/checkpoint"),
               stream_jobs.start_misfiled_records(stream, f"{run}/misfiled", f"{run}/checkpoint-misfiled")]
    for query in queries:
        query.awaitTermination()
    return spark.read.parquet(f"{run}/days").orderBy("dropoff_date")


# --- changes over time ---------------------------------------------------------

def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green revenue change per month, split into volume, zone mix and charge per trip."""
    return changes.revenue_change_drivers(read_trips(spark, data_dir, "green"))


def column_drift_between_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file and numeric column: how far its values are from those of the file before."""
    return changes.column_drift_between_files(read_trips(spark, data_dir, "green"))


def revenue_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a green pickup zone's daily revenue moved to a lasting new level."""
    return changes.revenue_level_shifts(read_trips(spark, data_dir, "green"))


def zone_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: how long a green taxi waits from a drop-off to its next fare there."""
    return trips.zone_waiting_times(read_trips(spark, data_dir, "green"))


def final_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final revenue of the latest green month's days, before late records arrive."""
    return forecast.final_revenue_estimate(read_trips(spark, data_dir, "green"))


# --- estimates, statistics, graph and models ------------------------------------

def approx_distinct_zones_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop-off day: trips and estimated distinct pickup zones, green."""
    return approx.approx_distinct_zones_per_day(read_trips(spark, data_dir, "green"))


def approx_fare_quantiles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: approximate p50, p90 and p99 of the charged total."""
    return approx.approx_fare_quantiles_per_month(read_trips(spark, data_dir, "green"))


def approx_heavy_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green pickup zones with at least one percent of all records."""
    return approx.heavy_pickup_zones(read_trips(spark, data_dir, "green"), 0.01)


def sampled_daily_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily green revenue estimated from a 10% Bernoulli sample."""
    return approx.sampled_daily_revenue_estimate(read_trips(spark, data_dir, "green"), 0.1, 42)


def iterative_fare_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per green file: totals trimmed at three standard deviations until stable."""
    return trim.iterative_fare_outlier_trim(read_trips(spark, data_dir, "green"), 3.0)


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones over the green pickup-to-drop-off trip graph."""
    return graph.zone_flow_pagerank(read_trips(spark, data_dir, "green"), 0.85)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week forecast of daily green revenue from the report history."""
    return forecast.daily_revenue_forecast(read_trips(spark, data_dir, "green"), 28)


def trip_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and fixed charges of green records that one or two other columns determine."""
    return dependencies.column_dependencies(read_trips(spark, data_dir, "green"))


def tip_given_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip-or-not model trained on 2021 green records, evaluated on 2022."""
    return models.tip_classifier(read_trips(spark, data_dir, "green"), 2021, 2022)


def fare_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered-fare model trained on 2021 green records, evaluated on 2022."""
    return models.fare_regression(read_trips(spark, data_dir, "green"), 2021, 2022)
