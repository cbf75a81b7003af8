"""Declared column checks on staged trips, run as Spark aggregates.

Thirteen staged columns must not be null, and ``store_and_fwd_flag`` must
be exactly ``'Y'`` or ``'N'`` when present (case- and space-sensitive; null
passes). Checks report; they never remove rows. All fourteen checks are
computed by one aggregate over one scan, optionally per group (such as per
monthly file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Staged columns with a not-null check, in declaration order.
NOT_NULL_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

FLAG_COLUMN = "store_and_fwd_flag"
# Accepted store-and-forward flag values.
ACCEPTED_FLAGS = ["Y", "N"]


def is_rejected_flag(col: str = FLAG_COLUMN) -> Column:
    """True for a non-null flag other than exactly 'Y' or 'N'; null for null."""
    return ~F.col(col).isin(ACCEPTED_FLAGS)


def null_counts(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column: column_name, null_count (0 when none)."""
    columns = columns or NOT_NULL_COLUMNS
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")


def rejected_values(staged: DataFrame, col: str = FLAG_COLUMN) -> DataFrame:
    """Distinct flag values outside the accepted set, with record counts."""
    return (
        staged.where(is_rejected_flag(col))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _check_aggregates(flag_col: str) -> list[Column]:
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in NOT_NULL_COLUMNS]
    aggs.append(
        F.count_distinct(F.when(is_rejected_flag(flag_col), F.col(flag_col))).alias("av_flag")
    )
    return aggs


def checks_to_rows(agg: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
    """Turn one row of check aggregates (``nn_<column>``, ``av_flag``) into 14 report rows."""
    entries = [
        F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                 F.col(f"nn_{c}").alias("failures"))
        for c in NOT_NULL_COLUMNS
    ]
    entries.append(
        F.struct(F.lit("accepted_values").alias("check_name"), F.lit(flag_col).alias("column_name"),
                 F.col("av_flag").alias("failures"))
    )
    return agg.select(*keys, F.inline(F.array(*entries))).withColumn(
        "passed", F.col("failures") == 0
    )


def check_report(staged: DataFrame, group_cols: list[str] | None = None,
                 flag_col: str = FLAG_COLUMN) -> DataFrame:
    """All fourteen checks: check_name, column_name, failures, passed.

    ``failures`` is the number of null records for a not-null check and the
    number of distinct rejected values for the accepted-values check. With
    ``group_cols`` the checks run per group, still in one aggregate.
    """
    keys = list(group_cols or [])
    agg = staged.groupBy(*keys).agg(*_check_aggregates(flag_col))
    return checks_to_rows(agg, keys, flag_col)


def failed_columns(flag_col: str = FLAG_COLUMN) -> Column:
    """Sorted staged names of the checks a row fails, as an array (empty if none)."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in NOT_NULL_COLUMNS]
    names.append(F.when(F.coalesce(is_rejected_flag(flag_col), F.lit(False)), F.lit(flag_col)))
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


# Equivalent SQL (DuckDB): nulls per not-null-checked staged column, green.
STAGING_NULL_CHECKS_SQL = """
SELECT * FROM (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE VendorID IS NULL) AS vendor_id,
           count(*) FILTER (WHERE lpep_pickup_datetime IS NULL) AS pickup_datetime,
           count(*) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS dropoff_datetime,
           count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
           count(*) FILTER (WHERE PULocationID IS NULL) AS pickup_location_id,
           count(*) FILTER (WHERE DOLocationID IS NULL) AS dropoff_location_id,
           count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
           count(*) FILTER (WHERE extra IS NULL) AS extra,
           count(*) FILTER (WHERE mta_tax IS NULL) AS mta_tax,
           count(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
           count(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
           count(*) FILTER (WHERE improvement_surcharge IS NULL) AS improvement_surcharge,
           count(*) FILTER (WHERE total_amount IS NULL) AS total_amount
    FROM green_trips)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

# Equivalent SQL (DuckDB): rejected store-and-forward flags, green.
REJECTED_FLAG_VALUES_SQL = """
SELECT store_and_fwd_flag AS value, count(*) AS n_records
FROM green_trips
WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N')
GROUP BY 1
"""


def check_report_sql(table: str, pickup: str, dropoff: str, group_cols: str = "") -> str:
    """Equivalent SQL (DuckDB) for the fourteen checks over a raw trip table."""
    keys = f"{group_cols}, " if group_cols else ""
    group_by = f"GROUP BY {group_cols}" if group_cols else ""
    raw = {
        "vendor_id": "VendorID", "pickup_datetime": pickup, "dropoff_datetime": dropoff,
        "trip_distance": "trip_distance", "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID", "fare_amount": "fare_amount", "extra": "extra",
        "mta_tax": "mta_tax", "tip_amount": "tip_amount", "tolls_amount": "tolls_amount",
        "improvement_surcharge": "improvement_surcharge", "total_amount": "total_amount",
    }
    parts = []
    for staged in NOT_NULL_COLUMNS:
        parts.append(
            f"SELECT {keys}'not_null' AS check_name, '{staged}' AS column_name, "
            f"count(*) FILTER (WHERE {raw[staged]} IS NULL) AS failures FROM {table} {group_by}"
        )
    parts.append(
        f"SELECT {keys}'accepted_values' AS check_name, 'store_and_fwd_flag' AS column_name, "
        f"count(DISTINCT CASE WHEN store_and_fwd_flag NOT IN ('Y', 'N') THEN store_and_fwd_flag END) "
        f"AS failures FROM {table} {group_by}"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, failures = 0 AS passed FROM (\n{body}\n)"


# Equivalent SQL (DuckDB): the fourteen checks over all green records.
STAGING_CHECK_REPORT_SQL = check_report_sql(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime")

# Equivalent SQL (DuckDB): the fourteen checks per monthly green file.
CHECK_REPORT_BY_SOURCE_MONTH_SQL = check_report_sql(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "src_year, src_month")

# Equivalent SQL (DuckDB): the fourteen checks over all yellow records.
YELLOW_STAGING_CHECK_REPORT_SQL = check_report_sql(
    "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime")

# Equivalent SQL (DuckDB): the checks over the staging table of files 2021-01 to 2021-03.
ELT_STAGING_TESTS_SQL = check_report_sql(
    "(SELECT * FROM green_trips WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3)",
    "lpep_pickup_datetime", "lpep_dropoff_datetime")
