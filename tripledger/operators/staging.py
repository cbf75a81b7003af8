"""Staging: the nineteen-column trip schema shared by every later model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.sources.layouts import STAGED_COLUMNS, align_to_schema, layout_for


def staged_columns(df: DataFrame, color: str = "green") -> list:
    """Column expressions that stage a raw frame of ``color`` by name.

    Columns are matched by name, not position, and cast to the staged types,
    so a file whose columns drift in order or type (an integer
    ``payment_type``) stages like the others. A column the layout lacks
    (yellow ``trip_type``) becomes a typed null.
    """
    layout = layout_for(color)
    present = set(df.columns)
    exprs = []
    for raw, staged, dtype in STAGED_COLUMNS:
        if raw == "@pickup":
            raw = layout.pickup_col
        elif raw == "@dropoff":
            raw = layout.dropoff_col
        if raw in present:
            src = F.col(raw)
            field = df.schema[raw].dataType
            exprs.append((src if field == dtype else src.cast(dtype)).alias(staged))
        else:
            exprs.append(F.lit(None).cast(dtype).alias(staged))
    return exprs


def stage_trips(raw: DataFrame, color: str = "green", keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the nineteen staged columns in fixed order, six renamed.

    Values are unchanged: no filter, trim or deduplication. ``keep`` names
    raw columns to carry along after the staged ones (such as ``src_year``).
    """
    return raw.select(*staged_columns(raw, color), *[F.col(c) for c in keep])


def stage_all_colors(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow records in one staged table, tagged by ``color``.

    Both sides are staged by name, then combined with a plain union (no
    shuffle); repeats are kept.
    """
    keep = ("src_year", "src_month")
    g = stage_trips(green, "green", keep).select(F.lit("green").alias("color"), "*")
    y = stage_trips(yellow, "yellow", keep).select(F.lit("yellow").alias("color"), "*")
    return g.unionByName(y)


def dev_limit(staged: DataFrame, target: str = "prod", n: int = 100) -> DataFrame:
    """For the ``dev`` target keep any ``n`` rows; other targets keep all rows."""
    return staged.limit(n) if target == "dev" else staged


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}`` and keep all others (one projection)."""
    return df.withColumnsRenamed(mapping)


def union_months(frames: list[DataFrame], schema=None) -> DataFrame:
    """Combine monthly frames by column name, keeping repeats.

    With ``schema``, every frame is first aligned to it (cast by name, absent
    columns null, extra columns dropped), so months whose files drift in
    type or order combine without losing rows. A union is a narrow operation:
    no shuffle.
    """
    parts = [align_to_schema(f, schema) if schema is not None else f for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# Equivalent SQL (DuckDB): green and yellow records staged into one table.
STAGED_TRIPS_ALL_COLORS_SQL = """
SELECT 'green' AS color, VendorID AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, store_and_fwd_flag, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, trip_type,
       src_year, src_month
FROM green_trips
UNION ALL
SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, CAST(payment_type AS DOUBLE),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, CAST(NULL AS DOUBLE), src_year, src_month
FROM yellow_trips
"""
