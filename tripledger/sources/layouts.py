"""File layouts of the trip colours and the staged schema.

Green and yellow monthly files carry the same facts under different column
names and order: green times use the ``lpep_`` prefix, yellow the ``tpep_``
prefix; yellow has no ``trip_type`` or ``ehail_fee`` but has ``airport_fee``,
and its ``payment_type`` is an integer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColorLayout:
    """Raw column names that differ by colour."""

    color: str
    pickup_col: str
    dropoff_col: str


GREEN = ColorLayout("green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW = ColorLayout("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime")
LAYOUTS = {"green": GREEN, "yellow": YELLOW}


def layout_for(color: str) -> ColorLayout:
    """The layout of a colour, matched after trimming and lower-casing."""
    key = color.strip().lower()
    if key not in LAYOUTS:
        raise ValueError(f"unknown taxi colour {color!r}; expected one of {sorted(LAYOUTS)}")
    return LAYOUTS[key]


# The nineteen staged columns in their fixed order: (raw name or None for the
# colour's time column, staged name, Spark type). Six are renamed.
STAGED_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("VendorID", "vendor_id", T.LongType()),
    ("@pickup", "pickup_datetime", T.TimestampNTZType()),
    ("@dropoff", "dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", "passenger_count", T.DoubleType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
    ("RatecodeID", "rate_code_id", T.DoubleType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("PULocationID", "pickup_location_id", T.LongType()),
    ("DOLocationID", "dropoff_location_id", T.LongType()),
    ("payment_type", "payment_type", T.DoubleType()),
    ("fare_amount", "fare_amount", T.DoubleType()),
    ("extra", "extra", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("tip_amount", "tip_amount", T.DoubleType()),
    ("tolls_amount", "tolls_amount", T.DoubleType()),
    ("improvement_surcharge", "improvement_surcharge", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", T.DoubleType()),
    ("trip_type", "trip_type", T.DoubleType()),
]

STAGED_NAMES = [staged for _, staged, _ in STAGED_COLUMNS]

# Raw green columns in file order, with the types the jobs expect.
RAW_GREEN_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("lpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("lpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("src_year", T.IntegerType()),
        T.StructField("src_month", T.IntegerType()),
    ]
)


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; absent ones are null.

    Columns outside ``schema`` are dropped. This lets months whose files
    drift in column order or type (an int64 ``passenger_count`` in one
    month, double in another) be combined without losing rows.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] != f.dataType:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
