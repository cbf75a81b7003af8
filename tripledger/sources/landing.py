"""Landing area: one Parquet folder per monthly trip file.

``land_months`` copies each requested month's records, all columns
unchanged, to ``{root}/{color}_tripdata_{year}-{MM}.parquet`` (flat layout)
or ``{root}/{color}_taxi/...`` (bucket layout), replacing an earlier copy.
``scan_landed_months`` reads them back, aligning drifting column types by
name so the months can be combined.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.months import MonthRange, parse_month_range
from tripledger.operators.staging import union_months
from tripledger.sources.layouts import align_to_schema, layout_for
from tripledger.sources.tables import select_files

LAYOUTS = ("flat", "bucket")


@dataclass(frozen=True)
class LandedFile:
    """One landed monthly file."""

    relative_path: str
    path: str
    year: int
    month: int
    n_records: int


def as_month_range(months: str | MonthRange | list[int]) -> list[int]:
    """Months from a ``'start-end'`` text (validated), a MonthRange or a list."""
    if isinstance(months, str):
        return parse_month_range(months).months
    if isinstance(months, MonthRange):
        return months.months
    return sorted(set(months))


def landed_relative_path(color: str, year: int, month: int, layout: str = "flat") -> str:
    """``{color}_tripdata_{year}-{MM}.parquet``, under ``{color}_taxi/`` for buckets."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    color = layout_for(color).color
    prefix = f"{color}_taxi/" if layout == "bucket" else ""
    return f"{prefix}{color}_tripdata_{year}-{month:02d}.parquet"


def month_record_counts(trips: DataFrame, year: int, months: list[int]) -> dict[int, int]:
    """Records per requested month of ``year``: one small aggregate (at most 12 rows)."""
    rows = (select_files(trips, year, months).groupBy("src_month")
            .agg(F.count(F.lit(1)).alias("n")).collect())
    return {r["src_month"]: r["n"] for r in rows}


def require_months(counts: dict[int, int], year: int, months: list[int]) -> None:
    """Raise ``ValueError`` when a requested month has no records."""
    missing = [m for m in months if counts.get(m, 0) == 0]
    if missing:
        raise ValueError(f"no monthly file for {year} month(s) {missing}")


def land_months(trips: DataFrame, root: str, color: str = "green", year: int = 2021,
                months: str | MonthRange | list[int] = "1-3", layout: str = "flat",
                parallelism: int = 4) -> list[LandedFile]:
    """Copy each requested month to the landing area, replacing earlier copies.

    Validates the month range and checks that every month has records before
    anything is written. Each month is its own write (pruned to its file by
    the ``src_year``/``src_month`` predicate); up to ``parallelism`` months
    are written at once as concurrent Spark jobs.
    """
    month_list = as_month_range(months)
    rels = {m: landed_relative_path(color, year, m, layout) for m in month_list}
    counts = month_record_counts(trips, year, month_list)
    require_months(counts, year, month_list)
    root = root.rstrip("/")

    def write(m: int) -> LandedFile:
        path = f"{root}/{rels[m]}"
        select_files(trips, year, [m]).write.mode("overwrite").parquet(path)
        return LandedFile(rels[m], path, year, m, counts[m])

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(month_list)))) as pool:
        return list(pool.map(write, month_list))


def scan_landed_month(spark: SparkSession, root: str, color: str, year: int, month: int,
                      layout: str = "flat", schema: T.StructType | None = None) -> DataFrame:
    """Read one landed month; a missing file is an error, not an empty result.

    ``src_year`` and ``src_month`` are set from the requested month, so the
    records are tagged with the file they came from.
    """
    return read_landed_file(spark, f"{root.rstrip('/')}/{landed_relative_path(color, year, month, layout)}",
                            year, month, schema)


def read_landed_file(spark: SparkSession, path: str, year: int, month: int,
                     schema: T.StructType | None = None) -> DataFrame:
    """The landed monthly file at ``path``, tagged with its month; with ``schema``, aligned to it by name."""
    df = spark.read.parquet(path)
    if schema is not None:
        df = align_to_schema(df, schema)
    return df.withColumns({"src_year": F.lit(year).cast("int"), "src_month": F.lit(month).cast("int")})


def scan_landed_months(spark: SparkSession, root: str, color: str = "green", year: int = 2021,
                       months: str | MonthRange | list[int] = "1-3", layout: str = "flat",
                       schema: T.StructType | None = None) -> DataFrame:
    """Read the requested landed months as one DataFrame (union by name, repeats kept)."""
    return union_months([scan_landed_month(spark, root, color, year, m, layout, schema)
                         for m in as_month_range(months)])


# Equivalent SQL (DuckDB): landed green files 2021-01 to 2021-03 and their records.
LAND_MONTHLY_FILES_SQL = """
SELECT printf('green_tripdata_2021-%02d.parquet', src_month) AS landed_file, src_year, src_month,
       count(*) AS n_records
FROM green_trips WHERE src_year = 2021 AND src_month BETWEEN 1 AND 3
GROUP BY src_year, src_month
"""


def land_all_files(trips: DataFrame, root: str, color: str = "green", layout: str = "flat",
                   parallelism: int = 4) -> list[LandedFile]:
    """Land every monthly file present in ``trips`` (one small aggregate lists them)."""
    counts = (trips.groupBy("src_year", "src_month").agg(F.count(F.lit(1)).alias("n"))
              .orderBy("src_year", "src_month").collect())
    by_year: dict[int, list[int]] = {}
    for r in counts:
        by_year.setdefault(r["src_year"], []).append(r["src_month"])
    landed: list[LandedFile] = []
    for year, months in sorted(by_year.items()):
        landed.extend(land_months(trips, root, color, year, months, layout, parallelism))
    return landed
