"""Iterative three-sigma trimming of charged totals, per monthly file.

Each pass computes the mean and population standard deviation of a file's
current values and removes every value farther than ``k`` deviations from
the mean; passes repeat until one removes nothing. The values that survive
are always a contiguous range of the sorted values, so a pass only needs
each file's current ``[lo, hi]`` bounds and a histogram of distinct values
with their counts. The histogram is built once by Spark (amounts are mostly
whole cents, so it is far smaller than the records) and checkpointed. A pass
is one aggregate over it: it sums deviations from the mean of the pass before,
which lies near the new one. Between passes only the per-file bounds and
moments (one small row per monthly file) pass through the driver, and files
that stopped changing leave the next passes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.workspace import cut_lineage

FILE_KEYS = ["src_year", "src_month"]
_STATE_SCHEMA = "src_year INT, src_month INT, lo DOUBLE, hi DOUBLE, mean DOUBLE, sd DOUBLE, near DOUBLE"

#: A mean this many deviations from where they were summed has them summed again around itself.
FAR = 10.0


def value_histogram(trips: DataFrame) -> DataFrame:
    """Per file, each distinct non-null total with its number of records."""
    return (trips.where(F.col("total_amount").isNotNull())
            .groupBy(*FILE_KEYS, F.col("total_amount").alias("v"))
            .agg(F.count(F.lit(1)).alias("c")))


def _pass(hist: DataFrame, state: dict[tuple, dict], k: float) -> dict[tuple, dict]:
    """For each file of ``state``: count, bounds, mean and deviation of the values within ``k`` deviations.

    A file without a deviation yet keeps all its values.
    """
    current = hist.sparkSession.createDataFrame(
        [(*key, *(s[c] for c in ("lo", "hi", "mean", "sd", "near"))) for key, s in sorted(state.items())], _STATE_SCHEMA)
    off = F.col("v") - F.col("near")
    rows = (hist.join(F.broadcast(current), FILE_KEYS)
            .where(F.col("v").between(F.col("lo"), F.col("hi"))
                   & F.coalesce(F.abs(F.col("v") - F.col("mean")) <= k * F.col("sd"), F.lit(True)))
            .groupBy(*FILE_KEYS, "near")
            .agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                 (F.sum(F.col("c") * off) / F.sum("c")).alias("off"),
                 (F.sum(F.col("c") * off * off) / F.sum("c")).alias("square")).collect())
    out, far = {}, {}
    for r in rows:
        key, variance = (r["src_year"], r["src_month"]), r["square"] - r["off"] ** 2
        mean, sd = r["near"] + r["off"], variance if math.isnan(variance) else math.sqrt(max(variance, 0.0))
        if r["lo"] == r["hi"]:  # the mean of equal values may be off by a rounding
            mean, sd = r["lo"], 0.0
        elif abs(r["off"]) > FAR * sd and state[key]["near"] != mean and "again" not in state[key]:
            far[key] = {**state[key], "near": mean, "again": True}
        out[key] = {"n": r["n"], "lo": r["lo"], "hi": r["hi"], "mean": mean, "sd": sd, "near": mean}
    return out | _pass(hist, far, k) if far else out


def iterative_fare_outlier_trim(trips: DataFrame, k: float = 3.0) -> DataFrame:
    """Per file: passes that removed values, kept and removed counts, final mean and stddev.

    Each pass removes at least one value from every file it looks at again, so
    the passes end.
    """
    hist = cut_lineage(value_histogram(trips))
    files = hist.groupBy(*FILE_KEYS).agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("near"))
    active = {(r["src_year"], r["src_month"]): {**r.asDict(), "mean": None, "sd": None} for r in files.collect()}
    state: dict[tuple, dict] = {}
    while active:
        kept, active = _pass(hist, active, k), {}
        for key, s in kept.items():
            before = state.get(key)
            if before is None or s["n"] < before["n"]:
                state[key] = {**s, "total": before["total"] if before else s["n"],
                              "passes": before["passes"] + 1 if before else 0}
                active[key] = s
    return trips.sparkSession.createDataFrame(
        [(y, m, s["passes"], s["n"], s["total"] - s["n"], s["mean"], s["sd"]) for (y, m), s in state.items()],
        "src_year INT, src_month INT, passes INT, kept BIGINT, removed BIGINT, mean DOUBLE, stddev DOUBLE")
