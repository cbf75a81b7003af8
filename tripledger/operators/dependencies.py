"""Which columns of the trip records determine others, and how many records break the rule."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.workspace import cut_lineage

#: Codes and fixed charges: columns with few distinct values.
CODE_COLUMNS = ("VendorID", "store_and_fwd_flag", "RatecodeID", "passenger_count", "payment_type", "trip_type",
                "extra", "mta_tax", "improvement_surcharge", "congestion_surcharge")


def records_off_the_rule(profile: DataFrame, rules: list[tuple[tuple[str, ...], str]]) -> DataFrame:
    """For each rule (determinant columns, dependent column): how far the records follow it.

    The rule predicts the most frequent value of the dependent column among
    records with equal determinants; ``n_breaking`` records have another one.
    Null counts as a value. ``profile`` has one row per combination of values,
    with its number of records ``alike``.
    """
    rows = profile.select("alike", F.inline(F.array(*[
        F.struct(F.lit(",".join(determinant)).alias("determinant"), F.lit(dependent).alias("dependent"),
                 F.array(F.lit(dependent), *[F.col(c).cast("string") for c in determinant]).alias("given"),
                 F.col(dependent).cast("string").alias("value"))
        for determinant, dependent in rules])))
    rule = ["determinant", "dependent"]
    return (rows.groupBy(*rule, "given", "value").agg(F.sum("alike").alias("alike"))
            .groupBy(*rule, "given").agg(F.sum("alike").alias("n"), F.max("alike").alias("most"))
            .groupBy(*rule).agg(F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_records"),
                                F.sum(F.col("n") - F.col("most")).alias("n_breaking")))


def column_dependencies(trips: DataFrame, columns: tuple[str, ...] = CODE_COLUMNS, least_percent: int = 50,
                        most_columns: int = 2) -> DataFrame:
    """The smallest sets of up to ``most_columns`` columns that determine another column.

    A set determines a column if it explains at least ``least_percent`` of the
    records that do not have the column's most frequent value. Sets grow level
    by level, and a set is not tried for a column that a part of it already
    determines. Null counts as a value, so columns that go missing together
    determine one another. The records are read once, into their combinations
    of values; the driver sees one row per set and column. A column with a
    single value depends on nothing; an empty table gives no rows.

    Columns: determinant (names, comma-joined), dependent, n_values (distinct
    determinant values), n_records, n_breaking and explained_percent.
    """
    profile = cut_lineage(trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("alike")))
    unexplained = {r["dependent"]: r["n_breaking"]
                   for r in records_off_the_rule(profile, [((), c) for c in columns]).collect()}
    found: list[tuple] = []
    for size in range(1, most_columns + 1):
        known = [(set(determinant.split(",")), dependent) for determinant, dependent, *_ in found]
        rules = [(determinant, dependent) for dependent in columns if unexplained.get(dependent)
                 for determinant in combinations([c for c in columns if c != dependent], size)
                 if not any(part <= set(determinant) and dependent == other for part, other in known)]
        if rules:
            found += [(*r, 100.0 * (1 - r["n_breaking"] / unexplained[r["dependent"]]))
                      for r in records_off_the_rule(profile, rules).collect()
                      if 100 * r["n_breaking"] <= (100 - least_percent) * unexplained[r["dependent"]]]
    return trips.sparkSession.createDataFrame(
        found, "determinant STRING, dependent STRING, n_values LONG, n_records LONG, n_breaking LONG, explained_percent DOUBLE")
