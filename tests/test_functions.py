"""Month ranges, calendar bounds and money expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripledger.functions import (
    format_amount,
    iso_year,
    iso_year_bounds,
    parse_month_range,
    round_amount,
)


@pytest.mark.parametrize("text, months", [("1-3", [1, 2, 3]), ("01-03", [1, 2, 3]), ("2-2", [2]),
                                          ("1-12", list(range(1, 13)))])
def test_month_range_accepts(text, months):
    assert parse_month_range(text).months == months


@pytest.mark.parametrize("text, message", [
    ("3", "form"), ("1-2-3", "form"), ("a-b", "form"), ("", "form"),
    ("0-3", "between 1 and 12"), ("1-13", "between 1 and 12"), ("13-1", "between 1 and 12"),
    ("3-1", "after the end"),
])
def test_month_range_rejects(text, message):
    with pytest.raises(ValueError, match=message):
        parse_month_range(text)


def test_iso_year_bounds():
    assert iso_year_bounds(2021) == (dt.datetime(2021, 1, 4), dt.datetime(2022, 1, 3))
    assert iso_year_bounds(2020) == (dt.datetime(2019, 12, 30), dt.datetime(2021, 1, 4))


def test_money_and_iso_year(spark):
    df = spark.createDataFrame(
        [(0.125, dt.datetime(2021, 1, 3, 23, 59, 59)), (2000.0, dt.datetime(2021, 1, 4)),
         (-0.5, dt.datetime(2022, 1, 2, 10)), (None, None)],
        "x DOUBLE, t TIMESTAMP_NTZ")
    rows = df.select(format_amount("x").alias("f"), round_amount("x").alias("r"),
                     iso_year("t").alias("y")).collect()
    assert [r.f for r in rows] == ["0.12", "2,000.00", "-0.50", None]
    assert [r.r for r in rows] == [0.13, 2000.0, -0.5, None]
    assert [r.y for r in rows] == [2020, 2021, 2021, None]


def test_expressions_are_jvm_side(spark):
    df = spark.range(3).select(F.col("id").cast("double").alias("x"))
    plan = df.select(format_amount("x"), round_amount("x"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
