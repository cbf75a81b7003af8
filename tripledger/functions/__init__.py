"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tripledger.functions.dates import (
    calendar_month,
    calendar_year,
    calendar_year_bounds,
    day_key,
    in_file_month,
    iso_week,
    iso_year,
    iso_year_bounds,
    week_start,
)
from tripledger.functions.money import format_amount, round_amount
from tripledger.functions.months import MonthRange, parse_month_range

__all__ = [
    "MonthRange",
    "calendar_month",
    "calendar_year",
    "calendar_year_bounds",
    "day_key",
    "format_amount",
    "in_file_month",
    "iso_week",
    "iso_year",
    "iso_year_bounds",
    "parse_month_range",
    "round_amount",
    "week_start",
]
