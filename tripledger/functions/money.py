"""Money formatting and rounding, as the two report routes present revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(x: str | Column) -> Column:
    """Text with comma thousands separators and two decimals, ties to even.

    ``2000.0`` gives ``'2,000.00'``, ``0.125`` gives ``'0.12'``, null stays null.
    """
    return F.format_number(F.col(x) if isinstance(x, str) else x, 2)


def round_amount(x: str | Column) -> Column:
    """Round to two decimals with ties away from zero (``0.125`` gives ``0.13``)."""
    return F.round(F.col(x) if isinstance(x, str) else x, 2)
