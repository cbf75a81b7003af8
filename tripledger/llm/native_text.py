"""Text measures as Spark column expressions.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
GAP = r"[ \x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def strip(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    inner = strip(F.coalesce(text, F.lit("")))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP))


def count_words(text: Column) -> Column:
    """How many words ``text`` has, without making them."""
    plain = F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     "))
    gaps_before_words = F.regexp_replace(plain, " [^ ]+", "\n")
    return (F.length(gaps_before_words) - F.length(F.translate(gaps_before_words, "\n", ""))).cast("long")


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; other letters unchanged."""
    return F.translate(text, UPPER, LOWER)
