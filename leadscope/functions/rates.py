"""Rates, rounding and display formats.

Rates are percentages computed as ``(part / whole) * 100``, dividing first, so that
results equal a plain floating-point evaluation of the same formula. A zero or null
denominator gives null rather than an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def round2(x: Column) -> Column:
    """Rounds to 2 decimal places from the exact binary value, exact halves to even.

    ``2.675`` is stored as 2.67499999... and gives 2.67, while ``3.125`` is an exact half
    and gives 3.12. Scaling by 100 first would round 2.675 * 100 up to 267.5, so the value
    goes through the exact decimal formatter instead. Meant for small result tables.
    """
    return fixed2(x).cast("double")


def fixed(x: Column, places: int) -> Column:
    """Text with exactly ``places`` decimals, halves to even, no thousands separators."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def fixed2(x: Column) -> Column:
    """Text with exactly 2 decimals; see :func:`fixed`."""
    return fixed(x, 2)


def grouped_int(x: Column) -> Column:
    """Whole number with comma thousands separators: ``1,234,567``."""
    return F.format_number(x.cast("bigint"), 0)


def long_date(ts: Column) -> Column:
    """Full English month, two-digit day, comma, year: ``January 05, 2024``."""
    return F.date_format(ts, "MMMM dd, yyyy")


def shorten_label(text: Column, width: int = 30) -> Column:
    """First ``width`` characters followed by ``...``, which is always added."""
    return F.concat(F.substring(text, 1, width), F.lit("..."))


def label_end(text: Column, width: int = 30) -> Column:
    """Last ``width`` characters, or the whole text if it is shorter."""
    return F.right(text, F.lit(width))
