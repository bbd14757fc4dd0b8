"""Calendar fields derived from a lead's creation time (no time zone)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_year(ts: Column) -> Column:
    return F.year(ts)


def date_month(ts: Column) -> Column:
    return F.month(ts)


# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def date_month_name(ts: Column) -> Column:
    """English three-letter month, a space and the four-digit year: ``Jan 2024``.

    A lookup by month number, which is much cheaper per row than a date formatter.
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(ts)), F.lit(" "), F.lpad(F.year(ts).cast("string"), 4, "0"))


def date_iso_week(ts: Column) -> Column:
    """ISO-8601 week number, 1-53 (weeks start on Monday)."""
    return F.weekofyear(ts)


def sunday_week_of_year(ts: Column) -> Column:
    """Week of the year counting Sunday as the first day; days before the first Sunday are 0.

    ``dayofweek`` is 1 for Sunday, so ``(dayofyear + 7 - dayofweek) div 7`` steps up on
    every Sunday and is 0 before the year's first one.
    """
    return F.floor((F.dayofyear(ts) + F.lit(7) - F.dayofweek(ts)) / F.lit(7)).cast("int")


def date_year_week(ts: Column) -> Column:
    """Calendar year, ``-W`` and the two-digit Sunday-based week: ``2024-W00``.

    A week that spans New Year falls into two labels, one per calendar year.
    """
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lit("-W"),
        F.lpad(sunday_week_of_year(ts).cast("string"), 2, "0"),
    )


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (not midnights crossed).

    Computed on the zone-less values, so the session time zone and its daylight-saving
    shifts play no part.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
