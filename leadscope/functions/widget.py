"""Parts of the ad-creative id (``WidgetName``), such as ``w-302252-Offer-1DC-blue``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known creative alias: the first id is another name for the second.
WIDGET_ALIASES = {"w-300250": "w-302252"}


def widget_clean(widget: Column, aliases: dict[str, str] | None = None) -> Column:
    """Replaces every occurrence of each alias (case-sensitive) by its canonical id."""
    out = widget
    for old, new in (aliases or WIDGET_ALIASES).items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def widget_ad_size(clean: Column) -> Column:
    """ASCII digits right after the first ``w-`` that is followed by a digit, else null."""
    return F.nullif(F.regexp_extract(clean, r"w-([0-9]+)", 1), F.lit(""))


def widget_form_pages(clean: Column) -> Column:
    """First hyphen + one digit + ``DC`` token, without the hyphen (``1DC``), else null."""
    return F.nullif(F.regexp_extract(clean, r"-([0-9]DC)", 1), F.lit(""))


def widget_ad_design(clean: Column) -> Column:
    """Pieces after the second, split on ``-`` and joined with ``-``; empty below three."""
    parts = F.split(clean, "-", -1)
    return F.array_join(F.slice(parts, 3, F.greatest(F.size(parts), F.lit(1))), "-")
