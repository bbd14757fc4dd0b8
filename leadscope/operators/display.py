"""The figures of the quality report as the exact text that readers see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.overview import DEFAULT_TARGET
from leadscope.operators.scenarios import optimization_scenarios
from leadscope.operators.segments import DEFAULT_MIN_SAMPLE, driver_comparison, segments_above_target
from leadscope.operators.trends import trend_summary, weekly_quality_stats


def _count(name: str) -> Column:
    return F.col(name).cast("string")


def _rate(name: str, places: int = 2, unit: str = "") -> Column:
    return F.concat(lf.fixed(F.col(name), places), F.lit(unit))


def _figures(table: DataFrame, section: Column, item: Column, texts: dict[str, Column]) -> DataFrame:
    """One row per figure of each row of ``table``; a null figure keeps its row."""
    fields = [F.struct(F.lit(field).alias("Field"), text.alias("Text")) for field, text in texts.items()]
    return table.select(section.alias("Section"), item.alias("Item"), F.inline(F.array(*fields)))


def report_display_text(leads: DataFrame, target: float = DEFAULT_TARGET, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    """Trend, weekly, above-target, scenario and chart-label figures: Section, Item, Field, Text.

    Trend figures have 4 decimals, volumes 1 and other rates 2, rounded from the exact binary
    value, halves to even. Counts are plain digits. Chart labels are the last 30 characters of the
    widget names.
    """
    weekly = weekly_quality_stats(leads)
    trend = {"Slope": _rate("Slope", 4, " pp/week")} | {c: _rate(c, 4) for c in ("RSquared", "Correlation", "PValue")}
    weeks = {c: _count(c) for c in ("TotalLeads", "GoodLeads", "ClosedLeads")} | {c: _rate(c) for c in ("QualityRate", "ClosedRate")}
    scenarios = {"ExpectedQuality": _rate("ExpectedQuality", 2, "%"), "VolumeImpact": _rate("VolumeImpact", 1, "%")}
    widgets = driver_comparison(leads, min_sample, target).where(F.col("Dimension") == "Widget")
    parts = [
        _figures(trend_summary(weekly), F.lit("Trend"), F.lit(""), trend),
        _figures(weekly, F.lit("Weekly"), F.col("YearWeek"), weeks),
        _figures(
            segments_above_target(leads, target),
            F.col("Dimension"),
            F.col("Segment"),
            {"TotalLeads": _count("TotalLeads"), "QualityRate": _rate("QualityRate")},
        ),
        _figures(optimization_scenarios(leads, target), F.lit("Scenario"), F.col("Scenario"), scenarios),
        _figures(widgets, F.lit("Chart"), F.col("Segment"), {"Label": lf.label_end(F.col("Segment"))}),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
