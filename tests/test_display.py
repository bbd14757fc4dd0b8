"""The report's figures as text, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from helpers import lead, leads_df
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.display import report_display_text
from leadscope.operators.enrich import enrich_leads


def test_decimals_and_label_ends(spark):
    row = spark.range(1).select(
        lf.fixed(F.lit(-0.00001), 4).alias("minus"),
        lf.fixed(F.lit(1234.25), 1).alias("half"),
        lf.fixed(F.lit(2.675), 2).alias("below"),
        lf.fixed(F.lit(None).cast("double"), 2).alias("none"),
        lf.label_end(F.lit("short")).alias("short"),
        lf.label_end(F.lit("0123456789" * 4 + "é")).alias("long"),
    ).first()
    assert tuple(row) == ("-0.0000", "1234.2", "2.67", None, "short", "123456789" + "0123456789" * 2 + "é")


def test_report_figures(spark):
    # Two weeks of 60 leads, 12 and 18 of them good, all of one widget in one state.
    widget = "made-up-creative-whose-name-is-longer-than-its-label"
    rows = [
        lead(100 * week + i, LeadCreated=dt.datetime(2024, 3, 5 + 7 * week), State="CA", WidgetName=widget,
             CallStatus="Closed" if i < 12 + 6 * week else "No")
        for week in (0, 1)
        for i in range(60)
    ]
    got = {tuple(r)[:3]: r["Text"] for r in report_display_text(enrich_leads(leads_df(spark, rows))).collect()}
    first, second = sorted({item for section, item, _ in got if section == "Weekly"})
    assert [got["Weekly", first, f] for f in ("TotalLeads", "GoodLeads", "ClosedLeads", "QualityRate", "ClosedRate")] == ["60", "12", "12", "20.00", "20.00"]
    assert got["Weekly", second, "QualityRate"] == "30.00"
    assert got["Trend", "", "Slope"] == "10.0000 pp/week"
    assert ("Trend", "", "PValue") in got
    assert (got["State", "CA", "TotalLeads"], got["State", "CA", "QualityRate"]) == ("120", "25.00")
    scenarios = {item for section, item, _ in got if section == "Scenario"}
    assert {got["Scenario", s, "VolumeImpact"] for s in scenarios if "core" not in s} == {"100.0%"}
    assert {got["Scenario", s, "ExpectedQuality"] for s in scenarios if "core" not in s} == {"25.00%"}
    assert got["Chart", widget, "Label"] == widget[-30:]
