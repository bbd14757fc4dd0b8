"""Physical plans: filters and columns reach the scan, small sides are broadcast, the
analytic jobs stay in the JVM (no Python evaluation), and lead rows are never gathered
into a single partition by a window."""

from __future__ import annotations

import pytest

from leadscope.plans import jobs

ANALYTIC = [
    "baseline_metrics",
    "driver_segment_report",
    "driver_comparison",
    "weekly_quality_stats",
    "weekly_trend_summary",
    "trend_by_segment",
    "optimization_scenarios",
    "leads_in_top_segments",
    "duplicate_vendor_ids",
    "lead_data_quality_profile",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_in_analytic_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.segment_stats_state(spark, f"{data_root}/sf0.001")
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "WidgetName" not in schema and "DebtLevel" not in schema


def test_top_lists_are_broadcast(spark, data_root):
    text = plan_text(jobs.leads_in_top_segments(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_filters_are_pushed_to_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    df = jobs.enriched_leads(spark, f"{data_root}/sf0.001").where(F.col("Partner") == "partner-0001")
    assert "PushedFilters: [IsNotNull(Partner), EqualTo(Partner,partner-0001)]" in plan_text(df)


def test_no_unpartitioned_window_over_lead_rows(spark, data_root):
    for name in ("weekly_quality_stats", "trend_by_segment", "driver_segment_report", "duplicate_vendor_ids"):
        text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        for block in text.split("Window ")[1:]:
            head = block.splitlines()[0]
            if "[]" in head.split("],")[-1]:
                assert "HashAggregate" in block or "SortAggregate" in block or "Scan ExistingRDD" in block
