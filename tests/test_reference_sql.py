"""Every job with reference SQL gives the same rows as the SQL, on the small tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from compare import diff

from leadscope.plans import jobs
from leadscope.plans.jobs_sql import oracle_queries

NAMES = sorted(oracle_queries())


def job(name):
    return getattr(jobs, name + "_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    assert diff(job(name)(spark, tables), oracle_queries()[name], tables) == []


ODD = ["lead_calendar_fields", "widget_parts", "debt_numeric_bracket", "driver_segment_report", "weekly_quality_stats",
       "optimization_scenarios", "upsert_latest_lead_status", "duplicate_vendor_ids", "lead_data_quality_profile",
       "repeated_lead_rows", "status_distribution", "best_segments", "validate_report_settings"]


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_odd(spark, data_root, name):
    tables = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    assert diff(job(name)(spark, tables), oracle_queries()[name], tables) == []
