"""Properties that hold for any lead table, checked on generated tables."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lead, leads_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadscope.operators import overview as ov
from leadscope.operators import segments as sg
from leadscope.operators.enrich import enrich_leads

STATUSES = ["Closed", "EP Sent", "EP Received", "EP Confirmed", "Unable to Contact", "closed", "Other", None]
STATES = ["AA", "BB", "cc", "N/A", None]

row = st.fixed_dictionaries(
    {
        "CallStatus": st.sampled_from(STATUSES),
        "State": st.sampled_from(STATES),
        "VendorLeadID": st.sampled_from(["a", "b", "c ", None]),
        "day": st.integers(min_value=0, max_value=120),
        "copies": st.integers(min_value=1, max_value=2),
    }
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def table(spark, rows):
    out = []
    for i, r in enumerate(rows):
        created = dt.datetime(2024, 1, 1) + dt.timedelta(days=r["day"])
        for _ in range(r["copies"]):
            out.append(lead(i, CallStatus=r["CallStatus"], State=r["State"], VendorLeadID=r["VendorLeadID"], LeadCreated=created))
    return enrich_leads(leads_df(spark, out))


@SETTINGS
@given(st.lists(row, min_size=0, max_size=40))
def test_breakdown_adds_up_and_closed_within_good(spark, rows):
    leads = table(spark, rows)
    b = ov.baseline_metrics(leads).collect()[0]
    parts = {r["Category"]: r["Count"] for r in ov.quality_breakdown(leads).collect()}
    assert sum(parts.values()) == b["TotalLeads"] == sum(r["copies"] for r in rows)
    assert b["ClosedLeads"] <= b["GoodLeads"]
    assert b["GoodLeads"] + b["BadLeads"] <= b["TotalLeads"]


@SETTINGS
@given(st.lists(row, min_size=1, max_size=40))
def test_repartitioning_changes_nothing(spark, rows):
    leads = table(spark, rows)
    a = sorted(map(tuple, sg.segment_by_state(leads, min_sample=1).collect()))
    b = sorted(map(tuple, sg.segment_by_state(leads.repartition(5), min_sample=1).collect()))
    assert a == b
