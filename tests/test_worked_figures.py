"""Overview figures of five leads, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lead, leads_df

from leadscope.operators import overview, segments
from leadscope.operators.enrich import enrich_leads


@pytest.fixture(scope="module")
def leads(spark):
    seen = [("Closed", "Web"), ("EP Sent", "Web"), ("No", "Web"), (None, "Call Center"), ("No", None)]
    rows = [lead(i, CallStatus=s, PublisherCampaignName=p, LeadCreated=dt.datetime(2024, 3, 1 + i, 12)) for i, (s, p) in enumerate(seen)]
    return enrich_leads(leads_df(spark, rows))


def test_gap_to_target(leads):
    # Two of five are good (40 %), one is closed (20 %), against 9.6 %.
    assert tuple(overview.target_gap(leads).first()) == pytest.approx((9.6, 30.4, 10.4, -10.4))


def test_status_counts(leads):
    found = sorted(tuple(r) for r in overview.status_distribution(leads).collect())
    assert found == [("Closed", 1, 2), ("EP Sent", 1, 3), ("No", 2, 1), ("Unknown", 1, 4)]


def test_date_range(leads):
    assert tuple(overview.lead_date_range(leads).first()) == (dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 5, 12), 4)


def test_campaigns(leads):
    found = {r[0]: tuple(r)[1:] for r in segments.campaign_quality(leads).collect()}
    assert found == {"Web": (3, 2, pytest.approx(200 / 3)), "Call Center": (1, 0, 0.0)}


def test_year_and_month(leads):
    assert {tuple(r) for r in leads.select("Year", "Month").collect()} == {(2024, 3)}
