"""Segment lift significance and cost per good lead against brute-force computations."""

from __future__ import annotations

import math

import pytest
from helpers import lead, leads_df

from leadscope.operators import segments as sg
from leadscope.operators.enrich import enrich_leads


def build(spark):
    rows = []
    plan = {"AA": (120, 30), "BB": (200, 14), "CC": (90, 9), None: (40, 8)}
    for state, (n, good) in plan.items():
        for i in range(n):
            rows.append(lead(len(rows), State=state, CallStatus="Closed" if i < good else "No",
                             VendorLeadID=None if i % 17 == 0 else f"L{len(rows)}"))
    return enrich_leads(leads_df(spark, rows)), plan


def test_lift_significance_matches_brute_force(spark):
    leads, plan = build(spark)
    dims = [sg.Dimension("State", "State", 30)]
    got = {r["Segment"]: r for r in sg.segment_lift_significance(leads, dims).collect()}
    n_all = sum(n for n, _ in plan.values())
    g_all = sum(g for _, g in plan.values())
    for state in ("AA", "BB", "CC"):
        n1, g1 = plan[state]
        n2, g2 = n_all - n1, g_all - g1
        p = (g1 + g2) / (n1 + n2)
        z = (g1 / n1 - g2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        r = got[state]
        assert r["Rows"] == n1 and r["GoodLeads"] == g1
        assert r["ZScore"] == pytest.approx(z, rel=1e-12)
        assert r["PValue"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-11)
        assert r["Significant"] == (math.erfc(abs(z) / math.sqrt(2)) < 0.05)


def test_cost_per_good_lead(spark):
    leads, plan = build(spark)
    rows = sg.partner_cost_per_good_lead(leads.withColumn("Partner", leads["State"]), min_sample=1).collect()
    by = {r["Partner"]: r for r in rows}
    for state in ("AA", "BB", "CC"):
        n, g = plan[state]
        assert by[state]["CostPerGoodLead"] == pytest.approx(n * 30.0 / g)
    order = [r["Partner"] for r in sorted(rows, key=lambda r: r["Position"])]
    assert order == sorted(by, key=lambda k: by[k]["CostPerGoodLead"])
