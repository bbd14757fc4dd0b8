"""Segments, rankings and scenario gates against worked examples."""

from __future__ import annotations

import pytest
from helpers import lead, leads_df

from leadscope.operators import overview as ov
from leadscope.operators import scenarios as sc
from leadscope.operators import segments as sg
from leadscope.operators.enrich import enrich_leads


def enriched(spark, rows):
    return enrich_leads(leads_df(spark, rows))


def test_rates_use_ids_but_flags_use_all_rows(spark):
    rows = [lead(0, State="AA", CallStatus="Closed"), lead(1, State="AA", CallStatus="Closed"),
            lead(2, State="AA", CallStatus="Closed", VendorLeadID=None)]
    r = sg.segment_by_state(enriched(spark, rows), min_sample=1).collect()[0]
    assert (r["TotalLeads"], r["GoodLeads"], r["QualityRate"]) == (2, 3, 150.0)
    assert r["DeltaVsBaseline"] == pytest.approx(50.0)


def test_null_keys_stay_in_baseline_and_min_sample_is_inclusive(spark):
    rows = [lead(i, State="AA") for i in range(29)] + [lead(100 + i, State="BB", CallStatus="Closed") for i in range(30)]
    rows.append(lead(999, State=None, CallStatus="Closed"))
    leads = enriched(spark, rows)
    seg = sg.segment_by_state(leads).collect()
    assert [r["State"] for r in seg] == ["BB"]
    base = ov.baseline_metrics(leads).collect()[0]
    assert base["TotalLeads"] == 60 and base["GoodLeads"] == 31


def test_ties_go_to_the_smaller_key_and_bottom_lists_best_first(spark):
    rows = []
    for key, good in (("b", 3), ("a", 3), ("c", 2), ("d", 1)):
        rows += [lead(len(rows) + i, State=key, CallStatus="Closed" if i < good else "No") for i in range(10)]
    leads = enriched(spark, rows)
    seg = sg.segment_by_state(leads, min_sample=1).orderBy("Position").collect()
    assert [r["State"] for r in seg] == ["a", "b", "c", "d"]
    tb = sg.top_bottom(sg.segment_by_state(leads, min_sample=1), "State", 2).collect()
    bottom = sorted((r["Position"], r["State"]) for r in tb if r["Side"] == "bottom")
    assert bottom == [(3, "c"), (4, "d")]


def test_best_segments_has_no_minimum(spark):
    rows = [lead(0, Partner="solo", CallStatus="Closed")] + [lead(i, Partner="big", CallStatus="Closed" if i % 2 else "x") for i in range(1, 50)]
    best = {r["Dimension"]: r for r in ov.best_segments(enriched(spark, rows)).collect()}
    assert best["Partner"]["Segment"] == "solo" and best["Partner"]["Rate"] == 100.0
    assert "State" not in best


def test_empty_table(spark):
    leads = enriched(spark, [])
    b = ov.baseline_metrics(leads).collect()[0]
    assert (b["TotalLeads"], b["GoodLeads"], b["QualityRate"]) == (0, 0, None)
    q = ov.quality_breakdown(leads).collect()
    assert [r["Count"] for r in q] == [0, 0, 0] and all(r["Percentage"] is None for r in q)
    assert sg.driver_segment_report(leads).count() == 0
    f = sc.target_feasibility(leads).collect()[0]
    assert f["Scenarios"] == 0 and f["BestQuality"] is None and f["Achievable"] is False


def widget_rows(n_widgets: int, per: int = 50, good: int = 10):
    rows = []
    for w in range(n_widgets):
        for i in range(per):
            rows.append(lead(len(rows), WidgetName=f"w-1000{w}-A-1DC", CallStatus="Closed" if i < good + w else "No"))
    return rows


@pytest.mark.parametrize("n,expected", [(2, []), (3, [1]), (5, [1, 2])])
def test_top_widget_gates(spark, n, expected):
    scen = sc.optimization_scenarios(enriched(spark, widget_rows(n)))
    assert sorted(r["ScenarioOrder"] for r in scen.collect() if r["ScenarioOrder"] <= 2) == expected


def test_top3_pools_the_best_three(spark):
    scen = {r["ScenarioOrder"]: r for r in sc.optimization_scenarios(enriched(spark, widget_rows(5))).collect()}
    top3 = scen[1]
    assert top3["Leads"] == 150 and top3["ExpectedQuality"] == pytest.approx(100 * (14 + 13 + 12) / 150)
    assert top3["VolumeImpact"] == pytest.approx(60.0) and top3["MeetsTarget"]


@pytest.mark.parametrize("kept,present", [(100, False), (101, True)])
def test_widgets_and_states_row_gate(spark, kept, present):
    rows = [lead(i, State="AA", WidgetName="w-1-A-1DC", CallStatus="Closed" if i % 4 == 0 else "x") for i in range(kept)]
    scen = sc.optimization_scenarios(enriched(spark, rows), widget_min=1, state_min=1).collect()
    assert any(r["ScenarioOrder"] == 3 for r in scen) is present


@pytest.mark.parametrize("scored,high,present", [(100, 101, False), (101, 101, True), (150, 100, False)])
def test_score_filter_gates(spark, scored, high, present):
    rows = []
    for i in range(max(scored, high) + 20):
        addr = 2.0 if i < scored else None
        phone = 5.0 if i < high else 1.0
        rows.append(lead(i, AddressScore=addr, PhoneScore=phone, CallStatus="Closed"))
    scen = sc.optimization_scenarios(enriched(spark, rows)).collect()
    assert any(r["ScenarioOrder"] == 4 for r in scen) is present


def test_feasibility_compares_the_displayed_rate(spark):
    rows = [lead(i, AddressScore=5.0, CallStatus="Closed" if i < 2399 else "x") for i in range(25000)]
    leads = enriched(spark, rows)
    scen = sc.optimization_scenarios(leads).collect()
    assert len(scen) == 1 and scen[0]["ExpectedQuality"] == pytest.approx(9.596) and scen[0]["MeetsTarget"] is False
    f = sc.target_feasibility(leads).collect()[0]
    assert f["BestQuality"] == pytest.approx(9.6) and f["Achievable"] is True


def test_feasibility_falls_back_to_the_baseline(spark):
    rows = [lead(i, CallStatus="Closed" if i < 3 else "x") for i in range(10)]
    f = sc.target_feasibility(enriched(spark, rows)).collect()[0]
    assert f["Scenarios"] == 0 and f["BestQuality"] == pytest.approx(30.0) and f["Achievable"]


def test_revenue_projection(spark):
    r = sc.revenue_projection(enriched(spark, [lead(i) for i in range(101)])).collect()[0]
    assert (r["CurrentRevenue"], r["ProjectedLeads"], r["ProjectedRevenue"]) == (3030.0, 80, 2880.0)


def test_restriction_curve_never_loses_volume(spark):
    curve = sc.widget_restriction_curve(enriched(spark, widget_rows(6)), min_sample=1).orderBy("K").collect()
    assert [r["K"] for r in curve] == [1, 2, 3, 4, 5, 6]
    leads = [r["Leads"] for r in curve]
    assert leads == sorted(leads) and curve[-1]["VolumeImpact"] == pytest.approx(100.0)


def test_grouping_sets_equal_separate_groupings(spark, data_root):
    from leadscope.plans import jobs

    leads = jobs.enriched_leads(spark, f"{data_root}/sf0.001")
    report = sg.driver_segment_report(leads).where("Dimension = 'State'").drop("Dimension").collect()
    alone = sg.segment_by_state(leads).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, alone))


def test_good_bad_unknown_add_up(spark, data_root):
    from leadscope.plans import jobs

    leads = jobs.enriched_leads(spark, f"{data_root}/sf0.001")
    b = ov.baseline_metrics(leads).collect()[0]
    q = {r["Category"]: r["Count"] for r in ov.quality_breakdown(leads).collect()}
    assert sum(q.values()) == b["TotalLeads"] and b["ClosedLeads"] <= b["GoodLeads"]


def test_segments_at_the_target_count_and_zero_dimensions_stay(spark):
    rows = []
    # State AA sits exactly at 10 percent, BB just below it; no partner reaches 100 ids.
    for state, good in (("AA", 3), ("BB", 2)):
        rows += [lead(len(rows), State=state, Partner="p", CallStatus="Closed" if i < good else "No") for i in range(30)]
    leads = enriched(spark, rows)
    above = sg.segments_above_target(leads, target=10.0).collect()
    assert [(r["Dimension"], r["Segment"]) for r in above] == [("State", "AA")]
    counts = {r["Dimension"]: r["Segments"] for r in sg.count_segments_above_target(leads, target=10.0).collect()}
    assert counts == {"Widget": 0, "State": 1, "Partner": 0}


@pytest.mark.parametrize(
    "dimension,fn,key",
    [
        ("Widget", sg.segment_by_widget, "WidgetName_Clean"),
        ("FormPages", sg.segment_by_form_pages, "FormPages"),
        ("Partner", sg.segment_by_partner, "Partner"),
        ("DebtBracket", sg.segment_by_debt_bracket, "DebtBracket"),
        ("AddressScore", sg.segment_by_address_score, "AddressScore"),
        ("PhoneScore", sg.segment_by_phone_score, "PhoneScore"),
    ],
)
def test_report_dimensions_equal_separate_groupings(spark, data_root, dimension, fn, key):
    from pyspark.sql import functions as F

    from leadscope.plans import jobs

    leads = jobs.enriched_leads(spark, f"{data_root}/sf0.001")
    report = sg.driver_segment_report(leads).where(F.col("Dimension") == dimension).drop("Dimension").collect()
    alone = fn(leads).withColumn(key, F.col(key).cast("string")).collect()
    assert sorted(map(tuple, report)) == sorted(map(tuple, alone))
