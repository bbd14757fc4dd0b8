"""Status periods, restated weeks, change drivers, recommendations, form test and label spellings."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from helpers import lead, leads_df
from pyspark.sql import functions as F
from leadscope.operators import actions, history, labels, ranking
from leadscope.operators.enrich import enrich_leads


def day(month: int, of: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, of)


def test_status_periods(spark):
    seen = [(1, "New"), (2, "New"), (3, "Closed"), (4, None), (5, "New")]
    rows = [lead(i, VendorLeadID="A", FileModified=day(m), CallStatus=s) for i, (m, s) in enumerate(seen)]
    rows += [lead(9, VendorLeadID="A", FileModified=day(3), CallStatus="closed"), lead(10, VendorLeadID=None)]
    random.Random(1).shuffle(rows)
    got = sorted(tuple(r)[1:] for r in history.lead_status_history(leads_df(spark, rows + rows)).collect())
    assert got == [
        (1, "New", day(1), day(3)),
        (2, "closed", day(3), day(4)),
        (3, "Unknown", day(4), day(5)),
        (4, "New", day(5), None),
    ]


def test_weeks_as_known_match_brute_force(spark):
    rng = random.Random(7)
    weeks = [dt.datetime(2024, 1, 9), dt.datetime(2024, 2, 6), None]
    rows = [
        lead(i, VendorLeadID=rng.choice("ABCDEFG"), FileModified=day(rng.randint(1, 6), rng.randint(1, 28)),
             LeadCreated=rng.choice(weeks), CallStatus=rng.choice(["Closed", "No"]))
        for i in range(40)
    ]
    months = {r["FileModified"].month for r in rows}
    last = max(months) + 1
    want = {}
    for month in range(min(months) + 1, last + 1):
        latest = {}
        for r in sorted((r for r in rows if r["FileModified"] < day(month)), key=lambda r: (r["FileModified"], r["SourceRow"])):
            latest[r["VendorLeadID"]] = r
        for r in latest.values():
            if r["LeadCreated"]:
                cell = want.setdefault((day(month).date(), r["LeadCreated"].strftime("%Y-W%U")), [0, 0])
                cell[0] += 1
                cell[1] += r["CallStatus"] == "Closed"
    got = {(r["AsOf"], r["YearWeek"]): r for r in history.weekly_quality_as_known(leads_df(spark, rows + rows[:9])).collect()}
    assert {k: [r["Leads"], r["GoodLeads"]] for k, r in got.items()} == want
    for (_, week), r in got.items():
        final = want.get((day(last).date(), week))
        assert r["FinalRate"] == (pytest.approx(100 * final[1] / final[0]) if final else None)


def test_effects_add_up_to_the_change(spark):
    rng = random.Random(3)
    rows = [
        lead(i, LeadCreated=day(rng.choice([1, 2, 5]), 3), State=rng.choice(["AA", "BB", None]), Partner=rng.choice(["p", "q"]),
             CallStatus=rng.choice(["Closed", "No", "No"]))
        for i in range(200)
    ]
    rows.append(lead(500, LeadCreated=day(5, 3), State="CC", CallStatus="Closed"))
    rate = {}
    for month in (1, 2, 5):
        good = [r["CallStatus"] == "Closed" for r in rows if r["LeadCreated"].month == month]
        rate[month] = 100 * sum(good) / len(good)
    got = history.quality_change_drivers(enrich_leads(leads_df(spark, rows))).collect()
    assert {r["Month"] for r in got} == {2, 5}
    for month, before in ((2, 1), (5, 2)):
        for dimension in ("Widget", "State", "Partner"):
            parts = [r["MixEffect"] + r["RateEffect"] for r in got if (r["Month"], r["Dimension"]) == (month, dimension)]
            assert sum(parts) == pytest.approx(rate[month] - rate[before])


def test_form_test_on_one_stratum(spark):
    rows = []
    for form, n, good in (("1DC", 50, 20), ("2DC", 70, 14)):
        rows += [lead(len(rows) + i, WidgetName=f"w-1-Offer-{form}", CallStatus="Closed" if i < good else "No") for i in range(n)]
    rows.append(lead(900, WidgetName="w-1-Offer-1DC", State="ZZ"))  # a stratum with one form only
    got = actions.form_pages_ab_test(enrich_leads(leads_df(spark, rows + rows[:5]))).first()
    assert tuple(got)[:5] == (1, 50, 20, 70, 14)
    z = (20 - 50 * 34 / 120) / math.sqrt(50 * 70 * 34 * 86 / (120 * 120 * 119))
    assert got["RawDifference"] == pytest.approx(20) and got["AdjustedDifference"] == pytest.approx(20)
    assert got["ZScore"] == pytest.approx(z) and got["PValue"] == pytest.approx(math.erfc(z / math.sqrt(2)))
    none = actions.form_pages_ab_test(enrich_leads(leads_df(spark, rows[:3]))).first()
    assert tuple(none) == (0, 0, 0, 0, 0, None, None, None, None, False)


def test_actions_per_setting(spark):
    rows = []
    for w in range(12):  # widget w has w good leads of 12, the last one only 6 leads
        rows += [lead(100 * w + i, WidgetName=f"w-{w:02}", CallStatus="Closed" if i < w else "No") for i in range(6 if w == 11 else 12)]
    columns = "setting_id long, label string, target_rate double, min_sample int, widget_min_sample int, state_min_sample int, partner_min_sample int, current_cpl double, new_cpl double, volume_retention double"
    settings = [(1, "a", 50.0, 30, 10, 30, 100, 30.0, 36.0, 0.8), (2, "b", 10.0, 30, 1, 30, 100, 30.0, 36.0, None), (3, "c", None, 30, 1, 1, 1, 1.0, 1.0, None)]
    got = actions.traffic_actions_by_settings(enrich_leads(leads_df(spark, rows)), spark.createDataFrame(settings, columns)).collect()
    by = {(r["setting_id"], r["Segment"]): r for r in got}
    assert len(by) == 11 + 12
    assert [by[1, f"w-{w:02}"]["Action"] for w in range(11)] == ["pause"] * 2 + ["keep"] * 4 + ["focus"] * 5
    assert [by[2, f"w-{w:02}"]["Action"] for w in range(12)] == ["pause"] * 3 + ["keep"] * 4 + ["focus"] * 5
    assert by[1, "w-06"]["GapToTarget"] == pytest.approx(0) and by[1, "w-06"]["Position"] == 5


def test_label_spellings(spark):
    partners = ["Ab-c", "Ab-c", "ab–C ", "AB -c", "  x  y", "X y", None, "alone"]
    rows = leads_df(spark, [lead(i, Partner=p) for i, p in enumerate(partners)])
    variants = labels.label_variants(rows)
    assert {tuple(r) for r in variants.collect()} == {
        ("Partner", "Ab-c", "Ab-c", 2), ("Partner", "ab–C ", "Ab-c", 1), ("Partner", "  x  y", "  x  y", 1), ("Partner", "X y", "  x  y", 1),
    }
    merged = labels.with_canonical_labels(rows, variants)
    assert merged.columns == rows.columns and merged.count() == len(partners)
    again = labels.label_variants(merged)
    assert again.isEmpty()
    assert merged.drop("Partner").exceptAll(rows.drop("Partner")).isEmpty()


def test_time_to_sale_equals_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        created = dt.datetime(2024, 1, 1 + i % 20, i % 24) if i % 17 else None
        for f in range(rng.randint(1, 4)):
            seen = dt.datetime(2024, 1, 10) + dt.timedelta(days=rng.randint(0, 60))
            status = rng.choice(["Closed", "No", None, "EP Sent"])
            rows.append(lead(len(rows), VendorLeadID=f"L{i}", SourceFile=f"f{f}", FileModified=seen, LeadCreated=created, Partner=rng.choice(["p", "q", None]), CallStatus=status))
    leads = []
    for i in range(400):
        own = [r for r in rows if r["VendorLeadID"] == f"L{i}"]
        last = max(own, key=lambda r: (r["FileModified"], r["SourceFile"], r["SourceRow"]))
        closed = [r["FileModified"] for r in own if r["CallStatus"] == "Closed"]
        if last["Partner"] and last["LeadCreated"]:
            leads.append((last["Partner"], max(0, (min(closed or [last["FileModified"]]) - last["LeadCreated"]).days), bool(closed)))
    expected = {}
    for partner in "pq":
        share = 1.0
        for day in sorted({age for p, age, sold in leads if p == partner and sold}):
            at_risk = sum(p == partner and age >= day for p, age, _ in leads)
            sold = sum(p == partner and age == day and s for p, age, s in leads)
            share *= 1 - sold / at_risk
            expected[partner, day] = (at_risk, sold, pytest.approx(share))
    rows.append(lead(9999, VendorLeadID=None, CallStatus="Closed", Partner="p"))
    got = history.time_to_sale_by_partner(leads_df(spark, rows + rows[:50])).collect()
    assert {(r["Partner"], r["Day"]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_positions_by_range_equal_those_of_one_window(spark):
    rows = [(i * 7919 % 1000 // 10, i) for i in range(3000)] + [(None, -1)]
    table = spark.createDataFrame(rows, "rate int, key int").repartition(5)
    order = ranking.rate_order("rate", "key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ranking.with_position_by_range(table, order)
        assert found.select(F.spark_partition_id()).distinct().count() > 3
        assert found.exceptAll(ranking.with_position(table, order)).isEmpty() and found.count() == len(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranking.with_position_by_range(table.limit(0), order).isEmpty()
