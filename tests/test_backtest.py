"""Promises and outcomes of the scenarios against a month-by-month calculation over the rows known at the time."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from helpers import lead, leads_df

from leadscope.operators.backtest import backtest_scenarios
from leadscope.operators.enrich import enrich_leads


def made_up_leads() -> list[dict]:
    """Five months of leads; some land months after they were created."""
    rng, rows = random.Random(4), []
    for i in range(3000):
        created = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 150))
        widget = rng.randint(1, 8)
        rows.append(lead(i, LeadCreated=created if i % 50 else None, FileModified=created + dt.timedelta(days=rng.choice([1, 3, 40])),
                         WidgetName=f"w-{widget}-A-1DC", State=rng.choice(["CA", "NY", "TX", None]), VendorLeadID=f"L{i}" if i % 9 else None,
                         AddressScore=rng.choice([None, 1.0, 4.0, 5.0]), CallStatus="Closed" if rng.random() < widget / 40 else "No"))
    return rows


def best(rows: list[dict], key: str, least: int, k: int) -> list[str]:
    """The k values of ``key`` with the highest good rate among those with enough ids."""
    ids, good = Counter(), Counter()
    for r in rows:
        ids[r[key]] += r["VendorLeadID"] is not None
        good[r[key]] += r["CallStatus"] == "Closed"
    return sorted((v for v in ids if v and ids[v] >= least), key=lambda v: (-good[v] / ids[v], v))[:k]


def good_rate(rows: list[dict], of_ids: bool = False) -> float:
    return 100 * sum(r["CallStatus"] == "Closed" for r in rows) / sum(r["VendorLeadID"] is not None or not of_ids for r in rows)


def test_backtest_equals_a_month_by_month_calculation(spark):
    rows = made_up_leads()
    got = {(r["Month"], r["ScenarioOrder"]): r for r in backtest_scenarios(enrich_leads(leads_df(spark, rows))).collect()}
    expected = set()
    for month in range(1, 6):
        known = [r for r in rows if r["FileModified"] < dt.datetime(2024, month, 1)]
        created = [r for r in rows if r["LeadCreated"] and r["LeadCreated"].month == month]
        widgets, states = best(known, "WidgetName", 50, 5), best(known, "State", 30, 10)
        rules = {
            1: (len(widgets) >= 3, lambda r: r["WidgetName"] in widgets[:3]),
            2: (len(widgets) >= 5, lambda r: r["WidgetName"] in widgets),
            3: (True, lambda r: r["WidgetName"] in widgets and r["State"] in states),
            4: (sum(r["AddressScore"] is not None for r in known) > 100, lambda r: (r["AddressScore"] or 0) >= 4),
        }
        for order, (possible, keeps) in rules.items():
            promised, kept = [r for r in known if keeps(r)], [r for r in created if keeps(r)]
            if possible and (order < 3 or len(promised) > 100):
                expected.add((month, order))
                row = got[month, order]
                assert (row["Year"], row["Leads"], row["HeldUp"]) == (2024, len(kept), good_rate(kept) >= 9.6)
                figures = (row["PromisedQuality"], row["RealizedQuality"], row["MonthQuality"])
                assert figures == pytest.approx((good_rate(promised, of_ids=order < 3), good_rate(kept), good_rate(created)))
    assert set(got) == expected and len(expected) > 12


def test_without_known_rows_there_is_no_promise(spark):
    assert backtest_scenarios(enrich_leads(leads_df(spark, made_up_leads()[:20]))).collect() == []
    assert backtest_scenarios(enrich_leads(leads_df(spark, []))).collect() == []
