"""Fair ranking and independent effects against direct calculations on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from helpers import lead, leads_df

from leadscope.operators.driver_effects import DRIVERS, independent_driver_effects
from leadscope.operators.enrich import enrich_leads
from leadscope.operators.fair_ranking import fair_segment_ranking


def segments_df(spark, partners: dict[str, tuple[int, int]]):
    """Leads of the given partners, each with its number of rows and of good rows."""
    rows = [(p, i < good) for p, (n, good) in partners.items() for i in range(n)]
    leads = [lead(i, Partner=p, CallStatus="Closed" if good else "No") for i, (p, good) in enumerate(rows)]
    return enrich_leads(leads_df(spark, leads + leads[:5]))


def likelihood(a: float, b: float, counts) -> float:
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(g + a, n - g + b) - beta(a, b) for n, g in counts)


def test_fair_rates_have_the_greatest_likelihood(spark):
    rng = random.Random(7)
    partners = {f"p{i}": (n := rng.choice([1, 2, 5, 30, 200]), sum(rng.random() < rate for _ in range(n)))
                for i in range(40) for rate in [rng.betavariate(2, 6)]}
    got = {r["Segment"]: r for r in fair_segment_ranking(segments_df(spark, partners)).where("Dimension = 'Partner'").collect()}
    assert {p: (r["Rows"], r["GoodLeads"]) for p, r in got.items()} == partners
    # a and b follow from the fair rates of two segments: f (n + a + b) = g + a.
    small, large = (next(r for r in got.values() if r["Rows"] == n) for n in (1, 200))
    f, n, g = (np.array([r[c] for r in (small, large)], float) for c in ("FairRate", "Rows", "GoodLeads"))
    f /= 100
    a, b = np.linalg.solve(np.column_stack([1 - f, -f]), f * n - g)
    best = likelihood(a, b, partners.values())
    for da, db in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.01, 1.01), (0.99, 0.99), (3, 3), (0.2, 0.2)):
        assert likelihood(a * da, b * db, partners.values()) < best
    for p, r in got.items():
        assert r["FairRate"] == pytest.approx(100 * (partners[p][1] + a) / (partners[p][0] + a + b), rel=1e-8)
        assert r["RawRate"] == pytest.approx(100 * partners[p][1] / partners[p][0])
    order = sorted(got, key=lambda p: (-got[p]["FairRate"], p))
    assert [got[p]["Position"] for p in order] == list(range(1, 41))


@pytest.mark.parametrize(
    ("partners", "expected"),
    [
        ({"a": (10, 5), "b": (10, 5), "c": (4, 2)}, {"a": 50, "b": 50, "c": 50}),  # no more different than by chance
        ({"a": (10, 10), "b": (10, 0)}, {"a": 100, "b": 0}),  # all good or all not
        ({"a": (1, 1), "b": (1, 0), "c": (1, 0), "d": (1, 0)}, {"a": 25, "b": 25, "c": 25, "d": 25}),  # single rows
        ({"a": (3, 0), "b": (9, 0)}, {"a": 0, "b": 0}),
    ],
)
def test_fair_rates_at_the_limits(spark, partners, expected):
    got = fair_segment_ranking(segments_df(spark, partners)).collect()
    assert {r["Segment"]: r["FairRate"] for r in got} == pytest.approx(expected)
    assert [r["Position"] for r in sorted(got, key=lambda r: r["Segment"])] == sorted(range(1, len(expected) + 1))


def test_no_leads_give_no_rows(spark):
    none = enrich_leads(leads_df(spark, []))
    assert fair_segment_ranking(none).collect() == [] and independent_driver_effects(none).collect() == []


def test_effects_are_at_the_least_penalised_loss(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        partner = rng.choice(["good", "bad", "", None])
        state = rng.choice("xy" if partner == "good" else "yz")
        odds = {"good": 1.0, "bad": -1.0}.get(partner, 0.0) + (0.8 if state == "x" else 0.0)
        status = "Closed" if rng.random() < 1 / (1 + math.exp(-odds)) else "No"
        rows.append(lead(i, Partner=partner, State=state, AddressScore=rng.choice([4.0, None]), CallStatus=status))
    got = independent_driver_effects(enrich_leads(leads_df(spark, rows + rows[:50]))).collect()
    effects = {(r["Driver"], r["Value"]): math.log(r["OddsRatio"]) for r in got}
    assert {d for d, _ in effects} == set(DRIVERS) and ("Partner", None) in effects and ("Partner", "") in effects
    assert ("AddressScore", "4.0") in effects and ("IsBranded", "0") in effects
    # At the minimum, each value's summed error equals its effect; the constant's summed error is zero.
    values = lambda r: [("Partner", r["Partner"]), ("State", r["State"]), ("AddressScore", None if r["AddressScore"] is None else "4.0")]
    fixed = sum(e for (d, _), e in effects.items() if d not in ("Partner", "State", "AddressScore"))
    scores = np.array([fixed + sum(effects[v] for v in values(r)) for r in rows])
    good = np.array([r["CallStatus"] == "Closed" for r in rows])
    low, high = -20.0, 20.0
    for _ in range(80):
        constant = (low + high) / 2
        low, high = (constant, high) if (1 / (1 + np.exp(-scores - constant))).sum() < good.sum() else (low, constant)
    errors = good - 1 / (1 + np.exp(-scores - constant))
    for value, effect in effects.items():
        if value[0] in ("Partner", "State", "AddressScore"):
            assert sum(e for e, r in zip(errors, rows) if value in values(r)) == pytest.approx(effect, abs=0.01)


def test_equal_outcomes_have_no_effects(spark):
    rows = [lead(i, Partner=f"p{i % 3}", CallStatus="Closed") for i in range(9)]
    assert {r["OddsRatio"] for r in independent_driver_effects(enrich_leads(leads_df(spark, rows))).collect()} == {1.0}
