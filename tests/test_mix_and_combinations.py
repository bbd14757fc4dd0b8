"""The best traffic mix and unusual combinations against exhaustive searches of small tables."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from leadscope.operators import combinations, traffic_mix

PAIRS = "WidgetName_Clean string, State string, IsClosed int"


def most_rows(pairs: list[tuple[int, int]], target: int) -> int:
    sets = (s for k in range(len(pairs) + 1) for s in itertools.combinations(pairs, k))
    return max(sum(n for n, _ in s) for s in sets if 100 * sum(c for _, c in s) >= target * sum(n for n, _ in s))


def test_choice_equals_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(200):
        rows, costs = ([rng.randint(1, 60) for _ in range(rng.randint(1, 9))] for _ in range(2))
        rows, budget = (rows * 9)[: len(costs)], rng.randint(0, 150)
        best = max(sum(n for n, b in zip(rows, s) if b) for s in itertools.product([0, 1], repeat=len(rows)) if sum(c for c, b in zip(costs, s) if b) <= budget)
        chosen = traffic_mix.choose_pairs(rows, costs, budget)
        assert sum(n for n, b in zip(rows, chosen) if b) == best and sum(c for c, b in zip(costs, chosen) if b) <= budget


@pytest.mark.parametrize("seed", range(4))
def test_mix_keeps_as_many_rows_as_any_set(spark, seed):
    rng = random.Random(seed)
    pairs = {(w, s): (n := rng.randint(5, 60), rng.randint(0, n // 4)) for w in "abcd" for s in "xyz"}
    rows = [(w, s, int(i < c)) for (w, s), (n, c) in pairs.items() for i in range(n)] + [(None, "x", 1), ("a", None, 1), ("e", "x", 1)]
    got = traffic_mix.best_traffic_mix(spark.createDataFrame(rows, PAIRS), 10, 5).collect()
    assert {(r[0], r[1]): (r["Rows"], r["ClosedLeads"]) for r in got} == pairs
    bought = [(r["Rows"], r["ClosedLeads"]) for r in got if r["Buy"]]
    assert 100 * sum(c for _, c in bought) >= 10 * sum(n for n, _ in bought)
    assert sum(n for n, _ in bought) == most_rows(list(pairs.values()), 10)


def test_nothing_is_bought_below_the_target(spark):
    rows = [("a", "x", 0)] * 40
    assert [r["Buy"] for r in traffic_mix.best_traffic_mix(spark.createDataFrame(rows, PAIRS)).collect()] == [False]
    assert traffic_mix.best_traffic_mix(spark.createDataFrame([], PAIRS)).collect() == []


def test_unusual_combinations_equal_an_exhaustive_search(spark):
    rng = random.Random(5)
    values = [["a", "b", None], ["1", "2"], ["p", "q", "r"], ["x", "y"], ["low"], [1.0, 2.0, None], [5.0], [0, 1], [0]]
    rows = [tuple(rng.choice(v) for v in values) for _ in range(600)]
    rows = [(*r, int(rng.random() < (0.6 if r[0] == "a" and r[3] == "x" else 0.05 if r[2] == "p" and r[7] else 0.3))) for r in rows]
    n, good, expected = len(rows), sum(r[-1] for r in rows), {}
    for size in range(1, 10):
        groups = defaultdict(list)
        for places in itertools.combinations(range(9), size):
            for r in rows:
                if all(r[i] is not None for i in places):
                    groups[tuple(r[i] if i in places else None for i in range(9))].append(r[-1])
        unusual = {k: (len(g), sum(g)) for k, g in groups.items() if len(g) >= 20 and (2 * sum(g) * n >= 3 * good * len(g) or 2 * sum(g) * n <= good * len(g))}
        smaller = list(expected)
        expected |= {k: v for k, v in unusual.items() if not any(all(x is None or x == y for x, y in zip(s, k)) for s in smaller)}
    types = ["string"] * 5 + ["double"] * 2 + ["int"] * 2
    leads = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip([*combinations.COLUMNS, "IsGood"], [*types, "int"])))
    got = combinations.unusual_quality_combinations(leads, min_rows=20).collect()
    assert len(expected) > 3 and {tuple(r[:9]): (r["Rows"], round(r["Rows"] * r["GoodRate"] / 100)) for r in got} == expected and len(got) == len(expected)
    assert all(abs(r["Lift"] - r["GoodRate"] * n / good / 100) < 1e-9 for r in got)
    assert combinations.unusual_quality_combinations(leads.where("IsGood = 0")).collect() == []
    assert combinations.unusual_quality_combinations(leads.limit(0)).collect() == []


def test_leads_that_differ_in_rare_values_only_are_searched_as_one(spark):
    types = dict(zip(combinations.COLUMNS, ["string"] * 5 + ["double"] * 2 + ["int"] * 2))
    leads = spark.range(300).selectExpr("'w' AS WidgetName_Clean", "'1' AS FormPages", "concat('p', id) AS Partner", "if(id % 3 = 0, 'x', 'y') AS State",
                                        "'low' AS DebtBracket", "1D AS AddressScore", "2D AS PhoneScore", "0 AS IsCallCenter", "1 AS IsBranded", "int(id % 2) AS IsGood")
    frequent = [{"State": "x", "Number": 2}, {"State": "y", "Number": 3}, {"AddressScore": 1.0, "Number": 1}]
    values = spark.createDataFrame([tuple(v.get(c) for c in [*types, "Number"]) for v in frequent], ", ".join(f"{c} {t}" for c, t in (types | {"Number": "int"}).items()))
    assert sorted(map(tuple, combinations._numbered_leads(leads, values).collect())) == [([1, 2], 100, 50), ([1, 3], 200, 100)]
