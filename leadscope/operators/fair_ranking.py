"""Fair ranking of segments of every size: small segments are pulled towards the average.

A segment with 2 good leads of 5 is not better than one with 300 of 1,000. The good rates of a
dimension's segments are taken as draws from a beta distribution, whose two parameters a and b are
fitted to the counts by greatest likelihood (a beta-binomial model). A segment's fair rate is then
``(good + a) / (rows + a + b)``: the more the segments differ beyond chance, the less is pulled.

The likelihood needs the segments' counts only. They are pre-aggregated into a table of distinct
counts, and each step of the fit is one aggregation of that table to three rows a dimension.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.hygiene import SHEET_ROW_KEY, dealt_evenly
from leadscope.operators.ranking import with_position_by_range
from leadscope.session import materialize

DIMENSIONS = {"Widget": "WidgetName_Clean", "State": "State", "Partner": "Partner"}
#: The parts of a segment's likelihood: its good rows, its other rows and all its rows.
GOOD, OTHER, ALL = "good", "other", "all"
#: Sums over the first whole numbers are taken one by one up to here, then by their known expansions.
EXACT_TERMS = 16
#: Values of a + b at which the search starts.
STARTS = [10.0**e for e in np.arange(-4, 9.5, 0.5)]
MAX_STEPS = 200


def _rising_sums(c: Column, k: Column) -> list[Column]:
    """Sums over i from 0 to k - 1 of ln(c + i), 1 / (c + i) and 1 / (c + i)^2.

    The expansions of the gamma function's logarithm and its derivatives (Abramowitz and Stegun,
    Handbook of Mathematical Functions, 6.1.41, 6.3.18 and 6.4.12) give the terms from the 17th on.
    """
    first = F.sequence(F.lit(0), F.least(k, F.lit(EXACT_TERMS)).cast("int") - 1)
    head = lambda term: F.when(k > 0, F.aggregate(first, F.lit(0.0), lambda s, i: s + term(c + i))).otherwise(0.0)
    low, high = c + EXACT_TERMS, c + k
    grown = F.log1p((high - low) / low)
    series = lambda x, powers: sum((F.lit(f) / F.pow(x, F.lit(float(p))) for p, f in powers.items()), F.lit(0.0))
    between = lambda powers: series(high, powers) - series(low, powers)
    logs = (high - 0.5) * grown + (high - low) * (F.log(low) - 1) + between({1: 1 / 12, 3: -1 / 360, 5: 1 / 1260, 7: -1 / 1680})
    ones = grown + between({1: -1 / 2, 2: -1 / 12, 4: 1 / 120, 6: -1 / 252, 8: 1 / 240})
    squares = -between({1: 1.0, 2: 1 / 2, 3: 1 / 6, 5: -1 / 30, 7: 1 / 42, 9: -1 / 30})
    tail = lambda x: F.when(k > EXACT_TERMS, x).otherwise(0.0)
    return [head(F.log) + tail(logs), head(lambda x: 1 / x) + tail(ones), head(lambda x: 1 / (x * x)) + tail(squares)]


def _evaluate(counts: DataFrame, points: list[tuple[str, float, float]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, gradient and second derivatives at each (dimension, a, b), in one job."""
    spark = counts.sparkSession
    shifts = [(i, d, part, float(c)) for i, (d, a, b) in enumerate(points) for part, c in ((GOOD, a), (OTHER, b), (ALL, a + b))]
    # A few points for each of the three dimensions.
    at = spark.createDataFrame(shifts, "point int, Dimension string, part string, c double")
    sums = _rising_sums(F.col("c"), F.col("k"))
    rows = counts.join(F.broadcast(at), ["Dimension", "part"]).groupBy("point", "part").agg(*[F.sum(F.col("segments") * s) for s in sums])
    found = {(r[0], r[1]): r[2:] for r in rows.collect()}
    results = []
    for i in range(len(points)):
        (lg, g1, g2), (lo, o1, o2), (la, a1, a2) = (found[i, part] for part in (GOOD, OTHER, ALL))
        results.append((lg + lo - la, np.array([g1 - a1, o1 - a1]), np.array([[a2 - g2, a2], [a2, a2 - o2]])))
    return results


def _uphill(x: np.ndarray, gradient: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Newton's step in ln a and ln b, turned uphill where the likelihood is not concave."""
    slope = x * gradient
    values, vectors = np.linalg.eigh(np.outer(x, x) * second + np.diag(slope))
    step = vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-12))
    return step / max(1.0, np.abs(step).max() / 2)


def fit_beta(counts: DataFrame, rates: dict[str, float]) -> dict[str, tuple[float, float] | None]:
    """Each dimension's a and b of greatest likelihood; None where no finite a + b is best.

    ``rates`` holds the pooled good share of each dimension to fit, strictly between 0 and 1.
    """
    if not rates:
        return {}
    grid = [(d, p * s, (1 - p) * s) for d, p in rates.items() for s in STARTS]
    best: dict[str, tuple] = {}
    for (d, a, b), result in zip(grid, _evaluate(counts, grid)):
        if d not in best or result[0] > best[d][1][0]:
            best[d] = (np.array([a, b]), result)
    active = {d: _uphill(x, *result[1:]) for d, (x, result) in best.items()}
    for _ in range(MAX_STEPS):
        if not active:
            break
        tried = {d: best[d][0] * np.exp(step) for d, step in active.items()}
        for (d, x), result in zip(tried.items(), _evaluate(counts, [(d, *x) for d, x in tried.items()])):
            size = np.abs(active[d]).max()
            if result[0] >= best[d][1][0] - 1e-12 * abs(result[0]):
                best[d] = (x, result)
                active[d] = _uphill(x, *result[1:])
            else:
                active[d] = active[d] / 4
            if size < 1e-9 or x.sum() > 1e12:
                del active[d]
    return {d: tuple(x) if x.sum() < STARTS[-1] else None for d, (x, _) in best.items()}


def fair_segment_ranking(leads: DataFrame) -> DataFrame:
    """Per widget, state and partner, however small: Rows, GoodLeads, RawRate, FairRate and Position.

    Copies of a sheet row count once, and null segments are left out. Where the segments differ no
    more than chance explains, FairRate is the dimension's pooled rate; where every segment is all
    good or all not good, and both occur, it is the raw rate. An empty table gives no rows.
    """
    once = dealt_evenly(leads.select(*SHEET_ROW_KEY, "IsGood", *DIMENSIONS.values())).distinct()
    pairs = F.array(*[F.struct(F.lit(d).alias("Dimension"), F.col(c).alias("Segment")) for d, c in DIMENSIONS.items()])
    segments = materialize(
        once.select("IsGood", F.inline(pairs))
        .where(F.col("Segment").isNotNull())
        .groupBy("Dimension", "Segment")
        .agg(F.count("*").alias("Rows"), F.sum("IsGood").alias("GoodLeads"))
    )
    n, good = F.col("Rows"), F.col("GoodLeads")
    totals = {
        r["Dimension"]: r
        for r in segments.groupBy("Dimension")
        .agg(
            F.count("*").alias("segments"),
            F.sum("Rows").alias("rows"),
            F.sum("GoodLeads").alias("good"),
            F.max("Rows").alias("largest"),
            F.count_if((good > 0) & (good < n)).alias("mixed"),
        )
        .collect()
    }
    # One kind of row only, or single rows only: every prior of that mean fits alike.
    level = {d for d, t in totals.items() if t["good"] in (0, t["rows"]) or t["largest"] == 1}
    raw = {d for d, t in totals.items() if d not in level and not t["mixed"]}
    rates = {d: t["good"] / t["rows"] for d, t in totals.items() if d not in level | raw}
    parts = F.array(*[F.struct(F.lit(p).alias("part"), k.alias("k")) for p, k in ((GOOD, good), (OTHER, n - good), (ALL, n))])
    counts = materialize(segments.select("Dimension", F.inline(parts)).groupBy("Dimension", "part", "k").agg(F.count("*").alias("segments")))
    fitted = fit_beta(counts, rates)

    raw_rate, fair = lf.rate_percent(good, n), F.lit(None).cast("double")
    first = F.lit(0)
    before = 0
    for d in sorted(totals):
        here, prior = F.col("Dimension") == d, fitted.get(d)
        if d in raw:
            rate = raw_rate
        elif prior:
            rate = (good + prior[0]) / (n + math.fsum(prior)) * 100
        else:
            rate = F.lit(100.0 * totals[d]["good"] / totals[d]["rows"])
        fair, first = F.when(here, rate).otherwise(fair), F.when(here, before).otherwise(first)
        before += totals[d]["segments"]
    ranked = with_position_by_range(
        segments.withColumns({"RawRate": raw_rate, "FairRate": fair}), [F.col("Dimension"), F.col("FairRate").desc(), F.col("Segment")]
    )
    return ranked.select("Dimension", "Segment", "Rows", "GoodLeads", "RawRate", "FairRate", (F.col("Position") - first).cast("int").alias("Position"))
