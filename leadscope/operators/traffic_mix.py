"""Which widgets to buy in which states, so that the closed rate reaches a target at the most volume.

A pair of widget and state above the target earns a surplus of closed leads, and one below it uses
surplus up. Buying in order of the closed rate until the surplus is gone is the best mix but for
the pair at which it ends. Where that pair matters, the pairs that could take its place are chosen
anew, all together.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.ranking import rate_order, with_running_sums_by_range
from leadscope.session import materialize

KEYS = ["WidgetName_Clean", "State"]
#: Share of the volume that rounding may lose, once in the choice and once in the proof that it is good.
TOLERANCE = 0.0004
#: Pairs that are chosen anew at first; four times as many each time that they do not suffice.
FIRST_CHOICE = 64


def choose_pairs(rows: list[int], costs: list[int], budget: int, step: int = 1) -> np.ndarray:
    """Marks the pairs with the most ``rows`` whose ``costs`` together stay within ``budget``.

    Of the choices so far, those that no other beats in both rows and budget left are carried on,
    one for each ``step`` of rows; so each pair loses less than ``step`` rows against the best choice.
    """
    held, left, origins = np.zeros(1, np.int64), np.array([budget], np.int64), []
    for n, cost in zip(rows, costs):
        fits = np.flatnonzero(left >= cost)
        held, left = np.concatenate([held, held[fits] + n]), np.concatenate([left, left[fits] - cost])
        origin, taken = np.concatenate([np.arange(len(held) - len(fits)), fits]), np.arange(len(held)) >= len(held) - len(fits)
        order = np.lexsort((-left, -held))
        best_before = np.concatenate([[-1], np.maximum.accumulate(left[order])[:-1]])
        order = order[left[order] > best_before]
        order = order[np.append(np.diff(held[order] // step) != 0, True)]
        held, left = held[order], left[order]
        origins.append((origin[order], taken[order]))
    chosen, at = np.zeros(len(rows), bool), int(held.argmax())
    for i in reversed(range(len(rows))):
        origin, taken = origins[i]
        chosen[i], at = taken[at], origin[at]
    return chosen


def best_traffic_mix(leads: DataFrame, target: float = 9.6, min_sample: int = 30) -> DataFrame:
    """Rows, closed leads and rate of every pair of widget and state, and whether to buy it.

    The bought pairs reach ``target`` together and hold at least 99.9 % of the most rows with which
    any set of pairs does. Pairs with a null or under ``min_sample`` rows are left out. Nothing is
    bought if no pair reaches the target.
    """
    wanted = Fraction(str(target))
    pairs = (
        leads.where(F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum("IsClosed"), F.lit(0)).cast("bigint").alias("ClosedLeads"))
        .where(F.col("Rows") >= min_sample)
        .withColumn("ClosedRate", lf.rate_percent(F.col("ClosedLeads"), F.col("Rows")))
        .withColumn("_surplus", F.lit(100 * wanted.denominator) * F.col("ClosedLeads") - F.lit(wanted.numerator) * F.col("Rows"))
    )
    pairs = materialize(with_running_sums_by_range(pairs, rate_order("ClosedRate", KEYS), {"_left": "_surplus"}))
    fits = F.col("_left") >= 0
    end = F.max_by(F.struct("Rows", "_surplus"), F.when(~fits, F.col("_left")))
    found = pairs.agg(F.sum(F.when(fits, F.col("Rows"))).alias("rows"), F.sum(F.when(fits, F.col("_surplus"))).alias("left"), end.alias("end")).first()
    result = [*KEYS, "Rows", "ClosedLeads", "ClosedRate"]
    if not found["rows"] or found["end"] is None:
        return pairs.select(*result, fits.alias("Buy"))

    rows_per_surplus = found["end"]["Rows"] / -found["end"]["_surplus"]
    most = found["rows"] + found["left"] * rows_per_surplus  # no set holds more, even with a part of a pair
    if found["rows"] >= (1 - TOLERANCE) * most:
        return pairs.select(*result, fits.alias("Buy"))
    # A set that differs from the order in a pair loses this many rows against ``most``.
    loss = F.abs(F.col("Rows") + F.col("_surplus") * F.lit(rows_per_surplus))
    open_pairs = pairs.where((F.col("_surplus") < 0) & (loss <= most - found["rows"] + 1)).select(*KEYS, "Rows", "_surplus", fits.alias("fits")).orderBy(loss, *KEYS)
    size = FIRST_CHOICE
    while True:
        choice = open_pairs.limit(size).collect()
        rows, costs = [r["Rows"] for r in choice], [-r["_surplus"] for r in choice]
        budget = found["left"] + sum(cost for cost, r in zip(costs, choice) if r["fits"])
        bought = choose_pairs(rows, costs, budget, max(1, int(TOLERANCE * found["rows"] / len(choice))))
        held = found["rows"] + sum(n * (int(b) - int(r["fits"])) for n, b, r in zip(rows, bought, choice))
        if len(choice) < size or held >= (1 - TOLERANCE) * most:
            break
        size *= 4
    anew = leads.sparkSession.createDataFrame([(*(r[k] for k in KEYS), bool(b)) for r, b in zip(choice, bought)], "WidgetName_Clean string, State string, _anew boolean")
    return pairs.join(F.broadcast(anew), KEYS, "left").select(*result, F.coalesce("_anew", fits).alias("Buy"))
