"""Backtest of the optimization scenarios: what each promised at a month's start, and what it delivered.

The lead table is read once, into cells per file month, creation month, state and widget. What was
known at a month's start is the sum of the cells of earlier file months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators import scenarios as sc
from leadscope.operators.overview import DEFAULT_TARGET
from leadscope.operators.ranking import rate_order, with_position
from leadscope.operators.segments import SCENARIO_STATE_MIN, SCENARIO_WIDGET_MIN
from leadscope.session import materialize

COUNTS = ("Rows", "TotalLeads", "GoodLeads", "AddressScored", "HighScoreRows", "HighScoreGood")


def _sums(*columns: str) -> list[F.Column]:
    return [F.sum(c).alias(c) for c in columns]


def backtest_scenarios(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Per creation month and scenario found in the rows exported before it: promise and outcome.

    PromisedQuality is the scenario's expected rate over the rows known at the month's start. Leads and
    RealizedQuality take the rows created in the month, whenever they landed, that the same widgets and
    states, or the score rule, keep. MonthQuality is the rate of all the month's rows. HeldUp compares
    the unrounded outcome with the target, and is null where no row was kept. Months without a
    scenario give no row; repeated rows count.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    high = F.coalesce((F.col("AddressScore") >= sc.HIGH_SCORE) | (F.col("PhoneScore") >= sc.HIGH_SCORE), F.lit(False))
    cells = materialize(
        leads.groupBy(month("FileModified").alias("landed"), month("LeadCreated").alias("created"), "State", "WidgetName_Clean").agg(
            F.count("*").alias("Rows"),
            F.count("VendorLeadID").alias("TotalLeads"),
            F.sum("IsGood").alias("GoodLeads"),
            F.count("AddressScore").alias("AddressScored"),
            F.count_if(high).alias("HighScoreRows"),
            F.count_if(high & (F.col("IsGood") == 1)).alias("HighScoreGood"),
        )
    )
    # One row per calendar month, so small enough to send to every task.
    months = materialize(cells.where(F.col("created").isNotNull()).select(F.col("created").alias("month")).distinct())

    def known(*keys: str, counts: tuple[str, ...] = COUNTS) -> DataFrame:
        """Sums of what had landed by the start of each month, per ``keys``."""
        landed = cells.groupBy("landed", *keys).agg(*_sums(*counts))
        return landed.join(F.broadcast(months), F.col("landed") < F.col("month")).groupBy("month", *keys).agg(*_sums(*counts))

    def best(key: str, least: int, k: int) -> DataFrame:
        found = known(key, counts=("TotalLeads", "GoodLeads")).where(F.col(key).isNotNull() & (F.col("TotalLeads") >= least))
        rated = found.withColumn("rate", lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")))
        return materialize(with_position(rated, rate_order("rate", key), partition_by=["month"]).where(F.col("Position") <= k))

    widgets = best("WidgetName_Clean", SCENARIO_WIDGET_MIN, sc.TOP_WIDGETS)
    states = best("State", SCENARIO_STATE_MIN, sc.TOP_STATES)
    # At most 5 widgets and 10 states a month.
    of_widgets, of_states = F.broadcast(widgets.select("month", "WidgetName_Clean", "Position")), F.broadcast(states.select("month", "State"))
    in_month = cells.where(F.col("created").isNotNull()).withColumnRenamed("created", "month")
    by_widget = in_month.join(of_widgets, ["month", "WidgetName_Clean"])

    promise = lambda leads, good: [lf.rate_percent(F.col(good), F.col(leads)).alias("PromisedQuality")]
    outcome = lambda rows, good: [F.sum(rows).alias("Leads"), F.sum(good).alias("good")]
    parts = []
    for order, name, k in ((1, sc.TOP3_WIDGETS, 3), (2, sc.TOP5_WIDGETS, 5)):
        chosen = widgets.where(F.col("Position") <= k).groupBy("month").agg(F.count("*").alias("n"), *_sums("TotalLeads", "GoodLeads"))
        kept = by_widget.where(F.col("Position") <= k).groupBy("month").agg(*outcome("Rows", "GoodLeads"))
        parts.append((order, name, chosen.where(F.col("n") == k).select("month", *promise("TotalLeads", "GoodLeads")), kept))

    before = cells.join(of_widgets, "WidgetName_Clean").join(of_states, ["month", "State"]).where(F.col("landed") < F.col("month"))
    pairs = before.groupBy("month").agg(*_sums("Rows", "GoodLeads")).where(F.col("Rows") > sc.MIN_SCENARIO_ROWS)
    kept = by_widget.join(of_states, ["month", "State"]).groupBy("month").agg(*outcome("Rows", "GoodLeads"))
    parts.append((3, sc.WIDGETS_AND_STATES, pairs.select("month", *promise("Rows", "GoodLeads")), kept))

    scored = known().where((F.col("AddressScored") > sc.MIN_SCENARIO_ROWS) & (F.col("HighScoreRows") > sc.MIN_SCENARIO_ROWS))
    kept = in_month.groupBy("month").agg(*outcome("HighScoreRows", "HighScoreGood"))
    parts.append((4, sc.SCORE_FILTER, scored.select("month", *promise("HighScoreRows", "HighScoreGood")), kept))

    found = None
    for order, name, promised, kept in parts:
        part = promised.join(kept, "month", "left").withColumns({"ScenarioOrder": F.lit(order), "Scenario": F.lit(name)})
        found = part if found is None else found.unionByName(part)
    whole = in_month.groupBy("month").agg(lf.rate_percent(F.sum("GoodLeads"), F.sum("Rows")).alias("MonthQuality"))
    realized = lf.rate_percent(F.col("good"), F.col("Leads"))
    return found.join(whole, "month").select(
        lf.date_year(F.col("month")).alias("Year"),
        lf.date_month(F.col("month")).alias("Month"),
        "ScenarioOrder",
        "Scenario",
        "PromisedQuality",
        F.coalesce("Leads", F.lit(0)).cast("bigint").alias("Leads"),
        realized.alias("RealizedQuality"),
        "MonthQuality",
        (realized >= F.lit(float(target))).alias("HeldUp"),
    )
