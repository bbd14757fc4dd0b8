"""What to do about traffic: recommendations per parameter set, and a fair test of the form length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.functions.stats import SIGNIFICANCE_LEVEL, normal_two_sided_p
from leadscope.operators.hygiene import SHEET_ROW_KEY
from leadscope.operators.ranking import rate_order, with_position
from leadscope.operators.segments import Dimension, multi_segment_stats
from leadscope.sources.settings import validate_report_settings

FOCUS_WIDGETS = 5
FOCUS_STATES = 10
#: One in so many widgets, the worst ones, is to be paused.
PAUSE_ONE_IN = 4


def traffic_actions_by_settings(leads: DataFrame, settings: DataFrame) -> DataFrame:
    """For every valid parameter set, the widgets and states to focus on, keep or pause.

    Rankings depend on the minimum sample alone, so each distinct minimum is ranked once.
    """
    valid = validate_report_settings(settings).where("Valid").select("setting_id")
    minimum = lambda name, column: F.struct(F.lit(name).alias("Dimension"), F.col(column).cast("long").alias("_min"))
    wanted = settings.join(valid, "setting_id", "left_semi").select(
        "setting_id", "target_rate", F.inline(F.array(minimum("Widget", "widget_min_sample"), minimum("State", "state_min_sample")))
    )
    segments = multi_segment_stats(leads, [Dimension("Widget", "WidgetName_Clean", 1), Dimension("State", "State", 1)])
    segments = segments.select("Dimension", "Segment", "TotalLeads", "QualityRate")
    eligible = segments.join(wanted.select("Dimension", "_min").distinct(), "Dimension").where("TotalLeads >= _min")
    ranked = with_position(eligible, rate_order("QualityRate", "Segment"), partition_by=["Dimension", "_min"])
    ranked = ranked.withColumn("_n", F.count("*").over(Window.partitionBy("Dimension", "_min")))
    is_widget = F.col("Dimension") == "Widget"
    focus = F.col("Position") <= F.when(is_widget, FOCUS_WIDGETS).otherwise(FOCUS_STATES)
    pause = is_widget & (F.col("Position") > F.col("_n") - F.floor(F.col("_n") / PAUSE_ONE_IN))
    return ranked.join(wanted, ["Dimension", "_min"]).select(
        "setting_id",
        "Dimension",
        "Segment",
        "TotalLeads",
        "QualityRate",
        "Position",
        (F.col("QualityRate") - F.col("target_rate")).alias("GapToTarget"),
        F.when(focus, "focus").when(pause, "pause").otherwise("keep").alias("Action"),
    )


def form_pages_ab_test(leads: DataFrame) -> DataFrame:
    """Do one-page forms bring better leads than two-page forms at equal partner and state?

    A Cochran-Mantel-Haenszel test over strata of partner and state that have both forms. Copies
    of a sheet row count once.
    """
    rows = leads.where(F.col("FormPages").isin("1DC", "2DC")).select(*SHEET_ROW_KEY, "Partner", "State", "FormPages", "IsGood").distinct()
    one, good = F.col("FormPages") == "1DC", F.col("IsGood") == 1
    strata = (
        rows.groupBy("Partner", "State")
        .agg(F.count_if(one).alias("n1"), F.count_if(~one).alias("n2"), F.count_if(one & good).alias("g1"), F.count_if(~one & good).alias("g2"))
        .where("n1 > 0 AND n2 > 0")
    )
    n1, n2, g1, g2 = (F.col(c).cast("double") for c in ("n1", "n2", "g1", "g2"))
    n, g = n1 + n2, g1 + g2
    weight = n1 * n2 / n
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    sums = strata.agg(
        F.count("*").alias("Strata"),
        *[count(c) for c in ("n1", "g1", "n2", "g2")],
        F.sum(weight * 100 * (g1 / n1 - g2 / n2)).alias("difference"),
        F.sum(weight).alias("weight"),
        F.sum(g1 - n1 * g / n).alias("excess"),
        F.sum(n1 * n2 * g * (n - g) / (n * n * (n - 1))).alias("variance"),
    )
    z = F.try_divide(F.col("excess"), F.sqrt("variance"))
    return sums.select(
        "Strata",
        F.col("n1").alias("Rows1"),
        F.col("g1").alias("Good1"),
        F.col("n2").alias("Rows2"),
        F.col("g2").alias("Good2"),
        (100 * (F.try_divide("g1", "n1") - F.try_divide("g2", "n2"))).alias("RawDifference"),
        F.try_divide("difference", "weight").alias("AdjustedDifference"),
        z.alias("ZScore"),
        normal_two_sided_p(z).alias("PValue"),
        F.coalesce(normal_two_sided_p(z) < SIGNIFICANCE_LEVEL, F.lit(False)).alias("Significant"),
    )
