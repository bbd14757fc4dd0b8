"""Alarms on partners whose lead quality drops well below their own usual level.

A cumulative sum collects the good leads that are missing against most of the usual rate. Single bad
days even out; a lasting drop adds up until the alarm opens, and is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.operators.hygiene import SHEET_ROW_KEY

#: A partner's usual rate comes from its first load days, until they hold this many rows.
USUAL_ROWS = 100
#: Missing good leads at which an alarm opens.
ALARM_AT = 5


def partner_days(sheet_rows: DataFrame) -> DataFrame:
    """Rows and good leads per Partner and LoadDay; ``sheet_rows`` holds each sheet row once."""
    return (
        sheet_rows.where(F.col("Partner").isNotNull())
        .groupBy("Partner", F.to_date("FileModified").alias("LoadDay"))
        .agg(F.count("*").alias("Rows"), F.sum("IsGood").alias("GoodLeads"))
    )


def quality_alarms(days: DataFrame) -> DataFrame:
    """One row per alarm from :func:`partner_days`: Partner, Opened, Closed and MissingGood.

    Each load day after those of the usual rate adds three quarters of the good leads that the rate
    promises, less the good leads it had; the sum never falls below zero. An alarm opens when the sum
    reaches ``ALARM_AT`` and closes on the next day with a sum of zero; Closed is null while it is open.
    MissingGood is the greatest sum. The sums are whole numbers: all are held times 4 x the usual rows.
    """
    by_day = Window.partitionBy("Partner").orderBy("LoadDay")
    whole = Window.partitionBy("Partner")
    so_far = days.withColumns({"_rows": F.sum("Rows").over(by_day), "_good": F.sum("GoodLeads").over(by_day)})
    # Both running sums never fall, so their least values from the limit on are those of the day that reaches it.
    usual = lambda c: F.min(F.when(F.col("_rows") >= USUAL_ROWS, F.col(c))).over(whole)
    later = so_far.withColumns({"_usual_rows": usual("_rows"), "_usual_good": usual("_good")}).where("_rows > _usual_rows")
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    missing = exact("_usual_good") * exact("Rows") * 3 - exact("_usual_rows") * exact("GoodLeads") * 4
    sums = later.withColumn("_path", F.sum(missing).over(by_day))
    sums = sums.withColumn("_sum", F.col("_path") - F.least(F.lit(0), F.min("_path").over(by_day)))
    # A day with a sum of zero ends one stretch and starts the next.
    stretches = (
        sums.withColumn("_stretch", F.count_if(F.col("_sum") == 0).over(by_day))
        .groupBy("Partner", "_stretch")
        .agg(
            F.min("LoadDay").alias("_start"),
            F.min(F.when(F.col("_sum") >= F.col("_usual_rows") * 4 * ALARM_AT, F.col("LoadDay"))).alias("Opened"),
            (F.max("_sum").cast("double") / (F.first("_usual_rows") * 4)).alias("MissingGood"),
        )
        .withColumn("Closed", F.lead("_start").over(Window.partitionBy("Partner").orderBy("_stretch")))
    )
    return stretches.where(F.col("Opened").isNotNull()).select("Partner", "Opened", "Closed", "MissingGood")


def partner_quality_alarms(leads: DataFrame) -> DataFrame:
    """The alarms of a whole table of enriched leads; copies of a sheet row count once."""
    return quality_alarms(partner_days(leads.select(*SHEET_ROW_KEY, "Partner", "IsGood").distinct()))
