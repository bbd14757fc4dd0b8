"""How leads and their quality changed: status periods, restated weeks, and what moved the rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.hygiene import SHEET_ROW_KEY, dealt_evenly
from leadscope.session import materialize


def lead_status_history(rows: DataFrame) -> DataFrame:
    """Each vendor id's call statuses as periods without gaps: Period, CallStatus, ValidFrom, ValidTo.

    Of an id's rows with one file time the last counts, by file and sheet row. Successive equal
    statuses form one period; ValidTo is null for the current one. Repeated rows and the order of
    loading change nothing. Rows without an id are left out.
    """
    status = lf.fill_status(F.col("CallStatus"))
    exports = (
        dealt_evenly(rows.select(*SHEET_ROW_KEY, "VendorLeadID", "CallStatus").where(F.col("VendorLeadID").isNotNull()))
        .groupBy("VendorLeadID", "FileModified")
        .agg(F.max_by(status, F.struct("SourceFile", "SourceRow")).alias("CallStatus"))
    )
    by_time = Window.partitionBy("VendorLeadID").orderBy("FileModified")
    starts = exports.withColumn("_before", F.lag("CallStatus").over(by_time)).where(~F.col("CallStatus").eqNullSafe(F.col("_before")))
    return starts.select(
        "VendorLeadID",
        F.row_number().over(by_time).cast("int").alias("Period"),
        "CallStatus",
        F.col("FileModified").alias("ValidFrom"),
        F.lead("FileModified").over(by_time).alias("ValidTo"),
    )


def weekly_quality_as_known(rows: DataFrame) -> DataFrame:
    """Each creation week's good rate as known at every month's start, and how it changed since.

    At a month's start an id counts in the week of its latest row exported before that day. An id
    adds to a week from one month's start and leaves it at another, so only these two changes are
    summed, not every month between them.
    """
    row = F.struct(
        lf.date_year_week(F.col("LeadCreated")).alias("YearWeek"), lf.flag_good(lf.fill_status(F.col("CallStatus"))).alias("good")
    )
    as_of = F.add_months(F.trunc(F.to_date("FileModified"), "month"), 1)
    known = (
        dealt_evenly(rows.select(*SHEET_ROW_KEY, "VendorLeadID", "CallStatus", "LeadCreated").where(F.col("VendorLeadID").isNotNull()))
        .groupBy("VendorLeadID", as_of.alias("AsOf"))
        .agg(F.max_by(row, F.struct("FileModified", "SourceFile", "SourceRow")).alias("row"))
    )
    until = F.lead("AsOf").over(Window.partitionBy("VendorLeadID").orderBy("AsOf"))
    event = lambda at, sign: F.struct(at.alias("AsOf"), F.lit(sign).alias("n"))
    changes = (
        known.withColumn("until", until)
        .select("row.*", F.inline(F.array(event(F.col("AsOf"), 1), event(F.col("until"), -1))))
        .where(F.col("AsOf").isNotNull())
        .groupBy("YearWeek", "AsOf")
        .agg(F.sum("n").alias("Leads"), F.sum(F.col("n") * F.col("good")).alias("GoodLeads"))
    )
    # From here on there is one row per week and month.
    in_week = Window.partitionBy("YearWeek").orderBy("AsOf")
    sums = changes.withColumn("_last", F.max("AsOf").over(Window.partitionBy())).where(F.col("YearWeek").isNotNull())
    sums = sums.withColumns(
        {
            "Leads": F.sum("Leads").over(in_week),
            "GoodLeads": F.sum("GoodLeads").over(in_week),
            "_until": F.coalesce(F.add_months(F.lead("AsOf").over(in_week), -1), F.col("_last")),
        }
    ).where("Leads > 0")
    every_month = F.explode(F.sequence("AsOf", "_until", F.expr("INTERVAL 1 MONTH")))
    sums = sums.select("YearWeek", "_last", "Leads", "GoodLeads", every_month.alias("AsOf"))
    rated = sums.withColumn("GoodRate", lf.rate_percent(F.col("GoodLeads"), F.col("Leads")))
    final = F.max(F.when(F.col("AsOf") == F.col("_last"), F.col("GoodRate"))).over(Window.partitionBy("YearWeek"))
    return rated.withColumn("FinalRate", final).select(
        "AsOf", "YearWeek", "Leads", "GoodLeads", "GoodRate", "FinalRate", (F.col("FinalRate") - F.col("GoodRate")).alias("Restated")
    )


def quality_change_drivers(leads: DataFrame) -> DataFrame:
    """What moved each month's good rate: the traffic mix or the segments' own rates.

    A month is compared with the latest earlier one that has rows, by widget, state and partner.
    Within a dimension, MixEffect and RateEffect of all segments add up to the month's change.
    """
    names = {"Widget": "WidgetName_Clean", "State": "State", "Partner": "Partner"}
    pairs = [F.struct(F.lit(d).alias("Dimension"), F.col(c).alias("Segment")) for d, c in names.items()]
    everything = F.struct(F.lit(None).cast("string").alias("Dimension"), F.lit(None).cast("string").alias("Segment"))
    cells = materialize(
        leads.where(F.col("LeadCreated").isNotNull())
        .select("Year", "Month", "IsGood", F.inline(F.array(everything, *pairs)))
        .groupBy("Year", "Month", "Dimension", "Segment")
        .agg(F.count("*").alias("n"), F.sum("IsGood").alias("good"))
    )
    in_time = Window.orderBy("Year", "Month")  # one row per calendar month
    months = cells.where(F.col("Dimension").isNull()).select(
        "Year",
        "Month",
        F.lead(F.struct("Year", "Month")).over(in_time).alias("next"),
        F.struct("n", "good").alias("all1"),
        F.lag(F.struct("n", "good")).over(in_time).alias("all0"),
    )
    placed = cells.where(F.col("Dimension").isNotNull()).join(months.select("Year", "Month", "next"), ["Year", "Month"])
    zero = F.lit(0).cast("long")
    side = lambda at, n0, g0, n1, g1: F.struct(
        at["Year"].alias("Year"), at["Month"].alias("Month"), n0.alias("n0"), g0.alias("g0"), n1.alias("n1"), g1.alias("g1")
    )
    n, good = F.col("n"), F.col("good")
    as_later, as_earlier = side(F.struct("Year", "Month"), zero, zero, n, good), side(F.col("next"), n, good, zero, zero)
    both = (
        placed.select("Dimension", "Segment", F.inline(F.array(as_later, as_earlier)))
        .groupBy("Year", "Month", "Dimension", "Segment")
        .agg(*[F.sum(c).alias(c) for c in ("n0", "g0", "n1", "g1")])
        .join(months.where(F.col("all0").isNotNull()), ["Year", "Month"])
    )
    own0, own1 = lf.rate_percent(F.col("g0"), F.col("n0")), lf.rate_percent(F.col("g1"), F.col("n1"))
    r0, r1 = F.coalesce(own0, own1), F.coalesce(own1, own0)
    s0, s1 = F.col("n0") / F.col("all0")["n"], F.col("n1") / F.col("all1")["n"]
    mean = (lf.rate_percent(F.col("all0")["good"], F.col("all0")["n"]) + lf.rate_percent(F.col("all1")["good"], F.col("all1")["n"])) / 2
    return both.select(
        "Year",
        "Month",
        "Dimension",
        "Segment",
        F.col("n1").alias("Rows"),
        ((s1 - s0) * ((r0 + r1) / 2 - mean)).alias("MixEffect"),
        ((r1 - r0) * (s0 + s1) / 2).alias("RateEffect"),
    )


def time_to_sale_by_partner(rows: DataFrame) -> DataFrame:
    """How long each partner's leads take to close: Partner, Day, AtRisk, Sold, UnsoldShare.

    A lead's age is counted in whole days from its creation to its first closed export, or to its last
    export if it never closed. An open lead counts at every age it has reached, and not beyond, so
    young leads don't make a partner look worse. UnsoldShare is the estimated share of leads still
    unsold after that day. A lead takes its partner and creation time from its latest row; leads
    without either are left out, and repeated rows change nothing.
    """
    sold_at = F.when(lf.flag_closed(F.col("CallStatus")) == 1, F.col("FileModified"))
    leads = (
        dealt_evenly(rows.select(*SHEET_ROW_KEY, "VendorLeadID", "CallStatus", "LeadCreated", "Partner").where(F.col("VendorLeadID").isNotNull()))
        .groupBy("VendorLeadID")
        .agg(
            F.max_by(F.struct("Partner", "LeadCreated"), F.struct("FileModified", "SourceFile", "SourceRow")).alias("latest"),
            F.min(sold_at).alias("sold_at"),
            F.max("FileModified").alias("seen_at"),
        )
        .where(F.col("latest.Partner").isNotNull() & F.col("latest.LeadCreated").isNotNull())
    )
    followed = F.coalesce("sold_at", "seen_at") - F.col("latest.LeadCreated")
    ages = leads.groupBy(F.col("latest.Partner").alias("Partner"), F.greatest(F.extract(F.lit("DAY"), followed), F.lit(0)).cast("int").alias("Day")).agg(
        F.count("*").alias("leads"), F.count("sold_at").alias("Sold")
    )
    older = Window.partitionBy("Partner").orderBy(F.desc("Day"))
    younger = Window.partitionBy("Partner").orderBy("Day")
    sales = ages.withColumn("AtRisk", F.sum("leads").over(older)).where("Sold > 0")
    return sales.select("Partner", "Day", "AtRisk", "Sold", F.product(1 - F.col("Sold") / F.col("AtRisk")).over(younger).alias("UnsoldShare"))
