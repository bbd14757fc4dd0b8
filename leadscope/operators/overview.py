"""Overview report: whole-table counts and rates, status mix, dates and best segments.

All inputs are enriched lead rows (see :func:`leadscope.operators.enrich.enrich_leads`);
every figure counts all rows, repeats included. One-row results are single global
aggregates; combining them uses scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.ranking import with_position

# Default target rate in percent. Report settings call it a closed-rate target, but it is
# compared with the good-lead rate throughout.
DEFAULT_TARGET = 9.6


def _count_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint")


def baseline_metrics(leads: DataFrame) -> DataFrame:
    """TotalLeads (rows), Good/Bad/ClosedLeads and the good and closed rates, in one row.

    Rows with null ids, dates or segment values count. An empty table gives zero counts
    and null rates.
    """
    agg = leads.agg(
        F.count(F.lit(1)).alias("TotalLeads"),
        _count_sum("IsGood").alias("GoodLeads"),
        _count_sum("IsBad").alias("BadLeads"),
        _count_sum("IsClosed").alias("ClosedLeads"),
    )
    return agg.withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
            "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
        }
    )


def baseline_rate(leads: DataFrame) -> Column:
    """The whole-table good-lead rate as a scalar-subquery column, for use in any select."""
    return baseline_metrics(leads).select("QualityRate").scalar()


def total_rows(leads: DataFrame) -> Column:
    """The row count of ``leads`` as a scalar-subquery column."""
    return leads.agg(F.count(F.lit(1))).scalar()


def target_gap(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Gaps of the good and closed rates to the target, and the closed-rate improvement needed.

    ImprovementNeeded is negative when the closed rate already exceeds the target.
    """
    t = F.lit(float(target))
    return baseline_metrics(leads).select(
        t.alias("Target"),
        (F.col("QualityRate") - t).alias("QualityGap"),
        (F.col("ClosedRate") - t).alias("ClosedGap"),
        (t - F.col("ClosedRate")).alias("ImprovementNeeded"),
    )


def lead_date_range(leads: DataFrame) -> DataFrame:
    """Earliest and latest LeadCreated and the whole 24-hour periods between; nulls ignored."""
    agg = leads.agg(F.min("LeadCreated").alias("StartDate"), F.max("LeadCreated").alias("EndDate"))
    return agg.withColumn("DurationDays", lf.whole_days_between(F.col("StartDate"), F.col("EndDate")))


def status_distribution(leads: DataFrame) -> DataFrame:
    """Rows per exact CallStatus (null shown as Unknown), largest first, ties by status."""
    counts = leads.groupBy("CallStatus").agg(F.count(F.lit(1)).alias("Count"))
    return with_position(counts, [F.col("Count").desc(), F.col("CallStatus").asc()])


def quality_breakdown(leads: DataFrame) -> DataFrame:
    """Always three rows: Good Leads, Bad Leads and the Unknown remainder, with shares."""
    base = baseline_metrics(leads)
    rows = base.select(
        F.col("TotalLeads"),
        F.inline(
            F.array(
                F.struct(F.lit("Good Leads").alias("Category"), F.col("GoodLeads").alias("Count"), F.lit(1).alias("Position")),
                F.struct(F.lit("Bad Leads").alias("Category"), F.col("BadLeads").alias("Count"), F.lit(2).alias("Position")),
                F.struct(
                    F.lit("Unknown").alias("Category"),
                    (F.col("TotalLeads") - F.col("GoodLeads") - F.col("BadLeads")).alias("Count"),
                    F.lit(3).alias("Position"),
                ),
            )
        ),
    )
    return rows.select(
        "Category",
        F.col("Count").cast("bigint").alias("Count"),
        lf.rate_percent(F.col("Count"), F.col("TotalLeads")).alias("Percentage"),
        F.col("Position").cast("int").alias("Position"),
    )


# Dimensions of the best-segment summary: output label and enriched column.
BEST_SEGMENT_DIMENSIONS = (("Partner", "Partner"), ("State", "State"), ("Widget", "WidgetName_Clean"))


def best_segments(leads: DataFrame, dimensions=BEST_SEGMENT_DIMENSIONS) -> DataFrame:
    """Per dimension, the value whose rows have the highest good share; no minimum size.

    Rates are over rows (not ids); ties go to the smallest value. One scan, one shuffle:
    rows are expanded into (Dimension, Segment) pairs and aggregated together.
    """
    pairs = leads.select(
        "IsGood",
        F.inline(F.array(*[F.struct(F.lit(d).alias("Dimension"), F.col(c).cast("string").alias("Segment")) for d, c in dimensions])),
    ).where(F.col("Segment").isNotNull())
    seg = pairs.groupBy("Dimension", "Segment").agg(
        F.avg("IsGood").alias("_mean"), F.count(F.lit(1)).alias("Leads")
    )
    best = seg.groupBy("Dimension").agg(
        F.min_by(F.struct("Segment", "_mean", "Leads"), F.struct((-F.col("_mean")).alias("m"), F.col("Segment"))).alias("b")
    )
    return best.select(
        "Dimension",
        F.col("b.Segment").alias("Segment"),
        (F.col("b._mean") * F.lit(100.0)).alias("Rate"),
        F.col("b.Leads").cast("bigint").alias("Leads"),
    )


def overview_summary(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """The overview as one row: counts, rates, gaps, date range and best segments.

    One scan and one shuffle of the leads: rows are expanded into a grand-total group and
    one group per partner, state and widget; the best segments and the totals are then
    read off that small aggregated table.
    """
    t = F.lit(float(target))
    total = "_all"
    pairs = F.array(
        F.struct(F.lit(total).alias("Dimension"), F.lit(total).alias("Segment")),
        *[F.struct(F.lit(d).alias("Dimension"), F.col(c).cast("string").alias("Segment")) for d, c in BEST_SEGMENT_DIMENSIONS],
    )
    groups = (
        leads.select("IsGood", "IsBad", "IsClosed", "LeadCreated", F.inline(pairs))
        .where(F.col("Segment").isNotNull())
        .groupBy("Dimension", "Segment")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            _count_sum("IsGood").alias("Good"),
            _count_sum("IsBad").alias("Bad"),
            _count_sum("IsClosed").alias("Closed"),
            F.avg("IsGood").alias("_mean"),
            F.min("LeadCreated").alias("Start"),
            F.max("LeadCreated").alias("End"),
        )
    )
    per_dim = groups.groupBy("Dimension").agg(
        F.min_by(F.col("Segment"), F.struct((-F.col("_mean")).alias("m"), F.col("Segment"))).alias("Best"),
        F.sum("Rows").alias("Rows"),
        F.sum("Good").alias("Good"),
        F.sum("Bad").alias("Bad"),
        F.sum("Closed").alias("Closed"),
        F.min("Start").alias("Start"),
        F.max("End").alias("End"),
    )

    def of(dim: str, col: str) -> Column:
        return F.max(F.when(F.col("Dimension") == F.lit(dim), F.col(col)))

    one = per_dim.agg(
        F.coalesce(of(total, "Rows"), F.lit(0)).cast("bigint").alias("TotalLeads"),
        F.coalesce(of(total, "Good"), F.lit(0)).cast("bigint").alias("GoodLeads"),
        F.coalesce(of(total, "Bad"), F.lit(0)).cast("bigint").alias("BadLeads"),
        F.coalesce(of(total, "Closed"), F.lit(0)).cast("bigint").alias("ClosedLeads"),
        of(total, "Start").alias("StartDate"),
        of(total, "End").alias("EndDate"),
        of("Partner", "Best").alias("BestPartner"),
        of("State", "Best").alias("BestState"),
        of("Widget", "Best").alias("BestWidget"),
    )
    rated = one.withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
            "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
        }
    )
    return rated.select(
        "TotalLeads",
        "GoodLeads",
        "BadLeads",
        "ClosedLeads",
        "QualityRate",
        "ClosedRate",
        (F.col("QualityRate") - t).alias("QualityGap"),
        (F.col("ClosedRate") - t).alias("ClosedGap"),
        (t - F.col("ClosedRate")).alias("ImprovementNeeded"),
        "StartDate",
        "EndDate",
        lf.whole_days_between(F.col("StartDate"), F.col("EndDate")).alias("DurationDays"),
        "BestPartner",
        "BestState",
        "BestWidget",
    )


def overview_display_text(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """The overview figures as display strings: grouped counts, 2-place rates, long dates."""
    return display_text_of(overview_summary(leads, target))


def display_text_of(s: DataFrame) -> DataFrame:
    """Display strings of an overview summary row (see :func:`overview_summary`)."""
    return s.select(
        lf.grouped_int(F.col("TotalLeads")).alias("TotalText"),
        F.concat(lf.fixed2(F.col("QualityRate")), F.lit("%")).alias("QualityText"),
        F.concat(lf.fixed2(F.col("ClosedRate")), F.lit("%")).alias("ClosedText"),
        F.concat(lf.fixed2(F.col("QualityGap")), F.lit("pp vs target")).alias("QualityGapText"),
        F.concat(lf.fixed2(F.col("ClosedGap")), F.lit("pp vs target")).alias("ClosedGapText"),
        F.concat(F.lit("+"), lf.fixed2(F.col("ImprovementNeeded")), F.lit("pp")).alias("ImprovementText"),
        lf.long_date(F.col("StartDate")).alias("StartText"),
        lf.long_date(F.col("EndDate")).alias("EndText"),
        F.concat(F.col("DurationDays").cast("string"), F.lit(" days")).alias("DurationText"),
        lf.shorten_label(F.col("BestWidget")).alias("BestWidgetText"),
    )
