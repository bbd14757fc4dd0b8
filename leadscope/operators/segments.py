"""Segment tables: lead quality per value of a column, ranked against the whole-table rate.

A segment's TotalLeads counts non-null VendorLeadID, while its good and closed counts sum
the flags over all of its rows, so a rate can pass 100. Null keys belong to no segment
but stay in the whole-table baseline. Grouping is a partial (map-side) aggregate, so a
hot key that holds a large share of rows is collapsed before the shuffle.

Several dimensions are computed in one scan by expanding each row into
(Dimension, Segment) pairs and aggregating once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators.overview import DEFAULT_TARGET
from leadscope.operators.ranking import rate_order, with_position, with_position_by_range

DEFAULT_MIN_SAMPLE = 30
# Partners are always held to this minimum, whatever the report setting.
PARTNER_MIN_SAMPLE = 100
# Minimum samples of the optimization report: widgets, states, partners.
SCENARIO_WIDGET_MIN = 50
SCENARIO_STATE_MIN = 30
SCENARIO_PARTNER_MIN = 100


def _segment_aggs(closed: bool = True) -> list[Column]:
    aggs = [
        F.count("VendorLeadID").alias("TotalLeads"),
        F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
    ]
    if closed:
        aggs.append(F.coalesce(F.sum("IsClosed"), F.lit(0)).cast("bigint").alias("ClosedLeads"))
    return aggs


def _with_total_rate(agg: DataFrame, is_total: Column) -> DataFrame:
    """Adds ``_base``, the good rate (over rows) of the grand-total row, to every row.

    The total rides in the same aggregation as the segments, so the leads are scanned and
    shuffled once; the window runs over the small aggregated table.
    """
    rate = lf.rate_percent(F.col("GoodLeads"), F.col("_rows"))
    return agg.withColumn("_base", F.max(F.when(is_total, rate)).over(Window.partitionBy()))


def segment_stats(
    leads: DataFrame,
    key: str,
    min_sample: int = DEFAULT_MIN_SAMPLE,
    baseline: Column | None = None,
) -> DataFrame:
    """Per value of ``key``: ids, good and closed counts, rates, delta to baseline, Position.

    Keeps values with ``TotalLeads >= min_sample``. Position 1 is the highest unrounded
    good rate; ties go to the smaller value (numeric order for numbers). ``baseline``
    defaults to the good rate over all of ``leads``, null keys included, computed by the
    same aggregation as a grand-total grouping set.
    """
    agg = leads.groupingSets([[key], []], key).agg(
        *_segment_aggs(), F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_gid")
    )
    # The minimum sample comes first, so that the window sees the reported segments only.
    agg = agg.where((F.col("_gid") > 0) | (F.col(key).isNotNull() & (F.col("TotalLeads") >= F.lit(min_sample))))
    agg = _with_total_rate(agg, F.col("_gid") > 0)
    base = baseline if baseline is not None else F.col("_base")
    seg = (
        agg.where(F.col("_gid") == 0)
        .withColumns(
            {
                "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
                "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
            }
        )
        .withColumn("DeltaVsBaseline", F.col("QualityRate") - base)
        .select(key, "TotalLeads", "GoodLeads", "ClosedLeads", "QualityRate", "ClosedRate", "DeltaVsBaseline")
    )
    return with_position(seg, rate_order("QualityRate", key))


def segment_stats_any(leads: DataFrame, column: str, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    """:func:`segment_stats` on any column, with the value shown as text in ``Segment``."""
    seg = segment_stats(leads, column, min_sample)
    return seg.select(
        F.col(column).cast("string").alias("Segment"),
        "TotalLeads",
        "GoodLeads",
        "ClosedLeads",
        "QualityRate",
        "ClosedRate",
        "DeltaVsBaseline",
        "Position",
    )


def segment_by_widget(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "WidgetName_Clean", min_sample)


def segment_by_form_pages(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "FormPages", min_sample)


def segment_by_partner(leads: DataFrame, min_sample: int = PARTNER_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "Partner", min_sample)


def segment_by_state(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "State", min_sample)


def segment_by_debt_bracket(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "DebtBracket", min_sample)


def segment_by_address_score(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "AddressScore", min_sample)


def segment_by_phone_score(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "PhoneScore", min_sample)


def segment_by_ad_size(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return segment_stats(leads, "AdSize", min_sample)


def call_center_vs_online(leads: DataFrame, min_sample: int = 1) -> DataFrame:
    """Call-centre traffic (1) against all other traffic (0)."""
    return segment_stats(leads, "IsCallCenter", min_sample)


def branded_vs_generic(leads: DataFrame, min_sample: int = 1) -> DataFrame:
    """Branded advertiser campaigns (1, ``Unbranded`` included) against the rest (0)."""
    return segment_stats(leads, "IsBranded", min_sample)


def campaign_quality(leads: DataFrame) -> DataFrame:
    """Ids, good leads and good rate per publisher campaign name; no minimum or ranking."""
    return (
        leads.where(F.col("PublisherCampaignName").isNotNull())
        .groupBy("PublisherCampaignName")
        .agg(*_segment_aggs(closed=False))
        .withColumn("QualityRate", lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")))
    )


@dataclass(frozen=True)
class Dimension:
    """One segment dimension of a multi-dimension report."""

    name: str
    column: str
    min_sample: int
    numeric: bool = False
    ranked: bool = True
    closed: bool = True


def driver_dimensions(min_sample: int = DEFAULT_MIN_SAMPLE) -> list[Dimension]:
    """Dimensions of the quality-drivers report, in report order."""
    return [
        Dimension("Widget", "WidgetName_Clean", min_sample),
        Dimension("FormPages", "FormPages", min_sample),
        Dimension("Partner", "Partner", PARTNER_MIN_SAMPLE),
        Dimension("Campaign", "PublisherCampaignName", 0, ranked=False, closed=False),
        Dimension("State", "State", min_sample),
        Dimension("DebtBracket", "DebtBracket", min_sample),
        Dimension("AddressScore", "AddressScore", min_sample, numeric=True),
        Dimension("PhoneScore", "PhoneScore", min_sample, numeric=True),
    ]


def scenario_dimensions(
    widget_min: int = SCENARIO_WIDGET_MIN, state_min: int = SCENARIO_STATE_MIN, partner_min: int = SCENARIO_PARTNER_MIN
) -> list[Dimension]:
    """Dimensions of the optimization report with its fixed minimum samples."""
    return [
        Dimension("Widget", "WidgetName_Clean", widget_min),
        Dimension("State", "State", state_min),
        Dimension("Partner", "Partner", partner_min),
    ]


def multi_segment_stats(leads: DataFrame, dimensions: Sequence[Dimension], baseline: Column | None = None) -> DataFrame:
    """Segment tables of several dimensions as one long table, from one scan and one shuffle.

    Columns: Dimension, Segment (text), SortValue (numeric value for numeric dimensions),
    TotalLeads, GoodLeads, ClosedLeads, QualityRate, ClosedRate, DeltaVsBaseline, Position
    (within each Dimension) and ``_base``, the whole-table good rate. Unranked dimensions
    get null ClosedLeads, ClosedRate, DeltaVsBaseline and Position. The whole-table rate
    comes from a grand-total group of the same aggregation.
    """
    total = F.struct(F.lit(TOTAL).alias("Dimension"), F.lit(TOTAL).alias("Segment"), F.lit(None).cast("double").alias("SortValue"))
    pairs = F.array(
        total,
        *[
            F.struct(
                F.lit(d.name).alias("Dimension"),
                F.col(d.column).cast("string").alias("Segment"),
                (F.col(d.column).cast("double") if d.numeric else F.lit(None).cast("double")).alias("SortValue"),
            )
            for d in dimensions
        ],
    )
    exploded = leads.select("VendorLeadID", "IsGood", "IsClosed", F.inline(pairs)).where(F.col("Segment").isNotNull())
    seg = exploded.groupBy("Dimension", "Segment", "SortValue").agg(*_segment_aggs(), F.count(F.lit(1)).alias("_rows"))
    is_total = F.col("Dimension") == F.lit(TOTAL)
    mins = F.create_map(*[x for d in dimensions for x in (F.lit(d.name), F.lit(d.min_sample))])
    # The minimum sample comes first, so that the window sees the reported segments only.
    seg = seg.where(is_total | (F.col("TotalLeads") >= F.element_at(mins, F.col("Dimension"))))
    seg = _with_total_rate(seg, is_total).where(~is_total)
    base = baseline if baseline is not None else F.col("_base")
    seg = seg.withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
            "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
        }
    ).withColumn("DeltaVsBaseline", F.col("QualityRate") - base)
    seg = seg.drop("_rows")
    seg = with_position(seg, rate_order("QualityRate", ["SortValue", "Segment"]), partition_by=["Dimension"])
    unranked = [d.name for d in dimensions if not d.ranked]
    if unranked:
        plain = F.col("Dimension").isin(*unranked)
        seg = seg.withColumns(
            {
                "ClosedLeads": F.when(~plain, F.col("ClosedLeads")),
                "ClosedRate": F.when(~plain, F.col("ClosedRate")),
                "DeltaVsBaseline": F.when(~plain, F.col("DeltaVsBaseline")),
                "Position": F.when(~plain, F.col("Position")),
            }
        )
    return seg


# Label of the grand-total group that rides along in multi-dimension aggregations.
TOTAL = "_all"

REPORT_COLUMNS = [
    "Dimension",
    "Segment",
    "TotalLeads",
    "GoodLeads",
    "ClosedLeads",
    "QualityRate",
    "ClosedRate",
    "DeltaVsBaseline",
    "Position",
]


def driver_segment_report(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    """The quality-drivers report: every driver dimension's segment table as one table."""
    return multi_segment_stats(leads, driver_dimensions(min_sample)).select(*REPORT_COLUMNS)


def rounded_driver_tables(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    """The drivers report as displayed: rates and deltas rounded to 2 places, halves to even.

    Position comes from the unrounded ranking, so rounding never reorders rows.
    """
    rep = driver_segment_report(leads, min_sample)
    return rep.withColumns({c: lf.round2(F.col(c)) for c in ("QualityRate", "ClosedRate", "DeltaVsBaseline")})


def top_bottom(seg: DataFrame, key: str, k: int) -> DataFrame:
    """Rows with Position 1..k as Side ``top`` and the k largest Positions as ``bottom``.

    Bottom rows keep their Position, so both sides list best first; short tables put a
    segment on both sides.
    """
    cols = [key, "TotalLeads", "QualityRate", "DeltaVsBaseline", "Position"]
    counted = seg.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    sides = F.array(
        F.when(F.col("Position") <= F.lit(k), F.lit("top")),
        F.when(F.col("Position") > F.col("_n") - F.lit(k), F.lit("bottom")),
    )
    tagged = counted.select(F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("Side"), *cols)
    return tagged


def top_bottom_widgets(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE, k: int = 5) -> DataFrame:
    return top_bottom(segment_by_widget(leads, min_sample), "WidgetName_Clean", k)


def top_bottom_states(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE, k: int = 10) -> DataFrame:
    return top_bottom(segment_by_state(leads, min_sample), "State", k)


def driver_comparison(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE, target: float = DEFAULT_TARGET, k: int = 10) -> DataFrame:
    """The four comparison charts' data against the baseline and the target.

    Top k widgets and states, every eligible partner, and every address score with
    Position counted from the lowest score upward.
    """
    dims = [
        Dimension("Widget", "WidgetName_Clean", min_sample),
        Dimension("Partner", "Partner", PARTNER_MIN_SAMPLE),
        Dimension("State", "State", min_sample),
        Dimension("AddressScore", "AddressScore", min_sample, numeric=True),
    ]
    seg = multi_segment_stats(leads, dims)
    seg = with_position(seg, [F.col("SortValue").asc()], name="ScorePosition", partition_by=["Dimension"])
    is_score = F.col("Dimension") == F.lit("AddressScore")
    keep = F.col("Dimension").isin("Partner", "AddressScore") | (F.col("Position") <= F.lit(k))
    return seg.where(keep).select(
        "Dimension",
        "Segment",
        F.when(is_score, F.col("ScorePosition")).otherwise(F.col("Position")).alias("Position"),
        "QualityRate",
        F.col("_base").alias("Baseline"),
        F.lit(float(target)).alias("Target"),
    )


def segments_above_target(
    leads: DataFrame,
    target: float = DEFAULT_TARGET,
    widget_min: int = SCENARIO_WIDGET_MIN,
    state_min: int = SCENARIO_STATE_MIN,
    partner_min: int = SCENARIO_PARTNER_MIN,
) -> DataFrame:
    """Widgets, states and partners whose unrounded good rate reaches the target.

    The target, although report settings call it a closed-rate target, is compared with the
    good-lead rate, which flatters the verdict because good includes closed.
    """
    seg = multi_segment_stats(leads, scenario_dimensions(widget_min, state_min, partner_min))
    return seg.where(F.col("QualityRate") >= F.lit(float(target))).select("Dimension", "Segment", "TotalLeads", "QualityRate")


def count_segments_above_target(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Number of widgets, states and partners at or above the target; always three rows."""
    above = segments_above_target(leads, target)
    one = above.agg(*[F.count_if(F.col("Dimension") == F.lit(d)).alias(d) for d in ("Widget", "State", "Partner")])
    return one.select(
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("Dimension"), F.col(d).cast("bigint").alias("Segments")) for d in ("Widget", "State", "Partner")])
        )
    )


def cell_stats(
    leads: DataFrame, keys: Sequence[str], min_sample: int = DEFAULT_MIN_SAMPLE, baseline: Column | None = None
) -> DataFrame:
    """Quality per combination of ``keys`` (none null) with at least ``min_sample`` ids.

    Position ranks the whole output by good rate, ties by the keys in order.
    """
    cond = F.col("_gid") == 0
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    agg = leads.groupingSets([list(keys), []], *keys).agg(
        *_segment_aggs(closed=False), F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_gid")
    )
    agg = agg.where((F.col("_gid") > 0) | (cond & (F.col("TotalLeads") >= F.lit(min_sample))))
    agg = _with_total_rate(agg, F.col("_gid") > 0)
    base = baseline if baseline is not None else F.col("_base")
    cells = (
        agg.where(F.col("_gid") == 0)
        .withColumn("QualityRate", lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")))
        .withColumn("DeltaVsBaseline", F.col("QualityRate") - base)
        .select(*keys, "TotalLeads", "GoodLeads", "QualityRate", "DeltaVsBaseline")
    )
    return with_position_by_range(cells, rate_order("QualityRate", list(keys)))


def widget_state_cells(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return cell_stats(leads, ["WidgetName_Clean", "State"], min_sample)


def partner_campaign_cells(leads: DataFrame, min_sample: int = DEFAULT_MIN_SAMPLE) -> DataFrame:
    return cell_stats(leads, ["Partner", "IsCallCenter"], min_sample)


def address_phone_score_grid(leads: DataFrame) -> DataFrame:
    """Rows, good leads, good rate (over rows) and volume share per score pair, nulls included."""
    grid = leads.groupBy("AddressScore", "PhoneScore").agg(
        F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads")
    )
    # The grid has one row per score pair; its row total is a window sum over it.
    total = F.sum("Rows").over(Window.partitionBy())
    return grid.withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("Rows")),
            "VolumeShare": lf.rate_percent(F.col("Rows"), total),
        }
    )


def segment_lift_significance(
    leads: DataFrame, dimensions: Sequence[Dimension] | None = None, level: float = 0.05
) -> DataFrame:
    """Is a segment's good share really different from the rest of the table?

    For every widget, state and partner segment at the optimization minimum samples, a
    two-proportion z-test of its good rows over its rows against all other rows (null
    keys included in the rest). One scan: the table total is a grand-total group of the
    same aggregation. Columns: Dimension, Segment, Rows, GoodLeads, Rate, RestRate, ZScore,
    PValue, Significant.
    """
    from leadscope.functions.stats import normal_two_sided_p

    dims = list(dimensions) if dimensions is not None else scenario_dimensions()
    pairs = F.array(
        F.struct(F.lit("_all").alias("Dimension"), F.lit("_all").alias("Segment")),
        *[F.struct(F.lit(d.name).alias("Dimension"), F.col(d.column).cast("string").alias("Segment")) for d in dims],
    )
    agg = (
        leads.select("VendorLeadID", "IsGood", F.inline(pairs))
        .where(F.col("Segment").isNotNull())
        .groupBy("Dimension", "Segment")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count("VendorLeadID").alias("_ids"),
            F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
        )
    )
    # The grand total rides along on every segment row through a window over the small
    # aggregated table, so the leads are scanned and shuffled once.
    everything = Window.partitionBy()
    is_all = F.col("Dimension") == F.lit("_all")
    mins = F.create_map(*[x for d in dims for x in (F.lit(d.name), F.lit(d.min_sample))])
    agg = agg.where(is_all | (F.col("_ids") >= F.element_at(mins, F.col("Dimension"))))
    agg = agg.withColumns(
        {
            "_n_all": F.max(F.when(is_all, F.col("Rows"))).over(everything),
            "_g_all": F.max(F.when(is_all, F.col("GoodLeads"))).over(everything),
        }
    )
    n_all, g_all = F.col("_n_all"), F.col("_g_all")
    seg = agg.where(F.col("Dimension") != "_all")
    n1, g1 = F.col("Rows").cast("double"), F.col("GoodLeads").cast("double")
    n2, g2 = (n_all - F.col("Rows")).cast("double"), (g_all - F.col("GoodLeads")).cast("double")
    pooled = F.try_divide(g1 + g2, n1 + n2)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(se > 0, (F.try_divide(g1, n1) - F.try_divide(g2, n2)) / se)
    p = normal_two_sided_p(z)
    return seg.select(
        "Dimension",
        "Segment",
        "Rows",
        "GoodLeads",
        lf.rate_percent(g1, n1).alias("Rate"),
        lf.rate_percent(g2, n2).alias("RestRate"),
        z.alias("ZScore"),
        p.alias("PValue"),
        F.coalesce(p < F.lit(level), F.lit(False)).alias("Significant"),
    )


def partner_cost_per_good_lead(leads: DataFrame, current_cpl: float = 30.0, min_sample: int = PARTNER_MIN_SAMPLE) -> DataFrame:
    """Price paid per good lead by partner: rows bought times price, over good leads.

    Partners with at least ``min_sample`` ids; Position 1 is the cheapest good lead, ties by
    partner. A partner without good leads has a null cost and comes last.
    """
    seg = (
        leads.where(F.col("Partner").isNotNull())
        .groupBy("Partner")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count("VendorLeadID").alias("TotalLeads"),
            F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
        )
        .where(F.col("TotalLeads") >= F.lit(min_sample))
    )
    seg = seg.withColumns(
        {
            "Spend": F.col("Rows") * F.lit(float(current_cpl)),
            "CostPerGoodLead": F.try_divide(F.col("Rows") * F.lit(float(current_cpl)), F.col("GoodLeads").cast("double")),
        }
    )
    return with_position(seg, [F.col("CostPerGoodLead").asc_nulls_last(), F.col("Partner").asc()])
