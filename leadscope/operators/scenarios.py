"""Optimization report: what-if traffic restrictions, target feasibility and revenue.

Nothing is simulated: each scenario filters and aggregates past leads. To scan the lead
table once, leads are first pre-aggregated into (State, Widget) cells holding row, id,
good and score counts; widget and state rankings, the best-widgets-in-best-states
scenario and the score filter are then computed over the small cell table. Scenario
gates stay in the plan as filters, so a failed gate simply yields no row.

``VolumeImpact`` is the percentage of all rows kept, and ``MeetsTarget`` compares the
unrounded expected rate with the target (a good-lead rate, although the target is named
a closed rate in report settings).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.session import materialize
from leadscope.operators.overview import DEFAULT_TARGET
from leadscope.operators.ranking import rate_order, with_position, with_running_sums
from leadscope.operators.segments import SCENARIO_STATE_MIN, SCENARIO_WIDGET_MIN

# Scenario names, in report order.
TOP3_WIDGETS = "Top 3 Widgets Only"
TOP5_WIDGETS = "Top 5 Widgets Only"
WIDGETS_AND_STATES = "Best Widgets + Best States"
SCORE_FILTER = "Address/Phone Score ≥ 4"

# Sizes of the top lists for the widgets-in-states scenario.
TOP_STATES = 10
TOP_WIDGETS = 5
# A score at or above this is high.
HIGH_SCORE = 4.0
# Row gates are strict: more than this many rows.
MIN_SCENARIO_ROWS = 100

# Prices per lead and the volume kept once the target is met.
CURRENT_CPL = 30.0
NEW_CPL = 36.0
VOLUME_RETENTION = 0.8

SCENARIO_COLUMNS = ["Scenario", "Leads", "ExpectedQuality", "VolumeImpact", "MeetsTarget"]


def lead_cells(leads: DataFrame) -> DataFrame:
    """Pre-aggregates leads per (State, WidgetName_Clean), nulls kept as their own cells.

    Holds everything the optimization report needs, so later steps never rescan leads.
    The result has one row per state and widget pair, and is written once to the
    checkpoint folder so that the report's many branches read it instead of the leads.
    """
    high = (F.col("AddressScore") >= F.lit(HIGH_SCORE)) | (F.col("PhoneScore") >= F.lit(HIGH_SCORE))
    high = F.coalesce(high, F.lit(False))
    cells = leads.groupBy("State", "WidgetName_Clean").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.count("VendorLeadID").alias("TotalLeads"),
        F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
        F.coalesce(F.sum("IsClosed"), F.lit(0)).cast("bigint").alias("ClosedLeads"),
        F.count("AddressScore").alias("AddressScored"),
        F.count_if(high).alias("HighScoreRows"),
        F.count_if(high & (F.col("IsGood") == 1)).alias("HighScoreGood"),
    )
    return materialize(cells)


def _cell_totals(cells: DataFrame) -> DataFrame:
    return cells.agg(
        F.coalesce(F.sum("Rows"), F.lit(0)).cast("bigint").alias("AllRows"),
        F.coalesce(F.sum("GoodLeads"), F.lit(0)).cast("bigint").alias("AllGood"),
        F.coalesce(F.sum("AddressScored"), F.lit(0)).cast("bigint").alias("AddressScored"),
        F.coalesce(F.sum("HighScoreRows"), F.lit(0)).cast("bigint").alias("HighScoreRows"),
        F.coalesce(F.sum("HighScoreGood"), F.lit(0)).cast("bigint").alias("HighScoreGood"),
    )


def _segments_from_cells(cells: DataFrame, key: str, min_sample: int) -> DataFrame:
    seg = (
        cells.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("TotalLeads").alias("TotalLeads"), F.sum("GoodLeads").alias("GoodLeads"))
        .where(F.col("TotalLeads") >= F.lit(min_sample))
        .withColumn("QualityRate", lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")))
    )
    return with_position(seg, rate_order("QualityRate", key))


def _target(target: float | Column) -> Column:
    return target if isinstance(target, Column) else F.lit(float(target))


def _scenario_row(name: str, leads: Column, good: Column, all_rows: Column, target: float | Column) -> list[Column]:
    quality = lf.rate_percent(good, leads)
    return [
        F.lit(name).alias("Scenario"),
        leads.cast("bigint").alias("Leads"),
        quality.alias("ExpectedQuality"),
        lf.rate_percent(leads, all_rows).alias("VolumeImpact"),
        F.coalesce(quality >= _target(target), F.lit(False)).alias("MeetsTarget"),
    ]


def _top_widgets_scenario(widgets: DataFrame, k: int, all_rows: Column, target: float) -> DataFrame:
    top = widgets.where(F.col("Position") <= F.lit(k)).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TotalLeads").alias("_leads"), F.sum("GoodLeads").alias("_good")
    )
    name = TOP3_WIDGETS if k == 3 else TOP5_WIDGETS if k == 5 else f"Top {k} Widgets Only"
    return top.where(F.col("_n") == F.lit(k)).select(*_scenario_row(name, F.col("_leads"), F.col("_good"), all_rows, target))


def _widgets_states_scenario(cells: DataFrame, widgets: DataFrame, states: DataFrame, all_rows: Column, target: float) -> DataFrame:
    top_states = states.where(F.col("Position") <= F.lit(TOP_STATES)).select("State")
    top_widgets = widgets.where(F.col("Position") <= F.lit(TOP_WIDGETS)).select("WidgetName_Clean")
    kept = (
        cells.join(F.broadcast(top_states), "State", "left_semi")
        .join(F.broadcast(top_widgets), "WidgetName_Clean", "left_semi")
        .agg(F.coalesce(F.sum("Rows"), F.lit(0)).alias("_leads"), F.coalesce(F.sum("GoodLeads"), F.lit(0)).alias("_good"))
    )
    return kept.where(F.col("_leads") > F.lit(MIN_SCENARIO_ROWS)).select(
        *_scenario_row(WIDGETS_AND_STATES, F.col("_leads"), F.col("_good"), all_rows, target)
    )


def _score_filter_scenario(totals: DataFrame, target: float) -> DataFrame:
    gate = (F.col("AddressScored") > F.lit(MIN_SCENARIO_ROWS)) & (F.col("HighScoreRows") > F.lit(MIN_SCENARIO_ROWS))
    return totals.where(gate).select(
        *_scenario_row(SCORE_FILTER, F.col("HighScoreRows"), F.col("HighScoreGood"), F.col("AllRows"), target)
    )


def optimization_scenarios(
    leads: DataFrame,
    target: float = DEFAULT_TARGET,
    widget_min: int = SCENARIO_WIDGET_MIN,
    state_min: int = SCENARIO_STATE_MIN,
    cells: DataFrame | None = None,
) -> DataFrame:
    """The scenario table: each restriction that passes its gate, with ScenarioOrder 1-4.

    1 and 2 pool the best 3 and 5 widgets (needs that many eligible widgets); 3 keeps
    rows in a top-10 state and a top-5 widget (more than 100 rows); 4 keeps rows with an
    address or phone score of at least 4 (more than 100 address scores in the table and
    more than 100 rows kept). ``cells`` may pass in :func:`lead_cells` of ``leads``.
    """
    cells = lead_cells(leads) if cells is None else cells
    totals = _cell_totals(cells)
    all_rows = totals.select("AllRows").scalar()
    widgets = _segments_from_cells(cells, "WidgetName_Clean", widget_min)
    states = _segments_from_cells(cells, "State", state_min)
    parts = [
        (1, _top_widgets_scenario(widgets, 3, all_rows, target)),
        (2, _top_widgets_scenario(widgets, 5, all_rows, target)),
        (3, _widgets_states_scenario(cells, widgets, states, all_rows, target)),
        (4, _score_filter_scenario(totals, target)),
    ]
    out = None
    for order, df in parts:
        df = df.select(F.lit(order).cast("int").alias("ScenarioOrder"), *SCENARIO_COLUMNS)
        out = df if out is None else out.unionByName(df)
    return out


def scenario_top_widgets(leads: DataFrame, target: float = DEFAULT_TARGET, widget_min: int = SCENARIO_WIDGET_MIN) -> DataFrame:
    """Scenarios pooling the best 3 and best 5 widgets, each only if enough widgets qualify."""
    return optimization_scenarios(leads, target, widget_min).where(F.col("ScenarioOrder") <= 2).select(*SCENARIO_COLUMNS)


def scenario_widgets_and_states(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Scenario keeping rows from a top-10 state and a top-5 widget, if more than 100."""
    return optimization_scenarios(leads, target).where(F.col("ScenarioOrder") == 3).select(*SCENARIO_COLUMNS)


def scenario_score_filter(leads: DataFrame, target: float = DEFAULT_TARGET) -> DataFrame:
    """Scenario keeping rows with an address or phone score of at least 4, when gated in."""
    return optimization_scenarios(leads, target).where(F.col("ScenarioOrder") == 4).select(*SCENARIO_COLUMNS)


def leads_in_top_segments(
    leads: DataFrame,
    rows: DataFrame | None = None,
    state_min: int = SCENARIO_STATE_MIN,
    widget_min: int = SCENARIO_WIDGET_MIN,
) -> DataFrame:
    """Rows from both a top-10 state and a top-5 widget, each list ranked on its own.

    Rankings come from the enriched ``leads``; ``rows`` (default ``leads``) are filtered
    and need State and WidgetName_Clean. The top lists hold at most 10 and 5 rows, so they
    are broadcast to semi-join the rows without shuffling them.
    """
    rows = leads if rows is None else rows
    cells = lead_cells(leads)
    top_states = _segments_from_cells(cells, "State", state_min).where(F.col("Position") <= F.lit(TOP_STATES)).select("State")
    top_widgets = (
        _segments_from_cells(cells, "WidgetName_Clean", widget_min)
        .where(F.col("Position") <= F.lit(TOP_WIDGETS))
        .select("WidgetName_Clean")
    )
    kept = rows.join(F.broadcast(top_states), "State", "left_semi").join(F.broadcast(top_widgets), "WidgetName_Clean", "left_semi")
    return kept.select(*rows.columns)


def restriction_curve(leads: DataFrame, key: str, min_sample: int) -> DataFrame:
    """Quality and volume kept when buying only the best k segments of ``key``, for every k."""
    cells = lead_cells(leads)
    all_rows = _cell_totals(cells).select("AllRows").scalar()
    seg = _segments_from_cells(cells, key, min_sample)
    run = with_running_sums(seg, [F.col("Position")], {"Leads": "TotalLeads", "_good": "GoodLeads"})
    return run.select(
        F.col("Position").alias("K"),
        F.col(key).alias("LastSegment"),
        F.col("Leads").cast("bigint").alias("Leads"),
        F.col("_good").cast("bigint").alias("GoodLeads"),
        lf.rate_percent(F.col("_good"), F.col("Leads")).alias("ExpectedQuality"),
        lf.rate_percent(F.col("Leads"), all_rows).alias("VolumeImpact"),
    )


def widget_restriction_curve(leads: DataFrame, min_sample: int = SCENARIO_WIDGET_MIN) -> DataFrame:
    return restriction_curve(leads, "WidgetName_Clean", min_sample)


def state_restriction_curve(leads: DataFrame, min_sample: int = SCENARIO_STATE_MIN) -> DataFrame:
    return restriction_curve(leads, "State", min_sample)


def max_volume_widgets_at_target(leads: DataFrame, target: float = DEFAULT_TARGET, min_sample: int = SCENARIO_WIDGET_MIN) -> DataFrame:
    """The largest k whose best-k widgets still pool to the target rate; nulls if none does."""
    curve = widget_restriction_curve(leads, min_sample).where(F.col("ExpectedQuality") >= F.lit(float(target)))
    best = curve.agg(F.max_by(F.struct("K", "LastSegment", "Leads", "ExpectedQuality", "VolumeImpact"), F.col("K")).alias("b"))
    return best.select("b.K", "b.LastSegment", "b.Leads", "b.ExpectedQuality", "b.VolumeImpact")


def target_feasibility(
    leads: DataFrame,
    target: float = DEFAULT_TARGET,
    widget_min: int = SCENARIO_WIDGET_MIN,
    state_min: int = SCENARIO_STATE_MIN,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Best scenario rate as displayed (2 places), or the baseline when there is none.

    A best scenario at 9.596 against 9.6 fails its own MeetsTarget but is achievable
    here, because the displayed rate is compared.
    """
    cells = lead_cells(leads) if cells is None else cells
    scen = optimization_scenarios(leads, target, widget_min, state_min, cells=cells)
    totals = _cell_totals(cells)
    base = totals.select(lf.rate_percent(F.col("AllGood"), F.col("AllRows"))).scalar()
    agg = scen.agg(F.max(lf.round2(F.col("ExpectedQuality"))).alias("_best"), F.count(F.lit(1)).alias("Scenarios"))
    best = F.coalesce(F.col("_best"), base)
    return agg.select(
        best.alias("BestQuality"),
        F.coalesce(best >= F.lit(float(target)), F.lit(False)).alias("Achievable"),
        F.col("Scenarios").cast("bigint").alias("Scenarios"),
    )


def revenue_projection(
    leads: DataFrame, current_cpl: float = CURRENT_CPL, new_cpl: float = NEW_CPL, retention: float = VOLUME_RETENTION
) -> DataFrame:
    """Revenue now against revenue at the new price on the retained volume; scenarios ignored."""
    n = leads.agg(F.count(F.lit(1)).alias("TotalLeads"))
    projected = F.floor(F.col("TotalLeads").cast("double") * F.lit(float(retention))).cast("bigint")
    return n.select(
        "TotalLeads",
        (F.col("TotalLeads") * F.lit(float(current_cpl))).alias("CurrentRevenue"),
        projected.alias("ProjectedLeads"),
        (projected * F.lit(float(new_cpl))).alias("ProjectedRevenue"),
    )


def scenario_revenue(
    leads: DataFrame, target: float = DEFAULT_TARGET, current_cpl: float = CURRENT_CPL, new_cpl: float = NEW_CPL
) -> DataFrame:
    """Revenue of each scenario's kept leads, at the new price only when it meets the target."""
    cells = lead_cells(leads)
    scen = optimization_scenarios(leads, target, cells=cells)
    current = _cell_totals(cells).select(F.col("AllRows") * F.lit(float(current_cpl))).scalar()
    revenue = F.col("Leads") * F.when(F.col("MeetsTarget"), F.lit(float(new_cpl))).otherwise(F.lit(float(current_cpl)))
    return scen.select(
        "ScenarioOrder",
        "Scenario",
        "Leads",
        "MeetsTarget",
        revenue.alias("Revenue"),
        current.alias("CurrentRevenue"),
        (revenue - current).alias("RevenueChange"),
    )


def scenario_sweep_by_settings(leads: DataFrame, settings: DataFrame) -> DataFrame:
    """Scenarios, target verdict and revenue projection for every valid parameter set.

    ``settings`` is a report-settings table; invalid rows (see
    :func:`leadscope.sources.settings.validate_report_settings`) are left out. Each valid
    setting ranks widgets and states with its own minimum samples and judges scenarios
    against its own target. A setting with no scenario gives one row of null scenario
    columns. Leads are scanned once into cells; every setting then works on the cells.
    """
    from leadscope.sources.settings import validate_report_settings

    checks = validate_report_settings(settings).where(F.col("Valid")).select("setting_id")
    params = settings.join(checks, "setting_id", "left_semi").select(
        "setting_id",
        F.col("target_rate").cast("double").alias("_target"),
        F.col("widget_min_sample").alias("_wmin"),
        F.col("state_min_sample").alias("_smin"),
        F.col("new_cpl").cast("double").alias("_new_cpl"),
        F.coalesce(F.col("volume_retention").cast("double"), F.lit(VOLUME_RETENTION)).alias("_retention"),
    )
    # The validated parameters are read by every branch below: write them once.
    params = materialize(params)

    cells = lead_cells(leads)
    # One scalar subquery carries every whole-table total the branches below need.
    tot = _cell_totals(cells).select(F.struct("*").alias("t")).scalar()
    all_rows = tot["AllRows"]
    base = lf.rate_percent(tot["AllGood"], tot["AllRows"])

    def ranked(key: str, min_col: str) -> DataFrame:
        seg = (
            cells.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.sum("TotalLeads").alias("TotalLeads"), F.sum("GoodLeads").alias("GoodLeads"))
            .withColumn("QualityRate", lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")))
        )
        seg = seg.crossJoin(params).where(F.col("TotalLeads") >= F.col(min_col))
        return with_position(seg, rate_order("QualityRate", key), partition_by=["setting_id"])

    widgets = ranked("WidgetName_Clean", "_wmin")
    states = ranked("State", "_smin")

    def top_k(k: int, order: int, name: str) -> DataFrame:
        agg = (
            widgets.where(F.col("Position") <= F.lit(k))
            .groupBy("setting_id", "_target")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("TotalLeads").alias("_leads"), F.sum("GoodLeads").alias("_good"))
        )
        return agg.where(F.col("_n") == F.lit(k)).select(
            "setting_id", F.lit(order).alias("ScenarioOrder"), *_scenario_row(name, F.col("_leads"), F.col("_good"), all_rows, F.col("_target"))
        )

    top_states = states.where(F.col("Position") <= F.lit(TOP_STATES)).select("setting_id", "State", "_target")
    top_widgets = widgets.where(F.col("Position") <= F.lit(TOP_WIDGETS)).select("setting_id", "WidgetName_Clean")
    c3 = (
        cells.join(top_states, "State")
        .join(top_widgets, ["setting_id", "WidgetName_Clean"], "left_semi")
        .groupBy("setting_id", "_target")
        .agg(F.sum("Rows").alias("_leads"), F.sum("GoodLeads").alias("_good"))
        .where(F.col("_leads") > F.lit(MIN_SCENARIO_ROWS))
        .select("setting_id", F.lit(3).alias("ScenarioOrder"), *_scenario_row(WIDGETS_AND_STATES, F.col("_leads"), F.col("_good"), all_rows, F.col("_target")))
    )
    scored, high_rows, high_good = tot["AddressScored"], tot["HighScoreRows"], tot["HighScoreGood"]
    c4 = params.where((scored > F.lit(MIN_SCENARIO_ROWS)) & (high_rows > F.lit(MIN_SCENARIO_ROWS))).select(
        "setting_id", F.lit(4).alias("ScenarioOrder"), *_scenario_row(SCORE_FILTER, high_rows, high_good, all_rows, F.col("_target"))
    )
    scen = top_k(3, 1, TOP3_WIDGETS).unionByName(top_k(5, 2, TOP5_WIDGETS)).unionByName(c3).unionByName(c4)
    scen = scen.withColumn("ScenarioOrder", F.col("ScenarioOrder").cast("int"))

    verdict = scen.groupBy("setting_id").agg(F.max(lf.round2(F.col("ExpectedQuality"))).alias("_best"))
    per = params.join(verdict, "setting_id", "left").withColumns(
        {
            "BestQuality": F.coalesce(F.col("_best"), base),
            "ProjectedRevenue": F.floor(all_rows.cast("double") * F.col("_retention")).cast("bigint") * F.col("_new_cpl"),
        }
    )
    per = per.withColumn("Achievable", F.coalesce(F.col("BestQuality") >= F.col("_target"), F.lit(False)))
    out = per.join(scen, "setting_id", "left")
    return out.select(
        "setting_id",
        "ScenarioOrder",
        *SCENARIO_COLUMNS,
        "BestQuality",
        "Achievable",
        F.col("ProjectedRevenue").cast("double").alias("ProjectedRevenue"),
    )
