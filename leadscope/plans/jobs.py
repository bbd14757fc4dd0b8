"""Ready-to-run jobs: each reads the tables in ``tables_dir`` and returns one result.

``tables_dir`` holds one Parquet dataset per table (``lead_rows.parquet``,
``workbook_files.parquet``, ``report_settings.parquet``). Every job reads whole tables and
returns a lazy ``DataFrame``; no lead data passes through the driver (the report run reads
one parameter row and counts the tables it wrote). Jobs that must write a table (the
enriched table, exports, landed workbooks, models) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.operators import actions as ac
from leadscope.operators import backtest as bt
from leadscope.operators import combinations as cb
from leadscope.operators import display as dp
from leadscope.operators import driver_effects as de
from leadscope.operators import enrich as en
from leadscope.operators import fair_ranking as fr
from leadscope.operators import history as hs
from leadscope.operators import hygiene as hy
from leadscope.operators import labels as lb
from leadscope.operators import model as md
from leadscope.operators import overview as ov
from leadscope.operators import scenarios as sc
from leadscope.operators import segments as sg
from leadscope.operators import traffic_mix as tm
from leadscope.operators import trends as tr
from leadscope.plans import report as rp
from leadscope.plans import tables as tb
from leadscope.session import new_output_dir
from leadscope.sources import csv_export
from leadscope.sources import workbooks as wb
from leadscope.sources.leads import PROVENANCE_FIELDS, read_lead_rows
from leadscope.sources.settings import read_report_settings, validate_report_settings

_PROVENANCE = [f.name for f in PROVENANCE_FIELDS]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lead rows with the declared schema (NaN scores as null)."""
    return read_lead_rows(spark, table_path(tables_dir, "lead_rows"))


def raw_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lead rows exactly as stored."""
    return spark.read.parquet(table_path(tables_dir, "lead_rows"))


def landed_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lead rows with the declared types and every value as landed (NaN scores kept)."""
    return read_lead_rows(spark, table_path(tables_dir, "lead_rows"), nan_to_null_scores=False)


def enriched_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.enrich_leads(lead_rows(spark, tables_dir))


def report_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_report_settings(spark, table_path(tables_dir, "report_settings"))


# Row-wise derivations.


def conform_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with the declared schema; NaN scores become null."""
    return lead_rows(spark, tables_dir)


def lead_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad and closed flags from the call status; a missing status reads Unknown."""
    df = en.with_quality_flags(lead_rows(spark, tables_dir))
    return df.select(*_PROVENANCE, "CallStatus", *en.QUALITY_FLAG_COLUMNS)


def campaign_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-centre and branded-campaign flags from the campaign names."""
    df = en.with_campaign_flags(lead_rows(spark, tables_dir))
    return df.select(*_PROVENANCE, "PublisherCampaignName", "AdvertiserCampaignName", *en.CAMPAIGN_COLUMNS)


def lead_calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, month label, ISO week and Sunday-based year-week of each lead."""
    df = en.with_calendar_fields(lead_rows(spark, tables_dir))
    return df.select(*_PROVENANCE, "LeadCreated", *en.CALENDAR_COLUMNS)


def widget_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creative id with its alias merged, split into ad size, form pages and design."""
    df = en.with_widget_parts(lead_rows(spark, tables_dir))
    return df.select(*_PROVENANCE, "WidgetName", *en.WIDGET_COLUMNS)


def debt_numeric_bracket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed debt parsed into a number and one of four brackets."""
    df = en.with_debt_bracket(lead_rows(spark, tables_dir))
    return df.select(*_PROVENANCE, "DebtLevel", *en.DEBT_COLUMNS)


# Overview.


def baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table counts and good and closed rates."""
    return ov.baseline_metrics(enriched_leads(spark, tables_dir))


def target_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of both rates from the target rate."""
    return ov.target_gap(enriched_leads(spark, tables_dir))


def lead_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last creation time and whole days between."""
    return ov.lead_date_range(enriched_leads(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact call status, largest first."""
    return ov.status_distribution(enriched_leads(spark, tables_dir))


def quality_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad and remaining rows with their shares."""
    return ov.quality_breakdown(enriched_leads(spark, tables_dir))


def best_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner, state and widget with the highest good share."""
    return ov.best_segments(enriched_leads(spark, tables_dir))


def overview_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview in one row: totals, rates, gaps, dates, best segments."""
    return ov.overview_summary(enriched_leads(spark, tables_dir))


def overview_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overview as display strings."""
    return ov.overview_display_text(enriched_leads(spark, tables_dir))


def report_display_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, weekly, above-target, scenario and chart-label figures as display strings."""
    return dp.report_display_text(enriched_leads(spark, tables_dir))


# Segments and drivers.


def segment_stats_any(spark: SparkSession, tables_dir: str, column: str = "State", min_sample: int = sg.DEFAULT_MIN_SAMPLE) -> DataFrame:
    """Segment table of one column (State by default)."""
    return sg.segment_stats_any(enriched_leads(spark, tables_dir), column, min_sample)


def segment_stats_widget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per creative."""
    return sg.segment_by_widget(enriched_leads(spark, tables_dir))


def segment_stats_form_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-page against two-page forms."""
    return sg.segment_by_form_pages(enriched_leads(spark, tables_dir))


def segment_stats_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per partner with at least 100 leads."""
    return sg.segment_by_partner(enriched_leads(spark, tables_dir))


def segment_stats_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per state (the flagship query)."""
    return sg.segment_by_state(enriched_leads(spark, tables_dir))


def segment_stats_debt_bracket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per debt bracket."""
    return sg.segment_by_debt_bracket(enriched_leads(spark, tables_dir))


def segment_stats_address_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per address score."""
    return sg.segment_by_address_score(enriched_leads(spark, tables_dir))


def segment_stats_phone_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per phone score."""
    return sg.segment_by_phone_score(enriched_leads(spark, tables_dir))


def segment_stats_ad_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per ad size."""
    return sg.segment_by_ad_size(enriched_leads(spark, tables_dir))


def campaign_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per publisher campaign name."""
    return sg.campaign_quality(enriched_leads(spark, tables_dir))


def call_center_vs_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-centre traffic against the rest."""
    return sg.call_center_vs_online(enriched_leads(spark, tables_dir))


def branded_vs_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branded campaigns against the rest."""
    return sg.branded_vs_generic(enriched_leads(spark, tables_dir))


def top_bottom_widgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst 5 creatives."""
    return sg.top_bottom_widgets(enriched_leads(spark, tables_dir))


def top_bottom_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst 10 states."""
    return sg.top_bottom_states(enriched_leads(spark, tables_dir))


def driver_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver dimension's segment table as one table."""
    return sg.driver_segment_report(enriched_leads(spark, tables_dir))


def rounded_driver_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drivers report with rates rounded for display."""
    return sg.rounded_driver_tables(enriched_leads(spark, tables_dir))


def driver_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data of the four comparison charts."""
    return sg.driver_comparison(enriched_leads(spark, tables_dir))


def widget_state_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per creative and state pair."""
    return sg.widget_state_cells(enriched_leads(spark, tables_dir))


def partner_campaign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality per partner, call-centre against other traffic."""
    return sg.partner_campaign_cells(enriched_leads(spark, tables_dir))


def address_phone_score_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and volume per pair of validation scores."""
    return sg.address_phone_score_grid(enriched_leads(spark, tables_dir))


def segments_above_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets, states and partners at or above the target."""
    return sg.segments_above_target(enriched_leads(spark, tables_dir))


def count_segments_above_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each reach the target."""
    return sg.count_segments_above_target(enriched_leads(spark, tables_dir))


# Trends.


def weekly_quality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly figures numbered in time order."""
    return tr.weekly_quality_stats(enriched_leads(spark, tables_dir))


def weekly_trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend, correlation, p-value and verdict."""
    return tr.weekly_trend_summary(enriched_leads(spark, tables_dir))


def weekly_trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against fitted weekly rate, baseline and target."""
    return tr.weekly_trend_line(enriched_leads(spark, tables_dir))


def monthly_quality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures."""
    return tr.monthly_quality_stats(enriched_leads(spark, tables_dir))


def daily_lead_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume and quality."""
    return tr.daily_lead_volume(enriched_leads(spark, tables_dir))


def weekly_stats_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly figures per partner."""
    return tr.weekly_stats_by_partner(enriched_leads(spark, tables_dir))


def trend_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trend and verdict per widget, state and partner."""
    return tr.trend_by_segment(enriched_leads(spark, tables_dir))


def late_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late leads reach their export, per creation week."""
    return tr.late_lead_rows(enriched_leads(spark, tables_dir))


# Optimization.


def leads_in_top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead rows as landed (CallStatus and scores unchanged) plus WidgetName_Clean and IsGood."""
    rows = lead_rows(spark, tables_dir)
    flagged = landed_lead_rows(spark, tables_dir).withColumns(
        {
            "WidgetName_Clean": lf.widget_clean(F.col("WidgetName")),
            "IsGood": lf.flag_good(lf.fill_status(F.col("CallStatus"))),
        }
    )
    return sc.leads_in_top_segments(en.enrich_leads(rows), flagged)


def scenario_top_widgets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if: buy only the best 3 or 5 widgets."""
    return sc.scenario_top_widgets(enriched_leads(spark, tables_dir))


def scenario_widgets_and_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if: best widgets in the best states."""
    return sc.scenario_widgets_and_states(enriched_leads(spark, tables_dir))


def scenario_score_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if: only high validation scores."""
    return sc.scenario_score_filter(enriched_leads(spark, tables_dir))


def optimization_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report's scenario table to the shared folder and returns it, read back."""
    path = new_output_dir(spark, "scenarios")
    sc.optimization_scenarios(enriched_leads(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def target_feasibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best displayed scenario rate against the target."""
    return sc.target_feasibility(enriched_leads(spark, tables_dir))


def revenue_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue now against the projected price and volume."""
    return sc.revenue_projection(enriched_leads(spark, tables_dir))


def scenario_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each scenario."""
    return sc.scenario_revenue(enriched_leads(spark, tables_dir))


def widget_restriction_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and volume for every number of best widgets."""
    return sc.widget_restriction_curve(enriched_leads(spark, tables_dir))


def state_restriction_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and volume for every number of best states."""
    return sc.state_restriction_curve(enriched_leads(spark, tables_dir))


def max_volume_widgets_at_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest best-widget set that still reaches the target."""
    return sc.max_volume_widgets_at_target(enriched_leads(spark, tables_dir))


def validate_report_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks each parameter set against the allowed ranges."""
    return validate_report_settings(report_settings(spark, tables_dir))


def scenario_sweep_by_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenarios, verdict and revenue for every valid parameter set."""
    return sc.scenario_sweep_by_settings(enriched_leads(spark, tables_dir), report_settings(spark, tables_dir))


# Hygiene.


def repeated_lead_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files landed more than once, with extra copies."""
    return hy.repeated_lead_rows(lead_rows(spark, tables_dir))


def duplicate_vendor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor ids in several sheet rows."""
    return hy.duplicate_vendor_ids(lead_rows(spark, tables_dir))


def lead_data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each of sixteen data checks."""
    return hy.lead_data_quality_profile(raw_lead_rows(spark, tables_dir))


def approx_distinct_leads_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vendor ids per partner."""
    return hy.approx_distinct_leads_by_partner(lead_rows(spark, tables_dir))


def approx_debt_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated debt quartiles and 90th percentile per bracket."""
    return hy.approx_debt_quantiles(enriched_leads(spark, tables_dir))


# Workbook ingest.


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "workbook_files"))


def ingest_lead_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands every workbook file into a new landing folder and returns the landed rows."""
    landing = new_output_dir(spark, "landing")
    files = workbook_files(spark, tables_dir)
    wb.ingest_workbooks(files, landing)
    return wb.landed_rows(spark, landing)


def workbook_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook files that give no rows, with the reason."""
    return wb.workbook_errors(wb.decode_workbook_files(workbook_files(spark, tables_dir)))


# Maintained tables and exports.


def enrich_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the enriched lead table to the shared folder and returns it, read back."""
    path = new_output_dir(spark, "enriched")
    tb.write_enriched(lead_rows(spark, tables_dir), path)
    return spark.read.parquet(path)


def incremental_enrich_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings a new enriched table up to date with the landed table."""
    path = new_output_dir(spark, "enriched-incremental")
    tb.append_new_file_versions(lead_rows(spark, tables_dir), path)
    return tb.enriched_table(spark, path)


def export_leads_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the enriched table as CSV and returns the export read back with its schema."""
    path = new_output_dir(spark, "export-csv")
    enriched = enriched_leads(spark, tables_dir)
    csv_export.write_leads_csv(enriched, path)
    return csv_export.read_leads_csv(spark, path, enriched.schema)


def upsert_latest_lead_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all landed rows into a new latest-status table."""
    target = new_output_dir(spark, "latest-status")
    rows = landed_lead_rows(spark, tables_dir)
    tb.merge_latest_status(rows, target)
    return tb.latest_status_table(spark, target)


# Good-lead model.


def lead_quality_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the good-lead model on leads before the cut date, saves it, and evaluates it."""
    leads = enriched_leads(spark, tables_dir)
    path = new_output_dir(spark, "lead-quality-model")
    md.train_lead_quality_model(leads).write().save(path)
    return md.evaluate_model(PipelineModel.load(path), leads)


def lead_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves the model, scores leads from the cut date on, writes and returns the scores."""
    leads = enriched_leads(spark, tables_dir)
    model_path = new_output_dir(spark, "lead-quality-model")
    md.train_lead_quality_model(leads).write().save(model_path)
    scores_path = new_output_dir(spark, "lead-quality-scores")
    md.score_leads(PipelineModel.load(model_path), leads).write.parquet(scores_path)
    return spark.read.parquet(scores_path)


# Scheduled report.

# The parameter set a scheduled run uses unless told otherwise: the standard values.
STANDARD_SETTING_ID = 1


def quality_report_run(spark: SparkSession, tables_dir: str, setting_id: int = STANDARD_SETTING_ID) -> DataFrame:
    """Runs the whole report for one parameter set into a new folder; returns its manifest."""
    settings = rp.settings_from_table(report_settings(spark, tables_dir), setting_id)
    return rp.run_quality_report(lead_rows(spark, tables_dir), settings, new_output_dir(spark, "quality-report"))


def segment_lift_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion test of each segment against the rest."""
    return sg.segment_lift_significance(enriched_leads(spark, tables_dir))


def partner_cost_per_good_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price paid per good lead, by partner."""
    return sg.partner_cost_per_good_lead(enriched_leads(spark, tables_dir))


# Changes over time, recommendations and label spellings.


def lead_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every lead's call-status periods and returns them, read back."""
    path = new_output_dir(spark, "status-history")
    hs.lead_status_history(lead_rows(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def weekly_quality_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly good rates as known at each month's start, against the final ones."""
    return hs.weekly_quality_as_known(lead_rows(spark, tables_dir))


def time_to_sale_by_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each partner's leads take to close, with those still open counted."""
    return hs.time_to_sale_by_partner(lead_rows(spark, tables_dir))


def best_traffic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which widgets to buy in which states to reach the target closed rate at the most volume."""
    return tm.best_traffic_mix(enriched_leads(spark, tables_dir))


def unusual_quality_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simplest combinations of creative, source and profile with far better or worse leads."""
    return cb.unusual_quality_combinations(enriched_leads(spark, tables_dir))


def backtest_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each optimization scenario promised at a month's start, and what it then delivered."""
    return bt.backtest_scenarios(enriched_leads(spark, tables_dir))


def fair_segment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets, states and partners of every size, small ones pulled towards the average."""
    return fr.fair_segment_ranking(enriched_leads(spark, tables_dir))


def independent_driver_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each driver's values do to the odds of a good lead, all others held equal."""
    return de.independent_driver_effects(enriched_leads(spark, tables_dir))


def quality_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in the good rate, split into mix and rate effects."""
    return hs.quality_change_drivers(enriched_leads(spark, tables_dir))


def traffic_actions_by_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Widgets and states to focus on, keep or pause, per parameter set."""
    return ac.traffic_actions_by_settings(enriched_leads(spark, tables_dir), report_settings(spark, tables_dir))


def form_pages_ab_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-page against two-page forms at equal partner and state."""
    return ac.form_pages_ab_test(enriched_leads(spark, tables_dir))


def merge_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the label variants and the lead table with canonical labels; returns the variants."""
    rows = landed_lead_rows(spark, tables_dir)
    path = new_output_dir(spark, "label-variants")
    lb.label_variants(rows).write.parquet(path)
    variants = spark.read.parquet(path)
    lb.with_canonical_labels(rows, variants).write.parquet(new_output_dir(spark, "canonical-leads"))
    return variants
