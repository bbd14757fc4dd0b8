"""Row-wise enrichment of lead rows: flags, calendar fields, creative parts, debt.

Every derived column depends on its own row only, so enrichment is a single narrow
projection: no shuffle, and any split of the input gives the same rows. Unused derived
columns are pruned by the optimizer when a later step does not read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.sources.leads import LEAD_ROW_COLUMNS

# Derived columns, in the order they follow the input columns.
QUALITY_FLAG_COLUMNS = ["IsGood", "IsBad", "IsClosed"]
CALENDAR_COLUMNS = ["Year", "Month", "MonthName", "Week", "YearWeek"]
WIDGET_COLUMNS = ["WidgetName_Clean", "AdSize", "FormPages", "AdDesign"]
CAMPAIGN_COLUMNS = ["IsCallCenter", "IsBranded"]
DEBT_COLUMNS = ["DebtLevel_Numeric", "DebtBracket"]
DERIVED_COLUMNS = QUALITY_FLAG_COLUMNS + CALENDAR_COLUMNS + WIDGET_COLUMNS + CAMPAIGN_COLUMNS + DEBT_COLUMNS
ENRICHED_COLUMNS = LEAD_ROW_COLUMNS + DERIVED_COLUMNS


def with_quality_flags(df: DataFrame) -> DataFrame:
    """Fills a null CallStatus with ``Unknown`` and adds IsGood, IsBad and IsClosed."""
    status = lf.fill_status(F.col("CallStatus"))
    return df.withColumn("CallStatus", status).withColumns(
        {
            "IsGood": lf.flag_good(F.col("CallStatus")),
            "IsBad": lf.flag_bad(F.col("CallStatus")),
            "IsClosed": lf.flag_closed(F.col("CallStatus")),
        }
    )


def with_calendar_fields(df: DataFrame) -> DataFrame:
    """Adds Year, Month, MonthName, Week (ISO) and YearWeek (Sunday-based) from LeadCreated."""
    ts = F.col("LeadCreated")
    return df.withColumns(
        {
            "Year": lf.date_year(ts),
            "Month": lf.date_month(ts),
            "MonthName": lf.date_month_name(ts),
            "Week": lf.date_iso_week(ts),
            "YearWeek": lf.date_year_week(ts),
        }
    )


def with_widget_parts(df: DataFrame) -> DataFrame:
    """Adds WidgetName_Clean (alias merged), AdSize, FormPages and AdDesign."""
    df = df.withColumn("WidgetName_Clean", lf.widget_clean(F.col("WidgetName")))
    clean = F.col("WidgetName_Clean")
    return df.withColumns(
        {
            "AdSize": lf.widget_ad_size(clean),
            "FormPages": lf.widget_form_pages(clean),
            "AdDesign": lf.widget_ad_design(clean),
        }
    )


def with_campaign_flags(df: DataFrame) -> DataFrame:
    """Adds IsCallCenter and IsBranded from the campaign names."""
    return df.withColumns(
        {
            "IsCallCenter": lf.flag_call_center(F.col("PublisherCampaignName")),
            "IsBranded": lf.flag_branded(F.col("AdvertiserCampaignName")),
        }
    )


def with_debt_bracket(df: DataFrame) -> DataFrame:
    """Adds DebtLevel_Numeric and DebtBracket from the typed DebtLevel."""
    df = df.withColumn("DebtLevel_Numeric", lf.debt_numeric(F.col("DebtLevel")))
    return df.withColumn("DebtBracket", lf.debt_bracket(F.col("DebtLevel_Numeric")))


def enrich_leads(df: DataFrame) -> DataFrame:
    """All row-wise derivations together: rewrites CallStatus and appends 16 columns.

    Drops no row and adds none. Input must be conformed lead rows.
    """
    out = with_debt_bracket(with_campaign_flags(with_widget_parts(with_calendar_fields(with_quality_flags(df)))))
    return out.select(*[c for c in df.columns], *DERIVED_COLUMNS)
