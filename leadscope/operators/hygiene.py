"""Data hygiene of the landed lead table: copies, re-exported ids, profile and estimates.

Landed rows that agree in ``SourceFile``, ``SourceRow`` and ``FileModified`` are copies of
one sheet row (a file loaded twice). A vendor lead id may legitimately occur in several
sheet rows when a later export repeats a lead with a newer call status.

All steps are aggregations. Where a group could be hot (one file or one id holding a large
share of rows), copies are collapsed first on a wider key that spreads evenly, then
counted per group with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope import functions as lf
from leadscope.functions.flags import BAD_STATUSES, GOOD_STATUSES
from leadscope.sources.leads import LEAD_ROW_COLUMNS

SHEET_ROW_KEY = ["SourceFile", "SourceRow", "FileModified"]


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly over Spark's shuffle partitions by all their columns, so copies stay together.

    Groupings on keys that hardly repeat, such as vendor ids, keep almost every row of a task in
    memory. After this step that is a shuffle partition, not a whole split of compressed files.
    """
    return rows.repartition(*rows.columns)


def repeated_lead_rows(rows: DataFrame) -> DataFrame:
    """Per export file with copied rows: its rows, distinct sheet rows and extra copies."""
    per_row = rows.groupBy(*SHEET_ROW_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("SourceFile").agg(
        F.sum("_copies").cast("bigint").alias("Rows"), F.count(F.lit(1)).alias("DistinctRows")
    )
    return per_file.withColumn("ExtraRows", F.col("Rows") - F.col("DistinctRows")).where(F.col("ExtraRows") > 0)


def duplicate_vendor_ids(rows: DataFrame) -> DataFrame:
    """Vendor ids found in at least two distinct sheet rows, with files, statuses and dates.

    Exact copies count once; ids are compared exactly as stored; null ids are left out.
    """
    sheet_rows = (
        dealt_evenly(rows.select(*SHEET_ROW_KEY, "VendorLeadID", "CallStatus").where(F.col("VendorLeadID").isNotNull()))
        .groupBy(*SHEET_ROW_KEY, "VendorLeadID", "CallStatus")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    ids = sheet_rows.groupBy("VendorLeadID").agg(
        F.count(F.lit(1)).alias("Occurrences"),
        F.count_distinct("SourceFile").alias("Files"),
        F.count_distinct("CallStatus").alias("Statuses"),
        F.min("FileModified").alias("FirstSeen"),
        F.max("FileModified").alias("LastSeen"),
    )
    return ids.where(F.col("Occurrences") >= 2)


def latest_lead_status(rows: DataFrame) -> DataFrame:
    """One row per vendor id: every column of its latest sheet row, and LoadCount.

    Latest means greatest FileModified, then SourceFile, then SourceRow. LoadCount is the
    number of distinct sheet rows carrying the id. Null ids are left out.
    """
    sheet_rows = rows.where(F.col("VendorLeadID").isNotNull()).distinct()
    order = F.struct("FileModified", "SourceFile", "SourceRow")
    latest = sheet_rows.groupBy("VendorLeadID").agg(
        F.max_by(F.struct(*[F.col(c) for c in LEAD_ROW_COLUMNS]), order).alias("_row"),
        F.count(F.lit(1)).alias("LoadCount"),
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in LEAD_ROW_COLUMNS], "LoadCount")


# Profile checks, in report order.
PROFILE_CHECKS = (
    "LeadCreated_null",
    "VendorLeadID_null",
    "CallStatus_null",
    "CallStatus_unlisted",
    "WidgetName_null",
    "WidgetName_no_size",
    "WidgetName_no_form",
    "Partner_null",
    "State_null",
    "DebtLevel_null",
    "DebtLevel_unparsed",
    "DebtLevel_out_of_range",
    "AddressScore_null",
    "AddressScore_nan",
    "PhoneScore_null",
    "PhoneScore_nan",
)


def lead_data_quality_profile(raw_rows: DataFrame) -> DataFrame:
    """Rows failing each of sixteen checks and their share of all rows, in one scan.

    ``raw_rows`` are landed rows before NaN scores are made null, so NaN and null are
    counted apart.
    """
    clean = lf.widget_clean(F.col("WidgetName"))
    amount = lf.debt_numeric(F.col("DebtLevel"))
    status = F.col("CallStatus")
    conds = {
        "LeadCreated_null": F.col("LeadCreated").isNull(),
        "VendorLeadID_null": F.col("VendorLeadID").isNull(),
        "CallStatus_null": status.isNull(),
        "CallStatus_unlisted": status.isNotNull() & ~status.isin(*GOOD_STATUSES, *BAD_STATUSES),
        "WidgetName_null": F.col("WidgetName").isNull(),
        "WidgetName_no_size": F.col("WidgetName").isNotNull() & lf.widget_ad_size(clean).isNull(),
        "WidgetName_no_form": F.col("WidgetName").isNotNull() & lf.widget_form_pages(clean).isNull(),
        "Partner_null": F.col("Partner").isNull(),
        "State_null": F.col("State").isNull(),
        "DebtLevel_null": F.col("DebtLevel").isNull(),
        "DebtLevel_unparsed": F.col("DebtLevel").isNotNull() & amount.isNull(),
        "DebtLevel_out_of_range": amount.isNotNull() & lf.debt_bracket(amount).isNull(),
        "AddressScore_null": F.col("AddressScore").isNull(),
        "AddressScore_nan": F.coalesce(F.isnan("AddressScore"), F.lit(False)),
        "PhoneScore_null": F.col("PhoneScore").isNull(),
        "PhoneScore_nan": F.coalesce(F.isnan("PhoneScore"), F.lit(False)),
    }
    one = raw_rows.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.coalesce(conds[name], F.lit(False))).alias(name) for name in PROFILE_CHECKS],
    )
    long = one.select("_all", F.inline(F.array(*[F.struct(F.lit(n).alias("Check"), F.col(n).alias("Rows")) for n in PROFILE_CHECKS])))
    return long.select(
        "Check",
        F.col("Rows").cast("bigint").alias("Rows"),
        F.try_divide(F.col("Rows").cast("double"), F.col("_all").cast("double")).alias("Share"),
    )


# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_leads_by_partner(leads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per partner: exact rows and a HyperLogLog estimate of distinct vendor ids."""
    return (
        leads.where(F.col("Partner").isNotNull())
        .groupBy("Partner")
        .agg(F.count(F.lit(1)).alias("Rows"), F.approx_count_distinct("VendorLeadID", rsd).cast("double").alias("DistinctLeads"))
    )


# Accuracy of the quantile sketch: rank error is at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_debt_quantiles(leads: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per debt bracket: rows and approximate 25th, 50th, 75th and 90th debt percentiles."""
    q = F.percentile_approx("DebtLevel_Numeric", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = leads.where(F.col("DebtBracket").isNotNull()).groupBy("DebtBracket").agg(F.count(F.lit(1)).alias("Rows"), q.alias("_q"))
    return agg.select(
        "DebtBracket",
        "Rows",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("P25", "P50", "P75", "P90"))],
    )
