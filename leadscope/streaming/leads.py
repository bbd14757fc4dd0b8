"""Streaming upkeep of lead-quality figures as landed lead rows arrive.

Landed lead rows are read as a file stream (Parquet files appearing in a folder). Running
totals are kept in Spark's state store, saved in the query's checkpoint, so a stopped
query resumes where it left off without losing or double-counting rows. No watermark is
set: a row created weeks before its file still updates its own week, and no row is
dropped for lateness. State holds one entry per week (or per partner), which the calendar
(or the partner list) bounds.

Each micro-batch emits the complete totals, and a ``foreachBatch`` sink rewrites the
small results table from them; replaying a batch after a failure rewrites the same
content, so results are exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadscope import functions as lf
from leadscope.operators.enrich import enrich_leads
from leadscope.sources.leads import LEAD_ROW_SCHEMA, conform_leads


# Files older than the newest seen file by more than this are still accepted.
MAX_FILE_AGE = "36500d"


def lead_row_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lead rows arriving as Parquet files in ``source_dir``, conformed."""
    reader = spark.readStream.schema(LEAD_ROW_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_leads(reader.parquet(source_dir))


def weekly_totals(stream: DataFrame) -> DataFrame:
    """Running id, good and closed counts per YearWeek (dated rows only)."""
    return (
        enrich_leads(stream)
        .where(F.col("LeadCreated").isNotNull())
        .groupBy("YearWeek")
        .agg(
            F.count("VendorLeadID").alias("TotalLeads"),
            F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
            F.coalesce(F.sum("IsClosed"), F.lit(0)).cast("bigint").alias("ClosedLeads"),
        )
    )


def weekly_results(totals: DataFrame) -> DataFrame:
    """Weekly totals with their good and closed rates."""
    return totals.withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
            "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
        }
    )


def partner_totals(stream: DataFrame) -> DataFrame:
    """Running rows, ids, good and closed counts per Partner, null partner included.

    The null-partner group is kept so that the whole-table rate can be derived from the
    same state.
    """
    return (
        enrich_leads(stream)
        .groupBy("Partner")
        .agg(
            F.count(F.lit(1)).alias("Rows"),
            F.count("VendorLeadID").alias("TotalLeads"),
            F.coalesce(F.sum("IsGood"), F.lit(0)).cast("bigint").alias("GoodLeads"),
            F.coalesce(F.sum("IsClosed"), F.lit(0)).cast("bigint").alias("ClosedLeads"),
        )
    )


def partner_results(totals: DataFrame) -> DataFrame:
    """Per non-null partner: counts, rates and the lift over the whole-table good rate."""
    base = totals.agg(lf.rate_percent(F.sum("GoodLeads"), F.sum("Rows"))).scalar()
    rated = totals.where(F.col("Partner").isNotNull()).withColumns(
        {
            "QualityRate": lf.rate_percent(F.col("GoodLeads"), F.col("TotalLeads")),
            "ClosedRate": lf.rate_percent(F.col("ClosedLeads"), F.col("TotalLeads")),
        }
    )
    return rated.select(
        "Partner", "TotalLeads", "GoodLeads", "ClosedLeads", "QualityRate", "ClosedRate", (F.col("QualityRate") - base).alias("DeltaVsBaseline")
    )


def _rewrite(results_dir: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            finish(batch).write.mode("overwrite").parquet(results_dir)
        finally:
            batch.unpersist()

    return write


def start_weekly_quality(
    stream: DataFrame, results_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Starts the weekly-quality query; results are rewritten to ``results_dir`` per batch."""
    writer = (
        weekly_totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(_rewrite(results_dir, weekly_results))
        .option("checkpointLocation", checkpoint_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_partner_totals(
    stream: DataFrame, results_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Starts the per-partner totals query; results are rewritten to ``results_dir`` per batch."""
    writer = (
        partner_totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(_rewrite(results_dir, partner_results))
        .option("checkpointLocation", checkpoint_dir)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
