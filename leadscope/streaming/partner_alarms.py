"""Quality alarms kept current while exports stream in.

The state lies in the query's checkpoint folder: which sheet rows are already counted, so that copies
count once whenever they arrive, and each partner's totals per load day. Rows may arrive in any order:
every micro-batch works the alarms out anew from the day totals, so a late row corrects the alarms it
touches. The day totals are bounded by partners and calendar days; of the counted sheet rows, 64
neighbours in a file share one number, a bit each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadscope.operators.alarms import partner_days, quality_alarms
from leadscope.operators.enrich import with_quality_flags
from leadscope.operators.hygiene import SHEET_ROW_KEY
from leadscope.session import committed_runs, new_run_dir

ALARM_SCHEMA = "Partner string, Opened date, Closed date, MissingGood double"
DAY_SCHEMA = "Partner string, LoadDay date, Rows bigint, GoodLeads bigint"
COUNTED_SCHEMA = "SourceFile string, FileModified timestamp_ntz, Word bigint, Counted bigint"
#: What 64 neighbouring sheet rows have in common.
WORD_KEY = ["SourceFile", "FileModified", "Word"]


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id:012d}"


def _earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> list[str]:
    """A finished run of each earlier micro-batch, in order; a batch that was repeated has several equal ones."""
    runs = {run.rpartition("/run=")[0]: run for run in committed_runs(spark, f"{folder}/batch=*")}
    return [run for batch, run in runs.items() if batch.rpartition("=")[2] < f"{batch_id:012d}"]


def add_to_partner_days(rows: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """Adds the sheet rows of a micro-batch that no earlier one had; returns the totals of all batches.

    Only the state of earlier batches is read, so a batch that is repeated after a stop adds the same again.
    """
    spark = rows.sparkSession
    counted_dir, days_dir = f"{state_dir}/counted", f"{state_dir}/days"
    counted_runs, days_runs = (_earlier_batches(spark, folder, batch_id) for folder in (counted_dir, days_dir))
    rows = rows.withColumns({"Word": F.shiftright("SourceRow", 6), "Place": F.col("SourceRow").bitwiseAND(F.lit(63)).cast("int")})
    new = rows = rows.repartition(*WORD_KEY).distinct().persist()
    try:
        bits = rows.groupBy(*WORD_KEY).agg(F.bit_or(F.expr("shiftleft(1L, Place)")).alias("Counted"))
        bits.write.parquet(new_run_dir(_batch_dir(counted_dir, batch_id)))
        if counted_runs:
            counted = spark.read.schema(COUNTED_SCHEMA).parquet(*counted_runs).groupBy(*WORD_KEY).agg(F.bit_or("Counted").alias("Counted"))
            new = rows.join(counted, WORD_KEY, "left").where(F.coalesce(F.getbit("Counted", "Place"), F.lit(0)) == 0)
        days = partner_days(new)
        if days_runs:
            days = days.unionByName(spark.read.schema(DAY_SCHEMA).parquet(days_runs[-1]))
            days = days.groupBy("Partner", "LoadDay").agg(F.sum("Rows").alias("Rows"), F.sum("GoodLeads").alias("GoodLeads"))
        path = new_run_dir(_batch_dir(days_dir, batch_id))
        days.write.parquet(path)
    finally:
        rows.unpersist()
    return spark.read.schema(DAY_SCHEMA).parquet(path)


def start_partner_alarms(
    stream: DataFrame, results_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Starts the alarm query; read its table with :func:`current_alarms`.

    Each micro-batch writes the whole alarm table as a new version, so readers never see half of one,
    and a batch that is repeated after a stop gives the same alarms again.
    """
    rows = with_quality_flags(stream).where(F.col("Partner").isNotNull()).select(*SHEET_ROW_KEY, "Partner", "IsGood")

    def write(batch: DataFrame, batch_id: int) -> None:
        days = add_to_partner_days(batch, f"{checkpoint_dir}/partner-days", batch_id)
        quality_alarms(days).write.parquet(new_run_dir(_batch_dir(results_dir, batch_id)))

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alarms(spark: SparkSession, results_dir: str) -> DataFrame:
    """The alarm table after the latest finished micro-batch; empty before the first."""
    versions = committed_runs(spark, f"{results_dir}/batch=*")
    return spark.read.schema(ALARM_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], ALARM_SCHEMA)
