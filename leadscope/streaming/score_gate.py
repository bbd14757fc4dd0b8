"""Filtering leads at capture: each arriving row is accepted or set aside by its scores.

A decision depends on its row alone, so the stream keeps no state and takes rows in any order,
however late. Every micro-batch writes folders of its own in the two result tables; a replayed
batch replaces them. Copies of a sheet row that arrive later get the same decision and are reduced
to one row when the tables are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadscope.operators.hygiene import SHEET_ROW_KEY
from leadscope.plans.tables import path_exists
from leadscope.sources.leads import LEAD_ROW_SCHEMA

MIN_SCORE = 4.0
ACCEPT, LOW_SCORE, NO_SCORE = "accept", "low_score", "no_score"

_COLUMNS = ["SourceFile", "SourceRow", "FileModified", "VendorLeadID", "AddressScore", "PhoneScore"]
GATE_SCHEMA = T.StructType([LEAD_ROW_SCHEMA[c] for c in _COLUMNS] + [T.StructField("Decision", T.StringType())])


def score_decision(min_score: float = MIN_SCORE) -> Column:
    """``accept`` if either score reaches the minimum, ``no_score`` without any, else ``low_score``."""
    best = F.greatest("AddressScore", "PhoneScore")  # skips a null
    return F.when(best >= F.lit(float(min_score)), ACCEPT).when(best.isNull(), NO_SCORE).otherwise(LOW_SCORE)


def start_score_gate(
    stream: DataFrame,
    results_dir: str,
    checkpoint_dir: str,
    min_score: float = MIN_SCORE,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts the gate; rows go to the tables ``accepted`` and ``set_aside`` in ``results_dir``."""
    decided = stream.select(*_COLUMNS, score_decision(min_score).alias("Decision"))

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = F.col("Decision") == ACCEPT
        for table, rows in (("accepted", batch.where(accepted)), ("set_aside", batch.where(~accepted))):
            rows.write.mode("overwrite").parquet(f"{results_dir}/{table}/batch_id={batch_id}")

    writer = decided.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def gated_leads(spark: SparkSession, results_dir: str, table: str) -> DataFrame:
    """One row per distinct sheet row of ``accepted`` or ``set_aside``; empty before the first batch."""
    path = f"{results_dir}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], GATE_SCHEMA)
    return spark.read.schema(GATE_SCHEMA).parquet(path).select(*GATE_SCHEMA.names).dropDuplicates(SHEET_ROW_KEY)
