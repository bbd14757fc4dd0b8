"""Continuous workbook ingest: load workbook files as they arrive.

Arriving files come either as rows of a files table landing as Parquet files in a folder
(``path``, ``modified_at``, ``length``, ``content``: :func:`workbook_table_stream`), or
straight from an inbox folder (:func:`workbook_file_stream`). Spark's file scan skips
zero-byte files, so from an inbox folder an empty export is never seen and cannot be
reported as ``empty``; the files-table stream reports it.

The file stream source records every file it has handed to a micro-batch in the query's
checkpoint, so after any stop and restart each file is processed exactly once. Each
micro-batch decodes its files on the executors and writes lead rows, error rows and file
markers in one job to ``landing_dir/batch_id=N``; a replayed batch overwrites its own
folder, so no file is loaded twice or partly. Files are accepted whatever their
modification time, so a file that arrives after newer ones is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadscope.sources.leads import LEAD_ROW_SCHEMA
from leadscope.sources.workbooks import KIND_ERROR, KIND_ROW, as_files_table, decode_workbook_files, qualified_path

# Files older than the newest seen file by more than this are still accepted.
MAX_FILE_AGE = "36500d"

# Schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


# Schema of a files table.
FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def workbook_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a files table arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(FILES_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def workbook_file_stream(
    spark: SparkSession, inbox_dir: str, pattern: str = "*.xls*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Workbook files arriving in ``inbox_dir`` (recursively), paths relative to it."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_files_table(reader.load(inbox_dir), qualified_path(spark, inbox_dir))


def start_workbook_ingest(
    files: DataFrame, landing_dir: str, checkpoint_dir: str, available_now: bool = True, query_name: str | None = None
) -> StreamingQuery:
    """Starts loading arriving workbook files into ``landing_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_workbook_files(batch)
        decoded.write.mode("overwrite").partitionBy("kind").parquet(f"{landing_dir}/batch_id={batch_id}")

    writer = files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _landing(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(landing_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or len(fs.listStatus(p)) == 0:
        return None
    return spark.read.option("basePath", landing_dir).parquet(landing_dir)


def streamed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landed lead rows of a streaming ingest."""
    df = _landing(spark, landing_dir)
    if df is None:
        return spark.createDataFrame([], LEAD_ROW_SCHEMA)
    return df.where(F.col("kind") == KIND_ROW).select(*[F.col(f.name).cast(f.dataType) for f in LEAD_ROW_SCHEMA.fields])


def streamed_errors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The error output of a streaming ingest: path, Reason, Missing."""
    df = _landing(spark, landing_dir)
    schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("Reason", T.StringType()), T.StructField("Missing", T.ArrayType(T.StringType()))]
    )
    if df is None:
        return spark.createDataFrame([], schema)
    return df.where(F.col("kind") == KIND_ERROR).select(F.col("SourceFile").alias("path"), "Reason", "Missing")
