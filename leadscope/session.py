"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder set with ``SparkContext.setCheckpointDir``. When
    neither is set it raises: only the caller knows a folder that all executors share.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            conf = None
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by all executors")
    return conf.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/leadscope/{name}-{uuid.uuid4().hex[:12]}"


def new_run_dir(folder: str) -> str:
    """A subfolder of ``folder`` for the output of one run; see :func:`committed_runs`."""
    return f"{folder}/run={uuid.uuid4().hex[:12]}"


def committed_runs(spark: SparkSession, folder: str) -> list[str]:
    """The subfolders of ``folder`` whose run committed in full; a stopped run never counts.

    ``folder`` may hold wildcards; the runs are sorted by path.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().getParent().toString() for s in found or [])


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage by writing it to the checkpoint folder.

    For small intermediate results (such as pre-aggregated cells) that several branches of
    a plan read: every branch then reads the written copy instead of recomputing it from
    the lead table, and a lost executor never forces a recomputation.
    """
    spark = df.sparkSession
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
    return df.checkpoint(eager=True)
