"""Intermediate tables in the cluster's shared folder, and column helpers the operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.session import new_output_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: The folder of each table that write_table wrote in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared folder and returns the written table.

    Later steps read the files, so a lost executor never forces the steps before it to run again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def drop_table(table: DataFrame) -> None:
    """Deletes the folder that ``write_table`` made for ``table``, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def text_of(df: DataFrame, name: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(df[name], F.lit(""))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that would clash with the result columns ``names``, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])
