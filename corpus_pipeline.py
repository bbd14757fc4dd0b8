"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with all their
columns; the last returns the place of every document in the training sequences. ``run`` writes each
stage's result to the cluster's shared folder and reads it back as the next one's input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm import exact_dedup, packing, personal_data, quality_rules, simhash
from leadscope.llm.tables import write_table


#: Columns that the stages work on; all others pass through untouched, whatever their names.
WORKED_ON = ("doc_id", "text", "lang", "source")


def _on_documents(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``work`` to the columns in ``WORKED_ON`` and returns its rows with all columns of ``docs``."""
    others = [c for c in docs.columns if c not in WORKED_ON]
    held = F.struct(F.lit(0).alias("none"), *others).alias("others")
    done = work(docs.select(*[c for c in docs.columns if c in WORKED_ON], held))
    return done.select(*[F.col("others")[c].alias(c) if c in others else c for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    measured = lambda d: write_table(quality_rules.measure_texts(d), "measured")
    return _on_documents(docs, lambda d: quality_rules.judge_texts(measured(d)).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal text, keeps the one with the smallest id."""
    return _on_documents(docs, lambda d: exact_dedup.mark_exact_copies(exact_dedup.with_text_digest(d)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keeps the document with the smallest id."""
    return _on_documents(docs, lambda d: simhash.mark_near_copies(simhash.with_fingerprint(d)).where("kept"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and brings the text lengths up to date."""
    clean = _on_documents(docs, lambda d: personal_data.redact(personal_data.find_personal_data(d)))
    lengths = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return clean.withColumns(lengths).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(write_table(packing.token_pieces(docs, tokenizer, end_id=1), "token-pieces"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
