"""One spelling for labels that differ only in case, spacing or dash style."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ("CallStatus", "WidgetName", "Partner", "PublisherCampaignName", "AdvertiserCampaignName", "State")


def label_key(label: Column) -> Column:
    """The label in lower case with plain hyphens and single spaces, equal for all its variants."""
    spaced = F.trim(F.regexp_replace(label, r"\p{IsWhite_Space}+", " "))
    return F.lower(F.regexp_replace(spaced, r"[\u2010-\u2015\u2212]", "-"))


def label_variants(rows: DataFrame) -> DataFrame:
    """Every label with another spelling: Column, Label, Canonical (the most frequent one), Rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("Column"), F.col(c).alias("Label")) for c in LABEL_COLUMNS])
    labels = rows.select(F.inline(pairs)).where(F.col("Label").isNotNull()).groupBy("Column", "Label").agg(F.count("*").alias("Rows"))
    spellings = Window.partitionBy("Column", "_key")
    return (
        labels.withColumn("_key", label_key(F.col("Label")))
        .withColumn("_spellings", F.count("*").over(spellings))
        .withColumn("Canonical", F.first("Label").over(spellings.orderBy(F.desc("Rows"), "Label")))
        .where("_spellings > 1")
        .select("Column", "Label", "Canonical", "Rows")
    )


def with_canonical_labels(rows: DataFrame, variants: DataFrame) -> DataFrame:
    """``rows`` with each label replaced by its canonical spelling; all else stays as it is."""
    out = rows
    for c in LABEL_COLUMNS:
        changed = variants.where((F.col("Column") == c) & (F.col("Label") != F.col("Canonical")))
        changed = changed.select(F.col("Label").alias("_label"), F.col("Canonical").alias("_canonical"))
        out = out.join(changed, F.col(c) == F.col("_label"), "left")
        out = out.withColumn(c, F.coalesce("_canonical", c)).drop("_label", "_canonical")
    return out
