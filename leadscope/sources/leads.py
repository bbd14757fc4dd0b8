"""The landed lead table: declared schema, reading and conforming.

Lead rows carry where they came from (``SourceFile``, ``SourceRow``, ``FileModified``)
followed by the lead columns of the spreadsheet export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Provenance columns: the export file, the data row within it (from 1) and the file time.
PROVENANCE_FIELDS = [
    T.StructField("SourceFile", T.StringType()),
    T.StructField("SourceRow", T.LongType()),
    T.StructField("FileModified", T.TimestampNTZType()),
]

# Lead columns of an export, in sheet order.
LEAD_FIELDS = [
    T.StructField("LeadCreated", T.TimestampNTZType()),
    T.StructField("VendorLeadID", T.StringType()),
    T.StructField("CallStatus", T.StringType()),
    T.StructField("WidgetName", T.StringType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("PublisherCampaignName", T.StringType()),
    T.StructField("AdvertiserCampaignName", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("DebtLevel", T.StringType()),
    T.StructField("AddressScore", T.DoubleType()),
    T.StructField("PhoneScore", T.DoubleType()),
]

LEAD_ROW_SCHEMA = T.StructType(PROVENANCE_FIELDS + LEAD_FIELDS)
LEAD_ROW_COLUMNS = [f.name for f in LEAD_ROW_SCHEMA.fields]
LEAD_COLUMNS = [f.name for f in LEAD_FIELDS]
SCORE_COLUMNS = ("AddressScore", "PhoneScore")
# Lead columns an export must have; the two scores are optional.
REQUIRED_LEAD_COLUMNS = [c for c in LEAD_COLUMNS if c not in SCORE_COLUMNS]


class MissingColumnsError(ValueError):
    """Raised when input lacks required lead columns; names all of them."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing required lead columns: " + ", ".join(self.missing))


def nan_to_null(c: Column) -> Column:
    """A NaN double becomes null (``NaN >= 4`` would otherwise be true in Spark)."""
    return F.when(~F.isnan(c), c)


def _typed(df: DataFrame, field: T.StructField, nan_to_null_scores: bool = True) -> Column:
    name = field.name
    if name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(name)
    col = F.col(name)
    source = df.schema[name].dataType
    if isinstance(field.dataType, T.TimestampNTZType) and isinstance(source, T.StringType):
        col = F.to_timestamp_ntz(col)
    elif isinstance(field.dataType, T.StringType) and not isinstance(source, T.StringType):
        col = col.cast("string")
    else:
        col = col.cast(field.dataType)
    if name in SCORE_COLUMNS and nan_to_null_scores:
        col = nan_to_null(col)
    return col.alias(name)


def conform_leads(df: DataFrame, provenance: bool = True, nan_to_null_scores: bool = True) -> DataFrame:
    """Gives lead rows the declared schema, in declared order, one output row per input row.

    Values are unchanged except that NaN scores become null; text is neither trimmed nor
    case-folded. A missing score column is added as null. Missing required columns raise
    one :class:`MissingColumnsError` naming all of them. ISO text dates are parsed. With
    ``nan_to_null_scores=False`` NaN scores are kept as landed.
    """
    fields = (PROVENANCE_FIELDS if provenance else []) + LEAD_FIELDS
    required = [f.name for f in fields if f.name not in SCORE_COLUMNS]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*[_typed(df, f, nan_to_null_scores) for f in fields])


def read_lead_rows(spark: SparkSession, path: str, nan_to_null_scores: bool = True) -> DataFrame:
    """Reads landed lead rows (Parquet) and conforms them to the declared schema."""
    return conform_leads(spark.read.parquet(path), nan_to_null_scores=nan_to_null_scores)
