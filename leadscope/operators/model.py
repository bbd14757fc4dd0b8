"""Good-lead model: predicts IsGood from a lead's creative, source and profile.

A Spark ML pipeline: features are hashed (``FeatureHasher``), so no vocabulary is built on
the driver however many creatives or partners exist, then a logistic regression is fit
with distributed optimisation. Nulls are simply absent features. The creation date is no
feature, so leads with the same features always get the same score.

Rows created before the cut date train the model; rows on or after it are scored and
evaluated. Rows without a creation date belong to neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CUT_DATE = dt.date(2025, 7, 1)

# Categorical features, as enriched columns (scores and flags are treated as categories).
CATEGORICAL_FEATURES = (
    "WidgetName_Clean",
    "FormPages",
    "AdSize",
    "Partner",
    "State",
    "DebtBracket",
    "IsCallCenter",
    "IsBranded",
    "AddressScore",
    "PhoneScore",
)
HASH_FEATURES = 1 << 18
#: Training rows that one task holds at most, give or take the chance of the deal.
ROWS_PER_TASK = 1_000_000


def _cut(cut_date: dt.date) -> F.Column:
    """Midnight of the cut date as a zone-less timestamp."""
    return F.to_timestamp_ntz(F.lit(cut_date.isoformat() + " 00:00:00"))


def model_frame(leads: DataFrame) -> DataFrame:
    """Enriched leads with a label and the model's input columns (dated rows only)."""
    cols = [F.col(c).cast("string").alias(c) for c in CATEGORICAL_FEATURES]
    return leads.where(F.col("LeadCreated").isNotNull()).select(
        "SourceFile",
        "SourceRow",
        "FileModified",
        "LeadCreated",
        "IsGood",
        F.col("IsGood").cast("double").alias("label"),
        *cols,
    )


def split_by_date(frame: DataFrame, cut_date: dt.date = DEFAULT_CUT_DATE) -> tuple[DataFrame, DataFrame]:
    before = F.col("LeadCreated") < _cut(cut_date)
    return frame.where(before), frame.where(~before)


def build_pipeline(reg_param: float = 1e-4, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=list(CATEGORICAL_FEATURES),
        categoricalCols=list(CATEGORICAL_FEATURES),
        outputCol="features",
        numFeatures=HASH_FEATURES,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter, standardization=False)
    return Pipeline(stages=[hasher, lr])


def train_lead_quality_model(leads: DataFrame, cut_date: dt.date = DEFAULT_CUT_DATE) -> PipelineModel:
    """Fits the pipeline on enriched leads created before ``cut_date``.

    The fit keeps its rows and goes over them in every step. They are counted and dealt evenly first, so
    that a larger table gives more tasks, not larger ones.
    """
    train, _ = split_by_date(model_frame(leads), cut_date)
    tasks = max(leads.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_TASK))
    return build_pipeline().fit(train.repartition(tasks, *train.columns))


def score_leads(model: PipelineModel, leads: DataFrame, cut_date: dt.date = DEFAULT_CUT_DATE) -> DataFrame:
    """Scores enriched leads created on or after ``cut_date``: provenance, IsGood and Score."""
    _, test = split_by_date(model_frame(leads), cut_date)
    scored = model.transform(test)
    return scored.select(
        "SourceFile", "SourceRow", "FileModified", "IsGood", vector_to_array("probability")[1].alias("Score")
    )


def evaluate_model(model: PipelineModel, leads: DataFrame, cut_date: dt.date = DEFAULT_CUT_DATE) -> DataFrame:
    """One row: TrainRows, TestRows, TestGoodRate, AUC and MeanPredicted (in percent)."""
    frame = model_frame(leads)
    train, test = split_by_date(frame, cut_date)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("TestRows"),
        (F.avg("label") * F.lit(100.0)).alias("TestGoodRate"),
        (F.avg(vector_to_array("probability")[1]) * F.lit(100.0)).alias("MeanPredicted"),
    )
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        train_rows.alias("TrainRows"), "TestRows", "TestGoodRate", F.lit(float(auc)).alias("AUC"), "MeanPredicted"
    )
