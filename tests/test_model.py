"""Good-lead model: held-out quality on later leads, and consistent scores."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from leadscope.operators import model as md
from leadscope.plans import jobs


def test_held_out_quality_meets_bounds(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    leads = jobs.enriched_leads(spark, tables)
    fitted = md.train_lead_quality_model(leads)
    path = os.path.join(scratch, "model")
    fitted.write().save(path)
    from pyspark.ml import PipelineModel

    r = md.evaluate_model(PipelineModel.load(path), leads).collect()[0]
    dated = leads.where(F.col("LeadCreated").isNotNull())
    assert r["TrainRows"] + r["TestRows"] == dated.count()
    assert r["TrainRows"] >= 50000
    assert r["AUC"] >= 0.62
    assert abs(r["MeanPredicted"] - r["TestGoodRate"]) <= 3.0

    scores = md.score_leads(fitted, leads)
    assert scores.count() == r["TestRows"]
    bounds = scores.agg(F.min("Score"), F.max("Score")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    features = md.model_frame(leads).where(F.col("LeadCreated") >= F.lit("2025-07-01").cast("timestamp_ntz"))
    same_features = (
        fitted.transform(features)
        .withColumn("Score", F.col("probability").cast("string"))
        .groupBy(*md.CATEGORICAL_FEATURES)
        .agg(F.count_distinct("Score").alias("n"))
        .agg(F.max("n"))
        .collect()[0][0]
    )
    assert same_features == 1
