"""The training rows of the lead quality model are dealt over more tasks as the table grows."""

from __future__ import annotations

import datetime as dt

from helpers import lead, leads_df

from leadscope.operators import model
from leadscope.operators.enrich import enrich_leads


class KeepsRows:
    """Stands in for the pipeline: its fit returns the rows it is given."""

    def fit(self, rows):
        return rows


def test_tasks_of_the_fit_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(model, "build_pipeline", KeepsRows)
    monkeypatch.setattr(model, "ROWS_PER_TASK", 10)
    rows = [lead(i, LeadCreated=dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)) for i in range(400)]
    train = model.train_lead_quality_model(enrich_leads(leads_df(spark, rows)))
    assert (train.count(), train.rdd.getNumPartitions()) == (400, 40)
    assert model.train_lead_quality_model(enrich_leads(leads_df(spark, rows[:5]))).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
