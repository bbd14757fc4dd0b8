"""Steps over all lead rows stay small per task: what is shuffled, held and read at once."""

from __future__ import annotations

import pytest
from helpers import lead, leads_df

from leadscope.operators import driver_effects, fair_ranking, history, hygiene, model
from leadscope.operators.enrich import enrich_leads


def plan_of(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.splitlines()


def assert_dealt_before_grouping(plan: list[str]) -> None:
    dealt = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning(SourceFile" in line)
    assert not any("Aggregate" in line or "Sort " in line for line in plan[dealt:])


@pytest.mark.parametrize(
    "job", [history.lead_status_history, history.weekly_quality_as_known, history.time_to_sale_by_partner, hygiene.duplicate_vendor_ids]
)
def test_rows_are_dealt_before_they_are_grouped_by_id(spark, capsys, job):
    assert_dealt_before_grouping(plan_of(job(leads_df(spark, [lead(1)])), capsys))


@pytest.mark.parametrize("module, job", [(fair_ranking, "fair_segment_ranking"), (driver_effects, "independent_driver_effects")])
def test_rows_are_dealt_before_copies_are_dropped(spark, capsys, monkeypatch, module, job):
    kept, materialize = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda df: kept.append(df) or materialize(df))
    getattr(module, job)(enrich_leads(leads_df(spark, [lead(1, Partner="p")])))
    assert_dealt_before_grouping(plan_of(kept[0], capsys))


def test_training_rows_are_dealt_evenly(spark, capsys, monkeypatch):
    class Pipeline:
        def fit(self, frame):
            return frame

    monkeypatch.setattr(model, "build_pipeline", Pipeline)
    assert_dealt_before_grouping(plan_of(model.train_lead_quality_model(enrich_leads(leads_df(spark, [lead(1)]))), capsys))
