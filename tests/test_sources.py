"""Sources: file listings and conforming text input."""

from __future__ import annotations

import datetime as dt
import os

from helpers import lead, leads_df
from leadscope.sources.leads import conform_leads


def test_conform_parses_iso_text_and_casts_numbers_to_text(spark):
    df = leads_df(spark, [lead(0)]).drop("LeadCreated", "DebtLevel")
    df = df.selectExpr("*", "'2024-03-05 14:22:10' AS LeadCreated", "12500 AS DebtLevel")
    r = conform_leads(df).collect()[0]
    assert r["LeadCreated"] == dt.datetime(2024, 3, 5, 14, 22, 10) and r["DebtLevel"] == "12500"
