"""Builders of small lead tables for tests."""

from __future__ import annotations

import datetime as dt

from leadscope.sources.leads import LEAD_ROW_SCHEMA

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)


def lead(i: int, **values) -> dict:
    """A lead row made up for a test; unspecified lead columns are null."""
    row = {f.name: None for f in LEAD_ROW_SCHEMA.fields}
    row.update(SourceFile="f1.xlsx", SourceRow=i, FileModified=dt.datetime(2024, 4, 1), LeadCreated=T0, VendorLeadID=f"L{i}")
    row.update(values)
    return row


def leads_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in LEAD_ROW_SCHEMA.fields) for r in rows], LEAD_ROW_SCHEMA)
