"""Maintained tables: incremental enrichment, latest-status merges and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import os

from compare import normalized
from helpers import lead, leads_df

from leadscope.operators.enrich import enrich_leads
from leadscope.operators.hygiene import latest_lead_status


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def landed(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/lead_rows.parquet")


def test_latest_status_prefers_newest_file_and_counts_sheet_rows(spark, scratch):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        lead(1, VendorLeadID="X", CallStatus="Callback", FileModified=old, SourceFile="a"),
        lead(1, VendorLeadID="X", CallStatus="Callback", FileModified=old, SourceFile="a"),
        lead(7, VendorLeadID="X", CallStatus="Closed", FileModified=new, SourceFile="b"),
        lead(2, VendorLeadID="X ", CallStatus="No", FileModified=new, SourceFile="a"),
        lead(3, VendorLeadID=None, FileModified=new),
    ]
    out = {r["VendorLeadID"]: r for r in latest_lead_status(leads_df(spark, rows)).collect()}
    assert set(out) == {"X", "X "}
    assert out["X"]["CallStatus"] == "Closed" and out["X"]["LoadCount"] == 2
