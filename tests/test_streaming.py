"""Streaming upkeep ends equal to the batch figures after staged arrivals and restarts."""

from __future__ import annotations

import datetime as dt
import os

from compare import normalized, close
from helpers import lead, leads_df
from xlsx import workbook

from leadscope.operators.enrich import enrich_leads
from leadscope.sources.leads import LEAD_COLUMNS
from leadscope.streaming import leads as sl
from leadscope.streaming import score_gate as gate
from leadscope.streaming import workbooks as sw


def same(a, b) -> bool:
    ga, gb = normalized([tuple(r) for r in a.collect()]), normalized([tuple(r) for r in b.collect()])
    return len(ga) == len(gb) and all(close(x, y) for x, y in zip(ga, gb))


def made_up_rows():
    rows = []
    for i in range(120):
        created = dt.datetime(2024, 1, 1) + dt.timedelta(days=(i * 37) % 200, hours=i % 24)
        rows.append(lead(i, LeadCreated=created if i % 23 else None, Partner=f"p{i % 4}" if i % 11 else None,
                         CallStatus=["Closed", "EP Sent", "No", None][i % 4], VendorLeadID=None if i % 13 == 0 else f"L{i}",
                         SourceFile=f"f{i % 5}.xlsx", FileModified=dt.datetime(2024, 8, 1) + dt.timedelta(days=i % 5)))
    return rows + rows[:7]


def test_workbook_stream_loads_each_file_once(spark, scratch):
    arriving, landing, ck = (os.path.join(scratch, x) for x in ("arriving", "landing", "ck"))
    header = LEAD_COLUMNS
    good = workbook([header, [dt.datetime(2024, 3, 5), "VW1", "Closed", "w-1-A-1DC", "p", "Web", "Generic", "CA", "100", 4, 2]])
    batches = [
        {"a.xlsx": good, "empty.xlsx": b""},
        {"b.xlsx": good, "old.xls": bytes.fromhex("D0CF11E0A1B11AE1")},
    ]
    for files in batches:
        frame = spark.createDataFrame(
            [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files.items()],
            "path string, modified_at timestamp_ntz, length bigint, content binary",
        )
        frame.write.mode("append").parquet(arriving)
        sw.start_workbook_ingest(sw.workbook_table_stream(spark, arriving), landing, ck).awaitTermination()
        sw.start_workbook_ingest(sw.workbook_table_stream(spark, arriving), landing, ck).awaitTermination()
    rows = sw.streamed_rows(spark, landing).collect()
    assert sorted(r["SourceFile"] for r in rows) == ["a.xlsx", "b.xlsx"]
    errors = {r["path"]: r["Reason"] for r in sw.streamed_errors(spark, landing).collect()}
    assert errors == {"empty.xlsx": "empty", "old.xls": "legacy_format"}


def test_old_files_are_counted(spark, scratch):
    source, out = os.path.join(scratch, "old-files"), os.path.join(scratch, "old-weekly")
    rows = leads_df(spark, made_up_rows())
    rows.coalesce(1).write.parquet(source)
    (old,) = [f for f in os.listdir(source) if f.endswith(".parquet")]
    month_ago = os.stat(f"{source}/{old}").st_mtime - 30 * 86400
    os.utime(f"{source}/{old}", (month_ago, month_ago))
    rows.coalesce(1).write.mode("append").parquet(source)
    seen = sl.lead_row_stream(spark, source, 1).writeStream.format("parquet").option("checkpointLocation", f"{out}-state")
    seen.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 2 * rows.count()


def test_score_gate_decides_each_sheet_row_once(spark, scratch):
    source, out, state = (os.path.join(scratch, x) for x in ("gate-in", "gate-out", "gate-state"))
    scores = [(4.0, None), (1.0, 5.0), (3.9, 3.9), (None, 2.0), (None, None), (float("nan"), None)]
    rows = leads_df(spark, [lead(i, AddressScore=a, PhoneScore=p) for i, (a, p) in enumerate(scores)])
    # The second stage brings a row that is new and copies of all others, after a restart.
    for part in (rows.where("SourceRow != 1"), rows):
        part.write.mode("append").parquet(source)
        gate.start_score_gate(sl.lead_row_stream(spark, source), out, state).awaitTermination()
    accepted = sorted(tuple(r)[1:2] + tuple(r)[4:] for r in gate.gated_leads(spark, out, "accepted").collect())
    aside = {r["SourceRow"]: (r["AddressScore"], r["Decision"]) for r in gate.gated_leads(spark, out, "set_aside").collect()}
    assert accepted == [(0, 4.0, None, "accept"), (1, 1.0, 5.0, "accept")]
    assert aside == {2: (3.9, "low_score"), 3: (None, "low_score"), 4: (None, "no_score"), 5: (None, "no_score")}
    assert gate.gated_leads(spark, os.path.join(scratch, "none"), "accepted").count() == 0
