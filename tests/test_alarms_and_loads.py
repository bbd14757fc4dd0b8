"""Partner alarms and figures by load day against row-by-row and whole-table calculations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from fractions import Fraction

from helpers import lead, leads_df

from leadscope.operators import load_figures as lo
from leadscope.operators.alarms import partner_quality_alarms
from leadscope.operators.enrich import enrich_leads
from leadscope.operators.overview import overview_summary
from leadscope.operators.segments import count_segments_above_target
from leadscope.streaming import leads as sl
from leadscope.streaming import partner_alarms as pa

DAY = dt.datetime(2024, 5, 1, 9)


def made_up_leads(days: int = 40, partners: int = 4) -> list[dict]:
    """Leads of partners whose quality drops for a while, each partner at its own time."""
    rng, rows = random.Random(2), []
    for day in range(days):
        for p in range(partners):
            for _ in range(rng.randint(0, 25)):
                share = 0.5 if day < 12 + 4 * p else 0.05 if day < 16 + 4 * p else 0.9 if p % 2 else 0.3
                rows.append(lead(len(rows), Partner=f"p{p}" if rng.random() < 0.95 else None, FileModified=DAY + dt.timedelta(days=day),
                                 LeadCreated=DAY + dt.timedelta(days=day - rng.randint(0, 60)), State=rng.choice(["CA", "NY", None]),
                                 WidgetName=f"w-{rng.randint(1, 6)}-A-1DC", VendorLeadID=rng.choice(["a", None, "b", "c"]),
                                 CallStatus=rng.choice(["Closed", "EP Sent"]) if rng.random() < share else rng.choice(["No", None, "Unable to Contact"])))
    return rows


def expected_alarms(rows: list[dict]) -> set[tuple]:
    totals = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in {(r["SourceFile"], r["SourceRow"], r["FileModified"]): r for r in rows}.values():
        if r["Partner"] is not None:
            day = totals[r["Partner"]][r["FileModified"].date()]
            day[0] += 1
            day[1] += r["CallStatus"] in ("Closed", "EP Sent")
    alarms = set()
    for partner, days in totals.items():
        usual_rows = usual_good = 0
        missing, opened, most = Fraction(0), None, 0
        for day, (n, good) in sorted(days.items()):
            if usual_rows < 100:
                usual_rows, usual_good = usual_rows + n, usual_good + good
                continue
            missing = max(Fraction(0), missing + Fraction(3, 4) * Fraction(usual_good, usual_rows) * n - good)
            if opened and missing == 0:
                alarms.add((partner, opened, day, float(most)))
                opened = None
            elif not opened and missing >= 5:
                opened, most = day, missing
            most = max(most, missing)
        if opened:
            alarms.add((partner, opened, None, float(most)))
    return alarms


def test_alarms_equal_a_row_by_row_calculation(spark):
    rows = made_up_leads()
    expected = expected_alarms(rows)
    assert len(expected) >= 4 and any(closed is None for _, _, closed, _ in expected) and any(closed for _, _, closed, _ in expected)
    assert {tuple(r) for r in partner_quality_alarms(enrich_leads(leads_df(spark, rows + rows[::3]))).collect()} == expected
    assert partner_quality_alarms(enrich_leads(leads_df(spark, rows[:90]))).collect() == []


def test_streamed_alarms_are_corrected_by_late_rows(spark, scratch):
    rows = made_up_leads()
    source, results, state = (os.path.join(scratch, x) for x in ("in", "out", "state"))
    assert pa.current_alarms(spark, results).collect() == []
    # Later days arrive first; the last stage brings copies only. The query restarts after each.
    for part in (rows[len(rows) // 2 :], rows[: len(rows) // 2], rows[::5]):
        leads_df(spark, part).write.mode("append").parquet(source)
        pa.start_partner_alarms(sl.lead_row_stream(spark, source), results, state).awaitTermination()
    assert {tuple(r) for r in pa.current_alarms(spark, results).collect()} == expected_alarms(rows)


def test_partner_days_keep_a_bit_per_counted_row_and_repeat_nothing(spark, scratch):
    rows = leads_df(spark, [lead(i, Partner="p", FileModified=DAY, SourceFile="f", SourceRow=i, CallStatus="Closed" if i % 3 else None) for i in range(1, 401)])
    rows = enrich_leads(rows).select("SourceFile", "SourceRow", "FileModified", "Partner", "IsGood")
    odd, upper = rows.where("SourceRow % 2 = 1"), rows.where("SourceRow > 200")
    # The second batch is repeated, as after a stop; half of it was counted before, and the third brings copies only.
    for batch_id, part in ((0, odd), (1, upper), (1, upper), (2, odd.unionByName(odd))):
        days = pa.add_to_partner_days(part, scratch, batch_id)
    assert [tuple(r) for r in days.collect()] == [("p", DAY.date(), 300, rows.where("IsGood = 1 and (SourceRow % 2 = 1 or SourceRow > 200)").count())]
    assert spark.read.parquet(f"{scratch}/counted/batch=000000000000").count() == 400 // 64 + 1


def test_no_loads_give_no_figures(spark, scratch):
    assert lo.figures_by_load_day(lo.summed_loads(spark, os.path.join(scratch, "none"))).collect() == []
