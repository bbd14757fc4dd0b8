"""Sketch-based estimates against exact counts and ranks."""

from __future__ import annotations

import bisect
import os

import duckdb

from leadscope.plans import jobs


def test_distinct_leads_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r["Partner"]: r for r in jobs.approx_distinct_leads_by_partner(spark, tables).collect()}
    exact = duckdb.sql(
        f"SELECT Partner, count(*) AS n, count(DISTINCT VendorLeadID) AS d FROM '{tables}/lead_rows.parquet' "
        "WHERE Partner IS NOT NULL GROUP BY Partner"
    ).fetchall()
    assert len(got) == len(exact)
    for partner, n, d in exact:
        r = got[partner]
        assert r["Rows"] == n
        assert (r["DistinctLeads"] == 0) if d == 0 else abs(r["DistinctLeads"] - d) <= 0.05 * d


def test_debt_quantiles_are_values_within_one_percent_of_rank(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    leads = jobs.enriched_leads(spark, tables)
    values: dict[str, list[float]] = {}
    for r in leads.where("DebtBracket IS NOT NULL").select("DebtBracket", "DebtLevel_Numeric").collect():
        values.setdefault(r[0], []).append(r[1])
    got = jobs.approx_debt_quantiles(spark, tables).collect()
    assert {r["DebtBracket"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["DebtBracket"]])
        n = len(vals)
        assert r["Rows"] == n
        estimates = [r["P25"], r["P50"], r["P75"], r["P90"]]
        assert estimates == sorted(estimates)
        for p, est in zip((0.25, 0.5, 0.75, 0.9), estimates):
            assert est in set(vals)
            lo, hi = bisect.bisect_left(vals, est), bisect.bisect_right(vals, est)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
