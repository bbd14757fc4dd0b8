"""Row-wise derivations against worked examples, including odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lead, leads_df

from leadscope.operators import enrich as en

CALENDAR = [
    (dt.datetime(2020, 12, 31), "2020-W52", 53, "Dec 2020"),
    (dt.datetime(2021, 1, 1), "2021-W00", 53, "Jan 2021"),
    (dt.datetime(2021, 1, 3), "2021-W01", 53, "Jan 2021"),
    (dt.datetime(2021, 1, 4), "2021-W01", 1, "Jan 2021"),
    (dt.datetime(2023, 1, 1), "2023-W01", 52, "Jan 2023"),
    (dt.datetime(2023, 12, 31), "2023-W53", 52, "Dec 2023"),
    (dt.datetime(2024, 1, 1), "2024-W00", 1, "Jan 2024"),
    (dt.datetime(2024, 1, 7), "2024-W01", 1, "Jan 2024"),
    (dt.datetime(2025, 12, 31), "2025-W52", 1, "Dec 2025"),
    (None, None, None, None),
]


def test_calendar_fields(spark):
    rows = [lead(i, LeadCreated=c[0]) for i, c in enumerate(CALENDAR)]
    got = {r["SourceRow"]: r for r in en.with_calendar_fields(leads_df(spark, rows)).collect()}
    for i, (ts, year_week, week, month_name) in enumerate(CALENDAR):
        r = got[i]
        assert (r["YearWeek"], r["Week"], r["MonthName"]) == (year_week, week, month_name), ts


WIDGETS = [
    ("w-300250-Offer-1DC-blue", "w-302252-Offer-1DC-blue", "302252", "1DC", "Offer-1DC-blue"),
    ("w-302252-Offer-2DC", "w-302252-Offer-2DC", "302252", "2DC", "Offer-2DC"),
    ("w-728090-Offer-12DC", "w-728090-Offer-12DC", "728090", None, "Offer-12DC"),
    ("w-300250", "w-302252", "302252", None, ""),
    ("plain", "plain", None, None, ""),
    ("w–728090-Offer-1DC-plain", "w–728090-Offer-1DC-plain", None, "1DC", "1DC-plain"),
    ("x-w-12-3DC--", "x-w-12-3DC--", "12", "3DC", "12-3DC--"),
    (None, None, None, None, None),
]


def test_widget_parts(spark):
    rows = [lead(i, WidgetName=w[0]) for i, w in enumerate(WIDGETS)]
    got = {r["SourceRow"]: r for r in en.with_widget_parts(leads_df(spark, rows)).collect()}
    for i, expected in enumerate(WIDGETS):
        r = got[i]
        assert (r["WidgetName"], r["WidgetName_Clean"], r["AdSize"], r["FormPages"], r["AdDesign"]) == expected


DEBTS = [
    ("0", 0.0, "0-10K"),
    ("$10,000", 10000.0, "0-10K"),
    (" $12,500 ", 12500.0, "10-20K"),
    ("12,500.00", 12500.0, "10-20K"),
    ("10000.01", 10000.01, "10-20K"),
    ("2e4", 20000.0, "10-20K"),
    ("30,000", 30000.0, "20-30K"),
    ("1,000,000", 1000000.0, "30K+"),
    ("1000001", 1000001.0, None),
    ("-5", -5.0, None),
    ("-250", -250.0, None),
    ("+7", 7.0, "0-10K"),
    (".5", 0.5, "0-10K"),
    ("\t42\n", 42.0, "0-10K"),
    ("10001-15000", None, None),
    ("Over 50k", None, None),
    ("10d", None, None),
    ("nan", None, None),
    ("inf", None, None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
]


def test_debt_numeric_and_bracket(spark):
    rows = [lead(i, DebtLevel=d[0]) for i, d in enumerate(DEBTS)]
    got = {r["SourceRow"]: r for r in en.with_debt_bracket(leads_df(spark, rows)).collect()}
    for i, (text, amount, bracket) in enumerate(DEBTS):
        r = got[i]
        assert r["DebtLevel_Numeric"] == (pytest.approx(amount) if amount is not None else None), text
        assert r["DebtBracket"] == bracket, text


STATUSES = [
    ("Closed", 1, 0, 1),
    ("EP Sent", 1, 0, 0),
    ("EP Received", 1, 0, 0),
    ("EP Confirmed", 1, 0, 0),
    ("Unable to Contact", 0, 1, 0),
    ("Contacted - Invalid Profile", 0, 1, 0),
    ("Contacted - Doesn't Qualify", 0, 1, 0),
    ("Contacted – Invalid Profile", 0, 0, 0),
    ("closed", 0, 0, 0),
    ("Closed ", 0, 0, 0),
    ("EP sent", 0, 0, 0),
    ("CLOSED", 0, 0, 0),
    (None, 0, 0, 0),
]


def test_quality_flags(spark):
    rows = [lead(i, CallStatus=s[0]) for i, s in enumerate(STATUSES)]
    got = {r["SourceRow"]: r for r in en.with_quality_flags(leads_df(spark, rows)).collect()}
    for i, (status, good, bad, closed) in enumerate(STATUSES):
        r = got[i]
        assert r["CallStatus"] == (status if status is not None else "Unknown")
        assert (r["IsGood"], r["IsBad"], r["IsClosed"]) == (good, bad, closed), status


def test_campaign_flags(spark):
    cases = [
        ("Inbound Call Center", "Search-BRANDED", 1, 1),
        ("call center", "Unbranded", 0, 1),
        (None, "Generic", 0, 0),
        ("Web Form", None, 0, 0),
    ]
    rows = [lead(i, PublisherCampaignName=c[0], AdvertiserCampaignName=c[1]) for i, c in enumerate(cases)]
    got = {r["SourceRow"]: r for r in en.with_campaign_flags(leads_df(spark, rows)).collect()}
    for i, (_, _, cc, br) in enumerate(cases):
        assert (got[i]["IsCallCenter"], got[i]["IsBranded"]) == (cc, br)


def test_enrich_keeps_every_row_and_splitting_changes_nothing(spark):
    rows = [lead(i, CallStatus="Closed" if i % 3 else None, WidgetName=f"w-30225{i % 4}-A-1DC") for i in range(40)]
    rows += [rows[0], rows[1]]
    df = leads_df(spark, rows)
    one = sorted(map(tuple, en.enrich_leads(df.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, en.enrich_leads(df.repartition(7)).collect()), key=str)
    assert len(one) == len(rows) and one == many
    assert en.enrich_leads(df).columns == en.ENRICHED_COLUMNS


def test_conform_turns_nan_scores_into_nulls_and_names_missing_columns(spark):
    from leadscope.sources.leads import MissingColumnsError, conform_leads

    df = leads_df(spark, [lead(0, AddressScore=float("nan"), PhoneScore=4.0)])
    r = conform_leads(df).collect()[0]
    assert r["AddressScore"] is None and r["PhoneScore"] == 4.0
    no_scores = conform_leads(df.drop("AddressScore", "PhoneScore")).collect()[0]
    assert no_scores["AddressScore"] is None and no_scores["PhoneScore"] is None
    with pytest.raises(MissingColumnsError) as err:
        conform_leads(df.drop("CallStatus", "State"))
    assert err.value.missing == ["CallStatus", "State"]


@pytest.mark.parametrize(
    "x,text,rounded",
    [(3.125, "3.12", 3.12), (2.675, "2.67", 2.67), (-0.405, "-0.41", -0.41), (1234.565, "1234.57", 1234.57),
     (0.005, "0.01", 0.01), (1.005, "1.00", 1.0), (28.999999999999996, "29.00", 29.0), (9.596, "9.60", 9.6)],
)
def test_two_place_rounding_uses_the_exact_binary_value(spark, x, text, rounded):
    from pyspark.sql import functions as F

    from leadscope.functions.rates import fixed2, round2

    r = spark.createDataFrame([(x,)], "x double").select(fixed2(F.col("x")).alias("t"), round2(F.col("x")).alias("r")).collect()[0]
    assert r["t"] == text == f"{x:.2f}"
    assert r["r"] == rounded == round(x, 2)


def test_day_counts_ignore_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from leadscope.functions.calendar import whole_days_between

    rows = [
        (dt.datetime(2024, 11, 2, 0, 30), dt.datetime(2024, 11, 3, 0, 0), 0),
        (dt.datetime(2024, 3, 9, 12, 0), dt.datetime(2024, 3, 10, 12, 0), 1),
        (dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 3, 1, 0), 1),
        (dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 4, 12), -1),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(whole_days_between(F.col("a"), F.col("b")).alias("d"), "want").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["d"] for r in got] == [r["want"] for r in got]
