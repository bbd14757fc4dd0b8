"""Reference SQL (DuckDB dialect) for the jobs in :mod:`leadscope.plans.jobs`.

Each constant states, independently of the Spark code, what one job returns, over views
named after the tables (``lead_rows``, ``report_settings``). Tests run both and compare.
Statements share the enrichment written once below as common table expressions.
"""

from __future__ import annotations

# Enrichment of lead_rows: NaN scores to null, Unknown status, flags, calendar, widget
# parts, campaign flags, debt amount and bracket.
ENRICHED_LEADS_CTE = r"""
conformed AS (
  SELECT SourceFile, CAST(SourceRow AS BIGINT) AS SourceRow, FileModified, LeadCreated, VendorLeadID,
         CallStatus, WidgetName, Partner, PublisherCampaignName, AdvertiserCampaignName, State, DebtLevel,
         CASE WHEN isnan(AddressScore) THEN NULL ELSE AddressScore END AS AddressScore,
         CASE WHEN isnan(PhoneScore) THEN NULL ELSE PhoneScore END AS PhoneScore,
         AddressScore AS RawAddressScore, PhoneScore AS RawPhoneScore
  FROM lead_rows
),
e1 AS (
  SELECT * REPLACE (coalesce(CallStatus, 'Unknown') AS CallStatus), CallStatus AS RawCallStatus,
         replace(WidgetName, 'w-300250', 'w-302252') AS WidgetName_Clean,
         trim(replace(replace(DebtLevel, ',', ''), '$', ''), __WHITESPACE__) AS _debt_text
  FROM conformed
),
leads AS (
  SELECT SourceFile, SourceRow, FileModified, LeadCreated, VendorLeadID, CallStatus, WidgetName, Partner,
         PublisherCampaignName, AdvertiserCampaignName, State, DebtLevel, AddressScore, PhoneScore, RawCallStatus,
         RawAddressScore, RawPhoneScore,
         CAST(CallStatus IN ('Closed', 'EP Sent', 'EP Received', 'EP Confirmed') AS INTEGER) AS IsGood,
         CAST(CallStatus IN ('Unable to Contact', 'Contacted - Invalid Profile', 'Contacted - Doesn''t Qualify') AS INTEGER) AS IsBad,
         CAST(CallStatus = 'Closed' AS INTEGER) AS IsClosed,
         CAST(year(LeadCreated) AS INTEGER) AS Year,
         CAST(month(LeadCreated) AS INTEGER) AS Month,
         strftime(LeadCreated, '%b %Y') AS MonthName,
         CAST(weekofyear(LeadCreated) AS INTEGER) AS Week,
         strftime(LeadCreated, '%Y-W%U') AS YearWeek,
         WidgetName_Clean,
         NULLIF(regexp_extract(WidgetName_Clean, 'w-([0-9]+)', 1), '') AS AdSize,
         NULLIF(regexp_extract(WidgetName_Clean, '-([0-9]DC)', 1), '') AS FormPages,
         CASE WHEN WidgetName_Clean IS NOT NULL THEN array_to_string(string_split(WidgetName_Clean, '-')[3:], '-') END AS AdDesign,
         CAST(coalesce(contains(PublisherCampaignName, 'Call Center'), false) AS INTEGER) AS IsCallCenter,
         CAST(coalesce(contains(lower(AdvertiserCampaignName), 'branded'), false) AS INTEGER) AS IsBranded,
         CASE WHEN regexp_full_match(_debt_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(_debt_text AS DOUBLE) END AS DebtLevel_Numeric
  FROM e1
),
enriched AS (
  SELECT *,
         CASE WHEN DebtLevel_Numeric >= 0 AND DebtLevel_Numeric <= 10000 THEN '0-10K'
              WHEN DebtLevel_Numeric > 10000 AND DebtLevel_Numeric <= 20000 THEN '10-20K'
              WHEN DebtLevel_Numeric > 20000 AND DebtLevel_Numeric <= 30000 THEN '20-30K'
              WHEN DebtLevel_Numeric > 30000 AND DebtLevel_Numeric <= 1000000 THEN '30K+' END AS DebtBracket
  FROM leads
),
baseline AS (
  SELECT CAST(count(*) AS BIGINT) AS TotalLeads,
         CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads,
         CAST(coalesce(sum(IsBad), 0) AS BIGINT) AS BadLeads,
         CAST(coalesce(sum(IsClosed), 0) AS BIGINT) AS ClosedLeads,
         CAST(coalesce(sum(IsGood), 0) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100 AS QualityRate,
         CAST(coalesce(sum(IsClosed), 0) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100 AS ClosedRate,
         min(LeadCreated) AS StartDate, max(LeadCreated) AS EndDate
  FROM enriched
)
"""

# White space as Python's str.isspace() defines it, as a SQL string literal.
WHITESPACE_LITERAL = "'" + "".join(chr(c) for c in range(0x110000) if chr(c).isspace()) + "'"
ENRICHED_LEADS_CTE = ENRICHED_LEADS_CTE.replace("__WHITESPACE__", WHITESPACE_LITERAL)

LEAD_ROW_COLS = (
    "SourceFile, SourceRow, FileModified, LeadCreated, VendorLeadID, CallStatus, WidgetName, Partner, "
    "PublisherCampaignName, AdvertiserCampaignName, State, DebtLevel, AddressScore, PhoneScore"
)


def _with(body: str) -> str:
    return "WITH " + ENRICHED_LEADS_CTE.strip() + "\n" + body.strip()


def _rate(part: str, whole: str) -> str:
    return f"(CAST({part} AS DOUBLE) / NULLIF(CAST({whole} AS DOUBLE), 0) * 100)"


def segment_sql(key: str, min_sample: int, key_out: str | None = None, key_type: str = "VARCHAR") -> str:
    """Segment table of one column: ids, good, closed, rates, delta and Position."""
    out = key_out or key
    return _with(
        f"""
, seg AS (
  SELECT {key} AS k, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
         CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads, CAST(coalesce(sum(IsClosed), 0) AS BIGINT) AS ClosedLeads
  FROM enriched WHERE {key} IS NOT NULL GROUP BY {key}
  HAVING count(VendorLeadID) >= {min_sample}
)
SELECT CAST(k AS {key_type}) AS {out}, TotalLeads, GoodLeads, ClosedLeads,
       {_rate('GoodLeads', 'TotalLeads')} AS QualityRate,
       {_rate('ClosedLeads', 'TotalLeads')} AS ClosedRate,
       {_rate('GoodLeads', 'TotalLeads')} - (SELECT QualityRate FROM baseline) AS DeltaVsBaseline,
       CAST(row_number() OVER (ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, k ASC) AS INTEGER) AS Position
FROM seg
"""
    )


CONFORM_LEAD_ROWS = _with(f"SELECT {LEAD_ROW_COLS} FROM conformed")


LEAD_QUALITY_FLAGS = _with("SELECT SourceFile, SourceRow, FileModified, CallStatus, IsGood, IsBad, IsClosed FROM enriched")

CAMPAIGN_FLAGS = _with(
    "SELECT SourceFile, SourceRow, FileModified, PublisherCampaignName, AdvertiserCampaignName, IsCallCenter, IsBranded FROM enriched"
)

LEAD_CALENDAR_FIELDS = _with(
    "SELECT SourceFile, SourceRow, FileModified, LeadCreated, Year, Month, MonthName, Week, YearWeek FROM enriched"
)

WIDGET_PARTS = _with(
    "SELECT SourceFile, SourceRow, FileModified, WidgetName, WidgetName_Clean, AdSize, FormPages, AdDesign FROM enriched"
)

DEBT_NUMERIC_BRACKET = _with("SELECT SourceFile, SourceRow, FileModified, DebtLevel, DebtLevel_Numeric, DebtBracket FROM enriched")

ENRICH_LEADS = _with(
    f"SELECT {LEAD_ROW_COLS}, IsGood, IsBad, IsClosed, Year, Month, MonthName, Week, YearWeek, WidgetName_Clean, AdSize, "
    "FormPages, AdDesign, IsCallCenter, IsBranded, DebtLevel_Numeric, DebtBracket FROM enriched"
)

_TEXT_COLS = (
    "SourceFile", "VendorLeadID", "CallStatus", "WidgetName", "Partner", "PublisherCampaignName", "AdvertiserCampaignName",
    "State", "DebtLevel", "MonthName", "YearWeek", "WidgetName_Clean", "AdSize", "FormPages", "AdDesign", "DebtBracket",
)

# The CSV export read back: the enriched table with empty text as null.
EXPORT_LEADS_CSV = (
    "SELECT * REPLACE ("
    + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _TEXT_COLS)
    + ") FROM ("
    + ENRICH_LEADS
    + ")"
)

BASELINE_METRICS = _with("SELECT TotalLeads, GoodLeads, BadLeads, ClosedLeads, QualityRate, ClosedRate FROM baseline")

TARGET_GAP = _with(
    """
SELECT CAST(9.6 AS DOUBLE) AS Target, QualityRate - CAST(9.6 AS DOUBLE) AS QualityGap,
       ClosedRate - CAST(9.6 AS DOUBLE) AS ClosedGap, CAST(9.6 AS DOUBLE) - ClosedRate AS ImprovementNeeded
FROM baseline
"""
)

LEAD_DATE_RANGE = _with(
    """
SELECT StartDate, EndDate,
       CAST(floor((epoch_us(EndDate) - epoch_us(StartDate)) / 86400000000.0) AS BIGINT) AS DurationDays
FROM baseline
"""
)

STATUS_DISTRIBUTION = _with(
    """
SELECT CallStatus, CAST(count(*) AS BIGINT) AS Count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CallStatus ASC) AS INTEGER) AS Position
FROM enriched GROUP BY CallStatus
"""
)

QUALITY_BREAKDOWN = _with(
    f"""
, parts AS (
  SELECT 'Good Leads' AS Category, GoodLeads AS Count, 1 AS Position, TotalLeads FROM baseline
  UNION ALL SELECT 'Bad Leads', BadLeads, 2, TotalLeads FROM baseline
  UNION ALL SELECT 'Unknown', TotalLeads - GoodLeads - BadLeads, 3, TotalLeads FROM baseline
)
SELECT Category, CAST(Count AS BIGINT) AS Count, {_rate('Count', 'TotalLeads')} AS Percentage, CAST(Position AS INTEGER) AS Position
FROM parts
"""
)

_BEST = """
, pairs AS (
  SELECT 'Partner' AS Dimension, Partner AS Segment, IsGood FROM enriched WHERE Partner IS NOT NULL
  UNION ALL SELECT 'State', State, IsGood FROM enriched WHERE State IS NOT NULL
  UNION ALL SELECT 'Widget', WidgetName_Clean, IsGood FROM enriched WHERE WidgetName_Clean IS NOT NULL
),
seg AS (SELECT Dimension, Segment, avg(IsGood) AS m, count(*) AS n FROM pairs GROUP BY Dimension, Segment),
best AS (
  SELECT Dimension, Segment, m * 100 AS Rate, CAST(n AS BIGINT) AS Leads,
         row_number() OVER (PARTITION BY Dimension ORDER BY m DESC, Segment ASC) AS rn
  FROM seg
)
"""

BEST_SEGMENTS = _with(_BEST + "SELECT Dimension, Segment, Rate, Leads FROM best WHERE rn = 1")

OVERVIEW_SUMMARY = _with(
    _BEST
    + """
SELECT TotalLeads, GoodLeads, BadLeads, ClosedLeads, QualityRate, ClosedRate,
       QualityRate - CAST(9.6 AS DOUBLE) AS QualityGap, ClosedRate - CAST(9.6 AS DOUBLE) AS ClosedGap,
       CAST(9.6 AS DOUBLE) - ClosedRate AS ImprovementNeeded, StartDate, EndDate,
       CAST(floor((epoch_us(EndDate) - epoch_us(StartDate)) / 86400000000.0) AS BIGINT) AS DurationDays,
       (SELECT Segment FROM best WHERE rn = 1 AND Dimension = 'Partner') AS BestPartner,
       (SELECT Segment FROM best WHERE rn = 1 AND Dimension = 'State') AS BestState,
       (SELECT Segment FROM best WHERE rn = 1 AND Dimension = 'Widget') AS BestWidget
FROM baseline
"""
)

OVERVIEW_DISPLAY_TEXT = (
    "WITH s AS ("
    + OVERVIEW_SUMMARY
    + """)
SELECT format('{:,}', TotalLeads) AS TotalText,
       format('{:.2f}', QualityRate) || '%' AS QualityText,
       format('{:.2f}', ClosedRate) || '%' AS ClosedText,
       format('{:.2f}', QualityGap) || 'pp vs target' AS QualityGapText,
       format('{:.2f}', ClosedGap) || 'pp vs target' AS ClosedGapText,
       '+' || format('{:.2f}', ImprovementNeeded) || 'pp' AS ImprovementText,
       strftime(StartDate, '%B %d, %Y') AS StartText,
       strftime(EndDate, '%B %d, %Y') AS EndText,
       CAST(DurationDays AS VARCHAR) || ' days' AS DurationText,
       left(BestWidget, 30) || '...' AS BestWidgetText
FROM s
"""
)

SEGMENT_STATS_ANY = segment_sql("State", 30, "Segment")
SEGMENT_STATS_WIDGET = segment_sql("WidgetName_Clean", 30)
SEGMENT_STATS_FORM_PAGES = segment_sql("FormPages", 30)
SEGMENT_STATS_PARTNER = segment_sql("Partner", 100)
SEGMENT_STATS_STATE = segment_sql("State", 30)
SEGMENT_STATS_DEBT_BRACKET = segment_sql("DebtBracket", 30)
SEGMENT_STATS_ADDRESS_SCORE = segment_sql("AddressScore", 30, key_type="DOUBLE")
SEGMENT_STATS_PHONE_SCORE = segment_sql("PhoneScore", 30, key_type="DOUBLE")
SEGMENT_STATS_AD_SIZE = segment_sql("AdSize", 30)
CALL_CENTER_VS_ONLINE = segment_sql("IsCallCenter", 1, key_type="INTEGER")
BRANDED_VS_GENERIC = segment_sql("IsBranded", 1, key_type="INTEGER")

CAMPAIGN_QUALITY = _with(
    f"""
SELECT PublisherCampaignName, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
       CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads,
       {_rate('coalesce(sum(IsGood), 0)', 'count(VendorLeadID)')} AS QualityRate
FROM enriched WHERE PublisherCampaignName IS NOT NULL GROUP BY PublisherCampaignName
"""
)


def _top_bottom_sql(key: str, k: int) -> str:
    seg = segment_sql(key, 30)
    return (
        "WITH s AS ("
        + seg
        + f""")
SELECT 'top' AS Side, {key}, TotalLeads, QualityRate, DeltaVsBaseline, Position FROM s WHERE Position <= {k}
UNION ALL
SELECT 'bottom', {key}, TotalLeads, QualityRate, DeltaVsBaseline, Position FROM s WHERE Position > (SELECT count(*) FROM s) - {k}
"""
    )


TOP_BOTTOM_WIDGETS = _top_bottom_sql("WidgetName_Clean", 5)
TOP_BOTTOM_STATES = _top_bottom_sql("State", 10)

_DRIVER_SEGMENTS = f"""
, pairs AS (
  SELECT 'Widget' AS Dimension, WidgetName_Clean AS Segment, CAST(NULL AS DOUBLE) AS SortValue, VendorLeadID, IsGood, IsClosed, 30 AS MinSample FROM enriched
  UNION ALL SELECT 'FormPages', FormPages, NULL, VendorLeadID, IsGood, IsClosed, 30 FROM enriched
  UNION ALL SELECT 'Partner', Partner, NULL, VendorLeadID, IsGood, IsClosed, 100 FROM enriched
  UNION ALL SELECT 'Campaign', PublisherCampaignName, NULL, VendorLeadID, IsGood, IsClosed, 0 FROM enriched
  UNION ALL SELECT 'State', State, NULL, VendorLeadID, IsGood, IsClosed, 30 FROM enriched
  UNION ALL SELECT 'DebtBracket', DebtBracket, NULL, VendorLeadID, IsGood, IsClosed, 30 FROM enriched
  UNION ALL SELECT 'AddressScore', CAST(AddressScore AS VARCHAR), AddressScore, VendorLeadID, IsGood, IsClosed, 30 FROM enriched
  UNION ALL SELECT 'PhoneScore', CAST(PhoneScore AS VARCHAR), PhoneScore, VendorLeadID, IsGood, IsClosed, 30 FROM enriched
),
seg AS (
  SELECT Dimension, Segment, SortValue, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
         CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads, CAST(coalesce(sum(IsClosed), 0) AS BIGINT) AS ClosedLeads
  FROM pairs WHERE Segment IS NOT NULL GROUP BY Dimension, Segment, SortValue
  HAVING count(VendorLeadID) >= max(MinSample)
),
report AS (
  SELECT Dimension, Segment, TotalLeads, GoodLeads,
         CASE WHEN Dimension <> 'Campaign' THEN ClosedLeads END AS ClosedLeads,
         {_rate('GoodLeads', 'TotalLeads')} AS QualityRate,
         CASE WHEN Dimension <> 'Campaign' THEN {_rate('ClosedLeads', 'TotalLeads')} END AS ClosedRate,
         CASE WHEN Dimension <> 'Campaign' THEN {_rate('GoodLeads', 'TotalLeads')} - (SELECT QualityRate FROM baseline) END AS DeltaVsBaseline,
         CASE WHEN Dimension <> 'Campaign' THEN CAST(row_number() OVER (
             PARTITION BY Dimension ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, SortValue ASC NULLS LAST, Segment ASC) AS INTEGER) END AS Position
  FROM seg
)
"""

DRIVER_SEGMENT_REPORT = _with(_DRIVER_SEGMENTS + "SELECT * FROM report")

ROUNDED_DRIVER_TABLES = _with(
    _DRIVER_SEGMENTS
    + """
SELECT Dimension, Segment, TotalLeads, GoodLeads, ClosedLeads,
       CAST(format('{:.2f}', QualityRate) AS DOUBLE) AS QualityRate,
       CAST(format('{:.2f}', ClosedRate) AS DOUBLE) AS ClosedRate,
       CAST(format('{:.2f}', DeltaVsBaseline) AS DOUBLE) AS DeltaVsBaseline, Position
FROM report
"""
)

DRIVER_COMPARISON = _with(
    _DRIVER_SEGMENTS
    + """
SELECT Dimension, Segment,
       CASE WHEN Dimension = 'AddressScore'
            THEN CAST(row_number() OVER (PARTITION BY Dimension ORDER BY TRY_CAST(Segment AS DOUBLE)) AS INTEGER)
            ELSE Position END AS Position,
       QualityRate, (SELECT QualityRate FROM baseline) AS Baseline, CAST(9.6 AS DOUBLE) AS Target
FROM report
WHERE Dimension IN ('Partner', 'AddressScore') OR (Dimension IN ('Widget', 'State') AND Position <= 10)
"""
)


def _cells_sql(k1: str, k2: str, k2_type: str = "VARCHAR") -> str:
    return _with(
        f"""
, c AS (
  SELECT {k1}, {k2}, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads, CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads
  FROM enriched WHERE {k1} IS NOT NULL AND {k2} IS NOT NULL GROUP BY {k1}, {k2} HAVING count(VendorLeadID) >= 30
)
SELECT {k1}, CAST({k2} AS {k2_type}) AS {k2}, TotalLeads, GoodLeads, {_rate('GoodLeads', 'TotalLeads')} AS QualityRate,
       {_rate('GoodLeads', 'TotalLeads')} - (SELECT QualityRate FROM baseline) AS DeltaVsBaseline,
       CAST(row_number() OVER (ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, {k1}, {k2}) AS INTEGER) AS Position
FROM c
"""
    )


WIDGET_STATE_CELLS = _cells_sql("WidgetName_Clean", "State")
PARTNER_CAMPAIGN_CELLS = _cells_sql("Partner", "IsCallCenter", "INTEGER")

ADDRESS_PHONE_SCORE_GRID = _with(
    f"""
SELECT AddressScore, PhoneScore, CAST(count(*) AS BIGINT) AS Rows, CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads,
       {_rate('coalesce(sum(IsGood), 0)', 'count(*)')} AS QualityRate,
       {_rate('count(*)', '(SELECT TotalLeads FROM baseline)')} AS VolumeShare
FROM enriched GROUP BY AddressScore, PhoneScore
"""
)

_ABOVE = f"""
, pairs AS (
  SELECT 'Widget' AS Dimension, WidgetName_Clean AS Segment, VendorLeadID, IsGood, 50 AS MinSample FROM enriched
  UNION ALL SELECT 'State', State, VendorLeadID, IsGood, 30 FROM enriched
  UNION ALL SELECT 'Partner', Partner, VendorLeadID, IsGood, 100 FROM enriched
),
seg AS (
  SELECT Dimension, Segment, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
         {_rate('coalesce(sum(IsGood), 0)', 'count(VendorLeadID)')} AS QualityRate
  FROM pairs WHERE Segment IS NOT NULL GROUP BY Dimension, Segment HAVING count(VendorLeadID) >= max(MinSample)
),
above AS (SELECT Dimension, Segment, TotalLeads, QualityRate FROM seg WHERE QualityRate >= CAST(9.6 AS DOUBLE))
"""

SEGMENTS_ABOVE_TARGET = _with(_ABOVE + "SELECT * FROM above")

COUNT_SEGMENTS_ABOVE_TARGET = _with(
    _ABOVE
    + """
, dims AS (SELECT * FROM (VALUES ('Widget'), ('State'), ('Partner')) AS t(Dimension))
SELECT d.Dimension, CAST(count(a.Segment) AS BIGINT) AS Segments
FROM dims d LEFT JOIN above a ON a.Dimension = d.Dimension GROUP BY d.Dimension
"""
)

_WEEKLY = f"""
, wk AS (
  SELECT YearWeek, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
         CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads, CAST(coalesce(sum(IsClosed), 0) AS BIGINT) AS ClosedLeads,
         arg_min(LeadCreated, (FileModified, SourceFile, SourceRow)) AS Date
  FROM enriched WHERE LeadCreated IS NOT NULL GROUP BY YearWeek
),
weekly AS (
  SELECT YearWeek, TotalLeads, GoodLeads, ClosedLeads, Date,
         {_rate('GoodLeads', 'TotalLeads')} AS QualityRate, {_rate('ClosedLeads', 'TotalLeads')} AS ClosedRate,
         CAST(row_number() OVER (ORDER BY Date, YearWeek) - 1 AS INTEGER) AS WeekNumber
  FROM wk
)
"""

WEEKLY_QUALITY_STATS = _with(_WEEKLY + "SELECT * FROM weekly")

WEEKLY_TREND_LINE = _with(
    _WEEKLY
    + """
, fit AS (
  SELECT CASE WHEN regr_count(QualityRate, WeekNumber) >= 2 THEN regr_slope(QualityRate, WeekNumber) END AS s,
         CASE WHEN regr_count(QualityRate, WeekNumber) >= 2 THEN regr_intercept(QualityRate, WeekNumber) END AS i
  FROM weekly
)
SELECT WeekNumber, QualityRate, (SELECT i FROM fit) + (SELECT s FROM fit) * WeekNumber AS Fitted,
       (SELECT QualityRate FROM baseline) AS Baseline, CAST(9.6 AS DOUBLE) AS Target
FROM weekly WHERE QualityRate IS NOT NULL
"""
)

MONTHLY_QUALITY_STATS = _with(
    f"""
SELECT Year, Month, any_value(MonthName) AS MonthName, CAST(count(*) AS BIGINT) AS Rows,
       CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads, CAST(sum(IsGood) AS BIGINT) AS GoodLeads,
       CAST(sum(IsBad) AS BIGINT) AS BadLeads, CAST(sum(IsClosed) AS BIGINT) AS ClosedLeads,
       {_rate('sum(IsGood)', 'count(VendorLeadID)')} AS QualityRate, {_rate('sum(IsClosed)', 'count(VendorLeadID)')} AS ClosedRate
FROM enriched WHERE LeadCreated IS NOT NULL GROUP BY Year, Month
"""
)

DAILY_LEAD_VOLUME = _with(
    f"""
SELECT CAST(LeadCreated AS DATE) AS Day, CAST(count(*) AS BIGINT) AS Rows, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
       CAST(sum(IsGood) AS BIGINT) AS GoodLeads, CAST(sum(IsClosed) AS BIGINT) AS ClosedLeads,
       {_rate('sum(IsGood)', 'count(VendorLeadID)')} AS QualityRate
FROM enriched WHERE LeadCreated IS NOT NULL GROUP BY CAST(LeadCreated AS DATE)
"""
)

WEEKLY_STATS_BY_PARTNER = _with(
    f"""
, eligible AS (SELECT Partner FROM enriched WHERE Partner IS NOT NULL GROUP BY Partner HAVING count(VendorLeadID) >= 100)
SELECT Partner, YearWeek, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads, CAST(sum(IsGood) AS BIGINT) AS GoodLeads,
       CAST(sum(IsClosed) AS BIGINT) AS ClosedLeads,
       {_rate('sum(IsGood)', 'count(VendorLeadID)')} AS QualityRate, {_rate('sum(IsClosed)', 'count(VendorLeadID)')} AS ClosedRate
FROM enriched WHERE LeadCreated IS NOT NULL AND Partner IN (SELECT Partner FROM eligible)
GROUP BY Partner, YearWeek
"""
)

LATE_LEAD_ROWS = _with(
    """
, d AS (
  SELECT YearWeek, CAST(floor((epoch_us(FileModified) - epoch_us(LeadCreated)) / 86400000000.0) AS BIGINT) AS Delay
  FROM enriched WHERE LeadCreated IS NOT NULL
)
SELECT YearWeek, CAST(count(*) AS BIGINT) AS Rows, CAST(count(*) FILTER (WHERE Delay > 14) AS BIGINT) AS LateRows,
       CAST(max(Delay) AS BIGINT) AS MaxDelayDays,
       CAST(count(*) FILTER (WHERE Delay > 14) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS LateShare
FROM d GROUP BY YearWeek
"""
)

_TOP_LISTS = f"""
, wseg AS (
  SELECT WidgetName_Clean AS k, count(VendorLeadID) AS TotalLeads, coalesce(sum(IsGood), 0) AS GoodLeads
  FROM enriched WHERE WidgetName_Clean IS NOT NULL GROUP BY WidgetName_Clean HAVING count(VendorLeadID) >= 50
),
wrank AS (
  SELECT *, row_number() OVER (ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, k) AS Position FROM wseg
),
sseg AS (
  SELECT State AS k, count(VendorLeadID) AS TotalLeads, coalesce(sum(IsGood), 0) AS GoodLeads
  FROM enriched WHERE State IS NOT NULL GROUP BY State HAVING count(VendorLeadID) >= 30
),
srank AS (
  SELECT *, row_number() OVER (ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, k) AS Position FROM sseg
),
kept AS (
  SELECT * FROM enriched
  WHERE State IN (SELECT k FROM srank WHERE Position <= 10) AND WidgetName_Clean IN (SELECT k FROM wrank WHERE Position <= 5)
)
"""

LEADS_IN_TOP_SEGMENTS = _with(
    _TOP_LISTS
    + """
SELECT SourceFile, SourceRow, FileModified, LeadCreated, VendorLeadID, RawCallStatus AS CallStatus, WidgetName, Partner,
       PublisherCampaignName, AdvertiserCampaignName, State, DebtLevel, RawAddressScore AS AddressScore,
       RawPhoneScore AS PhoneScore, WidgetName_Clean, IsGood
FROM kept
"""
)

_SCENARIOS = (
    _TOP_LISTS
    + f"""
, allrows AS (SELECT TotalLeads AS n FROM baseline),
c12 AS (
  SELECT k AS kk, count(*) AS n, sum(TotalLeads) AS leads, sum(GoodLeads) AS good FROM (
    SELECT 1 AS k, * FROM wrank WHERE Position <= 3 UNION ALL SELECT 2, * FROM wrank WHERE Position <= 5
  ) GROUP BY k
),
c3 AS (SELECT count(*) AS leads, coalesce(sum(IsGood), 0) AS good FROM kept),
c4 AS (
  SELECT count(AddressScore) AS scored,
         count(*) FILTER (WHERE AddressScore >= 4 OR PhoneScore >= 4) AS leads,
         count(*) FILTER (WHERE (AddressScore >= 4 OR PhoneScore >= 4) AND IsGood = 1) AS good
  FROM enriched
),
raw_scen AS (
  SELECT kk AS ScenarioOrder, CASE kk WHEN 1 THEN 'Top 3 Widgets Only' ELSE 'Top 5 Widgets Only' END AS Scenario, leads, good
  FROM c12 WHERE (kk = 1 AND n = 3) OR (kk = 2 AND n = 5)
  UNION ALL SELECT 3, 'Best Widgets + Best States', leads, good FROM c3 WHERE leads > 100
  UNION ALL SELECT 4, 'Address/Phone Score ≥ 4', leads, good FROM c4 WHERE scored > 100 AND leads > 100
),
scen AS (
  SELECT CAST(ScenarioOrder AS INTEGER) AS ScenarioOrder, Scenario, CAST(leads AS BIGINT) AS Leads,
         {_rate('good', 'leads')} AS ExpectedQuality, {_rate('leads', '(SELECT n FROM allrows)')} AS VolumeImpact,
         coalesce({_rate('good', 'leads')} >= CAST(9.6 AS DOUBLE), false) AS MeetsTarget
  FROM raw_scen
)
"""
)

OPTIMIZATION_SCENARIOS = _with(_SCENARIOS + "SELECT * FROM scen")
SCENARIO_TOP_WIDGETS = _with(_SCENARIOS + "SELECT Scenario, Leads, ExpectedQuality, VolumeImpact, MeetsTarget FROM scen WHERE ScenarioOrder <= 2")
SCENARIO_WIDGETS_AND_STATES = _with(
    _SCENARIOS + "SELECT Scenario, Leads, ExpectedQuality, VolumeImpact, MeetsTarget FROM scen WHERE ScenarioOrder = 3"
)
SCENARIO_SCORE_FILTER = _with(
    _SCENARIOS + "SELECT Scenario, Leads, ExpectedQuality, VolumeImpact, MeetsTarget FROM scen WHERE ScenarioOrder = 4"
)

TARGET_FEASIBILITY = _with(
    _SCENARIOS
    + """
, b AS (SELECT coalesce(max(CAST(format('{:.2f}', ExpectedQuality) AS DOUBLE)), (SELECT QualityRate FROM baseline)) AS best, count(*) AS n FROM scen)
SELECT best AS BestQuality, coalesce(best >= CAST(9.6 AS DOUBLE), false) AS Achievable, CAST(n AS BIGINT) AS Scenarios FROM b
"""
)

REVENUE_PROJECTION = _with(
    """
SELECT TotalLeads, CAST(TotalLeads AS DOUBLE) * 30 AS CurrentRevenue,
       CAST(floor(CAST(TotalLeads AS DOUBLE) * 0.8) AS BIGINT) AS ProjectedLeads,
       CAST(floor(CAST(TotalLeads AS DOUBLE) * 0.8) AS DOUBLE) * 36 AS ProjectedRevenue
FROM baseline
"""
)

SCENARIO_REVENUE = _with(
    _SCENARIOS
    + """
SELECT ScenarioOrder, Scenario, Leads, MeetsTarget,
       CAST(Leads AS DOUBLE) * CASE WHEN MeetsTarget THEN 36.0 ELSE 30.0 END AS Revenue,
       CAST((SELECT n FROM allrows) AS DOUBLE) * 30 AS CurrentRevenue,
       CAST(Leads AS DOUBLE) * CASE WHEN MeetsTarget THEN 36.0 ELSE 30.0 END - CAST((SELECT n FROM allrows) AS DOUBLE) * 30 AS RevenueChange
FROM scen
"""
)


def _curve_sql(key: str, min_sample: int) -> str:
    return _with(
        f"""
, seg AS (
  SELECT {key} AS k, count(VendorLeadID) AS TotalLeads, coalesce(sum(IsGood), 0) AS GoodLeads
  FROM enriched WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(VendorLeadID) >= {min_sample}
),
ranked AS (SELECT *, row_number() OVER (ORDER BY {_rate('GoodLeads', 'TotalLeads')} DESC NULLS LAST, k) AS Position FROM seg),
run AS (
  SELECT Position, k, sum(TotalLeads) OVER (ORDER BY Position) AS Leads, sum(GoodLeads) OVER (ORDER BY Position) AS Good FROM ranked
),
curve AS (
  SELECT CAST(Position AS INTEGER) AS K, k AS LastSegment, CAST(Leads AS BIGINT) AS Leads, CAST(Good AS BIGINT) AS GoodLeads,
         {_rate('Good', 'Leads')} AS ExpectedQuality, {_rate('Leads', '(SELECT TotalLeads FROM baseline)')} AS VolumeImpact
  FROM run
)
"""
    )


WIDGET_RESTRICTION_CURVE = _curve_sql("WidgetName_Clean", 50) + "SELECT * FROM curve"
STATE_RESTRICTION_CURVE = _curve_sql("State", 30) + "SELECT * FROM curve"
MAX_VOLUME_WIDGETS_AT_TARGET = (
    _curve_sql("WidgetName_Clean", 50)
    + """
, best AS (SELECT * FROM curve WHERE ExpectedQuality >= CAST(9.6 AS DOUBLE) ORDER BY K DESC LIMIT 1)
SELECT b.K, b.LastSegment, b.Leads, b.ExpectedQuality, b.VolumeImpact
FROM (SELECT 1 AS one) o LEFT JOIN best b ON true
"""
)

VALIDATE_REPORT_SETTINGS = """
SELECT setting_id, regexp_replace(label, '^\\s+|\\s+$', '', 'g') AS label,
       len(Problems) = 0 AS Valid, Problems
FROM (
  SELECT setting_id, label, list_filter([
      CASE WHEN NOT coalesce(target_rate BETWEEN 0 AND 100, false) THEN 'target_rate' END,
      CASE WHEN NOT coalesce(min_sample BETWEEN 10 AND 100, false) THEN 'min_sample' END,
      CASE WHEN NOT coalesce(widget_min_sample >= 1, false) THEN 'widget_min_sample' END,
      CASE WHEN NOT coalesce(state_min_sample >= 1, false) THEN 'state_min_sample' END,
      CASE WHEN NOT coalesce(partner_min_sample >= 1, false) THEN 'partner_min_sample' END,
      CASE WHEN NOT coalesce(current_cpl > 0, false) THEN 'current_cpl' END,
      CASE WHEN NOT coalesce(new_cpl > 0, false) THEN 'new_cpl' END,
      CASE WHEN NOT (volume_retention IS NULL OR (volume_retention > 0 AND volume_retention <= 1)) THEN 'volume_retention' END
    ], lambda x: x IS NOT NULL) AS Problems
  FROM report_settings
)
"""

REPEATED_LEAD_ROWS = """
SELECT SourceFile, CAST(sum(c) AS BIGINT) AS Rows, CAST(count(*) AS BIGINT) AS DistinctRows,
       CAST(sum(c) - count(*) AS BIGINT) AS ExtraRows
FROM (SELECT SourceFile, SourceRow, FileModified, count(*) AS c FROM lead_rows GROUP BY ALL)
GROUP BY SourceFile HAVING sum(c) > count(*)
"""

DUPLICATE_VENDOR_IDS = """
WITH r AS (
  SELECT DISTINCT SourceFile, SourceRow, FileModified, VendorLeadID, CallStatus FROM lead_rows WHERE VendorLeadID IS NOT NULL
)
SELECT VendorLeadID, CAST(count(*) AS BIGINT) AS Occurrences, CAST(count(DISTINCT SourceFile) AS BIGINT) AS Files,
       CAST(count(DISTINCT CallStatus) AS BIGINT) AS Statuses, min(FileModified) AS FirstSeen, max(FileModified) AS LastSeen
FROM r GROUP BY VendorLeadID HAVING count(*) >= 2
"""

LEAD_DATA_QUALITY_PROFILE_TEMPLATE = r"""
WITH t AS (
  SELECT *, replace(WidgetName, 'w-300250', 'w-302252') AS wc,
         trim(replace(replace(DebtLevel, ',', ''), '$', ''), __WHITESPACE__) AS dt
  FROM lead_rows
),
u AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dt AS DOUBLE) END AS amt
  FROM t
),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE LeadCreated IS NULL) AS LeadCreated_null,
    count(*) FILTER (WHERE VendorLeadID IS NULL) AS VendorLeadID_null,
    count(*) FILTER (WHERE CallStatus IS NULL) AS CallStatus_null,
    count(*) FILTER (WHERE CallStatus IS NOT NULL AND CallStatus NOT IN ('Closed', 'EP Sent', 'EP Received', 'EP Confirmed',
        'Unable to Contact', 'Contacted - Invalid Profile', 'Contacted - Doesn''t Qualify')) AS CallStatus_unlisted,
    count(*) FILTER (WHERE WidgetName IS NULL) AS WidgetName_null,
    count(*) FILTER (WHERE WidgetName IS NOT NULL AND NULLIF(regexp_extract(wc, 'w-([0-9]+)', 1), '') IS NULL) AS WidgetName_no_size,
    count(*) FILTER (WHERE WidgetName IS NOT NULL AND NULLIF(regexp_extract(wc, '-([0-9]DC)', 1), '') IS NULL) AS WidgetName_no_form,
    count(*) FILTER (WHERE Partner IS NULL) AS Partner_null,
    count(*) FILTER (WHERE State IS NULL) AS State_null,
    count(*) FILTER (WHERE DebtLevel IS NULL) AS DebtLevel_null,
    count(*) FILTER (WHERE DebtLevel IS NOT NULL AND amt IS NULL) AS DebtLevel_unparsed,
    count(*) FILTER (WHERE amt IS NOT NULL AND NOT (amt >= 0 AND amt <= 1000000)) AS DebtLevel_out_of_range,
    count(*) FILTER (WHERE AddressScore IS NULL) AS AddressScore_null,
    count(*) FILTER (WHERE isnan(AddressScore)) AS AddressScore_nan,
    count(*) FILTER (WHERE PhoneScore IS NULL) AS PhoneScore_null,
    count(*) FILTER (WHERE isnan(PhoneScore)) AS PhoneScore_nan
  FROM u
)
SELECT "Check", CAST(Rows AS BIGINT) AS Rows, CAST(Rows AS DOUBLE) / NULLIF(CAST(n AS DOUBLE), 0) AS Share
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME "Check" VALUE Rows)
"""
LEAD_DATA_QUALITY_PROFILE = LEAD_DATA_QUALITY_PROFILE_TEMPLATE.replace("__WHITESPACE__", WHITESPACE_LITERAL)


UPSERT_LATEST_LEAD_STATUS = f"""
WITH r AS (
  SELECT DISTINCT * FROM (
    SELECT SourceFile, CAST(SourceRow AS BIGINT) AS SourceRow, FileModified, LeadCreated, VendorLeadID, CallStatus, WidgetName,
           Partner, PublisherCampaignName, AdvertiserCampaignName, State, DebtLevel, AddressScore, PhoneScore
    FROM lead_rows WHERE VendorLeadID IS NOT NULL
  )
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorLeadID ORDER BY FileModified DESC, SourceFile DESC, SourceRow DESC) AS rn,
         count(*) OVER (PARTITION BY VendorLeadID) AS LoadCount
  FROM r
)
SELECT {LEAD_ROW_COLS}, CAST(LoadCount AS BIGINT) AS LoadCount FROM ranked WHERE rn = 1
"""


def _trend_sql(series: str, keys: str = "") -> str:
    """Least-squares fit, Pearson r, its t-test p-value and verdict per group of ``series``.

    The p-value sums the finite series of Student's t distribution for whole degrees of
    freedom v = n - 2 (Abramowitz and Stegun 26.7.3-4), with c = 1 - r^2 and o = v mod 2.
    """
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
, fit AS (
  SELECT {sel}CAST(regr_count(QualityRate, WeekNumber) AS BIGINT) AS n,
         regr_slope(QualityRate, WeekNumber) AS s, regr_intercept(QualityRate, WeekNumber) AS i,
         regr_r2(QualityRate, WeekNumber) AS r2,
         CASE WHEN regr_sxx(QualityRate, WeekNumber) > 0 AND regr_syy(QualityRate, WeekNumber) > 0
              THEN regr_sxy(QualityRate, WeekNumber) / sqrt(regr_sxx(QualityRate, WeekNumber) * regr_syy(QualityRate, WeekNumber)) END AS r
  FROM {series} {group}
),
terms AS (
  SELECT *, CASE WHEN r IS NOT NULL THEN greatest(least(r, 1.0), -1.0) END AS rc, CAST(n - 2 AS INTEGER) AS v,
         CASE WHEN r IS NOT NULL THEN 1.0 - greatest(least(r, 1.0), -1.0) ^ 2 END AS c, CAST((n - 2) % 2 AS INTEGER) AS o,
         CAST(floor((n - 2) / 2) AS INTEGER) AS m
  FROM fit
),
series_sum AS (
  SELECT *, CASE WHEN m <= 0 THEN 0.0 ELSE list_sum(list_transform(range(0, m),
              lambda j: coalesce(list_aggregate(list_transform(range(1, j + 1),
                  lambda k: c * (2 * k - 1 + o) / (2 * k + o)), 'product'), 1.0))) END AS ssum
  FROM terms
),
pv AS (
  SELECT *, CASE WHEN r IS NULL OR n < 2 THEN NULL
                 WHEN o = 0 THEN greatest(least(1 - abs(rc) * ssum, 1.0), 0.0)
                 ELSE greatest(least(1 - 2 / pi() * (asin(abs(rc)) + abs(rc) * sqrt(greatest(c, 0.0)) * ssum), 1.0), 0.0) END AS p
  FROM series_sum
)
SELECT {sel}n AS Weeks,
       CASE WHEN n >= 2 THEN s END AS Slope, CASE WHEN n >= 2 THEN i END AS Intercept,
       CASE WHEN n >= 2 THEN r2 END AS RSquared, CASE WHEN n >= 2 THEN rc END AS Correlation,
       p AS PValue, coalesce(p < 0.05, false) AS Significant,
       CASE WHEN coalesce(p < 0.05, false) AND s > 0 THEN 'IMPROVING'
            WHEN coalesce(p < 0.05, false) THEN 'DECLINING' ELSE 'STABLE' END AS Direction
FROM pv
"""


WEEKLY_TREND_SUMMARY = _with(_WEEKLY + _trend_sql("weekly"))

TREND_BY_SEGMENT = _with(
    f"""
, pairs AS (
  SELECT 'Widget' AS Dimension, WidgetName_Clean AS Segment, 50 AS MinSample, * FROM enriched
  UNION ALL SELECT 'State', State, 30, * FROM enriched
  UNION ALL SELECT 'Partner', Partner, 100, * FROM enriched
),
eligible AS (
  SELECT Dimension, Segment FROM pairs WHERE Segment IS NOT NULL
  GROUP BY Dimension, Segment HAVING count(VendorLeadID) >= max(MinSample)
),
wk AS (
  SELECT p.Dimension, p.Segment, YearWeek, count(VendorLeadID) AS TotalLeads, sum(IsGood) AS GoodLeads,
         arg_min(LeadCreated, (FileModified, SourceFile, SourceRow)) AS Date
  FROM pairs p JOIN eligible e ON p.Dimension = e.Dimension AND p.Segment = e.Segment
  WHERE LeadCreated IS NOT NULL GROUP BY p.Dimension, p.Segment, YearWeek
),
segweeks AS (
  SELECT Dimension, Segment, {_rate('GoodLeads', 'TotalLeads')} AS QualityRate,
         row_number() OVER (PARTITION BY Dimension, Segment ORDER BY Date, YearWeek) - 1 AS WeekNumber
  FROM wk
)
"""
    + _trend_sql("segweeks", "Dimension, Segment")
)


SCENARIO_SWEEP_BY_SETTINGS = _with(
    f"""
, valid AS (SELECT setting_id FROM ({VALIDATE_REPORT_SETTINGS}) WHERE Valid),
params AS (
  SELECT setting_id, CAST(target_rate AS DOUBLE) AS t, widget_min_sample AS wmin, state_min_sample AS smin,
         CAST(new_cpl AS DOUBLE) AS new_cpl, coalesce(CAST(volume_retention AS DOUBLE), 0.8) AS ret
  FROM report_settings WHERE setting_id IN (SELECT setting_id FROM valid)
),
wseg AS (SELECT WidgetName_Clean AS k, count(VendorLeadID) AS n, coalesce(sum(IsGood), 0) AS g FROM enriched
         WHERE WidgetName_Clean IS NOT NULL GROUP BY WidgetName_Clean),
sseg AS (SELECT State AS k, count(VendorLeadID) AS n, coalesce(sum(IsGood), 0) AS g FROM enriched
         WHERE State IS NOT NULL GROUP BY State),
wr AS (SELECT p.setting_id, p.t, w.k, w.n, w.g,
              row_number() OVER (PARTITION BY p.setting_id ORDER BY {_rate('w.g', 'w.n')} DESC NULLS LAST, w.k) AS pos
       FROM params p JOIN wseg w ON w.n >= p.wmin),
sr AS (SELECT p.setting_id, s.k,
              row_number() OVER (PARTITION BY p.setting_id ORDER BY {_rate('s.g', 's.n')} DESC NULLS LAST, s.k) AS pos
       FROM params p JOIN sseg s ON s.n >= p.smin),
allrows AS (SELECT TotalLeads AS n FROM baseline),
c12 AS (
  SELECT setting_id, t, kk, count(*) AS cnt, sum(n) AS leads, sum(g) AS good
  FROM (SELECT 1 AS kk, * FROM wr WHERE pos <= 3 UNION ALL SELECT 2, * FROM wr WHERE pos <= 5) GROUP BY setting_id, t, kk
),
c3 AS (
  SELECT p.setting_id, p.t, count(*) AS leads, coalesce(sum(e.IsGood), 0) AS good
  FROM params p
  JOIN sr ON sr.setting_id = p.setting_id AND sr.pos <= 10
  JOIN wr ON wr.setting_id = p.setting_id AND wr.pos <= 5
  JOIN enriched e ON e.State = sr.k AND e.WidgetName_Clean = wr.k
  GROUP BY p.setting_id, p.t
),
c4 AS (
  SELECT count(AddressScore) AS scored,
         count(*) FILTER (WHERE AddressScore >= 4 OR PhoneScore >= 4) AS leads,
         count(*) FILTER (WHERE (AddressScore >= 4 OR PhoneScore >= 4) AND IsGood = 1) AS good
  FROM enriched
),
raw AS (
  SELECT setting_id, t, kk AS ScenarioOrder, CASE kk WHEN 1 THEN 'Top 3 Widgets Only' ELSE 'Top 5 Widgets Only' END AS Scenario, leads, good
  FROM c12 WHERE (kk = 1 AND cnt = 3) OR (kk = 2 AND cnt = 5)
  UNION ALL SELECT setting_id, t, 3, 'Best Widgets + Best States', leads, good FROM c3 WHERE leads > 100
  UNION ALL SELECT p.setting_id, p.t, 4, 'Address/Phone Score ≥ 4', c4.leads, c4.good FROM params p, c4 WHERE c4.scored > 100 AND c4.leads > 100
),
scen AS (
  SELECT setting_id, CAST(ScenarioOrder AS INTEGER) AS ScenarioOrder, Scenario, CAST(leads AS BIGINT) AS Leads,
         {_rate('good', 'leads')} AS ExpectedQuality, {_rate('leads', '(SELECT n FROM allrows)')} AS VolumeImpact,
         coalesce({_rate('good', 'leads')} >= t, false) AS MeetsTarget
  FROM raw
),
best AS (SELECT setting_id, max(CAST(format('{{:.2f}}', ExpectedQuality) AS DOUBLE)) AS b FROM scen GROUP BY setting_id),
per AS (
  SELECT p.*, coalesce(best.b, (SELECT QualityRate FROM baseline)) AS BestQuality
  FROM params p LEFT JOIN best ON best.setting_id = p.setting_id
)
SELECT per.setting_id, s.ScenarioOrder, s.Scenario, s.Leads, s.ExpectedQuality, s.VolumeImpact, s.MeetsTarget,
       per.BestQuality, coalesce(per.BestQuality >= per.t, false) AS Achievable,
       floor(CAST((SELECT n FROM allrows) AS DOUBLE) * per.ret) * per.new_cpl AS ProjectedRevenue
FROM per LEFT JOIN scen s ON s.setting_id = per.setting_id
"""
)


PARTNER_COST_PER_GOOD_LEAD = _with(
    """
, p AS (
  SELECT Partner, CAST(count(*) AS BIGINT) AS Rows, CAST(count(VendorLeadID) AS BIGINT) AS TotalLeads,
         CAST(coalesce(sum(IsGood), 0) AS BIGINT) AS GoodLeads
  FROM enriched WHERE Partner IS NOT NULL GROUP BY Partner HAVING count(VendorLeadID) >= 100
)
SELECT Partner, Rows, TotalLeads, GoodLeads, CAST(Rows AS DOUBLE) * 30.0 AS Spend,
       CAST(Rows AS DOUBLE) * 30.0 / NULLIF(CAST(GoodLeads AS DOUBLE), 0) AS CostPerGoodLead,
       CAST(row_number() OVER (ORDER BY CAST(Rows AS DOUBLE) * 30.0 / NULLIF(CAST(GoodLeads AS DOUBLE), 0) ASC NULLS LAST, Partner) AS INTEGER) AS Position
FROM p
"""
)


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for the jobs whose result SQL states exactly."""
    return {
        "conform_lead_rows": CONFORM_LEAD_ROWS,
        "lead_quality_flags": LEAD_QUALITY_FLAGS,
        "campaign_flags": CAMPAIGN_FLAGS,
        "lead_calendar_fields": LEAD_CALENDAR_FIELDS,
        "widget_parts": WIDGET_PARTS,
        "debt_numeric_bracket": DEBT_NUMERIC_BRACKET,
        "baseline_metrics": BASELINE_METRICS,
        "target_gap": TARGET_GAP,
        "lead_date_range": LEAD_DATE_RANGE,
        "status_distribution": STATUS_DISTRIBUTION,
        "quality_breakdown": QUALITY_BREAKDOWN,
        "best_segments": BEST_SEGMENTS,
        "overview_summary": OVERVIEW_SUMMARY,
        "overview_display_text": OVERVIEW_DISPLAY_TEXT,
        "segment_stats_any": SEGMENT_STATS_ANY,
        "segment_stats_widget": SEGMENT_STATS_WIDGET,
        "segment_stats_form_pages": SEGMENT_STATS_FORM_PAGES,
        "segment_stats_partner": SEGMENT_STATS_PARTNER,
        "segment_stats_state": SEGMENT_STATS_STATE,
        "segment_stats_debt_bracket": SEGMENT_STATS_DEBT_BRACKET,
        "segment_stats_address_score": SEGMENT_STATS_ADDRESS_SCORE,
        "segment_stats_phone_score": SEGMENT_STATS_PHONE_SCORE,
        "segment_stats_ad_size": SEGMENT_STATS_AD_SIZE,
        "campaign_quality": CAMPAIGN_QUALITY,
        "call_center_vs_online": CALL_CENTER_VS_ONLINE,
        "branded_vs_generic": BRANDED_VS_GENERIC,
        "top_bottom_widgets": TOP_BOTTOM_WIDGETS,
        "top_bottom_states": TOP_BOTTOM_STATES,
        "driver_segment_report": DRIVER_SEGMENT_REPORT,
        "rounded_driver_tables": ROUNDED_DRIVER_TABLES,
        "driver_comparison": DRIVER_COMPARISON,
        "widget_state_cells": WIDGET_STATE_CELLS,
        "partner_campaign_cells": PARTNER_CAMPAIGN_CELLS,
        "address_phone_score_grid": ADDRESS_PHONE_SCORE_GRID,
        "segments_above_target": SEGMENTS_ABOVE_TARGET,
        "count_segments_above_target": COUNT_SEGMENTS_ABOVE_TARGET,
        "weekly_quality_stats": WEEKLY_QUALITY_STATS,
        "weekly_trend_line": WEEKLY_TREND_LINE,
        "weekly_trend_summary": WEEKLY_TREND_SUMMARY,
        "trend_by_segment": TREND_BY_SEGMENT,
        "monthly_quality_stats": MONTHLY_QUALITY_STATS,
        "daily_lead_volume": DAILY_LEAD_VOLUME,
        "weekly_stats_by_partner": WEEKLY_STATS_BY_PARTNER,
        "late_lead_rows": LATE_LEAD_ROWS,
        "leads_in_top_segments": LEADS_IN_TOP_SEGMENTS,
        "scenario_top_widgets": SCENARIO_TOP_WIDGETS,
        "scenario_widgets_and_states": SCENARIO_WIDGETS_AND_STATES,
        "scenario_score_filter": SCENARIO_SCORE_FILTER,
        "optimization_scenarios": OPTIMIZATION_SCENARIOS,
        "target_feasibility": TARGET_FEASIBILITY,
        "revenue_projection": REVENUE_PROJECTION,
        "scenario_revenue": SCENARIO_REVENUE,
        "widget_restriction_curve": WIDGET_RESTRICTION_CURVE,
        "state_restriction_curve": STATE_RESTRICTION_CURVE,
        "max_volume_widgets_at_target": MAX_VOLUME_WIDGETS_AT_TARGET,
        "validate_report_settings": VALIDATE_REPORT_SETTINGS,
        "scenario_sweep_by_settings": SCENARIO_SWEEP_BY_SETTINGS,
        "partner_cost_per_good_lead": PARTNER_COST_PER_GOOD_LEAD,
        "repeated_lead_rows": REPEATED_LEAD_ROWS,
        "duplicate_vendor_ids": DUPLICATE_VENDOR_IDS,
        "lead_data_quality_profile": LEAD_DATA_QUALITY_PROFILE,
        "enrich_leads": ENRICH_LEADS,
        "export_leads_csv": EXPORT_LEADS_CSV,
        "incremental_enrich_leads": ENRICH_LEADS,
        "upsert_latest_lead_status": UPSERT_LATEST_LEAD_STATUS,
    }
