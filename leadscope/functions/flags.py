"""Call-status and campaign flags, as Column expressions.

Every function takes and returns a ``Column`` so that callers can use it in
``select``/``withColumns`` and keep the work inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Call outcomes that count as a good lead (exact text; "Closed" is also the closed flag).
GOOD_STATUSES = ("Closed", "EP Sent", "EP Received", "EP Confirmed")
# Call outcomes that count as a bad lead (exact text, ASCII hyphen and apostrophe).
BAD_STATUSES = ("Unable to Contact", "Contacted - Invalid Profile", "Contacted - Doesn't Qualify")
# The outcome that means a sale was made.
CLOSED_STATUS = "Closed"
# Label given to a missing call status.
UNKNOWN_STATUS = "Unknown"

# Substring that marks call-centre publisher channels (case-sensitive).
CALL_CENTER_MARK = "Call Center"
# Substring that marks branded advertiser campaigns (any case).
BRANDED_MARK = "branded"


def fill_status(status: Column) -> Column:
    """A null call status becomes ``Unknown``; other text is left exactly as is."""
    return F.coalesce(status, F.lit(UNKNOWN_STATUS))


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def flag_good(status: Column, good=GOOD_STATUSES) -> Column:
    """1 when the status is exactly one of the good outcomes, else 0."""
    return _flag(status.isin(*good))


def flag_bad(status: Column, bad=BAD_STATUSES) -> Column:
    """1 when the status is exactly one of the bad outcomes, else 0."""
    return _flag(status.isin(*bad))


def flag_closed(status: Column, closed: str = CLOSED_STATUS) -> Column:
    """1 when the status is exactly ``Closed``; every closed lead is also good."""
    return _flag(status == F.lit(closed))


def flag_call_center(publisher_campaign: Column, mark: str = CALL_CENTER_MARK) -> Column:
    """1 when the publisher channel contains ``Call Center`` (exact case); null gives 0."""
    return _flag(publisher_campaign.contains(mark))


def flag_branded(advertiser_campaign: Column, mark: str = BRANDED_MARK) -> Column:
    """1 when the advertiser campaign contains ``branded`` in any case; null gives 0.

    ``Unbranded`` campaigns therefore count as branded too.
    """
    return _flag(F.lower(advertiser_campaign).contains(mark.lower()))
