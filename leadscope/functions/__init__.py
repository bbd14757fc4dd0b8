"""Column-level building blocks: flags, calendar fields, creative parts, debt, rates, stats."""

from leadscope.functions.calendar import (
    date_iso_week,
    date_month,
    date_month_name,
    date_year,
    date_year_week,
    whole_days_between,
)
from leadscope.functions.debt import debt_bracket, debt_numeric
from leadscope.functions.flags import (
    BAD_STATUSES,
    GOOD_STATUSES,
    fill_status,
    flag_bad,
    flag_branded,
    flag_call_center,
    flag_closed,
    flag_good,
)
from leadscope.functions.rates import fixed, fixed2, grouped_int, label_end, long_date, rate_percent, round2, shorten_label
from leadscope.functions.widget import widget_ad_design, widget_ad_size, widget_clean, widget_form_pages

__all__ = [
    "BAD_STATUSES",
    "GOOD_STATUSES",
    "date_iso_week",
    "date_month",
    "date_month_name",
    "date_year",
    "date_year_week",
    "debt_bracket",
    "debt_numeric",
    "fill_status",
    "fixed",
    "fixed2",
    "flag_bad",
    "flag_branded",
    "flag_call_center",
    "flag_closed",
    "flag_good",
    "grouped_int",
    "label_end",
    "long_date",
    "rate_percent",
    "round2",
    "shorten_label",
    "whole_days_between",
    "widget_ad_design",
    "widget_ad_size",
    "widget_clean",
    "widget_form_pages",
]
