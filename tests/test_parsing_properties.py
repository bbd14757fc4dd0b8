"""Widget and debt parsing against a plain-Python statement of the same rules, on
generated text that mixes digits, hyphens, en dashes, the DC token and white space."""

from __future__ import annotations

import re

from helpers import lead, leads_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadscope.operators import enrich as en

WIDGET_PIECES = ["w-", "w–", "300250", "302252", "-", "1DC", "2DC", "12DC", "Offer", "7", "x", "", "–"]
DEBT_PIECES = ["$", ",", "12", "500", ".", "00", "e4", "-", "+", " ", "\u00a0", "\u2003", "\t", "k", "10001-15000", "n/a", "1e400"]

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def widget_rule(name):
    if name is None:
        return (None, None, None, None)
    clean = name.replace("w-300250", "w-302252")
    size = re.search(r"w-([0-9]+)", clean)
    form = re.search(r"-([0-9]DC)", clean)
    return (clean, size.group(1) if size else None, form.group(1) if form else None, "-".join(clean.split("-")[2:]))


NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def debt_rule(text):
    if text is None:
        return None
    t = text.replace(",", "").replace("$", "").strip()
    return float(t) if NUMBER.fullmatch(t) else None


def texts(pieces):
    return st.lists(st.sampled_from(pieces), max_size=7).map("".join)


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts(WIDGET_PIECES)), min_size=1, max_size=30))
def test_widget_parts_follow_the_rules(spark, names):
    rows = [lead(i, WidgetName=n) for i, n in enumerate(names)]
    got = {r["SourceRow"]: r for r in en.with_widget_parts(leads_df(spark, rows)).collect()}
    for i, n in enumerate(names):
        r = got[i]
        assert (r["WidgetName_Clean"], r["AdSize"], r["FormPages"], r["AdDesign"]) == widget_rule(n), n


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts(DEBT_PIECES)), min_size=1, max_size=30))
def test_debt_amounts_follow_the_rules(spark, texts_):
    rows = [lead(i, DebtLevel=t) for i, t in enumerate(texts_)]
    got = {r["SourceRow"]: r["DebtLevel_Numeric"] for r in en.with_debt_bracket(leads_df(spark, rows)).collect()}
    for i, t in enumerate(texts_):
        assert got[i] == debt_rule(t), repr(t)
