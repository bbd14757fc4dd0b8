"""Typed debt amounts (``DebtLevel``) as numbers and brackets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional point and fraction (or a
# point and digits), optional exponent. Anything else (ranges, words, ``10d``, ``nan``,
# ``inf``) is not an amount.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Characters stripped from both ends of the typed amount: every character that Python's
# str.isspace() accepts (ASCII blanks and separators, NEL, no-break space, Ogham space mark,
# the general-punctuation spaces U+2000 to U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Bracket edges and labels: (lower, upper] with the first bracket also holding 0.
DEBT_BRACKET_EDGES = (0.0, 10_000.0, 20_000.0, 30_000.0, 1_000_000.0)
DEBT_BRACKET_LABELS = ("0-10K", "10-20K", "20-30K", "30K+")


def debt_numeric(debt: Column) -> Column:
    """Removes ``,`` and ``$``, strips outer white space and parses; null when not a number."""
    text = F.trim(F.translate(debt.cast("string"), ",$", ""), F.lit(WHITESPACE))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def debt_bracket(amount: Column, edges=DEBT_BRACKET_EDGES, labels=DEBT_BRACKET_LABELS) -> Column:
    """Label of the bracket holding ``amount``: closed on the right, the lowest edge included.

    Amounts below the first edge or above the last, and nulls, give null.
    """
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = amount >= F.lit(lo) if i == 0 else amount > F.lit(lo)
        cond = lower_ok & (amount <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
