"""Personal data in texts: patterns propose spans, checksums confirm them, context raises their score.

Every span starts from the score of its kind. A kind with a checksum drops what fails it. A context
word shortly before the span adds to the score, and spans that reach ``MIN_SCORE`` count. The
common kinds reach it by themselves; the others, such as a long hexadecimal string that may be a
commit or a credential, need a checksum or a context word. Everything here is built-in functions.

The patterns never try a start within a run that has failed already, and never give characters
back, so their time is in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import text_of, without

MIN_SCORE = 0.6
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40
#: Items that are walked together: what is found is copied once for each item of its own block only.
BLOCK = 256
SPAN = "struct<kind: string, start: int, end: int, score: double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda x, i: x.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number, without spaces, has the remainder 1."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    values = F.transform(F.split(turned, ""), lambda x: F.conv(x, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda total, x: (total * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return rest == 1


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & passes_luhn(digits)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``sign``: a character without which a text has no such span."""

    name: str
    pattern: str
    score: float
    check: object = None
    sign: str = ""
    context: str = ""


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, sign="@", context="mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), sign=".", context="address|server|host|ip"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, _card, context="card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, lambda m: F.length(_digits(m)).between(8, 15), sign="+", context="phone|call|tel|mobile"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.8,
        lambda m: passes_mod_97(F.replace(m, F.lit(" "), F.lit(""))),
        context="iban|account|bank",
    ),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, sign="-", context="ssn|social security"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-fA-F]{32,}+(?![A-Za-z0-9])", 0.3, context="token|secret|password|api.?key"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _walk(items: Column, step: Callable[[Column, Column], Column], found_type: str) -> Column:
    """What ``step`` finds along ``items``: it takes and gives ``at``, a place in the text, and ``found``.

    Spark copies an array to add to it. The items are therefore walked in blocks that are joined at
    the end, so that the time stays in proportion to their number.
    """
    none = F.array().cast(f"array<{found_type}>")
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(items, i, F.lit(BLOCK)))

    def next_block(acc: Column, block: Column) -> Column:
        walked = F.aggregate(block, F.struct(acc["at"].alias("at"), none.alias("found")), step)
        return _bound(walked, lambda new: F.struct(new["at"].alias("at"), F.concat(acc["found"], F.array(new["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{found_type}>>").alias("found"))
    return F.aggregate(blocks, start, next_block, lambda acc: F.struct(acc["at"].alias("at"), F.flatten(acc["found"]).alias("found")))


def _spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind, leftmost first, without overlap. What fails the check is dropped.

    The text between the matches gives their places: the split and the matches are walked together.
    """
    between = F.split(text, kind.pattern, -1)
    walk = F.zip_with(between, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        near = F.lower(F.right(x["gap"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        counts = x["match"].isNotNull() & (F.lit(True) if kind.check is None else F.coalesce(kind.check(x["match"]), F.lit(False)))
        if kind.score < MIN_SCORE:
            counts = counts & near
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        return F.struct(end.alias("at"), F.when(counts, F.concat(acc["found"], F.array(span.cast(SPAN)))).otherwise(acc["found"]).alias("found"))

    found = _bound(walk, lambda items: _walk(items, step, SPAN))["found"]
    return F.when(F.contains(text, F.lit(kind.sign)), found).otherwise(F.array().cast(f"array<{SPAN}>")) if kind.sign else found


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Adds the spans found in the whole text: kind, start, end (code points, end exclusive), score.

    They are ordered by kind, as in ``KINDS``, then by start. Spans of different kinds may overlap.
    A null text counts as empty. An input column named ``out_col`` is replaced. Every row is judged by
    itself, repeated ones too; an empty table gives an empty result.
    """
    docs = without(docs, out_col)
    text = text_of(docs, text_col)
    return docs.withColumn(out_col, F.concat(*[_spans(text, kind) for kind in KINDS]))


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """Replaces each span in the text by its kind, such as ``[EMAIL]``; overlapping spans by one.

    A text without spans stays as it is, null included. Texts with spans are cut in UTF-32, where
    a code point has a fixed place.
    """
    cut = lambda wide, start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
    ordered = F.array_sort(docs[spans_col], lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def redacted(wide: Column, spans: Column) -> Column:
        def step(acc: Column, x: Column) -> Column:
            new = F.concat(acc["found"], F.array(cut(wide, acc["at"], x["start"]), F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]"))))
            return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), F.when(x["start"] >= acc["at"], new).otherwise(acc["found"]).alias("found"))

        return _bound(_walk(spans, step, "string"), lambda all_: F.concat(F.array_join(all_["found"], ""), cut(wide, all_["at"], F.length(docs[text_col]))))

    both = F.struct(F.encode(docs[text_col], "UTF-32").alias("wide"), ordered.alias("spans"))
    text = _bound(both, lambda x: redacted(x["wide"], x["spans"]))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, text).otherwise(docs[text_col]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def base_spans(spans: Column) -> Column:
    """The spans of the kinds in ``BASE_KINDS``."""
    return F.filter(spans, lambda x: x["kind"].isin(*BASE_KINDS))


def count_kind(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
