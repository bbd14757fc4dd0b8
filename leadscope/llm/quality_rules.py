"""Quality rules whose thresholds follow the data of each language and source.

A table of prose and a table of source code need different limits, so none is fixed. Each measure
of a text (symbols per word, word length, share of repeated lines and words) is summarised per
language and source in a quantile sketch. The quartiles of a source are blended with those of
its language, which count less the more texts the source has. A text fails when a measure lies far outside the middle half of its
group. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import WHITE_SPACE, text_of, without, write_table

SYMBOLS = "[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Measures, with the least spread that counts as a difference. Where most texts of a group have
#: the same value, such as no symbols at all, the spread alone would reject the slightest change.
MEASURES = {"symbols_per_word": 0.05, "word_length": 0.6, "repeated_lines": 0.15, "repeated_words": 0.15}
#: How many spreads beyond the quartiles a measure may lie.
FENCE = 3.0
#: The quartiles of a language count as much as those of a source with this many texts.
LANGUAGE_TEXTS = 10
SKETCH_SIZE = 1024

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are compared by 64-bit hash: sorted, equal ones stand side by side. Each repeated
    window then covers its three words, less those that the next repeated window covers too.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def repeated(found: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(found, at)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    return F.when(F.size(words) < 3, 0).otherwise(_let(_let(F.sort_array(windows), repeated), covered))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts of ``COUNTS`` (long) for the whole text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with a word that equal
    an earlier line. Input columns named like a count, or ``n_lines``, are
    replaced. Repeated rows are measured each; an empty table gives an empty result.
    """
    docs = without(docs, *COUNTS, "n_lines", "_words")
    text = text_of(docs, text_col)
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", words)
    return split.select(
        *[split[c] for c in docs.columns],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        (F.size(F.split(text, "\n"))).cast("long").alias("n_lines"),
    )


def _measures(df: DataFrame) -> dict[str, Column]:
    words = F.greatest(df["n_words"], F.lit(1))
    return {
        "symbols_per_word": df["n_symbols"] / words,
        "word_length": df["word_chars"] / words,
        "repeated_lines": df["n_dup_lines"] / F.greatest(df["n_lines"], F.lit(1)),
        "repeated_words": df["n_repeat_words"] / words,
    }


def _base_failed(df: DataFrame) -> Column:
    return (df["n_words"] < MIN_WORDS) | (100 * df["n_repeat_words"] > MAX_REPEAT_PERCENT * df["n_words"])


def adaptive_thresholds(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Lowest and highest accepted value of each measure, per language and source.

    Quartiles come from quantile sketches over the texts that pass the base rules. The sketches
    merge in any order, so a source with a third of all rows is summed up where its rows lie. A
    null language or source is a group of its own.
    """
    measures = _measures(measured)
    passed = measured.where(~_base_failed(measured)).select(
        measured[lang_col].alias("lang"), measured[source_col].alias("source"), *[v.cast("double").alias(k) for k, v in measures.items()]
    )
    by_source = passed.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(k, F.lit(SKETCH_SIZE)).alias(k) for k in MEASURES]
    )
    by_source = write_table(by_source, "quality-sketches")
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(k, F.lit(SKETCH_SIZE)).alias(f"{k}_all") for k in MEASURES])
    both = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    weight = F.col("texts") / (F.col("texts") + LANGUAGE_TEXTS)
    limits = []
    for name, least in MEASURES.items():
        own, shared = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75)] for sketch in (name, f"{name}_all"))
        low, high = (weight * a + (1 - weight) * b for a, b in zip(own, shared))
        spread = FENCE * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"{name}_min"), (high + spread).alias(f"{name}_max")]
    return both.select(F.col("s.lang").alias("lang"), F.col("s.source").alias("source"), *limits)


def judge_texts(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """All rows of ``measured`` (from ``measure_texts``) with base_failed and kept.

    ``base_failed``: under 50 words, or more than half of the words in repeated windows. ``kept``
    is false for those and for texts outside the thresholds of their language and source. The
    input is read twice, so pass a written table.
    """
    measured = without(measured, "base_failed", "kept")
    limits = write_table(adaptive_thresholds(measured, lang_col, source_col), "quality-thresholds")
    limits = limits.select(F.struct("*").alias("_limits"))
    joined = measured.join(
        limits,
        measured[lang_col].eqNullSafe(F.col("_limits")["lang"]) & measured[source_col].eqNullSafe(F.col("_limits")["source"]),
        "left",
    )
    inside = F.lit(True)
    for name, value in _measures(measured).items():
        inside = inside & value.between(F.col("_limits")[f"{name}_min"], F.col("_limits")[f"{name}_max"])
    failed = _base_failed(measured)
    return joined.select(*[measured[c] for c in measured.columns], failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"))
