"""Removal of passages that occurred before, in the same or another document.

A text is cut into units: lines, and sentences within them. Units are compared in lower case with
single spaces, by 128-bit digest. Of all units with one digest the earliest stays, by document id
and place; the rest are cut out. Sentences of a few words recur by chance, so they are cut only as
part of a repeated line or between the same neighbours as before. Longer ones recur by chance in a
large corpus too; ``min_passage_words`` keeps those that stand alone, and cuts only where repeated
units follow each other for that many words. The cut parts keep their offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import without, write_table

MIN_WORDS = 6
#: Where a unit ends: a line end, or closing punctuation, before white space unless it is full-width.
UNIT_END = re.compile(r"\s*\n\s*|(?<=[.!?])\s+|(?<=[。！？｡])(?![。！？｡」』”’）])\s*|(?<=[。！？｡][」』”’）])\s*")
#: Letters of scripts without spaces between words, by the letters that count as a word.
UNSPACED = {2: re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"), 4: re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")}
NO_ID = np.iinfo(np.int64).max


def _count_words(words: list[str]) -> int:
    text = "".join(words)
    return len(words) if text.isascii() else max(len(words), sum(len(letters.findall(text)) // n for n, letters in UNSPACED.items()))


def units(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each unit; of two that overlap, one holds the other.

    These are the sentences of ``min_words`` words or more; the lines of that length that begin or
    end with a shorter sentence; and what each line has of a run of shorter sentences, with a digest
    of the whole run and the long sentences, or ends of the text, around it.
    """
    from xxhash import xxh128_digest

    digest = lambda words: xxh128_digest(" ".join(words).encode())
    before, run = b"", []  # the last long sentence; start, end and words of the short ones since, by line
    line, line_start, line_words, first_short, last_short = 0, 0, [], False, False

    def end_run(after: bytes) -> Iterator[tuple[int, int, bytes]]:
        words = [w for part in run for w in part[3]]
        if run and (before or after or _count_words(words) >= min_words):
            whole = before + b"<" + digest(words) + b">" + after
            for i, (_, start, end, _) in enumerate(run):
                yield start, end, xxh128_digest(whole + str(i).encode())
        run.clear()

    start = 0
    for end, after, ends_line in [*((m.start(), m.end(), "\n" in m[0]) for m in UNIT_END.finditer(text)), (len(text), len(text), True)]:
        words = text[start:end].lower().split()
        short = bool(words) and _count_words(words) < min_words
        if words:
            first_short, last_short = first_short if line_words else short, short
            line_words += words
        if short:
            if run and run[-1][0] == line:
                run[-1] = (line, run[-1][1], end, run[-1][3] + words)
            else:
                run.append((line, start, end, words))
        elif words:
            found = digest(words)
            yield from end_run(found)
            yield start, end, found
            before = found
        if ends_line:
            if (first_short or last_short) and _count_words(line_words) >= min_words:
                yield line_start, end, digest(line_words)
            line, line_start, line_words, first_short, last_short = line + 1, after, [], False, False
        start = after
    yield from end_run(b"")


def _unit_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, starts, ends, digests = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for start, end, digest in units(text, min_words):
                    of.append(i)
                    starts.append(start)
                    ends.append(end)
                    digests.append(digest)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [halves[:, 0].copy(), halves[:, 1].copy(), batch.column("id").take(of), batch.column("row").take(of), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["high", "low", "id", "row", "start", "end"],
            )

    return rows


def outermost(starts: list[int], ends: list[int]) -> list[int]:
    """Places of the spans that no other holds, in order of the text."""
    kept, at = [], -1
    for i in sorted(range(len(starts)), key=lambda i: (starts[i], -ends[i])):
        if ends[i] > at:
            kept.append(i)
            at = ends[i]
    return kept


def long_runs(text: str, starts: list[int], ends: list[int], places: list[int], min_words: int) -> list[int]:
    """The ``places`` of spans that, with those next to them, have ``min_words`` words or more."""
    kept, run = [], []
    for i in [*places, None]:
        if run and (i is None or text[ends[run[-1]] : starts[i]].strip()):
            if _count_words(text[starts[run[0]] : ends[run[-1]]].split()) >= min_words:
                kept += run
            run = []
        run.append(i)
    return kept


def without_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the given spans and the white space behind each."""
    parts, at = [], 0
    for start, end in zip(starts, ends):
        parts.append(text[at:start])
        at = end
        while at < len(text) and text[at].isspace():
            at += 1
    return "".join([*parts, text[at:]])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_passage_words: int = 0) -> DataFrame:
    """All rows and columns of ``docs``, the text without repeated units, with ``removed``.

    ``removed`` lists the cut units in order: start and end in the original text (code points, end
    exclusive) and keep_id, the first document that has the unit. It is empty where nothing was cut,
    and such texts stay as they are, null included. A null id ranks after all others; rows with
    the same id rank in the order in which they were read. An input column named ``removed`` is
    replaced. An empty table gives an empty result.
    """
    docs = without(docs, "removed")
    held = write_table(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "passages")
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    rows = held.select(F.coalesce(F.col("doc")[id_col].cast("long"), F.lit(int(NO_ID))).alias("id"), "row", text.alias("text"))
    found = write_table(rows.mapInArrow(_unit_rows(min_words), "high long, low long, id long, row long, start int, end int"), "passage-units")
    place = F.struct("id", "row", "start")
    repeated = found.groupBy("high", "low").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    cut = (
        found.join(repeated, ["high", "low"])
        .where(place != F.col("first"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", F.nullif(F.col("first")["id"], F.lit(int(NO_ID))).alias("keep_id")))).alias("removed"))
    )

    @F.pandas_udf("text string, kept array<int>")
    def shortened(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        short, kept = [], []
        for text, start, end in zip(texts, starts, ends):
            places = [] if start is None else long_runs(text, start, end, outermost(list(start), list(end)), min_passage_words)
            short.append(without_spans(text, [start[i] for i in places], [end[i] for i in places]) if places else text)
            kept.append(places)
        return pd.DataFrame({"text": pd.Series(short, dtype=object), "kept": pd.Series(kept, dtype=object)})

    spans = F.col("removed")
    joined = held.join(cut, "row", "left").select("doc", "removed", shortened(F.col("doc")[text_col], spans["start"], spans["end"]).alias("short"))
    return joined.select(
        *[(F.col("short")["text"] if c.lower() == text_col.lower() else F.col("doc")[c]).alias(c) for c in docs.columns],
        F.coalesce(F.transform(F.col("short")["kept"], lambda i: F.get(spans, i)), F.array()).cast("array<struct<start: int, end: int, keep_id: bigint>>").alias("removed"),
    )
