"""Spelling variants: words one letter apart, found by products of letter-count blocks.

Words are grouped by how many of their letters fall in each of ``LETTER_GROUPS`` groups of letters. The
sum of these counts is the length, so a group holds words of one length. One inserted, deleted or
replaced letter changes one count by one, or moves one from a group to another: a word can only be
near words of its own group and of the few groups beside it. There, NumPy multiplies blocks of
letter counts. The product gives the squared distance of every two words' counts, which one edit
keeps at two or less, and the pairs that pass are compared letter by letter.

A block's pairs are added up per word where they are found, so no list of pairs is ever shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import drop_table, text_of, write_table

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTER_GROUPS = 6
#: Letters that the words of one stored block have together; larger groups are dealt into several.
BLOCK_LETTERS = 40_000
#: Letters of the words that are compared with a stored block at once.
ASKED_LETTERS = 10_000
#: Columns of a block's letter counts. Rare letters beyond these share columns, which only makes more pairs to check.
LETTER_COLUMNS = 64

FOUND = "word string, near long, n long, form string"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter()
        for text in batch.column("text"):
            found.update(WORD.findall(text.as_py().encode().lower().decode()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """The distinct words of all whole texts and how often they occur: word, n.

    Words are runs of Latin letters, lower-cased in ASCII only. Null texts have none.
    """
    words = docs.select(text_of(docs, text_col).alias("text")).mapInArrow(_count_words, "word string, n long")
    words = words.where(F.char_length("word") >= min_chars)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter_groups(word: Column) -> Column:
    """How many letters of the word fall in each group; a letter's group is its code point modulo their number."""
    groups = F.transform(F.split(word, ""), lambda letter: F.ascii(letter) % LETTER_GROUPS)
    return F.transform(F.sequence(F.lit(0), F.lit(LETTER_GROUPS - 1)), lambda g: F.size(F.filter(groups, lambda x: x == g)))


def _half_of_neighbours() -> list[list[int]]:
    """Changes of the counts by one edit; of each change and its reverse only one, so that groups meet once."""
    unit = np.eye(LETTER_GROUPS, dtype=int)
    added = [unit[i].tolist() for i in range(LETTER_GROUPS)]
    moved = [(unit[i] - unit[j]).tolist() for i in range(LETTER_GROUPS) for j in range(i)]
    return [[0] * LETTER_GROUPS, *added, *moved]


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").reshape(len(words), length)


def _counts(letters: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Letter counts of each word, one column per letter of ``alphabet``; single precision holds them exactly."""
    column = np.searchsorted(alphabet, letters) % LETTER_COLUMNS
    cells = np.arange(len(letters))[:, None] * LETTER_COLUMNS + column
    return np.bincount(cells.ravel(), minlength=len(letters) * LETTER_COLUMNS).reshape(-1, LETTER_COLUMNS).astype(np.float32)


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by exactly one replaced letter, or by one that ``long`` has more."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= width


def near_pairs(stored: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of two blocks, as code points, that are one edit apart."""
    alphabet = np.unique(np.concatenate([stored.ravel(), asked.ravel()]))
    a, b = _counts(stored, alphabet), _counts(asked, alphabet)
    distance = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    left, right = np.nonzero(distance <= 2)
    pair = (stored[left], asked[right])
    near = _one_edit(*(pair if stored.shape[1] <= asked.shape[1] else pair[::-1]))
    return left[near], right[near]


def _summary(words: list[str], counts: np.ndarray, at: np.ndarray, partners: list[str], partner_counts: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each word at ``at``: how many partners it has here, and the most frequent one, first by name."""
    rank = np.empty(len(partners), np.int64)
    rank[sorted(range(len(partners)), key=partners.__getitem__)] = np.arange(len(partners))
    order = np.lexsort((rank[other], -partner_counts[other], at))
    at, other = at[order], other[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])[: len(at)])
    near = np.diff(np.append(first, len(at)))
    best = other[first]
    columns = [pa.array([words[i] for i in at[first]], pa.string()), pa.array(near), pa.array(partner_counts[best]), pa.array([partners[i] for i in best], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["word", "near", "n", "form"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the asked words of each block with its stored ones, which come first."""
    block, stored, counts, letters = None, [], [], None
    for batch in batches:
        ids, lengths, n = (batch.column(c).to_numpy() for c in ("block", "length", "n"))
        asked, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("asked", "own"))
        cuts = np.flatnonzero((ids[1:] != ids[:-1]) | (asked[1:] != asked[:-1]) | (own[1:] != own[:-1]) | (lengths[1:] != lengths[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start == end:
                continue
            words = batch.column("word").slice(start, end - start)
            if not asked[start]:
                if ids[start] != block:
                    block, stored, counts = ids[start], [], []
                stored.extend(words.to_pylist())
                counts.extend(n[start:end].tolist())
                letters = None
            elif ids[start] == block:
                if letters is None:
                    letters, known = _letters(pa.array(stored, pa.string()), len(stored[0])), np.array(counts)
                step = max(1, ASKED_LETTERS // int(lengths[start]))
                for first in range(start, end, step):
                    last = min(end, first + step)
                    part = batch.column("word").slice(first, last - first)
                    left, right = near_pairs(letters, _letters(part, int(lengths[start])))
                    names = part.to_pylist()
                    yield _summary(names, n[first:last], right, stored, known, left)
                    if not own[start]:
                        yield _summary(stored, known, left, names, n[first:last], right)


def near_words(words: DataFrame) -> DataFrame:
    """Adds to each word the number of words one edit apart and the most frequent of them.

    ``words`` has the columns word (distinct, not null) and n. Returned: word, n, n_near, near_word,
    near_n; without a near word 0 and nulls. Of equally frequent ones, the first by code points counts.
    """
    grouped = write_table(words.select("word", "n", F.char_length("word").alias("length"), _letter_groups(F.col("word")).alias("groups")), "word-groups")
    # Compressed files look small enough to broadcast, but the words they hold outgrow Spark's driver: all joins here shuffle.
    sizes = grouped.groupBy("groups").agg((1 + F.sum("length") / BLOCK_LETTERS).cast("int").alias("blocks")).hint("merge")
    block = lambda groups, part: F.xxhash64(groups, part)
    own = grouped.join(sizes, "groups").select(
        block(F.col("groups"), F.pmod(F.xxhash64("word"), "blocks").cast("int")).alias("block"), F.lit(False).alias("asked"), F.lit(False).alias("own"), "word", "n", "length"
    )
    change = F.explode(F.array(*[F.array(*map(F.lit, c)) for c in _half_of_neighbours()]))
    asks = grouped.select("word", "n", "length", "groups", change.alias("change"))
    asks = asks.select("word", "n", "length", F.zip_with("groups", "change", lambda a, b: a + b).alias("groups"), (F.array_max("change") == 0).alias("own"))
    asks = asks.join(sizes, "groups").select("groups", "own", "word", "n", "length", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"))
    asks = asks.select(block(F.col("groups"), F.col("part")).alias("block"), F.lit(True).alias("asked"), "own", "word", "n", "length")
    dealt = own.unionByName(asks).repartition("block").sortWithinPartitions("block", "asked", "own", "length")
    best = F.min(F.struct((-F.col("n")).alias("less"), "form"))
    found = dealt.mapInArrow(_compare, FOUND).groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return grouped.select("word", "n").join(found.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.form").alias("near_word"), (-F.col("best.less")).alias("near_n")
    )


def spelling_variants(words: DataFrame, min_ratio: int = 2) -> DataFrame:
    """Groups words with the form they are most likely a variant of: word, form, root, n, n_near, form_n.

    A word's form is its most frequent near word, if that is at least ``min_ratio`` times as frequent;
    else null. Its root is what the forms lead to, or the word itself. The way to the root is
    halved in each step, and each step is written, so a lost executor costs one step.
    """
    if min_ratio <= 1:
        raise ValueError("forms must be more frequent than their variants, or they could run in circles")
    counts = F.col("near_n") >= min_ratio * F.col("n")
    forms = write_table(near_words(words).select("word", F.when(counts, F.col("near_word")).alias("form"), "n", "n_near", F.when(counts, F.col("near_n")).alias("form_n")), "word-forms")
    roots = write_table(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        new = write_table(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = new.where("moved").limit(1).count()
        drop_table(roots)
        roots = new
        if not moved:
            break
    return forms.join(roots.select("word", "root").hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
