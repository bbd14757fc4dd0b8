"""Near-duplicate documents by SimHash, found through a multi-index over fingerprint segments.

A fingerprint is cut into ``SEGMENTS`` segments. If two fingerprints differ in at most
``max_distance`` bits, then some segment differs in few: with three segments and four bits, one of
the first two in at most one bit, or the last in none. Every fingerprint is stored under the value
of each segment, and looked up under all values within that small Hamming ball. What meets is
compared over all bits.

Only different fingerprints are compared, so exact copies cost nothing here. Those that meet under
one segment value are reduced to a tree of links where they lie: a large group of near copies
leaves as many rows as it has members, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.components import connected_components
from leadscope.llm.tables import text_of, without, write_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
BITS = 64
SEED = 42
#: Pairs compared at once, and shingles whose bits are counted at once.
PAIR_BLOCK = 4_000_000
SHINGLE_BLOCK = 200_000
NO_ID = np.iinfo(np.int64).max


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed integer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:count].tolist(), ends[-count:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for first in range(0, count, SHINGLE_BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[first : first + SHINGLE_BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``fingerprint`` (long) of the whole text, lower-cased in ASCII; a null text counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return without(docs, "fingerprint").withColumn("fingerprint", of(text_of(docs, text_col)))


def segment_probes(max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> list[tuple[int, int, int, list[int]]]:
    """For each segment: number, lowest bit, mask, and the bit flips under which it is looked up."""
    widths = [BITS // segments + (i < BITS % segments) for i in range(segments)]
    radius, rest = divmod(max_distance, segments)
    out, low = [], 0
    for i, width in enumerate(widths):
        flips = {0}
        for _ in range(radius if i <= rest else radius - 1):
            flips |= {x ^ (1 << b) for x in flips for b in range(width)}
        if radius or i <= rest:
            out.append((i, low, (1 << width) - 1, sorted(flips)))
        low += width
    return out


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the least of its component, for the links (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _links(keys: np.ndarray, prints: np.ndarray, probe: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of the links among rows of equal key, sorted by key and with stored rows first."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    stored = sizes - np.add.reduceat(probe.astype(np.int64), starts)
    group = np.repeat(np.arange(len(starts)), sizes)
    asks = np.flatnonzero(probe & (stored[group] > 0))
    found = [(np.zeros(0, np.int64),) * 2]
    while len(asks):
        partners = stored[group[asks]]
        take = max(1, int(np.searchsorted(np.cumsum(partners), PAIR_BLOCK, side="right")))
        now, partners, asks = asks[:take], partners[:take], asks[take:]
        left = np.repeat(now, partners)
        right = np.repeat(starts[group[now]] - np.cumsum(partners) + partners, partners) + np.arange(len(left))
        a, b = prints[left], prints[right]
        near = (np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64)) <= max_distance) & (a != b)
        if near.any():
            found.append(_forest(a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return _forest(a, b) if len(found) > 2 else (a, b)


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` within ``max_distance`` bits.

    Not every close pair is a row, but those that are close are connected through the rows.
    """
    rows = []
    for segment, low, mask, flips in segment_probes(max_distance, segments):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask))
        key = lambda flip: (value.bitwiseXOR(F.lit(flip)) * segments + segment).alias("key")
        rows.append(F.struct(key(0), F.lit(False).alias("probe")))
        rows += [F.struct(key(flip), F.lit(True).alias("probe")) for flip in flips]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fingerprint", "probe")]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last key may go on
            if cut:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*(x[:cut] for x in held), max_distance)], ["a", "b"])
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*held, max_distance)], ["a", "b"])

    looked_up = prints.select("fingerprint", F.inline(F.array(*rows)))
    return looked_up.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(link, "a long, b long")


def mark_near_copies(docs: DataFrame, id_col: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All rows and columns of ``docs`` (with ``fingerprint``) with component_id and kept.

    Fingerprints within ``max_distance`` bits are linked; ``component_id`` is the smallest id that
    links lead to, the row's own included. The row with that id stays (``kept``), exactly one per
    component also where ids repeat. A null id comes after all others. Input columns named like a
    result column are replaced. An empty table gives an empty result.
    """
    docs = without(docs, "component_id", "kept")
    held = write_table(
        docs.select(F.struct("*").alias("doc"), "fingerprint", F.monotonically_increasing_id().alias("row")), "near-copies"
    )
    first = F.struct(F.coalesce(F.col("doc")[id_col].cast("long"), F.lit(int(NO_ID))).alias("id"), "row")
    prints = write_table(held.groupBy("fingerprint").agg(F.min(first).alias("first")), "fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), max_distance))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = rooted.join(least, "root").select("fingerprint", "least")
    return held.join(groups, "fingerprint").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns],
        F.nullif(F.col("least")["id"], F.lit(int(NO_ID))).alias("component_id"),
        (F.col("row") == F.col("least")["row"]).alias("kept"),
    )
