"""Best-fit packing of documents into training sequences under several capacities.

A sequence has room for so many tokens, documents and units of attention cost (the sum of squared
piece lengths). Pieces are placed from the longest to the shortest. Each goes to the sequence whose
weighted residual, over all three capacities, would be smallest, among those that have room in each.

Pieces of equal length are alike, so the plan is made from the counts per length alone: it holds at
most ``max_tokens`` counts, however large the corpus. Each entry says which sequences take the
pieces of one length from one rank to another. Every piece then finds its place by its rank among
the pieces of its length, which is counted in parts, so that a common length is no single group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.piece_encoder import piece_encoder
from leadscope.llm.tables import text_of, write_table

MAX_TOKENS = 4096
#: Weights of the residual token, document-count and attention-cost capacity.
WEIGHTS = (1.0, 1e-3, 1e-3)
#: Parts in which the pieces of one length are ranked.
RANK_PARTS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text with ``end_id`` behind it; only what is longer than a sequence is cut.

    One row per piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers). A null text counts as empty.
    The tokenizer is one that folds case and drops white space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path, True)
        for batch in batches:
            rows: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids = np.append(ids.astype("<u4"), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start : start + max_tokens]
                    for column, value in zip(rows, (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))):
                        rows[column].append(value)
            kinds = {"piece": pa.int32()}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in rows.items()})

    return docs.select(docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text")).mapInArrow(cut, PIECES)


def plan_sequences(
    counts: dict[int, int], max_tokens: int = MAX_TOKENS, max_documents: int | None = None, max_attention: int | None = None, weights: tuple[float, ...] = WEIGHTS
) -> pd.DataFrame:
    """Places ``counts[length]`` pieces of each length.

    Rows: length, rank (first piece placed), sequence (first sequence used), per_sequence (pieces
    each takes) and offset (place of the first piece there).
    """
    full = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], np.int64)
    scale = np.array(weights) / full
    room = np.zeros((0, 3), np.int64)  # per group of sequences with the same contents
    first, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
    used, plan = 0, []
    for length in sorted(counts, reverse=True):
        left, rank, item = counts[length], 0, np.array([length, 1, length**2])
        open_ = room[:, 0] >= 1
        room, first, size = room[open_], first[open_], size[open_]
        fits = np.flatnonzero((room >= item).all(axis=1))
        order = fits[np.argsort(np.linalg.norm((room[fits] - item) * scale, axis=1), kind="stable")].tolist()
        new = []
        while left:
            if order:
                i = order.pop(0)
                space, start, bins = room[i], int(first[i]), int(size[i])
                size[i] = 0
            else:
                i, space, start = -1, full, used
                per = max(1, min(int((full // item).min()), left))
                bins = -(-left // per)
                used += bins
            per = int((space // item).min())
            whole = min(bins, left // per)
            offset = int(full[0] - space[0])
            for n, each in ((whole, per), (1, left - whole * per) if whole < bins and left > whole * per else (0, 0)):
                if n:
                    plan.append((length, rank, start, each, offset))
                    new.append((space - each * item, start, n))
                    rank, left, start, bins = rank + n * each, left - n * each, start + n, bins - n
            if bins:
                new.append((space, start, bins))
        keep = size > 0
        room = np.concatenate([room[keep], *[[n[0]] for n in new]]) if new else room[keep]
        first = np.concatenate([first[keep], [n[1] for n in new]]).astype(np.int64)
        size = np.concatenate([size[keep], [n[2] for n in new]]).astype(np.int64)
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "per_sequence", "offset"])


def pack_pieces(
    pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: int | None = None, max_attention: int | None = None, weights: tuple[float, ...] = WEIGHTS
) -> DataFrame:
    """All rows of ``pieces`` (see ``token_pieces``) with sequence_id and offset.

    A capacity that is None never binds. ``pieces`` is read several times, so pass a written table.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    parted = pieces.withColumn("part", part)
    sizes = parted.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = write_table(sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "length-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, max_tokens, max_documents, max_attention, weights)
    keys = plan["length"].to_numpy(np.int64) * (1 << 40) + plan["rank"].to_numpy(np.int64)
    order = np.argsort(keys)
    keys, plan = keys[order], plan.iloc[order].reset_index(drop=True)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = batch.pop("rank")
            entry = plan.iloc[np.searchsorted(keys, batch["length"] * (1 << 40) + rank, side="right") - 1]
            ahead = rank.to_numpy() - entry["rank"].to_numpy()
            per = entry["per_sequence"].to_numpy()
            batch["sequence_id"] = entry["sequence"].to_numpy() + ahead // per
            batch["offset"] = entry["offset"].to_numpy() + ahead % per * batch["length"].to_numpy()
            yield batch

    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = parted.withColumn("within", within).join(sizes.select("length", "part", "before"), ["length", "part"])
    return ranked.select(*pieces.columns, (F.col("before") + F.col("within")).alias("rank")).mapInPandas(place, f"{PIECES}, sequence_id long, offset long")
