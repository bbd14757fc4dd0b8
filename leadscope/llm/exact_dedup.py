"""Exact deduplication by a tree of merges over sorted runs of text digests.

Every partition sorts its digests into a run, in which copies are already one entry. The runs
are then merged in rounds. In a round, each run is cut into ``FAN_IN`` digest ranges, and the
same range of ``FAN_IN`` neighbouring runs goes to one merge. So runs never grow: after r rounds
a run covers FAN_IN**r partitions and one FAN_IN**r-th of all digests. After the last round each
digest stands in one run, with its first row and the number of copies. A text that a third of all
rows share is one entry per run from the start, never a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import WHITE_SPACE, text_of, without, write_table

#: Runs merged at once, and the bits of a digest that tell the ranges of one round apart.
RANGE_BITS = 4
FAN_IN = 1 << RANGE_BITS
#: A row number holds its partition above these bits.
ROW_BITS = 33
NO_ID = np.iinfo(np.int64).max

RUN_SCHEMA = "group long, range long, digests binary, ids binary, rows binary, sizes binary"
ENTRY = np.dtype([("digest", "<u8", 4), ("id", "<i8"), ("row", "<i8"), ("size", "<i8")])


def with_text_digest(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``text_sha256``: SHA-256 of the text with every run of white space as one space."""
    text = F.regexp_replace(text_of(docs, text_col), WHITE_SPACE, " ")
    return without(docs, "text_sha256").withColumn("text_sha256", F.sha2(text, 256))


def _merged(entries: np.ndarray) -> np.ndarray:
    """Sorted entries with one entry per digest: its smallest id, that id's first row, all copies."""
    words = entries["digest"]
    order = np.lexsort((entries["row"], entries["id"], words[:, 3], words[:, 2], words[:, 1], words[:, 0]))
    entries = entries[order]
    if not len(entries):
        return entries
    words = entries["digest"]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]).any(axis=1)])
    out = entries[first].copy()
    out["size"] = np.add.reduceat(entries["size"], first)
    return out


def _cut(entries: np.ndarray, group: int, range_: int, depth: int) -> pa.RecordBatch:
    """The sorted run cut into the digest ranges of the next round, one row each."""
    shift = np.uint64(64 - RANGE_BITS * (depth % (64 // RANGE_BITS) + 1))
    word = entries["digest"][:, depth * RANGE_BITS // 64]
    part = ((word >> shift) & np.uint64(FAN_IN - 1)).astype(np.int64)
    bounds = np.searchsorted(part, np.arange(FAN_IN + 1))
    rows: dict[str, list] = {k: [] for k in ("group", "range", "digests", "ids", "rows", "sizes")}
    for i in range(FAN_IN):
        piece = entries[bounds[i] : bounds[i + 1]]
        if len(piece):
            rows["group"].append(group // FAN_IN)
            rows["range"].append(range_ * FAN_IN + i)
            rows["digests"].append(piece["digest"].astype(">u8").tobytes())
            for column, field in (("ids", "id"), ("rows", "row"), ("sizes", "size")):
                rows[column].append(piece[field].tobytes())
    kinds = {"group": pa.int64(), "range": pa.int64()}
    return pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.binary())) for k, v in rows.items()})


def _entries(run: pa.Table | pa.RecordBatch) -> np.ndarray:
    """All entries of the run pieces in the rows."""
    blobs = {c: b"".join(run.column(c).to_pylist()) for c in ("digests", "ids", "rows", "sizes")}
    out = np.empty(len(blobs["ids"]) // 8, ENTRY)
    out["digest"] = np.frombuffer(blobs["digests"], ">u8").reshape(-1, 4)
    for column, field in (("ids", "id"), ("rows", "row"), ("sizes", "size")):
        out[field] = np.frombuffer(blobs[column], "<i8")
    return out


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run for the partition."""
    run, group = np.empty(0, ENTRY), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.empty(batch.num_rows, ENTRY)
        new["digest"] = np.frombuffer(b"".join(batch.column("digest").to_pylist()), ">u8").reshape(-1, 4)
        new["id"] = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
        new["row"] = batch.column("row").to_numpy(zero_copy_only=False)
        new["size"] = 1
        group = batch.column("run")[0].as_py()
        run = _merged(np.concatenate([run, _merged(new)]))
    if len(run):
        yield _cut(run, group, 0, 0)


def _merge_round(depth: int, last: bool):
    def merge(pieces: pa.Table) -> pa.Table:
        run = _merged(_entries(pieces))
        group, range_ = pieces.column("group")[0].as_py(), pieces.column("range")[0].as_py()
        if not last:
            return pa.Table.from_batches([_cut(run, group, range_, depth)])
        digests = run["digest"].astype(">u8").tobytes()
        return pa.table({
            "digest": pa.array([digests[i : i + 32] for i in range(0, len(digests), 32)], pa.binary()),
            "keep_id": pa.array(run["id"].copy(), mask=run["id"] == NO_ID),
            "keep_row": pa.array(run["row"].copy()),
            "group_size": pa.array(run["size"].copy()),
        })

    return merge


def merge_digest_runs(rows: DataFrame) -> DataFrame:
    """One row per digest of ``rows`` (digest binary, id, row): digest, keep_id, keep_row, group_size."""
    runs = rows.withColumn("run", F.shiftright("row", ROW_BITS))
    last_partition = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.mapInArrow(_sorted_runs, RUN_SCHEMA)
    rounds = 1
    while FAN_IN**rounds <= last_partition:
        rounds += 1
    for depth in range(1, rounds + 1):
        last = depth == rounds
        schema = "digest binary, keep_id long, keep_row long, group_size long" if last else RUN_SCHEMA
        merged = merged.groupBy("group", "range").applyInArrow(_merge_round(depth, last), schema)
    return merged


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", digest_col: str = "text_sha256") -> DataFrame:
    """All rows and columns of ``docs`` with keep_id, group_size and kept.

    Rows of equal digest form a group. Its row with the smallest id stays (``kept``); ``keep_id``
    is that id. A null id comes after all others. Of repeated rows with the same id and digest,
    exactly one stays. Input columns named like a result column are replaced. An empty table
    gives an empty result.
    """
    docs = without(docs, "keep_id", "group_size", "kept")
    held = write_table(
        docs.select(F.struct("*").alias("doc"), F.unhex(docs[digest_col]).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "exact-copies",
    )
    groups = merge_digest_runs(held.select("digest", F.col("doc")[id_col].cast("long").alias("id"), "row"))
    return held.join(groups, "digest").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns],
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
    )
