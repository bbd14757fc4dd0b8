"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the documents of one range of ids, in order::

    b"TOKBITS1"
    one block per document: its ids, BITS bits each, most significant bit first, filled up to a byte
    documents x (doc_id, ids before it in the file, byte where its block begins, has an id)  int64
    documents, BITS, byte where this table begins                                             int64

The width is fixed, so the i-th id of a document lies at bit ``i * BITS`` of its block: any slice can
be read without what stands before it, and numpy unpacks a block in one go.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.piece_encoder import piece_encoder
from leadscope.llm.tables import text_of, write_table
from leadscope.session import new_output_dir

MAGIC = b"TOKBITS1"
#: Documents per file, about.
FILE_DOCUMENTS = 20_000
READ_BYTES = 8_000_000


def bits_for(vocabulary: int) -> int:
    """Least bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, the last byte filled with zeros."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack_ids(data: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count, 2 * start).astype("<u4")
    first = start * bits // 8
    raw = np.unpackbits(np.frombuffer(data, np.uint8, -1, first))
    skip = start * bits - 8 * first
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = raw[skip : skip + count * bits].reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


def _encoder(tokenizer_path: str, end_id: int, bits: int, cuts: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The packed ids of each text, and the file whose range of ids, between ``cuts``, holds it."""
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes, blocks = [], []
            for ids in encoder.encode(texts):
                ids = np.append(ids.astype(np.uint32), np.uint32(end_id))
                sizes.append(len(ids))
                blocks.append(pack_ids(ids, bits))
            doc_ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(cuts, doc_ids).astype(np.int32)), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(blocks, pa.binary())],
                ["file", "doc_id", "n_tokens", "block"],
            )

    return encode


def _writer(folder: str, bits: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes the partition as one file under a temporary name, then renames it; a retry replaces it."""
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                number = batch.column("file")[0].as_py()
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                path, draft = f"{root}/{number:08d}.ids", f"{root}/.{uuid.uuid4().hex}"
                out, table, at, before = store.open_output_stream(draft), [], len(MAGIC), 0
                out.write(MAGIC)
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("n_tokens").to_pylist(), batch.column("block").to_pylist())
            for doc_id, size, block in rows:
                table.append((doc_id or 0, before, at, doc_id is not None))
                out.write(block)
                at, before = at + len(block), before + size
        if out is not None:
            out.write(np.asarray([*table, (0, before, at, 0)], "<i8").tobytes())
            out.write(np.asarray([len(table), bits, at], "<i8").tobytes())
            out.close()
            store.move(draft, path)
            yield pa.RecordBatch.from_pydict({"file": [number], "path": [f"{number:08d}.ids"], "documents": [len(table)], "tokens": [before]})

    return write


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes the ids in ascending order of ``id_col``.

    Returns one row per file: file, path, documents, tokens, start (ids in the files before it).
    ``folder`` is a URI that all executors reach; by default a new one in the shared folder. Null
    ids come first; a null text has the end id alone; rows with the same id keep their own blocks.
    """
    spark = docs.sparkSession
    folder = folder or new_output_dir(spark, "token-files")
    folder = re.sub("^(file:)?/+", "file:///", folder)
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1))
    ids = docs.select(docs[id_col].cast("long").alias("doc_id"))
    files = -(-ids.count() // FILE_DOCUMENTS) or 1
    shares = [i / files for i in range(1, files)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * files))).first()[0] if shares else None
    cuts = np.unique(np.array(cuts or [], np.int64))
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text"))
    encoded = rows.mapInArrow(_encoder(tokenizer_path, end_id, bits, cuts), "file int, doc_id long, n_tokens long, block binary")
    written = (
        encoded.repartitionById(files, "file")
        .sortWithinPartitions("doc_id", "block")
        .mapInArrow(_writer(folder, bits), "file long, path string, documents long, tokens long")
    )
    manifest = write_table(written, "token-manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select(
        "file", F.concat(F.lit(folder + "/"), "path").alias("path"), "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files in ``manifest``: doc_id, start, n_tokens, token_ids.

    ``start`` counts the ids of all documents before it; ``token_ids`` is binary, little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    yield from _documents(file, base)

    return manifest.select("file", "path", "start").repartitionById(max(1, manifest.count()), F.col("file").cast("int")).mapInArrow(
        read, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def _documents(file: pa.NativeFile, base: int) -> Iterator[pa.RecordBatch]:
    size = file.size()
    count, bits, index_at = np.frombuffer(file.read_at(24, size - 24), "<i8").tolist()
    index = np.frombuffer(file.read_at(32 * (count + 1), index_at), "<i8").reshape(-1, 4)
    doc_ids, before, at, known = index.T
    first = 0
    while first < count:
        last = max(first + 1, int(np.searchsorted(at, at[first] + READ_BYTES, side="right")) - 1)
        data = file.read_at(int(at[last] - at[first]), int(at[first]))
        blocks = [data[at[i] - at[first] : at[i + 1] - at[first]] for i in range(first, last)]
        sizes = np.diff(before[first : last + 1])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[first:last], mask=known[first:last] == 0),
                pa.array(before[first:last] + base),
                pa.array(sizes),
                pa.array([unpack_ids(b, bits, 0, n).tobytes() for b, n in zip(blocks, sizes.tolist())], pa.binary()),
            ],
            ["doc_id", "start", "n_tokens", "token_ids"],
        )
        first = last
