"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import text_of, without

#: The pattern that splits a text before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters encoded at once. Longer texts are cut at the next safe boundary after this many.
PART_CHARS = 200_000
#: No match of the split pattern reaches from a visible character into the space after it.
SAFE_BOUNDARY = re.compile(r"(?<=\S) ")
#: White space as the split pattern knows it. The library cannot match runs of about a million and more.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=2)
def encoding(ranks_path: str, split_pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, once per worker process."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """The text in parts that encode to the same ids as the whole."""
    start = 0
    while len(text) - start > part_chars:
        boundary = SAFE_BOUNDARY.search(text, start + part_chars)
        if not boundary:
            break
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_text(codec, text: str) -> bytes:
    """The token ids of a text as little-endian unsigned 32-bit integers.

    In a long text, long runs of white space are merged without the split pattern. It would take such a
    run as one piece, less the last character where text follows, which may belong to the next word.
    """
    found, start = [], 0
    encode = lambda part: found.extend(codec.encode_to_numpy(p, disallowed_special=()) for p in safe_parts(part))
    for run in LONG_SPACE.finditer(text) if len(text) > PART_CHARS else ():
        end = run.end() - (run.end() < len(text))
        encode(text[start : run.start()])
        found.append(np.array(codec._encode_single_piece(text[run.start() : end].encode())))
        start = end
    encode(text[start:])
    return np.concatenate(found).astype("<u4").tobytes()


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Adds the token ids of the whole text as binary: little-endian unsigned 32-bit integers.

    Strings of special tokens are ordinary text. A null text counts as empty and has no ids. An
    input column named ``out_col`` is replaced.
    """

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks_path)
        for batch in texts:
            yield batch.map(lambda t: encode_text(codec, t))

    return without(docs, out_col).withColumn(out_col, encode(text_of(docs, text_col)))


def decode_texts(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Adds the raw bytes that the ids of ``ids_col`` stand for; null ids give no bytes.

    Bytes, because a cut sequence of ids may end within a character.
    """

    @F.pandas_udf("binary")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = encoding(ranks_path)
        for batch in ids:
            yield batch.map(lambda x: codec.decode_bytes(np.frombuffer(x, "<u4").tolist()))

    return without(docs, out_col).withColumn(out_col, decode(F.coalesce(docs[ids_col], F.lit(b""))))
