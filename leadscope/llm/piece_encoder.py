"""Fast encoding of whole texts with a Hugging Face tokenizer.

Running text repeats its words, so the tokenizer runs once per distinct piece of text and the ids
are looked up from then on. Texts are cut only where no token of the supported tokenizers reaches
across: before white space that follows another character, and between a letter and the comma or
full stop behind it. So the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np

#: Distinct pieces remembered per worker; when there are more, the memory starts afresh.
MAX_PIECES = 800_000
#: Text bytes worked on at once.
CHUNK_BYTES = 2_000_000
#: Pieces encoded in one go.
RUN = 256
#: Marks the first piece of a text; no UTF-8 text contains this byte.
START = b"\xff"
#: Marks a piece that does not follow a space.
JOINED = b"\xfe"
#: Commas and full stops behind a letter, and line ends between visible characters. The character
#: itself comes first, so that the search skips all others quickly.
CUTS = re.compile(rb"[.,\n](?:(?<=[A-Za-z][.,])(?=[ \n])|(?<=[A-Za-z.,]\n)(?=[A-Za-z]))")


class PieceEncoder:
    """Ids of whole texts, without special tokens.

    ``folds_case``: the tokenizer lower-cases and drops white space, so pieces may be compared in
    ASCII lower case and line ends may count as spaces.
    """

    def __init__(self, path: str, folds_case: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.folds_case = folds_case
        #: Put between pieces that are encoded in one go; its id then tells them apart.
        self.between = " \x01" if folds_case else "\x01"
        (self.mark,) = self.tokenizer.encode("\x01", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int32)
        self.open_end = np.zeros(1 << 16, bool)
        self.ids = np.zeros(1 << 18, np.uint16 if self.vocabulary <= 1 << 16 else np.uint32)
        self.used = 0

    def _learn(self, pieces: list[bytes]) -> None:
        """Encodes new pieces. Those without a mark follow a space."""
        texts = [p[:-1].decode() if p.endswith(START) else p[1:].decode() if p.startswith(JOINED) else " " + p.decode() for p in pieces]
        ends_open = np.fromiter((t[-1:].isspace() for t in texts), bool, len(texts))
        alone = ends_open | np.fromiter((t[:1] not in (" ", "\n") or "\x01" in t for t in texts), bool, len(texts))
        joined = np.flatnonzero(~alone)
        runs = [self.between.join([texts[i] for i in joined[k : k + RUN]]) for k in range(0, len(joined), RUN)]
        order = np.concatenate([joined, np.flatnonzero(alone)])
        found = self.tokenizer.encode_batch_fast(runs + [texts[i] for i in order[len(joined) :]], add_special_tokens=False)
        ids = np.concatenate([np.asarray([*e.ids, self.mark], self.ids.dtype) for e in found])
        del found
        # A text with the mark in it stands alone, at the end, where the number of its ids tells its end.
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(texts):
            sizes = [len(e.ids) for e in self.tokenizer.encode_batch_fast([texts[i] for i in order[len(joined) :]], add_special_tokens=False)]
            tail = (marks[len(joined) - 1] if len(joined) else -1) + np.cumsum(np.asarray(sizes, np.int64) + 1)
            marks = np.concatenate([marks[: len(joined)], tail])
        first, last = len(self.index), len(self.index) + len(pieces)
        end = self.used + len(ids)
        while last > len(self.starts):
            self.starts, self.sizes, self.open_end = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes, self.open_end))
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : end] = ids
        begins = np.concatenate([[0], marks[:-1] + 1])
        self.starts[first + order] = self.used + begins
        self.sizes[first + order] = marks - begins
        self.open_end[first:last] = ends_open
        self.index.update(zip(pieces, range(first, last)))
        self.used = end

    def _lookup(self, pieces: list[bytes]) -> np.ndarray:
        at = np.fromiter(map(self.index.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            self._learn(list(dict.fromkeys(pieces[i] for i in missing)))
            at[missing] = [self.index[pieces[i]] for i in missing]
        return at

    def _pieces(self, text: str) -> list[bytes]:
        data = text.encode()
        if self.folds_case:
            data = CUTS.sub(rb" \g<0>", data.lower().replace(b"\n", b" "))
        else:
            data = CUTS.sub(b" " + JOINED + rb"\g<0>", data)
        pieces = data.split(b" ")
        pieces[0] += START
        return pieces

    def _safe_pieces(self, text: str) -> list[bytes]:
        """The pieces of a text with runs of white space, which stay with what stands before them."""
        first, *rest = text.encode().split(b" ")
        out = [first]
        for piece in rest:
            if out[-1].decode()[-1:].isspace() or (not out[-1] and len(out) > 1):
                out[-1] += b" " + piece
            else:
                out.append(piece)
        out[0] += START
        return out

    def _encode_chunk(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.index) > MAX_PIECES:
            self._forget()
        split = [self._pieces(t) for t in texts]
        flat = [p for pieces in split for p in pieces]
        at = self._lookup(flat)
        ends = np.cumsum([len(p) for p in split])
        if not self.folds_case:
            open_ = self.open_end[at]
            open_[ends - 1] = False
            if open_.any():
                for i in np.unique(np.searchsorted(ends, np.flatnonzero(open_), side="right")):
                    split[i] = self._safe_pieces(texts[i])
                at = self._lookup([p for pieces in split for p in pieces])
                ends = np.cumsum([len(p) for p in split])
        sizes = self.sizes[at].astype(np.int64)
        stops = np.cumsum(sizes)
        total = int(stops[-1])
        ids = self.ids[np.repeat(self.starts[at] - stops + sizes, sizes) + np.arange(total)]
        return np.split(ids, stops[ends - 1][:-1])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text)
            size += len(text)
            if size > CHUNK_BYTES:
                yield from self._encode_chunk(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self._encode_chunk(chunk)


@lru_cache(maxsize=1)
def piece_encoder(path: str, folds_case: bool = False) -> PieceEncoder:
    """One encoder per worker process, which keeps its pieces from task to task."""
    return PieceEncoder(path, folds_case)
