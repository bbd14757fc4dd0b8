"""Language-model scores of texts by a hidden Markov model over the words of the corpus.

The model has ``STATES`` latent states, such as languages and registers. A state emits a word in two
steps: a word class, which depends on the state, and the word within its class, which does not.
Classes are hash buckets, so the table of emissions has a fixed size whatever the vocabulary, while
the counts of the words within their classes cover every word of the corpus.

Words are counted and looked up block by block. A block is the texts of one stretch of input; its
distinct words go through the shuffle, its running text stays with its block.

Baum-Welch trains on all training texts. Each round sums the expected counts of all partitions. The
first rounds take one share of the texts each, which settles the states early; the last takes all.
The forward recursion, scaled at every word, gives the exact likelihood of a whole text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import drop_table, text_of, write_table

STATES = 8
CLASSES = 1 << 16
#: Shares of the training texts that the first rounds take one by one.
SHARES = 8
#: Weight of the class frequencies in a state's emissions, in words.
EMISSION_PRIOR = 50.0
BLOCK_BYTES = 32_000_000
#: Words worked on at once; for training, longer texts count as several.
BATCH_WORDS = 500_000
END = b""

BLOCK_ROWS = "block string, doc_id long, held_out boolean, codes binary, word binary, code int, n long"
CODED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, word_score double, classes binary"


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as codes of its block's word list; each word of that list with its training count."""
    index: dict[bytes, int] = {}
    rows: list[tuple] = []
    trained: list[np.ndarray] = []
    size = 0

    def block() -> Iterator[pa.RecordBatch]:
        name, words = uuid.uuid4().hex, list(index)
        counts = np.bincount(np.concatenate([*trained, np.zeros(0, np.int64)]), minlength=len(words))
        docs, n = len(rows), len(words)
        ids, held, codes = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * docs), pa.array(ids, pa.int64()), pa.array(held), pa.array(codes, pa.binary()), pa.nulls(docs, pa.binary()), pa.nulls(docs, pa.int32()), pa.nulls(docs, pa.int64())],
            BLOCK_COLUMNS,
        )
        for a in range(0, n, 100_000):
            b = min(n, a + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (b - a)), pa.nulls(b - a, pa.int64()), pa.nulls(b - a, pa.bool_()), pa.nulls(b - a, pa.binary()), pa.array(words[a:b], pa.binary()), pa.array(np.arange(a, b, dtype=np.int32)), pa.array(counts[a:b].astype(np.int64))],
                BLOCK_COLUMNS,
            )
        index.clear(), rows.clear(), trained.clear()

    for batch in batches:
        for doc_id, held_out, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "held_out", "text"))):
            words = text.encode().lower().split()
            words.append(END)
            for word in words:
                if word not in index:
                    index[word] = len(index)
            codes = np.fromiter(map(index.__getitem__, words), np.int32, len(words))
            rows.append((doc_id, held_out, codes.tobytes()))
            if not held_out:
                trained.append(codes)
            size += len(text)
            if size > BLOCK_BYTES:
                yield from block()
                size = 0
    if rows:
        yield from block()


BLOCK_COLUMNS = ["block", "doc_id", "held_out", "codes", "word", "code", "n"]


@dataclass
class Vocabulary:
    """Totals of the training words: all of them, distinct ones, and both by class."""

    tokens: int
    words: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def class_mass(self) -> np.ndarray:
        """Smoothed size of each class: half a count more for each word and for one unseen word."""
        return self.class_tokens + 0.5 * (self.class_words + 1)


def _look_up(vocabulary: Vocabulary):
    """Texts of a block with each word's class, and what does not depend on the states summed up."""
    mass = vocabulary.class_mass
    whole = np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1))

    def look_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        code = words.column("code").to_numpy()
        total, class_ = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        total[code] = words.column("total").to_numpy()
        class_[code] = words.column("class").to_numpy()
        count = np.log10(total + 0.5)
        within = count - np.log10(mass[class_])
        out = [[] for _ in range(5)]
        for codes in texts.column("codes").to_pylist():
            at = np.frombuffer(codes, np.int32)
            for column, value in zip(out, (len(at), int((total[at] > 0).sum()), float((count[at] - whole).sum()), float(within[at].sum()), class_[at].astype("<u2").tobytes())):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary())
        columns = [texts.column("doc_id"), texts.column("held_out"), *(pa.array(v, k) for v, k in zip(out, kinds))]
        return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "word_score", "classes"])

    return look_up


@dataclass
class Model:
    """Start, transition and emission (class by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(vocabulary: Vocabulary, states: int = STATES, seed: int = 0) -> Model:
    """States that hardly move, with emissions near the class frequencies but each a little apart."""
    rng = np.random.default_rng(seed)
    share = vocabulary.class_mass / vocabulary.class_mass.sum()
    emit = share[:, None] * rng.gamma(2.0, 0.5, (len(share), states))
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes by position, all texts' first words first; where each position begins; place of every text's words.

    ``texts`` are ordered from the longest to the shortest, so those that go on at a position are
    the first ones.
    """
    sizes = np.array([len(t) for t in texts])
    running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    begins = np.concatenate([[0], np.cumsum(running)])
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    classes = np.empty(sizes.sum(), np.int64)
    classes[begins[position] + np.repeat(np.arange(len(sizes)), sizes)] = np.concatenate(texts)
    return classes, begins, sizes


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence; ``texts`` from the longest to the shortest."""
    classes, begins, _ = _side_by_side(texts)
    out, state = np.zeros(len(texts)), None
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        state = (model.start if state is None else state[: b - a] @ model.move) * model.emit[classes[a:b]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        out[: b - a] += np.log10(scale)
    return out


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (class by state) by the forward-backward recursion."""
    classes, begins, _ = _side_by_side(texts)
    begins = begins.tolist()
    emit = model.emit[classes]
    forward = np.empty_like(emit)
    state = None
    for a, b in zip(begins, begins[1:]):
        state = (model.start if state is None else state[: b - a] @ model.move) * emit[a:b]
        scale = state.sum(axis=1)[:, None]
        state /= scale
        emit[a:b] /= scale
        forward[a:b] = state
    moves = np.zeros_like(model.move)
    back = np.ones((begins[-1] - begins[-2], emit.shape[1]))
    for k in range(len(begins) - 3, -1, -1):
        a, b, c = begins[k : k + 3]
        seen = emit[b:c] * back
        moves += forward[a : a + c - b].T @ seen
        forward[b:c] *= back
        back = np.ones((b - a, emit.shape[1]))
        back[: c - b] = seen @ model.move.T
    forward[: begins[1]] *= back
    size = len(model.emit)
    emissions = np.stack([np.bincount(classes, forward[:, s], size) for s in range(emit.shape[1])], axis=1)
    return forward[: begins[1]].sum(axis=0), moves * model.move, emissions


def _batches(texts: list[np.ndarray], order: np.ndarray) -> Iterator[np.ndarray]:
    """Indexes of texts of about the same length, ``BATCH_WORDS`` words at a time, longest first."""
    sizes = np.cumsum([len(texts[i]) for i in order])
    return (part for part in np.split(order, np.flatnonzero(np.diff(sizes // BATCH_WORDS)) + 1) if len(part))


def _counter(model: Model):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expected counts of the partition; starts and moves have rows behind those of the classes."""
        texts = []
        for batch in batches:
            for classes in batch.column("classes").to_pylist():
                whole = np.frombuffer(classes, "<u2")
                texts += [whole[a : a + BATCH_WORDS] for a in range(0, len(whole), BATCH_WORDS)]
        if not texts:
            return
        order = np.argsort([-len(t) for t in texts], kind="stable")
        states = len(model.start)
        total = np.zeros((len(model.emit) + 1 + states, states))
        for part in _batches(texts, order):
            starts, moves, emissions = expected_counts(model, [texts[i] for i in part])
            total += np.concatenate([emissions, starts[None], moves])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, s].copy()) for s in range(states))], ["row", *(f"s{s}" for s in range(states))])

    return count


def train_round(model: Model, texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """One Baum-Welch round over all ``texts``: the sums of all partitions give the next model."""
    states, size = len(model.start), len(model.emit)
    columns = [f"s{s}" for s in range(states)]
    counts = texts.select("classes").mapInArrow(_counter(model), "row long, " + ", ".join(f"{c} double" for c in columns))
    sums = counts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()  # one row per class at most
    total = np.zeros((size + 1 + states, states))
    total[sums["row"].to_numpy()] = sums[columns].to_numpy()
    share = vocabulary.class_mass / vocabulary.class_mass.sum()
    emit = total[:size] + EMISSION_PRIOR * share[:, None]
    start, move = total[size] + 1.0, total[size + 1 :] + 1.0
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(docs: DataFrame, held_out_fold: int = 1, folds: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every text with a model trained on those outside the held-out fold.

    A text is held out if the CRC-32 of its id, as text, leaves the remainder ``held_out_fold`` by
    ``folds``. Words are lower-cased in ASCII, and one end mark per text counts as a word. Returns
    doc_id, held_out, n_tokens, n_known (words seen in training), train_tokens, base_score (log10
    probability by smoothed word frequencies alone) and score (log10 probability by the model).
    A null text counts as empty and has only its end; a null id is in fold 0. Repeated rows are
    scored alike. An empty table gives an empty result.
    """
    id_ = docs[id_col].cast("long")
    fold = F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select(id_.alias("doc_id"), (fold == held_out_fold).alias("held_out"), text_of(docs, text_col).alias("text"))
    blocks = write_table(rows.mapInArrow(_code_blocks, BLOCK_ROWS), "word-blocks")
    lists = blocks.where("word IS NOT NULL").select("block", "word", "code", "n")
    totals = lists.groupBy("word").agg(F.sum("n").alias("total"))
    totals = write_table(totals.withColumn("class", F.pmod(F.xxhash64("word"), F.lit(CLASSES)).cast("int")), "word-totals")
    by_class = totals.where("total > 0").groupBy("class").agg(F.sum("total").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[by_class["class"]], words[by_class["class"]] = by_class["tokens"], by_class["words"]
    vocabulary = Vocabulary(int(tokens.sum()), int(words.sum()), tokens, words)

    known = lists.join(totals, "word").select(F.col("block").alias("of_block"), "code", "total", "class")
    texts = blocks.where("codes IS NOT NULL").select("block", "doc_id", "held_out", "codes")
    coded = write_table(texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_look_up(vocabulary), CODED), "word-classes")
    drop_table(blocks)
    drop_table(totals)

    model = first_model(vocabulary)
    training = coded.where("NOT held_out")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
    for number in range(SHARES):
        model = train_round(model, training.where(share == number), vocabulary)
    model = train_round(model, training, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x, "<u2") for x in batch.column("classes").to_pylist()]
            scores = batch.column("word_score").to_numpy().copy()
            for part in _batches(texts, np.argsort([-len(t) for t in texts], kind="stable")):
                scores[part] += log_likelihoods(model, [texts[i] for i in part])
            columns = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores)], [*columns, "score"])

    scored = coded.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
