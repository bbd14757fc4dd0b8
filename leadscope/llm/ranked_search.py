"""Ranked search for the words of a query in whole texts, with exact whole-number scores.

The index holds one row per document, in strata: documents of equal length value ``m`` lie together.
A search reads it in blocks. In a block, the postings of each query word are ordered by stratum and
by how often the word stands in the document, and the weight of each such count is worked out once
per stratum. The most that a document of a stratum could score orders the visits: strata are scored
from the best bound down, until no bound reaches the lowest score that still counts. Nothing that
could be among the best is left out.

Scores: a word in ``df`` of ``N`` documents weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, and a
document scores the sum of ``w * (10^9 * tf div (1000 * tf + 20 * m))`` over the query's words, where
``m`` is 50 plus 50 times the document's length over the average one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from leadscope.llm.tables import drop_table, text_of, write_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Words of queries that are searched for together; more queries take several passes over the index.
BLOCK_TERMS = 500_000


def terms_of(text: str | None) -> list[str]:
    """The words of a text in order, lower-cased in ASCII only."""
    return TERM.findall((text or "").encode().lower().decode())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column("text"):
            found = Counter(terms_of(text.as_py()))
            lengths.append(found.total())
            terms.append(" ".join(found))
            counts.append(np.fromiter(found.values(), "<u4", len(found)).tobytes())
        columns = [batch.column("document"), pa.array(lengths, pa.int64()), pa.array(terms, pa.string()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["document", "n_terms", "terms", "counts"])


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index of all documents that have a word, as a written table in order of ``m``.

    Columns: document (the id), m, n_terms, terms (the distinct words, joined by spaces) and counts
    (how often each stands in the text: little-endian unsigned 32-bit integers). Null and empty
    texts have no words. Repeated rows are documents of their own. Other columns are not read.
    """
    given = docs.select(docs[id_col].alias("document"), text_of(docs, text_col).alias("text"))
    id_type = given.schema["document"].dataType.simpleString()
    counted = write_table(given.mapInArrow(_count_terms, f"document {id_type}, n_terms long, terms string, counts binary").where("n_terms > 0"), "terms")
    size = counted.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    m = F.expr(f"50 + (50 * n_terms * {size['documents']}L) div {size['terms'] or 1}L")
    # The id is part of the range, so that a stratum of any size is dealt over many tasks.
    ordered = counted.select("document", m.alias("m"), "n_terms", "terms", "counts").repartitionByRange("m", "document").sortWithinPartitions("m", "document")
    index = write_table(ordered, "search-index")
    drop_table(counted)
    return index


def _postings(batch: pa.RecordBatch, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document (place in the batch), word (place in ``words``) and count of each posting of ``words``."""
    lists = pc.split_pattern(batch.column("terms"), " ")
    word = pc.index_in(lists.flatten(), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
    document = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<u4").astype(np.int64)
    known = word >= 0
    return document[known], word[known], counts[known]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Strata:
    """The postings of a batch of the index by word, stratum and count, with the weight of each."""

    def __init__(self, batch: pa.RecordBatch, words: pa.Array):
        m = batch.column("m").to_numpy()
        first = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]]))
        self.sizes = np.diff(np.append(first, len(m)))
        stratum_of = np.repeat(np.arange(len(first)), self.sizes)
        document, word, count = _postings(batch, words)
        order = np.lexsort((-count, stratum_of[document], word))
        self.document, word, count = document[order], word[order], count[order]
        stratum = stratum_of[self.document]
        new = np.ones(len(order), bool)
        new[1:] = (word[1:] != word[:-1]) | (stratum[1:] != stratum[:-1]) | (count[1:] != count[:-1])
        once, tf = np.flatnonzero(new), count[new]
        weights = 1_000_000_000 * tf // (1000 * tf + 20 * m[first][stratum[once]])
        self.weight = np.repeat(weights, np.diff(np.append(once, len(order))))
        # A run holds the postings of a word in a stratum; its first posting weighs most.
        self.run = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (stratum[1:] != stratum[:-1])])[: len(order)])
        self.run_end = np.append(self.run, len(order))[1:]
        self.run_stratum = stratum[self.run]
        self.word_runs = np.searchsorted(word[self.run], np.arange(len(words) + 1))

    def scores(self, words: np.ndarray, weights: np.ndarray, top: int, least: int) -> np.ndarray:
        """Each document's score, exact for all that can be among the ``top`` and reach ``least``.

        Sums of doubles are exact here: they stay far below 2^53.
        """
        starts, ends = self.word_runs[words], self.word_runs[words + 1]
        runs, weight = _ranges(starts, ends), np.repeat(weights, ends - starts)
        bound = np.bincount(self.run_stratum[runs], weight * self.weight[self.run[runs]], len(self.sizes))
        visits = np.argsort(-bound, kind="stable")
        place = np.empty(len(visits), np.int64)
        place[visits] = np.arange(len(visits))
        found = np.zeros(self.sizes.sum())
        done, until = 0, 1 + int(np.searchsorted(np.cumsum(self.sizes[visits]), top))
        while done < len(visits) and bound[visits[done]] >= least:
            now = (place[self.run_stratum[runs]] >= done) & (place[self.run_stratum[runs]] < until)
            first, last = self.run[runs[now]], self.run_end[runs[now]]
            postings = _ranges(first, last)
            found += np.bincount(self.document[postings], np.repeat(weight[now], last - first) * self.weight[postings], len(found))
            if len(found) > top:
                least = max(least, int(np.partition(found, -top)[-top]))
            done, until = until, 4 * until
        return found


def _search_block(index: DataFrame, queries: list[tuple[object, set[str]]], top: int, documents: int, query_type: DataType) -> DataFrame:
    """The best documents for each query of a block: number and id of the query, document, score."""
    words = pa.array(sorted(set().union(*(terms for _, terms in queries))), pa.string())
    place = {word: i for i, word in enumerate(words.to_pylist())}

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            found = pc.index_in(pc.split_pattern(batch.column("terms"), " ").flatten(), value_set=words).drop_null()
            total += np.bincount(found.to_numpy(), minlength=len(words))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "documents"])

    counted = index.select("terms").mapInArrow(count_documents, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    weights = np.zeros(len(words), np.int64)
    for word, df in counted.collect():  # at most the words of one block
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    asked = [np.array(sorted(place[t] for t in terms), np.int64) for _, terms in queries]
    ids = pa.array([i for i, _ in queries], to_arrow_type(query_type))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(top, np.int64) for _ in queries]
        for batch in batches:
            if not len(batch) or not queries:
                continue
            strata = _Strata(batch, words)
            by_id = np.empty(len(batch), np.int64)
            by_id[pc.sort_indices(batch.column("document")).to_numpy()] = np.arange(len(batch))
            found = []
            for number, terms in enumerate(asked):
                least = max(1, int(best[number][0]))
                scores = strata.scores(terms, weights[terms], top, least)
                near = np.flatnonzero(scores >= least)
                near = near[np.lexsort((by_id[near], -scores[near]))][:top]
                best[number] = np.sort(np.concatenate([best[number], scores[near].astype(np.int64)]))[-top:]
                found.append((np.full(len(near), number), near, scores[near].astype(np.int64)))
            number, near, scores = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(number), ids.take(pa.array(number)), batch.column("document").take(pa.array(near)), pa.array(scores)], ["number", "query", "document", "score"])

    kinds = f"number long, query {query_type.simpleString()}, document {index.schema['document'].dataType.simpleString()}, score long"
    return index.select("document", "m", "terms", "counts").mapInArrow(search, kinds)


def search(index: DataFrame, queries: DataFrame, id_col: str, text_col: str = "text", top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``queries``.

    Columns: query (its id), rank (from 1), document (its id), score. Of equal scores, the smallest
    document id comes first, a null one last. A query without words, or with none that a
    document has, gives no rows; repeated queries give their rows each.
    """
    documents, query_type = index.count(), queries.schema[id_col].dataType
    results, block, size = [], [], 0
    for query, text in queries.select(queries[id_col], queries[text_col]).toLocalIterator():
        terms = set(terms_of(text))
        if block and size + len(terms) > BLOCK_TERMS:
            results.append(_best(_search_block(index, block, top, documents, query_type), top))
            block, size = [], 0
        block.append((query, terms))
        size += len(terms)
    results.append(_best(_search_block(index, block, top, documents, query_type), top))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("document"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query", "rank", "document", "score")
