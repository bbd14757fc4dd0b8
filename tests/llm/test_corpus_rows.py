"""Every corpus operator on odd rows: nulls, empty and long texts, repeats, clashing columns, no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadscope.llm import (
    byte_pairs,
    exact_dedup,
    markov_scoring,
    packing,
    page_text,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash,
    token_files,
)
from leadscope.llm.tables import write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, `Removed` int, fingerprint string, hash string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows() -> list[tuple]:
    """Texts made up for the test."""
    long = "one two three four five six seven. " * 4000
    texts = [(1, "a b c"), (1, "a b c"), (2, "a  b\tc"), (3, None), (4, ""), (None, "a b c"), (None, None), (5, long), (6, long + "end"), (7, " \n\n . é 😀 ")]
    return [(i, t, "en" if n % 2 else None, None if n % 3 else "s", 0, "x", "y", 7, "f", "h") for n, (i, t) in enumerate(texts)]


def operators():
    byte_bpe, ranks, word_bpe = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
    return {
        "exact": lambda d: exact_dedup.mark_exact_copies(exact_dedup.with_text_digest(d)),
        "quality": lambda d: quality_rules.judge_texts(write_table(quality_rules.measure_texts(d), "measured")),
        "personal": lambda d: personal_data.redact(personal_data.find_personal_data(d)),
        "near": lambda d: simhash.mark_near_copies(simhash.with_fingerprint(d)),
        "passages": repeated_passages.remove_repeated_passages,
        "bytes": lambda d: byte_pairs.decode_texts(byte_pairs.encode_texts(d, tokenizer(ranks)), tokenizer(ranks)),
        "files": lambda d: token_files.read_token_files(token_files.write_token_files(d, tokenizer(byte_bpe), 0)),
        "scores": markov_scoring.score_texts,
        "pieces": lambda d: packing.pack_pieces(write_table(packing.token_pieces(d, tokenizer(word_bpe), 1), "pieces")).where("piece = 0"),
        "pages": lambda d: page_text.extract_main_text(d.withColumnRenamed("text", "html").withColumn("url", F.lit(None).cast("string"))),
    }


@pytest.mark.parametrize("name", list(operators()))
def test_odd_rows_all_come_back(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert operators()[name](docs).count() == len(rows())


@pytest.mark.parametrize("name", list(operators()))
def test_empty_table(spark, name):
    assert operators()[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_stages_keep_the_columns_and_take_odd_and_no_rows(spark):
    for given in (rows(), []):
        docs = spark.createDataFrame(given, SCHEMA)
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            assert (out.count() > 0) == (bool(given) and name != "quality rules"), name
            if name != "packing":
                assert out.dtypes == docs.dtypes


def test_exactly_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    exact = operators()["exact"](docs).collect()
    same = [r for r in exact if r["text"] and r["text"].split() == ["a", "b", "c"]]
    assert [r["keep_id"] for r in same] == [1] * 4 and [r["group_size"] for r in same] == [4] * 4
    assert sum(r["kept"] for r in same) == 1
    empty = [r for r in exact if not r["text"]]
    assert {r["keep_id"] for r in empty} == {3} and [r["doc_id"] for r in empty if r["kept"]] == [3]
    near = operators()["near"](docs).collect()
    assert len({r["component_id"] for r in near}) == sum(r["kept"] for r in near)
