"""The corpus jobs over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm import (
    byte_pairs,
    exact_dedup,
    license_scan,
    markov_scoring,
    packing,
    page_text,
    personal_data,
    quality_rules,
    ranked_search,
    repeated_passages,
    simhash,
    spelling,
    token_files,
)
from leadscope.llm.tables import write_table

#: Repeated text is cut from this many words on. A passage that starts or ends inside a sentence
#: repeats less than its length in whole sentences.
PASSAGE_WORDS = 30


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth training on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = quality_rules.measure_texts(docs).drop("text")
    judged = quality_rules.judge_texts(write_table(measured, "text-quality"))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    digests = exact_dedup.with_text_digest(docs).drop("text")
    return exact_dedup.mark_exact_copies(digests).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in as few training sequences of 4096 tokens as possible."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=1)
    return packing.pack_pieces(write_table(pieces, "token-pieces"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = write_table(byte_pairs.encode_texts(docs, ranks).drop("text"), "token-ids")
    return byte_pairs.decode_texts(encoded, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as packed token files and reads back where each one's ids lie."""
    docs = _table(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).drop("text")
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *[personal_data.count_kind(spans, kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(personal_data.span_text(personal_data.base_spans(spans)), 256).alias("base_sha256"),
        personal_data.span_text(spans).alias("spans"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = simhash.mark_near_copies(simhash.with_fingerprint(docs).drop("text"))
    return marked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a hidden Markov model trained on four fifths of them."""
    return markov_scoring.score_texts(_table(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long passages that an earlier document has, and what was cut where."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, min_passage_words=PASSAGE_WORDS)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, to find what a benchmark shares with the corpus."""
    index = ranked_search.index_documents(_table(spark, tables_dir, "documents"))
    found = ranked_search.search(index, _table(spark, tables_dir, "benchmark"), "item_id", top=50)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of the documents with the more frequent word they are most likely a misspelling of."""
    return spelling.spelling_variants(write_table(spelling.count_words(docs), "words"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names or grants, and where it names one in a base phrase."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("licenses")
    base = F.filter(found, lambda x: x["template"].isin(*license_scan.BASE_PHRASES))
    starts = F.transform(base, lambda x: x["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return license_scan.scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
