"""Ranked search, spelling variants and licence scans against brute force over small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from leadscope.llm import license_scan, queries, ranked_search, spelling

DOCS = "doc_id long, text string, document string, m int, `Licenses` int, word string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in texts], DOCS)


def brute_force_search(docs, items, top):
    held = [(i, Counter(ranked_search.terms_of(t))) for i, t in docs]
    held = [x for x in held if x[1]]
    length, df = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    for item, text in items:
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * len(held) // length
            weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(ranked_search.terms_of(text)) if c[t])
            if score:
                scores.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("batch_rows, block_terms", [(10_000, 500_000), (7, 5)])
def test_search_equals_brute_force(spark, monkeypatch, batch_rows, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    words = ["the", "The", "of", "É", "é", "x1", "rare", "日本"]
    docs = [(i, " ".join(rng.choices(words, [9, 3, 5, 1, 1, 1, 0.2, 1], k=rng.choice([1, 3, 3, 8, 60])))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " -,\n"), (None, "rare rare"), (903, "rare " * 30_000), (7, docs[7][1])]
    items = [(1, "the rare, X1"), (2, "É of of"), (2, "É of of"), (3, None), (4, "unknown"), (5, "日本 the")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = ranked_search.search(ranked_search.index_documents(documents(spark, docs)), spark.createDataFrame(items, "item int, text string"), "item", top=20)
        key = lambda row: [(x is None, x) for x in row]
        assert sorted(map(tuple, found.collect()), key=key) == sorted(brute_force_search(docs, items, 20), key=key)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_letters", [40_000, 60])
def test_variants_equal_brute_force(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)
    rng = random.Random(1)
    n = {"".join(rng.choices("abcÀé", k=rng.randint(5, 7))): rng.choice([3, 4, 8, 20, 60]) for _ in range(400)}
    form, near_count = {}, {}
    for word in n:
        partners = sorted((x for x in n if near(word, x)), key=lambda x: (-n[x], x))
        near_count[word] = len(partners)
        form[word] = partners[0] if partners and n[partners[0]] >= 2 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), n[w], near_count[w], n.get(form[w])) for w in n} and len(found) == len(n)


def test_no_table_of_words_is_sent_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("colour", 9), ("color", 3)], "word string, n long")
    spelling.near_words(words).explain()
    spelling.spelling_variants(words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_words_are_counted_over_whole_texts(spark):
    docs = documents(spark, [(1, "Colour, colour! COLOUR color" + " naïve" * 50_000), (1, None), (2, ""), (3, "Éclair éclair éclair éclair")])
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {"colour": 3, "naïve": 50_000, "éclair": 3}


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = ["cc", "by", "CC", "all", "rights", "reserved", "general", "public", "license", "K", "é"]
    docs = [(i, rng.choice([" ", ", ", "\n- "]).join(rng.choices(words, k=rng.choice([0, 1, 2, 40])))) for i in range(200)]
    docs += [(None, "cc by"), (7, docs[7][1]), (500, None), (501, "word " * 100_000 + "CC-BY")]
    found = license_scan.scan_licenses(documents(spark, docs)).collect()
    got = Counter((r["doc_id"], r["n_words"], tuple(sorted((x["template"], x["start"]) for x in r["licenses"] if x["template"] in license_scan.BASE_PHRASES))) for r in found)
    expected = Counter()
    for i, text in docs:
        all_words = ranked_search.terms_of(text)
        places = [(p, at) for p in license_scan.BASE_PHRASES for at in range(len(all_words)) if all_words[at : at + len(p.split())] == p.split()]
        expected[i, len(all_words), tuple(sorted(places))] += 1
    assert got == expected


def test_changed_notices_are_found_and_stray_words_are_not(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "mit").split()
    changed = [*notice[:9], "whatsoever", *notice[9:17], *notice[18:]]
    docs = [(1, " ".join(["start", *changed])), (2, " ".join(notice[:9])), (3, " ".join(reversed(notice)))]
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(documents(spark, docs)).collect()}
    assert [(x["label"], x["start"], x["end"]) for x in found[1]] == [("mit", 1, 1 + len(changed))] and 0.5 < found[1][0]["share"] < 1
    assert found[2] == found[3] == []


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([(1, "a b")], "item int, text string")
    assert ranked_search.search(ranked_search.index_documents(none), items, "item").count() == 0
    assert ranked_search.search(ranked_search.index_documents(documents(spark, [(1, "a")])), items.limit(0), "item").count() == 0
    assert queries.spelling_variants(none).count() == 0 and license_scan.scan_licenses(none).count() == 0
