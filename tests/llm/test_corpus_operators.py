"""The corpus operators against brute force, round trips and held-out texts."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadscope.llm import byte_pairs, exact_dedup, markov_scoring, packing, page_text, personal_data, quality_rules, repeated_passages, simhash, token_files
from leadscope.llm.components import connected_components
from leadscope.llm.piece_encoder import piece_encoder
from leadscope.llm.tables import write_table

PIECES = st.lists(st.sampled_from(["a", "B", "é", "'s", " ", "  ", "\n", "\t", "12", "...", "a. ", "b,\n", "\x01", "\x85", "<|endoftext|>", "Σ", "K"]), max_size=12)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES.map("".join), min_size=1, max_size=4), st.sampled_from([("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]))
def test_ids_from_pieces_are_those_of_the_whole_text(texts, kind):
    encoder = piece_encoder(tokenizer(kind[0]), kind[1])
    assert [x.tolist() for x in encoder.encode(texts)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(PIECES.map("".join))
def test_parts_encode_like_the_whole_text(text):
    codec = byte_pairs.encoding(tokenizer("byte_bpe_50k.tiktoken"))
    ids = [i for part in byte_pairs.safe_parts(text, 3) for i in codec.encode_ordinary(part)]
    assert ids == codec.encode_ordinary(text) and codec.decode_bytes(ids) == text.encode()


@pytest.mark.parametrize("before, after", [("", ""), ("a", ""), ("", "b"), ("a b", "c d"), ("a", "12"), ("a ", ".")])
@pytest.mark.parametrize("space", [" ", "\n", " \t", "\u3000\x85"])
def test_long_white_space_encodes_like_the_library(monkeypatch, before, after, space):
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 100)
    codec = byte_pairs.encoding(tokenizer("byte_bpe_50k.tiktoken"))
    text = (before + space * 12_000 + after) * 2
    assert np.frombuffer(byte_pairs.encode_text(codec, text), "<u4").tolist() == codec.encode_ordinary(text)


def test_millions_of_spaces_round_trip():
    codec = byte_pairs.encoding(tokenizer("byte_bpe_50k.tiktoken"))
    text = "start" + " " * 5_000_000 + "end" + "\n" * 2_000_000
    assert codec.decode_bytes(np.frombuffer(byte_pairs.encode_text(codec, text), "<u4").tolist()) == text.encode()


def test_measures_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([("a b\nc", 7, "en", "s")], "text string, N_Lines int, lang string, source string")
    assert quality_rules.judge_texts(write_table(quality_rules.measure_texts(docs), "measured")).first()["n_words"] == 3


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_round_trip_and_random_access(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = token_files.pack_ids(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    for start, count in ((0, 1001), (13, 5), (1000, 1), (1001, 0)):
        assert token_files.unpack_ids(data, bits, start, count).tolist() == ids[start : start + count].tolist()


def test_token_files_hold_documents_in_order(spark):
    docs = spark.createDataFrame([(9, "last one"), (2, "first"), (5, "")], "doc_id long, text string")
    found = sorted(token_files.read_token_files(token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), 0)).collect())
    encode = piece_encoder(tokenizer("byte_bpe_50k.json")).tokenizer.encode
    start = 0
    for row, text in zip(found, ["first", "", "last one"]):
        ids = [*encode(text).ids, 0]
        assert (row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_runs_merge_over_many_partitions(spark):
    texts = [(i, f"text {i % 37}") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(40)
    found = exact_dedup.mark_exact_copies(exact_dedup.with_text_digest(docs)).collect()
    assert all(r["keep_id"] == r["doc_id"] % 37 and r["kept"] == (r["doc_id"] < 37) for r in found)
    assert all(r["group_size"] == len(range(r["doc_id"] % 37, 400, 37)) for r in found)


def test_quality_counts(spark):
    text = "x y z x y z\nx y z x y z\n \n \nsay 5$ & more"
    row = quality_rules.measure_texts(spark.createDataFrame([(text,)], "text string")).first()
    assert [row[c] for c in quality_rules.COUNTS] == [16, 22, 2, 1, 12]


def test_thresholds_follow_the_source(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(3000)]
    text = lambda symbols: " ".join(w + "$" * (rng.random() < symbols) for w in rng.sample(words, 80))
    rows = [("en", "prose", text(0.0)) for _ in range(120)] + [("en", "code", text(0.5)) for _ in range(120)] + [("en", "prose", text(0.5))]
    measured = write_table(quality_rules.measure_texts(spark.createDataFrame(rows, "lang string, source string, text string")), "measured")
    rejected = quality_rules.judge_texts(measured).where("NOT kept").collect()
    assert [(r["source"], r["n_symbols"] > 0) for r in rejected] == [("prose", True)]


def test_small_sources_keep_their_own_kind_of_text(spark):
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=4)]
    text = lambda i, mark: " ".join(w + mark * (n % 2) for n, w in enumerate(words[i : i + 80]))
    rows = [("en", "prose", text(i, "")) for i in range(400)] + [("en", "code", text(i, "$")) for i in range(60)] + [("en", "odd", text(0, "$$$$"))]
    measured = write_table(quality_rules.measure_texts(spark.createDataFrame(rows, "lang string, source string, text string")), "measured")
    assert [r["source"] for r in quality_rules.judge_texts(measured).where("NOT kept").collect()] == ["odd"]


def test_personal_data_by_hand(spark):
    # Addresses and numbers made up for the test; the last card and the second account fail their checksums.
    text = "😀 a@b.co 300.1.1.1 10.0.0.1 +1 (555) 010-9999 GB82WEST12345698765432 GB82WEST12345698765433 x 4111 1111 1111 1111 a4111111111111112"
    row = personal_data.redact(personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string"))).first()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["personal_data"]] == [
        ("email", "a@b.co"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82WEST12345698765432"),
    ]
    assert row["text"].startswith("😀 [EMAIL] 300.1.1.1 [IP] [PHONE] [IBAN] GB82WEST12345698765433 x [CARD] a4")


def test_context_decides_on_doubtful_spans(spark):
    key = "0123456789abcdef" * 2  # made up for the test
    rows = personal_data.find_personal_data(spark.createDataFrame([(f"token = {key}",), (f"commit {key}",)], "text string")).collect()
    assert [len(r["personal_data"]) for r in rows] == [1, 0]


@pytest.mark.parametrize("distance,segments", [(4, 3), (4, 2), (3, 4), (0, 3)])
def test_every_close_pair_is_connected(spark, distance, segments):
    rng = random.Random(distance)
    prints = {0}
    for _ in range(60):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(6)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance, segments)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    label = {p: p for p in prints}
    pairs = [(a, b) for a, b in itertools.combinations(prints, 2) if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance]
    for _ in prints:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert {p: found.get(p, p) for p in prints} == label


def test_fingerprint_by_hand():
    from xxhash import xxh64_intdigest

    words = "The quick brown Fox jumps over the lazy dog".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(6)]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.fingerprint("The quick  brown Fox\njumps over the lazy dog") % (1 << 64) == value


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1), st.integers(1, 8), st.integers(3600, 7200))
def test_plans_place_every_piece_within_all_capacities(counts, documents, attention):
    plan = packing.plan_sequences(counts, 60, documents, attention)
    placed, filled = {}, {}
    for i, row in enumerate(plan.itertuples()):
        later = plan[(plan["length"] == row.length) & (plan["rank"] > row.rank)]["rank"]
        for n in range((later.min() if len(later) else counts[row.length]) - row.rank):
            sequence = row.sequence + n // row.per_sequence
            filled.setdefault(sequence, []).append((row.offset + n % row.per_sequence * row.length, row.length))
            placed[row.length] = placed.get(row.length, 0) + 1
    assert placed == counts
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 60 and len(pieces) <= documents and sum(n * n for _, n in pieces) <= attention


def test_likelihood_equals_the_sum_over_all_state_paths():
    rng = np.random.default_rng(2)
    unit = lambda x: x / x.sum(axis=-1, keepdims=True)
    model = markov_scoring.Model(unit(rng.random(3)), unit(rng.random((3, 3))), unit(rng.random((3, 5))).T)
    texts = [rng.integers(0, 5, n) for n in (6, 4, 4, 1)]
    found = markov_scoring.log_likelihoods(model, texts)
    starts, moves, emissions = markov_scoring.expected_counts(model, texts)
    all_starts, all_emissions = np.zeros(3), np.zeros((5, 3))
    for text, score in zip(texts, found):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for i in range(1, len(text)):
                p *= model.move[path[i - 1], path[i]] * model.emit[text[i], path[i]]
            paths[path] = p
        total = sum(paths.values())
        assert np.isclose(score, np.log10(total))
        for path, p in paths.items():
            all_starts[path[0]] += p / total
            np.add.at(all_emissions, (text, list(path)), p / total)
    assert np.allclose(starts, all_starts) and np.allclose(emissions, all_emissions) and np.isclose(moves.sum(), sum(len(t) - 1 for t in texts))


def test_states_beat_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(4)
    words = [[f"{kind}{i}" for i in range(40)] for kind in "xy"]
    docs = [(i, " ".join(rng.choices(words[i % 2], k=60))) for i in range(400)]
    scores = markov_scoring.score_texts(spark.createDataFrame(docs, "doc_id long, text string")).where("held_out").collect()
    assert len(scores) > 40 and sum(r["score"] for r in scores) > 0.9 * sum(r["base_score"] for r in scores)


def test_the_earliest_passage_stays(spark):
    shared = "This passage stands in more than one document."
    docs = [(3, f"Start of three.\n{shared} Its own end."), (1, f"{shared}\nMore of one. {shared.upper()}"), (2, "Nothing shared here at all, only words.")]
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[3]["text"] == "Start of three.\nIts own end." and found[1]["text"] == f"{shared}\nMore of one. "
    assert [(docs[0][1][s["start"] : s["end"]], s["keep_id"]) for s in found[3]["removed"]] == [(shared, 1)]
    assert found[2]["text"] == docs[2][1] and found[2]["removed"] == []


def test_repeated_passages_with_short_sentences_go_whole(spark):
    # Texts made up for the test.
    line = "Call now. It is free. Do not wait. Offer ends soon."
    long = ["The first long sentence has quite enough words.", "The second long sentence has enough words too."]
    docs = [
        (1, f"{line}\n{long[0]} Yes. {long[1]}\n今天天气很好我们一起去公园散步吧。我喜欢。"),
        (2, f"Own start.\n{line}\nOwn words. {long[0]} Yes. {long[1]} Own end."),
        (3, f"{long[0]} No. {long[1]}"),
        (4, "明天见。今天天气很好我们一起去公园散步吧。再见。"),
    ]
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [found[i]["text"] for i in (1, 2, 3, 4)] == [docs[0][1], "Own start.\nOwn words. Own end.", "No. ", "明天见。再见。"]
    assert [docs[1][1][s["start"] : s["end"]] for s in found[2]["removed"]] == [line, long[0], "Yes.", long[1]]


def test_single_repeated_sentences_stay_where_passages_must_be_long(spark):
    # Texts made up for the test.
    passage = [f"Sentence {i} of the passage has exactly nine words." for i in "abcd"]
    docs = [(1, " ".join(passage)), (2, f"Mine. {passage[2]} Also mine."), (3, f"Own words come first here.\n{' '.join(passage)} Own end.")]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), min_passage_words=36).collect()
    assert {r["doc_id"]: (r["text"], len(r["removed"])) for r in found} == {1: (docs[0][1], 0), 2: (docs[1][1], 0), 3: ("Own words come first here.\nOwn end.", 4)}


def test_personal_data_against_plain_patterns(spark):
    # Texts made up for the test from parts of addresses and numbers; the last has thousands of each.
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y", "@", "10.0.0.1", "300.1.2.3", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", "é", "😀", " ", " ", ".", "-", "7"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)] + ["a@b.cd 10.0.0.1 é " * 3000, "", None]

    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    expected = {i: [(k, m.start(), m.end()) for k, (p, good) in plain.items() for m in re.finditer(p, t or "") if good(m[0])] for i, t in enumerate(texts)}
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = personal_data.redact(found).collect()
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["personal_data"] if s["kind"] in personal_data.BASE_KINDS] for r in rows} == expected
    assert {r["doc_id"]: r["text"] for r in rows}[300] == "[EMAIL] [IP] é " * 3000


def test_main_text_of_pages(spark):
    page = '<html><body><nav><a>Menu</a></nav><div class="{0}"><h2>Title {1}</h2><p>Fish &amp; <b>ch</b>ips{1}<br>now<div class="comments">No!</div></div><div>x</div><footer>End</footer>'
    pages = [(i, f"http://{name}.example.com/{i}", page.format(name, i)) for i, name in enumerate(["content", "story", "body-1", "body-1"])] + [(9, None, None)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {**{i: f"Title {i} Fish & chips{i} now" for i in range(4)}, 9: ""}


def test_texts_on_every_page_are_template(spark):
    # Pages made up for the test.
    words = lambda i, k: " ".join(f"w{i}x{j}" for j in range(k))
    page = '<html><body><div><p>{0}<ol class="comments"><li>No<li>Nor this</ol><p>Support our work today</p><p>{1}</div><div>Shown to reader {2} of this site</div>'
    pages = [(i, f"http://a.example.com/{i}", page.format(words(i, 9), words(-i, 5), f"r{i}")) for i in range(8)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{words(i, 9)} {words(-i, 5)}" for i in range(8)}


def test_every_part_of_the_article_stays(spark):
    # Pages made up for the test.
    page = '<body><div class="byline">By {0}</div><section id="background">Old {0}</section><section id="results">New {0} and more</section><div class="par">One {0}</div><div class="par">Two {0}</div><div class="story-links">See {0}</div>'
    pages = [(i, f"http://a.example.com/{i}", page.format(f"n{i}")) for i in range(3)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "By {0} Old {0} New {0} and more One {0} Two {0} See {0}".format(f"n{i}") for i in range(3)}


def test_articles_that_pages_share_stay_whole(spark):
    # Pages made up for the test: 20 pages of a host, five of them with the same article.
    article = "<p>" + " ".join(f"told{j}" for j in range(40)) + "</p><table><tr><td>One cell<td>Another</table><blockquote>A quote found nowhere else</blockquote>"
    own = lambda i: f"<p>n{i}a n{i}b n{i}c n{i}d</p>" + (article if i < 5 else f"<p>{' '.join(f'w{i}x{j}' for j in range(30))}</p>")
    for outer in ("div", "article"):
        pages = [(i, "http://a.example.com/", f"<body><div>Welcome to this site</div><{outer}>{own(i)}</{outer}>") for i in range(20)]
        found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
        plain = lambda i: " ".join(re.sub("<[^>]*>", " ", own(i)).split())
        assert {r["page_id"]: r["text"] for r in found} == {i: plain(i) for i in range(20)}


def test_headings_of_articles_stay_and_names_count_whole(spark):
    # Pages made up for the test.
    page = (
        '<header>Site</header><article><header class="entry-header"><h1>Cake {0}</h1></header><h2>Ingredients</h2><ul><li>Flour {0}</ul><h2 id="share-prices">Method</h2>'
        '<section id="related-work">Bake {0}</section><div class="related-posts">More</div><section id="comments"><div class="content">Nice!</div></section></article>'
    )
    pages = [(i, "http://a.example.com/", page.format(f"n{i}")) for i in range(8)]
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: "Cake {0} Ingredients Flour {0} Method Bake {0}".format(f"n{i}") for i in range(8)}


def test_unclosed_markup_and_scripts():
    _, _, slots = page_text.read_page("a<!-- b --><script>'<p>'</script>c<p>d<p title='>'>e<style>f")
    assert slots == [("", "ac d e")]
