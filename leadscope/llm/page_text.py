"""Main text of web pages: what the template that the pages of a host share does not explain.

Each page is read into elements (named by their path, class and id) and the texts directly in them.
Elements, texts and words with the same occurrence vector, that is, with the same counts on the
same pages of a host, form an equivalence class. A class that holds an element on most of the pages
is a part of the template, and a text or word of the same class nested in that element is the
template's own: notices, adverts and labels that come with it. All other text fills the template's
slots and is kept, in page order. A slot named as the article is kept whole, so that headings which
all articles of a host share stay in them. Menus, comments and the like are left out by their names.

Occurrence vectors are compared by two hash sums, which add up in any order over any number of
pages, so a host with a third of all pages is never gathered in one place.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import text_of, without, write_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|title|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>"
    r"|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

CONTAINERS = frozenset("html body main article section div nav header footer aside form table center dialog menu".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr td th thead tbody tfoot caption pre blockquote figure figcaption address details summary fieldset legend option".split())
BREAKS = frozenset(["br", "hr"])
#: Elements without an end tag that end where one of these begins; a paragraph ends at any block.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    **dict.fromkeys(["thead", "tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}),
}
MAIN = re.compile(r"^(?:article|main)\b|[. ](?:article|main|content|post|entry|story)(?:[-_. ]|$)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())  # their ids are often made from their text

#: Words that name a part beside the article, and words that may stand with them in such a name:
#: "related-posts" and "site-nav" are such parts, "related-work" and "has-sidebar" are not.
BESIDE = (
    r"ads?|adsby\w*|advert\w*|banner|sponsor\w*|promos?|promotions?|nav|navbar|navigation|menu|breadcrumbs?|footer|sidebar|side|widgets?|cookies?|consent"
    r"|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|replies|disqus|login|search"
)
WITH = (
    r"site|page|main|primary|secondary|top|bottom|left|right|global|sticky|post|posts|article|articles|entry|story|stories|user|reader|box|bar|links?|buttons?|icons?|list|item|items|body|text"
    r"|area|wrap|wrapper|container|section|block|unit|slot|form|panel|tabs|media|thread|content|header|\w*0\w*"
)
SIDE = re.compile(rf"^(?:nav|footer|aside|dialog|menu)\b|[. ](?:(?:{WITH})[-_]+)*(?:{BESIDE})(?:[-_]+(?:{WITH}|{BESIDE}))*(?=[. ]|$)", re.I)
HEADER = re.compile(r"^header\b|[. ](?:(?:site|page|main|top|global)[-_]+)?header(?=[. ]|$)", re.I)

#: A text is the template's own only if it has at most this many characters for each page that has
#: it: long texts on a few pages are copies of an article.
CHARS_A_PAGE = 25
#: Words count as template from this many pages on: on fewer, common words of different texts
#: have equal counts by chance.
WORD_PAGES = 5

PAGE = "tokens array<struct<token: string, n: int>>, blocks array<struct<path: string, main: boolean, text: string, n: int>>"


def _label(tag: str, attributes: str) -> str:
    names = [a or b or c for a, b, c in NAMES.findall(attributes)] if attributes else []
    return re.sub(r"\d+", "0", ".".join([tag, *" ".join(names).split()])).replace("/", "")


def _beside(label: str, tag: str, outer: str, in_article: bool) -> str:
    """Why an element's text lies beside the article: "part", "form", or "" if it does not.

    A form may hold the whole page, the article too; no other part beside the article does. The
    header of an article belongs to it, that of the page does not.
    """
    if outer == "part" or tag not in HEADINGS and (SIDE.search(label) or not in_article and HEADER.search(label)):
        return "part"
    return "form" if tag == "form" else "" if MAIN.search(label) else outer


def read_page(page: str) -> tuple[Counter, list[tuple[str, bool, str]], list[tuple[str, str]]]:
    """Elements with their counts, the texts directly in them, and the same text by slot.

    A text has the path of its element and whether that lies in one named as the article. A slot is
    named by the path of its innermost container; its texts are joined by spaces. Text in parts
    beside the article is left out.
    """
    tokens, blocks, slots = Counter(), [], []
    stack: list[tuple[str, str, str, str, bool]] = [("", "", "", "", False)]  # tag, path, slot, beside the article, in it
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        _, path, slot, side, main = stack[-1]
        if text and not side:
            blocks.append((path, main, text))
            if not slots or slots[-1][0] != slot:
                slots.append((slot, []))
            slots[-1][1].append(text)

    at = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in BREAKS:
            parts.append(" ")
        elif tag in BLOCKS or tag in CONTAINERS:
            end_block()
            if not match[2]:
                while stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(tag, ()):
                    stack.pop()
                label = _label(tag, match[4])
                _, path, slot, side, main = stack[-1]
                path, named = f"{path}/{label}", tag in CONTAINERS and bool(MAIN.search(label))
                stack.append((tag, path, path if tag in CONTAINERS else slot, _beside(label, tag, side, main), main or named))
                tokens[path] += 1
            elif any(tag == open_[0] for open_ in stack):
                while stack.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    end_block()
    return tokens, blocks, [(slot, " ".join(texts)) for slot, texts in slots]


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, blocks = [], []
        for page in batch.column("html").to_pylist():
            counts, found, _ = read_page(page)
            tokens.append([{"token": t, "n": n} for t, n in counts.items()])
            same = Counter(found)  # each text has its count where it stands first
            blocks.append([{"path": b[0], "main": b[1], "text": b[2], "n": same.pop(b, 0)} for b in found])
        kinds = [
            pa.list_(pa.struct([("token", pa.string()), ("n", pa.int32())])),
            pa.list_(pa.struct([("path", pa.string()), ("main", pa.bool_()), ("text", pa.string()), ("n", pa.int32())])),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(tokens, kinds[0]), pa.array(blocks, kinds[1])], ["page", "tokens", "blocks"])


def _text_id(block: Column) -> Column:
    return F.xxhash64(block["path"], block["text"])


def _word_ids(block: Column) -> Column:
    return F.transform(F.split(block["text"], " "), lambda word: F.xxhash64(word, block["path"]))


def _vectors(found: DataFrame, *key: str) -> DataFrame:
    """Occurrence vectors of the tokens ``key`` of each host, as two hash sums, with the number of rows."""
    page_hash = lambda seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 31))
    return found.groupBy("host", *key).agg(F.sum(F.col("n") * page_hash(1)).alias("sum_1"), F.sum(F.col("n") * page_hash(2)).alias("sum_2"), F.count("*").alias("found"))


def template_texts(pages: DataFrame) -> DataFrame:
    """Per host: its number of pages, and the ids of the texts and of the words of its template.

    These are on most of the host's pages and have the occurrence vector of an element around
    them. A text on ``WORD_PAGES`` pages or more needs no such element, so that a few broken pages do
    not hide it. Words are compared outside the article only, as it is kept whole. The lists are
    bounded by the text of a page, not by the number of pages.
    """
    hosts = write_table(pages.groupBy("host").agg(F.count("*").alias("all_pages")), "hosts")
    most = (F.col("found") >= 2) & (2 * F.col("found") > F.col("all_pages"))
    elements = _vectors(pages.select("host", "row", F.inline("tokens")), "token").join(hosts, "host").where(most)
    classes = write_table(elements.groupBy("host", "sum_1", "sum_2").agg(F.max("found").alias("pages"), F.collect_list("token").alias("tokens")), "template-classes")
    blocks = pages.select("host", "row", F.explode("blocks").alias("block"))
    counted = blocks.where("block.n > 0").select("host", "row", "block.n", "block.path", _text_id(F.col("block")).alias("id"), F.length("block.text").alias("chars"))
    texts = _vectors(counted, "path", "id", "chars").join(hosts, "host").where(most & (F.col("chars") <= CHARS_A_PAGE * F.col("found")))
    nested = F.exists("tokens", lambda token: F.concat("path", F.lit("/")).startswith(F.concat(token, F.lit("/"))))
    texts = texts.join(classes, ["host", "sum_1", "sum_2"], "left").where((F.col("found") >= WORD_PAGES) | nested)
    outside = blocks.where("not block.main").select("host", "row", F.lit(1).alias("n"), F.explode(_word_ids(F.col("block"))).alias("id"))
    words = _vectors(outside, "id").where(F.col("found") >= WORD_PAGES).join(classes, ["host", "sum_1", "sum_2"], "left_semi")
    none = F.lit(None).cast("long")
    own = texts.select("host", F.col("id").alias("text"), none.alias("word")).unionByName(words.select("host", none.alias("text"), F.col("id").alias("word")))
    return hosts.join(own.groupBy("host").agg(F.collect_list("text").alias("texts"), F.collect_list("word").alias("words")), "host", "left")


def _main_blocks(blocks: Column) -> Column:
    """The blocks that are left without the template's own text.

    The part named as the article stays whole unless all of it is template. A page that has nothing
    but template is a copy of another page and keeps all. The only page of a host has nothing to be
    compared with: there, the part named as the article is taken if it holds most of the text.
    """
    chars = lambda found: F.aggregate(found, F.lit(0), lambda n, x: n + F.length(x["text"]))
    shared = lambda x: F.coalesce(F.array_contains("texts", _text_id(x)), F.lit(False))
    worded = lambda x: F.when(F.size("words") > 0, 2 * F.size(F.array_intersect(_word_ids(x), "words")) > F.size(F.array_distinct(_word_ids(x)))).otherwise(False)
    named = F.filter(blocks, lambda x: x["main"])
    filled = F.exists(named, lambda x: ~shared(x))
    left = F.filter(blocks, lambda x: F.when(x["main"], filled).otherwise(~shared(x) & ~worded(x)))
    only = (F.col("all_pages") == 1) & (2 * chars(named) >= chars(blocks))
    return F.when(only, named).otherwise(F.transform(F.array(left), lambda x: F.when(F.size(x) > 0, x).otherwise(blocks))[0])


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All rows of ``pages`` without the markup, with ``text``: the article, its blocks joined by spaces.

    White space within a block is one space; character references are decoded. Null markup
    counts as empty and gives an empty text; pages without a URL form one host. An input column
    named ``text`` is replaced.
    """
    pages = without(pages, "text")
    host = F.lower(F.regexp_extract(text_of(pages, url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    kept = [c for c in pages.columns if c.lower() != html_col.lower()]
    given = pages.select(F.struct(F.struct(*kept).alias("given"), host.alias("host"), F.monotonically_increasing_id().alias("row")).alias("page"), text_of(pages, html_col).alias("html"))
    page_type = given.schema["page"].dataType.simpleString()
    read = write_table(given.mapInArrow(_read_pages, f"page {page_type}, {PAGE}").select("page.*", "tokens", "blocks"), "pages")
    # Written first, the table has a known size: Spark then sends a small one to the pages, not the pages to it.
    joined = read.join(write_table(template_texts(read), "template-texts"), "host", "left")
    text = F.array_join(F.transform(_main_blocks(F.col("blocks")), lambda x: x["text"]), " ")
    return joined.select(*[F.col("given")[c].alias(c) for c in kept], text.alias("text"))
