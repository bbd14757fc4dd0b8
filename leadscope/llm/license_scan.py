"""Licence texts in documents, found by the diagonals on which their words line up.

Every run of ``k`` words of a document is hashed and joined to the places where a template has the same
run. Place in the document less place in the template is the diagonal: words that stand in both in
the same order share one. A short phrase counts where all its runs lie on one diagonal. In a longer
notice words may be changed, added or left out, which moves the rest to a diagonal nearby, so
neighbouring diagonals are merged, and the merged span counts if enough of the notice is in it.

Everything here is built-in functions. Only runs that a template has leave their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.tables import text_of, without

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a licence or reserve rights by themselves, with the label they give.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further phrases that name a licence.
PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
}
#: The sentences by which common licences grant their rights, as they stand in public software. Each has fewer than 64 runs.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
PHRASE_RUN, NOTICE_RUN = 2, 4
#: Takes one word after the other and catches each with the words after it, as many as the longest run has.
EACH_RUN = rf"(?=([^ ]++(?: [^ ]++){{0,{NOTICE_RUN - 1}}}))[^ ]++"
#: Stands for the hash of a document itself, so that those without a run of a template stay in the result.
DOCUMENT = 0
#: How far apart the diagonals of one notice may lie: words added or left out in one place.
MAX_SHIFT = 5
#: Least share of a notice's runs in a span.
MIN_SHARE = 0.5

SPAN = "struct<label: string, template: string, start: int, end: int, share: double>"


def _run_hashes(run: Column) -> Column:
    """Hashes of the first words of a run, one for each size of run that templates are cut into."""
    return F.array(*[F.xxhash64(F.lit(size), F.substring_index(run, " ", size)) for size in (PHRASE_RUN, NOTICE_RUN)])


def _templates(spark: SparkSession) -> DataFrame:
    """Every run of every template, and a row without one that every document meets."""
    texts = [(text, label, PHRASE_RUN, 1.0) for text, label in {**BASE_PHRASES, **PHRASES}.items()]
    texts += [(text, label, NOTICE_RUN, MIN_SHARE) for text, label in NOTICES.items()]
    rows = [
        (text, label, least, len(words) - size + 1, size, at, 1 << at, " ".join(words[at : at + size]))
        for text, label, size, least in texts
        for words in [text.split()]
        for at in range(len(words) - size + 1)
    ]
    known = spark.createDataFrame(rows, "template string, label string, least double, runs int, size int, template_at int, bit long, run_text string")
    document = spark.createDataFrame([(DOCUMENT,)], "hash long")
    return known.withColumn("hash", F.xxhash64("size", "run_text")).unionByName(document, allowMissingColumns=True)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` without the text, with its number of words and the licences found in it.

    ``licenses`` is an array of spans in order of their place: label, template (the phrase or notice), start and end
    (in words, end exclusive) and share (how much of the template is there). Words are runs of letters and
    digits, lower-cased. Null and empty texts have no words and no spans; input columns named ``n_words``
    or ``licenses`` are replaced.
    """
    kept = [c for c in without(docs, "n_words", "licenses").columns if c != text_col]
    # The Kelvin sign is the one other letter that would become an ASCII letter of its own.
    lowered = F.lower(F.replace(text_of(docs, text_col), F.lit("\u212a"), F.lit("\u03ba")))
    plain = F.regexp_replace(lowered, NO_WORD, " ")
    given = F.struct(F.lit(0).alias("none"), *[docs[c] for c in kept]).alias("given")
    words = docs.select(F.monotonically_increasing_id().alias("row"), given, F.regexp_extract_all(plain, F.lit(EACH_RUN), F.lit(1)).alias("runs_of_text"))
    runs = words.select("row", "given", F.size("runs_of_text").alias("n_words"), F.posexplode_outer("runs_of_text").alias("at", "run"))
    hashes = _run_hashes(F.col("run"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    hashed = runs.select("row", "given", "n_words", "at", "run", F.explode(F.when(first, F.concat(F.array(F.lit(DOCUMENT)), hashes)).otherwise(hashes)).alias("hash"))
    # Equal hashes are checked word by word.
    same = F.col("run_text").isNull() | F.startswith(F.concat("run", F.lit(" ")), F.concat("run_text", F.lit(" ")))
    templates = F.broadcast(_templates(docs.sparkSession))  # a few hundred rows, fixed above
    hits = hashed.join(templates, "hash").where(same).select(
        "row", "template", "label", "least", "runs", "size", "at", (F.col("at") - F.col("template_at")).alias("diagonal"), "bit",
        F.when(F.col("template").isNull(), F.struct("given", "n_words")).alias("document"),
    )
    # All that follows happens within a document.
    diagonals = hits.repartition("row").groupBy("row", "template", "diagonal").agg(
        *[F.first(c).alias(c) for c in ("label", "least", "runs", "document")],
        F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("end"), F.bit_or("bit").alias("found"),
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("least") == 1.0) | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT)
    numbered = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(along))
    spans = numbered.groupBy("row", "template", "span").agg(
        *[F.first(c).alias(c) for c in ("label", "least", "document")],
        F.min("start").alias("start"), F.max("end").alias("end"), (F.bit_count(F.bit_or("found")) / F.first("runs")).alias("share"),
    )
    span = F.struct("label", "template", "start", "end", "share").cast(SPAN)
    counts = F.col("template").isNotNull() & (F.col("share") >= F.col("least"))
    found = spans.groupBy("row").agg(F.first("document", ignorenulls=True).alias("document"), F.collect_list(F.when(counts, span)).alias("licenses"))
    in_order = F.array_sort("licenses", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).when(a["template"] < b["template"], -1).otherwise(1))
    return found.select(*[F.col("document.given")[c].alias(c) for c in kept], F.col("document.n_words").cast("long").alias("n_words"), in_order.alias("licenses"))
