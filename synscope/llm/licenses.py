"""Finding licence notices: exact phrases, and text blocks close to known notices.

Everything that touches a text is a built-in function, so it runs in the JVM.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import document_id, stored
from synscope.llm.quality import let

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices as they stand in texts; one label can have several.
NOTICES = (
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "you may not use this file except in compliance with the License"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("all-rights-reserved", "All rights reserved."),
)
CONTAINMENT = 0.8

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters, with A-Z in lower case.

    ``lower`` also changes other letters. That can't matter to ASCII phrases
    once the two letters that it turns into ASCII ones are out of the way.
    """
    plain = F.replace(F.replace(text, F.lit("İ"), F.lit("é")), F.lit("K"), F.lit("é"))
    return F.filter(F.split(F.lower(plain), SEPARATORS, -1), lambda word: word != "")


def phrase_places(tokens: Column, phrases: dict[str, str]) -> Column:
    """Each place where a phrase's words stand one after the other: ``at``, in words from 0, and ``label``."""

    def label(word: Column, i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            first, *rest = phrase.split()
            here = word == first
            for k, part in enumerate(rest, 1):
                here = here & F.coalesce(F.get(tokens, i + k) == part, F.lit(False))
            found = F.when(here, F.lit(name)).otherwise(found)
        return F.when(F.array_contains(F.array(*[F.lit(x.split()[0]) for x in phrases]), word), found)

    places = F.transform(tokens, lambda word, i: F.struct(i.alias("at"), label(word, i).alias("label")))
    return F.filter(places, lambda x: x["label"].isNotNull())


def license_tokens(text: str) -> list[str]:
    return re.sub("[^0-9a-z]+", " ", text.lower()).split()


def notice_words(text: str) -> list[str]:
    return sorted(set(license_tokens(text)))


def needed(words: int, containment: float) -> int:
    """How many of a notice's words a block must hold."""
    return math.ceil(words * containment - 1e-9)


def similar_blocks(blocks: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Every block that holds at least ``containment`` of a notice's distinct words.

    ``blocks`` has ``id``, ``line`` and ``shared``, the distinct words of the
    block that occur in any notice. An exact set-similarity join: words are put
    in the order of their frequency over all blocks, rarest first. A block that
    holds enough of a notice must then hold one of the notice's first few words
    (prefix filter), share as many words in all (length filter), and have enough
    words left after the first one in common (position filter). What remains is
    counted. Returns ``id``, ``line``, ``label``, ``containment`` and ``held``,
    the notice's words in the block.
    """
    spark = blocks.sparkSession
    # One row for each word of the notices.
    counts = {r["word"]: r["count"] for r in blocks.select(F.explode("shared").alias("word")).groupBy("word").count().collect()}
    vocabulary = sorted({w for _, text in notices for w in notice_words(text)}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for notice, (label, text) in enumerate(notices):
        tokens = sorted(notice_words(text), key=vocabulary.index)
        least = needed(len(tokens), containment)
        rows += [(word, notice, label, tokens, least, len(tokens) - at) for at, word in enumerate(tokens[: len(tokens) - least + 1])]
    prefixes = spark.createDataFrame(rows, "word string, notice int, label string, tokens array<string>, least int, notice_left int")

    rare = F.array(*[F.lit(w) for w in sorted({r[0] for r in rows})])
    in_order = F.filter(F.array(*[F.lit(w) for w in vocabulary]), lambda w: F.array_contains("shared", w))
    near = blocks.where(F.arrays_overlap("shared", rare)).select("id", "line", in_order.alias("shared"))
    words = near.select("id", "line", "shared", F.posexplode("shared").alias("at", "word"))
    pairs = words.join(prefixes, "word").where(
        (F.size("shared") >= F.col("least")) & (F.least(F.size("shared") - F.col("at"), F.col("notice_left")) >= F.col("least"))
    )
    found = pairs.withColumn("held", F.array_intersect("shared", "tokens")).where(F.size("held") >= F.col("least"))
    found = found.select("id", "line", "notice", "label", (F.size("held") / F.size("tokens")).alias("containment"), "held")
    return found.dropDuplicates(["id", "line", "notice"]).drop("notice")


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT) -> tuple[DataFrame, DataFrame]:
    r"""Licence phrases and notices in all texts.

    ``docs`` needs ``doc_id`` and ``text``. Returns two tables with ``id``
    (``doc_id``; null as the smallest number) and ``copy``, which tells repeated
    rows apart. ``scanned`` has a row per document: ``n_words`` and ``places``,
    an array of ``at`` (in words from 0) and ``label`` for each exact phrase of
    :data:`PHRASES`. ``blocks`` has the blocks that :func:`similar_blocks` finds,
    by their first ``line``, with the ``labels`` of the notices in them. Where one
    notice has all the words that a block holds of another, and more of its own
    words are there, only the first counts. Null and empty texts have no words.

    A block is a line with words and as many words of the next lines as a notice
    can have, since notices are often wrapped.
    """
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, text in notices for w in notice_words(text)})])
    least = min(needed(len(notice_words(text)), containment) for _, text in notices)
    onward = max(len(license_tokens(text)) for _, text in notices)
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n", -1), license_words)

    def scan(lines: Column) -> Column:
        block = lambda words, i: F.slice(F.flatten(F.slice(lines, i + 1, onward + 1)), 1, F.when(F.size(words) > 0, F.size(words) + onward).otherwise(0))
        shared = F.transform(lines, lambda words, i: F.struct(i.alias("line"), F.array_intersect(vocabulary, block(words, i)).alias("shared")))
        whole = lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            phrase_places(tokens, PHRASES).alias("places"),
            F.filter(shared, lambda x: F.size(x["shared"]) >= least).alias("lines"),
        )
        return let(F.flatten(lines), whole)

    scanned = stored(
        docs.select(document_id().alias("id"), F.monotonically_increasing_id().alias("copy"), let(lines, scan).alias("found")).select("id", "copy", "found.*"),
        "license_scan",
    )
    key = F.struct("id", "copy").alias("id")
    blocks = similar_blocks(scanned.select(key, F.explode("lines").alias("x")).select("id", "x.*"), notices, containment)
    best = blocks.groupBy("id", "line").agg(F.max("containment").alias("containment"), F.collect_set(F.struct("containment", "label", "held")).alias("found"))
    better = lambda x, y: (y["containment"] > x["containment"]) & (F.size(F.array_except(x["held"], y["held"])) == 0)
    labels = F.array_distinct(F.transform(F.filter("found", lambda x: ~F.exists("found", lambda y: better(x, y))), lambda x: x["label"]))
    return scanned.select("id", "copy", "n_words", "places"), best.select("id.*", "line", "containment", labels.alias("labels"))
