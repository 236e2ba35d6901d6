"""Licence phrases and notices against plain search."""

import random
import re

from synscope.llm.licenses import NOTICES, PHRASES, find_licenses

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_places(text):
    words = re.findall(WORDS, lower(text))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def plain_blocks(text):
    found = {}
    lines = [re.findall(WORDS, lower(line)) for line in (text or "").split("\n")]
    longest = max(len(re.findall(WORDS, lower(notice))) for _, notice in NOTICES)
    for i, line in enumerate(lines):
        words = set(line + sum(lines[i + 1 : i + 1 + longest], [])[:longest]) if line else set()
        held = []
        for label, notice in NOTICES:
            n = set(re.findall(WORDS, lower(notice)))
            if len(words & n) / len(n) >= 0.8 - 1e-9:
                held.append((len(words & n) / len(n), label, words & n))
        if held:
            found[i] = (round(max(h[0] for h in held), 9), sorted({label for share, label, had in held if not any(s > share and had <= h for s, _, h in held)}))
    return found


def test_matches_plain_search(spark):
    rng = random.Random(8)
    pieces = ["GNU General", "public license", "Apache\nLicense", "CC-BY", "cc by", "MİT license", "MIT License", "the License and", "\n", "é", "Kcc by"]
    texts = [None, "", "\n", "MIT", *[" ".join(rng.choices(pieces, k=6)) for _ in range(150)]]
    for _, notice in NOTICES:
        words = notice.split()
        for drop in range(4):
            texts.append("Before.\n" + " ".join(rng.sample(words, len(words) - min(drop, len(words) - 1))) + " more\nafter")
    texts.append("word " * 50_000 + "mit license")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "cc by", 2), (5, texts[5], 3)], "doc_id long, text string, copy int")
    scanned, blocks = find_licenses(docs)
    rows = scanned.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r["id"]] if r["id"] >= 0 else "cc by"
        assert (r["n_words"], sorted(map(tuple, r["places"]))) == plain_places(text)
    found = {}
    for r in blocks.collect():
        found.setdefault(r["id"], {})[r["line"]] = (round(r["containment"], 9), sorted(r["labels"]))
    assert found == {i: b for i, t in enumerate(texts) if (b := plain_blocks(t))}


def test_wrapped_and_neighbouring_notices(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software",
        "All rights reserved. Redistribution and use in source or binary form, with or without modification, are permitted",
        "Licensed under CC BY-NC 4.0.",
    ]
    _, blocks = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {(r["id"], r["line"]): set(r["labels"]) for r in blocks.collect()}
    assert found == {(0, 0): {"bsd"}, (1, 0): {"mit"}, (2, 0): {"all-rights-reserved", "bsd"}, (3, 0): {"cc-by", "cc-by-nc"}}


def test_empty_table(spark):
    scanned, blocks = find_licenses(spark.createDataFrame([], "doc_id long, text string"))
    assert scanned.count() == blocks.count() == 0
