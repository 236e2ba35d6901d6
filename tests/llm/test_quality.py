"""Measures against plain counts, and the label model on invented texts."""

import random
import re
from collections import Counter

from synscope.llm.quality import judge_quality, quality_measures


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(lines), text.count("|"), sum(c.isalpha() for c in text), sum(c.isupper() for c in text))


def test_measures_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "a", "# | É\x0bé\n\nx\n x\nx", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "a " * 9, "x y " * 20_000]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) + "\n" * rng.randrange(3) + "Tail |" for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, counts string")
    got = {r["doc_id"]: tuple(r)[1:] for r in quality_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bars", "n_letters", "n_capitals").collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_keeps_prose_and_drops_junk(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["ra", "ti", "son", "el"], k=rng.randrange(1, 5)))
    prose = [" ".join(word() for _ in range(60)) for _ in range(300)]
    junk = [" ".join(word() + "%%% ***" for _ in range(60)) for _ in range(15)] + [" | ".join(word() for _ in range(60)) for _ in range(15)]
    junk += [" ".join(word().upper() + "!!" for _ in range(60)) for _ in range(15)]
    rows = [(i, t) for i, t in enumerate([*prose, *junk, None, "few words", "again " * 50])] + [(None, prose[0]), (1, prose[1])]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(judged) == len(rows)
    assert {r["doc_id"] for r in judged if r["kept"]} == {*range(300), None}
    assert {r["doc_id"] for r in judged if r["base_failed"]} == {345, 346, 347}
    assert all(0 <= r["quality"] <= 1 for r in judged)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
