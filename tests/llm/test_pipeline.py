"""The corpus pipeline from end to end on invented documents."""

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    # Made-up words of two languages.
    word = {"aa": lambda: "".join(rng.choices(["ka", "to", "mi", "ren"], k=3)), "bb": lambda: "".join(rng.choices(["sch", "ung", "be", "ver"], k=3))}
    notice = "This made-up notice stands in a good many of the documents."
    rows = []
    for i in range(240):
        lang = "ab"[i % 2] * 2
        text = " ".join(word[lang]() for _ in range(rng.randrange(30, 90)))
        rows.append((i, text + ("\n" + notice if i % 6 == 0 else ""), lang, f"src{i % 3}", len(text)))
    rows += [(300 + i, rows[7][1], "bb", "src0", 1) for i in range(20)] + [(400, "123", None, "src1", 3), (401, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, scratch).collect(), docs.schema)
        sizes.append(kept.count())
        if name == "lines":
            assert sum(notice in r["text"] for r in kept.collect()) == 1
    # The line of the 21 copies stays in one; the others are empty then, and one of those stays.
    assert sizes[:3] == [260, 260, 241]
    assert max(Counter(r["doc_id"] for r in kept.collect()).values()) == 2
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in kept.collect()}


def test_documents_without_stated_languages_stay(spark, scratch):
    docs = spark.createDataFrame([(1, "one text", None), (2, "é", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == [(1, "one text", None), (2, "é", None)]
