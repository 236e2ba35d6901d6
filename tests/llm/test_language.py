"""Language identification on invented languages."""

import random

from synscope.llm.language import identify_language, ngram_presence, train_language_kernel

# Made-up syllables, a set for each language of the test.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "be", "ver"], "cc": ["éa", "oux", "ille", "ché"]}


def sentence(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randrange(3, 40)), lang) for i in range(300) for lang in [rng.choice("abc") * 2]]
    train = spark.createDataFrame([*rows[:200], (900, None, "aa"), (901, "12 %", "bb"), (902, "ka", None), (None, "katomi", "aa")], "doc_id long, text string, lang string")
    model = train_language_kernel(train, sample_rows=90)
    assert model.names == ["aa", "bb", "cc"]
    odd = [(1000, None), (1001, ""), (1002, "12 34 !"), (1003, sentence(rng, "bb", 50_000)), (1004, "katomi ퟿\U0001f600"), (None, "katomi ren")]
    docs = spark.createDataFrame([*[r[:2] for r in rows[200:]], *odd], "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS found")
    got = identify_language(docs, model)
    assert got.columns == ["doc_id", "text", "score", "found", "lang_pred"]
    found = {r["doc_id"]: r for r in got.collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[200:]) >= 99
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003, 1004, None)] == ["und"] * 3 + ["bb", "aa", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_a_filter_does_not_repeat_the_model(spark):
    docs = spark.createDataFrame([(1, "aa")], "doc_id long, text string")
    known = identify_language(docs, None).where("lang_pred <> 'und'").select("lang_pred", "score")
    plan = known._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_presence_tells_lengths_apart():
    assert ngram_presence("").sum() == 0
    assert ngram_presence("aaa").sum() == 3
    assert (ngram_presence("Ab") == ngram_presence("ab")).all()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train_language_kernel(empty) is None
    assert identify_language(empty, None).count() == 0
    assert identify_language(spark.createDataFrame([(1, "word")], "doc_id long, text string"), None).first()["lang_pred"] == "und"
