"""The recurrent network's gradient, and toxicity scores on held-out texts."""

import random

import numpy as np

from synscope.llm.recurrent import AttentionGru, sigmoid
from synscope.llm.toxicity import ToxicityModel, parts, score_toxicity, train_toxicity


def test_gradient_matches_differences():
    rng = np.random.default_rng(3)
    net = AttentionGru(3, hidden=4)
    net.weights = {k: v.astype(float) + 0.1 * rng.standard_normal(v.shape) for k, v in net.weights.items()}
    x, labels = rng.standard_normal((5, 6, 3)), np.array([0, 1, 1, 0, 1.0])
    loss = lambda: np.sum(np.log1p(np.exp(net.scores(x))) - labels * net.scores(x))
    for name, grad in net.gradient(x, sigmoid(net.scores(x)) - labels).items():
        flat = net.weights[name].reshape(-1)
        for i in rng.integers(0, len(flat), 5):
            old = flat[i]
            flat[i] = old + 1e-5
            up = loss()
            flat[i] = old - 1e-5
            down = loss()
            flat[i] = old
            assert abs((up - down) / 2e-5 - grad.reshape(-1)[i]) < 1e-5, name


def test_words_and_grams_depend_on_letters_only():
    same = lambda a, b: all(np.array_equal(x, y) for x, y in zip(parts(a)[:1], parts(b)[:1]))
    assert same("One, two!", "one two") and not same("one two", "two one") and not same("abc", "acb")
    assert [len(parts(t)[0]) for t in (None, "", "12 !", "é", "a b")] == [0, 0, 0, 1, 2]


def make_text(rng, toxic, words=80):
    # Made-up words; those that begin with "zorb" stand for insults.
    text = ["".join(rng.choices(["la", "mi", "ten", "ro"], k=3)) for _ in range(words)]
    for _ in range(2 * toxic):
        text[rng.randrange(words)] = "zorb" + "".join(rng.choices("aeiou", k=3))
    return " ".join(text)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, make_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    train = spark.createDataFrame([*rows[:600], (901, None, 0), (902, "", 0), (903, "no label", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(train.drop("toxic"), train.drop("text"))
    odd = [(1000, None), (1001, ""), (1002, "1 2"), (1003, make_text(rng, True, 60_000)), (None, make_text(rng, False))]
    docs = spark.createDataFrame([*[r[:2] for r in rows[600:]], *odd], "doc_id long, text string").selectExpr("*", "'x' AS found")
    got = score_toxicity(docs, model)
    assert got.columns == ["doc_id", "text", "found", "score"]
    scores = {r["doc_id"]: r["score"] for r in got.collect()}
    assert sum((scores[i] >= 0.3) == bool(label) for i, _, label in rows[600:]) >= 290
    assert scores[1003] >= 0.3 > max(scores[i] for i in (1000, 1001, 1002, None))
    assert all(0 <= s <= 1 for s in scores.values())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    assert score_toxicity(empty, train_toxicity(empty, empty)).count() == 0
    assert len(ToxicityModel(["one"], [1]).probabilities(["one", None])) == 2
