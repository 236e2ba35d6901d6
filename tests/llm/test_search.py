"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from synscope.llm import search
from synscope.llm.jobs import benchmark_neighbours

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, id string, n string", "item_id long, text string, item string"


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items):
    """Every score in whole numbers, straight from its definition."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    holding = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, held in counts:
            m = 100 - 25 + 25 * held.total() * n_docs // max(1, n_terms)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id if doc_id is not None else -(2**63)))
        found += [(item_id, rank, None if d == -(2**63) else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:20], 1)]
    return sorted(found, key=repr)


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, ITEMS).write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("block", [1000, 4])
def test_same_ranks_as_scoring_all(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(search, "ITEMS", block)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "A1", "漢字", "it's"]
    often = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", "\n", "-"]).join(rng.choices(words, often, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 400])), "own", None) for i in range(400)]
    docs += [(900 + i, docs[i % 3][1], None, None) for i in range(60)]  # ties
    docs += [(1000, None, None, None), (1001, "", None, None), (1002, "w1 " * 50_000, None, None), (None, text(40), None, None), docs[5], docs[5]]
    items = [(i, text(12), "own") for i in range(12)] + [(20, None, None), (21, "", None), (22, "unheard", None), (23, "w1 w1 w2", None)]
    items += [(24, docs[0][1], None), (None, "w3", None)]
    write(spark, tmp_path, docs, items)
    found = sorted((tuple(r) for r in benchmark_neighbours(spark, str(tmp_path)).collect()), key=repr)
    assert found == ranked(docs, items)


def test_a_tree_skips_subtrees_but_no_result(monkeypatch):
    rng = np.random.default_rng(2)
    # Two kinds of documents that share few terms.
    counts = rng.poisson(0.5, (2000, 40)) * np.repeat([[1] * 20 + [0] * 20, [0] * 20 + [1] * 20], 1000, 0)
    measure = rng.integers(80, 200, 2000)
    tree = search.DocumentTree(np.arange(2000), counts, measure)
    scored = []
    plain = search.contribution
    monkeypatch.setattr(search, "contribution", lambda c, m: (scored.append(len(c)), plain(c, m))[1])
    terms, weights, found = np.arange(5), np.arange(1, 6), []
    tree.search(terms, weights, 20, found)
    assert found == sorted(zip((-(plain(counts[:, terms], measure[:, None]) @ weights)).tolist(), range(2000)))[:20]
    assert sum(scored[1:]) <= 1000


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path / "a", [], [(1, "a", None)])
    write(spark, tmp_path / "b", [(1, "a", None, None)], [])
    for folder in "ab":
        assert benchmark_neighbours(spark, str(tmp_path / folder)).count() == 0
