"""Links and groups of embeddings against comparing every pair."""

import numpy as np

import synscope.llm.embeddings as embeddings_module
from synscope.llm.embeddings import near_embeddings


def plain(rows, least):
    sound = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = list(sound)
    near = {(a, b) for a in ids for b in ids if a != b and len(sound[a]) == len(sound[b])
            and sound[a] @ sound[b] / np.linalg.norm(sound[a]) / np.linalg.norm(sound[b]) >= least}
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (sum(a == i for a, _ in near), group[i]) for i, _ in rows}


def vectors(rng):
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 3 if i % 2 else i % 12] + rng.standard_normal(16) * rng.choice([0.05, 0.15])).astype("f4").tolist()) for i in range(300)]
    rows += [(1000 + i, rows[5][1]) for i in range(20)]
    return rows + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, None]), (2004, [1.0, 2.0]), (2005, [2.0, 4.0]), (2006, []), (2007, [1e-30] * 16), (2008, [1e30] * 16)]


def test_finds_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings_module, "PART", 16)
    rows = vectors(np.random.default_rng(1))
    got = near_embeddings(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, copies int"), recall=0.999999).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in got} == plain(rows, 0.9)


def test_recall_of_pairs_near_the_threshold(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.standard_normal((400, 64))
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    y = 0.91 * x + np.sqrt(1 - 0.91**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *y])]
    got = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sum(r["n_links"] == 1 for r in got) >= 0.9 * len(rows)


def test_empty_table(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
