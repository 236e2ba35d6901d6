"""Targets, schedule and pieces of a source mix."""

from collections import defaultdict

import pytest

from synscope.llm.mixing import mix_sources, mixed_documents, schedule, source_targets


def plain_targets(sizes, weights, budget, most):
    """Share out by weight, stop what exceeds its limit, and share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, stopped = {}, set()
    while True:
        left = budget * sum(sizes.values()) - sum(most * sizes[s] for s in stopped)
        free = [s for s in names if s not in stopped]
        targets |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if targets[s] > most * sizes[s]}
        if not over:
            return targets
        targets |= {s: most * sizes[s] for s in over}
        stopped |= over


SIZES = {"a": 100, "b": 5000, "c": 900, "Z": 40, "é": 3000, None: 700, "": 10}


def test_targets_match_repeated_sharing(spark):
    table = spark.createDataFrame([(s, n) for s, n in SIZES.items()], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert got == pytest.approx(plain_targets(SIZES, (5, 2, 1), 1.5, 2))


def test_schedule_keeps_every_stretch_near_the_shares(spark):
    table = spark.createDataFrame([(s, n) for s, n in SIZES.items()], "source string, source_size long")
    targets = source_targets(table)
    share = {r["source_no"]: r["target"] for r in targets.collect()}
    slots = schedule(targets, 1).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(len(slots)))
    ranks = defaultdict(int)
    for r in slots:
        assert r["rank"] == ranks[r["source_no"]]
        ranks[r["source_no"]] += 1
        if (r["slot"] + 1) % 1000 == 0:
            for s, n in share.items():
                assert abs(ranks[s] - (r["slot"] + 1) * n / sum(share.values())) < 6


def documents(spark):
    rows = [(i, f"  w{i}" + " word\n" * (i * 7 % 50), "abc"[i % 3] if i % 10 else None) for i in range(400)]
    rows += [(1000, None, "a"), (1001, " \n", "b"), (None, "one two", "c"), (7, rows[7][1], rows[7][2]), (1002, "long " * 9000, "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_takes_near_target_and_never_too_often(spark):
    sized, pieces = mix_sources(documents(spark), block_words=16)
    taken = defaultdict(int)
    seen = set()
    for r in pieces.collect():
        for word in range(r["first"], r["first"] + r["length"]):
            # The repeated document has two places in the mix.
            assert r["id"] == 7 or (r["id"], r["pass"], word) not in seen
            seen.add((r["id"], r["pass"], word))
        assert r["pass"] < 2
        taken[r["id"]] += r["length"]
    by_source = defaultdict(int)
    targets = {}
    for r in sized.dropDuplicates(["id"]).collect():
        by_source[r["source_size"]] += taken[r["id"]]
        targets[r["source_size"]] = r["target"]
    assert by_source == {s: pytest.approx(t, abs=6 * 16) for s, t in targets.items()}
    again = mix_sources(documents(spark).repartition(5), block_words=16)[1]
    assert sorted(again.collect()) == sorted(pieces.collect())


def test_small_sources_reach_their_targets(spark):
    # 20 and 150 words: a source's only or last block is short.
    rows = [(i, "word " * 20_000, f"large{i}") for i in range(5)]
    rows += [(100 + i, "word " * (20 if i % 2 else 150), f"small{i}") for i in range(300)]
    sized, pieces = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = defaultdict(int)
    for r in pieces.collect():
        taken[r["id"]] += r["length"]
    for r in sized.collect():
        assert taken[r["id"]] == pytest.approx(r["target"], abs=128 if r["id"] < 100 else 1e-6)


def test_documents_of_the_mix(spark):
    docs = documents(spark)
    sized, pieces = mix_sources(docs.dropDuplicates(["doc_id", "text"]), block_words=16)
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    words = sum(len(r["text"].split()) for r in mixed.collect())
    assert words == sum(r["length"] for r in pieces.collect())
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(texts[r["doc_id"]].strip().startswith(r["text"].strip()) for r in mixed.collect())


def test_empty_table(spark):
    sized, pieces = mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert sized.count() == pieces.count() == 0
