"""Fingerprints, links and groups against comparing every pair."""

import random
import re

from xxhash import xxh64_intdigest

import synscope.llm.simhash as simhash_module
from synscope.llm.components import connected_components
from synscope.llm.simhash import drop_near_duplicates, near_duplicates, near_links, signed, simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def all_pairs(prints, bits=3):
    items = sorted(prints.items())
    return [(a, b) for i, (a, x) in enumerate(items) for b, y in items[:i] if (x ^ y).bit_count() <= bits]


def test_fingerprints_match_plain_count():
    rng = random.Random(1)
    for text in [None, "", " \x0b", "One", "one TWO", "É é\xa0x y\x1cz", *[" ".join(rng.choices(["A", "b", "Cd", "é"], k=n)) for n in range(1, 60)]]:
        assert simhash(text) == signed(plain_simhash(text)), text


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 180)] + [(5, i) for i in range(300, 500)] + [(7, 7), (9, 8), (8, 9)]
    links += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: c for n, c in plain_groups(links, {n for e in links for n in e}).items() if n != 7}


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_module, "CROWDED", 20)
    rng = random.Random(3)
    prints = {}
    centres = [rng.getrandbits(64) for _ in range(40)]
    for i in range(900):
        flips = rng.choice([1, 2, 3, 5, 8])
        near = centres[0] if i % 3 == 0 else rng.choice(centres)
        value = near ^ sum(1 << b for b in rng.sample(range(64), flips))
        if value not in prints.values():
            prints[i] = value
    table = spark.createDataFrame([(i, signed(x)) for i, x in prints.items()], "id long, fingerprint long")
    links = [tuple(r) for r in near_links(table).collect()]
    pairs = all_pairs(prints)
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in pairs}
    assert plain_groups(links, prints) == plain_groups(pairs, prints)


def test_groups_of_documents(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=150)) for _ in range(40)]
    texts = {i: rng.choice(base) + (f" end{i}" if i % 2 else "") for i in range(150)}
    texts |= {200: None, 201: "", 202: "Word", 203: "word", 204: "w " * 30_000}
    rows = [(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "again"), (None, texts[4], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    prints = {i: plain_simhash(t) if i != 204 else simhash(t) % (1 << 64) for i, t in texts.items()} | {-(2**63): plain_simhash(texts[4])}
    want = plain_groups(all_pairs(prints), prints)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r["id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (signed(prints[i]), c) for i, c in want.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -(2**63) for r in kept.dropDuplicates(["doc_id"]).collect()) == sorted({c for c in want.values()})


def test_one_document_stays_whatever_the_ids(spark):
    rows = [(None, "same text here"), (None, "same text here"), (None, "quite another one"), (7, "a third text"), (7, "A third text"), (7, "and a fourth")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].lower() for r in kept) == ["a third text", "and a fourth", "quite another one", "same text here"]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
