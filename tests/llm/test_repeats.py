"""Removal of repeated passages against looking up every string."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import synscope.llm.repeats as repeats_module
from synscope.llm.repeats import anchored_fragments, dealt_fragments, drop_repeated_passages, fragment_anchors, maximal_repeats, suffix_array


def plain(rows, size):
    first = {}
    raw = [(-(2**63) if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in raw:
        for at in range(len(text) - size + 1):
            s = text[at : at + size]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, text in raw:
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if first[text[at : at + size]] < i:
                gone[at : at + size] = b"\1" * size
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        out.append((i, bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), runs))
    return sorted(out)


def test_maximal_repeats_of_small_texts():
    rng = random.Random(1)
    for _ in range(60):
        texts = ["".join(rng.choices("ab", k=rng.randrange(4, 14))).encode() for _ in range(3)]
        owner, start, before, shared = suffix_array(texts, 3)
        found = {(texts[owner[low]][start[low] : start[low] + n], high - low + 1) for low, high, n in maximal_repeats(before, shared, 3)}
        places = lambda s: [(i, k) for i, t in enumerate(texts) for k in range(len(t)) if t.startswith(s, k)]
        want = set()
        for s in {t[i:j] for t in texts for i in range(len(t)) for j in range(i + 3, len(t) + 1)}:
            at = places(s)
            left = {texts[i][k - 1] if k else (i, k) for i, k in at}
            right = {texts[i][k + len(s)] if k + len(s) < len(texts[i]) else (i, k) for i, k in at}
            if len(at) > 1 and len(left) > 1 and len(right) > 1:
                want.add((s, len(at)))
        assert found == want, texts


def test_fragments_hold_each_string_once():
    text = bytes(random.Random(2).choices(b"abc ", k=3000))
    _, starts, ends = anchored_fragments(text)
    assert [k for a, b in zip(starts, ends) for k in range(a, b - 49)] == list(range(len(text) - 49))


def test_fragments_keep_the_anchors_they_were_cut_by():
    text = bytes(random.Random(4).choices(b"abc ", k=3000)) + b"ab" * 200
    anchors, _, _ = anchored_fragments(text)
    for crowded in (np.empty(0, np.uint64), np.unique(anchors)[::2]):
        anchors, starts, ends = anchored_fragments(text, crowded=crowded)
        fragments = pa.array([b"cut off", *[text[a:b] for a, b in zip(starts, ends)]], pa.binary())[1:]
        assert fragment_anchors(fragments, crowded=crowded).tolist() == anchors.tolist()


def test_removes_what_looking_up_every_string_finds(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices(["ka", "tö", "mi", "ren"], k=rng.randrange(1, 4)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 9, 10, 12, 30, 80)]
    rows = [(i, " ".join(rng.choice(passages) if rng.random() < 0.3 else word() for _ in range(rng.randrange(30)))) for i in range(120)]
    rows += [(200 + i, passages[5] + str(i)) for i in range(30)] + [(300, "ab" * 400), (301, "x" + "ab" * 300), (302, "a" * 49), (303, "a" * 50), (304, "a" * 51)]
    rows += [(305, None), (306, ""), (None, passages[4]), (5, rows[5][1]), (5, rows[7][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = drop_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "spans", "kept", "n_bytes", "n_removed", "n_spans"]
    found = sorted((-(2**63) if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got.collect())
    assert found == plain(rows, 50)


def test_no_group_grows_with_what_many_texts_share(spark, monkeypatch):
    monkeypatch.setattr(repeats_module, "GROUP_BYTES", 20_000)
    rng = random.Random(6)
    # Made-up words; a third of the texts share a passage, a third a short phrase in ever new places, the rest are periodic.
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    words = lambda n: " ".join(word() for _ in range(n))
    passage = words(60)
    text = [lambda: f"{words(9)} {passage} {words(9)}", lambda: " ".join(f"{words(4)} some common phrase" for _ in range(9)), lambda: "tick tock " * rng.randrange(30, 90)]
    rows = [(i, text[i % 3]()) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    parcels, groups, _ = dealt_fragments(docs)
    held = Counter()
    for r in parcels.where(f"group < {groups}").collect():
        held[r["group"]] += sum(map(len, pa.ipc.open_stream(bytes(r["fragments"])).read_all()["fragment"].to_pylist()))
    assert max(held.values()) < 8 * 20_000
    found = sorted((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in drop_repeated_passages(docs).collect())
    assert found == plain(rows, 50)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
