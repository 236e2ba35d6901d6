"""Removal of common lines against a plain count."""

import random
from collections import defaultdict

from synscope.llm.lines import drop_common_lines

SPACES = " \t\n\x0b\x0c\r"


def plain(docs, min_chars, min_documents):
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == (-1 if doc is None else doc)]
        out.append((doc, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_plain_count(spark):
    rng = random.Random(3)
    pool = ["short", "A line of Some length", "  a LINE of some length\t", "É accent stays apart", "é accent stays apart", "\x0btab and feed here\r", ""]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 7)))) for i in range(60)]
    docs += [(100, None), (101, ""), (None, "a line of some length"), (5, docs[5][1]), (102, "x\n" * 3000 + "a line of some length")]
    df = spark.createDataFrame([(*d, "kept", "old") for d in docs], "doc_id long, text string, id string, n_lines string")
    got = drop_common_lines(df, min_chars=12, min_documents=5)
    assert got.columns == ["doc_id", "text", "id", "n_lines", "n_dropped"]
    rows = got.collect()
    assert {r["id"] for r in rows} == {"kept"}
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows), key=str) == plain(docs, 12, 5)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
