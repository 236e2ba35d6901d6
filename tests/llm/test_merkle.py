"""The manifest against a plain tree built from lists."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from synscope.llm.jobs import manifest_proofs
from synscope.llm.merkle import HEIGHT, addresses, node_count, prove_documents


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root over ``leaves``, and the siblings of each as lists of left and right texts."""
    row, members, paths = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(row) > 1:
        for i, below in enumerate(members):
            start = i - i % 3
            for leaf in below:
                paths[leaf].append(("".join(row[start:i]), "".join(row[i + 1 : start + 3])))
        row = [h(*row[i : i + 3]) for i in range(0, len(row), 3)]
        members = [sum(members[i : i + 3], []) for i in range(0, len(members), 3)]
    return row[0], paths


def proofs(rows):
    """What the job returns for documents ``(doc_id, source, lang, n_chars, text)``."""
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, h(*map(part, r))))
        trees.append((own, [h(*map(part, r)) for r in own]))
    root, tops = tree([tree(leaves)[0] for _, leaves in trees])
    found = []
    for (own, leaves), top in zip(trees, tops):
        subroot, paths = tree(leaves)
        for row, leaf, path in zip(own, leaves, paths):
            changed = list(row)
            if row[0] is not None and crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                changed[4] = row[4].replace("\n", "")
            folded = h(*map(part, changed))
            for left, right in path + top:
                folded = h(left, folded, right)
            found.append((row[0], leaf, subroot, root, h(*[a + b for a, b in path + top]), folded, folded == root))
    return sorted(found, key=repr)


def test_every_node_of_a_block_has_its_own_address():
    for levels in range(1, HEIGHT + 2):
        places = np.concatenate([addresses(levels, depth, np.arange(3**depth)) for depth in range(levels)])
        assert sorted(places) == list(range(node_count(levels)))
    # The upper half comes first, then each lower tree as a whole.
    assert addresses(4, 2, np.arange(9)).tolist() == [4, 8, 12, 16, 20, 24, 28, 32, 36]
    assert addresses(4, 3, np.arange(3)).tolist() == [5, 6, 7]


SOURCES = ["web", None, "", "é", "forum", "z"]


@pytest.mark.parametrize("size", [1, 2, 10, 3000])
def test_proofs_match_a_plain_tree(spark, tmp_path, size):
    # Most rows belong to one source, whose tree then has two layers of blocks.
    rows = [(i * 7, SOURCES[i % 6] if i % 3 == 0 else "web", None if i % 5 == 0 else "en", i, None if i % 11 == 4 else f"line\n{i}é" * (i % 3)) for i in range(size)]
    if size == 10:
        rows += [rows[0], (None, "web", None, None, "no id\n"), (None, "web", None, None, None)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((tuple(r) for r in manifest_proofs(spark, str(tmp_path)).collect()), key=repr)
    assert found == proofs(rows)


def test_many_sources_and_clashing_names(spark):
    docs = spark.range(1600).selectExpr("id AS at", "'x' AS tree", "'own' AS `a b`", "cast(id AS string) AS block")
    sealed = prove_documents(docs, F.col("block"), F.col("at"), F.sha2("block", 256))
    assert sealed.columns == [*docs.columns, "leaf", "subroot", "root", "path"]
    names = sorted((str(i) for i in range(1600)))
    root, paths = tree([h(name) for name in names])
    found = {r["block"]: r for r in sealed.collect()}
    assert len(found) == 1600
    for name, path in zip(names, paths):
        assert (found[name]["root"], [tuple(step) for step in found[name]["path"]]) == (root, path)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    assert prove_documents(docs, F.col("source"), F.col("doc_id"), F.sha2("source", 256)).count() == 0
