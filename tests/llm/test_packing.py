"""Packing against the tokenizer library and the rules of a sequence."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from synscope.llm.packing import pack_documents, plan_sequences
from synscope.llm.tokens import TokenCoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "a", " a", "a ", "two  spaces", "tab\t x", "line\n next", "it's 12 o'clock", "é ü 漢字 🙂", "<|endoftext|> x", "x \x1c y", "  no break", "a\x00b c", "end\n\n"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def test_same_ids_as_the_tokenizer_library(tokenizer):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices(["ab", " ", "  ", "\n", "Zw", "'s", "9", "é", ".", "\t"], k=40)) for _ in range(500)]
    with open(FILE, encoding="utf-8") as file:
        coder = TokenCoder(file.read())
    for text, found in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == found.ids, text


@pytest.mark.parametrize("limits", [(64, 64, 4096), (64, 3, 4096), (64, 64, 2500)])
def test_plan_keeps_every_capacity(limits):
    rng = random.Random(5)
    top = int(limits[2] ** 0.5)
    lengths = {n: rng.randrange(1, 40) for n in range(1, min(64, top) + 1) if rng.random() < 0.7}
    bins, ranks = defaultdict(list), defaultdict(set)
    for length, rank, n, first, offset in plan_sequences(lengths, *limits):
        for i in range(n):
            assert rank + i not in ranks[length]
            ranks[length].add(rank + i)
            bins[first + i].append((offset, length))
    assert {k: len(v) for k, v in ranks.items()} == lengths
    for pieces in bins.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= limits[0] and len(pieces) <= limits[1] and sum(n * n for _, n in pieces) <= limits[2]
    if limits == (64, 64, 4096):
        left = []
        for length in sorted((n for n, c in lengths.items() for _ in range(c)), reverse=True):
            best = min((x for x in left if x >= length), default=None)
            left.remove(best) if best is not None else None
            left.append((64 if best is None else best) - length)
        assert len(bins) == len(left)


def test_documents_are_whole_and_sequences_gapless(spark, tokenizer):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["stone", "river", "a", "walking,"], k=rng.randrange(60)))) for i in range(200)]
    docs += [(500 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(900, None), (None, "no id"), (901, "long text " * 3000), (3, docs[3][1])]
    got = pack_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int"), FILE, size=32).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert by_doc.keys() == {d for d, _ in docs}
    for doc, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: (r["piece"], r["sequence_id"]))[:: 2 if doc == 3 else 1]
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert [r["length"] for r in pieces[1:]] == [32] * (len(pieces) - 1)
        assert sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert r["ids_crc32"] == crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 32
    assert len(by_sequence) <= -(-sum(r["length"] for r in got) // 32) + 2


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
