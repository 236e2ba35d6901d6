"""Byte-level BPE with a segment tree against the tokenizer library, and back to the text."""

import base64
import os
import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from synscope.llm.jobs import token_digests
from synscope.llm.segments import PairTable, TreeCoder, decode_ids, encode_texts, merge_piece, merge_pieces
from synscope.llm.tokens import SPLIT_PATTERN

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = ["", " ", "a", " a", "a ", "two  spaces", "tab\t x", "line\n next", "it's 12 o'clock", "é ü 漢字 🙂", "<|endoftext|> x", "x \x1c y", "x\x1f\x1fy \x85 z", "  no break", "a\x00b c", "end\n\n", "ñandú ¿qué?", "=" * 3000, "ab" * 5000]


@pytest.fixture(scope="module")
def lines():
    with open(FILE, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_back(lines, library):
    rng = random.Random(3)
    parts = ["ab", " ", "  ", "\n", "Zw", "'s", "9", "é", ".", "\t", "the", "ción", "漢", "\x1c", "　", "​", "🙂", "١"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(2000)]
    coder, taught = TreeCoder(lines), TreeCoder(lines)
    taught.learn(texts)
    assert len(taught.pieces) > 100
    for text in texts:
        ids = coder.encode(text)
        assert taught.encode(text) == ids, text
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert coder.decode(ids) == text.encode()


def test_the_leftmost_of_equal_pairs_merges_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256}
    assert merge_piece(b"aaa", ranks) == [256, 97]
    assert merge_piece(b"baaaa", ranks) == [98, 256, 256]
    together = merge_pieces([b"aaa", b"baaaa", b"b"], np.arange(256), PairTable(ranks))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in together] == [[256, 97], [98, 256, 256], [98]]


def test_digests_of_odd_rows_and_clashing_names(spark, library, tmp_path):
    rows = [(i, text, "kept", "own") for i, text in enumerate([*ODD_TEXTS, None])] + [(0, "", "kept", "own"), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, row string")
    coded = decode_ids(encode_texts(docs, FILE), FILE)
    assert coded.columns == [*docs.columns, "ids", "decoded"] and coded.count() == len(rows)
    assert {r["found"] for r in coded.collect()} == {"kept", None}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r[0], r[1], r[2], r[3]) for r in token_digests(spark, str(tmp_path)).collect()}
    wanted = set()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        wanted.add((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert found == wanted


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, FILE), FILE).count() == 0
