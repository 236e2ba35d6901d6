"""Byte-level BPE encoding and decoding, with a segment tree over each piece of text."""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import pack, unpack
from synscope.llm.tokens import SPLIT_PATTERN, TokenCoder

SPLIT = regex.compile(SPLIT_PATTERN)
NO_PAIR = 2**62
# So many pieces merge together.
GROUP = 4096
# Texts are worked on in batches of so many; a coder keeps about so many words and pieces.
BATCH = 256
KEPT = 250_000


class PairRanks:
    """A segment tree over byte positions, whose root is the leftmost pair of the lowest rank.

    A leaf holds ``rank * width + position``, so the minimum of two leaves is
    the one to merge first. Changing a leaf takes logarithmic time.
    """

    def __init__(self, ranks: list[int]):
        self.width = 1 << max(0, len(ranks) - 1).bit_length()
        leaves = [NO_PAIR if rank is None else rank * self.width + at for at, rank in enumerate(ranks)]
        self.tree = tree = array("q", [NO_PAIR]) * self.width + array("q", leaves) + array("q", [NO_PAIR]) * (self.width - len(ranks))
        for node in range(self.width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def first(self) -> int | None:
        """Where the next pair to merge starts; None when no pair is left."""
        lowest = self.tree[1]
        return None if lowest == NO_PAIR else lowest % self.width

    def put(self, at: int, rank: int | None) -> None:
        tree, node = self.tree, at + self.width
        tree[node] = NO_PAIR if rank is None else rank * self.width + at
        while node > 1:
            lowest = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == lowest:
                return
            tree[node] = lowest


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the lowest-ranked pair of neighbours merges first, the leftmost of equals.

    A piece that is a token itself is that token. Work grows with n log n,
    also for one piece of many million bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
    pairs = PairRanks([ranks.get(piece[at : at + 2]) for at in range(size - 1)])
    rank_at = lambda at: ranks.get(piece[at : end[end[at]]]) if end[at] < size else None
    while (at := pairs.first()) is not None:
        gone = end[at]
        end[at] = end[gone]
        if end[at] < size:
            before[end[at]] = at
        if gone < size - 1:
            pairs.put(gone, None)
        pairs.put(at, rank_at(at))
        if at:
            pairs.put(before[at], rank_at(before[at]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PairTable:
    """Which token two neighbouring tokens merge to, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        # The last entry equals no pair, for keys beyond all others.
        keys, merged = array("q", [NO_PAIR]), array("q", [0])
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
        order = np.argsort(keys)
        self.keys, self.merged = np.array(keys)[order], np.array(merged)[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged tokens' ranks, and whether there is such a token; -1 is no token."""
        wanted = left << 32 | right
        found = np.searchsorted(self.keys, wanted)
        return self.merged[found], (self.keys[found] == wanted) & (left >= 0) & (right >= 0)


def merge_pieces(pieces: list[bytes], byte_ids: np.ndarray, table: PairTable) -> list[bytes]:
    """What :func:`merge_piece` finds for pieces that aren't tokens themselves, with one tree each in step.

    Every step merges the first pair of each piece that still has one. Meant
    for short pieces of similar length, as all trees are as wide as the widest.
    """
    width = 1 << max(map(len, pieces)).bit_length()
    each = np.arange(len(pieces))
    sizes = np.array([*map(len, pieces)])
    token = byte_ids[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)].reshape(-1, width)
    token[np.arange(width) >= sizes[:, None]] = -1
    # The last position is always free, so it stands for the end on both sides.
    follows = np.tile(np.arange(1, width + 1) % width, (len(pieces), 1))
    before = np.tile(np.arange(-1, width - 1) % width, (len(pieces), 1))
    tree = np.full((len(pieces), 2 * width), NO_PAIR)
    merged, sound = table.ranks(token[:, :-1], token[:, 1:])
    tree[:, width:-1] = np.where(sound, merged * width + np.arange(width - 1), NO_PAIR)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    while len(each := each[tree[each, 1] < NO_PAIR]):
        rank, at = np.divmod(tree[each, 1], width)
        gone = follows[each, at]
        after = follows[each, gone]
        token[each, at], token[each, gone] = rank, -1
        follows[each, at], before[each, after] = after, at
        changed = np.array([gone, at, before[each, at]])
        merged, sound = table.ranks(token[each, changed], token[each, follows[each, changed]])
        node = changed + width
        tree[each, node] = np.where(sound, merged * width + changed, NO_PAIR)
        while node[0, 0] > 1:
            node >>= 1
            tree[each, node] = np.minimum(tree[each, 2 * node], tree[each, 2 * node + 1])
    live = token >= 0
    ids, ends = token[live].astype("<u4").tobytes(), 4 * live.sum(1).cumsum()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


class TreeCoder(TokenCoder):
    """Encodes texts to little-endian unsigned 32-bit ids and decodes them, by a table of ranks.

    Like its base class it keeps the words that it has seen; pieces inside
    words are kept as well.
    """

    SHORT = 64

    def __init__(self, rank_lines: bytes):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.pieces: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairTable:
        return PairTable(self.ranks)

    def learn(self, texts: list[str]) -> None:
        """Encode all new words of ``texts`` together, which is much quicker than one by one."""
        for cache in (self, self.pieces):
            if len(cache) > KEPT:
                cache.clear()
        words = {word for text in texts for word in text.split(" ")} - self.keys()
        # Next to other white space, the space before a word may belong to another token.
        cut = {word: SPLIT.findall(" " + word) for word in words if word and not word[0].isspace() and not word[-1].isspace()}
        by_width = defaultdict(list)
        for piece in {p for parts in cut.values() for p in parts} - self.pieces.keys():
            coded = piece.encode()
            if coded not in self.ranks and len(coded) < self.SHORT:
                by_width[len(coded).bit_length()].append((piece, coded))
        for group in by_width.values():
            for at in range(0, len(group), GROUP):
                names, coded = zip(*group[at : at + GROUP])
                self.pieces.update(zip(names, merge_pieces(coded, self.byte_ids, self.pairs)))
        self.update((word, b"".join(map(self.piece, parts))) for word, parts in cut.items())

    def piece(self, text: str) -> bytes:
        return self.pieces.get(text) or array("I", merge_piece(text.encode(), self.ranks)).tobytes()

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.piece, SPLIT.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def tree_coder(rank_lines: bytes) -> TreeCoder:
    """The coder that this process keeps."""
    return TreeCoder(rank_lines)


def _with(docs: DataFrame, ranks_path: str, source: str, names: list[str], work: Callable[[TreeCoder, list], list[list[bytes]]]) -> DataFrame:
    """Add binary columns ``names``, which ``work(coder, values)`` gives for values of ``source``."""
    with open(ranks_path, "rb") as file:
        lines = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, fixed in size

    @F.arrow_udf(", ".join(f"{name} binary" for name in names))
    def convert(values: pa.Array) -> pa.Array:
        coder, parts = tree_coder(lines.value), []
        for at in range(0, len(values), BATCH):
            columns = work(coder, values.slice(at, BATCH).to_pylist())
            parts.append(pa.StructArray.from_arrays([pa.array(column, pa.binary()) for column in columns], names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(name, pa.binary()) for name in names]))

    # Not repeated by the optimizer where several columns use the result.
    found = pack(docs, found=convert.asNondeterministic()(source))
    return unpack(found, **{name: F.col("found")[name] for name in names})


def encode_texts(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Add ``ids``: the tokens of ``text`` as little-endian unsigned 32-bit numbers.

    ``ranks_path`` names a file with a base64 token and its rank on each line,
    which must hold all 256 single bytes. Special tokens are ordinary text. A
    null or empty text has no tokens. With ``decode``, the ids are decoded in the
    same pass, to ``decoded``. Earlier columns of these names are replaced.
    """

    def encode(coder: TreeCoder, texts: list[str | None]) -> list[list[bytes]]:
        texts = [text or "" for text in texts]
        coder.learn(texts)
        ids = [*map(coder.encode, texts)]
        return [ids, [*map(coder.decode, ids)]] if decode else [ids]

    return _with(docs, ranks_path, "text", ["ids", "decoded"][: 1 + decode], encode)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for; null ids give no bytes.

    An id that the file doesn't hold is an error. An earlier column ``decoded``
    is replaced.
    """
    return _with(encoded, ranks_path, "ids", ["decoded"], lambda coder, many: [[coder.decode(ids or b"") for ids in many]])
