"""Token ids of a byte-level BPE vocabulary, quick on texts that repeat words."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import tiktoken

# How byte-level BPE files of this kind split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, from the JSON text of a tokenizer file.

    A token never spans the space between two words, so each word is encoded
    once with the space before it and kept. Special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        special = {t["id"] for t in spec["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.coder = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def plain(self, text: str) -> bytes:
        return array("I", self.coder.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        # Next to other white space, the space may belong to another token.
        whole = word and not word[0].isspace() and not word[-1].isspace()
        found = self[word] = self.plain(" " + word) if whole else None
        return found

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self.plain(text)
        try:
            return self.plain(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a word without an encoding of its own
            return self.plain(text)


@lru_cache(maxsize=1)
def token_coder(tokenizer_json: str) -> TokenCoder:
    """The coder that this process keeps, with the words it has seen."""
    return TokenCoder(tokenizer_json)
