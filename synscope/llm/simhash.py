"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from synscope.llm.components import connected_components
from synscope.llm.frames import document_id, pack, stored, unpack

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = 24
# Buckets with more fingerprints than this are divided further.
CROWDED = 1024


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is the majority over the hashes of all word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know ASCII letters and spaces only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``version`` (hash of the text) and ``fingerprint`` of every row of ``docs``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(found, pa.int64())], names=["id", "version", "fingerprint"])

    return docs.select(document_id().alias("id"), F.xxhash64("text").alias("version"), "text").mapInArrow(of, "id long, version long, fingerprint long")


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that add three blocks of the bits outside ``mask`` to it.

    Those bits are dealt to ``max_bits`` + 3 blocks. Two fingerprints that differ
    in ``max_bits`` bits at most agree on three blocks at least, so one of these
    masks shows no difference between them.
    """
    free = [1 << i for i in range(64) if not mask >> i & 1]
    blocks = [sum(free[i :: max_bits + 3]) for i in range(max_bits + 3)]
    return [mask | sum(chosen) for chosen in combinations(blocks, 3)]


def pivot_links(prints: np.ndarray, max_bits: int, pivots: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints which chains of near ones connect, one fewer than each chain has.

    The table holds every fingerprint's distance to every pivot. By the triangle
    inequality, near fingerprints have near distances to each pivot, so a pair
    whose largest difference exceeds ``max_bits`` is out. The rest are compared.
    """
    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    left, links = np.arange(1, len(prints)), []
    waiting = [0]
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            continue
        x = waiting.pop()
        near = np.flatnonzero(np.abs(table[left] - table[x]).max(axis=1) <= max_bits)
        near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= max_bits]
        if len(near):
            found = left[near].tolist()
            links += [(x, y) for y in found]
            waiting += found
            left = np.delete(left, near)
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the same ids as all pairs within ``max_bits`` bits would.

    ``prints`` has distinct ``fingerprint`` values, each with an ``id``. Pivot
    distances alone don't keep unlike pairs apart before they meet, so
    fingerprints first meet in buckets: those equal under one of
    :func:`block_masks`. A bucket with more than ``CROWDED`` of them is divided
    again by masks with more bits, until too few bits are free for so many. No
    pair is lost, and no task holds a bucket of unbounded size.
    """
    pivots = np.random.default_rng(1).integers(0, 2**64, PIVOTS, np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for bucket in batch.column("bucket"):
                members = bucket.values
                ids = members.field("id").to_numpy()
                found = pivot_links(members.field("fingerprint").to_numpy().view(np.uint64), max_bits, pivots)
                links += [(ids[x], ids[y]) for x, y in found]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    masks = [0]
    waiting = prints.select("id", "fingerprint", F.lit(0).cast("long").alias("mask"))
    found = None
    while True:
        table = prints.sparkSession.createDataFrame([(signed(m), [signed(x) for x in block_masks(m, max_bits)]) for m in masks], "mask long, finer array<long>")
        keyed = waiting.join(table, "mask").select("id", "fingerprint", F.explode("finer").alias("mask")).distinct()
        keyed = keyed.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(keyed.groupBy("mask", "value").agg(F.count("id").alias("n")).where("n > 1"), "fingerprint_buckets")
        shared = keyed.join(sizes, ["mask", "value"])
        buckets = shared.where(F.col("n") <= CROWDED).groupBy("mask", "value").agg(F.collect_list(F.struct("id", "fingerprint")).alias("bucket"))
        links = stored(buckets.select("bucket").mapInArrow(link, "a long, b long"), "fingerprint_links")
        found = links if found is None else found.union(links)
        masks = [r["mask"] % (1 << 64) for r in sizes.where(F.col("n") > CROWDED).select("mask").distinct().collect()]
        if not masks:
            return found
        waiting = stored(shared.where(F.col("n") > CROWDED).select("id", "fingerprint", "mask").distinct(), "crowded_fingerprints")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints chains of near ones connect.

    ``docs`` needs ``doc_id`` and ``text``. Words are separated by white space
    and compare with A-Z in lower case; a text with fewer words than a shingle
    is one shingle, and one without words has fingerprint 0. Returns a row for
    each row of ``docs``: ``id`` (``doc_id``; null as the smallest number),
    ``version`` (hash of the text), ``fingerprint`` (long), ``group`` (its smallest
    fingerprint) and ``component_id``, the smallest id in the group. Unlike
    documents with equal ids are in different groups. Copies meet in one
    fingerprint before any are compared.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = connected_components(near_links(first.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    named = first.join(groups, first["fingerprint"] == groups["node"], "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("group"))
    named = stored(named, "fingerprint_groups")
    named = named.drop("id").join(named.groupBy("group").agg(F.min("id").alias("component_id")), "group")
    return prints.join(named, "fingerprint").select("id", "version", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of :func:`near_duplicates`: the one with the smallest ``doc_id``.

    Among texts with that id, the one with the lowest hash stays, once.
    """
    first = near_duplicates(docs, shingle_words, max_bits).groupBy("group").agg(F.min(F.struct("id", "version")).alias("first")).select("first.*")
    kept = pack(docs, id=document_id(), version=F.xxhash64("text")).join(first, ["id", "version"], "left_semi")
    return unpack(kept.dropDuplicates(["id", "version"]))
