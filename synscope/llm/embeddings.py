"""Near-duplicate embeddings by Euclidean locality-sensitive hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.components import connected_components
from synscope.llm.frames import document_id, stored

MIN_COSINE = 0.9
# Width of the cells that a projection is cut into, for vectors of length 1.
WIDTH = 2.0
# Chance to find a pair that is only just near enough, and unlike vectors met per table.
RECALL = 0.97
COMPANIONS = 64
# Vectors of a bucket that are compared in one piece of work.
PART = 2048
# Vectors whose keys are computed at once.
HASHED = 1024
SEED = 5


def same_cell(distance: float, width: float = WIDTH) -> float:
    """Chance that a random projection puts two vectors at this distance into one cell."""
    x = width / distance
    return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))


def hash_plan(vectors: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Projections per table and number of tables.

    So many projections that an unrelated vector rarely shares all cells, and
    then so many tables that a near pair shares one of them with ``recall``.
    """
    near, far = same_cell(math.sqrt(2 - 2 * min_cosine)), same_cell(math.sqrt(2))
    projections = max(1, round(math.log(max(vectors / COMPANIONS, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


@lru_cache(maxsize=4)
def projections(dimension: int, each: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([SEED, dimension])
    return rng.standard_normal((dimension, tables * each)), rng.uniform(0, WIDTH, tables * each)


def bucket_keys(vectors: np.ndarray, each: int, tables: int) -> np.ndarray:
    """One 64-bit key per vector and table, from the cells of its projections."""
    directions, shifts = projections(vectors.shape[1], each, tables)
    cells = np.floor((vectors @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(vectors), tables, each)
    mixer = np.random.default_rng(SEED).integers(-(2**62), 2**62, each) * 2 + 1
    return (cells * mixer).sum(axis=2) ^ (vectors.shape[1] << 48)


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, whatever their size."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def compare(vectors: np.ndarray, keys: np.ndarray, table: int, split: int, copies: np.ndarray, min_cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links inside a piece of a bucket: their number per vector, and a tree for each group they connect.

    With ``split``, only pairs between the first ``split`` vectors and the rest
    count. Pairs that also meet in an earlier table count there.
    """
    near = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(near, False)
    if split:
        near[:split, :split] = near[split:, split:] = False
    for earlier in range(table if near.any() else 0):
        near &= keys[:, None, earlier] != keys[None, :, earlier]
    linked, tree = near @ copies, []
    left = linked > 0
    for start in np.flatnonzero(left):
        waiting = [start] if left[start] else []
        left[start] = False
        while waiting:
            x = waiting.pop()
            found = np.flatnonzero(near[x] & left)
            left[found] = False
            tree += [(x, y) for y in found]
            waiting += found.tolist()
    return linked, tree


def near_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Count each vector's near ones and group those that chains of links connect.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of floats or
    doubles. Normalised vectors are put into buckets by quantised random
    projections, in several tables; vectors that share a bucket are compared
    exactly, so no link is below ``min_cosine``, and at least ``recall`` of the
    pairs at that cosine are expected to be found, more of closer ones.

    Returns a row for each row of ``vectors``: ``id`` (``vec_id``; null as the
    smallest number), ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable). A vector that is null, empty, zero
    or holds null, infinite or NaN values links with nothing, nor do vectors of
    different lengths.

    Equal vectors are merged first. A bucket that many vectors share is compared
    in pieces of bounded size, spread over tasks.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for row in batch.column("embedding"):
                x = np.array(row.as_py() or [], np.float64)
                values.append((x + 0.0).astype(kind).tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.binary())], names=["id", "vector"])

    rows = stored(vectors.select(document_id("vec_id").alias("id"), "embedding").mapInArrow(usable, "id long, vector binary"), "embedding_rows")
    merged = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    merged = stored(merged, "distinct_embeddings")
    each, tables = hash_plan(merged.count(), min_cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            keys, sizes = np.empty((len(raw), tables), np.int64), np.array([len(x) for x in raw])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for some in np.array_split(rows, math.ceil(len(rows) / HASHED)):
                    keys[some] = bucket_keys(unit(np.array([np.frombuffer(raw[i], kind) for i in some])), each, tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], names=["vector", "id", "copies", "keys"])

    keyed = stored(merged.select("vector", "id", "copies").mapInArrow(hashed, "vector binary, id long, copies long, keys array<long>"), "embedding_keys")
    sizes = keyed.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").agg(F.count("key").alias("n")).where("n > 1")
    sizes = stored(sizes.select("table", "key", F.ceil(F.col("n") / PART).alias("parts")), "embedding_buckets")
    members = keyed.select("*", F.posexplode("keys").alias("table", "key")).join(sizes, ["table", "key"])
    # A part meets itself and every other part, each pair of parts in a group of its own.
    part = F.pmod(F.xxhash64("vector"), "parts")
    members = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = members.groupBy("table", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    groups = groups.agg(F.collect_list(F.struct("part", "id", "copies", "vector", "keys")).alias("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table, low, high, bucket in zip(batch["table"].to_pylist(), batch["low"].to_pylist(), batch["high"].to_pylist(), batch["members"]):
                own = bucket.values
                order = np.argsort(own.field("part").to_numpy(), kind="stable")
                ids, copies = own.field("id").to_numpy()[order], own.field("copies").to_numpy()[order]
                raw = own.field("vector").to_pylist()
                values = unit(np.array([np.frombuffer(raw[i], kind) for i in order]))
                keys = own.field("keys").flatten().to_numpy().reshape(len(ids), tables)[order]
                split = int((own.field("part").to_numpy() == low).sum()) if low != high else 0
                linked, tree = compare(values, keys, table, split, copies, min_cosine)
                some = np.flatnonzero(linked)
                a = np.concatenate([ids[some], ids[[x for x, _ in tree]]]) if tree else ids[some]
                b = np.concatenate([ids[some], ids[[y for _, y in tree]]]) if tree else ids[some]
                n = np.concatenate([linked[some], np.zeros(len(tree), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])

    links = stored(groups.select("table", "low", "high", "members").mapInArrow(link, "a long, b long, n long"), "embedding_links")
    counts = links.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(links.where("n = 0").select("a", "b")).withColumnRenamed("node", "id")
    found = merged.join(counts, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(stored(found, "embedding_groups"), "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
