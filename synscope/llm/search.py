"""Ranked lexical search for a set of items over all documents.

Documents are cut down to the terms that some item has, most frequent first.
Those that share their first terms share a path of a frequent-pattern tree.
Every subtree knows the largest count of each term and the smallest length
measure inside it. These bound the score that any of its documents can reach,
so a depth-first search leaves out subtrees that can't change the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from synscope.llm.frames import SMALLEST_ID, document_id, stored

# Terms consist of ASCII letters and digits, with A-Z in lower case, and of all other characters.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Items are searched in blocks of about so many.
ITEMS = 1000
# Numbers in the table of one tree: its documents times the terms of all items.
CELLS = 2**23
# A subtree with so few documents is scored whole.
LEAF = 32

VECTORS = "id long, n long, terms array<int>, counts array<long>"
FOUND = "item long, id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and how often it holds each term of ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of one block of items

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py() or b"")
                held = [(numbers[term], n) for term, n in Counter(words).items() if term in numbers]
                sizes.append(len(words))
                terms.append([term for term, _ in held])
                counts.append([n for _, n in held])
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    return docs.select(document_id().alias("id"), F.col("text").cast("binary").alias("text")).mapInArrow(count, VECTORS)


def contribution(counts: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight: more with its count, less with the length measure."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * measure)


class DocumentTree:
    """A frequent-pattern tree over ``counts[document, term]``, with the most frequent term first.

    In the order of their terms, the documents of every subtree are neighbours.
    A node splits where its shared path ends: the documents that go on with the
    next term are one child, those without it the other.
    """

    def __init__(self, ids: np.ndarray, counts: np.ndarray, measure: np.ndarray):
        held = np.packbits(counts > 0, axis=1)
        order = np.argsort(np.ascontiguousarray(held).view(f"V{held.shape[1]}").ravel())[::-1]
        self.ids, self.counts, self.measure = ids[order], counts[order], measure[order]
        held = self.counts > 0
        self.ranges, self.children = [(0, len(order))], []
        for start, end in self.ranges:  # grows while it is read
            parting = held[start] != held[end - 1]
            if end - start <= LEAF or not parting.any():
                self.children.append(None)
                continue
            middle = start + int(held[start:end, parting.argmax()].sum())
            self.children.append((len(self.ranges), len(self.ranges) + 1))
            self.ranges += [(start, middle), (middle, end)]
        self.most = np.empty((len(self.ranges), counts.shape[1]), counts.dtype)
        self.least = np.empty(len(self.ranges), measure.dtype)
        for node in reversed(range(len(self.ranges))):
            start, end = self.ranges[node]
            below = self.children[node]
            self.most[node] = self.most[[*below]].max(0) if below else self.counts[start:end].max(0)
            self.least[node] = self.least[[*below]].min() if below else self.measure[start:end].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, found: list[tuple[int, int]]) -> None:
        """Merge the best documents into ``found``, pairs of negative score and id in ascending order."""
        lowest = lambda: -found[-1][0] if len(found) == top else 1
        bounds = contribution(self.most[:, terms], self.least[:, None]) @ weights
        stack = [0]
        while stack:
            node = stack.pop()
            if bounds[node] < lowest():
                continue
            if below := self.children[node]:
                stack += sorted(below, key=bounds.__getitem__)
                continue
            here = slice(*self.ranges[node])
            scores = contribution(self.counts[here, terms], self.measure[here, None]) @ weights
            good = scores >= lowest()
            if good.any():
                found[:] = sorted([*found, *zip((-scores[good]).tolist(), self.ids[here][good].tolist())])[:top]


def best_documents(vectors: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], place: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """For each query ``(item, terms, weights)`` the best documents of every task, ``top`` at most.

    ``place`` ranks the terms of the vectors by frequency; queries name terms by rank.
    """
    sent = vectors.sparkSession.sparkContext.broadcast((queries, place))  # one block of items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, place = sent.value
        best: dict[int, list[tuple[int, int]]] = {item: [] for item, _, _ in queries}
        size = max(1, CELLS // len(place))
        for part in (batch.slice(at, size) for batch in batches for at in range(0, len(batch), size)):
            counts = np.zeros((len(part), len(place)), np.int64)
            row = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
            counts[row, place[part["terms"].flatten().to_numpy()]] = part["counts"].flatten().to_numpy()
            tree = DocumentTree(part["id"].to_numpy(), counts, 75 + 25 * part["n"].to_numpy() * n_docs // n_terms)
            for item, terms, weights in queries:
                tree.search(terms, weights, top, best[item])
        rows = [(item, doc, -score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in [*zip(*rows)] or [[]] * 3], names=["item", "id", "score"])

    return vectors.mapInArrow(search, FOUND)


def search_block(docs: DataFrame, texts: dict[int, bytes], top: int) -> DataFrame | None:
    """The best documents of every task for one block of items; None where no document has any of their terms."""
    items = {item: Counter(terms_of(text)) for item, text in texts.items()}
    vocabulary = {term: number for number, term in enumerate(sorted({term for terms in items.values() for term in terms}))}
    vectors = stored(term_vectors(docs, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    if not holding.any():
        return None
    place = np.empty_like(holding)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1))) for count in holding.tolist()]
    queries = []
    for item, terms in items.items():
        numbers = [vocabulary[term] for term in terms]
        if numbers:
            queries.append((item, place[numbers], np.array([weight[number] * n for number, n in zip(numbers, terms.values())])))
    return best_documents(vectors.where(F.size("terms") > 0), queries, place, n_docs, n_terms, top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """Rank all ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term weighs more the fewer documents hold it, and adds less the more
    often it already occurs and the longer the document is. Returns ``item_id``,
    ``rank`` from 1 to ``top``, ``doc_id`` and ``score``; equal scores rank by
    ascending ``doc_id``, null first. Documents that score 0 are left out. Null
    texts have no terms. Each row of either table counts for itself, also where
    it repeats another. Items come to the driver in blocks of about a thousand,
    and each block is one pass over the documents.
    """
    items = stored(items.select("item_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.monotonically_increasing_id().alias("item")), "items")
    blocks = -(-items.count() // ITEMS)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text")
        best = search_block(docs, {item: bytes(text) for item, text in own.collect()}, top)
        found = found if best is None else found.unionByName(best)
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", F.nullif("id", F.lit(SMALLEST_ID)).alias("doc_id"), "score")
