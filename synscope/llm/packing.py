"""Packing documents into training sequences by vector best fit."""

from __future__ import annotations

from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import SMALLEST_ID, document_id, stored
from synscope.llm.order import hash_cut, running_total
from synscope.llm.tokens import token_coder

SEQUENCE_TOKENS = 1024
END_ID = 2
# Weights of the tokens, documents and attention cost that a sequence has left.
WEIGHTS = (1.0, 0.1, 0.1)

PIECES = "id long, copy long, piece int, start long, length long, ids_crc32 long"
RUNS = "length long, first_rank long, n long, first_sequence long, offset long"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encode each text, add ``end_id`` and cut it into pieces of at most ``size`` tokens.

    Only the first piece of a document can be shorter. The tokenizer file is
    read once, where this is called.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = token_coder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc, copy, text in zip(*(batch.column(name).to_pylist() for name in ("id", "copy", "text"))):
                ids = coder.encode(text or "") + end
                total = len(ids) // 4
                starts = [0, *range(total % size or size, total, size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    rows.append((doc, copy, piece, start, stop - start, crc32(ids[4 * start : 4 * stop])))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "copy", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(document_id().alias("id"), F.monotonically_increasing_id().alias("copy"), "text")
    return rows.mapInArrow(cut, PIECES)


def plan_sequences(lengths: dict[int, int], size: int, max_documents: int, max_cost: int, weights: tuple[float, float, float] = WEIGHTS) -> list[tuple[int, int, int, int, int]]:
    """Vector best fit, longest first, for ``lengths[n]`` pieces of n tokens each.

    A sequence has three capacities: tokens, documents, and attention cost (the
    sum of squared lengths). A piece goes where it fits in all three and leaves
    the smallest weighted norm of what remains. Pieces of one length are alike,
    and so are sequences with equal remainders, so whole runs are placed at a
    time and the work depends on ``size``, not on the number of documents.

    Returns runs (length, first rank, n, first sequence, offset): the pieces of
    that length with n ranks from the first go, one each, to n consecutive
    sequences, at that offset.
    """
    full = (size, max_documents, max_cost)
    norm = lambda left: sum(w * (x / most) ** 2 for w, x, most in zip(weights, left, full))
    # A remainder of t tokens takes t documents and a cost of t * t at most.
    trim = lambda tokens, documents, cost: (tokens, min(documents, tokens), min(cost, tokens * tokens))
    open_runs: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
    by_norm: list[tuple[float, tuple[int, int, int]]] = []
    runs, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        rank, waiting = 0, lengths[length]
        if length > size or length * length > max_cost or max_documents < 1:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while waiting:
            left = next((x for _, x in by_norm if x[0] >= length and x[1] >= 1 and x[2] >= length * length), None)
            if left is None:
                each = min(size // length, max_documents, max_cost // length**2)
                n = -(-waiting // each)
                first, left, sequences = sequences, full, sequences + n
            else:
                first, n = open_runs[left].pop()
            used = min(n, waiting)
            if used < n:
                open_runs[left].append((first + used, n - used))
            if left is not full and not open_runs[left]:
                del open_runs[left]
                by_norm.remove((norm(left), left))
            runs.append((length, rank, used, first, size - left[0]))
            after = trim(left[0] - length, left[1] - 1, left[2] - length * length)
            if after[0] and after[1] and after[2]:
                if after not in open_runs:
                    insort(by_norm, (norm(after), after))
                open_runs[after].append((first, used))
            rank, waiting = rank + used, waiting - used
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, max_documents: int | None = None, max_cost: int | None = None) -> DataFrame:
    """Pack all documents into as few sequences as vector best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is ``end_id``
    alone. ``max_documents`` and ``max_cost`` (sum of squared piece lengths)
    bound a sequence besides its ``size`` in tokens; unset, they never bind.

    Returns a row per piece: ``doc_id`` (null stays null), ``piece``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``. Rows
    that repeat a document are packed each on their own.

    Only the number of pieces of each length, at most ``size`` numbers, comes to
    the driver. The pieces then find their places by their rank in their length.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, size, end_id), "token_pieces")
    lengths = Counter({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()})
    runs = plan_sequences(lengths, size, max_documents or size, max_cost or size * size)
    plan = docs.sparkSession.createDataFrame(runs, RUNS)
    pieces = pieces.withColumn("order", F.xxhash64("id", "copy", "piece"))
    ranked = running_total(pieces, "length", hash_cut(F.col("order")), [F.col("order"), F.col("copy"), F.col("piece")], F.lit(1), "rank")
    after = F.col("rank") - F.col("first_rank")
    placed = ranked.join(plan, "length").where((after >= 0) & (after < F.col("n")))
    doc_id = F.nullif("id", F.lit(SMALLEST_ID))
    return placed.select(doc_id.alias("doc_id"), "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + after).alias("sequence_id"), "offset")
