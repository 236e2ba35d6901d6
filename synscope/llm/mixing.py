"""Mixing sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from synscope.llm.frames import document_id, pack, stored, unpack
from synscope.llm.order import CUTS, hash_cut, running_total
from synscope.llm.text import SPACE_CHARS, SPACE_CLASS, count_words

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
SEED = 17

GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# Cells in which a schedule point looks up its source.
CELLS = 65536


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source of ``(source, source_size)``, one row per source.

    The sources in code-point order, null last, get ``weights`` in turn and
    share ``budget`` times all words. A share above ``max_repeats`` times its
    source's size stops there and the excess goes to the others by weight. Adds
    ``source_no`` (from 0) and ``target``.

    The stopped sources are those with the least size per weight. Going through
    the sources in that order, the words left per weight left rise up to the
    first source that isn't stopped and fall after it, so their maximum is the
    level at which the other sources share.
    """
    every = W.partitionBy(F.lit(0))
    in_order = W.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    numbered = sources.withColumn("source_no", F.row_number().over(in_order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = numbered.withColumns({"weight": weight, "most": F.col("source_size") * float(max_repeats)})
    onward = every.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(W.currentRow, W.unboundedFollowing)
    before = every.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    left = budget * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = numbered.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least("most", F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", "source_no", target.alias("target"))


def even_step(slots: int) -> int:
    """A step near the golden ratio of ``slots`` that visits each of them once before any again.

    Of the nearest such steps, the one with the least partial quotients spreads
    its visits most evenly.
    """

    def quotients(step: int) -> float:
        a, b, total = slots, step, 0
        while b:
            total, a, b = total + a // b, b, a % b
        return total if a == 1 else math.inf

    near = round(slots * GOLDEN_RATIO)
    return min(range(max(1, near - 50), max(1, near + 50) + 1), key=quotients)


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The order in which the mix visits the sources: ``slot``, ``source_no`` and ``rank``.

    Each source gets as many slots as visits to its blocks yield its target; its
    last block, which can be its only one, is shorter than the others. Fractions
    of a visit add up over the sources, so they are off by less than one visit each.

    The sources' slots lie end to end, and slot i takes the source at i times
    :func:`even_step`. Any stretch of slots therefore holds each source close to
    its share. ``rank`` numbers a source's slots from 0.
    """
    spark = targets.sparkSession
    size, full = F.col("source_size"), F.floor(F.col("target") / F.col("source_size"))
    before_last = F.ceil(size / block_words) - 1
    rest = F.col("target") - full * size
    in_last = F.greatest(rest - before_last * block_words, F.lit(0.0)) / (size - before_last * block_words)
    visits = full * (before_last + 1) + F.least(rest / block_words, before_last) + in_last
    in_order = W.partitionBy(F.lit(0)).orderBy("source_no")
    ends = targets.where("target > 0").select("source_no", F.floor(F.sum(visits).over(in_order.rowsBetween(W.unboundedPreceding, W.currentRow)) + 0.5).alias("high"))
    ends = ends.withColumn("low", F.coalesce(F.lag("high").over(in_order), F.lit(0))).where("low < high")
    slots = ends.agg(F.max("high")).first()[0] or 0
    cell = lambda x: F.floor(x * F.lit(CELLS / max(slots, 1)))
    cells = ends.select("*", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))).alias("cell"))
    # The product can exceed 64 bits.
    point = (F.col("slot").cast("decimal(18,0)") * F.lit(even_step(slots)).cast("decimal(18,0)") % F.lit(max(slots, 1)).cast("decimal(18,0)")).cast("long")
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", point).withColumn("cell", cell(F.col("point")))
    visited = points.join(cells, "cell").where("point >= low and point < high").select("slot", "source_no")
    cut = F.floor(F.col("slot") * CUTS / F.lit(max(slots, 1)))
    return running_total(visited, "source_no", cut, [F.col("slot")], F.lit(1), "rank")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Choose which words of which documents a training mix takes, and where they stand in it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Each source's documents
    are laid end to end in an order drawn from ``seed`` and cut into blocks of
    ``block_words`` words. The n-th visit of :func:`schedule` to a source takes
    its n-th block and, after the last, begins again, up to ``max_repeats`` times.

    Returns two tables. ``sized``: ``id`` (``doc_id``; null as the smallest
    number), ``version`` (hash of the text), ``size`` in words, ``source_size``
    and ``target``, a row per document. ``pieces``: ``id``, ``version``,
    ``slot``, ``pass`` (0, then 1 for repeats), ``first`` (word of the document)
    and ``length``. Documents without words have no pieces. Rows that repeat a
    document are placed each on their own.
    """
    # monotonically_increasing_id is fixed when the table is written.
    sized = stored(
        docs.select(document_id().alias("id"), F.xxhash64("text").alias("version"), "source", count_words(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("copy")),
        "mix_sizes",
    )
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_repeats), "mix_targets")
    same_source = sized["source"].eqNullSafe(targets["source"])
    sized = sized.join(targets, same_source).drop("source")

    shuffled = F.xxhash64(F.lit(seed), "id", "version")
    filled = sized.where("size > 0").withColumn("order", shuffled)
    placed = running_total(filled, "source_no", hash_cut(F.col("order")), [F.col("order"), F.col("copy")], F.col("size"), "start")
    n = F.lit(block_words)
    blocks = F.sequence(F.floor(F.col("start") / n), F.floor((F.col("start") + F.col("size") - 1) / n))
    parts = placed.select("source_no", "id", "version", "start", "size", F.explode(blocks).alias("block"))
    first = F.greatest(F.col("block") * n - F.col("start"), F.lit(0))
    parts = parts.select("source_no", "block", "id", "version", first.alias("first"), (F.least((F.col("block") + 1) * n - F.col("start"), "size") - first).alias("length"))

    visits = schedule(targets, block_words).join(targets.select("source_no", F.ceil(F.col("source_size") / n).alias("blocks")), "source_no")
    visits = visits.select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"), F.floor(F.col("rank") / F.col("blocks")).alias("pass")).where(F.col("pass") < max_repeats)
    pieces = visits.join(parts, ["source_no", "block"]).select("id", "version", "slot", "pass", "first", "length")
    return sized.select("id", "version", "size", "source_size", "target"), pieces


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix of :func:`mix_sources`, with the columns of ``docs``.

    A document that the mix takes twice gives two rows. Where it takes only the
    first words of a document, as at the end of a source's share, ``text`` ends
    there. Rows that repeat a document are merged before mixing. Documents without words are left out.
    """
    docs = docs.dropDuplicates(["doc_id", "text"])
    sized, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("id", "version", "pass").agg(F.sum("length").alias("length"))
    taken = taken.join(sized.select("id", "version", "size"), ["id", "version"])
    # Split before each run of white space: the first n parts hold n words and the space between them.
    parts = F.split(F.ltrim("row.text", F.lit(SPACE_CHARS)), rf"(?<!{SPACE_CLASS})(?={SPACE_CLASS})", -1)
    text = F.when(F.col("length") >= F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(parts, 1, F.col("length").cast("int")), ""))
    return unpack(pack(docs, id=document_id(), version=F.xxhash64("text")).join(taken, ["id", "version"]), text=text)
