"""Removal of lines that many documents share, such as menus and legal notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import document_id, pack, stored, unpack
from synscope.llm.text import SPACE_CHARS, lower_ascii

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    r"""Drop lines that occur in many documents, keeping them in one.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at ``\n`` and compare by
    a key: white space stripped at both ends, A-Z in lower case. A key of at
    least ``min_chars`` characters found in at least ``min_documents``
    documents loses all its lines, except in the largest ``doc_id`` that holds
    it. The other lines are joined again in order.

    Returns all columns of ``docs`` with the new ``text``, and ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of these names.
    A null or empty text is one empty line and stays as it is. Rows with equal
    ``doc_id`` count as one document; a null ``doc_id`` counts as the smallest.

    Only 8-byte hashes of the keys are exchanged. They are counted with partial
    sums, so a line that a third of all documents hold is no hot spot.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.trim(lower_ascii(line), F.lit(SPACE_CHARS)).alias("key")))
    long_keys = F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars)
    # The text's hash tells rows with the same doc_id apart.
    found = stored(
        docs.where(F.char_length("text") >= min_chars)
        .select(document_id().alias("id"), F.xxhash64("text").alias("version"), F.explode(long_keys).alias("line"))
        .select("id", "version", F.xxhash64("line.key").alias("hash"), "line.at"),
        "line_keys",
    )
    # Read back from a table, both sides of the join below can be split where a hash is frequent.
    common = stored(
        found.groupBy("hash", "id").agg(F.lit(1).alias("one"))
        .groupBy("hash").agg(F.count("one").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("hash", "keeper"),
        "common_lines",
    )
    dropped = (
        found.join(common, "hash").where(F.col("id") != F.col("keeper"))
        .groupBy("id", "version").agg(F.collect_set("at").alias("drop"))
    )
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("drop", i))
    return unpack(
        pack(docs, id=document_id(), version=F.xxhash64("text"), n_lines=F.size(lines)).join(dropped, ["id", "version"], "left"),
        text=F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")),
        n_lines=F.col("n_lines").cast("long"),
        n_dropped=F.coalesce(F.size("drop"), F.lit(0)).cast("long"),
    )
