"""Keeping a caller's columns apart from an operator's own, and storing steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload

SMALLEST_ID = -(2**63)


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """All columns of ``df`` as one column ``row``, beside ``columns``.

    Whatever the caller's columns are called, they can't clash with the names
    an operator uses while it works.
    """
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def unpack(df: DataFrame, **columns: Column) -> DataFrame:
    """The columns inside ``row`` again, with ``columns`` added or put in their place."""
    names = df.schema["row"].dataType.names
    own = [columns.get(n, F.col("row").getField(n)).alias(n) for n in names]
    return df.select(*own, *[c.alias(n) for n, c in columns.items() if n not in names])


def document_id(name: str = "doc_id") -> Column:
    """The id for joins and windows; null counts as the smallest."""
    return F.coalesce(F.col(name).cast("long"), F.lit(SMALLEST_ID).cast("long"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder of the session and read it back.

    Later steps read files instead of running the work again, also when
    executors are lost.
    """
    spark = df.sparkSession
    return write_and_reload(spark, df, new_run_dir(spark, name))


def hash_sample(docs: DataFrame, rows: int, salt: str) -> DataFrame:
    """At most ``rows`` rows of ``docs``, those whose ``doc_id`` has the lowest hashes.

    Only ids are ordered; the join then fetches the rest of their rows. Rows
    without an id are left out.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    chosen = ids.orderBy(F.xxhash64(F.col("doc_id").cast("string"), F.lit(salt)), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")  # as many ids as the caller states
