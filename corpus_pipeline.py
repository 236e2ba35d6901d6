"""From a table of documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of tables; all but the last return the
columns of ``documents``. :func:`run` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.llm.frames import stored
from synscope.llm.jobs import default_tokenizer
from synscope.llm.language import UNKNOWN, identify_language, train_language_kernel
from synscope.llm.lines import drop_common_lines
from synscope.llm.mixing import mixed_documents
from synscope.llm.packing import pack_documents
from synscope.llm.simhash import drop_near_duplicates
from synscope.sources.tables import read_table


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted again where it is one of them."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[changed[f"`{name}`"] for name in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language, which replaces the stated one.

    Where no document states a language to learn from, all that have a letter stay as they are.
    """
    model = train_language_kernel(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return _as_documents(found.withColumn("lang", F.col("lang_pred")), docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share."""
    return _as_documents(drop_common_lines(docs), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix: some repeated, some left out."""
    return _as_documents(mixed_documents(docs), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it stored."""
    docs = read_table(spark, sf_dir, "documents")
    *stages, (_, last) = STAGES
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return last(spark, docs, sf_dir)
