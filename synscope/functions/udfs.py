"""User functions registered for SQL.

* ``computerLength(s)`` -- a SQL function giving the number of Unicode code
  points of ``s``; null gives null.
* ``wordCount(x)`` -- an aggregate counting the rows of its group, nulls
  included (it ignores its argument's value).

Built-in equivalents exist (``length`` and ``count(1)``) and are preferred
inside hot paths; the registered forms serve users who call them by name.
A pandas aggregate has no partial stage, so :func:`word_counts_registered`
applies it per (word, input partition) slice and adds the slices with a
built-in ``sum`` -- the registered function's own merge rule -- which bounds
every group a Python worker sees by the size of one input partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH_FUNCTION = "computerLength"
COUNT_FUNCTION = "wordCount"


@F.pandas_udf(T.LongType())
def row_count(s: pd.Series) -> int:
    """Rows in the group, nulls included: start at 0, add 1 per row."""
    return int(len(s))


def register_functions(spark: SparkSession) -> None:
    """Register ``computerLength`` and ``wordCount`` for SQL."""
    # Code points: a letter and an emoji are 2.
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {LENGTH_FUNCTION}(s STRING) RETURNS INT RETURN length(s)")
    spark.udf.register(COUNT_FUNCTION, row_count)


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def word_lengths_registered(spark: SparkSession, words: DataFrame, view: str = "words") -> DataFrame:
    """Every word row with ``computerLength(word)``, through SQL."""
    register_functions(spark)
    words.createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, {LENGTH_FUNCTION}(word) AS length FROM {view}")


def word_counts_registered(spark: SparkSession, words: DataFrame, view: str = "words") -> DataFrame:
    """Rows per distinct word (null is one group) through ``wordCount``."""
    register_functions(spark)
    words.select("word", F.spark_partition_id().alias("_slice")).createOrReplaceTempView(view + "_sliced")
    return spark.sql(
        f"""
        SELECT word, CAST(sum(part) AS BIGINT) AS count
        FROM (SELECT word, {COUNT_FUNCTION}(word) AS part FROM {view}_sliced GROUP BY word, _slice)
        GROUP BY word
        """
    )


def word_stats_registered(spark: SparkSession, words: DataFrame, view: str = "words") -> DataFrame:
    """Per distinct word: ``wordCount`` rows and ``computerLength`` length."""
    counts = word_counts_registered(spark, words, view)
    counts.createOrReplaceTempView(view + "_counts")
    return spark.sql(f"SELECT word, count, {LENGTH_FUNCTION}(word) AS length FROM {view}_counts")


def word_stats_native(words: DataFrame) -> DataFrame:
    """The same report with built-in functions (codegen, partial aggregation)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).select(
        "word", "count", F.length("word").alias("length")
    )
