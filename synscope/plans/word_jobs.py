"""User-function jobs over the ``words`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synscope.functions import udfs
from synscope.sources.tables import read_table

UDF_STRING_LENGTH_SQL = "SELECT word, CAST(length(word) AS INTEGER) AS length FROM words"
UDAF_ROW_COUNT_SQL = "SELECT word, count(*) AS count FROM words GROUP BY word"
WORD_STATS_SQL = "SELECT word, count(*) AS count, CAST(length(word) AS INTEGER) AS length FROM words GROUP BY word"


def udf_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with ``computerLength(word)`` (code points), called from SQL."""
    return udfs.word_lengths_registered(spark, read_table(spark, data_dir, "words"))


def udaf_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct word, nulls included, through the registered ``wordCount``."""
    return udfs.word_counts_registered(spark, read_table(spark, data_dir, "words"))


def word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct word: ``wordCount`` rows and ``computerLength`` length."""
    return udfs.word_stats_registered(spark, read_table(spark, data_dir, "words"))
