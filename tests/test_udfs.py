"""Registered user functions agree with the built-in forms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from synscope.functions import udfs
from tests.conftest import data_dir


def test_lengths_and_counts(spark):
    # Made-up words: a letter plus an emoji, a decomposed accent, spaces and nulls.
    words = spark.createDataFrame([("a\U0001F600",), ("é",), ("é",), (" x ",), (None,), (None,), ("Spark",)], "word string")
    lengths = {r.word: r.length for r in udfs.word_lengths_registered(spark, words, "w1").collect()}
    assert lengths == {"a\U0001F600": 2, "é": 2, "é": 1, " x ": 3, None: None, "Spark": 5}
    assert words.select(udfs.utf16_length(F.col("word")).alias("n")).first().n == 3
    counts = {r.word: r["count"] for r in udfs.word_counts_registered(spark, words, "w2").collect()}
    assert counts[None] == 2 and counts["é"] == 1 and len(counts) == 6


def test_registered_equals_native(spark):
    words = spark.read.parquet(os.path.join(data_dir("sf0.01"), "words.parquet")).repartition(5)
    reg = sorted(map(repr, map(tuple, udfs.word_stats_registered(spark, words, "w3").collect())))
    nat = sorted(map(repr, map(tuple, udfs.word_stats_native(words).collect())))
    assert reg == nat
    total = udfs.word_counts_registered(spark, words, "w4").agg(F.sum("count")).first()[0]
    assert total == words.count()
    udfs.register_functions(spark)
    assert spark.sql("SELECT computerLength('ab') AS n").first().n == 2
