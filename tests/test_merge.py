"""Keyed merges give one table whatever the batches and their order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from synscope.operators.merge import bucket_folders, merge_batch, merge_flows, merge_tags, reduce_in_pieces, snapshot_path
from tests.conftest import data_dir


def _table(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_flow_merge_any_batches_any_order(spark, scratch):
    flows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_records.parquet"))
    whole = _table(merge_flows(spark, os.path.join(scratch, "a"), flows))
    bucket = F.abs(F.xxhash64(*flows.columns)) % 3
    parts = [flows.where(bucket == k) for k in range(3)]
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        last = merge_flows(spark, os.path.join(scratch, "b"), p)
    assert _table(last) == whole
    keys = ["timestamp", "src_ip", "src_port", "dst_ip", "dst_port", "protocol"]
    assert last.count() == flows.select(*keys).distinct().count()


def test_flow_merge_winner(spark, scratch):
    rows = [
        (1, "a", 1, "b", 2, 6, 5, 100, 7),
        (1, "a", 1, "b", 2, 6, 5, 200, None),
        (1, "a", 1, "b", 2, 6, 4, 900, 9),
    ]
    cols = "timestamp long, src_ip string, src_port long, dst_ip string, dst_port long, protocol long, packet_count long, byte_count long, used long"
    df = spark.createDataFrame(rows, cols)
    for c in ["time", "src_mac", "dst_mac"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ["tcp_flags", "duration", "eth_type", "vlantag", "direction", "datapath"]:
        df = df.withColumn(c, F.lit(None).cast("long"))
    r = merge_flows(spark, os.path.join(scratch, "w"), df).first()
    assert (r.packet_count, r.byte_count, r.used) == (5, 200, None)


def test_tag_merge_idempotent(spark, scratch):
    tags = spark.read.parquet(os.path.join(data_dir("sf0.01"), "threat_tags.parquet"))
    once = _table(merge_tags(spark, os.path.join(scratch, "t"), tags))
    twice = _table(merge_tags(spark, os.path.join(scratch, "t"), tags))
    assert once == twice
    half = tags.where(F.col("tag_id") % 2 == 0), tags.where(F.col("tag_id") % 2 == 1)
    merge_tags(spark, os.path.join(scratch, "u"), half[1])
    assert _table(merge_tags(spark, os.path.join(scratch, "u"), half[0])) == once


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    # Made-up rows: 200 keys, then one of them again.
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v long")
    merge_batch(spark, scratch, rows(*[(k, 0) for k in range(200)]), ["k"], ["v"])
    before = bucket_folders(spark, scratch)
    got = merge_batch(spark, scratch, rows((7, 1)), ["k"], ["v"])
    after = bucket_folders(spark, scratch)
    assert len(before) == 16 and sum(after[b] != before[b] for b in before) == 1
    expected = [(k, int(k == 7)) for k in range(200)]
    assert sorted(tuple(r) for r in got.collect()) == expected
    # Rows of a merge that stopped before its manifest was written don't count.
    rows((8, 9)).write.parquet(f"{snapshot_path(f'{scratch}/rows', 3)}/key_bucket=0")
    assert sorted(tuple(r) for r in merge_batch(spark, scratch, rows(), ["k"], ["v"]).collect()) == expected
    assert sorted(tuple(r) for r in merge_batch(spark, scratch, rows((7, 0)), ["k"], ["v"]).collect()) == expected


def test_rows_are_dealt_into_pieces_before_they_are_sorted(spark):
    # Made-up rows: one key with most of the rows, and a null key.
    rows = spark.createDataFrame([(1, v) for v in range(300)] + [(2, 5), (None, 1), (None, 3)], "k long, v long")
    best = reduce_in_pieces(rows, ["k"], ["v"])
    plan = best._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first; a sort below the deal would hold a whole input file.
    assert plan.count("Sort [") and plan.rindex("REBALANCE") > plan.rindex("Sort [")
    assert {(r.k, r.v) for r in best.collect()} == {(1, 299), (2, 5), (None, 3)}


def test_current_tags_equals_merge(spark, scratch):
    from synscope.operators.labels import current_tags

    tags = spark.read.parquet(os.path.join(data_dir("sf0.01"), "threat_tags.parquet"))
    merged = merge_tags(spark, os.path.join(scratch, "c"), tags)
    assert _table(current_tags(tags).select(*merged.columns)) == _table(merged)


def test_rows_view_and_sql(spark):
    from synscope.sources.tables import sql_over_view, table_from_rows

    # Made-up word rows.
    words = table_from_rows(spark, [("tern",), ("heron",), ("tern",), (None,)], "word string")
    out = sql_over_view(spark, words, "made_up_words", "SELECT word, count(1) AS n FROM made_up_words GROUP BY word")
    assert sorted((r.word or "", r.n) for r in out.collect()) == [("", 1), ("heron", 1), ("tern", 2)]
