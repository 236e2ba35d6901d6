"""Streaming jobs equal their batch counterparts and resume without repeats."""

from __future__ import annotations

import json
import os
from datetime import timezone

from pyspark.sql import functions as F

from synscope.operators import classify as clf
from synscope.operators import flows as flow_ops
from synscope.plans import stream_jobs
from synscope.plans.detection_jobs import samples
from synscope.streaming import messages as msg
from tests.conftest import data_dir

MSG_COLS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _table(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _batch_messages(spark, folder="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(folder), "flow_messages.parquet"))


def _batch_flows(spark, folder="sf0.01"):
    return msg.valid_flows(msg.parse_flow_messages(_batch_messages(spark, folder)))


def _split_into_files(spark, scratch, parts=3, by_arrival=False):
    m = _batch_messages(spark)
    if by_arrival:
        # Contiguous ranges of broker append time, as a live topic delivers them.
        ts = F.col("timestamp").cast("double")
        q = m.select(ts.alias("t")).approxQuantile("t", [k / parts for k in range(1, parts)], 0.0)
        part = F.lit(0)
        for b in q:
            part = part + (ts > b).cast("int")
        m = m.withColumn("_part", part)
    else:
        m = m.withColumn("_part", F.col("offset") % parts)
    for k in range(parts):
        m.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(os.path.join(scratch, f"staged{k}"))
    return [os.path.join(scratch, f"staged{k}") for k in range(parts)]


def _publish(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_dir, f), os.path.join(dst_dir, f"{name}-{f}"))


def test_decode_equals_batch(spark):
    d = data_dir("sf0.01")
    streamed = stream_jobs.stream_flow_decode(spark, d)
    batch = _batch_flows(spark)
    assert _table(streamed) == _table(batch.select(*streamed.columns))


def test_decode_resumes_without_repeats(spark, scratch):
    staged = _split_into_files(spark, scratch)
    inbox, run = os.path.join(scratch, "inbox"), os.path.join(scratch, "run")
    _publish(staged[0], inbox, "a")
    first = stream_jobs.decode_stream(spark, msg.replay_messages(spark, inbox), run).count()
    _publish(staged[1], inbox, "b")
    _publish(staged[2], inbox, "c")
    out = stream_jobs.decode_stream(spark, msg.replay_messages(spark, inbox), run)
    assert 0 < first < out.count()
    assert _table(out) == _table(_batch_flows(spark).select(*out.columns))
    bad = spark.read.parquet(os.path.join(run, "quarantine"))
    assert bad.count() + out.count() == _batch_messages(spark).count()


def test_archive_resumes_exactly_once(spark, scratch):
    staged = _split_into_files(spark, scratch, 2)
    inbox, run = os.path.join(scratch, "inbox"), os.path.join(scratch, "run")
    _publish(staged[0], inbox, "a")
    stream_jobs.archive_messages(spark, msg.replay_messages(spark, inbox), run)
    _publish(staged[1], inbox, "b")
    out = stream_jobs.archive_messages(spark, msg.replay_messages(spark, inbox), run)
    expected = msg.decode_text(_batch_messages(spark))
    assert out.count() == expected.count()
    assert _table(out.select(*expected.columns)) == _table(expected)
    assert out.where(F.col("key").isNull()).count() == _batch_messages(spark).where("key IS NULL").count()


def test_fanout_equals_batch(spark):
    streamed = stream_jobs.stream_port_fanout(spark, data_dir("sf0.01"))
    batch = flow_ops.port_fanout(_batch_flows(spark))
    assert _table(streamed) == _table(batch.select(*streamed.columns))


def test_fanout_counts_across_batches(spark, scratch):
    staged = _split_into_files(spark, scratch, by_arrival=True)
    inbox, run = os.path.join(scratch, "inbox"), os.path.join(scratch, "run")
    os.makedirs(run)
    for k, s in enumerate(staged):
        _publish(s, inbox, f"p{k}")
    flows = msg.valid_flows(msg.parse_flow_messages(msg.replay_messages(spark, inbox, max_files_per_trigger=1)))
    ports = stream_jobs.fanout_stream(flows)
    msg.start_file_sink(ports, run + "/ports", run + "/ck", available_now=True).awaitTermination()
    assert len(os.listdir(run + "/ck/commits")) >= 2 * 3  # with a checksum each
    published = spark.read.parquet(run + "/ports")
    assert published.count() == published.distinct().count()
    got = stream_jobs.fanout_counts(published)
    assert _table(got) == _table(flow_ops.port_fanout(_batch_flows(spark)).select(*got.columns))


def test_syn_sources_count_once_across_batches(spark, scratch):
    # Made-up flood: two sources come again in the second batch.
    inbox, run = os.path.join(scratch, "inbox"), os.path.join(scratch, "run")
    for sources in (["a", "b", None], ["b", "a", "c", "c"]):
        flows = [json.dumps({"src_ip": ip, "dst_ip": "t", "timestamp": 60, "protocol": 6, "tcp_flags": 2, "packet_count": 2}) for ip in sources]
        rows = [(None, bytearray(f.encode()), "flows", 0, i, None, 0) for i, f in enumerate(flows)]
        spark.createDataFrame(rows, msg.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        decoded = msg.valid_flows(msg.parse_flow_messages(msg.replay_messages(spark, inbox)))
        msg.start_upsert_sink(stream_jobs.syn_rates_stream(decoded), run + "/syn", run + "/ck", available_now=True).awaitTermination()
    latest = msg.latest_rows(spark.read.parquet(run + "/syn"), ["dst_ip", "src_ip", "timestamp"])
    assert [tuple(r) for r in stream_jobs.syn_rates(latest).collect()] == [("t", 60, 7, 3, 14)]


def test_source_rates_equal_batch(spark):
    streamed = stream_jobs.stream_source_rates(spark, data_dir("sf0.01"))
    f = _batch_flows(spark).where("src_ip IS NOT NULL AND timestamp IS NOT NULL")
    start = F.timestamp_seconds(F.floor(F.col("timestamp") / 60) * 60)
    batch = f.groupBy("src_ip", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("byte_count"), F.lit(0)).cast("long").alias("bytes")
    )
    assert _table(streamed) == _table(batch.select(*streamed.columns))


def _send(spark, inbox, first_offset, flows):
    """Made-up messages of flows (source, second, bytes), added to the folder that is replayed."""
    rows = [
        (None, bytearray(json.dumps({"src_ip": ip, "timestamp": at, "byte_count": size}).encode()), "flows", 0, first_offset + i, None, 0)
        for i, (ip, at, size) in enumerate(flows)
    ]
    spark.createDataFrame(rows, msg.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_windows_are_published_once_and_only_when_final(spark, scratch):
    inbox, run, day = os.path.join(scratch, "inbox"), os.path.join(scratch, "run"), 24 * 3600
    published = lambda ended: sorted(
        (r.src_ip, int(r.window_start.replace(tzinfo=timezone.utc).timestamp()), r.flows, r.bytes)
        for r in stream_jobs.publish_source_rates(spark, msg.replay_messages(spark, inbox), run, ended).collect()
    )
    _send(spark, inbox, 0, [("a", 600, 5), ("a", 659, None), ("a", 660, 1), (None, 600, 1), ("b", None, 1)])
    assert published(False) == []
    # A day after the end of the first window, it is final; the next one isn't.
    _send(spark, inbox, 5, [("a", 601, 7), ("b", 660 + day, 2)])
    assert published(False) == [("a", 600, 3, 12)]
    # A restart without new messages repeats nothing.
    assert published(False) == [("a", 600, 3, 12)]
    _send(spark, inbox, 7, [("a", 661, 3)])
    everything = [("a", 600, 3, 12), ("a", 660, 2, 4), ("b", 660 + day, 1, 2)]
    assert published(True) == everything
    assert published(True) == everything


def test_delivery_over_a_restart(spark, scratch):
    # Made-up messages: offsets 12 and 13 are skipped, 15 is a tombstone and 16 holds no flow.
    flow = lambda at: bytearray(json.dumps({"timestamp": at}).encode())
    rows = [(b"k", flow(5), 10), (None, flow(9), 11), (b"k", flow(7), 14), (b"k", None, 15), (None, bytearray(b"broken"), 16)]
    inbox, run = os.path.join(scratch, "inbox"), os.path.join(scratch, "run")

    def deliver(part, partition=0):
        sent = [(k and bytearray(k), v, "flows", partition, o, None, 0) for k, v, o in part]
        spark.createDataFrame(sent, msg.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)

    def report():
        query = stream_jobs.start_delivery_check(msg.replay_messages(spark, inbox), run, interval="1 second")
        query.processAllAvailable()
        query.stop()
        return sorted(tuple(r) for r in stream_jobs.delivery_report(spark, run).collect())

    deliver(rows[2:4])
    assert report() == [("flows", 0, 2, 14, 15, 0, 0, 1, 0, 7)]
    deliver(rows[:2])
    deliver(rows[4:])
    deliver([(b"k", bytearray(b" "), 3)], partition=1)
    everything = [("flows", 0, 5, 10, 16, 2, 2, 1, 1, 9), ("flows", 1, 1, 3, 3, 0, 0, 0, 1, None)]
    assert report() == everything
    assert report() == everything


def test_delivery_equals_batch(spark):
    streamed = stream_jobs.topic_delivery_job(spark, data_dir("sf0.01"))
    parsed = msg.parse_flow_messages(_batch_messages(spark))
    assert streamed.agg(F.sum("messages"), F.sum("null_values") + F.sum("invalid"), F.max("newest_flow")).first()[:] == (
        parsed.agg(F.count("*"), F.count_if(~F.col("_valid")), F.max("timestamp")).first()[:]
    )
    assert streamed.where("messages + missing <> last_offset - first_offset + 1").count() == 0


def test_scoring_equals_batch(spark):
    d = data_dir("sf0.01")
    streamed = stream_jobs.stream_ddos_scoring(spark, d)
    model = clf.train_naive_bayes(clf.split_part(samples(spark, d), "train"))
    feats = flow_ops.host_second_features(_batch_flows(spark))
    batch = clf.score(model, feats.withColumn("features", F.array(*[f"f{i}" for i in range(1, 10)])))
    assert _table(streamed) == _table(batch.select("src_ip", "timestamp", "prediction"))


def test_syn_rates_equal_batch(spark):
    streamed = stream_jobs.stream_syn_flow_rates(spark, data_dir("sf0.01"))
    batch = flow_ops.syn_flow_rates(_batch_flows(spark))
    assert streamed.count() > 0
    assert _table(streamed) == _table(batch.select(*streamed.columns))


def test_folder_of_part_files_equals_single_file(spark, scratch):
    single = data_dir("sf0.001")
    _batch_messages(spark, "sf0.001").repartition(3).write.parquet(os.path.join(scratch, "flow_messages.parquet"))
    for job in (stream_jobs.message_stream_archive_job, stream_jobs.stream_flow_decode, stream_jobs.stream_port_fanout):
        found = job(spark, scratch)
        assert found.count() > 0
        assert _table(found) == _table(job(spark, single))
