"""Streaming jobs over the flow message stream.

Each job is a Structured Streaming query with a checkpoint.  Given a data
folder, the exported ``flow_messages`` table is replayed as the stream and
drained (``availableNow``); the job then returns its sink table, the final
result over everything the stream delivered.  Pointed at Kafka instead
(:func:`synscope.streaming.messages.kafka_messages`) the same queries run
continuously in 10-second micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from synscope.operators import classify as clf
from synscope.operators import flows as flow_ops
from synscope.operators.merge import committed_snapshots, snapshot_path
from synscope.plans.detection_jobs import samples
from synscope.schemas import FEATURE_COLUMNS, FLOW_COLUMNS
from synscope.session import new_run_dir
from synscope.sources.json_lines import flow_of_line
from synscope.sources.tables import table_path
from synscope.streaming import messages as msg

LATENESS = "24 hours"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.replay_messages(spark, table_path(data_dir, "flow_messages"))


def _ensure_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    _ensure_dir(spark, sink)
    return spark.read.schema(f"{schema}, batch_id int").parquet(sink)


# ---------------------------------------------------------------- archive

def archive_messages(spark: SparkSession, messages: DataFrame, run: str, available_now: bool = True) -> DataFrame:
    """Decode key and value as text and append every message to ``<run>/messages``.

    Progress is recorded in ``<run>/checkpoint``; restarting on it resumes
    after the last committed batch, so each message lands exactly once.
    """
    q = msg.start_file_sink(msg.decode_text(messages), f"{run}/messages", f"{run}/checkpoint", available_now)
    q.awaitTermination()
    return spark.read.parquet(f"{run}/messages")


def message_stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "message_stream_archive_job")
    return archive_messages(spark, _messages(spark, data_dir), run)


# ----------------------------------------------------------------- decode

DECODED_SCHEMA = "partition int, offset long, msg_time timestamp, " + ", ".join(
    f"{c} {'string' if c in ('time', 'src_ip', 'dst_ip', 'src_mac', 'dst_mac') else 'bigint'}" for c in FLOW_COLUMNS
)
QUARANTINE_SCHEMA = "partition int, offset long, msg_time timestamp, value string"


def decode_stream(spark: SparkSession, messages: DataFrame, run: str, available_now: bool = True) -> DataFrame:
    """Parse flow records out of messages; invalid ones go to ``<run>/quarantine``.

    Each micro-batch is parsed once (persisted while both outputs are
    written) and its outputs replace any earlier attempt of the same batch.
    """
    valid_dir, bad_dir = f"{run}/flows", f"{run}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            msg.write_batch(msg.valid_flows(parsed), valid_dir, batch_id)
            bad = parsed.where(~F.col("_valid")).select("partition", "offset", "msg_time", "value")
            msg.write_batch(bad, bad_dir, batch_id)
        finally:
            parsed.unpersist()

    q = msg.start_batch_sink(msg.parse_flow_messages(messages), handle, f"{run}/checkpoint", available_now=available_now)
    q.awaitTermination()
    return _batches(spark, valid_dir, DECODED_SCHEMA).drop("batch_id")


def stream_flow_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_flow_decode")
    return decode_stream(spark, _messages(spark, data_dir), run)


# -------------------------------------------------------------- fan-out

FANOUT_SCHEMA = "src_ip string, dst_ip string, timestamp bigint, dst_port bigint"


def fanout_stream(flows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each destination port per (src_ip, dst_ip, second) once, when it first appears.

    The state has a small row per port, so a scan of many ports stays spread
    out; :func:`fanout_counts` counts what the sink holds.
    """
    timed = msg.with_event_time(flows, lateness).select("src_ip", "dst_ip", "timestamp", "dst_port", "event_time")
    return timed.dropDuplicates(["src_ip", "dst_ip", "timestamp", "dst_port", "event_time"]).drop("event_time")


def fanout_counts(ports: DataFrame) -> DataFrame:
    return ports.groupBy("src_ip", "dst_ip", "timestamp").agg(F.count("dst_port").alias("cnt"))


def stream_port_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_port_fanout")
    flows = msg.valid_flows(msg.parse_flow_messages(_messages(spark, data_dir)))
    msg.start_file_sink(fanout_stream(flows), f"{run}/ports", f"{run}/checkpoint", available_now=True).awaitTermination()
    _ensure_dir(spark, f"{run}/ports")
    return fanout_counts(spark.read.schema(FANOUT_SCHEMA).parquet(f"{run}/ports")).select("cnt", "src_ip", "dst_ip", "timestamp")


# ----------------------------------------------------------- source rates

def source_rates_stream(flows: DataFrame, marks: DataFrame, window: str = "1 minute", lateness: str = LATENESS) -> DataFrame:
    """Flows and bytes per source in tumbling event-time windows, for an append sink.

    A window comes out once, when the watermark has passed its end. ``marks``
    (:func:`synscope.streaming.messages.end_marks`) moves it past the last
    window when a replay has ended.
    """
    events = flows.where(F.col("src_ip").isNotNull()).select("src_ip", "byte_count", msg.event_time().alias("event_time"))
    timed = events.unionByName(marks, allowMissingColumns=True).where("event_time IS NOT NULL").withWatermark("event_time", lateness)
    agg = timed.groupBy("src_ip", F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.sum("byte_count"), F.lit(0)).cast("long").alias("bytes"),
    )
    # The mark's own window never becomes final, so there is nothing to filter out.
    return agg.select("src_ip", F.col("w.start").alias("window_start"), "flows", "bytes")


def publish_source_rates(spark: SparkSession, messages: DataFrame, run: str, ended: bool) -> DataFrame:
    """Work off the messages that are there and return all windows published so far.

    Each window is appended to ``<run>/rates`` once, when it is final; progress
    is kept in ``<run>/checkpoint``, so a later call goes on where this one
    stopped. With ``ended`` no more messages follow, and the windows that are
    still open are published too. Messages that come after that are too late.
    """
    flows = msg.valid_flows(msg.parse_flow_messages(messages))
    rates = source_rates_stream(flows, msg.end_marks(spark, f"{run}/marks"))
    for last in [False, True][: 1 + ended]:
        if last:
            msg.mark_end(spark, f"{run}/marks")
        msg.start_file_sink(rates, f"{run}/rates", f"{run}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(rates.schema).parquet(f"{run}/rates")


def stream_source_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per source and minute over the whole replayed stream."""
    return publish_source_rates(spark, _messages(spark, data_dir), new_run_dir(spark, "stream_source_rates"), ended=True)


# ---------------------------------------------------------------- scoring

SCORES_SCHEMA = "src_ip string, timestamp bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", prediction double"


def feature_stream(flows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The nine per-source, per-second features, updated per batch."""
    keyed = flows.where(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
    timed = msg.with_event_time(keyed, lateness)
    return timed.groupBy("src_ip", "timestamp", "event_time").agg(*flow_ops.feature_aggregates(streaming=True))


def score_stream(
    spark: SparkSession, features: DataFrame, model: clf.TrainedModel, run: str, available_now: bool = True
) -> DataFrame:
    """Score updated feature rows each batch; flagged seconds also go to ``<run>/alerts``."""
    scores_dir, alerts_dir = f"{run}/scores", f"{run}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.drop("event_time").withColumn("features", F.array(*FEATURE_COLUMNS))
        scored = clf.score(model, rows).drop("features").persist()
        try:
            msg.write_batch(scored, scores_dir, batch_id)
            msg.write_batch(scored.where(F.col("prediction") == 1.0), alerts_dir, batch_id)
        finally:
            scored.unpersist()

    q = msg.start_batch_sink(features, handle, f"{run}/checkpoint", output_mode="update", available_now=available_now)
    q.awaitTermination()
    return msg.latest_rows(_batches(spark, scores_dir, SCORES_SCHEMA), ["src_ip", "timestamp"])


def stream_ddos_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes attack predictions for every (source, second) of the stream."""
    run = new_run_dir(spark, "stream_ddos_scoring")
    model = clf.train_naive_bayes(clf.split_part(samples(spark, data_dir), "train"))
    model.save(f"{run}/model")
    flows = msg.valid_flows(msg.parse_flow_messages(_messages(spark, data_dir)))
    scores = score_stream(spark, feature_stream(flows), model, run)
    return scores.select("src_ip", "timestamp", "prediction")


# ------------------------------------------------------------ SYN floods

SYN_RATES_SCHEMA = "dst_ip string, src_ip string, timestamp bigint, event_time timestamp, syn_flows bigint, packets bigint"


def syn_rates_stream(flows: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """SYN-only TCP flows and packets per target, second and source, updated per batch.

    A flood from a million forged addresses has a million small rows of state
    rather than one row that holds them all.
    """
    syn = flows.where(
        (F.col("protocol") == 6) & (F.col("tcp_flags") == 2) & F.col("dst_ip").isNotNull() & F.col("timestamp").isNotNull()
    )
    timed = msg.with_event_time(syn, lateness)
    return timed.groupBy("dst_ip", "src_ip", "timestamp", "event_time").agg(
        F.count(F.lit(1)).alias("syn_flows"), F.coalesce(F.sum("packet_count"), F.lit(0)).cast("long").alias("packets")
    )


def syn_rates(by_source: DataFrame) -> DataFrame:
    """Flows, distinct sources and packets per target and second."""
    return by_source.groupBy("dst_ip", "timestamp").agg(
        F.sum("syn_flows").alias("syn_flows"), F.count("src_ip").alias("sources"), F.sum("packets").alias("packets")
    )


def stream_syn_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood signal on the stream: SYN-only flows and distinct sources per target and second."""
    run = new_run_dir(spark, "stream_syn_flow_rates")
    flows = msg.valid_flows(msg.parse_flow_messages(_messages(spark, data_dir)))
    q = msg.start_upsert_sink(syn_rates_stream(flows), f"{run}/syn", f"{run}/checkpoint", available_now=True)
    q.awaitTermination()
    return syn_rates(msg.latest_rows(_batches(spark, f"{run}/syn", SYN_RATES_SCHEMA), ["dst_ip", "src_ip", "timestamp"]))


# ------------------------------------------------------- topic delivery

DELIVERY_SCHEMA = "topic string, partition int, messages bigint, first_offset bigint, last_offset bigint, null_keys bigint, null_values bigint, invalid bigint, newest_flow bigint, batch bigint"


def partition_counts(messages: DataFrame) -> DataFrame:
    """Running counts per topic and partition; as state, one row for each partition."""
    parsed = messages.select("*", F.explode(F.array(flow_of_line(F.col("value").cast("string")))).alias("_flow"))
    valid = F.coalesce("_flow.valid", F.lit(False))
    return parsed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value").isNotNull() & ~valid).alias("invalid"),
        F.max(F.when(valid, F.col("_flow.timestamp"))).alias("newest_flow"),
    )


def start_delivery_check(messages: DataFrame, run: str, available_now: bool = False, interval: str = msg.DEFAULT_INTERVAL) -> StreamingQuery:
    """Keep the counts per partition up to date, by default in batches of ten seconds.

    Every batch writes the whole report, one row per partition, to one of two
    folders by turns. While one is being replaced, the other stays complete.
    """

    def handle(report: DataFrame, batch_id: int) -> None:
        folder = snapshot_path(f"{run}/report", batch_id % 2)
        report.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(folder)

    return msg.start_batch_sink(partition_counts(messages), handle, f"{run}/checkpoint", "complete", available_now, interval)


def delivery_report(spark: SparkSession, run: str) -> DataFrame:
    """The newest complete report, with the offsets between the first and the last that no message has."""
    folders = [snapshot_path(f"{run}/report", n) for n in committed_snapshots(spark, f"{run}/report")]
    reports = [spark.read.schema(DELIVERY_SCHEMA).parquet(folder) for folder in folders]
    newest = max(reports, key=lambda report: report.agg(F.max("batch")).first()[0] or 0, default=spark.createDataFrame([], DELIVERY_SCHEMA))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return newest.select("topic", "partition", "messages", "first_offset", "last_offset", missing.alias("missing"), "null_keys", "null_values", "invalid", "newest_flow")


def check_topic_delivery(spark: SparkSession, brokers: str, topics: str, run: str, starting_offsets: str = "latest") -> DataFrame:
    """Watch live topics until the query is stopped; the report can be read at any time.

    ``brokers`` and ``topics`` are separated by commas. A first start reads from
    the latest offset unless told otherwise; a restart with the same ``run``
    goes on where the last one stopped.
    """
    start_delivery_check(msg.kafka_messages(spark, brokers, topics, starting_offsets), run).awaitTermination()
    return delivery_report(spark, run)


def topic_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped offsets, empty and unreadable messages per partition of the replayed topic."""
    run = new_run_dir(spark, "topic_delivery_job")
    start_delivery_check(_messages(spark, data_dir), run, available_now=True).awaitTermination()
    return delivery_report(spark, run)
