"""Message-stream sources, decoding and sinks.

The flow topic is read with Structured Streaming.  In production the source
is Kafka (``kafka_messages``); a table of messages with the same schema --
an export of the topic -- can be replayed as a stream (``replay_messages``)
with identical downstream code.  Every query records its progress in a
checkpoint folder, so a stopped job resumes where it left off, and sinks
are written so that re-running a micro-batch after a failure replaces its
output instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from synscope.schemas import FLOW_COLUMNS
from synscope.sources.json_lines import flow_of_line

# Schema of a message as the Kafka source delivers it.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)

DEFAULT_INTERVAL = "10 seconds"


def kafka_messages(
    spark: SparkSession,
    brokers: str | list[str],
    topics: str | list[str],
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` on ``brokers`` (needs the Kafka connector on the classpath).

    A first start reads the topic from its first offset (pass ``'latest'``
    to skip what is already there); afterwards the checkpoint decides where
    each restart resumes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers if isinstance(brokers, str) else ",".join(brokers))
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replay_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a Parquet table of exported messages as a stream.

    ``path`` is one file or a folder of part files; files that are added to a
    folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from folders and patterns only; as a pattern, a single file works too.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def decode_text(messages: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 to text (null stays null); nothing parsed."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def parse_flow_messages(messages: DataFrame) -> DataFrame:
    """Messages with their flow fields and a ``_valid`` flag.

    A message is valid when its value is present and, as UTF-8 text, is a
    valid flow line (one JSON object with correctly typed flow fields).
    Output: ``partition``, ``offset``, ``msg_time``, the raw ``value`` text,
    ``_valid`` and the 18 flow fields (null for invalid messages).
    """
    text = F.col("value").cast("string")
    parsed = messages.select("*", F.explode(F.array(flow_of_line(text))).alias("_flow"))
    valid = F.coalesce("_flow.valid", F.lit(False))
    return parsed.select(
        "partition",
        "offset",
        F.col("timestamp").alias("msg_time"),
        text.alias("value"),
        valid.alias("_valid"),
        *[F.when(valid, F.col("_flow")[c]).alias(c) for c in FLOW_COLUMNS],
    )


def valid_flows(parsed: DataFrame) -> DataFrame:
    return parsed.where("_valid").select("partition", "offset", "msg_time", *FLOW_COLUMNS)


def event_time() -> Column:
    """The flow's own second as a timestamp, null where no such instant exists."""
    # Microseconds in 64 bits bound the instants that exist.
    return F.timestamp_seconds(F.when(F.col("timestamp").between(-(10**12), 10**12), F.col("timestamp")))


def with_event_time(flows: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Add ``event_time`` (the flow's own second) and a watermark ``lateness`` behind it.

    State for keys older than the watermark is dropped, which bounds the
    memory of every aggregation over the stream.
    """
    return flows.withColumn("event_time", event_time()).withWatermark("event_time", lateness)


# --------------------------------------------------------- end of a replay

# Later than any event time that a flow can have, by more than any lateness.
END_OF_TIME = 2 * 10**12


def end_marks(spark: SparkSession, path: str) -> DataFrame:
    """A stream that is silent until :func:`mark_end` is called for ``path``.

    Joined to the events by ``unionByName`` before their watermark is set, its
    one row moves the watermark past every window.
    """
    spark.createDataFrame([], "event_time timestamp").write.mode("append").parquet(path)
    return spark.readStream.schema("event_time timestamp").parquet(path)


def mark_end(spark: SparkSession, path: str) -> None:
    """Declare that the replay has ended, so that all its open windows become final."""
    spark.range(1).select(F.timestamp_seconds(F.lit(END_OF_TIME)).alias("event_time")).write.mode("append").parquet(path)


# ------------------------------------------------------------------- sinks

def trigger_options(available_now: bool = False, interval: str = DEFAULT_INTERVAL) -> dict:
    """``availableNow`` drains what is there and stops; otherwise fixed-interval batches."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def start_file_sink(
    stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False, interval: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append every record to a Parquet table; the file sink commits each batch once."""
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def batch_dir(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_dir(sink_dir, batch_id))


def start_batch_sink(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def start_upsert_sink(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run an aggregation in update mode, keeping every batch's changed rows.

    Each batch lands in ``batch_id=<n>``; :func:`latest_rows` turns the
    folder into the current table (the newest version of every key).
    """
    return start_batch_sink(
        stream,
        lambda df, bid: write_batch(df, sink_dir, bid),
        checkpoint_dir,
        output_mode="update",
        available_now=available_now,
        interval=interval,
    )


def read_batches(spark: SparkSession, sink_dir: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``sink_dir`` (with ``batch_id``)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", sink_dir).parquet(f"{sink_dir.rstrip('/')}/batch_id=*")


def latest_rows(batches: DataFrame, key: list[str]) -> DataFrame:
    """Newest version of each key across update batches (one aggregation, no sort)."""
    rest = [c for c in batches.columns if c not in key and c != "batch_id"]
    best = batches.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])
