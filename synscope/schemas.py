"""Declared schemas of the flow data model.

Declaring schemas up front skips the inference pass over the input that
``spark.read.json`` would otherwise run, and keeps column types stable across
files and batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen fields of an exported flow record, in table order, with their
# Spark types (integers are 64-bit: ``used`` exceeds 32 bits).
FLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.LongType()),
    ("time", T.StringType()),
    ("src_ip", T.StringType()),
    ("src_port", T.LongType()),
    ("dst_ip", T.StringType()),
    ("dst_port", T.LongType()),
    ("protocol", T.LongType()),
    ("tcp_flags", T.LongType()),
    ("packet_count", T.LongType()),
    ("byte_count", T.LongType()),
    ("duration", T.LongType()),
    ("src_mac", T.StringType()),
    ("dst_mac", T.StringType()),
    ("eth_type", T.LongType()),
    ("vlantag", T.LongType()),
    ("direction", T.LongType()),
    ("datapath", T.LongType()),
    ("used", T.LongType()),
]

FLOW_COLUMNS: list[str] = [name for name, _ in FLOW_FIELDS]

FLOW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLOW_FIELDS])

CORRUPT_COLUMN = "_corrupt_record"

# Flow schema plus the column that receives the raw text of malformed lines.
FLOW_SCHEMA_WITH_CORRUPT = T.StructType(
    FLOW_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Key of a flow: the five-tuple and its start second.
FLOW_KEY: list[str] = ["timestamp", "src_ip", "src_port", "dst_ip", "dst_port", "protocol"]

# Number of features per labelled sample: duration sum, non-TCP flows,
# distinct protocols, distinct targets, distinct target ports, distinct
# source ports, flows, packets, bytes (per source and second).
NUM_FEATURES = 9

FEATURE_COLUMNS: list[str] = [f"f{i}" for i in range(1, NUM_FEATURES + 1)]

SCORED_COLUMNS: list[str] = ["file_name", "line_no", "label", "prediction"]
