"""Reports over the flow-record table.

Each report reads ``flow_records`` from a data folder.  Reference SQL for
reports whose result can be stated exactly sits beside them; the tests run
it on DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synscope.operators import flows as ops
from synscope.operators.merge import merge_flows
from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload
from synscope.sources.tables import describe_table, read_table


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


# ---------------------------------------------------------------- fan-out

PORT_FANOUT_SQL = """
SELECT count(DISTINCT dst_port) AS cnt, src_ip, dst_ip, timestamp
FROM flow_records
GROUP BY src_ip, dst_ip, timestamp
"""


def port_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destination ports per source, target and second (port-scan signal)."""
    return ops.port_fanout(_flows(spark, data_dir))


PORT_FANOUT_SORTED_SQL = """
SELECT count(DISTINCT dst_port) AS cnt, src_ip, dst_ip, timestamp
FROM flow_records
GROUP BY src_ip, dst_ip, timestamp
ORDER BY timestamp ASC NULLS FIRST, cnt DESC, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST
"""


def port_fanout_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-out rows by second ascending, count descending, then addresses."""
    return ops.sort_port_fanout(ops.port_fanout(_flows(spark, data_dir)))


# ------------------------------------------------------------ projections

FLOW_PROJECTION_SQL = "SELECT byte_count, dst_ip, dst_port FROM flow_records"


def flow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """byte_count, dst_ip and dst_port of every flow record."""
    return ops.flow_projection(_flows(spark, data_dir))


FLOW_PREVIEW_SQL = """
SELECT byte_count, dst_ip, dst_port FROM flow_records
ORDER BY timestamp ASC NULLS FIRST, src_ip ASC NULLS FIRST, src_port ASC NULLS FIRST,
         dst_ip ASC NULLS FIRST, dst_port ASC NULLS FIRST, byte_count ASC NULLS FIRST
LIMIT 10
"""


def flow_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-row preview in a fixed order (a distributed top-k)."""
    return ops.flow_preview(_flows(spark, data_dir))


FLOW_SCHEMA_DESCRIBE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name AS col_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'flow_records'
ORDER BY ordinal_position
"""


def flow_schema_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the flow table in table order."""
    return describe_table(spark, _flows(spark, data_dir))


# ------------------------------------------------------------ flood signals

SYN_FLOW_RATES_SQL = """
SELECT dst_ip, timestamp, count(*) AS syn_flows, count(DISTINCT src_ip) AS sources,
       CAST(coalesce(sum(packet_count), 0) AS BIGINT) AS packets
FROM flow_records
WHERE protocol = 6 AND tcp_flags = 2 AND dst_ip IS NOT NULL AND timestamp IS NOT NULL
GROUP BY dst_ip, timestamp
"""


def syn_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SYN-only flows, distinct sources and packets per target and second."""
    return ops.syn_flow_rates(_flows(spark, data_dir))


HOST_SECOND_FEATURES_SQL = """
SELECT src_ip, timestamp,
       CAST(coalesce(sum(duration), 0) AS DOUBLE) AS f1,
       CAST(count(*) FILTER (WHERE protocol IS NOT NULL AND protocol <> 6) AS DOUBLE) AS f2,
       CAST(count(DISTINCT protocol) AS DOUBLE) AS f3,
       CAST(count(DISTINCT dst_ip) AS DOUBLE) AS f4,
       CAST(count(DISTINCT dst_port) AS DOUBLE) AS f5,
       CAST(count(DISTINCT src_port) AS DOUBLE) AS f6,
       CAST(count(*) AS DOUBLE) AS f7,
       CAST(coalesce(sum(packet_count), 0) AS DOUBLE) AS f8,
       CAST(coalesce(sum(byte_count), 0) AS DOUBLE) AS f9
FROM flow_records
WHERE src_ip IS NOT NULL AND timestamp IS NOT NULL
GROUP BY src_ip, timestamp
"""


def host_second_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine per-source, per-second features the classifiers take."""
    return ops.host_second_features(_flows(spark, data_dir))


# --------------------------------------------------------------- quality

FLOW_EXACT_DEDUP_SQL = """
SELECT timestamp, time, src_ip, src_port, dst_ip, dst_port, protocol, tcp_flags, packet_count,
       byte_count, duration, src_mac, dst_mac, eth_type, vlantag, direction, datapath, used,
       count(*) AS copies
FROM flow_records
GROUP BY ALL
"""


def flow_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct flow row, with the number of copies seen."""
    return ops.exact_dedup(_flows(spark, data_dir))


FLOW_TIME_CONSISTENCY_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE time IS NULL) AS time_null,
       count(*) FILTER (WHERE timestamp IS NULL) AS timestamp_null,
       count(*) FILTER (WHERE time IS NOT NULL AND timestamp IS NOT NULL AND time <> concat_ws(', ',
           year(make_timestamp(timestamp * 1000000)), month(make_timestamp(timestamp * 1000000)),
           day(make_timestamp(timestamp * 1000000)), hour(make_timestamp(timestamp * 1000000)),
           minute(make_timestamp(timestamp * 1000000)), second(make_timestamp(timestamp * 1000000)))) AS mismatched
FROM flow_records
"""


def flow_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose time text disagrees with the epoch timestamp.

    The mismatched rows themselves are written as a side table
    (``mismatched/``) in the run folder for inspection.
    """
    flows = _flows(spark, data_dir)
    run = new_run_dir(spark, "flow_time_consistency")
    ops.time_mismatches(flows).write.mode("overwrite").parquet(f"{run}/mismatched")
    return ops.time_consistency(flows)


# ---------------------------------------------------------- approximations

def approx_port_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct destination ports per source and UTC hour."""
    return ops.approx_port_fanout(_flows(spark, data_dir))


APPROX_TOP_TALKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, src_ip ASC) AS INTEGER) AS rank, src_ip, bytes
FROM (SELECT src_ip, CAST(coalesce(sum(byte_count), 0) AS BIGINT) AS bytes
      FROM flow_records WHERE src_ip IS NOT NULL GROUP BY src_ip)
ORDER BY bytes DESC, src_ip ASC
LIMIT 10
"""


def approx_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sources by bytes sent (totals computed exactly)."""
    return ops.top_talkers(_flows(spark, data_dir), 10)


def approx_byte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of byte_count per protocol."""
    return ops.byte_quantiles(_flows(spark, data_dir))


# ------------------------------------------------------------ host graph

HOST_GRAPH_BUILD_SQL = """
SELECT src_ip, dst_ip, count(*) AS flows, CAST(coalesce(sum(byte_count), 0) AS BIGINT) AS bytes
FROM flow_records
WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
GROUP BY src_ip, dst_ip
"""


def host_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host graph edges with flow and byte totals; the vertex list is written beside them."""
    run = new_run_dir(spark, "host_graph_build")
    edges = write_and_reload(spark, ops.host_graph_edges(_flows(spark, data_dir)), f"{run}/edges")
    ops.host_graph_vertices(edges).write.mode("overwrite").parquet(f"{run}/vertices")
    return edges


# The merge keeps, per key, the largest row by packets, bytes and used, then by
# the remaining columns in table order (nulls lowest), which makes ties exact.
FLOW_DEDUP_UPSERT_SQL = """
SELECT timestamp, time, src_ip, src_port, dst_ip, dst_port, protocol, tcp_flags, packet_count, byte_count,
       duration, src_mac, dst_mac, eth_type, vlantag, direction, datapath, used
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY timestamp, src_ip, src_port, dst_ip, dst_port, protocol
    ORDER BY packet_count DESC NULLS LAST, byte_count DESC NULLS LAST, used DESC NULLS LAST,
             time DESC NULLS LAST, tcp_flags DESC NULLS LAST, duration DESC NULLS LAST, src_mac DESC NULLS LAST,
             dst_mac DESC NULLS LAST, eth_type DESC NULLS LAST, vlantag DESC NULLS LAST,
             direction DESC NULLS LAST, datapath DESC NULLS LAST) AS rn
  FROM flow_records)
WHERE rn = 1
"""


def flow_dedup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all flow records into an empty keyed table: one current row per flow key."""
    run = new_run_dir(spark, "flow_dedup_upsert")
    return merge_flows(spark, f"{run}/flows", _flows(spark, data_dir))

