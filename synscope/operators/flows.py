"""Operators over flow records.

All are aggregations or projections expressed with built-in functions, so
they run as whole-stage generated code with partial (map-side) aggregation
before each shuffle.  Flow tables are heavily skewed -- one victim address
can receive a tenth of all rows -- and partial aggregation collapses a hot
key to one row per task before it is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synscope.schemas import FLOW_COLUMNS


def port_fanout(flows: DataFrame) -> DataFrame:
    """Distinct destination ports per (src_ip, dst_ip, timestamp).

    One row per group -- null keys form their own groups -- with ``cnt`` the
    number of distinct non-null ``dst_port`` values (0 when all are null).
    A port-scan signal: a source touching many ports of one target in one
    second.

    Planned as two hash aggregations: the first de-duplicates
    (key, port) pairs with partial aggregation, the second counts per key.
    """
    return flows.groupBy("src_ip", "dst_ip", "timestamp").agg(
        F.count_distinct("dst_port").alias("cnt")
    ).select("cnt", "src_ip", "dst_ip", "timestamp")


def sort_port_fanout(fanout: DataFrame) -> DataFrame:
    """Order fan-out rows by second ascending, then count descending.

    Ties break on ``src_ip`` then ``dst_ip`` so the order is total; nulls come
    first in each ascending key.  A range-partitioned global sort.
    """
    return fanout.orderBy(
        F.col("timestamp").asc_nulls_first(),
        F.col("cnt").desc(),
        F.col("src_ip").asc_nulls_first(),
        F.col("dst_ip").asc_nulls_first(),
    )


def flow_projection(flows: DataFrame) -> DataFrame:
    """byte_count, dst_ip and dst_port of every flow (pruned at the scan)."""
    return flows.select("byte_count", "dst_ip", "dst_port")


PREVIEW_ORDER = ["timestamp", "src_ip", "src_port", "dst_ip", "dst_port", "byte_count"]


def flow_preview(flows: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` flows in a fixed order, projected to three columns.

    A sort followed by a limit plans as a distributed top-k
    (``TakeOrderedAndProject``): each task keeps its best ``n`` rows and
    only those reach the final merge.
    """
    order = PREVIEW_ORDER if order_by is None else order_by
    return (
        flows.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .limit(n)
        .select("byte_count", "dst_ip", "dst_port")
    )


def syn_flow_rates(flows: DataFrame) -> DataFrame:
    """SYN-only TCP flows per (dst_ip, timestamp): count, distinct sources, packets.

    A flood signal: many half-open connection attempts at one target in one
    second.  Only TCP rows with flags exactly SYN (2) count.
    """
    syn = flows.where(
        (F.col("protocol") == 6)
        & (F.col("tcp_flags") == 2)
        & F.col("dst_ip").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return syn.groupBy("dst_ip", "timestamp").agg(
        F.count(F.lit(1)).alias("syn_flows"),
        F.count_distinct("src_ip").alias("sources"),
        F.coalesce(F.sum("packet_count"), F.lit(0)).cast("long").alias("packets"),
    )


def _zero_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def host_second_features(flows: DataFrame) -> DataFrame:
    """The nine per-source, per-second traffic features the classifiers use.

    One row per (src_ip, timestamp) over rows with both non-null:
    f1 sum of duration; f2 rows with a non-null protocol other than TCP;
    f3 distinct protocols; f4 distinct targets; f5 distinct target ports;
    f6 distinct source ports; f7 rows; f8 packets; f9 bytes.  All doubles.
    """
    keyed = flows.where(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
    # Several distinct aggregates would shuffle each flow once per counted column,
    # so the values that a source used in a second are gathered in sets here too.
    # Few flows share a source and second: sets built before the shuffle would merge
    # little and fill a task's memory, so the flows are brought together first.
    together = keyed.repartition("src_ip", "timestamp")
    return together.groupBy("src_ip", "timestamp").agg(*feature_aggregates(streaming=True))


def _distinct(c: str, streaming: bool) -> Column:
    # Streaming aggregations cannot run distinct aggregates; a per-key set of
    # values (bounded by the value domain, e.g. 65536 ports) gives the same count.
    return F.size(F.collect_set(c)) if streaming else F.count_distinct(c)


def feature_aggregates(streaming: bool = False) -> list[Column]:
    """Aggregate expressions f1..f9 shared by the batch and streaming jobs."""
    return [
        _zero_sum("duration").alias("f1"),
        F.count_if(F.col("protocol").isNotNull() & (F.col("protocol") != 6)).cast("double").alias("f2"),
        _distinct("protocol", streaming).cast("double").alias("f3"),
        _distinct("dst_ip", streaming).cast("double").alias("f4"),
        _distinct("dst_port", streaming).cast("double").alias("f5"),
        _distinct("src_port", streaming).cast("double").alias("f6"),
        F.count(F.lit(1)).cast("double").alias("f7"),
        _zero_sum("packet_count").alias("f8"),
        _zero_sum("byte_count").alias("f9"),
    ]


# Fewer copies of a record than this burden no task, however small the table is.
CROWD = 1000


def exact_dedup(flows: DataFrame) -> DataFrame:
    """Distinct flow rows over all 18 fields with ``copies`` = input rows equal to each.

    Nulls compare equal.  Repeated exports collapse to one row; the sum of
    copies equals the input row count.

    Few flows have copies, so combining them before the shuffle would only fill
    each task's memory with distinct rows.  They are shuffled as they are, and
    equal rows are counted next to each other in sorted order.  Records so
    common that their copies would crowd one task are combined first.
    """
    place, crowded = _crowded_places(flows)
    if not crowded:
        return _count_sorted_copies(flows)
    common = place.isin(crowded)
    combined = flows.where(common).groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return _count_sorted_copies(flows.where(~common)).unionByName(combined)


def _count_sorted_copies(flows: DataFrame) -> DataFrame:
    equal = Window.partitionBy(*FLOW_COLUMNS).orderBy("timestamp")
    every = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = flows.select(*FLOW_COLUMNS, F.count(F.lit(1)).over(every).alias("copies"), F.row_number().over(equal).alias("_copy"))
    return numbered.where("_copy = 1").drop("_copy")


def _crowded_places(flows: DataFrame) -> tuple[Column, list[int]]:
    """A hash that equal rows share, and its values that very common records may have.

    Such a value has over a tenth of the rows that a task gets on average after
    a shuffle, and at least ``CROWD``.  Three number columns tell records apart
    well enough for this.
    """
    tasks = int(flows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.pmod(F.xxhash64("timestamp", "src_port", "byte_count"), F.lit(100 * tasks))
    sizes = flows.groupBy(place.alias("place")).count()
    # The window runs over one row per value of the hash.
    shares = sizes.select("*", (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))
    crowded = shares.where((F.col("share") * 10 * tasks > 1) & (F.col("count") >= CROWD))
    return place, [r["place"] for r in crowded.collect()]


def utc_date(ts: Column) -> Column:
    """The UTC day of an epoch second, whatever the session's time zone; null outside the years 1 to 9999."""
    days = F.floor(ts / 86400)
    return F.when(days.between(-719162, 2932896), F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))


def expected_time_text(ts: Column) -> Column:
    """The collector's ``time`` text for an epoch second: unpadded UTC
    ``Y, M, D, H, m, s`` joined by comma and space."""
    day, second = utc_date(ts), F.pmod(ts, F.lit(86400))
    parts = [F.year(day), F.month(day), F.dayofmonth(day), F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.when(day.isNotNull(), F.concat_ws(", ", *[p.cast("string") for p in parts]))


def time_mismatches(flows: DataFrame) -> DataFrame:
    """Flows whose ``time`` text disagrees with their epoch ``timestamp``."""
    return flows.where(
        F.col("time").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("time") != expected_time_text(F.col("timestamp")))
    ).withColumn("expected_time", expected_time_text(F.col("timestamp")))


def time_consistency(flows: DataFrame) -> DataFrame:
    """One row of counts: total, null time, null timestamp, mismatched text."""
    both = F.col("time").isNotNull() & F.col("timestamp").isNotNull()
    return flows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("time").isNull()).alias("time_null"),
        F.count_if(F.col("timestamp").isNull()).alias("timestamp_null"),
        F.count_if(both & (F.col("time") != expected_time_text(F.col("timestamp")))).alias("mismatched"),
    )


def approx_port_fanout(flows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct destination ports per (src_ip, UTC hour).

    HyperLogLog sketches merge in the partial aggregation, so a source
    sweeping thousands of ports never ships its port list through the shuffle:
    each task sends one sketch per key.  A sketch of few ports takes a few
    bytes, which matters because most sources use few ports in an hour.
    ``rsd`` is the target relative standard deviation.
    """
    precision = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    keyed = flows.where(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull())
    hour = (F.floor(F.col("timestamp") / 3600) * 3600).cast("long")
    return keyed.groupBy("src_ip", hour.alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("dst_port", precision)).cast("long").alias("ports")
    )


def top_talkers(flows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` source addresses sending the most bytes, ranked from 1.

    Byte totals are exact: a sum per source is one partially aggregated
    shuffle, and the sort-with-limit keeps only ``n`` rows per task.
    Ties break by ``src_ip`` ascending.
    """
    totals = (
        flows.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(F.coalesce(F.sum("byte_count"), F.lit(0)).cast("long").alias("bytes"))
    )
    top = totals.orderBy(F.col("bytes").desc(), F.col("src_ip").asc()).limit(n)
    w = Window.orderBy(F.col("bytes").desc(), F.col("src_ip").asc())
    # The window runs over the n rows left after the limit.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "src_ip", "bytes")


def byte_quantiles(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of byte_count per protocol.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    protocol holding most of the rows is summarised without collecting its
    values; rank error is at most ``rows / accuracy``.  ``rows`` is exact.
    """
    valid = flows.where(F.col("protocol").isNotNull() & F.col("byte_count").isNotNull())
    q = F.percentile_approx("byte_count", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("protocol").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "protocol",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def host_graph_edges(flows: DataFrame) -> DataFrame:
    """Host communication graph: one edge per (src_ip, dst_ip) with flow and byte totals."""
    pairs = flows.where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull())
    return pairs.groupBy("src_ip", "dst_ip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.sum("byte_count"), F.lit(0)).cast("long").alias("bytes"),
    )


def host_graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct addresses appearing on either end of a host-graph edge."""
    ends = edges.select(F.explode(F.array("src_ip", "dst_ip")).alias("ip"))
    return ends.distinct()
