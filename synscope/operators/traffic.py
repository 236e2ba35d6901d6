"""Operators that follow traffic over time: incidents, baselines, late exports, drift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from synscope.operators.components import connected_components
from synscope.operators.labels import recognised_tags
from synscope.schemas import FLOW_COLUMNS
from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload

HOUR = 3600
BASELINE_HOURS = 24
INCIDENT_GAP = 300
# Exports of one collector that a task goes through in order.
STRETCH = 1_000_000


def syn_only(flows: DataFrame) -> DataFrame:
    """TCP flows with no flag but SYN: connection attempts that nobody answered."""
    return flows.where((F.col("protocol") == 6) & (F.col("tcp_flags") == 2))


def running(
    df: DataFrame,
    keys: list[str],
    stretch: Column,
    order: str,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
    values: dict[str, str],
    upto: int = 0,
) -> DataFrame:
    """Aggregate each value over the rows of the same ``keys`` up to this one, in ``order``.

    ``stretch`` cuts the rows of a key into consecutive ranges of ``order``.
    They are aggregated first, so that a window holds one range only and a key
    with half of all rows is spread over many tasks. ``values`` names the new
    columns and what they aggregate; with ``upto=-1`` they leave out the row itself.
    """
    df = df.withColumn("_stretch", stretch)
    earlier = W.partitionBy(*keys).orderBy("_stretch").rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy(*keys, "_stretch").orderBy(order).rowsBetween(W.unboundedPreceding, upto)
    ranges = df.groupBy(*keys, "_stretch").agg(*[aggregate(F.col(v)).alias(f"_{n}") for n, v in values.items()])
    ranges = ranges.select(*keys, "_stretch", *[aggregate(F.col(f"_{n}")).over(earlier).alias(f"_{n}") for n in values])
    joined = df.join(ranges, [*keys, "_stretch"])
    totals = {n: merge(F.col(f"_{n}"), aggregate(F.col(v)).over(inside)) for n, v in values.items()}
    return joined.select(*df.columns, *[total.alias(n) for n, total in totals.items()]).drop("_stretch")


# --------------------------------------------------------------- incidents

def syn_by_second(flows: DataFrame) -> DataFrame:
    """SYN-only flows and packets per target, second and source; repeated exports count once."""
    syn = syn_only(flows).where(F.col("dst_ip").isNotNull() & F.col("timestamp").isNotNull())
    return syn.select(*FLOW_COLUMNS).distinct().groupBy("dst_ip", "timestamp", "src_ip").agg(
        F.count(F.lit(1)).alias("flows"), F.coalesce(F.sum("packet_count"), F.lit(0)).alias("packets")
    )


def incident_seconds(by_second: DataFrame, gap: int = INCIDENT_GAP) -> DataFrame:
    """Totals of each target's seconds, with the ``first_second`` of their incident.

    An incident goes on while each second follows at most ``gap`` seconds after
    the one before. A target under attack has one row per second here, however
    many flows it received.
    """
    seconds = by_second.groupBy("dst_ip", "timestamp").agg(F.sum("flows").alias("flows"), F.sum("packets").alias("packets"))
    in_order = W.partitionBy("dst_ip").orderBy("timestamp")
    previous = F.lag("timestamp").over(in_order)
    begins = F.when(previous.isNull() | (F.col("timestamp") - previous > gap), F.col("timestamp"))
    marked = seconds.withColumn("begins", begins)
    return marked.withColumn("first_second", F.max("begins").over(in_order)).drop("begins")


def classes_at(sources: DataFrame, tags: DataFrame, classes: DataFrame) -> DataFrame:
    """Class id that the latest recognised tag gave each ``src_ip`` at ``first_second``.

    Tags and questions are put in one order per address and each question takes
    the last tag before it, so neither is multiplied by the other.
    """
    known = recognised_tags(tags, classes).select("src_ip", F.col("tagged_at").alias("at"), "tag_id", "class_id", F.lit(0).alias("asks"), F.lit(None).cast("long").alias("first_second"))
    asked = sources.select("src_ip", "first_second").distinct().select(
        "src_ip", F.timestamp_seconds("first_second").alias("at"), F.lit(None).cast("long").alias("tag_id"),
        F.lit(None).cast("int").alias("class_id"), F.lit(1).alias("asks"), "first_second",
    )
    so_far = W.partitionBy("src_ip").orderBy("at", "asks", "tag_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    answered = known.unionByName(asked).withColumn("class_id", F.last("class_id", ignorenulls=True).over(so_far))
    return answered.where("asks = 1").select("src_ip", "first_second", F.col("class_id").cast("int").alias("class_id"))


def incident_sources(by_second: DataFrame, seconds: DataFrame, tags: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct sources of each incident, with their class when it began (null if none)."""
    starts = seconds.select("dst_ip", "timestamp", "first_second")
    found = by_second.where(F.col("src_ip").isNotNull()).join(starts, ["dst_ip", "timestamp"])
    found = found.select("dst_ip", "first_second", "src_ip").distinct()
    return found.join(classes_at(found, tags, classes), ["src_ip", "first_second"], "left").select("dst_ip", "first_second", "src_ip", "class_id")


def incidents(seconds: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per incident: its extent, size and peak, and how many of its sources were known attackers."""
    totals = seconds.groupBy("dst_ip", "first_second").agg(
        F.max("timestamp").alias("last_second"), F.sum("flows").alias("flows"),
        F.sum("packets").alias("packets"), F.max("flows").alias("peak_flows"),
    )
    by_source = sources.groupBy("dst_ip", "first_second").agg(
        F.count(F.lit(1)).alias("sources"), F.count_if(F.col("class_id") == 1).alias("known_sources")
    )
    none = F.lit(0).cast("long")
    return totals.join(by_source, ["dst_ip", "first_second"], "left").select(
        "dst_ip", "first_second", "last_second", "flows", F.coalesce("sources", none).alias("sources"),
        "packets", "peak_flows", F.coalesce("known_sources", none).alias("known_sources"),
    )


def attack_campaigns(flows: DataFrame) -> DataFrame:
    """Addresses that SYN-only flows connect, directly or through others, by campaign.

    A campaign is named after its smallest address. Flows are reduced to
    distinct address pairs before components are sought.
    """
    pairs = syn_only(flows).where(F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull()).select("src_ip", "dst_ip").distinct()
    ends = F.explode(F.array(
        F.struct(F.col("src_ip").alias("ip"), F.lit(True).alias("source")),
        F.struct(F.col("dst_ip").alias("ip"), F.lit(False).alias("source")),
    ))
    roles = pairs.select(ends.alias("end")).groupBy("end.ip").agg(
        F.max("end.source").alias("is_source"), F.max(~F.col("end.source")).alias("is_target")
    )
    return roles.join(connected_components(pairs), F.col("ip") == F.col("node")).select(
        "ip", F.col("component").alias("campaign"), "is_source", "is_target"
    )


# ---------------------------------------------------------------- baselines

def baseline_deviation(flows: DataFrame, hours: int = BASELINE_HOURS) -> DataFrame:
    """Flows per target and hour against the target's own preceding ``hours``.

    Hours without flows count as 0. The mean and deviation are null until the
    input reaches back that far. The spread comes from whole-number sums, so it
    is exactly 0 where all hours are alike.
    """
    hour = (F.floor(F.col("timestamp") / HOUR) * HOUR).cast("long")
    known = flows.where(F.col("dst_ip").isNotNull() & F.col("timestamp").isNotNull()).select("dst_ip", hour.alias("hour"))
    hourly = known.groupBy("dst_ip", "hour").agg(F.count(F.lit(1)).alias("flows"))
    before = W.partitionBy("dst_ip").orderBy("hour").rangeBetween(-hours * HOUR, -HOUR)
    whole = F.col("flows").cast("decimal(18,0)")
    summed = hourly.select(
        "*",
        F.coalesce(F.sum(whole).over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(whole * whole).over(before), F.lit(0)).cast("decimal(36,0)").alias("squares"),
    )
    reaches_back = F.col("hour") - known.agg(F.min("hour")).scalar() >= hours * HOUR
    spread = F.sqrt((F.col("squares") * hours - F.col("total") * F.col("total")).cast("double")) / hours
    rated = summed.select(
        "dst_ip", "hour", "flows",
        F.when(reaches_back, F.col("total").cast("double") / hours).alias("baseline_mean"),
        F.when(reaches_back, spread).alias("baseline_sd"),
    )
    unit = F.when(F.col("baseline_sd") < 1, 1.0).otherwise(F.col("baseline_sd"))
    return rated.withColumn("deviation", (F.col("flows") - F.col("baseline_mean")) / unit)


def late_arrivals(exports: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per collector and hour of export, flows sent after flows that began later.

    A flow's lateness is how far its start lies behind the latest start that its
    collector had sent before it. The percentile is exact: late flows are
    counted per second of lateness first.
    """
    ahead = running(
        exports.select("collector", "export_seq", "exported_at", "timestamp"), ["collector"],
        F.floor(F.col("export_seq") / stretch), "export_seq", F.max, F.greatest, {"newest": "timestamp"}, upto=-1,
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("exported_at") / HOUR) * HOUR)
    behind = F.col("newest") - F.col("timestamp")
    counted = ahead.select("collector", hour.alias("hour"), F.when(behind > 0, behind).alias("lateness")).groupBy("collector", "hour", "lateness").agg(F.count(F.lit(1)).alias("n"))
    of_hour = W.partitionBy("collector", "hour")
    late = F.when(F.col("lateness").isNotNull(), F.col("n"))
    ranked = counted.select(
        "*", late.alias("late"), F.sum(late).over(of_hour).alias("all_late"), F.sum(late).over(of_hour.orderBy("lateness")).alias("up_to")
    )
    return ranked.groupBy("collector", "hour").agg(
        F.sum("n").alias("flows"), F.coalesce(F.sum("late"), F.lit(0)).alias("late"), F.max("lateness").alias("max_lateness"),
        F.min(F.when(F.col("up_to") * 100 >= F.col("all_late") * 99, F.col("lateness"))).alias("p99_lateness"),
    )


# -------------------------------------------------------------------- drift

def feature_drift(samples: DataFrame, traffic: DataFrame, width: int) -> DataFrame:
    """Per feature, the largest gap between the value distributions of two sets of vectors.

    Both tables have an array ``features`` of ``width`` numbers. Equal values are
    counted before they are put in order, and the order is cut into ranges, so
    no task holds all values of a feature.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    values = samples.select(F.posexplode("features").alias("place", "value"), one.alias("s"), none.alias("t")).unionByName(
        traffic.select(F.posexplode("features").alias("place", "value"), none.alias("s"), one.alias("t"))
    )
    counted = values.groupBy((F.col("place") + 1).alias("feature"), "value").agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    # Read three times below, and far smaller than the vectors it comes from.
    counted = write_and_reload(samples.sparkSession, counted, new_run_dir(samples.sparkSession, "feature_values"))
    # Ranges of values that differ by less than half a percent.
    near = F.floor(F.signum("value") * F.log1p(F.abs("value")) * 256)
    add = lambda a, b: F.coalesce(a, none) + b
    summed = running(counted, ["feature"], near, "value", F.sum, add, {"s_up_to": "s", "t_up_to": "t"})
    sizes = counted.groupBy("feature").agg(
        F.sum("s").alias("sample_rows"), F.sum("t").alias("traffic_rows"),
        (F.sum(F.col("value") * F.col("s")) / F.nullif(F.sum("s"), none)).alias("sample_mean"),
        (F.sum(F.col("value") * F.col("t")) / F.nullif(F.sum("t"), none)).alias("traffic_mean"),
    )
    gap = F.abs(F.col("s_up_to") / F.nullif("sample_rows", none) - F.col("t_up_to") / F.nullif("traffic_rows", none))
    gaps = summed.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))  # a row per feature
    every = samples.sparkSession.range(1, width + 1).select(F.col("id").cast("int").alias("feature"))
    return every.join(sizes, "feature", "left").join(gaps, "feature", "left").select(
        "feature", F.coalesce("sample_rows", none).alias("sample_rows"), F.coalesce("traffic_rows", none).alias("traffic_rows"),
        "sample_mean", "traffic_mean", "distance",
    )
