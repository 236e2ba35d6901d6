"""Jobs that follow traffic over time: flood incidents, campaigns, baselines, late exports, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.operators import classify as clf
from synscope.operators import traffic as ops
from synscope.operators.flows import host_second_features
from synscope.plans.detection_jobs import samples
from synscope.schemas import FEATURE_COLUMNS
from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload
from synscope.sources.tables import read_table

SYN_INCIDENTS_SQL = r"""
WITH syn AS (
  SELECT DISTINCT * FROM flow_records
  WHERE protocol = 6 AND tcp_flags = 2 AND dst_ip IS NOT NULL AND timestamp IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w <= 300 THEN 0 ELSE 1 END AS begins
  FROM syn WINDOW w AS (PARTITION BY dst_ip ORDER BY timestamp)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY dst_ip ORDER BY timestamp) AS incident FROM marked
), placed AS (
  SELECT *, min(timestamp) OVER (PARTITION BY dst_ip, incident) AS first_second,
         count(*) OVER (PARTITION BY dst_ip, timestamp) AS in_second FROM numbered
), recognised AS (
  SELECT t.src_ip, t.tagged_at, t.tag_id, c.class_id
  FROM threat_tags t JOIN attack_classes c ON trim(t.tag, ' ' || chr(9) || chr(10) || chr(13)) = c.class_name
), known AS (
  SELECT dst_ip, first_second, count(*) AS n FROM (
    SELECT p.dst_ip, p.first_second, p.src_ip, arg_max(r.class_id, (r.tagged_at, r.tag_id)) AS class_id
    FROM (SELECT DISTINCT dst_ip, first_second, src_ip FROM placed) p
    JOIN recognised r ON p.src_ip = r.src_ip AND epoch_us(r.tagged_at) <= p.first_second * 1000000
    GROUP BY ALL) WHERE class_id = 1 GROUP BY ALL
)
SELECT p.dst_ip, p.first_second, max(timestamp) AS last_second, count(*) AS flows, count(DISTINCT src_ip) AS sources,
       CAST(coalesce(sum(packet_count), 0) AS BIGINT) AS packets, max(in_second) AS peak_flows, coalesce(any_value(k.n), 0) AS known_sources
FROM placed p LEFT JOIN known k ON p.dst_ip = k.dst_ip AND p.first_second = k.first_second
GROUP BY p.dst_ip, p.first_second
"""


def syn_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SYN-flood incidents per target and the sources behind them.

    Writes ``incidents/`` and ``incident_sources/`` (each incident's sources with
    their class when it began) under a fresh run folder; returns the incidents.
    """
    run = new_run_dir(spark, "syn_incident_job")
    by_second = write_and_reload(spark, ops.syn_by_second(read_table(spark, data_dir, "flow_records")), f"{run}/by_second")
    seconds = write_and_reload(spark, ops.incident_seconds(by_second), f"{run}/seconds")
    tags, classes = read_table(spark, data_dir, "threat_tags"), read_table(spark, data_dir, "attack_classes")
    sources = write_and_reload(spark, ops.incident_sources(by_second, seconds, tags, classes), f"{run}/incident_sources")
    return write_and_reload(spark, ops.incidents(seconds, sources), f"{run}/incidents")


ATTACK_CAMPAIGNS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT src_ip, dst_ip FROM flow_records
  WHERE protocol = 6 AND tcp_flags = 2 AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
), ways AS (
  SELECT src_ip AS a, dst_ip AS b FROM links UNION SELECT dst_ip, src_ip FROM links
), reached AS (
  SELECT a AS ip, a AS other FROM ways
  UNION
  SELECT r.ip, w.b FROM reached r JOIN ways w ON r.other = w.a
)
SELECT ip, min(other) AS campaign, ip IN (SELECT src_ip FROM links) AS is_source, ip IN (SELECT dst_ip FROM links) AS is_target
FROM reached GROUP BY ip
"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacking sources and their targets, grouped by the attackers that targets share."""
    return ops.attack_campaigns(read_table(spark, data_dir, "flow_records"))


TARGET_BASELINE_DEVIATION_SQL = """
WITH hourly AS (
  SELECT dst_ip, CAST(floor(timestamp / 3600) * 3600 AS BIGINT) AS hour, count(*) AS flows
  FROM flow_records WHERE dst_ip IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
), summed AS (
  SELECT *, coalesce(sum(flows) OVER w, 0) AS total, coalesce(sum(flows * flows) OVER w, 0) AS squares,
         hour - (SELECT min(hour) FROM hourly) >= 86400 AS reaches_back
  FROM hourly WINDOW w AS (PARTITION BY dst_ip ORDER BY hour RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING)
), rated AS (
  SELECT dst_ip, hour, flows, CASE WHEN reaches_back THEN total / 24 END AS baseline_mean,
         CASE WHEN reaches_back THEN sqrt(24 * squares - total * total) / 24 END AS baseline_sd
  FROM summed
)
SELECT *, (flows - baseline_mean) / greatest(baseline_sd, 1) AS deviation FROM rated
"""


def target_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's hourly flows against its own preceding day."""
    return ops.baseline_deviation(read_table(spark, data_dir, "flow_records"))


FLOW_LATE_ARRIVALS_SQL = """
WITH ahead AS (
  SELECT collector, date_trunc('hour', exported_at) AS hour,
         max(timestamp) OVER (PARTITION BY collector ORDER BY export_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - timestamp AS behind
  FROM flow_exports
)
SELECT collector, hour, count(*) AS flows, count(*) FILTER (WHERE behind > 0) AS late,
       max(behind) FILTER (WHERE behind > 0) AS max_lateness,
       quantile_disc(behind, 0.99) FILTER (WHERE behind > 0) AS p99_lateness
FROM ahead GROUP BY collector, hour
"""


def flow_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows exported behind later ones, per collector and hour, to choose a watermark."""
    return ops.late_arrivals(read_table(spark, data_dir, "flow_exports"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each traffic feature has moved from the samples that classifiers learned from."""
    learned = clf.split_part(samples(spark, data_dir), "train").select("features")
    live = host_second_features(read_table(spark, data_dir, "flow_records")).select(F.array(*FEATURE_COLUMNS).alias("features"))
    return ops.feature_drift(learned, live, len(FEATURE_COLUMNS))
