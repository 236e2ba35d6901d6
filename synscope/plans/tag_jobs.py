"""Threat-tag jobs: class ids, the current tag per source, and flow labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from synscope.operators import labels as lab
from synscope.operators.merge import merge_tags
from synscope.session import new_run_dir
from synscope.sources.tables import read_table

ATTACK_CLASS_ID_SQL = """
SELECT t.tag_id, t.tag, CAST(c.class_id AS DOUBLE) AS label
FROM threat_tags t LEFT JOIN attack_classes c ON t.tag = c.class_name
"""


def attack_class_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact class id of every tag row (null for null or unlisted names)."""
    tags = read_table(spark, data_dir, "threat_tags")
    classes = read_table(spark, data_dir, "attack_classes")
    return lab.attack_class_id(tags, classes).select("tag_id", "tag", "label")


THREAT_TAG_UPSERT_SQL = """
SELECT src_ip, arg_max(tag, (tagged_at, tag_id)) AS tag, arg_max(feed, (tagged_at, tag_id)) AS feed,
       max(tagged_at) AS tagged_at, arg_max(tag_id, (tagged_at, tag_id)) AS tag_id
FROM threat_tags WHERE tag IS NOT NULL
GROUP BY src_ip
"""


def threat_tag_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all tags into an empty table holding the current tag per source."""
    tags = read_table(spark, data_dir, "threat_tags")
    return merge_tags(spark, f"{new_run_dir(spark, 'threat_tag_upsert')}/tags", tags)


FLOW_THREAT_LABELS_SQL = """
WITH rec AS (
  SELECT t.src_ip, t.tagged_at, t.tag_id, c.class_id
  FROM threat_tags t JOIN attack_classes c ON trim(t.tag, ' \t\r\n') = c.class_name
), cls AS (
  SELECT src_ip, arg_max(class_id, (tagged_at, tag_id)) AS class_id FROM rec GROUP BY src_ip
), cnt AS (
  SELECT src_ip, count(*) AS flows FROM flow_records WHERE src_ip IS NOT NULL GROUP BY src_ip
)
SELECT cnt.src_ip, CAST(cls.class_id AS INTEGER) AS class_id, cnt.flows
FROM cnt JOIN cls ON cnt.src_ip = cls.src_ip
"""


def flow_threat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow count and current recognised class id per tagged flow source."""
    flows = read_table(spark, data_dir, "flow_records")
    tags = read_table(spark, data_dir, "threat_tags")
    classes = read_table(spark, data_dir, "attack_classes")
    return lab.flow_threat_labels(flows, tags, classes)
