"""Class names, class ids and threat-feed tags.

The class dictionary is a small fixed table (``attack_classes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTACK_LABEL = 1.0
BENIGN_LABEL = 0.0


def attack_class_id(tags: DataFrame, classes: DataFrame, name_col: str = "tag") -> DataFrame:
    """Add ``label`` (double): the class id of the dictionary name equal to ``name_col``.

    Matching is exact -- case and white space matter.  Null or unlisted
    names give null.  Output keeps every input row.
    """
    dictionary = classes.select(F.col("class_name").alias("_name"), F.col("class_id").cast("double").alias("label"))
    joined = tags.join(dictionary, tags[name_col] == dictionary["_name"], "left")
    return joined.drop("_name")


def current_tags(tags: DataFrame) -> DataFrame:
    """The current tag per src_ip: latest ``tagged_at``, ties to the larger ``tag_id``.

    Rows with a null tag are ignored.  ``max_by`` over a struct is a
    combinable aggregate, so an address tagged millions of times is reduced
    in the partial aggregation rather than sorted as one group.
    """
    valid = tags.where(F.col("tag").isNotNull())
    order = F.struct("tagged_at", "tag_id")
    payload = F.struct("tag", "feed", "tagged_at", "tag_id")
    best = valid.groupBy("src_ip").agg(F.max_by(payload, order).alias("_t"))
    return best.select("src_ip", "_t.tag", "_t.feed", "_t.tagged_at", "_t.tag_id")


def recognised_tags(tags: DataFrame, classes: DataFrame) -> DataFrame:
    """Tags whose trimmed text equals a dictionary name, with that ``class_id``."""
    dictionary = classes.select(F.col("class_name").alias("_name"), "class_id")
    trimmed = tags.withColumn("_tag", F.trim(F.col("tag"), F.lit(" \t\r\n")))
    joined = trimmed.join(dictionary, F.col("_tag") == F.col("_name"), "inner")
    return joined.drop("_tag", "_name")


def source_classes(tags: DataFrame, classes: DataFrame) -> DataFrame:
    """Per src_ip, the class id of its latest recognised tag (ties to larger tag_id)."""
    rec = recognised_tags(tags, classes)
    best = rec.groupBy("src_ip").agg(F.max_by("class_id", F.struct("tagged_at", "tag_id")).alias("class_id"))
    return best


def flow_threat_labels(flows: DataFrame, tags: DataFrame, classes: DataFrame) -> DataFrame:
    """Flow count and current class id of every tagged flow source.

    Flows are counted per source first (partial aggregation), so the join
    sees one row per source rather than one per flow.
    """
    counts = flows.where(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(F.count(F.lit(1)).alias("flows"))
    cls = source_classes(tags, classes)
    return counts.join(cls, "src_ip", "inner").select("src_ip", F.col("class_id").cast("int"), "flows")

