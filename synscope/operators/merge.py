"""Idempotent merges of batches into a keyed table.

A merge keeps one row per key: the row that is largest under a fixed
ordering (for flows, most packets, then most bytes, then largest ``used``;
for tags, latest ``tagged_at`` then larger ``tag_id``).  Taking a maximum is
associative, commutative and idempotent, so merging batches of any size in
any order gives the same table, and merging a batch twice changes nothing.

The target's rows lie in buckets by the hash of their key. A merge reads and
rewrites only the buckets that the batch reaches: it reduces them together
with the batch, writes them to a new folder and then commits a manifest that
says where each bucket lies. The rows are dealt into pieces of moderate size
first, and each piece is reduced before the pieces' winners meet. So no task
sorts all rows of a large file, and a hot key costs one row per piece. A merge that
dies before that leaves the table as it was, and a restarted job simply
merges the batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.schemas import FLOW_COLUMNS, FLOW_KEY

SNAPSHOT_PREFIX = "snapshot="
# Buckets of a new table. More of them suit large tables and small batches.
BUCKETS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_snapshots(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the snapshots under ``target`` that finished writing."""
    fs, root = _fs(spark, target)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(out)


def snapshot_path(target: str, number: int) -> str:
    return f"{target.rstrip('/')}/{SNAPSHOT_PREFIX}{number:08d}"


def bucket_folders(spark: SparkSession, target: str) -> dict[int, str]:
    """Where each bucket of the table lies, from its newest manifest; one entry per bucket."""
    committed = committed_snapshots(spark, f"{target}/manifest")
    if not committed:
        return {}
    return dict(spark.read.parquet(snapshot_path(f"{target}/manifest", committed[-1])).collect())


def read_buckets(spark: SparkSession, folders: list[str], like: DataFrame) -> DataFrame:
    """The rows in ``folders`` with the columns of ``like``."""
    if not folders:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(*folders)


def reduce_latest(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the maximum by ``order`` then by every other column.

    Breaking remaining ties on the other columns makes the winner a pure
    function of the rows, independent of batch order.  Null order values
    count lowest.
    """
    rest = [c for c in rows.columns if c not in key and c not in order]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*rows.columns)


def reduce_in_pieces(rows: DataFrame, key: list[str], order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """As ``reduce_latest``, with ``key_bucket`` added; each task sorts a piece of a bucket instead of its input file."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("key_bucket")
    # Adaptive execution splits the buckets into pieces, even within a key.
    pieces = rows.select("*", bucket).hint("rebalance", buckets, "key_bucket").drop("key_bucket")
    return reduce_latest(pieces, key, order).select("*", bucket)


def merge_batch(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: list[str],
    order: list[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``target`` and return the new table.

    A table keeps the number of ``buckets`` it began with; pass the same one.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("key_bucket")
    folders = bucket_folders(spark, target)
    reached = [r["key_bucket"] for r in batch.select(bucket).distinct().collect()]  # at most one row per bucket
    if reached:
        current = read_buckets(spark, [folders[b] for b in reached if b in folders], batch)
        merged = reduce_in_pieces(current.unionByName(batch), key, order, buckets)
        number = max(committed_snapshots(spark, f"{target}/manifest"), default=0) + 1
        rows = snapshot_path(f"{target}/rows", number)
        merged.write.mode("overwrite").partitionBy("key_bucket").parquet(rows)
        folders |= {b: f"{rows}/key_bucket={b}" for b in reached}
        manifest = spark.createDataFrame([*folders.items()], "key_bucket int, folder string")
        manifest.coalesce(1).write.mode("overwrite").parquet(snapshot_path(f"{target}/manifest", number))
    return read_buckets(spark, [*folders.values()], batch)


FLOW_WINNER_ORDER = ["packet_count", "byte_count", "used"]
TAG_WINNER_ORDER = ["tagged_at", "tag_id"]


def merge_flows(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Upsert flow records keyed by five-tuple and start second."""
    return merge_batch(spark, target, batch.select(*FLOW_COLUMNS), FLOW_KEY, FLOW_WINNER_ORDER)


def merge_tags(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Upsert the current tag per source address (null tags are ignored)."""
    cols = ["src_ip", "tag", "feed", "tagged_at", "tag_id"]
    valid = batch.where(F.col("tag").isNotNull()).select(*cols)
    return merge_batch(spark, target, valid, ["src_ip"], TAG_WINNER_ORDER)
