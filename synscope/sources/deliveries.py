"""Tables fed by whole files, any of which may be delivered again.

Each delivery writes its rows to a folder of its own. The list of its files is
written last and commits it, so a delivery that fails half-way leaves the table
as it was, and the next one takes its place. Of every file, only the rows of
its newest delivery count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.operators.merge import SNAPSHOT_PREFIX, committed_snapshots, snapshot_path


def last_delivery(spark: SparkSession, table_dir: str) -> int:
    """Number of the last committed delivery, from 1; 0 before the first."""
    return max(committed_snapshots(spark, f"{table_dir}/files"), default=0)


def deliver(spark: SparkSession, table_dir: str, files: DataFrame, write: Callable[[str], None]) -> int:
    """Run ``write(folder)`` for the rows of one delivery, then commit its ``files`` (file_name)."""
    number = last_delivery(spark, table_dir) + 1
    write(f"{table_dir}/rows/delivery={number}")
    files.select("file_name").distinct().write.mode("overwrite").parquet(snapshot_path(f"{table_dir}/files", number))
    return number


def delivered_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(file_name, delivery)`` of all committed deliveries."""
    number = F.col(SNAPSHOT_PREFIX.rstrip("="))
    files = spark.read.schema(f"file_name string, {SNAPSHOT_PREFIX.rstrip('=')} int").parquet(f"{table_dir}/files")
    return files.where(number <= last_delivery(spark, table_dir)).select("file_name", number.alias("delivery"))


def current_rows(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of each file's newest delivery; ``schema`` names their columns, ``file_name`` among them."""
    rows = spark.read.schema(f"{schema}, delivery int").parquet(f"{table_dir}/rows")
    newest = delivered_files(spark, table_dir).groupBy("file_name").agg(F.max("delivery").alias("delivery"))
    return rows.join(newest, ["file_name", "delivery"], "left_semi").drop("delivery")
