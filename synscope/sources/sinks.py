"""Table sinks: write results as Parquet tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``path``; partition columns become folders the reader prunes."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet", **kw) -> DataFrame:
    """Write ``df`` and return the written table.

    Returning the stored table cuts the lineage: later steps read files from
    the shared folder instead of recomputing, and survive lost executors.
    """
    write_table(df, path, fmt=fmt, **kw)
    return spark.read.format(fmt).load(path)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A bounded preview of ``df`` (``n`` rows)."""
    return df.limit(n)
