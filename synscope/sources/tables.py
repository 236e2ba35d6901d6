"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps the schema, so no inference pass runs, and Catalyst pushes
    column pruning and filters into the scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


def table_from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """Make a typed table from literal rows (small lookup tables, tests)."""
    return spark.createDataFrame(rows, schema)


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and lower-case Spark type names, in table order.

    Output columns: ``ordinal`` (1-based), ``col_name``, ``data_type``.  The
    result comes from the schema alone, so no data is scanned.
    """
    rows = [
        (i + 1, field.name, field.dataType.simpleString())
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")
