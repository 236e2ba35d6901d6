"""Jobs over JSON-lines flow files.

The files arrive as a table of lines, ``flow_lines(file_name, line_no,
line)``, so every record keeps its file and line number (for files on disk,
:func:`synscope.sources.json_lines.read_line_files` produces the same
table).  Each job parses the text once: the parsed lines are written as one
table partitioned by status (``valid`` / ``malformed``), and each output
reads its own partition back, so the valid records and the quarantine come
from a single parse and later steps never re-parse text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.operators import flows as ops
from synscope.operators.merge import committed_snapshots, snapshot_path
from synscope.schemas import FLOW_COLUMNS, FLOW_FIELDS
from synscope.session import new_run_dir
from synscope.sources.deliveries import current_rows, deliver, delivered_files, last_delivery
from synscope.sources.json_lines import (
    classify_lines,
    corrupt_lines,
    flow_records_from_lines,
    is_blank,
    is_number,
    object_fields,
    read_line_files,
)
from synscope.sources.sinks import write_and_reload
from synscope.sources.tables import describe_table, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_lines")


LANDED = "file_name string, line_no long, corrupt_record string, " + ", ".join(f"{n} {t.simpleString()}" for n, t in FLOW_FIELDS) + ", status string, event_date date"


def land_lines(spark: SparkSession, lines: DataFrame, table_dir: str, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse once and write once; return (valid records, malformed lines) of the whole table.

    The table is partitioned by status and UTC day. A file that comes again
    replaces all it brought before, on whatever days; other files stay as they
    are. ``files`` (file_name) names the files delivered, in case one of them
    has no lines left. Valid records carry ``file_name``, ``line_no``,
    ``event_date`` and the 18 typed fields; malformed lines ``file_name``,
    ``line_no`` and ``corrupt_record`` (the exact text). Blank lines are dropped.
    """
    landed = classify_lines(lines).select(
        "file_name",
        "line_no",
        F.when(~F.col("_flow.valid"), F.col("line")).alias("corrupt_record"),
        *[F.when(F.col("_flow.valid"), F.col("_flow")[n]).alias(n) for n in FLOW_COLUMNS],
        F.when(F.col("_flow.valid"), "valid").otherwise("malformed").alias("status"),
    ).withColumn("event_date", ops.utc_date(F.col("timestamp")))

    def write(folder: str) -> None:
        _make_folder(spark, folder)
        landed.write.mode("overwrite").partitionBy("status", "event_date").parquet(folder)

    deliver(spark, table_dir, lines if files is None else files, write)
    table = current_rows(spark, table_dir, LANDED)
    valid = table.where(F.col("status") == "valid").select("file_name", "line_no", "event_date", *FLOW_COLUMNS)
    bad = table.where(F.col("status") == "malformed").select("file_name", "line_no", "corrupt_record")
    return valid, bad


def _make_folder(spark: SparkSession, path: str) -> None:
    """So that a table without any rows can be read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def json_flow_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flow records of every valid line, with file name and line number."""
    return flow_records_from_lines(_lines(spark, data_dir))


def json_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line with its file, line number and exact text."""
    return corrupt_lines(_lines(spark, data_dir))


def json_flow_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flow files with the declared schema and keep a ten-row preview table."""
    run = new_run_dir(spark, "json_flow_preview_job")
    valid = flow_records_from_lines(_lines(spark, data_dir))
    return write_and_reload(spark, ops.flow_preview(valid), f"{run}/preview")


def json_port_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole flow SQL job: parse, quarantine, describe, count fan-out, sort and write.

    Writes ``quarantine/`` (malformed lines with file and line number),
    ``schema/`` (column names and types) and ``fanout/`` (the sorted
    result) under a fresh run folder, and returns the sorted result.
    """
    run = new_run_dir(spark, "json_port_fanout_job")
    valid, bad = land_lines(spark, _lines(spark, data_dir), f"{run}/parsed")
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    describe_table(spark, valid.select(*FLOW_COLUMNS)).write.mode("overwrite").parquet(f"{run}/schema")
    sorted_fanout = ops.sort_port_fanout(ops.port_fanout(valid))
    sorted_fanout.write.mode("overwrite").parquet(f"{run}/fanout")
    return ops.sort_port_fanout(spark.read.parquet(f"{run}/fanout"))


def ingest_partitioned(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """Land flow lines in the table at ``table_dir`` and return all its valid records.

    See :func:`land_lines`: files may arrive one by one and again.
    """
    return land_lines(spark, lines, table_dir)[0]


def flow_ingest_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the flow files as a day-partitioned flow table with a quarantine."""
    run = new_run_dir(spark, "flow_ingest_partitioned")
    return ingest_partitioned(spark, _lines(spark, data_dir), run)


# --------------------------------------------------------- hourly traffic

HOURLY_KEY = ["hour", "dst_ip", "protocol"]
HOURLY_SUMS = ["flows", "packets", "bytes"]
HOURLY_LEDGER = "file_name string, hour long, dst_ip string, protocol long, flows long, packets long, bytes long"


def _sums(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in HOURLY_SUMS])


def refresh_hourly_traffic(spark: SparkSession, lines: DataFrame, table_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Add delivered files to the hourly totals per target and protocol, and return the whole table.

    The lines land in ``<table_dir>/lines`` first, malformed ones apart (see
    :func:`land_lines`). ``<table_dir>/hourly`` is a ledger of what each
    delivery changed, per file. For a file that came before, its earlier
    entries are taken back, so no other file is read again and the same file
    twice changes nothing. The table is the sum of the ledger. After a stop,
    the next call first books what had landed but wasn't booked.
    """
    landed, ledger = f"{table_dir}/lines", f"{table_dir}/hourly"
    land_lines(spark, lines, landed, files)
    for number in range(max(committed_snapshots(spark, ledger), default=0) + 1, last_delivery(spark, landed) + 1):
        _book_delivery(spark, landed, ledger, number)
    totals = _sums(spark.read.schema(HOURLY_LEDGER).parquet(ledger), *HOURLY_KEY)
    return totals.where("flows > 0")


def _book_delivery(spark: SparkSession, landed: str, ledger: str, number: int) -> None:
    rows = spark.read.schema(LANDED).parquet(f"{landed}/rows/delivery={number}").where("status = 'valid'")
    counted = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    changes = rows.select("file_name", hour.alias("hour"), "dst_ip", "protocol", F.lit(1).cast("long").alias("flows"), counted("packet_count").alias("packets"), counted("byte_count").alias("bytes"))
    if number > 1:
        files = delivered_files(spark, landed).where(F.col("delivery") == number)
        before = spark.read.schema(HOURLY_LEDGER).parquet(*[snapshot_path(ledger, n) for n in range(1, number)])
        taken_back = [(-F.col(c)).alias(c) for c in HOURLY_SUMS]
        changes = changes.unionByName(before.join(files, "file_name", "left_semi").select("file_name", *HOURLY_KEY, *taken_back))
    changed = _sums(changes, "file_name", *HOURLY_KEY).where("flows <> 0 OR packets <> 0 OR bytes <> 0")
    changed.write.mode("overwrite").parquet(snapshot_path(ledger, number))


def refresh_hourly_traffic_from_files(spark: SparkSession, paths: list[str], table_dir: str) -> DataFrame:
    """:func:`refresh_hourly_traffic` for JSON-lines files on disk."""
    return refresh_hourly_traffic(spark, read_line_files(spark, paths), table_dir)


def hourly_traffic_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly flows, packets and bytes per target and protocol over all delivered files."""
    return refresh_hourly_traffic(spark, _lines(spark, data_dir), new_run_dir(spark, "hourly_traffic_refresh_job"))


# ----------------------------------------------------------- file profile

def profile_fields(lines: DataFrame) -> DataFrame:
    """Every top-level field that the lines hold, with how many records hold which kind of value in it.

    ``declared`` tells whether the field belongs to the flow schema, whose
    fields are listed even where no record has them. Names match exactly.
    """
    kind = F.schema_of_variant("value")
    found = lines.select(F.explode(object_fields(F.col("line"))).alias("field", "value")).groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kind == "VOID").alias("nulls"),
        F.count_if(is_number(kind)).alias("numbers"),
        F.count_if(kind == "STRING").alias("texts"),
    )
    declared = lines.sparkSession.createDataFrame([(name, True) for name in FLOW_COLUMNS], "field string, declared boolean")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "nulls", "numbers", "texts")]
    every = found.join(declared, "field", "full").select("field", F.coalesce("declared", F.lit(False)).alias("declared"), *counts)
    return every.withColumn("others", F.col("records") - F.col("nulls") - F.col("numbers") - F.col("texts"))


def count_line_kinds(lines: DataFrame) -> DataFrame:
    """Records, blank and unreadable lines of each file."""
    line, blank = F.col("line"), is_blank(F.col("line"))
    kinds = lines.select("file_name", F.when(blank, "blank").when(object_fields(line).isNotNull(), "record").otherwise("unreadable").alias("kind"))
    return kinds.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "unreadable").alias("unreadable"),
    )


def profile_flow_files(spark: SparkSession, paths: list[str], counts_dir: str) -> DataFrame:
    """Profile JSON-lines files on disk; the counts of each file's lines go to ``counts_dir``."""
    lines = read_line_files(spark, paths)
    count_line_kinds(lines).write.mode("overwrite").parquet(counts_dir)
    return profile_fields(lines)


def flow_file_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of all flow files and their kinds of value, to compare a collector with the flow schema."""
    lines = _lines(spark, data_dir)
    count_line_kinds(lines).write.parquet(f"{new_run_dir(spark, 'flow_file_profile_job')}/line_counts")
    return profile_fields(lines)
