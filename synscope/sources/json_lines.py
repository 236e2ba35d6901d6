"""JSON-lines flow records: typed parsing with malformed lines kept aside.

Collectors write one JSON object per line.  A line is *valid* when it is one
JSON object (single-quoted names and strings are accepted) whose flow fields
hold null or a value of the declared kind: numbers for ``bigint`` fields and
strings for ``string`` fields.  Missing fields read as null and unknown fields
are ignored.  Empty or white-space-only lines are skipped.  Anything else -- a
quoted number, a ``3L`` suffix, an unquoted word, a repeated field, truncated text -- is
*malformed*: it yields no record and is reported with its file and line
number instead, so one bad line never stops a run.

Each line is parsed once, to a variant value, whose top-level fields are then
checked for their kinds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synscope.schemas import CORRUPT_COLUMN, FLOW_COLUMNS, FLOW_FIELDS, FLOW_SCHEMA, FLOW_SCHEMA_WITH_CORRUPT

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "true",
}


def read_object(line: Column, take: Callable[[Column, Column], Column]) -> Column:
    """``take(parsed, sound)`` for a text column, parsed once to a variant value.

    ``$[0]`` of ``parsed`` is the object of the line; ``sound`` tells whether the
    line is one JSON object and nothing else. An object that repeats a name,
    at any depth, is not sound.
    """
    # Read as an array that ends with the line's length, the line can't close the array early.
    length = F.char_length(line)
    text = F.concat(F.lit("["), line, F.lit(","), length, F.lit("]"))
    parsed = F.from_json(text, "variant", {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"})

    def read(v: Column) -> Column:
        alone = (F.try_variant_get(v, "$[1]", "bigint") == length) & F.try_variant_get(v, "$[2]", "variant").isNull()
        is_object = F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith("OBJECT")
        return take(v, F.coalesce(alone & is_object, F.lit(False)))

    # Inside a lambda, the parsed value is computed once for all its uses.
    return F.element_at(F.transform(F.array(parsed), read), 1)


def is_blank(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\n")) == ""


def is_number(kind: Column) -> Column:
    """Whether a kind that ``schema_of_variant`` names is a number, in any notation."""
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")


def flow_of_line(line: Column) -> Column:
    """A struct of the 18 typed flow fields and ``valid``, from one parse of a text column.

    Whole numbers count in any notation, such as ``12.0`` and ``1e3``. ``valid``
    is null for null and blank lines.
    """

    def fields(v: Column, sound: Column) -> Column:
        values = []
        for name, type_ in FLOW_FIELDS:
            path = f"$[0].{name}"
            value, kind = F.try_variant_get(v, path, type_.simpleString()), F.schema_of_variant(F.try_variant_get(v, path, "variant"))
            if isinstance(type_, T.StringType):
                fits = kind.isin("STRING", "VOID")
            else:
                same = value.cast("double") == F.try_variant_get(v, path, "double")
                fits = kind.isin("BIGINT", "VOID") | (is_number(kind) & F.coalesce(same, F.lit(False)))
            values.append(value.alias(name))
            sound = sound & F.coalesce(fits, F.lit(True))
        return F.struct(*values, sound.alias("valid"))

    return F.when(~is_blank(line), read_object(line, fields))


def object_fields(line: Column) -> Column:
    """All top-level fields of a line as a map from name to variant; null where the line is no object."""
    return read_object(line, lambda v, sound: F.when(sound, F.try_variant_get(v, "$[0]", "map<string, variant>")))


def classify_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``_flow``, the result of :func:`flow_of_line`; blank lines are left out.

    The parse is the input of a generator, which keeps later filters from
    repeating it.
    """
    return lines.select("*", F.explode(F.array(flow_of_line(F.col(text_col)))).alias("_flow")).where("_flow IS NOT NULL")


def flow_records_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed flow records of the valid lines of ``(file_name, line_no, line)``.

    Output: ``keep`` columns (default file_name, line_no) then the 18 flow
    fields.  Repeated lines stay separate rows.
    """
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_lines(lines).where("_flow.valid").select(*keep, *[F.col("_flow")[c].alias(c) for c in FLOW_COLUMNS])


def corrupt_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Malformed lines of ``(file_name, line_no, line)`` with their exact text.

    Output: ``keep`` columns (default file_name, line_no) and
    ``corrupt_record``.  Valid and blank lines give no row, so together with
    :func:`flow_records_from_lines` every non-blank line appears exactly once.
    """
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_lines(lines).where("NOT _flow.valid").select(*keep, F.col("line").alias("corrupt_record"))



def read_json_flow_files(spark: SparkSession, path: str | list[str], strict: bool = False) -> DataFrame:
    """Read JSON-lines flow files with the declared schema (no inference pass).

    Permissive by default: malformed lines come back as a row of nulls with
    the raw text in ``_corrupt_record`` and the run goes on; ``strict=True``
    fails on the first malformed line and rejects single quotes.  The source
    file is kept in ``file_name``.  Spark refuses a query over raw files that
    reads only ``_corrupt_record``; select a data column alongside it (or
    use the lines table and :func:`corrupt_lines`).
    """
    reader = spark.read.schema(FLOW_SCHEMA_WITH_CORRUPT)
    if strict:
        reader = reader.option("mode", "FAILFAST").option("allowSingleQuotes", "false")
    else:
        reader = reader.options(**JSON_OPTIONS)
    df = reader.json(path)
    return df.select(F.col("_metadata.file_path").alias("file_name"), *FLOW_COLUMNS, CORRUPT_COLUMN)


def read_line_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Line numbers need each file in order, so every file is read by one task
    (``wholetext``); collectors rotate their files, which bounds the size.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    # A final newline ends the last line rather than starting an empty one.
    text = F.regexp_replace(F.col("value"), "\r?\n$", "")
    exploded = whole.select("file_name", F.posexplode(F.split(text, "\r?\n", -1)).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")

