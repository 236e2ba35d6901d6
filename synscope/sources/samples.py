"""Labelled feature vectors stored as text lines.

Two formats are read, told apart by file suffix:

* LibSVM (``.libsvm``): ``label i:v i:v ...`` with 1-based, strictly
  ascending integer indices and zeros omitted.
* Dense text (``.txt``): ``label,f1 f2 ... fn`` or MLlib's
  ``(label,[f1,f2,...,fn])``.

After trimming spaces, empty lines and ``#`` comments are skipped.  Every
other line either parses or is reported as invalid with its file and line
number.  Parsing runs as SQL higher-order functions inside the scan's tasks
(no Python per row), so it scales with the number of files and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.schemas import NUM_FEATURES

# An unsigned-or-signed decimal number with optional exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LIBSVM_PAIR = rf"^[0-9]+:{NUMBER}$"

def _trimmed(line: Column) -> Column:
    return F.trim(line)


def _skipped(t: Column) -> Column:
    return (t == "") | t.startswith("#")


def libsvm_line_pattern(width: int) -> str:
    """Regex for a trimmed valid LibSVM line with indices 1..``width``.

    One optional group per index, in index order, so a match guarantees
    indices in range and strictly ascending; absent indices are zeros.
    """
    pairs = "".join(rf"( +0*{j}:{NUMBER})?" for j in range(1, width + 1))
    return rf"^{NUMBER}{pairs}$"


def _libsvm_parts(t: Column, width: int) -> tuple[Column, Column, Column]:
    """(label, features array, is_valid) for one trimmed LibSVM line.

    Plain regular expressions only, so the whole parse stays inside
    generated code.
    """
    valid = t.rlike(libsvm_line_pattern(width))
    label = F.regexp_extract(t, rf"^({NUMBER})", 1)
    values = [
        F.coalesce(F.regexp_extract(t, rf" 0*{j}:({NUMBER})", 1).try_cast("double"), F.lit(0.0))
        for j in range(1, width + 1)
    ]
    return label.try_cast("double"), F.array(*values), valid


def _dense_parts(t: Column) -> tuple[Column, Column, Column]:
    """(label, features array, is_valid) for one trimmed dense line.

    Each value is matched by itself, so a line may have any number of them.
    """
    paren = t.startswith("(") & t.endswith(")")
    inside = lambda x: F.substring(x, F.lit(2), F.length(x) - 2)
    # Bracketed form "(label,[f1,f2,...])", or plain form "label,f1 f2 ...".
    inner = F.when(paren, F.trim(inside(t))).otherwise(t)
    label = F.substring_index(inner, ",", 1)
    label = F.when(paren, F.trim(label)).otherwise(label)
    rest = F.trim(F.substring(inner, F.instr(inner, ",") + 1, F.length(inner)))
    listed = paren & rest.startswith("[") & rest.endswith("]")
    tokens = F.when(paren, F.split(inside(rest), " *, *", -1)).otherwise(F.split(rest, " +", -1))
    tokens = F.transform(tokens, lambda v: F.trim(v))
    number = lambda v: v.rlike(f"^{NUMBER}$")
    valid = (F.instr(t, ",") > 0) & (listed | ~paren) & number(label) & F.forall(tokens, number)
    return label.try_cast("double"), F.transform(tokens, lambda v: v.try_cast("double")), valid


def _parse(sample_lines: DataFrame, suffix: str) -> DataFrame:
    t = _trimmed(F.col("line"))
    if suffix == ".libsvm":
        label, features, valid = _libsvm_parts(t, NUM_FEATURES)
    else:
        label, features, valid = _dense_parts(t)
    return sample_lines.where(F.col("file_name").endswith(suffix)).select(
        "file_name",
        "line_no",
        "line",
        _skipped(t).alias("_skipped"),
        F.when(valid, label).alias("label"),
        F.when(valid, features).alias("features"),
        valid.alias("_valid"),
    )


def libsvm_samples(sample_lines: DataFrame) -> DataFrame:
    """Valid LibSVM lines as ``(file_name, line_no, label, features array<double>)``.

    Features are nine doubles with 0 where an index is absent.
    """
    p = _parse(sample_lines, ".libsvm")
    return p.where(~F.col("_skipped") & F.col("_valid")).select("file_name", "line_no", "label", "features")


def dense_samples(sample_lines: DataFrame) -> DataFrame:
    """Valid dense text lines as ``(file_name, line_no, label, features array<double>)``."""
    p = _parse(sample_lines, ".txt")
    return p.where(~F.col("_skipped") & F.col("_valid")).select("file_name", "line_no", "label", "features")


def invalid_sample_lines(sample_lines: DataFrame) -> DataFrame:
    """Lines of either format that are neither skipped nor valid, with their text."""
    parts = [_parse(sample_lines, ".libsvm"), _parse(sample_lines, ".txt")]
    bad = [p.where(~F.col("_skipped") & ~F.col("_valid")) for p in parts]
    return bad[0].unionByName(bad[1]).select("file_name", "line_no", "line")


def _parse_sparse(sample_lines: DataFrame) -> DataFrame:
    t = _trimmed(F.col("line"))
    words = F.split(t, " +", -1)
    pairs = F.slice(words, F.lit(2), F.size(words))
    part = lambda i, kind: F.transform(pairs, lambda pair: F.split_part(pair, F.lit(":"), F.lit(i)).try_cast(kind))
    parsed = sample_lines.where(F.col("file_name").endswith(".libsvm") & ~_skipped(t)).select(
        "file_name", "line_no", "line", F.element_at(words, 1).alias("_label"), pairs.alias("_pairs"), part(1, "int").alias("indices"), part(2, "double").alias("values")
    )
    before = lambda i: F.coalesce(F.get("indices", i - 1), F.lit(0))
    ascending = F.forall(F.transform("indices", lambda x, i: x > before(i)), lambda rises: F.coalesce(rises, F.lit(False)))
    valid = F.col("_label").rlike(f"^{NUMBER}$") & F.forall("_pairs", lambda pair: pair.rlike(_LIBSVM_PAIR)) & ascending
    return parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def sparse_samples(sample_lines: DataFrame) -> DataFrame:
    """Valid LibSVM lines of any width, as ``(file_name, line_no, label, indices, values)``.

    Indices are 1-based and strictly ascending; a line may name as many as it likes.
    """
    label = F.col("_label").try_cast("double").alias("label")
    return _parse_sparse(sample_lines).where("_valid").select("file_name", "line_no", label, "indices", "values")


def unreadable_sample_lines(sample_lines: DataFrame) -> DataFrame:
    """Lines of either format that are no sample of any width, with their text."""
    sparse = _parse_sparse(sample_lines).where("NOT _valid")
    dense = _parse(sample_lines, ".txt").where("NOT _skipped AND NOT _valid")
    return sparse.select("file_name", "line_no", "line").unionByName(dense.select("file_name", "line_no", "line"))


def spread_out(samples: DataFrame, width: int) -> DataFrame:
    """Sparse samples as ``features`` arrays of ``width`` values, zero where no index names one."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n)
    last = F.coalesce(F.get("indices", F.size("indices") - 1), F.lit(0))
    gap = lambda x, i: x - F.coalesce(F.get("indices", i - 1), F.lit(0)) - 1
    runs = F.transform("indices", lambda x, i: F.concat(zeros(gap(x, i)), F.array(F.get("values", i))))
    features = F.concat(F.flatten(runs), zeros(F.lit(width) - last))
    return samples.where(last <= width).select("file_name", "line_no", "label", features.alias("features"))


def sample_width(sample_lines: DataFrame) -> int:
    """The most features that a valid sample of either format has."""
    sparse = sparse_samples(sample_lines).agg(F.max(F.array_max("indices"))).first()[0]
    dense = dense_samples(sample_lines).agg(F.max(F.size("features"))).first()[0]
    return max(sparse or 0, dense or 0)


def labelled_samples(sample_lines: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """All valid samples of both formats that carry ``width`` features."""
    # For few features, one regular expression per line is quickest.
    sparse = libsvm_samples(sample_lines) if width == NUM_FEATURES else spread_out(sparse_samples(sample_lines), width)
    return sparse.unionByName(dense_samples(sample_lines).where(F.size("features") == width))


def other_width_samples(sample_lines: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Valid samples that :func:`labelled_samples` leaves out, with the width they need."""
    sparse = sparse_samples(sample_lines).select("file_name", "line_no", F.coalesce(F.array_max("indices"), F.lit(0)).alias("width"))
    dense = dense_samples(sample_lines).select("file_name", "line_no", F.size("features").alias("width"))
    return sparse.where(F.col("width") > width).unionByName(dense.where(F.col("width") != width))


def read_libsvm_files(spark: SparkSession, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Read LibSVM files with Spark's reader as ``(label, features vector)``.

    Passing ``num_features`` skips the pass that infers the width and keeps
    trailing zero features from shrinking the vectors.
    """
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
