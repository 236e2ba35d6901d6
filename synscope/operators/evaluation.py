"""Evaluation of scored rows ``(..., label, prediction)``.

The filters below are plain predicates that Catalyst pushes into whatever
produced the scored rows.  The report is a single aggregation: every count
comes from one pass over the scored rows instead of one job per count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTACK = 1.0
BENIGN = 0.0


def correct_predictions(scored: DataFrame) -> DataFrame:
    """Rows whose prediction equals their label, any class."""
    return scored.where(F.col("prediction") == F.col("label"))


def predicted_attacks(scored: DataFrame, attack: float = ATTACK) -> DataFrame:
    """Rows the model flags as attacks."""
    return scored.where(F.col("prediction") == attack)


def true_positives(scored: DataFrame, attack: float = ATTACK) -> DataFrame:
    """Flagged rows that really are attacks."""
    return scored.where((F.col("prediction") == attack) & (F.col("label") == attack))


def labelled_attacks(scored: DataFrame, attack: float = ATTACK) -> DataFrame:
    """Rows labelled as attacks, whatever their prediction."""
    return scored.where(F.col("label") == attack)


def false_positives(scored: DataFrame, attack: float = ATTACK, benign: float = BENIGN) -> DataFrame:
    """Flagged rows labelled exactly benign.

    A flagged row with another non-attack class (such as 10, ``safe``) is an
    error but not a false positive.
    """
    return scored.where((F.col("prediction") == attack) & (F.col("label") == benign))


def _pct(numerator: Column, denominator: Column) -> Column:
    # Null, not an error, when there are no rows.
    return F.try_divide(numerator.cast("double") * 100.0, denominator.cast("double"))


def prediction_accuracy(scored: DataFrame) -> DataFrame:
    """One row: total rows, correct rows and accuracy percentage (null on no rows)."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )
    return agg.select("total", "correct", _pct(F.col("correct"), F.col("total")).alias("accuracy_pct"))


def overall_precision(scored: DataFrame) -> DataFrame:
    """Micro-averaged precision over all classes: correct rows / all rows.

    This equals accuracy as a fraction; it is not TP / (TP + FP) for the
    attack class.  Null when there are no rows.
    """
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("c"),
    )
    return agg.select(F.try_divide(F.col("c").cast("double"), F.col("n").cast("double")).alias("overall_precision"))


def detection_report(scored: DataFrame, attack: float = ATTACK, benign: float = BENIGN) -> DataFrame:
    """Accuracy and six detection counts in one pass.

    total rows; labelled = label is attack; predicted = prediction is attack;
    true_pos = both; false_pos = prediction attack and label exactly benign;
    errors = prediction differs from label; accuracy_pct = 100 x (total -
    errors) / total, null when total is 0.  ``predicted`` may exceed
    ``true_pos + false_pos`` when other classes are present.
    """
    p, y = F.col("prediction"), F.col("label")
    agg = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(y == attack).alias("labelled"),
        F.count_if(p == attack).alias("predicted"),
        F.count_if((p == attack) & (y == attack)).alias("true_pos"),
        F.count_if((p == attack) & (y == benign)).alias("false_pos"),
        F.count_if(~p.eqNullSafe(y)).alias("errors"),
    )
    return agg.select(
        _pct(F.col("total") - F.col("errors"), F.col("total")).alias("accuracy_pct"),
        "total",
        "labelled",
        "predicted",
        "true_pos",
        "false_pos",
        "errors",
    )


def accuracy_text(report: DataFrame) -> DataFrame:
    """Render ``accuracy_pct`` as text with four decimals and a trailing ``%``.

    Rounding is half up on the decimal value (``81.23456`` gives
    ``81.2346%``); null stays null.
    """
    pct = F.col("accuracy_pct")
    rounded = F.round(pct.cast("decimal(38,10)"), 4).cast("decimal(38,4)")
    text = F.when(pct.isNotNull(), F.concat(rounded.cast("string"), F.lit("%")))
    return report.select("accuracy_pct", text.alias("accuracy_text"))
