"""Detection counts and accuracy on small scored tables."""

from __future__ import annotations

from synscope.operators import evaluation as ev


def _scored(spark, pairs):
    return spark.createDataFrame([(float(p), float(y)) for p, y in pairs], "prediction double, label double")


def test_report_counts(spark):
    s = _scored(spark, [(1, 1), (1, 0), (1, 10), (0, 1), (0, 0)])
    r = ev.detection_report(s).first()
    assert (r.total, r.labelled, r.predicted, r.true_pos, r.false_pos, r.errors) == (5, 2, 3, 1, 1, 3)
    assert abs(r.accuracy_pct - 40.0) < 1e-9
    assert ev.overall_precision(s).first().overall_precision == 0.4
    a = ev.prediction_accuracy(s).first()
    assert (a.total, a.correct, a.accuracy_pct) == (5, 2, 40.0)
    assert ev.false_positives(s).count() == 1
    assert ev.predicted_attacks(s).count() == 3
    assert ev.true_positives(s).count() == 1
    assert ev.labelled_attacks(s).count() == 2
    assert ev.correct_predictions(s).count() == 2


def test_empty_input_gives_null_accuracy(spark):
    s = _scored(spark, [])
    r = ev.detection_report(s).first()
    assert r.total == 0 and r.errors == 0 and r.accuracy_pct is None
    assert ev.overall_precision(s).first().overall_precision is None
    assert ev.accuracy_text(ev.detection_report(s)).first().accuracy_text is None


def test_accuracy_text_rounds_half_up(spark):
    df = spark.createDataFrame([(81.23456,), (0.5,), (100.0,), (2.00005,)], "accuracy_pct double")
    assert [r.accuracy_text for r in ev.accuracy_text(df).collect()] == ["81.2346%", "0.5000%", "100.0000%", "2.0001%"]
