"""Split, naive Bayes, linear models and model persistence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from synscope.operators import classify as clf
from synscope.plans import detection_jobs as dj
from tests.conftest import data_dir


def test_split_bounds():
    assert clf.split_bounds((0.7, 0.2, 0.1)) == ["b333", "e666"]


def test_split_ignores_partitioning(spark):
    s = dj.samples(spark, data_dir("sf0.01"))
    one = {(r.file_name, r.line_no): r.split for r in clf.assign_split(s.coalesce(1)).collect()}
    four = {(r.file_name, r.line_no): r.split for r in clf.assign_split(s.repartition(4)).collect()}
    assert one == four
    assert set(one.values()) == {"train", "test", "holdout"}
    n = len(one)
    assert 0.6 < sum(v == "train" for v in one.values()) / n < 0.8


def test_split_key_is_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([("a.libsvm", 7)], "file_name string, line_no long")
    got = clf.assign_split(df).first().split
    h = hashlib.md5(b"11:a.libsvm:7").hexdigest()[:4]
    assert got == ("train" if h < "b333" else "test" if h < "e666" else "holdout")


def _brute_force_nb(train):
    labels = sorted({y for y, _ in train})
    X = {c: np.array([x for y, x in train if y == c]) for c in labels}
    n, k = len(train), len(labels)
    prior = {c: math.log((len(X[c]) + 1) / (n + k)) for c in labels}
    theta = {}
    for c in labels:
        s = X[c].sum(axis=0)
        theta[c] = np.log((s + 1) / (s.sum() + len(s)))
    return labels, prior, theta


def test_naive_bayes_matches_formula(spark):
    d = data_dir("sf0.01")
    parted = clf.assign_split(dj.samples(spark, d)).collect()
    train = [(r.label, list(r.features)) for r in parted if r.split == "train"]
    labels, prior, theta = _brute_force_nb(train)
    params = {(r.label, r.feature): (r.log_prior, r.theta) for r in dj.train_naive_bayes(spark, d).collect()}
    for c in labels:
        for j in range(9):
            lp, th = params[(c, j + 1)]
            assert abs(lp - prior[c]) < 1e-9 and abs(th - theta[c][j]) < 1e-9
    priors = dj.class_priors(spark, d).collect()
    assert abs(sum(math.exp(r.log_prior) for r in priors) - 1.0) < 1e-9
    scored = {(r.file_name, r.line_no): r.prediction for r in dj.score_samples(spark, d).collect()}
    tests = [r for r in parted if r.split == "test"]
    assert len(scored) == len(tests)
    for r in tests:
        x = np.array(r.features)
        scores = [prior[c] + float(x @ theta[c]) for c in labels]
        assert scored[(r.file_name, r.line_no)] == labels[int(np.argmax(scores))]


def _toy(spark, rows):
    return spark.createDataFrame(
        [("t", i, float(y), [float(v) for v in x]) for i, (y, x) in enumerate(rows)],
        "file_name string, line_no long, label double, features array<double>",
    )


def test_original_class_ids_survive(spark, scratch):
    rows = [(0, [5, 0, 0]), (0, [6, 0, 1]), (10, [0, 5, 0]), (10, [1, 6, 0]), (105, [0, 0, 7]), (105, [0, 1, 6])]
    df = _toy(spark, rows)
    model = clf.train_naive_bayes(df)
    got = [r.prediction for r in clf.score(model, df).orderBy("line_no").collect()]
    assert got == [0.0, 0.0, 10.0, 10.0, 105.0, 105.0]
    model.save(scratch + "/m")
    again = clf.TrainedModel.load(spark, scratch + "/m")
    assert [r.prediction for r in clf.score(again, df).orderBy("line_no").collect()] == got


def test_negative_feature_is_an_error(spark):
    with pytest.raises(ValueError):
        clf.train_naive_bayes(_toy(spark, [(0, [1, -1, 0]), (1, [0, 1, 0])]))


def test_unusable_probe_features_give_null(spark):
    model = clf.train_naive_bayes(_toy(spark, [(0, [5, 0, 0]), (1, [0, 5, 0])]))
    probes = spark.createDataFrame(
        [(1, [4.0, 0.0, 0.0]), (2, None), (3, [1.0, None, 0.0]), (4, [1.0, 2.0]), (5, [1.0, -2.0, 0.0])],
        "probe_id long, features array<double>",
    )
    got = {r.probe_id: r.prediction for r in clf.score(model, probes).collect()}
    assert got == {1: 0.0, 2: None, 3: None, 4: None, 5: None}


def test_algorithm_names():
    assert clf.algorithm_for("nativebayes") == clf.NAIVE_BAYES
    assert clf.algorithm_for("NaiveBayes") == clf.NAIVE_BAYES
    assert clf.algorithm_for("logisticREGRESSION") == clf.LOGISTIC
    assert clf.algorithm_for("svm") == clf.SVM
    with pytest.raises(ValueError):
        clf.algorithm_for("forest")


def _train_rows(spark):
    return clf.binary_only(clf.split_part(dj.samples(spark, data_dir("sf0.01")), "train"))


def test_logistic_law_and_sign_rule(spark):
    train = _train_rows(spark)
    model = clf.train_logistic(train)
    w = np.array(model.weights())
    data = [(r.label, np.array(r.features)) for r in train.collect()]
    loss = np.mean([np.logaddexp(0, -(2 * y - 1) * float(x @ w)) for y, x in data])
    assert loss <= math.log(2) + 1e-9
    scored = clf.score(model, train).collect()
    for r in scored:
        assert r.prediction == (1.0 if float(np.array(r.features) @ w) > 0 else 0.0)


def test_svm_law_and_sign_rule(spark):
    train = _train_rows(spark)
    model = clf.train_svm(train)
    w = np.array(model.weights())
    data = [(r.label, np.array(r.features)) for r in train.collect()]
    obj = np.mean([max(0.0, 1 - (2 * y - 1) * float(x @ w)) for y, x in data]) + 0.01 * float(w @ w) / 2
    assert obj <= 1.0 + 1e-9
    for r in clf.score(model, train).collect():
        assert r.prediction == (1.0 if float(np.array(r.features) @ w) > 0 else 0.0)


def test_linear_job_rejects_other_labels(spark, scratch):
    lines = spark.createDataFrame(
        [("a.libsvm", i, f"{y} 1:{i % 5 + 1} 2:{(i * 3) % 7}") for i, y in enumerate([0, 1, 105, 10] * 30)],
        "file_name string, line_no long, line string",
    )
    report = dj.run_detection_job(spark, lines, "LogisticRegression", scratch).first()
    assert spark.read.parquet(scratch + "/rejected").count() == 60
    scored = spark.read.parquet(scratch + "/scored")
    assert scored.where(~F.col("label").isin(0.0, 1.0)).count() == 0
    assert report.total == scored.count()


def test_saved_model_scores_like_in_memory(spark):
    d = data_dir("sf0.01")
    a = sorted(map(tuple, dj.score_saved_model(spark, d).collect()))
    b = sorted(map(tuple, dj.score_samples(spark, d).collect()))
    assert a == b


def test_detection_job_matches_report(spark):
    d = data_dir("sf0.01")
    job = tuple(dj.naive_bayes_detection_job(spark, d).first())
    direct = tuple(dj.detection_report(spark, d).first())
    assert job == direct
    r = dj.naive_bayes_detection_job(spark, d).first()
    assert r.true_pos <= r.predicted and r.false_pos <= r.predicted - r.true_pos


def test_host_feature_detection_summarises_every_source(spark):
    from synscope.plans import flow_reports

    d = data_dir("sf0.001")
    out = dj.host_feature_detection(spark, d)
    feats = flow_reports.host_second_features(spark, d)
    assert out.count() == feats.select("src_ip").distinct().count()
    assert out.agg(F.sum("seconds")).first()[0] == feats.count()
    assert out.where((F.col("attack_seconds") > F.col("seconds")) | F.col("flagged").isNull()).count() == 0


def test_linear_models_score_negative_features(spark):
    rows = [(float(x > 0), [float(x), *[1.0] * 8]) for x in range(-20, 21) if x]
    samples = spark.createDataFrame(rows, "label double, features array<double>")
    for model in (clf.train_svm(samples), clf.train_logistic(samples)):
        weights = model.weights()
        for r in clf.score(model, samples).collect():
            assert r.prediction == float(sum(w * x for w, x in zip(weights, r.features)) > 0)
