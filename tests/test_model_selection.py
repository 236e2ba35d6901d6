"""Choosing among fitted models, and running jobs from the command line."""

from __future__ import annotations

import os
import random

import pytest

from synscope.__main__ import main
from synscope.operators import classify as clf
from synscope.plans import detection_jobs
from synscope.sources import samples as smp
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up samples that a linear model tells apart by their first two features.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        x = [rng.randrange(50) for _ in range(9)]
        label = rng.choice(["105", "7"]) if i % 40 == 0 else str(int(x[0] > x[1]))
        rows.append(("made-up.txt", i, f"{label},{' '.join(map(str, x))}"))
    return spark.createDataFrame([*rows, ("made-up.txt", 600, "broken")], "file_name string, line_no long, line string")


def _rows(df):
    return {r["algorithm"]: r.asDict() for r in df.collect()}


def test_selection_is_by_the_test_part_alone(spark, lines, scratch):
    found = _rows(detection_jobs.select_model(spark, lines, f"{scratch}/a"))
    parts = dict(clf.assign_split(clf.binary_only(smp.labelled_samples(lines))).groupBy("split").count().collect())
    assert list(found) == ["NaiveBayes", "LogisticRegression", "SVM"]
    assert {(r["test_rows"], r["holdout_rows"]) for r in found.values()} == {(parts["test"], parts["holdout"])}
    best = max(found, key=lambda name: found[name]["test_correct"])
    assert [name for name, r in found.items() if r["selected"]] == [best]
    model = clf.TrainedModel.load(spark, f"{scratch}/a/model")
    assert detection_jobs.ALGORITHM_TITLES[model.algorithm] == best
    assert dict(spark.read.parquet(f"{scratch}/a/rejected").collect()).keys() == {105.0, 7.0}
    assert spark.read.parquet(f"{scratch}/a/invalid_lines").count() == 1

    # With every label of the holdout part turned over, only its own counts change.
    held = [r["line_no"] for r in clf.split_part(smp.labelled_samples(lines), "holdout").where("label IN (0, 1)").collect()]
    turned = lines.selectExpr("file_name", "line_no", f"CASE WHEN line_no IN ({','.join(map(str, held))}) THEN concat(1 - int(substring(line, 1, 1)), substring(line, 2)) ELSE line END AS line")
    for name, row in _rows(detection_jobs.select_model(spark, turned, f"{scratch}/b")).items():
        assert row == found[name] | {"holdout_correct": len(held) - found[name]["holdout_correct"]}


def test_named_algorithms_only(spark, lines, scratch):
    found = _rows(detection_jobs.select_model(spark, lines, scratch, ["svm", "NativeBayes", "naivebayes"]))
    assert list(found) == ["NaiveBayes", "SVM"]
    with pytest.raises(ValueError):
        detection_jobs.select_model(spark, lines, scratch, ["forest"])


@pytest.mark.parametrize("width", [3, 5000])
def test_samples_of_another_width_train_and_score(spark, scratch, width):
    # Made-up samples: the first feature is large for one label, the last for the other.
    rows = [("made-up.libsvm", i, f"{i % 2} 1:{9 - 8 * (i % 2)} {width}:{1 + 8 * (i % 2)}") for i in range(100)] + [("made-up.txt", 1, "1,1 2")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = _rows(detection_jobs.select_model(spark, lines, scratch, ["NaiveBayes"], width))["NaiveBayes"]
    assert 0 < found["test_rows"] == found["test_correct"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/other_width").collect()] == [("made-up.txt", 1, 2)]


def test_files_and_names_from_the_command_line(spark, lines, scratch):
    with open(os.path.join(scratch, "own.txt"), "w") as file:
        file.writelines(r["line"] + "\n" for r in lines.orderBy("line_no").collect())
    main(["detection_jobs.select_model_from_files", f"{scratch}/own.txt", "--set", f"run={scratch}/run", "--set", "algorithms=NaiveBayes", "--output", f"{scratch}/out"])
    assert [r["algorithm"] for r in spark.read.parquet(f"{scratch}/out").collect()] == ["NaiveBayes"]
    main(["flow_reports.port_fanout", data_dir("sf0.001"), "--output", f"{scratch}/fanout"])
    assert spark.read.parquet(f"{scratch}/fanout").count() > 0
