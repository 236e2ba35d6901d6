"""Flood incidents, campaigns, late exports and drift on small rows made up for the tests."""

from __future__ import annotations

import random

from synscope.operators import traffic
from synscope.operators.components import connected_components


def test_components_of_text_nodes(spark):
    links = [("b", "a"), ("c", "b"), ("d", "d"), ("e", None), ("z", "y"), ("y", "z"), ("a", "a"), ("c", "b")]
    found = connected_components(spark.createDataFrame(links, "x string, y string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("y", "y"), ("z", "y")]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    assert {r["component"] for r in connected_components(links).collect()} == {0}


def test_late_arrivals_do_not_depend_on_the_ranges(spark):
    rng = random.Random(3)
    rows = [("c", i, rng.choice([None, rng.randrange(5000)])) for i in range(1, 300, 2)]
    exports = spark.createDataFrame(rows, "collector string, export_seq long, timestamp long").selectExpr("*", "timestamp_seconds(export_seq * 60) AS exported_at")
    whole, cut = (sorted(map(tuple, traffic.late_arrivals(exports, stretch=n).collect())) for n in (1000, 7))
    newest, late = None, 0
    for _, _, second in rows:
        late += second is not None and newest is not None and newest > second
        newest = max((x for x in (newest, second) if x is not None), default=None)
    assert whole == cut and sum(r[3] for r in whole) == late > 0


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = random.Random(4)
    old = [[float(rng.randrange(9)), rng.random() * 1e6] for _ in range(80)]
    new = [[float(rng.randrange(12)), rng.random() * 2e6] for _ in range(50)]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "features array<double>")
    share = lambda rows, k, x: sum(r[k] <= x for r in rows) / len(rows)
    found = {r["feature"]: r for r in traffic.feature_drift(frame(old), frame(new), 2).collect()}
    for k in (0, 1):
        expected = max(abs(share(old, k, x[k]) - share(new, k, x[k])) for x in old + new)
        assert abs(found[k + 1]["distance"] - expected) < 1e-12
        assert abs(found[k + 1]["sample_mean"] - sum(r[k] for r in old) / 80) < 1e-6
    assert {r["distance"] for r in traffic.feature_drift(frame(old), frame(old), 2).collect()} == {0.0}
    assert [(r["traffic_rows"], r["distance"]) for r in traffic.feature_drift(frame(old), frame(old).limit(0), 2).collect()] == [(0, None)] * 2


def test_drift_reads_the_traffic_once(spark):
    frame = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    plan = traffic.feature_drift(frame, frame, 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
