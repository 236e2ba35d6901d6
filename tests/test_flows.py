"""Flow operators on small made-up tables."""

from __future__ import annotations


from synscope.operators import flows as ops
from synscope.schemas import FLOW_SCHEMA


def _flows(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in FLOW_SCHEMA.fieldNames()} | r
        full.append(tuple(d[c] for c in FLOW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, FLOW_SCHEMA)


def test_fanout_counts_distinct_non_null_ports(spark):
    df = _flows(spark, [
        {"src_ip": "a", "dst_ip": "t", "timestamp": 1, "dst_port": 80},
        {"src_ip": "a", "dst_ip": "t", "timestamp": 1, "dst_port": 80},
        {"src_ip": "a", "dst_ip": "t", "timestamp": 1, "dst_port": 443},
        {"src_ip": "a", "dst_ip": "t", "timestamp": 1, "dst_port": None},
        {"src_ip": "b", "dst_ip": "t", "timestamp": 1, "dst_port": None},
        {"src_ip": None, "dst_ip": None, "timestamp": None, "dst_port": 5},
    ])
    got = {(r.src_ip, r.dst_ip, r.timestamp): r.cnt for r in ops.port_fanout(df).collect()}
    assert got == {("a", "t", 1): 2, ("b", "t", 1): 0, (None, None, None): 1}


def test_fanout_sort_order(spark):
    df = _flows(spark, [
        {"src_ip": "b", "dst_ip": "t", "timestamp": 2, "dst_port": 1},
        {"src_ip": "a", "dst_ip": "t", "timestamp": 2, "dst_port": 1},
        {"src_ip": "a", "dst_ip": "t", "timestamp": 2, "dst_port": 2},
        {"src_ip": "c", "dst_ip": "t", "timestamp": 1, "dst_port": 1},
        {"src_ip": "z", "dst_ip": "t", "timestamp": None, "dst_port": 1},
    ])
    got = [(r.timestamp, r.cnt, r.src_ip) for r in ops.sort_port_fanout(ops.port_fanout(df)).collect()]
    assert got == [(None, 1, "z"), (1, 1, "c"), (2, 2, "a"), (2, 1, "b")]


def test_time_text(spark):
    df = _flows(spark, [
        {"timestamp": 1772409635, "time": "2026, 3, 2, 0, 0, 35"},
        {"timestamp": 1772409635, "time": "2026, 3, 2, 0, 0, 36"},
        {"timestamp": 1772409635, "time": "2026,3, 2, 0, 0, 35"},
        {"timestamp": None, "time": "x"},
        {"timestamp": 1, "time": None},
    ])
    r = ops.time_consistency(df).first()
    assert (r.total, r.time_null, r.timestamp_null, r.mismatched) == (5, 1, 1, 2)


def test_exact_dedup_copies(spark):
    df = _flows(spark, [{"src_ip": "a"}, {"src_ip": "a"}, {"src_ip": None}, {"src_ip": None}, {"src_ip": "b"}])
    got = sorted((r.src_ip or "", r.copies) for r in ops.exact_dedup(df).collect())
    assert got == [("", 2), ("a", 2), ("b", 1)]


def test_exact_dedup_fills_no_tables_with_distinct_flows(spark):
    found = ops.exact_dedup(_flows(spark, [{"timestamp": i, "src_port": i} for i in range(2000)] * 2))
    assert "HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.groupBy("copies").count().collect()] == [(2, 2000)]


def test_exact_dedup_combines_very_common_flows_before_the_shuffle(spark):
    empty, common = [{}] * 1900, [{"timestamp": 1, "src_ip": "a", "dst_mac": None}] * 1700
    near = [{"timestamp": 1, "src_ip": "a", "dst_mac": "m"}, {"timestamp": 1, "src_ip": None}]
    found = ops.exact_dedup(_flows(spark, empty + common + near + [{"timestamp": i} for i in range(2, 2000)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first.
    assert plan.rindex("Exchange") < plan.index("partial_count")
    copies = {(r.timestamp, r.src_ip, r.dst_mac): r.copies for r in found.collect()}
    assert len(copies) == found.count() == 2002
    assert (copies.pop((None, None, None)), copies.pop((1, "a", None))) == (1900, 1700)
    assert set(copies.values()) == {1}


def test_approx_fanout_close_to_exact(spark):
    rows = [{"src_ip": "s", "timestamp": 3600 * 5 + i % 3000, "dst_port": i} for i in range(4000)]
    rows += [{"src_ip": "s", "timestamp": 7, "dst_port": 9}]
    got = {r.hour: r.ports for r in ops.approx_port_fanout(_flows(spark, rows)).collect()}
    assert got[0] == 1
    assert abs(got[18000] - 4000) <= 400


def test_approx_fanout_keeps_small_sketches_of_few_ports(spark):
    # Hash aggregation would hold a sketch of full size for every source and hour.
    plan = ops.approx_port_fanout(_flows(spark, [{"src_ip": "s", "timestamp": 7, "dst_port": 9}]))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_quantiles_are_present_values(spark):
    rows = [{"protocol": 6, "byte_count": v} for v in range(1, 1001)]
    r = ops.byte_quantiles(_flows(spark, rows)).first()
    assert r.rows == 1000
    assert abs(r.p50 - 500) <= 10 and abs(r.p90 - 900) <= 10 and abs(r.p99 - 990) <= 10


def test_top_talkers_rank_and_ties(spark):
    rows = [{"src_ip": f"h{i:02d}", "byte_count": 100 - i} for i in range(15)] + [{"src_ip": "h99", "byte_count": 100}]
    got = [(r.rank, r.src_ip, r.bytes) for r in ops.top_talkers(_flows(spark, rows)).collect()]
    assert got[:3] == [(1, "h00", 100), (2, "h99", 100), (3, "h01", 99)]
    assert len(got) == 10


def test_feature_streaming_form_matches_batch(spark):
    rows = [{"src_ip": "a", "timestamp": 1, "protocol": p, "dst_port": d, "src_port": s, "duration": 2}
            for p, d, s in [(6, 80, 1), (17, 53, 1), (None, None, 2), (6, 80, 3)]]
    df = _flows(spark, rows)
    batch = df.groupBy("src_ip", "timestamp").agg(*ops.feature_aggregates()).first()
    sets = df.groupBy("src_ip", "timestamp").agg(*ops.feature_aggregates(streaming=True)).first()
    assert tuple(batch) == tuple(sets)
    assert (batch.f1, batch.f2, batch.f3, batch.f5, batch.f6, batch.f7) == (8.0, 1.0, 2.0, 2.0, 3.0, 4.0)


def test_features_shuffle_each_flow_once(spark):
    plan = ops.host_second_features(_flows(spark, [{"src_ip": "a", "timestamp": 1}]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_feature_sets_are_built_after_the_shuffle(spark):
    plan = ops.host_second_features(_flows(spark, [{"src_ip": "a", "timestamp": 1}]))._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first.
    assert plan.index("Exchange") > plan.rindex("ObjectHashAggregate") > 0


def test_preview_is_a_top_k_plan(spark):
    df = _flows(spark, [{"timestamp": i} for i in range(30)])
    plan = ops.flow_preview(df)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert [r.byte_count for r in ops.flow_preview(df).collect()] == [None] * 10


def test_time_text_in_any_session_time_zone(spark):
    flows = spark.createDataFrame([(1772409626, "2026, 3, 2, 0, 0, 26"), (-1, "1969, 12, 31, 23, 59, 59"), (5, "1970, 1, 1, 0, 0, 6")], "timestamp long, time string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert [r.expected_time for r in ops.time_mismatches(flows).collect()] == ["1970, 1, 1, 0, 0, 5"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
